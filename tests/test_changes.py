"""Change ranking and merge: the merge table cell by cell, poll-ordered application, audits."""

from __future__ import annotations

from datetime import datetime

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riverbank.operators import changes as C
from riverbank.operators.schema import customers_spec
from tests import models as M

SPEC = customers_spec()
COLS = SPEC.replica_columns
TARGET_DDL = "cliente_id bigint, nome string, cidade string, modificado_em timestamp"
CHANGE_DDL = TARGET_DDL + ", operacao string, file_name string"


def ts(n):
    return None if n is None else datetime(2024, 1, 1, 0, 0, n)


def rows_of(df):
    return M.canon([r.asDict() for r in df.collect()], COLS)


def test_merge_table_every_cell(spark):
    target = [(1, "a", "x", ts(0)), (2, "a", "x", ts(0)), (3, "a", "x", ts(0)), (7, "a", "x", ts(0)),
              (8, "a", "x", ts(0)), (10, "a", "x", ts(0)), (11, "a", "x", ts(0))]
    changes = [
        (1, "b", "x", ts(1), "UPDATE", "p"), (1, "c", "x", ts(2), "UPDATE", "p"),
        (2, None, None, None, "DELETE", "p"),
        (3, "b", "x", ts(1), "INSERT", "p"),
        (4, "b", "x", ts(1), "INSERT", "p"),
        (5, "b", "x", ts(1), "UPDATE", "p"),
        (6, None, None, None, "DELETE", "p"),
        (8, None, None, ts(1), "UPDATE", "p"),
        (9, "b", "x", ts(1), "INSERT", "p"), (9, "c", "x", ts(1), "UPDATE", "p"),
        (10, "b", "x", ts(1), "UPDATE", "p"), (10, None, None, None, "DELETE", "p"),
        (11, None, None, ts(1), "TRUNCATE", "p"),
    ]
    t = spark.createDataFrame(target, TARGET_DDL)
    c = spark.createDataFrame(changes, CHANGE_DDL)
    got = {r["cliente_id"]: (r["nome"], r["cidade"]) for r in C.merge_changes(t, c, SPEC).collect()}
    assert got == {1: ("c", "x"), 3: ("a", "x"), 4: ("b", "x"), 5: ("b", "x"), 7: ("a", "x"), 8: (None, None),
                   9: ("c", "x"), 10: ("b", "x"), 11: ("a", "x")}
    # A later batch wins whatever its timestamp.
    after = C.merge_changes(C.merge_changes(t, c, SPEC),
                            spark.createDataFrame([(1, "z", "x", ts(0), "UPDATE", "q")], CHANGE_DDL), SPEC)
    assert [r["nome"] for r in after.where("cliente_id = 1").collect()] == ["z"]


def test_ranked_by_log_position_delete_wins(spark):
    t = spark.createDataFrame([(10, "a", "x", ts(0))], TARGET_DDL)
    c = spark.createDataFrame([(10, "b", "x", ts(1), "UPDATE", 5), (10, None, None, None, "DELETE", 9)],
                              TARGET_DDL + ", operacao string, lsn_value bigint")
    assert C.merge_changes(t, c, SPEC, position="lsn_value").count() == 0


def test_insert_updates_opt_in(spark):
    t = spark.createDataFrame([(3, "a", "x", ts(0))], TARGET_DDL)
    c = spark.createDataFrame([(3, "b", "y", ts(1), "INSERT", "p")], CHANGE_DDL)
    assert rows_of(C.merge_changes(t, c, SPEC)) == [(3, "a", "x", ts(0))]
    assert rows_of(C.merge_changes(t, c, SPEC, insert_updates=True)) == [(3, "b", "y", ts(1))]


def test_null_keys_never_match(spark):
    t = spark.createDataFrame([(None, "t", "x", ts(0))], TARGET_DDL)
    c = spark.createDataFrame([(None, "n", "x", ts(1), "UPDATE", "p"), (None, None, None, None, "DELETE", "q")],
                              CHANGE_DDL)
    # One winner per NULL-key group (the DELETE ranks last, so the UPDATE wins and is added).
    assert rows_of(C.merge_changes(t, c, SPEC)) == M.canon(
        [{"cliente_id": None, "nome": "t", "cidade": "x", "modificado_em": ts(0)},
         {"cliente_id": None, "nome": "n", "cidade": "x", "modificado_em": ts(1)}], COLS)


def test_replaying_a_batch_changes_nothing(spark):
    t = spark.createDataFrame([(1, "a", "x", ts(0)), (2, "a", "x", ts(0))], TARGET_DDL)
    c = spark.createDataFrame([(1, "b", "x", ts(1), "UPDATE", "p"), (2, None, None, None, "DELETE", "p"),
                               (3, "c", "x", ts(1), "INSERT", "p")], CHANGE_DDL)
    once = C.merge_changes(t, c, SPEC)
    twice = C.merge_changes(once, c, SPEC)
    assert rows_of(once) == rows_of(twice)


OPS = st.sampled_from(["INSERT", "UPDATE", "DELETE", "TRUNCATE"])
CHANGE = st.tuples(st.integers(0, 4), st.sampled_from(["a", "b", None]), st.integers(0, 3), OPS, st.integers(0, 3))


@settings(max_examples=25, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(CHANGE, max_size=14), st.lists(st.integers(0, 4), max_size=4), st.booleans())
def test_poll_fold_equals_sequential_batches(spark, changes, present, insert_updates):
    target = [{"cliente_id": k, "nome": "t", "cidade": "x", "modificado_em": ts(0)} for k in present]
    rows = [{"cliente_id": k, "nome": n, "cidade": "c", "modificado_em": None if op == "DELETE" else ts(s),
             "operacao": op, "file_name": f"poll-{p}"} for k, n, s, op, p in changes]
    expected = target
    for p in sorted({r["file_name"] for r in rows}):
        batch = [r for r in rows if r["file_name"] == p]
        expected = M.merge_batch(expected, batch, "cliente_id", "modificado_em", ["nome", "cidade"], COLS,
                                 insert_updates=insert_updates)
    t = spark.createDataFrame([tuple(r[c] for c in COLS) for r in target], TARGET_DDL)
    c = spark.createDataFrame([tuple(r[k] for k in COLS + ["operacao", "file_name"]) for r in rows], CHANGE_DDL)
    got = C.merge_changes(t, c, SPEC, poll="file_name", insert_updates=insert_updates)
    assert rows_of(got) == M.canon(expected, COLS)


def _typed_odd(spark, data_dir, name):
    raw = spark.read.parquet(f"{data_dir}/odd/{name}.parquet")
    return raw, C.typed_changes(raw, SPEC)


def _model_rows(raw_rows):
    return [{"cliente_id": M.as_long(r["cliente_id"]), "nome": M.text(r["nome"]), "cidade": M.text(r["cidade"]),
             "modificado_em": M.as_timestamp(r["modificado_em"]), "operacao": r["operacao"],
             "file_name": r["file_name"]} for r in raw_rows]


def test_latest_changes_match_model_on_odd_rows(spark, data_dir):
    raw, typed = _typed_odd(spark, data_dir, "customer_changes")
    model = M.latest_per_key(_model_rows(r.asDict() for r in raw.collect()), "cliente_id", "modificado_em",
                             ["nome", "cidade"])
    got = C.latest_per_key(typed, SPEC).collect()
    assert len(got) == len(model)
    for r in got:
        w = model[r["cliente_id"]]
        assert (r["nome"], r["cidade"], r["modificado_em"], r["operacao"]) == (
            w["nome"], w["cidade"], w["modificado_em"], w["operacao"])


def test_replica_by_poll_matches_sequential_model_on_odd_rows(spark, data_dir):
    from riverbank.operators.dumps import latest_dump, typed_dump

    dumps = spark.read.parquet(f"{data_dir}/odd/customer_dumps.parquet")
    base = typed_dump(latest_dump(dumps), SPEC)
    raw, typed = _typed_odd(spark, data_dir, "customer_changes")
    model_rows = _model_rows(r.asDict() for r in raw.collect())
    replica = [r.asDict() for r in base.collect()]
    single = M.merge_batch(replica, model_rows, "cliente_id", "modificado_em", ["nome", "cidade"], COLS)
    assert rows_of(C.merge_changes(base, typed, SPEC)) == M.canon(single, COLS)
    for p in sorted({r["file_name"] for r in model_rows}):
        replica = M.merge_batch(replica, [r for r in model_rows if r["file_name"] == p], "cliente_id",
                                "modificado_em", ["nome", "cidade"], COLS)
    assert rows_of(C.merge_changes(base, typed, SPEC, poll="file_name")) == M.canon(replica, COLS)


def test_deletes_overridden_and_ties(spark):
    c = spark.createDataFrame([
        (1, "a", "x", ts(5), "UPDATE", "p1"), (1, None, None, None, "DELETE", "p2"),
        (2, None, None, None, "DELETE", "p1"),
        (3, "a", "x", ts(5), "INSERT", "p1"), (3, "b", "x", ts(5), "UPDATE", "p1"), (3, "b", "x", ts(5), "UPDATE", "p1"),
    ], CHANGE_DDL)
    over = {r["cliente_id"]: r.asDict() for r in C.deletes_overridden(c, SPEC, file_col="file_name").collect()}
    assert set(over) == {1}
    assert over[1]["winner_operacao"] == "UPDATE" and over[1]["deletes"] == 1 and over[1]["delete_in_later_poll"]
    ties = C.timestamp_ties(c, SPEC, "clientes").collect()
    assert [(r["key_value"], r["tied"], r["operations"]) for r in ties] == [("3", 2, ["INSERT", "UPDATE"])]


def test_latest_per_key_keeps_a_partial_top_row_before_the_shuffle(spark):
    df = spark.range(1000).select((F.col("id") % 7).alias("cliente_id"), F.lit("n").alias("nome"),
                                  F.lit("c").alias("cidade"), F.current_timestamp().alias("modificado_em"),
                                  F.lit("UPDATE").alias("operacao"))
    plan = C.latest_per_key(df, SPEC)._jdf.queryExecution().executedPlan().toString()
    assert "WindowGroupLimit" in plan


def test_merge_reads_the_rows_of_a_replica_once(spark):
    target = spark.createDataFrame([(1, "a", "x", ts(0)), (1, "a", "x", ts(0)), (3, "a", "x", ts(0))], TARGET_DDL)
    changes = spark.createDataFrame([(1, "b", "y", ts(1), "UPDATE", "p"), (2, "c", "z", ts(1), "INSERT", "p")], CHANGE_DDL)
    merged = C.merge_changes(target, changes, SPEC, ranked=True)
    assert sorted((r["cliente_id"], r["nome"]) for r in merged.collect()) == [(1, "b"), (1, "b"), (2, "c"), (3, "a")]
    # One join for the rows, one to tell which changed keys are new.
    assert merged._jdf.queryExecution().optimizedPlan().toString().count("Join ") == 2


def test_dump_drift_needs_two_dumps(spark):
    from riverbank.operators.dumps import dump_drift

    ddl = "cliente_id string, nome string, cidade string, modificado_em string, file_name string"
    one = spark.createDataFrame([("1", "a", "x", "2024-01-01 00:00:00", "24-01-01.parquet")], ddl)
    assert dump_drift(one, SPEC, ["nome", "cidade"], ["nome", "cidade"]).count() == 0
    two = one.unionByName(spark.createDataFrame([
        ("1", "b", "x", "2024-01-02 00:00:00", "24-01-02.parquet"), ("2", "c", "None", "NaT", "24-01-02.parquet"),
        ("3", "d", "y", "2024-01-02 00:00:00", "24-01-00.parquet")], ddl))
    got = {r["cliente_id"]: tuple(r) for r in dump_drift(two, SPEC, ["nome", "cidade"], ["nome", "cidade"]).collect()}
    assert got == {1: (1, "changed", "a", "b", "x", "x"), 2: (2, "added", None, "c", None, None)}


def test_landing_lag_matches_model_on_odd_rows(spark, data_dir):
    from datetime import timedelta

    raw, typed = _typed_odd(spark, data_dir, "customer_changes")
    want = {}
    for r in _model_rows(x.asDict() for x in raw.collect()):
        landed = datetime.strptime(r["file_name"].split(".")[0], "%y-%m-%d-%H-%M-%S-%f")
        lag = None if r["modificado_em"] is None else (landed - r["modificado_em"]) / timedelta(seconds=1)
        n, stamped, top, late = want.get(r["file_name"], (0, 0, None, 0))
        want[r["file_name"]] = (n + 1, stamped + (lag is not None),
                                lag if top is None or (lag is not None and lag > top) else top,
                                late + (lag is not None and lag > 600))
    got = {r["file_name"]: (r["changes"], r["stamped"], r["max_lag_seconds"], r["late"])
           for r in C.landing_lag(typed, SPEC, "clientes").collect()}
    assert got.keys() == want.keys()
    for k, (n, stamped, top, late) in want.items():
        g = got[k]
        assert g[0] == n and g[1] == stamped and g[3] == late
        assert (g[2] is None and top is None) or abs(g[2] - top) < 1e-6
    assert any(v[3] > 0 for v in got.values())


def test_hot_key_with_a_third_of_all_changes(spark):
    import random

    rng = random.Random(7)
    ops = ["INSERT", "UPDATE", "UPDATE", "DELETE", "TRUNCATE"]
    rows = []
    for i in range(3000):
        key = 7 if i % 3 == 0 else rng.randrange(200)
        op = rng.choice(ops)
        stamp = None if op == "DELETE" else ts(rng.randrange(60))
        rows.append({"cliente_id": key, "nome": f"n{rng.randrange(50)}", "cidade": "c", "modificado_em": stamp,
                     "operacao": op, "file_name": f"poll-{rng.randrange(40):03d}"})
    target = [{"cliente_id": k, "nome": "t", "cidade": "x", "modificado_em": ts(0)} for k in range(0, 200, 3)]
    expected = target
    for p in sorted({r["file_name"] for r in rows}):
        expected = M.merge_batch(expected, [r for r in rows if r["file_name"] == p], "cliente_id", "modificado_em",
                                 ["nome", "cidade"], COLS)
    t = spark.createDataFrame([tuple(r[c] for c in COLS) for r in target], TARGET_DDL).repartition(8)
    c = spark.createDataFrame([tuple(r[k] for k in COLS + ["operacao", "file_name"]) for r in rows], CHANGE_DDL)
    got = C.merge_changes(t, c.repartition(8), SPEC, poll="file_name")
    assert rows_of(got) == M.canon(expected, COLS)
    single = M.merge_batch(target, rows, "cliente_id", "modificado_em", ["nome", "cidade"], COLS)
    assert rows_of(C.merge_changes(t, c, SPEC)) == M.canon(single, COLS)
