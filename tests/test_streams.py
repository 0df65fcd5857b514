"""Checkpointed streams: restart after new files, idle runs, replayed batches, bootstrap-or-increment."""

from __future__ import annotations

import glob
import os
from datetime import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from riverbank.catalog import Lakehouse
from riverbank.operators.schema import customers_spec
from riverbank.streaming.ledger_stream import MonthlyLedger, stream_ledger_files
from riverbank.streaming.replica import Replica, run_stream_into_replica, stream_change_files
from riverbank.streaming.slot_stream import read_slot_stream, stream_log_into_replicas, stream_slot_decode

SPEC = customers_spec()
TEXT = pa.schema([(c, pa.string()) for c in ["cliente_id", "nome", "cidade", "modificado_em", "operacao"]])


def write_poll(folder, name, rows, when):
    os.makedirs(folder, exist_ok=True)
    path = os.path.join(folder, name)
    pq.write_table(pa.Table.from_pylist([dict(zip(TEXT.names, r)) for r in rows], schema=TEXT), path)
    os.utime(path, (when, when))


def replica_rows(store):
    return sorted((r["cliente_id"], r["nome"]) for r in store.read().collect())


def stored_files(store):
    return set(glob.glob(f"{store.path}/*/part-*"))


def base(spark, store):
    rows = spark.createDataFrame([(1, "a", "x", datetime(2024, 1, 1)), (2, "a", "x", datetime(2024, 1, 1))],
                                 "cliente_id bigint, nome string, cidade string, modificado_em timestamp")
    store.bootstrap(rows)


def test_replica_stream_restarts_and_replays(spark, scratch):
    lake = Lakehouse(scratch)
    store = Replica(spark, lake, SPEC)
    base(spark, store)
    folder, ckpt = lake.raw("cdc", "clientes"), lake.checkpoint("clientes")
    write_poll(folder, "24-01-02-00-00-00-000000.parquet",
               [("1", "b", "x", "2024-01-02 00:00:00", "UPDATE"), ("3", "c", "x", "2024-01-02 00:00:00", "INSERT")],
               1_700_000_000)
    assert run_stream_into_replica(stream_change_files(spark, folder, SPEC), store, ckpt) == 1
    assert replica_rows(store) == [(1, "b"), (2, "a"), (3, "c")]
    # An older change landing later still wins (arrival order across batches).
    write_poll(folder, "24-01-03-00-00-00-000000.parquet", [("1", "old", "x", "2023-01-01 00:00:00", "UPDATE"),
                                                             ("2", None, None, None, "DELETE")], 1_700_000_100)
    assert run_stream_into_replica(stream_change_files(spark, folder, SPEC), store, ckpt) == 1
    assert replica_rows(store) == [(1, "old"), (3, "c")]
    files = stored_files(store)
    assert run_stream_into_replica(stream_change_files(spark, folder, SPEC), store, ckpt) == 0
    assert stored_files(store) == files
    # A batch that is applied again is skipped.
    changes = spark.createDataFrame([(9, "z", "x", None, "INSERT")], "cliente_id bigint, nome string, cidade string, "
                                                                     "modificado_em timestamp, operacao string")
    assert [store.apply(changes, "replayed", 0) for _ in range(2)] == [1, 0]
    assert replica_rows(store) == [(1, "old"), (3, "c"), (9, "z")]


def test_many_small_change_files_are_looked_up_in_few_tasks(spark, scratch):
    lake = Lakehouse(scratch)
    store = Replica(spark, lake, SPEC)
    base(spark, store)
    folder, group = lake.raw("cdc", "clientes"), []
    for n in range(60):
        write_poll(folder, f"24-01-02-00-00-00-{n:06}.parquet", [(str(n), "new", "x", "2024-01-02 00:00:00", "UPDATE")], 1_700_000_000)

    def note_jobs(batch):
        group.append(batch.sparkSession.sparkContext.getLocalProperty("spark.jobGroup.id"))
        return batch

    assert run_stream_into_replica(stream_change_files(spark, folder, SPEC), store, lake.checkpoint("clientes"), transform=note_jobs) == 1
    assert {name for _, name in replica_rows(store)} == {"new"} and store.read().count() == 60
    tracker = spark.sparkContext.statusTracker()
    stages = [stage for job in tracker.getJobIdsForGroup(group[0]) for stage in tracker.getJobInfo(job).stageIds]
    tasks = [info.numTasks for info in map(tracker.getStageInfo, stages) if info]
    assert tasks and max(tasks) < 60


def test_change_files_for_one_replica_are_not_cached(spark, scratch):
    lake, levels = Lakehouse(scratch), []
    store = Replica(spark, lake, SPEC)
    base(spark, store)
    folder = lake.raw("cdc", "clientes")
    write_poll(folder, "24-01-02-00-00-00-000000.parquet", [("1", "new", "x", "2024-01-02 00:00:00", "UPDATE")], 1_700_000_000)

    def note_storage(batch):
        levels.append(batch.storageLevel)
        return batch

    assert run_stream_into_replica(stream_change_files(spark, folder, SPEC), store, lake.checkpoint("clientes"), transform=note_storage) == 1
    assert [(level.useMemory, level.useDisk) for level in levels] == [(False, False)]
    assert replica_rows(store) == [(1, "new"), (2, "a")]


def test_replica_found_again_after_catalog_forgets_it(spark, scratch):
    lake = Lakehouse(scratch)
    store = Replica(spark, lake, SPEC)
    assert not store.exists()
    base(spark, store)
    spark.sql(f"DROP VIEW {store.name}")
    again = Replica(spark, lake, SPEC)
    assert again.exists() and replica_rows(again) == [(1, "a"), (2, "a")]


def test_any_trigger_setting_gives_the_poll_order_result(spark, scratch):
    results = []
    for per_trigger in (1, 2, None):
        lake = Lakehouse(os.path.join(scratch, f"t{per_trigger}"))
        store = Replica(spark, lake, SPEC)
        base(spark, store)
        folder = lake.raw("cdc", "clientes")
        polls = [[("1", "b", "x", "2024-01-05 00:00:00", "UPDATE")],
                 [("1", None, None, None, "DELETE"), ("4", "d", "x", "2024-01-01 00:00:00", "INSERT")],
                 [("1", "c", "x", "2023-01-01 00:00:00", "INSERT"), ("4", "e", "x", "2024-01-01 00:00:00", "INSERT")]]
        for i, rows in enumerate(polls):
            write_poll(folder, f"24-01-0{i + 1}-00-00-00-000000.parquet", rows, 1_700_000_000 + 10 * i)
        stream = stream_change_files(spark, folder, SPEC, max_files_per_trigger=per_trigger, poll_by_file=True)
        run_stream_into_replica(stream, store, lake.checkpoint("clientes"), poll="_poll")
        results.append(replica_rows(store))
    assert results[0] == results[1] == results[2] == [(1, "c"), (2, "a"), (4, "d")]


def test_slot_decode_stream_writes_each_line_once(spark, scratch):
    lake = Lakehouse(scratch)
    folder = lake.raw("slot")
    schema = pa.schema([("lsn", pa.string()), ("xid", pa.int64()), ("data", pa.string())])
    # Made-up log lines for the test.
    first = [("0/1", 1, "BEGIN 1"), ("0/2", 1, "table s.t: INSERT: id[integer]:1"), ("0/3", 1, "COMMIT 1")]
    second = [("0/4", 2, "table s.t: DELETE: id[integer]:1")]
    os.makedirs(folder)
    sink, ckpt = lake.raw("decoded"), lake.checkpoint("decoded")
    for i, rows in enumerate((first, second)):
        pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema),
                       os.path.join(folder, f"part-{i}.parquet"))
        out = stream_slot_decode(read_slot_stream(spark, folder), sink, ckpt)
    out = stream_slot_decode(read_slot_stream(spark, folder), sink, ckpt)
    assert sorted((r["lsn"], r["operacao"]) for r in out.collect()) == [("0/2", "INSERT"), ("0/4", "DELETE")]


def test_log_stream_updates_replica_by_log_position(spark, scratch):
    lake = Lakehouse(scratch)
    store = Replica(spark, lake, SPEC)
    base(spark, store)
    folder = lake.raw("slot")
    os.makedirs(folder)
    schema = pa.schema([("lsn", pa.string()), ("xid", pa.int64()), ("data", pa.string())])
    rows = [("0/FF", 5, "table financeiro.clientes: UPDATE: cliente_id[integer]:1 nome[text]:'late'"),
            ("0/100", 6, "table financeiro.clientes: DELETE: cliente_id[integer]:1"),
            ("0/101", 6, "table financeiro.clientes: INSERT: cliente_id[integer]:7 nome[text]:'new'")]
    pq.write_table(pa.Table.from_pylist([dict(zip(schema.names, r)) for r in rows], schema=schema),
                   os.path.join(folder, "drain.parquet"))
    stream_log_into_replicas(read_slot_stream(spark, folder), [(store, False)], lake.checkpoint("slot"))
    assert replica_rows(store) == [(2, "a"), (7, "new")]


def test_ledger_stream_restart_appends_each_file_once(spark, scratch):
    lake = Lakehouse(scratch)
    statement = lake.raw("banco", "extrato", "conta-1")
    card = lake.raw("banco", "fatura", "conta-1")
    os.makedirs(statement)
    os.makedirs(card)
    # Made-up bank exports for the test.
    with open(os.path.join(statement, "a.csv"), "w") as fh:
        fh.write("Data,Valor,Identificador,Descricao\n15/03/2024,-130.00,t3,Pagamento de fatura\n")
    with open(os.path.join(card, "Fatura_2024-03-15.csv"), "w") as fh:
        fh.write("date,title,amount\n2024-02-20,Loja - Parcela 1/3,100.00\n")
    first = stream_ledger_files(spark, lake).count()
    with open(os.path.join(statement, "b.csv"), "w") as fh:
        fh.write("Data,Valor,Identificador,Descricao\n15/03/2024,-130.00,t3,Pagamento de fatura\n"
                 "16/03/2024,10.00,t9,Pix - X - 1\n")
    stream_ledger_files(spark, lake)
    written = set(glob.glob(f"{scratch}/warehouse/**/part-*", recursive=True))
    gold = stream_ledger_files(spark, lake)
    assert set(glob.glob(f"{scratch}/warehouse/**/part-*", recursive=True)) == written  # no new files, nothing written
    bronze = spark.table("bronze.banco_extrato")
    assert first == 1 and bronze.count() == 3 and gold.count() == 2


def test_a_ledger_run_that_stopped_after_bronze_is_completed(spark, scratch, monkeypatch):
    lake = Lakehouse(scratch)
    for table in ("extrato", "fatura"):
        os.makedirs(lake.raw("banco", table))
    for name, amount in (("a", 1), ("b", 2)):
        # made-up bank exports
        with open(os.path.join(lake.raw("banco", "extrato"), f"{name}.csv"), "w") as fh:
            fh.write(f"Data,Valor,Identificador,Descricao\n15/03/2024,{amount}.00,{name},Pix\n")
        with open(os.path.join(lake.raw("banco", "fatura"), f"Fatura_2024-0{amount}-15.csv"), "w") as fh:
            fh.write(f"date,title,amount\n2024-01-20,Loja,{amount}.00\n")
        with monkeypatch.context() as broken:
            broken.setattr(MonthlyLedger, "_replace_gold_months", lambda *_: 1 / 0)
            with pytest.raises(Exception, match="division by zero"):
                stream_ledger_files(spark, lake)
    assert sorted(r.Valor for r in stream_ledger_files(spark, lake).collect()) == [-2, -1, 1, 2]


CHANGES = "cliente_id bigint, nome string, cidade string, modificado_em timestamp, operacao string"


def test_a_batch_leaves_the_files_of_other_buckets_alone(spark, scratch):
    store = Replica(spark, Lakehouse(scratch), SPEC, buckets=8)
    store.bootstrap(spark.createDataFrame([(k, "a", "x", None) for k in range(100)], CHANGES.removesuffix(", operacao string")))
    before = stored_files(store)
    assert store.apply(spark.createDataFrame([(7, "b", "x", None, "UPDATE")], CHANGES), "s", 0) == 1
    after = stored_files(store)
    assert {f.split("/")[-2] for f in before ^ after} == {f.split("/")[-2] for f in before - after} and len({f.split("/")[-2] for f in before ^ after}) == 1
    # Even a bucket that loses all its rows is replaced, and another number of buckets in a later run changes nothing.
    again = Replica(spark, Lakehouse(scratch), SPEC, buckets=3)
    assert again.exists() and again.apply(spark.createDataFrame([(k, None, None, None, "DELETE") for k in range(1, 100)], CHANGES), "s", 1) == 8
    assert replica_rows(store) == [(0, "a")] and spark.table(store.name).count() == 1


def test_a_batch_cut_short_between_buckets_is_completed(spark, scratch):
    store = Replica(spark, Lakehouse(scratch), SPEC, buckets=8)
    schema = CHANGES.removesuffix(", operacao string")
    store.bootstrap(spark.createDataFrame([(k, "a", "x", None) for k in range(20)], schema))
    batch = [(k, "b", "x", None, "UPDATE") for k in range(20)] + [(None, "no key", "x", None, "INSERT")]
    some = spark.createDataFrame(batch, CHANGES).where(store._bucket(8).isin("0-of-8", "1-of-8", "2-of-8", "3-of-8", "4-of-8", "5-of-8"))
    done = store.apply(some, "s", 4)  # as if the other buckets had not been replaced yet
    assert 0 < done < 8
    assert store.apply(spark.createDataFrame(batch, CHANGES), "s", 4) == 8 - done
    assert store.apply(spark.createDataFrame(batch, CHANGES), "s", 4) == 0
    assert sorted(r.nome for r in store.read().collect()) == ["b"] * 20 + ["no key"]


def test_nothing_exists_before_the_first_write_has_ended(spark, scratch):
    store = Replica(spark, Lakehouse(scratch), SPEC)
    base(spark, store)
    os.remove(os.path.join(store.path, "_SUCCESS"))
    assert not store.exists()
    base(spark, store)
    assert store.exists() and replica_rows(store) == [(1, "a"), (2, "a")]
