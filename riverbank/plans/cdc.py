"""Replication jobs over a folder of landed tables.

Landed inputs (Parquet, all text): ``customer_dumps`` / ``transaction_dumps``
(full dumps tagged by ``file_name``), ``customer_changes`` /
``transaction_changes`` (decoded change rows, one poll file per ``file_name``)
and ``slot_changes`` (the drained replication-slot log).

Replicas are written as versioned tables under a fresh lakehouse root in the
session's shared folder; functions return the replica read back from its table.
"""

from __future__ import annotations

import logging
from importlib import resources

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.catalog import Lakehouse
from riverbank.functions.text import poll_file_time
from riverbank.operators import changes as C
from riverbank.operators import slot as S
from riverbank.operators.dumps import dump_drift, latest_dump, typed_dump
from riverbank.operators.schema import OPERATION_COLUMN, TableSpec, customers_spec, transactions_spec
from riverbank.plans.ledger import read_landed
from riverbank.session import path_exists, work_lakehouse
from riverbank.streaming.files import ANY_AGE, landed_table_path
from riverbank.streaming.replica import Replica, run_stream_into_replica, stream_change_files

log = logging.getLogger(__name__)

CUSTOMERS = customers_spec()
TRANSACTIONS = transactions_spec()
DUMPS = {CUSTOMERS.table: "customer_dumps", TRANSACTIONS.table: "transaction_dumps"}
CHANGES = {CUSTOMERS.table: "customer_changes", TRANSACTIONS.table: "transaction_changes"}
DEFAULT_AS_OF = "2024-04-01 00:00:00"


# ---------------------------------------------------------------- building blocks


def bootstrap_rows(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """Typed rows of the newest dump of a table."""
    return typed_dump(latest_dump(read_landed(spark, tables_dir, DUMPS[spec.table])), spec)


def typed_change_rows(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    """Landed change rows typed as the replica, ``file_name`` kept."""
    return C.typed_changes(read_landed(spark, tables_dir, CHANGES[spec.table]), spec)


def bootstrap_replica(spark: SparkSession, tables_dir: str, spec: TableSpec, lakehouse: Lakehouse) -> Replica:
    """Create or replace the replica table from the newest dump."""
    store = Replica(spark, lakehouse, spec)
    store.bootstrap(bootstrap_rows(spark, tables_dir, spec))
    return store


def increment_replica(spark: SparkSession, tables_dir: str, store: Replica, lakehouse: Lakehouse,
                      max_files_per_trigger: int | None = None) -> int:
    """Stream the landed change files into the replica; every available file, then stop."""
    spec = store.spec
    stream = stream_change_files(spark, landed_table_path(tables_dir, CHANGES[spec.table]), spec,
                                 max_files_per_trigger=max_files_per_trigger)
    return run_stream_into_replica(stream, store, lakehouse.checkpoint(spec.formatted))


def replicate(spark: SparkSession, tables_dir: str, spec: TableSpec, lakehouse: Lakehouse) -> str:
    """Replication entry point: bootstrap when no replica exists, else apply landed changes. Never both."""
    store = Replica(spark, lakehouse, spec)
    if store.exists():
        increment_replica(spark, tables_dir, store, lakehouse)
        return "increment"
    store.bootstrap(bootstrap_rows(spark, tables_dir, spec))
    return "bootstrap"


# ---------------------------------------------------------------- queries


def customer_replica_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer replica created from the newest dump (bronze.postgres_financeiro_clientes)."""
    store = bootstrap_replica(spark, tables_dir, CUSTOMERS, work_lakehouse(spark, "customer-bootstrap"))
    return store.read()


def transaction_replica_bootstrap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions replica created from the newest dump (bronze.postgres_financeiro_movimentos_financeiros)."""
    store = bootstrap_replica(spark, tables_dir, TRANSACTIONS, work_lakehouse(spark, "transaction-bootstrap"))
    return store.read()


def _latest(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    winners = C.latest_per_key(typed_change_rows(spark, tables_dir, spec), spec)
    return winners.select(*spec.replica_columns, OPERATION_COLUMN)


def customer_latest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one customer change per key that a merge of all landed changes applies."""
    return _latest(spark, tables_dir, CUSTOMERS)


def transaction_latest_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The one transaction change per id that a merge of all landed changes applies."""
    return _latest(spark, tables_dir, TRANSACTIONS)


def _increment(spark: SparkSession, tables_dir: str, spec: TableSpec, purpose: str) -> Replica:
    lakehouse = work_lakehouse(spark, purpose)
    store = bootstrap_replica(spark, tables_dir, spec, lakehouse)
    increment_replica(spark, tables_dir, store, lakehouse)
    return store


def customer_replica_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer replica after streaming all landed change files into the bootstrapped replica."""
    return _increment(spark, tables_dir, CUSTOMERS, "customer-increment").read()


def transaction_replica_increment(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions replica after streaming all landed change files; logs its row count."""
    replica = _increment(spark, tables_dir, TRANSACTIONS, "transaction-increment").read()
    log.info("transactions replica rows: %d", replica.count())
    return replica


def customer_replica_insert_updates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer replica where an INSERT for a present key replaces its row (opt-in merge)."""
    base = bootstrap_rows(spark, tables_dir, CUSTOMERS)
    changes = typed_change_rows(spark, tables_dir, CUSTOMERS)
    return C.merge_changes(base, changes, CUSTOMERS, insert_updates=True)


def customer_replica_as_of(spark: SparkSession, tables_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Customer replica as it stood at ``as_of`` (UTC): the dump plus the polls landed by then, as one batch."""
    base = bootstrap_rows(spark, tables_dir, CUSTOMERS)
    changes = typed_change_rows(spark, tables_dir, CUSTOMERS)
    cutoff = F.to_timestamp(F.lit(f"{as_of} +0000"), "yyyy-MM-dd HH:mm:ss xx")
    landed = changes.where(poll_file_time("file_name") <= cutoff)
    return C.merge_changes(base, landed, CUSTOMERS)


def _by_poll(spark: SparkSession, tables_dir: str, spec: TableSpec) -> DataFrame:
    base = bootstrap_rows(spark, tables_dir, spec)
    changes = typed_change_rows(spark, tables_dir, spec)
    return C.merge_changes(base, changes, spec, poll="file_name")


def customer_replica_by_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer replica after applying each landed poll file as its own batch, in arrival order."""
    return _by_poll(spark, tables_dir, CUSTOMERS)


def transaction_replica_by_poll(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions replica after applying each landed poll file as its own batch, in arrival order."""
    return _by_poll(spark, tables_dir, TRANSACTIONS)


def customer_deletes_overridden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer keys whose DELETE loses the ranking to an older-stamped change."""
    return C.deletes_overridden(typed_change_rows(spark, tables_dir, CUSTOMERS), CUSTOMERS, file_col="file_name")


def transaction_deletes_overridden(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transaction ids whose DELETE loses the ranking to an older-stamped change."""
    return C.deletes_overridden(typed_change_rows(spark, tables_dir, TRANSACTIONS), TRANSACTIONS)


def change_timestamp_ties(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Keys whose latest landed changes share one timestamp but differ, in both replicated tables."""
    customers = C.timestamp_ties(typed_change_rows(spark, tables_dir, CUSTOMERS), CUSTOMERS, "clientes")
    transactions = C.timestamp_ties(typed_change_rows(spark, tables_dir, TRANSACTIONS), TRANSACTIONS,
                                    "movimentos_financeiros")
    return customers.unionByName(transactions)


def change_poll_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Landed change rows per source table, poll file and operation, with NULL keys counted."""
    def counts(name: str, source: str, key: str) -> DataFrame:
        return read_landed(spark, tables_dir, name).groupBy(
            F.lit(source).alias("source"), "file_name", OPERATION_COLUMN
        ).agg(F.count(F.lit(1)).alias("changes"), F.count_if(F.col(key).isNull()).alias("null_keys"))

    return counts("customer_changes", "clientes", "cliente_id").unionByName(
        counts("transaction_changes", "movimentos_financeiros", "id"))


def change_landing_lag(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per landed poll file of both tables: changes, how many carry a timestamp, the largest lag and late rows."""
    customers = C.landing_lag(typed_change_rows(spark, tables_dir, CUSTOMERS), CUSTOMERS, "clientes")
    transactions = C.landing_lag(typed_change_rows(spark, tables_dir, TRANSACTIONS), TRANSACTIONS,
                                 "movimentos_financeiros")
    return customers.unionByName(transactions)


def customer_dump_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers added, removed or changed between the two newest dumps."""
    return dump_drift(read_landed(spark, tables_dir, "customer_dumps"), CUSTOMERS,
                      compared=["nome", "cidade"], reported=["nome", "cidade"])


def transaction_dump_drift(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions added, removed or changed between the two newest dumps."""
    return dump_drift(read_landed(spark, tables_dir, "transaction_dumps"), TRANSACTIONS,
                      compared=["data_movimento", "valor", "cliente_id"], reported=["valor"])


def _replicate_twice(spark: SparkSession, tables_dir: str, spec: TableSpec, purpose: str) -> Replica:
    lakehouse = work_lakehouse(spark, purpose)
    first = replicate(spark, tables_dir, spec, lakehouse)
    second = replicate(spark, tables_dir, spec, lakehouse)
    log.info("%s runs: %s, %s", spec.table, first, second)
    return Replica(spark, lakehouse, spec)


def replicate_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer replication entry point run twice: bootstrap, then apply landed changes."""
    return _replicate_twice(spark, tables_dir, CUSTOMERS, "replicate-customers").read()


def replicate_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions replication entry point run twice, then the replica's row count is logged."""
    replica = _replicate_twice(spark, tables_dir, TRANSACTIONS, "replicate-transactions").read()
    log.info("transactions replica rows: %d", replica.count())
    return replica


# ---------------------------------------------------------------- slot log


def slot_row_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row-change lines of the drained slot log with a sortable log position."""
    return S.slot_row_changes(read_landed(spark, tables_dir, "slot_changes"))


def decode_slot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every row-change line decoded into table, operation and column values."""
    return S.decode_slot_changes(slot_row_changes(spark, tables_dir))


def customer_changes_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded customer changes shaped like landed change rows, with their log position."""
    return S.spec_changes_from_log(decode_slot_changes(spark, tables_dir), CUSTOMERS)


def transaction_changes_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decoded transaction changes shaped like landed change rows, with their log position."""
    return S.spec_changes_from_log(decode_slot_changes(spark, tables_dir), TRANSACTIONS)


def slot_duplicate_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Log positions delivered more than once and whether the copies agree."""
    return S.duplicate_lines(read_landed(spark, tables_dir, "slot_changes"))


def slot_incomplete_transactions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Source transactions missing or repeating their BEGIN or COMMIT line."""
    return S.incomplete_transactions(read_landed(spark, tables_dir, "slot_changes"))


def _from_log(spark: SparkSession, tables_dir: str, spec: TableSpec, purpose: str) -> DataFrame:
    store = _increment(spark, tables_dir, spec, purpose)
    changes = S.typed_log_changes(decode_slot_changes(spark, tables_dir), spec,
                                  require_key=spec.table == TRANSACTIONS.table)
    return C.merge_changes(store.read(), changes, spec, position="lsn_value")


def customer_replica_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer replica made fully current: dump, landed change files, then the slot log by log position."""
    return _from_log(spark, tables_dir, CUSTOMERS, "customer-from-log")


def transaction_replica_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Transactions replica made fully current: dump, landed change files, then the slot log."""
    return _from_log(spark, tables_dir, TRANSACTIONS, "transaction-from-log")


# ---------------------------------------------------------------- streams and landing over the slot log


SLOT_TABLE = "slot_changes"
CHANGE_COLUMNS = ["cliente_id", "nome", "cidade", "id", "data_movimento", "valor", "modificado_em"]


def stream_slot_decode(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Decode the slot log as a stream into an append-only sink, each line once; returns the sink."""
    from riverbank.streaming.slot_stream import read_slot_stream
    from riverbank.streaming.slot_stream import stream_slot_decode as decode_stream

    lakehouse = work_lakehouse(spark, "slot-decode")
    stream = read_slot_stream(spark, landed_table_path(tables_dir, SLOT_TABLE))
    return decode_stream(stream, lakehouse.raw("postgres", "slot_decoded"), lakehouse.checkpoint("slot_decoded"))


def stream_replica_from_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Both replicas kept current from the slot log as a stream; returns the customer replica."""
    from riverbank.streaming.slot_stream import read_slot_stream, stream_log_into_replicas

    lakehouse = work_lakehouse(spark, "replicas-from-log")
    stores = []
    for spec in (CUSTOMERS, TRANSACTIONS):
        store = bootstrap_replica(spark, tables_dir, spec, lakehouse)
        increment_replica(spark, tables_dir, store, lakehouse)
        stores.append((store, spec.table == TRANSACTIONS.table))
    stream = read_slot_stream(spark, landed_table_path(tables_dir, SLOT_TABLE))
    stream_log_into_replicas(stream, stores, lakehouse.checkpoint("slot_replicas"))
    return stores[0][0].read()


def land_slot_drain(drain: DataFrame, lakehouse: Lakehouse, drain_id: str | None = None) -> DataFrame:
    """Land one drain of the slot: persist the drained lines, decode, append each table's rows to raw cdc/<table>/.

    The drained lines are written first, so the caller can acknowledge the
    drain (advance the slot) only after this returns. Each table gets one
    all-text file set per drain under ``drain_id=<id>``; a table without changes
    gets nothing. A drain that has landed under its id is left as it is, so a job
    can be repeated after any failure. Returns the landed rows read back, in the
    common change columns.
    """
    from riverbank.sinks.raw import land_once, new_load_id

    spark = drain.sparkSession
    drain_id = drain_id or new_load_id()
    persisted_path = land_once(drain.select("lsn", "xid", "data"), f"{lakehouse.raw('postgres', 'slot')}/drain_id={drain_id}")
    persisted = spark.read.parquet(persisted_path).select("lsn", "xid", "data")
    decoded = S.decode_slot_changes(S.slot_row_changes(persisted)).persist()
    try:
        # Tables and their columns are bounded by the source schema: collect them.
        layout = (
            decoded.select("table_name", F.explode_outer(F.map_keys("fields")).alias("column"))
            .groupBy("table_name").agg(F.array_sort(F.collect_set("column")).alias("columns")).collect()
        )
        landed = []
        for row in layout:
            table, cols = row["table_name"], row["columns"]
            rows = decoded.where(F.col("table_name").eqNullSafe(table)).select(
                *[F.try_element_at("fields", F.lit(c)).alias(c) for c in cols],
                F.col(OPERATION_COLUMN), F.col("lsn_value").cast("string").alias("lsn_value"))
            path = land_once(rows.hint("rebalance"), f"{lakehouse.raw('postgres', 'cdc', table or 'unnamed')}/drain_id={drain_id}")
            back = spark.read.parquet(path)
            landed.append(back.select(
                F.lit(table).alias("table_name"), F.col(OPERATION_COLUMN),
                F.col("lsn_value").cast("bigint").alias("lsn_value"),
                *[(F.col(c) if c in back.columns else F.lit(None).cast("string")).alias(c) for c in CHANGE_COLUMNS]))
    finally:
        decoded.unpersist()
    if not landed:
        return spark.createDataFrame([], "table_name string, operacao string, lsn_value bigint, "
                                         + ", ".join(f"{c} string" for c in CHANGE_COLUMNS))
    out = landed[0]
    for more in landed[1:]:
        out = out.unionByName(more)
    return out


def cdc_poll_land(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land the drained slot log as per-table raw change files and read back what landed."""
    out = land_slot_drain(read_landed(spark, tables_dir, SLOT_TABLE), work_lakehouse(spark, "cdc-poll-land"))
    keep = {CUSTOMERS.table: ["cliente_id", "nome", "cidade", "modificado_em"],
            TRANSACTIONS.table: ["id", "data_movimento", "valor", "cliente_id", "modificado_em"]}
    cols = []
    for c in CHANGE_COLUMNS:
        tables = [t for t, names in keep.items() if c in names]
        cols.append(F.when(F.col("table_name").isin(*tables), F.col(c)).alias(c))
    return out.select("table_name", OPERATION_COLUMN, "lsn_value", *cols)


# ---------------------------------------------------------------- DuckDB restatements
# Each statement restates one query over the landed tables, written
# independently of the Spark code, for comparing results in tests.

_MARKER = "{v} IN ('None', 'nan', 'NaT')"
_LONG = (r"CASE WHEN {v} IS NULL OR {v} IN ('None', 'nan', 'NaT') OR NOT regexp_full_match({v}, '[+-]?[0-9]+(\.0+)?') "
         r"THEN NULL ELSE TRY_CAST(regexp_extract({v}, '^[+-]?[0-9]+') AS BIGINT) END")
_TS = (r"CASE WHEN regexp_full_match({v}, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}} [0-9]{{2}}:[0-9]{{2}}:[0-9]{{2}}(\.[0-9]{{1,6}})?') "
       r"THEN TRY_CAST({v} AS TIMESTAMP) END")
_TEXT = "CASE WHEN {v} IN ('None', 'nan', 'NaT') THEN NULL ELSE {v} END"


def _typed_customers(source: str) -> str:
    return (f"SELECT {_LONG.format(v='cliente_id')} AS cliente_id, {_TEXT.format(v='nome')} AS nome, "
            f"{_TEXT.format(v='cidade')} AS cidade, {_TS.format(v='modificado_em')} AS modificado_em"
            f"{', operacao, file_name' if 'changes' in source else ''} FROM {source}")


def _typed_transactions(source: str) -> str:
    return (f"SELECT {_TEXT.format(v='id')} AS id, {_TEXT.format(v='data_movimento')} AS data_movimento, "
            f"{_TEXT.format(v='valor')} AS valor, {_LONG.format(v='cliente_id')} AS cliente_id, "
            f"{_TS.format(v='modificado_em')} AS modificado_em"
            f"{', operacao, file_name' if 'changes' in source else ''} FROM {source}")


_OP_RANK = "CASE operacao WHEN 'DELETE' THEN 3 WHEN 'UPDATE' THEN 2 WHEN 'INSERT' THEN 1 ELSE 0 END"
_CUSTOMER_ORDER = f"modificado_em DESC NULLS LAST, {_OP_RANK} DESC, nome DESC NULLS LAST, cidade DESC NULLS LAST, operacao DESC NULLS LAST"
_TRANSACTION_ORDER = (f"modificado_em DESC NULLS LAST, {_OP_RANK} DESC, data_movimento DESC NULLS LAST, "
                      "valor DESC NULLS LAST, cliente_id DESC NULLS LAST, operacao DESC NULLS LAST")

_CUSTOMER_CTES = f"""
WITH dump AS (
  SELECT * FROM customer_dumps WHERE file_name = (SELECT max(file_name) FROM customer_dumps)
), base AS ({_typed_customers('dump')}
), changes AS ({_typed_customers('customer_changes')}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY {_CUSTOMER_ORDER}) AS rn FROM changes
), winners AS (SELECT cliente_id, nome, cidade, modificado_em, operacao FROM ranked WHERE rn = 1)"""

_TRANSACTION_CTES = f"""
WITH dump AS (
  SELECT * FROM transaction_dumps WHERE file_name = (SELECT max(file_name) FROM transaction_dumps)
), base AS ({_typed_transactions('dump')}
), changes AS ({_typed_transactions('transaction_changes')}
), ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY {_TRANSACTION_ORDER}) AS rn FROM changes
), winners AS (SELECT id, data_movimento, valor, cliente_id, modificado_em, operacao FROM ranked WHERE rn = 1)"""


def _merge(key: str, cols: str, replaces: str, base: str = "base", winners: str = "winners") -> str:
    """Replica rows after merging one winner per key into ``base`` (single batch)."""
    w_cols = ", ".join(f"w.{c.strip()}" for c in cols.split(","))
    t_cols = ", ".join(f"t.{c.strip()}" for c in cols.split(","))
    return f"""
SELECT {t_cols} FROM {base} t LEFT JOIN {winners} w ON t.{key} = w.{key}
WHERE w.{key} IS NULL OR w.operacao NOT IN ('DELETE', {replaces})
UNION ALL
SELECT {w_cols} FROM {base} t JOIN {winners} w ON t.{key} = w.{key} WHERE w.operacao IN ({replaces})
UNION ALL
SELECT {w_cols} FROM {winners} w WHERE w.operacao IN ('INSERT', 'UPDATE')
  AND (w.{key} IS NULL OR w.{key} NOT IN (SELECT {key} FROM {base} WHERE {key} IS NOT NULL))"""


CUSTOMER_COLUMNS_SQL = "cliente_id, nome, cidade, modificado_em"
TRANSACTION_COLUMNS_SQL = "id, data_movimento, valor, cliente_id, modificado_em"

CUSTOMER_REPLICA_BOOTSTRAP_SQL = _CUSTOMER_CTES + f"\nSELECT {CUSTOMER_COLUMNS_SQL} FROM base"
TRANSACTION_REPLICA_BOOTSTRAP_SQL = _TRANSACTION_CTES + f"\nSELECT {TRANSACTION_COLUMNS_SQL} FROM base"
CUSTOMER_LATEST_CHANGES_SQL = _CUSTOMER_CTES + "\nSELECT * FROM winners"
TRANSACTION_LATEST_CHANGES_SQL = _TRANSACTION_CTES + "\nSELECT * FROM winners"
CUSTOMER_REPLICA_INCREMENT_SQL = _CUSTOMER_CTES + _merge("cliente_id", CUSTOMER_COLUMNS_SQL, "'UPDATE'")
TRANSACTION_REPLICA_INCREMENT_SQL = _TRANSACTION_CTES + _merge("id", TRANSACTION_COLUMNS_SQL, "'UPDATE'")
CUSTOMER_REPLICA_INSERT_UPDATES_SQL = _CUSTOMER_CTES + _merge("cliente_id", CUSTOMER_COLUMNS_SQL, "'UPDATE', 'INSERT'")
CUSTOMER_REPLICA_AS_OF_SQL = _CUSTOMER_CTES.replace(
    f"changes AS ({_typed_customers('customer_changes')}",
    f"changes AS ({_typed_customers('customer_changes')} WHERE left(file_name, 24) <= '24-04-01-00-00-00-000000'",
) + _merge("cliente_id", CUSTOMER_COLUMNS_SQL, "'UPDATE'")

CUSTOMER_DELETES_OVERRIDDEN_SQL = _CUSTOMER_CTES + """
, per_key AS (
  SELECT cliente_id, count(*) FILTER (WHERE operacao = 'DELETE') AS deletes,
         max(file_name) FILTER (WHERE operacao = 'DELETE') AS del_file,
         max(file_name) FILTER (WHERE operacao <> 'DELETE') AS other_file
  FROM changes WHERE cliente_id IS NOT NULL GROUP BY cliente_id
)
SELECT p.cliente_id, w.operacao AS winner_operacao, w.modificado_em AS winner_modificado_em, p.deletes,
       coalesce(p.del_file > p.other_file, false) AS delete_in_later_poll
FROM per_key p JOIN winners w ON p.cliente_id = w.cliente_id
WHERE p.deletes > 0 AND w.operacao <> 'DELETE'"""

TRANSACTION_DELETES_OVERRIDDEN_SQL = _TRANSACTION_CTES + """
, per_key AS (
  SELECT id, count(*) FILTER (WHERE operacao = 'DELETE') AS deletes FROM changes WHERE id IS NOT NULL GROUP BY id
)
SELECT p.id, w.operacao AS winner_operacao, w.modificado_em AS winner_modificado_em, p.deletes
FROM per_key p JOIN winners w ON p.id = w.id WHERE p.deletes > 0 AND w.operacao <> 'DELETE'"""

CHANGE_TIMESTAMP_TIES_SQL = f"""
WITH c AS ({_typed_customers('customer_changes')}),
t AS ({_typed_transactions('transaction_changes')}),
c_rows AS (SELECT DISTINCT cliente_id, nome, cidade, modificado_em, operacao FROM c
           WHERE cliente_id IS NOT NULL AND modificado_em IS NOT NULL),
t_rows AS (SELECT DISTINCT id, data_movimento, valor, cliente_id, modificado_em, operacao FROM t
           WHERE id IS NOT NULL AND modificado_em IS NOT NULL),
c_top AS (SELECT * FROM c_rows WHERE (cliente_id, modificado_em) IN
          (SELECT (cliente_id, max(modificado_em)) FROM c_rows GROUP BY cliente_id)),
t_top AS (SELECT * FROM t_rows WHERE (id, modificado_em) IN
          (SELECT (id, max(modificado_em)) FROM t_rows GROUP BY id))
SELECT 'clientes' AS source, CAST(cliente_id AS VARCHAR) AS key_value, modificado_em, count(*) AS tied,
       list_sort(list(DISTINCT operacao)) AS operations
FROM c_top GROUP BY cliente_id, modificado_em HAVING count(*) >= 2
UNION ALL
SELECT 'movimentos_financeiros', id, modificado_em, count(*), list_sort(list(DISTINCT operacao))
FROM t_top GROUP BY id, modificado_em HAVING count(*) >= 2"""

CHANGE_POLL_COUNTS_SQL = """
SELECT 'clientes' AS source, file_name, operacao, count(*) AS changes, count(*) FILTER (WHERE cliente_id IS NULL) AS null_keys
FROM customer_changes GROUP BY file_name, operacao
UNION ALL
SELECT 'movimentos_financeiros', file_name, operacao, count(*), count(*) FILTER (WHERE id IS NULL)
FROM transaction_changes GROUP BY file_name, operacao"""


def _drift(table: str, typed, key: str, compared: list[str], reported: list[str]) -> str:
    cols = sorted(set(compared) | set(reported))
    agg = ", ".join(f"max({c}) AS {c}" for c in cols)
    differs = " OR ".join(f"o.{c} IS DISTINCT FROM n.{c}" for c in compared)
    out = ", ".join(f"o.{c} AS old_{c}, n.{c} AS new_{c}" for c in reported)
    return f"""
WITH newest AS (SELECT max(file_name) AS f FROM {table}),
older AS (SELECT max(file_name) AS f FROM {table} WHERE file_name < (SELECT f FROM newest)),
o_rows AS ({typed(f'(SELECT * FROM {table} WHERE file_name = (SELECT f FROM older))')}),
n_rows AS ({typed(f'(SELECT * FROM {table} WHERE file_name = (SELECT f FROM newest))')}),
o AS (SELECT {key}, {agg} FROM o_rows GROUP BY {key}),
n AS (SELECT {key}, {agg} FROM n_rows GROUP BY {key})
SELECT * FROM (
  SELECT coalesce(o.{key}, n.{key}) AS {key},
         CASE WHEN o.{key} IS NULL AND NOT EXISTS (SELECT 1 FROM o o2 WHERE o2.{key} IS NOT DISTINCT FROM n.{key}) THEN 'added'
              WHEN n.{key} IS NULL AND NOT EXISTS (SELECT 1 FROM n n2 WHERE n2.{key} IS NOT DISTINCT FROM o.{key}) THEN 'removed'
              WHEN {differs} THEN 'changed' END AS change, {out}
  FROM o FULL OUTER JOIN n ON o.{key} IS NOT DISTINCT FROM n.{key}
) WHERE change IS NOT NULL AND (SELECT f FROM older) IS NOT NULL"""


CUSTOMER_DUMP_DRIFT_SQL = _drift("customer_dumps", _typed_customers, "cliente_id", ["nome", "cidade"],
                                 ["nome", "cidade"])
TRANSACTION_DUMP_DRIFT_SQL = _drift("transaction_dumps", _typed_transactions, "id",
                                    ["data_movimento", "valor", "cliente_id"], ["valor"])

SLOT_ROW_CHANGES_SQL = """
SELECT lsn, CAST(('0x' || split_part(lsn, '/', 1)) AS BIGINT) * 4294967296
            + CAST(('0x' || split_part(lsn, '/', 2)) AS BIGINT) AS lsn_value, xid, data
FROM slot_changes WHERE starts_with(data, 'table ')"""

SLOT_DUPLICATE_LINES_SQL = """
SELECT lsn, count(*) AS copies, count(DISTINCT (xid, data)) = 1 AS identical, min(xid) AS xid
FROM slot_changes GROUP BY lsn HAVING count(*) >= 2"""

SLOT_INCOMPLETE_TRANSACTIONS_SQL = """
WITH d AS (SELECT DISTINCT lsn, xid, data FROM slot_changes)
SELECT xid, count(*) FILTER (WHERE regexp_full_match(data, 'BEGIN [0-9]+')) AS begins,
       count(*) FILTER (WHERE regexp_full_match(data, 'COMMIT [0-9]+')) AS commits,
       count(*) FILTER (WHERE starts_with(data, 'table ')) AS changes
FROM d GROUP BY xid
HAVING count(*) FILTER (WHERE regexp_full_match(data, 'BEGIN [0-9]+')) <> 1
    OR count(*) FILTER (WHERE regexp_full_match(data, 'COMMIT [0-9]+')) <> 1"""

CHANGE_LANDING_LAG_SQL = f"""
WITH c AS ({_typed_customers('customer_changes')}),
t AS ({_typed_transactions('transaction_changes')}),
u AS (SELECT 'clientes' AS source, file_name, modificado_em FROM c
      UNION ALL SELECT 'movimentos_financeiros', file_name, modificado_em FROM t),
l AS (SELECT source, file_name,
             date_diff('microsecond', modificado_em, try_strptime('20' || left(file_name, 24), '%Y-%m-%d-%H-%M-%S-%f'))
             / 1e6 AS lag FROM u)
SELECT source, file_name, count(*) AS changes, count(lag) AS stamped, max(lag) AS max_lag_seconds,
       count(*) FILTER (WHERE lag > 600) AS late
FROM l GROUP BY source, file_name"""

# Decoded slot-log rows as DuckDB common table expressions (kept in a .sql file for its quoting).
_DECODED_CTE = resources.files("riverbank.plans").joinpath("decoded_slot_changes.sql").read_text(encoding="utf-8")
_DECODED_CTE = "\n".join(line for line in _DECODED_CTE.splitlines() if not line.startswith("--"))

DECODE_SLOT_CHANGES_SQL = "WITH " + _DECODED_CTE + "\nSELECT * FROM decoded"
CUSTOMER_CHANGES_FROM_LOG_SQL = "WITH " + _DECODED_CTE + "\nSELECT * FROM log_customers"
TRANSACTION_CHANGES_FROM_LOG_SQL = "WITH " + _DECODED_CTE + "\nSELECT * FROM log_transactions"
CDC_POLL_LAND_SQL = "WITH " + _DECODED_CTE + """
SELECT 'financeiro.clientes' AS table_name, operacao, lsn_value, cliente_id, nome, cidade,
       NULL AS id, NULL AS data_movimento, NULL AS valor, modificado_em FROM log_customers
UNION ALL
SELECT 'financeiro.movimentos_financeiros', operacao, lsn_value, cliente_id, NULL, NULL, id, data_movimento, valor,
       modificado_em FROM log_transactions"""

_LONG_RAW = (r"CASE WHEN regexp_full_match({v}, '[+-]?[0-9]+(\.0+)?') "
             r"THEN TRY_CAST(regexp_extract({v}, '^[+-]?[0-9]+') AS BIGINT) END")

CUSTOMERS_AND_LOG_CTES = _CUSTOMER_CTES + f"""
, incremented AS ({_merge("cliente_id", CUSTOMER_COLUMNS_SQL, "'UPDATE'")}
), {_DECODED_CTE}"""

CUSTOMER_REPLICA_FROM_LOG_SQL = CUSTOMERS_AND_LOG_CTES + f"""
, log_typed AS (
  SELECT {_LONG_RAW.format(v='cliente_id')} AS cliente_id, nome, cidade, {_TS.format(v='modificado_em')} AS modificado_em,
         operacao, lsn_value FROM log_customers
), log_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY cliente_id ORDER BY lsn_value DESC, {_CUSTOMER_ORDER}) AS rn FROM log_typed
), log_winners AS (SELECT cliente_id, nome, cidade, modificado_em, operacao FROM log_ranked WHERE rn = 1)
{_merge("cliente_id", CUSTOMER_COLUMNS_SQL, "'UPDATE'", base="incremented", winners="log_winners")}"""

TRANSACTION_REPLICA_FROM_LOG_SQL = _TRANSACTION_CTES + f"""
, incremented AS ({_merge("id", TRANSACTION_COLUMNS_SQL, "'UPDATE'")}
), {_DECODED_CTE}
, log_typed AS (
  SELECT id, data_movimento, valor, {_LONG_RAW.format(v='cliente_id')} AS cliente_id,
         {_TS.format(v='modificado_em')} AS modificado_em, operacao, lsn_value
  FROM log_transactions WHERE id IS NOT NULL
), log_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY id ORDER BY lsn_value DESC, {_TRANSACTION_ORDER}) AS rn FROM log_typed
), log_winners AS (SELECT id, data_movimento, valor, cliente_id, modificado_em, operacao FROM log_ranked WHERE rn = 1)
{_merge("id", TRANSACTION_COLUMNS_SQL, "'UPDATE'", base="incremented", winners="log_winners")}"""


def _by_poll_sql(ctes: str, key: str, cols: list[str], order: str, types: dict[str, str]) -> str:
    """Polls applied one after another per key, written as a recursive walk over each key's polls."""
    values = [c for c in cols if c != key]
    taken = "(w.operacao = 'INSERT' AND s.n = 0) OR w.operacao = 'UPDATE'"
    carry = ",\n    ".join(f"CASE WHEN {taken} THEN w.{c} ELSE s.{c} END" for c in values)
    nulls = ", ".join(f"CAST(NULL AS {types.get(c, 'VARCHAR')}) AS {c}" for c in values)
    col_list = ", ".join(cols)
    return ctes.replace("WITH dump AS", "WITH RECURSIVE dump AS", 1) + f"""
, poll_ranked AS (
  SELECT *, row_number() OVER (PARTITION BY {key}, file_name ORDER BY {order}) AS prn FROM changes
), poll_winners AS (
  SELECT *, dense_rank() OVER (PARTITION BY {key} ORDER BY file_name) AS step FROM poll_ranked WHERE prn = 1
), base_keys AS (
  SELECT {key}, count(*) AS n FROM base WHERE {key} IS NOT NULL GROUP BY {key}
), all_keys AS (
  SELECT {key} FROM base_keys UNION SELECT {key} FROM poll_winners WHERE {key} IS NOT NULL
), state AS (
  SELECT k.{key}, 0 AS step, coalesce(b.n, 0) AS n, false AS changed, {nulls}
  FROM all_keys k LEFT JOIN base_keys b ON b.{key} = k.{key}
  UNION ALL
  SELECT s.{key}, s.step + 1,
    CASE WHEN w.operacao = 'DELETE' THEN 0 WHEN w.operacao = 'INSERT' AND s.n = 0 THEN 1
         WHEN w.operacao = 'UPDATE' THEN greatest(s.n, 1) ELSE s.n END,
    s.changed OR w.operacao = 'DELETE' OR {taken},
    {carry}
  FROM state s JOIN poll_winners w ON w.{key} = s.{key} AND w.step = s.step + 1
), final AS (
  SELECT * FROM state QUALIFY row_number() OVER (PARTITION BY {key} ORDER BY step DESC) = 1
)
SELECT b.* FROM (SELECT {col_list} FROM base) b LEFT JOIN final f ON b.{key} = f.{key}
WHERE b.{key} IS NULL OR NOT f.changed
UNION ALL
SELECT {col_list} FROM (SELECT *, unnest(range(n)) AS copy FROM final WHERE changed AND n > 0)
UNION ALL
SELECT {col_list} FROM poll_winners WHERE {key} IS NULL AND operacao IN ('INSERT', 'UPDATE')"""


CUSTOMER_REPLICA_BY_POLL_SQL = _by_poll_sql(_CUSTOMER_CTES, "cliente_id", CUSTOMER_COLUMNS_SQL.split(", "),
                                            _CUSTOMER_ORDER, {"modificado_em": "TIMESTAMP"})
TRANSACTION_REPLICA_BY_POLL_SQL = _by_poll_sql(_TRANSACTION_CTES, "id", TRANSACTION_COLUMNS_SQL.split(", "),
                                               _TRANSACTION_ORDER, {"cliente_id": "BIGINT", "modificado_em": "TIMESTAMP"})


def _restart_sql(ctes: str, key: str, cols: str, order: str, changes_table: str) -> str:
    """Two batches split at the lower median poll file: everything up to it, then the rest."""
    return ctes + f"""
, median AS (SELECT quantile_disc(f, 0.5) AS m FROM (SELECT DISTINCT file_name AS f FROM {changes_table}))
, wave_ranked AS (
  SELECT *, file_name <= (SELECT m FROM median) AS first_wave,
         row_number() OVER (PARTITION BY {key}, file_name <= (SELECT m FROM median) ORDER BY {order}) AS wrn
  FROM changes
), w1 AS (SELECT * FROM wave_ranked WHERE wrn = 1 AND first_wave)
, w2 AS (SELECT * FROM wave_ranked WHERE wrn = 1 AND NOT first_wave)
, after_first AS ({_merge(key, cols, "'UPDATE'", base="base", winners="w1")})
{_merge(key, cols, "'UPDATE'", base="after_first", winners="w2")}"""


CUSTOMER_REPLICA_RESTART_SQL = _restart_sql(_CUSTOMER_CTES, "cliente_id", CUSTOMER_COLUMNS_SQL, _CUSTOMER_ORDER,
                                            "customer_changes")
TRANSACTION_REPLICA_RESTART_SQL = _restart_sql(_TRANSACTION_CTES, "id", TRANSACTION_COLUMNS_SQL, _TRANSACTION_ORDER,
                                               "transaction_changes")

JSON_CHANGE_SPOOL_SQL = "WITH " + _DECODED_CTE + """
SELECT DISTINCT CAST(lsn_value AS VARCHAR) || '.json' AS file_name,
       CASE WHEN lsn_value % 97 = 0 THEN 'rejected' ELSE 'ok' END AS status,
       CASE WHEN lsn_value % 97 = 0 THEN NULL ELSE map_concat(fields, MAP {'operacao': operacao}) END AS fields
FROM decoded"""


# ---------------------------------------------------------------- replication from the raw zone


def replicate_from_raw(spark: SparkSession, lakehouse: Lakehouse, spec: TableSpec, dataset: str = "postgres",
                       max_files_per_trigger: int | None = None) -> str:
    """Replicate one table from the raw zone: bootstrap from the newest dump, else apply new change files.

    Dumps come from ``sources.jdbc.extract_jdbc_snapshot`` under
    ``raw/<dataset>/full_load/<table>``; change files from ``land_slot_drain``
    under ``raw/<dataset>/cdc/<table>``, all text with their log position, so
    each key's winner is its latest change in log order. Returns which run it was.
    """
    from pyspark.sql import types as T

    from riverbank.sources.snapshots import scan_snapshot

    store = Replica(spark, lakehouse, spec)
    if not store.exists():
        store.bootstrap(scan_snapshot(spark, lakehouse.raw(dataset, "full_load", spec.table), spec))
        return "bootstrap"
    schema = T.StructType(spec.text_schema.fields + [T.StructField("lsn_value", T.StringType())])
    changes = lakehouse.raw(dataset, "cdc", spec.table)
    if not path_exists(spark, changes):
        return "increment"  # no change has landed yet
    reader = spark.readStream.format("parquet").schema(schema).option("recursiveFileLookup", "true").options(**ANY_AGE)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    stream = reader.load(changes)

    def with_position(batch: DataFrame) -> DataFrame:
        return batch.withColumn("lsn_value", F.col("lsn_value").try_cast("bigint"))

    run_stream_into_replica(stream, store, lakehouse.checkpoint(dataset, spec.formatted), transform=with_position,
                            position="lsn_value", markers=())
    return "increment"
