"""Tables and checks built on the replicas: totals per customer, history, storage upkeep, and comparisons with dumps and drains."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.functions.decoding import change_fields, change_table, is_row_change
from riverbank.functions.text import lsn_value, parse_exact_decimal, parse_iso_date, parse_utc_timestamp
from riverbank.operators.dumps import FILE_COLUMN, latest_dump, typed_dump
from riverbank.operators.facts import movement_facts as facts_from_log
from riverbank.operators.history import version_history
from riverbank.operators.schema import TableSpec
from riverbank.plans import cdc
from riverbank.plans.ledger import publish_table, read_landed
from riverbank.session import work_lakehouse


def movement_totals(customers: DataFrame, movements: DataFrame) -> DataFrame:
    """A row per customer id found in either replica; movements without one form a row of their own."""
    people = customers.where(F.col("cliente_id").isNotNull()).groupBy("cliente_id").agg(
        F.max("nome").alias("nome"), F.max("cidade").alias("cidade"), F.lit(True).alias("known"))
    day = parse_iso_date("data_movimento")
    totals = movements.groupBy("cliente_id").agg(
        F.count(F.lit(1)).alias("moved"), F.sum(parse_exact_decimal("valor", 10, 2)).alias("total_valor"),
        F.min(day).alias("first_movement"), F.max(day).alias("last_movement"))
    return people.join(totals, "cliente_id", "full_outer").select(
        "cliente_id", "nome", "cidade", F.coalesce("known", F.lit(False)).alias("registered"),
        F.coalesce("moved", F.lit(0)).cast("bigint").alias("movements"), "total_valor", "first_movement", "last_movement")


def customer_movement_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every customer with number, sum and period of their movements, published as gold.postgres_customer_movements."""
    totals = movement_totals(cdc.customer_replica_from_log(spark, tables_dir), cdc.transaction_replica_from_log(spark, tables_dir))
    return publish_table(totals, "gold", "postgres_customer_movements", "customer-movements")


def customer_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every version of each customer, published as silver.postgres_customer_history."""
    opening = cdc.customer_replica_increment(spark, tables_dir)
    history = version_history(opening, read_landed(spark, tables_dir, cdc.SLOT_TABLE), cdc.CUSTOMERS)
    return publish_table(history, "silver", "postgres_customer_history", "customer-history")


def movement_facts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every logged movement with its customer as they stood then, published as gold.postgres_movement_facts."""
    opening = cdc.customer_replica_increment(spark, tables_dir)
    facts = facts_from_log(opening, read_landed(spark, tables_dir, cdc.SLOT_TABLE), cdc.TRANSACTIONS.table, cdc.CUSTOMERS.table)
    return publish_table(facts, "gold", "postgres_movement_facts", "movement-facts")


def keep_newest_versions(spark: SparkSession, table: str, keep: int) -> None:
    """Drop all but the ``keep`` greatest versions of a managed table that is partitioned by ``version``, with their files."""
    versions = sorted(row.version for row in spark.table(table).select("version").distinct().collect())
    for version in versions[: -max(1, keep)]:
        spark.sql(f"ALTER TABLE {table} DROP PARTITION (version = {version})")


def customer_replica_prune(spark: SparkSession, tables_dir: str, keep: int = 2) -> DataFrame:
    """Merge the landed changes month by month, store the replica after each, keep the newest versions, and return their rows."""
    lakehouse = work_lakehouse(spark, "customer-versions")
    replica = cdc.bootstrap_replica(spark, tables_dir, cdc.CUSTOMERS, lakehouse)
    table = f"{lakehouse.bronze}.customer_versions_{lakehouse.root[-12:]}"  # one of this run's own

    def store(version: int) -> None:
        replica.read().withColumn("version", F.lit(version)).write.mode("append").partitionBy("version").saveAsTable(table)

    store(0)
    changes = cdc.typed_change_rows(spark, tables_dir, cdc.CUSTOMERS).withColumn("month", F.substring(FILE_COLUMN, 1, 5))
    months = [row.month for row in changes.select("month").distinct().orderBy("month").collect()]
    for number, month in enumerate(months, 1):
        replica.apply(changes.where(F.col("month") == month).drop("month"), "months", number)
        store(number)
        keep_newest_versions(spark, table, keep)
    return spark.table(table).select("version", *cdc.CUSTOMERS.replica_columns)


def dump_differences(replica: DataFrame, dumps: DataFrame, changes: DataFrame, spec: TableSpec) -> DataFrame:
    """Keys on which a replica and the newest of ``dumps`` disagree, without those changed since that dump."""
    taken = dumps.select(F.max(FILE_COLUMN)).scalar()
    has_key = F.col(spec.key).isNotNull()
    values = F.max(F.struct(*spec.replica_columns))
    ours = replica.where(has_key).groupBy(spec.key).agg(F.count(F.lit(1)).alias("copies"), values.alias("ours"))
    theirs = typed_dump(latest_dump(dumps), spec).where(has_key).groupBy(spec.key).agg(values.alias("theirs"))
    touched = changes.where(has_key & (F.col(FILE_COLUMN) > taken)).select(spec.key).distinct()
    problem = (
        F.when(F.col("copies") > 1, "doubled").when(F.col("ours").isNull(), "missing").when(F.col("theirs").isNull(), "extra")
        .when(~F.col("ours").eqNullSafe(F.col("theirs")), "different")
    )
    return ours.join(theirs, spec.key, "full_outer").join(touched, spec.key, "left_anti").select(
        F.lit(spec.table.partition(".")[2]).alias("source"), F.col(spec.key).cast("string").alias("key_value"), problem.alias("problem"),
    ).where(F.col("problem").isNotNull() & taken.isNotNull())


def replica_vs_dump_check(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lost, doubled or differing rows of both replicas, by a later full dump."""
    customers, movements = (
        dump_differences(replica(spark, tables_dir), read_landed(spark, tables_dir, later), cdc.typed_change_rows(spark, tables_dir, spec), spec)
        for replica, later, spec in (
            (cdc.customer_replica_increment, "customer_later_dumps", cdc.CUSTOMERS),
            (cdc.transaction_replica_increment, "transaction_later_dumps", cdc.TRANSACTIONS),
        )
    )
    return customers.unionByName(movements)


def drain_report(slot: DataFrame, deliveries: DataFrame) -> DataFrame:
    """What each drain of the log brought: positions, transactions, row changes per table and lag.

    Lines are first reduced to a row per transaction and table, so drains are joined with those and not with lines.
    """
    is_change = is_row_change("data")
    changed_at = parse_utc_timestamp(F.try_element_at(change_fields("data"), F.lit("modificado_em")))
    lines = slot.select(
        "xid", "lsn", lsn_value("lsn").alias("at"), F.sha2("data", 256).alias("line"),
        F.when(is_change, change_table("data")).alias("table_name"), F.when(is_change, changed_at).alias("changed_at"),
    ).distinct()
    position = F.when(F.col("at").isNotNull(), F.struct("at", "lsn"))
    brought = lines.groupBy("xid", "table_name").agg(
        F.count("table_name").alias("changes"), F.min(position).alias("first"), F.max(position).alias("last"), F.min("changed_at").alias("changed_at"))

    ends = [F.min("first").alias("first"), F.max("last").alias("last"), F.min("changed_at").alias("changed_at")]
    per_table = deliveries.select("drain_id", "xid").distinct().join(brought, "xid").groupBy("drain_id", "table_name").agg(
        F.sum("changes").alias("changes"), *ends)
    counted = F.when(F.col("table_name").isNotNull(), F.struct("table_name", "changes"))
    contents = per_table.groupBy("drain_id").agg(F.map_from_entries(F.collect_list(counted)).alias("changes_by_table"), *ends)
    drains = deliveries.groupBy("drain_id").agg(F.min("drained_at").alias("drained_at"), F.count_distinct("xid").alias("transactions"))
    return drains.join(contents, "drain_id", "left").select(
        "drain_id", "drained_at", F.col("first.lsn").alias("first_lsn"), F.col("last.lsn").alias("last_lsn"), "transactions",
        F.coalesce("changes_by_table", F.create_map().cast("map<string,bigint>")).alias("changes_by_table"),
        ((F.unix_micros("drained_at") - F.unix_micros("changed_at")) / 1e6).alias("lag_seconds"))


def slot_lag_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Contents and lag of each drain of the replication slot."""
    return drain_report(read_landed(spark, tables_dir, cdc.SLOT_TABLE), read_landed(spark, tables_dir, "slot_deliveries"))


# DuckDB statements of the same results over the landed tables, for comparison.

CUSTOMER_MOVEMENT_TOTALS_SQL = f"""
WITH c AS (SELECT cliente_id, max(nome) AS nome, max(cidade) AS cidade FROM ({cdc.CUSTOMER_REPLICA_FROM_LOG_SQL}) r
           WHERE cliente_id IS NOT NULL GROUP BY 1),
t AS (SELECT cliente_id, count(*) AS n,
             sum(CASE WHEN regexp_full_match(valor, '[+-]?[0-9]{{1,8}}([.][0-9]{{1,2}})?') THEN CAST(valor AS DECIMAL(10,2)) END) AS total,
             min(TRY_CAST(data_movimento AS DATE)) AS first_movement, max(TRY_CAST(data_movimento AS DATE)) AS last_movement
      FROM ({cdc.TRANSACTION_REPLICA_FROM_LOG_SQL}) r GROUP BY 1)
SELECT coalesce(c.cliente_id, t.cliente_id), nome, cidade, c.cliente_id IS NOT NULL, coalesce(n, 0), total, first_movement, last_movement
FROM c FULL JOIN t ON c.cliente_id = t.cliente_id"""

SLOT_LAG_REPORT_SQL = r"""
WITH lines AS (
  SELECT DISTINCT d.drain_id, s.lsn, s.xid, s.data,
         CAST('0x' || split_part(s.lsn, '/', 1) AS BIGINT) * 4294967296 + CAST('0x' || split_part(s.lsn, '/', 2) AS BIGINT) AS pos
  FROM slot_deliveries d JOIN slot_changes s USING (xid)
), changes AS (
  SELECT drain_id, regexp_extract(data, '^table (\S+): ', 1) AS table_name, count(*) AS n,
         min(TRY_CAST(nullif(regexp_extract(data, '.* modificado_em\[[^\]]+\]:''([^'']*)''', 1, 's'), '') AS TIMESTAMP)) AS changed_at
  FROM lines WHERE starts_with(data, 'table ') GROUP BY 1, 2
), maps AS (
  SELECT drain_id, map_from_entries(list((table_name, n))) AS m, min(changed_at) AS changed_at FROM changes GROUP BY 1
), ends AS (SELECT drain_id, arg_min(lsn, pos) AS first_lsn, arg_max(lsn, pos) AS last_lsn FROM lines GROUP BY 1),
drains AS (SELECT drain_id, min(drained_at) AS drained_at, count(DISTINCT xid) AS transactions FROM slot_deliveries GROUP BY 1)
SELECT drain_id, drained_at, first_lsn, last_lsn, transactions, coalesce(m, map()),
       (epoch_us(drained_at) - epoch_us(changed_at)) / 1e6
FROM drains LEFT JOIN ends USING (drain_id) LEFT JOIN maps USING (drain_id)"""


def _differences_sql(replica: str, later: str, changes: str, key: str, columns: str, source: str) -> str:
    same = ", ".join(f"max({c})" for c in columns.split(", ") if c != key)
    return f"""
SELECT '{source}', CAST(coalesce(r.k, d.k) AS VARCHAR), CASE WHEN n > 1 THEN 'doubled' WHEN r.k IS NULL THEN 'missing' WHEN d.k IS NULL THEN 'extra' ELSE 'different' END
FROM (SELECT {key} AS k, count(*) AS n, row({same}) AS v FROM ({replica}) x WHERE {key} IS NOT NULL GROUP BY 1) r
FULL JOIN (SELECT {key} AS k, row({same}) AS v FROM ({later}) x WHERE {key} IS NOT NULL GROUP BY 1) d ON r.k = d.k
WHERE (n > 1 OR r.k IS NULL OR d.k IS NULL OR r.v IS DISTINCT FROM d.v)
  AND coalesce(r.k, d.k) NOT IN (SELECT {key} FROM ({changes}) x WHERE {key} IS NOT NULL AND file_name > (SELECT max(file_name) FROM {source}_later))"""


REPLICA_VS_DUMP_CHECK_SQL = (
    """WITH clientes_later AS (SELECT * FROM customer_later_dumps WHERE file_name = (SELECT max(file_name) FROM customer_later_dumps)),
movimentos_financeiros_later AS (SELECT * FROM transaction_later_dumps WHERE file_name = (SELECT max(file_name) FROM transaction_later_dumps))"""
    + _differences_sql(cdc.CUSTOMER_REPLICA_INCREMENT_SQL, cdc._typed_customers("clientes_later"), cdc._typed_customers("customer_changes"),
                       "cliente_id", cdc.CUSTOMER_COLUMNS_SQL, "clientes")
    + "\nUNION ALL"
    + _differences_sql(cdc.TRANSACTION_REPLICA_INCREMENT_SQL, cdc._typed_transactions("movimentos_financeiros_later"),
                       cdc._typed_transactions("transaction_changes"), "id", cdc.TRANSACTION_COLUMNS_SQL, "movimentos_financeiros")
)

MOVEMENT_FACTS_SQL = cdc.CUSTOMERS_AND_LOG_CTES + r"""
, lines AS (
  SELECT d.*, TRY_CAST(fields['cliente_id'] AS BIGINT) AS k, TRY_CAST(regexp_extract(s.data, 'UPDATE: old-key: cliente_id\[[^\]]*\]:([^ ]+)', 1) AS BIGINT) AS old_k
  FROM decoded d JOIN (SELECT DISTINCT lsn, xid, data FROM slot_changes) s ON s.lsn = d.lsn AND s.xid = d.xid WHERE table_name = 'financeiro.clientes'
), said AS (
  SELECT lsn_value, CASE operacao WHEN 'INSERT' THEN 0 WHEN 'UPDATE' THEN 1 ELSE 2 END AS r, k, operacao = 'TRUNCATE' AS every,
         CASE WHEN operacao IN ('INSERT', 'UPDATE') THEN fields['nome'] END AS nome, CASE WHEN operacao IN ('INSERT', 'UPDATE') THEN fields['cidade'] END AS cidade FROM lines
  UNION ALL SELECT lsn_value, 2, old_k, false, NULL, NULL FROM lines WHERE old_k IS NOT NULL AND old_k IS DISTINCT FROM k
  UNION ALL SELECT -1, 0, cliente_id, false, max(nome), max(cidade) FROM incremented WHERE cliente_id IS NOT NULL GROUP BY cliente_id
), moved AS (
  SELECT DISTINCT lsn_value, xid, fields['id'] AS id, fields['data_movimento'] AS data_movimento, fields['valor'] AS valor,
         TRY_CAST(fields['cliente_id'] AS BIGINT) AS cliente_id
  FROM decoded WHERE table_name = 'financeiro.movimentos_financeiros' AND operacao = 'INSERT'
), nearest AS (
  SELECT m.*, s.r, s.nome, s.cidade, row_number() OVER (PARTITION BY m.lsn_value, m.xid, m.id, m.data_movimento, m.valor, m.cliente_id
           ORDER BY s.lsn_value DESC NULLS LAST, s.r DESC, s.nome DESC NULLS LAST, s.cidade DESC NULLS LAST) AS nth
  FROM moved m LEFT JOIN said s ON s.lsn_value < m.lsn_value AND (s.k = m.cliente_id OR s.every AND m.cliente_id IS NOT NULL)
)
SELECT lsn_value, xid, id, data_movimento, valor, cliente_id, coalesce(r < 2, false), CASE WHEN r < 2 THEN nome END, CASE WHEN r < 2 THEN cidade END
FROM nearest WHERE nth = 1"""
