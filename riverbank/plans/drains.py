"""Landing the drains of a replication slot, each log line once.

A drain that was not acknowledged in time is delivered again, so later drains repeat
lines of earlier ones. Drained lines are stored first, after which a drain can be
acknowledged. Then row changes go to their tables' change files, without those that
have landed before.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.catalog import Lakehouse
from riverbank.functions.decoding import decoded_change, is_row_change
from riverbank.functions.text import lsn_value
from riverbank.operators.schema import OPERATION_COLUMN
from riverbank.plans import cdc
from riverbank.plans.ledger import read_landed
from riverbank.session import ensure_checkpoint_dir, path_exists, work_lakehouse
from riverbank.sinks.raw import new_load_id, sink_text_table

#: What change files hold besides their table's columns: the drain, where a line stood, what tells it from others, and its values by name.
LINE_COLUMNS = "operacao string, lsn_value string, _drain string, _xid string, _line string, _fields string"


def _landed(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.schema(LINE_COLUMNS).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], LINE_COLUMNS)


def land_drains(drained: DataFrame, lakehouse: Lakehouse) -> dict[str, str]:
    """Land a backlog of drains (``drain_id, lsn, xid, data``) under ``raw/postgres``; returns the folder of each table in it.

    ``slot/load_id=<id>`` gets all lines as drained, after which the drains can be acknowledged. ``cdc/<table>`` gets the
    table's new row changes, all text: its columns, the operation and the log position, and columns with a leading
    underscore that tell lines apart. Lines equal in position, transaction and text are copies of one, which lands with
    the first drain that delivers it. Nothing is written for a table without new lines.

    Only lines that have not landed yet are added, whichever run or drain they landed with. So a drain that was cut
    short, even while its files were being committed, is completed by the next run that gets its lines. What has landed
    is searched only from the backlog's first log position on.
    """
    spark = drained.sparkSession
    ensure_checkpoint_dir(spark)
    load = f"{lakehouse.raw('postgres', 'slot')}/load_id={new_load_id()}"
    drained.select("drain_id", "lsn", "xid", "data").write.parquet(load)

    changes = spark.read.parquet(load).where(is_row_change("data"))
    lines = changes.groupBy("lsn", "xid", "data").agg(F.min("drain_id").cast("string").alias("_drain")).select(
        F.inline(F.array(decoded_change("data"))),
        lsn_value("lsn").cast("string").alias("lsn_value"), "_drain", F.col("xid").cast("string").alias("_xid"), F.sha2("data", 256).alias("_line"),
    ).checkpoint()
    # Tables and their columns are bounded by the source's schema.
    names = F.array_sort(F.array_distinct(F.flatten(F.collect_set(F.map_keys("fields")))))
    layout = lines.groupBy("table_name").agg(F.min(F.col("lsn_value").cast("bigint")).alias("since"), names.alias("names")).collect()
    folders = {}
    for table, since, names in layout:
        path = folders[table] = lakehouse.raw("postgres", "cdc", table or "unnamed")
        identity = ["lsn_value", "_xid", "_line"]
        landed = _landed(spark, path).where(F.col("lsn_value").cast("bigint") >= since).select(*identity)
        new = lines.where(F.col("table_name").eqNullSafe(table)).join(landed, identity, "left_anti").select(
            *[F.try_element_at("fields", F.lit(name)).alias(name) for name in names], OPERATION_COLUMN, "lsn_value", "_drain", "_xid", "_line",
            F.to_json("fields", {"ignoreNullFields": "false"}).alias("_fields")).checkpoint()
        if not new.isEmpty():
            sink_text_table(new, path)
    return folders


def landed_changes(spark: SparkSession, folders: dict[str, str]) -> DataFrame:
    """``drain_id, xid, lsn_value, table_name, operacao, fields`` of every line landed in the folders of some tables."""
    tables = [_landed(spark, path).withColumn("table_name", F.lit(table).cast("string")) for table, path in folders.items()]
    rows = reduce(DataFrame.unionByName, tables) if tables else spark.createDataFrame([], LINE_COLUMNS).withColumn("table_name", F.lit(None).cast("string"))
    return rows.select(
        F.col("_drain").cast("bigint").alias("drain_id"), F.col("_xid").cast("bigint").alias("xid"), F.col("lsn_value").cast("bigint").alias("lsn_value"), "table_name", OPERATION_COLUMN,
        F.from_json("_fields", "map<string,string>").alias("fields"))


def land_slot_drains(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land every drain of the replication slot and read back what landed."""
    deliveries = read_landed(spark, tables_dir, "slot_deliveries").select("drain_id", "xid").distinct()
    drained = read_landed(spark, tables_dir, cdc.SLOT_TABLE).join(deliveries, "xid")
    return landed_changes(spark, land_drains(drained, work_lakehouse(spark, "slot-drains")))


# DuckDB statement of the same result over the landed tables, for comparison.

LAND_SLOT_DRAINS_SQL = f"""
WITH first_drains AS (SELECT xid, min(drain_id) AS drain_id FROM slot_deliveries GROUP BY 1)
SELECT drain_id, xid, lsn_value, table_name, operacao, fields
FROM ({cdc.DECODE_SLOT_CHANGES_SQL.replace("FROM slot_changes", "FROM (SELECT DISTINCT lsn, xid, data FROM slot_changes)")}) JOIN first_drains USING (xid)"""
