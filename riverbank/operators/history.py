"""Every version of a source table's rows, from a change log in log order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.functions.decoding import change_table
from riverbank.operators.changes import DELETE, INSERT, UPDATE
from riverbank.operators.schema import OPERATION_COLUMN, TableSpec
from riverbank.operators.slot import decode_slot_changes, slot_row_changes, typed_log_changes

TRUNCATE = "TRUNCATE"
#: An UPDATE that changed the key lists the former one first.
FORMER_KEY = r"^table \S+ UPDATE: old-key: "


def version_history(opening: DataFrame, slot: DataFrame, spec: TableSpec) -> DataFrame:
    """Each version of each key with the log positions between which it was valid.

    ``opening`` holds the rows that were current before the log starts; their
    ``valid_from_lsn`` is NULL. INSERT and UPDATE start a version, any later
    change of the key or a TRUNCATE ends it. A redelivered line counts once.
    """
    lines = slot_row_changes(slot).where(change_table("data") == spec.table).dropDuplicates(["lsn_value"])
    changes = typed_log_changes(decode_slot_changes(lines), spec)
    moved = lines.where(F.col("data").rlike(FORMER_KEY)).withColumn("data", F.regexp_replace("data", r"(?s) new-tuple:.*\z", ""))
    left = typed_log_changes(decode_slot_changes(moved), spec).withColumn("starts", F.lit(False))

    op = F.col(OPERATION_COLUMN)
    first = opening.withColumns({OPERATION_COLUMN: F.lit(None).cast("string"), "lsn_value": F.lit(None).cast("bigint"), "starts": F.lit(True)})
    events = changes.where(op.isin(INSERT, UPDATE, DELETE)).withColumn("starts", op != DELETE).unionByName(left).unionByName(first)
    events = events.where(F.col(spec.key).isNotNull())

    # A TRUNCATE ends versions of all keys, so each group of keys gets a copy.
    groups = int(opening.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    part = F.pmod(F.xxhash64(spec.key), F.lit(groups)).cast("int")
    truncates = changes.where(op == TRUNCATE).withColumn("starts", F.lit(False)).withColumn(
        "part", F.explode(F.sequence(F.lit(0), F.lit(groups - 1))))
    rows = events.withColumn("part", part).unionByName(truncates).withColumn("back", -F.coalesce("lsn_value", F.lit(-1)))

    def next_end(window, wanted):
        end = F.struct(F.col("lsn_value").alias("at"), op.alias("by"))
        return F.min(F.when(wanted, end)).over(window.orderBy("back").rangeBetween(Window.unboundedPreceding, -1))

    ended = F.least(next_end(Window.partitionBy("part", spec.key), F.col("lsn_value").isNotNull()),
                    next_end(Window.partitionBy("part"), op == TRUNCATE))
    return rows.withColumn("ended", ended).where("starts").select(
        *spec.replica_columns, F.col("lsn_value").alias("valid_from_lsn"),
        F.col("ended.at").alias("valid_to_lsn"), F.col("ended.by").alias("ended_by"))
