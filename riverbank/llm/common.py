"""Helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def shared_folder(spark: SparkSession) -> str:
    """The folder that all executors share: ``spark.checkpoint.dir``, else one in the warehouse."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    return (root or spark.conf.get("spark.sql.warehouse.dir") + "/_shared").rstrip("/")


def persisted(df: DataFrame) -> DataFrame:
    """``df`` computed once and kept in the shared folder, so that a lost executor loses nothing."""
    context = df.sparkSession.sparkContext
    if context.getCheckpointDir() is None:
        context.setCheckpointDir(shared_folder(df.sparkSession))
    return df.checkpoint()


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.element_at(F.transform(F.array(value), body), 1)


def with_key(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``text_hash`` of each row, and the whole row as ``document``, so that no column name can clash."""
    return docs.select("doc_id", F.xxhash64(F.coalesce("text", F.lit(""))).alias("text_hash"), F.struct("*").alias("document"))


def join_on_key(keyed: DataFrame, other: DataFrame, how: str) -> DataFrame:
    """Join rows from ``with_key`` with ``other`` on id and text hash, rows without an id included."""
    other = other.withColumnsRenamed({"doc_id": "other_id", "text_hash": "other_hash"})
    same = F.col("doc_id").eqNullSafe(F.col("other_id")) & (F.col("text_hash") == F.col("other_hash"))
    return keyed.join(other, same, how).drop("other_id", "other_hash")
