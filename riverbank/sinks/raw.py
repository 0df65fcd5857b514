"""Raw-zone writers: landed pages and per-table change files.

Writes append under a dataset prefix and are keyed by a load (or drain) id
partition, so a later run never overwrites an earlier one and readers can
pick one load. Paths are normalised: no doubled slashes.
"""

from __future__ import annotations

from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riverbank.catalog import normalise_path
from riverbank.session import path_exists


def new_load_id(now: datetime | None = None) -> str:
    """A time-ordered run name yy-MM-dd-HH-mm-ss-ffffff (UTC)."""
    return (now or datetime.now(timezone.utc)).strftime("%y-%m-%d-%H-%M-%S-%f")


def sink_raw_landing(df: DataFrame, path: str, load_id: str, partition_by: list[str] | None = None,
                     file_format: str = "parquet", load_column: str = "load_id") -> str:
    """Append ``df`` under ``path``, partitioned by ``partition_by`` then the load id; returns the path."""
    path = normalise_path(path)
    out = df.withColumn(load_column, F.lit(load_id))
    (
        out.write.mode("append")
        .format(file_format)
        .partitionBy(*(partition_by or []), load_column)
        .save(path)
    )
    return path


def land_once(df: DataFrame, path: str) -> str:
    """Write ``df`` to a folder of its own as Parquet, unless an earlier run completed it; returns the path.

    What a run left there that was cut short, before or within its commit, is replaced as a whole.
    """
    path = normalise_path(path)
    if not path_exists(df.sparkSession, f"{path}/_SUCCESS"):
        df.write.mode("overwrite").parquet(path)
    return path


def land_page_files(pages: DataFrame, path: str, load_id: str) -> str:
    """Write each page (``endpoint, url, offset, payload``) as a file of its own that holds just its payload; returns the path.

    A file's place tells what it is: ``endpoint=<e>/load_id=<id>/url=<url>/offset=<n>``. ``pages`` is read more than
    once, so it should be stored. Pages without a payload are left out.
    """
    path = normalise_path(path)
    # The text writer ends each file with the line separator, which must not be empty: it is the payload's last character.
    rows = pages.where("payload <> ''").select(
        F.expr("substring(payload, 1, length(payload) - 1)").alias("value"), F.expr("right(payload, 1)").alias("end"),
        "endpoint", F.lit(load_id).alias("load_id"), "url", "offset")
    for (end,) in rows.select("end").distinct().collect():  # nearly always a closing brace
        one_end = rows.where(F.col("end") == end).drop("end")
        one_end.write.mode("append").partitionBy("endpoint", "load_id", "url", "offset").option("lineSep", end).text(path)
    return path


def read_page_files(spark: SparkSession, path: str) -> DataFrame:
    """``payload, endpoint, load_id, url, offset`` of every page that landed under ``path``; none if nothing has."""
    columns = "endpoint string, load_id string, url string, offset bigint"
    if not path_exists(spark, path):
        return spark.createDataFrame([], f"payload string, {columns}")
    files = spark.read.schema(f"value string, {columns}").text(path, wholetext=True)
    return files.withColumnRenamed("value", "payload")


def sink_text_table(df: DataFrame, path: str, few_files: bool = True) -> str:
    """Append all-text rows under ``path`` as Parquet; ``few_files`` lets adaptive execution size the files."""
    path = normalise_path(path)
    out = df.hint("rebalance") if few_files else df
    out.write.mode("append").parquet(path)
    return path
