"""Full-load snapshots of source tables in the raw zone.

A snapshot folder holds one or more dumps. Dumps written by
``sources.jdbc.extract_jdbc_snapshot`` sit in ``load_id=<id>`` partitions;
dumps landed by other tools carry their dump file name in a ``file_name``
column. Either way only the newest dump is read, so repeated dumps never
duplicate rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from riverbank.operators.dumps import latest_dump, typed_dump
from riverbank.operators.schema import TableSpec


def newest_dump(df: DataFrame) -> DataFrame:
    """Rows of the newest dump in a frame of one or more dumps."""
    if "load_id" in df.columns:
        return latest_dump(df, "load_id")
    if "file_name" in df.columns:
        return latest_dump(df, "file_name")
    return df


def scan_snapshot(spark: SparkSession, path: str, spec: TableSpec, file_format: str = "parquet") -> DataFrame:
    """The newest dump under ``path``, read with the files' own schema and typed by the declared one."""
    return typed_dump(newest_dump(spark.read.format(file_format).load(path)), spec)
