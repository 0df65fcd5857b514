"""Lakehouse layout and catalog helpers.

A ``Lakehouse`` is a root URI plus layer database names. Raw files live under
``<root>/raw``, layer tables under ``<root>/warehouse/<layer>/<table>`` as
external Parquet tables registered in the session catalog, and stream
checkpoints under ``<root>/checkpoints``. The root must be storage every
executor sees (an object store or a distributed file system).
"""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import SparkSession
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Lakehouse:
    """Where a deployment keeps its raw zone, layer tables and checkpoints."""

    root: str
    bronze: str = "bronze"
    silver: str = "silver"
    gold: str = "gold"

    def _join(self, *parts: str) -> str:
        return "/".join([self.root.rstrip("/")] + [p.strip("/") for p in parts if p])

    def raw(self, *parts: str) -> str:
        """Path under the raw zone, with no doubled slashes."""
        return normalise_path(self._join("raw", *parts))

    def database_path(self, layer_db: str) -> str:
        """Storage folder of a layer database."""
        return normalise_path(self._join("warehouse", layer_db))

    def table_path(self, layer_db: str, table: str) -> str:
        """Storage folder of a layer table."""
        return normalise_path(self._join("warehouse", layer_db, table))

    def checkpoint(self, *parts: str) -> str:
        """Checkpoint folder of a stream."""
        return normalise_path(self._join("checkpoints", *parts))


def normalise_path(path: str) -> str:
    """Collapse doubled slashes in a path, keeping a URI scheme's '//'."""
    scheme, sep, rest = path.partition("://")
    if not sep:
        return re.sub(r"/{2,}", "/", path)
    return f"{scheme}://{re.sub(r'/{2,}', '/', rest)}"


def layer_table_name(layer_db: str, database: str, table: str) -> str:
    """'bronze', 'postgres', 'financeiro.clientes' -> 'bronze.postgres_financeiro_clientes'."""
    return f"{layer_db}.{database}_{table.replace('.', '_')}"


def ensure_layer(spark: SparkSession, layer_db: str, location: str | None = None) -> None:
    """Create a layer's database when absent, at ``location`` when given (else the session's warehouse)."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{layer_db}`{where}")


def table_exists(spark: SparkSession, qualified_name: str) -> bool:
    """True when the catalog knows the table."""
    return spark.catalog.tableExists(qualified_name)


def table_location(spark: SparkSession, qualified_name: str) -> str | None:
    """Storage location the catalog holds for a table, or None when there is no such table."""
    if not table_exists(spark, qualified_name):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {qualified_name}").where("col_name = 'Location'").collect()
    return rows[0]["data_type"] if rows else None


def point_table_at(spark: SparkSession, qualified_name: str, location: str, file_format: str = "parquet",
                   database_location: str | None = None, schema: StructType | None = None) -> None:
    """Register the table at ``location``, or move an existing table there, then drop cached file lists.

    A new table whose folder has no files yet needs its ``schema``.
    """
    if table_exists(spark, qualified_name):
        spark.sql(f"ALTER TABLE {qualified_name} SET LOCATION '{location}'")
    else:
        ensure_layer(spark, qualified_name.split(".")[0], database_location)
        spark.catalog.createTable(qualified_name, path=location, source=file_format, schema=schema)
    spark.catalog.refreshTable(qualified_name)


def read_fresh(spark: SparkSession, qualified_name: str):
    """Read a table after dropping any cached file list, so a just-written version is seen."""
    spark.catalog.refreshTable(qualified_name)
    return spark.table(qualified_name)
