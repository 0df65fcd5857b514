"""Full database dumps: pick the latest, type it, compare the two latest.

Each dump lands as all-text rows tagged with its file name
(``yy-MM-dd-HH-mm-ss-ffffff.parquet``), so the greatest file name is the
newest dump. Picking it is a scalar subquery (one tiny aggregate) followed by
a filter, never a sort of the whole table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.operators.schema import TableSpec, conform_to_schema

FILE_COLUMN = "file_name"


def latest_dump(dumps: DataFrame, file_col: str = FILE_COLUMN) -> DataFrame:
    """Rows of the newest dump: those whose file name is the greatest in the table."""
    newest = dumps.select(F.max(file_col)).scalar()
    return dumps.where(F.col(file_col) == newest)


def typed_dump(dump: DataFrame, spec: TableSpec) -> DataFrame:
    """Dump rows typed by the declared schema; NULL markers become NULL; only replica columns kept."""
    return conform_to_schema(dump, spec.schema).select(*spec.replica_columns)


def dump_drift(dumps: DataFrame, spec: TableSpec, compared: list[str], reported: list[str],
               file_col: str = FILE_COLUMN) -> DataFrame:
    """Keys added, removed or changed between the two newest dumps.

    ``compared`` columns decide 'changed' (NULL equals NULL); ``reported``
    columns come out as ``old_<c>`` / ``new_<c>``. Repeated keys in one dump
    compare their greatest values. One dump alone gives no rows.
    """
    newest = dumps.select(F.max(file_col)).scalar()
    older = dumps.where(F.col(file_col) < newest).select(F.max(file_col)).scalar()
    cols = sorted(set(compared) | set(reported), key=spec.replica_columns.index)

    def side(which, prefix: str) -> DataFrame:
        rows = typed_dump(dumps.where(F.col(file_col) == which), spec)
        return rows.groupBy(spec.key).agg(
            F.lit(True).alias(f"{prefix}_present"), *[F.max(c).alias(f"{prefix}_{c}") for c in cols])

    old, new = side(older, "old"), side(newest, "new")
    both = old.join(new, old[spec.key].eqNullSafe(new[spec.key]), "full_outer").select(
        F.coalesce(old[spec.key], new[spec.key]).alias(spec.key), *[c for c in old.columns if c != spec.key],
        *[c for c in new.columns if c != spec.key])
    differs = F.lit(False)
    for c in compared:
        differs = differs | ~F.col(f"old_{c}").eqNullSafe(F.col(f"new_{c}"))
    change = (
        F.when(F.col("old_present").isNull(), "added")
        .when(F.col("new_present").isNull(), "removed")
        .when(differs, "changed")
    )
    out = both.withColumn("change", change).where(F.col("change").isNotNull() & older.isNotNull())
    return out.select(spec.key, "change", *[x for c in reported for x in (f"old_{c}", f"new_{c}")])
