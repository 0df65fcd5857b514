"""Declared schemas, replica table specs and schema conformance.

A replicated source table is described by a ``TableSpec``: its source name, its
declared Spark schema (one JSON file per table, all fields nullable), its key
column and its ordering column. Change files travel as all-text columns with
the same names; ``conform_to_schema`` types them with the strict text rules of
``riverbank.functions.text``.
"""

from __future__ import annotations

import json
from dataclasses import dataclass
from importlib import resources

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbank.functions.text import (
    NULL_MARKERS,
    null_if_marker,
    parse_iso_date,
    parse_long,
    parse_plain_double,
    parse_utc_timestamp,
)

OPERATION_COLUMN = "operacao"


def schema_from_json(text_or_path: str) -> T.StructType:
    """Load a StructType from its JSON form, given as text or as a path to a file."""
    text = text_or_path
    if not text_or_path.lstrip().startswith("{"):
        with open(text_or_path, encoding="utf-8") as fh:
            text = fh.read()
    return T.StructType.fromJson(json.loads(text))


def packaged_schema(table_formatted: str) -> T.StructType:
    """Declared schema shipped with the library, e.g. 'postgres_financeiro_clientes'."""
    text = resources.files("riverbank.schemas").joinpath(f"{table_formatted}.json").read_text(encoding="utf-8")
    return schema_from_json(text)


def schema_as_strings(schema: T.StructType) -> T.StructType:
    """A new schema with the same field names, every field a nullable string. The input is not modified."""
    return T.StructType([T.StructField(f.name, T.StringType(), True) for f in schema.fields])


def typed_from_text(c: Column, data_type: T.DataType, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """Type one text column by the strict rules; missing-value markers become NULL."""
    c = null_if_marker(c, markers)
    if isinstance(data_type, T.StringType):
        return c
    if isinstance(data_type, (T.LongType, T.IntegerType, T.ShortType, T.ByteType)):
        return parse_long(c).try_cast(data_type)
    if isinstance(data_type, T.TimestampType):
        return parse_utc_timestamp(c)
    if isinstance(data_type, T.TimestampNTZType):
        return parse_utc_timestamp(c).try_cast(T.TimestampNTZType())
    if isinstance(data_type, T.DateType):
        return parse_iso_date(c)
    if isinstance(data_type, (T.DoubleType, T.FloatType)):
        return parse_plain_double(c).try_cast(data_type)
    return c.try_cast(data_type)


def conform_to_schema(df: DataFrame, schema: T.StructType, markers: tuple[str, ...] = NULL_MARKERS) -> DataFrame:
    """Cast the columns named in ``schema``; extra columns pass through, missing ones are not added, order is kept.

    Text columns are typed by the strict text rules (so '12.0' is a valid long and
    a bad value is NULL, never an error); other columns use ``try_cast``.
    """
    present = {f.name: f.dataType for f in df.schema.fields}
    casts = {}
    for field in schema.fields:
        if field.name not in present:
            continue
        source = present[field.name]
        if isinstance(source, T.StringType):
            casts[field.name] = typed_from_text(F.col(field.name), field.dataType, markers)
        elif source != field.dataType:
            casts[field.name] = F.col(field.name).try_cast(field.dataType)
    return df.withColumns(casts) if casts else df


def stringify_columns(df: DataFrame) -> DataFrame:
    """Every column as text, keeping real NULLs (never 'None', 'nan' or 'NaT')."""
    from riverbank.functions.text import format_utc_timestamp

    cols = []
    for f in df.schema.fields:
        c = F.col(f.name)
        if isinstance(f.dataType, T.TimestampType):
            cols.append(format_utc_timestamp(c).alias(f.name))
        else:
            cols.append(c.cast("string").alias(f.name))
    return df.select(*cols)


@dataclass(frozen=True)
class TableSpec:
    """A replicated source table: name, declared schema, key column and ordering column."""

    database: str
    table: str
    schema: T.StructType
    key: str
    order: str

    @property
    def formatted(self) -> str:
        """'postgres' + 'financeiro.clientes' -> 'postgres_financeiro_clientes'."""
        return f"{self.database}_{self.table.replace('.', '_')}"

    @property
    def value_columns(self) -> list[str]:
        """Declared columns other than key, ordering column and operation, in declared order."""
        skip = {self.key, self.order, OPERATION_COLUMN}
        return [f.name for f in self.schema.fields if f.name not in skip]

    @property
    def replica_columns(self) -> list[str]:
        """Columns a replica stores: the declared ones without the operation."""
        return [f.name for f in self.schema.fields if f.name != OPERATION_COLUMN]

    @property
    def text_schema(self) -> T.StructType:
        """Declared field names, all text: how change files travel."""
        return schema_as_strings(self.schema)


def customers_spec() -> TableSpec:
    """financeiro.clientes: key cliente_id, ordered by modificado_em."""
    return TableSpec("postgres", "financeiro.clientes", packaged_schema("postgres_financeiro_clientes"),
                     "cliente_id", "modificado_em")


def transactions_spec() -> TableSpec:
    """financeiro.movimentos_financeiros: text key id, ordered by modificado_em."""
    return TableSpec("postgres", "financeiro.movimentos_financeiros",
                     packaged_schema("postgres_financeiro_movimentos_financeiros"), "id", "modificado_em")
