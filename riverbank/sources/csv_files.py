"""CSV exports: raw files in the raw zone, or their lines already landed in a table.

Both paths bind fields by position under a declared schema with Spark's CSV
parser (commas outside double quotes split fields; ``""`` inside quotes is one
quote). Fields are first read as text and then typed by the strict rules of
``riverbank.functions.text``: a value that is not well formed becomes NULL, an
empty field is NULL, white space is kept, extra fields are ignored. Reading as
text first also keeps the original field text for reject reports.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbank.functions.text import base_name, decoded_file_name
from riverbank.operators.schema import schema_as_strings, typed_from_text

# Declared bronze schemas of the two bank exports, in file column order.
STATEMENT_SCHEMA = "Data STRING, Valor DOUBLE, Identificador STRING, Descricao STRING"
CARD_SCHEMA = "date DATE, title STRING, amount DOUBLE"

SOURCE_FILE_COLUMN = "arquivo_origem"
CSV_OPTIONS = {"quote": '"', "escape": '"', "mode": "PERMISSIVE"}


def ddl_schema(schema: str | T.StructType) -> T.StructType:
    """A StructType from DDL text such as 'a STRING, b DOUBLE', or as given."""
    if isinstance(schema, T.StructType):
        return schema
    return T.StructType.fromDDL(schema)


def type_text_fields(fields: dict[str, Column], schema: T.StructType) -> list[Column]:
    """Typed columns of the declared schema from text fields; empty text is NULL."""
    out = []
    for f in schema.fields:
        text = F.nullif(fields[f.name], F.lit(""))
        out.append(typed_from_text(text, f.dataType, markers=()).alias(f.name))
    return out


def parse_csv_lines(
    lines: DataFrame,
    schema: str | T.StructType,
    line_col: str = "line",
    file_col: str = "file_name",
    line_no_col: str = "line_no",
    keep_text: bool = False,
) -> DataFrame:
    """Rows of landed CSV lines (one row per line, line 1 of each file its header).

    Returns the declared columns, typed, then ``arquivo_origem`` (the file's
    base name); with ``keep_text`` also ``file_name``, ``line_no``, ``line``
    and each field's text as ``<name>__text``.
    """
    schema = ddl_schema(schema)
    text_ddl = ", ".join(f"`{f.name}` STRING" for f in schema.fields)
    parsed = F.from_csv(F.col(line_col), F.lit(text_ddl), CSV_OPTIONS)
    # A one-row generator keeps the parse a single step: filters on parsed fields
    # stay above it instead of being pushed down with the parse inlined into them.
    body = lines.where(F.col(line_no_col) != 1).select(
        "*", F.inline(F.array(F.struct(parsed.alias("_fields")))))
    fields = {f.name: F.col("_fields")[f.name] for f in schema.fields}
    cols = type_text_fields(fields, schema) + [base_name(F.col(file_col)).alias(SOURCE_FILE_COLUMN)]
    if keep_text:
        cols += [F.col(file_col), F.col(line_no_col), F.col(line_col)]
        cols += [F.nullif(fields[f.name], F.lit("")).alias(f"{f.name}__text") for f in schema.fields]
    return body.select(*cols)


def scan_raw_files(
    spark: SparkSession,
    path: str,
    schema: str | T.StructType,
    file_format: str = "csv",
    header: bool = True,
    options: dict[str, str] | None = None,
) -> DataFrame:
    """Read every raw file of a table under ``path`` with the declared schema, adding ``arquivo_origem``.

    CSV is read with the header flag and an all-text version of the schema, then
    typed strictly; other formats are read with the declared schema as is.
    Subfolders are searched, so ``raw/<project>/<table>/<account>/<file>`` works.
    """
    schema = ddl_schema(schema)
    reader = spark.read.format(file_format).option("recursiveFileLookup", "true")
    if file_format == "csv":
        reader = reader.options(**CSV_OPTIONS).option("header", str(header).lower()).schema(schema_as_strings(schema))
    else:
        reader = reader.schema(schema)
    if options:
        reader = reader.options(**options)
    df = reader.load(path)
    source = decoded_file_name(F.col("_metadata.file_name")).alias(SOURCE_FILE_COLUMN)
    if file_format == "csv":
        fields = {f.name: F.col(f.name) for f in schema.fields}
        return df.select(*type_text_fields(fields, schema), source)
    return df.select(*[F.col(f.name) for f in schema.fields], source)
