"""Decoding of logical-replication text lines (the plain-text output plugin format).

A row-change line reads::

    table <schema.table>: <OPERATION>: name[type]:value name[type]:value ...

possibly with ``old-key:`` / ``new-tuple:`` markers before groups of entries.
A value is a single-quoted string (``''`` escapes a quote; spaces and newlines
may occur inside) or a bare token up to the next space; the bare token ``null``
is SQL NULL. TRUNCATE lines carry ``(no-flags)`` and no entries.

Name, type and value are matched together by one pattern, so a NULL or a
negative number never shifts later values onto the wrong column. All of it
runs as native regular-expression and higher-order-function expressions.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Table name, of which parts may be double-quoted and hold spaces; operation; the rest of the line (which may span lines).
CHANGE_HEADER = r"""(?s)^table ((?:"(?:[^"]|"")+"|[^\s"])+): ([A-Za-z_]+):(?: (.*))?$"""
# One entry: a bare or double-quoted name, its [type], and a quoted or bare value.
CHANGE_ENTRY = r"""("(?:[^"]|"")+"|\w+)\[(.+?)\]:('(?:[^']++|'')*+'|\S+)"""
ROW_CHANGE_PREFIX = "table "


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_row_change(data: Column | str) -> Column:
    """True for row-change lines; BEGIN / COMMIT markers and other text are not."""
    return _col(data).startswith(ROW_CHANGE_PREFIX)


def change_table(data: Column | str) -> Column:
    """Source table named in a row-change line, e.g. financeiro.clientes; NULL for other lines."""
    return F.nullif(F.regexp_extract(_col(data), CHANGE_HEADER, 1), F.lit(""))


def change_operation(data: Column | str) -> Column:
    """Operation of a row-change line as written: INSERT, UPDATE, DELETE or TRUNCATE; NULL for other lines."""
    return F.nullif(F.regexp_extract(_col(data), CHANGE_HEADER, 2), F.lit(""))


def _unquote_name(n: Column) -> Column:
    inner = F.regexp_replace(n, r'^"|"$', "")
    return F.when(n.startswith('"'), F.replace(inner, F.lit('""'), F.lit('"'))).otherwise(n)


def _unquote_value(v: Column) -> Column:
    inner = F.regexp_replace(v, r"^'|'$", "")
    return (
        F.when(v == "null", F.lit(None).cast("string"))
        .when(v.startswith("'") & v.endswith("'") & (F.length(v) >= 2), F.replace(inner, F.lit("''"), F.lit("'")))
        .otherwise(v)
    )


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` uses it."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _fields(rest: Column) -> Column:
    """Column values in the part of a line after its header."""
    # Every other piece is an entry, its name and value separated by NUL, which database text can't hold.
    pieces = F.split(F.regexp_replace(F.coalesce(rest, F.lit("")), CHANGE_ENTRY, "\0\0$1\0$3\0\0"), "\0\0")
    entries = F.filter(pieces, lambda _piece, at: at % 2 == 1)

    def entry(piece: Column) -> Column:
        return F.struct(_unquote_name(F.substring_index(piece, "\0", 1)).alias("n"), _unquote_value(F.substring_index(piece, "\0", -1)).alias("v"))

    def as_map(pairs: Column) -> Column:
        last_of_each = F.aggregate(
            pairs, F.create_map().cast("map<string,string>"),
            lambda known, e: F.map_concat(F.map_filter(known, lambda name, _value: name != e["n"]), F.create_map(e["n"], e["v"])))
        repeated = F.size(F.array_distinct(pairs["n"])) < F.size(pairs)
        return F.when(repeated, last_of_each).otherwise(F.map_from_entries(pairs))

    return _let(F.transform(entries, entry), as_map)


def decoded_change(data: Column | str) -> Column:
    """A line as ``struct<table_name, operacao, fields>``, parsed once; all NULL for lines that are no row change.

    ``fields`` maps column names to values. A name listed twice, as in an update of the key, keeps its last value.
    """
    header = F.split(F.regexp_replace(_col(data), CHANGE_HEADER, "$1\0$2\0$3"), "\0", 3)
    return _let(header, lambda part: F.struct(
        F.when(F.size(part) == 3, F.get(part, F.lit(0))).alias("table_name"),
        F.when(F.size(part) == 3, F.get(part, F.lit(1))).alias("operacao"),
        F.when(F.size(part) == 3, _fields(F.get(part, F.lit(2)))).alias("fields"),
    ))


def change_fields(data: Column | str) -> Column:
    """Column values of a row-change line as map<string,string>; a name listed twice keeps its last value."""
    return decoded_change(data)["fields"]
