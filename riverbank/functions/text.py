"""Strict text-to-value parsing as native Spark expressions.

Raw inputs arrive as text (CSV fields, all-text database dumps, change rows).
These helpers turn text into typed values and give NULL, never an error, for
anything that is not a well-formed value, whatever the session's ANSI setting.
Each one guards the text with a regular expression first, so the typed parse
only sees input of the expected shape.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Text that pandas writes for missing values when a dump is cast to strings:
# None for objects, nan for floats, NaT for timestamps.
NULL_MARKERS = ("None", "nan", "NaT")

PLAIN_DECIMAL = r"^[+-]?[0-9]+(\.[0-9]+)?\z"
WHOLE_NUMBER_TEXT = r"^[+-]?[0-9]+(\.0+)?\z"
ISO_DATE = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DAY_FIRST_DATE = r"^[0-9]{2}/[0-9]{2}/[0-9]{4}\z"
SOURCE_TIMESTAMP = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?\z"
LSN_TEXT = r"^([0-9A-Fa-f]{1,8})/([0-9A-Fa-f]{1,8})\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def null_if_marker(c: Column | str, markers: tuple[str, ...] = NULL_MARKERS) -> Column:
    """NULL when the text is one of the missing-value markers, else the text."""
    c = _col(c)
    return F.when(~c.isin(*markers) | c.isNull(), c)


def parse_long(c: Column | str) -> Column:
    """Signed digits with an optional all-zero fraction ('250.0' is 250) as bigint."""
    c = _col(c)
    whole = F.regexp_extract(c, r"^([+-]?[0-9]+)", 1)
    return F.when(c.rlike(WHOLE_NUMBER_TEXT), whole.try_cast("bigint"))


def parse_plain_double(c: Column | str) -> Column:
    """A plain decimal such as -40.5 as double; exponents, separators or padding give NULL."""
    c = _col(c)
    return F.when(c.rlike(PLAIN_DECIMAL), c.try_cast("double"))


def parse_exact_decimal(c: Column | str, precision: int, scale: int) -> Column:
    """A plain decimal that ``decimal(precision, scale)`` holds without rounding, else NULL."""
    c = _col(c)
    value = c.try_cast(f"decimal({precision},{scale})")
    return F.when(c.rlike(PLAIN_DECIMAL) & (value == c.try_cast("decimal(38,18)")), value)


def parse_iso_date(c: Column | str) -> Column:
    """yyyy-MM-dd naming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(ISO_DATE), F.try_to_date(c, "yyyy-MM-dd"))


def parse_day_first_date(c: Column | str) -> Column:
    """dd/MM/yyyy with two-digit day and month naming a real calendar day, else NULL."""
    c = _col(c)
    return F.when(c.rlike(DAY_FIRST_DATE), F.try_to_date(c, "dd/MM/yyyy"))


def parse_utc_timestamp(c: Column | str) -> Column:
    """yyyy-MM-dd HH:mm:ss with up to six fraction digits, read as UTC whatever the session zone."""
    c = _col(c)
    stamped = F.concat(c, F.lit(" +0000"))
    return F.when(
        c.rlike(SOURCE_TIMESTAMP),
        F.try_to_timestamp(stamped, F.lit("yyyy-MM-dd HH:mm:ss[.SSSSSS] xx")),
    )


def format_utc_timestamp(c: Column | str) -> Column:
    """Timestamp as yyyy-MM-dd HH:mm:ss in UTC, plus the fraction without trailing zeros when non-zero."""
    c = _col(c)
    utc = F.to_utc_timestamp(c, F.current_timezone())
    base = F.date_format(utc, "yyyy-MM-dd HH:mm:ss")
    micros = F.date_format(utc, "SSSSSS")
    fraction = F.regexp_replace(micros, "0+$", "")
    return F.when(c.isNotNull(), F.when(fraction == "", base).otherwise(F.concat(base, F.lit("."), fraction)))


def month_key(d: Column | str) -> Column:
    """Calendar month of a date as yyyy-MM."""
    return F.date_format(_col(d), "yyyy-MM")


def base_name(path: Column | str) -> Column:
    """The part of a path after its last '/'."""
    return F.substring_index(_col(path), "/", -1)


def decoded_file_name(c: Column | str) -> Column:
    """Spark reports file names URL-encoded; undo that, keeping literal '+' signs."""
    c = _col(c)
    return F.coalesce(F.try_url_decode(F.replace(c, F.lit("+"), F.lit("%2B"))), c)


def lsn_value(lsn: Column | str) -> Column:
    """Log position 'H/L' (hexadecimal halves) as the sortable number H * 2^32 + L."""
    lsn = _col(lsn)
    hi = F.conv(F.regexp_extract(lsn, LSN_TEXT, 1), 16, 10).try_cast("decimal(20,0)")
    lo = F.conv(F.regexp_extract(lsn, LSN_TEXT, 2), 16, 10).try_cast("decimal(20,0)")
    return F.when(lsn.rlike(LSN_TEXT), (hi * F.lit(4294967296) + lo).try_cast("bigint"))


def poll_file_time(name: Column | str) -> Column:
    """Landing time encoded in a poll or dump file name yy-MM-dd-HH-mm-ss-ffffff.parquet, as UTC."""
    name = _col(name)
    stamp = F.regexp_extract(name, r"^([0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2}-[0-9]{2})-([0-9]{1,6})", 1)
    frac = F.regexp_extract(name, r"^[0-9]{2}(?:-[0-9]{2}){5}-([0-9]{1,6})", 1)
    text = F.concat(F.lit("20"), stamp, F.lit("."), frac, F.lit(" +0000"))
    return F.when(stamp != "", F.try_to_timestamp(text, F.lit("yyyy-MM-dd-HH-mm-ss.SSSSSS xx")))
