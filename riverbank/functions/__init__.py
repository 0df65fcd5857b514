"""Column expressions: strict parsing, ledger rules, change-log decoding and API page reading."""

from riverbank.functions.decoding import change_fields, change_operation, change_table, is_row_change
from riverbank.functions.ledger import (
    bill_date_from_file_name,
    classify_direction,
    extract_counterparty,
    extract_merchant,
    negate_amount,
)
from riverbank.functions.text import (
    base_name,
    format_utc_timestamp,
    lsn_value,
    month_key,
    null_if_marker,
    parse_day_first_date,
    parse_iso_date,
    parse_long,
    parse_plain_double,
    parse_utc_timestamp,
)

__all__ = [
    "base_name",
    "bill_date_from_file_name",
    "change_fields",
    "change_operation",
    "change_table",
    "classify_direction",
    "extract_counterparty",
    "extract_merchant",
    "format_utc_timestamp",
    "is_row_change",
    "lsn_value",
    "month_key",
    "negate_amount",
    "null_if_marker",
    "parse_day_first_date",
    "parse_iso_date",
    "parse_long",
    "parse_plain_double",
    "parse_utc_timestamp",
]
