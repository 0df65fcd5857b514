"""Records inside landed API pages, whatever their shape: one row each, with every value under its path."""

from __future__ import annotations

import json

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

RECORD = "array<struct<list_name: string, position: bigint, fields: map<string, string>>>"


def flatten(value: object, path: str, into: dict[str, str | None]) -> None:
    """Put every text, number, boolean and null of a JSON value under its path, such as ``Stops.2.lap``, as text."""
    if isinstance(value, dict | list):
        named = value.items() if isinstance(value, dict) else enumerate(value, 1)
        for name, inner in named:
            flatten(inner, f"{path}.{name}" if path else str(name), into)
    else:
        text = str(value).lower() if isinstance(value, bool) else value
        into[_storable(path)] = text if text is None else _storable(text)


def _storable(text: str) -> str:
    """Text without the halves of broken surrogate pairs, which JSON can escape but UTF-8 cannot hold."""
    return text.encode("utf-8", "replace").decode()


def page_records(payload: str) -> list[tuple[str, int, dict[str, str | None]]]:
    """The objects in every list two levels below ``MRData``: the list's path, the place in it from 1, and the fields.

    Numbers keep the digits they were written with. Of a repeated name the last counts.
    """
    found = []
    for table, lists in json.loads(payload, parse_int=str, parse_float=str)["MRData"].items():
        for name, items in lists.items() if isinstance(lists, dict) else ():
            for position, item in enumerate(items, 1) if isinstance(items, list) else ():
                if isinstance(item, dict):
                    fields: dict[str, str | None] = {}
                    flatten(item, "", fields)
                    found.append((_storable(f"{table}.{name}"), position, fields))
    return found


def records_of_pages(pages: DataFrame) -> DataFrame:
    """One row per record of usable pages (see ``latest_pages``), with the page's endpoint, year, round, url and offset.

    Spark's JSON functions need to know the fields, or write numbers anew, so a Python function reads each page. It gets
    the pages a hundred at a time, not in Arrow batches of thousands, as one may hold a megabyte.
    """
    records = F.udf(page_records, RECORD, useArrow=False)
    return pages.select("endpoint", "year", "round", "request_url", "request_offset", F.inline(records("payload")))
