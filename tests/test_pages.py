"""API pages: totals, validity, follow-up offsets, latest copies, request plan, landing gaps, fetching."""

from __future__ import annotations

from datetime import datetime

PAGE_DDL = "file_name string, request_url string, request_offset bigint, request_limit int, fetched_at timestamp, payload string"
ROOT = "https://api.example.test/v1"


def page(url, offset, total, at, name="x.json"):
    body = "{\n    \"MRData\": {\"total\": %s, \"url\": \"%s\"}\n}" % (total, url)
    return (name, url, offset, 1000, datetime(2024, 1, 1, 0, 0, at), body)


def test_fetcher_stops_on_totals_it_cannot_read():
    from riverbank.sources.rest import page_fetcher

    # Made-up API answers for the test: a non-ASCII digit total, a fractional total, a good total.
    answers = {"a": '{"MRData": {"total": "²"}}', "b": '{"MRData": {"total": 1500.5}}',
               "c": '{"MRData": {"total": "1500"}}'}
    pages = page_fetcher(lambda url, offset, limit: ("ok", answers[url]))
    assert [o for o, _, _ in pages("a")] == [0]
    assert [o for o, _, _ in pages("b")] == [0]
    assert [o for o, _, _ in pages("c")] == [0, 1000]
