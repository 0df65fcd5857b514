"""Paged REST API: request plan and distributed page fetching.

The plan is a DataFrame (endpoint x year x round -> URL). Executors fetch: each
plan row is one request whose pages are fetched in order, offset 0 first,
continuing while the last page's total exceeds ``offset + page_size``. Single pages can be
fetched too, for a landing that lacks only some. The fetch function is a plain picklable callable ``fetch(url, offset, limit) ->
(status, payload)``, so tests can back it with files and production uses
``http_fetch``. Concurrency, and so the request rate, is bounded by the number
of fetch partitions and an optional pause between requests in each task.
"""

from __future__ import annotations

import urllib.error
import urllib.parse
import urllib.request
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from riverbank.functions.pages import PAGE_SIZE

# The statistics API's endpoints, in the order they are loaded.
ENDPOINTS = [
    "seasons", "results", "qualifying", "sprint", "driverStandings", "drivers", "constructors",
    "constructorStandings", "circuits", "status", "pitstops", "laps", "schedule",
]
# Endpoints requested per round (1..24), and the first season each has per-round data.
PER_ROUND_FROM = {"laps": 1996, "pitstops": 2012}
ROUNDS = 24
FIRST_SEASON = 1950
SCHEDULE = "schedule"

FETCH_SCHEMA = T.StructType([
    T.StructField("endpoint", T.StringType()),
    T.StructField("year", T.IntegerType()),
    T.StructField("round", T.IntegerType()),
    T.StructField("url", T.StringType()),
    T.StructField("offset", T.LongType()),
    T.StructField("status", T.StringType()),
    T.StructField("payload", T.StringType()),
])

Fetch = Callable[[str, int, int], tuple[str, str | None]]


def plan_api_requests(spark: SparkSession, root: str, end_year: int, start_year: int = FIRST_SEASON,
                      endpoints: list[str] | None = None) -> DataFrame:
    """One row per request: endpoint, year, round (NULL unless per round) and URL."""
    eps = spark.createDataFrame([(e,) for e in (endpoints or ENDPOINTS)], "endpoint string")
    years = eps.withColumn("year", F.explode(F.sequence(F.lit(start_year), F.lit(end_year))))
    per_round_from = F.lit(None).cast("int")
    for name, first in PER_ROUND_FROM.items():
        per_round_from = F.when(F.col("endpoint") == name, F.lit(first)).otherwise(per_round_from)
    rounds = F.when(F.col("year") >= per_round_from, F.sequence(F.lit(1), F.lit(ROUNDS)))
    planned = years.where(per_round_from.isNull() | (F.col("year") >= per_round_from)).withColumn(
        "round", F.explode_outer(rounds))
    base = F.lit(root.rstrip("/"))
    url = (
        F.when(F.col("endpoint") == SCHEDULE, F.concat_ws("/", base, F.concat(F.col("year").cast("string"), F.lit(".json"))))
        .when(F.col("round").isNotNull(), F.concat_ws("/", base, F.col("year").cast("string"), F.col("round").cast("string"),
                                                       F.concat(F.col("endpoint"), F.lit(".json"))))
        .otherwise(F.concat_ws("/", base, F.col("year").cast("string"), F.concat(F.col("endpoint"), F.lit(".json"))))
    )
    return planned.select("endpoint", F.col("year").cast("int"), F.col("round").cast("int"), url.alias("url"))


def http_fetch(url: str, offset: int, limit: int, timeout: float = 30.0) -> tuple[str, str | None]:
    """GET ``url?offset=..&limit=..``; ('ok', body) on a 2xx answer, ('failed', None) otherwise or on timeout."""
    query = urllib.parse.urlencode({"offset": offset, "limit": limit})
    try:
        with urllib.request.urlopen(f"{url}?{query}", timeout=timeout) as resp:
            if 200 <= resp.status < 300:
                return "ok", resp.read().decode("utf-8")
            return "failed", None
    except (urllib.error.URLError, TimeoutError, OSError, ValueError):
        return "failed", None


def page_fetcher(fetch: Fetch, page_size: int = PAGE_SIZE, pause: float = 0.0):
    """Build ``pages(url) -> [(offset, status, payload), ...]`` for one request.

    Pages are fetched in order from offset 0 while the last page's total
    exceeds ``offset + page_size``; a failed fetch or an empty answer ends the request. ``pause``
    seconds pass before every fetch, so a task's rate is bounded. Everything
    it needs is defined inside, so executors run it without importing this package.
    """

    def reported_total(payload):
        import json

        if payload is None:
            return None
        try:
            total = json.loads(payload)["MRData"]["total"]
        except (ValueError, KeyError, TypeError):
            return None
        if isinstance(total, bool):
            return None
        if isinstance(total, str):
            return int(total) if total.isascii() and total.isdigit() else None
        if isinstance(total, (int, float)) and float(total).is_integer():
            return int(total)
        return None

    def pages(url):
        import time

        offset = 0
        while True:
            if pause:
                time.sleep(pause)
            status, payload = fetch(url, offset, page_size)
            if status != "ok" or not payload:
                yield offset, "failed", None
                return
            yield offset, "ok", payload
            total = reported_total(payload)
            if total is None or total <= offset + page_size:
                return
            offset += page_size

    return pages


def fetch_paged_api(plan: DataFrame, fetch: Fetch, page_size: int = PAGE_SIZE, max_concurrency: int = 8,
                    pause: float = 0.01) -> DataFrame:
    """Fetch every page of every planned request on the executors; one row per attempted fetch.

    At most ``max_concurrency`` tasks fetch at once, each request by request, so
    there are at most ``max_concurrency / pause`` fetches a second.
    """

    pages = page_fetcher(fetch, page_size, pause)
    columns = [f.name for f in FETCH_SCHEMA.fields]

    def fetch_partition(batches):
        import pandas as pd

        for batch in batches:
            for r in batch.itertuples(index=False):
                rows = [(r.endpoint, r.year, r.round, r.url, *page) for page in pages(r.url)]
                yield pd.DataFrame(rows, columns=columns).astype(
                    {"year": "Int32", "round": "Int32", "offset": "int64"})

    spread = plan.repartition(max_concurrency, "url")
    return spread.mapInPandas(fetch_partition, FETCH_SCHEMA)


def fetch_pages(pages: DataFrame, fetch: Fetch, page_size: int = PAGE_SIZE, max_concurrency: int = 8, pause: float = 0.01) -> DataFrame:
    """Fetch single pages (``endpoint, url, offset``): the same columns with ``status`` and ``payload``, a row per page.

    A page that fails, or whose answer is empty, doesn't keep others of its request from being fetched. Concurrency is bounded as in ``fetch_paged_api``.
    """

    def fetch_partition(batches):
        import time

        for batch in batches:
            for k in range(len(batch)):
                row = batch.iloc[k : k + 1]
                time.sleep(pause)
                status, payload = fetch(row["url"].iloc[0], int(row["offset"].iloc[0]), page_size)
                good = status == "ok" and bool(payload)
                yield row.assign(status="ok" if good else "failed", payload=payload if good else None)

    spread = pages.select("endpoint", "url", "offset").repartition(max_concurrency, "url", "offset")
    return spread.mapInPandas(fetch_partition, "endpoint string, url string, offset bigint, status string, payload string")
