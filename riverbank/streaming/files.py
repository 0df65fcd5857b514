"""What all file streams share.

By default Spark skips a file for good if it is a week older than the newest one
seen. Exports copied with their dates kept would be lost, so every file counts as
new until it has been read. The stream then remembers the names of all files, which
costs the driver about a hundred bytes for each.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

ANY_AGE = {"maxFileAge": "36500d"}


def landed_table_path(tables_dir: str, table: str) -> str:
    """Path for streaming a landed table, whether it is one Parquet file or a folder of part files.

    A stream given a plain path takes a single file for a folder; with a pattern it reads either.
    """
    return f"{tables_dir}/{table}.parque[t]"


@contextmanager
def few_listing_tasks(spark: SparkSession) -> Iterator[None]:
    """Within it, Spark looks up the files of a micro-batch in a few tasks per core.

    By default it starts a task for every file, up to ten thousand, which takes longer than reading small files.
    """
    setting = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(min(int(before), 4 * spark.sparkContext.defaultParallelism)))
    try:
        yield
    finally:
        spark.conf.set(setting, before)
