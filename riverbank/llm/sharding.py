"""Deal rows to shards of bounded size by extendible hashing.

A directory over the leading bits of row hashes starts as one bucket. As long as a
bucket holds more than its limit, it alone is split on the next bit. A shard's name
is the bits that its rows share, so the directory finds a key's shard by its hash.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.llm.common import persisted

#: Bits that come from the key; rows of one key are told apart by the bits after them.
KEY_BITS = 40
#: Bits by which oversized buckets are counted ahead in one pass.
STRIDE = 12


def row_bits(key: Column, row: Column) -> Column:
    """64 binary digits: the leading ones hash the key, so that a key stays together unless it must be split."""
    digits = lambda value, n: F.substring(F.lpad(F.bin(F.xxhash64(value)), 64, "0"), 1, n)
    return F.concat(digits(key, KEY_BITS), digits(row, 64 - KEY_BITS))


def _directory(sizes: DataFrame, max_bytes: int) -> DataFrame:
    """The shards: ``shard, shard_bytes, shard_rows``, from ``bits, bytes`` of every row.

    Rows are first counted by STRIDE bits more than the buckets at hand have, which
    gives the size of each prefix between. A bucket that is still too large at the
    end of the stride is counted further, and only its rows are.
    """
    found, depth = None, 0
    waiting = sizes
    while True:
        end = min(depth + STRIDE, 64)
        cells = waiting.groupBy(F.substring("bits", 1, end).alias("cell")).agg(F.sum("bytes").alias("bytes"), F.count("*").alias("rows"))
        prefixes = cells.select("bytes", "rows", F.explode(F.sequence(F.lit(depth), F.lit(end))).alias("depth"), "cell")
        prefixes = persisted(
            prefixes.groupBy("depth", F.expr("substring(cell, 1, depth)").alias("shard")).agg(F.sum("bytes").alias("shard_bytes"), F.sum("rows").alias("shard_rows"))
        )
        # a shard fits, or can't be split further, while the bucket it was split from did not fit
        fits = (F.col("shard_bytes") <= max_bytes) | (F.col("shard_rows") == 1) | (F.col("depth") == 64)
        split = prefixes.where(~fits).select((F.col("depth") + 1).alias("child_depth"), F.col("shard").alias("parent"))
        born = (F.col("depth") == F.col("child_depth")) & (F.expr("substring(shard, 1, depth - 1)") == F.col("parent"))
        new = prefixes.where(fits)
        new = new.where("depth = 0").unionByName(new.join(split, born, "left_semi"))
        found = new if found is None else found.unionByName(new)
        open_cells = prefixes.where(~fits & (F.col("depth") == end)).select("shard")
        if end == 64 or open_cells.isEmpty():
            return found.drop("depth")
        waiting = persisted(waiting.join(open_cells, F.substring("bits", 1, end) == F.col("shard"), "left_semi"))
        depth = end


def _text_bytes(text: Column) -> Column:
    return F.coalesce(F.octet_length(text), F.lit(0)).cast("long")


def _place(rows: DataFrame, max_bytes: int, key: str) -> DataFrame:
    """``rows`` (``key, bytes, row``, the last a number of its own for each) with ``shard, shard_bytes, shard_rows``."""
    sized = rows.select(key, "bytes", "row", row_bits(F.col(key), F.col("row")).alias("bits"))
    shards = persisted(_directory(sized.select("bytes", "bits"), max_bytes))
    lengths = sorted(r[0] for r in shards.select(F.length("shard")).distinct().collect())  # 65 at most
    prefixes = F.array(*(F.substring("bits", 1, n) for n in lengths)) if lengths else F.array().cast("array<string>")
    candidates = sized.select(key, "bytes", "row", F.explode(prefixes).alias("shard"))
    return candidates.join(shards, "shard")


def assign_shards(docs: DataFrame, max_bytes: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Give every row of ``docs`` a shard whose texts have at most ``max_bytes`` bytes of UTF-8 in all.

    Returns ``key, bytes, shard, shard_bytes, shard_rows``, a row per input row. A
    text over the limit has a shard of its own. A null text has 0 bytes. Rows with
    equal or null keys share shards as far as these fit, however many there are.
    An empty table has no shards. Other columns are ignored.
    """
    rows = persisted(docs.select(key, _text_bytes(F.col(text)).alias("bytes"), F.monotonically_increasing_id().alias("row")))
    return _place(rows, max_bytes, key).select(key, "bytes", "shard", "shard_bytes", "shard_rows")


def write_shards(docs: DataFrame, max_bytes: int, path: str, key: str = "doc_id", text: str = "text") -> None:
    """Write every row of ``docs`` once, to one folder per shard under ``path``, with shards as in ``assign_shards``.

    Rows are numbered and find their shards by these numbers, so keys may repeat or be null. Folders are named
    ``shard=<bits>``, with underscores after ``shard`` if ``docs`` has a column of that name.
    """
    name = "shard"
    while name in {column.lower() for column in docs.columns}:
        name += "_"
    numbered = persisted(docs.select(F.struct("*").alias("document"), F.monotonically_increasing_id().alias("row")))
    rows = numbered.select(F.col("document")[key].alias(key), _text_bytes(F.col("document")[text]).alias("bytes"), "row")
    placed = numbered.join(_place(rows, max_bytes, key).select("row", "shard"), "row").select("document.*", F.col("shard").alias(name))
    placed.repartition(name).write.partitionBy(name).parquet(path)


def document_shards(spark, tables_dir: str) -> DataFrame:
    """All documents dealt to shards of at most 8 MiB of text."""
    return assign_shards(spark.read.parquet(f"{tables_dir}/documents.parquet"), max_bytes=8 * 2**20)
