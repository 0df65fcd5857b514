"""Mix the sources of a corpus to target weights, cutting each source at its exact budget.

Documents get hash-random keys. Each source is range-sorted by key: equal ranges of
the random keys hold about equally many documents however large the source, so each
range is summed on its own and only range totals are summed across ranges.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbank.llm.common import join_on_key, persisted, with_key

#: Documents that one range of keys should hold.
RANGE_ROWS = 20_000


def word_count(text: Column) -> Column:
    """Number of runs of characters other than ASCII white space; 0 for null."""
    return F.coalesce(F.regexp_count(text, F.lit(r"[^\x20\x09-\x0D]+")), F.lit(0)).cast("long")


def source_targets(sizes: DataFrame, weights: tuple[int, ...], max_epochs: int) -> DataFrame:
    """Each source's share of all words by weight, none above ``max_epochs`` times its size.

    ``sizes`` has a row per ``source`` with ``source_size``. Sources in code-point
    order, null last, take the weights in turn. What a source can't take is shared
    by the others by weight. In order of size per weight, the capped sources come
    first; the rest share what those leave.
    """
    order = Window.orderBy(F.col("source").asc_nulls_last())
    turn = (F.row_number().over(order) - 1) % len(weights) + 1
    weighed = sizes.withColumn("weight", F.element_at(F.array(*map(F.lit, weights)), turn).cast("double"))
    weighed = weighed.withColumn("cap", F.col("source_size") * F.lit(max_epochs)).withColumn("fill", F.col("cap") / F.col("weight"))
    everyone = Window.partitionBy()
    by_fill = Window.orderBy("fill", F.col("source").asc_nulls_last())
    left = F.sum("source_size").over(everyone) - F.coalesce(F.sum("cap").over(by_fill.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    level = left / F.sum("weight").over(by_fill.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    levels = weighed.withColumn("level", level)
    shared = F.max(F.when(F.col("level") <= F.col("fill"), F.col("level"))).over(everyone)
    target = F.least(F.col("cap").cast("double"), F.coalesce(shared, F.lit(float("inf"))) * F.col("weight"))
    return levels.select("source", "source_size", target.alias("target"))


def mix(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3, seed: int = 17) -> DataFrame:
    """How many words of each document the mix takes.

    Returns a row per input row: ``doc_id, text_hash, size, source_size, target,
    taken``. A source's documents are taken whole in random but repeatable order,
    again from the start if its budget exceeds its size, and the last one in part,
    so that each source's ``taken`` adds up to its target rounded to whole words.

    Null and empty texts have size 0 and are never taken. A null source is a source
    of its own. Rows without an id, or that repeat one, are ordered by their text.
    Other columns are ignored.
    """
    text = F.coalesce("text", F.lit(""))
    rows = persisted(docs.select("doc_id", "source", F.xxhash64(text).alias("text_hash"), word_count(F.col("text")).alias("size")))
    # without the sign bit, keys spread evenly over 0 to 2^63
    keyed = rows.withColumn("key", F.xxhash64("doc_id", "text_hash", F.lit(seed)).bitwiseAND(F.lit(2**63 - 1)))
    ranges = rows.count() // RANGE_ROWS + 1
    keyed = keyed.withColumn("key_range", F.floor(F.col("key") / F.lit(2.0**63 / ranges)).cast("int"))

    totals = keyed.groupBy("source", "key_range").agg(F.sum("size").alias("range_size"))
    before = Window.partitionBy("source").orderBy("key_range").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    offsets = totals.withColumn("offset", F.sum("range_size").over(before) - F.col("range_size")).drop("range_size")
    targets = source_targets(totals.groupBy("source").agg(F.sum("range_size").alias("source_size")), weights, max_epochs)
    named = offsets.withColumnsRenamed({"source": "of", "key_range": "part"}).join(targets, F.col("of").eqNullSafe(F.col("source"))).drop("source")

    running = Window.partitionBy("source", "key_range").orderBy("key", "doc_id", "text_hash").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    placed = keyed.withColumn("within", F.sum("size").over(running) - F.col("size"))
    placed = placed.join(named, F.col("source").eqNullSafe(F.col("of")) & (F.col("key_range") == F.col("part")))
    budget = F.round("target").cast("long")
    epochs = F.when(F.col("source_size") > 0, F.floor(F.try_divide(budget, F.col("source_size")))).otherwise(0).cast("long")
    rest = budget - epochs * F.col("source_size") - F.col("offset") - F.col("within")
    taken = epochs * F.col("size") + F.greatest(F.lit(0), F.least(rest, F.col("size")))
    return placed.select("doc_id", "text_hash", "size", "source_size", "target", taken.cast("long").alias("taken"))


def mixed_documents(docs: DataFrame, weights: tuple[int, ...] = (1, 2, 3), max_epochs: int = 3) -> DataFrame:
    """The mix as documents: each appears as often as the mix takes it, rounded to whole documents.

    All columns are kept. Rows that repeat id and text get equally many copies. Texts without words are left out.
    """
    copies = (
        mix(docs, weights, max_epochs).groupBy("doc_id", "text_hash")
        .agg(F.round(F.avg(F.try_divide("taken", "size"))).cast("int").alias("copies")).where("copies > 0")
    )
    chosen = join_on_key(with_key(docs), copies, "inner")
    return chosen.select("document", F.explode(F.sequence(F.lit(1), "copies"))).select("document.*")


def document_mix(spark, tables_dir: str) -> DataFrame:
    """Words that a mix of all sources, weighed 1, 2 and 3 in turn, takes from each document."""
    return mix(spark.read.parquet(f"{tables_dir}/documents.parquet")).drop("text_hash")
