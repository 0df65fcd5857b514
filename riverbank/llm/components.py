"""Connected components of a link table that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riverbank.llm.common import persisted


def _to_least_neighbour(links: DataFrame) -> DataFrame:
    """Each link (u, v) with ``m``, the least of u and its neighbours.

    The minimum is an aggregate joined back rather than a window, so that a node
    with a large share of all links is combined before the shuffle and its
    partition can be split in the join.
    """
    least = links.groupBy("u").agg(F.min("v").alias("m"))
    return links.join(least, "u").withColumn("m", F.least("u", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the least node it can reach.

    ``links`` has two columns of node numbers, one row per link, in any direction
    and with any repeats. Links with a null end and links of a node to itself are
    ignored. Returns ``node, root`` for every node with a link, roots included.

    Alternates the large-star and small-star steps (Kiveris et al., 2014) until the links stop changing.
    """
    a, b = (F.col(c) for c in links.columns)
    proper = links.where(a.isNotNull() & b.isNotNull() & (a != b))
    stars = persisted(proper.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct())
    before = None
    while True:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _to_least_neighbour(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        near = _to_least_neighbour(large)
        stars = persisted(
            near.select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v")).where("u != v").distinct()
        )
        now = stars.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("root")).distinct()
    return stars.select(F.col("u").alias("node"), F.col("v").alias("root")).unionByName(roots)
