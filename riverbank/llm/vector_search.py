"""Nearest neighbours by inner product with a vantage-point tree per shard.

Vectors of a shard are given one more component that makes all equally long. Then the
largest inner product is the smallest Euclidean distance, for which the triangle
inequality tells which side of a sphere can't hold a nearer neighbour. Pruning is
relaxed by ``factor``: 1 keeps every branch that may hold one, so the search is exact;
smaller factors skip branches that are unlikely to.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: Vectors per shard, queries per block.
SHARD, BLOCK = 8192, 4096
#: Vectors that are compared without further branching.
LEAF = 512


class Tree:
    """Vantage-point tree over the rows of ``vectors``, searched for many queries at once."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray) -> None:
        order = np.argsort(ids, kind="stable")
        self.ids, self.vectors = ids[order], vectors[order]
        squares = np.einsum("ij,ij->i", self.vectors, self.vectors)
        self.longest = squares.max(initial=0.0)
        self.lifted = np.column_stack([self.vectors, np.sqrt(np.maximum(self.longest - squares, 0))])
        # where squares overflow, distances mean nothing, and all vectors are compared
        self.root = self._build(np.arange(len(ids))) if np.isfinite(self.longest) else (np.arange(len(ids)),)

    def _build(self, rows: np.ndarray) -> tuple:
        if len(rows) <= LEAF:
            return (rows,)
        point = self.lifted[rows[len(rows) // 2]]
        distances = np.linalg.norm(self.lifted[rows] - point, axis=1)
        radius = np.median(distances)
        inner = distances <= radius
        if inner.all():
            return (rows,)
        return point, radius, self._build(rows[inner]), self._build(rows[~inner])

    def search(self, ids: np.ndarray, queries: np.ndarray, k: int, factor: float) -> tuple[np.ndarray, np.ndarray]:
        """Ids and inner products of the ``k`` nearest per query, best first; -1 where there are fewer."""
        best = np.full((len(queries), k), -np.inf)
        found = np.full((len(queries), k), -1, dtype=np.int64)
        lengths = np.einsum("ij,ij->i", queries, queries)
        lifted = np.column_stack([queries, np.zeros(len(queries))])

        def visit(node: tuple, who: np.ndarray) -> None:
            if not len(who):
                return
            if len(node) == 1:
                rows = node[0]
                scores = queries[who] @ self.vectors[rows].T
                scores[ids[who][:, None] == self.ids[rows][None, :]] = -np.inf
                enough = min(k, len(rows))
                floor = np.maximum(best[who, -1], -np.partition(-scores, enough - 1, axis=1)[:, enough - 1] if enough == k else -np.inf)
                slack = 1e-12 * (1 + np.abs(np.where(np.isfinite(floor), floor, 0)))
                for q, row, least in zip(who, scores, floor - slack):
                    near = rows[(row >= least) & (row > -np.inf)]
                    if len(near):  # products of matrices may round equal vectors' scores differently
                        exact = np.concatenate([best[q], np.einsum("j,ij->i", queries[q], self.vectors[near])])
                        names = np.concatenate([found[q], self.ids[near]])
                        first = np.lexsort((names, -exact))[:k]
                        best[q], found[q] = exact[first], names[first]
                return
            point, radius, inner, outer = node
            distances = np.linalg.norm(lifted[who] - point, axis=1)
            inside = distances <= radius
            visit(inner, who[inside])
            visit(outer, who[~inside])
            reach = np.sqrt(np.maximum(lengths[who] + self.longest - 2 * best[who, -1], 0))  # distance of the k-th so far
            crossing = np.abs(distances - radius) <= factor * reach + 1e-9
            visit(outer, who[inside & crossing])
            visit(inner, who[~inside & crossing])

        visit(self.root, np.arange(len(queries)))
        return found, best


def usable(vectors: DataFrame) -> DataFrame:
    """``vec_id, embedding`` in double precision, without null, empty and zero vectors and those with a null, infinite or NaN component."""
    value = F.col("embedding").cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", value.alias("embedding")).where(
        F.col("vec_id").isNotNull() & F.col("embedding").isNotNull() & finite & F.exists("embedding", lambda x: x != 0)
    )


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, factor: float = 1.0) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each query, other than those with its own id.

    Both tables have ``vec_id, embedding``; see ``usable`` for the vectors that take
    part. Returns ``query_id, rank, vec_id, score``; ties go to the smaller id.
    Vectors of another dimension than the query's are no candidates for it. All rows
    are candidates, also those that share an id, but a repeated row counts once. Of
    queries that share an id, one is answered, the greatest component by component. Products too large for a double are infinite.

    Every shard meets every block of queries in a task of its own, so a task holds a
    bounded number of vectors whatever the size of the tables.
    """
    vectors, queries = usable(vectors).distinct(), usable(queries).groupBy("vec_id").agg(F.max("embedding").alias("embedding"))
    shards, blocks = vectors.count() // SHARD + 1, queries.count() // BLOCK + 1

    def dealt(table: DataFrame, own: str, count: int, other: str, others: int) -> DataFrame:
        part = F.pmod(F.xxhash64("vec_id"), F.lit(count)).cast("int")
        return table.withColumn(own, part).withColumn(other, F.explode(F.sequence(F.lit(0), F.lit(others - 1))))

    def search(some: pd.DataFrame, asking: pd.DataFrame) -> pd.DataFrame:
        parts = []
        by_size = dict(list(some.groupby(some["embedding"].map(len))))
        for size, block in asking.groupby(asking["embedding"].map(len)):
            if size in by_size:
                tree = Tree(by_size[size]["vec_id"].to_numpy(), np.stack(by_size[size]["embedding"].to_numpy()))
                found, scores = tree.search(block["vec_id"].to_numpy(), np.stack(block["embedding"].to_numpy()), k, factor)
                hit = found >= 0
                parts.append(pd.DataFrame({"query_id": np.repeat(block["vec_id"].to_numpy(), hit.sum(axis=1)), "vec_id": found[hit], "score": scores[hit]}))
        return pd.concat([pd.DataFrame({"query_id": [], "vec_id": [], "score": []}), *parts])

    left = dealt(vectors, "shard", shards, "block", blocks).groupBy("shard", "block")
    right = dealt(queries, "block", blocks, "shard", shards).groupBy("shard", "block")
    found = left.cogroup(right).applyInPandas(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark, tables_dir: str) -> DataFrame:
    """The 20 nearest vectors for every twentieth vector of the embeddings table."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest(vectors, vectors.where("vec_id % 20 = 0"))
