"""Mine hard negatives: rows of other labels that are nearly as near to an anchor as its positives.

Every positive asks for the best negatives in a window of scores that ends at its own
score, and the windows of an anchor overlap. The positives' scores, as upper limits,
cut all scores into disjoint slots. Each task keeps the best few negatives per slot
of what it reads. In the slots of an anchor laid end to end, best first, the answer to
a positive starts where its slot does.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riverbank.llm.common import persisted

#: Anchors that one pass over the rows serves. With their vectors and limits, they are sent to every executor.
BLOCK = 8192
#: Rows that are compared with a block of anchors at a time.
ROWS = 512
#: Largest size of a scaled component. Products of vectors with up to 2,048 components then fit in 63 bits.
LARGEST = 2**26


def _scaled(vectors: DataFrame, scale: float) -> DataFrame:
    """``vec_id, label, vector`` with components ``floor(scale * x)``, without rows that take no part."""
    value = F.col("embedding").cast("array<double>")
    whole = F.transform(value, lambda x: F.floor(x * scale).cast("double"))
    fits = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x * scale) <= LARGEST))
    return vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & value.isNotNull() & fits).select("vec_id", "label", whole.alias("vector"))


def _products(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Inner products of whole-numbered rows, exact: by floating point while that is exact."""
    if a.shape[1] * np.abs(a).max(initial=0) * np.abs(b).max(initial=0) < 2**53:
        return (a @ b.T).astype(np.int64)
    return a.astype(np.int64) @ b.T.astype(np.int64)


def _first(rows: pd.DataFrame, groups: list[str], k: int) -> pd.DataFrame:
    """The ``k`` rows of each group with the highest scores, ties to the smaller id."""
    return rows.sort_values([*groups, "score", "vec_id"], ascending=[True] * len(groups) + [False, True], kind="stable").groupby(groups, sort=False).head(k)


def _best(rows: DataFrame, anchors: pd.DataFrame, limits: np.ndarray | None, k: int, least_ratio: float) -> DataFrame:
    """``anchor_id, slot, vec_id, score``: what each task finds best for each anchor of a block.

    Without ``limits``, these are the ``k`` first rows of the anchor's label, in slot 0. With them, a row of upper
    limits per anchor in descending order, they are the ``k`` first rows of other labels in each slot. Slot j holds
    the scores up to limit j but above limit j + 1.
    """
    slots = 1 if limits is None else limits.shape[1]
    sizes = anchors["vector"].map(len).to_numpy()
    blocks = {n: (np.flatnonzero(sizes == n), np.stack(anchors["vector"][sizes == n].to_list())) for n in np.unique(sizes)}
    ids, labels = anchors["vec_id"].to_numpy(), anchors["label"].to_numpy()
    lowest = None if limits is None else np.ceil(least_ratio * np.maximum(limits, 0).min(axis=1) - 1)  # none of an anchor's windows reaches below

    def search(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        best = pd.DataFrame({"anchor": [], "slot": [], "vec_id": [], "score": []}, dtype=np.int64)
        floor = np.full((len(ids), slots), np.iinfo(np.int64).min)  # the k-th score so far
        for batch in batches:
            for n, some in batch.groupby(batch["vector"].map(len)):
                if n not in blocks:
                    continue
                who, vectors = blocks[n]
                for at in range(0, len(some), ROWS):
                    part = some.iloc[at : at + ROWS]
                    scores = _products(vectors, np.stack(part["vector"].to_list()))
                    alike = labels[who][:, None] == part["label"].to_numpy()[None, :]
                    if limits is None:
                        slot = np.zeros_like(scores)
                        fit = alike & (ids[who][:, None] != part["vec_id"].to_numpy()[None, :])
                    else:
                        slot = sum((scores <= limits[who, j][:, None]).astype(np.int64) for j in range(slots)) - 1
                        fit = ~alike & (slot >= 0) & (scores >= lowest[who][:, None])
                    a, r = np.nonzero(fit & (scores >= floor[who[:, None], np.maximum(slot, 0)]))
                    if len(a):
                        new = pd.DataFrame({"anchor": who[a], "slot": slot[a, r], "vec_id": part["vec_id"].to_numpy()[r], "score": scores[a, r]})
                        best = _first(pd.concat([best, new]), ["anchor", "slot"], k)
                        full = best.groupby(["anchor", "slot"])["score"].agg(["size", "min"]).query("size == @k").reset_index()
                        floor[full["anchor"], full["slot"]] = full["min"]
        yield best.assign(anchor_id=ids[best["anchor"].to_numpy()])[["anchor_id", "slot", "vec_id", "score"]]

    return rows.mapInPandas(search, "anchor_id long, slot int, vec_id long, score long")


def _ranked(found: DataFrame, groups: list[str], k: int) -> DataFrame:
    order = Window.partitionBy(*groups).orderBy(F.col("score").desc(), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def _mined(rows: DataFrame, block: DataFrame, positives: int, k: int, least_ratio: tuple[int, int]) -> DataFrame | None:
    anchors = block.toPandas()
    if anchors.empty:
        return None
    near = persisted(_ranked(_best(rows, anchors, None, positives, 0), ["anchor_id"], positives).select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"), (F.col("rank") - 1).alias("from_slot")))
    known = near.toPandas()
    limits = np.full((len(anchors), positives), np.iinfo(np.int64).min)
    limits[pd.Index(anchors["vec_id"]).get_indexer(known["anchor_id"]), known["from_slot"]] = known["positive_score"]

    slots = _ranked(_best(rows, anchors, limits, k, least_ratio[0] / least_ratio[1]), ["anchor_id", "slot"], k)
    # in this order, whatever a positive may take follows its slot's start
    laid_out = slots.groupBy("anchor_id").agg(F.array_sort(F.collect_list(F.struct("slot", (-F.col("score")).alias("below"), "vec_id"))).alias("negatives"))
    low, high = least_ratio
    window = F.filter("negatives", lambda x: (x["slot"] >= F.col("from_slot")) & (-x["below"] * high >= F.col("positive_score") * low))
    taken = near.join(laid_out, "anchor_id").select("anchor_id", "positive_id", "positive_score", F.posexplode(F.slice(window, 1, k)).alias("at", "negative"))
    return taken.select(
        "anchor_id", "positive_id", (F.col("at") + 1).alias("rank"), F.col("negative.vec_id").alias("negative_id"), "positive_score", (-F.col("negative.below")).alias("negative_score"),
    )


def hard_negatives(vectors: DataFrame, anchors: DataFrame, positives: int = 5, k: int = 5, least_ratio: tuple[int, int] = (80, 100), scale: float = 256) -> DataFrame:
    """For each anchor and each of its nearest rows of the same label, the ``k`` best rows of other labels.

    Both tables have ``vec_id, embedding, label``, with ids and labels of whole numbers. Components become
    ``floor(scale * x)``, so that scores, their inner products, are whole numbers and every run gives the same ones.
    A negative scores at most as much as the positive and at least ``least_ratio`` (numerator, denominator) of it.
    Returns ``anchor_id, positive_id, rank, negative_id, positive_score, negative_score``; higher scores come first,
    ties go to the smaller id.

    Rows without an id, label or vector, or with a null, infinite, NaN or huge component (see ``LARGEST``) take no
    part. Vectors of another dimension than the anchor's are neither positives nor negatives for it. An anchor is
    never its own positive, and an anchor given twice counts once, with the first of its labels and vectors.
    Repeated rows of ``vectors`` count each for itself. Other columns are ignored.

    Rows stay where they are read: anchors come to them in blocks of bounded size, one pass over the rows for the
    positives and one for the negatives of each block, and only the best few per anchor, slot and task are shuffled.
    """
    rows = persisted(_scaled(vectors, scale))
    chosen = persisted(_scaled(anchors, scale).groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("first")).select("vec_id", "first.*"))
    blocks = 2 * chosen.count() // BLOCK + 1  # half full on average, as hashing fills them unevenly
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks))
    mined = [_mined(rows, chosen.where(block == number), positives, k, least_ratio) for number in range(blocks)]
    found = [m for m in mined if m is not None]
    nothing = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
    return reduce(DataFrame.unionByName, found) if found else vectors.sparkSession.createDataFrame([], nothing)
