"""Near-duplicate documents by 64-bit SimHash, linked through vantage-point trees.

A text's fingerprint is the bitwise majority of its word-shingle hashes. Distinct
fingerprints are dealt to shards by their Hamming distances to a few vantage
points. By the triangle inequality a fingerprint can only have partners in shards
whose distance band it lies in or within the search radius of, so it also visits
those. Each shard then searches with a vantage-point tree of its own. Only a
bounded sample, used to choose the vantage points, reaches the driver.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbank.llm.common import join_on_key, persisted, with_key
from riverbank.llm.components import connected_components

#: Shingle hashes are XXH64 with this seed.
SEED = 42
#: Fingerprints that the driver sees to choose vantage points.
SAMPLE = 4096
#: Distinct fingerprints that a shard should own.
SHARD = 16_384
#: Fingerprints of a shard's tree that are compared without further branching.
LEAF = 256


def simhash(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit number; 0 without words."""
    words = (text or "").encode().lower().split()
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) >= shingle_words else [b" ".join(words)]
    hashes = np.array([xxhash.xxh64_intdigest(s, SEED) for s in shingles], dtype="<u8")
    ones = np.zeros(64, dtype=np.int64)
    for at in range(0, len(hashes), 65_536):
        bits = np.unpackbits(hashes[at : at + 65_536].view(np.uint8).reshape(-1, 8), axis=1)
        ones += bits.sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes)).view("<i8")[0])


def fingerprint_column(text: str, shingle_words: int) -> F.Column:
    """Column expression with the fingerprint of the text column named ``text``."""

    @pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return fingerprints(F.col(text))


def _distance(values: np.ndarray, point: np.uint64) -> np.ndarray:
    return np.bitwise_count(values ^ point)


def _vantage(values: np.ndarray, radius: int) -> tuple[np.uint64, int]:
    """Of a few points, the one whose median sphere has the fewest values near it, and that median."""
    tried = []
    for point in values[:: max(1, len(values) // 8)][:8]:
        distances = _distance(values, point)
        middle = int(np.median(distances))
        tried.append((int((np.abs(distances.astype(int) - middle) <= radius).sum()), int(point), middle))
    _, point, middle = min(tried)
    return np.uint64(point), middle


def _shard_tree(sample: np.ndarray, levels: int, radius: int) -> list[tuple[np.uint64, int]]:
    """Vantage points and spheres of a complete binary tree in heap order."""
    tree, parts = [], [sample]
    for _ in range(levels):
        below = []
        for part in parts:
            point, middle = _vantage(part if len(part) else sample, radius)
            tree.append((point, middle))
            inner = _distance(part, point) <= middle
            below += [part[inner], part[~inner]]
        parts = below
    return tree


def _route(tree: list[tuple[np.uint64, int]], levels: int, radius: int) -> Callable[[Iterator[pd.DataFrame]], Iterator[pd.DataFrame]]:
    """Deal fingerprints to shards, packed as one binary value per shard and batch.

    A pair in different shards is found once, in the shard with the larger number.
    """

    points, middles = np.array([p for p, _ in tree], dtype=np.uint64), np.array([m for _, m in tree], dtype=np.int64)

    def deal(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            values = batch["fp"].to_numpy().astype(np.int64).view(np.uint64)
            homes, visits = np.zeros(len(values), dtype=np.int64), [np.arange(len(values))]
            for level in range(levels):
                node = 2**level - 1 + homes
                homes = 2 * homes + (np.bitwise_count(values ^ points[node]) > middles[node])
                below = []
                for k, members in enumerate(visits, start=2**level - 1):
                    distances = _distance(values[members], points[k]).astype(int)
                    below += [members[distances <= middles[k] + radius], members[distances > middles[k] - radius]]
                visits = below
            rows = []
            for shard, members in enumerate(visits):
                for own, part in ((True, members[homes[members] == shard]), (False, members[homes[members] < shard])):
                    if len(part):
                        rows.append((shard, own, values[part].tobytes()))
            yield pd.DataFrame(rows, columns=["shard", "own", "fps"])

    return deal


def _block_links(some: np.ndarray, others: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Links that connect whatever lies within the radius, at most a few per value rather than all pairs."""
    for at in range(0, len(others), 4096):
        part = others[at : at + 4096]
        near = np.bitwise_count(some[:, None] ^ part[None, :]) <= radius
        i, j = np.nonzero(near)
        if len(i):
            first = near.argmax(axis=0)
            hit = np.unique(j)
            yield some[first[hit]], part[hit]
            pairs = np.unique(first[j] * len(some) + i)
            yield some[pairs // len(some)], some[pairs % len(some)]


def tree_links(own: np.ndarray, guests: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links among ``own`` and between ``own`` and ``guests`` that join all values within the radius."""
    left, right = [], []

    def link(a: np.ndarray, b: np.ndarray) -> None:
        apart = a != b
        left.append(a[apart])
        right.append(b[apart])

    todo = [(own, np.concatenate([own, guests]))]
    while todo:
        some, others = todo.pop()
        if not len(some) or not len(others):
            continue
        if len(some) <= LEAF:
            for a, b in _block_links(some, others, radius):
                link(a, b)
            continue
        point, middle = _vantage(some, radius)
        near, far = _distance(some, point), _distance(others, point)
        partners = others[far <= radius]
        link(np.full(len(partners), point), partners)
        if near.max() <= radius // 2:
            others, far = others[far > radius // 2], far[far > radius // 2]  # the rest are linked through the point
        inner = near <= middle
        if inner.all():
            half = len(some) // 2  # the point can't part them
            todo += [(some[:half], others), (some[half:], others)]
        else:
            todo.append((some[inner], others[far <= middle + radius]))
            todo.append((some[~inner], others[far.astype(int) > middle - radius]))
    return np.concatenate([*left, np.empty(0, np.uint64)]), np.concatenate([*right, np.empty(0, np.uint64)])


def local_roots(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each linked value with the least index of its component, from links between values."""
    values, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    a, b = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(values))
    while True:
        least = np.minimum(root[a], root[b])
        new = root.copy()
        for at in (a, b, root[a], root[b]):
            np.minimum.at(new, at, least)
        new = new[new]
        if (new == root).all():
            return values, values[root]
        root = new


def near_links(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Links ``a, b`` that connect all distinct fingerprints at most ``max_distance`` bits apart.

    ``fingerprints`` has one column of distinct 64-bit numbers. The links form a forest in each shard: two
    close fingerprints are always joined, if not always by a link of their own.
    """
    values = fingerprints.toDF("fp")
    levels = max(0, (values.count() // SHARD).bit_length())
    sample = [r.fp for r in values.orderBy(F.xxhash64("fp")).limit(SAMPLE).collect()]
    tree = _shard_tree(np.array(sample, dtype=np.int64).view(np.uint64), levels, max_distance) if sample else []
    levels = levels if sample else 0

    def search(group: pd.DataFrame) -> pd.DataFrame:
        own, guests = (np.frombuffer(b"".join(group["fps"][group["own"] == mine]), np.uint64) for mine in (True, False))
        a, b = local_roots(*tree_links(own, guests, max_distance))
        apart = a != b
        return pd.DataFrame({"a": a[apart].view(np.int64), "b": b[apart].view(np.int64)})

    dealt = values.mapInPandas(_route(tree, levels, max_distance), "shard long, own boolean, fps binary")
    return dealt.repartition(4 * 2**levels, "shard").groupBy("shard").applyInPandas(search, "a long, b long")


def near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Group the documents whose fingerprints are linked by chains of at most ``max_distance`` differing bits.

    Returns a row per input row: ``doc_id, text_hash, fingerprint, component_id,
    kept``. ``component_id`` is the least id in the group. ``kept`` marks the
    group's representative: the row with the least id, then the least text hash.

    A null text counts as empty. Texts without words have fingerprint zero and are
    linked like any other. Shorter texts than a shingle hash as a whole. Rows that
    repeat id and text are all marked like each other. Null ids come last; a group
    without any id has a null component. Other columns are ignored.
    """
    rows = persisted(
        docs.select(
            F.col(id_column).alias("doc_id"),
            F.xxhash64(F.coalesce(F.col(text_column), F.lit(""))).alias("text_hash"),
            fingerprint_column(text_column, shingle_words).alias("fingerprint"),
        )
    )
    first = F.min(F.struct(F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_hash")).alias("first")
    distinct = persisted(rows.groupBy("fingerprint").agg(first))
    roots = connected_components(near_links(distinct.select("fingerprint"), max_distance))
    linked = persisted(distinct.join(roots, distinct["fingerprint"] == roots["node"]).select("fingerprint", "root", "first"))
    firsts = linked.groupBy("root").agg(F.min("first").alias("group_first"))
    groups = linked.join(firsts, "root").select("fingerprint", "group_first")
    groups = distinct.join(groups, "fingerprint", "left").select("fingerprint", F.coalesce("group_first", "first").alias("first"))
    return rows.join(groups, "fingerprint").select(
        "doc_id", "text_hash", "fingerprint", F.col("first.doc_id").alias("component_id"),
        (F.col("doc_id").eqNullSafe(F.col("first.doc_id")) & (F.col("text_hash") == F.col("first.text_hash"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_distance: int = 4) -> DataFrame:
    """``docs`` with one document of each near-duplicate group, all columns kept.

    Rows that repeat both id and text are reduced to one; see ``near_duplicates`` for the other cases.
    """
    kept = near_duplicates(docs, shingle_words, max_distance).where("kept").select("doc_id", "text_hash").distinct()
    return join_on_key(with_key(docs), kept, "left_semi").dropDuplicates(["doc_id", "text_hash"]).select("document.*")


def document_components(spark, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents: ``doc_id, fingerprint`` in hexadecimal and ``component_id``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return near_duplicates(docs, shingle_words=4, max_distance=4).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"
    )
