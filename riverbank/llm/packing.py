"""Pack tokenized documents into sequences of fixed length with as little waste as possible.

Only the number of pieces of each length, a table no longer than a sequence, decides
which lengths share a sequence. The plan fills the gap beside each long piece exactly
with one, two or three other lengths, found by their sums among the pieces that are
left, or else with those that fit best. Spark then deals the pieces out by their rank
among those of equal length.
"""

from __future__ import annotations

import base64
import os
import zlib
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbank.llm.common import persisted

#: Pieces of one length that are ranked in one group.
RANK_ROWS = 20_000


class Encoder:
    """Token ids as the tokenizer file gives them, computed by the faster of two libraries.

    ``folder`` holds one byte-level BPE vocabulary in both forms: ``byte_bpe_50k.json``
    and ``byte_bpe_50k.tiktoken``.
    """

    PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"

    def __init__(self, folder: str) -> None:
        with open(os.path.join(folder, "byte_bpe_50k.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, file)}
        self.folder = folder
        self.fast = tiktoken.Encoding("byte_bpe_50k", pat_str=self.PATTERN, mergeable_ranks=ranks, special_tokens={"<|endoftext|>": len(ranks)})

    def __call__(self, text: str) -> np.ndarray:
        longest = max(map(len, text.split()), default=0)
        if longest > 10_000 or len(text) - len(text.rstrip()) > 10_000 or " " * 10_000 in text:
            return np.array(self._exact().encode(text, add_special_tokens=False).ids, dtype="<u4")
        return np.array(self.fast.encode(text, allowed_special="all"), dtype="<u4")

    def _exact(self) -> Tokenizer:
        if not hasattr(self, "slow"):
            self.slow = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        return self.slow


def token_pieces(docs: DataFrame, tokenizer_dir: str, capacity: int, end_id: int, keep_ids: bool = False) -> DataFrame:
    """Tokenize each whole text, end it with ``end_id`` and cut it into pieces of at most ``capacity`` tokens.

    All pieces of a document but the first are full. Returns ``doc_id, piece, start,
    length, ids_crc32`` and, with ``keep_ids``, the token ``ids``. A null text counts
    as empty, so every row has at least one piece.
    """

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(tokenizer_dir)
        for batch in batches:
            for at in range(0, len(batch), 250):
                rows = []
                for doc_id, text in batch.iloc[at : at + 250].itertuples(index=False):
                    ids = np.append(encode(text or ""), np.uint32(end_id)).astype("<u4")
                    cuts = [0, *range(len(ids) % capacity or capacity, len(ids) + 1, capacity)]
                    for piece, (start, stop) in enumerate(zip(cuts, cuts[1:])):
                        own = ids[start:stop]
                        rows.append((doc_id, piece, start, len(own), zlib.crc32(own.tobytes()), own.astype(np.int32) if keep_ids else None))
                made = pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32", "ids"])
                made["doc_id"] = made["doc_id"].astype("string")
                yield made if keep_ids else made.drop(columns="ids")

    schema = "doc_id string, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * keep_ids
    id_type = docs.schema["doc_id"].dataType
    pieces = docs.select(F.col("doc_id").cast("string"), "text").mapInPandas(cut, schema)
    return pieces.withColumn("doc_id", F.col("doc_id").cast(id_type))


def _exact_fill(gap: int, left: np.ndarray, parts: int) -> tuple[int, ...] | None:
    """``parts`` lengths, 1 to 3, that are still left and add up to ``gap``, the largest first."""
    if gap < parts:
        return None
    if parts == 1:
        return (gap,) if left[gap] > 0 else None
    if parts == 2:
        a = np.arange(gap - 1, (gap - 1) // 2, -1)
        found = a[(left[a] > 0) & (left[gap - a] > (a == gap - a))]
        return (int(found[0]), gap - int(found[0])) if len(found) else None
    for a in np.flatnonzero(left[: gap - 1])[::-1].tolist():
        left[a] -= 1
        rest = _exact_fill(gap - a, left, 2)
        left[a] += 1
        if rest:
            return (a, *rest)
    return None


def _fill(gap: int, left: np.ndarray) -> list[int]:
    """Lengths that fill ``gap`` exactly or leave as little as possible; they are taken from ``left``."""
    lengths: list[int] = []
    while len(fitting := np.flatnonzero(left[: gap + 1])):
        longest = int(fitting[-1])
        if gap > 3 * longest:  # beyond any three pieces
            found = (longest,) * min(int(left[longest]), gap // longest - 2)
        else:
            tries = (_exact_fill(total, left, parts) for total in range(gap, 0, -1) for parts in (1, 2, 3))
            found = next(filter(None, tries))
        for length in found:
            left[length] -= 1
        lengths += found
        gap -= sum(found)
    return lengths


def plan_packing(counts: dict[int, int], capacity: int) -> list[tuple[tuple[int, ...], int]]:
    """Which lengths share a sequence: (lengths in order, number of such sequences).

    ``counts`` has the number of pieces of each length from 1 to ``capacity``. The
    longest pieces come first, as they are the hardest to place.
    """
    left = np.zeros(capacity + 1, dtype=np.int64)
    for length, count in counts.items():
        left[length] = count
    plan = []
    for length in range(capacity, 0, -1):
        while left[length] > 0:
            rest = left.copy()
            rest[length] -= 1
            lengths = (length, *_fill(capacity - length, rest))
            used = left - rest  # by one such sequence
            times = int((left[used > 0] // used[used > 0]).min())
            left -= times * used
            plan.append((lengths, times))
    return plan


def pack(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces`` with a ``length`` of at most ``capacity`` tokens each.

    Pieces of a sequence follow each other without gaps from offset 0. Repeated rows are packed each for itself.
    """
    pieces = persisted(pieces)
    counts = {r.length: r["count"] for r in pieces.groupBy("length").count().collect()}
    slots, ranks, sequence = [], defaultdict(int), 0
    for lengths, times in plan_packing(counts, capacity):
        offset = 0
        for length in lengths:
            slots.append((length, ranks[length], ranks[length] + times, sequence, offset))
            ranks[length] += times
            offset += length
        sequence += times
    table = pieces.sparkSession.createDataFrame(slots, "slot_length long, first_rank long, end_rank long, first_sequence long, offset long")

    groups = max(counts.values(), default=0) // RANK_ROWS + 1
    keys = [c for c in ("doc_id", "piece", "ids_crc32") if c in pieces.columns]
    dealt = pieces.withColumn("rank_group", F.pmod(F.xxhash64(*keys), F.lit(groups)))
    sizes = dealt.groupBy("length", "rank_group").count()
    before = Window.partitionBy("length").orderBy("rank_group").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    firsts = sizes.select("length", "rank_group", (F.sum("count").over(before) - F.col("count")).alias("first"))
    within = F.row_number().over(Window.partitionBy("length", "rank_group").orderBy(*keys)) - 1
    ranked = dealt.withColumn("within", within).join(firsts, ["length", "rank_group"]).withColumn("rank", F.col("first") + F.col("within"))
    placed = ranked.join(  # the table has a few rows per length up to the capacity, however many pieces there are
        F.broadcast(table), (F.col("length") == F.col("slot_length")) & (F.col("rank") >= F.col("first_rank")) & (F.col("rank") < F.col("end_rank"))
    )
    return placed.select(*pieces.columns, (F.col("first_sequence") + F.col("rank") - F.col("first_rank")).alias("sequence_id"), "offset")


def pack_documents(docs: DataFrame, tokenizer_dir: str, capacity: int = 1024, end_id: int = 2, keep_ids: bool = False) -> DataFrame:
    """Tokenize, cut and pack ``docs``: a row per piece as in ``token_pieces``, with its place.

    With ``keep_ids``, the pieces carry their token ids, ready to be laid out by sequence and offset.
    """
    return pack(token_pieces(docs, tokenizer_dir, capacity, end_id, keep_ids), capacity)


def document_sequences(spark, tables_dir: str) -> DataFrame:
    """All documents packed into sequences of 1,024 tokens; the tokenizer is in the folder ``TOKENIZER_DIR``."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    return pack_documents(docs, os.environ["TOKENIZER_DIR"])
