"""Toxicity scores from a linear classifier over character n-grams.

Each n-gram is scaled by its naive Bayes log-count ratio between toxic and other
labelled texts, and a logistic regression is fitted on the scaled presences (Wang
and Manning, 2012). Training sees a bounded sample of the labelled texts in one
task; scoring reads every text whole.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

#: Labelled texts that training uses at most, the first in hash order of their ids.
TRAINING_ROWS = 6000
#: N-grams that the regression weighs: those that differ most significantly between the classes.
FEATURES = 1500
#: Lengths of the n-grams in bytes of lower-case UTF-8.
GRAMS = (3, 4, 5, 6)
#: N-grams are hashed to this many bits.
BITS = 21
#: Strength of the penalty on squared weights.
PENALTY = 2.0

_STEP = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Model:
    """``features`` are sorted hashed n-grams; a text's log-odds are ``bias`` plus the weights of those it has."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def _grams(text: str | None) -> Iterator[np.ndarray]:
    """Hashed n-grams of a text at every position, one array per length."""
    codes = np.frombuffer((text or "").lower().encode(), dtype=np.uint8).astype(np.uint64) + np.uint64(1)
    hashed = np.zeros(len(codes) + 1, dtype=np.uint64)
    for n in range(1, max(GRAMS) + 1):
        if len(codes) < n:
            return
        hashed = (hashed[: len(codes) - n + 1] + codes[n - 1 :]) * _STEP
        hashed ^= hashed >> np.uint64(29)
        if n in GRAMS:
            yield (hashed >> np.uint64(64 - BITS)).astype(np.int32)


def fit(texts: list[str | None], toxic: np.ndarray) -> Model:
    """Fit on whole texts and their 0/1 labels. Without both classes, the score is the smoothed share of toxic texts."""
    size = 2**BITS
    toxic = np.asarray(toxic, dtype=bool)
    bias = float(np.log((toxic.sum() + 0.5) / ((~toxic).sum() + 1.0)))
    if not toxic.any() or toxic.all():
        return Model(np.empty(0, np.int32), np.empty(0), bias)
    present = [np.unique(np.concatenate([np.empty(0, np.int32), *_grams(t)])) for t in texts]
    counts = np.zeros((2, size))
    for grams, label in zip(present, toxic):
        counts[int(label)][grams] += 1
    totals = np.array([(~toxic).sum(), toxic.sum()], dtype=float)
    rates = (counts + 0.5) / (totals[:, None] + 1)
    pooled = (counts.sum(axis=0) + 1) / (totals.sum() + 2)
    significance = np.abs(rates[1] - rates[0]) / np.sqrt(pooled * (1 - pooled) * (1 / totals).sum())
    significance[counts.sum(axis=0) < 3] = 0
    features = np.sort(np.argsort(-significance, kind="stable")[:FEATURES]).astype(np.int32)
    ratios = np.log(rates[1][features] / rates[0][features])

    scaled = np.zeros((len(texts), len(features) + 1))
    scaled[:, -1] = 1
    for row, grams in zip(scaled, present):
        row[:-1] = np.isin(features, grams, assume_unique=True) * ratios
    weights = np.zeros(scaled.shape[1])
    weights[-1] = bias
    penalty = np.full(len(weights), PENALTY)
    penalty[-1] = 1e-6
    for _ in range(25):  # Newton steps
        chance = 1 / (1 + np.exp(-np.clip(scaled @ weights, -30, 30)))
        slope = scaled.T @ (chance - toxic) + penalty * weights
        curve = (scaled.T * np.maximum(chance * (1 - chance), 1e-9)) @ scaled
        step = np.linalg.solve(curve + np.diag(penalty), slope)
        weights -= step
        if np.abs(step).max() < 1e-6:
            break
    return Model(features, weights[:-1] * ratios, float(weights[-1]))


def train(docs: DataFrame, labels: DataFrame, training_rows: int = TRAINING_ROWS) -> Model:
    """Fit on ``labels`` (``doc_id, toxic``), joined with the texts of ``docs`` by id.

    Rows without an id or label take no part; an id labelled twice counts as toxic
    if either label says so. Only the sample of ids is broadcast, so its size is
    bounded by ``training_rows``, as is the number of texts, should ids stand for
    several. A repeated text counts once.
    """
    sample = (
        labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic_label"))
        .orderBy(F.xxhash64("doc_id"), "doc_id").limit(training_rows)
    )
    rows = docs.select("doc_id", "text").join(F.broadcast(sample), "doc_id").select("doc_id", "text", "toxic_label")
    rows = rows.orderBy(F.xxhash64("doc_id"), F.xxhash64("text")).limit(training_rows)

    def fit_one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = pd.concat([pd.DataFrame({"doc_id": [], "text": [], "toxic_label": []}), *batches])
        whole = whole.sort_values("doc_id", kind="stable").drop_duplicates("text")
        model = fit(whole["text"].tolist(), whole["toxic_label"].to_numpy(dtype=float) > 0)
        yield pd.DataFrame({"features": [model.features.tobytes()], "weights": [model.weights.tobytes()], "bias": [model.bias]})

    row = rows.repartition(1).mapInPandas(fit_one, "features binary, weights binary, bias double").first()
    if row is None:  # no labelled text
        return fit([], np.empty(0))
    return Model(np.frombuffer(row.features, np.int32), np.frombuffer(row.weights, np.float64), row.bias)


def score_text(model: Model, table: np.ndarray, text: str | None) -> float:
    """Chance that a text is toxic. ``table`` gives each hashed n-gram's index among the features, or -1."""
    found = [hit[hit >= 0] for grams in _grams(text) for hit in (table[grams],)]
    odds = model.bias + (model.weights[np.unique(np.concatenate(found))].sum() if found else 0.0)
    return float(1 / (1 + np.exp(-np.clip(odds, -700, 700))))


def toxicity(model: Model, text: Column) -> Column:
    """Column expression with the chance, 0 to 1, that each whole text is toxic. A null text counts as empty."""

    @pandas_udf("double")
    def scores(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        table = np.full(2**BITS, -1, dtype=np.int16)
        table[model.features] = np.arange(len(model.features))
        for texts in batches:
            yield pd.Series([score_text(model, table, t) for t in texts], dtype="float64")

    return scores(text)


def _training_labels(spark, tables_dir: str) -> tuple[DataFrame, Column]:
    """Labels without the held-out fifth of the ids, and the column that tells which ids are held out."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return spark.read.parquet(f"{tables_dir}/labels.parquet").where(~held_out), held_out


def drop_toxic(spark, docs: DataFrame, tables_dir: str) -> DataFrame:
    """``docs`` without the texts that are more likely toxic than not, by a model trained on the labels table.

    Null and empty texts have the score of an empty text. Repeated rows share their fate, and all columns stay.
    """
    labels, _ = _training_labels(spark, tables_dir)
    return docs.where(toxicity(train(docs, labels), F.col("text")) < 0.5)


def document_toxicity(spark, tables_dir: str) -> DataFrame:
    """Every document's toxicity ``score`` and ``predicted`` label; a fifth of the labels is ``held_out`` of training."""
    docs = spark.read.parquet(f"{tables_dir}/documents.parquet")
    labels, held_out = _training_labels(spark, tables_dir)
    scored = docs.select("doc_id", held_out.alias("held_out"), toxicity(train(docs, labels), F.col("text")).alias("score"))
    return scored.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))
