"""Find secrets in whole texts with fixed patterns and a small convolutional network.

Patterns find what announces itself: assignments to words like ``password``, access keys
and long hexadecimal numbers. Any other long run of letters and digits is a candidate
too. A network over the characters of each candidate and the text around it tells keys
and tokens from words and numbers. It is trained on labelled findings, its scores are
calibrated on findings kept out of training, and its thresholds are the highest that
still find a wanted share of the secrets among those.
"""

from __future__ import annotations

import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pandas_udf

from riverbank.llm.common import persisted

#: Characters before and after a candidate that the network sees.
BEFORE, AFTER = 24, 8
#: Findings of either class that training uses at most, the first in hash order, and their longest value.
TRAINING_FINDINGS, TRAINING_CHARS = 3000, 400
#: The share of secrets that thresholds must find among findings kept out of training.
RECALL = 0.95

#: Kinds of spans that patterns find: the pattern, the group that holds the value, and the value's least length.
PATTERNS = {
    "assign": (re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A | re.I), 2, 8),
    "access": (re.compile(r"AKIA[A-Z0-9]+"), 0, 16),
    "hex": (re.compile(r"[0-9a-f]{32,}"), 0, 32),
}
#: Candidates of the network: whole runs, called ``assigned`` behind an equals sign or a colon and else ``loose``.
RUN = re.compile(r"(?<![A-Za-z0-9+/_-])[A-Za-z0-9+/_-]{16,}={0,2}")
ASSIGNED = re.compile(r"""[:=]\s*["'`]?\Z""")
KINDS = (*PATTERNS, "assigned", "loose")

CANDIDATES = "array<struct<kind:string,start:int,end:int,before:string,value:string,after:string>>"
SPANS = "array<struct<kind:string,start:int,end:int,score:double>>"


def candidates(text: str) -> list[dict]:
    """What patterns find in a text, leftmost first and without overlaps for each, and the long runs that touch none of it."""
    found = []
    for kind, (pattern, group, least) in PATTERNS.items():
        found += [(m.start(), kind, m.end(), m.start(group)) for m in pattern.finditer(text) if m.end(group) - m.start(group) >= least]
    taken = sorted((start, end) for start, _, end, _ in found)
    at = 0
    for m in RUN.finditer(text):
        while at < len(taken) and taken[at][1] <= m.start():
            at += 1
        if at == len(taken) or taken[at][0] >= m.end():
            found.append((m.start(), "assigned" if ASSIGNED.search(text, max(0, m.start() - BEFORE), m.start()) else "loose", m.end(), m.start()))
    found.sort(key=lambda f: (f[0], KINDS.index(f[1])))
    return [
        {"kind": kind, "start": start, "end": end, "before": text[max(0, value - BEFORE) : value], "value": text[value:end], "after": text[end : end + AFTER]}
        for start, kind, end, value in found
    ]


def scan(docs: DataFrame) -> DataFrame:
    """``doc_id, candidates`` for each whole text. Null and empty texts have no candidates; repeated rows are scanned each for itself."""

    @pandas_udf(CANDIDATES)
    def of(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            yield pd.Series([candidates(text or "") for text in batch], dtype=object)

    return docs.select("doc_id", of(F.col("text")).alias("candidates"))


# ---------------------------------------------------------------- the network


def _traits() -> np.ndarray:
    """What the network sees of each ASCII character, other characters (128) and text edges (129): its letter and its kind."""
    kinds = ["0123456789", "abcdef", "ghijklmnopqrstuvwxyz", "ABCDEF", "GHIJKLMNOPQRSTUVWXYZ", "aeiouyAEIOUY", "+/_-", ":=", "\"'`", " \t\r\n", ".", "@"]
    rows = np.zeros((130, 26 + len(kinds) + 3), dtype=np.float32)
    for code in range(128):
        letter = string.ascii_lowercase.find(chr(code).lower())
        if letter >= 0:
            rows[code, letter] = 1
        rows[code, 26 : 26 + len(kinds)] = [chr(code) in kind for kind in kinds]
        rows[code, -3] = not rows[code].any()
    rows[128, -2] = rows[129, -1] = 1
    return rows


TRAITS = _traits()
#: Characters under a filter, filters, and pooled values per candidate.
WIDTH, FILTERS = 5, 16
POOLED = 4 * FILTERS + 1
#: Positions that are convolved at a time, so that very long candidates need no more memory than short ones.
POSITIONS = 2**17


@dataclass
class Network:
    """Filters over neighbouring characters, whose strongest and mean answers before, in and after the value are weighed."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    bias: np.ndarray
    #: Slope and offset of the calibrated log-odds, then the thresholds for ``assigned`` and ``loose`` candidates.
    decision: np.ndarray

    SHAPES = ((WIDTH, TRAITS.shape[1], FILTERS), (FILTERS,), (POOLED,), (1,), (4,))

    def flat(self) -> np.ndarray:
        return np.concatenate([np.ravel(p) for p in (self.filters, self.offsets, self.weights, self.bias, self.decision)])

    @classmethod
    def from_flat(cls, numbers) -> Network:
        ends = np.cumsum([int(np.prod(shape)) for shape in cls.SHAPES])
        return cls(*(part.reshape(shape).copy() for part, shape in zip(np.split(np.asarray(numbers, dtype=float), ends[:-1]), cls.SHAPES)))


def _encode(findings: list[tuple[str, str, str]]) -> tuple[np.ndarray, np.ndarray]:
    """Character codes of all findings in one row, and at each the number of its section: before, in or after a value."""
    codes, sections = [], []
    edge = np.full(WIDTH // 2 + 1, 129)
    for k, parts in enumerate(findings):
        before, value, after = (np.minimum(np.frombuffer(p.encode("utf-32-le", "replace"), dtype=np.uint32), 128) for p in parts)
        codes += [edge, before, value, after, edge]
        sections.append(np.repeat([3 * k, 3 * k + 1, 3 * k + 2], [len(before) + len(edge), len(value), len(after) + len(edge)]))
    return np.concatenate(codes).astype(np.int64), np.concatenate(sections)


def _answers(net: Network, codes: np.ndarray) -> np.ndarray:
    """Every filter's answer at every position but the outermost."""
    seen = TRAITS @ net.filters  # what each character adds at each place under a filter
    inner = len(codes) - WIDTH + 1
    return np.maximum(sum(seen[j][codes[j : j + inner]] for j in range(WIDTH)) + net.offsets, 0)


def _pool(net: Network, codes: np.ndarray, sections: np.ndarray) -> np.ndarray:
    """``POOLED`` values per finding."""
    count = (sections[-1] + 1) // 3
    strongest, total = np.zeros((3 * count, FILTERS)), np.zeros((3 * count, FILTERS))
    for at in range(0, len(codes) - WIDTH + 1, POSITIONS):
        answers = _answers(net, codes[at : at + POSITIONS + WIDTH - 1])
        where = sections[at + WIDTH // 2 :][: len(answers)]
        starts = np.flatnonzero(np.diff(where, prepend=-1))
        strongest[where[starts]] = np.maximum(strongest[where[starts]], np.maximum.reduceat(answers, starts))
        total[where[starts]] += np.add.reduceat(answers, starts)
    lengths = np.bincount(sections, minlength=3 * count)[1::3]
    return np.column_stack([strongest.reshape(count, -1), total[1::3] / lengths[:, None], np.log(lengths) / 4])


def log_odds(net: Network, findings: list[tuple[str, str, str]]) -> np.ndarray:
    """Calibrated log-odds that each (before, value, after) is a secret. Values must not be empty."""
    odds = np.empty(0)
    for at in range(0, len(findings), 1000):
        odds = np.append(odds, _pool(net, *_encode(findings[at : at + 1000])) @ net.weights + net.bias)
    return net.decision[0] * odds + net.decision[1]


def _chance(odds: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))


def _slopes(net: Network, codes: np.ndarray, sections: np.ndarray, secret: np.ndarray, importance: np.ndarray) -> list[np.ndarray]:
    """How the weighed loss over some findings changes with filters, offsets, weights and bias."""
    pooled = _pool(net, codes, sections)
    error = (_chance(pooled @ net.weights + net.bias) - secret) * importance
    back = error[:, None] * net.weights
    strongest = pooled[:, : 3 * FILTERS].reshape(-1, FILTERS)
    answers, where = _answers(net, codes), sections[WIDTH // 2 : len(sections) - WIDTH // 2]
    slope = np.where(answers == strongest[where], back[:, : 3 * FILTERS].reshape(-1, FILTERS)[where], 0)
    value = where % 3 == 1
    lengths = np.bincount(sections)[where[value]]
    slope[value] += back[where[value] // 3, 3 * FILTERS : 4 * FILTERS] / lengths[:, None]
    slope = np.where(answers > 0, slope, 0)
    traits = [TRAITS[codes[j : j + len(slope)]] for j in range(WIDTH)]
    return [np.stack([t.T @ slope for t in traits]), slope.sum(axis=0), pooled.T @ error, error.sum(keepdims=True)]


def _learn(findings: list[tuple[str, str, str]], secret: np.ndarray, passes: int = 12, rate: float = 0.01) -> Network:
    """Fit by stochastic descent with adaptive steps; both classes count alike."""
    random = np.random.default_rng(7)
    net = Network(*(random.normal(0, 0.15, shape) for shape in Network.SHAPES[:3]), np.zeros(1), np.array([1.0, 0, 0.5, 0.5]))
    parts = [net.filters, net.offsets, net.weights, net.bias]
    mean, square = ([np.zeros_like(p) for p in parts] for _ in range(2))
    shares = np.where(secret > 0, 0.5 / max(secret.mean(), 1e-9), 0.5 / max(1 - secret.mean(), 1e-9))
    step = 0
    for _ in range(passes):
        order = random.permutation(len(findings))
        for at in range(0, len(order), 128):
            some = order[at : at + 128]
            slopes = _slopes(net, *_encode([findings[k] for k in some]), secret[some], shares[some] / len(some))
            step += 1
            for part, slope, m, s in zip(parts, slopes, mean, square):
                slope = slope + 1e-4 * part
                m += 0.1 * (slope - m)
                s += 0.001 * (slope**2 - s)
                part -= rate * (m / (1 - 0.9**step)) / (np.sqrt(s / (1 - 0.999**step)) + 1e-8)
    return net


def _calibrate(odds: np.ndarray, secret: np.ndarray) -> tuple[float, float]:
    """Slope and offset that turn log-odds into those of the true shares (Platt, 1999)."""
    target = np.where(secret > 0, (secret.sum() + 1) / (secret.sum() + 2), 1 / ((1 - secret).sum() + 2))
    x = np.column_stack([odds, np.ones(len(odds))])
    best = np.array([1.0, 0.0])
    for _ in range(50):
        chance = _chance(x @ best)
        curve = (x.T * np.maximum(chance * (1 - chance), 1e-9)) @ x + 1e-6 * np.eye(2)
        best -= np.clip(np.linalg.solve(curve, x.T @ (chance - target)), -1, 1)
    return max(best[0], 1e-3), best[1]


def fit(findings: pd.DataFrame, recall: float = RECALL) -> Network | None:
    """Train on ``before, value, after, secret``. Without both classes there is no network.

    Every secret is also shown with characters drawn from wider alphabets, as secrets in other encodings have, and
    where another finding stands, so that the network doesn't rely on words like ``token`` before it. What is no
    secret is also shown in capitals. A quarter of the findings calibrates scores and sets the thresholds.
    """
    findings = findings.sort_values(["value", "before", "after"], kind="stable").reset_index(drop=True)
    if findings.empty or findings["secret"].nunique() < 2:
        return None
    random = np.random.default_rng(11)
    alphabets = [string.ascii_letters + string.digits, string.ascii_uppercase + string.digits, string.ascii_letters + string.digits + "+/_-", string.hexdigits[:16]]
    plain = findings.loc[findings["secret"] == 0, ["before", "after"]].to_numpy()
    shown, secret, kept = [], [], []
    for k, row in enumerate(findings.itertuples(index=False)):
        views = [(row.before, row.value, row.after)]
        if row.secret:
            for alphabet in alphabets:
                value = "".join(np.array(list(alphabet))[random.integers(0, len(alphabet), max(len(row.value), 16))])
                views.append((row.before, value, row.after))
                before, after = plain[random.integers(len(plain))]
                views.append((before, value, after))
        else:
            views.append((row.before.upper(), row.value.upper(), row.after.upper()))
        shown += views
        secret += [float(row.secret)] * len(views)
        kept += [k % 4 == 3] * len(views)
    secret, kept = np.array(secret), np.array(kept)
    if len(set(secret[~kept])) < 2 or len(set(secret[kept])) < 2:
        kept[:] = False
    net = _learn([s for s, k in zip(shown, kept) if not k], secret[~kept])
    judged, truth = (shown, secret) if not kept.any() else ([s for s, k in zip(shown, kept) if k], secret[kept])
    net.decision[:2] = _calibrate(log_odds(net, judged), truth)
    chances, assigned = _chance(log_odds(net, judged)), np.array([bool(ASSIGNED.search(before)) for before, _, _ in judged])
    for place, these in enumerate((assigned, ~assigned)):
        found = np.sort(chances[these & (truth > 0)])
        if len(found):
            net.decision[2 + place] = found[int((1 - recall) * len(found))]
    return net


# ---------------------------------------------------------------- over tables


def findings_by_pattern(scanned: DataFrame, most: int = TRAINING_FINDINGS) -> DataFrame:
    """Labelled findings from a corpus that has no labels: ``before, value, after, secret``.

    What a pattern finds is labelled a secret, any other candidate isn't one. A value counts once. The sample is bounded by ``most`` of either class.
    """
    found = scanned.select(F.inline("candidates")).where(F.length("value") <= TRAINING_CHARS)
    labelled = persisted(
        found.groupBy("value").agg(F.min(F.struct("before", "after")).alias("place"), F.max(F.col("kind").isin(*PATTERNS).cast("int")).alias("secret"))
        .select("place.before", "value", "place.after", "secret")
    )
    first = [labelled.where(F.col("secret") == secret).orderBy(F.xxhash64("value"), "value").limit(most) for secret in (0, 1)]
    return first[0].unionByName(first[1])


def train(findings: DataFrame) -> Network | None:
    """Train in one task on labelled findings, ``before, value, after, secret`` (0 or 1), which must be few enough for it.

    Rows with a null are left out, as are those with an empty value.
    """

    def fit_one(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        whole = [batch for batch in batches if len(batch)]
        net = fit(pd.concat(whole)) if whole else None
        if net:
            yield pd.DataFrame({"numbers": [net.flat()]})

    usable = findings.select("before", "value", "after", F.col("secret").cast("int").alias("secret")).dropna().where("value != ''")
    row = usable.repartition(1).mapInPandas(fit_one, "numbers array<double>").first()
    return Network.from_flat(row.numbers) if row else None


def secret_spans(found: Column, net: Network | None) -> Column:
    """The candidates that count: ``kind, start, end, score`` by start, in code points.

    What patterns find always counts. Others do if the network scores them at their kind's threshold or above.
    Without a network, patterns decide alone, with score 1.
    """

    def judged(row: list[dict] | None) -> list[dict]:
        row = [] if row is None else list(row)
        if not row:
            return []
        scores = _chance(log_odds(net, [(c["before"], c["value"], c["after"]) for c in row])) if net else np.ones(len(row))
        least = dict.fromkeys(PATTERNS, 0.0) | ({"assigned": net.decision[2], "loose": net.decision[3]} if net else {"assigned": 2, "loose": 2})
        return [{"kind": c["kind"], "start": c["start"], "end": c["end"], "score": float(s)} for c, s in zip(row, scores) if s >= least[c["kind"]]]

    @pandas_udf(SPANS)
    def of(rows: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in rows:
            yield pd.Series([judged(row) for row in batch], dtype=object)

    return of(found)


def find_secrets(docs: DataFrame, findings: DataFrame | None = None) -> DataFrame:
    """``doc_id, spans`` for each row: every secret in the whole text, with its kind, place and score.

    ``findings`` are labelled examples for ``train``. Without them, the patterns label the corpus's own candidates, which
    is less exact: secrets that no pattern finds then count as examples of what is none.
    Null and empty texts have no spans. Repeated rows and null ids are scanned each for itself, other columns are ignored.
    Texts are read once: candidates and the few characters around them are kept for training and scoring.
    """
    scanned = persisted(scan(docs))
    net = train(findings_by_pattern(scanned) if findings is None else findings)
    return scanned.select("doc_id", secret_spans(F.col("candidates"), net).alias("spans"))


def document_secrets(spark, tables_dir: str) -> DataFrame:
    """Secrets in every document: how many the patterns find, a checksum of their places, and all spans."""

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kinds(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of_kinds(kind)).cast("long").alias(f"n_{kind}") for kind in PATTERNS]
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return found.select("doc_id", *counts, F.sha2(listed(of_kinds(*PATTERNS)), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"))
