"""Secret scans: patterns against plain expressions, the network on made-up secrets that it didn't see in training."""

from __future__ import annotations

import re
import string

import numpy as np
import pytest

from riverbank.llm import secret_scan as S
from tests.llm import rows

#: All credentials here are made up for these tests.
TEXTS = [
    'token = "0123456789abcdef0123456789abcdef01234567" x', "PASSWORD: short", "api-key=abcdefgh APIKEY='abcdefgh.' api_key =  Zz9/+_-=.", "ſecret=abcdefgh toKen=abcdefgh",
    "AKIA" + "Q" * 12 + " AKIA" + "Q" * 11 + " xAKIAAKIA1234567890", "é" * 3 + "0123456789abcdef" * 2 + "0123456789abcdef0123456789abcde", "secret==secret=secret=abcdefgh", "passwd:12345678:token=12345678",
    "f" * 50_000, None, "",
]


def by_plain_search(text: str) -> list[tuple[int, int, int]]:
    letters = "".join(f"[{c.upper()}{c}]" if c.isalpha() else c for c in "(password|passwd|secret|token|api_?key)")
    found = [(m.start(), 0, m.end()) for m in re.finditer(letters + r"""["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""", text) if len(m[2]) >= 8]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 16]
    return sorted(found + [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 32])


@pytest.mark.parametrize("text", [t for t in TEXTS if t] + [rows.LONG])
def test_patterns(text):
    kinds = list(S.PATTERNS)
    found = [(c["start"], kinds.index(c["kind"]), c["end"]) for c in S.candidates(text) if c["kind"] in kinds]
    assert found == by_plain_search(text)


def invented(seed: int) -> tuple[list[str], list[tuple[str, str, str]], list[tuple[str, str, str]]]:
    """Texts with assigned secrets, and secrets and words in places like those where the patterns find nothing."""
    random = np.random.default_rng(seed)

    def of(alphabet, size):
        return "".join(np.array(list(alphabet))[random.integers(0, len(alphabet), size)])

    def word():
        return "".join(np.array(["tion", "ing", "an", "der", "re", "con", "mente", "au"])[random.integers(0, 8, 7)])

    texts = [f"we {word()} and token = \"{of('0123456789abcdef', 40)}\" for {of('0123456789', 16)} {word()}" for _ in range(150)]
    secrets = [(f"{word()[:9]} is ", of(string.ascii_letters + string.digits, 32), " now") for _ in range(100)]
    return texts, secrets, [(f"{word()[:9]} is ", w, " now") for _ in range(100) for w in (word(), of("0123456789", 16))]


def test_the_network_finds_unseen_secrets(spark):
    texts, secrets, _ = invented(1)
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    findings = S.findings_by_pattern(S.scan(docs))
    net = S.train(findings)
    _, secrets, words = invented(2)
    assert (S._chance(S.log_odds(net, secrets)) >= net.decision[3]).mean() >= 0.9
    assert (S._chance(S.log_odds(net, words)) >= net.decision[3]).mean() <= 0.02
    assert np.allclose(S.Network.from_flat(net.flat()).flat(), net.flat())
    more = docs.sparkSession.createDataFrame([(1000 + k, "".join(s)) for k, s in enumerate(secrets)], docs.schema)
    spans = {r.doc_id: r.spans for r in S.find_secrets(docs.unionByName(more), findings).collect()}
    assert sum(any(s.kind == "loose" and (s.start, s.end) == (len(b), len(b + v)) for s in spans[1000 + k]) for k, (b, v, _) in enumerate(secrets)) >= 90
    assert all([s.kind for s in spans[k]] == ["assign", "hex"] for k in range(150))


def test_long_candidates_are_pooled_in_pieces(monkeypatch):
    net = S._learn([("", "a1" * 20, ""), ("", "word" * 9, "")], np.array([1.0, 0.0]), passes=1)
    some = [("é ", "a1b2" * 300, " x"), ("", "z", ""), ("=", "word" * 100, "")]
    whole = S.log_odds(net, some)
    monkeypatch.setattr(S, "POSITIONS", 37)
    assert np.allclose(S.log_odds(net, some), whole)


def test_slopes_of_the_network():
    some, secret = [("ab=", "a1B2c3", " x"), ("", "wordy", "."), ("t: ", "99-88", "")], np.array([1.0, 0.0, 1.0])
    net = S._learn(some, secret, passes=3)
    data, share = S._encode(some), np.array([0.2, 0.5, 0.3])

    def loss():
        chance = S._chance(S._pool(net, *data) @ net.weights + net.bias)
        return -(share * np.where(secret > 0, np.log(chance), np.log(1 - chance))).sum()

    for part, slope in zip((net.filters, net.offsets, net.weights, net.bias), S._slopes(net, *data, secret, share)):
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        part[at] += 1e-5
        above = loss()
        part[at] -= 2e-5
        assert abs((above - loss()) / 2e-5 - slope[at]) < 1e-3 * max(1, abs(slope[at]))
        part[at] += 1e-5


def test_odd_documents(spark):
    found = S.find_secrets(rows.documents(spark)).collect()
    assert len(found) == rows.documents(spark).count() and all(r.spans == [] for r in found if r.doc_id != 11)
    docs = spark.createDataFrame([(k, t, "s") for k, t in enumerate(TEXTS)], "doc_id long, text string, spans string")
    by_pattern = {r.doc_id: [(s.start, list(S.PATTERNS).index(s.kind), s.end) for s in r.spans if s.kind in S.PATTERNS] for r in S.find_secrets(docs).collect()}
    assert by_pattern == {k: by_plain_search(t or "") for k, t in enumerate(TEXTS)}
    assert S.find_secrets(rows.empty(spark)).count() == 0
    assert S.train(spark.createDataFrame([], "before string, value string, after string, secret int")) is None
