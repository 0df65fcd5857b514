"""Spelling variants against a comparison of all words with each other."""

from __future__ import annotations

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from riverbank.llm.spelling import letter_runs, spelling_variants, word_counts
from tests.llm import rows


def one_edit(a: str, b: str) -> bool:
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return any(b[:k] + b[k + 1 :] == a for k in range(len(b)))


def grouped(counts: dict[str, int], times: float) -> dict:
    near = {w: [v for v in counts if one_edit(w, v)] for w in counts}
    form = {}
    for w, others in near.items():
        best = min(others, key=lambda v: (-counts[v], v), default=None)
        form[w] = best if best and counts[best] >= times * counts[w] else None

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), counts[w], len(near[w]), counts.get(form[w])) for w in counts}


def found(spark, counts: dict[str, int], times: float) -> dict:
    words = spark.createDataFrame(list(counts.items()), "word string, n long")
    return {r.word: (r.form, r.root, r.n, r.n_near, r.form_n) for r in spelling_variants(words, times).collect()}


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.dictionaries(st.text("abé", min_size=4, max_size=9), st.integers(1, 300), min_size=1, max_size=60))
def test_all_pairs_one_edit_apart_are_found(spark, counts):
    assert found(spark, counts, 3) == grouped(counts, 3)


def test_chains_of_forms_lead_to_the_root(spark):
    counts = {"a" * k + "b" * (12 - k): 2 * 2**k for k in range(12)}  # each is one edit from the next, twice as frequent
    result = found(spark, counts, 2)
    assert result == grouped(counts, 2)
    assert {root for _, root, *_ in result.values()} == {"a" * 11 + "b"}


def test_words_of_odd_documents(spark):
    docs = rows.documents(spark)
    runs = letter_runs(docs)
    assert {r.run for r in runs.where("doc_id = 12").collect()} == {"été", "stanbul", "k"}
    assert runs.where("doc_id in (3, 4, 5)").count() == 0
    counts = {r.word: r.n for r in word_counts(runs, least_length=7, least_count=2).collect()}
    assert counts == {"stanbul": 3}
    odd = spark.createDataFrame([(None, 3), ("abcdefg", None), ("abcdefg", 5), ("abc", 9)], "word string, n long")
    assert sorted(tuple(r) for r in spelling_variants(odd).collect()) == [("abc", None, "abc", 9, 0, None), ("abcdefg", None, "abcdefg", 5, 0, None)]
    assert spelling_variants(word_counts(letter_runs(rows.empty(spark)))).count() == 0
