"""Document operators against brute-force versions, on odd rows and empty tables."""

from __future__ import annotations

import os
import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from riverbank.llm import licenses, mixing, packing, sharding, simhash, spot_signatures, toxicity
from riverbank.llm.components import connected_components
from tests.llm.rows import TEXTS, documents, empty


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def brute_fingerprint(text):
    own = [re.sub("[A-Z]+", lambda m: m[0].lower(), w) for w in words(text)]
    shingles = [" ".join(own[k : k + 4]) for k in range(len(own) - 3)] or ([" ".join(own)] if own else [])
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_groups(spark):
    rows = simhash.near_duplicates(documents(spark)).collect()
    assert len(rows) == len(TEXTS) + 4
    prints = {k: brute_fingerprint(t) for k, t in enumerate(TEXTS)}
    group = {k: {k} for k in prints}
    for a in prints:
        for b in prints:
            if (prints[a] ^ prints[b]).bit_count() <= 4 and group[a] is not group[b]:
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    for r in rows:
        if r.doc_id is not None:
            assert r.fingerprint % 2**64 == prints[r.doc_id] and r.component_id == min(group[r.doc_id])
    kept = simhash.drop_near_duplicates(documents(spark))
    assert kept.columns == documents(spark).columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted({min(g) for g in group.values()})
    assert simhash.drop_near_duplicates(empty(spark)).count() == 0


def test_tree_search_links_what_brute_force_links():
    rng = np.random.default_rng(3)
    centres = rng.integers(0, 2**63, 400, dtype=np.uint64)
    near = centres[rng.integers(0, 400, 3000)]
    for _ in range(3):
        near = near ^ (np.uint64(1) << rng.integers(0, 64, len(near)).astype(np.uint64))
    values = np.unique(np.concatenate([centres, near]))
    found, roots = simhash.local_roots(*simhash.tree_links(values, values[:0], 4))
    root = dict(zip(found.tolist(), roots.tolist()))
    a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4, 1))
    whole = dict(zip(*(x.tolist() for x in simhash.local_roots(values[a], values[b]))))
    assert root == whole and len(root) > 2000


def test_shards_lose_no_link(spark, monkeypatch):
    monkeypatch.setattr(simhash, "SHARD", 100)
    rng = np.random.default_rng(5)
    values = np.unique(rng.integers(0, 2**63, 700))
    values = np.unique(np.concatenate([values, values ^ (1 << rng.integers(0, 62, len(values)))]))
    links = simhash.near_links(spark.createDataFrame([(int(v),) for v in values], "fp long"), 4)
    got = {(r.node, r.root) for r in connected_components(links).collect()}
    a, b = np.nonzero(np.triu(np.bitwise_count(values[:, None] ^ values[None, :]) <= 4, 1))
    assert got == set(zip(*(x.tolist() for x in simhash.local_roots(values[a], values[b]))))


def test_components_of_a_long_chain_and_a_star(spark):
    chain = [(k, k + 1) for k in range(50)]
    links = spark.createDataFrame([*chain, *((100, k) for k in range(101, 140)), (7, 7), (None, 3), (140, 100), (3, 2)], "a long, b long")
    got = {r.node: r.root for r in connected_components(links).collect()}
    assert got == {k: 0 for k in range(51)} | {k: 100 for k in range(100, 141)}


def test_mix_meets_targets(spark):
    rows = mixing.mix(documents(spark)).collect()
    assert len(rows) == len(TEXTS) + 4
    assert sorted(r.size for r in rows if r.doc_id is not None) == sorted([len(words(t)) for t in TEXTS] + [60, 30_000])
    assert all(0 <= r.taken <= 3 * r.size for r in rows)
    taken, targets = Counter(), {}
    for r in rows:
        taken[r.source_size] += r.taken
        targets[r.source_size] = r.target
    assert all(abs(taken[s] - t) <= 0.5 for s, t in targets.items())
    assert sorted(map(str, rows)) == sorted(map(str, mixing.mix(documents(spark).repartition(5)).collect()))
    assert mixing.mixed_documents(documents(spark)).columns == documents(spark).columns
    assert mixing.mixed_documents(empty(spark)).count() == 0


@pytest.mark.parametrize("sizes", [{"a": 10, "b": 1000, "c": 1000}, {"a": 5, "b": 7, "c": 900, "d": 40, None: 3}, {"a": 0, "b": 0}, {"a": 9}])
def test_targets_are_reshared_until_none_is_above(spark, sizes):
    names = sorted(k for k in sizes if k) + [None] * (None in sizes)
    weight = {name: k % 3 + 1 for k, name in enumerate(names)}
    want, full = {}, set()
    while True:
        left = sum(sizes.values()) - sum(3 * sizes[n] for n in full)
        share = sum(weight[n] for n in names if n not in full)
        want = {n: 3 * sizes[n] if n in full else left * weight[n] / share for n in names}
        above = {n for n in names if want[n] > 3 * sizes[n] + 1e-9}
        if not above:
            break
        full |= above
    table = spark.createDataFrame(list(sizes.items()), "source string, source_size long")
    got = {r.source: r.target for r in mixing.source_targets(table, (1, 2, 3), 3).collect()}
    assert got == pytest.approx(want)


def test_packing_round_trip(spark):
    folder = os.environ["TOKENIZER_DIR"]
    exact = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    rows = packing.pack_documents(documents(spark), folder, keep_ids=True).collect()
    pieces, sequences = defaultdict(list), defaultdict(list)
    for r in rows:
        pieces[r.doc_id].append(r)
        sequences[r.sequence_id].append((r.offset, r.length))
        assert r.length == len(r.ids) <= 1024 and zlib.crc32(np.array(r.ids, "<u4").tobytes()) == r.ids_crc32
    for places in sequences.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= 1024
    for k, text in enumerate(TEXTS):
        if k not in (0, 9):  # rows that are there twice
            own = sorted(pieces[k], key=lambda r: r.piece)
            assert [i for r in own for i in r.ids] == [*exact.encode(text or "", add_special_tokens=False).ids, 2]
            assert [r.start for r in own] == [sum(p.length for p in own[:n]) for n in range(len(own))]
    assert packing.pack_documents(empty(spark), folder).count() == 0


@pytest.mark.parametrize("lengths", [np.random.default_rng(1).integers(1, 1025, 20_000), np.full(10_000, 2), np.random.default_rng(2).integers(1, 40, 5000)])
def test_plan_uses_every_piece_and_little_more_than_the_least_sequences(lengths):
    counts = Counter(lengths.tolist())
    plan = packing.plan_packing(dict(counts), 1024)
    used = Counter()
    for lengths, times in plan:
        assert sum(lengths) <= 1024
        for n in lengths:
            used[n] += times
    assert +used == +counts
    least = -(-sum(n * c for n, c in counts.items()) // 1024)
    assert sum(t for _, t in plan) <= 1.01 * least


LGPL = "This library is free software; you can redistribute it and/or modify it under the terms of the GNU {} General Public License as published by the Free Software Foundation; either version {} of the License, or (at your option) any later version."
CC = "This work is licensed under a Creative Commons Attribution{} 4.0 International License."


@pytest.mark.parametrize(("label", "notice"), [
    ("gpl-2", LGPL.format("", "2").replace("library", "program")), ("gpl-3", LGPL.format("", "3").replace("library", "program")),
    ("lgpl-2.1", LGPL.format("Lesser", "2.1")), ("lgpl-3", LGPL.format("Lesser", "3")), ("agpl-3", LGPL.format("Affero", "3").replace("library", "program")),
    ("cc-by", CC.format("")), ("cc-by-sa", CC.format("-ShareAlike")), ("cc-by-nd", CC.format("-NoDerivatives")), ("cc-by-nc", CC.format("-NonCommercial")),
    ("cc-by-nc-sa", CC.format("-NonCommercial-ShareAlike")), ("cc-by-nc-nd", CC.format("-NonCommercial-NoDerivatives")),
])
def test_similar_licenses_are_told_apart(spark, label, notice):
    words = notice.split()
    edited = " ".join([*words[:4], "newly", *words[4:]])
    docs = spark.createDataFrame([(1, notice), (2, f"See below. {notice} {notice}"), (3, edited)], "doc_id long, text string")
    assert {r.labels for r in licenses.license_labels(docs).collect()} == {label}


def test_licenses(spark):
    mit = licenses.NOTICES["mit"].split()
    texts = [
        *TEXTS, "Under the MIT-License, apache license VERSION 2 and CC BY-NC, cc by nc", "x " + " ".join(mit[:20] + ["newly", "added"] + mit[20:]),
        "under the mit", "underé the mit license", "GNU general public license",
    ]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    rows = {r.doc_id: r for r in licenses.license_labels(docs).collect()}
    for k, text in enumerate(texts):
        own = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        at = {label: [i for i in range(len(own)) if own[i : i + len(p.split())] == p.split()] for label, p in licenses.PHRASES.items()}
        starts = [i for found in at.values() for i in found]
        want = (len(own), len(starts), min(starts, default=None), max(starts, default=None), ",".join(sorted(n for n, found in at.items() if found)))
        assert tuple(rows[k][1:6]) == want
    assert rows[len(TEXTS) + 1].labels == "mit" and rows[len(TEXTS) + 4].labels == ""
    assert licenses.license_labels(documents(spark)).count() == len(TEXTS) + 4
    assert licenses.license_labels(empty(spark)).count() == 0


def test_signatures(spark):
    docs = documents(spark).withColumn("set", spot_signatures.signatures(F.col("text")))
    rows = docs.select("doc_id", "text", spot_signatures.fingerprint(F.col("set")).alias("fp"), spot_signatures.likeness(F.col("set"), F.col("set")).alias("own")).collect()
    assert all(r.own == 1.0 and (r.fp == "") == (not r.text) for r in rows)
    assert len({r.fp for r in rows if r.doc_id in (0, 1)}) == 1
    text = "the quick brown fox saw a lazy dog"
    pair = spark.createDataFrame([(text, text.replace("lazy", "happy"))], "a string, b string")
    a, b = (spot_signatures.signatures(F.col(c)) for c in "ab")
    assert pair.select(spot_signatures.likeness(a, b)).first()[0] == pytest.approx(1 / 3)


@pytest.mark.parametrize("threshold", [0.8, 0.5])
def test_alike_documents_are_found_wherever_they_stand(spark, threshold):
    rng = np.random.default_rng(6)
    texts = []
    for k in range(60):
        base = [f"the w{w} x{w}" for w in rng.integers(0, 400, rng.integers(1, 60))]
        texts += [" ".join(np.where(rng.random(len(base)) < change, f"the y{k} z{change}", base)[: len(base) - cut]) for change, cut in ((0, 0), (0.05, 0), (0.1, 1), (0, len(base) // 5), (0.3, 0))]
    made = spark.createDataFrame([(1000 + int(k), texts[i]) for k, i in enumerate(rng.permutation(len(texts)))], "doc_id long, text string")
    docs = documents(spark).select("doc_id", "text").unionByName(made)
    found = spot_signatures.alike_documents(docs, threshold).collect()
    assert sorted(str(r.doc_id) for r in found) == sorted(str(r.doc_id) for r in docs.collect())
    sets = {r.doc_id: set(r[1]) for r in docs.where("doc_id is not null").select("doc_id", spot_signatures.signatures(F.col("text"))).collect()}
    group = {k: {k} for k in sets}
    for a in sets:
        for b in sets:
            if group[a] is not group[b] and (sets[a] == sets[b] or len(sets[a] & sets[b]) / len(sets[a] | sets[b]) >= threshold):
                group[a] |= group[b]
                for k in group[b]:
                    group[k] = group[a]
    got = defaultdict(set)
    for r in found:
        got[r.class_id].add(r.doc_id)
    assert {frozenset(g - {None}) for g in got.values()} - {frozenset()} == {frozenset(g) for g in group.values()}
    assert spot_signatures.alike_documents(empty(spark)).count() == 0


def test_shards_fit(spark):
    same_key = spark.createDataFrame([(7, "y" * 50)] * 400, "doc_id long, text string")
    docs = documents(spark).select("doc_id", "text").unionByName(same_key)
    rows = sharding.assign_shards(docs, 1000).collect()
    assert len(rows) == docs.count()
    sums, names = Counter(), {r.shard for r in rows}
    for r in rows:
        sums[r.shard] += r.bytes
    assert all(sums[r.shard] == r.shard_bytes and (r.shard_bytes <= 1000 or r.shard_rows == 1) for r in rows)
    assert not any(a != b and b.startswith(a) for a in names for b in names)
    assert sharding.assign_shards(empty(spark), 1000).count() == 0


def test_written_shards_hold_every_row_once(spark, scratch):
    same_key = spark.createDataFrame([(7, "y" * 50)] * 100 + [(None, "z" * 50)] * 100, "doc_id long, text string")
    docs = documents(spark).unionByName(same_key, allowMissingColumns=True)
    sharding.write_shards(docs, 1000, f"{scratch}/shards")
    # names are read as text, as numbers would lose leading zeros
    written = spark.read.schema(docs.schema.add("shard", "string")).parquet(f"{scratch}/shards").collect()
    assert Counter(tuple(r)[:-1] for r in written) == Counter(tuple(r) for r in docs.collect())
    sizes = defaultdict(list)
    for r in written:
        sizes[r.shard].append(len((r.text or "").encode()))
    assert len(sizes) > 10 and all(sum(s) <= 1000 or len(s) == 1 for s in sizes.values())


def test_a_column_named_shard_is_written_too(spark, scratch):
    docs = spark.createDataFrame([(k, "x" * 300, f"own{k}") for k in range(9)], "doc_id long, text string, Shard string")
    sharding.write_shards(docs, 1000, f"{scratch}/shards")
    written = spark.read.schema(docs.schema.add("shard_", "string")).parquet(f"{scratch}/shards").collect()
    assert sorted(tuple(r)[:3] for r in written) == sorted(map(tuple, docs.collect())) and len({r.shard_ for r in written}) > 2


def test_training_is_bounded_when_an_id_stands_for_many_texts(spark, monkeypatch):
    docs = spark.range(3000).selectExpr("id % 2 AS doc_id", "concat('made-up text ', id) AS text")
    labels = spark.createDataFrame([(0, 0), (1, 1)], "doc_id long, toxic int")
    import pandas as pd

    def texts_used(batches):  # in place of the fit, count what it gets
        yield pd.DataFrame({"features": [b""], "weights": [b""], "bias": [float(sum(len(b) for b in batches))]})

    plain = type(docs).mapInPandas
    monkeypatch.setattr(type(docs), "mapInPandas", lambda self, _, schema: plain(self, texts_used, schema))
    assert toxicity.train(docs, labels, training_rows=10).bias == 10


def test_toxicity_learns_and_copes_with_odd_rows(spark):
    # invented words; "grumf" stands for an insult
    texts = [f"calm words number {k} " + ("you grumf " if k % 4 == 0 else "") + "and more of it" for k in range(400)]
    docs = spark.createDataFrame([(k, t) for k, t in enumerate(texts)], "doc_id long, text string")
    labels = spark.createDataFrame([*((k, int(k % 4 == 0)) for k in range(300)), (None, 1), (5000, 1), (3, None)], "doc_id long, toxic int")
    model = toxicity.train(docs, labels)
    scores = {r.doc_id: r.score for r in docs.select("doc_id", toxicity.toxicity(model, F.col("text")).alias("score")).collect()}
    assert all((scores[k] >= 0.5) == (k % 4 == 0) for k in range(300, 400))
    odd = documents(spark).select(toxicity.toxicity(model, F.col("text"))).collect()
    assert all(0 <= r[0] < 0.5 for r in odd)
    nothing = toxicity.train(empty(spark), labels)
    assert 0 < docs.select(toxicity.toxicity(nothing, F.col("text"))).first()[0] < 1
