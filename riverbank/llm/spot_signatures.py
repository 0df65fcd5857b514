"""Document fingerprints from spot signatures (Theobald et al., 2008).

Wherever a common word is followed by content words, the next two content words form
a signature. Prose is full of such spots, lists and menus are not. A document's
fingerprint is the set of its signatures; documents are alike as far as their sets
are. Sets are classed by length, so that only those that can be alike are compared.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.llm.common import let, persisted
from riverbank.llm.components import connected_components

#: Common words of English, German, French and Spanish.
COMMON_WORDS = (
    "the a an and or of to in on at by for from with as is are was be it that this not "
    "der die das den dem des ein eine und in im von zu zum zur mit auf für ist nicht sich "
    "le la les de des du et en un une est que qui dans pour par sur au pas ne se "
    "el los las del y una es por con para no su lo como"
).split()
#: What lies between words.
BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"
#: Ends of sentences, lines and cells are read as common words, so that any text has spots.
BREAKS = (".", "\n", "|")
#: Each length class reaches to this many times its shortest set.
CLASS_WIDTH = 10.0


def signatures(text: Column) -> Column:
    """The distinct signatures of a whole text in ascending order, as 32-bit numbers.

    A text without content words has one signature, its hash; an empty or null text has none.
    """
    def content_words(tokens: Column) -> Column:
        """Hashes of the words that aren't common; odd where a common word or the start comes before."""
        follows = lambda i: F.when((i == 0) | F.get(tokens, i - 1).isNull(), F.lit(1)).otherwise(F.lit(0))
        return F.array_compact(F.transform(tokens, lambda word, i: F.shiftleft(word, 1).bitwiseOR(follows(i))))

    def chains(content: Column) -> Column:
        chained = lambda word, i: F.xxhash64(word, F.shiftright(F.get(content, i + 1), 1))
        return F.array_compact(F.transform(content, lambda word, i: F.when(word.bitwiseAND(1) == 1, chained(word, i))))

    whole = F.coalesce(text, F.lit(""))
    marked = F.lower(whole)
    for mark in BREAKS:
        marked = F.replace(marked, F.lit(mark), F.lit(f" {COMMON_WORDS[0]} "))
    words = F.array_remove(F.split(marked, BETWEEN_WORDS), "")
    hashed = F.transform(words, lambda word: F.when(~word.isin(COMMON_WORDS), F.xxhash64(word)))
    alone = F.when(whole == "", F.array().cast("array<bigint>")).otherwise(F.array(F.xxhash64(whole)))
    found = let(let(let(hashed, content_words), chains), lambda hashes: F.when(F.size(hashes) > 0, hashes).otherwise(alone))
    return F.sort_array(F.array_distinct(F.transform(found, lambda h: h.bitwiseAND(0xFFFFFFFF))))


def fingerprint(signature_set: Column) -> Column:
    """A signature set as one string, 8 hexadecimal digits each; equal for equal sets, ``""`` for the empty one."""
    return F.lower(F.array_join(F.transform(signature_set, lambda h: F.lpad(F.hex(h), 8, "0")), ""))


def length_class(signature_set: Column) -> Column:
    """Number of the partition by set length that a set belongs to. Likeness of at least a tenth needs equal or neighbouring classes."""
    return F.floor(F.log(CLASS_WIDTH, F.greatest(F.size(signature_set), F.lit(1)))).cast("int")


def likeness(a: Column, b: Column) -> Column:
    """Jaccard likeness of two signature sets, 0 to 1; two empty sets are alike.

    Sets whose length classes are apart are not compared and count as unlike.
    """
    shared = F.size(F.array_intersect(a, b))
    return (
        F.when((F.size(a) == 0) & (F.size(b) == 0), 1.0).when((F.size(a) == 0) | (F.size(b) == 0), 0.0)
        .when(F.abs(length_class(a) - length_class(b)) > 1, 0.0).otherwise(let(shared, lambda n: n / (F.size(a) + F.size(b) - n)))
    )


def _candidates(sets: DataFrame, threshold: float) -> DataFrame:
    """Pairs ``a, b`` of sets (``set_id, signatures``) that may be alike: near in length, with a rare signature in common.

    Alike sets share so many signatures that they have one in common even among their rarest few. Each length class
    reaches as far as alike sets can differ in length, so a set meets its own class and the next.
    """
    spots = sets.select("set_id", F.size("signatures").alias("size"), F.explode("signatures").alias("signature"))
    counts = spots.groupBy("signature").agg(F.count("*").alias("sets"))
    rarest_first = F.sort_array(F.collect_list(F.struct("sets", "signature")))
    ranked = spots.join(counts, "signature").groupBy("set_id", "size").agg(rarest_first.alias("ranked"))
    # the small terms keep rounding from losing a pair
    rarest = F.slice("ranked", F.lit(1), (F.col("size") - F.ceil(F.col("size") * threshold - 1e-9) + 1).cast("int"))
    length = F.floor(F.log("size") / -math.log(threshold) + 1e-9).cast("int")
    rare = persisted(ranked.select("set_id", "size", length.alias("class"), F.explode(rarest).alias("spot")).where("spot.sets > 1").select("set_id", "size", "class", "spot.signature"))
    longer = rare.select(F.col("set_id").alias("a"), F.col("size").alias("size_a"), "class", "signature")
    shorter = rare.select(
        F.col("set_id").alias("b"), F.col("size").alias("size_b"), F.col("class").alias("class_b"), "signature", F.explode(F.array(F.col("class"), F.col("class") + 1)).alias("class")
    )
    near = F.least("size_a", "size_b") >= F.greatest("size_a", "size_b") * threshold - 1e-9
    return longer.join(shorter, ["signature", "class"]).where(near & ((F.col("class") != F.col("class_b")) | (F.col("a") < F.col("b")))).select("a", "b").distinct()


def alike_documents(docs: DataFrame, threshold: float = 0.8) -> DataFrame:
    """``doc_id, class_id`` of each row of ``docs``: documents with a likeness of at least ``threshold`` share a class, as do those linked by others.

    All pairs are found, wherever the documents stand. A class is named by the least hash of its fingerprints. Repeated
    rows and null ids are kept. ``threshold`` is above 0.1 and below 1. The work grows with the square of the number of
    different sets that share a rare signature.
    """
    rows = persisted(docs.select("doc_id", signatures(F.col("text")).alias("signatures")).withColumn("digest", F.sha2(fingerprint(F.col("signatures")), 256)))
    distinct = rows.groupBy("digest").agg(F.first("signatures").alias("signatures"))
    sets = persisted(distinct.withColumn("set_id", F.monotonically_increasing_id()))
    first, second = (sets.select(F.col("set_id").alias(name), F.col("signatures").alias(f"set_{name}")) for name in "ab")
    pairs = _candidates(sets, threshold).join(first, "a").join(second, "b")
    roots = connected_components(pairs.where(likeness(F.col("set_a"), F.col("set_b")) >= threshold).select("a", "b"))
    members = persisted(sets.join(roots, F.col("set_id") == F.col("node"), "left").select("digest", F.coalesce("root", "set_id").alias("root")))
    classes = members.groupBy("root").agg(F.min("digest").alias("class_id"))
    return rows.select("doc_id", "digest").join(members.join(classes, "root"), "digest").select("doc_id", "class_id")
