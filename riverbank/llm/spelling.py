"""Group spelling variants of the words of a corpus with asymmetric chunks.

Two words differ by one letter if one inserted, deleted or replaced letter turns one
into the other. The shorter word is cut into two disjoint chunks, its halves. One edit
leaves a half whole, and the longer word has it among its grams, in the same place or
one further on (Qin et al., 2011). The half that was edited is cut in two once more,
since a part of it stays whole as well: words are joined on the half and that part
together, which even for common endings leaves few words to compare. Each pair found is
then verified.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riverbank.llm.common import persisted

#: A run of letters of Western European languages.
LETTERS = r"[A-Za-zÀ-ÿ]+"
#: A word's form occurs at least this many times as often.
TIMES = 10


def letter_runs(docs: DataFrame) -> DataFrame:
    """``doc_id, run``: every run of letters in every text, with A-Z in lower case. Null and empty texts have none."""
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    return docs.select("doc_id", F.explode(F.regexp_extract_all(F.translate("text", upper, lower), F.lit(LETTERS), 0)).alias("run"))


def word_counts(runs: DataFrame, least_length: int = 7, least_count: int = 2) -> DataFrame:
    """``word, n``: the distinct values of column ``run`` that are long and frequent enough, and how often each occurs."""
    return (
        runs.where(F.length("run") >= least_length).groupBy(F.col("run").alias("word")).agg(F.count("*").alias("n"))
        .where(F.col("n") >= least_count)
    )


def _keys(word: Column, longer: int) -> Column:
    """What an edit in each quarter of a word leaves whole, hashed: a half and a part of the other half.

    With ``longer`` 1, the same for words one letter shorter that this one may come from by an insertion, behind
    which every gram stands one place further on.
    """
    length = F.length(word) - longer
    half = F.floor(length / 2)
    cuts = [F.lit(0), F.floor(half / 2), half, half + F.floor((length - half) / 2), length]
    return F.array(*(
        F.xxhash64(length, F.lit(quarter), F.substring(word, F.lit(1), start), F.substring(word, end + longer + 1, length))
        for quarter, (start, end) in enumerate(zip(cuts, cuts[1:]))
    ))


def near_words(words: DataFrame) -> DataFrame:
    """``word, n, other, other_n``: all pairs of distinct words that differ by one letter, in both directions."""
    word = F.col("word")
    chunks = words.select(F.explode(_keys(word, 0)).alias("key"), "word", "n")
    grams = chunks.withColumn("longer", F.lit(0)).unionByName(words.select(F.explode(_keys(word, 1)).alias("key"), "word", "n", F.lit(1).alias("longer")))
    a, b = chunks.alias("a"), grams.alias("b")
    once = (F.col("b.longer") == 1) | (F.col("a.word") < F.col("b.word"))
    pairs = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & once & (F.levenshtein("a.word", "b.word", 1) == 1))
        .select(F.col("a.word").alias("word"), F.col("a.n").alias("n"), F.col("b.word").alias("other"), F.col("b.n").alias("other_n")).distinct()
    )
    both = F.array(F.struct("word", "n", "other", "other_n"), F.struct(F.col("other").alias("word"), F.col("other_n").alias("n"), F.col("word").alias("other"), F.col("n").alias("other_n")))
    return pairs.select(F.inline(both))


def spelling_variants(words: DataFrame, times: float = TIMES) -> DataFrame:
    """Each word's usual ``form`` and the ``root`` of its group: ``word, form, root, n, n_near, form_n``.

    ``words`` has distinct words and their counts (``word, n``); words shorter than four letters are not compared.
    A word's form is the most frequent of the ``n_near`` words that differ from it by one letter, ties going to the
    first in code-point order, if it occurs at least ``times`` as often, else null. Following forms from a word leads
    to its root, which is the word itself if it has no form. Rows with a null word or count are left out, and an
    empty table gives an empty result.

    As every form is ``times`` as frequent as what it stands for, chains of forms are short: their length grows with
    the logarithm of the largest count, and following them doubles its stride with every join.
    """
    if times <= 1:
        raise ValueError("times must be above 1, or forms could lead in a circle")
    words = persisted(words.select("word", "n").where("word is not null and n is not null"))
    best = F.min(F.struct((-F.col("other_n")).alias("rank"), "other"))
    near = near_words(words.where(F.length("word") >= 4)).groupBy("word", "n").agg(F.count("*").alias("n_near"), best.alias("best"))
    often = -F.col("best.rank") >= F.col("n") * times
    found = persisted(near.select("word", "n_near", F.when(often, F.col("best.other")).alias("form"), F.when(often, -F.col("best.rank")).alias("form_n")))

    forms = found.where("form is not null").select("word", F.col("form").alias("root"))
    least, most = words.agg(F.min("n"), F.max("n")).first()
    steps = math.log(most / max(least, 1), times) if most and most > 0 else 0
    for _ in range(math.ceil(math.log2(steps + 1))):
        further = forms.select(F.col("word").alias("root"), F.col("root").alias("next"))
        forms = persisted(forms.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root")))
    return (
        words.join(found, "word", "left").join(forms, "word", "left")
        .select("word", "form", F.coalesce("root", "word").alias("root"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), "form_n")
    )
