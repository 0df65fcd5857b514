"""Find licence notices in whole texts by diagonal voting.

All rolling word 3-gram hashes of a text are joined with the positions at which the
templates have them. A quoted template puts its matches on one diagonal (text
position minus template position); inserted or missing words shift later matches to
a neighbouring one. Votes are counted per diagonal, neighbours are merged, and a
span counts if it holds enough of its template and the words that tell the template
from similar ones.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riverbank.llm.common import let
from riverbank.llm.license_templates import NOTICES, PHRASES

#: Words per hashed gram; the shortest phrase has three.
GRAM = 3
#: Diagonals at most this far apart belong to one quotation.
SHIFT = 4
#: Share of a notice's grams that a quotation must hold.
COVERAGE = 0.8

BETWEEN_WORDS = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _words(text: Column) -> Column:
    """Words of the text with A-Z in lower case.

    Full lower-casing differs in result only for the two letters whose lower-case form holds an ASCII letter.
    """
    upper, lower = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
    special = text.contains("İ") | text.contains("K")
    lowered = F.when(special, F.translate(text, upper, lower)).otherwise(F.lower(text))
    return F.array_remove(F.split(lowered, BETWEEN_WORDS), "")  # empty only before the first and after the last


def _gram_hashes(words: Column) -> Column:
    """Hash of the words at each position and the two after it, for all positions that have them."""
    starts = F.when(F.size(words) >= GRAM, F.sequence(F.lit(0), F.size(words) - GRAM)).otherwise(F.array().cast("array<int>"))
    return F.transform(starts, lambda i: F.xxhash64(*(F.get(words, i + k) for k in range(GRAM))))


def _telling_grams(notice: str) -> list[list[int]]:
    """For each group of words in braces, the positions of the grams that hold it whole. One of them must match."""
    groups, start = [], None
    for k, word in enumerate(notice.split()):
        start = k if word[0] == "{" else start
        if word[-1] == "}":
            groups.append(list(range(max(0, k - GRAM + 1), min(start, len(notice.split()) - GRAM) + 1)))
    return groups


def _template_grams(spark, phrases: dict[str, str], notices: dict[str, str]) -> DataFrame:
    """One row per gram of each template; ``exact`` templates must match as a whole."""
    rows = [(label, True, text) for label, text in phrases.items()] + [(label, False, text) for label, text in notices.items()]
    templates = spark.createDataFrame(
        [(k, label, exact, text.translate({ord("{"): "", ord("}"): ""}).split(), _telling_grams(text)) for k, (label, exact, text) in enumerate(rows)],
        "template int, label string, exact boolean, words array<string>, telling array<array<int>>",
    )
    grams = _gram_hashes(F.col("words"))
    return templates.select("template", "label", "exact", "telling", F.size(grams).alias("grams"), F.posexplode(grams).alias("template_at", "gram"))


def license_places(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """Find phrases and notices in every text of ``docs``.

    Returns ``row, doc_id, n_words, label, exact, first_at, last_at, coverage``: a
    row per place found, with word positions from 0 and the share of the template's
    3-grams, and a row without label per text that gives its number of words. ``row``
    numbers the input rows.

    Phrases and notices are given by label as lower-case words separated by spaces,
    three at least; phrases must match as a whole. Up to three words of a notice in braces must stand as they are. Null and empty texts have no
    words. Repeated rows and null ids are scanned each for itself. Other columns are
    ignored.
    """
    grams = let(
        _words(F.coalesce("text", F.lit(""))),
        lambda words: F.concat(
            F.array(F.struct(F.size(words).alias("at"), F.lit(None).cast("long").alias("gram"))),
            F.transform(_gram_hashes(words), lambda gram, at: F.struct(at.alias("at"), gram.alias("gram"))),
        ),
    )
    numbered = docs.select("doc_id", "text", F.monotonically_increasing_id().alias("row"))  # before texts become many rows
    rows = numbered.select("row", "doc_id", F.inline(grams))
    templates = F.broadcast(_template_grams(docs.sparkSession, phrases, notices))  # as large as the wording given
    hits = rows.join(templates, "gram", "left").where("gram is null or template is not null")
    votes = hits.groupBy("row", "doc_id", "template", "label", "exact", "telling", "grams", (F.col("at") - F.coalesce("template_at", F.lit(0))).alias("diagonal")).agg(
        F.min("at").alias("first_at"), F.max("at").alias("last_gram_at"),
        F.collect_set("template_at").alias("matched"),  # no longer than the template
    )

    neighbours = Window.partitionBy("row", "template").orderBy("diagonal")
    apart = F.col("exact") | F.coalesce(F.col("diagonal") - F.lag("diagonal").over(neighbours) > SHIFT, F.lit(True))
    spans = votes.withColumn("apart", apart.cast("int")).withColumn("span", F.sum("apart").over(neighbours))
    merged = spans.groupBy("row", "doc_id", "template", "label", "exact", "telling", "grams", "span").agg(
        F.min("first_at").alias("first_at"), F.max("last_gram_at").alias("last_gram_at"),
        F.array_distinct(F.flatten(F.collect_list("matched"))).alias("matched"),
    )
    told = F.forall("telling", lambda grams: F.arrays_overlap(grams, "matched"))
    found = merged.withColumn("coverage", F.size("matched") / F.col("grams"))
    least = F.when(F.col("exact"), 1.0).when(told, COVERAGE).otherwise(2.0)
    is_place = F.col("template").isNotNull()
    return found.where(~is_place | (F.col("coverage") >= least)).select(
        "row", "doc_id", F.when(~is_place, F.col("first_at")).alias("n_words"), "label", "exact",
        F.when(is_place, F.col("first_at")).alias("first_at"), F.when(is_place, F.col("last_gram_at") + GRAM - 1).alias("last_at"), "coverage",
    )


def license_labels(docs: DataFrame, phrases: dict[str, str] = PHRASES, notices: dict[str, str] = NOTICES) -> DataFrame:
    """A row per text with the licences it names.

    ``n_base``, ``first_word``, ``last_word`` and ``base_labels`` tell of the phrases, ``labels`` of phrases and
    notices, ``score`` is the largest share of a template found in one place, 0 without any.
    """

    def listed(label: Column) -> Column:
        return F.concat_ws(",", F.array_sort(F.collect_set(label)))

    phrase_at = F.when(F.col("exact"), F.col("first_at")).cast("long")
    return license_places(docs, phrases, notices).groupBy("row", "doc_id").agg(
        F.max("n_words").cast("long").alias("n_words"), F.count(phrase_at).alias("n_base"),
        F.min(phrase_at).alias("first_word"), F.max(phrase_at).alias("last_word"),
        listed(F.when(F.col("exact"), F.col("label"))).alias("base_labels"), listed(F.col("label")).alias("labels"),
        F.coalesce(F.max("coverage"), F.lit(0.0)).alias("score"),
    ).drop("row")


def document_licenses(spark, tables_dir: str) -> DataFrame:
    """Licences named or quoted in each document."""
    return license_labels(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
