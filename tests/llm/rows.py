"""Small made-up document rows with the oddities that operators must cope with."""

from __future__ import annotations

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, copies string, row int, length int, toxic_label int"

WORDS = [f"w{k}" for k in range(60)]
LONG = " ".join(f"word{k % 977}x{k % 31}" for k in range(30_000))

TEXTS = [
    " ".join(WORDS), " ".join(WORDS), " ".join(WORDS[:40] + ["other"] + WORDS[41:]), None, "", " \n\t ", "one", "A b C", "a B c", LONG,
    "Released under the MIT License.", "x" * 30_000, "été İstanbul K 東京 " * 3,
]


def documents(spark):
    """Nulls in every column, empty, blank and very long texts, repeated rows, and columns whose names operators use themselves."""
    rows = [(k, text, None, None if k % 3 == 0 else f"s{k % 3}", None, "c", k, None, 1) for k, text in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, rows[0], rows[9], (None, "no id", *rows[0][2:]), (None, None, *rows[1][2:])], SCHEMA)


def empty(spark):
    return spark.createDataFrame([], SCHEMA)
