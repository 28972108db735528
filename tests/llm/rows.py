"""Small document tables with odd rows, built for the tests."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented text that no other seed shares."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choice("abcdefghijklmnoprstuvw") for _ in range(draw.randint(2, 9)))
                    for _ in range(words))


def documents(spark: SparkSession, texts: list, first_id: int = 0) -> DataFrame:
    rows = [(k, t, "en", f"src{k % 3}", len(t or "")) for k, t in enumerate(texts, first_id)]
    return spark.createDataFrame(rows, SCHEMA)


#: Texts every operator must take: null, empty, blank, marks only, one word, NUL bytes, astral characters.
ODD_TEXTS = [None, "", "  \n\t ", "?! ...", "word", "a\0b", "😀 𝔘𝔫𝔦 é", "x" * 3000]
