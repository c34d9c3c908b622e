"""Small document tables with odd rows, made up for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def prose(seed: int, words: int) -> str:
    """Invented text without meaning; lines of about ten words."""
    rng = random.Random(seed)
    parts = ["ka", "lo", "mi", "ten", "ur", "sa", "vel", "dor", "né", "ix"]
    made = ["".join(rng.choices(parts, k=rng.randint(1, 4))) for _ in range(words)]
    return " ".join(w + ("\n" if i % 10 == 9 else "") for i, w in enumerate(made))


def odd_documents(spark, extra: str = ""):
    """Null ids, texts, languages and sources, empty, blank and long texts, repeated rows and texts."""
    long_text = prose(1, 30_000)
    rows = [(1, prose(2, 80), "en", "a"), (2, prose(2, 80), "en", "a"), (2, prose(2, 80), "en", "a"),
            (3, None, "de", "b"), (4, "", "de", None), (5, " \t\n\r\x0b\x0c ", None, "b"), (6, long_text, "fr", "c"),
            (None, prose(3, 60), "fr", "c"), (None, None, None, None), (7, "one", "en", "a"),
            (8, "one two", "en", "a"), (9, "12   34", "en", "é"), (10, " wide space 😀 <|end|>", "en", "a")]
    df = spark.createDataFrame([(i, t, lang, s, len(t) if t else 0) for i, t, lang, s in rows], SCHEMA)
    return df.selectExpr("*", *([extra] if extra else []))


def empty_documents(spark):
    return spark.createDataFrame([], SCHEMA)
