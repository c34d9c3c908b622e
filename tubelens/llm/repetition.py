"""Quality rules by repetition: how much of a text lies inside word sequences and lines seen before.

Every text is cut into words. Rolling hashes give each window of several
lengths one number; windows whose number occurs twice or more mark the
words they cover, and the marked characters as a share of all word
characters are the text's repetition coverage of that length. Lines equal
to an earlier line are measured the same way. Texts are judged one by one
inside their Arrow batch: no shuffle, and memory of one batch.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StructField

from tubelens.llm.common import map_texts, read_documents

SPACES = " \t\n\x0b\x0c\r"
SYMBOLS = "#*$%&|<>"
SHORT_WINDOW = 3
# Largest allowed share of characters inside duplicated word sequences, by sequence length.
MAX_COVERAGE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
MAX_LINE_COVERAGE = 0.30
MIN_WORDS = 50
MAX_REPEATED_WORDS = 0.5

_BASE = np.uint64(0x9E3779B97F4A7C15)
_COUNTS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
_SHARES = ["dup_line_share", *(f"dup_{n}gram_share" for n in MAX_COVERAGE)]
FIELDS = [StructField(c, LongType()) for c in _COUNTS] + [StructField(c, DoubleType()) for c in _SHARES]


def _digits(words: list[bytes]) -> np.ndarray:
    """One well-mixed number per word, equal for equal words."""
    known: dict[bytes, int] = {}
    x = np.fromiter((known.setdefault(w, len(known)) for w in words), np.uint64, len(words))
    x = (x + np.uint64(1)) * np.uint64(0xBF58476D1CE4E5B9)
    x ^= x >> np.uint64(31)
    x *= np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(29))


def _repeated(hashes: np.ndarray) -> np.ndarray:
    """Starts of the windows whose hash occurs at least twice."""
    ordered = np.sort(hashes)
    again = ordered[1:][ordered[1:] == ordered[:-1]]
    return np.flatnonzero(np.isin(hashes, again)) if again.size else again


def _covered(starts: np.ndarray, width: int, n: int) -> np.ndarray:
    """Which of ``n`` words lie inside a window of ``width`` at one of the starts."""
    steps = np.zeros(n + 1, np.int64)
    steps[starts] += 1
    steps[starts + width] -= 1
    return np.cumsum(steps)[:n] > 0


def measure(text: str | None) -> list:
    """The counts and shares of one text, in the order of ``FIELDS``."""
    text = text or ""
    raw = text.encode()
    words = raw.split()  # splits bytes at exactly the six ASCII spaces
    n = len(words)
    word_chars = len(text) - sum(map(text.count, SPACES))
    lines = [line for line in raw.split(b"\n") if line.strip()]
    seen: set[bytes] = set()
    repeated_lines = [line for line in lines if line in seen or seen.add(line)]
    line_chars = sum(len(w.decode()) for line in repeated_lines for w in line.split())
    shares = [line_chars / word_chars if n else 0.0] + [0.0] * len(MAX_COVERAGE)
    repeat_words = 0
    if n > SHORT_WINDOW:
        digits = _digits(words)
        rolling, lengths = digits, None
        for width in range(2, max(MAX_COVERAGE) + 1):
            if width > n:
                break
            rolling = rolling[:-1] * _BASE + digits[width - 1:]
            if width != SHORT_WINDOW and width not in MAX_COVERAGE:
                continue
            starts = _repeated(rolling)
            if not starts.size:
                break  # no longer window can repeat either
            covered = _covered(starts, width, n)
            if width == SHORT_WINDOW:
                repeat_words = int(covered.sum())
            else:
                if lengths is None:
                    lengths = np.fromiter((len(w.decode()) for w in words), np.int64, n)
                shares[1 + list(MAX_COVERAGE).index(width)] = float(lengths[covered].sum() / word_chars)
    return [n, word_chars, sum(map(text.count, SYMBOLS)), len(repeated_lines), repeat_words, *shares]


def _measure_all(batches):
    for texts in batches:
        rows = [measure(t) for t in texts]
        yield list(zip(*rows)) if rows else [[] for _ in FIELDS]


def base_failed() -> Column:
    """Too few words, or most words inside repeated three-word windows."""
    return (F.col("n_words") < MIN_WORDS) | (
        F.col("n_repeat_words") > MAX_REPEATED_WORDS * F.col("n_words"))


def acceptable() -> Column:
    """Whether every repetition share stays within its bound."""
    ok = F.col("dup_line_share") <= MAX_LINE_COVERAGE
    for width, most in MAX_COVERAGE.items():
        ok = ok & (F.col(f"dup_{width}gram_share") <= most)
    return ok


def judge_repetition(df: DataFrame, text: str = "text", keep=None) -> DataFrame:
    """Measure every text and decide whether it stays.

    Returns ``row`` (the ``keep`` columns, by default all), the counts and
    shares of :data:`FIELDS`, ``base_failed`` and ``kept``. A null or empty
    text has no words and is rejected for that; repeated rows are judged
    each; an empty table gives an empty result.
    """
    measured = map_texts(df, F.col(f"`{text}`"), keep or df.columns, FIELDS, _measure_all)
    return (measured.withColumn("base_failed", base_failed())
            .withColumn("kept", ~F.col("base_failed") & acceptable()))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Word and repetition counts of every document, and whether it passes the quality rules."""
    judged = judge_repetition(read_documents(spark, data_dir), keep=["doc_id"])
    return judged.select("row.doc_id", *_COUNTS, "base_failed", "kept", *_SHARES)
