"""Toxicity scores from subword embeddings averaged into a linear softmax.

A word is the bag of its character n-grams and itself, hashed to rows of
one embedding table, so a misspelling never seen in training still shares
most n-gram vectors with the word it comes from. Word vectors are averaged
over short windows of the text and a linear softmax scores each window;
the highest window is the score of the text, so a few toxic words count
the same in a long text as in a short one. Long runs without a space, as in
Chinese, Japanese or Thai, are read as several words. Embeddings and softmax are
trained together in numpy on a bounded sample of labelled texts.

Once trained, a word's share in the softmax is one number. Workers keep
these numbers for the words they have met, up to a fixed count, and a text
costs one lookup per word.
"""

from __future__ import annotations

import zlib
from dataclasses import dataclass
from itertools import chain

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField

from tubelens.llm.common import held_out, map_texts, read_documents
from tubelens.session import materialize
from tubelens.sources.tables import table_path

BUCKET_BITS = 17
BUCKETS = 1 << BUCKET_BITS
DIMENSIONS = 8
NGRAMS = (3, 4, 5, 6, 7, 8)
WINDOW = 2
MARKS = "\"'`.,;:!?()[]{}<>|/\\*#$%&+-_=~^@"
TEXTS_PER_LABEL = 2000
MAX_TRAINING_CHARS = 10_000
EPOCHS = 40
RATE = 0.05
DECAY = 0.5
FOCUS = 1.5
KNOWN_WORDS = 300_000
# Longer words are read in pieces of this size, so that a toxic part is not averaged away.
PIECE = 16
OVERLAP = max(NGRAMS) - 1
# Texts whose words are looked up together, and words that are hashed together.
TEXTS_AT_ONCE = 64
WORDS_AT_ONCE = 20_000

_BASE = np.uint64(0x9E3779B97F4A7C15)


def words_of(text: str) -> list[str]:
    """The words of a text; one of over ``PIECE`` characters as pieces of that size.

    Neighbouring pieces overlap, so every character n-gram is whole in one of them.
    """
    words = text.split()
    if max(map(len, words), default=0) <= PIECE:
        return words
    bare = (w.strip(MARKS) if len(w) > PIECE else w for w in words)
    return [piece for w in bare for piece in (
        [w] if len(w) <= PIECE else [w[i:i + PIECE] for i in range(0, len(w) - OVERLAP, PIECE - OVERLAP)])]


def subwords(tokens: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of all tokens, and which token each row belongs to.

    A token has one row for its whole form and one for each of its character
    n-grams, marks stripped. Rolling hashes over the characters of all
    tokens at once give the rows of one n-gram length after the other.
    """
    words = [f"<{t.strip(MARKS).lower()}>" for t in tokens]
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    chars = np.frombuffer("".join(words).encode("utf-32-le"), "<u4").astype(np.uint64)
    owner = np.repeat(np.arange(len(words)), lengths)
    left = np.repeat(np.cumsum(lengths), lengths) - np.arange(len(chars))  # characters up to the token's end
    hashes = [np.fromiter((zlib.crc32(w.encode()) for w in words), np.uint64, len(words))]
    owners = [np.arange(len(words))]
    rolling = chars
    for n in range(2, min(max(NGRAMS), len(chars)) + 1):
        rolling = rolling[:-1] * _BASE + chars[n - 1:]
        if n in NGRAMS:
            inside = left[:len(rolling)] >= n
            hashes.append(rolling[inside])
            owners.append(owner[:len(rolling)][inside])
    mixed = np.concatenate(hashes)
    mixed = (mixed ^ (mixed >> np.uint64(32))) * _BASE
    return (mixed >> np.uint64(64 - BUCKET_BITS)).astype(np.int64), np.concatenate(owners)


def window_sums(values: np.ndarray) -> np.ndarray:
    """Sums over every window of ``WINDOW`` neighbours (over all of a shorter text)."""
    if len(values) <= WINDOW:
        return values.sum(keepdims=True)
    total = np.concatenate(([0.0], np.cumsum(values, dtype=np.float64)))
    return total[WINDOW:] - total[:-WINDOW]


@dataclass
class ToxicityModel:
    """Embedding rows already multiplied by the softmax weights, and its bias."""

    weights: np.ndarray
    bias: float

    def words(self, tokens: list[str]) -> list[float]:
        """Mean weight over the subwords of each token."""
        rows, owner = subwords(tokens)
        return (np.bincount(owner, self.weights[rows], len(tokens)) / np.bincount(owner, minlength=len(tokens))).tolist()

    def logit(self, word_values: np.ndarray) -> float:
        if not len(word_values):
            return self.bias
        return float(window_sums(word_values).max() / WINDOW) + self.bias


def _flat(groups: list) -> tuple[np.ndarray, np.ndarray]:
    """All groups end to end, and where each one starts; no group is empty."""
    lengths = np.fromiter(map(len, groups), np.int64, len(groups))
    return np.concatenate([np.asarray(g, np.int64) for g in groups]), np.concatenate(([0], np.cumsum(lengths)[:-1]))


def _rows_by_word(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Embedding rows of the words, one word after the other, and how many each has."""
    rows, owner = subwords(words)
    return rows[np.argsort(owner, kind="stable")].astype(np.int32), np.bincount(owner)


def train(texts: list[str], labels: list[int], weights: list[float], seed: int = 7) -> ToxicityModel | None:
    """Fit embeddings and softmax jointly by Adam; None unless both labels occur.

    A text's vector is the mean of its window vectors, weighted towards the
    windows that the current model finds most toxic. So a toxic text
    teaches through its worst words and a clean text clears its most
    suspicious ones. Everything up to the softmax is a weighted sum of
    embedding rows, so one number per row carries the gradient back.
    """
    if len(set(labels)) < 2:
        return None
    vocabulary: dict[str, int] = {}
    docs = [[vocabulary.setdefault(t, len(vocabulary)) for t in words_of(text) or [""]] for text in texts]
    words = list(vocabulary)
    blocks = [_rows_by_word(words[i:i + WORDS_AT_ONCE]) for i in range(0, len(words), WORDS_AT_ONCE)]
    sizes = np.concatenate([counts for _, counts in blocks])
    tokens, offsets = _flat(docs)
    lengths = np.diff(np.append(offsets, len(tokens)))
    end = np.repeat(offsets + lengths, lengths)
    here = np.arange(len(tokens))
    stop = np.minimum(here + WINDOW, end)  # a window starts at every word; the last ones are shorter
    text_of = np.repeat(np.arange(len(docs)), lengths)
    rng = np.random.default_rng(seed)
    table = rng.normal(0, 0.05, (BUCKETS, DIMENSIONS)).astype(np.float32)
    soft = rng.normal(0, 0.5, (DIMENSIONS, 2)).astype(np.float32)
    bias = np.zeros(2, np.float32)
    target = np.asarray(labels, np.float64)
    importance = np.asarray(weights) / np.sum(weights)
    moments = [[np.zeros_like(p), np.zeros_like(p)] for p in (table, soft, bias)]
    for step in range(1, EPOCHS + 1):
        lean = soft[:, 1] - soft[:, 0]
        weights_of = table @ lean
        value = np.concatenate([np.add.reduceat(weights_of[rows], np.cumsum(counts) - counts)
                                for rows, counts in blocks]) / sizes
        total = np.concatenate(([0.0], np.cumsum(value[tokens], dtype=np.float64)))
        window = (total[stop] - total[here]) / WINDOW
        focus = np.exp(np.minimum(FOCUS * (window - np.maximum.reduceat(window, offsets)[text_of]), 0))
        focus /= np.add.reduceat(focus, offsets)[text_of]
        logit = np.add.reduceat(focus * window, offsets) + bias[1] - bias[0]
        # The softmax of two classes: its error has opposite signs for the two.
        error = (1 / (1 + np.exp(-logit)) - target) * importance
        pull = focus * error[text_of] / WINDOW
        reach = np.bincount(here, pull, len(tokens) + 1) - np.bincount(stop, pull, len(tokens) + 1)
        per_word = np.bincount(tokens, np.cumsum(reach)[:-1], len(sizes)) / sizes
        per_row = sum(np.bincount(rows, np.repeat(per_word[i * WORDS_AT_ONCE:][:len(counts)], counts), BUCKETS)
                      for i, (rows, counts) in enumerate(blocks)).astype(np.float32)
        side = np.array([-1.0, 1.0], np.float32)
        grads = [np.outer(per_row, lean), np.outer(table.T @ per_row, side), error.sum() * side]
        for param, grad, (m, v) in zip((table, soft, bias), grads, moments):
            m += 0.1 * (grad - m)
            v += 0.01 * (grad * grad - v)
            param *= 1 - DECAY * RATE
            param -= RATE * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)
    return ToxicityModel(table @ (soft[:, 1] - soft[:, 0]), float(bias[1] - bias[0]))


def score_toxicity(df: DataFrame, model: ToxicityModel | None, text: str = "text", keep=None) -> DataFrame:
    """Score every text between 0 and 1, higher where it is likelier toxic.

    Returns ``row`` (the ``keep`` columns, by default all) and ``score``. A
    null or empty text gets the score of a text without any word. Without a
    model (nothing to learn from) every score is 0.
    """
    shared = df.sparkSession.sparkContext.broadcast(model)  # one fixed-size table

    def score_all(batches):
        fitted, known = shared.value, {}
        for texts in batches:
            scores = []
            for start in range(0, len(texts) if fitted else 0, TEXTS_AT_ONCE):
                split = [words_of(text or "") for text in texts[start:start + TEXTS_AT_ONCE]]
                if len(known) > KNOWN_WORDS:
                    known.clear()
                fresh = list(set(chain.from_iterable(split)).difference(known))
                for first in range(0, len(fresh), WORDS_AT_ONCE):
                    some = fresh[first:first + WORDS_AT_ONCE]
                    known.update(zip(some, fitted.words(some)))
                for tokens in split:
                    logit = fitted.logit(np.fromiter(map(known.__getitem__, tokens), np.float64, len(tokens)))
                    scores.append(float(1 / (1 + np.exp(-np.clip(logit, -50, 50)))))
            scores = scores or [0.0] * len(texts)
            yield [scores]

    return map_texts(df, F.col(f"`{text}`"), keep or df.columns, [StructField("score", DoubleType())], score_all)


def labelled_sample(docs: DataFrame, labels: DataFrame, per_label: int, max_chars: int) -> tuple[list, dict]:
    """About ``per_label`` different texts of either label, and how many documents each label has.

    Documents meet their labels by id, with the hash of their text in place
    of the text. Only the chosen texts, whose number and length the
    parameters bound, are read after that.
    """
    key = F.xxhash64("text")
    narrow = docs.where(F.char_length("text").between(1, max_chars)).select("doc_id", key.alias("key"))
    known = materialize(narrow.join(labels.where(F.col("toxic").isin(0, 1)).select("doc_id", "toxic"), "doc_id").groupBy(
        "toxic", "key").agg(F.count(F.lit(1)).alias("docs"), F.min("doc_id").alias("doc_id")), "labelled")
    sizes = known.groupBy("toxic").agg(F.sum("docs").alias("docs"), F.count(F.lit(1)).alias("texts")).collect()
    share = F.pmod("key", F.lit(1_000_003)) / 1_000_003.0
    taken = F.lit(False)
    for size in sizes:
        taken = taken | ((F.col("toxic") == size["toxic"]) & (share < per_label / size["texts"]))
    chosen = F.broadcast(known.where(taken).select("doc_id", "key", "toxic"))
    rows = docs.join(chosen, (docs["doc_id"] == chosen["doc_id"]) & (key == chosen["key"])).groupBy("key", "toxic").agg(
        F.min("text").alias("text")).collect()
    return sorted(rows, key=lambda r: (r["key"], r["toxic"])), {r["toxic"]: r["docs"] for r in sizes}


def learn_toxicity(docs: DataFrame, labels: DataFrame, texts_per_label: int = TEXTS_PER_LABEL,
                   max_chars: int = MAX_TRAINING_CHARS) -> ToxicityModel | None:
    """Train on documents (doc_id, text) with labels (doc_id, toxic); the last two parameters bound the sample."""
    rows, counts = labelled_sample(docs, labels, texts_per_label, max_chars)
    taken = {label: sum(r["toxic"] == label for r in rows) for label in counts}
    return train([r["text"] for r in rows], [int(r["toxic"]) for r in rows],
                 [counts[r["toxic"]] / taken[r["toxic"]] for r in rows])


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, learned from the labels outside the held-out fold."""
    docs = read_documents(spark, data_dir)
    labels = spark.read.parquet(table_path(data_dir, "labels")).where(~held_out(F.col("doc_id")))
    model = learn_toxicity(docs.select("doc_id", "text"), labels)
    scored = score_toxicity(docs, model, keep=["doc_id"])
    return scored.select("row.doc_id", held_out(F.col("row.doc_id")).alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
