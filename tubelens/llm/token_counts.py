"""Token counts that follow edits without encoding whole texts again.

A text is cut into segments at places where a pre-token surely begins: a
single space between two other characters. The segments are the leaves of a
binary tree whose nodes hold the characters and tokens below them. An edit
is located by going down the tree, only the segments it touches are encoded
again, and the sums on their paths are updated. If an edit reaches the
characters that make a cut safe, the neighbouring segment is taken in too.
"""

from __future__ import annotations

from collections.abc import Iterable

import pyarrow as pa
import regex
import tiktoken
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, LongType, StructField, StructType

from tubelens.llm.byte_bpe import PATTERN, split_words
from tubelens.llm.common import map_texts, ship_package

SEGMENT_CHARS = 256
KNOWN_WORDS = 500_000
LEAVES = ArrayType(StructType([StructField("chars", IntegerType()), StructField("tokens", IntegerType())]))
EDITS = "array<struct<start:int,length:int,text:string>>"

_safe_cut = regex.compile(r"(?<=\S) (?=\S)").search


class WordCounter:
    """Tokens of a piece of text; remembers the counts of the words it has met."""

    def __init__(self, ranks: dict[bytes, int]):
        self.encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.known: dict[str, int] = {}

    def __call__(self, text: str) -> int:
        if len(self.known) > KNOWN_WORDS:
            self.known.clear()
        total = 0
        for word in split_words(text):
            count = self.known.get(word)
            if count is None:
                count = self.known[word] = len(self.encoding.encode_ordinary(word))
            total += count
        return total


def cut_segments(text: str) -> list[str]:
    """Cut a text at safe places, at least ``SEGMENT_CHARS`` apart."""
    segments, start = [], 0
    while cut := _safe_cut(text, start + SEGMENT_CHARS):
        segments.append(text[start:cut.start()])
        start = cut.start()
    return [*segments, text[start:]]


class TokenTree:
    """Sums of characters and tokens over the segments of one text."""

    def __init__(self, segments: list[str], tokens: Iterable[int], count: WordCounter):
        self.segments, self.count, self.encoded_chars = segments, count, 0
        self.width = 1 << max(0, len(segments) - 1).bit_length()
        self.chars, self.tokens = [0] * (2 * self.width), [0] * (2 * self.width)
        self.chars[self.width:self.width + len(segments)] = map(len, segments)
        self.tokens[self.width:self.width + len(segments)] = tokens
        for node in range(self.width - 1, 0, -1):
            self._sum(node)

    def _sum(self, node: int) -> None:
        self.chars[node] = self.chars[2 * node] + self.chars[2 * node + 1]
        self.tokens[node] = self.tokens[2 * node] + self.tokens[2 * node + 1]

    def locate(self, position: int) -> tuple[int, int]:
        """The segment that holds a character, and where the segment starts."""
        node, start = 1, 0
        while node < self.width:
            node *= 2
            if position >= start + self.chars[node]:
                start += self.chars[node]
                node += 1
        return node - self.width, start

    def _set(self, leaf: int, text: str, tokens: int) -> None:
        self.segments[leaf] = text
        node = leaf + self.width
        self.chars[node], self.tokens[node] = len(text), tokens
        while node > 1:
            node //= 2
            self._sum(node)

    def replace(self, start: int, length: int, text: str) -> None:
        """Put ``text`` in place of ``length`` characters; positions beyond the text mean its end."""
        total = self.chars[1]
        start = min(max(start, 0), total)
        end = min(start + max(length, 0), total)
        first, first_start = self.locate(min(start, total - 1)) if total else (0, 0)
        while first_start > 0 and start - first_start < 2:  # the space and the character behind it
            first, first_start = self.locate(first_start - 1)
        # The segment of the next character is taken in even if the edit only reaches up to its cut.
        last = self.locate(end)[0] if end < total else len(self.segments) - 1
        old = "".join(self.segments[first:last + 1])
        new = old[:start - first_start] + text + old[end - first_start:]
        self.encoded_chars += len(new)
        for leaf in range(first + 1, last + 1):
            if self.segments[leaf]:
                self._set(leaf, "", 0)
        self._set(first, new, self.count(new))


def build_trees(df: DataFrame, ranks: dict[bytes, int], text: str = "text", keep=None) -> DataFrame:
    """Count the tokens of every text and keep its segments.

    Returns ``row`` (the ``keep`` columns, by default all), ``n_tokens`` and
    ``leaves``, the characters and tokens of each segment. A null text
    counts as an empty one: one empty segment.
    """
    vocabulary = df.sparkSession.sparkContext.broadcast(ranks)  # one vocabulary

    def count_all(batches):
        count = WordCounter(vocabulary.value)
        for texts in batches:
            leaves = [[{"chars": len(s), "tokens": count(s)} for s in cut_segments(t or "")] for t in texts]
            yield [[sum(leaf["tokens"] for leaf in own) for own in leaves], leaves]

    return map_texts(df, F.col(f"`{text}`"), keep or df.columns,
                     [StructField("n_tokens", LongType()), StructField("leaves", LEAVES)], count_all)


def apply_edits(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply edits to texts and their trees.

    ``df`` has ``row``, ``text``, ``leaves`` from :func:`build_trees` and
    ``edits``: replacements of (start, length, text) in code points, each
    on the text that the one before left. Returns ``row``, the new ``text``
    and ``leaves``, ``n_tokens``, and ``encoded_chars``: how much text was
    encoded again. Null texts, edits and replacements are empty.
    """
    ship_package(df.sparkSession)
    vocabulary = df.sparkSession.sparkContext.broadcast(ranks)
    plain = df.select("row", "text", "leaves", F.col("edits").cast(EDITS).alias("edits"))
    schema = StructType([plain.schema["row"], plain.schema["text"], StructField("leaves", LEAVES),
                         StructField("n_tokens", LongType()), StructField("encoded_chars", LongType())])

    def edit_all(batches):
        count = WordCounter(vocabulary.value)
        for batch in batches:
            texts, all_leaves, totals, encoded = [], [], [], []
            for text, leaves, edits in zip(*(batch.column(i).to_pylist() for i in (1, 2, 3))):
                segments, at = [], 0
                for leaf in leaves:
                    segments.append((text or "")[at:at + leaf["chars"]])
                    at += leaf["chars"]
                tree = TokenTree(segments, [leaf["tokens"] for leaf in leaves], count)
                for edit in edits or []:
                    if edit:
                        tree.replace(edit["start"] or 0, edit["length"] or 0, edit["text"] or "")
                used = range(tree.width, tree.width + len(segments))
                texts.append("".join(tree.segments))
                all_leaves.append([{"chars": tree.chars[n], "tokens": tree.tokens[n]} for n in used])
                totals.append(tree.tokens[1])
                encoded.append(tree.encoded_chars)
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.string()),
                 pa.array(all_leaves, pa.list_(pa.struct([("chars", pa.int32()), ("tokens", pa.int32())]))),
                 pa.array(totals, pa.int64()), pa.array(encoded, pa.int64())], names=schema.names)

    return plain.mapInArrow(edit_all, schema)
