"""Byte-level BPE encoding that encodes every distinct word once, and decoding by table.

A split pattern cuts texts into pre-tokens ("words" here), and each word
has the same ids wherever it stands. So:

1. each block of neighbouring documents lists its distinct words;
2. the lists are shuffled by word, and each distinct word is encoded once;
3. the ids return to the blocks that asked for them, where every document
   puts the ids of its words together in the order of their positions.

A word that occurs a million times travels once per block, and its ids
return without it: both ends list a block's words in the same order. A
block holds a fixed amount of text, so memory does not depend on the corpus. Decoding
looks ids up in the table of token bytes, whose size is the vocabulary's.
"""

from __future__ import annotations

import base64
import os
import re
import zlib
from collections import defaultdict
from itertools import chain, groupby

import numpy as np
import pyarrow as pa
import regex
import tiktoken
import zstandard
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, StructField, StructType

from tubelens.llm.common import read_documents, ship_package

# The split pattern that belongs to the rank files.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
RANK_FILE = "byte_bpe_50k.tiktoken"
BLOCK_CHARS = 8_000_000
WORD_GROUPS = 1024
# Ids that a task keeps at once. Beyond so many words of one group it starts afresh, and encodes words that return again.
KNOWN_WORDS = 2_000_000

split_words = regex.compile(PATTERN).findall
# A single space between two other characters always starts a new word; these are the other spaces.
_odd_space = re.compile(r" (?:(?<=\s )|(?=\s)|$)").search


def default_rank_path() -> str:
    """The rank file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE)


def read_ranks(path: str) -> dict[bytes, int]:
    """Token bytes and their ids from a rank file."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


def _parts(text: str) -> tuple[list[str], list[str]]:
    """Cut a text where words surely begin: parts as they stand, and parts that follow a space."""
    if text.startswith(" ") or _odd_space(text):
        return split_words(text), []
    first, *rest = text.split(" ")
    return [first], rest


def _words_of(parts: dict[str, None], before: str = "") -> dict[str, list[str]]:
    """The words of each part, which follows ``before``; letters alone are one word."""
    return {part: [before + part] if part.isalpha() else split_words(before + part) for part in parts}


def _by_group(*cuts: dict[str, list[str]]) -> dict[int, list[str]]:
    """Distinct words in groups by hash, in the order of their first occurrence: the same in every task."""
    groups = defaultdict(list)
    for word in dict.fromkeys(chain.from_iterable(chain.from_iterable(cut.values() for cut in cuts))):
        groups[zlib.crc32(word.encode()) % WORD_GROUPS].append(word)
    return groups


def _pack(pieces: list[bytes]) -> bytes:
    """Byte strings in one compressed cell: their number, their lengths, then themselves."""
    return zstandard.compress(np.array([len(pieces), *map(len, pieces)], "<i4").tobytes() + b"".join(pieces), 1)


def _unpack(cell: bytes) -> list[bytes]:
    cell = zstandard.decompress(cell)
    count = int.from_bytes(cell[:4], "little")
    ends = (np.cumsum(np.frombuffer(cell, "<i4", count, 4)) + 4 * (count + 1)).tolist()
    return [cell[start:end] for start, end in zip([4 * (count + 1), *ends], ends)]


class _Blocks:
    """Numbers the blocks of a partition by the characters read so far; the same in every pass."""

    def __init__(self):
        self.block, self.size = TaskContext.get().partitionId() << 32, 0

    def of(self, text: str | None) -> int:
        if self.size > BLOCK_CHARS:
            self.block, self.size = self.block + 1, 0
        self.size += len(text or "")
        return self.block


def _list_words(batches):
    """Distinct words of each block, in groups by hash."""
    plain, spaced, current = {}, {}, None

    def grouped():
        groups = _by_group(_words_of(plain), _words_of(spaced, " "))
        return pa.RecordBatch.from_arrays(
            [pa.array([current] * len(groups), pa.int64()), pa.array(list(groups), pa.int32()),
             pa.array([_pack([w.encode() for w in words]) for words in groups.values()], pa.binary())],
            names=["block", "word_group", "words"])

    blocks = _Blocks()
    for text in (text for batch in batches for text in batch.column(0).to_pylist()):
        block = blocks.of(text)
        if current is not None and block != current:
            yield grouped()
            plain.clear()
            spaced.clear()
        current = block
        first, rest = _parts(text or "")
        plain.update(dict.fromkeys(first))
        spaced.update(dict.fromkeys(rest))
    if current is not None:
        yield grouped()


def _pack_blocks(batches):
    """The rows and texts of each block as one compressed cell, so that little is shuffled."""
    blocks, held, current = _Blocks(), [], None

    def packed():
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, held[0].schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
            stream.write_table(pa.Table.from_batches(held).combine_chunks())
        return pa.RecordBatch.from_arrays([pa.array([current], pa.int64()), pa.array([sink.getvalue().to_pybytes()])],
                                          names=["block", "docs"])

    for batch in batches:
        start = 0
        for block, same in groupby(map(blocks.of, batch.column(1).to_pylist())):
            if held and block != current:
                yield packed()
                held = []
            current, length = block, len(list(same))
            held.append(batch.slice(start, length))
            start += length
    if held:
        yield packed()


def _encode_words(batches, ranks, most_known):
    """Encode each distinct word once; rows come sorted by word group."""
    encoding = tiktoken.Encoding("words", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    known, group = {}, None
    for batch in batches:
        out = []
        for now, cell in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if now != group:
                known, group = {}, now
            words = _unpack(cell)
            if len(known) > most_known:
                known = {}
            for word in words:
                if word not in known:
                    known[word] = np.array(encoding.encode_ordinary(word.decode()), "<i4").tobytes()
            out.append(_pack([known[word] for word in words]))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())],
                                         names=["block", "word_group", "ids"])


def _assemble(docs: pa.Table, encoded: pa.Table) -> pa.Table:
    """Ids of every document of one block."""
    docs = pa.ipc.open_stream(docs.column("docs")[0].as_buffer()).read_all()
    parts = [_parts(text or "") for text in docs.column("text").to_pylist()]
    plain = _words_of(dict.fromkeys(part for first, _ in parts for part in first))
    spaced = _words_of(dict.fromkeys(chain.from_iterable(rest for _, rest in parts)), " ")
    groups = _by_group(plain, spaced)
    ids_of: dict[str, bytes] = {}
    for group, cell in zip(encoded.column("word_group").to_pylist(), encoded.column("ids").to_pylist()):
        ids_of.update(zip(groups[group], _unpack(cell), strict=True))
    plain, spaced = ({part: b"".join([ids_of[w] for w in words]) for part, words in cut.items()}
                     for cut in (plain, spaced))
    packed = [b"".join([*map(plain.__getitem__, first), *map(spaced.__getitem__, rest)]) for first, rest in parts]
    offsets = np.concatenate(([0], np.cumsum([len(p) // 4 for p in packed]))).astype(np.int32)
    ids = pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.frombuffer(b"".join(packed), "<i4")))
    return pa.table([docs.column("row").combine_chunks(), ids], names=["row", "ids"])


def encode_texts(df: DataFrame, ranks: dict[bytes, int], text: str = "text", keep=None) -> DataFrame:
    """Token ids of every text, without special tokens.

    Returns ``row`` (the ``keep`` columns, by default all) and ``ids``. A
    null or empty text has no ids; repeated rows are encoded each. ``df``
    must give the same rows in the same order whenever it is read, as a
    stored table does, because it is read twice.
    """
    spark = df.sparkSession
    ship_package(spark)
    vocabulary = spark.sparkContext.broadcast(ranks)  # one vocabulary
    most_known = KNOWN_WORDS
    value = F.col(f"`{text}`")
    rows = df.select(F.struct(*[F.col(f"`{c}`") for c in keep or df.columns]).alias("row"), value.alias("text"))
    row_type = rows.schema["row"].dataType.simpleString()
    rows = rows.withColumn("row", F.col("row").cast(row_type))  # the declared result has nullable fields
    docs = rows.mapInArrow(_pack_blocks, "block long, docs binary")
    lists = df.select(value.alias("text")).mapInArrow(_list_words, "block long, word_group int, words binary")
    encoded = (lists.repartition("word_group").sortWithinPartitions("word_group")
               .mapInArrow(lambda batches: _encode_words(batches, vocabulary.value, most_known),
                           "block long, word_group int, ids binary"))
    return docs.groupBy("block").cogroup(encoded.groupBy("block")).applyInArrow(
        _assemble, f"row {row_type}, ids array<int>")


def decode_ids(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids") -> DataFrame:
    """Add ``decoded``, the bytes that the ids stand for, in place of any column of that name; null ids give no bytes."""
    ship_package(df.sparkSession)
    tokens = df.sparkSession.sparkContext.broadcast({rank: token for token, rank in ranks.items()})
    fields = [field for field in df.schema if field.name != "decoded"]
    names = [field.name for field in fields]

    def decode(batches):
        table = tokens.value
        for batch in batches:
            column = batch.column(ids)
            decoded = [b"".join(map(table.__getitem__, column[i].values.to_numpy().tolist()))
                       if column[i].is_valid else b"" for i in range(batch.num_rows)]
            yield pa.RecordBatch.from_arrays([*map(batch.column, names), pa.array(decoded, pa.binary())],
                                             names=[*names, "decoded"])

    return df.mapInArrow(decode, StructType([*fields, StructField("decoded", BinaryType())]))


def token_digests(docs: DataFrame, rank_path: str) -> DataFrame:
    """Encode whole texts, decode the ids again, and describe both per document."""
    ranks = read_ranks(rank_path)
    decoded = decode_ids(encode_texts(docs, ranks, keep=["doc_id"]), ranks)
    listed = F.array_join(F.col("ids").cast("array<string>"), " ")
    return decoded.select("row.doc_id", F.size("ids").cast("long").alias("n_tokens"),
                          F.sha2(listed, 256).alias("ids_sha256"), F.sha2("decoded", 256).alias("decoded_sha256"))


def document_tokens(spark: SparkSession, data_dir: str, rank_path: str | None = None) -> DataFrame:
    """Token ids and round trip of every document; ranks are read from TOKENIZER_DIR by default."""
    return token_digests(read_documents(spark, data_dir), rank_path or default_rank_path())
