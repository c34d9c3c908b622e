"""How text filters overlap, read from a sparse document-term matrix.

Words are numbered by one dictionary for all documents, and the counts of
each document's words become rows of a sparse matrix in compressed row
form, stored in shards. A row's sum is the length of the text in words, its
number of entries the number of different words; two of the filters need no
more. The other filters look at characters and at copies. Which filters a
document fails fits into one number, so every order of the filters is
worked out from a few counts per part of the corpus.

The dictionary is built where words meet: each shard lists its different
words once, dealt into groups by hash, and a task numbers one group at a
time. The number of groups grows with the texts, so a group stays small.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from itertools import permutations

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.llm.common import read_documents, ship_package
from tubelens.session import materialize
from tubelens.sources.tables import table_path

FILTERS = "ABCDE"
SHORT, REPETITIVE, SHOUTING, MARKED_UP, COPIED = (1 << i for i in range(5))
LEAST_WORDS = 200
LEAST_DISTINCT_PERCENT = 50
MOST_CAPITALS_PERCENT = 3
SYMBOLS = b"#$%&*|"

# Texts of one matrix shard, and texts whose words share one group of the dictionary.
SHARD_BYTES = 2 << 20
GROUP_BYTES = 32 << 20

CAPITALS = np.zeros(256, bool)
CAPITALS[ord("A"):ord("Z") + 1] = True
_MARKS = np.zeros(256, bool)
_MARKS[list(SYMBOLS)] = True


def _pack(values: np.ndarray) -> bytes:
    return zstandard.compress(np.ascontiguousarray(values).tobytes(), 1)


def _unpack(cell: bytes, kind: str) -> np.ndarray:
    return np.frombuffer(zstandard.decompress(cell), kind)


def _pack_table(columns: list[pa.Array]) -> bytes:
    sink = pa.BufferOutputStream()
    batch = pa.RecordBatch.from_arrays(columns, names=[str(i) for i in range(len(columns))])
    with pa.ipc.new_stream(sink, batch.schema, options=pa.ipc.IpcWriteOptions(compression="zstd")) as stream:
        stream.write_batch(batch)
    return sink.getvalue().to_pybytes()


def _unpack_table(cell: bytes) -> pa.Table:
    return pa.ipc.open_stream(cell).read_all().combine_chunks()


def _count(where: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """How many marked bytes lie between each bound and the next."""
    return np.diff(np.searchsorted(np.flatnonzero(where), bounds))


def character_flags(texts: pa.Array) -> np.ndarray:
    """Which texts have too many capital letters, or a symbol of markup, as a sum of flags."""
    _, offsets, data = texts.cast(pa.large_string()).buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    chars = np.diff(bounds) - _count((data & 0xC0) == 0x80, bounds)
    shouting = 100 * _count(CAPITALS[data], bounds) > MOST_CAPITALS_PERCENT * chars
    return shouting * SHOUTING + (_count(_MARKS[data], bounds) > 0) * MARKED_UP


def count_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """The texts' different words, and the counts of each text's words as rows of a sparse matrix.

    The matrix is given by the ends of its rows, its columns (places in the
    list of words) and its counts. Words are split at ASCII white space alone.
    """
    split = pc.ascii_split_whitespace(texts)
    lengths = np.diff(split.offsets.to_numpy())
    coded = split.flatten().dictionary_encode()
    del split
    words, codes = coded.dictionary, coded.indices.to_numpy()
    width = max(len(words), 1)
    cells = np.repeat(np.arange(0, len(texts) * width, width), lengths)
    cells += codes
    empty = pc.index(words, "").as_py()  # white space at either end of a text gives an empty piece
    if empty >= 0:
        cells = cells[codes != empty]
    cells.sort()
    starts = np.flatnonzero(np.diff(cells, prepend=-1))
    rows, columns = np.divmod(cells[starts], width)
    if empty >= 0:
        columns -= columns > empty
        words = pa.concat_arrays([words[:empty], words[empty + 1:]])
    return words, np.searchsorted(rows, np.arange(len(texts)), side="right"), columns, np.diff(starts, append=len(cells))


def _list_shards(batches: Iterator[pa.RecordBatch], groups: int) -> Iterator[pa.RecordBatch]:
    """Each shard with words numbered on their own, and its words in groups by hash.

    Words are put in the order of their groups, so the numbers that the
    groups give them only have to be joined end to end.
    """
    shard = TaskContext.get().partitionId() << 32
    for batch in batches:
        sizes = pc.binary_length(batch.column("text")).to_numpy(zero_copy_only=False)
        places = np.cumsum(sizes, dtype=np.int64) // SHARD_BYTES
        bounds = [0, *(np.flatnonzero(np.diff(places)) + 1).tolist(), batch.num_rows]
        for low, high in zip(bounds, bounds[1:]):
            if low == high:
                continue
            texts = pa.concat_arrays([batch.column("text").slice(low, high - low)])
            words, ends, columns, counts = count_words(texts)
            group = (pd.util.hash_array(words.to_numpy(zero_copy_only=False), categorize=False) % groups).astype(np.int64)
            order = np.argsort(group, kind="stable")
            place = np.empty(len(order), np.int64)
            place[order] = np.arange(len(order))
            docs = [batch.column(name).slice(low, high - low) for name in ("doc_id", "part", "text_key")]
            matrix = _pack_table([pa.array([_pack(ends.astype("<i8"))]), pa.array([_pack(place[columns].astype("<i4"))]),
                                  pa.array([_pack(counts.astype("<i4"))]),
                                  pa.array([_pack_table([*docs, pa.array(character_flags(texts))])])])
            firsts = np.flatnonzero(np.diff(group[order], prepend=-1))
            cells = [_pack_table([words.take(pa.array(some))]) for some in np.split(order, firsts[1:])] if len(order) else []
            numbers = [None, *group[order][firsts].tolist()]
            yield pa.RecordBatch.from_arrays([pa.array([shard] * len(numbers), pa.int64()), pa.array(numbers, pa.int64()),
                                              pa.array([matrix, *cells], pa.binary())], names=["shard", "word_group", "cell"])
            shard += 1


def _number_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Give every word of a group its number; rows come sorted by group."""
    known, group = {}, None
    for batch in batches:
        out = []
        for now, cell in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
            if now != group:
                known, group = {}, now
            words = _unpack_table(cell).column(0).to_pylist()
            codes = np.fromiter((known.setdefault(w, len(known)) for w in words), np.int64, len(words))
            out.append(_pack((codes + (group << 32)).astype("<i8")))
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(out, pa.binary())], names=batch.schema.names)


def _renumber(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Put the dictionary's numbers into each shard; rows come sorted by shard and group, the matrix first."""
    shard, matrix, numbers = None, None, []

    def done():
        ends, columns, counts, docs = (matrix.column(i)[0].as_py() for i in range(4))
        own = np.concatenate([_unpack(cell, "<i8") for cell in numbers]) if numbers else np.zeros(0, "<i8")
        return pa.RecordBatch.from_arrays([pa.array([shard], pa.int64()), pa.array([docs]), pa.array([ends]), pa.array(
            [_pack(own[_unpack(columns, "<i4")])]), pa.array([counts])], names=["shard", "docs", "row_ends", "columns", "counts"])

    for batch in batches:
        for now, group, cell in zip(*(column.to_pylist() for column in batch.columns)):
            if group is None:
                if matrix is not None:
                    yield done()
                shard, matrix, numbers = now, _unpack_table(cell), []
            else:
                numbers.append(cell)
    if matrix is not None:
        yield done()


def document_term_matrix(docs: DataFrame) -> DataFrame:
    """Word counts of all documents as shards of one sparse matrix, with a dictionary for all of them.

    Takes (doc_id, part, text_key, text) without null texts. A shard holds
    its documents (an Arrow stream of those columns without the text, and
    their character flags), the ends of their rows, the global numbers of
    the words, and the counts: little-endian integers of 8, 8 and 4 bytes,
    compressed with Zstandard.
    """
    ship_package(docs.sparkSession)
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    groups = math.ceil(size / GROUP_BYTES) or 1
    # Written once, since both the dictionary and the shards are read from it.
    listed = materialize(docs.mapInArrow(lambda batches: _list_shards(batches, groups),
                                         "shard long, word_group long, cell binary"), "word-counts")
    words = listed.where("word_group IS NOT NULL").repartition("word_group").sortWithinPartitions("word_group")
    numbered = words.mapInArrow(_number_words, listed.schema)
    together = listed.where("word_group IS NULL").unionByName(numbered).repartition("shard")
    return together.sortWithinPartitions("shard", F.col("word_group").asc_nulls_first()).mapInArrow(
        _renumber, "shard long, docs binary, row_ends binary, columns binary, counts binary")


def _judge_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each document with its flags: word totals are row sums, different words are entries of the row."""
    for batch in batches:
        for docs, ends, counts in zip(*(batch.column(name).to_pylist() for name in ("docs", "row_ends", "counts"))):
            ends = np.concatenate(([0], _unpack(ends, "<i8")))
            total = np.diff(np.concatenate(([0], np.cumsum(_unpack(counts, "<i4"), dtype=np.int64)))[ends])
            fails = (total < LEAST_WORDS) * SHORT + (100 * np.diff(ends) < LEAST_DISTINCT_PERCENT * total) * REPETITIVE
            docs = _unpack_table(docs)
            yield pa.RecordBatch.from_arrays(
                [*(docs.column(i).combine_chunks() if docs.num_rows else docs.column(i) for i in range(3)),
                 pa.array(fails + docs.column(3).to_numpy(), pa.int32())], names=["doc_id", "part", "text_key", "fails"])


def failed_filters(docs: DataFrame, doc_id: str = "doc_id", text: str = "text", part: str = "lang") -> DataFrame:
    """(doc_id, part, fails) of every document; ``fails`` adds up the flags of the filters it fails.

    A null text is an empty one and a null part the empty string. A document
    without an id counts as later than all others, so it is a copy of any
    document with an id and the same text. Repeated rows are judged each,
    and are no copies of each other.
    """
    value = F.coalesce(F.col(f"`{text}`").cast("string"), F.lit(""))
    rows = docs.select(F.col(f"`{doc_id}`").cast("long").alias("doc_id"),
                       F.coalesce(F.col(f"`{part}`").cast("string"), F.lit("")).alias("part"),
                       F.unhex(F.sha2(value, 256)).alias("text_key"), value.alias("text"))
    judged = materialize(document_term_matrix(rows).mapInArrow(
        _judge_rows, "doc_id long, part string, text_key binary, fails int"), "judged")
    first = judged.groupBy("text_key").agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("copies")).where("copies > 1")
    copied = F.col("first_id").isNotNull() & (F.col("doc_id").isNull() | (F.col("doc_id") > F.col("first_id")))
    # A text may have very many copies: this join is the last step before counting, so Spark can split them.
    return judged.join(first, "text_key", "left").select(
        "doc_id", "part", (F.col("fails") + F.when(copied, COPIED).otherwise(0)).alias("fails"))


def _steps() -> Column:
    """Every step of every order of the filters: its own flag, and the flags of the steps before it."""
    flags = {name: 1 << i for i, name in enumerate(FILTERS)}
    steps = [f"named_struct('filter_order', '{''.join(order)}', 'step', {i + 1}, 'own', {flags[name]}, "
             f"'earlier', {sum(flags[n] for n in order[:i])})"
             for order in permutations(FILTERS) for i, name in enumerate(order)]
    return F.expr(f"inline(array({', '.join(steps)}))")


def audit_orders(judged: DataFrame) -> DataFrame:
    """What each filter removes in every order, from rows of (part, fails, good, toxic)."""
    counted = judged.groupBy("part", "fails", "good", "toxic").agg(F.count(F.lit(1)).alias("docs"))
    steps = counted.select("*", _steps())  # a few hundred counts a part, whatever the number of documents
    fails = F.col("fails").bitwiseAND(F.col("own")) != 0
    gone = F.col("fails").bitwiseAND(F.col("earlier")) != 0
    removed = fails & ~gone

    def total(where: Column, weight: Column = F.lit(1)) -> Column:
        return F.sum(F.when(where, F.col("docs") * weight).otherwise(0)).cast("long")

    # Each of the n filters that a document fails comes first in one of n orders.
    share = F.lit(math.factorial(len(FILTERS))) / F.greatest(F.bit_count("fails"), F.lit(1))
    return steps.groupBy("part", "filter_order", "step").agg(
        total(~fails & ~gone).alias("kept"), total(removed).alias("removed"), total(fails & gone).alias("redundant"),
        total(F.col("fails") == F.col("own")).alias("unique_fails"), total(removed & F.col("good")).alias("good_lost"),
        total(removed & F.col("toxic")).alias("toxic_lost"), total(fails, share.cast("long")).alias("shapley"))


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Audit all orders of the filters over documents, and what they cost in good and toxic documents.

    Labels are rows of (doc_id, quality, toxic). If a document has several,
    one that says 1 decides. Without documents there are no parts, hence no rows.
    """
    known = labels.where(F.col("doc_id").isNotNull()).groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.coalesce(F.col("quality") == 1, F.lit(False))).alias("good"),
        F.max(F.coalesce(F.col("toxic") == 1, F.lit(False))).alias("toxic"))
    judged = failed_filters(docs).join(known, "doc_id", "left")
    return audit_orders(judged.select("part", "fails", F.coalesce("good", F.lit(False)).alias("good"),
                                      F.coalesce("toxic", F.lit(False)).alias("toxic")))


def document_filter_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The filter audit of all documents, by language."""
    return audit_filters(read_documents(spark, data_dir), spark.read.parquet(table_path(data_dir, "labels")))
