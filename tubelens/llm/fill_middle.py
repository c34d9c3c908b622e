"""Fill-in-the-middle texts by scattering the bytes of many texts at once.

A text is cut into prefix, middle and suffix between words, and the parts
are put in another order behind marks, so that a model learns to write the
middle. All texts of a batch lie end to end as bytes. Each part only moves
as a whole: its bytes are displaced by one number. A difference array notes
where that number changes, its running sum is every byte's displacement,
and one numpy scatter writes all outputs. Restoring finds the marks in the
output and gathers the bytes back in the same way.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from tubelens.llm.common import read_documents, ship_package

PREFIX, SUFFIX, MIDDLE = b"<P>", b"<S>", b"<M>"
MARK = len(PREFIX)
ANY_MARK = "<[PSM]>"
PLAIN, PSM, SPM = "plain", "psm", "spm"
SEED = 42
# Of 100 texts, so many are transformed, and of 100 of those so many put the suffix first.
TRANSFORMED = 50
SUFFIX_FIRST = 80
# Texts are taken together up to this size, and bytes are displaced in windows of it.
BLOCK_BYTES = 1 << 22

_SPACE = np.zeros(256, bool)
_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_FIELDS = [StructField("n_tokens", LongType()), StructField("form", StringType()),
           StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
           StructField("output", StringType())]


def draws(key: Column, seed: int = SEED) -> Column:
    """Four numbers below 2**32 that depend on the seed and the key alone; a null key is an empty one."""
    digest = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(key.cast("string"), F.lit(""))), 256)
    return F.array(*[F.conv(F.substring(digest, 8 * i + 1, 8), 16, 10).cast("long") for i in range(4)])


def displaced(size: int, starts: np.ndarray, shifts: np.ndarray) -> Iterator[tuple[slice, np.ndarray]]:
    """Where each of ``size`` bytes goes, window by window.

    Part ``i`` begins at byte ``starts[i]`` (in ascending order) and moves by
    ``shifts[i]``. Of parts that begin at one byte all but the last are empty.
    """
    steps = np.diff(shifts, prepend=0)
    reached = 0
    for low in range(0, size, BLOCK_BYTES):
        high = min(low + BLOCK_BYTES, size)
        first, last = np.searchsorted(starts, [low, high])
        change = np.zeros(high - low, np.int64)
        np.add.at(change, starts[first:last] - low, steps[first:last])
        change[0] += reached
        shift = np.cumsum(change)
        reached = shift[-1]
        yield slice(low, high), np.arange(low, high) + shift


def _bytes_of(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all texts end to end, and where each text begins, with the end of the last."""
    texts = pc.fill_null(texts, "").cast(pa.large_string())
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, np.int64, len(texts) + 1, texts.offset * 8)
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    return data[bounds[0]:bounds[-1]], bounds - bounds[0]


def _texts_of(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    return pa.LargeStringArray.from_buffers(len(bounds) - 1, pa.py_buffer(bounds.astype(np.int64)),
                                            pa.py_buffer(data)).cast(pa.string())


def token_ends(data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Ends of all tokens, and where each text's tokens begin among them.

    A token is a word with the white space before it; white space at the end
    of a text is one more.
    """
    space = _SPACE[data]
    last = np.zeros(len(data), bool)
    last[:-1] = space[1:] & ~space[:-1]
    last[bounds[1:][np.diff(bounds) > 0] - 1] = True
    ends = np.flatnonzero(last) + 1
    return ends, np.searchsorted(ends, bounds, side="right")


def _cuts(data: np.ndarray, bounds: np.ndarray, drawn: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Number of tokens of each text, and the bytes where prefix and middle end."""
    ends, first = token_ends(data, bounds)
    counts = np.diff(first)
    cuts = []
    for tokens in np.sort(drawn[:, :2] % (counts + 1)[:, None], axis=1).T:
        cut = bounds[:-1].copy()
        some = tokens > 0
        cut[some] = ends[first[:-1][some] + tokens[some] - 1]
        cuts.append(cut)
    return counts, *cuts


def transform_block(texts: pa.Array, drawn: np.ndarray) -> list[pa.Array]:
    """The columns of ``_FIELDS`` for some texts with their draws."""
    data, bounds = _bytes_of(texts)
    counts, one, two = _cuts(data, bounds, drawn)
    marked = pc.match_substring_regex(pc.fill_null(texts, ""), ANY_MARK).to_numpy(zero_copy_only=False)
    moved = (np.diff(bounds) > 0) & ~marked & (drawn[:, 2] % 100 < TRANSFORMED)
    suffix_first = drawn[:, 3] % 100 < SUFFIX_FIRST
    prefix, middle, suffix = one - bounds[:-1], two - one, bounds[1:] - two
    made = np.concatenate(([0], np.cumsum(np.diff(bounds) + 3 * MARK * moved)))
    start = made[:-1]
    # Where the mark of each part stands; the middle is always last.
    at_prefix = np.where(suffix_first, start + MARK + suffix, start)
    at_suffix = np.where(suffix_first, start, start + MARK + prefix)
    at_middle = start + 2 * MARK + prefix + suffix
    begins = np.stack([bounds[:-1], one, two], 1)
    goes = np.where(moved[:, None], np.stack([at_prefix, at_middle, at_suffix], 1) + MARK,
                    start[:, None] + begins - begins[:, :1])
    output = np.empty(made[-1], np.uint8)
    for window, target in displaced(len(data), begins.ravel(), (goes - begins).ravel()):
        output[target] = data[window]
    for mark, at in ((PREFIX, at_prefix), (SUFFIX, at_suffix), (MIDDLE, at_middle)):
        output[at[moved][:, None] + np.arange(MARK)] = np.frombuffer(mark, np.uint8)
    # Bytes that continue a character are left out of the characters of a part.
    continued = np.flatnonzero((data & 0xC0) == 0x80)
    before = [np.searchsorted(continued, at) for at in (bounds[:-1], one, two)]
    form = np.where(moved, np.where(suffix_first, SPM, PSM), PLAIN)
    plain = ~moved
    return [pa.array(counts), pa.array(form.tolist(), pa.string()),
            pa.array(prefix - (before[1] - before[0]), mask=plain), pa.array(middle - (before[2] - before[1]), mask=plain),
            _texts_of(output, made)]


def restore_block(outputs: pa.Array, forms: pa.Array) -> list[pa.Array]:
    """The texts from which the outputs were made."""
    data, bounds = _bytes_of(outputs)
    moved = pc.fill_null(pc.not_equal(forms, PLAIN), False).to_numpy(zero_copy_only=False)
    found = np.flatnonzero((data[:-2] == PREFIX[0]) & (data[2:] == PREFIX[2]) & np.isin(
        data[1:-1], [PREFIX[1], SUFFIX[1], MIDDLE[1]])) if len(data) > 2 else np.zeros(0, np.int64)
    owner = np.searchsorted(bounds, found, side="right") - 1
    found = found[moved[owner] & (found + MARK <= bounds[owner + 1])].reshape(-1, 3)  # a moved text has each mark once
    stops = np.concatenate([found[:, 1:], bounds[1:][moved][:, None]], 1)
    order = np.argsort(data[found + 1], axis=1)[:, [1, 0, 2]]  # letters sort as M, P, S; the parts stand as P, M, S
    begins = np.repeat(bounds[:-1, None], 3, 1)
    lengths = np.stack([np.diff(bounds), *[np.zeros(len(bounds) - 1, np.int64)] * 2], 1)
    begins[moved] = np.take_along_axis(found, order, 1) + MARK
    lengths[moved] = np.take_along_axis(stops - found, order, 1) - MARK
    goes = np.cumsum(lengths.ravel()) - lengths.ravel()
    restored = np.empty(lengths.sum(), np.uint8)
    for window, source in displaced(len(restored), goes, begins.ravel() - goes):
        restored[window] = data[source]
    return [_texts_of(restored, np.concatenate(([0], np.cumsum(lengths.sum(1)))))]


def _by_block(df: DataFrame, columns: list[Column], keep: list[str], fields: list[StructField],
              compute: Callable[..., list[pa.Array]]) -> DataFrame:
    """Apply ``compute`` to the columns in blocks of bounded size; the first column is the text."""
    ship_package(df.sparkSession)
    narrow = df.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                       *[c.alias(f"c{i}") for i, c in enumerate(columns)])
    schema = StructType([narrow.schema["row"], *fields])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = pc.fill_null(pc.binary_length(batch.column(1)), 0).to_numpy(zero_copy_only=False)
            blocks = np.cumsum(sizes, dtype=np.int64) // BLOCK_BYTES
            bounds = [0, *(np.flatnonzero(np.diff(blocks)) + 1).tolist(), batch.num_rows]
            for low, high in zip(bounds, bounds[1:]):
                some = batch.slice(low, high - low)
                if some.num_rows:
                    yield pa.RecordBatch.from_arrays([some.column(0), *compute(*some.columns[1:])], names=schema.names)

    return narrow.mapInArrow(run, schema)


def fill_in_middle(df: DataFrame, key: str = "doc_id", text: str = "text", keep=None, seed: int = SEED) -> DataFrame:
    """Turn about half of the texts into prefix, suffix and middle, as drawn from each row's key.

    Returns ``row`` (the ``keep`` columns, by default all), ``n_tokens``,
    ``form``, ``prefix_chars``, ``middle_chars`` and ``output``. A text that
    is null, empty or holds one of the marks stays as it is (form ``plain``,
    null lengths; a null text gives an empty output). Rows of equal key and text agree.
    """

    def compute(texts, drawn):
        return transform_block(texts, drawn.flatten().to_numpy(zero_copy_only=False).reshape(-1, 4))

    return _by_block(df, [F.col(f"`{text}`").cast("string"), draws(F.col(f"`{key}`"), seed)],
                     keep or df.columns, _FIELDS, compute)


def restore_texts(df: DataFrame, output: str = "output", form: str = "form", keep=None) -> DataFrame:
    """The original of every output, as ``row`` (the ``keep`` columns, by default all) and ``restored``."""
    return _by_block(df, [F.col(f"`{output}`"), F.col(f"`{form}`")], keep or df.columns,
                     [StructField("restored", StringType())], restore_block)


def document_fill_in_middle(spark: SparkSession, data_dir: str) -> DataFrame:
    """Form and cuts of every document, with digests of its output and of the text restored from it."""
    made = fill_in_middle(read_documents(spark, data_dir), keep=["doc_id"])
    made = made.withColumn("output_sha256", F.sha2("output", 256))
    back = restore_texts(made, keep=[c for c in made.columns if c != "output"])
    return back.select("row.row.doc_id", F.col("row.n_tokens").alias("n"), "row.form", "row.prefix_chars",
                       "row.middle_chars", "row.output_sha256", F.sha2("restored", 256).alias("restored_sha256"))
