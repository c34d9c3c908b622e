"""What the text operators share: reading documents, mapping texts in Arrow batches, sampling."""

from __future__ import annotations

import os
import shutil
import tempfile
from collections.abc import Callable, Iterator, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

import tubelens
from tubelens.sources.tables import table_path

# A word is a run of characters other than space, tab, line breaks, vertical tab and form feed.
WORD = r"[^\x20\x09-\x0D]+"
LEARNING_FOLDS = 5


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def word_count(text: Column) -> Column:
    """Number of words of a text; a null text has none."""
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def held_out(doc_id: Column) -> Column:
    """Whether a document is kept from learning: one fold in five, by the checksum of its id.

    A document without an id belongs to no fold, so nothing is learned from it.
    """
    return F.coalesce(F.crc32(doc_id.cast("string")) % LEARNING_FOLDS == 0, F.lit(True))


_shipped: set[str] = set()


def ship_package(spark: SparkSession) -> None:
    """Send this library's code to the executors, once per application.

    Python workers import it by name, and need not have it installed.
    """
    context = spark.sparkContext
    if context.applicationId not in _shipped:
        package = os.path.dirname(os.path.abspath(tubelens.__file__))
        archive = shutil.make_archive(os.path.join(tempfile.mkdtemp(prefix="tubelens-code-"), "tubelens_code"), "zip",
                                      os.path.dirname(package), os.path.basename(package))
        context.addPyFile(archive)
        _shipped.add(context.applicationId)


def map_texts(df: DataFrame, text: Column, keep: Sequence[str], fields: Sequence[StructField],
              compute: Callable[[Iterator[list]], Iterator[Sequence[list]]]) -> DataFrame:
    """Compute ``fields`` from each text, one Arrow batch at a time.

    ``compute`` turns an iterator over lists of texts into one over lists of
    column values. The result has the column ``row``, a struct of the
    ``keep`` columns as they came, beside the computed fields, so that no
    computed name can clash with an input column.
    """
    ship_package(df.sparkSession)
    narrow = df.select(F.struct(*[F.col(f"`{c}`") for c in keep]).alias("row"),
                       text.cast("string").alias("text"))
    schema = StructType([narrow.schema["row"], *fields])
    names = schema.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_type

        types = [to_arrow_type(f.dataType) for f in fields]
        waiting = []

        def texts():
            for batch in batches:
                waiting.append(batch.column(0))
                yield batch.column(1).to_pylist()

        for columns in compute(texts()):
            arrays = [pa.array(values, type=kind) for values, kind in zip(columns, types)]
            yield pa.RecordBatch.from_arrays([waiting.pop(0), *arrays], names=names)

    return narrow.mapInArrow(run, schema)


def labelled_texts(df: DataFrame, text: str, label: str, per_label: int,
                   max_chars: int) -> tuple[list, dict]:
    """About ``per_label`` different texts of every label, and how many rows each label has.

    Texts are taken by their hash, so reruns agree, and copies of a text
    leave the others' chances as they are. Texts longer than
    ``max_chars`` teach nothing here, which bounds what the caller holds to
    ``per_label * max_chars`` characters a label. Rows without a text or a
    label are left out. The labels themselves must be few.
    """
    usable = df.select(F.col(text).alias("text"), F.col(label).alias("label")).where(
        F.col("label").isNotNull() & (F.char_length("text") <= max_chars) & (F.char_length("text") > 0))
    sizes = (usable.groupBy("label", F.xxhash64("text").alias("key")).agg(F.count(F.lit(1)).alias("rows"))
             .groupBy("label").agg(F.sum("rows").alias("rows"), F.count(F.lit(1)).alias("texts")).collect())
    if not sizes:
        return [], {}
    share = F.pmod(F.xxhash64("text"), F.lit(1_000_003)) / 1_000_003.0
    taken = F.lit(False)
    for size in sizes:
        taken = taken | ((F.col("label") == F.lit(size["label"])) & (share < per_label / size["texts"]))
    rows = (usable.where(taken).groupBy("label", F.xxhash64("text").alias("key"))
            .agg(F.min("text").alias("text")).select("key", "text", "label").collect())
    return sorted(rows, key=lambda r: (r["key"], str(r["label"]))), {r["label"]: r["rows"] for r in sizes}
