"""From raw documents to token ids: filter, deduplicate, mix and encode.

Each stage takes (spark, docs, data_dir) and returns a DataFrame; its
result is stored before the next stage reads it. All stages but the last
return the columns they were given. Rows with null columns are treated as
each operator says; none of the stages fails on an empty table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.llm.byte_bpe import default_rank_path, encode_texts, read_ranks
from tubelens.llm.common import held_out, read_documents
from tubelens.llm.language_id import UNDETERMINED, identify_language, learn_languages
from tubelens.llm.repetition import judge_repetition
from tubelens.llm.simhash import SHINGLE_WORDS, group_near_duplicates
from tubelens.llm.source_mix import mix_sources
from tubelens.session import materialize

LEAST_LANGUAGE_SCORE = 0.5


def _records(docs: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per different (keys, text), as ``record`` beside its keys and ``text_key``.

    Repeated rows are reduced before the shuffle, so they never meet in one task.
    """
    return docs.select(*[F.col(k) for k in keys], F.xxhash64("text").alias("text_key"),
                       F.struct(*docs.columns).alias("record")).groupBy(*keys, "text_key").agg(
        F.first("record").alias("record"))


def _match(left: DataFrame, right: DataFrame, keys: Sequence[str]):
    condition = F.lit(True)
    for key in keys:
        condition = condition & left[key].eqNullSafe(right[key])
    return condition


def keep_quality(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts that are too short or repeat themselves."""
    return judge_repetition(docs).where("kept").select("row.*")


def keep_known_languages(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop texts without a letter and those whose language stays unclear.

    If no document says its language, none can be learned, and every text with a letter stays.
    """
    model = learn_languages(docs.where(~held_out(F.col("doc_id"))))
    if model is None:
        return docs.where(F.col("text").rlike(r"\p{L}"))
    found = identify_language(docs, model)
    return found.where((F.col("lang_pred") != UNDETERMINED) & (F.col("score") >= LEAST_LANGUAGE_SCORE)).select("row.*")


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group: the one with the least id."""
    groups = group_near_duplicates(docs, shingle_words=SHINGLE_WORDS)
    kept = groups.groupBy("group").agg(F.min(F.struct(
        F.col("doc_id").isNull().alias("no_id"), "doc_id", "text_key")).alias("kept")).select("kept.*")
    records = _records(docs, ["doc_id"])
    return records.join(kept, _match(records, kept, ["doc_id", "text_key"]), "left_semi").select("record.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat or leave out documents so that sources meet their target weights."""
    keys = ["doc_id", "source"]
    copies = mix_sources(docs).groupBy(*keys, "text_key").agg(F.sum("copies").alias("copies")).where("copies > 0")
    records = _records(docs, keys)
    return records.join(copies, _match(records, copies, [*keys, "text_key"])).select(
        "record", F.explode(F.sequence(F.lit(1).cast("long"), F.col("copies")))).select("record.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Token ids of every document of the mix."""
    encoded = encode_texts(docs, read_ranks(default_rank_path()), keep=["doc_id", "source"])
    return encoded.select("row.doc_id", "row.source", "ids", F.size("ids").alias("n_tokens"))


STAGES = [
    ("quality rules", keep_quality),
    ("language identification", keep_known_languages),
    ("near-duplicate removal", drop_near_duplicates),
    ("mixing to target weights", mix_to_weights),
    ("token encoding", encode_tokens),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
