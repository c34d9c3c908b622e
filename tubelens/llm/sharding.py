"""Sharding by rendezvous hashing: each record goes to the shard that bids highest for its key.

A shard's bid for a key is its weight over the negative logarithm of a
uniform number hashed from (key, shard). The bids of different shards are
independent, so adding a shard moves only the records it wins, and a
shard's share of the keys follows its weight. Bids are plain column
expressions; the only shuffle is for numbering the rows of a shard.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubelens.llm.common import read_documents

SHARDS = 8
# Rows of a shard are numbered in this many hash ranges, so no task sorts a whole shard.
SLOT_RANGES = 1024


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard (0 to ``len(weights) - 1``) of each key.

    Keys are compared as text. A null key is a key of its own, so all its
    records share one shard. A shard of weight 0 gets nothing.
    """
    if not any(w > 0 for w in weights) or min(weights) < 0:
        raise ValueError("weights must be non-negative, and one of them positive")
    name = F.coalesce(F.concat(F.lit("k"), key.cast("string")), F.lit(""))
    bids = []
    for shard, weight in enumerate(weights):
        if weight > 0:
            draw = F.shiftrightunsigned(F.xxhash64(name, F.lit(shard)), 11).cast("double")
            uniform = (draw + 0.5) / float(1 << 53)
            # The least -log(u) / weight wins; equal bids go to the lower shard.
            bids.append(F.struct((-F.log(uniform) / weight).alias("bid"), F.lit(shard).alias("shard")))
    return (F.least(*bids) if len(bids) > 1 else bids[0])["shard"]


def number_slots(df: DataFrame, shard: str, record: Sequence[str]) -> DataFrame:
    """Number the rows of every shard from 0 without gaps, as column ``slot``.

    ``record`` names the columns that make up the result beside ``shard``;
    rows equal in all of them are interchangeable, so they are counted
    first and written out again after numbering. That keeps a record that
    repeats in much of the table out of a single task. The order is by the
    record's hash, hence the same in every run.
    """
    cols = [shard, *record]
    order = F.xxhash64(*record)
    counted = (df.groupBy(*cols).agg(F.count(F.lit(1)).alias("__copies"))
               .withColumn("__order", order)
               .withColumn("__range", F.pmod(F.shiftrightunsigned(F.col("__order"), 20), F.lit(SLOT_RANGES))))
    sizes = counted.groupBy(shard, "__range").agg(F.sum("__copies").alias("__n"))
    earlier = Window.partitionBy(shard).orderBy("__range").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(F.col(shard).alias("__shard"), F.col("__range").alias("__r"),
                           F.coalesce(F.sum("__n").over(earlier), F.lit(0)).alias("__offset"))
    # At most SLOT_RANGES rows a shard: small whatever the table holds.
    placed = counted.join(F.broadcast(offsets), (F.col(shard) == F.col("__shard")) & (F.col("__range") == F.col("__r")))
    inside = (Window.partitionBy(shard, "__range").orderBy("__order", *record)
              .rowsBetween(Window.unboundedPreceding, -1))
    first = F.col("__offset") + F.coalesce(F.sum("__copies").over(inside), F.lit(0))
    return (placed.withColumn("__first", first)
            .select(*cols, F.explode(F.sequence("__first", F.col("__first") + F.col("__copies") - 1)).alias("slot")))


def document_shards(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shard and slot of every document by its id, and its shard if there were one more.

    A null text counts one byte for its record and has the checksum of the
    empty text.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    records = read_documents(spark, data_dir).select(
        "doc_id", (F.octet_length(text) + 1).cast("long").alias("size"),
        F.crc32(text).alias("text_crc32"),
        rendezvous_shard(F.col("doc_id"), [1.0] * SHARDS).alias("shard"),
        rendezvous_shard(F.col("doc_id"), [1.0] * (SHARDS + 1)).alias("grown_shard"))
    slots = number_slots(records, "shard", ["doc_id", "size", "text_crc32", "grown_shard"])
    return slots.select("doc_id", "size", "text_crc32", F.lit("key").alias("law"), "shard", "slot", "grown_shard")
