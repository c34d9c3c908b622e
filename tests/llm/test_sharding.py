"""Sharding: few moves, weights, and gapless slots."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from tests.llm.rows import odd_documents
from tubelens.llm.sharding import number_slots, rendezvous_shard


def test_one_more_shard_takes_records_only_into_itself(spark):
    df = spark.range(20_000).select("id", rendezvous_shard(F.col("id"), [1.0] * 5).alias("old"),
                                    rendezvous_shard(F.col("id"), [1.0] * 6).alias("new"))
    rows = df.collect()
    moved = [r for r in rows if r["old"] != r["new"]]
    assert {r["new"] for r in moved} == {5}
    assert abs(len(moved) - 20_000 / 6) < 300


def test_shares_follow_weights(spark):
    df = spark.range(30_000).select(rendezvous_shard(F.col("id"), [1.0, 0.0, 2.0, 3.0]).alias("shard"))
    sizes = Counter(r["shard"] for r in df.collect())
    assert 1 not in sizes
    for shard, share in ((0, 5_000), (2, 10_000), (3, 15_000)):
        assert abs(sizes[shard] - share) < 500


def test_slots_have_no_gaps_with_null_and_repeated_records(spark):
    df = odd_documents(spark).withColumn("shard", rendezvous_shard(F.col("doc_id"), [1.0, 1.0]))
    rows = number_slots(df, "shard", ["doc_id", "text"]).collect()
    assert len(rows) == df.count()
    for shard in (0, 1):
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 1
