"""What the stored layers keep: history, null dates, landings that shrink, tables without rows."""

from __future__ import annotations

import os
import shutil

import pytest
from pyspark.sql import functions as F

from tubelens.functions.numeric import round_ratio_half_even
from tubelens.functions.parse import parse_counter
from tubelens.operators.trends import video_view_growth
from tubelens.plans import jobs
from tubelens.sources.lake import Lake

KEY = ["client_name", "channel_id", "ingested_at"]
ROW = "client_name string, channel_id string, ingested_at timestamp, n int"


@pytest.fixture()
def lake(spark, scratch):
    """A lake under a session that keeps Spark's default overwrite mode."""
    before = spark.conf.get("spark.sql.sources.partitionOverwriteMode")
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", "static")
    yield Lake(spark, scratch)
    spark.conf.set("spark.sql.sources.partitionOverwriteMode", before)


def batch(spark, *rows):
    return spark.createDataFrame(list(rows), "a string, b string, at string, n int").selectExpr(
        "a AS client_name", "b AS channel_id", "to_timestamp(at) AS ingested_at", "n")


def numbers(df):
    return sorted(r["n"] for r in df.collect())


def test_upserts_keep_other_dates_and_rows_without_a_date(spark, lake):
    for rows in ([("a", "x", "2026-01-01 00:00:00", 1), ("a", "y", None, 2)],
                 [("a", "x", "2026-01-02 00:00:00", 3), ("a", "z", None, 4)], [("a", "y", None, 5)]):
        lake.upsert_silver("channels", batch(spark, *rows), KEY)
    assert numbers(lake.silver("channels")) == [1, 3, 4, 5]
    lake.merge_silver("channels", batch(spark, ("b", "x", None, 6)), KEY, lambda df: df)
    assert numbers(lake.silver("channels")) == [1, 3, 4, 5, 6]


def test_the_row_applied_last_wins_over_stored_and_earlier_ones(spark, lake):
    day = "2026-01-01 00:00:00"
    lake.upsert_silver("channels", batch(spark, ("a", "x", day, 9), ("a", "y", day, 8), ("a", "z", None, 7)), KEY)
    new = batch(spark, ("a", "x", day, 2), ("a", "x", day, 1), ("a", "z", None, 4)).withColumn("at", F.when(F.col("n") != 4, -F.col("n")))
    for _ in range(2):
        lake.upsert_silver("channels", new, KEY, ["n"], "at")
        assert numbers(lake.silver("channels")) == [1, 4, 8]
        assert lake.silver("channels").columns == [*KEY, "n"]


def test_landing_a_run_again_without_videos_removes_them(spark, lake):
    rows = spark.createDataFrame([("r1", "a", 1, 1), ("r2", "a", 1, 2)], "run_id string, client_name string, src int, n int")
    lake.land_bronze(rows, rows, ["r1", "r2"])
    lake.land_bronze(rows.where("run_id = 'r1'"), rows.where("false"), ["r1"])
    assert numbers(lake.read("bronze", "channels")) == [1, 2]
    assert numbers(lake.read("bronze", "videos")) == [2]


def test_a_table_without_rows_can_be_read(spark, lake):
    lake.upsert_silver("videos", batch(spark).where("false"), KEY)
    assert lake.silver("videos").count() == 0


def test_gold_is_built_without_videos(spark, sf_tiny, scratch):
    for name in ("channel_snapshots", "layer_captures"):
        shutil.copyfile(f"{sf_tiny}/{name}.parquet", os.path.join(scratch, f"{name}.parquet"))
    counts = {r["table_name"]: r["row_count"] for r in jobs.gold_refresh(spark, scratch).collect()}
    assert counts["fact_video_stats"] == 0 and counts["fact_channel_stats"] > 0


def test_counters_are_not_rounded(spark):
    texts = {"1e-20": None, "12.0000000000000000001": None, "12.000": 12, "1.5e1": 15, "100e-2": 1, "0e-5": 0, "1e3": 1000,
             "150e-2": None, "N/A": None, "": None, "-7": -7, "1234.5": None}
    df = spark.createDataFrame([(t,) for t in texts], "t string").select("t", parse_counter("t").alias("n"))
    assert {r["t"]: r["n"] for r in df.collect()} == texts


def test_large_ratios_are_exact(spark):
    df = spark.createDataFrame([(900_000_000_000_000, 1), (1, 8), (3, 8), (90_000_000_000_003, 7)], "a long, b long")
    found = [r[0] for r in df.select(round_ratio_half_even(F.col("a"), F.col("b"), 2)).collect()]
    assert found == [9e14, 0.12, 0.38, 12857142857143.29]


def test_observations_at_one_instant_follow_the_same_earlier_one(spark):
    rows = [(1, "c1", "v", "2026-01-01 00:00:00", 10), (1, "c1", "v", "2026-01-01 04:00:00", 30),
            (1, "c2", "v", "2026-01-01 04:00:00", 50)]
    fact = spark.createDataFrame(rows, "client_id int, channel_id string, video_id string, t string, view_count long") \
        .withColumn("ingested_at", F.to_timestamp("t")).drop("t")
    out = video_view_growth(fact).collect()
    assert sorted((r["delta_views"], r["views_per_hour"]) for r in out) == [(20, 5.0), (40, 10.0)]


def test_a_new_history_is_written_once(spark, sf_tiny):
    lake = jobs.new_lake(spark, "test")
    jobs.seed_silver(spark, sf_tiny, lake)
    assert lake.silver("videos").count() > 0 and not lake.exists("_staging")
