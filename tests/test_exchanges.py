"""How often rows are moved between tasks on their way into the history."""

from __future__ import annotations

import re

from tests.compare import rows_of_spark
from tubelens.functions import deal_out, last_per_key
from tubelens.operators import canonical, silver
from tubelens.plans.jobs import mark_videos, merge_landed
from tubelens.schemas import VIDEO_SNAPSHOTS
from tubelens.sources.lake import Lake


def exchanges(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return len(re.findall(r"\bExchange hashpartitioning", plan))


def test_a_later_grouping_uses_the_partitioning_of_a_pick(spark):
    rows = spark.range(20).selectExpr("id % 3 AS a", "id % 2 AS b", "id AS t", "id * 2 AS n")
    picked = last_per_key(rows.repartition("a"), ["a", "b"], ["t"])
    assert exchanges(picked.groupBy("a").count()) == 1
    assert picked.columns == rows.columns
    assert sorted(map(tuple, picked.collect())) == [(0, 0, 18, 36), (0, 1, 15, 30), (1, 0, 16, 32), (1, 1, 19, 38),
                                                    (2, 0, 14, 28), (2, 1, 17, 34)]


def test_video_rows_are_dealt_out_once_for_both_picks(spark):
    # Made-up videos: one seen by two clients of a channel, one landed twice, one of a channel without an owner.
    seen = [("a", "c1", "@x", "v1", "1"), ("b", "c1", "@x", "v1", "2"), ("a", "c1", "@x", "v2", "3"), ("a", "c1", "@y", "v2", "4"),
            ("b", "c2", "@z", "v3", "5")]
    names = ["client_name", "channel_id", "channel_handle", "video_id", "view_count"]
    rows = [tuple({**dict(zip(names, row)), "ingested_at": at}.get(field) for field in VIDEO_SNAPSHOTS.names)
            for row in seen for at in ("2026-03-01T00:00:00+00:00", "2026-03-02T00:00:00+00:00", "no time")]
    landed = spark.createDataFrame(rows, VIDEO_SNAPSHOTS)
    owners = spark.createDataFrame([("c1", "b", True)], "channel_id string, client_name string, is_owner boolean")
    once = canonical.canonical_cleaned_videos(silver.clean_videos(landed), owners.hint("broadcast"))
    assert exchanges(once) == 1
    stepwise = canonical.canonical_videos(silver.silver_videos_with_src(landed), owners)
    assert sorted(rows_of_spark(once), key=repr) == sorted(rows_of_spark(stepwise), key=repr)
    assert {(r["client_name"], r["video_id"], r["view_count"]) for r in once.collect()} == {("b", "v1", 2), ("b", "v2", 4), ("b", "v3", 5)}


def test_columns_that_follow_from_others_are_not_moved(spark):
    # Made-up video row.
    row = {"client_name": "a", "channel_handle": "@X y", "video_id": "v", "video_duration": "PT1M5S"}
    cleaned = silver.clean_videos(spark.createDataFrame([tuple(map(row.get, VIDEO_SNAPSHOTS.names))], VIDEO_SNAPSHOTS))
    dealt = deal_out(cleaned, "video_id")
    moved = dealt._jdf.queryExecution().analyzed().toString().split("RepartitionByExpression")[1].split("Project [")[1].split("\n")[0]
    assert "video_duration#" in moved and "video_duration_seconds" not in moved and "src#" not in moved
    assert dealt.columns == cleaned.columns and dealt.first() == cleaned.first()


def test_rows_are_sorted_before_they_are_moved(spark):
    rows = spark.range(20).selectExpr("CAST(id % 3 AS STRING) AS video_id", "id AS n")
    picked = last_per_key(deal_out(rows, "video_id"), ["video_id"], ["n"])
    assert exchanges(picked) == 1
    below = picked._jdf.queryExecution().executedPlan().toString().split("Exchange hashpartitioning")[1]
    assert "Sort [video_id" in below
    assert sorted(map(tuple, picked.collect())) == [("0", 18), ("1", 19), ("2", 17)]


def test_what_clients_saw_of_a_video_is_stored_together(spark, tmp_path):
    # Made-up video rows: each of twelve clients saw the same two videos.
    seen = [{"client_name": f"c{i}", "channel_id": "ch", "channel_handle": "@x", "video_id": video,
             "ingested_at": "2026-03-01T00:00:00+00:00"} for i in range(12) for video in ("v1", "v2")]
    lake = Lake(spark, str(tmp_path))
    merge_landed(lake, "videos", spark.createDataFrame([tuple(map(row.get, VIDEO_SNAPSHOTS.names)) for row in seen], VIDEO_SNAPSHOTS))
    stored = lake.read("silver", "videos").selectExpr("video_id", "client_name", "_metadata.file_path AS file").collect()
    assert len(stored) == len({(r["video_id"], r["client_name"]) for r in stored}) == 24
    assert len({(r["video_id"], r["file"]) for r in stored}) == 2


def test_a_stored_history_moves_to_its_channels_clients_in_place(spark, tmp_path):
    # Made-up videos: c1 is followed by two clients, who landed different rows of one time; nobody's channel rows have c2.
    seen = [("a", "c1", "@x", "v1", "1"), ("b", "c1", "@x", "v1", "2"), ("a", "c1", "@y", "v2", "3"), ("a", "c2", "@z", "v3", "4"),
            ("b", "c2", "@z", "v3", "5")]
    names = ["client_name", "channel_id", "channel_handle", "video_id", "view_count"]
    landed = [spark.createDataFrame([tuple({**dict(zip(names, row)), "ingested_at": at}.get(field) for field in VIDEO_SNAPSHOTS.names)
                                     for row in rows for at in ("2026-03-01T00:00:00+00:00", "2026-03-02T00:00:00+00:00", "no time")],
                                    VIDEO_SNAPSHOTS) for rows in (seen[1:], seen[:1])]
    lake = Lake(spark, str(tmp_path))
    for rows in landed:  # what comes later can change which row of a day is kept
        merge_landed(lake, "videos", rows)
    lake.upsert_silver("videos", silver.clean_videos(landed[1]), silver.VIDEO_KEY, silver.PICK_ORDER, mark=mark_videos)
    stored = lake.silver("videos")
    for client in ("a", "b"):
        owners = spark.createDataFrame([("c1", client, True)], "channel_id string, client_name string, is_owner boolean").hint("broadcast")
        moved = canonical.chosen_videos(stored, owners)
        assert exchanges(moved) == 0
        assert {(r["client_name"], r["video_id"], r["view_count"]) for r in moved.collect()} == {
            (client, "v1", 2), (client, "v2", 3), ("a", "v3", 4), ("b", "v3", 5)}
        picked = canonical.canonical_videos(stored.drop(canonical.CHOSEN), owners)
        assert sorted(rows_of_spark(moved), key=repr) == sorted(rows_of_spark(picked), key=repr)
