"""History and gold queries agree with their reference SQL on the sample tables."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tubelens.operators import history_sql as S
from tubelens.plans import history as H

CASES = [
    ("bronze_scan", S.BRONZE_SCAN_SQL),
    ("silver_channels", S.SILVER_CHANNELS_SQL),
    ("silver_videos", S.SILVER_VIDEOS_SQL),
    ("video_durations", S.VIDEO_DURATIONS_SQL),
    ("latest_channel_client", S.LATEST_CHANNEL_CLIENT_SQL),
    ("canonical_channels", S.CANONICAL_CHANNELS_SQL),
    ("canonical_videos", S.CANONICAL_VIDEOS_SQL),
    ("client_reassignments", S.CLIENT_REASSIGNMENTS_SQL),
    ("shared_channel_report", S.SHARED_CHANNEL_REPORT_SQL),
    ("dim_client", S.DIM_CLIENT_SQL),
    ("dim_channel", S.DIM_CHANNEL_SQL),
    ("dim_video", S.DIM_VIDEO_SQL),
    ("fact_channel_stats", S.FACT_CHANNEL_STATS_SQL),
    ("fact_video_stats", S.FACT_VIDEO_STATS_SQL),
    ("mart_channel_growth", S.MART_CHANNEL_GROWTH_SQL),
    ("top5_transitions", S.TOP5_TRANSITIONS_SQL),
    ("rank_movement", S.RANK_MOVEMENT_SQL),
    ("latest_snapshot", S.LATEST_SNAPSHOT_SQL),
    ("channel_engagement", S.CHANNEL_ENGAGEMENT_SQL),
    ("posting_cadence", S.POSTING_CADENCE_SQL),
    ("mart_channel_snapshot", S.MART_CHANNEL_SNAPSHOT_SQL),
    ("history_summary", S.HISTORY_SUMMARY_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(H, name)(spark, data_dir), duck(data_dir), sql)


def test_coercion_rejects(spark, data_root):
    data_dir = f"{data_root}/odd"
    assert_same(H.coercion_rejects(spark, data_dir), duck(data_dir), S.COERCION_REJECTS_SQL)


@pytest.mark.parametrize("name,sql", [("gold_refresh", S.GOLD_REFRESH_SQL),
                                      ("gold_load", S.GOLD_LOAD_SQL)])
def test_gold_jobs(spark, sf_small, name, sql):
    from tubelens.plans import jobs
    assert_same(getattr(jobs, name)(spark, sf_small), duck(sf_small), sql)


def test_stream_snapshots(spark, sf_small):
    from tubelens.streaming import snapshots
    assert_same(snapshots.stream_snapshots(spark, sf_small), duck(sf_small), S.STREAM_SNAPSHOTS_SQL)
