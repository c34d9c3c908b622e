"""Dashboard serving queries agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tubelens.operators import serving_sql as S
from tubelens.plans import dashboard as D

CASES = [
    ("channel_snapshot", S.CHANNEL_SNAPSHOT_SQL),
    ("focus_channel", S.FOCUS_CHANNEL_SQL),
    ("comparison_set", S.COMPARISON_SET_SQL),
    ("channel_history", S.CHANNEL_HISTORY_SQL),
    ("latest_videos", S.LATEST_VIDEOS_SQL),
    ("video_engagement", S.VIDEO_ENGAGEMENT_SQL),
    ("top_videos", S.TOP_VIDEOS_SQL),
    ("metric_leaderboard", S.METRIC_LEADERBOARD_SQL),
    ("size_vs_engagement", S.SIZE_VS_ENGAGEMENT_SQL),
    ("channel_kpis", S.CHANNEL_KPIS_SQL),
    ("ranking_table", S.RANKING_TABLE_SQL),
    ("gap_to_leader", S.GAP_TO_LEADER_SQL),
    ("engagement_vs_median", S.ENGAGEMENT_VS_MEDIAN_SQL),
    ("dashboard_refresh", S.DASHBOARD_REFRESH_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(D, name)(spark, data_dir), duck(data_dir), sql)
