"""Trend queries agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tubelens.operators import trends_sql as S
from tubelens.plans import history as H

CASES = [
    ("engagement_history", S.ENGAGEMENT_HISTORY_SQL),
    ("daily_channel_growth", S.DAILY_CHANNEL_GROWTH_SQL),
    ("video_view_growth", S.VIDEO_VIEW_GROWTH_SQL),
    ("new_video_arrivals", S.NEW_VIDEO_ARRIVALS_SQL),
    ("top5_tenure", S.TOP5_TENURE_SQL),
    ("channel_rank_history", S.CHANNEL_RANK_HISTORY_SQL),
    ("subscriber_gain_frequency", S.SUBSCRIBER_GAIN_FREQUENCY_SQL),
    ("client_activity_summary", S.CLIENT_ACTIVITY_SUMMARY_SQL),
    ("membership_spans", S.MEMBERSHIP_SPANS_SQL),
    ("snapshot_gaps", S.SNAPSHOT_GAPS_SQL),
    ("monetization_projection", S.MONETIZATION_PROJECTION_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(H, name)(spark, data_dir), duck(data_dir), sql)
