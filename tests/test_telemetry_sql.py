"""Configuration, collection and telemetry queries agree with their reference SQL."""

from __future__ import annotations

import pytest

from tests.compare import assert_same, duck
from tubelens.operators import telemetry_sql as S
from tubelens.plans import collection as C
from tubelens.plans import jobs as J
from tubelens.plans import operations as O

CASES = [
    (C, "watchlist_scan", S.WATCHLIST_SCAN_SQL),
    (C, "watchlist_validate", S.WATCHLIST_VALIDATE_SQL),
    (C, "watchlist_members", S.WATCHLIST_MEMBERS_SQL),
    (C, "api_call_log", S.API_CALL_LOG_SQL),
    (C, "endpoint_error_rates", S.ENDPOINT_ERROR_RATES_SQL),
    (C, "quota_usage", S.QUOTA_USAGE_SQL),
    (C, "latest_run_errors", S.LATEST_RUN_ERRORS_SQL),
    (C, "collection_failures", S.COLLECTION_FAILURES_SQL),
    (C, "run_counters", S.RUN_COUNTERS_SQL),
    (C, "run_status", S.RUN_STATUS_SQL),
    (C, "repeat_failures", S.REPEAT_FAILURES_SQL),
    (C, "bronze_channels", S.BRONZE_CHANNELS_SQL),
    (C, "playlist_video_ids", S.PLAYLIST_VIDEO_IDS_SQL),
    (C, "video_request_batches", S.VIDEO_REQUEST_BATCHES_SQL),
    (O, "telemetry_load", S.TELEMETRY_LOAD_SQL),
    (O, "latest_run_health", S.LATEST_RUN_HEALTH_SQL),
    (O, "data_freshness", S.DATA_FRESHNESS_SQL),
    (O, "recent_runs", S.RECENT_RUNS_SQL),
    (O, "latest_layer_counts", S.LATEST_LAYER_COUNTS_SQL),
    (O, "layer_growth_series", S.LAYER_GROWTH_SERIES_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("module,name,sql", CASES, ids=[c[1] for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, module, name, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(getattr(module, name)(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("landing,sql", [(C.bronze_videos, S.BRONZE_VIDEOS_SQL),
                                         (J.bronze_land, S.BRONZE_LAND_SQL)],
                         ids=["bronze_videos", "bronze_land"])
def test_landing_matches_reference_sql(spark, data_root, folder, landing, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(landing(spark, data_dir), duck(data_dir), sql)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_snapshot_upsert_matches_reference_sql(spark, data_root, folder):
    from tubelens.plans import jobs
    data_dir = f"{data_root}/{folder}"
    assert_same(jobs.snapshot_upsert(spark, data_dir), duck(data_dir), S.SNAPSHOT_UPSERT_SQL)
