"""Suggestions, first days, title words, saved views and the run audit, against SQL and plain Python."""

from __future__ import annotations

import random
import statistics

import pytest

from tests.compare import assert_same, duck
from tubelens.operators import insights_sql as S
from tubelens.plans import insights as I
from tubelens.plans.warehouse import Dashboard, Warehouse
from tubelens.sources.tables import read_table

CASES = [(I.channel_suggestions, S.CHANNEL_SUGGESTIONS_SQL), (I.first_day_performance, S.FIRST_DAY_PERFORMANCE_SQL),
         (I.title_word_lift, S.TITLE_WORD_LIFT_SQL), (I.run_audit, S.RUN_AUDIT_SQL),
         (I.saved_view_comparison, S.SAVED_VIEW_COMPARISON_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert_same(query(spark, data_dir), duck(data_dir), sql)


def test_views_are_served_with_videos_and_history(spark, sf_tiny):
    served = I.serve_views(Dashboard.from_warehouse(Warehouse.from_dir(spark, sf_tiny)), read_table(spark, sf_tiny, "saved_views"))
    channels = {(r["view_id"], r["channel_id"]) for r in served["comparison"].collect()}
    assert {(r["view_id"], r["channel_id"]) for r in served["channel_history"].collect()} == channels
    tops = served["top_videos"].collect()
    assert tops and {(r["view_id"], r["channel_id"]) for r in tops} <= channels
    assert all(r["video_rank"] <= 10 for r in tops)


def test_views_need_no_whole_video_history(spark, sf_tiny):
    warehouse = Warehouse.from_dir(spark, sf_tiny)
    saved = read_table(spark, sf_tiny, "saved_views")
    served = I.serve_views(Dashboard.from_warehouse(warehouse), saved)["latest_videos"].collect()
    assert "canonical_videos" not in vars(warehouse)
    from_gold = I.serve_views(Dashboard(warehouse.gold_tables()), saved)["latest_videos"].collect()
    assert served and sorted(served, key=repr) == sorted(from_gold, key=repr)
