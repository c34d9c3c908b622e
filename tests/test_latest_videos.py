"""Latest videos when landed rows compete for the newest time."""

from __future__ import annotations

import pytest

from tests.compare import rows_of_spark
from tubelens.operators import serving
from tubelens.plans.warehouse import Dashboard, Warehouse
from tubelens.schemas import CHANNEL_SNAPSHOTS, VIDEO_SNAPSHOTS

FIRST, SECOND = "2026-03-02T00:00:00+00:00", "2026-03-02T04:00:00+00:00"


@pytest.mark.parametrize("rewrite", [True, False])
def test_a_client_whose_newest_rows_lose_falls_back_to_an_earlier_time(spark, rewrite):
    # Made up: client b compares c1 to c5 of six channels; its only newest video also stands under c6, whose row wins.
    channels = [("b", False, f"@h{i}", f"c{i}", f"t{i}", None, "BR", "1", str(100 - i), "1", "U", at)
                for i in range(1, 7) for at in (FIRST, SECOND)]
    channels += [("a", True, "@z", "z", "tz", None, "BR", "1", "5", "1", "U", at) for at in (FIRST, SECOND)]
    videos = [("b", f"c{i}", f"@h{i}", video, "title", FIRST, "PT1S", "hd", "7", "1", "0", "1", at)
              for i, video, at in ((1, "v1", FIRST), (2, "v2", FIRST), (1, "v3", SECOND), (6, "v3", SECOND))]
    videos += [("a", "z", "@z", "v9", f"title {at}", FIRST, "PT1S", "hd", "7", "1", "0", "1", at) for at in (FIRST, SECOND)]
    wh = Warehouse(spark.createDataFrame(channels, CHANNEL_SNAPSHOTS), spark.createDataFrame(videos, VIDEO_SNAPSHOTS),
                   rewrite_clients=rewrite)
    found = Dashboard.from_warehouse(wh)
    whole = serving.latest_videos(wh.fact_video_stats, wh.dim_video, wh.dim_channel, found.comparison_set)
    rows = rows_of_spark(found.latest_videos)
    assert sorted(rows, key=repr) == sorted(rows_of_spark(whole), key=repr)
    assert {r[2] for r in rows} == {"v1", "v2", "v9"} and ("title " + FIRST) in {r[8] for r in rows}
