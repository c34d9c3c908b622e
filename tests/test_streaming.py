"""Streams equal batch across split arrivals, restarts and replays."""

from __future__ import annotations

import os
import shutil

import pyarrow.parquet as pq

from tests.compare import rows_of_spark
from tubelens.operators import silver
from tubelens.plans import collection, history
from tubelens.sources.lake import Lake
from tubelens.streaming.snapshots import run_snapshot_stream


def _split(src: str, dest_dir: str, prefix: str, parts: int, order=None) -> list[str]:
    """Write a table as ``parts`` files, optionally in a shuffled row order."""
    table = pq.read_table(src)
    if order is not None:
        table = table.take(order(table.num_rows))
    size = -(-table.num_rows // parts)
    paths = []
    for i in range(parts):
        path = os.path.join(dest_dir, f"{prefix}-{i:03d}.parquet")
        pq.write_table(table.slice(i * size, size), path)
        paths.append(path)
    return paths


def _reverse(n):
    return list(range(n - 1, -1, -1))


def test_snapshot_stream_equals_batch_across_restart_and_replay(spark, sf_tiny, scratch):
    landing_all = os.path.join(scratch, "all")
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing_all)
    os.makedirs(landing)
    ch = _split(f"{sf_tiny}/channel_snapshots.parquet", landing_all, "channel_snapshots", 3, _reverse)
    vid = _split(f"{sf_tiny}/video_snapshots.parquet", landing_all, "video_snapshots", 3, _reverse)
    lake = Lake(spark, os.path.join(scratch, "lake"))
    sources = (f"{landing}/channel_snapshots*.parquet", f"{landing}/video_snapshots*.parquet")
    # First arrival: two files of each table, then the stream stops.
    for path in ch[:2] + vid[:2]:
        shutil.copy(path, landing)
    run_snapshot_stream(spark, *sources, lake)
    # Restart: the rest arrives, plus a replay of a file already folded.
    for path in ch[2:] + vid[2:]:
        shutil.copy(path, landing)
    shutil.copy(ch[0], os.path.join(landing, "channel_snapshots-replay.parquet"))
    run_snapshot_stream(spark, *sources, lake)

    streamed = lake.silver("channels").select(*silver.SILVER_CHANNEL_COLUMNS)
    batch = history.silver_channels(spark, sf_tiny)
    assert sorted(rows_of_spark(streamed), key=repr) == sorted(rows_of_spark(batch), key=repr)
    videos = lake.silver("videos").select(*silver.SILVER_VIDEO_COLUMNS)
    expected = history.silver_videos(spark, sf_tiny)
    assert sorted(rows_of_spark(videos), key=repr) == sorted(rows_of_spark(expected), key=repr)
    gold = lake.load_gold()
    for table in ("fact_channel_stats", "fact_video_stats", "dim_video", "mart_channel_snapshot"):
        batch = getattr(history, table)(spark, sf_tiny)
        assert sorted(rows_of_spark(gold[table]), key=repr) == sorted(rows_of_spark(batch), key=repr), table
