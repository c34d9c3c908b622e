"""Moving cleaned snapshot rows between tasks."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.functions.parse import duration_seconds
from tubelens.functions.text import source_name


# Rows of one video or channel repeat most of their text.
ALIKE = ("video_id", "channel_id", "ingested_at")


def deal_out(rows: DataFrame, *by: str) -> DataFrame:
    """Repartition cleaned rows by some of their columns.

    The source name and the seconds of a duration follow from other columns.
    They are worked out again afterwards, which is cheaper than moving them.
    Each task first sorts its rows, so that rows with the same texts leave it
    side by side and compress to a fraction of their size.
    """
    derived = {}
    if {"src", "client_name", "channel_handle"} <= set(rows.columns):
        derived["src"] = source_name("client_name", "channel_handle")
    if {"video_duration_seconds", "video_duration"} <= set(rows.columns):
        derived["video_duration_seconds"] = duration_seconds("video_duration")
    alike = [name for name in ALIKE if name in rows.columns]
    moved = rows.drop(*derived).sortWithinPartitions(*alike) if alike else rows.drop(*derived)
    # Spark leaves out a sort if only groupings follow, unless the sorted rows are observed.
    moved = moved.observe(f"dealt-{uuid.uuid4().hex}", F.count(F.lit(1)).alias("rows"))
    return moved.repartition(*by).withColumns(derived).select(*rows.columns)
