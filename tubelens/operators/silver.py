"""Silver layer: typed, cleaned and deduplicated snapshot history.

Landed rows are raw text. Cleaning is a single projection of built-in
expressions; deduplication keeps one row per key with a grouped pick
(see :mod:`tubelens.functions.ordering`), preferring the row with the
greatest source name, then the greatest handle, then the whole row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.functions import (
    duration_seconds, last_per_key, parse_counter, parse_instant, source_name, strip_unicode,
)

SILVER_CHANNEL_COLUMNS = [
    "client_name", "is_owner", "channel_handle", "channel_id", "channel_title",
    "channel_published_at", "channel_country", "view_count", "subscriber_count", "video_count",
    "uploads_playlist_id", "ingested_at",
]

SILVER_VIDEO_COLUMNS = [
    "client_name", "channel_id", "channel_handle", "video_id", "video_title", "video_published_at",
    "video_duration", "video_duration_seconds", "video_definition", "view_count", "like_count",
    "favorite_count", "comment_count", "ingested_at",
]

CHANNEL_KEY = ["client_name", "channel_id", "ingested_at"]
VIDEO_KEY = ["video_id", "client_name", "ingested_at"]

# Of several landed rows of a key, the last in this order is kept.
PICK_ORDER = ["src", "channel_handle"]

CHANNEL_COUNTERS = ["view_count", "subscriber_count", "video_count"]
CHANNEL_TIMES = ["channel_published_at", "ingested_at"]
VIDEO_COUNTERS = ["view_count", "like_count", "favorite_count", "comment_count"]
VIDEO_TIMES = ["video_published_at", "ingested_at"]


def bronze_scan(channel_snapshots: DataFrame) -> DataFrame:
    """Landed channel rows with their source name, duplicates kept."""
    return channel_snapshots.select(
        "client_name", "channel_handle", "channel_id", "ingested_at",
        source_name("client_name", "channel_handle").alias("src"))


def clean_channels(channel_snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed channel rows plus ``src`` (and any ``keep`` columns); one row per input row."""
    c = F.col
    return channel_snapshots.select(
        "client_name", "is_owner", "channel_handle", "channel_id",
        strip_unicode("channel_title").alias("channel_title"),
        parse_instant("channel_published_at").alias("channel_published_at"),
        F.coalesce(F.upper(c("channel_country")), F.lit("UNKNOWN")).alias("channel_country"),
        *[parse_counter(n).alias(n) for n in CHANNEL_COUNTERS],
        "uploads_playlist_id",
        parse_instant("ingested_at").alias("ingested_at"),
        source_name("client_name", "channel_handle").alias("src"),
        *keep,
    )


def silver_channels_with_src(channel_snapshots: DataFrame) -> DataFrame:
    """Silver channel history keyed by (client_name, channel_id, ingested_at), with ``src``."""
    cleaned = clean_channels(channel_snapshots)
    return last_per_key(cleaned, CHANNEL_KEY, PICK_ORDER)


def silver_channels(channel_snapshots: DataFrame) -> DataFrame:
    return silver_channels_with_src(channel_snapshots).select(*SILVER_CHANNEL_COLUMNS)


def clean_videos(video_snapshots: DataFrame, keep: Sequence[str] = ()) -> DataFrame:
    """Typed video rows plus ``src`` (and any ``keep`` columns); one row per input row."""
    return video_snapshots.select(
        "client_name", "channel_id", "channel_handle", "video_id",
        strip_unicode("video_title").alias("video_title"),
        parse_instant("video_published_at").alias("video_published_at"),
        "video_duration",
        duration_seconds("video_duration").alias("video_duration_seconds"),
        "video_definition",
        *[parse_counter(n).alias(n) for n in VIDEO_COUNTERS],
        parse_instant("ingested_at").alias("ingested_at"),
        source_name("client_name", "channel_handle").alias("src"),
        *keep,
    )


def silver_videos_with_src(video_snapshots: DataFrame) -> DataFrame:
    """Silver video history keyed by (client_name, video_id, ingested_at), with ``src``."""
    cleaned = clean_videos(video_snapshots)
    return last_per_key(cleaned, VIDEO_KEY, PICK_ORDER)


def silver_videos(video_snapshots: DataFrame) -> DataFrame:
    return silver_videos_with_src(video_snapshots).select(*SILVER_VIDEO_COLUMNS)


def video_durations(video_snapshots: DataFrame) -> DataFrame:
    """Seconds of each distinct duration text (the grouping pre-aggregates per task)."""
    texts = video_snapshots.where(F.col("video_duration").isNotNull()) \
        .select("video_duration").distinct()
    return texts.select("video_duration", duration_seconds("video_duration").alias("seconds"))


def coercion_rejects(channel_snapshots: DataFrame, video_snapshots: DataFrame) -> DataFrame:
    """Counts of landed values that cleaning turned into nulls, per table and column.

    Each landed row is unpivoted into (column, raw text, cleaned-is-null)
    pairs and aggregated; duplicates count, null input is never a reject.
    """

    def rejects(df: DataFrame, table: str, counters: list[str], times: list[str],
                durations: list[str]) -> DataFrame:
        checks = ([(n, parse_counter(n)) for n in counters]
                  + [(n, parse_instant(n)) for n in times]
                  + [(n, duration_seconds(n)) for n in durations])
        pairs = F.array(*[
            F.struct(F.lit(name).alias("column_name"), F.col(name).alias("raw"),
                     (F.col(name).isNotNull() & cleaned.isNull()).alias("rejected"))
            for name, cleaned in checks])
        exploded = df.select(F.inline(pairs)).where("rejected")
        return exploded.groupBy("column_name").agg(
            F.count(F.lit(1)).alias("rejected_rows"), F.min("raw").alias("example")) \
            .select(F.lit(table).alias("table_name"), "column_name", "rejected_rows", "example")

    return rejects(channel_snapshots, "channels", CHANNEL_COUNTERS, CHANNEL_TIMES, []).unionByName(
        rejects(video_snapshots, "videos", VIDEO_COUNTERS, VIDEO_TIMES, ["video_duration"]))
