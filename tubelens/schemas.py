"""Declared schemas of the landed input tables and the API response bodies."""

from __future__ import annotations

from pyspark.sql.types import (
    ArrayType, BooleanType, DoubleType, IntegerType, LongType, StringType, StructField,
    StructType,
)


def _strings(*names: str) -> list[StructField]:
    return [StructField(n, StringType(), True) for n in names]


WATCHLISTS = StructType([
    StructField("cliente", StringType(), True),
    StructField("meu_canal", StringType(), True),
    StructField("canais", ArrayType(StringType(), True), True),
])

SAVED_VIEWS = StructType([
    *_strings("view_id", "client_name", "focus_channel_id"),
    StructField("channel_ids", ArrayType(StringType(), True), True),
])

CHANNEL_SNAPSHOTS = StructType([
    StructField("client_name", StringType(), True),
    StructField("is_owner", BooleanType(), True),
    *_strings("channel_handle", "channel_id", "channel_title", "channel_published_at",
              "channel_country", "view_count", "subscriber_count", "video_count",
              "uploads_playlist_id", "ingested_at"),
])

VIDEO_SNAPSHOTS = StructType(_strings(
    "client_name", "channel_id", "channel_handle", "video_id", "video_title",
    "video_published_at", "video_duration", "video_definition", "view_count", "like_count",
    "favorite_count", "comment_count", "ingested_at"))

CALL_ENVELOPES = StructType([
    *_strings("run_id", "ingested_at", "client_name", "endpoint", "resource"),
    StructField("page", IntegerType(), True),
    *_strings("called_at", "finished_at"),
    StructField("http_status", IntegerType(), True),
    *_strings("error_type", "error_message", "body"),
])

RUN_HISTORY = StructType([
    *_strings("run_id", "started_at", "finished_at", "ingested_at", "status"),
    StructField("duration_seconds", DoubleType(), True),
    *[StructField(n, LongType(), True) for n in (
        "requested_channels", "successful_channels", "failed_channels",
        "successful_video_channels", "failed_video_channels", "api_calls", "api_errors",
        "pipeline_errors", "total_errors")],
    *_strings("error_message", "data_latest_at"),
    *[StructField(n, LongType(), True) for n in ("fact_channel_rows", "fact_video_rows", "gold_rows")],
])

LAYER_CAPTURES = StructType([
    *_strings("captured_at", "layer", "table_name"),
    StructField("file_count", LongType(), True),
    StructField("row_count", LongType(), True),
])

INPUT_TABLES = {
    "watchlists": WATCHLISTS,
    "active_watchlists": WATCHLISTS,
    "saved_views": SAVED_VIEWS,
    "channel_snapshots": CHANNEL_SNAPSHOTS,
    "video_snapshots": VIDEO_SNAPSHOTS,
    "call_envelopes": CALL_ENVELOPES,
    "run_history": RUN_HISTORY,
    "layer_captures": LAYER_CAPTURES,
}

# Response bodies, narrowed to the fields the jobs use.
CHANNEL_BODY = StructType([StructField("items", ArrayType(StructType([
    StructField("id", StringType()),
    StructField("snippet", StructType(_strings("title", "publishedAt", "country"))),
    StructField("statistics", StructType(_strings("viewCount", "subscriberCount", "videoCount"))),
    StructField("contentDetails", StructType([
        StructField("relatedPlaylists", StructType(_strings("uploads")))])),
]))), ])

PLAYLIST_BODY = StructType([
    StructField("nextPageToken", StringType()),
    StructField("items", ArrayType(StructType([
        StructField("contentDetails", StructType(_strings("videoId")))]))),
])

VIDEO_BODY = StructType([StructField("items", ArrayType(StructType([
    StructField("id", StringType()),
    StructField("snippet", StructType(_strings("title", "publishedAt"))),
    StructField("contentDetails", StructType(_strings("duration", "definition"))),
    StructField("statistics", StructType(_strings("viewCount", "likeCount", "favoriteCount",
                                                  "commentCount"))),
]))), ])
