"""Queries over the snapshot history: silver, canonical and gold tables.

Each function takes a session and the folder holding the landed tables
and returns a lazy DataFrame with the query's columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelens.operators import canonical, gold, serving, silver, trends
from tubelens.plans._query import query
from tubelens.plans.warehouse import Warehouse
from tubelens.sources.tables import read_table


def _wh(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, data_dir)


@query
def bronze_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed channel rows with the source name that orders the history."""
    return silver.bronze_scan(read_table(spark, data_dir, "channel_snapshots"))


@query
def silver_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned channel history: one row per client, channel and snapshot."""
    return _wh(spark, data_dir).silver_channels.select(*silver.SILVER_CHANNEL_COLUMNS)


@query
def silver_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed, cleaned video history: one row per client, video and snapshot."""
    return _wh(spark, data_dir).silver_videos.select(*silver.SILVER_VIDEO_COLUMNS)


@query
def video_durations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seconds of every distinct duration text."""
    return silver.video_durations(read_table(spark, data_dir, "video_snapshots"))


@query
def coercion_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Landed values that cleaning turned into nulls, per table and column."""
    return silver.coercion_rejects(read_table(spark, data_dir, "channel_snapshots"),
                                   read_table(spark, data_dir, "video_snapshots"))


@query
def latest_channel_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client and owner flag of each channel's most recent observation."""
    return _wh(spark, data_dir).latest_channel_client


@query
def canonical_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel history reassigned to each channel's latest client."""
    return _wh(spark, data_dir).canonical_channels.select(
        "client_name", "channel_id", "ingested_at", "is_owner", "channel_handle",
        "subscriber_count", "view_count", "video_count")


@query
def canonical_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video history reassigned to its channel's latest client."""
    return _wh(spark, data_dir).canonical_videos.select(
        "client_name", "channel_id", "video_id", "ingested_at", "view_count", "like_count",
        "favorite_count", "comment_count")


@query
def client_reassignments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel rows whose client changes under the one-client rewrite."""
    wh = _wh(spark, data_dir)
    return canonical.client_reassignments(wh.silver_channels, wh.latest_channel_client)


@query
def shared_channel_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels watched by more than one client and the client the rewrite keeps."""
    wh = _wh(spark, data_dir)
    return canonical.shared_channel_report(wh.silver_channels, wh.latest_channel_client)


@query
def dim_client(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients numbered by name with their first owned handle."""
    return _wh(spark, data_dir).dim_client


@query
def dim_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels described by their first-seen row."""
    return _wh(spark, data_dir).dim_channel


@query
def dim_video(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos described by their first-seen row."""
    return _wh(spark, data_dir).dim_video


@query
def fact_channel_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel ranks per client and snapshot with top-five flags."""
    return _wh(spark, data_dir).fact_channel_stats


@query
def fact_video_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video counters per snapshot with the client's surrogate key."""
    return _wh(spark, data_dir).fact_video_stats


@query
def mart_channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change since each channel's previous observation, with labels."""
    return _wh(spark, data_dir).mart_channel_growth


@query
def top5_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries into and exits from each watchlist's top five."""
    wh = _wh(spark, data_dir)
    return gold.top5_transitions(wh.mart_channel_growth, wh.dim_client)


@query
def latest_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel facts of the newest snapshot of the whole history."""
    return gold.latest_snapshot(_wh(spark, data_dir).fact_channel_stats)


@query
def channel_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Weighted engagement of each channel at the newest snapshot."""
    wh = _wh(spark, data_dir)
    return gold.channel_engagement(wh.newest_video_facts, wh.newest)


@query
def posting_cadence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Videos per week of each channel at the newest snapshot."""
    wh = _wh(spark, data_dir)
    return gold.posting_cadence(wh.newest_video_facts, wh.newest)


@query
def mart_channel_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest ranking with title, engagement and cadence, positioned."""
    return _wh(spark, data_dir).mart_channel_snapshot


@query
def history_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row and distinct-snapshot counts of the seven gold tables."""
    return gold.history_summary(_wh(spark, data_dir).gold_tables())


@query
def engagement_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Engagement and cadence of every channel at every snapshot."""
    return trends.engagement_history(_wh(spark, data_dir).video_facts)


@query
def daily_channel_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber and view growth per calendar day."""
    return trends.daily_channel_growth(_wh(spark, data_dir).fact_channel_stats)


@query
def video_view_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Views each video gained between observations, and the hourly rate."""
    return trends.video_view_growth(_wh(spark, data_dir).fact_video_stats)


@query
def new_video_arrivals(spark: SparkSession, data_dir: str) -> DataFrame:
    """First appearance of each video in each client's history."""
    return trends.new_video_arrivals(_wh(spark, data_dir).canonical_videos)


@query
def top5_tenure(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often and how long each channel stayed in the top five."""
    return trends.top5_tenure(_wh(spark, data_dir).fact_channel_stats)


@query
def channel_rank_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank trajectory of each channel and when it first led its watchlist."""
    return trends.channel_rank_history(_wh(spark, data_dir).fact_channel_stats)


@query
def subscriber_gain_frequency(spark: SparkSession, data_dir: str) -> DataFrame:
    """How often each channel gains subscribers and its longest stall."""
    return trends.subscriber_gain_frequency(_wh(spark, data_dir).mart_channel_growth)


@query
def client_activity_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels, videos and new views per client and day."""
    wh = _wh(spark, data_dir)
    return trends.client_activity_summary(wh.silver_channels, wh.silver_videos)


@query
def membership_spans(spark: SparkSession, data_dir: str) -> DataFrame:
    """When each channel joined and left each client's watchlist."""
    return trends.membership_spans(_wh(spark, data_dir).silver_channels)


@query
def snapshot_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Snapshots a channel missed while its client was collected."""
    return trends.snapshot_gaps(_wh(spark, data_dir).silver_channels)


@query
def monetization_projection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Subscriber trend per channel and days until the monetization threshold."""
    return trends.monetization_projection(_wh(spark, data_dir).silver_channels)


@query
def approx_engagement_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate engagement quartiles per client over the whole history."""
    history = trends.engagement_history(_wh(spark, data_dir).video_facts)
    return serving.approx_engagement_median(history)


@query
def rank_movement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank movement of every channel observation: novo, subiu, desceu or estavel."""
    growth = _wh(spark, data_dir).mart_channel_growth
    return growth.select("client_id", "channel_id", "ingested_at", "rank", "prev_rank",
                         "rank_delta", "movement")
