"""Advice and audits over the whole history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.operators import insights, serving, views
from tubelens.plans._query import query
from tubelens.plans.warehouse import Dashboard, Warehouse
from tubelens.session import materialize
from tubelens.sources.tables import read_optional, read_table


@query
def channel_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels each client could add, by what clients with overlapping watchlists follow."""
    return insights.channel_suggestions(materialize(Warehouse.from_dir(spark, data_dir).silver_channels.select(
        "client_name", "channel_id", "ingested_at"), "observed"))


@query
def first_day_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each new video's first-day views against the usual first day of its channel."""
    wh = Warehouse.from_dir(spark, data_dir)
    return insights.first_day_performance(wh.fact_video_stats, wh.dim_video)


@query
def title_word_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Title words that go with more views than a channel's videos usually get."""
    wh = Warehouse.from_dir(spark, data_dir)
    latest = materialize(wh.newest_video_facts.select("client_id", "channel_id", "video_id", "view_count"), "newest-videos")
    return insights.title_word_lift(latest, wh.first_seen(latest.select("video_id").distinct()))


@query
def run_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Runs that were lost, never recorded or landed short."""
    return insights.run_audit(*[read_optional(spark, data_dir, table) for table in (
        "run_history", "call_envelopes", "channel_snapshots", "video_snapshots")])


def serve_views(dashboard: Dashboard, saved: DataFrame) -> dict[str, DataFrame]:
    """Comparison, history, latest and top videos of every saved view."""
    t = dashboard.tables
    snapshot = dashboard.channel_snapshot
    compared = materialize(views.compared_channels(saved, t["dim_client"], snapshot, dashboard.focus_channel), "compared")
    by_view = compared.select(F.col("view_id").alias("client_id"), "channel_id")
    if dashboard.warehouse is None:
        latest = serving.latest_videos(views.facts_by_view(t["fact_video_stats"], compared), t["dim_video"], t["dim_channel"], by_view)
    else:
        latest = dashboard.describe(dashboard.warehouse.compared_video_facts(
            compared.select("view_id", "client_id", "channel_id"), "view_id"))
    latest = materialize(latest, "view-videos")
    history = serving.channel_history(views.facts_by_view(t["fact_channel_stats"], compared), t["dim_channel"], by_view)
    served = {"channel_history": history, "latest_videos": latest, "top_videos": serving.top_videos(latest)}
    return {"comparison": views.view_comparison(compared, snapshot)} | {
        name: df.withColumnRenamed("client_id", "view_id") for name, df in served.items()}


@query
def saved_view_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Serve every saved view; the channels each one compares.

    History, latest and top videos of the views are written beside them.
    """
    dashboard = Dashboard.from_warehouse(Warehouse.from_dir(spark, data_dir))
    served = {name: materialize(df, f"view-{name}") for name, df in serve_views(
        dashboard, read_table(spark, data_dir, "saved_views")).items()}
    return served["comparison"].select("view_id", "client_id", "channel_id", "channel_title", "is_focus", "was_added",
                                       "position", "subscriber_count", "engagement_rate", "videos_per_week")
