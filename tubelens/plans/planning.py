"""Planning reports over the stored history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelens.operators import planning
from tubelens.plans._query import query
from tubelens.plans.warehouse import Dashboard, Warehouse
from tubelens.session import materialize
from tubelens.sources.tables import read_table


@query
def largest_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """The largest channels of all watchlists together, day by day."""
    warehouse = Warehouse.from_dir(spark, data_dir)
    return planning.largest_channels(warehouse.fact_channel_stats, warehouse.dim_channel)


@query
def model_channel_playbook(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publishing habits of each client's own channel and of the strongest other one it watches."""
    warehouse = Warehouse.from_dir(spark, data_dir)
    dashboard = Dashboard.from_warehouse(warehouse)
    channels = materialize(planning.model_channels(dashboard.channel_snapshot, dashboard.focus_channel), "models")
    videos = materialize(warehouse.newest_video_facts.join(
        channels.select("client_id", "channel_id"), ["client_id", "channel_id"], "left_semi").select(
        "client_id", "channel_id", "video_id", "view_count"), "model-videos")
    return planning.channel_playbook(channels, videos, warehouse.first_seen(videos.select("video_id").distinct()))


@query
def collection_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """The next run's API requests; who gets which answer is written beside the plan."""
    requested = materialize(planning.requested_channels(read_table(spark, data_dir, "active_watchlists")), "requested-channels")
    return planning.collection_plan(requested, Warehouse.from_dir(spark, data_dir).silver_channels)
