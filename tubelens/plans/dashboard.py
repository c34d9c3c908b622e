"""Dashboard serving queries, answered for every client in one job.

The gold tables come from the warehouse built over the landed tables; a
deployment that publishes gold reads them back with
:func:`tubelens.sources.lake.load_gold` and builds the same
:class:`~tubelens.plans.warehouse.Dashboard` over them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelens.operators import serving, telemetry
from tubelens.plans._query import query
from tubelens.plans.warehouse import Dashboard, Warehouse
from tubelens.sources.lake import GoldLoadError
from tubelens.sources.tables import read_optional


def _dash(spark: SparkSession, data_dir: str) -> Dashboard:
    return Dashboard.from_warehouse(Warehouse.from_dir(spark, data_dir))


@query
def channel_snapshot(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current ranking with channel attributes and this snapshot's deltas and labels."""
    return _dash(spark, data_dir).channel_snapshot


@query
def focus_channel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel each client's view centres on."""
    return _dash(spark, data_dir).focus_channel


@query
def comparison_set(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channels compared in each client's charts."""
    return _dash(spark, data_dir).comparison_set


@query
def channel_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Time series of the compared channels of every client."""
    return _dash(spark, data_dir).channel_history


@query
def latest_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compared channels' videos at the newest snapshot of each selection."""
    return _dash(spark, data_dir).latest_videos


@query
def video_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Unrounded engagement of each latest video."""
    return serving.video_engagement(_dash(spark, data_dir).latest_videos)


@query
def top_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten most viewed latest videos of each client."""
    return serving.top_videos(_dash(spark, data_dir).latest_videos)


@query
def metric_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compared channels ordered by subscribers, engagement and cadence."""
    d = _dash(spark, data_dir)
    return serving.metric_leaderboard(d.channel_snapshot, d.comparison_set, d.focus_channel)


@query
def size_vs_engagement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compared channels with both size and engagement."""
    d = _dash(spark, data_dir)
    return serving.size_vs_engagement(d.channel_snapshot, d.comparison_set, d.focus_channel)


@query
def channel_kpis(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headline figures of each client's focus channel."""
    d = _dash(spark, data_dir)
    return serving.channel_kpis(d.channel_snapshot, d.focus_channel)


@query
def ranking_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Whole watchlist ranking with readable labels."""
    return serving.ranking_table(_dash(spark, data_dir).channel_snapshot)


@query
def gap_to_leader(spark: SparkSession, data_dir: str) -> DataFrame:
    """Leader flag and subscriber gap of every watchlist channel."""
    return _dash(spark, data_dir).gap_to_leader


@query
def engagement_vs_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each channel against its watchlist's median engagement."""
    return serving.engagement_vs_median(_dash(spark, data_dir).channel_snapshot)


DASHBOARD_REFRESH_SCHEMA = ("client_id bigint, client_name string, watchlist_size bigint, "
                            "focus_channel_id string, compared bigint, leader_channel_id string, "
                            "snapshot_at timestamp")


def serve(spark: SparkSession, tables: dict[str, DataFrame]) -> Dashboard:
    """Register the serving views of a set of gold tables and return them."""
    dash = Dashboard(tables)
    views = {
        "channel_snapshot": dash.channel_snapshot,
        "focus_channel": dash.focus_channel,
        "comparison_set": dash.comparison_set,
        "channel_history": dash.channel_history,
        "latest_videos": dash.latest_videos,
        "top_videos": serving.top_videos(dash.latest_videos),
    }
    for name, df in views.items():
        df.createOrReplaceTempView(name)
    return dash


def serve_operations(spark: SparkSession, data_dir: str) -> None:
    """Register the operations views, which do not depend on gold."""
    runs = telemetry.telemetry_load(read_optional(spark, data_dir, "run_history"))
    runs.createOrReplaceTempView("pipeline_runs")
    telemetry.latest_run_health(runs).createOrReplaceTempView("latest_run_health")
    telemetry.recent_runs(runs).createOrReplaceTempView("recent_runs")
    telemetry.data_freshness(runs).createOrReplaceTempView("data_freshness")


@query
def dashboard_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-client headline rows of one dashboard refresh over published gold.

    Silver and gold are built from the landed tables and published, then
    loaded back with the gold checks. The operations views are registered
    first, so they are served even when gold cannot be loaded; the headline
    is then empty.
    """
    from tubelens.plans.jobs import build_layers
    serve_operations(spark, data_dir)
    lake = build_layers(spark, data_dir)
    try:
        tables = lake.load_gold()
    except GoldLoadError:
        return spark.createDataFrame([], DASHBOARD_REFRESH_SCHEMA)
    return serve(spark, tables).dashboard_refresh
