"""Clients followed over renames, with every channel they watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelens.operators import continuity
from tubelens.plans._query import query
from tubelens.plans.warehouse import Warehouse
from tubelens.session import materialize


def _whole_watchlists(warehouse: Warehouse) -> DataFrame:
    history = warehouse.canonical_channels  # stored once; with every client's own rows
    return continuity.whole_watchlists(history, continuity.client_renames(history))


def _every_client(spark: SparkSession, data_dir: str) -> Warehouse:
    return Warehouse.from_dir(spark, data_dir, rewrite_clients=False)


@query
def client_renames(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that continue under a new name, recognised by their watchlists."""
    return continuity.client_renames(_every_client(spark, data_dir).silver_channels)


@query
def whole_watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every client's whole ranked watchlist at every snapshot, shared channels included."""
    return _whole_watchlists(_every_client(spark, data_dir))


@query
def client_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """What happened on each client's watchlist during its last week."""
    warehouse = _every_client(spark, data_dir)
    week = materialize(continuity.week_of_channels(_whole_watchlists(warehouse)), "week")
    times = week.select(week["snapshot_at"].alias("ingested_at")).distinct()
    return continuity.client_digest(week, warehouse.videos_of(times))
