"""Queries over the stored run history and the layer capture history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelens.operators import telemetry
from tubelens.plans._query import query
from tubelens.sources.tables import read_optional, read_with_position


def _runs(spark: SparkSession, data_dir: str) -> DataFrame:
    return telemetry.telemetry_load(read_optional(spark, data_dir, "run_history"))


def _captures(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_with_position(spark, data_dir, "layer_captures")


@query
def telemetry_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored run history with parsed times; empty when none is stored."""
    return _runs(spark, data_dir)


@query
def latest_run_health(spark: SparkSession, data_dir: str) -> DataFrame:
    """Health of the run that finished last."""
    return telemetry.latest_run_health(_runs(spark, data_dir))


@query
def data_freshness(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest data time a usable run produced."""
    return telemetry.data_freshness(_runs(spark, data_dir))


@query
def recent_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty most recent runs, newest first."""
    return telemetry.recent_runs(_runs(spark, data_dir))


@query
def latest_layer_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest recorded row count of each layer table."""
    return telemetry.latest_layer_counts(_captures(spark, data_dir))


@query
def layer_growth_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row change of every layer table between consecutive captures."""
    return telemetry.layer_growth_series(_captures(spark, data_dir))
