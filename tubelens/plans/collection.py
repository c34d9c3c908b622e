"""Queries over the configuration and the raw API call envelopes."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tubelens.operators import collection, telemetry
from tubelens.plans._query import query
from tubelens.session import materialize
from tubelens.sources import watchlists as wl
from tubelens.sources.tables import read_table


def _envelopes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "call_envelopes")


def _outcomes(spark: SparkSession, data_dir: str, content=("channel", "listing", "videos")) -> DataFrame:
    """Call outcomes, written once for queries that look at them from several sides."""
    return materialize(collection.call_outcomes(_envelopes(spark, data_dir), content), "outcomes")


def _watchlists(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "watchlists")


@query
def watchlist_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """One typed row per configuration entry."""
    return wl.watchlist_scan(_watchlists(spark, data_dir))


@query
def watchlist_validate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Entries whose list size would stop a collection run."""
    return wl.watchlist_validate(_watchlists(spark, data_dir))


@query
def watchlist_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per listed handle with position and owner flag."""
    return wl.watchlist_members(_watchlists(spark, data_dir))


@query
def bronze_channels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze channel rows from successful channel lookups."""
    outcomes = collection.call_outcomes(_envelopes(spark, data_dir), ["channel"])
    return collection.bronze_channels(outcomes, _watchlists(spark, data_dir))


@query
def playlist_video_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video ids listed by each complete playlist listing."""
    return collection.playlist_video_ids(collection.call_outcomes(_envelopes(spark, data_dir), ["listing"]))


@query
def video_request_batches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Video lookup batches of at most 50 ids, as a fetch manifest."""
    return collection.video_request_batches(
        collection.playlist_video_ids(collection.call_outcomes(_envelopes(spark, data_dir), ["listing"])))


@query
def bronze_videos(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze video rows of fully collected channels."""
    outcomes = _outcomes(spark, data_dir)
    channels = collection.bronze_channels(outcomes, _watchlists(spark, data_dir))
    return collection.bronze_videos(outcomes, channels, collection.playlist_video_ids(outcomes))


@query
def collection_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed channel and video collections with stage and message."""
    return collection.collection_failures(_outcomes(spark, data_dir, ["channel"])).select(
        "run_id", "client_name", "channel_handle", "stage", "message")


@query
def api_call_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """One log row per distinct API call."""
    return telemetry.api_call_log(_envelopes(spark, data_dir))


@query
def run_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-run channel, collection, call and error counts."""
    return telemetry.run_counters(_outcomes(spark, data_dir, ["channel"]))


@query
def run_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Success, partial or error for every collected run."""
    return telemetry.run_status(telemetry.run_counters(_outcomes(spark, data_dir, ["channel"])))


@query
def run_error_digest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each run's error messages joined into one bounded text."""
    outcomes = _outcomes(spark, data_dir, ["channel"])
    return telemetry.run_error_digest(outcomes, telemetry.run_counters(outcomes))


@query
def endpoint_error_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failure counts and rate per run and endpoint."""
    return telemetry.endpoint_error_rates(telemetry.api_call_log(_envelopes(spark, data_dir)))


@query
def call_latency_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate latency percentiles per run and endpoint."""
    return telemetry.call_latency_percentiles(telemetry.api_call_log(_envelopes(spark, data_dir)))


@query
def repeat_failures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Collections failing in more than one run."""
    return telemetry.repeat_failures(collection.collection_failures(_outcomes(spark, data_dir, ["channel"])))


@query
def quota_usage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which clients use up the daily API quota, and when it ran out."""
    return telemetry.quota_usage(telemetry.api_call_log(_envelopes(spark, data_dir)))


@query
def latest_run_errors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Failed calls of the latest collected run."""
    return telemetry.latest_run_errors(telemetry.api_call_log(_envelopes(spark, data_dir)))
