"""Whole collection runs on a stored lake: from API calls to gold and telemetry.

:func:`collect` applies the calls of one or more runs to a lake: it checks
the configuration, lands bronze, folds it into silver, publishes gold, and
stores run records, calls and layer volumes whatever happened before.
:func:`apply_in_turn` does that for one run after the other, as a scheduler
would, and a run that fails doesn't keep later ones from going on.
"""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.operators import telemetry
from tubelens.plans import jobs
from tubelens.plans._query import query
from tubelens.session import materialize
from tubelens.sources import watchlists as wl
from tubelens.sources.lake import Lake
from tubelens.sources.tables import read_table

log = logging.getLogger(__name__)

RUN_SUMMARY = ("run_id string, sequence bigint, status string, channel_rows bigint, video_rows bigint, "
               "history_channels bigint, history_videos bigint, snapshots bigint, stored_runs bigint")


def stored_lake(spark: SparkSession, data_dir: str, job: str) -> Lake:
    """A lake that holds the history, run records and captures of earlier runs."""
    lake = jobs.new_lake(spark, job)
    jobs.seed_silver(spark, data_dir, lake)
    lake.upsert_runs(jobs.stored_history(spark, data_dir))
    lake.add_captures(jobs.stored_captures(spark, data_dir))
    return lake


def collect(spark: SparkSession, data_dir: str, lake: Lake, envelopes: DataFrame, outcomes: DataFrame,
            watchlists: DataFrame) -> None:
    """Apply the runs of some API calls to the lake; raises what stopped them, after recording it.

    Gold is published if any channel was collected. Telemetry is stored even
    if the runs failed, and a failure to store it never hides theirs.
    """
    gold = error = None
    try:
        wl.require_valid(watchlists)
        jobs.land_outcomes(lake, outcomes, watchlists)
        if not outcomes.where(F.col("channel").isNotNull()).isEmpty():
            jobs.fold_landed(lake, outcomes)
            gold = jobs.publish_from_silver(lake)
    except Exception as raised:
        error = raised
    try:
        records = materialize(jobs.run_records(envelopes, outcomes, gold, str(error) if error else None), "run-records")
        jobs.append_telemetry(lake, records, envelopes)
        finished = records.agg(F.date_format(F.max("finished_at"), jobs.ISO_FORMAT)).first()[0]
        jobs.capture_volumes(spark, data_dir, lake, finished)
    except Exception:
        if error is None:
            raise
        log.exception("telemetry of a failed run could not be stored")
    if error is not None:
        raise error


def _history_size(lake: Lake) -> tuple[int, int, int]:
    """Rows of both histories and distinct times of the channel history; row counts stand in the files' footers."""
    channels = lake.silver("channels")
    return channels.count(), lake.silver("videos").count(), channels.select("ingested_at").where(
        "ingested_at IS NOT NULL").distinct().count()


def apply_in_turn(spark: SparkSession, data_dir: str, lake: Lake, envelopes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Apply every run of the API calls to the lake in the order of their last calls.

    One row per run, with the size of the stored history after it.
    """
    outcomes = materialize(jobs.collection.call_outcomes(envelopes), "outcomes")
    runs = [r["run_id"] for r in outcomes.groupBy("run_id").agg(F.max("called_at").alias("last")).orderBy(
        F.col("last").asc_nulls_first(), "run_id").collect()]  # one row a run
    if not runs:
        return spark.createDataFrame([], RUN_SUMMARY)
    stored = {r["run_id"] for r in lake.read("telemetry", "pipeline_runs").select("run_id").collect()}
    sizes = {}
    for run in runs:
        own = F.col("run_id") == run
        try:
            collect(spark, data_dir, lake, envelopes.where(own), outcomes.where(own), watchlists)
        except Exception:
            log.exception("run %s stopped; later runs go on", run)
        sizes[run] = _history_size(lake)
    statuses = dict(lake.read("telemetry", "pipeline_runs").where(F.col("run_id").isin(runs)).select("run_id", "status").collect())
    rows_of = [dict(lake.read("bronze", table).groupBy("run_id").count().collect()) if lake.exists("bronze", table) else {}
               for table in ("channels", "videos")]
    summary = [(run, sequence, statuses.get(run, "error"), *(rows.get(run, 0) for rows in rows_of), *sizes[run],
                len(stored.union(runs[:sequence]))) for sequence, run in enumerate(runs, 1)]
    return spark.createDataFrame(summary, RUN_SUMMARY)


@query
def scheduled_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every collected run applied in turn to one stored lake, with the history's size after each."""
    return apply_in_turn(spark, data_dir, stored_lake(spark, data_dir, "schedule"),
                         read_table(spark, data_dir, "call_envelopes"), read_table(spark, data_dir, "active_watchlists"))


def _collected_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all runs of the API calls together, as after a pause, and give their stored records."""
    lake = stored_lake(spark, data_dir, "collect")
    envelopes = read_table(spark, data_dir, "call_envelopes")
    outcomes = jobs.read_outcomes(spark, data_dir)
    try:
        collect(spark, data_dir, lake, envelopes, outcomes, read_table(spark, data_dir, "watchlists"))
    except wl.WatchlistError as error:
        log.error("no run was applied: %s", error)  # their records say so, too
    return lake.read("telemetry", "pipeline_runs").join(outcomes.select("run_id").distinct(), "run_id", "left_semi") \
        .select(*telemetry.PIPELINE_RUN_COLUMNS)


@query
def collect_run(spark: SparkSession, data_dir: str) -> DataFrame:
    """One whole collection, from the configuration to telemetry; the records of its runs."""
    return _collected_records(spark, data_dir)


@query
def run_record(spark: SparkSession, data_dir: str) -> DataFrame:
    """The twenty-column summary record of each collected run."""
    return _collected_records(spark, data_dir)
