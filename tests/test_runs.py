"""Runs applied to a stored lake: sizes, failures, repeats and what telemetry keeps."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tubelens.operators import silver
from tubelens.plans import jobs, runs
from tubelens.sources.tables import read_table

RUNS = 2


@pytest.fixture()
def calls(spark, sf_tiny):
    """The calls of the last two runs, and one made-up run whose only lookup is refused."""
    envelopes = read_table(spark, sf_tiny, "call_envelopes")
    last = [r[0] for r in envelopes.groupBy("run_id").agg(F.max("called_at").alias("at")).orderBy("at").tail(RUNS)]
    refused = spark.createDataFrame([(
        "20260310T000000-00000000", "2026-03-10T00:00:00+00:00", "nobody", "channels.list", "@x", 0,
        "2026-03-01T00:00:01+00:00", "2026-03-01T00:00:02+00:00", 403, "HttpError", "quotaExceeded", None)], envelopes.schema)
    return envelopes.where(F.col("run_id").isin(last)).unionByName(refused)


def state(lake):
    channels = lake.silver("channels").select(*silver.SILVER_CHANNEL_COLUMNS)
    return sorted(rows_of_spark(channels), key=repr), lake.silver("videos").count(), sorted(
        r[0] for r in lake.read("telemetry", "pipeline_runs").select("run_id").collect())


def test_runs_add_to_the_history_and_repeating_them_changes_nothing(spark, sf_tiny, calls, monkeypatch):
    lists = read_table(spark, sf_tiny, "active_watchlists")
    lake = runs.stored_lake(spark, sf_tiny, "test")
    captures = lake.read("telemetry", "layer_metrics").count()
    before = lake.silver("channels").count()
    publish, stopped = jobs.publish_from_silver, []

    def publish_or_stop(own):
        if not stopped:
            stopped.append(True)
            raise RuntimeError("storage is full")
        return publish(own)

    monkeypatch.setattr(jobs, "publish_from_silver", publish_or_stop)  # the first run stops midway
    first = runs.apply_in_turn(spark, sf_tiny, lake, calls, lists).collect()
    assert [r["status"] for r in first].count("error") == 2 and len(first) == RUNS + 1
    assert first[0]["channel_rows"] == 0 and first[0]["history_channels"] == before  # the refused one was last called first
    record = lake.read("telemetry", "pipeline_runs").where(F.col("run_id") == first[1]["run_id"]).first()
    assert "storage is full" in record["error_message"] and record["gold_rows"] == 0
    assert lake.read("bronze", "failures").where("run_id = '20260310T000000-00000000'").first()["message"] == "quotaExceeded"

    again = runs.apply_in_turn(spark, sf_tiny, lake, calls, lists).collect()
    once = state(lake)
    assert [r["sequence"] for r in again] == [1, 2, 3] and {r["status"] for r in again[1:]} <= {"success", "partial"}
    last = again[-1]
    assert (last["history_channels"], last["history_videos"]) == (len(once[0]), once[1])
    assert last["stored_runs"] == len(once[2]) and last["snapshots"] == len({r[-1] for r in once[0]})
    rows = sum(table.count() for table in lake.load_gold().values())
    record = lake.read("telemetry", "pipeline_runs").where(F.col("run_id") == last["run_id"]).first()
    assert record["gold_rows"] == rows
    assert lake.read("telemetry", "layer_metrics").count() == captures + 11 * (RUNS + 1)


def test_a_telemetry_failure_does_not_hide_the_runs_own(spark, sf_tiny, calls, monkeypatch):
    def stop(message):
        def raising(*args, **kwargs):
            raise RuntimeError(message)
        return raising

    lake = jobs.new_lake(spark, "test")
    outcomes = jobs.collection.call_outcomes(calls)
    monkeypatch.setattr(jobs, "land_outcomes", stop("landing failed"))
    monkeypatch.setattr(jobs, "append_telemetry", stop("telemetry failed"))
    with pytest.raises(RuntimeError, match="landing failed"):
        runs.collect(spark, sf_tiny, lake, calls, outcomes, read_table(spark, sf_tiny, "active_watchlists"))


def test_responses_are_read_before_any_shuffle(spark, calls):
    plan = jobs.collection.call_outcomes(calls)._jdf.queryExecution().optimizedPlan().toString()
    aggregate = plan[:plan.index("Project")]
    assert "body" not in aggregate


def test_upserts_read_the_touched_dates_alone(spark, scratch):
    from tubelens.sources.lake import Lake
    lake = Lake(spark, scratch)
    rows = spark.range(40).selectExpr("'a' AS client_name", "cast(id AS string) AS channel_id",
                                      "if(id = 0, null, timestamp'2026-01-01' + make_interval(0, 0, 0, id)) AS ingested_at", "id AS n")
    lake.upsert_silver("channels", rows, silver.CHANNEL_KEY)
    new = rows.where("n IN (0, 5)").withColumn("n", F.lit(100)).withColumn("snapshot_date", F.to_date("ingested_at"))
    touched = lake.same_dates("channels", new)
    plan = touched._jdf.queryExecution().executedPlan().toString()
    assert "PartitionFilters: [" in plan and "2026-01-06" in plan.split("PartitionFilters: [")[1].split("]")[0]
    assert sorted(r["n"] for r in touched.collect()) == [0, 5]
