"""Whole jobs: a full run, a refused configuration, replays and gold checks."""

from __future__ import annotations

import os
import shutil

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tubelens.plans import collection, jobs, runs
from tubelens.sources.lake import GoldLoadError, Lake

TABLES = ["watchlists", "channel_snapshots", "video_snapshots", "call_envelopes", "run_history",
          "layer_captures"]


def _copy_tables(src: str, dest: str) -> str:
    os.makedirs(dest, exist_ok=True)
    for name in TABLES:
        shutil.copyfile(f"{src}/{name}.parquet", f"{dest}/{name}.parquet")
    return dest


def test_collect_run_writes_every_layer(spark, sf_tiny):
    records = runs.collect_run(spark, sf_tiny).collect()
    statuses = {r.run_id: r.status for r in collection.run_status(spark, sf_tiny).collect()}
    assert {r.run_id: r.status for r in records} == statuses
    assert all(r.finished_at is not None and r.duration_seconds >= 0 for r in records)


def test_refused_configuration_records_error_runs(spark, sf_tiny, scratch):
    data = _copy_tables(sf_tiny, os.path.join(scratch, "data"))
    # Made-up configuration entry without channels, which breaks the list-size rule.
    table = pq.read_table(f"{data}/watchlists.parquet")
    extra = pa.table({"cliente": ["Empty Client"], "meu_canal": [None],
                      "canais": pa.array([[]], type=table.schema.field("canais").type)})
    pq.write_table(pa.concat_tables([table, extra.cast(table.schema)]), f"{data}/watchlists.parquet")
    with pytest.raises(Exception):
        jobs.land_collected_runs(spark, data)
    records = runs.collect_run(spark, data).collect()
    assert records and all(r.status == "error" for r in records)
    assert all("Empty Client" in r.error_message for r in records)
    assert all(r.gold_rows == 0 for r in records)


def test_telemetry_replay_adds_nothing(spark, sf_tiny, scratch):
    lake = Lake(spark, scratch)
    env = jobs.read_table(spark, sf_tiny, "call_envelopes")
    lake.upsert_runs(jobs.stored_history(spark, sf_tiny))
    records = jobs.run_records(env, jobs.read_outcomes(spark, sf_tiny))
    first = sorted(map(tuple, jobs.append_telemetry(lake, records, env).collect()))
    calls = lake.read("telemetry", "api_calls").count()
    second = sorted(map(tuple, jobs.append_telemetry(lake, records, env).collect()))
    assert first == second
    assert lake.read("telemetry", "api_calls").count() == calls == \
        collection.api_call_log(spark, sf_tiny).count()


def test_landing_again_replaces_the_run(spark, sf_tiny, scratch):
    lake = Lake(spark, scratch)
    once = sorted(map(tuple, jobs.land(spark, sf_tiny, lake).collect()))
    again = sorted(map(tuple, jobs.land(spark, sf_tiny, lake).collect()))
    assert once == again


def test_gold_load_checks_required_tables(spark, sf_tiny, scratch):
    lake = Lake(spark, scratch)
    jobs.seed_silver(spark, sf_tiny, lake)
    jobs.publish_from_silver(lake)
    summary = {r.table_name: r.required for r in jobs.load_gold_summary(spark, lake).collect()}
    assert summary["dim_video"] is False and summary["mart_channel_snapshot"] is True
    assert len(summary) == 7
    partial = {n: df for n, df in lake.load_gold().items() if n != "dim_client"}
    lake.publish_gold(partial)
    with pytest.raises(GoldLoadError, match="dim_client"):
        lake.load_gold()
    assert jobs.load_gold_summary(spark, lake).count() == 0


def test_layer_volumes_and_sync(spark, sf_tiny):
    from tubelens.plans import history
    volumes = {(r.layer, r.table_name): (r.file_count, r.row_count)
               for r in jobs.layer_volumes(spark, sf_tiny).collect()}
    assert len(volumes) == 11
    assert volumes[("silver", "channels")][1] == history.silver_channels(spark, sf_tiny).count()
    assert volumes[("gold", "fact_video_stats")][1] == history.fact_video_stats(spark, sf_tiny).count()
    assert all(files > 0 for files, _ in volumes.values())
    growth = {(r.layer, r.table_name): r.row_delta for r in jobs.layer_growth(spark, sf_tiny).collect()}
    synced = {(r.layer, r.table_name): r for r in jobs.telemetry_sync(spark, sf_tiny).collect()}
    stored = {(r.layer, r.table_name): r.captures for r in
              jobs.read_with_position(spark, sf_tiny, "layer_captures")
              .groupBy("layer", "table_name").count().withColumnRenamed("count", "captures").collect()}
    for key, row in synced.items():
        assert row.captures == stored.get(key, 0) + 1
        assert row.row_delta == growth[key]


def test_error_digest_is_bounded_and_ends_with_the_fatal_message(spark):
    from tubelens.operators import telemetry
    from tubelens.operators.collection import call_outcomes
    from tubelens.schemas import CALL_ENVELOPES
    # Made-up failing lookups with long error texts.
    rows = [("r", "2026-03-02T00:00:00+00:00", "k", "channels.list", f"@h{i:03d}", 0,
             f"2026-03-02T00:00:{i % 60:02d}.{i:06d}+00:00", "2026-03-02T00:01:00+00:00", 403,
             "HttpError", "quota " + "x" * 2500, None) for i in range(40)]
    env = spark.createDataFrame(rows, CALL_ENVELOPES)
    outcomes = call_outcomes(env)
    row = telemetry.run_error_digest(outcomes, telemetry.run_counters(outcomes)).first()
    assert row.fatal and row.api_messages == 40 and row.pipeline_messages == 40
    assert len(row.error_message) == telemetry.MAX_DIGEST
    assert row.error_message.startswith("@h000: quota ")
    outcomes = call_outcomes(env.limit(1))
    single = telemetry.run_error_digest(outcomes, telemetry.run_counters(outcomes)).first()
    assert single.error_message.endswith(telemetry.FATAL_MESSAGE)
