"""Whole jobs that write the lake: landing, upserting, publishing, telemetry.

Each job takes a session and the folder of input tables, writes into a new
lake under the shared folder (``spark.checkpoint.dir``) and returns a
summary read back from what it wrote. These are the steps of a collection
run, usable on their own; whole runs are in :mod:`tubelens.plans.runs`.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BooleanType, LongType, StringType, StructField, StructType

from tubelens.functions import last_per_key, parse_instant, round_ratio_half_even
from tubelens.operators import canonical, collection, silver, telemetry
from tubelens.plans._query import query
from tubelens.plans.warehouse import Warehouse
from tubelens.schemas import CHANNEL_SNAPSHOTS, VIDEO_SNAPSHOTS
from tubelens.session import job_dir, materialize
from tubelens.sources import watchlists as wl
from tubelens.sources.lake import GOLD_TABLES, REQUIRED_GOLD, SNAPSHOT_DATE, GoldLoadError, Lake, file_count
from tubelens.sources.tables import (
    path_exists, read_optional, read_table, read_with_position, table_path,
)

# Default capture time of a layer-volume capture.
DEFAULT_CAPTURE = "2026-03-10T12:00:00-03:00"

ISO_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'+00:00'"

CALL_LOG_KEY = ["run_id", "client_name", "endpoint", "resource", "page", "called_at"]

VOLUME_SCHEMA = StructType([
    StructField("layer", StringType()), StructField("table_name", StringType()),
    StructField("file_count", LongType()), StructField("row_count", LongType())])


def new_lake(spark: SparkSession, job: str) -> Lake:
    return Lake(spark, job_dir(spark, job))


# ---------------------------------------------------------------- bronze

def landed_runs(outcomes: DataFrame, watchlists: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Channel and video rows each run lands, after the handle-slug rule."""
    channels = collection.bronze_channels(outcomes, watchlists)
    kept = collection.bronze_land(channels, watchlists)
    videos = collection.bronze_videos(outcomes, channels, collection.playlist_video_ids(outcomes))
    kept_videos = videos.join(kept.select("run_id", "client_name", "channel_handle", "src"),
                              ["run_id", "client_name", "channel_handle"], "inner")
    return kept, kept_videos


def land_outcomes(lake: Lake, outcomes: DataFrame, watchlists: DataFrame) -> None:
    """Store what the calls of some runs collected, and every collection that failed."""
    channels, videos = landed_runs(outcomes, watchlists)
    runs = [r["run_id"] for r in outcomes.select("run_id").distinct().collect()]  # one row a run
    lake.land_bronze(channels, videos, runs, collection.collection_failures(outcomes))


def read_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """The outcome of every API call, each response read once."""
    return materialize(collection.call_outcomes(read_table(spark, data_dir, "call_envelopes")), "outcomes")


def land(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Validate the configuration, land every run's bronze rows, summarize per run."""
    watchlists = read_table(spark, data_dir, "watchlists")
    wl.require_valid(watchlists)
    outcomes = read_outcomes(spark, data_dir)
    land_outcomes(lake, outcomes, watchlists)
    summary = outcomes.groupBy("run_id").agg(F.max("ingested_at").alias("ingested_at"))
    for table, column in (("channels", "channel_rows"), ("videos", "video_rows"), ("failures", "failures")):
        rows = lake.read("bronze", table).groupBy("run_id").agg(F.count(F.lit(1)).alias(column))
        summary = summary.join(rows, "run_id", "left").withColumn(column, F.coalesce(column, F.lit(0).cast("bigint")))
    return summary


@query
def land_collected_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land every run of the call envelopes as bronze; one summary row per run."""
    return land(spark, data_dir, new_lake(spark, "land"))


@query
def bronze_land(spark: SparkSession, data_dir: str) -> DataFrame:
    """The channel rows that each run's landing stored, one per client and handle slug."""
    lake = new_lake(spark, "land")
    land_outcomes(lake, read_outcomes(spark, data_dir), read_table(spark, data_dir, "watchlists"))
    return lake.read("bronze", "channels").select("run_id", "client_name", "channel_handle", "channel_id", "src")


# ---------------------------------------------------------------- silver

APPLIED = "__applied"


def new_silver_rows(channels: DataFrame, videos: DataFrame, outcomes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Landed rows of some runs cleaned as silver, with the time of their run's latest call.

    Runs apply in the order of that time, so for a key present in several
    runs the row of the run applied last wins.
    """
    # One row a run.
    applied = F.broadcast(outcomes.groupBy("run_id").agg(F.max("called_at").alias(APPLIED)))
    return (silver.clean_channels(channels.drop("src").join(applied, "run_id"), keep=[APPLIED]),
            silver.clean_videos(videos.drop("src").join(applied, "run_id"), keep=[APPLIED]))


def mark_videos(rows: DataFrame) -> DataFrame:
    """Stored video rows with the mark of those that gold takes."""
    return canonical.mark_chosen(rows, SNAPSHOT_DATE)


def merge_landed(lake: Lake, table: str, landed: DataFrame) -> None:
    """Fold landed snapshot rows into the silver history by the same pick as the batch history."""
    clean, key = {"channels": (silver.clean_channels, silver.CHANNEL_KEY),
                  "videos": (silver.clean_videos, silver.VIDEO_KEY)}[table]

    def pick(rows: DataFrame) -> DataFrame:
        picked = last_per_key(rows, [SNAPSHOT_DATE, *key], silver.PICK_ORDER)
        return mark_videos(picked) if table == "videos" else picked

    lake.merge_silver(table, clean(landed), key, pick)


def seed_silver(spark: SparkSession, data_dir: str, lake: Lake) -> None:
    """Write the silver history of the landed snapshot tables into a new lake."""
    merge_landed(lake, "channels", read_optional(spark, data_dir, "channel_snapshots"))
    merge_landed(lake, "videos", read_optional(spark, data_dir, "video_snapshots"))


def fold_landed(lake: Lake, outcomes: DataFrame) -> None:
    """Upsert the landed rows of the outcomes' runs into the stored silver history."""
    runs = [r["run_id"] for r in outcomes.select("run_id").distinct().collect()]  # one row a run
    landed = [lake.read("bronze", table).where(F.col("run_id").isin(runs)) for table in ("channels", "videos")]
    channels, videos = new_silver_rows(*landed, outcomes)
    lake.upsert_silver("channels", channels, silver.CHANNEL_KEY, silver.PICK_ORDER, APPLIED)
    lake.upsert_silver("videos", videos, silver.VIDEO_KEY, silver.PICK_ORDER, APPLIED, mark_videos)


@query
def snapshot_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Channel history after folding the envelopes' runs into it by key."""
    lake = new_lake(spark, "upsert")
    seed_silver(spark, data_dir, lake)
    outcomes = read_outcomes(spark, data_dir)
    land_outcomes(lake, outcomes, read_table(spark, data_dir, "watchlists"))
    fold_landed(lake, outcomes)
    return lake.silver("channels").select(
        "client_name", "channel_id", "ingested_at", "channel_handle", "subscriber_count",
        "view_count", "video_count", "channel_title", "is_owner")


# ---------------------------------------------------------------- gold

@dataclass
class PublishedGold:
    """What a publication holds: rows per table, and the newest snapshot time as text."""

    rows: dict[str, int]
    latest: str | None


def publish_from_silver(lake: Lake) -> PublishedGold:
    """Rebuild gold from the stored silver history and publish it.

    A side with no history yet (say, videos before their first batch) is an
    empty table of the silver schema.
    """
    spark = lake.spark
    channels = lake.silver("channels")
    if channels is None:
        channels = silver.clean_channels(spark.createDataFrame([], CHANNEL_SNAPSHOTS))
    videos = lake.silver("videos")
    if videos is None:
        videos = silver.clean_videos(spark.createDataFrame([], VIDEO_SNAPSHOTS))
    wh = Warehouse.from_silver(channels, videos)
    rows = lake.publish_gold(wh.gold_tables())
    latest = wh.newest.select(F.date_format("__t", ISO_FORMAT)).first()[0]
    return PublishedGold(rows, latest)


def gold_counts(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count of each table in one job."""
    parts = [df.agg(F.count(F.lit(1)).alias("row_count"))
             .select(F.lit(name).alias("table_name"), "row_count") for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


@query
def gold_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rebuild and publish the seven gold tables from the whole silver history."""
    lake = new_lake(spark, "gold")
    seed_silver(spark, data_dir, lake)
    publish_from_silver(lake)
    return gold_counts(lake.load_gold())


def load_gold_summary(spark: SparkSession, lake: Lake) -> DataFrame:
    """Rows of the loaded gold tables, registered as temporary views; none if unusable."""
    schema = StructType([StructField("table_name", StringType()),
                         StructField("row_count", LongType()),
                         StructField("required", BooleanType())])
    try:
        tables = lake.load_gold()
    except GoldLoadError:
        return spark.createDataFrame([], schema)
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    counts = gold_counts(tables)
    return counts.select("table_name", "row_count",
                         F.col("table_name").isin(*REQUIRED_GOLD).alias("required"))


@query
def gold_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish gold, then load it for serving with its checks."""
    lake = new_lake(spark, "gold-load")
    seed_silver(spark, data_dir, lake)
    publish_from_silver(lake)
    return load_gold_summary(spark, lake)


# ---------------------------------------------------------------- layer volumes

def layer_volumes_of(spark: SparkSession, data_dir: str, lake: Lake) -> DataFrame:
    """Files and rows of both bronze, both silver and every gold table, in one job.

    Bronze is what was landed before, together with what this lake landed.
    """
    tables: dict[tuple[str, str], list[DataFrame | None]] = {}
    for name, landed in (("channels", "channel_snapshots"), ("videos", "video_snapshots")):
        path = table_path(data_dir, landed)
        tables["bronze", name] = [spark.read.parquet(path) if path_exists(spark, path) else None,
                                  lake.read("bronze", name)]
    for name in ("channels", "videos"):
        tables["silver", name] = [lake.read("silver", name)]
    try:
        gold = lake.load_gold()
    except GoldLoadError:
        gold = {}
    for name in GOLD_TABLES:
        tables["gold", name] = [gold.get(name)]
    nothing = spark.createDataFrame([(*key, 0, 0) for key in tables], VOLUME_SCHEMA)
    parts = [df.agg(F.count(F.lit(1)).alias("row_count")).select(
        F.lit(layer).alias("layer"), F.lit(name).alias("table_name"),
        F.lit(file_count(df)).cast("bigint").alias("file_count"), "row_count")
        for (layer, name), frames in tables.items() for df in frames if df is not None]
    return reduce(DataFrame.unionByName, parts, nothing).groupBy("layer", "table_name").agg(
        F.sum("file_count").alias("file_count"), F.sum("row_count").alias("row_count"))


def build_layers(spark: SparkSession, data_dir: str) -> Lake:
    """A lake with silver and gold built from the landed snapshot tables."""
    lake = new_lake(spark, "layers")
    seed_silver(spark, data_dir, lake)
    publish_from_silver(lake)
    return lake


@query
def layer_volumes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows and files of every storage layer table."""
    return layer_volumes_of(spark, data_dir, build_layers(spark, data_dir))


def stored_captures(spark: SparkSession, data_dir: str) -> DataFrame:
    """The captures of earlier runs, in the lake's schema."""
    captures = telemetry.capture_instants(read_with_position(spark, data_dir, "layer_captures"))
    return captures.select(
        F.col("__at").alias("captured_at"), "layer", "table_name", "file_count", "row_count",
        F.lit(None).cast("bigint").alias("row_delta"), F.lit(0).alias("batch"), F.col("__file").alias("file"),
        F.col("__row").alias("row"))


CAPTURE_ORDER = ["captured_at", "batch", "file", "row"]


def capture_volumes(spark: SparkSession, data_dir: str, lake: Lake, captured_at: str) -> DataFrame:
    """Add a capture of the layer volumes to the lake's capture history; the rows added.

    A capture that the history has at the same instant is replaced. Each row
    change is taken against the table's newest other capture.
    """
    stored = lake.read("telemetry", "layer_metrics").select(
        F.date_format("captured_at", ISO_FORMAT).alias("captured_at"), "layer", "table_name", "row_count",
        F.concat(F.col("batch").cast("string"), F.lit(" "), "file").alias("__file"), F.col("row").alias("__row"))
    growth = telemetry.layer_growth(stored, layer_volumes_of(spark, data_dir, lake), captured_at)
    added = materialize(growth.select("*", F.lit(1).alias("batch"), F.lit("").alias("file"),
                                      F.lit(0).cast("bigint").alias("row")), "capture")
    lake.add_captures(added)
    return added


def sync_captures(spark: SparkSession, data_dir: str, lake: Lake, captured_at: str = DEFAULT_CAPTURE) -> DataFrame:
    """Take over the captures of earlier runs and add a new one; the rows added."""
    lake.add_captures(stored_captures(spark, data_dir))
    return capture_volumes(spark, data_dir, lake, captured_at)


@query
def layer_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """A new capture of layer volumes with each table's row change, added to the stored captures."""
    added = sync_captures(spark, data_dir, build_layers(spark, data_dir))
    return added.select("captured_at", "layer", "table_name", "file_count", "row_count", "row_delta")


@query
def telemetry_sync(spark: SparkSession, data_dir: str) -> DataFrame:
    """Capture layer volumes into the stored capture history; per-table summary."""
    lake = build_layers(spark, data_dir)
    sync_captures(spark, data_dir, lake)
    latest = lake.read("telemetry", "layer_metrics").groupBy("layer", "table_name").agg(
        F.count(F.lit(1)).alias("captures"),
        F.max(F.struct(*CAPTURE_ORDER, "row_count", "row_delta")).alias("__l"))
    # Only rows of a new capture have a row change.
    return latest.select("layer", "table_name", "captures", F.col("__l.captured_at").alias("latest_captured_at"),
                         F.col("__l.row_count").alias("row_count"), F.col("__l.row_delta").alias("row_delta"))


# ---------------------------------------------------------------- run records

def _seconds(start: F.Column, end: F.Column) -> F.Column:
    micros = F.unix_micros(end) - F.unix_micros(start)
    magnitude = round_ratio_half_even(F.abs(micros), F.lit(1_000_000), 3)
    return F.when(micros < 0, -magnitude).otherwise(magnitude)


def run_records(envelopes: DataFrame, outcomes: DataFrame, gold: PublishedGold | None = None,
                fatal_message: str | None = None) -> DataFrame:
    """The twenty-column record of every run in the envelopes.

    Start and snapshot time are the run's ``ingested_at``; it finishes with
    its last call. Fact and gold rows are those of the gold tables published
    with these runs; a run without gold has none. With a ``fatal_message``
    (the run stopped) every run is an error run carrying that message.
    """
    counters = materialize(telemetry.run_counters(outcomes), "counters")
    digest = telemetry.run_error_digest(outcomes, counters).select("run_id", "error_message")
    times = envelopes.groupBy("run_id").agg(
        F.max("ingested_at").alias("__ingested_text"),
        F.max(parse_instant("finished_at")).alias("finished_at"))
    rec = counters.join(times, "run_id").join(digest, "run_id", "left")
    status = telemetry.status_of()
    message = F.col("error_message")
    total = F.col("total_errors")
    if fatal_message is not None:
        status = F.lit("error")
        message = F.substring(F.concat_ws(" | ", F.col("error_message"), F.lit(fatal_message)),
                              1, telemetry.MAX_DIGEST)
        total = total + F.when(F.col("successful_channels") > 0, 1).otherwise(0)
    started = parse_instant("__ingested_text")
    has_gold = (status != "error") & F.lit(gold is not None)
    rows = gold.rows if gold else {}

    def published(count: int | None) -> Column:
        return F.when(has_gold, F.lit(count).cast("bigint"))

    return rec.select(
        "run_id", started.alias("started_at"), "finished_at", started.alias("ingested_at"),
        status.alias("status"), _seconds(started, F.col("finished_at")).alias("duration_seconds"),
        "requested_channels", "successful_channels", "failed_channels",
        "successful_video_channels", "failed_video_channels", "api_calls", "api_errors",
        "pipeline_errors", total.cast("bigint").alias("total_errors"),
        message.alias("error_message"),
        F.when(has_gold, F.lit(gold.latest if gold else None).cast("string")).alias("data_latest_at"),
        published(rows.get("fact_channel_stats")).alias("fact_channel_rows"),
        published(rows.get("fact_video_stats")).alias("fact_video_rows"),
        F.coalesce(published(sum(rows.values())), F.lit(0).cast("bigint")).alias("gold_rows"))


def stored_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """The stored run history in the lake's record schema (times parsed)."""
    runs = read_optional(spark, data_dir, "run_history")
    return runs.select(
        "run_id", parse_instant("started_at").alias("started_at"),
        parse_instant("finished_at").alias("finished_at"),
        parse_instant("ingested_at").alias("ingested_at"),
        *[c for c in telemetry.PIPELINE_RUN_COLUMNS[4:]])


def append_telemetry(lake: Lake, records: DataFrame, envelopes: DataFrame) -> DataFrame:
    """Store run records (last wins) and the call log once; all stored records."""
    stored = lake.upsert_runs(records)
    lake.append_calls(telemetry.api_call_log(envelopes), CALL_LOG_KEY)
    return stored


@query
def telemetry_append(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add the collected runs to the stored run history and their calls to the log."""
    lake = new_lake(spark, "telemetry")
    envelopes = read_table(spark, data_dir, "call_envelopes")
    lake.upsert_runs(stored_history(spark, data_dir))
    stored = append_telemetry(lake, run_records(envelopes, read_outcomes(spark, data_dir)), envelopes)
    new_ids = envelopes.select("run_id").distinct().withColumn("__new", F.lit(True))
    return stored.join(new_ids, "run_id", "left").select(
        "run_id", "status",
        F.when(F.col("__new"), F.lit("new")).otherwise(F.lit("history")).alias("source"))
