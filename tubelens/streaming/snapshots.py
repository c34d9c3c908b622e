"""Streaming fold of landed snapshots into the silver history, refreshing gold.

Landed channel and video files are read by one stream, whose rows say which
table they belong to. So both histories have a single writer, and gold is
never built while another stream replaces the files it reads. Each
micro-batch is cleaned and merged into silver with the same per-key pick as
the batch history (greatest source name, then handle, then the whole row),
which is order-independent: batches of any size, in any order, replays
included, end in exactly the batch result. Gold is rebuilt from silver and
published after every batch. Progress is checkpointed, so a restarted stream
neither skips nor repeats files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.operators import silver
from tubelens.plans._query import query
from tubelens.plans.jobs import merge_landed, new_lake, publish_from_silver
from tubelens.schemas import CHANNEL_SNAPSHOTS, VIDEO_SNAPSHOTS
from tubelens.sources.lake import Lake


def fold_snapshots(lake: Lake):
    """The function that folds a batch of both tables into silver and publishes gold once."""

    def run(batch: DataFrame, batch_id: int) -> None:
        for table in ("channels", "videos"):
            rows = batch.where(F.col("table") == table).select(f"{table}.*")
            if not rows.isEmpty():
                merge_landed(lake, table, rows)
        publish_from_silver(lake)

    return run


def run_snapshot_stream(spark: SparkSession, channel_source: str, video_source: str,
                        lake: Lake, files_per_batch: int | None = None,
                        available_now: bool = True, interval: str = "4 hours"):
    """Start (and, with ``available_now``, finish) the folding stream.

    Sources are folders or globs of landed Parquet files. Every batch ends in
    a rebuild of gold from the whole history, so a batch takes all files that
    wait, or up to ``files_per_batch`` of each table. The checkpoint lives in
    the lake, so calling this again resumes where the last call stopped.
    """
    limit = {"maxFilesPerTrigger": files_per_batch} if files_per_batch else {}
    sides = [spark.readStream.schema(schema).options(**limit).parquet(source)
             .select(F.lit(table).alias("table"), F.struct("*").alias(table))
             for table, source, schema in (("channels", channel_source, CHANNEL_SNAPSHOTS),
                                           ("videos", video_source, VIDEO_SNAPSHOTS))]
    writer = sides[0].unionByName(sides[1], allowMissingColumns=True).writeStream \
        .foreachBatch(fold_snapshots(lake)).option("checkpointLocation", lake.path("_checkpoints", "snapshots"))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    stream = writer.start()
    if available_now:
        stream.awaitTermination()
    return stream


@query
def stream_snapshots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver channel history after streaming every landed snapshot file."""
    lake = new_lake(spark, "stream")
    run_snapshot_stream(spark, f"{data_dir.rstrip('/')}/channel_snapshots*.parquet",
                        f"{data_dir.rstrip('/')}/video_snapshots*.parquet", lake)
    return lake.silver("channels").select(*silver.SILVER_CHANNEL_COLUMNS)
