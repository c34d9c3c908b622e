"""The storage layers on a shared file system: bronze, silver, gold, telemetry.

Layout under a root folder::

    bronze/channels, bronze/videos       landed rows, partitioned by run_id
    bronze/failures                      failed collections, partitioned by run_id
    silver/channels, silver/videos       history, partitioned by snapshot_date
    gold/<version>/<table>, gold/CURRENT  published star schema and marts
    telemetry/pipeline_runs              one record per run, partitioned by run_id
    telemetry/api_calls                  call log, partitioned by run_id
    telemetry/layer_metrics              capture history of layer volumes, partitioned by instant

Writes replace single partitions, never a whole table, and merged rows are
staged before they replace what they were made from. So a write that fails
and is repeated finds all other rows as they were. Gold is published
to a new version folder and switched by rewriting a one-line pointer last,
so readers never see a mix of old and new tables.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tubelens.functions import deal_out, last_per_key
from tubelens.operators.canonical import CHOSEN
from tubelens.sources.tables import path_exists

GOLD_TABLES = ["dim_client", "dim_channel", "dim_video", "fact_channel_stats",
               "fact_video_stats", "mart_channel_growth", "mart_channel_snapshot"]
REQUIRED_GOLD = ["dim_channel", "dim_client", "fact_channel_stats", "mart_channel_growth",
                 "mart_channel_snapshot"]

SNAPSHOT_DATE = "snapshot_date"

_VERSION = "__version"

# History files are written once and read often.
COMPRESSION = "zstd"


class GoldLoadError(RuntimeError):
    """Published gold is unusable: required tables missing or no current snapshot."""


def _hadoop_fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hpath


def write_text(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file atomically: a temporary file renamed into place."""
    fs, target = _hadoop_fs(spark, path)
    jvm = spark.sparkContext._jvm
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.{uuid.uuid4().hex}.tmp")
    out = fs.create(tmp, True)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    options = jvm.org.apache.hadoop.fs.Options.Rename
    how = spark.sparkContext._gateway.new_array(options, 1)
    how[0] = options.OVERWRITE
    files = jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())
    files.rename(fs.makeQualified(tmp), fs.makeQualified(target), how)


def read_text(spark: SparkSession, path: str) -> str | None:
    fs, target = _hadoop_fs(spark, path)
    if not fs.exists(target):
        return None
    stream = fs.open(target)
    try:
        return spark.sparkContext._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8").strip()
    finally:
        stream.close()


def file_count(df: DataFrame) -> int:
    """Number of data files behind a file-based DataFrame (metadata only)."""
    return len(df.inputFiles())


class Lake:
    """The layered tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def path(self, *parts: str) -> str:
        return "/".join([self.root, *parts])

    def exists(self, *parts: str) -> bool:
        return path_exists(self.spark, self.path(*parts))

    def read(self, *parts: str) -> DataFrame | None:
        """A stored table, or None if it was never written."""
        if not self.exists(*parts):
            return None
        schema = read_text(self.spark, self.path(*parts, "_schema"))
        reader = self.spark.read.schema(StructType.fromJson(json.loads(schema))) if schema else self.spark.read
        return reader.parquet(self.path(*parts))

    def write_partitions(self, df: DataFrame, by: str, *parts: str, mode: str = "overwrite") -> None:
        """Write the partitions that ``df`` has rows for; the others stay.

        The schema is stored beside them, because a table without rows has
        no file to read it from.
        """
        df.write.mode(mode).option("partitionOverwriteMode", "dynamic").partitionBy(by).parquet(
            self.path(*parts), compression=COMPRESSION)
        ordered = df.select(*[c for c in df.columns if c != by], by)
        write_text(self.spark, self.path(*parts, "_schema"), ordered.schema.json())

    def _stage(self, df: DataFrame, name: str) -> DataFrame:
        staged = self.path("_staging", f"{name}-{uuid.uuid4().hex[:12]}")
        df.write.parquet(staged, compression=COMPRESSION)
        return self.spark.read.parquet(staged)

    # bronze
    def land_bronze(self, channels: DataFrame, videos: DataFrame, runs: list[str],
                    failures: DataFrame | None = None) -> None:
        """Write the landed rows of ``runs``, and the collections that failed; landing a run again replaces both.

        A run that has no rows this time gets an empty folder in place of
        its earlier one.
        """
        # Rows are written by the tasks that collected them. One task per run would
        # not scale, and dealing them out by client would move every row once more.
        tables = {"channels": (channels, "src"), "videos": (videos, "src")}
        if failures is not None:
            tables["failures"] = (failures, "channel_handle")
        for name, (rows, order) in tables.items():
            ordered = rows.sortWithinPartitions("run_id", "client_name", order)
            earlier = [run for run in runs if self.exists("bronze", name, f"run_id={run}")]
            self.write_partitions(ordered, "run_id", "bronze", name)
            if earlier:
                landed = {r["run_id"] for r in rows.select("run_id").distinct().collect()}  # one row a run
                nothing = self.spark.createDataFrame([], rows.drop("run_id").schema)
                for run in set(earlier) - landed:
                    nothing.write.mode("overwrite").parquet(self.path("bronze", name, f"run_id={run}"))

    # silver
    def same_dates(self, table: str, new: DataFrame) -> DataFrame | None:
        """Stored rows of the snapshot dates that ``new`` has, or None without a table.

        They come without marks, which merging with other rows can change.

        The dates, one value a day, become a filter on the partitions, so
        nothing else of the history is read.
        """
        current = self.read("silver", table)
        if current is None:
            return None
        days = [r[0] for r in new.select(SNAPSHOT_DATE).distinct().collect()]
        wanted = F.col(SNAPSHOT_DATE).isin([day for day in days if day is not None])
        return current.where(wanted | F.col(SNAPSHOT_DATE).isNull() if None in days else wanted).drop(CHOSEN)

    def upsert_silver(self, table: str, new_rows: DataFrame, key: list[str], order: Sequence[str] = (),
                      applied: str | None = None, mark: Callable[[DataFrame], DataFrame] | None = None) -> None:
        """Merge rows into a silver table: per key the new row wins, nothing else changes.

        Of several new rows of a key, the last by ``applied`` and then by
        ``order`` wins. ``applied`` is a column of the new rows that isn't stored.
        ``mark`` can add columns to the merged rows, which it gets dealt out as
        they are stored, by snapshot date and video or client.

        Only snapshot dates that the new rows touch are rewritten. Their merged
        contents (old rows without a new version, plus the new rows) are staged
        first and then replace those partitions, so keys that exist only in the
        history are never dropped, even inside a touched date.
        """
        new = new_rows.withColumn(SNAPSHOT_DATE, F.to_date("ingested_at"))
        touched = self.same_dates(table, new)
        # Stored rows have no version, which sorts before any.
        rows = new.withColumn(_VERSION, F.struct(applied or F.lit(True))).drop(*[applied] if applied else [])
        if touched is not None:
            rows = touched.unionByName(rows, allowMissingColumns=True)
        merged = last_per_key(self._spread(rows), [SNAPSHOT_DATE, *key], [_VERSION, *order]).drop(_VERSION)
        self._replace_dates(mark(merged) if mark else merged, table, key, stage=touched is not None)

    @staticmethod
    def _spread(rows: DataFrame) -> DataFrame:
        """Deal rows out by date and video or client, so that no task holds a whole day.

        What several clients saw of a video is stored side by side, which keeps files small.
        """
        return deal_out(rows, SNAPSHOT_DATE, "video_id" if "video_id" in rows.columns else "client_name")

    def _replace_dates(self, merged: DataFrame, table: str, key: list[str], stage: bool) -> None:
        """Overwrite exactly the snapshot dates that merged rows cover.

        Rows that were made from the stored table are staged first. Sorted by
        key, the observations of a day lie together, which keeps files and later shuffles small.
        """
        merged = merged.sortWithinPartitions(SNAPSHOT_DATE, *key)
        if stage:
            merged = self._stage(merged, f"silver-{table}")
        self.write_partitions(merged, SNAPSHOT_DATE, "silver", table)

    def merge_silver(self, table: str, rows: DataFrame, key: list[str],
                     pick: Callable[[DataFrame], DataFrame]) -> None:
        """Fold rows into a silver table with an order-independent pick per key.

        ``pick`` reduces rows to one per key (the same rule the batch history
        uses), applied to the stored rows of the touched snapshot dates
        together with the new ones; so any arrival order and any replay end
        in the same table. The rows come to it dealt out as they are stored, by
        snapshot date and video or client: a pick that groups by ``snapshot_date``
        as well needs no exchange of its own.
        """
        new = rows.withColumn(SNAPSHOT_DATE, F.to_date("ingested_at"))
        touched = self.same_dates(table, new)
        merged = new if touched is None else touched.unionByName(new.select(*touched.columns))
        self._replace_dates(pick(self._spread(merged)), table, key, stage=touched is not None)

    def silver(self, table: str) -> DataFrame | None:
        df = self.read("silver", table)
        return None if df is None else df.drop(SNAPSHOT_DATE)

    # gold
    def publish_gold(self, tables: dict[str, DataFrame]) -> dict[str, int]:
        """Write all gold tables to a new version folder, then switch the pointer; rows written per table."""
        version = uuid.uuid4().hex[:16]
        written = {}
        for name, df in tables.items():
            rows = Observation(name)
            df.observe(rows, F.count(F.lit(1)).alias("rows")).write.parquet(
                self.path("gold", version, name), compression=COMPRESSION)
            written[name] = rows.get["rows"]
        write_text(self.spark, self.path("gold", "CURRENT"), version)
        return written

    def load_gold(self) -> dict[str, DataFrame]:
        """The current gold tables; raises :class:`GoldLoadError` when unusable."""
        version = read_text(self.spark, self.path("gold", "CURRENT"))
        found = {}
        if version:
            for name in GOLD_TABLES:
                if self.exists("gold", version, name):
                    found[name] = self.read("gold", version, name)
        missing = [name for name in REQUIRED_GOLD if name not in found]
        if missing:
            raise GoldLoadError("missing gold tables: " + ", ".join(missing))
        if found["mart_channel_snapshot"].isEmpty():
            raise GoldLoadError("mart_channel_snapshot has no rows")
        return found

    # telemetry
    def upsert_runs(self, records: DataFrame) -> DataFrame:
        """Store run records; a run id seen again replaces its earlier record."""
        self.write_partitions(records.coalesce(1), "run_id", "telemetry", "pipeline_runs")  # one row a run
        return self.read("telemetry", "pipeline_runs")

    def add_captures(self, captures: DataFrame) -> DataFrame:
        """Store captures of layer volumes; one at an instant seen again replaces the earlier one."""
        instant = F.coalesce(F.unix_micros("captured_at").cast("string"), F.lit("unknown"))
        self.write_partitions(captures.coalesce(1).withColumn("instant", instant), "instant", "telemetry", "layer_metrics")
        return self.read("telemetry", "layer_metrics")

    def append_calls(self, calls: DataFrame, key: list[str]) -> None:
        """Append call log rows not stored yet; replays add nothing."""
        current = self.read("telemetry", "api_calls")
        if current is None:
            fresh = calls
        else:
            # Only the stored partitions of the runs at hand can hold these calls.
            runs = calls.select("run_id").distinct()
            stored = current.join(runs, "run_id", "left_semi").select(*key)
            fresh = calls.join(stored, key, "left_anti")
        self.write_partitions(fresh, "run_id", "telemetry", "api_calls", mode="append")
