"""The history and star schema built from landed snapshots, layer by layer.

:class:`Warehouse` holds the DataFrames of every layer, built on first use,
so a query touches only the layers it needs. Layers that many later steps
read (the canonical histories, the ranked channel facts, the current
ranking) are written once as staged tables; the rest stay lazy plans.
"""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.functions import parse_instant
from tubelens.operators import canonical, gold, serving, silver
from tubelens.session import materialize
from tubelens.sources.tables import read_optional


class Warehouse:
    """Silver, canonical and gold layers over two landed snapshot tables."""

    def __init__(self, channel_snapshots: DataFrame | None, video_snapshots: DataFrame | None,
                 top_n: int = gold.TOP_N, rewrite_clients: bool = True):
        """``rewrite_clients=False`` keeps every channel under each client that
        watched it, instead of moving its whole history to its latest client;
        useful where channels are commonly shared between clients."""
        self.channel_snapshots = channel_snapshots
        self.video_snapshots = video_snapshots
        self.top_n = top_n
        self.rewrite_clients = rewrite_clients

    @classmethod
    def from_dir(cls, spark: SparkSession, data_dir: str, **kwargs) -> Warehouse:
        return cls(read_optional(spark, data_dir, "channel_snapshots"),
                   read_optional(spark, data_dir, "video_snapshots"), **kwargs)

    @classmethod
    def from_silver(cls, silver_channels: DataFrame, silver_videos: DataFrame,
                    **kwargs) -> Warehouse:
        """A warehouse over an already stored silver history (with ``src``)."""
        wh = cls(None, None, **kwargs)
        wh.__dict__["silver_channels"] = silver_channels
        wh.__dict__["silver_videos"] = silver_videos
        return wh

    # silver
    @cached_property
    def silver_channels(self) -> DataFrame:
        return silver.silver_channels_with_src(self.channel_snapshots)

    @cached_property
    def silver_videos(self) -> DataFrame:
        return silver.silver_videos_with_src(self.video_snapshots)

    # one client per channel
    @cached_property
    def latest_channel_client(self) -> DataFrame:
        return canonical.latest_channel_client(self.silver_channels)

    @cached_property
    def canonical_channels(self) -> DataFrame:
        if not self.rewrite_clients:
            return materialize(self.silver_channels, "channel_history")
        return materialize(
            canonical.canonical_channels(self.silver_channels, self.latest_channel_client),
            "canonical_channels")

    @cached_property
    def channel_owners(self) -> DataFrame:
        """Each channel's latest client, read off the staged canonical channel history.

        Every canonical row of a channel carries that client, so this avoids
        recomputing the channel history inside the video job. They are staged, too: from
        the size of that table, one row a channel, Spark can tell when to broadcast it.
        """
        return materialize(self.canonical_channels.select("channel_id", "client_name", "is_owner")
                           .dropDuplicates(["channel_id"]), "channel_owners")

    @cached_property
    def canonical_videos(self) -> DataFrame:
        if not self.rewrite_clients:
            return materialize(self.silver_videos.drop(canonical.CHOSEN), "video_history")
        if self.video_snapshots is not None:
            videos = canonical.canonical_cleaned_videos(silver.clean_videos(self.video_snapshots), self.channel_owners)
        elif canonical.CHOSEN in self.silver_videos.columns:
            return self._under_owners(self.silver_videos)  # as cheap to read as a staged copy
        else:
            videos = self._under_owners(self.silver_videos)
        return materialize(videos, "canonical_videos")

    def _under_owners(self, silver_videos: DataFrame) -> DataFrame:
        """Silver video rows under their channel's client; a stored history has marks of the rows to keep."""
        move = canonical.chosen_videos if canonical.CHOSEN in silver_videos.columns else canonical.canonical_videos
        return move(silver_videos, self.channel_owners)

    # gold
    @cached_property
    def dim_client(self) -> DataFrame:
        return gold.dim_client(self.canonical_channels)

    @cached_property
    def dim_channel(self) -> DataFrame:
        return gold.dim_channel(self.canonical_channels)

    @cached_property
    def dim_video(self) -> DataFrame:
        return gold.dim_video(self.canonical_videos)

    @cached_property
    def channel_facts(self) -> DataFrame:
        return materialize(
            gold.channel_facts(self.canonical_channels, self.dim_client, self.top_n),
            "channel_facts")

    @cached_property
    def fact_channel_stats(self) -> DataFrame:
        return self.channel_facts.select(*gold.FACT_CHANNEL_COLUMNS)

    @cached_property
    def video_facts(self) -> DataFrame:
        return gold.video_facts(self.canonical_videos, self.dim_client)

    @cached_property
    def fact_video_stats(self) -> DataFrame:
        return self.video_facts.select(*gold.FACT_VIDEO_COLUMNS)

    @cached_property
    def mart_channel_growth(self) -> DataFrame:
        return gold.mart_channel_growth(self.fact_channel_stats)

    @cached_property
    def newest(self) -> DataFrame:
        return gold.newest_time(self.fact_channel_stats)

    @cached_property
    def observed_videos(self) -> DataFrame:
        """Which video was seen when, under which channel and client: landed rows without their content."""
        if self.video_snapshots is None:
            return self.silver_videos.select("client_name", "channel_id", "video_id", "ingested_at")
        return self.video_snapshots.select("client_name", "channel_id", "video_id",
                                           parse_instant("ingested_at").alias("ingested_at"))

    def videos_of(self, wanted: DataFrame) -> DataFrame:
        """Canonical video rows of the wanted times or videos alone.

        ``wanted`` has the columns ``ingested_at``, ``video_id`` or both.
        Cleaning and the move to one client both pick rows within one time
        and video, so all other landed rows are dropped before either of them.
        """
        landed = self.silver_videos if self.video_snapshots is None else self.video_snapshots
        same = F.lit(True)
        for name in wanted.columns:
            is_text = name == "ingested_at" and self.video_snapshots is not None
            same = same & (parse_instant(landed[name]) if is_text else landed[name]).eqNullSafe(F.col(f"__{name}"))
        videos = landed.join(wanted.select(*[F.col(c).alias(f"__{c}") for c in wanted.columns]), same, "left_semi")
        if self.video_snapshots is None:
            return self._under_owners(videos) if self.rewrite_clients else videos.drop(canonical.CHOSEN)
        if self.rewrite_clients:
            return canonical.canonical_cleaned_videos(silver.clean_videos(videos), self.channel_owners)
        return silver.silver_videos_with_src(videos)

    def first_seen(self, videos: DataFrame) -> DataFrame:
        """Rows of the video dimension for some ``video_id`` alone, read from the time each was first seen."""
        first = self.observed_videos.join(videos, "video_id", "left_semi").groupBy("video_id").agg(
            F.min(F.struct("ingested_at")).alias("__first"))
        # Staged, so that Spark knows when the few rows can be broadcast instead of moving the history.
        return gold.dim_video(self.videos_of(materialize(first.select("video_id", "__first.ingested_at"), "first-seen")))

    @cached_property
    def newest_video_facts(self) -> DataFrame:
        """Video facts of the newest snapshot alone."""
        # One row holds the newest time, so broadcasting it is safe.
        newest = F.broadcast(self.newest.select(F.col("__t").alias("ingested_at")))
        return gold.video_facts(self.videos_of(newest), self.dim_client)

    def compared_video_facts(self, compare: DataFrame, by: str = "client_id") -> DataFrame:
        """Video facts of each client's compared channels at the newest time that any of them has.

        With another column of ``compare`` as ``by``, say one for saved views,
        each of its values is a selection of its own and stands in ``client_id``.

        The times come from three columns of the history; only rows of
        these times are cleaned. A landed row can lose against another one of the
        same video and time, so a selection may be left without rows at its time. Such
        selections, if there are any, are looked up in the whole history.
        """
        compare = compare.select(*dict.fromkeys([by, "client_id", "channel_id"]))
        names = compare.join(self.dim_client.select("client_id", "client_name"), "client_id")
        observed = self.observed_videos.drop("video_id").where(F.col("ingested_at").isNotNull())
        if self.rewrite_clients:
            observed = observed.drop("client_name").join(names, "channel_id")
        else:
            observed = observed.join(names, ["client_name", "channel_id"])
        newest = materialize(observed.groupBy(by).agg(F.max("ingested_at").alias("ingested_at")), "newest-videos")
        at_times = gold.video_facts(self.videos_of(newest.select("ingested_at").distinct()), self.dim_client)
        selected = at_times.join(compare, ["client_id", "channel_id"]).join(newest, [by, "ingested_at"], "left_semi")
        found = materialize(selected.withColumn("client_id", F.col(by)).select(*gold.FACT_VIDEO_COLUMNS), "compared-videos")
        lost = newest.join(found, newest[by] == found["client_id"], "left_anti").select(by)
        if lost.isEmpty():
            return found
        rest = compare.join(lost, by, "left_semi")
        facts = self.fact_video_stats.join(rest, ["client_id", "channel_id"]).withColumn("client_id", F.col(by))
        return found.unionByName(serving.newest_compared(
            facts.select(*gold.FACT_VIDEO_COLUMNS), rest.select(F.col(by).alias("client_id"), "channel_id")))

    @cached_property
    def mart_channel_snapshot(self) -> DataFrame:
        return gold.mart_channel_snapshot(self.fact_channel_stats, self.dim_channel,
                                          self.newest_video_facts)

    @cached_property
    def snapshot_rows(self) -> DataFrame:
        """The snapshot mart without its position in the whole mart."""
        return gold.snapshot_rows(self.fact_channel_stats, self.dim_channel, self.newest_video_facts)

    def gold_tables(self) -> dict[str, DataFrame]:
        """The seven published gold tables by name."""
        return {
            "dim_client": self.dim_client,
            "dim_channel": self.dim_channel,
            "dim_video": self.dim_video,
            "fact_channel_stats": self.fact_channel_stats,
            "fact_video_stats": self.fact_video_stats,
            "mart_channel_growth": self.mart_channel_growth,
            "mart_channel_snapshot": self.mart_channel_snapshot,
        }


class WarehouseTables(dict):
    """Gold tables of a warehouse by name, each built when it is first asked for.

    Most views need no video history, which is by far the largest part.
    """

    def __init__(self, warehouse: Warehouse):
        super().__init__()
        self.warehouse = warehouse

    def __missing__(self, name: str) -> DataFrame:
        # The serving views number positions within each client themselves.
        return getattr(self.warehouse, "snapshot_rows" if name == "mart_channel_snapshot" else name)


class Dashboard:
    """Serving views over a set of gold tables, for every client at once."""

    def __init__(self, tables: dict[str, DataFrame], warehouse: Warehouse | None = None):
        """With a ``warehouse``, only the videos that a view shows are cleaned and described."""
        self.tables = tables
        self.warehouse = warehouse

    @classmethod
    def from_warehouse(cls, warehouse: Warehouse) -> Dashboard:
        """Serving views straight from a warehouse's plans."""
        return cls(WarehouseTables(warehouse), warehouse)

    @cached_property
    def channel_snapshot(self) -> DataFrame:
        t = self.tables
        return materialize(serving.channel_snapshot(t["mart_channel_snapshot"], t["dim_channel"],
                                                    t["mart_channel_growth"]),
                           "channel_snapshot")

    @cached_property
    def focus_channel(self) -> DataFrame:
        return serving.focus_channel(self.channel_snapshot, self.tables["dim_client"])

    @cached_property
    def comparison_set(self) -> DataFrame:
        return serving.comparison_set(self.channel_snapshot, self.focus_channel)

    @cached_property
    def channel_history(self) -> DataFrame:
        t = self.tables
        return serving.channel_history(t["fact_channel_stats"], t["dim_channel"],
                                       self.comparison_set)

    @cached_property
    def latest_videos(self) -> DataFrame:
        t = self.tables
        if self.warehouse is None:
            return serving.latest_videos(t["fact_video_stats"], t["dim_video"], t["dim_channel"], self.comparison_set)
        return self.describe(self.warehouse.compared_video_facts(materialize(self.comparison_set, "comparison")))

    def describe(self, videos: DataFrame) -> DataFrame:
        """Some of the warehouse's video facts with the attributes of their videos and channels."""
        return serving.describe_videos(videos, self.warehouse.first_seen(videos.select("video_id").distinct()),
                                       self.tables["dim_channel"])

    @cached_property
    def gap_to_leader(self) -> DataFrame:
        return serving.gap_to_leader(self.channel_snapshot)

    @cached_property
    def dashboard_refresh(self) -> DataFrame:
        return serving.dashboard_refresh(self.tables["dim_client"], self.channel_snapshot,
                                         self.focus_channel, self.comparison_set,
                                         self.gap_to_leader)
