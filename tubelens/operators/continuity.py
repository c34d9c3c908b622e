"""Watchlists as clients keep them: renamed clients recognised, shared channels left with everyone.

The star schema gives each channel to one client. The tables here keep a
channel with every client that watches it, and follow a client over changes
of its name by its watchlist instead.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelens.functions import last_per_key
from tubelens.operators.gold import TOP_N, movement, status_top5
from tubelens.session import materialize

DIGEST_DAYS = 7


def _watchlists(rows: DataFrame, best: Callable[[str], Column], at: str, wanted: str) -> DataFrame:
    """Each client's watchlist at the snapshot that ``best`` picks, as (client_name, ``at``, ``wanted``)."""
    times = rows.groupBy("client_name").agg(best("ingested_at").alias("ingested_at"))
    # A list is one client's own channels at one time, a handful of short texts.
    return rows.join(times, ["client_name", "ingested_at"]).groupBy("client_name", F.col("ingested_at").alias(at)).agg(
        F.array_sort(F.collect_set("channel_id")).alias(wanted))


def _successors(ended: DataFrame, begun: DataFrame) -> DataFrame:
    """The watchlist that continues each ended one, as (last_at, was, next_name, renamed_at).

    More than half of n channels must be shared, so any half of the list
    (rounded up) holds at least one of them. Lists are therefore matched by
    the half that fewest new lists hold, which leaves out channels that
    nearly everyone watches; only matches are compared in full.
    """
    entries = begun.select("first_at", "now", "next_name", F.explode("now").alias("channel_id"))
    holders = entries.groupBy("channel_id").agg(F.count(F.lit(1)).alias("holders"))
    # A channel that no new list holds is the rarest of all.
    rated = ended.select("last_at", "was", F.explode("was").alias("channel_id")).join(holders, "channel_id", "left").groupBy(
        "last_at", "was").agg(F.array_sort(F.collect_list(F.struct(F.coalesce("holders", F.lit(0)).alias("holders"), "channel_id"))).alias("rated"))
    half = F.ceil(F.size("rated") / 2).cast("int")
    rare = rated.select("last_at", "was", F.explode(F.slice("rated", F.lit(1), half)).alias("rare")).select(
        "last_at", "was", "rare.channel_id")
    shared = F.size(F.array_intersect("was", "now"))
    found = rare.join(entries, "channel_id").where((F.col("first_at") > F.col("last_at")) & (2 * shared > F.size("was")))
    return found.groupBy("last_at", "was").agg(F.min(F.struct("first_at", (-shared).alias("order"), "next_name")).alias("next")).select(
        "last_at", "was", "next.next_name", F.col("next.first_at").alias("renamed_at"))


def _follow(steps: DataFrame) -> DataFrame:
    """The last name reached from each (client_name, next_name), doubling the distance in every pass.

    A name always begins after the one before it ended, so there are no circles.
    """
    reached = materialize(steps.select("client_name", F.col("next_name").alias("current_name")), "renamed")
    while True:
        onward = reached.select(F.col("client_name").alias("current_name"), F.col("current_name").alias("further"))
        passed = materialize(reached.join(onward, "current_name", "left").select(
            "client_name", F.coalesce("further", "current_name").alias("current_name"),
            F.col("further").isNotNull().alias("moved")), "renamed")
        reached = passed.drop("moved")
        if passed.where("moved").isEmpty():
            return reached


def client_renames(silver_channels: DataFrame) -> DataFrame:
    """The name under which each client continues, and the last of its names.

    A client that is no longer seen became a later one if that one starts
    with more than half of its last watchlist; the earliest such client
    counts, then the one sharing most channels, then the least name. Clients with
    equal watchlists and times are decided once for all of them.
    """
    rows = materialize(silver_channels.where(F.col("ingested_at").isNotNull()).select(
        "client_name", "channel_id", "ingested_at"), "observed")
    last = materialize(_watchlists(rows, F.max, "last_at", "was"), "last-lists")
    first = _watchlists(rows, F.min, "first_at", "now")
    begun = materialize(first.groupBy("first_at", "now").agg(F.min("client_name").alias("next_name")), "first-lists")
    # One row each: most clients live through the whole history and are neither ended nor new.
    newest, oldest = begun.agg(F.max("first_at").alias("newest")), last.agg(F.min("last_at").alias("oldest"))
    ended = last.join(F.broadcast(newest), F.col("last_at") < F.col("newest")).select("last_at", "was").distinct()
    new = begun.join(F.broadcast(oldest), F.col("first_at") > F.col("oldest")).drop("oldest")
    steps = materialize(last.join(_successors(ended, new), ["last_at", "was"]).select("client_name", "next_name", "renamed_at"), "steps")
    return last.select("client_name").join(steps, "client_name", "left").join(_follow(steps), "client_name", "left").select(
        "client_name", "next_name", "renamed_at", F.coalesce("current_name", "client_name").alias("current_name"))


def whole_watchlists(silver_channels: DataFrame, renames: DataFrame, top_n: int = TOP_N) -> DataFrame:
    """Every client's whole watchlist at every snapshot, ranked, with the change since the row before.

    ``silver_channels`` has ``src``. Clients go by their current name; where two
    names of one client have a row of the same channel and time, the greater name's row stays.
    """
    named = silver_channels.where(F.col("ingested_at").isNotNull()).select(
        "client_name", "channel_id", "ingested_at", "is_owner", "subscriber_count", "view_count", "src").join(
        renames.select("client_name", "current_name"), "client_name")
    rows = last_per_key(named, ["current_name", "channel_id", "ingested_at"], ["client_name"])
    order = Window.partitionBy("current_name", "ingested_at").orderBy(
        F.col("subscriber_count").desc_nulls_last(), "src", "channel_id")
    place = F.row_number().over(order).cast("bigint")
    ranked = rows.withColumn("rank", F.when(F.col("subscriber_count").isNotNull(), place)).withColumn(
        "is_top5", F.col("rank") <= top_n)
    before = Window.partitionBy("current_name", "channel_id").orderBy("ingested_at")
    compared = ranked.select("*", *[F.lag(c).over(before).alias(name) for c, name in (
        ("subscriber_count", "prev_subscribers"), ("view_count", "prev_views"), ("rank", "prev_rank"), ("is_top5", "was_top5"))])
    return compared.select(
        F.col("current_name").alias("client_name"), "channel_id", "ingested_at", "is_owner", "subscriber_count", "view_count",
        "rank", "is_top5", (F.col("subscriber_count") - F.col("prev_subscribers")).alias("delta_subscribers"),
        (F.col("view_count") - F.col("prev_views")).alias("delta_views"),
        (F.col("prev_rank") - F.col("rank")).alias("rank_delta"), movement().alias("movement"), status_top5().alias("status_top5"))


def week_of_channels(watchlists: DataFrame, days: int = DIGEST_DAYS) -> DataFrame:
    """Channels of each client's newest snapshot, with their rank and what they gained over the last days.

    A channel is compared with its newest row from before those days, else with its earliest one.
    """
    newest = watchlists.groupBy("client_name").agg(F.max("ingested_at").alias("snapshot_at"))
    figures = F.struct("ingested_at", "rank", "subscriber_count", "is_owner")
    since = F.col("snapshot_at") - F.expr(f"INTERVAL {days} DAYS")
    weeks = watchlists.join(newest, "client_name").groupBy("client_name", "snapshot_at", "channel_id").agg(
        F.max(F.when(F.col("ingested_at") == F.col("snapshot_at"), figures)).alias("now"),
        F.coalesce(F.max(F.when(F.col("ingested_at") <= since, figures)), F.min(figures)).alias("start"))
    return weeks.where("now IS NOT NULL").select(
        "client_name", "snapshot_at", "channel_id", F.coalesce("now.is_owner", F.lit(False)).alias("is_owner"),
        F.col("now.rank").alias("rank"), F.col("start.rank").alias("start_rank"),
        (F.col("now.subscriber_count") - F.col("start.subscriber_count")).alias("gain"))


def client_digest(week: DataFrame, videos: DataFrame, days: int = DIGEST_DAYS) -> DataFrame:
    """Each client's week: its own channel, the watched channel that grew most, and the best new video.

    ``week`` is :func:`week_of_channels`; ``videos`` are silver video rows, of
    which those at the clients' newest snapshots count, whoever's they are.
    """
    own = F.struct((~F.col("is_owner")).alias("other"), F.col("rank").isNull().alias("unranked"), "rank", "channel_id", "start_rank", "gain")
    best = F.when(F.col("gain").isNotNull(), F.struct((-F.col("gain")).alias("order"), "channel_id", "gain"))
    channels = week.groupBy("client_name", "snapshot_at").agg(F.min(own).alias("own"), F.min(best).alias("fastest"))
    published = F.col("video_published_at")
    # Clients share channels: a channel's new videos are listed once before they go to each client.
    new = videos.where((published <= F.col("ingested_at")) & (published > F.col("ingested_at") - F.expr(f"INTERVAL {days} DAYS"))).groupBy(
        "channel_id", F.col("ingested_at").alias("snapshot_at"), "video_id").agg(F.max("view_count").alias("views"))
    top = F.when(F.col("views").isNotNull(), F.struct((-F.col("views")).alias("order"), "video_id", "views"))
    seen = week.select("client_name", "snapshot_at", "channel_id").join(new, ["channel_id", "snapshot_at"]).groupBy("client_name").agg(
        F.count_distinct("video_id").alias("new_videos"), F.min(top).alias("top"))
    return channels.join(seen, "client_name", "left").select(
        "client_name", "snapshot_at", "own.channel_id", "own.rank", "own.start_rank", "own.gain",
        F.col("fastest.channel_id").alias("fastest_channel_id"), F.col("fastest.gain").alias("fastest_gain"),
        F.coalesce("new_videos", F.lit(0)).cast("bigint").alias("new_videos"),
        F.col("top.video_id").alias("top_video_id"), F.col("top.views").alias("top_views"))
