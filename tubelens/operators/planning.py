"""Reports that help to plan: the largest channels, a model for each client, and the next run's requests."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelens.functions import global_position, handle_slug, last_per_key
from tubelens.session import materialize

# Requests for a channel, its playlist and its videos, by how many videos it has.
CALLS_WITHOUT_VIDEOS, CALLS_FOR_ONE_PAGE, CALLS_FOR_TWO_PAGES = 2, 3, 5
PAGE_VIDEOS = 50
RUN_OF_PLACES = 10_000


def place_within(df: DataFrame, groups: Sequence[str], order: Sequence[Column], name: str) -> DataFrame:
    """Number the rows of every group from 1 in a total order, however large a group is.

    A window would bring a whole group into one task; here all rows are
    placed in one order led by the groups, less where their group begins.
    """
    placed = materialize(global_position(df, [*[F.col(g).asc() for g in groups], *order], "__at"), "placed")
    begins = placed.groupBy(*[F.col(g).alias(f"__{g}") for g in groups]).agg(F.min("__at").alias("__begin"))
    same = F.lit(True)
    for g in groups:
        same = same & F.col(g).eqNullSafe(F.col(f"__{g}"))
    return placed.join(begins, same).select(*df.columns, (F.col("__at") - F.col("__begin") + 1).alias(name))


def largest_channels(fact_channel: DataFrame, dims_channel: DataFrame) -> DataFrame:
    """All channels by size on every day, overall and within their country.

    A channel's day is its newest row of that UTC day with a subscriber count.
    """
    counted = fact_channel.where(F.col("ingested_at").isNotNull() & F.col("subscriber_count").isNotNull()).select(
        F.to_date("ingested_at").alias("day"), "channel_id", "ingested_at", "subscriber_count", "view_count", "video_count")
    days = last_per_key(counted, ["day", "channel_id"], ["ingested_at"]).drop("ingested_at").join(
        dims_channel.select("channel_id", "channel_title", "channel_country"), "channel_id", "left")
    order = [F.col("subscriber_count").desc(), F.col("view_count").desc_nulls_last(), F.col("channel_id").asc()]
    placed = place_within(place_within(days, ["day"], order, "place"), ["day", "channel_country"], order, "country_place")
    before = Window.partitionBy("channel_id").orderBy("day")
    return placed.select(
        "day", "channel_id", "channel_title", "channel_country", "place", "country_place", F.lag("place").over(before).alias("prev_place"),
        "subscriber_count", (F.col("subscriber_count") - F.lag("subscriber_count").over(before)).alias("subscribers_gained"),
        "view_count", "video_count")


def model_channels(snapshot: DataFrame, focus: DataFrame) -> DataFrame:
    """Each client's own channel and the best-ranked other one, as rows with a ``role``."""
    own = focus.select("client_id", F.col("channel_id").alias("own_id"))
    rows = snapshot.join(own, "client_id").select(
        "client_id", F.when(F.col("channel_id") == F.col("own_id"), "own").otherwise("model").alias("role"), "rank", "channel_id",
        "subscriber_count", "engagement_rate", "videos_per_week").where("role = 'own' OR rank IS NOT NULL")
    best = F.min(F.struct("rank", "channel_id", "subscriber_count", "engagement_rate", "videos_per_week")).alias("best")
    return rows.groupBy("client_id", "role").agg(best).select("client_id", "role", "best.*").drop("rank")


def channel_playbook(channels: DataFrame, video_fact: DataFrame, dims_video: DataFrame) -> DataFrame:
    """How the channels of :func:`model_channels` publish, from video facts of the newest snapshot.

    Length and views are medians; weekday (1 is Monday) and hour are the most frequent ones in UTC.
    """
    wanted = video_fact.join(channels.select("client_id", "channel_id", "role"), ["client_id", "channel_id"]).select(
        "client_id", "role", "video_id", "view_count").join(
        dims_video.select("video_id", "video_published_at", "video_duration_seconds"), "video_id", "left")
    published = F.col("video_published_at")
    # A group is what one channel shows at one snapshot, at most a few pages of videos.
    habits = wanted.groupBy("client_id", "role").agg(
        F.count(F.lit(1)).alias("videos"), F.median("video_duration_seconds").alias("median_seconds"),
        F.median("view_count").alias("median_views"),
        F.mode(F.weekday(published) + 1, True).cast("bigint").alias("top_weekday"),
        F.mode(F.hour(published), True).cast("bigint").alias("top_hour"))
    return channels.join(habits, ["client_id", "role"], "left").select(
        "client_id", "role", "channel_id", "subscriber_count", "engagement_rate", "videos_per_week",
        F.coalesce("videos", F.lit(0)).cast("bigint").alias("videos"), "median_seconds", "median_views", "top_weekday", "top_hour")


def requested_channels(watchlists: DataFrame) -> DataFrame:
    """Which clients, by which listed handle, wait for the answer about each channel slug."""
    listed = watchlists.select(F.col("cliente").alias("client_name"), F.explode("canais").alias("channel_handle"))
    return listed.select(handle_slug("channel_handle").alias("slug"), "client_name", "channel_handle").where("slug != ''")


def running_total(df: DataFrame, value: str, position: str, name: str) -> DataFrame:
    """Sum ``value`` over all rows up to each position, in runs of neighbouring positions.

    Only one sum per run meets in a single task.
    """
    runs = df.withColumn("__run", F.floor(F.col(position) / RUN_OF_PLACES))
    sums = runs.groupBy("__run").agg(F.sum(value).alias("__sum"))
    earlier = Window.orderBy("__run").rowsBetween(Window.unboundedPreceding, -1)
    before = sums.select("__run", F.coalesce(F.sum("__sum").over(earlier), F.lit(0)).alias("__before"))
    inside = Window.partitionBy("__run").orderBy(position).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return runs.join(before, "__run").withColumn(name, F.col("__before") + F.sum(value).over(inside)).drop("__run", "__before")


def collection_plan(requested: DataFrame, silver_channels: DataFrame) -> DataFrame:
    """The next run's requests with every channel asked for once, most watched first.

    ``requested`` is :func:`requested_channels`. A channel's number of
    videos is the newest known one; an unknown number is planned as many.
    """
    asked = requested.groupBy("slug", "client_name").agg(F.count(F.lit(1)).alias("listings")).groupBy("slug").agg(
        F.count("client_name").alias("watchers"), F.sum("listings").alias("listings"))
    known = silver_channels.where(F.col("video_count").isNotNull()).groupBy(handle_slug("channel_handle").alias("slug")).agg(
        F.max(F.struct("ingested_at", "video_count")).alias("newest")).select("slug", "newest.video_count")
    videos = F.col("video_count")
    calls = F.when(videos.isNull() | (videos > PAGE_VIDEOS), CALLS_FOR_TWO_PAGES).when(videos >= 1, CALLS_FOR_ONE_PAGE).otherwise(
        CALLS_WITHOUT_VIDEOS).cast("bigint")
    costs = asked.join(known, "slug", "left").withColumn("calls", calls).withColumn(
        "saved_calls", F.col("calls") * (F.col("listings") - 1))
    placed = materialize(global_position(costs, [F.col("watchers").desc(), F.col("slug").asc()], "place"), "plan")
    return running_total(placed, "calls", "place", "calls_so_far").select(
        "slug", "watchers", "listings", "video_count", "calls", "saved_calls", "place", "calls_so_far")
