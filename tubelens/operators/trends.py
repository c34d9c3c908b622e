"""Trends over the whole history: growth per day and per observation, arrivals,
tenure in the top five, watchlist membership, missed snapshots and a
subscriber projection.

Every window here is partitioned by one channel or one video (optionally
within a client), so its size is bounded by that entity's history.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelens.functions import first_per_key, last_per_key
from tubelens.operators.gold import engagement_rate, video_metric_sums, videos_per_week

MICROS_PER_HOUR = 3_600_000_000.0
MICROS_PER_DAY = 86_400_000_000.0

# Subscriber count at which a channel can join the partner programme, and
# the projection horizon in days.
MONETIZATION_THRESHOLD = 1000
PROJECTION_DAYS = 30


def _hours_between(start: F.Column, end: F.Column) -> F.Column:
    return (F.unix_micros(end) - F.unix_micros(start)).cast("double") / F.lit(MICROS_PER_HOUR)


def engagement_history(video_fact: DataFrame) -> DataFrame:
    """Engagement and cadence of every channel at every snapshot with videos."""
    sums = video_metric_sums(video_fact, ["client_id", "channel_id", "ingested_at"])
    return sums.select("client_id", "channel_id", "ingested_at",
                       F.col("__n").alias("video_rows"),
                       engagement_rate().alias("engagement_rate"),
                       videos_per_week().alias("videos_per_week"))


def daily_channel_growth(fact_channel: DataFrame) -> DataFrame:
    """Growth per UTC day from each channel's last observation of the day."""
    daily = last_per_key(
        fact_channel.select("client_id", "channel_id", "ingested_at", "subscriber_count",
                            "view_count", F.to_date("ingested_at").alias("day")),
        ["client_id", "channel_id", "day"], ["ingested_at"])
    w = Window.partitionBy("client_id", "channel_id").orderBy("day")
    return daily.select(
        "client_id", "channel_id", "day", "subscriber_count", "view_count",
        (F.col("subscriber_count") - F.lag("subscriber_count").over(w)).alias("delta_subscribers"),
        (F.col("view_count") - F.lag("view_count").over(w)).alias("delta_views"),
        F.datediff("day", F.lag("day").over(w)).cast("bigint").alias("days_since"))


def video_view_growth(video_fact: DataFrame) -> DataFrame:
    """Views gained since each video's closest earlier observation and the hourly rate.

    A video can be observed more than once at one instant, under several
    channels; all of these follow the same earlier observation.
    """
    earlier = (Window.partitionBy("client_id", "video_id").orderBy(F.unix_micros("ingested_at"))
               .rangeBetween(Window.unboundedPreceding, -1))
    last = F.max(F.struct("ingested_at", "view_count")).over(earlier)
    lagged = video_fact.withColumn("__last", last).select(
        "client_id", "channel_id", "video_id", "ingested_at", F.col("__last.ingested_at").alias("prev_at"),
        "view_count", F.col("__last.view_count").alias("prev_views"))
    delta = F.col("view_count") - F.col("prev_views")
    hours = _hours_between(F.col("prev_at"), F.col("ingested_at"))
    return lagged.where(F.col("prev_at").isNotNull()).select(
        "client_id", "channel_id", "video_id", "ingested_at", "prev_at", "view_count",
        "prev_views", delta.alias("delta_views"),
        (delta.cast("double") / hours).alias("views_per_hour"))


def new_video_arrivals(canonical_videos: DataFrame) -> DataFrame:
    """First appearance of each video in each client's history."""
    slim = canonical_videos.select("client_name", "video_id", "ingested_at", "src", "channel_id",
                                   "video_published_at", "view_count")
    first = first_per_key(slim.where(F.col("ingested_at").isNotNull()),
                          ["client_name", "video_id"], ["ingested_at", "src"])
    return first.select(
        "client_name", "video_id", "channel_id", F.col("ingested_at").alias("first_seen_at"),
        "video_published_at", F.col("view_count").alias("first_views"),
        _hours_between(F.col("video_published_at"), F.col("ingested_at")).alias("hours_to_detect"))


def top5_tenure(fact_channel: DataFrame) -> DataFrame:
    """How often and how long each channel stayed in its watchlist's top five.

    Consecutive top-five rows form islands: the difference between a row's
    number among all of the channel's rows and its number among rows with
    the same flag is constant within an island.
    """
    keys = ["client_id", "channel_id"]
    flagged = fact_channel.select(*keys, "ingested_at",
                                  F.coalesce("is_top5", F.lit(False)).alias("__in"))
    by_time = Window.partitionBy(*keys).orderBy("ingested_at")
    by_flag = Window.partitionBy(*keys, "__in").orderBy("ingested_at")
    islands = flagged.withColumn(
        "__island", F.row_number().over(by_time) - F.row_number().over(by_flag))
    runs = islands.where("__in").groupBy(*keys, "__island").agg(F.count(F.lit(1)).alias("__len")) \
        .groupBy(*keys).agg(F.max("__len").alias("__longest"))
    totals = flagged.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("observations"),
        F.count_if("__in").alias("top5_count"),
        F.min(F.when(F.col("__in"), F.col("ingested_at"))).alias("first_top5_at"),
        F.max(F.when(F.col("__in"), F.col("ingested_at"))).alias("last_top5_at"))
    return totals.join(runs, keys, "left").select(
        *keys, "observations", "top5_count",
        F.coalesce("__longest", F.lit(0)).cast("bigint").alias("longest_run"),
        "first_top5_at", "last_top5_at")


def channel_rank_history(fact_channel: DataFrame) -> DataFrame:
    """Each channel's ranks in time order, and when it first led its watchlist.

    A channel belongs to one client, so a list is as long as the number of
    snapshots that saw the channel.
    """
    steps = F.sort_array(F.collect_list(F.struct("ingested_at", "rank")))
    return fact_channel.groupBy("client_id", "channel_id").agg(
        steps.alias("__s"), F.min(F.when(F.col("rank") == 1, F.col("ingested_at"))).alias("first_rank1_at")).select(
        "client_id", "channel_id", F.col("__s.ingested_at").alias("times"), F.col("__s.rank").alias("ranks"),
        "first_rank1_at")


def subscriber_gain_frequency(growth: DataFrame) -> DataFrame:
    """How often each channel gains subscribers, and its longest time without a gain.

    Each gain starts a new stretch; the observations without a gain that
    follow it are the stretch's stall.
    """
    keys = ["client_id", "channel_id"]
    gained = F.col("delta_subscribers") > 0
    by_time = Window.partitionBy(*keys).orderBy("ingested_at")
    steps = growth.where(F.col("delta_subscribers").isNotNull() & F.col("ingested_at").isNotNull()) \
        .withColumn("__stretch", F.count_if(gained).over(by_time))
    stretches = steps.groupBy(*keys, "__stretch").agg(
        F.count_if(gained).alias("gains"), F.count_if(F.col("delta_subscribers") < 0).alias("losses"),
        F.count_if(F.col("delta_subscribers") == 0).alias("unchanged"),
        F.max(F.when(gained, F.col("ingested_at"))).alias("last_gain_at"))
    totals = stretches.groupBy(*keys).agg(
        F.sum("gains").alias("gains"), F.sum("losses").alias("losses"), F.sum("unchanged").alias("unchanged"),
        F.max("last_gain_at").alias("last_gain_at"),
        F.max(F.col("losses") + F.col("unchanged")).alias("longest_stall"))
    changes = F.col("gains") + F.col("losses") + F.col("unchanged")
    return totals.select(*keys, changes.alias("changes"), "gains", "losses", "unchanged",
                         (F.col("gains") / changes).alias("gain_share"), "last_gain_at", "longest_stall")


def client_activity_summary(silver_channels: DataFrame, silver_videos: DataFrame) -> DataFrame:
    """Channels and videos seen and views gained per client and UTC day.

    Shared channels count for every client that watches them.
    """
    keys = ["client_name", "day"]
    day = F.to_date("ingested_at").alias("day")
    none = F.lit(0).cast("bigint")
    channels = silver_channels.where(F.col("ingested_at").isNotNull()).select("client_name", day, "channel_id") \
        .groupBy(*keys).agg(F.count_distinct("channel_id").alias("channels"), none.alias("videos"),
                            none.alias("new_views"))
    # Lag over all of a video's rows, but only those with a count take part.
    known = F.col("view_count").isNotNull()
    w = Window.partitionBy("client_name", "video_id", known).orderBy("ingested_at")
    gain = F.when(known, F.col("view_count") - F.lag("view_count").over(w))
    videos = silver_videos.where(F.col("ingested_at").isNotNull()).select("client_name", day, "video_id",
                                                                         gain.alias("__gain")) \
        .groupBy(*keys).agg(none.alias("channels"), F.count_distinct("video_id").alias("videos"),
                            F.coalesce(F.sum("__gain"), none).alias("new_views"))
    return channels.unionByName(videos).groupBy(*keys).agg(
        *[F.sum(c).alias(c) for c in ("channels", "videos", "new_views")])


def membership_spans(silver_channels: DataFrame) -> DataFrame:
    """When each channel joined and left each client's watchlist."""
    rows = silver_channels.where(F.col("ingested_at").isNotNull())
    spans = rows.groupBy("client_name", "channel_id").agg(
        F.min("ingested_at").alias("first_seen_at"), F.max("ingested_at").alias("last_seen_at"),
        F.count_distinct("ingested_at").alias("snapshots"))
    newest = rows.groupBy("client_name").agg(F.max("ingested_at").alias("__client_last"))
    return spans.join(newest, "client_name", "inner").select(
        "client_name", "channel_id", "first_seen_at", "last_seen_at", "snapshots",
        (F.col("last_seen_at") == F.col("__client_last")).alias("still_watched"))


def snapshot_gaps(silver_channels: DataFrame) -> DataFrame:
    """Client snapshots a channel missed between its first and last observation.

    The client's snapshots are numbered in time order; a channel whose
    consecutive observations are k numbers apart missed the k - 1 snapshots
    in between, which are generated directly rather than by pairing every
    channel with every snapshot.
    """
    rows = silver_channels.where(F.col("ingested_at").isNotNull()) \
        .select("client_name", "channel_id", "ingested_at")
    times = rows.select("client_name", "ingested_at").distinct()
    numbered = times.withColumn(
        "__i", F.row_number().over(Window.partitionBy("client_name").orderBy("ingested_at")))
    seen = rows.join(numbered, ["client_name", "ingested_at"], "inner")
    w = Window.partitionBy("client_name", "channel_id").orderBy("__i")
    steps = seen.withColumn("__prev", F.lag("__i").over(w)) \
        .where(F.col("__i") - F.col("__prev") > 1)
    missing = steps.select("client_name", "channel_id",
                           F.explode(F.sequence(F.col("__prev") + 1, F.col("__i") - 1)).alias("__i"))
    return missing.join(numbered, ["client_name", "__i"], "inner") \
        .select("client_name", "channel_id", F.col("ingested_at").alias("missing_at"))


def monetization_projection(silver_channels: DataFrame,
                            threshold: int = MONETIZATION_THRESHOLD,
                            horizon_days: int = PROJECTION_DAYS) -> DataFrame:
    """Least-squares subscriber trend per channel, projected ``horizon_days`` ahead.

    Points are the channel's distinct snapshots with a subscriber count (the
    largest when clients disagree); channels with fewer than three points
    give no row.
    """
    points = silver_channels.where(F.col("subscriber_count").isNotNull() &
                                   F.col("ingested_at").isNotNull()) \
        .groupBy("channel_id", "ingested_at").agg(F.max("subscriber_count").alias("__y"))
    first = Window.partitionBy("channel_id")
    timed = points.withColumn(
        "__t", (F.unix_micros("ingested_at") - F.min(F.unix_micros("ingested_at")).over(first))
        .cast("double") / F.lit(MICROS_PER_DAY))
    fit = timed.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("points"),
        F.max_by("__y", "__t").alias("latest_subscribers"),
        F.max("__t").alias("__t_last"),
        F.regr_slope("__y", "__t").alias("slope_per_day"),
        F.regr_intercept("__y", "__t").alias("__a")).where(F.col("points") >= 3)
    a, b, t_last = F.col("__a"), F.col("slope_per_day"), F.col("__t_last")
    days = (F.when(F.col("latest_subscribers") >= threshold, F.lit(0.0))
            .when(b > 0, (F.lit(float(threshold)) - a - b * t_last) / b))
    return fit.select("channel_id", "points", "latest_subscribers", "slope_per_day",
                      (a + b * (t_last + F.lit(float(horizon_days)))).alias("projected_subscribers"),
                      days.alias("days_to_threshold"))
