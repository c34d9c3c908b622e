"""Gold layer: dimensions, facts and marts over the canonical history.

Inputs are the canonical channel and video histories (with ``src``). Ranks
are windows partitioned by (client, snapshot), growth by (client, channel):
both are bounded by a watchlist's size or one channel's history, never by
the table. The only whole-table orders (client numbering and mart
positions) use :func:`tubelens.functions.global_position`.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelens.functions import first_per_key, global_position, round_ratio_half_even

TOP_N = 5

DIM_CLIENT_COLUMNS = ["client_id", "client_name", "owner_handle"]
DIM_CHANNEL_COLUMNS = ["channel_id", "channel_handle", "channel_title", "channel_country",
                       "channel_published_at"]
DIM_VIDEO_COLUMNS = ["video_id", "channel_id", "video_title", "video_published_at",
                     "video_duration", "video_duration_seconds", "video_definition"]
FACT_CHANNEL_COLUMNS = ["client_id", "channel_id", "ingested_at", "subscriber_count",
                        "view_count", "video_count", "rank", "is_top5", "is_owner"]
FACT_VIDEO_COLUMNS = ["client_id", "channel_id", "video_id", "ingested_at", "view_count",
                      "like_count", "favorite_count", "comment_count"]
GROWTH_COLUMNS = ["client_id", "channel_id", "ingested_at", "subscriber_count",
                  "delta_subscribers", "view_count", "delta_views", "rank", "prev_rank",
                  "rank_delta", "movement", "is_top5", "was_top5", "status_top5"]
SNAPSHOT_MART_COLUMNS = ["client_id", "channel_id", "channel_title", "ingested_at", "rank",
                         "is_top5", "is_owner", "subscriber_count", "view_count", "video_count",
                         "engagement_rate", "videos_per_week", "position"]

ORDER = ["ingested_at", "src"]


def dim_client(canonical_channels: DataFrame) -> DataFrame:
    """Clients numbered from 1 by binary name order, with the first owned handle.

    Adding a client can renumber the others; ids are never stored in silver.
    """
    owned = F.when(F.col("is_owner"), F.struct("ingested_at", "src", "channel_handle"))
    clients = canonical_channels.groupBy("client_name").agg(F.min(owned).alias("__own")) \
        .select("client_name", F.col("__own.channel_handle").alias("owner_handle"))
    numbered = global_position(clients, [F.col("client_name").asc()], name="client_id")
    return numbered.select(*DIM_CLIENT_COLUMNS)


def dim_channel(canonical_channels: DataFrame) -> DataFrame:
    """Each channel described by its first row in (ingested_at, src) order."""
    slim = canonical_channels.select(*DIM_CHANNEL_COLUMNS, *ORDER)
    return first_per_key(slim, ["channel_id"], ORDER).select(*DIM_CHANNEL_COLUMNS)


def dim_video(canonical_videos: DataFrame) -> DataFrame:
    """Each video described by its first row in (ingested_at, src) order."""
    slim = canonical_videos.select(*DIM_VIDEO_COLUMNS, *ORDER)
    return first_per_key(slim, ["video_id"], ORDER).select(*DIM_VIDEO_COLUMNS)


def _client_ids(dim: DataFrame) -> DataFrame:
    return dim.select("client_name", "client_id")


def channel_facts(canonical_channels: DataFrame, dims_client: DataFrame,
                  top_n: int = TOP_N) -> DataFrame:
    """Ranked channel facts, with ``client_name`` kept for later joins.

    Channels with a subscriber count rank 1..n within (client, snapshot) by
    count descending, ties by source name, no shared ranks; a null count
    gives a null rank and a null top flag.
    """
    facts = canonical_channels.join(_client_ids(dims_client), "client_name", "inner")
    w = Window.partitionBy("client_id", "ingested_at").orderBy(
        F.col("subscriber_count").desc_nulls_last(), F.col("src").asc(), F.col("channel_id").asc())
    ranked = facts.withColumn("__rn", F.row_number().over(w).cast("bigint"))
    rank = F.when(F.col("subscriber_count").isNotNull(), F.col("__rn"))
    return ranked.withColumn("rank", rank) \
        .withColumn("is_top5", F.col("rank") <= F.lit(top_n)).drop("__rn")


def fact_channel_stats(canonical_channels: DataFrame, dims_client: DataFrame,
                       top_n: int = TOP_N) -> DataFrame:
    return channel_facts(canonical_channels, dims_client, top_n).select(*FACT_CHANNEL_COLUMNS)


def video_facts(canonical_videos: DataFrame, dims_client: DataFrame) -> DataFrame:
    """Video facts with the client's id (null for a client without channel rows).

    Keeps ``video_published_at`` of each row for the cadence metrics.
    """
    return canonical_videos.join(_client_ids(dims_client), "client_name", "left")


def fact_video_stats(canonical_videos: DataFrame, dims_client: DataFrame) -> DataFrame:
    return video_facts(canonical_videos, dims_client).select(*FACT_VIDEO_COLUMNS)


def movement(rank: str = "rank", prev_rank: str = "prev_rank") -> F.Column:
    """Rank movement label: novo, subiu (up), desceu (down) or estavel (same)."""
    r, p = F.col(rank), F.col(prev_rank)
    return (F.when(p.isNull(), F.lit("novo"))
            .when(r.isNull(), F.lit(None).cast("string"))
            .when(r < p, F.lit("subiu"))
            .when(r > p, F.lit("desceu"))
            .otherwise(F.lit("estavel")))


def status_top5(is_top5: str = "is_top5", was_top5: str = "was_top5") -> F.Column:
    """Top-five transition label: novo, entrou (in), saiu (out), permaneceu, fora."""
    now, before = F.col(is_top5), F.col(was_top5)
    return (F.when(before.isNull(), F.lit("novo"))
            .when(now.isNull(), F.lit(None).cast("string"))
            .when(now & ~before, F.lit("entrou"))
            .when(~now & before, F.lit("saiu"))
            .when(now & before, F.lit("permaneceu"))
            .otherwise(F.lit("fora")))


def mart_channel_growth(fact_channel: DataFrame) -> DataFrame:
    """Change since each channel's previous observation, with labels.

    Missed snapshots are skipped: the previous row is the previous one the
    channel has, whatever time passed.
    """
    w = Window.partitionBy("client_id", "channel_id").orderBy("ingested_at")
    prev = fact_channel.select(
        *FACT_CHANNEL_COLUMNS,
        F.lag("subscriber_count").over(w).alias("__prev_subs"),
        F.lag("view_count").over(w).alias("__prev_views"),
        F.lag("rank").over(w).alias("prev_rank"),
        F.lag("is_top5").over(w).alias("was_top5"))
    return prev.select(
        "client_id", "channel_id", "ingested_at", "subscriber_count",
        (F.col("subscriber_count") - F.col("__prev_subs")).alias("delta_subscribers"),
        "view_count",
        (F.col("view_count") - F.col("__prev_views")).alias("delta_views"),
        "rank", "prev_rank",
        (F.col("prev_rank") - F.col("rank")).alias("rank_delta"),
        movement().alias("movement"),
        "is_top5", "was_top5",
        status_top5().alias("status_top5"))


def top5_transitions(growth: DataFrame, dims_client: DataFrame) -> DataFrame:
    """Mart rows where a channel entered or left its watchlist's top five."""
    moves = growth.where(F.col("status_top5").isin("entrou", "saiu"))
    return moves.join(dims_client.select("client_id", "client_name"), "client_id", "inner") \
        .select("client_name", "channel_id", "ingested_at", "status_top5", "rank", "prev_rank",
                "subscriber_count", "delta_subscribers")


def newest_time(fact_channel: DataFrame) -> DataFrame:
    """One row: the greatest ingested_at of the whole channel fact (``T``)."""
    return fact_channel.agg(F.max("ingested_at").alias("__t"))


def at_newest(df: DataFrame, newest: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ingested_at equals the one-row ``newest`` time."""
    # The right side is a single aggregate row, so broadcasting it is safe.
    return df.join(F.broadcast(newest), df["ingested_at"] == F.col("__t"), "left_semi")


def latest_snapshot(fact_channel: DataFrame) -> DataFrame:
    """Channel facts at the newest snapshot of the whole history."""
    return at_newest(fact_channel, newest_time(fact_channel)).select(*FACT_CHANNEL_COLUMNS)


def engagement_rate(likes: str = "__likes", comments: str = "__comments",
                    views: str = "__views") -> F.Column:
    """(likes + comments) / views to 5 decimals, halves to even; 0.0 without views."""
    return F.when(F.col(views) == 0, F.lit(0.0)).otherwise(
        round_ratio_half_even(F.col(likes) + F.col(comments), F.col(views), 5))


def videos_per_week(count: str = "__n", days: str = "__days") -> F.Column:
    """count / max(days / 7, 1) to 2 decimals, halves to even: 7n / max(days, 7)."""
    return round_ratio_half_even(F.lit(7) * F.col(count), F.greatest(F.col(days), F.lit(7)), 2)


def video_metric_sums(videos: DataFrame, keys: list[str]) -> DataFrame:
    """Per-group sums and publication span behind engagement and cadence.

    Sums skip nulls and are 0 when all are null. The span counts whole
    elapsed days between the earliest and latest publication, 0 with fewer
    than two dated videos.
    """
    return videos.groupBy(*keys).agg(
        F.coalesce(F.sum("like_count"), F.lit(0)).alias("__likes"),
        F.coalesce(F.sum("comment_count"), F.lit(0)).alias("__comments"),
        F.coalesce(F.sum("view_count"), F.lit(0)).alias("__views"),
        F.count(F.lit(1)).alias("__n"),
        F.min("video_published_at").alias("__first"),
        F.max("video_published_at").alias("__last"),
    ).withColumn("__days", F.coalesce(
        F.timestamp_diff("DAY", F.col("__first"), F.col("__last")), F.lit(0)))


def newest_video_metrics(video_fact: DataFrame, newest: DataFrame) -> DataFrame:
    """Engagement and cadence per (client, channel) over videos at the newest snapshot."""
    sums = video_metric_sums(at_newest(video_fact, newest), ["client_id", "channel_id"])
    return sums.select("client_id", "channel_id",
                       engagement_rate().alias("engagement_rate"),
                       videos_per_week().alias("videos_per_week"))


def channel_engagement(video_fact: DataFrame, newest: DataFrame) -> DataFrame:
    return newest_video_metrics(video_fact, newest).select("client_id", "channel_id",
                                                           "engagement_rate")


def posting_cadence(video_fact: DataFrame, newest: DataFrame) -> DataFrame:
    return newest_video_metrics(video_fact, newest).select("client_id", "channel_id",
                                                           "videos_per_week")


def snapshot_rows(fact_channel: DataFrame, dims_channel: DataFrame,
                  video_fact: DataFrame) -> DataFrame:
    """Rows of the snapshot mart without their global position."""
    newest = newest_time(fact_channel)
    latest = at_newest(fact_channel, newest).select(*FACT_CHANNEL_COLUMNS)
    metrics = newest_video_metrics(video_fact, newest)
    mart = latest.join(dims_channel.select("channel_id", "channel_title"), "channel_id", "left") \
        .join(metrics, ["client_id", "channel_id"], "left")
    return mart.select(*SNAPSHOT_MART_COLUMNS[:-1])


def mart_channel_snapshot(fact_channel: DataFrame, dims_channel: DataFrame,
                          video_fact: DataFrame) -> DataFrame:
    """Newest ranking of every watchlist with title, engagement and cadence.

    ``position`` orders the whole mart by client, rank (nulls last) and
    channel. Rates are null for a channel without videos at that snapshot.
    """
    mart = snapshot_rows(fact_channel, dims_channel, video_fact)
    positioned = global_position(
        mart, [F.col("client_id").asc(), F.col("rank").asc_nulls_last(), F.col("channel_id").asc()])
    return positioned.select(*SNAPSHOT_MART_COLUMNS)


def history_summary(tables: dict[str, DataFrame]) -> DataFrame:
    """Row count and distinct snapshot count of each gold table."""
    parts = []
    for name, df in tables.items():
        if "ingested_at" in df.columns:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                         F.count_distinct("ingested_at").alias("snapshots"))
        else:
            agg = df.agg(F.count(F.lit(1)).alias("row_count"),
                         F.lit(None).cast("bigint").alias("snapshots"))
        parts.append(agg.select(F.lit(name).alias("table_name"), "row_count", "snapshots"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
