"""Serving queries of the dashboard, answered for every client at once.

A selection (a client's focus channel and the channels it compares) is a
small keyed table joined to the facts, never a driver-side filter list.
Per-client orderings are windows partitioned by client, bounded by a
watchlist's size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelens.operators.gold import FACT_VIDEO_COLUMNS, dim_video

CHANNEL_SNAPSHOT_COLUMNS = [
    "client_id", "channel_id", "channel_title", "channel_handle", "channel_country",
    "channel_published_at", "ingested_at", "rank", "is_top5", "is_owner", "subscriber_count",
    "view_count", "video_count", "engagement_rate", "videos_per_week", "delta_subscribers",
    "delta_views", "rank_delta", "movement", "status_top5", "position",
]

LATEST_VIDEO_COLUMNS = [
    "client_id", "channel_id", "video_id", "ingested_at", "view_count", "like_count",
    "favorite_count", "comment_count", "video_title", "video_published_at",
    "video_duration_seconds", "video_definition", "channel_title",
]

COMPARE_SIZE = 5
DEFAULT_TOP_VIDEOS = 10

# Display labels of the ranking table: movement and top-five status.
MOVEMENT_LABELS = {"subiu": "↑ Subiu", "desceu": "↓ Desceu", "estavel": "→ Estável",
                   "novo": "● Novo"}
TOP5_LABELS = {"entrou": "Entrou", "saiu": "Saiu", "permaneceu": "Permaneceu", "fora": "Fora",
               "novo": "Novo"}
OWNER_SUFFIX = " · seu canal"
NO_LABEL = "—"

# Display labels of run statuses in the operations view.
RUN_STATUS_LABELS = {"success": "Sucesso", "partial": "Parcial", "error": "Erro"}


def channel_snapshot(mart_snapshot: DataFrame, dims_channel: DataFrame,
                     growth: DataFrame) -> DataFrame:
    """Current ranking enriched with channel attributes and this snapshot's deltas."""
    attrs = dims_channel.select("channel_id", "channel_handle", "channel_country",
                                "channel_published_at")
    deltas = growth.select("client_id", "channel_id", "ingested_at", "delta_subscribers",
                           "delta_views", "rank_delta", "movement", "status_top5")
    rows = mart_snapshot.drop("position") if "position" in mart_snapshot.columns else mart_snapshot
    joined = rows \
        .join(attrs, "channel_id", "left") \
        .join(deltas, ["client_id", "channel_id", "ingested_at"], "left")
    w = Window.partitionBy("client_id").orderBy(F.col("rank").asc_nulls_last(), "channel_id")
    return joined.withColumn("position", F.row_number().over(w).cast("bigint")) \
        .select(*CHANNEL_SNAPSHOT_COLUMNS)


def focus_channel(snapshot: DataFrame, dims_client: DataFrame) -> DataFrame:
    """Each client's best-placed owned channel, else its best-placed channel."""
    pick = F.min(F.struct(
        F.when(F.col("is_owner"), F.lit(0)).otherwise(F.lit(1)).alias("not_owned"),
        F.col("position"), F.col("channel_id"), F.col("channel_title")))
    chosen = snapshot.groupBy("client_id").agg(pick.alias("__f"))
    return chosen.join(dims_client.select("client_id", "client_name"), "client_id", "left") \
        .select("client_id", "client_name", F.col("__f.channel_id").alias("channel_id"),
                F.col("__f.channel_title").alias("channel_title"),
                (F.col("__f.not_owned") == 0).alias("by_owner"))


def comparison_set(snapshot: DataFrame, focus: DataFrame, size: int = COMPARE_SIZE) -> DataFrame:
    """The first ``size`` channels by position, the focus channel always included.

    When the focus channel is not among them it replaces the last one and
    gets slot 0.
    """
    focus_ids = focus.select("client_id", F.col("channel_id").alias("__focus"))
    top = snapshot.where(F.col("position") <= size).select("client_id", "channel_id", "position") \
        .join(focus_ids, "client_id", "inner")
    per_client = Window.partitionBy("client_id")
    top = top.withColumn("__is_focus", F.col("channel_id") == F.col("__focus")) \
        .withColumn("__has_focus", F.max("__is_focus").over(per_client)) \
        .withColumn("__last", F.max("position").over(per_client))
    kept = top.where(F.col("__has_focus") | (F.col("position") != F.col("__last"))) \
        .select("client_id", "channel_id", F.col("position").alias("slot"),
                F.col("__is_focus").alias("is_focus"))
    added = top.where(~F.col("__has_focus")).select("client_id", "__focus").distinct() \
        .select("client_id", F.col("__focus").alias("channel_id"),
                F.lit(0).cast("bigint").alias("slot"), F.lit(True).alias("is_focus"))
    return kept.unionByName(added)


def _compared(df: DataFrame, compare: DataFrame) -> DataFrame:
    return df.join(compare.select("client_id", "channel_id"), ["client_id", "channel_id"],
                   "left_semi")


def channel_history(fact_channel: DataFrame, dims_channel: DataFrame,
                    compare: DataFrame) -> DataFrame:
    """Every snapshot of each client's compared channels, with titles and point counts."""
    rows = _compared(fact_channel, compare) \
        .join(dims_channel.select("channel_id", "channel_title"), "channel_id", "left")
    # ingested_at is unique per (client, channel) in the fact, so counting
    # non-null subscriber values counts distinct snapshots with a value.
    w = Window.partitionBy("client_id", "channel_id")
    return rows.withColumn("points", F.count("subscriber_count").over(w)) \
        .select("client_id", "channel_id", "ingested_at", "channel_title", "subscriber_count",
                "view_count", "rank", "points")


def newest_compared(video_fact: DataFrame, compare: DataFrame) -> DataFrame:
    """Video facts of each client's compared channels at the newest time that any of them has."""
    chosen = _compared(video_fact, compare)
    newest = chosen.groupBy("client_id").agg(F.max("ingested_at").alias("__s"))
    return chosen.join(newest, (chosen["client_id"] == newest["client_id"])
                       & (chosen["ingested_at"] == newest["__s"]), "left_semi")


def describe_videos(videos: DataFrame, dims_video: DataFrame, dims_channel: DataFrame) -> DataFrame:
    """Video facts with the attributes of their video and the title of their channel."""
    attrs = dims_video.select("video_id", "video_title", "video_published_at",
                              "video_duration_seconds", "video_definition")
    facts = videos.select(*[c for c in LATEST_VIDEO_COLUMNS if c in FACT_VIDEO_COLUMNS])
    return facts.join(attrs, "video_id", "left") \
        .join(dims_channel.select("channel_id", "channel_title"), "channel_id", "left") \
        .select(*LATEST_VIDEO_COLUMNS)


def latest_videos(video_fact: DataFrame, dims_video: DataFrame, dims_channel: DataFrame,
                  compare: DataFrame, video_history: DataFrame | None = None) -> DataFrame:
    """Compared channels' videos at the newest snapshot within each client's selection.

    With ``video_history`` (the canonical video rows), video attributes are
    derived for the selected videos only: a video's first-seen row depends
    on its own history alone, so the whole video dimension is not built to
    describe a few hundred videos per client.
    """
    at_s = newest_compared(video_fact, compare)
    if video_history is not None:
        wanted = at_s.select("video_id").distinct()
        dims_video = dim_video(video_history.join(wanted, "video_id", "left_semi"))
    return describe_videos(at_s, dims_video, dims_channel)


def video_engagement_rate() -> F.Column:
    """(likes + comments) / views per video, nulls as 0 above the line; unrounded."""
    interactions = F.coalesce("like_count", F.lit(0)) + F.coalesce("comment_count", F.lit(0))
    views = F.col("view_count")
    return F.when(views.isNull() | (views == 0), F.lit(None).cast("double")) \
        .otherwise(interactions.cast("double") / views.cast("double"))


def video_engagement(latest: DataFrame) -> DataFrame:
    return latest.select("client_id", "channel_id", "video_id", "view_count",
                         video_engagement_rate().alias("engagement_rate"))


def top_videos(latest: DataFrame, k: int = DEFAULT_TOP_VIDEOS) -> DataFrame:
    """The k most viewed latest videos per client (all of them if fewer)."""
    if not 5 <= k <= 30:
        raise ValueError("k must be between 5 and 30")
    w = Window.partitionBy("client_id").orderBy(
        F.col("view_count").desc_nulls_last(), F.col("video_id").asc(), F.col("channel_id").asc())
    ranked = latest.withColumn("video_rank", F.row_number().over(w).cast("bigint")) \
        .where(F.col("video_rank") <= k)
    return ranked.select("client_id", "video_rank", "channel_id", "video_id", "video_title",
                         "channel_title", "view_count",
                         video_engagement_rate().alias("engagement_rate"))


def _with_focus(df: DataFrame, focus: DataFrame) -> DataFrame:
    f = focus.select("client_id", F.col("channel_id").alias("__focus"))
    return df.join(f, "client_id", "left") \
        .withColumn("is_focus", F.coalesce(F.col("channel_id") == F.col("__focus"), F.lit(False))) \
        .drop("__focus")


def metric_leaderboard(snapshot: DataFrame, compare: DataFrame, focus: DataFrame) -> DataFrame:
    """Compared channels ordered by each of three metrics, nulls left out."""
    rows = _compared(snapshot, compare)
    long = rows.select(
        "client_id", "channel_id", "channel_title",
        F.inline(F.array(*[
            F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value"))
            for m in ("subscriber_count", "engagement_rate", "videos_per_week")])))
    long = long.where(F.col("value").isNotNull())
    w = Window.partitionBy("client_id", "metric").orderBy(F.col("value").desc(), "channel_id")
    placed = long.withColumn("place", F.row_number().over(w).cast("bigint"))
    return _with_focus(placed, focus).select("client_id", "metric", "place", "channel_id",
                                             "channel_title", "value", "is_focus")


def size_vs_engagement(snapshot: DataFrame, compare: DataFrame, focus: DataFrame) -> DataFrame:
    rows = _compared(snapshot, compare).where(
        F.col("subscriber_count").isNotNull() & F.col("engagement_rate").isNotNull())
    return _with_focus(rows, focus).select("client_id", "channel_id", "channel_title",
                                           "subscriber_count", "engagement_rate", "view_count",
                                           "videos_per_week", "is_focus")


def channel_kpis(snapshot: DataFrame, focus: DataFrame) -> DataFrame:
    """Headline figures of each client's focus channel."""
    sizes = snapshot.groupBy("client_id").agg(F.count(F.lit(1)).alias("watchlist_size"),
                                              F.max("ingested_at").alias("snapshot_at"))
    chosen = snapshot.join(focus.select("client_id", "channel_id"), ["client_id", "channel_id"],
                           "inner")
    return chosen.join(sizes, "client_id", "inner").select(
        "client_id", "channel_id", "subscriber_count", "delta_subscribers", "view_count",
        "delta_views", "rank", "rank_delta", "engagement_rate", "videos_per_week",
        "watchlist_size", "snapshot_at")


def _label(col: str, labels: dict[str, str]) -> F.Column:
    mapping = F.create_map(*[F.lit(x) for kv in labels.items() for x in kv])
    return F.coalesce(F.try_element_at(mapping, F.col(col)), F.lit(NO_LABEL))


def ranking_table(snapshot: DataFrame) -> DataFrame:
    """Whole watchlist with deltas and readable labels."""
    label = F.when(F.col("is_owner"), F.concat("channel_title", F.lit(OWNER_SUFFIX))) \
        .otherwise(F.col("channel_title"))
    return snapshot.select(
        "client_id", "channel_id", "position", "rank", label.alias("label"), "subscriber_count",
        "delta_subscribers", "delta_views",
        _label("movement", MOVEMENT_LABELS).alias("movement_label"),
        _label("status_top5", TOP5_LABELS).alias("top5_label"),
        "engagement_rate", "videos_per_week")


def gap_to_leader(snapshot: DataFrame) -> DataFrame:
    """Whether each channel leads its watchlist and its subscriber gap to the leader."""
    leaders = snapshot.where(F.col("rank").isNotNull()).groupBy("client_id").agg(
        F.min(F.struct("rank", "channel_id", "channel_title", "subscriber_count")).alias("__l"))
    joined = snapshot.join(leaders, "client_id", "inner")
    leader_id = F.col("__l.channel_id")
    return joined.select(
        "client_id", "channel_id",
        (F.col("channel_id") == leader_id).alias("is_leader"),
        leader_id.alias("leader_channel_id"),
        F.col("__l.channel_title").alias("leader_title"),
        (F.col("__l.subscriber_count") - F.col("subscriber_count")).alias("subscriber_gap"))


def engagement_vs_median(snapshot: DataFrame) -> DataFrame:
    """Above or below the watchlist's exact median engagement (interpolated)."""
    medians = snapshot.groupBy("client_id").agg(
        F.median("engagement_rate").alias("median_engagement"))
    joined = snapshot.join(medians, "client_id", "left")
    rate, median = F.col("engagement_rate"), F.col("median_engagement")
    versus = F.when(rate.isNull() | median.isNull(), F.lit(None).cast("string")) \
        .when(rate >= median, F.lit("acima")).otherwise(F.lit("abaixo"))
    return joined.select("client_id", "channel_id", "engagement_rate", "median_engagement",
                         versus.alias("versus_median"))


def approx_engagement_median(history: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate quartiles of engagement per client over the whole history.

    ``percentile_approx`` keeps a mergeable sketch per group, so a client
    with a very long history never needs its values sorted in one place.
    """
    rates = history.where(F.col("engagement_rate").isNotNull())
    q = F.percentile_approx("engagement_rate", [0.25, 0.5, 0.75], accuracy)
    agg = rates.groupBy("client_id").agg(F.count(F.lit(1)).alias("n"), q.alias("__q"))
    return agg.select("client_id", "n", F.col("__q")[0].alias("q1"),
                      F.col("__q")[1].alias("median"), F.col("__q")[2].alias("q3"))


def dashboard_refresh(dims_client: DataFrame, snapshot: DataFrame, focus: DataFrame,
                      compare: DataFrame, gaps: DataFrame) -> DataFrame:
    """One headline row per client: watchlist size, focus, compared count, leader."""
    sizes = snapshot.groupBy("client_id").agg(F.count(F.lit(1)).alias("__size"),
                                              F.max("ingested_at").alias("snapshot_at"))
    compared = compare.groupBy("client_id").agg(F.count(F.lit(1)).alias("__compared"))
    leaders = gaps.where("is_leader").select("client_id",
                                             F.col("channel_id").alias("leader_channel_id"))
    return dims_client.select("client_id", "client_name") \
        .join(sizes, "client_id", "left") \
        .join(focus.select("client_id", F.col("channel_id").alias("focus_channel_id")),
              "client_id", "left") \
        .join(compared, "client_id", "left") \
        .join(leaders, "client_id", "left") \
        .select("client_id", "client_name",
                F.coalesce("__size", F.lit(0)).cast("bigint").alias("watchlist_size"),
                "focus_channel_id",
                F.coalesce("__compared", F.lit(0)).cast("bigint").alias("compared"),
                "leader_channel_id", "snapshot_at")
