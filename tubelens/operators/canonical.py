"""One client per channel: the history rewrite behind the gold layer.

Each channel's whole history is assigned to the client of its most recent
observation, so a renamed client keeps its series. A channel watched by
several clients ends up with one of them; the reports here make both
effects visible.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tubelens.functions import deal_out, last_per_key
from tubelens.operators.silver import PICK_ORDER, VIDEO_KEY

ORDER = ["ingested_at", "src"]

_DAY = "__day"

# Marks the row that a video keeps of one time when its channel's history moves to one client.
CHOSEN = "is_chosen"


def latest_channel_client(silver_channels: DataFrame) -> DataFrame:
    """Client and owner flag of each channel's last row in (ingested_at, src) order.

    Input: silver channels with ``src``. One row per channel_id.
    """
    slim = silver_channels.select("channel_id", "ingested_at", "src", "client_name", "is_owner")
    return last_per_key(slim, ["channel_id"], ORDER) \
        .select("channel_id", "client_name", "is_owner")


def canonical_channels(silver_channels: DataFrame, latest: DataFrame) -> DataFrame:
    """Silver channel rows under their channel's latest client, one per key.

    Keeps every silver column and the original ``src``; among rows that now
    share (client_name, channel_id, ingested_at) the last by (ingested_at,
    src) wins.
    """
    owner = latest.select("channel_id", F.col("client_name").alias("__client"),
                          F.col("is_owner").alias("__owner"))
    moved = silver_channels.join(owner, "channel_id", "inner") \
        .withColumn("client_name", F.col("__client")) \
        .withColumn("is_owner", F.col("__owner")) \
        .drop("__client", "__owner")
    # Without this exchange the pick would keep the join's partitioning by
    # channel, so one task would get all rows of a very popular channel, and
    # Spark could not split that channel in the join either.
    key = ["client_name", "channel_id", "ingested_at"]
    return last_per_key(moved.repartition(*key), key, ORDER)


def _spread_with_owner(videos: DataFrame, latest: DataFrame) -> DataFrame:
    """Video rows with their channel's latest client, dealt out by video and day.

    Every pick of video rows has video and time in its key, so it finds all
    rows of a key in one task and needs no exchange of its own. A very popular
    channel is spread over its videos and days, and Spark can split it in the join.
    """
    owner = latest.select("channel_id", F.col("client_name").alias("__client"))
    owned = videos.join(owner, "channel_id", "left").select(*videos.columns, "__client")
    return deal_out(owned.withColumn(_DAY, F.to_date("ingested_at")), "video_id", _DAY)


def _under_owner(spread: DataFrame) -> DataFrame:
    moved = spread.withColumn("client_name", F.coalesce("__client", "client_name")).drop("__client")
    return last_per_key(moved, [_DAY, "client_name", "channel_id", "video_id", "ingested_at"], ORDER).drop(_DAY)


def canonical_videos(silver_videos: DataFrame, latest: DataFrame) -> DataFrame:
    """Silver video rows under their channel's latest client, one per key.

    A video whose channel has no channel rows keeps its own client. Keeps
    every silver column and the original ``src``.
    """
    return _under_owner(_spread_with_owner(silver_videos, latest))


def mark_chosen(silver_videos: DataFrame, *dealt_by: str) -> DataFrame:
    """Silver video rows with the mark that :func:`chosen_videos` needs.

    Which of several clients' rows is kept doesn't depend on the client they move to, so
    the mark can be stored with the history. It compares rows of one video and time
    alone; columns that follow from the time, by which rows are already dealt
    out, can be named to save an exchange.
    """
    same = [*dealt_by, "video_id", "channel_id", "ingested_at"]
    rest = [c for c in silver_videos.columns if c not in {*same, "client_name", "src", CHOSEN}]
    best_first = Window.partitionBy(*same).orderBy(F.struct("src", *rest).desc())
    return silver_videos.withColumn(CHOSEN, F.row_number().over(best_first) == 1)


def chosen_videos(marked_videos: DataFrame, latest: DataFrame) -> DataFrame:
    """:func:`canonical_videos` of rows marked by :func:`mark_chosen`, which needs no exchange of the history."""
    owner = latest.select("channel_id", F.col("client_name").alias("__client"))
    owned = marked_videos.join(owner, "channel_id", "left").select(*marked_videos.columns, "__client")
    # Without a new client, rows of different clients stay apart.
    return owned.where(F.col("__client").isNull() | F.col(CHOSEN)) \
        .withColumn("client_name", F.coalesce("__client", "client_name")).drop("__client", CHOSEN)


def canonical_cleaned_videos(cleaned_videos: DataFrame, latest: DataFrame) -> DataFrame:
    """:func:`canonical_videos` of the silver history of cleaned rows, with one exchange for both picks."""
    spread = _spread_with_owner(cleaned_videos, latest)
    return _under_owner(last_per_key(spread, [_DAY, *VIDEO_KEY], PICK_ORDER))


def client_reassignments(silver_channels: DataFrame, latest: DataFrame) -> DataFrame:
    """Silver rows whose client differs from their channel's latest client, grouped."""
    owner = latest.select("channel_id", F.col("client_name").alias("to_client"))
    moved = silver_channels.join(owner, "channel_id", "inner") \
        .where(F.col("client_name") != F.col("to_client"))
    return moved.groupBy(F.col("client_name").alias("from_client"), "to_client", "channel_id").agg(
        F.count(F.lit(1)).alias("rows"), F.min("ingested_at").alias("first_at"),
        F.max("ingested_at").alias("last_at"))


def shared_channel_report(silver_channels: DataFrame, latest: DataFrame) -> DataFrame:
    """Channels seen under two or more clients, with the client the rewrite keeps.

    Distinct (channel, client) pairs are formed first, so the hot channel
    reaches the per-channel step as one row per client, not per snapshot.
    """
    pairs = silver_channels.select("channel_id", "client_name").distinct()
    shared = pairs.groupBy("channel_id").agg(
        F.count(F.lit(1)).alias("client_count"),
        F.array_sort(F.collect_list("client_name")).alias("clients")) \
        .where(F.col("client_count") >= 2)
    return shared.join(latest.select("channel_id", F.col("client_name").alias("kept_client")),
                       "channel_id", "left") \
        .select("channel_id", "client_count", "clients", "kept_client")
