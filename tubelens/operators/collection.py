"""From raw API call envelopes to bronze rows, fetch manifests and failures.

An envelope is one API call with its response text. :func:`call_outcomes`
reads each response once, right where it is scanned, and keeps only the
fields that bronze needs, so no response text is ever shuffled. Identical
envelopes (redeliveries) count once; for each call key the envelope with the
latest ``called_at`` is the call's outcome, so a partial re-collection of a
run replaces the calls it repeats. Everything else works on outcomes. A body
that does not parse is recorded as such, never guessed at.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from tubelens.functions import (
    first_per_key, handle_slug, last_per_key, parse_instant, source_name,
)
from tubelens.schemas import CHANNEL_BODY, PLAYLIST_BODY, VIDEO_BODY
from tubelens.sources.watchlists import watchlist_members

CHANNELS = "channels.list"
PLAYLISTS = "playlistItems.list"
VIDEOS = "videos.list"

CALL_KEY = ["run_id", "client_name", "endpoint", "resource", "page"]
PAGE_SIZE = 50
MAX_PLAYLIST_PAGES = 2
BATCH_SIZE = 50

NO_CHANNEL = "no channel found"
UNPARSABLE = "unparsable body"

_CORRUPT = "_corrupt"


def parse_body(body: Column, schema: StructType) -> Column:
    """Parse a response body; text that does not parse gives null."""
    checked = StructType([*schema.fields, StructField(_CORRUPT, StringType(), True)])
    parsed = F.from_json(body, checked, {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": _CORRUPT})
    return F.when(parsed[_CORRUPT].isNull(), parsed)


def _channel(body: Column) -> Column:
    """The channel that a lookup found; null if it found none."""
    item = F.try_element_at(body["items"], F.lit(1))
    return F.when(F.size(body["items"]) > 0, F.struct(
        item["id"].alias("channel_id"), item["snippet"]["title"].alias("channel_title"),
        item["snippet"]["publishedAt"].alias("channel_published_at"),
        item["snippet"]["country"].alias("channel_country"),
        item["statistics"]["viewCount"].alias("view_count"),
        item["statistics"]["subscriberCount"].alias("subscriber_count"),
        item["statistics"]["videoCount"].alias("video_count"),
        item["contentDetails"]["relatedPlaylists"]["uploads"].alias("uploads_playlist_id")))


def _listing(body: Column) -> Column:
    """The video ids of a playlist page in order, and whether another page follows."""
    return F.struct(body["nextPageToken"].isNotNull().alias("more"),
                    F.transform(body["items"], lambda i: i["contentDetails"]["videoId"]).alias("video_ids"))


def _videos(body: Column) -> Column:
    """The videos of a lookup in order."""
    return F.transform(body["items"], lambda i: F.struct(
        i["id"].alias("video_id"), i["snippet"]["title"].alias("video_title"),
        i["snippet"]["publishedAt"].alias("video_published_at"), i["contentDetails"]["duration"].alias("video_duration"),
        i["contentDetails"]["definition"].alias("video_definition"), i["statistics"]["viewCount"].alias("view_count"),
        i["statistics"]["likeCount"].alias("like_count"), i["statistics"]["favoriteCount"].alias("favorite_count"),
        i["statistics"]["commentCount"].alias("comment_count")))


# What each endpoint's response holds: column, body schema and the fields read from it.
RESPONSES = {CHANNELS: ("channel", CHANNEL_BODY, _channel), PLAYLISTS: ("listing", PLAYLIST_BODY, _listing),
             VIDEOS: ("videos", VIDEO_BODY, _videos)}


def call_outcomes(envelopes: DataFrame, content: Sequence[str] = ("channel", "listing", "videos")) -> DataFrame:
    """The latest envelope of every call key, with its response already read.

    ``ok`` tells whether the call succeeded with a body that parses.
    ``content`` names the response columns to keep; a caller that only
    counts calls leaves the others out of the shuffle. Grouping by the call
    key also drops redelivered copies. Equal call times fall back to
    comparing the kept columns, so the pick is stable.
    """
    succeeded = F.coalesce(F.col("http_status") == 200, F.lit(False))
    ok, columns = F.lit(False), []
    for endpoint, (name, schema, read) in RESPONSES.items():
        body = F.when(succeeded & (F.col("endpoint") == endpoint), parse_body(F.col("body"), schema))
        ok = ok | body.isNotNull()
        if name in content:
            columns.append(F.when(body.isNotNull(), read(body)).alias(name))
    calls = envelopes.select(*CALL_KEY, "ingested_at", "http_status", "error_message", ok.alias("ok"),
                             parse_instant("called_at").alias("called_at"), *columns)
    return last_per_key(calls, CALL_KEY, ["called_at"])


def owner_handles(watchlists: DataFrame) -> DataFrame:
    """Distinct (client, own handle) pairs declared in the configuration."""
    return watchlists.where(F.col("meu_canal").isNotNull()) \
        .select(F.col("cliente").alias("client_name"), F.col("meu_canal").alias("__owner")) \
        .distinct()


def channel_lookups(outcomes: DataFrame) -> DataFrame:
    """Every channel lookup; ``channel`` is null where none was found."""
    return outcomes.where(F.col("endpoint") == CHANNELS)


def bronze_channels(outcomes: DataFrame, watchlists: DataFrame) -> DataFrame:
    """Successful channel lookups flattened to bronze channel rows."""
    rows = channel_lookups(outcomes).where(F.col("channel").isNotNull()).select(
        "run_id", "client_name", F.col("resource").alias("channel_handle"), "channel.*", "ingested_at")
    owners = owner_handles(watchlists)
    flagged = rows.join(owners, (rows["client_name"] == owners["client_name"])
                        & (rows["channel_handle"] == owners["__owner"]), "left") \
        .select(rows["*"], owners["__owner"].isNotNull().alias("is_owner"))
    return flagged.select("run_id", "client_name", "is_owner", "channel_handle", "channel_id",
                          "channel_title", "channel_published_at", "channel_country", "view_count",
                          "subscriber_count", "video_count", "uploads_playlist_id", "ingested_at")


def playlist_video_ids(outcomes: DataFrame) -> DataFrame:
    """Video ids of each complete playlist listing (at most two pages)."""
    pages = outcomes.where((F.col("endpoint") == PLAYLISTS) & (F.col("page") < MAX_PLAYLIST_PAGES))
    key = ["run_id", "client_name", "resource"]
    # A playlist has at most two pages here, so they are put side by side.
    first, second = (F.max(F.when(F.col("page") == page, F.struct("ok", "listing"))).alias(f"__p{page}")
                     for page in range(MAX_PLAYLIST_PAGES))
    lists = pages.groupBy(*key).agg(first, second)
    more = F.col("__p0.listing.more")
    complete = lists.where(F.col("__p0.ok") & (~more | F.coalesce("__p1.ok", F.lit(False))))
    none = F.array().cast("array<string>")
    used = complete.select(*key, F.explode(F.array(
        F.struct(F.lit(0).alias("page"), F.coalesce("__p0.listing.video_ids", none).alias("ids")),
        F.struct(F.lit(1).alias("page"), F.when(more, F.coalesce("__p1.listing.video_ids", none)).otherwise(none).alias("ids"))))
        .alias("__page"))
    items = used.select(*key, "__page.page", F.posexplode("__page.ids").alias("__i", "video_id"))
    return items.where(F.col("video_id") != "").groupBy(
        "run_id", "client_name", F.col("resource").alias("playlist_id"), "video_id").agg(
        F.min(F.col("page") * PAGE_SIZE + F.col("__i")).cast("bigint").alias("position"))


def video_request_batches(playlist_ids: DataFrame, batch_size: int = BATCH_SIZE) -> DataFrame:
    """Request batches of at most ``batch_size`` ids per playlist, in list order."""
    w = Window.partitionBy("run_id", "client_name", "playlist_id").orderBy("position", "video_id")
    numbered = playlist_ids.withColumn(
        "batch", F.call_function("div", F.row_number().over(w) - 1, F.lit(batch_size)).cast("bigint"))
    grouped = numbered.groupBy("run_id", "client_name", "playlist_id", "batch").agg(
        F.array_sort(F.collect_list(F.struct("position", "video_id"))).alias("__ids"))
    return grouped.select("run_id", "client_name", "playlist_id", "batch",
                          F.array_join(F.col("__ids.video_id"), ",").alias("video_ids"),
                          F.size("__ids").cast("bigint").alias("id_count"))


def bronze_videos(outcomes: DataFrame, channels: DataFrame, playlist_ids: DataFrame) -> DataFrame:
    """Video rows of channels whose playlist listing and every video lookup succeeded."""
    pages = outcomes.where(F.col("endpoint") == VIDEOS)
    key = ["run_id", "client_name", "resource"]
    healthy = pages.groupBy(*key).agg(F.every("ok").alias("__all_ok")).where("__all_ok")
    items = pages.join(healthy.select(*key), key, "left_semi") \
        .select(*key, "page", F.posexplode("videos").alias("__i", "__video"))
    first = first_per_key(items.select(*key, "page", "__i", "__video.*").where(F.col("video_id").isNotNull()),
                          [*key, "video_id"], ["page", "__i"])
    listed = first.join(
        playlist_ids.select("run_id", "client_name", F.col("playlist_id").alias("__playlist"),
                            "video_id"), ["run_id", "client_name", "video_id"], "inner")
    owners = channels.select("run_id", "client_name", F.col("channel_id").alias("resource"),
                             F.col("uploads_playlist_id").alias("__playlist"), "channel_id", "channel_handle", "ingested_at")
    return listed.join(owners, ["run_id", "client_name", "resource", "__playlist"]).select(
        "run_id", "client_name", "channel_id", "channel_handle", "video_id", "video_title",
        "video_published_at", "video_duration", "video_definition", "view_count", "like_count",
        "favorite_count", "comment_count", "ingested_at")


def collection_failures(outcomes: DataFrame) -> DataFrame:
    """Failed channel and video collections per run, with stage and message.

    A channel fails when its lookup fails, does not parse or finds nothing;
    a collected channel's videos fail when any of its playlist or video
    calls fails. The run continues without them.
    """
    lookups = channel_lookups(outcomes)
    channel_failed = lookups.where(F.col("channel").isNull()).select(
        "run_id", "client_name", F.col("resource").alias("channel_handle"),
        F.lit("channel").alias("stage"),
        F.when(F.col("ok"), F.lit(NO_CHANNEL))
        .otherwise(F.coalesce(F.col("error_message"), F.lit(UNPARSABLE))).alias("message"),
        F.col("called_at").alias("failed_at"))
    # A channel is known to the other endpoints by its playlist and by its id.
    found = lookups.where(F.col("channel").isNotNull()).select(
        "run_id", "client_name", F.col("resource").alias("channel_handle"), F.inline(F.array(
            F.struct(F.lit(PLAYLISTS).alias("endpoint"), F.col("channel.uploads_playlist_id").alias("resource")),
            F.struct(F.lit(VIDEOS).alias("endpoint"), F.col("channel.channel_id").alias("resource")))))
    failing = outcomes.where(F.col("endpoint").isin(PLAYLISTS, VIDEOS) & ~F.col("ok")).select(
        "run_id", "client_name", "endpoint", "resource", "called_at",
        F.coalesce("error_message", F.lit(UNPARSABLE)).alias("message"))
    first = found.join(failing, ["run_id", "client_name", "endpoint", "resource"]).groupBy(
        "run_id", "client_name", "channel_handle").agg(
        F.min(F.struct("called_at", "endpoint", "resource", "message")).alias("__f"))
    video_failed = first.select("run_id", "client_name", "channel_handle",
                                F.lit("videos").alias("stage"), F.col("__f.message").alias("message"),
                                F.col("__f.called_at").alias("failed_at"))
    return channel_failed.unionByName(video_failed)


def bronze_land(channels: DataFrame, watchlists: DataFrame) -> DataFrame:
    """One channel row per (run, client, handle slug): the later-listed handle wins.

    Handles that differ only in case or a leading '@' share a landed file;
    the one at the later position of the client's list is kept, else the
    greater handle.
    """
    positions = watchlist_members(watchlists).groupBy("client_name", "channel_handle") \
        .agg(F.max("position").alias("__pos"))
    ranked = channels.join(positions, ["client_name", "channel_handle"], "left") \
        .withColumn("__slug", handle_slug("channel_handle"))
    kept = last_per_key(ranked, ["run_id", "client_name", "__slug"], ["__pos", "channel_handle"])
    return kept.withColumn("src", source_name("client_name", "channel_handle")).drop("__pos", "__slug")
