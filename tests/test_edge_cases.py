"""Small hand-built cases for the semantic rules: ranks, labels, rounding,
parsing, client rewrites, selections and run counters.

All names, handles, ids and counts below are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

import pytest
from pyspark.sql import functions as F

from tubelens.functions import duration_seconds, parse_counter, round_ratio_half_even
from tubelens.operators import serving, telemetry
from tubelens.operators.collection import call_outcomes
from tubelens.plans.warehouse import Dashboard, Warehouse
from tubelens.schemas import CALL_ENVELOPES, CHANNEL_SNAPSHOTS, LAYER_CAPTURES, VIDEO_SNAPSHOTS
from tubelens.sources.lake import Lake

T1, T2, T3 = "2026-03-02T00:00:00+00:00", "2026-03-02T04:00:00+00:00", "2026-03-02T08:00:00+00:00"


def channel_row(client, handle, subs, at, title=None, owner=False, country="br"):
    cid = "UC" + handle.strip("@")
    return (client, owner, handle, cid, title or handle.upper(), "2020-01-01T00:00:00Z", country,
            "100", None if subs is None else str(subs), "10", "UU" + handle.strip("@"), at)


def video_row(client, handle, vid, at, views, likes, comments, published):
    return (client, "UC" + handle.strip("@"), handle, vid, "video " + vid, published, "PT1M",
            "hd", None if views is None else str(views), None if likes is None else str(likes),
            "0", None if comments is None else str(comments), at)


def warehouse(spark, channels, videos=()):
    return Warehouse(spark.createDataFrame(channels, CHANNEL_SNAPSHOTS),
                     spark.createDataFrame(list(videos), VIDEO_SNAPSHOTS))


def by_channel(df, *cols):
    return {r["channel_id"]: tuple(r[c] for c in cols) for r in df.collect()}


RANK_TABLE = {  # channel: subscribers at t1, t2, t3 ('-' = no row)
    "a": (600, 600, 590), "b": (500, 600, 610), "c": (400, "-", 420), "d": (300, 300, None),
    "e": (200, 200, 200), "f": (100, 350, 350), "g": ("-", 250, 250),
}


def test_rank_movement_and_top5_labels(spark):
    rows = [channel_row("c", "@" + ch, subs, at)
            for ch, values in RANK_TABLE.items()
            for subs, at in zip(values, (T1, T2, T3)) if subs != "-"]
    growth = warehouse(spark, rows).mart_channel_growth
    cols = ("rank", "delta_subscribers", "movement", "status_top5")
    at = {t: by_channel(growth.where(F.col("ingested_at") == F.lit(t).cast("timestamp")), *cols)
          for t in (T1, T2, T3)}
    assert {v[0] for v in at[T1].values()} == {1, 2, 3, 4, 5, 6}
    assert all(v[2] == "novo" for v in at[T1].values())
    assert at[T2] == {"UCa": (1, 0, "estavel", "permaneceu"), "UCb": (2, 100, "estavel", "permaneceu"),
                      "UCd": (4, 0, "estavel", "permaneceu"), "UCe": (6, 0, "desceu", "saiu"),
                      "UCf": (3, 250, "subiu", "entrou"), "UCg": (5, None, "novo", "novo")}
    assert at[T3] == {"UCa": (2, -10, "desceu", "permaneceu"), "UCb": (1, 10, "subiu", "permaneceu"),
                      "UCc": (3, 20, "estavel", "permaneceu"), "UCd": (None, None, None, None),
                      "UCe": (6, 0, "estavel", "fora"), "UCf": (4, 0, "desceu", "permaneceu"),
                      "UCg": (5, 0, "estavel", "permaneceu")}


def test_engagement_and_cadence(spark):
    channels = [channel_row("k", "@x", 10, T1), channel_row("k", "@y", 5, T1),
                channel_row("k", "@z", 1, T1)]
    videos = [video_row("k", "@x", "x1", T1, 1000, 50, 10, "2024-01-01T23:00:00Z"),
              video_row("k", "@x", "x2", T1, 3000, None, 20, "2024-01-15T01:00:00Z"),
              video_row("k", "@x", "x3", T1, 0, 5, None, None),
              video_row("k", "@y", "y1", T1, 0, 2, None, "2024-01-10T00:00:00Z")]
    wh = warehouse(spark, channels, videos)
    mart = by_channel(wh.mart_channel_snapshot, "engagement_rate", "videos_per_week")
    assert mart == {"UCx": (0.02125, 1.62), "UCy": (0.0, 1.0), "UCz": (None, None)}
    latest = Dashboard.from_warehouse(wh).latest_videos
    rates = {r.video_id: r.engagement_rate for r in serving.video_engagement(latest).collect()}
    assert rates["x1"] == pytest.approx(0.06)
    assert rates["x2"] == pytest.approx(20 / 3000)
    assert rates["x3"] is None


@pytest.mark.parametrize("num,den,digits,expected", [
    (21, 40, 2, 0.52), (63, 40, 2, 1.58), (85, 4000, 5, 0.02125), (1, 3, 2, 0.33),
    (2, 3, 2, 0.67), (5, 1000, 2, 0.0), (15, 1000, 2, 0.02), (25, 1000, 2, 0.02), (0, 7, 2, 0.0)])
def test_half_even_rounding(spark, num, den, digits, expected):
    df = spark.createDataFrame([(num, den)], "n long, d long")
    got = df.select(round_ratio_half_even(F.col("n"), F.col("d"), digits).alias("r")).first().r
    assert got == expected


@pytest.mark.parametrize("text,seconds", [
    ("PT1H2M3S", 3723), ("PT90M", 5400), ("PT", 0), ("P0D", None), ("P1DT2H", None),
    ("PT1.5S", None), ("", None), ("pt1h", None), (" PT1H", None), ("PT1H\n", None),
    ("PT2M1H", None), (None, None)])
def test_durations(spark, text, seconds):
    df = spark.createDataFrame([(text,)], "d string")
    assert df.select(duration_seconds("d").alias("s")).first().s == seconds


@pytest.mark.parametrize("text,value", [
    ("12", 12), ("12.0", 12), ("1e3", 1000), ("12.5", None), ("abc", None), ("", None),
    ("N/A", None), (None, None), ("1234.5", None), ("0", 0)])
def test_counters(spark, text, value):
    df = spark.createDataFrame([(text,)], "c string")
    assert df.select(parse_counter("c").alias("v")).first().v == value


def test_country_and_title_cleaning(spark):
    rows = [channel_row("k", "@a", 1, T1, title=" \tOne two　", country="br"),
            channel_row("k", "@b", 1, T1, country=None), channel_row("k", "@c", 1, T1, country="")]
    silver = warehouse(spark, rows).silver_channels
    got = by_channel(silver, "channel_country", "channel_title")
    assert got["UCa"] == ("BR", "One two")
    assert got["UCb"][0] == "UNKNOWN"
    assert got["UCc"][0] == ""


def test_rename_moves_history_and_shared_channel_goes_to_one_client(spark):
    rows = [channel_row("old", "@a", 10, T1), channel_row("old", "@b", 20, T1),
            channel_row("new", "@a", 11, T2),
            channel_row("c1", "@s", 5, T1), channel_row("c2", "@s", 5, T1)]
    wh = warehouse(spark, rows)
    canon = {(r.client_name, r.channel_id, r.ingested_at) for r in wh.canonical_channels.collect()}
    t1, t2 = dt.datetime(2026, 3, 2, 0, 0), dt.datetime(2026, 3, 2, 4, 0)
    assert canon == {("new", "UCa", t1), ("new", "UCa", t2), ("old", "UCb", t1), ("c2", "UCs", t1)}
    focus = Dashboard.from_warehouse(wh).focus_channel
    clients = {r.client_name for r in focus.collect()}
    assert "old" not in clients and "new" in clients


def test_dimensions_keep_first_version_and_ids_follow_names(spark):
    rows = [channel_row("m", "@a", 1, T1, title="One"), channel_row("m", "@a", 1, T2, title="Two")]
    wh = warehouse(spark, rows)
    assert by_channel(wh.dim_channel, "channel_title") == {"UCa": ("One",)}
    assert {r.client_name: r.client_id for r in wh.dim_client.collect()} == {"m": 1}
    grown = warehouse(spark, rows + [channel_row("a", "@z", 1, T2)])
    assert {r.client_name: r.client_id for r in grown.dim_client.collect()} == {"a": 1, "m": 2}


def test_comparison_set_adds_focus_in_place_of_last(spark):
    rows = [channel_row("k", f"@c{i}", 1000 - i, T1, owner=(i == 7)) for i in range(1, 8)]
    dash = Dashboard.from_warehouse(warehouse(spark, rows))
    compare = {r.channel_id: (r.slot, r.is_focus) for r in dash.comparison_set.collect()}
    assert compare == {"UCc7": (0, True), "UCc1": (1, False), "UCc2": (2, False),
                       "UCc3": (3, False), "UCc4": (4, False)}


def test_engagement_median_labels(spark):
    data = [(1, f"c{i}", rate) for i, rate in enumerate([0.01, 0.02, None, 0.04, 0.09])]
    snap = spark.createDataFrame(data, "client_id long, channel_id string, engagement_rate double")
    out = {r.channel_id: (r.median_engagement, r.versus_median)
           for r in serving.engagement_vs_median(snap).collect()}
    assert out["c0"] == (pytest.approx(0.03), "abaixo")
    assert [out[f"c{i}"][1] for i in range(5)] == ["abaixo", "abaixo", None, "acima", "acima"]


def _channel_body(cid, subs=100):
    # Made-up API response for the test.
    return json.dumps({"items": [{"id": cid, "snippet": {"title": "t", "publishedAt": "2020-01-01T00:00:00Z"},
                                  "statistics": {"viewCount": "1", "subscriberCount": str(subs),
                                                 "videoCount": "0"},
                                  "contentDetails": {"relatedPlaylists": {"uploads": "UU" + cid}}}]})


def _envelope(run, handle, status, body, seq):
    at = f"2026-03-02T00:00:{seq:02d}+00:00"
    return (run, "2026-03-02T00:00:00+00:00", "k", "channels.list", handle, 0, at, at, status,
            None if status == 200 else "HttpError", None if status == 200 else f"HTTP {status}",
            body)


@pytest.mark.parametrize("case,expected", [
    ("one_403", ("partial", 1, 1, 2)),
    ("unknown", ("partial", 0, 1, 1)),
    ("all_403", ("error", 2, 2, 5)),
])
def test_run_counters_and_status(spark, case, expected):
    good = _envelope("r", "@a", 200, _channel_body("a"), 1)
    second = {"one_403": _envelope("r", "@b", 403, None, 2),
              "unknown": _envelope("r", "@b", 200, json.dumps({"items": []}), 2),
              "all_403": _envelope("r", "@b", 403, None, 2)}[case]
    first = _envelope("r", "@a", 403, None, 1) if case == "all_403" else good
    env = spark.createDataFrame([first, second], CALL_ENVELOPES)
    counters = telemetry.run_counters(call_outcomes(env))
    row = counters.join(telemetry.run_status(counters), "run_id").first()
    assert (row.status, row.api_errors, row.pipeline_errors, row.total_errors) == expected


def test_layer_delta_against_newest_other_capture(spark):
    captures = spark.createDataFrame(
        [("2026-03-02T00:00:00+00:00", "silver", "channels", 1, 10),
         ("2026-03-02T04:00:00+00:00", "silver", "channels", 1, 25)], LAYER_CAPTURES) \
        .withColumn("__file", F.lit("f")).withColumn("__row", F.monotonically_increasing_id())
    volumes = spark.createDataFrame([("silver", "channels", 1, 25)],
                                    "layer string, table_name string, file_count long, row_count long")
    again = telemetry.layer_growth(captures, volumes, "2026-03-02T00:00:00+00:00").first()
    assert again.row_delta == 0
    series = {r.captured_at_utc.hour: r.row_delta
              for r in telemetry.layer_growth_series(captures).collect()}
    assert series == {0: None, 4: 15}


def test_partial_retry_replaces_only_its_keys(spark, scratch):
    lake = Lake(spark, scratch)
    schema = "client_name string, channel_id string, ingested_at timestamp, subscriber_count long"
    t1 = dt.datetime(2026, 3, 2, 0, 0)
    key = ["client_name", "channel_id", "ingested_at"]
    lake.upsert_silver("channels", spark.createDataFrame([("k", "a", t1, 1), ("k", "b", t1, 2)], schema), key)
    retry = spark.createDataFrame([("k", "b", t1, 3)], schema)
    lake.upsert_silver("channels", retry, key)
    lake.upsert_silver("channels", retry, key)
    got = {r.channel_id: r.subscriber_count for r in lake.silver("channels").collect()}
    assert got == {"a": 1, "b": 3}


def test_shared_channels_can_stay_with_every_client(spark):
    rows = [channel_row("c1", "@s", 5, T1), channel_row("c2", "@s", 5, T1),
            channel_row("c1", "@t", 9, T1), channel_row("c2", "@s", 6, T2)]
    videos = [video_row("c1", "@s", "v1", T1, 10, 1, 1, "2026-03-01T00:00:00Z"),
              video_row("c2", "@s", "v1", T1, 10, 1, 1, "2026-03-01T00:00:00Z")]
    kept = Warehouse(spark.createDataFrame(rows, CHANNEL_SNAPSHOTS),
                     spark.createDataFrame(videos, VIDEO_SNAPSHOTS), rewrite_clients=False)
    names = {r.client_id: r.client_name for r in kept.dim_client.collect()}
    facts = {(names[r.client_id], r.channel_id, r.ingested_at.hour): r.rank
             for r in kept.fact_channel_stats.collect()}
    assert facts == {("c1", "UCs", 0): 2, ("c1", "UCt", 0): 1, ("c2", "UCs", 0): 1,
                     ("c2", "UCs", 4): 1}
    growth = {(names[r.client_id], r.ingested_at.hour): r.delta_subscribers
              for r in kept.mart_channel_growth.where("channel_id = 'UCs'").collect()}
    assert growth == {("c1", 0): None, ("c2", 0): None, ("c2", 4): 1}
    assert kept.fact_video_stats.count() == 2
    rewritten = warehouse(spark, rows, videos)
    assert rewritten.fact_video_stats.count() == 1
