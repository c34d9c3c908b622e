"""Properties of the history and gold layers, on sample tables and generated ones."""

from __future__ import annotations

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import rows_of_spark
from tubelens.plans.warehouse import Warehouse
from tubelens.schemas import CHANNEL_SNAPSHOTS, VIDEO_SNAPSHOTS
from tubelens.sources.tables import read_table


def _sorted(df):
    return sorted(rows_of_spark(df), key=repr)


def test_replayed_rows_change_nothing(spark, sf_small):
    ch = read_table(spark, sf_small, "channel_snapshots")
    vid = read_table(spark, sf_small, "video_snapshots")
    once = Warehouse(ch, vid)
    twice = Warehouse(ch.unionByName(ch), vid.unionByName(vid))
    assert _sorted(once.mart_channel_growth) == _sorted(twice.mart_channel_growth)
    assert _sorted(once.fact_video_stats) == _sorted(twice.fact_video_stats)


def test_input_partitioning_changes_nothing(spark, sf_small):
    ch = read_table(spark, sf_small, "channel_snapshots")
    vid = read_table(spark, sf_small, "video_snapshots")
    base = Warehouse(ch, vid)
    shuffled = Warehouse(ch.repartition(5, "channel_handle"), vid.repartition(3, "video_title"))
    assert _sorted(base.mart_channel_growth) == _sorted(shuffled.mart_channel_growth)
    assert _sorted(base.dim_client) == _sorted(shuffled.dim_client)


def test_ranks_run_one_to_n_and_deltas_telescope(spark, sf_small):
    wh = Warehouse.from_dir(spark, sf_small)
    ranked = wh.fact_channel_stats.where(F.col("subscriber_count").isNotNull())
    bad = ranked.groupBy("client_id", "ingested_at").agg(
        F.count(F.lit(1)).alias("n"), F.min("rank").alias("lo"), F.max("rank").alias("hi"),
        F.count_distinct("rank").alias("d")).where("lo != 1 OR hi != n OR d != n")
    assert bad.count() == 0
    growth = wh.mart_channel_growth
    per = growth.groupBy("client_id", "channel_id").agg(
        F.sum("delta_subscribers").alias("s"),
        F.max_by("subscriber_count", "ingested_at").alias("last"),
        F.min_by("subscriber_count", "ingested_at").alias("first"),
        F.count_if(F.col("subscriber_count").isNull()).alias("nulls"))
    mismatched = per.where("nulls = 0 AND coalesce(s, 0) != last - first")
    assert mismatched.count() == 0


def _brute_ranks(rows):
    """Ranks by subscribers descending (nulls unranked), ties by source name."""
    out = {}
    groups = {}
    for client, handle, subs, at in rows:
        groups.setdefault((client, at), []).append((handle, subs))
    for (client, at), members in groups.items():
        src = {h: f"{client}__{h.lstrip('@').lower()}.parquet" for h, _ in members}
        ranked = sorted([m for m in members if m[1] is not None], key=lambda m: (-m[1], src[m[0]]))
        for i, (h, _) in enumerate(ranked, 1):
            out[(client, "UC" + h.lstrip("@"), at)] = i
        for h, s in members:
            if s is None:
                out[(client, "UC" + h.lstrip("@"), at)] = None
    return out


snapshot_rows = st.lists(
    st.tuples(st.sampled_from(["k1", "k2"]), st.sampled_from(["@a", "@b", "@c", "@d", "@e", "@f"]),
              st.one_of(st.none(), st.sampled_from([100, 200, 300])), st.integers(0, 2)),
    min_size=1, max_size=25, unique_by=lambda r: (r[0], r[1], r[3]))


@settings(max_examples=8, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=snapshot_rows)
def test_ranks_match_brute_force(spark, rows):
    # Made-up snapshot rows; each channel belongs to exactly one client.
    owner = {}
    rows = [r for r in rows if owner.setdefault(r[1], r[0]) == r[0]]
    times = [f"2026-03-02T0{4 * t}:00:00+00:00" for t in range(3)]
    data = [(client, False, handle, "UC" + handle.lstrip("@"), "t", None, None, "1",
             None if subs is None else str(subs), "1", None, times[t])
            for client, handle, subs, t in rows]
    wh = Warehouse(spark.createDataFrame(data, CHANNEL_SNAPSHOTS),
                   spark.createDataFrame([], VIDEO_SNAPSHOTS))
    names = {r.client_id: r.client_name for r in wh.dim_client.collect()}
    got = {(names[r.client_id], r.channel_id, r.ingested_at): r.rank
           for r in wh.fact_channel_stats.collect()}
    stamps = {times[t]: dt.datetime(2026, 3, 2, 4 * t) for t in range(3)}
    brute = _brute_ranks([(c, h, s, times[t]) for c, h, s, t in rows])
    expected = {(c, ch, stamps[at]): v for (c, ch, at), v in brute.items()}
    assert got == expected


def test_plans_have_no_python_evaluation(spark, sf_tiny):
    from tubelens.plans import dashboard, history
    for query in (history.mart_channel_growth, history.mart_channel_snapshot,
                  history.engagement_history, dashboard.top_videos, dashboard.channel_history):
        plan = query(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
        assert "PythonUDF" not in plan and "EvalPython" not in plan


def _unpartitioned_windows(plan: str) -> list[str]:
    """Window operators whose specification has no partition columns.

    Such a specification starts directly with a sort column or the frame.
    """
    found = []
    for line in plan.split("\n"):
        for spec in line.split("windowspecdefinition(")[1:]:
            first = spec.split(",", 1)[0]
            if " ASC" in first or " DESC" in first or first.startswith("specifiedwindowframe"):
                found.append(line.strip())
    return found


def test_no_unpartitioned_window_over_facts(spark, sf_tiny):
    from tubelens.plans import dashboard, history
    numbering = history.dim_client(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
    assert _unpartitioned_windows(numbering), "the check must see the offsets window"
    for query in (history.mart_channel_growth, history.fact_channel_stats,
                  history.video_view_growth, history.top5_tenure, history.snapshot_gaps,
                  dashboard.top_videos, dashboard.channel_snapshot):
        plan = query(spark, sf_tiny)._jdf.queryExecution().executedPlan().toString()
        windows = _unpartitioned_windows(plan)
        # The only global window allowed is over one count per range partition.
        assert all("__pid" in w for w in windows), windows


def _python_counter(text):
    """Counter rule in plain Python: an integer in plain, decimal or exponent form."""
    from decimal import Decimal, InvalidOperation
    if text is None:
        return None
    try:
        value = Decimal(text.strip())
    except InvalidOperation:
        return None
    if not value.is_finite() or value != value.to_integral_value():
        return None
    number = int(value)
    return number if -2 ** 63 <= number < 2 ** 63 else None


counter_texts = st.one_of(
    st.integers(-10 ** 12, 10 ** 12).map(str),
    st.integers(0, 10 ** 6).map(lambda n: f"{n}.0"),
    st.tuples(st.integers(0, 999), st.integers(0, 9)).map(lambda t: f"{t[0]}.{t[1]}"),
    st.tuples(st.integers(1, 9), st.integers(0, 6)).map(lambda t: f"{t[0]}e{t[1]}"),
    st.sampled_from(["", "N/A", "abc", "1.5e1", "2.5e-1", "1e-3", "007"]))


@settings(max_examples=5, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(texts=st.lists(counter_texts, min_size=1, max_size=60))
def test_counter_parsing_matches_python(spark, texts):
    # Made-up counter texts in every form the collector may land.
    from tubelens.functions import parse_counter
    df = spark.createDataFrame([(t,) for t in texts], "c string")
    got = [r.v for r in df.select(parse_counter("c").alias("v")).collect()]
    assert got == [_python_counter(t) for t in texts]
