"""Approximate percentiles land within 1% of n ranks of the exact positions."""

from __future__ import annotations

import math

from tubelens.operators import telemetry
from tubelens.plans import collection, history


def _within(values: list[float], value: float, fraction: float) -> bool:
    """Whether ``value`` is a member whose rank is near the exact percentile rank."""
    n = len(values)
    ordered = sorted(values)
    tolerance = max(1, math.ceil(0.01 * n))
    target = fraction * (n - 1)
    ranks = [i for i, v in enumerate(ordered) if v == value]
    return bool(ranks) and min(abs(r - target) for r in ranks) <= tolerance + 1


def test_call_latency_percentiles(spark, sf_small):
    log = collection.api_call_log(spark, sf_small).collect()
    groups: dict[tuple, list[float]] = {}
    for row in log:
        groups.setdefault((row.run_id, row.endpoint), []).append(row.duration_ms)
    result = collection.call_latency_percentiles(spark, sf_small).collect()
    assert len(result) == len(groups)
    for row in result:
        values = groups[(row.run_id, row.endpoint)]
        assert row.calls == len(values)
        assert row.max_ms == max(values)
        assert row.p50_ms <= row.p95_ms <= row.p99_ms <= row.max_ms
        for q, v in ((0.5, row.p50_ms), (0.95, row.p95_ms), (0.99, row.p99_ms)):
            assert _within(values, v, q)


def test_approx_engagement_median(spark, sf_small):
    hist = history.engagement_history(spark, sf_small).collect()
    groups: dict[int, list[float]] = {}
    for row in hist:
        if row.engagement_rate is not None:
            groups.setdefault(row.client_id, []).append(row.engagement_rate)
    result = history.approx_engagement_median(spark, sf_small).collect()
    assert {r.client_id for r in result} == set(groups)
    for row in result:
        values = groups[row.client_id]
        assert row.n == len(values)
        assert row.q1 <= row.median <= row.q3
        for q, v in ((0.25, row.q1), (0.5, row.median), (0.75, row.q3)):
            assert _within(values, v, q)


def test_latency_percentiles_on_made_up_log(spark):
    # Made-up call durations: 1 to 1000 ms for one run and endpoint.
    rows = [("r", "videos.list", float(i)) for i in range(1, 1001)]
    log = spark.createDataFrame(rows, "run_id string, endpoint string, duration_ms double")
    row = telemetry.call_latency_percentiles(log).first()
    assert abs(row.p50_ms - 500) <= 11 and abs(row.p95_ms - 950) <= 11
    assert abs(row.p99_ms - 990) <= 11 and row.max_ms == 1000.0
