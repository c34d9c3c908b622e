"""Renamed clients, whole watchlists and the weekly digest, against SQL and plain Python."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tubelens.operators import continuity_sql as S
from tubelens.operators.continuity import client_renames
from tubelens.plans import continuity as C

CASES = [(C.client_renames, S.CLIENT_RENAMES_SQL), (C.whole_watchlists, S.WHOLE_WATCHLISTS_SQL),
         (C.client_digest, S.CLIENT_DIGEST_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same(query(spark, data_dir), duck(data_dir), sql) > 0


def plain_renames(lives):
    """The rule for every pair of clients, from {name: (first day, first list, last day, last list)}."""
    step = {}
    for a, (_, _, last, was) in lives.items():
        fits = [(first, -len(was & now), b) for b, (first, now, _, _) in lives.items() if first > last and 2 * len(was & now) > len(was)]
        if fits:
            step[a] = min(fits)
    rows = set()
    for a in lives:
        name = a
        while name in step:
            name = step[name][2]
        rows.add((a, step[a][2] if a in step else None, step[a][0] if a in step else None, name))
    return rows


@pytest.mark.parametrize("seed", [1, 2])
def test_renames_equal_comparing_all_clients(spark, seed):
    rng = random.Random(seed)
    # Made-up clients that live a few days each; nearly all watch 'hot', some nothing else, and lists repeat.
    pool = [{"hot"}, {"hot", "a"}, {"hot", "a", "b"}, {"a", "b", "c", "d"}, {"c", "d"}, {"hot", "e", "f", "g", "h"}, {"e", "f", "g"}]
    lives = {}
    for i in range(80):
        first = rng.randint(1, 12)
        lives[f"n{i:02d}"] = (first, rng.choice(pool), min(first + rng.randint(0, 4), 14), rng.choice(pool))
    for name, (first, now, last, was) in lives.items():
        if first == last:
            lives[name] = (first, now, last, now)
    rows = {(name, channel, day) for name, (first, now, last, was) in lives.items()
            for day, channels in ((first, now), (last, was)) for channel in channels}
    df = spark.createDataFrame(sorted(rows) + [("n00", "hot", None), ("timeless", "hot", None)], "client_name string, channel_id string, day int")
    found = client_renames(df.withColumn("ingested_at", F.expr("timestamp '2026-01-01' + make_interval(0, 0, 0, day)"))).withColumn(
        "renamed_at", F.datediff("renamed_at", F.lit("2026-01-01"))).collect()
    expected = plain_renames(lives)
    assert len(found) == len(lives) and set(map(tuple, found)) == expected
    current = {r[3] for r in expected}
    assert all(r[1] is None for r in expected if r[0] in current) and any(r[1] and r[3] != r[1] for r in expected)


def test_history_without_rows(spark):
    none = spark.createDataFrame([], "client_name string, channel_id string, ingested_at timestamp")
    assert client_renames(none).count() == 0
