"""Planning reports against SQL, and numbering that does not gather a group in one task."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from tests.compare import assert_same, duck
from tubelens.operators import planning
from tubelens.operators import planning_sql as S
from tubelens.plans import planning as P

CASES = [(P.largest_channels, S.LARGEST_CHANNELS_SQL), (P.model_channel_playbook, S.MODEL_CHANNEL_PLAYBOOK_SQL),
         (P.collection_plan, S.COLLECTION_PLAN_SQL)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, data_root, folder, query, sql):
    data_dir = f"{data_root}/{folder}"
    assert assert_same(query(spark, data_dir), duck(data_dir), sql) > 0


def test_places_and_totals_over_uneven_groups(spark, monkeypatch):
    rng = random.Random(3)
    rows = [(g, i, rng.randint(0, 9)) for g, n in (("a", 3000), (None, 7), ("b", 1), ("c", 40)) for i in range(n)]
    df = spark.createDataFrame(rng.sample(rows, len(rows)), "kind string, id int, n int").repartition(5)
    expected = {(g, i): place for kind in ("a", None, "b", "c") for place, (g, i, _) in enumerate(
        sorted((r for r in rows if r[0] == kind), key=lambda r: (-r[2], r[1])), 1)}
    found = planning.place_within(df, ["kind"], [F.col("n").desc(), F.col("id").asc()], "place")
    assert {(r["kind"], r["id"]): r["place"] for r in found.collect()} == expected
    monkeypatch.setattr(planning, "RUN_OF_PLACES", 100)
    hot = df.where("kind = 'a'")
    totals = {r["id"]: r["total"] for r in planning.running_total(hot, "n", "id", "total").collect()}
    total = 0
    for _, i, n in rows[:3000]:
        total += n
        assert totals[i] == total


def test_plan_ignores_case_and_repeats_within_a_list(spark):
    lists = spark.createDataFrame([("x", None, ["@A b", "a B", "@@", "", None]), ("y", None, ["@a b", "@c"]), ("z", None, None), ("w", None, [])],
                                  "cliente string, meu_canal string, canais array<string>")
    seen = spark.createDataFrame([("@C", 0, None), ("C", None, "2026-01-02"), ("@A B", 80, "2026-01-01"), ("a b", 50, "2026-01-02")],
                                 "channel_handle string, video_count long, at string").withColumn("ingested_at", F.to_timestamp("at"))
    for canais in ("canais", "transform(canais, c -> lower(c)) AS canais"):
        asked = planning.requested_channels(lists.selectExpr("cliente", "meu_canal", canais))
        assert asked.count() == 4
        rows = planning.collection_plan(asked, seen).orderBy("place").collect()
        assert [tuple(r) for r in rows] == [("a b", 2, 3, 50, 3, 6, 1, 3), ("c", 1, 1, 0, 2, 0, 2, 5)]
