"""Source targets against step-by-step resharing, and the draw against its targets."""

from __future__ import annotations

from collections import defaultdict

import pytest

from tests.llm.rows import empty_documents, odd_documents, prose
from tubelens.llm.source_mix import cyclic_weight, draw_copies, mix_sources, source_targets


def plain_targets(sizes: dict, weights: dict, most: int = 3) -> dict:
    """Share out by weight; full sources drop out and the rest is shared again."""
    done, open_ = {}, {s for s in sizes}
    while open_:
        left = sum(sizes.values()) - sum(done.values())
        share = {s: left * weights[s] / sum(weights[o] for o in open_) for s in open_}
        full = {s for s in open_ if share[s] > most * sizes[s]}
        if not full:
            return done | share
        done |= {s: most * sizes[s] for s in full}
        open_ -= full
    return done


@pytest.mark.parametrize("sizes", [[100, 100, 100], [10, 1000, 5, 80, 0, 900], [1, 1, 1, 5000], [0, 0]])
def test_targets_match_repeated_resharing(spark, sizes):
    names = [f"s{i}" for i in range(len(sizes))]
    df = spark.createDataFrame(list(zip(names, sizes)), "source string, source_size long")
    found = {r["source"]: r["target"] for r in source_targets(df, cyclic_weight()).collect()}
    wanted = plain_targets(dict(zip(names, sizes)), {n: i % 3 + 1 for i, n in enumerate(names)})
    assert found == pytest.approx(wanted)


def test_taken_words_meet_the_targets(spark):
    rows = [(i, prose(i, 20 + i % 50), "abc"[0 if i % 3 else i % 2 + 1]) for i in range(600)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    out = mix_sources(df).collect()
    taken, target = defaultdict(int), {}
    for r in out:
        taken[r["source"]] += r["copies"] * r["size"]
        target[r["source"]] = r["target"]
        assert 0 <= r["copies"] <= 3
    for source in target:
        assert abs(taken[source] - target[source]) <= 70
    assert sorted(map(str, mix_sources(df.repartition(5)).collect())) == sorted(map(str, out))


def drawn(spark, sizes, target):
    """Sizes of the documents that one source gives for a target in words."""
    docs = spark.createDataFrame([(i, i, "a", n) for i, n in enumerate(sizes)],
                                 "doc_id long, text_key long, source string, size long")
    targets = spark.createDataFrame([("a", sum(sizes), float(target))], "source string, source_size long, target double")
    return [r["size"] for r in draw_copies(docs, targets).collect() for _ in range(r["copies"])]


@pytest.mark.parametrize("long, target", [(400, 300), (401, 150), (300, 450), (500, 700)])
def test_short_documents_fill_what_a_long_one_leaves(spark, long, target):
    assert abs(sum(drawn(spark, [long] + [10] * 60, target)) - target) <= 5


def test_longer_documents_are_likelier_drawn(spark):
    taken = drawn(spark, [16] * 2000 + [64] * 2000, 40_000)
    assert abs(sum(taken) - 40_000) <= 8
    assert 1.7 < taken.count(64) / taken.count(16) < 2.4


def test_odd_rows(spark):
    df = odd_documents(spark, "1 AS size")
    assert mix_sources(df).count() == df.count()
    assert mix_sources(empty_documents(spark)).count() == 0
