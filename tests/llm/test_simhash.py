"""SimHash fingerprints bit by bit, and links against comparing all pairs."""

from __future__ import annotations

import random
import re

import numpy as np
import pytest
import xxhash

from tests.llm.rows import empty_documents, odd_documents, prose
from tubelens.llm import simhash
from tubelens.llm.components import connected_components

MASK = (1 << 64) - 1


def signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def plain_fingerprint(text):
    lowered = "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", lowered)
    if not words:
        return 0
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), seed=42) for s in shingles]
    return signed(sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes)))


def groups_of(nodes, edges):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in edges:
        a, b = find(a), find(b)
        root[max(a, b)] = min(a, b)
    return {n: find(n) for n in nodes}


def test_fingerprints_match_counting_bits():
    for text in [None, "", " \n", "One", "one TWO", "É a B c d", "a b c " * 50, prose(1, 300)]:
        assert simhash.fingerprint(text) == plain_fingerprint(text)


def test_every_value_has_a_codeword_within_three_bits():
    values = np.arange(0, 1 << 23, 977)
    own, _ = simhash.golay_keys(values)
    near, _ = simhash._error_patterns()
    code = values ^ near[simhash._syndrome(values)]
    assert not simhash._syndrome(code).any() and (code >> 11 == own).all()
    assert max(bin(v ^ c).count("1") for v, c in zip(values, code)) == 3


@pytest.mark.parametrize("spread", ["far", "crowded"])
def test_links_match_all_pairs(spark, spread):
    rng = random.Random(3)
    nodes = {0, MASK}
    for _ in range(60 if spread == "far" else 2):
        center = rng.getrandbits(64)
        for _ in range(5 if spread == "far" else 150):
            nodes.add(center ^ sum(1 << b for b in rng.sample(range(64), rng.randint(0, 3))))
    edges = [(signed(a), signed(b)) for a in nodes for b in nodes if a < b and (a ^ b).bit_count() <= 2]
    nodes = [signed(n) for n in nodes]
    df = spark.createDataFrame([(n,) for n in nodes], "fp long")
    found = {r["node"]: r["root"] for r in connected_components(simhash.link_fingerprints(df)).collect()}
    assert {n: found.get(n, n) for n in nodes} == groups_of(nodes, edges)


def test_components_of_a_long_chain(spark):
    chain = spark.range(1, 60).selectExpr("(id * 37) % 61 AS a", "((id + 1) * 37) % 61 AS b")
    assert {r["root"] for r in connected_components(chain).collect()} == {1}


def test_odd_rows(spark):
    df = odd_documents(spark, "0 AS fp")
    rows = simhash.group_near_duplicates(df).collect()
    assert len(rows) == df.count()
    by_id = {r["doc_id"]: r for r in rows if r["doc_id"] is not None}
    assert by_id[2]["component_id"] == 1
    assert {by_id[i]["component_id"] for i in (3, 4, 5)} == {3}
    assert simhash.group_near_duplicates(empty_documents(spark)).count() == 0
