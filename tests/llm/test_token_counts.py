"""Counts after random edits against encoding the whole text again."""

from __future__ import annotations

import os
import random

import pytest

from tests.llm.rows import empty_documents, odd_documents, prose
from tubelens.llm import byte_bpe, token_counts


@pytest.fixture(scope="module")
def ranks():
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks(byte_bpe.default_rank_path())


def test_counts_follow_random_edits(ranks, monkeypatch):
    monkeypatch.setattr(token_counts, "SEGMENT_CHARS", 12)
    count = token_counts.WordCounter(ranks)
    rng = random.Random(4)
    for seed in range(60):
        text = prose(seed, rng.choice([0, 1, 5, 60]))
        segments = token_counts.cut_segments(text)
        tree = token_counts.TokenTree(segments, [count(s) for s in segments], count)
        for _ in range(25):
            start, length = rng.randint(0, len(text) + 2), rng.choice([0, 1, 2, 9, 40])
            new = rng.choice(["", " ", "  ", "x", " y", "z ", "\n", "it's", "12", " new words here "])
            tree.replace(start, length, new)
            text = text[:start] + new + text[start + length:]
            assert "".join(tree.segments) == text
            assert tree.tokens[1] == len(count.encoding.encode_ordinary(text)), repr(text)


def test_a_small_edit_encodes_little(ranks):
    count = token_counts.WordCounter(ranks)
    segments = token_counts.cut_segments(prose(1, 5000))
    tree = token_counts.TokenTree(segments, [count(s) for s in segments], count)
    tree.replace(10_000, 3, "abc")
    assert tree.encoded_chars < 4 * token_counts.SEGMENT_CHARS


def test_odd_rows(spark, ranks):
    df = odd_documents(spark, "0 AS n_tokens")
    built = token_counts.build_trees(df, ranks)
    assert built.count() == df.count()
    edited = token_counts.apply_edits(built.selectExpr(
        "row", "row.text AS text", "leaves", "array(named_struct('start', 1, 'length', 2, 'text', 'é'), null) AS edits"), ranks)
    rows = edited.collect()
    encode = token_counts.WordCounter(ranks).encoding.encode_ordinary
    assert all(r["n_tokens"] == len(encode(r["text"])) for r in rows) and len(rows) == df.count()
    assert token_counts.build_trees(empty_documents(spark), ranks).count() == 0
