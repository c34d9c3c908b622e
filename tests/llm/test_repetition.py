"""Repetition measures against plain counting."""

from __future__ import annotations

import re

from tests.llm.rows import empty_documents, odd_documents, prose
from tubelens.llm.repetition import judge_repetition, measure

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_counts(text):
    text = text or ""
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    lines = [line for line in text.split("\n") if WORD.search(line)]
    repeated = sum(line in lines[:i] for i, line in enumerate(lines))
    return [len(words), sum(map(len, words)), sum(c in "#*$%&|<>" for c in text), repeated, len(covered)]


def test_counts_match_plain_counting():
    texts = [None, "", "a b", "a b c", "a b c a b c", "x x x x x", "a\na\n\n a\na ", "#1 *né* #1 *né* #1 *né*\r\n#1",
             "wide space wide space wide space", prose(1, 200), prose(2, 90) + "\n" + prose(2, 90)]
    for text in texts:
        assert measure(text)[:5] == plain_counts(text), text


def test_repeated_passages_are_rejected_and_prose_is_kept(spark):
    once, twice = prose(5, 200), prose(6, 100) + " again " + prose(6, 100)
    df = spark.createDataFrame([(1, once), (2, twice), (3, "too short")], "doc_id long, text string")
    kept = {r["row"]["doc_id"]: r["kept"] for r in judge_repetition(df).collect()}
    assert kept == {1: True, 2: False, 3: False}


def test_odd_rows_and_clashing_columns(spark):
    df = odd_documents(spark, "'mine' AS kept")
    out = judge_repetition(df)
    assert out.count() == df.count()
    assert {r["row"]["kept"] for r in out.collect()} == {"mine"}
    assert judge_repetition(empty_documents(spark)).count() == 0
