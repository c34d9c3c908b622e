"""The pipeline's stages on small tables with odd rows."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tests.llm.rows import empty_documents, odd_documents, prose


def documents(spark):
    texts = {i: prose(300 + i, 90) for i in range(200, 240)}
    rows = [(i, t, "en", "ab"[i % 2], len(t)) for i, t in texts.items()]
    rows += [(300 + i, texts[200 + i], "en", "a", 0) for i in range(5)]
    return odd_documents(spark).union(spark.createDataFrame(rows, odd_documents(spark).schema))


def test_decisions_take_effect(spark):
    docs = documents(spark)
    kept = corpus_pipeline.keep_quality(spark, docs, "")
    assert kept.columns == docs.columns
    ids = [r["doc_id"] for r in kept.collect()]
    assert set(range(200, 240)) <= set(ids) and ids.count(2) == 2 and not {3, 4, 5, 7, 8, 9, 10} & set(ids)
    one_each = corpus_pipeline.drop_near_duplicates(spark, kept, "")
    left = [r["doc_id"] for r in one_each.collect()]
    assert len(left) == len(set(left)) and not set(range(300, 305)) & set(left) and set(range(200, 240)) <= set(left)
    mixed = corpus_pipeline.mix_to_weights(spark, one_each, "")
    assert mixed.columns == docs.columns and max(r["count"] for r in mixed.groupBy("doc_id").count().collect()) <= 3


def test_texts_stay_if_no_language_is_known(spark):
    docs = odd_documents(spark).withColumn("lang", F.lit(None).cast("string"))
    kept = corpus_pipeline.keep_known_languages(spark, docs, "")
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] or 0 for r in kept.collect()) == [0, 1, 2, 2, 6, 7, 8, 10]


def test_an_empty_table_goes_through(spark):
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    docs = empty_documents(spark)
    for _, stage in corpus_pipeline.STAGES:
        docs = stage(spark, docs, "")
    assert docs.count() == 0
