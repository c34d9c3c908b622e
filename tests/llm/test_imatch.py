"""I-Match fingerprints: equal for equal texts, close for edited ones, apart for others."""

from __future__ import annotations

from pyspark.sql import functions as F

from tests.llm.rows import empty_documents, odd_documents, prose
from tubelens.llm.imatch import fingerprint_texts, frequency_band, likeness


def test_likeness_tells_edits_from_other_texts(spark):
    rows = []
    for i in range(60):
        text = prose(i, 150)
        words = text.split(" ")
        rows.append((i, text, " ".join(words[:130] + prose(1000 + i, 20).split(" "))))
    df = spark.createDataFrame(rows, "id long, text string, edited string")
    band = frequency_band(df, most=0.5)
    whole = fingerprint_texts(df, band).select("row.id", F.col("fingerprint").alias("a"))
    edited = fingerprint_texts(df, band, text="edited").select("row.id", F.col("fingerprint").alias("b"))
    other = whole.select((F.col("id") + 1).alias("id"), F.col("a").alias("c"))
    means = whole.join(edited, "id").join(other, "id").agg(
        F.avg(likeness(F.col("a"), F.col("b"))), F.avg(likeness(F.col("a"), F.col("c"))),
        F.avg(likeness(F.col("a"), F.col("a")))).first()
    assert means[0] > 0.25 and means[1] < 0.1 and means[2] == 1.0


def test_terms_outside_the_band_are_left_out(spark):
    df = spark.range(100).selectExpr("concat('all ', if(id < 20, 'some', 'most'), ' only', id) AS text")
    terms = {r["term"] for r in frequency_band(df, least=0.05, most=0.5).collect()}
    assert terms == {"", "some"}


def test_edited_texts_without_a_term_in_the_band_stay_alike(spark):
    words = [f"w{i}" for i in range(100)]
    df = spark.createDataFrame([(" ".join(words), " ".join(words[:98] + ["new"]), " ".join(f"v{i}" for i in range(100)))],
                               "text string, edited string, other string")
    band = frequency_band(spark.range(50).selectExpr("concat('common ', id % 10) AS text"), least=0.05, most=0.5)
    prints = [fingerprint_texts(df, band, text=c).first()["fingerprint"] for c in df.columns]
    found = spark.createDataFrame([tuple(prints)], "a string, b string, c string").select(
        likeness(F.col("a"), F.col("b")), likeness(F.col("a"), F.col("c"))).first()
    assert found[0] > 0.25 and found[1] < 0.1


def test_odd_rows(spark):
    df = odd_documents(spark, "0 AS fingerprint")
    rows = fingerprint_texts(df, frequency_band(df)).collect()
    assert len(rows) == df.count()
    prints = {}
    for r in rows:
        assert prints.setdefault(r["row"]["text"] or "", r["fingerprint"]) == r["fingerprint"]
    none = empty_documents(spark)
    assert fingerprint_texts(none, frequency_band(none)).count() == 0
