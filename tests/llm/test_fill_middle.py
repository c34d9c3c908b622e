"""Fill-in-the-middle texts against a plain version, and back."""

from __future__ import annotations

import hashlib
import re

import pytest
from pyspark.sql import functions as F

from tests.llm.rows import empty_documents, odd_documents, prose
from tubelens.llm import fill_middle
from tubelens.llm.fill_middle import document_fill_in_middle, fill_in_middle, restore_texts

TOKEN = re.compile(r"[\x20\x09-\x0D]*[^\x20\x09-\x0D]+|[\x20\x09-\x0D]+")


def plain_version(doc_id, text):
    """(tokens, form, prefix and middle characters, output) of one text, part by part."""
    text = text or ""
    tokens = TOKEN.findall(text)
    digest = hashlib.sha256(f"42:{'' if doc_id is None else doc_id}".encode()).hexdigest()
    h = [int(digest[i:i + 8], 16) for i in range(0, 32, 8)]
    one, two = sorted(x % (len(tokens) + 1) for x in h[:2])
    prefix, middle, suffix = ("".join(part) for part in (tokens[:one], tokens[one:two], tokens[two:]))
    if not text or re.search("<[PSM]>", text) or h[2] % 100 >= 50:
        return len(tokens), "plain", None, None, text
    if h[3] % 100 < 80:
        return len(tokens), "spm", len(prefix), len(middle), f"<S>{suffix}<P>{prefix}<M>{middle}"
    return len(tokens), "psm", len(prefix), len(middle), f"<P>{prefix}<S>{suffix}<M>{middle}"


def documents(spark):
    # Made up: marks inside texts, halves of marks at their ends, wide characters and odd white space.
    texts = [" a  <P> b", "<P", "P>", "<", "a <S", ">M> ", "é ü  😀\x0b\x0c", "  ", " x", "x ", "", None, "\x1cone\x85two three"]
    rows = [(i * 100 + j, text) for i, text in enumerate(texts) for j in range(25)]
    rows += [(5000 + i, prose(i, i * 3)) for i in range(120)]
    return odd_documents(spark).select("doc_id", "text").unionByName(
        spark.createDataFrame(rows, "doc_id long, text string"))


@pytest.mark.parametrize("block", [7, 1 << 22])
def test_outputs_equal_the_plain_version_and_lead_back(spark, monkeypatch, block):
    monkeypatch.setattr(fill_middle, "BLOCK_BYTES", block)
    batch = documents(spark).toArrow().combine_chunks()
    for first in range(0, batch.num_rows, 97):  # blocks that begin inside a larger array
        some = batch.slice(first, 97)
        ids, texts = some.column(0).to_pylist(), some.column(1)
        drawn = [[int(hashlib.sha256(f"42:{'' if i is None else i}".encode()).hexdigest()[k:k + 8], 16)
                  for k in range(0, 32, 8)] for i in ids]
        import numpy as np
        made = fill_middle.transform_block(texts.combine_chunks(), np.array(drawn))
        assert list(zip(*[c.to_pylist() for c in made])) == [plain_version(*r) for r in zip(ids, texts.to_pylist())]
        back = fill_middle.restore_block(made[4], made[1])[0].to_pylist()
        assert back == [t or "" for t in texts.to_pylist()]


def test_rows_keep_their_columns_and_repeated_rows_stay(spark):
    df = documents(spark).select("*", F.lit(1).alias("form"), F.lit(2).alias("a.b"))
    made = fill_in_middle(df)
    rows = made.collect()
    assert len(rows) == df.count()
    assert {r["form"] for r in rows} == {"plain", "psm", "spm"}
    for r in rows:
        assert tuple(r)[1:] == plain_version(r["row"]["doc_id"], r["row"]["text"])
    back = restore_texts(made, keep=["row"])
    assert all(r["restored"] == (r["row"]["row"]["text"] or "") for r in back.collect())
    assert fill_in_middle(empty_documents(spark)).count() == 0


def test_document_digests(spark, scratch):
    documents(spark).write.parquet(f"{scratch}/documents.parquet")
    found = sorted(map(tuple, document_fill_in_middle(spark, scratch).collect()), key=repr)
    expected = []
    for row in documents(spark).collect():
        n, form, prefix, middle, output = plain_version(row["doc_id"], row["text"])
        expected.append((row["doc_id"], n, form, prefix, middle, hashlib.sha256(output.encode()).hexdigest(),
                         hashlib.sha256((row["text"] or "").encode()).hexdigest()))
    assert found == sorted(expected, key=repr)
