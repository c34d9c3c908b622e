"""The filter audit against applying every order to every document."""

from __future__ import annotations

import re
from itertools import permutations

import numpy as np
import pyarrow as pa

from tests.llm.rows import empty_documents, odd_documents, prose
from tubelens.llm import filter_audit
from tubelens.llm.filter_audit import audit_filters, count_words, document_filter_audit, document_term_matrix

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def plain_audit(docs, labels):
    """Rows of the audit, one document and one order at a time."""
    texts = {}
    for doc_id, text, _ in docs:
        if doc_id is not None:
            texts[text or ""] = min(texts.get(text or "", doc_id), doc_id)
    judged = []
    for doc_id, text, lang in docs:
        text = text or ""
        words, first = WORD.findall(text), texts.get(text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 3 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": first is not None and (doc_id is None or first < doc_id)}
        own = [row for row in labels if row[0] == doc_id and doc_id is not None]
        judged.append((lang or "", {f for f in fails if fails[f]}, any(r[1] == 1 for r in own), any(r[2] == 1 for r in own)))
    rows, shapley = {}, {}
    for part in {row[0] for row in judged}:
        for order in map("".join, permutations("ABCDE")):
            left = [row for row in judged if row[0] == part]
            everything = left
            for step, name in enumerate(order, 1):
                gone = [row for row in left if name in row[1]]
                left = [row for row in left if name not in row[1]]
                shapley[part, name] = shapley.get((part, name), 0) + len(gone)
                fails = sum(name in row[1] for row in everything)
                rows[part, order, step] = [len(left), len(gone), fails - len(gone), sum(row[1] == {name} for row in everything),
                                           sum(row[2] for row in gone), sum(row[3] for row in gone)]
    return sorted((*key, *row, shapley[key[0], key[1][key[2] - 1]]) for key, row in rows.items())


def documents(spark):
    # Made up: texts near each filter's bound, symbols, capitals, copies and wide white space.
    texts = [" ".join(["one"] * 150 + ["two"] * 150), prose(5, 400), prose(5, 400), prose(6, 250) + " A" * 60, prose(7, 300) + " #",
             prose(8, 199), prose(8, 200), "\x0b a b \x1c c\x85 " * 90, "X", " ", "A bc | "]
    rows = [(50 + i, text, lang, "s", 0) for i, text in enumerate(texts) for lang in ("en", "fr")[:1 + i % 2]]
    return odd_documents(spark).unionByName(spark.createDataFrame(rows, odd_documents(spark).schema))


def labels(spark):
    rows = [(i, i % 2, int(i % 3 == 0)) for i in range(0, 70, 2)] + [(51, 1, None), (51, 0, 1), (None, 1, 1), (53, None, None), (999, 1, 1)]
    return spark.createDataFrame(rows, "doc_id long, quality int, toxic int")


def test_audit_equals_applying_every_order(spark, scratch, monkeypatch):
    expected = plain_audit([(r["doc_id"], r["text"], r["lang"]) for r in documents(spark).collect()],
                           [tuple(r) for r in labels(spark).collect()])
    documents(spark).repartition(3).write.parquet(f"{scratch}/documents.parquet")
    labels(spark).write.parquet(f"{scratch}/labels.parquet")
    assert sorted(map(tuple, document_filter_audit(spark, scratch).collect())) == expected
    monkeypatch.setattr(filter_audit, "GROUP_BYTES", 1000)  # many groups of words
    assert sorted(map(tuple, audit_filters(documents(spark), labels(spark)).collect())) == expected
    assert audit_filters(empty_documents(spark), labels(spark)).count() == 0


def test_words_have_one_number_in_all_shards(spark, monkeypatch):
    monkeypatch.setattr(filter_audit, "GROUP_BYTES", 1000)
    docs = documents(spark).selectExpr("doc_id", "'' AS part", "encode(text, 'UTF-8') AS text_key", "coalesce(text, '') AS text")
    word_of, number_of, seen = {}, {}, 0
    for shard in document_term_matrix(docs.repartition(4)).collect():
        ends = filter_audit._unpack(shard["row_ends"], "<i8")
        columns, counts = filter_audit._unpack(shard["columns"], "<i8"), filter_audit._unpack(shard["counts"], "<i4")
        texts = filter_audit._unpack_table(bytes(shard["docs"])).column(2).to_pylist()
        for text, start, end in zip(texts, [0, *ends], ends):
            words = WORD.findall((text or b"").decode())
            assert sorted(counts[start:end].tolist()) == sorted(words.count(w) for w in set(words))
            once = {w for w in words if words.count(w) == 1}
            if len(once) == 1:
                word, = once
                number = int(columns[start:end][counts[start:end] == 1][0])
                assert word_of.setdefault(number, word) == word and number_of.setdefault(word, number) == number
            seen += 1
    assert seen == docs.count() and number_of


def test_counts_of_blank_texts():
    words, ends, columns, counts = count_words(pa.array([" ", "", "b a b", " a"]))
    assert words.to_pylist() == ["b", "a"] and ends.tolist() == [0, 0, 2, 3]
    assert columns.tolist() == [0, 1, 1] and counts.tolist() == [2, 1, 1]
    assert all(len(x) == 0 for x in count_words(pa.array(["  "]))[2:]) and np.all(count_words(pa.array(["  "]))[1] == 0)
