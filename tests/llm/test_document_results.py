"""What the queries over a documents table return, recomputed for every document in plain Python."""

from __future__ import annotations

import hashlib
import os
import re
import zlib
from collections import Counter

import pytest
import tiktoken

from tests.llm.rows import odd_documents, prose
from tests.llm.test_repetition import plain_counts
from tests.llm.test_simhash import groups_of, plain_fingerprint
from tubelens.llm import byte_bpe, repetition, sharding, simhash, source_mix

# The split pattern that the vocabulary's publisher states.
PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """A folder with a documents table, and its rows."""
    folder = str(tmp_path_factory.mktemp("corpus"))
    words = prose(40, 200).split(" ")
    near = " ".join(words[:-1] + ["other"])
    rows = [(100 + i, text, "en", source, 0) for i, (text, source) in enumerate(
        [(" ".join(words), "a"), (near, "b"), (" ".join(words).upper(), "c")] + [(prose(50 + i, 60 + i), "abcd"[i % 4]) for i in range(40)])]
    odd = odd_documents(spark)
    odd.unionByName(spark.createDataFrame(rows, odd.schema)).repartition(3).write.parquet(f"{folder}/documents.parquet")
    return folder, spark.read.parquet(f"{folder}/documents.parquet").collect()


def digest(data: bytes) -> str:
    return hashlib.sha256(data).hexdigest()


def test_tokens(spark, corpus, monkeypatch):
    folder, docs = corpus
    if not os.environ.get("TOKENIZER_DIR"):
        pytest.skip("TOKENIZER_DIR is not set")
    ranks = byte_bpe.read_ranks(byte_bpe.default_rank_path())
    library = tiktoken.Encoding("whole", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens={})
    expected = Counter()
    for doc in docs:
        ids = library.encode_ordinary(doc["text"] or "")
        expected[doc["doc_id"], len(ids), digest(" ".join(map(str, ids)).encode()), digest((doc["text"] or "").encode())] += 1
    assert Counter(map(tuple, byte_bpe.document_tokens(spark, folder).collect())) == expected
    monkeypatch.setattr(byte_bpe, "KNOWN_WORDS", 1)  # tasks that keep almost no word give the same ids
    assert Counter(map(tuple, byte_bpe.document_tokens(spark, folder).collect())) == expected


def test_decoding_replaces_a_column_of_the_same_name(spark):
    df = spark.createDataFrame([("mine", [1, 0]), ("mine", None)], "decoded string, ids array<int>")
    rows = byte_bpe.decode_ids(df, {b"a": 0, b"b": 1}).collect()
    assert [(r["ids"], bytes(r["decoded"])) for r in rows] == [([1, 0], b"ba"), (None, b"")]


def test_near_duplicates(spark, corpus):
    folder, docs = corpus
    prints = {(d["doc_id"], d["text"]): plain_fingerprint(d["text"]) for d in docs}
    known = set(prints.values())
    group = groups_of(known, [(a, b) for a in known for b in known if a < b and ((a ^ b) & (1 << 64) - 1).bit_count() <= 2])
    least = {}
    for (doc_id, _), fp in prints.items():
        if doc_id is not None:
            least[group[fp]] = min(least.get(group[fp], doc_id), doc_id)
    expected = Counter((d["doc_id"], f"{prints[d['doc_id'], d['text']] & (1 << 64) - 1:016x}",
                        least.get(group[prints[d["doc_id"], d["text"]]])) for d in docs)
    assert Counter(map(tuple, simhash.document_near_duplicates(spark, folder).collect())) == expected


def test_quality(spark, corpus):
    folder, docs = corpus
    names = ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed"]
    short = [d for d in docs if len(d["text"] or "") < 50_000]  # plain counting takes the square of the words
    expected = Counter()
    for doc in short:
        n, *rest = plain_counts(doc["text"])
        expected[doc["doc_id"], n, *rest, n < 50 or 100 * rest[-1] > 50 * n] += 1
    rows = repetition.document_quality(spark, folder).collect()
    long_ids = {d["doc_id"] for d in docs} - {d["doc_id"] for d in short}
    assert len(rows) == len(docs) and all(not r["kept"] for r in rows if r["base_failed"])
    assert Counter(tuple(r[n] for n in names) for r in rows if r["doc_id"] not in long_ids) == expected


def test_mix(spark, corpus):
    folder, docs = corpus
    sizes, size_of = Counter(), Counter()
    for doc in docs:
        size = len(re.findall(r"[^\x20\x09-\x0D]+", doc["text"] or ""))
        sizes[doc["source"]] += size
        size_of[doc["doc_id"], size] += 1
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: i % 3 + 1 for i, s in enumerate(order)}
    full, left = {}, sum(sizes.values())
    while True:
        free = [s for s in order if s not in full]
        total = sum(weights[s] for s in free)
        over = [s for s in free if left * weights[s] / total > 3 * sizes[s]]
        if not over:
            break
        for s in over:
            full[s] = 3 * sizes[s]
        left = sum(sizes.values()) - sum(full.values())
    targets = full | {s: left * weights[s] / total for s in free}
    rows = source_mix.document_mix(spark, folder).collect()
    assert len(rows) == len(docs)
    by_total = {(sizes[s], round(targets[s], 3)) for s in order}
    assert {(r["source_size"], round(r["target"], 3)) for r in rows} == by_total
    assert Counter((r["doc_id"], r["size"]) for r in rows) == size_of
    assert all(r["taken"] <= 3 * r["size"] and (r["taken"] == 0 or r["taken"] % r["size"] == 0) for r in rows)
    assert Counter(map(tuple, source_mix.document_mix(spark, folder).collect())) == Counter(map(tuple, rows))


def test_shards(spark, corpus):
    folder, docs = corpus
    rows = sharding.document_shards(spark, folder).collect()
    texts = [(d["doc_id"], (d["text"] or "").encode()) for d in docs]
    assert Counter((r["doc_id"], r["size"], r["text_crc32"]) for r in rows) == Counter((i, len(t) + 1, zlib.crc32(t)) for i, t in texts)
    for shard in {r["shard"] for r in rows}:
        slots = sorted(r["slot"] for r in rows if r["shard"] == shard)
        assert slots == list(range(len(slots)))
    assert {r["law"] for r in rows} == {"key"} and {r["shard"] for r in rows} <= set(range(8))
    assert all(r["grown_shard"] in (r["shard"], 8) for r in rows)
