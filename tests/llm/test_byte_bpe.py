"""Token ids against the tokenizer library, and exact round trips."""

from __future__ import annotations

import os

import pytest
import tiktoken

from tests.llm.rows import empty_documents, odd_documents, prose
from tubelens.llm import byte_bpe


@pytest.fixture(scope="module")
def ranks():
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return byte_bpe.read_ranks(os.path.join(folder, byte_bpe.RANK_FILE))


# Made-up texts with every kind of boundary between words and spaces.
TEXTS = [None, "", " ", "  ", " a", "a ", "a  b", "a \n b", "a\n\nb  \n", "it's we'll 'S", "x\x1c y \x85z　 w", "½² a1٣ b_c",
         " hard space", "a\tb\r\n c", "😀 👩‍👩‍👧 é", "<|endoftext|> x", "z" * 5000, " " * 3000 + "end", "1 234 5,6 --- ...!"]


def test_ids_match_the_library_and_decode_exactly(spark, ranks):
    library = tiktoken.Encoding("whole", pat_str=byte_bpe.PATTERN, mergeable_ranks=ranks, special_tokens={})
    texts = TEXTS + [prose(i, 50) for i in range(30)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3, "doc_id")
    rows = byte_bpe.decode_ids(byte_bpe.encode_texts(df, ranks), ranks).collect()
    assert len(rows) == len(texts)
    for row in rows:
        text = row["row"]["text"] or ""
        assert row["ids"] == library.encode_ordinary(text), repr(text[:50])
        assert bytes(row["decoded"]) == text.encode()


def test_odd_rows(spark, ranks):
    df = odd_documents(spark, "0 AS block").withColumnRenamed("lang", "ids")
    assert byte_bpe.encode_texts(df, ranks).count() == df.count()
    assert byte_bpe.encode_texts(empty_documents(spark), ranks).count() == 0
