"""Toxicity and language models on made-up texts that they have not seen."""

from __future__ import annotations

import random

import numpy as np

from tests.llm.rows import empty_documents, odd_documents
from tubelens.llm import language_id, toxicity
from tubelens.llm.common import labelled_texts

HARMLESS = ["table", "river", "garden", "window", "paper", "yellow", "quiet", "morning", "bridge", "letter"]
INSULTS = ["blockhead", "nitwit", "scoundrel"]
ALPHABETS = {"xa": ["bar", "dok", "tum", "rak"], "xb": ["éli", "oua", "sei", "ieu"], "xc": ["ščo", "žni", "vrh", "ští"]}


def insulting(rng, words):
    text = rng.choices(HARMLESS, k=40)
    text[rng.randrange(40)] = rng.choice(words)
    return " ".join(text)


def test_unseen_misspellings_are_toxic():
    rng = random.Random(1)
    texts = [insulting(rng, INSULTS) for _ in range(150)] + [" ".join(rng.choices(HARMLESS, k=40)) for _ in range(150)]
    model = toxicity.train(texts, [1] * 150 + [0] * 150, [1.0] * 300)

    def logit(text):
        return model.logit(np.array(model.words(text.split())))

    for word in INSULTS + ["blockheadd", "nitwitt", "Scoundrels,"]:
        assert logit(" ".join(HARMLESS * 20 + [word] + HARMLESS * 20)) > 0, word
    assert logit(" ".join(HARMLESS * 40)) < 0


def test_insults_late_in_texts_without_spaces_count(spark):
    rng = random.Random(3)
    made = [("".join(rng.choices(HARMLESS, k=40)), rng.choice(INSULTS)) for _ in range(400)]
    texts = [t[:150] + word * (i % 2) + t[150:] for i, (t, word) in enumerate(made)]  # made up for this test
    model = toxicity.train(texts[:300], [i % 2 for i in range(300)], [1.0] * 300)
    df = spark.createDataFrame(list(enumerate(texts[300:])), "id int, text string")
    rows = toxicity.score_toxicity(df, model).collect()
    found = [sum(r["score"] > 0.5 for r in rows if r["row"]["id"] % 2 == toxic) for toxic in (0, 1)]
    assert found[0] == 0 and found[1] >= 40


def test_the_length_of_a_text_without_spaces_does_not_matter(spark):
    rng = random.Random(4)

    def made(size, toxic):  # made up for this test
        text = "".join(rng.choices(HARMLESS, k=20))
        at = rng.randrange(size - 12)
        return (text[:at] + rng.choice(INSULTS) * toxic + text[at:])[:size]

    texts = [made(rng.choice([40, 60, 70, 90]), i % 2) for i in range(400)]
    model = toxicity.train(texts, [i % 2 for i in range(400)], [1.0] * 400)
    found = {}
    for size in (60, 64, 65, 70):
        df = spark.createDataFrame([(made(size, 1),) for _ in range(400)], "text string")
        found[size] = sum(r["score"] > 0.5 for r in toxicity.score_toxicity(df, model).collect())
    assert min(found.values()) > 320 and max(found.values()) - min(found.values()) < 40, found


def test_labels_join_texts_by_id(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "if(id % 3 = 0, 'same', concat('text ', id)) AS text").unionByName(
        spark.createDataFrame([(1, "another text of one id"), (None, "x"), (7000, None), (7001, "")], "doc_id long, text string"))
    labels = spark.range(8000).selectExpr("id AS doc_id", "if(id = 2, null, int(id < 100)) AS toxic")
    rows, counts = toxicity.labelled_sample(docs, labels, 300, 1000)
    assert counts == {0: 2900, 1: 100}
    assert sum(r["toxic"] for r in rows) == 100 - 34 + 1 and 200 < sum(r["toxic"] == 0 for r in rows) < 400
    assert toxicity.learn_toxicity(docs, labels.where("false")) is None


def test_pieces_of_long_words_hold_every_ngram():
    for size in (1, 16, 17, 25, 26, 64, 65, 500):
        word = "".join(chr(0x4E00 + i) for i in range(size))
        pieces = toxicity.words_of(f"a {word} b")[1:-1]
        assert max(map(len, pieces)) <= toxicity.PIECE
        assert all(any(word[i:i + 8] in p for p in pieces) for i in range(max(1, size - 7)))


def test_toxicity_of_odd_rows(spark):
    model = toxicity.train(["nitwit", "table"], [1, 0], [1.0, 1.0])
    df = odd_documents(spark, "'x' AS score")
    scores = [r["score"] for r in toxicity.score_toxicity(df, model).collect()]
    assert len(scores) == df.count() and all(0 <= s <= 1 for s in scores)
    assert toxicity.score_toxicity(empty_documents(spark), None).count() == 0
    assert toxicity.train(["only", "clean"], [0, 0], [1.0, 1.0]) is None


def test_languages_of_unseen_texts(spark):
    rng = random.Random(2)
    made = [(lang, " ".join("".join(rng.choices(parts, k=2)) for _ in range(30)))
            for _ in range(40) for lang, parts in ALPHABETS.items()]
    model = language_id.train([t for _, t in made[:90]], [lang for lang, _ in made[:90]])
    df = spark.createDataFrame([(lang, t) for lang, t in made[90:]] + [("und", None), ("und", " 12 ?")],
                               "lang string, text string")
    rows = language_id.identify_language(df, model).collect()
    assert all(r["row"]["lang"] == r["lang_pred"] for r in rows)
    odd = odd_documents(spark, "'x' AS lang_pred")
    assert language_id.identify_language(odd, model).count() == odd.count()
    assert {r["lang_pred"] for r in language_id.identify_language(odd, None).collect()} == {"und"}


def test_probabilities_do_not_depend_on_neighbours():
    model = language_id.new_model(["a", "b"], np.random.default_rng(0))
    texts = ["x" * 100_000 + "é" * 200_000, "", "short", None]
    together = language_id.document_probabilities(model, texts)
    alone = np.concatenate([language_id.document_probabilities(model, [t]) for t in texts])
    assert np.allclose(together, alone, atol=1e-4) and np.allclose(together.sum(axis=1), [1, 0, 1, 0], atol=1e-4)


def test_the_learning_sample_is_bounded(spark):
    df = spark.range(5000).selectExpr("concat('text ', id) AS text", "if(id < 50, 'rare', 'common') AS label")
    rows, counts = labelled_texts(df, "text", "label", 100, 1000)
    assert counts == {"rare": 50, "common": 4950}
    assert sum(r["label"] == "rare" for r in rows) == 50
    assert 60 < sum(r["label"] == "common" for r in rows) < 150


def test_copies_do_not_crowd_texts_out_of_the_learning_sample(spark):
    df = spark.range(30_000).selectExpr("concat('text ', id % 20) AS text", "'copied' AS label")
    rows, counts = labelled_texts(df, "text", "label", 400, 1000)
    assert len(rows) == 20 and counts == {"copied": 30_000}
