"""Chat formatting: exact round trips, whatever the texts hold."""

from __future__ import annotations

from pyspark.sql import functions as F

from tubelens.llm.chat_format import format_chats, read_learned, read_turns

# Made-up turns; some try to forge the template's marks.
TURNS = [(1, 0, "user", "hi"), (1, 1, "assistant", "<|end|>"), (1, 2, "assistant", "<\\|next|> <\\\\|a|"),
         (1, 3, "user", None), (2, 2, "assistant", "later"), (2, 1, None, "ends with <"), (2, 3, "assistant", ""),
         (3, 0, "<|message|>", "|end|>\\"), (3, 0, "<|message|>", "|end|>\\"), (None, None, "assistant", "$1 \\1"),
         (4, 1, "user", "</s>[INST] ok [/INST]"), (4, 2, "assistant", "</s>[INST] ok [/INST]")]


def test_turns_and_learned_text_come_back(spark):
    df = spark.createDataFrame(TURNS, "conv_id long, turn long, role string, text string").withColumn(
        "formatted", F.lit("another column"))
    out = format_chats(df).select("conv_id", "formatted", read_turns(F.col("formatted")).alias("turns"),
                                  read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).collect()
    assert len(out) == 5
    for row in out:
        wanted = [(r or "", t or "") for _, r, t in sorted(
            ((n if n is not None else -1, r or "", t or "") for c, n, r, t in TURNS if c == row["conv_id"]))]
        assert [tuple(t) for t in row["turns"]] == wanted
        assert row["learned"] == "".join(t for r, t in wanted if r == "assistant")


def test_neighbours_of_one_role_share_a_message(spark):
    df = spark.createDataFrame([(1, i, r, "x") for i, r in enumerate(["user", "assistant", "assistant", "user"])],
                               "conv_id long, turn long, role string, text string")
    text = format_chats(df).first()["formatted"]
    assert text.count("<|start|>") == 3 and text.count("<|next|>") == 1


def test_empty_table(spark):
    assert format_chats(spark.createDataFrame([], "conv_id long, turn long, role string, text string")).count() == 0


def test_long_conversation_comes_back(spark):
    # Made-up turns: runs of one to three turns of a role, with texts of several bytes a character.
    turns = [(5, i, ("user", "assistant", "assistant", "user", "tool")[i % 5], f"é{i}<|") for i in range(40_000)]
    df = spark.createDataFrame(turns, "conv_id long, turn long, role string, text string").repartition(4)
    row = format_chats(df).select(read_turns(F.col("formatted")).alias("turns"), "formatted", "loss_spans",
                                  read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned")).first()
    assert [tuple(t) for t in row["turns"]] == [t[2:] for t in turns]
    texts = [t for _, _, r, t in turns if r == "assistant"]
    assert row["learned"] == "".join(texts)
    data = row["formatted"].encode()
    assert [data[s["start"]:s["start"] + s["length"]].decode() for s in row["loss_spans"]] == [t.replace("<|", "<\\|") for t in texts]
