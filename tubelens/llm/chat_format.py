"""Chat formatting with relational and array expressions only.

A conversation's rows are collected as structs, sorted by turn, and
neighbours of the same role are merged into one message that keeps the
texts apart by a mark. Texts and roles are escaped, so that no text can
forge a mark, and unescaping gives back exactly what went in. Beside the
formatted string stand the spans that a model learns from: the assistant's
texts, without any mark. Spans count UTF-8 bytes, so that reading one does
not walk over the text before it. No step copies what is done for each
further turn, so long conversations take little more than their share.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tubelens.sources.tables import table_path

# The template: START role BODY text (NEXT text)* END. Every mark begins with "<|".
START = "<|start|>"
BODY = "<|message|>"
NEXT = "<|next|>"
END = "<|end|>"
LEARNED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Put one more backslash between ``<`` and ``|``, so that ``<|`` never occurs."""
    return F.regexp_replace(text, r"<(\\*)\|", r"<$1\\|")


def unescape(text: Column) -> Column:
    """Undo :func:`escape`."""
    return F.regexp_replace(text, r"<(\\*)\\\|", r"<$1|")


def merge_turns(turns: Column) -> Column:
    """Merge sorted turns of (turn, role, text), at least one, into messages of (role, texts)."""

    def role(place: Column) -> Column:
        return F.get(turns, place)["role"]

    begins = F.filter(F.sequence(F.lit(0), F.size(turns) - 1), lambda i: ~role(i).eqNullSafe(role(i - 1)))
    ends = F.concat(F.slice(begins, F.lit(2), F.size(turns)), F.array(F.size(turns)))
    return F.transform(F.arrays_zip(begins.alias("begin"), ends.alias("end")), lambda m: F.struct(
        role(m["begin"]).alias("role"), F.slice(turns, m["begin"] + 1, m["end"] - m["begin"])["text"].alias("texts")))


def _pieces(message: Column) -> Column:
    """A message as marks and escaped texts, each with whether it is learned."""

    def piece(text: Column, learned) -> Column:
        return F.struct(text.alias("text"), F.coalesce(learned, F.lit(False)).alias("learned"))

    mark = F.lit(False)
    learned = message["role"] == LEARNED_ROLE
    texts = F.transform(message["texts"], lambda text, i: F.array(
        piece(F.when(i > 0, F.lit(NEXT)).otherwise(F.lit("")), mark), piece(escape(text), learned)))
    head = piece(F.concat(F.lit(START), escape(message["role"]), F.lit(BODY)), mark)
    return F.concat(F.array(head), F.flatten(texts), F.array(piece(F.lit(END), mark)))


def _running_sums(numbers: Column) -> Column:
    """Sum of each number and all before it: every pass adds the sums twice as far back as the last one."""
    strides = F.transform(F.sequence(F.lit(0), F.ceil(F.log2(F.size(numbers))).cast("int")), lambda k: F.pow(F.lit(2), k).cast("int"))
    return F.aggregate(strides, numbers.cast("array<int>"), lambda sums, stride: F.transform(
        sums, lambda n, i: n + F.coalesce(F.get(sums, i - stride), F.lit(0))).cast("array<int>"))


def _learned_spans(pieces: Column) -> Column:
    """Start (from 0) and length, in bytes, of every learned piece."""
    ends = _running_sums(F.transform(pieces, lambda piece: F.octet_length(piece["text"])))
    learned = F.filter(F.arrays_zip(pieces.alias("piece"), ends.alias("end")), lambda p: p["piece"]["learned"])
    return F.transform(learned, lambda p: F.struct(
        (p["end"] - F.octet_length(p["piece"]["text"])).alias("start"), F.octet_length(p["piece"]["text"]).alias("length")))


def format_chats(df: DataFrame, conv_id: str = "conv_id", turn: str = "turn", role: str = "role",
                 text: str = "text") -> DataFrame:
    """One formatted string per conversation, as ``conv_id``, ``formatted`` and ``loss_spans``.

    Turns are sorted by number (null first), then role and text, so ties
    and repeated rows stay and have a fixed order. Null roles and texts are
    empty. Rows without a conversation id form one conversation. Other
    columns are ignored; an empty table gives an empty result.
    """
    row = F.struct(F.col(f"`{turn}`").alias("turn"), F.coalesce(F.col(f"`{role}`"), F.lit("")).alias("role"),
                   F.coalesce(F.col(f"`{text}`"), F.lit("")).alias("text"))
    turns = df.groupBy(F.col(f"`{conv_id}`").alias("conv_id")).agg(F.sort_array(F.collect_list(row)).alias("turns"))
    pieces = turns.select("conv_id", F.flatten(F.transform(merge_turns(F.col("turns")), _pieces)).alias("pieces"))
    return pieces.select("conv_id", F.array_join(F.col("pieces")["text"], "").alias("formatted"),
                         _learned_spans(F.col("pieces")).alias("loss_spans"))


def read_turns(formatted: Column) -> Column:
    """The turns of a formatted string, as an array of (role, text) with the texts unescaped."""
    def quoted(mark):
        return mark.replace("|", r"\|")

    def read(message: Column) -> Column:
        role = F.substring_index(F.substring(message, len(START) + 1, 2 ** 31 - 1), BODY, 1)
        body = F.element_at(F.split(message, quoted(BODY), 2), 2)
        return F.transform(F.split(body, quoted(NEXT), -1), lambda text: F.struct(
            unescape(role).alias("role"), unescape(text).alias("text")))

    messages = F.filter(F.split(formatted, quoted(END), -1), lambda m: m != "")
    return F.flatten(F.transform(messages, read))


def read_learned(formatted: Column, spans: Column) -> Column:
    """All text under the loss mask, unescaped and joined without anything between."""
    # The array holds the bytes once for all spans.
    return F.transform(F.array(formatted.cast("binary")), lambda data: F.array_join(F.transform(spans, lambda s: unescape(
        data.substr(s["start"] + 1, s["length"]).cast("string"))), ""))[0]


def chat_digests(conversations: DataFrame) -> DataFrame:
    """Format conversations and describe them as read back from the formatted strings."""
    read = format_chats(conversations).select(
        "conv_id", F.col("formatted"), read_turns(F.col("formatted")).alias("turns"),
        read_learned(F.col("formatted"), F.col("loss_spans")).alias("learned"))
    listed = F.array_join(F.transform("turns", lambda t: F.concat(t["role"], F.lit("\n"), t["text"], F.lit("\n"))), "")
    return read.select("conv_id", F.size("turns").cast("long").alias("n_turns"),
                       F.sha2(listed, 256).alias("turns_sha256"),
                       F.char_length("learned").cast("long").alias("loss_chars"),
                       F.sha2("learned", 256).alias("loss_sha256"),
                       F.char_length("formatted").cast("long").alias("formatted_chars"))


def conversation_formats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digests of every formatted conversation of a data folder."""
    return chat_digests(spark.read.parquet(table_path(data_dir, "conversations")))
