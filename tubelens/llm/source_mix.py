"""Mixing sources to target weights by Pareto order sampling.

Each source has a target in words. Target over size is the number of
copies its documents should get on average: the whole part is given to
every document, the fraction is drawn. For the draw every document gets
random odds u / (1 - u) and is ranked by them divided by the odds of its
inclusion. Inclusion grows with the square root of the document's size: with
a budget in words, that is the share at which a sample tells most about its
source. Documents are taken in that order until one does not fit; it is left
out, and later ones fill the words still missing. So each source meets its
target as nearly as its short documents allow, no document exceeds the
allowed copies, and the draw repeats exactly.

Documents of one grade (sizes within a factor of two) share their inclusion,
and random numbers cut each grade into even ranges, which are ranked as a
whole. Summing the words per range finds where each one starts, so no task
sorts a whole source.
"""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tubelens.llm.common import read_documents, ship_package, word_count
from tubelens.session import materialize

MAX_COPIES = 3
RANK_RANGES = 1024


def cyclic_weight(source: str = "source", cycle: int = 3) -> Column:
    """Weights 1, 2, ... ``cycle``, repeating over the sources in code-point order, null last."""
    place = F.row_number().over(Window.orderBy(F.col(source).asc_nulls_last()))
    return ((place - 1) % cycle + 1).cast("double")


def source_targets(sizes: DataFrame, weight: Column, max_copies: int = MAX_COPIES) -> DataFrame:
    """Share the words of all sources out again by weight.

    ``sizes`` has one row per source with its ``source_size``. A target
    stops at ``max_copies`` times the source's size and the excess goes to
    the others by weight. Sources fill up in the order of capacity over
    weight, so one running sum finds the level at which the rest share.
    Returns ``sizes`` with ``target``. It works on the list of sources
    alone, never on their documents.
    """
    full = F.col("source_size") * F.lit(float(max_copies)) / F.col("__weight")
    order = Window.orderBy(full, F.col("source").asc_nulls_last())
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    whole = Window.partitionBy()
    level = (F.sum("source_size").over(whole)
             - max_copies * F.coalesce(F.sum("source_size").over(before), F.lit(0))) / F.sum("__weight").over(after)
    staged = sizes.withColumn("__weight", weight).withColumn("__full", full).withColumn("__level", level)
    # The first source that the level does not fill sets the level of all that follow.
    reached = F.struct(F.col("__full").alias("full"), (-F.col("__level")).alias("less"))
    share = -F.min(F.when(F.col("__level") <= F.col("__full"), reached)).over(whole)["less"]
    return staged.withColumn("__share", share).select(
        "source", "source_size",
        F.least(F.col("source_size") * F.lit(float(max_copies)),
                F.coalesce(F.col("__share"), F.col("__full")) * F.col("__weight")).alias("target"))


def _range_starts(sums: DataFrame, targets: DataFrame) -> DataFrame:
    """How many words of its source are drawn before each range, and how many the draw is to fill.

    ``sums`` has the ``words`` of each (source, grade, range). Inclusion grows
    with the square root of a document's size and stops at 1; its expected
    words are the missing ones. Grades fill up from the longest documents
    down, so the first grade that stays below 1 sets the level of the rest.
    """
    scale = F.pow(F.lit(2.0), F.col("grade") / 2)
    down = Window.partitionBy("source").orderBy(F.col("grade").desc())
    longer = F.coalesce(F.sum("words").over(down.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    rest = F.sum(F.col("words") * scale).over(down.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    rate = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    wanted = (targets.withColumnRenamed("source", "__source").withColumn("certain", F.floor(rate + 1e-12))
              .withColumn("missing", F.round(F.col("target") - F.col("certain") * F.col("source_size")).cast("long")))
    grades = (sums.groupBy("source", "grade").agg(F.sum("words").alias("words"))
              .join(wanted, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
              .withColumn("level", F.when(F.col("words") > 0, (F.col("missing") - longer) / rest).otherwise(0.0)))
    first = F.max(F.when(F.col("level") * scale <= 1 + 1e-9, F.struct("grade", "level"))).over(
        Window.partitionBy("source"))["level"]
    inclusion = F.least(F.greatest(first * scale, F.lit(1e-12)), F.lit(1.0))
    shares = grades.select(F.col("source").alias("__source"), F.col("grade").alias("__grade"), "source_size", "target",
                           "certain", "missing", inclusion.alias("inclusion"))
    middle = (F.col("range") + 0.5) / RANK_RANGES
    rank = middle / (1 - middle) * (1 - F.col("inclusion")) / F.col("inclusion")
    earlier = (Window.partitionBy("source").orderBy(rank, F.col("grade").desc(), "range")
               .rowsBetween(Window.unboundedPreceding, -1))
    return (sums.join(shares, F.col("source").eqNullSafe(F.col("__source")) & (F.col("grade") == F.col("__grade")))
            .select(F.col("source").alias("__source"), F.col("grade").alias("__grade"), F.col("range").alias("__range"),
                    "source_size", "target", "certain", "missing", rank.alias("rank"),
                    F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("start")))


def _fill(waiting: pa.Table) -> pa.Table:
    """Which waiting documents of one source fill the words still ``left``: in their order, those that fit.

    The shortest one that does not fit is taken too if that brings the source nearer to its target.
    """
    rows = waiting.sort_by([(c, "ascending") for c in ("rank", "grade", "range", "uniform", "place")])
    sizes, free, left = rows["size"].to_pylist(), rows["free"].to_pylist(), rows["left"][0].as_py()
    added = [0] * len(sizes)
    for i, size in enumerate(sizes):
        added[i] = min(free[i], left // size)
        left -= added[i] * size
    size, last = min(((size, i) for i, size in enumerate(sizes) if added[i] < free[i]), default=(0, 0))
    if size and size < 2 * left:
        added[last] += 1
    return pa.table({"place": rows["place"], "added": pa.array(added, pa.int64())})


def _late_documents(placed: DataFrame) -> DataFrame:
    """Copies (``added``) of documents (``place``) that fill what the first long one left open.

    Less than one document's words are open, and of each grade only the
    first ranges that could fill them wait, so few documents of a source
    meet in one task.
    """
    ship_package(placed.sparkSession)
    gaps = (placed.groupBy("source").agg((F.max("missing") - F.sum(F.col("extra") * F.col("size"))).alias("left"))
            .where("left > 0").withColumnRenamed("source", "__source"))
    waiting = (placed.join(gaps, F.col("source").eqNullSafe(F.col("__source"))).drop("__source")
               .where("size > 0 AND extra < rows AND size < 2 * left").withColumn("free", F.col("rows") - F.col("extra")))
    before = Window.partitionBy("source", "grade").orderBy("range").rowsBetween(Window.unboundedPreceding, -1)
    near = (waiting.groupBy("source", "grade", "range").agg(F.sum(F.col("size") * F.col("free")).alias("words"),
                                                          F.max("left").alias("most"))
            .withColumn("before", F.coalesce(F.sum("words").over(before), F.lit(0))).where("before < 2 * most")
            .select(F.col("source").alias("__source"), F.col("grade").alias("__grade"), F.col("range").alias("__range")))
    return (waiting.join(near, F.col("source").eqNullSafe(F.col("__source")) & (F.col("grade") == F.col("__grade"))
                         & (F.col("range") == F.col("__range")), "left_semi")
            .select("source", "rank", "grade", "range", "uniform", "place", "size", "free", "left")
            .groupBy("source").applyInArrow(_fill, "place string, added long"))


def draw_copies(docs: DataFrame, targets: DataFrame) -> DataFrame:
    """How many copies of each document the mix takes.

    ``docs`` has ``doc_id``, ``text_key``, ``source`` and ``size``;
    ``targets`` is from :func:`source_targets`. Equal rows are drawn as one
    counted row and written out again, so they never crowd a task. A
    document without words, or of a source without any, is taken no time.
    Returns one row per document with ``source_size``, ``target`` and
    ``copies``.
    """
    ident = ["doc_id", "text_key", "source", "size"]
    uniform = (F.shiftrightunsigned(F.xxhash64(F.lit("mix"), "doc_id", "text_key"), 12).cast("double") + 0.5) \
        / float(1 << 52)
    ranged = (docs.groupBy(*ident).agg(F.count(F.lit(1)).alias("rows"))
              .withColumn("grade", F.length(F.bin("size"))).withColumn("uniform", uniform)
              .withColumn("range", F.floor(F.col("uniform") * RANK_RANGES)))
    sums = materialize(ranged.groupBy("source", "grade", "range").agg(
        F.sum(F.col("size") * F.col("rows")).alias("words")), "ranges")
    starts = _range_starts(sums, targets)
    inside = (Window.partitionBy("source", "grade", "range").orderBy("uniform", "doc_id", "text_key", "size")
              .rowsBetween(Window.unboundedPreceding, -1))
    reached = F.col("start") + F.coalesce(F.sum(F.col("size") * F.col("rows")).over(inside), F.lit(0))
    fitting = F.floor((F.col("missing") - reached) / F.col("size"))
    placed = materialize(
        ranged.join(starts, F.col("source").eqNullSafe(F.col("__source")) & (F.col("grade") == F.col("__grade"))
                    & (F.col("range") == F.col("__range"))).drop("__source", "__grade", "__range")
        .withColumn("extra", F.when(F.col("size") > 0, F.least("rows", F.greatest(F.lit(0), fitting))).otherwise(0))
        .withColumn("place", F.to_json(F.struct(*ident), {"ignoreNullFields": "false"})), "placed")
    late = _late_documents(placed)
    return (placed.join(late, "place", "left")
            .withColumn("extra", F.col("extra") + F.coalesce("added", F.lit(0)))
            .withColumn("nth", F.explode(F.sequence(F.lit(1).cast("long"), F.col("rows"))))
            .select(*ident, "source_size", "target",
                    F.when(F.col("size") > 0, F.col("certain") + (F.col("nth") <= F.col("extra")).cast("long"))
                    .otherwise(0).cast("long").alias("copies")))


def mix_sources(df: DataFrame, weight: Column | None = None, doc_id: str = "doc_id", text: str = "text",
                source: str = "source", max_copies: int = MAX_COPIES) -> DataFrame:
    """Copies of every document that bring the sources to their weights.

    ``weight`` is an expression over the column ``source`` of the list of
    sources; by default weights 1, 2, 3 repeat in source order. Null ids,
    sources and texts are values like any other (a null text has no words).
    Only ids, sizes and text hashes are shuffled.
    """
    docs = materialize(df.select(F.col(f"`{doc_id}`").alias("doc_id"), F.xxhash64(F.col(f"`{text}`")).alias("text_key"),
                                 F.col(f"`{source}`").alias("source"),
                                 word_count(F.col(f"`{text}`")).alias("size")), "mix")
    sizes = docs.groupBy("source").agg(F.sum("size").alias("source_size"))
    targets = materialize(source_targets(sizes, weight if weight is not None else cyclic_weight(), max_copies),
                          "targets")
    return draw_copies(docs, targets)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Words that the mix takes of every document, with its source's size and target."""
    mixed = mix_sources(read_documents(spark, data_dir))
    return mixed.select("doc_id", "size", "source_size", "target",
                        (F.col("copies") * F.col("size")).alias("taken"), "copies")
