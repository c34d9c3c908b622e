"""Keyed first/last selection and distributed global numbering.

Keeping the first or last row of each key is written as a grouped ``max``
or ``min`` over a struct whose leading fields are the ordering columns and
whose other fields are the rest of the row. Unlike a ``row_number`` window this
is an aggregate with a map-side partial step, so a key holding a large share
of the rows is reduced before the shuffle instead of landing whole in one
task; and the row travels as one value, so columns never mix. Each column
travels once: keys and ordering columns are not repeated in the row.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tubelens.session import materialize

_PICK = "__pick"


def _pick(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str],
          choose: Callable[[Column], Column]) -> DataFrame:
    """One row per key, chosen by the ordering columns and then by the rest of the row.

    Keys keep their place among the output's columns as grouping columns, so
    a later grouping can use the partitioning of this one.
    """
    fields, place = [], {}
    for i, column in enumerate(order):
        if not isinstance(column, str):
            fields.append(column.alias(f"__o{i}"))
        elif column not in keys and column not in place:
            place[column] = f"__o{i}"
            fields.append(F.col(column).alias(f"__o{i}"))
    fields += [F.col(c) for c in df.columns if c not in keys and c not in place]
    picked = df.groupBy(*keys).agg(choose(F.struct(*(fields or [F.lit(True)]))).alias(_PICK))
    return picked.select(*[F.col(c).alias(c) if c in keys else F.col(_PICK)[place.get(c, c)].alias(c)
                           for c in df.columns])


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the greatest by ``order``, then by the whole row.

    Nulls in an ordering column sort before any value, so a null counts as
    earliest. The trailing whole-row comparison makes the pick deterministic
    when the ordering columns tie.
    """
    return _pick(df, keys, order, F.max)


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]) -> DataFrame:
    """One row per key: the least by ``order``, then by the whole row."""
    return _pick(df, keys, order, F.min)


def global_position(df: DataFrame, order: Sequence[Column], name: str = "position",
                    partitions: int | None = None) -> DataFrame:
    """Add the 1-based place of each row in a total order over the whole input.

    The order must be total (end in a unique key), which makes the numbering
    deterministic. Rows are range-partitioned and sorted by the order; each
    row's index inside its partition plus the row count of all earlier
    partitions gives its place. Only one count per partition meets in a
    single task, so no task ever holds the whole input.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = (df.repartitionByRange(n, *order).sortWithinPartitions(*order)
              .withColumn("__pid", F.spark_partition_id())
              .withColumn("__mid", F.monotonically_increasing_id()))
    ranged = ranged.withColumn(
        "__idx", F.col("__mid") - F.shiftleft(F.col("__pid").cast("bigint"), 33)).drop("__mid")
    # The partition of each row depends on sampled range bounds, so the
    # numbered rows are fixed by a checkpoint before counting them.
    ranged = materialize(ranged, "numbered")
    counts = ranged.groupBy("__pid").agg(F.count(F.lit(1)).alias("__n"))
    before = Window.orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("__pid", F.coalesce(F.sum("__n").over(before), F.lit(0)).alias("__off"))
    # One row per partition: a size bound known before the job runs.
    numbered = ranged.join(F.broadcast(offsets), "__pid")
    return numbered.withColumn(name, (F.col("__off") + F.col("__idx") + 1).cast("bigint")) \
        .drop("__pid", "__idx", "__off")
