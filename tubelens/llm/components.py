"""Connected components of a large graph by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tubelens.session import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Least node of each node's component, as ``node`` and ``root``.

    ``edges`` has the columns ``a`` and ``b``; loops and repeated edges do no
    harm. Each turn points the larger neighbours of every node at its least
    neighbour, then all smaller ones, until nothing changes. The number of
    edges never grows and the turns grow with the logarithm of the size.
    Each turn ends in a written table, which cuts the lineage.
    """
    links = materialize(edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                        .distinct(), "links")
    state = _checksum(links)
    while True:
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
        links = materialize(smaller.select("e.*").where("a <> b").distinct(), "links")
        before, state = state, _checksum(links)
        if state == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _checksum(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first())
