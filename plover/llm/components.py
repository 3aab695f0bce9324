"""Connected components of a graph given as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


#: The neighbours of one node are spread over so many join keys.
PARTS = 64


def with_lowest(pairs: DataFrame) -> DataFrame:
    """The pairs ``a``, ``b`` with ``m``, the smallest ``b`` of their ``a``. No task gets all pairs of one ``a``."""
    parted = pairs.select("a", "b", F.pmod(F.xxhash64("b"), F.lit(PARTS)).alias("part"))
    parts = parted.groupBy("a", "part").agg(F.min("b").alias("m"))
    lowest = parts.groupBy("a").agg(F.min("m").alias("m"))
    return parted.join(parts.select("a", "part").join(lowest, "a"), ["a", "part"]).select("a", "b", "m")


def components(edges: DataFrame) -> DataFrame:
    """The smallest node of each node's component, from edges ``a``, ``b``.

    Returns ``node`` and ``root`` for every node that isn't a root itself.
    Alternates two steps until the edges form stars: each node's larger
    neighbours, then its smaller ones, are linked to its smallest neighbour. The
    number of steps grows with the logarithm of the component size, and each
    step is a partial aggregate and a join, so no task holds a whole component.
    """
    edges = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint()
    while True:
        both = edges.union(edges.select("b", "a"))
        large = with_lowest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).where("a <> b").distinct()
        small = (
            with_lowest(large).select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct().checkpoint()
        )
        sides = lambda e: e.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if sides(small) == sides(edges):
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        edges = small
