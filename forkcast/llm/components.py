"""Connected components of a large graph, by repeated Spark joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from forkcast.llm.rows import written


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node reachable, for every linked node but the roots themselves.

    ``links`` has two long columns, ``a`` and ``b``. Each round hangs a
    node's larger neighbours, then its smaller ones, onto the smallest it
    knows, until nothing moves; the rounds grow with the logarithm of the
    longest chain. Every round is written to the shared folder, so a lost
    executor costs no earlier round. So are the smallest neighbours before they
    are joined: adaptive execution can then split the links of a node that
    has very many.
    """
    edges = written(_pairs(links), "links")
    state = None
    while (now := edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()) != state:
        state = now
        edges = written(_hang_smaller(written(_hang_larger(edges), "links")), "links")
    return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _pairs(links: DataFrame) -> DataFrame:
    """Each link once, from its larger node to its smaller one."""
    larger, smaller = F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")
    return links.where("a != b").select(larger, smaller).distinct()


def _hang_larger(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("b", "a"))
    lowest = written(both.groupBy("a").agg(F.least("a", F.min("b")).alias("low")), "smallest-neighbours")
    return _pairs(both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b")))


def _hang_smaller(edges: DataFrame) -> DataFrame:
    lowest = written(edges.groupBy("a").agg(F.min("b").alias("low")), "smallest-neighbours")
    moved = edges.join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    return _pairs(moved.union(lowest.select("a", "low")))
