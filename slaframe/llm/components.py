"""Connected components of a graph held in a DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slaframe.session import materialize


def _stars(edges: DataFrame, larger: bool) -> DataFrame:
    """One half of a round: every node ties its larger (or else its smaller) neighbours to the smallest one it knows."""
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    known = both if larger else both.where("v < u")
    least = known.groupBy("u").agg(F.min("v").alias("least")).select("u", F.least("u", "least").alias("least"))
    tied = known.join(least, "u")
    tied = tied.where("v > u") if larger else tied
    pairs = tied.select(F.col("least").alias("a"), F.col("v").alias("b"))
    pairs = pairs if larger else pairs.union(least.select(F.col("least").alias("a"), F.col("u").alias("b")))
    return pairs.where("a < b").distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of ``edges`` (``a``, ``b``) reaches: ``node``, ``component``.

    Alternates large-star and small-star rounds until every component is a star around its smallest node,
    which takes a number of rounds that grows with the logarithm of the number of nodes.  Every round is
    written, so a lost executor repeats one round at most.  Nodes without edges don't appear.
    """
    edges = materialize(edges.where("a <> b").select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct())
    state = lambda frame: frame.agg(F.count("*"), F.expr("bit_xor(xxhash64(a, b))")).first()
    before, now = None, state(edges)
    while before != now:
        edges = materialize(_stars(_stars(edges, larger=True), larger=False))
        before, now = now, state(edges)
    return edges.select(F.col("b").alias("node"), F.col("a").alias("component")).union(edges.select("a", "a").distinct())
