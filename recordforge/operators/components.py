"""Connected components of a graph held as a table of edges.

Alternating large-star and small-star steps: every node hands its neighbours
its smallest neighbour, first the larger ones, then the smaller ones.  Paths
shorten by a constant factor a step, so even a long chain needs few steps,
and there is no limit on their number.  Each step is an aggregate and a join
keyed by node; a node with very many neighbours is aggregated before the
shuffle and its join can be split.  Every step is checkpointed.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _star(edges: DataFrame) -> DataFrame:
    """(node, other, least): each directed edge with the smallest node next to or equal to ``node``."""
    # With the second key the join can't reuse the aggregate's partitions, and Spark splits
    # a skewed join only where both sides are shuffled for it.
    least = edges.groupBy("node").agg(F.min("other").alias("least")).withColumn("check", F.xxhash64("node"))
    joined = edges.withColumn("check", F.xxhash64("node")).join(least, ["node", "check"]).drop("check")
    return joined.withColumn("least", F.least("node", "least"))


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.select("node", "other").unionByName(edges.select(F.col("other").alias("node"), F.col("node").alias("other")))
    s = _star(both)
    return s.where(F.col("other") > F.col("node")).select(F.col("other").alias("node"), F.col("least").alias("other"))


def _small_star(edges: DataFrame) -> DataFrame:
    s = _star(edges)
    onward = s.where(F.col("other") != F.col("least")).select(F.col("other").alias("node"), F.col("least").alias("other"))
    return onward.unionByName(s.select("node", F.col("least").alias("other"))).distinct()


def _is_settled(edges: DataFrame) -> bool:
    """Whether every node has one edge, to a node that has none: then no step changes anything."""
    ends = edges.select(
        F.explode(
            F.array(
                F.struct(F.col("node"), F.lit(1).alias("up"), F.lit(0).alias("down")),
                F.struct(F.col("other").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down")),
            )
        ).alias("end")
    ).select("end.*")
    counts = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return counts.where("up + down > 1 and up > 0").agg(F.count(F.lit(1))).first()[0] == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """(node, label): the smallest node of each component, for the nodes in ``edges``.

    ``edges`` has columns ``src`` and ``dst`` of one orderable type; loops,
    repeated edges and edges with a NULL end are allowed and the last are
    ignored.  An empty table gives an empty result.
    """
    proper = edges.where(F.col("src").isNotNull() & F.col("dst").isNotNull())
    known = proper.select(F.greatest("src", "dst").alias("node"), F.least("src", "dst").alias("other")).distinct().checkpoint()
    current = known.where(F.col("node") != F.col("other"))
    while not _is_settled(current):
        current = _small_star(_large_star(current)).checkpoint()
    loops = known.where(F.col("node") == F.col("other"))
    pairs = current.unionByName(current.select(F.col("other").alias("node"), "other")).unionByName(loops)
    return pairs.groupBy("node").agg(F.min("other").alias("label"))
