"""Connected components by joins and aggregates alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripaudit.session import shared_dir


def smallest_reachable(links: DataFrame) -> DataFrame:
    """For each node of ``links`` (``a, b``) but the smallest of its component: that smallest one.

    Returns ``id, component_id``. Each round hangs every node's larger
    neighbours on its smallest one, then its smaller neighbours too, which
    turns any graph into stars in few rounds without ever gathering the
    neighbours of a node. Rounds are cut by checkpoints in the cluster's shared
    folder; Spark deletes them with
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    def hang(edges: DataFrame, both_ways: bool) -> DataFrame:
        """``edges`` has larger node ``b`` and smaller node ``a``."""
        if both_ways:
            seen = edges.union(edges.select("b", "a"))
            lowest = seen.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
            moved = seen.where("b > a").join(lowest, "a").select(F.col("low").alias("a"), "b")
        else:
            lowest = edges.groupBy("b").agg(F.min("a").alias("low"))
            moved = edges.join(lowest, "b").select(F.col("low").alias("a"), F.col("a").alias("b")) \
                .union(lowest.select(F.col("low").alias("a"), "b"))
        return moved.where("a < b").distinct()

    def state(edges: DataFrame) -> tuple:
        return tuple(edges.select(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())

    shared_dir(links.sparkSession)
    edges = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")) \
        .where("a < b").distinct().checkpoint()
    before = None
    while (now := state(edges)) != before:
        before = now
        edges = hang(hang(edges, True), False).checkpoint()
    return edges.select(F.col("b").alias("id"), F.col("a").alias("component_id"))
