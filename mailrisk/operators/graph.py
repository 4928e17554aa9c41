"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mailrisk.session import new_work_path


def _stored(rows: DataFrame) -> DataFrame:
    path = new_work_path(rows.sparkSession, "links")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def _with_least(links: DataFrame) -> DataFrame:
    """Each link (node, other) with the least of its node and all the node's others."""
    least = links.groupBy("node").agg(F.min("other").alias("least"))
    return links.join(least, "node").select("node", "other", F.least("node", "least").alias("least"))


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of ``links`` (a, b); the component is its least node.

    In turns, the greater others of each node are tied to the least node around it, and then the smaller ones, until
    every node hangs on the least one of its component. The number of turns grows with the logarithm of the
    longest chain. Each turn is written, so joins on a node with very many links can be split at run time.
    """
    pairs = _stored(links.where("a <> b").select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("other")).distinct())
    while True:
        both = pairs.union(pairs.select(F.col("other").alias("node"), F.col("node").alias("other")))
        large = _stored(_with_least(both).where("other > node").select(F.col("other").alias("node"), F.col("least").alias("other")).distinct())
        tied = _with_least(large)
        small = _stored(tied.select("node", F.col("least").alias("other")).union(tied.where("other > least").select("other", "least")).distinct())
        if small.exceptAll(pairs).isEmpty() and pairs.exceptAll(small).isEmpty():
            return pairs.select("node", F.col("other").alias("component")).union(pairs.select("other", "other").distinct())
        pairs = small
