"""Connected components of a table of links, as Spark joins and aggregations."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from mailtrail.session import new_work_dir


def _written(df: DataFrame, path: str) -> DataFrame:
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _handed_over(links: DataFrame, least: DataFrame) -> DataFrame:
    """Links from the neighbours ``b`` of each node to the node's smallest one, ``m``."""
    return links.join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))


def components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from each linked node.

    ``links`` has columns ``a`` and ``b`` of one type that can be ordered, not
    null, in any order and number.  Returns ``node`` and ``component``, also for the smallest nodes.

    Alternates two steps until nothing changes: every node hands its larger
    neighbours to its smallest one, then its smaller neighbours.  Each round
    about halves the longest path, is written to the shared folder and read
    back, so a lost executor costs one round.  Minima are combined before the
    shuffle.  They are written before they are joined: only then does Spark split
    the join of a node with very many links, which it can't right after an aggregation.
    """
    folder = new_work_dir(links.sparkSession, "components")
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = _written(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct(), f"{folder}/0")
    before, turn = None, 0
    while True:
        turn += 1
        both = edges.union(edges.select("b", "a"))
        least = _written(both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m")), f"{folder}/{turn}_all")
        large = _written(_handed_over(both.where("b > a"), least), f"{folder}/{turn}_large")
        least = _written(large.groupBy("a").agg(F.min("b").alias("m")), f"{folder}/{turn}_least")
        small = _handed_over(large, least).union(least.select("a", F.col("m").alias("b")))
        edges = _written(small.where("a <> b").distinct(), f"{folder}/{turn}")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(edges.select("b", "b").distinct())
