"""Connected components of links between integer ids, by alternating stars."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rentlens.llm.storage import stored


def _beside_least(edges: DataFrame) -> DataFrame:
    """The distinct links (a, b), each with the least id next to a; they move between tasks once."""
    return edges.repartition("a").distinct().withColumn("least", F.min("b").over(Window.partitionBy("a")))


def components(links: DataFrame) -> DataFrame:
    """Label each linked id with the smallest id that it can reach.

    links has the columns a and b, in any order and with repeats; loops and nulls are
    ignored. Returns node and component, for linked ids only. Each round makes every
    id point to smaller ones, first its larger neighbours, then its smaller ones; a
    round never has more links than the one before, and the number of rounds grows
    with the logarithm of the longest path.
    """
    low, high = F.least("a", "b"), F.greatest("a", "b")
    edges = stored(links.where("a <> b").select(high.alias("a"), low.alias("b")).distinct())
    before = None
    while True:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        large = _beside_least(both).where("b > a").select(F.col("b").alias("a"), F.least("least", "a").alias("b"))
        small = _beside_least(large)
        edges = stored(small.select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b")).where("a <> b").distinct())
        now = edges.agg(F.count("*"), F.sum(F.col("b").cast("decimal(38,0)")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
