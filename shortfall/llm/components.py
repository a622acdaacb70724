"""Connected components of links between documents."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shortfall.session import checkpoint_dir


def components(links: DataFrame) -> DataFrame:
    """``id, component`` of every id in ``links`` (``a, b``): the smallest id it is linked with.

    Alternates two steps until nothing changes: each node hands the smallest id
    it knows to its larger neighbours, then to its smaller ones and itself.
    Every step is a grouped minimum and a join, so a node with very many links
    is combined before the shuffle, and chains shorten by half or more each time.
    """
    checkpoint_dir(links.sparkSession)

    def smallest(edges: DataFrame) -> DataFrame:
        return edges.join(edges.groupBy("a").agg(F.min("b").alias("least")), "a")

    # Both ends of an edge come from one row, as reading the edges twice would double the tasks of each step.
    def larger(edges: DataFrame) -> DataFrame:
        both = edges.select(F.inline(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
        return (smallest(both).filter("b > a")
                .select(F.col("b").alias("a"), F.least("least", "a").alias("b")).distinct())

    def smaller(edges: DataFrame) -> DataFrame:
        least = F.col("least").alias("b")
        return (smallest(edges).select(F.inline(F.array(F.struct("a", least), F.struct(F.col("b").alias("a"), least))))
                .filter("a > b").distinct())

    edges = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen = None
    while True:
        edges = smaller(larger(edges)).checkpoint()
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    # Now every node is linked with the smallest of its component alone.
    return edges.select(F.inline(F.array(F.struct(F.col("a").alias("id"), F.col("b").alias("component")),
                                         F.struct(F.col("b").alias("id"), F.col("b").alias("component"))))).distinct()
