"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadsight.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node of (a, b) is connected with: (node, component).

    Every round links the neighbours of each node to the smallest among them,
    first the larger ones, then the smaller ones. What remains in the end is a
    star around each component's smallest node. The number of rounds grows
    with the logarithm of the longest path, and no node's neighbours are ever
    gathered in one place.
    """

    def smallest(rows: DataFrame) -> DataFrame:
        return rows.join(rows.groupBy("a").agg(F.min("b").alias("least")), "a").withColumn("least", F.least("a", "least"))

    links = cut_lineage(edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        small = smallest(large)
        rest = small.where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = cut_lineage(small.select("a", F.col("least").alias("b")).unionAll(rest).distinct())
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionAll(links.select("b", "b").distinct())
