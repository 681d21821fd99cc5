"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ridegrid.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """(node, component) for every node of links(a, b); component is the smallest node reachable.

    Each round points the larger neighbours of a node at its smallest one, and
    then its smaller neighbours; the number of rounds grows with the logarithm of
    the longest path.  Null ends and self links are ignored; no links give no
    rows.  Only two numbers a round reach the driver.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a IS NOT NULL AND b IS NOT NULL AND a <> b").distinct(), "links")
    near = Window.partitionBy("a")
    seen = None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = (both.withColumn("least", F.least("a", F.min("b").over(near))).where("b > a")
                 .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct())
        small = large.withColumn("least", F.min("b").over(near))
        edges = stored(small.select(F.explode(F.array(F.struct("a", F.col("least").alias("b")),
                                                      F.struct(F.col("b").alias("a"), F.col("least").alias("b")))).alias("e"))
                       .select("e.*").where("a <> b").distinct(), "links")
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen:
            break
        seen = state
    return (edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
            .unionByName(edges.select(F.col("b").alias("node"), F.col("b").alias("component"))).distinct())
