"""Connected components of a link table, computed as joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from voltline.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` of the undirected links ``src``-``dst`` to its component's smallest node.

    Alternating large-star and small-star steps hang every node on smaller neighbours until
    nothing changes, in a number of steps that grows with the logarithm of a component's size. The star
    centres only ever gain links to smaller nodes, and each step's result is written out, so a
    lost executor repeats one step. A table without links gives no rows.
    """
    edges = materialize(
        links.where("src <> dst").select(F.greatest("src", "dst").alias("u"), F.least("src", "dst").alias("v")).distinct(), "edges"
    )
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        # Large star: larger neighbours of u hang on the smallest of u and its neighbours.
        nearest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        # Small star: u and its smaller neighbours hang on the smallest of them.
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        edges = materialize(small.where("u <> v").distinct(), "edges")
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component"))\
        .unionAll(edges.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())
