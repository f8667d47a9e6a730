"""Connected components of a distributed edge list."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emporium.session import checkpoint_dir


def connected_components(edges: DataFrame) -> DataFrame:
    """``edges`` (``a``, ``b``) to (``node``, ``component``), the smallest node it is connected to.

    Rounds of two steps turn every component into a star around its smallest node: each node
    first hands its larger neighbours to the smallest one, then its smaller neighbours too.
    Distances to the centre shrink geometrically, so few rounds are needed. Every round is
    checkpointed. Nodes without edges to others are not listed.
    """
    checkpoint_dir(edges.sparkSession)
    low, high = F.least("a", "b").alias("v"), F.greatest("a", "b").alias("u")
    links = edges.filter("a <> b").select(high, low).distinct().checkpoint()
    before = None
    while (state := _summary(links)) != before and state[0]:
        before = state
        around = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        smallest = around.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("m"))
        handed = around.join(smallest, "u").filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = handed.groupBy("u").agg(F.min("v").alias("m"))
        inner = handed.join(smallest, "u").filter("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = smallest.select("u", F.col("m").alias("v")).unionByName(inner).distinct().checkpoint()
    stars = links.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return stars.unionByName(links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct())


def _summary(links: DataFrame) -> tuple:
    row = links.agg(F.count("*").alias("n"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")).alias("s")).first()
    return row["n"], row["s"]
