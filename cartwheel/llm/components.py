"""Connected components of a graph that may be larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartwheel.session import run_dir
from cartwheel.sources import write_table


def _smallest(edges: DataFrame) -> DataFrame:
    """The smallest neighbour of each node ``a``."""
    return edges.groupBy("a").agg(F.min("b").alias("low"))


def connected_components(links: DataFrame) -> DataFrame:
    """Label each linked node with the smallest node that it can reach.

    ``links`` has two columns of the same ordered type, one row per undirected
    link.  Alternates large-star and small-star steps until the links no
    longer change, when they form one star per component.  Each step writes
    its links to the shared folder; hubs are reduced before each shuffle and
    met again in a plain join, whose large partitions Spark splits.

    Returns ``node`` and ``root`` for every node that is not its own root.
    Null ends and links from a node to itself are ignored.
    """
    spark = links.sparkSession
    folder = run_dir(spark, "components")
    edges = links.toDF("a", "b").where("a <> b")
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    seen, step = None, 0
    while True:
        edges = write_table(edges, f"{folder}/{step}")
        state = edges.agg(
            F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))
        ).first()
        if state == seen:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, step = state, step + 1
        # Large star: larger neighbours move to the smallest node around.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = _smallest(both).withColumn("low", F.least("a", "low"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        # Small star: a node and its smaller neighbours move to the smallest of these.
        large = write_table(large.distinct(), f"{folder}/{step}-large")
        moved = large.join(_smallest(large), "a").where("b > low")
        edges = (
            _smallest(large)
            .toDF("a", "b")
            .unionByName(moved.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .distinct()
        )
