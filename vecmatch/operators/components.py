"""Connected components of a graph held in DataFrames."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vecmatch.sources.storage import shared_root


def connected_components(edges: DataFrame, left: str, right: str) -> DataFrame:
    """Component of every node that has an edge: columns ``node, component`` (its smallest node).

    Each round sends every node to the neighbour (or itself) with the smallest hash under a seed
    of that round, then replaces both ends of each edge by their targets. About half of the
    remaining nodes disappear per round, whatever the shape of the graph, so a chain of a
    million links takes about twenty rounds. Edges with a null end and loops are ignored.
    """
    shared_root(edges.sparkSession)
    ends = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct().checkpoint()
    roots = ends.select(F.explode(F.array("a", "b")).alias("node")).distinct().withColumn("root", F.col("node"))
    seed = 0
    while not ends.isEmpty():
        seed += 1

        def order(c: str):
            return F.struct(F.xxhash64(F.lit(seed), c).alias("hash"), F.col(c).alias("node"))

        both = ends.union(ends.select("b", "a"))
        target = (
            both.groupBy("a").agg(F.min(order("b")).alias("best"))
            .select("a", F.least("best", order("a")).getField("node").alias("to"))
        )
        target = target.toDF("old", "new").checkpoint()
        roots = (
            roots.join(target, roots["root"] == target["old"], "left")
            .select("node", F.coalesce("new", "root").alias("root")).checkpoint()
        )
        to_a, to_b = target.toDF("a", "new_a"), target.toDF("b", "new_b")
        ends = (
            ends.join(to_a, "a").join(to_b, "b").select(F.col("new_a").alias("a"), F.col("new_b").alias("b"))
            .where("a <> b").distinct().checkpoint()
        )
    smallest = roots.groupBy("root").agg(F.min("node").alias("component"))
    return roots.join(smallest, "root").select("node", "component")
