"""Connected components of an edge table, by repeated joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quillcast.sources.sinks import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """``(node, component)`` for every node of ``edges(a, b)``; the component is its smallest node.

    Alternates two steps until only stars are left: every node hands its larger
    neighbours to its smallest neighbour, then its smaller ones.  Each keeps the
    connectivity and the graph shrinks to stars in a logarithmic number of steps.
    Edges are combined before each shuffle and written to the shared folder, so
    no step keeps a long lineage.  Nulls and self-loops are ignored.
    """
    spark = edges.sparkSession
    links = edges.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    links = materialize(links, spark, "links")
    while True:
        both = links.union(links.select("b", "a"))
        low = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.where("b > a").join(low, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(low, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.*").where("a <> b").distinct())
        links = materialize(small, spark, "links")
        roles = links.select(F.col("a").alias("n"), F.lit(1).alias("below")).union(links.select("b", F.lit(0)).distinct())
        if not roles.groupBy("n").agg(F.count("*").alias("links")).where("links > 1").take(1):
            break  # every node has one link, to a node that has none: only stars are left
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)
