"""Connected components of a graph held as a table of edges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from almanac.storage import materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """vertex and root (the component's smallest vertex) for every vertex of edges (a, b).

    Alternates two steps that hang each vertex's larger, then its smaller
    neighbours on the smallest one, until nothing changes (Kiveris et al.,
    "Connected Components in MapReduce and Beyond", 2014). The number of edges never grows.
    """
    edges = edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a <> b")
    edges, before = materialize(edges.distinct()), None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = (both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .where("a <> b").distinct())
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a")
        edges = materialize(
            small.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
            .unionByName(least.select("a", F.col("m").alias("b"))).distinct())
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            break
        before = state
    roots = edges.select(F.col("b").alias("vertex")).distinct().withColumn("root", F.col("vertex"))
    return edges.select(F.col("a").alias("vertex"), F.col("b").alias("root")).unionByName(roots)
