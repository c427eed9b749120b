"""Connected components of a graph whose edges are spread over the cluster."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from mundart.session import work_root


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component``, the smallest node it is linked to by any path.

    ``links`` has an undirected edge ``a`` - ``b`` per row; repeated edges and
    edges from a node to itself do no harm, edges with a null end are left
    out, and nodes without an edge to another are not returned. Alternates
    two steps until nothing changes: every node hands its larger neighbours,
    then its smaller ones, to the smallest node it knows. Each step keeps at
    most as many edges as there were, so a node with very many neighbours
    costs no more than its edges, and the number of steps grows with the
    logarithm of the longest path.
    """
    work_root(links.sparkSession)
    edges = (links.where(F.col("a") != F.col("b"))
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct().checkpoint())
    before = None
    while True:
        # Both directions, so that a node sees all its neighbours.
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("_m")).select("a", F.least("a", "_m").alias("m"))
        stars = both.join(lowest, "a").where(F.col("b") > F.col("a")).select(F.col("b").alias("a"), F.col("m").alias("b"))
        stars = stars.distinct()
        # Smaller neighbours, each node once with its smallest.
        roots = stars.groupBy("a").agg(F.min("b").alias("m"))
        edges = (stars.join(roots, "a").select(F.explode(F.array(
            F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("e"))
            .select("e.a", "e.b").where(F.col("a") != F.col("b")).distinct().checkpoint())
        after = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if after == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
        before = after
