"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from sigmaflow.llm.tables import stored


def _both_ways(links: DataFrame) -> DataFrame:
    return links.select("a", "b").unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def connected_components(links: DataFrame) -> DataFrame:
    """Label every vertex of ``links(a, b)`` with the smallest vertex it can reach.

    Returns ``(id, component_id)`` for the vertices that have a link. Each round
    hangs the larger neighbours of a vertex on its smallest one and then flattens the
    stars; the number of rounds grows with the logarithm of the longest chain. Minima
    are taken by aggregates that combine before the shuffle, so a hub with very many
    links is never gathered in one place.
    """
    edges = stored(links.where("a <> b").select(F.greatest("a", "b").alias("a"),
                                                F.least("a", "b").alias("b")).distinct(), "links")
    while True:
        two = _both_ways(edges)
        least = two.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = two.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        root = large.groupBy("a").agg(F.min("b").alias("m"))
        small = (large.join(root, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
                 .unionByName(root.select("a", F.col("m").alias("b"))).where("a <> b").distinct())
        after = stored(small, "links")
        size, inner = after.count(), after.join(after.select(F.col("a").alias("b")).distinct(), "b", "left_semi")
        # Done when every vertex has one parent and no parent has a parent.
        if inner.isEmpty() and after.select("a").distinct().count() == size:
            break
        edges = after
    return (after.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
            .unionByName(after.select(F.col("b").alias("id"), F.col("b").alias("component_id")).distinct()))
