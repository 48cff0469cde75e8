"""Connected components of a graph given as links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lexitally.sources.storage import stored


def _to_smallest(links: DataFrame) -> DataFrame:
    """``links (a, b)`` with the smallest neighbour of every ``a``."""
    smallest = links.groupBy("a").agg(F.min("b").alias("root"))
    return links.join(smallest, "a")


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, component)`` for every id in ``links (a, b)``; a component is
    named by its smallest id.

    Every round first hooks larger neighbours to a node's smallest one, then
    smaller ones, until each id points straight at its component's smallest
    id. Rounds grow with the logarithm of the number of ids; every round is
    written out, and no node's neighbours are gathered in one place.
    """
    edges = links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    while True:
        both_ways = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = _to_smallest(both_ways).where("b > a").select(F.col("b").alias("a"), F.least("a", "root").alias("b")).distinct()
        hooked = _to_smallest(larger)
        edges = stored(
            hooked.select("a", F.col("root").alias("b"))
            .unionByName(hooked.where("b <> root").select(F.col("b").alias("a"), F.col("root").alias("b")))
            .distinct(),
            "links",
        )
        # Done once no id that others point at points elsewhere itself, and
        # none points at two.
        ends = edges.select(F.col("a").alias("id"), F.lit(1).alias("out"), F.lit(0).alias("into")).unionByName(
            edges.select(F.col("b").alias("id"), F.lit(0).alias("out"), F.lit(1).alias("into")))
        if ends.groupBy("id").agg(F.sum("out").alias("out"), F.max("into").alias("into")).where("out + into > 1").isEmpty():
            break
    roots = edges.select(F.col("b").alias("id")).distinct()
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots.select("id", F.col("id").alias("component")))
