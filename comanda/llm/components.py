"""Connected components of a link table, found with joins and grouped minima only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from comanda.operators.session import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node.

    ``links`` has two columns of one type; direction, repeats, self-links and
    nulls do not matter.  Returns ``node`` and ``component`` (the smallest node
    reachable) for every node that has a link to another one; an empty table
    gives an empty result.

    Alternates two star steps: each node's larger neighbours move to its
    smallest neighbour, then each node's smaller neighbours do.  The tree depth
    shrinks geometrically, so a few passes settle any shape.  Minima are
    combined before the shuffle, so a node with very many links is no hot spot,
    and every pass is written to the shared checkpoint folder.
    """
    a, b = links.columns
    edges = stored(
        links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .where("a != b").distinct(),
        "links",
    )
    seen = None
    while True:
        both = edges.union(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("low"))
        large = (
            both.join(least, "a").where("b > a")
            .select(F.col("b").alias("a"), F.least("a", "low").alias("b")).distinct()
        )
        least = large.groupBy("a").agg(F.min("b").alias("low"))
        small = (
            large.join(least, "a").where("b != low")
            .select(F.col("b").alias("a"), F.col("low").alias("b"))
        )
        edges = stored(small.union(least).distinct(), "links")
        state = edges.agg(
            F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
        ).first()
        if tuple(state) == seen:
            break
        seen = tuple(state)
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)
