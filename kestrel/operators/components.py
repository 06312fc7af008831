"""Connected components of links between rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.session import materialize


def connected_components(links: DataFrame) -> DataFrame:
    """(id, component) of every id in the links (a, b); component is the smallest id it can reach.

    Alternates two steps until nothing changes: link each id's larger
    neighbours to its smallest one, then its smaller neighbours. Every step is
    a map-side combined minimum and a join, the number of links never grows,
    and long chains shrink by half each time.
    """
    edges = materialize(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    state = None
    while (now := edges.agg(F.count("a"), F.sum(F.hash("a", "b").cast("long"))).first()) != state:
        state = now
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        least = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        edges = materialize(small.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")) \
        .unionByName(edges.select(F.col("b").alias("id"), F.col("b").alias("component")).distinct())
