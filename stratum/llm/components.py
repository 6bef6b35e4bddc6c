"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame, functions as F

from stratum.llm.tables import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Smallest member of each linked node's component: ``node, root`` from links ``a, b``.

    Alternates large-star and small-star steps until the links no longer change; each step keeps the
    number of links at or below what it was, and every pass is a join and an aggregate over the cluster.
    Nodes without links to others are not returned.
    """
    links = stored(
        links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(),
        "links",
    )
    before = None
    while (now := _state(links)) != before:
        before = now
        both = links.union(links.select("b", "a"))
        least = stored(both.groupBy("a").agg(F.min("b").alias("m")), "links-min")
        large = stored(
            both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct(),
            "links-large",
        )
        least = stored(large.groupBy("a").agg(F.min("b").alias("m")), "links-min")
        small = large.join(least, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
        links = stored(small.union(least).distinct(), "links")
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))


def _state(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
