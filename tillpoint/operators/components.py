"""Groups of things that are linked directly or through others, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillpoint.session import stored


def connected_components(edges: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Component of every node that an edge touches: columns ``node`` and ``component`` (its smallest node).

    Alternates two regrouping steps: first every node links its larger
    neighbours to its smallest one, then its smaller neighbours.  Each group's
    smallest member comes from a partial aggregate, and the neighbours are
    joined to it, so a hub with millions of links is never held in one task.
    Ends when a round changes no link; the number of rounds grows with the
    logarithm of the longest chain.
    """
    links = edges.select(F.col(left).alias("a"), F.col(right).alias("b")).where("a <> b").distinct()
    links = stored(links, "links")
    state = lambda: links.agg(F.count("*"), F.sum(F.xxhash64(F.greatest("a", "b"), F.least("a", "b")).cast("decimal(38,0)"))).first()
    seen = state()
    while True:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        low = both.groupBy("a").agg(F.least(F.col("a"), F.min("b")).alias("m"))
        large = both.join(low, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        large = large.where("a <> b").distinct()
        low = large.groupBy("a").agg(F.min("b").alias("m"))
        small = large.join(low, "a").select(F.when(F.col("b") == F.col("m"), F.col("a")).otherwise(F.col("b")).alias("a"), F.col("m").alias("b"))
        links = stored(small.where("a <> b").distinct(), "links")
        now = state()
        if now == seen:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select(F.col("b").alias("node"), F.col("b").alias("component"))
            ).distinct()
        seen = now


def linked_groups(members: DataFrame, member: str, key: str) -> DataFrame:
    """Group of every member that shares a key with another: columns ``node`` and ``component`` (its smallest member).

    Members of a key link to its smallest one only, so a key that millions share
    makes as many links and not their square.  NULL members and keys link nobody;
    members without links are missing from the result.
    """
    pairs = members.select(F.col(member).alias("a"), F.col(key).alias("key")).dropna().distinct()
    first = pairs.groupBy("key").agg(F.min("a").alias("b"), F.count("*").alias("n")).where("n > 1")
    return connected_components(pairs.join(first, "key"))
