"""Connected components of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from emolens.llm.workspace import discard, stored


def connected_components(links: DataFrame) -> DataFrame:
    """Give each item of ``links (a, b)`` the smallest item that it is connected to.

    Alternates two steps until nothing changes: each item links its larger neighbours, then its
    smaller ones, to the smallest item known in its neighbourhood.  Only minima are gathered per
    item, so an item with very many links needs no large group.  Null ends are ignored.

    Returns ``node, component`` for every item that has a link to another one.
    """
    links = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    links = stored(links.where("a != b and a is not null and b is not null").distinct(), "links")
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                links.select("b", "b").distinct()
            )
        before = state
        both = links.union(links.select("b", "a"))
        lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
        large = both.join(lowest, "a").where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a")
        merged = stored(
            small.select("a", F.col("low").alias("b"))
            .union(small.select(F.col("b").alias("a"), F.col("low").alias("b")))
            .where("a != b")
            .distinct(),
            "links",
        )
        discard(links)
        links = merged
