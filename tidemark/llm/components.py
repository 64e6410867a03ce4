"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _to_smallest(links: DataFrame) -> DataFrame:
    """Each link (a, b) with the smallest b that its a is linked to."""
    smallest = links.groupBy("a").agg(F.min("b").alias("m"))
    return links.join(smallest, "a")


def _state(links: DataFrame) -> tuple:
    """What two equal sets of links have in common, and different ones almost surely do not."""
    mixed = F.xxhash64("a", "b")
    return tuple(links.agg(F.count("*"), F.bit_xor(mixed), F.sum(F.shiftright(mixed, 24))).first())


def components(links: DataFrame) -> DataFrame:
    """``id`` and ``component``, the smallest id that is reachable, for every id that is linked to another.

    ``links`` has the columns ``a`` and ``b``. In turn every id links its larger neighbours, and then its smaller
    ones, to the smallest it knows, until all links lead to the smallest id of their component. The number of
    rounds grows with the logarithm of the longest chain. Each round is checkpointed.
    """
    links = (links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
             .distinct().checkpoint())
    state = _state(links)
    while state[0]:
        both = links.union(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        larger = (_to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.least("a", "m").alias("b"))
                  .distinct())
        smaller = _to_smallest(larger)
        links = (smaller.select(F.col("b").alias("a"), F.col("m").alias("b")).where("a <> b")
                 .union(smaller.select("a", F.col("m").alias("b"))).distinct().checkpoint())
        before, state = state, _state(links)
        if state == before:
            break
    return links.select(F.col("a").alias("id"), F.col("b").alias("component")).union(
        links.select("b", "b").distinct())
