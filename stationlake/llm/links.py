"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationlake.llm.batches import stored


def components(links: DataFrame) -> DataFrame:
    """For each id in the columns ``a`` and ``b``, the smallest id that links lead to: id, component_id.

    Each round hangs every id's larger neighbours on the smallest id around it,
    and then the smaller ones too. A chain's length halves with each round, so the rounds
    grow with the logarithm of the longest way. The links never grow in number,
    and at the end each is one from an id to its component's smallest.
    """
    links = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    known = links.select(F.explode(F.array("a", "b")).alias("id")).distinct()
    links, before = links.where("a != b"), None
    while (state := _state(links)) != before:
        before = state
        both = links.union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        # Of a link, the larger end moves to the least around the smaller one.
        larger = links.join(least.withColumnRenamed("a", "b"), "b").select("a", F.col("least").alias("b")).distinct()
        larger = stored(larger, "larger-ends")
        own = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(own, "a").where("b != least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.union(own.select("a", F.col("least").alias("b"))).distinct(), "links")
    roots = links.select(F.col("a").alias("id"), F.col("b").alias("component_id"))
    return known.join(roots, "id", "left").select("id", F.coalesce("component_id", "id").alias("component_id"))


def _state(links: DataFrame) -> tuple:
    """Number and digest of the links, which stay the same once all are done."""
    return tuple(links.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first())
