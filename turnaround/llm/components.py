"""Connected components of a graph given as pairs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from turnaround.llm.common import stored


def _nearest_least(pairs: DataFrame) -> DataFrame:
    """Adds ``m``: the least node among ``a`` and those paired with it."""
    least = pairs.groupBy("a").agg(F.min("b").alias("m"))
    return pairs.join(least, "a").withColumn("m", F.least("a", "m"))


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``root`` (the least node it reaches) of every node in the
    pairs ``a``, ``b`` of ``links``. A pair of equal nodes and a pair with a null
    are left out; no links give no rows.

    Each pass hangs every node's larger neighbours on its least one, then every
    node on its least smaller neighbour. The pairs never grow in number, no
    neighbour list is gathered, and the passes grow with the logarithm of the
    longest path."""
    pairs = links.filter("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    pairs, before = stored(pairs, "components"), None
    while True:
        state = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == before:
            return pairs.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(
                pairs.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        both = pairs.unionByName(pairs.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _nearest_least(both).filter("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _nearest_least(large).select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
        pairs, before = stored(small.filter("a <> b").distinct(), "components"), state
