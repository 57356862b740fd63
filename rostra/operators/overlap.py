"""Pairs of collections that share most of the smaller one's rows.

A collection is a multiset of rows.  If ``share`` of its rows also stand in a larger
collection, then any of its rows that together make up more than the rest include one of
the shared ones.  So the smaller side only offers its rarest rows, just enough of them,
and meets the larger one there.  Most collections have too many rows of their own to be
contained in any other and leave before that.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostra.storage import publish


def row_digest(columns: list[str]) -> Column:
    """A 128-bit digest of the columns' exact values, NULL differing from every text."""
    return F.unhex(F.md5(F.concat(*(F.coalesce(F.concat(F.length(c).cast("string"), F.lit(":"), c), F.lit("-")) for c in columns))))


def containing_pairs(counts: DataFrame, share: float) -> DataFrame:
    """``a``, ``b`` (a < b) and ``shared_rows`` of collections whose common rows are at least
    ``share`` of the smaller one.

    ``counts`` has a row for each different ``row`` of a ``collection``: how often it occurs
    there as ``n``, and the collection's ``size``, the sum of its ``n``.  Common rows count
    as often as in the collection that has fewer of them."""
    spread = counts.groupBy("row").agg(F.count("*").alias("held_by")).where("held_by > 1")
    # Rows that no other collection has are only needed as a number from here on.
    known, _ = publish(counts.join(spread, "row"), counts.sparkSession, "shared-rows")
    spare = F.floor(F.col("size") * (1 - share) + 1e-6)
    alone = F.col("size") - F.sum("n")
    possible = known.groupBy("collection", "size").agg(alone.alias("alone")).where(F.col("alone") <= spare).select("collection", "alone")
    rarest = Window.partitionBy("collection").orderBy("held_by", "row").rowsBetween(Window.unboundedPreceding, -1)
    offered = (known.join(possible, "collection")
               .withColumn("before", F.coalesce(F.sum("n").over(rarest), F.lit(0)) + F.col("alone")).where(F.col("before") <= spare)
               .select("row", F.col("collection").alias("small"), F.col("size").alias("small_size")))
    large = known.select("row", F.col("collection").alias("large"), F.col("size").alias("large_size"))
    larger = F.struct("large_size", "large") > F.struct("small_size", "small")
    pairs = offered.join(large, "row").where(larger).select("small", "small_size", "large").distinct()
    side = lambda name: known.select("row", F.col("collection").alias(name), F.col("n").alias(f"n_{name}"))
    common = (pairs.join(side("small"), "small").join(side("large"), ["large", "row"])
              .groupBy("small", "large", "small_size").agg(F.sum(F.least("n_small", "n_large")).alias("shared_rows")))
    return (common.where(F.col("shared_rows") / F.col("small_size") >= share)
            .select(F.least("small", "large").alias("a"), F.greatest("small", "large").alias("b"), "shared_rows"))
