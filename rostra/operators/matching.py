"""One-to-one links over time: what ended is continued by what began later.

A thing has a first and a last year and labels.  A later thing can follow an earlier one if
they share a label.  Links are set from the smallest gap between them, ties by the smaller
earlier thing, then the smaller later one; each thing gets one link at most on either side.

The order is the same for all, so many links can be set at once.  A round sets those that
are the best left for both ends.  Where things only lead to one label, that would be one
link a label and round; there, the first of those that end together are linked with the
first of those that begin together, pair by pair.  No pairs are listed to choose from.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def _side(things: DataFrame, others: DataFrame, year: str, other_year: str) -> tuple[DataFrame, DataFrame]:
    """The best other thing for each, and the things in line for each label, by number.

    ``things`` and ``others`` have (thing, label) and their ``year`` or ``other_year``."""
    gap = F.col("begins") - F.col("ends")
    firsts = others.groupBy("label", other_year).agg(F.min("thing").alias("other"))
    options = (things.join(firsts, "label").where("begins > ends")
               .groupBy("thing", "label", year).agg(F.min(F.struct(gap.alias("gap"), "other")).alias("near")))
    best = (options.groupBy("thing", "near.gap").agg(F.min("near.other").alias("other"), F.count("*").alias("ways"))
            .groupBy("thing").agg(F.min(F.struct("gap", "other", "ways")).alias("best")).select("thing", "best.*"))
    in_line = Window.partitionBy("label", year).orderBy("thing")
    free = ~((F.col("ways") == 1) & (F.col("near.gap") == F.col("gap")))
    line = (options.join(best, "thing").select("thing", "label", year, "near.gap", F.row_number().over(in_line).alias("number"), F.max(free).over(in_line).alias("open"))
            .where(~F.col("open")).drop("open"))
    return best, line


def follow_links(things: DataFrame, labels: DataFrame) -> DataFrame:
    """``thing``, ``successor`` and ``gap_years`` of linked things.

    ``things`` has one row (thing, first_year, last_year) each, ``labels`` distinct
    (thing, label).  Lineage is cut with ``checkpoint()`` in every round."""
    known = labels.where("label is not null").join(things, "thing").checkpoint()
    links = known.sparkSession.createDataFrame([], known.select("thing", F.col("thing").alias("successor"), F.lit(0).alias("gap_years")).schema)
    while True:
        earlier = known.join(links.select("thing"), "thing", "left_anti").select("thing", "label", F.col("last_year").alias("ends"))
        later = known.join(links.select(F.col("successor").alias("thing")), "thing", "left_anti").select("thing", "label", F.col("first_year").alias("begins"))
        best_next, ending = _side(earlier, later, "ends", "begins")
        best_before, starting = _side(later, earlier, "begins", "ends")
        both = best_next.join(best_before.select(F.col("thing").alias("other"), F.col("other").alias("thing")), ["thing", "other"]).select("thing", "other", "gap")
        paired = (ending.withColumn("begins", F.col("ends") + F.col("gap"))
                  .join(starting.select(F.col("thing").alias("other"), "label", "begins", "number", (F.col("begins") - F.col("gap")).alias("ends")), ["label", "ends", "begins", "number"])
                  .select("thing", "other", "gap"))
        new = both.union(paired).distinct().checkpoint()
        if new.isEmpty():
            return links
        links = links.union(new).checkpoint()


def last_of_chain(links: DataFrame) -> DataFrame:
    """``links`` with ``current``, the thing that the chain of successors ends with."""
    ahead = links.select("thing", F.col("successor").alias("current")).checkpoint()
    while True:
        onward = ahead.select(F.col("thing").alias("current"), F.col("current").alias("further"))
        moved = ahead.join(onward, "current", "left").select("thing", F.coalesce("further", "current").alias("current"), F.col("further").isNotNull().alias("moved")).checkpoint()
        ahead = moved.drop("moved")
        if moved.where("moved").isEmpty():
            return links.join(ahead, "thing")
