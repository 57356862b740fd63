"""Nearest names by edit distance, without comparing every name with every other.

If at most k single characters differ, then of k + 1 pieces of a known name one stands
unchanged in the wanted name, at most k places away.  Both sides meet on such pieces, and
only names that share one are compared.  A name costs k + 1 rows however long it is,
whereas all ways to delete k characters would grow with a power of its length.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def nearest_names(wanted: DataFrame, known: DataFrame, most: int = 2) -> DataFrame:
    """``name``, ``id`` and ``edits`` for each ``name`` of ``wanted`` that turns into one of
    ``known`` (``name``, ``id``) by inserting, deleting or replacing at most ``most``
    characters: the nearest one, then the smallest ``id``.  Null names match nothing."""
    piece = F.explode(F.sequence(F.lit(0), F.lit(most))).alias("piece")
    begin = F.floor(F.col("length") * F.col("piece") / (most + 1)).cast("int")
    size = F.floor(F.col("length") * (F.col("piece") + 1) / (most + 1)).cast("int") - begin
    length = F.char_length("name")

    index = (known.where("name is not null").groupBy(F.col("name").alias("known")).agg(F.min("id").alias("id"))
             .select("known", "id", F.char_length("known").alias("length"), piece)
             .withColumn("text", F.substring("known", begin + 1, size)))
    asked = (wanted.where("name is not null").select("name").distinct()
             .select("name", F.explode(F.sequence(F.greatest(length - most, F.lit(0)), length + most)).alias("length")).select("name", "length", piece)
             .withColumns({"low": F.greatest(begin - most, F.lit(0)), "high": F.least(begin + most, length - size), "size": size}).where("low <= high")
             .select("name", "length", "piece", "size", F.explode(F.sequence("low", "high")).alias("at"))
             .select("name", "length", "piece", F.substring("name", F.col("at") + 1, F.col("size")).alias("text")))
    pairs = asked.join(index, ["length", "piece", "text"]).withColumn("edits", F.levenshtein("name", "known", most)).where("edits >= 0")
    return pairs.groupBy("name").agg(F.min(F.struct("edits", "id")).alias("best")).select("name", "best.id", "best.edits")
