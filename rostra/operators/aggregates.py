"""Gold building blocks: year window, grouped totals, top-k groups and breakdowns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostra import layout


def in_years(df: DataFrame, first_year: int = layout.FIRST_YEAR, last_year: int = layout.LAST_YEAR) -> DataFrame:
    """Rows with ``first_year <= year <= last_year``.

    Written as one ``IN`` set rather than two comparisons: the filter is pushed
    below the projection that derives ``year`` from the file name, and a single
    reference keeps that derivation from being evaluated twice per row."""
    if 0 <= last_year - first_year <= 512:
        return df.where(F.col("year").isin(list(range(first_year, last_year + 1))))
    return df.where(F.col("year").between(first_year, last_year))


def total(c: str, alias: str | None = None) -> Column:
    """64-bit sum of an int column."""
    return F.sum(F.col(c).cast("bigint")).alias(alias or c)


def totals_by(df: DataFrame, keys: list[str], measures: dict[str, str]) -> DataFrame:
    """One row per key with 64-bit sums; ``measures`` maps output name -> column.
    Partial aggregation runs before the shuffle, so a hot key costs one row per
    partition on the wire."""
    return df.groupBy(*keys).agg(*[total(src, out) for out, src in measures.items()])


def ranking_order(measure: str, keys: list[str]) -> list[Column]:
    """Largest measure first; ties go to the smaller key tuple, column by column."""
    return [F.col(measure).desc()] + [F.col(k).asc() for k in keys]


def top_groups(df: DataFrame, keys: list[str], measure: str, k: int, alias: str) -> DataFrame:
    """The ``k`` groups with the largest sum of ``measure``, ranked with a
    deterministic tie-break.  Planned as a partial aggregate plus
    ``TakeOrderedAndProject``: no global sort and no driver collect."""
    grouped = df.groupBy(*keys).agg(total(measure, alias))
    return grouped.orderBy(*ranking_order(alias, keys)).limit(k)


def top_groups_within(df: DataFrame, partition: list[str], keys: list[str], measure: str,
                      k: int, alias: str, rank_col: str = "rank") -> DataFrame:
    """Top ``k`` groups within each partition value, ``rank`` 1..k unique."""
    grouped = df.groupBy(*partition, *keys).agg(total(measure, alias))
    w = Window.partitionBy(*partition).orderBy(*ranking_order(alias, keys))
    return grouped.withColumn(rank_col, F.row_number().over(w)).where(F.col(rank_col) <= k)
