"""Window-based report operators over already aggregated rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_total(df: DataFrame, order: str, measure: str, alias: str,
                  partition: list[str] | None = None) -> DataFrame:
    """Cumulative 64-bit sum of ``measure`` up to and including each row."""
    w = Window.partitionBy(*(partition or [])).orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    return df.withColumn(alias, F.sum(F.col(measure).cast("bigint")).over(w))


def dense_rank_within(df: DataFrame, partition: list[str], measure: str, alias: str = "dense_rank") -> DataFrame:
    """Dense rank by ``measure`` descending within each partition; equal values
    share a rank and ranks have no gaps.  Only the distinct values are ranked, then
    joined back, so a partition's rows are never gathered; keys must not be NULL."""
    w = Window.partitionBy(*partition).orderBy(F.col(measure).desc())
    ranks = df.select(*partition, measure).distinct().withColumn(alias, F.row_number().over(w))
    return df.join(ranks, [*partition, measure]).select(*df.columns, alias)


def trailing_mean(df: DataFrame, partition: list[str], order: str, measure: str, span: int,
                  alias: str) -> DataFrame:
    """Mean of ``measure`` over rows whose ``order`` value lies in
    ``[order - span + 1, order]``, counting only rows present."""
    w = Window.partitionBy(*partition).orderBy(order).rangeBetween(-(span - 1), 0)
    return df.withColumn(alias, F.avg(measure).over(w))


def value_at_offset(df: DataFrame, partition: list[str], order: str, measure: str, offset: int,
                    alias: str) -> DataFrame:
    """``measure`` of the row whose ``order`` value is exactly ``order - offset``,
    NULL when there is none (gaps are not skipped, unlike ``lag``)."""
    w = Window.partitionBy(*partition).orderBy(order).rangeBetween(-offset, -offset)
    return df.withColumn(alias, F.sum(measure).over(w))


def ratio(num: Column, den: Column) -> Column:
    """``num / den`` as a double, NULL when ``den`` is 0 or NULL."""
    return F.when(den != 0, num.cast("double") / den.cast("double"))
