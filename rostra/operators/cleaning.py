"""Bronze: strip report furniture and name the grid columns by position."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra import layout


def keep_tests(c0: Column | None = None, c1: Column | None = None) -> list[Column]:
    """The eight keep-tests of a data row, in order.  Case-sensitive, untrimmed;
    a test on a NULL cell is NULL, which a filter treats as failing."""
    c0 = F.col("_c0") if c0 is None else c0
    c1 = F.col("_c1") if c1 is None else c1
    return [
        c0.isNotNull(),
        ~c0.contains(layout.TITLE_MARKER),
        ~c0.contains(layout.RUN_TIME_MARKER),
        c0 != F.lit(layout.HEADER_MARKER),
        ~c0.startswith(layout.GRAND_TOTAL_MARKER),
        c0 != F.lit(layout.CRITERIA_CONNECTOR),
        ~c1.contains(layout.CRITERIA_MARKER),
        ~c1.contains(layout.ROW_COUNT_MARKER),
    ]


def keep_condition(c0: Column | None = None, c1: Column | None = None) -> Column:
    """Conjunction of the keep-tests, as a filter predicate (NULL means drop).  Kept
    as a plain AND so the scan can push ``_c0 IS NOT NULL`` down."""
    cond = None
    for t in keep_tests(c0, c1):
        cond = t if cond is None else cond & t
    return cond


def is_data_row(c0: Column | None = None, c1: Column | None = None) -> Column:
    """True only for rows passing all eight keep-tests (never NULL)."""
    return F.coalesce(keep_condition(c0, c1), F.lit(False))


def rejection_reason(c0: Column | None = None, c1: Column | None = None) -> Column:
    """Number (1-8) of the first keep-test a row fails, NULL for a data row."""
    expr = None
    for i, t in enumerate(keep_tests(c0, c1), start=1):
        failed = ~F.coalesce(t, F.lit(False))
        expr = F.when(failed, F.lit(i)) if expr is None else expr.when(failed, F.lit(i))
    return expr.otherwise(F.lit(None).cast("int"))


def to_bronze(sheet: DataFrame, path_col: str = "file_path", keep: list[str] | None = None) -> DataFrame:
    """Data rows of a raw sheet with business column names and their file path.

    ``keep`` names extra input columns (such as ``landed_at``) carried along after
    the bronze columns."""
    kept = sheet.where(keep_condition())
    return kept.select(
        *[F.col(raw).alias(name) for raw, name in zip(layout.RAW_COLUMNS, layout.DATA_COLUMNS)],
        F.col(path_col).alias("source_file_path"),
        *(keep or []),
    )
