"""Silver: derive the reporting period, flag incomplete rows, fill and type values;
and the audit projection of incomplete rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra import layout
from rostra.functions.counts import parse_count, strict_count
from rostra.functions.periods import period_of_path

SILVER_COLUMNS = layout.DATA_COLUMNS + ["year", "term", "has_expectation_violation"]

# Audit indicators, in their published order: counts, period, then text columns.
INDICATOR_COLUMNS = layout.COUNT_COLUMNS + ["year", "term"] + layout.TEXT_COLUMNS


def with_period(df: DataFrame, path_col: str = "source_file_path") -> DataFrame:
    """Add ``filename`` (the stem), ``year_extracted`` (nullable) and
    ``term_extracted`` from the file path."""
    stem, year, term = period_of_path(path_col)
    return df.withColumn("filename", stem).withColumn("year_extracted", year).withColumn("term_extracted", term)


def any_null(columns: list[str]) -> Column:
    cond = None
    for c in columns:
        cond = F.col(c).isNull() if cond is None else cond | F.col(c).isNull()
    return cond


def violation() -> Column:
    """True when any bronze value or the derived period is missing, judged before
    any filling.  Never NULL."""
    return any_null(layout.DATA_COLUMNS + ["year_extracted", "term_extracted"])


def silver_projection(strict: bool = False, keep: list[str] | None = None) -> list[Column]:
    """Fill and type the columns of a bronze row that has passed :func:`with_period`.

    Text NULLs become ``'Unknown'``; counts use the lenient integer rule and NULL
    becomes 0 (``strict=True`` fails on a present, unusable count instead);
    a missing year becomes 0."""
    count = (lambda c: strict_count(c, c)) if strict else parse_count
    return (
        [F.coalesce(F.col(c), F.lit("Unknown")).alias(c) for c in layout.TEXT_COLUMNS]
        + [F.coalesce(count(c), F.lit(0)).alias(c) for c in layout.COUNT_COLUMNS]
        + [
            F.coalesce(F.col("year_extracted"), F.lit(0)).alias("year"),
            F.coalesce(F.col("term_extracted"), F.lit("Unknown")).alias("term"),
            violation().alias("has_expectation_violation"),
        ]
        + [F.col(c) for c in (keep or [])]
    )


def to_silver(bronze: DataFrame, strict: bool = False, keep: list[str] | None = None) -> DataFrame:
    """One typed, filled and flagged row per bronze row; no row is dropped.

    ``keep`` carries extra bronze columns (such as ``source_file_path``) along."""
    return with_period(bronze).select(*silver_projection(strict, keep))


def to_audit(bronze: DataFrame, detected_at: Column | None = None) -> DataFrame:
    """Bronze rows with a missing value, in their original text, with the period,
    file, detection time and one ``<column>_is_null`` indicator per checked value.

    The rows stay in silver as well; this is a copy for follow-up, not a quarantine."""
    now = F.current_timestamp() if detected_at is None else detected_at
    df = with_period(bronze).where(violation())
    return df.select(
        *[F.col(c) for c in layout.DATA_COLUMNS],
        F.col("year_extracted").alias("year"),
        F.col("term_extracted").alias("term"),
        F.col("source_file_path"),
        F.col("filename"),
        now.alias("detected_at"),
        *[
            F.col({"year": "year_extracted", "term": "term_extracted"}.get(c, c))
            .isNull()
            .alias(f"{c.lower()}_is_null")
            for c in INDICATOR_COLUMNS
        ],
    )
