"""Named data-quality rules, flag-or-drop application and per-rule metrics.

A rule is a boolean Column that is true when a row passes.  A rule that evaluates
to NULL counts as failing.  Rules see the bronze text and the derived period
(``year_extracted``, ``term_extracted``), so they judge what a report actually said
rather than the filled silver values.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rostra import layout
from rostra.functions.counts import is_malformed, parse_count
from rostra.operators.enrich import violation


def all_of(conds: list[Column]) -> Column:
    out = None
    for c in conds:
        out = c if out is None else out & c
    return out


def with_reference_flags(df: DataFrame, catalog: DataFrame, terms: DataFrame) -> DataFrame:
    """Add ``_known_course`` (exact Course_ID in the catalog) and ``_known_period``
    (the extracted year and term name an academic term).  Both reference tables
    are deduplicated on their keys and broadcast while small."""
    courses = (
        catalog.select(F.col("course_id").alias("_cat_id")).distinct().withColumn("_known_course", F.lit(True))
    )
    periods = (
        terms.select(F.col("year").alias("_t_year"), F.col("term").alias("_t_term"))
        .distinct()
        .withColumn("_known_period", F.lit(True))
    )
    out = df.join(courses, df["Course_ID"] == courses["_cat_id"], "left")
    out = out.join(
        periods,
        (out["year_extracted"] == periods["_t_year"]) & (out["term_extracted"] == periods["_t_term"]),
        "left",
    )
    return (
        out.withColumn("_known_course", F.coalesce("_known_course", F.lit(False)))
        .withColumn("_known_period", F.coalesce("_known_period", F.lit(False)))
        .drop("_cat_id", "_t_year", "_t_term")
    )


def enrollment_rules() -> dict[str, Column]:
    """The standard rules of an enrollment row (needs :func:`with_reference_flags`)."""
    return {
        "complete": ~violation(),
        "counts_parse": all_of([~is_malformed(c) for c in layout.COUNT_COLUMNS]),
        "counts_non_negative": all_of(
            [F.coalesce(parse_count(c) >= 0, F.lit(True)) for c in layout.COUNT_COLUMNS]
        ),
        "known_course": F.col("_known_course"),
        "known_period": F.col("_known_period"),
    }


def failed_rules(rules: dict[str, Column]) -> Column:
    """Names of the failing rules, ascending; empty when all pass."""
    return F.array_compact(
        F.array(*[F.when(~F.coalesce(rules[n], F.lit(False)), F.lit(n)) for n in sorted(rules)])
    )


def rule_metrics(df: DataFrame, rules: dict[str, Column]) -> DataFrame:
    """Passed and failed row counts per rule, in one aggregation pass."""
    names = sorted(rules)
    wide = df.agg(F.count("*").alias("_rows"), *(F.count_if(rules[n]).alias(f"p_{n}") for n in names))
    stack = ", ".join(f"'{n}', p_{n}, _rows - p_{n}" for n in names)
    return wide.selectExpr(f"stack({len(names)}, {stack}) AS (rule, passed, failed)")
