"""Enrollments as they stood at earlier dates, while reports were still being corrected."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra import layout
from rostra.functions.counts import parse_count
from rostra.functions.periods import period_of_path, utc_date
from rostra.operators.aggregates import in_years
from rostra.operators.cleaning import is_data_row
from rostra.operators.versions import VERSION
from rostra.plans.enrollment import SILVER_SQL
from rostra.sources import tables


def monthly_changes(sheet: DataFrame) -> DataFrame:
    """What the landings of each month change, per ``year``: ``reports`` with data rows and
    their ``total``.

    A version counts from the month it landed in until the month its successor landed in,
    so it is added in the one and taken off in the other.  Only per-version sums are
    sorted by path, never rows."""
    kept = is_data_row()
    versions = sheet.groupBy(*VERSION).agg(
        F.max(kept.cast("long")).alias("reports"),
        F.sum(F.when(kept, F.coalesce(parse_count("_c13"), F.lit(0))).otherwise(F.lit(0)).cast("long")).alias("total"))
    month = F.trunc(utc_date("landed_at"), "month")
    until = F.lead(month).over(Window.partitionBy("file_path").orderBy("landed_at"))
    signed = lambda at, sign: F.struct(at.alias("month"), *((F.col(c) * sign).alias(c) for c in ("reports", "total")))
    spans = versions.withColumns({"since": month, "until": until, "year": period_of_path("file_path")[1]})
    changes = in_years(spans.where("reports > 0")).select("year", F.inline(F.array(signed(F.col("since"), 1), signed(F.col("until"), -1))))
    return changes.where("month is not null").groupBy("year", "month").agg(F.sum("reports").alias("reports"), F.sum("total").alias("total"))


def totals_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per year as they stood at the end of every month since the first
    landing, over the latest version of each report at that time."""
    sheet = tables.sheet_rows(spark, data_dir)
    last = sheet.agg(F.trunc(utc_date(F.max("landed_at")), "month")).scalar()
    by_month = Window.partitionBy("year").orderBy("month")
    stand = monthly_changes(sheet).select(
        "year", "month", *(F.sum(c).over(by_month).alias(c) for c in ("reports", "total")),
        F.coalesce(F.add_months(F.lead("month").over(by_month), -1), last).alias("to"))
    months = F.explode(F.sequence("month", "to", F.expr("interval 1 month"))).alias("month")
    return stand.where("reports > 0").select("year", "reports", "total", months).select(F.last_day("month").alias("as_of"), "year", "reports", "total")


# The same result in DuckDB SQL: each month looks up its own current versions.
TOTALS_AS_OF_SQL = f"""
WITH v AS (SELECT DISTINCT file_path, landed_at, CAST(timezone('UTC', landed_at) AS DATE) AS day FROM sheet_rows),
m AS (SELECT last_day(unnest(generate_series(date_trunc('month', min(day)), max(day), INTERVAL 1 MONTH))::DATE) AS as_of FROM v),
cur AS (SELECT as_of, file_path, max(landed_at) AS landed_at FROM m JOIN v ON day <= as_of GROUP BY ALL)
SELECT as_of, year, count(DISTINCT source_file_path) AS reports, CAST(sum(Total) AS BIGINT) AS total
FROM cur JOIN ({SILVER_SQL}) s ON s.source_file_path = cur.file_path AND s.landed_at = cur.landed_at
WHERE year BETWEEN {layout.FIRST_YEAR} AND {layout.LAST_YEAR} GROUP BY ALL"""
