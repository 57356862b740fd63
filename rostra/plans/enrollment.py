"""Bronze, silver, audit and the four published gold reports.

Each query reads the landed sheet rows of ``data_dir`` and derives the layers on
the fly; the incremental jobs in :mod:`rostra.streaming` store the same layers.
The ``*_SQL`` constants state the same results in DuckDB SQL over views named
after the tables, and serve as independent checks of the Spark plans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra import layout
from rostra.operators import aggregates as agg
from rostra.operators.cleaning import to_bronze
from rostra.operators.enrich import to_audit, to_silver
from rostra.sources import tables


def bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    return to_bronze(tables.sheet_rows(spark, data_dir))


def silver(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return to_silver(bronze(spark, data_dir), keep=keep)


def bronze_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows of every landed report version, named by position, with lineage."""
    return bronze(spark, data_dir)


def silver_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every bronze row typed, filled, dated from its file name and flagged."""
    return silver(spark, data_dir)


def silver_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with a missing value, kept in their original text."""
    return to_audit(bronze(spark, data_dir))


def gold_ugrad_by_year(silver_df: DataFrame, first_year: int = layout.FIRST_YEAR,
                       last_year: int = layout.LAST_YEAR) -> DataFrame:
    w = agg.in_years(silver_df, first_year, last_year)
    return agg.totals_by(w, ["year"], {"total_ugrad_enrollments": "UGrad"}).orderBy("year")


def gold_total_by_year(silver_df: DataFrame, first_year: int = layout.FIRST_YEAR,
                       last_year: int = layout.LAST_YEAR) -> DataFrame:
    w = agg.in_years(silver_df, first_year, last_year)
    return agg.totals_by(w, ["year"], {"total_enrollments": "Total"}).orderBy("year")


def gold_top_courses(silver_df: DataFrame, k: int = 5, first_year: int = layout.FIRST_YEAR,
                     last_year: int = layout.LAST_YEAR) -> DataFrame:
    w = agg.in_years(silver_df, first_year, last_year)
    return agg.top_groups(w, layout.COURSE_KEY, "Total", k, "total_enrollments")


BREAKDOWN_MEASURES = {
    "UGrad_enrollments": "UGrad",
    "Grad_enrollments": "Grad",
    "NonDegree_enrollments": "NonDegree",
    "XReg_enrollments": "XReg",
    "VUS_enrollments": "VUS",
    "Employee_enrollments": "Employee",
    "Withdraw_count": "Withdraw",
    "Total_enrollments": "Total",
}


def gold_top_courses_by_term(silver_df: DataFrame, k: int = 5, first_year: int = layout.FIRST_YEAR,
                             last_year: int = layout.LAST_YEAR) -> DataFrame:
    """Eight-count breakdown by year and term of the top courses.

    The facts are read once: summed by course, year and term, then gathered into one
    row a course, which holds a few terms for each year of the window.  The top courses are
    taken from those rows and opened again."""
    w = agg.in_years(silver_df, first_year, last_year)
    per_term = agg.totals_by(w, layout.COURSE_KEY + ["year", "term"], BREAKDOWN_MEASURES)
    breakdown = F.collect_list(F.struct("year", "term", *BREAKDOWN_MEASURES)).alias("terms")
    courses = per_term.groupBy(*layout.COURSE_KEY).agg(F.sum("Total_enrollments").alias("all_terms"), breakdown)
    top = courses.orderBy(*agg.ranking_order("all_terms", layout.COURSE_KEY)).limit(k)
    out = top.select(*layout.COURSE_KEY, F.inline("terms"))
    return out.orderBy(F.col("Total_enrollments").desc(), "year", "term", *layout.COURSE_KEY)


def ugrad_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Undergraduate enrollments per year, 2014 to 2026."""
    return gold_ugrad_by_year(silver(spark, data_dir))


def total_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """All enrollments per year, 2014 to 2026, from the reported Total."""
    return gold_total_by_year(silver(spark, data_dir))


def top_courses(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five courses with the most enrollments, 2014 to 2026."""
    return gold_top_courses(silver(spark, data_dir))


def top_courses_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """Year and term breakdown of all eight counts for the five top courses."""
    return gold_top_courses_by_term(silver(spark, data_dir))


def custom_year_window(spark: SparkSession, data_dir: str, first_year: int = layout.FIRST_YEAR,
                       last_year: int = layout.LAST_YEAR) -> DataFrame:
    """Enrollments per year for an inclusive, caller-chosen year window."""
    return gold_total_by_year(silver(spark, data_dir), first_year, last_year)


def wide_year_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per year over every period the reports cover, 2012 to 2027."""
    return custom_year_window(spark, data_dir, 2012, 2027)


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL, over views named after the tables.


def naive_utc(sql: str, columns: list[str]) -> str:
    """Wrap a statement so the given timestamp columns come out as UTC wall-clock
    timestamps, as Spark returns them in a UTC session."""
    repl = ", ".join(f"timezone('UTC', {c}) AS {c}" for c in columns)
    return f"SELECT * REPLACE ({repl}) FROM ({sql}) q"


BRONZE_SQL = """
SELECT _c0 AS Course_ID, _c1 AS Course_Title, _c2 AS Course_Name, _c3 AS Course_Section_Code,
       _c4 AS Course_Department, _c5 AS Instructor_Full_Name, _c6 AS UGrad, _c7 AS Grad,
       _c8 AS NonDegree, _c9 AS XReg, _c10 AS VUS, _c11 AS Employee, _c12 AS Withdraw,
       _c13 AS Total, file_path AS source_file_path, landed_at, row_number
FROM sheet_rows
WHERE _c0 IS NOT NULL
  AND NOT contains(_c0, 'Class Enrollment Summary')
  AND NOT contains(_c0, 'Time run:')
  AND _c0 <> 'Course ID'
  AND NOT starts_with(_c0, 'Grand Total')
  AND _c0 <> 'and'
  AND NOT contains(_c1, 'Class Acad Career Code')
  AND NOT contains(_c1, 'Rows 1 -')
"""

PERIOD_SQL = f"""
SELECT *,
       coalesce(try_cast(nullif(regexp_extract(filename, '_(19\\d{{2}}|20\\d{{2}})', 1), '') AS INTEGER),
                2000 + try_cast(nullif(regexp_extract(filename, '\\d{{1,2}}\\.\\d{{1,2}}\\.(\\d{{2}})', 1), '') AS INTEGER))
         AS year_extracted,
       CASE WHEN contains(filename, 'fall') OR contains(filename, 'Fall') THEN 'Fall'
            WHEN contains(filename, 'spring') OR contains(filename, 'Spring') THEN 'Spring'
            ELSE 'Unknown' END AS term_extracted
FROM (SELECT *, regexp_extract(source_file_path, '([^/]+)\\.xlsx$', 1) AS filename
      FROM ({BRONZE_SQL}) b) p
"""


def _count_sql(c: str) -> str:
    return f"try_cast(nullif(regexp_extract({c}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER)"


_VIOLATION_SQL = " OR ".join(f"{c} IS NULL" for c in layout.DATA_COLUMNS + ["year_extracted"])

SILVER_SQL = (
    "SELECT "
    + ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in layout.TEXT_COLUMNS)
    + ", "
    + ", ".join(f"coalesce({_count_sql(c)}, 0) AS {c}" for c in layout.COUNT_COLUMNS)
    + ", coalesce(year_extracted, 0) AS year, term_extracted AS term, "
    + f"({_VIOLATION_SQL}) AS has_expectation_violation, source_file_path, landed_at, row_number "
    + f"FROM ({PERIOD_SQL}) s"
)

_SILVER_COLS = ", ".join(layout.DATA_COLUMNS + ["year", "term", "has_expectation_violation"])

BRONZE_ENROLLMENT_SQL = (
    f"SELECT {', '.join(layout.BRONZE_COLUMNS)} FROM ({BRONZE_SQL}) b"
)

SILVER_ENROLLMENT_SQL = f"SELECT {_SILVER_COLS} FROM ({SILVER_SQL}) s"

SILVER_AUDIT_SQL = (
    "SELECT "
    + ", ".join(layout.DATA_COLUMNS)
    + ", year_extracted AS year, term_extracted AS term, source_file_path, filename, "
    + "current_timestamp AS detected_at, "
    + ", ".join(
        f"{ {'year': 'year_extracted', 'term': 'term_extracted'}.get(c, c)} IS NULL AS {c.lower()}_is_null"
        for c in layout.COUNT_COLUMNS + ["year", "term"] + layout.TEXT_COLUMNS
    )
    + f" FROM ({PERIOD_SQL}) p WHERE {_VIOLATION_SQL}"
)

UGRAD_BY_YEAR_SQL = f"""
SELECT year, CAST(sum(UGrad) AS BIGINT) AS total_ugrad_enrollments
FROM ({SILVER_SQL}) s WHERE year BETWEEN 2014 AND 2026 GROUP BY year ORDER BY year
"""

TOTAL_BY_YEAR_SQL = f"""
SELECT year, CAST(sum(Total) AS BIGINT) AS total_enrollments
FROM ({SILVER_SQL}) s WHERE year BETWEEN 2014 AND 2026 GROUP BY year ORDER BY year
"""

WIDE_YEAR_WINDOW_SQL = f"""
SELECT year, CAST(sum(Total) AS BIGINT) AS total_enrollments
FROM ({SILVER_SQL}) s WHERE year BETWEEN 2012 AND 2027 GROUP BY year ORDER BY year
"""

TOP_COURSES_SQL = f"""
SELECT Course_ID, Course_Title, Course_Name, Course_Department,
       CAST(sum(Total) AS BIGINT) AS total_enrollments
FROM ({SILVER_SQL}) s WHERE year BETWEEN 2014 AND 2026
GROUP BY ALL
ORDER BY total_enrollments DESC, Course_ID, Course_Title, Course_Name, Course_Department
LIMIT 5
"""

TOP_COURSES_BY_TERM_SQL = f"""
WITH s AS (SELECT * FROM ({SILVER_SQL}) x WHERE year BETWEEN 2014 AND 2026),
top AS ({TOP_COURSES_SQL})
SELECT s.Course_ID, s.Course_Title, s.Course_Name, s.Course_Department, year, term,
       CAST(sum(UGrad) AS BIGINT) AS UGrad_enrollments, CAST(sum(Grad) AS BIGINT) AS Grad_enrollments,
       CAST(sum(NonDegree) AS BIGINT) AS NonDegree_enrollments, CAST(sum(XReg) AS BIGINT) AS XReg_enrollments,
       CAST(sum(VUS) AS BIGINT) AS VUS_enrollments, CAST(sum(Employee) AS BIGINT) AS Employee_enrollments,
       CAST(sum(Withdraw) AS BIGINT) AS Withdraw_count, CAST(sum(Total) AS BIGINT) AS Total_enrollments
FROM s JOIN top USING (Course_ID, Course_Title, Course_Name, Course_Department)
GROUP BY ALL
ORDER BY Total_enrollments DESC, year, term, s.Course_ID, s.Course_Title, s.Course_Name, s.Course_Department
"""
