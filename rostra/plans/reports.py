"""Enrollment reports beyond the four published gold tables: rollups, pivots,
rankings, trends and department-level views.

All read the landed sheet rows (and the registrar's department list where a
department is reconciled), derive silver on the fly and aggregate on Spark.
Department reports first sum the rows per reported department text and the
other grouping columns; the name matching and a broadcast join of the
registrar's list then run on those groups rather than on every row, and the
groups are summed again by the matched name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra import layout
from rostra.functions.keys import campus_of, course_id_key, instructor_key
from rostra.operators import aggregates as agg
from rostra.operators import windows as win
from rostra.operators.reference import with_department
from rostra.plans.enrollment import SILVER_SQL, gold_total_by_year, silver
from rostra.sources import tables

SUMS8 = {c.lower(): c for c in layout.COUNT_COLUMNS}


def window_silver(spark: SparkSession, data_dir: str, keep: list[str] | None = None) -> DataFrame:
    return agg.in_years(silver(spark, data_dir, keep=keep))


def course_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the gold window with the normalised ``course_id``."""
    return window_silver(spark, data_dir).withColumn("course_id", course_id_key("Course_ID"))


def department_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows of the gold window with reconciled ``department`` and ``college``."""
    return with_department(window_silver(spark, data_dir), tables.read(spark, data_dir, "departments"))


def department_term_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections, enrollments and withdrawals per reconciled department, college,
    year and term.

    Rows are first summed per reported department text, year and term (a partial
    aggregate, so a hot department costs one row per partition); the name
    matching and the join to the registrar's list then run on those few groups,
    not on every row, and the groups are summed again by the matched name."""
    pre = window_silver(spark, data_dir).groupBy("Course_Department", "year", "term").agg(
        F.count(F.lit(1)).alias("_n"), agg.total("Total", "_total"), agg.total("Withdraw", "_withdraw")
    )
    named = with_department(pre, tables.read(spark, data_dir, "departments"))
    return named.groupBy("department", "college", "year", "term").agg(
        F.sum("_n").alias("sections"), F.sum("_total").alias("total"), F.sum("_withdraw").alias("withdraw")
    )


def department_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections and enrollments per registrar department and year."""
    df = department_term_sums(spark, data_dir)
    return df.groupBy("department", "year").agg(F.sum("sections").alias("sections"), F.sum("total").alias("total"))


def college_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections and enrollments per college and year; unmatched departments form
    the NULL college."""
    df = department_term_sums(spark, data_dir)
    return df.groupBy("college", "year").agg(F.sum("sections").alias("sections"), F.sum("total").alias("total"))


def enrollment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals by department, year and term with every subtotal and a grand total;
    ``level`` is the number of grouping columns kept.  The rollup expands the
    pre-summed groups, not the rows."""
    df = department_term_sums(spark, data_dir)
    out = df.rollup("department", "year", "term").agg(
        F.sum("total").alias("total"), F.grouping_id().alias("_gid")
    )
    return out.select(
        (F.lit(3) - F.bit_count("_gid")).cast("int").alias("level"),
        "department", "year", "term", "total",
    )


def term_pivot(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per course and year with enrollments spread over term columns."""
    df = course_silver(spark, data_dir)
    t = F.col("Total").cast("bigint")
    return df.groupBy("course_id", "year").agg(
        *[F.sum(F.when(F.col("term") == term, t).otherwise(F.lit(0).cast("bigint"))).alias(term.lower())
          for term in layout.TERMS]
    )


def course_lifespan(spark: SparkSession, data_dir: str) -> DataFrame:
    """First and last year of each course, the number of years it ran and its
    section count (all years with a known period)."""
    df = silver(spark, data_dir).where(F.col("year") > 0).withColumn("course_id", course_id_key("Course_ID"))
    per_year = df.groupBy("course_id", "year").agg(F.count(F.lit(1)).alias("n"))
    return per_year.groupBy("course_id").agg(
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).cast("int").alias("years_offered"),
        F.sum("n").alias("sections"),
    )


def course_identity_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Course IDs reported under more than one exact (title, name, department)."""
    df = silver(spark, data_dir).withColumn("course_id", course_id_key("Course_ID"))
    variants = df.groupBy("course_id", "Course_Title", "Course_Name", "Course_Department").agg(
        F.count(F.lit(1)).alias("n")
    )
    return (
        variants.groupBy("course_id")
        .agg(F.count(F.lit(1)).alias("variants"), F.sum("n").alias("rows"))
        .where(F.col("variants") >= 2)
    )


def department_share(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's share of its department's enrollments in a year."""
    pre = window_silver(spark, data_dir).withColumn("course_id", course_id_key("Course_ID")).groupBy(
        "Course_Department", "year", "course_id").agg(agg.total("Total", "_total"))
    named = with_department(pre, tables.read(spark, data_dir, "departments"))
    per = named.groupBy("department", "year", "course_id").agg(F.sum("_total").alias("total"))
    sums = per.groupBy("department", "year").agg(F.sum("total").alias("_department"))
    return per.join(sums, ["department", "year"]).withColumn("share", win.ratio(F.col("total"), F.col("_department"))).drop("_department")


def running_total_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cumulative enrollments from 2014 through each year."""
    yearly = gold_total_by_year(silver(spark, data_dir))
    return win.running_total(yearly, "year", "total_enrollments", "cumulative").orderBy("year")


def course_rank_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense rank of every course by enrollments within each year."""
    df = course_silver(spark, data_dir)
    per = df.groupBy("year", "course_id").agg(agg.total("Total", "total"))
    return win.dense_rank_within(per, ["year"], "total").withColumn("dense_rank", F.col("dense_rank").cast("int"))


def moving_average_3yr(spark: SparkSession, data_dir: str) -> DataFrame:
    """Three-year trailing mean of department enrollments."""
    totals = department_year_totals(spark, data_dir).select("department", "year", "total")
    return win.trailing_mean(totals, ["department"], "year", "total", 3, "avg3")


def campus_year_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, sections and enrollments per campus (landing folder) and year.

    Rows are summed per file and year first; each such group is one file, so the
    distinct file count is a plain count of groups and the campus is read from
    each path once."""
    pre = window_silver(spark, data_dir, keep=["source_file_path"]).groupBy("source_file_path", "year").agg(
        F.count(F.lit(1)).alias("_n"), agg.total("Total", "_total"))
    per = pre.withColumn("campus", campus_of("source_file_path"))
    return per.groupBy("campus", "year").agg(
        F.count(F.lit(1)).alias("files"), F.sum("_n").alias("sections"), F.sum("_total").alias("total")
    )


def section_size_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Exact lower median of section size per department and year.

    Computed from counts per distinct size, so no group is ever materialised:
    the window runs over at most one row per distinct size."""
    pre = window_silver(spark, data_dir).groupBy("Course_Department", "year", F.col("Total").alias("size")).agg(
        F.count(F.lit(1)).alias("_n"))
    named = with_department(pre, tables.read(spark, data_dir, "departments"))
    sizes = named.groupBy("department", "year", "size").agg(F.sum("_n").alias("n"))
    g = Window.partitionBy("department", "year")
    sizes = sizes.withColumn("cum", F.sum("n").over(g.orderBy("size").rowsBetween(Window.unboundedPreceding, 0)))
    sizes = sizes.withColumn("sections", F.sum("n").over(g))
    return (
        sizes.where(F.col("cum") * 2 >= F.col("sections"))
        .groupBy("department", "year")
        .agg(F.first("sections").alias("sections"), F.min("size").alias("median"))
    )


def enrollment_by_term(spark: SparkSession, data_dir: str) -> DataFrame:
    """All eight enrollment counts per year and term, 2014 to 2026."""
    return agg.totals_by(window_silver(spark, data_dir), ["year", "term"], SUMS8)


def top_courses_per_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """The five largest courses within each year, ranked 1..5."""
    df = window_silver(spark, data_dir)
    top = agg.top_groups_within(df, ["year"], layout.COURSE_KEY, "Total", 5, "total_enrollments")
    return top.select("year", F.col("rank").cast("int").alias("rank"), *layout.COURSE_KEY, "total_enrollments")


def top_departments(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten registrar departments with the most enrollments, 2014 to 2026."""
    per = department_term_sums(spark, data_dir).groupBy("department").agg(F.sum("total").alias("total"))
    top = per.orderBy(*agg.ranking_order("total", ["department"])).limit(10)
    w = Window.orderBy(F.col("total").desc(), F.col("department").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "department", "total")


def instructor_term_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections taught and students enrolled per instructor, year and term.

    Rows are summed per reported name first, so the Unicode normalisation (a
    Python step) runs once per name, year and term rather than once per row."""
    df = named_rows(silver(spark, data_dir).where(F.col("year") > 0))
    pre = df.groupBy("Instructor_Full_Name", "year", "term").agg(
        F.count(F.lit(1)).alias("_n"), agg.total("Total", "_students"))
    keyed = pre.withColumn("instructor", instructor_key("Instructor_Full_Name"))
    return keyed.groupBy("instructor", "year", "term").agg(
        F.sum("_n").alias("sections"), F.sum("_students").alias("students")
    )


def named_rows(df: DataFrame) -> DataFrame:
    """Rows that name an instructor (placeholders such as ``Staff`` left out)."""
    return df.where(~F.col("Instructor_Full_Name").isin(layout.PLACEHOLDER_INSTRUCTORS))


def named_instructors(df: DataFrame) -> DataFrame:
    """Rows that name an instructor, with the normalised ``instructor`` value."""
    return named_rows(df).withColumn("instructor", instructor_key("Instructor_Full_Name"))


def course_yoy_growth(spark: SparkSession, data_dir: str) -> DataFrame:
    """Change of each course's enrollments against the previous calendar year."""
    df = course_silver(spark, data_dir)
    per = df.groupBy("course_id", "year").agg(agg.total("Total", "total"))
    per = win.value_at_offset(per, ["course_id"], "year", "total", 1, "prev_total")
    return per.withColumn(
        "growth", win.ratio(F.col("total") - F.col("prev_total"), F.col("prev_total"))
    )


def withdrawal_rate_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Withdrawals relative to enrollments per department and year."""
    per = department_term_sums(spark, data_dir).groupBy("department", "year").agg(
        F.sum("withdraw").alias("withdraw"), F.sum("total").alias("total")
    )
    return per.withColumn("rate", win.ratio(F.col("withdraw"), F.col("total")))


SIZE_BUCKETS = [(None, -1, "<0"), (0, 0, "0"), (1, 9, "1-9"), (10, 24, "10-24"), (25, 49, "25-49"),
                (50, 99, "50-99"), (100, None, "100+")]


def size_bucket(size):
    expr = None
    for lo, hi, label in SIZE_BUCKETS:
        cond = (size <= hi) if lo is None else (size >= lo) if hi is None else size.between(lo, hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def section_size_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections per year in fixed size buckets, bucketing the per-size counts."""
    sizes = window_silver(spark, data_dir).groupBy("year", "Total").agg(F.count(F.lit(1)).alias("_n"))
    return sizes.withColumn("bucket", size_bucket(F.col("Total"))).groupBy("year", "bucket").agg(
        F.sum("_n").alias("sections"))


def category_mix_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each student category (Withdraw and Total aside) per year."""
    per = agg.totals_by(window_silver(spark, data_dir), ["year"], {c: c for c in layout.CATEGORY_COLUMNS})
    s = None
    for c in layout.CATEGORY_COLUMNS:
        s = F.col(c) if s is None else s + F.col(c)
    return per.select("year", *[win.ratio(F.col(c), s).alias(f"{c.lower()}_share") for c in layout.CATEGORY_COLUMNS])


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

WINDOW_SQL = f"(SELECT * FROM ({SILVER_SQL}) x WHERE year BETWEEN 2014 AND 2026)"
COURSE_ID_SQL = (
    "CASE WHEN regexp_matches(trim(Course_ID), '^[0-9]+$') AND length(trim(Course_ID)) < 6 "
    "THEN lpad(trim(Course_ID), 6, '0') ELSE trim(Course_ID) END"
)


def _dept_key_sql(x: str) -> str:
    return f"lower(trim(regexp_replace({x}, '\\s+', ' ', 'g')))"


def _with_department_sql(src: str) -> str:
    return f"""(SELECT s.*, coalesce(d.dept_name, s.Course_Department) AS department, d.college
  FROM {src} s LEFT JOIN (SELECT {_dept_key_sql('dept_name')} AS k, min(dept_name) AS dept_name,
                                 arg_min(college, dept_name) AS college
                          FROM departments GROUP BY 1) d
  ON {_dept_key_sql('s.Course_Department')} = d.k)"""


DEPT_WINDOW_SQL = _with_department_sql(WINDOW_SQL)
COURSE_WINDOW_SQL = f"(SELECT * EXCLUDE (Course_ID), {COURSE_ID_SQL} AS course_id FROM {WINDOW_SQL} w)"

DEPARTMENT_YEAR_TOTALS_SQL = f"""
SELECT department, year, count(*) AS sections, CAST(sum(Total) AS BIGINT) AS total
FROM {DEPT_WINDOW_SQL} d GROUP BY ALL"""

COLLEGE_YEAR_TOTALS_SQL = f"""
SELECT college, year, count(*) AS sections, CAST(sum(Total) AS BIGINT) AS total
FROM {DEPT_WINDOW_SQL} d GROUP BY ALL"""

ENROLLMENT_ROLLUP_SQL = f"""
SELECT CAST(3 - bit_count(CAST(grouping(department, year, term) AS INTEGER)) AS INTEGER) AS level,
       department, year, term, CAST(sum(Total) AS BIGINT) AS total
FROM {DEPT_WINDOW_SQL} d GROUP BY ROLLUP (department, year, term)"""

TERM_PIVOT_SQL = f"""
SELECT course_id, year,
       CAST(sum(CASE WHEN term = 'Fall' THEN Total ELSE 0 END) AS BIGINT) AS fall,
       CAST(sum(CASE WHEN term = 'Spring' THEN Total ELSE 0 END) AS BIGINT) AS spring,
       CAST(sum(CASE WHEN term = 'Unknown' THEN Total ELSE 0 END) AS BIGINT) AS unknown
FROM {COURSE_WINDOW_SQL} c GROUP BY ALL"""

COURSE_LIFESPAN_SQL = f"""
SELECT {COURSE_ID_SQL} AS course_id, min(year) AS first_year, max(year) AS last_year,
       CAST(count(DISTINCT year) AS INTEGER) AS years_offered, count(*) AS sections
FROM ({SILVER_SQL}) s WHERE year > 0 GROUP BY 1"""

COURSE_IDENTITY_CONFLICTS_SQL = f"""
SELECT {COURSE_ID_SQL} AS course_id,
       count(DISTINCT (Course_Title, Course_Name, Course_Department)) AS variants, count(*) AS rows
FROM ({SILVER_SQL}) s GROUP BY 1
HAVING count(DISTINCT (Course_Title, Course_Name, Course_Department)) >= 2"""

DEPARTMENT_SHARE_SQL = f"""
WITH p AS (SELECT department, year, {COURSE_ID_SQL} AS course_id, CAST(sum(Total) AS BIGINT) AS total
           FROM {DEPT_WINDOW_SQL} d GROUP BY ALL)
SELECT *, CASE WHEN sum(total) OVER (PARTITION BY department, year) <> 0
               THEN total / CAST(sum(total) OVER (PARTITION BY department, year) AS DOUBLE) END AS share
FROM p"""

RUNNING_TOTAL_BY_YEAR_SQL = f"""
WITH y AS (SELECT year, CAST(sum(Total) AS BIGINT) AS total_enrollments FROM {WINDOW_SQL} w GROUP BY year)
SELECT year, total_enrollments, CAST(sum(total_enrollments) OVER (ORDER BY year) AS BIGINT) AS cumulative
FROM y ORDER BY year"""

COURSE_RANK_BY_YEAR_SQL = f"""
WITH p AS (SELECT year, course_id, CAST(sum(Total) AS BIGINT) AS total FROM {COURSE_WINDOW_SQL} c GROUP BY ALL)
SELECT *, CAST(dense_rank() OVER (PARTITION BY year ORDER BY total DESC) AS INTEGER) AS dense_rank FROM p"""

MOVING_AVERAGE_3YR_SQL = f"""
WITH t AS ({DEPARTMENT_YEAR_TOTALS_SQL})
SELECT department, year, total,
       avg(total) OVER (PARTITION BY department ORDER BY year RANGE BETWEEN 2 PRECEDING AND CURRENT ROW) AS avg3
FROM t"""

CAMPUS_YEAR_TOTALS_SQL = f"""
SELECT split_part(source_file_path, '/', -3) AS campus, year, count(DISTINCT source_file_path) AS files,
       count(*) AS sections, CAST(sum(Total) AS BIGINT) AS total
FROM {WINDOW_SQL} w GROUP BY ALL"""

SECTION_SIZE_MEDIAN_SQL = f"""
WITH c AS (SELECT department, year, Total AS size, count(*) AS n FROM {DEPT_WINDOW_SQL} d GROUP BY ALL),
w AS (SELECT *, sum(n) OVER (PARTITION BY department, year ORDER BY size) AS cum,
             sum(n) OVER (PARTITION BY department, year) AS sections FROM c)
SELECT department, year, CAST(max(sections) AS BIGINT) AS sections, min(size) FILTER (WHERE cum * 2 >= sections) AS median
FROM w GROUP BY ALL"""

ENROLLMENT_BY_TERM_SQL = f"""
SELECT year, term, {', '.join(f'CAST(sum({c}) AS BIGINT) AS {c.lower()}' for c in layout.COUNT_COLUMNS)}
FROM {WINDOW_SQL} w GROUP BY ALL"""

TOP_COURSES_PER_YEAR_SQL = f"""
WITH p AS (SELECT year, Course_ID, Course_Title, Course_Name, Course_Department,
                  CAST(sum(Total) AS BIGINT) AS total_enrollments FROM {WINDOW_SQL} w GROUP BY ALL),
r AS (SELECT *, CAST(row_number() OVER (PARTITION BY year ORDER BY total_enrollments DESC, Course_ID,
                                         Course_Title, Course_Name, Course_Department) AS INTEGER) AS rank FROM p)
SELECT year, rank, Course_ID, Course_Title, Course_Name, Course_Department, total_enrollments FROM r WHERE rank <= 5"""

TOP_DEPARTMENTS_SQL = f"""
WITH p AS (SELECT department, CAST(sum(Total) AS BIGINT) AS total FROM {DEPT_WINDOW_SQL} d GROUP BY ALL)
SELECT CAST(row_number() OVER (ORDER BY total DESC, department) AS INTEGER) AS rank, department, total
FROM p ORDER BY total DESC, department LIMIT 10"""

INSTRUCTOR_SQL = "trim(nfc_normalize(Instructor_Full_Name))"

INSTRUCTOR_TERM_LOAD_SQL = f"""
SELECT {INSTRUCTOR_SQL} AS instructor, year, term, count(*) AS sections, CAST(sum(Total) AS BIGINT) AS students
FROM ({SILVER_SQL}) s WHERE year > 0 AND Instructor_Full_Name NOT IN ('Unknown', 'Staff') GROUP BY ALL"""

COURSE_YOY_GROWTH_SQL = f"""
WITH p AS (SELECT course_id, year, CAST(sum(Total) AS BIGINT) AS total FROM {COURSE_WINDOW_SQL} c GROUP BY ALL)
SELECT a.course_id, a.year, a.total, b.total AS prev_total,
       CASE WHEN b.total <> 0 THEN (a.total - b.total) / CAST(b.total AS DOUBLE) END AS growth
FROM p a LEFT JOIN p b ON a.course_id = b.course_id AND b.year = a.year - 1"""

WITHDRAWAL_RATE_BY_DEPARTMENT_SQL = f"""
SELECT department, year, CAST(sum(Withdraw) AS BIGINT) AS withdraw, CAST(sum(Total) AS BIGINT) AS total,
       CASE WHEN sum(Total) <> 0 THEN sum(Withdraw) / CAST(sum(Total) AS DOUBLE) END AS rate
FROM {DEPT_WINDOW_SQL} d GROUP BY ALL"""

SECTION_SIZE_HISTOGRAM_SQL = f"""
SELECT year, CASE WHEN Total < 0 THEN '<0' WHEN Total = 0 THEN '0' WHEN Total <= 9 THEN '1-9'
                  WHEN Total <= 24 THEN '10-24' WHEN Total <= 49 THEN '25-49' WHEN Total <= 99 THEN '50-99'
                  ELSE '100+' END AS bucket, count(*) AS sections
FROM {WINDOW_SQL} w GROUP BY ALL"""

_MIX_SUM = " + ".join(f"sum({c})" for c in layout.CATEGORY_COLUMNS)
CATEGORY_MIX_BY_YEAR_SQL = f"""
SELECT year, {', '.join(f'CASE WHEN {_MIX_SUM} <> 0 THEN sum({c}) / CAST({_MIX_SUM} AS DOUBLE) END AS {c.lower()}_share' for c in layout.CATEGORY_COLUMNS)}
FROM {WINDOW_SQL} w GROUP BY year"""
