"""Statistical views of enrollments: approximate quantiles and distinct counts,
heavy-hitter courses, trends, clusters of category mix, groups of courses sharing
instructors and a next-year forecast."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra import layout
from rostra.functions.keys import course_id_key
from rostra.operators import aggregates as agg
from rostra.operators import graph, learning
from rostra.operators.windows import ratio, value_at_offset
from rostra.plans.enrollment import silver
from rostra.functions.keys import instructor_key
from rostra.plans.reports import COURSE_WINDOW_SQL, course_silver, department_silver, named_rows, window_silver

QUANTILE_ACCURACY = 1000  # rank error at most 1/1000 of a group's rows


def approx_section_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sections and approximate p50/p90/p99 section size per department, from a
    bounded-size quantile summary per department (rank error 0.1%)."""
    df = department_silver(spark, data_dir)
    q = F.percentile_approx("Total", [0.5, 0.9, 0.99], QUANTILE_ACCURACY)
    out = df.groupBy("department").agg(F.count(F.lit(1)).alias("sections"), q.alias("_q"))
    return out.select(
        "department", "sections",
        *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(["p50", "p90", "p99"])],
    )


def approx_distinct_instructors(spark: SparkSession, data_dir: str) -> DataFrame:
    """HyperLogLog++ estimate (1% relative standard deviation) of distinct
    instructors per year.  Names are reduced to distinct (name, year) pairs
    before the Python normalisation step."""
    pairs = named_rows(window_silver(spark, data_dir).where(F.col("year") > 0)).select(
        "Instructor_Full_Name", "year").distinct()
    keyed = pairs.withColumn("instructor", instructor_key("Instructor_Full_Name"))
    return keyed.groupBy("year").agg(F.approx_count_distinct("instructor", 0.01).alias("instructors"))


def heavy_hitter_courses(spark: SparkSession, data_dir: str, share: float = 0.01) -> DataFrame:
    """Courses carrying at least ``share`` of the window's enrollments.

    One pass over the rows: a partial aggregate gives every course's total, which
    is checkpointed (far fewer courses than rows); the grand total and the
    threshold are read from that small table.  The totals are exact, which is
    within any error bound."""
    per = course_silver(spark, data_dir).groupBy("course_id").agg(agg.total("Total", "est_total")).checkpoint()
    grand = per.agg(F.sum("est_total").alias("t")).first()["t"] or 0
    return per.where(F.col("est_total") >= F.lit(share * grand))


def yearly_course_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    return course_silver(spark, data_dir).groupBy("course_id", "year").agg(agg.total("Total", "total"))


def enrollment_trend_slope(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares slope of each course's yearly totals (three years or more)."""
    y = yearly_course_totals(spark, data_dir)
    x = (F.col("year") - F.lit(2020)).cast("double")
    t = F.col("total").cast("double")
    s = y.groupBy("course_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum(x).alias("sx"), F.sum(t).alias("sy"),
        F.sum(x * t).alias("sxy"), F.sum(x * x).alias("sxx"),
    ).where(F.col("n") >= 3)
    slope = (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / (
        F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    )
    return s.select("course_id", F.col("n").cast("int").alias("years"), slope.alias("slope"),
                    (F.col("sy") / F.col("n")).alias("mean_total"))


SHARE_COLUMNS = [f"{c.lower()}_share" for c in layout.CATEGORY_COLUMNS]


def course_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each course's six category shares over the window (zero-total courses left out)."""
    df = course_silver(spark, data_dir)
    per = agg.totals_by(df, ["course_id"], {c: c for c in layout.CATEGORY_COLUMNS})
    s = sum(F.col(c) for c in layout.CATEGORY_COLUMNS)
    per = per.where(s != 0)
    return per.select("course_id", *[ratio(F.col(c), s).alias(n) for c, n in zip(layout.CATEGORY_COLUMNS, SHARE_COLUMNS)])


def course_clusters(spark: SparkSession, data_dir: str, k: int = 5) -> DataFrame:
    """k-means (k = 5) clusters of courses by student-category mix."""
    mix = course_mix(spark, data_dir)
    return learning.kmeans(mix, SHARE_COLUMNS, k).select("course_id", "cluster")


def shared_instructor_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Connected groups of courses linked by a shared named instructor."""
    edges = named_rows(silver(spark, data_dir)).select(
        course_id_key("Course_ID").alias("course_id"), "Instructor_Full_Name").distinct()
    edges = edges.withColumn("instructor", instructor_key("Instructor_Full_Name"))
    return graph.components(edges.select("course_id", "instructor"), "course_id", "instructor")


def forecast_features(yearly: DataFrame) -> DataFrame:
    """Per course and target year: totals one and two years before (both present)."""
    f = value_at_offset(yearly, ["course_id"], "year", "total", 1, "y1")
    f = value_at_offset(f, ["course_id"], "year", "total", 2, "y2")
    return f


def enrollment_forecast(spark: SparkSession, data_dir: str, target_year: int = 2026) -> DataFrame:
    """Forecast each course's ``target_year`` total from its two previous years.

    Candidates are the last year's total, the two-year mean and a least-squares
    blend of both; the one with the lowest error on the last training year (fit
    on the years before it) is refit on all training years and applied.  Nothing
    at or after ``target_year`` is used for fitting."""
    yearly = yearly_course_totals(spark, data_dir).where(F.col("year") < target_year)
    rows = forecast_features(yearly).where(F.col("y1").isNotNull() & F.col("y2").isNotNull()).checkpoint()
    last = target_year - 1

    def predictions(fit_rows: DataFrame):
        coef = learning.least_squares(fit_rows, "total", ["y1", "y2"])
        return {
            "naive": F.col("y1").cast("double"),
            "mean2": (F.col("y1") + F.col("y2")) / F.lit(2.0),
            "blend": F.lit(float(coef[0])) + F.lit(float(coef[1])) * F.col("y1") + F.lit(float(coef[2])) * F.col("y2"),
        }

    train, valid = rows.where(F.col("year") < last), rows.where(F.col("year") == last)
    choice = "naive"
    if train.limit(3).count() >= 3 and valid.limit(1).count() == 1:
        cands = predictions(train)
        errs = valid.agg(*[F.avg(F.abs(p - F.col("total"))).alias(n) for n, p in cands.items()]).first()
        best = min(cands, key=lambda n: (errs[n], n != "naive"))
        choice = best
    final = predictions(rows)[choice] if rows.limit(3).count() >= 3 else F.col("y1").cast("double")
    inputs = yearly.where(F.col("year").isin(last, last - 1)).groupBy("course_id").agg(
        F.max(F.when(F.col("year") == last, F.col("total"))).alias("y1"),
        F.max(F.when(F.col("year") == last - 1, F.col("total"))).alias("y2"),
    ).where(F.col("y1").isNotNull() & F.col("y2").isNotNull())
    return inputs.select("course_id", final.alias("predicted"))


# ---------------------------------------------------------------------------
# DuckDB statement of the exact trend.

ENROLLMENT_TREND_SLOPE_SQL = f"""
WITH y AS (SELECT course_id, year, CAST(sum(Total) AS BIGINT) AS total FROM {COURSE_WINDOW_SQL} c GROUP BY ALL)
SELECT course_id, CAST(count(*) AS INTEGER) AS years, regr_slope(total, year) AS slope, avg(total) AS mean_total
FROM y GROUP BY course_id HAVING count(*) >= 3"""
