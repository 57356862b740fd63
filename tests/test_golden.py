"""The hand-worked four-report case: bronze, silver, audit and the gold reports."""

import tempfile

import pytest
from pyspark.sql import functions as F

from rostra.plans import enrollment as E
from tests.sheets import golden_rows, write_sheet_rows


@pytest.fixture(scope="module")
def golden_dir(spark):
    return write_sheet_rows(spark, tempfile.mkdtemp(prefix="golden-"), golden_rows())


def test_bronze_keeps_data_rows_only(spark, golden_dir):
    b = E.bronze_enrollment(spark, golden_dir)
    assert b.count() == 10
    assert b.columns[-1] == "source_file_path"
    assert b.where(F.col("Course_ID") == "103").count() == 0


def test_silver_fills_and_flags(spark, golden_dir):
    s = E.silver_enrollment(spark, golden_dir).toPandas()
    assert len(s) == 10
    assert not s.isnull().any().any()
    assert s["has_expectation_violation"].sum() == 4
    latest = s[s["Total"] == 900].iloc[0]
    assert latest["year"] == 0 and latest["term"] == "Unknown"
    assert s.loc[s["Course_ID"] == "105", "Course_Department"].iloc[0] == "Unknown"


def test_audit_lists_flagged_rows_with_indicators(spark, golden_dir):
    a = E.silver_audit(spark, golden_dir).toPandas()
    assert len(a) == 4
    assert set(a.columns[:3]) == {"Course_ID", "Course_Title", "Course_Name"}
    assert a["instructor_full_name_is_null"].sum() == 1
    assert a["grad_is_null"].sum() == 1
    assert a["course_department_is_null"].sum() == 1
    assert a["year_is_null"].sum() == 1
    assert not a["term_is_null"].any() and not a["course_id_is_null"].any()


def test_yearly_totals(spark, golden_dir):
    assert [tuple(r) for r in E.ugrad_by_year(spark, golden_dir).collect()] == [(2014, 230), (2026, 140)]
    assert [tuple(r) for r in E.total_by_year(spark, golden_dir).collect()] == [(2014, 239), (2026, 141)]


def test_top_courses_tie_goes_to_smaller_key(spark, golden_dir):
    top = [(r["Course_ID"], r["total_enrollments"]) for r in E.top_courses(spark, golden_dir).collect()]
    assert top == [("101", 230), ("102", 80), ("104", 30), ("105", 20), ("106", 10)]


def test_breakdown_of_top_courses(spark, golden_dir):
    rows = [(r["Course_ID"], r["year"], r["term"], r["UGrad_enrollments"], r["Total_enrollments"])
            for r in E.top_courses_by_term(spark, golden_dir).collect()]
    assert rows == [
        ("101", 2014, "Fall", 150, 159),
        ("102", 2014, "Fall", 80, 80),
        ("101", 2026, "Unknown", 70, 71),
        ("104", 2026, "Unknown", 30, 30),
        ("105", 2026, "Unknown", 20, 20),
        ("106", 2026, "Unknown", 10, 10),
    ]


def test_wide_window_includes_outer_years(spark, golden_dir):
    got = dict(tuple(r) for r in E.custom_year_window(spark, golden_dir, 2012, 2027).collect())
    assert got == {2013: 500, 2014: 239, 2026: 141}
