"""Invariants of the layers over randomly generated reports (all content is made
up for the tests): furniture, NULL cells, odd count text and repeated rows."""

import datetime as dt
import tempfile

import pytest
from hypothesis import HealthCheck, Phase, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from rostra.operators.enrich import to_silver
from rostra.plans import checks, enrollment as E
from tests.sheets import sheet_rows, write_sheet_rows

TEXT = st.one_of(st.none(), st.sampled_from(["101", "000104", "104 ", "Econ 10", "econ  10", "Café", "Staff", "", "and",
                                            "Course ID", "Grand Total x", "Rows 1 - 3 (All Rows)", "A; B"]))
COUNT = st.one_of(st.none(), st.sampled_from(["0", "12", " 7 ", "12.0", "7.5", "-1", "n/a", "1,234", "1e2", "",
                                             "3000000000", "+4"]))
ROW = st.tuples(*([TEXT] * 6 + [COUNT] * 8)).map(list)
NAMES = st.sampled_from(["fall_2015.xlsx", "3.19.24.xlsx", "Spring_2020.xlsx", "report_latest.xlsx", "x.XLSX",
                         "Fall_10.31.25.xlsx"])
REPORT = st.tuples(NAMES, st.lists(ROW, min_size=0, max_size=12))


def build(spark, reports):
    rows = []
    for i, (name, data) in enumerate(reports):
        grid = [["Class Enrollment Summary"], ["Time run: x"], [], ["Course ID", "Course Title"], *data,
                ["Grand Total", None] + [None] * 11 + ["5"], [None, "Rows 1 - 2 (All Rows)"]]
        landed = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc) + dt.timedelta(days=i)
        rows += sheet_rows(f"file:/landing/enrollment/c{i % 2}/2020-01-01/{i}_{name}", grid, landed)
    return write_sheet_rows(spark, tempfile.mkdtemp(prefix="prop-"), rows), len(rows)


@settings(max_examples=5, deadline=None, suppress_health_check=list(HealthCheck),
          phases=[Phase.explicit, Phase.generate])
@given(st.lists(REPORT, min_size=1, max_size=4))
def test_layer_invariants(spark, reports):
    d, n_sheet = build(spark, reports)
    bronze = E.bronze_enrollment(spark, d)
    silver = E.silver_enrollment(spark, d)
    audit = E.silver_audit(spark, d)
    n_bronze = bronze.count()
    assert silver.count() == n_bronze
    assert silver.where(F.greatest(*[F.col(c).isNull() for c in silver.columns])).count() == 0
    assert audit.count() == silver.where("has_expectation_violation").count()
    indicators = [c for c in audit.columns if c.endswith("_is_null")]
    assert audit.where(~F.greatest(*[F.col(c) for c in indicators])).count() == 0
    assert checks.rejected_rows(spark, d).count() + n_bronze == n_sheet
    top = {tuple(r[:4]): r[4] for r in E.top_courses(spark, d).collect()}
    parts = {}
    for r in E.top_courses_by_term(spark, d).collect():
        parts[tuple(r[:4])] = parts.get(tuple(r[:4]), 0) + r["Total_enrollments"]
    assert parts == top
    strict = to_silver(bronze, strict=True)
    if checks.malformed_counts(spark, d).count():
        with pytest.raises(Exception):
            strict.collect()
    else:
        assert strict.count() == n_bronze
