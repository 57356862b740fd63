"""Each query against its DuckDB statement over the same Parquet tables."""

import pytest

from rostra.plans import checks, enrollment, history, models, registrar, reports, timeline
from rostra.streaming import jobs
from tests import oracle

MODULES = [enrollment, reports, checks, history, models, timeline, registrar, jobs]
ORDERED = {"total_by_year", "ugrad_by_year", "top_courses", "top_courses_by_term", "wide_year_window",
           "running_total_by_year", "stream_total_by_year"}
UNFIXED = {"silver_audit": ("detected_at",), "stream_audit": ("detected_at",)}

PAIRS = []
for module in MODULES:
    for name in dir(module):
        if name.endswith("_SQL") and hasattr(module, name[:-4].lower()):
            PAIRS.append((module.__name__.rsplit(".", 1)[-1], name[:-4].lower(), getattr(module, name[:-4].lower()),
                          getattr(module, name)))
# The stored, incrementally merged tables state the same result as the batch ones.
PAIRS += [
    ("jobs", "latest_report_versions", jobs.latest_report_versions, history.LATEST_REPORT_VERSIONS_SQL),
    ("jobs", "course_dimension", jobs.course_dimension, history.COURSE_DIMENSION_SQL),
]


def _id(p):
    return f"{p[0]}.{p[1]}"


@pytest.fixture(scope="module")
def duck_sf001(sf001):
    return oracle.duck(sf001)


@pytest.mark.parametrize("pair", PAIRS, ids=_id)
def test_query_matches_sql(spark, sf001, duck_sf001, pair):
    _, name, fn, sql = pair
    oracle.assert_same(fn(spark, sf001), duck_sf001, sql, ordered=name in ORDERED, drop=UNFIXED.get(name, ()))


ODD_SAMPLE = ["silver_enrollment", "top_courses_by_term", "enrollment_rollup", "section_size_median",
              "expect_flag", "footer_reconciliation", "header_mismatch_files", "duplicate_reports",
              "report_version_diffs", "deduplicated_enrollment", "column_profile", "inferred_column_types",
              "enrollment_refresh", "totals_as_of", "unknown_course_match", "section_facts", "offering_check", "term_from_date", "near_duplicate_reports", "restated_totals", "repeated_section_rows"]


@pytest.mark.parametrize("pair", [p for p in PAIRS if p[1] in ODD_SAMPLE and p[0] != "jobs" or p[1] == "enrollment_refresh"], ids=_id)
def test_odd_tables_match_sql(spark, odd, pair):
    _, name, fn, sql = pair
    oracle.assert_same(fn(spark, odd), oracle.duck(odd), sql, ordered=name in ORDERED, drop=UNFIXED.get(name, ()))
