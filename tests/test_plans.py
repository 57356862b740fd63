"""Physical plans: pruned scans, pushed filters, top-k without a global sort,
broadcast joins against small sides and no shuffle in the row-level layers."""

import re

import pytest

from rostra.plans import enrollment, history, registrar, reports


def plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_bronze_filter_reaches_the_scan(spark, sf001):
    p = plan(enrollment.bronze_enrollment(spark, sf001))
    assert "IsNotNull(_c0)" in p and "Exchange" not in p


def test_silver_and_audit_do_not_shuffle(spark, sf001):
    assert "Exchange" not in plan(enrollment.silver_enrollment(spark, sf001))
    assert "Exchange" not in plan(enrollment.silver_audit(spark, sf001))


def test_yearly_total_reads_only_needed_columns(spark, sf001):
    df = enrollment.total_by_year(spark, sf001)
    p = df._jdf.queryExecution().executedPlan().toString()
    read = p[p.index("ReadSchema"):].split("\n")[0]
    assert "_c13" in read and "_c6" not in read and "_c2" not in read
    assert "PartialHashAggregate" in p or "partial_sum" in p


def test_top_courses_is_a_top_k(spark, sf001):
    assert "TakeOrderedAndProject" in plan(enrollment.top_courses(spark, sf001))


def test_breakdown_reads_the_facts_once(spark, sf001):
    p = plan(enrollment.top_courses_by_term(spark, sf001))
    assert p.count("FileScan") == 1 and "Join" not in p and "TakeOrderedAndProject" in p


def test_department_list_is_broadcast(spark, sf001):
    p = plan(reports.department_year_totals(spark, sf001))
    assert "BroadcastHashJoin" in p


def test_department_names_are_matched_after_pre_aggregation(spark, sf001):
    p = plan(reports.department_year_totals(spark, sf001))
    join_at = p.index("BroadcastHashJoin")
    # A partial and final aggregate by reported text sit below the join, and the
    # re-aggregation by matched name above it.
    assert p[join_at:].count("HashAggregate") >= 2 and p[:join_at].count("HashAggregate") >= 1


def test_instructor_names_are_normalised_on_groups(spark, sf001):
    p = plan(reports.instructor_term_load(spark, sf001))
    python_at = p.index("ArrowEvalPython")
    assert "HashAggregate" in p[python_at:]


@pytest.mark.parametrize("query", [
    history.restated_totals,
    history.report_version_diffs,
    history.repeated_section_rows,
    registrar.righted_rows,
    history.deduplicated_bronze,
], ids=lambda q: q.__name__)
def test_rows_meet_small_tables_without_a_shuffle(spark, sf001, query):
    # The limit is far below the size of the sheet rows, as it is for large tables.
    limit = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")
    try:
        p = plan(query(spark, sf001))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", limit)
    assert "BroadcastHashJoin" in p and all("FullOuter" in join for join in re.findall("(?:SortMerge|ShuffledHash)Join.*", p))
