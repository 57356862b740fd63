"""Totals as of earlier dates: corrections, gaps between landings and empty corrections."""

import datetime as dt

from rostra.plans import timeline
from tests.sheets import report, row, sheet_rows, write_sheet_rows

DAY = dt.date


def at(year, month, day, hour=12):
    return dt.datetime(year, month, day, hour, tzinfo=dt.timezone.utc)


def section(total):
    return row("101", "Econ 10", "Principles", "001", "Economics", "A. Lee", f"1 0 0 0 0 0 0 {total}")


def test_corrections_count_from_their_month_on(spark, tmp_path):
    # Made up for the test.
    a, b, late = "file:/l/c1/x/r_fall_2020.xlsx", "file:/l/c2/x/r_fall_2020.xlsx", "file:/l/c1/x/r_fall_2012.xlsx"
    rows = [*sheet_rows(a, report([section(10), section(10)]), at(2021, 1, 5)),
            *sheet_rows(a, report([section(7)]), at(2021, 1, 31, 23)),  # the same month: the first version never shows
            *sheet_rows(b, report([section(100)]), at(2021, 3, 1, 0)),
            *sheet_rows(a, report([]), at(2021, 4, 2)),  # a correction without rows takes the path out
            *sheet_rows(b, report([section("n/a")]), at(2021, 5, 1)),
            *sheet_rows(late, report([section(1)]), at(2021, 7, 1))]  # outside the years, but it sets the last month
    got = timeline.totals_as_of(spark, write_sheet_rows(spark, str(tmp_path), rows)).orderBy("as_of").collect()
    assert [tuple(r) for r in got] == [
        (DAY(2021, 1, 31), 2020, 1, 7), (DAY(2021, 2, 28), 2020, 1, 7), (DAY(2021, 3, 31), 2020, 2, 107), (DAY(2021, 4, 30), 2020, 1, 100),
        (DAY(2021, 5, 31), 2020, 1, 0), (DAY(2021, 6, 30), 2020, 1, 0), (DAY(2021, 7, 31), 2020, 1, 0)]


def test_rows_are_summed_before_they_are_sorted(spark, sf001):
    plan = timeline.totals_as_of(spark, sf001)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.rindex("Window") < plan.index("Aggregate [file_path")


def test_empty_table(spark, tmp_path):
    assert timeline.totals_as_of(spark, write_sheet_rows(spark, str(tmp_path), [])).count() == 0
