"""Reports against the registrar's tables, on small made-up tables and by brute force."""

import datetime as dt
import random

from pyspark.sql import functions as F

from rostra.operators.edits import nearest_names
from rostra.plans import registrar
from rostra.plans.history import deduplicated_enrollment
from tests.sheets import T0, report, row, sheet_rows, write_sheet_rows


def edits(a, b):
    before = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        now = [i]
        for j, y in enumerate(b, 1):
            now.append(min(before[j] + 1, now[-1] + 1, before[j - 1] + (x != y)))
        before = now
    return before[-1]


def test_nearest_names_equal_brute_force(spark):
    # Made up for the test: short names, names that share most of their text, wide characters.
    rng = random.Random(5)
    known = ["", "a", "é𝄞", "introduction to " * 20, *("".join(rng.choice("abé ") for _ in range(rng.randrange(9))) for _ in range(80)),
             *(f"introduction to {rng.choice('abcdef') * 3} {k}" for k in range(60))]
    known = [(name, f"{k:03}") for k, name in enumerate(known)]

    def changed(name):
        name = list(name)
        for _ in range(rng.randrange(4)):
            at = rng.randrange(len(name) + 1)
            name[at : at + rng.randrange(2)] = rng.choice(["", "x", "é"])
        return "".join(name)

    wanted = sorted({changed(name) for name, _ in known for _ in range(3)})
    for most in (0, 1, 2):
        near = {w: min((edits(w, n), i) for n, i in known) for w in wanted}
        got = nearest_names(spark.createDataFrame([(w,) for w in [*wanted, None]], "name string"), spark.createDataFrame([*known, (None, "999")], "name string, id string"), most)
        assert {r.name: (r.edits, r.id) for r in got.collect()} == {w: found for w, found in near.items() if found[0] <= most}


def test_names_meet_by_equality(spark, sf001):
    plan = registrar.unknown_course_match(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert "NestedLoop" not in plan and "Cartesian" not in plan


def test_columns_follow_the_header(spark, sf0001, tmp_path):
    # Made up for the test: a report with two columns swapped, and one whose header names something else.
    def grid(swap, header):
        cells = report([row("000104", "Writ 10", "Academic Writing I", "007", "History", "A. Lee", "5 1 0 0 0 0 2 6"), row("nope", "X", "Y", "1", "B. Kim", "Z", "- - - - - - - 3")])
        for line in cells[4:6] if swap else ():
            line[1], line[13], line[5], line[4] = line[13], line[1], line[4], line[5]
        cells[3][1], cells[3][13], cells[3][5], cells[3][4] = header
        return cells

    names = ["Course Title", "Total", "Instructor Full Name", "Course Department"]
    reports = {"a": grid(False, names), "b": grid(True, [" total", "COURSE TITLE", *names[:1:-1]]), "c": grid(False, ["Note", *names[1:]])}
    rows = [r for name, cells in reports.items() for r in sheet_rows(f"file:/l/c1/x/{name}_fall_2019.xlsx", [*cells, [name, "kept apart"]], T0)]
    folder = write_sheet_rows(spark, str(tmp_path), rows)
    for name in ("course_catalog", "departments", "academic_terms"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").write.parquet(f"{folder}/{name}.parquet")
    facts = registrar.section_facts(spark, folder).where("Total > 0").drop("dept_id").collect()
    assert sorted((tuple(r)[1:] for r in facts), key=str) == sorted(3 * [("000104", "2019FA", "007", "A. Lee", 5, 1, 0, 0, 0, 0, 2, 6), (None, "2019FA", "1", "Z", 0, 0, 0, 0, 0, 0, 0, 3)], key=str)


def test_no_section_is_lost(spark, odd):
    assert registrar.section_facts(spark, odd).count() == deduplicated_enrollment(spark, odd).count()


def test_dates_in_names(spark):
    names = {"r_20240319": "2024-03-19", "r_3.19.24": "2024-03-19", "r_13.40.24": None, "r_2024": None, "r_2024031": None, "r_2024_3.19.24": None,
             "1.2.20 and 3.4.21": "2020-01-02", "r_20230229": None, "r_2024031９": None, "x1999_20240319_20250101": "2024-03-19", "latest": None}
    df = spark.createDataFrame([(f"file:/l/c/x/{n}.xlsx",) for n in names], "path string").select(registrar.date_in_name("path").cast("string"))
    assert [r[0] for r in df.collect()] == list(names.values())


def test_overlapping_terms_and_days_between(spark):
    day = dt.date
    terms = spark.createDataFrame([("W", 2024, "Winter", day(2024, 1, 1), day(2024, 1, 20)), ("S2", 2024, "Spring", day(2024, 1, 10), day(2024, 5, 1)),
                                   ("S1", 2024, "Spring", day(2024, 1, 10), day(2024, 1, 12)), ("X", 2024, "Fall", day(2024, 9, 2), day(2024, 9, 1))],
                                  "term_code string, year int, term string, starts_on date, ends_on date")
    found = {r.day: r.term_code for r in registrar.term_of_day(terms).collect()}
    assert [found.get(day(2024, *d)) for d in ((1, 9), (1, 10), (1, 12), (1, 13), (5, 1), (5, 2), (9, 1))] == ["W", "S1", "S1", "S2", "S2", None, None]


def test_stored_silver_takes_the_terms(spark, sf001):
    found = registrar.dated_terms(spark, sf001)
    rows = registrar.silver_with_dated_terms(spark, sf001, found)
    named = {r.file_path: r.term for r in found.where("term is not null").collect()}
    got = {r.source_file_path: r.term for r in rows.where(F.col("source_file_path").isin(list(named))).select("source_file_path", "term").distinct().collect()}
    assert named and all(named[path] == term for path, term in got.items())
    assert rows.count() == registrar.silver(spark, sf001).count()
