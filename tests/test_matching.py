"""Links over time against setting them one by one."""

import random

import pytest

from rostra.operators import matching
from rostra.operators.enrich import with_period
from rostra.plans import registrar
from rostra.plans.enrollment import bronze


def one_by_one(things, labels):
    by_label = {}
    for thing, label in labels:
        by_label.setdefault(label, []).append(thing)
    pairs = {(things[b][0] - things[a][1], a, b) for group in by_label.values() for a in group for b in group if things[b][0] > things[a][1]}
    after, before = {}, {}
    for gap, a, b in sorted(pairs):
        if a not in after and b not in before:
            after[a], before[b] = (b, gap), a
    chains = {}
    for a, (b, gap) in after.items():
        last = b
        while last in after:
            last = after[last][0]
        chains[a] = (b, gap, last)
    return chains


@pytest.mark.parametrize("kinds, most", [(3, 1), (12, 3), (60, 2)])
def test_links_equal_one_by_one(spark, kinds, most):
    # Made up for the test: few labels held by many, and things with several labels.
    rng = random.Random(kinds)
    things = {f"{k:03}": (y := rng.randrange(2000, 2012), y + rng.randrange(4)) for k in rng.sample(range(999), 150)}
    labels = {(t, rng.randrange(kinds)) for t in things for _ in range(rng.randrange(most + 1))}
    links = matching.follow_links(spark.createDataFrame([(t, *y) for t, y in things.items()], "thing string, first_year int, last_year int"),
                                  spark.createDataFrame(sorted(labels), "thing string, label int"))
    got = [tuple(r) for r in matching.last_of_chain(links).collect()]
    assert len({a for a, *_ in got}) == len({b for _, b, *_ in got}) == len(got)
    assert {a: tuple(rest) for a, *rest in got} == one_by_one(things, labels)


def test_courses_equal_one_by_one(spark, sf001):
    names = {" ".join(r.dept_name.lower().split()) for r in spark.read.parquet(f"{sf001}/departments.parquet").collect()}
    things, labels = {}, set()
    for r in with_period(bronze(spark, sf001)).where("year_extracted > 0").select("Course_ID", "Course_Name", "Course_Department", "year_extracted").distinct().collect():
        course = r.Course_ID.strip(" ")
        course = course.zfill(6) if course.isascii() and course.isdigit() else course
        first, last = things.get(course, (9999, 0))
        things[course] = min(first, r.year_extracted), max(last, r.year_extracted)
        department = " ".join((r.Course_Department or "").lower().split())
        if r.Course_Name is not None and department in names:
            labels.add((course, (" ".join(r.Course_Name.lower().split()), department)))
    expected = one_by_one(things, labels)
    got = {r[0]: tuple(r)[1:] for r in registrar.course_successions(spark, sf001).collect()}
    assert got == expected and expected
