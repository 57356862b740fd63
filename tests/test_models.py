"""Acceptance checks of the statistical queries against brute-force versions
computed in pandas from the same silver rows."""

import numpy as np
import pandas as pd
import pytest

from rostra.plans import models, reports


@pytest.fixture(scope="module")
def window_rows(spark, sf001):
    df = reports.department_silver(spark, sf001)
    return df.select("department", "year", "Total").toPandas()


def test_quantiles_within_rank_error(spark, sf001, window_rows):
    got = models.approx_section_quantiles(spark, sf001).toPandas()
    assert len(got) == window_rows["department"].nunique()
    for _, r in got.iterrows():
        sizes = window_rows.loc[window_rows["department"] == r["department"], "Total"].to_numpy()
        n = len(sizes)
        assert r["sections"] == n
        for q, col in [(0.5, "p50"), (0.9, "p90"), (0.99, "p99")]:
            v = r[col]
            assert v in set(sizes)
            assert (sizes < v).sum() <= q * n + 0.01 * n
            assert (sizes <= v).sum() >= q * n - 0.01 * n


def test_distinct_instructors_within_five_percent(spark, sf001):
    got = models.approx_distinct_instructors(spark, sf001).toPandas().set_index("year")
    rows = reports.named_instructors(reports.window_silver(spark, sf001)).select("year", "instructor").toPandas()
    exact = rows.groupby("year")["instructor"].nunique()
    assert set(got.index) == set(exact.index)
    for y, n in exact.items():
        assert abs(got.loc[y, "instructors"] - n) <= 0.05 * n


def test_heavy_hitters(spark, sf001):
    rows = reports.course_silver(spark, sf001).select("course_id", "Total").toPandas()
    per = rows.groupby("course_id")["Total"].sum()
    t = per.sum()
    got = models.heavy_hitter_courses(spark, sf001).toPandas().set_index("course_id")["est_total"]
    assert set(per[per >= 0.01 * t].index) <= set(got.index)
    assert not (set(got.index) & set(per[per < 0.005 * t].index))
    for c, v in got.items():
        assert abs(v - per[c]) <= 0.001 * t


def test_trend_slope_matches_numpy(spark, sf001):
    rows = reports.course_silver(spark, sf001).select("course_id", "year", "Total").toPandas()
    yearly = rows.groupby(["course_id", "year"])["Total"].sum().reset_index()
    got = models.enrollment_trend_slope(spark, sf001).toPandas().set_index("course_id")
    for cid, g in yearly.groupby("course_id"):
        if len(g) < 3:
            assert cid not in got.index
            continue
        slope = np.polyfit(g["year"].to_numpy(float), g["Total"].to_numpy(float), 1)[0]
        assert got.loc[cid, "years"] == len(g)
        assert got.loc[cid, "slope"] == pytest.approx(slope, rel=1e-6, abs=1e-6)
        assert got.loc[cid, "mean_total"] == pytest.approx(g["Total"].mean())


def test_clusters_are_a_fixed_point(spark, sf001):
    mix = models.course_mix(spark, sf001).toPandas().set_index("course_id")
    got = models.course_clusters(spark, sf001).toPandas().set_index("course_id")["cluster"]
    assert set(got.index) == set(mix.index)
    assert set(got.unique()) == set(range(5))
    x = mix[models.SHARE_COLUMNS].to_numpy()
    labels = got.loc[mix.index].to_numpy()
    means = np.array([x[labels == j].mean(axis=0) for j in range(5)])
    d = ((x[:, None, :] - means[None, :, :]) ** 2).sum(axis=2) ** 0.5
    own = d[np.arange(len(x)), labels]
    assert (own <= d.min(axis=1) + 1e-9).all()


def test_shared_instructor_groups_match_union_find(spark, sf001):
    from rostra.functions.keys import course_id_key
    from rostra.plans.enrollment import silver

    edges = reports.named_instructors(silver(spark, sf001)).select(
        course_id_key("Course_ID").alias("course_id"), "instructor").distinct().toPandas()
    parent = {}

    def find(a):
        while parent.setdefault(a, a) != a:
            parent[a] = parent[parent[a]]
            a = parent[a]
        return a

    for inst, g in edges.groupby("instructor"):
        cs = list(g["course_id"])
        for c in cs[1:]:
            ra, rb = find(cs[0]), find(c)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    for c in edges["course_id"]:
        find(c)
    comp = {}
    for c in set(edges["course_id"]):
        comp.setdefault(find(c), []).append(c)
    want = {c: min(m) for m in comp.values() for c in m}
    got = models.shared_instructor_groups(spark, sf001).toPandas().set_index("course_id")["group_id"].to_dict()
    assert got == want


def test_forecast_beats_or_ties_naive(spark, sf001):
    yearly = models.yearly_course_totals(spark, sf001).toPandas()
    t = yearly.pivot(index="course_id", columns="year", values="total")
    got = models.enrollment_forecast(spark, sf001).toPandas().set_index("course_id")["predicted"]
    have = t[[2024, 2025]].dropna().index
    assert set(got.index) == set(have)
    scored = [c for c in have if not pd.isna(t.loc[c, 2026])]
    assert scored
    mae = np.mean([abs(got[c] - t.loc[c, 2026]) for c in scored])
    naive = np.mean([abs(t.loc[c, 2025] - t.loc[c, 2026]) for c in scored])
    assert mae <= naive + 1e-9


def test_no_courses_no_clusters(spark):
    from rostra.operators import learning

    assert learning.kmeans(spark.createDataFrame([], "course_id string, a double"), ["a"], 5).count() == 0
