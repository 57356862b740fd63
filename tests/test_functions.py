"""Row-level rules: reporting period from a file name, count cells, keys."""

import pytest
from pyspark.sql import functions as F

from rostra.functions import counts, keys, periods

# (file name, year, term) -- the year and term a report's name gives.
NAMES = [
    ("fall_1998.xlsx", 1998, "Fall"),
    ("3.19.24.xlsx", 2024, "Unknown"),
    ("Fall_10.31.25.xlsx", 2025, "Fall"),
    ("Spring_2020_3.19.24.xlsx", 2020, "Spring"),
    ("r_2019_fall_2020.xlsx", 2019, "Fall"),
    ("r_20240319.xlsx", 2024, "Unknown"),
    ("2020_fall.xlsx", None, "Fall"),
    ("fall%202020.xlsx", None, "Fall"),
    ("r_3.19.98.xlsx", 2098, "Unknown"),
    ("r_3.19.2024.xlsx", 2020, "Unknown"),
    ("r_FALL_2021.xlsx", 2021, "Unknown"),
    ("spring_waterfall_2021.xlsx", 2021, "Fall"),
    ("fall_2021.XLSX", None, "Unknown"),
    ("fall_2021/r.xlsx", None, "Unknown"),
    (".xlsx", None, "Unknown"),
]


def test_periods_from_file_names(spark):
    df = spark.createDataFrame([(f"file:/landing/x/{n}",) for n, _, _ in NAMES], "path string")
    stem = periods.file_stem("path")
    got = df.select("path", periods.year_of(stem).alias("y"), periods.term_of(stem).alias("t")).collect()
    for (name, year, term), r in zip(NAMES, got):
        assert (r["y"], r["t"]) == (year, term), name


def test_stem_equals_regex_rule(spark):
    paths = ["file:/a/b/x.xlsx", "x.xlsx", "a/.xlsx", "a/x.xlsx.xlsx", "a/x.XLSX", "a/x.xlsx/", "a/x.xls", None]
    df = spark.createDataFrame([(p,) for p in paths], "p string")
    got = df.select(periods.file_stem("p").alias("a"), F.regexp_extract("p", r"([^/]+)\.xlsx$", 1).alias("b")).collect()
    assert all(r["a"] == r["b"] for r in got)


# (cell text, value) -- how a count cell is typed; odd cells made up for the test.
CELLS = [("12", 12), (" 12 ", 12), ("-3", -3), ("+5", 5), ("007", 7), ("12.0", 12), ("12.9", 12), ("7.5", 7),
         ("12.", 12), ("1e2", None), ("1,234", None), ("", None), ("n/a", None), ("3000000000", None),
         ("—", None), ("\t12", None), ("2147483647", 2147483647), ("-2147483648", -2147483648), (None, None)]


def test_count_cells(spark):
    df = spark.createDataFrame(CELLS, "c string, want int")
    for r in df.select(counts.parse_count("c").alias("got"), "want", counts.is_malformed("c").alias("bad"), "c").collect():
        assert r["got"] == r["want"], r["c"]
        assert r["bad"] == (r["c"] is not None and r["want"] is None)


def test_strict_counts_fail(spark):
    df = spark.createDataFrame([("n/a",)], "c string")
    with pytest.raises(Exception):
        df.select(counts.strict_count("c", "c")).collect()


def test_keys(spark):
    df = spark.createDataFrame(
        [("104", " Writing  Studies ", "file:/landing/enrollment/campus_7/2020-01-01/r.xlsx", "José ")],
        "cid string, dept string, path string, who string")
    r = df.select(keys.course_id_key("cid").alias("c"), keys.department_key("dept").alias("d"),
                  keys.campus_of("path").alias("p"), keys.instructor_key("who").alias("w")).first()
    assert (r["c"], r["d"], r["p"], r["w"]) == ("000104", "writing studies", "campus_7", "José")
    r = spark.createDataFrame([("1234567",), ("A12 ",), ("00104 ",)], "c string").select(
        keys.course_id_key("c").alias("k")).collect()
    assert [x["k"] for x in r] == ["1234567", "A12", "000104"]


def test_period_of_path_equals_stem_rules(spark):
    df = spark.createDataFrame([(f"file:/landing/x/{n}",) for n, _, _ in NAMES] + [(None,)], "path string")
    stem = periods.file_stem("path")
    s, y, t = periods.period_of_path("path")
    for r in df.select(stem.alias("a"), periods.year_of(stem).alias("b"), periods.term_of(stem).alias("c"),
                       s.alias("d"), y.alias("e"), t.alias("f")).collect():
        assert (r["a"], r["b"]) == (r["d"], r["e"]) and (r["c"] == r["f"] or r["a"] is None)


def test_numbers_that_a_double_holds(spark):
    from pyspark.sql import functions as F

    from rostra.plans.checks import is_exact_double

    cells = {"7": True, " 7.50 ": True, ".5": True, "1e2": True, "1e999": False, "1e-999": False, "0e-999": True, "1234567890123456789012345": False,
             "100000000000000000000": True, "0.1234567890123456789": False, "1,234": False, "": False, "n/a": False}
    df = spark.createDataFrame([(c,) for c in cells], "cell string").select(is_exact_double(F.col("cell")))
    assert [r[0] for r in df.collect()] == list(cells.values())
