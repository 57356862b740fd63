"""Build small landed-report tables for tests.  All report content here is made up
for the tests."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import SparkSession

from rostra.sources.tables import SHEET_ROWS_SCHEMA

FOOTERS = [
    ["Grand Total"],
    ["and", "Class Acad Career Code is equal to A"],
    [None, "Rows 1 - 4 (All Rows)"],
    ["Figures are provisional"],
]


def report(rows: list[list], title: str = "Class Enrollment Summary") -> list[list]:
    """A report sheet: title, run time, blank row, header, data rows, footers."""
    header = ["Course ID", "Course Title", "Course Name", "Course Section Code", "Course Department",
              "Instructor Full Name", "UGrad", "Grad", "NonDegree", "XReg", "VUS", "Employee", "Withdraw", "Total"]
    return [[title], ["Time run: 3/19/2024 1:00:00 PM"], [], header, *rows, *FOOTERS]


def sheet_rows(path: str, grid: list[list], landed_at: dt.datetime) -> list[tuple]:
    out = []
    for i, cells in enumerate(grid, start=1):
        cells = [None if c is None else str(c) for c in cells] + [None] * (14 - len(cells))
        out.append((path, landed_at, i, *cells[:14]))
    return out


def write_sheet_rows(spark: SparkSession, folder: str, rows: list[tuple], name: str = "sheet_rows") -> str:
    os.makedirs(folder, exist_ok=True)
    spark.createDataFrame(rows, SHEET_ROWS_SCHEMA).coalesce(1).write.mode("overwrite").parquet(
        os.path.join(folder, f"{name}.parquet"))
    return folder


def row(cid, title, name, section, dept, instructor, counts: str) -> list:
    return [cid, title, name, section, dept, instructor, *[None if c == "-" else c for c in counts.split()]]


T0 = dt.datetime(2024, 3, 20, 12, 0, tzinfo=dt.timezone.utc)

# The four reports of the golden case; '-' marks a blank count cell.
GOLDEN = {
    "file:/landing/enrollment/c1/2014-09-30/r_fall_2014.xlsx": [
        row("101", "Econ 10", "Principles", "001", "Economics", "A. Lee", "100 5 1 2 0 1 3 109"),
        row("101", "Econ 10", "Principles", "002", "Economics", None, "50 0 0 0 0 0 1 50"),
        row("102", "CS 5", "Intro", "001", "Computing", "B. Kim", "80 - 0 0 0 0 0 80"),
        row("103", None, "Seminar", "001", "History", "C. Roy", "9 0 0 0 0 0 0 9"),
    ],
    "file:/landing/enrollment/c1/2026-03-19/r_3.19.26.xlsx": [
        row("101", "Econ 10", "Principles", "001", "Economics", "A. Lee", "70 1 0 0 0 0 2 71"),
        row("104", "Stat 1", "Data", "001", "Statistics", "D. Fox", "30 0 0 0 0 0 0 30"),
        row("105", "Art 2", "Drawing", "001", None, "E. Wu", "20 0 0 0 0 0 0 20"),
        row("106", "Bio 3", "Cells", "001", "Biology", "F. Ng", "10 0 0 0 0 0 0 10"),
        row("107", "Chem 4", "Bonds", "001", "Chemistry", "G. Oh", "10 0 0 0 0 0 0 10"),
    ],
    "file:/landing/enrollment/c1/2013-03-01/r_spring_2013.xlsx": [
        row("102", "CS 5", "Intro", "001", "Computing", "B. Kim", "500 0 0 0 0 0 0 500"),
    ],
    "file:/landing/enrollment/c1/2024-01-01/r_latest.xlsx": [
        row("104", "Stat 1", "Data", "001", "Statistics", "D. Fox", "900 0 0 0 0 0 0 900"),
    ],
}


def golden_rows(paths=None, landed_at=T0) -> list[tuple]:
    out = []
    for path, data in GOLDEN.items():
        if paths is None or path in paths:
            out += sheet_rows(path, report(data), landed_at)
    return out
