"""Workbook decoding as a Spark job: cell kinds, sheet choice, lock files, broken
archives, and a round trip of landed sheet rows through real .xlsx bytes."""

import datetime as dt

from pyspark.sql import functions as F

from rostra.operators.cleaning import to_bronze
from rostra.plans import workbooks as plans
from rostra.sources import workbooks as wb
from rostra.sources.tables import WORKBOOK_FILES_SCHEMA
from tests.xlsx_writer import workbook

T = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)


def files_df(spark, files):
    return spark.createDataFrame([(p, T, len(b), b) for p, b in files], WORKBOOK_FILES_SCHEMA)


def test_cell_kinds_and_layout(spark):
    grid = [
        ["Class Enrollment Summary"],
        [("inline", "Time run: 1/2/2024")],
        [],
        ["Course ID", ("rich", ["Course ", "Title"]), "Course Name"],
        ["001", "  Spaced  ", "Café", None, "Dept", "Ann", 12.0, 7.5, 3, 0, 0, 0, ("formula", "1+1", 2), 22.0, "extra"],
    ]
    data = workbook([("Report", grid), ("Notes", [["ignored"]])], merged=["A1:N1"], skip_rows={3})
    rows = wb.grid_rows(wb.decode(files_df(spark, [("file:/l/a.xlsx", data)]))).orderBy("row_number").collect()
    assert [r["row_number"] for r in rows] == [1, 2, 4, 5]
    assert rows[0]["_c0"] == "Class Enrollment Summary" and rows[0]["_c1"] is None
    assert rows[1]["_c0"] == "Time run: 1/2/2024"
    assert rows[2]["_c1"] == "Course Title"
    r = rows[3]
    assert [r[f"_c{i}"] for i in range(14)] == ["001", "  Spaced  ", "Café", None, "Dept", "Ann", "12", "7.5",
                                                "3", "0", "0", "0", "2", "22"]


def test_lock_files_and_broken_archives(spark):
    good = workbook([("S", [["x"]])])
    files = [("file:/l/ok.xlsx", good), ("file:/l/~$ok.xlsx", b"junk bytes"), ("file:/l/cut.xlsx", good[: len(good) // 2]),
             ("file:/l/nobook.xlsx", b"PK\x05\x06" + b"\x00" * 18)]
    dec = wb.decode(files_df(spark, files))
    assert {r["path"] for r in wb.grid_rows(dec).collect()} == {"file:/l/ok.xlsx"}
    assert {r["path"] for r in wb.unreadable(dec).collect()} == {"file:/l/cut.xlsx", "file:/l/nobook.xlsx"}
    inv = {r["path"]: r for r in wb.inventory(files_df(spark, files)).collect()}
    assert inv["file:/l/~$ok.xlsx"]["status"] == "lock_file"
    assert inv["file:/l/cut.xlsx"]["status"] == "unreadable" and inv["file:/l/cut.xlsx"]["grid_rows"] is None
    assert (inv["file:/l/ok.xlsx"]["status"], inv["file:/l/ok.xlsx"]["sheets"], inv["file:/l/ok.xlsx"]["grid_rows"]) == ("ok", 1, 1)


def test_round_trip_of_sheet_rows(spark, sf0001):
    """Landed sheet rows written into workbooks and decoded back give the same grid."""
    from rostra.sources.tables import sheet_rows

    src = sheet_rows(spark, sf0001)
    paths = [r["file_path"] for r in src.select("file_path").distinct().orderBy("file_path").limit(6).collect()]
    pdf = src.where(F.col("file_path").isin(paths)).toPandas()
    files = []
    for (path, landed), g in pdf.groupby(["file_path", "landed_at"]):
        g = g.sort_values("row_number")
        grid = [[] for _ in range(int(g["row_number"].max()))]
        for _, row in g.iterrows():
            grid[int(row["row_number"]) - 1] = [None if v is None or v == "" else v for v in (row[f"_c{i}"] for i in range(14))]
        files.append((f"{path}#{landed.isoformat()}", workbook([("Enrollment", grid)])))
    decoded = wb.grid_rows(wb.decode(files_df(spark, files))).toPandas()
    present = pdf.assign(key=pdf["file_path"] + "#" + pdf["landed_at"].map(lambda t: t.isoformat()))
    want = {(k, int(r)): tuple(None if v is None or v == "" else v for v in vals)
            for k, r, *vals in present[["key", "row_number"] + [f"_c{i}" for i in range(14)]].itertuples(index=False)
            if any(v not in (None, "") for v in vals)}
    got = {(p, int(r)): tuple(vals) for p, r, *vals in decoded[["path", "row_number"] + [f"_c{i}" for i in range(14)]].itertuples(index=False)}
    got = {k: tuple(None if v is None else v for v in vals) for k, vals in got.items() if any(v is not None for v in vals)}
    assert got == want


def test_workbook_bronze_is_bronze_of_decoded_rows(spark, sf001):
    b = plans.workbook_bronze(spark, sf001)
    again = to_bronze(plans.workbook_rows(spark, sf001), path_col="path")
    assert b.count() == again.count() > 0
    assert b.where(F.col("source_file_path").contains("~$")).count() == 0


def test_incremental_workbook_bronze_matches_batch(spark, sf001):
    from rostra.streaming import jobs

    inc = jobs.workbook_bronze(spark, sf001)
    batch = plans.workbook_bronze(spark, sf001)
    assert sorted(map(tuple, inc.collect()), key=str) == sorted(map(tuple, batch.collect()), key=str)


def test_landing_folder_stream_to_bronze(spark, tmp_path):
    """Real .xlsx files in a landing folder, read by Spark's binary file source."""
    from rostra.streaming.ingest import WorkbookBronzeTable, ingest_workbooks
    from tests.sheets import GOLDEN, report

    landing = tmp_path / "landing" / "campus_1" / "2014-09-30"
    landing.mkdir(parents=True)
    for path, rows in list(GOLDEN.items())[:2]:
        name = path.rsplit("/", 1)[1]
        (landing / name).write_bytes(workbook([("Enrollment", report(rows))]))
    (landing / "~$r_fall_2014.xlsx").write_bytes(b"lock")
    (landing / "notes.txt").write_text("not a workbook")
    table = WorkbookBronzeTable(spark, str(tmp_path / "wb"))
    files = wb.landed_workbooks(spark, str(tmp_path / "landing"), streaming=True)
    ingest_workbooks(files, table).awaitTermination()
    bronze = table.data.read()
    assert bronze.count() == 3 + 5
    assert bronze.where(F.col("source_file_path").endswith("r_fall_2014.xlsx")).count() == 3
    ingest_workbooks(wb.landed_workbooks(spark, str(tmp_path / "landing"), streaming=True), table).awaitTermination()
    assert table.data.read().count() == 8
