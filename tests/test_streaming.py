"""Incremental runs: file drops, reruns, corrections, restarts and exact-once batches."""

import datetime as dt
import random
import re
import tempfile

from pyspark.sql import functions as F

from rostra.plans.history import bronze_with_version, course_records
from rostra.sources import workbooks
from rostra.sources.tables import SHEET_ROWS_SCHEMA, WORKBOOK_FILES_SCHEMA
from rostra.streaming import monitors
from rostra.streaming import pipeline as P
from rostra.streaming.batches import BatchTable
from rostra.streaming.ingest import each_batch
from rostra.streaming.ledger import Ledger
from tests.sheets import GOLDEN, golden_rows, report, row, sheet_rows
from tests.xlsx_writer import workbook

FALL = "file:/landing/enrollment/c1/2014-09-30/r_fall_2014.xlsx"
OTHERS = [p for p in GOLDEN if p != FALL]


def land(spark, landing, rows):
    spark.createDataFrame(rows, SHEET_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(landing)


def stream(spark, landing, per_trigger=None):
    r = spark.readStream.schema(SHEET_ROWS_SCHEMA).option("maxFileAge", "36500d")
    if per_trigger:
        r = r.option("maxFilesPerTrigger", per_trigger)
    return r.parquet(landing)


def counts(wh):
    return {r["dataset"]: r["rows"] for r in P.stored_row_counts(wh).collect()}


def test_drops_reruns_corrections_and_restarts(spark):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    land(spark, landing, golden_rows([FALL]))
    wh = P.refresh(spark, stream(spark, landing), root)
    c = counts(wh)
    assert (c["bronze_enrollment"], c["silver_enrollment"], c["silver_audit"]) == (3, 3, 2)

    versions = [wh.gold_version(name) for name in P.GOLD]
    P.refresh(spark, stream(spark, landing), root)
    assert counts(wh) == c and [wh.gold_version(name) for name in P.GOLD] == versions

    land(spark, landing, golden_rows(OTHERS))
    wh = P.refresh(spark, stream(spark, landing), root)
    c = counts(wh)
    assert (c["bronze_enrollment"], c["silver_enrollment"], c["silver_audit"]) == (10, 10, 4)
    assert dict(tuple(r) for r in wh.read("total_by_year").collect()) == {2014: 239, 2026: 141}
    assert {name: spark.table(f"{wh.database}.{name}").count() for name in c} == c

    # A corrected version overwriting a path already read is not read again.
    later = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    land(spark, landing, sheet_rows(FALL, report(GOLDEN[FALL][:1]), later))
    wh = P.refresh(spark, stream(spark, landing), root)
    assert counts(wh)["bronze_enrollment"] == 10

    # The same report landed under another name counts twice.
    copy = FALL.replace("r_fall_2014", "copy_fall_2014")
    land(spark, landing, sheet_rows(copy, report(GOLDEN[FALL]), later))
    # A new session-level warehouse object on the same folder resumes from the checkpoints.
    wh = P.refresh(spark, stream(spark, landing), root)
    assert dict(tuple(r) for r in wh.read("total_by_year").collect())[2014] == 478
    assert counts(wh)["bronze_enrollment"] == 13
    assert P.table_descriptions(wh).where(F.col("quality") == "bronze").count() == 1


def test_version_spanning_micro_batches_is_read_whole(spark):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    rows = golden_rows([FALL])
    land(spark, landing, rows[:5])
    land(spark, landing, rows[5:])
    wh = P.Warehouse(spark, root)
    P.run_bronze(wh, stream(spark, landing, per_trigger=1))
    assert wh.read("bronze_enrollment").count() == 3
    assert wh.bronze.data.read().select("batch_id").distinct().count() == 2


def test_stopping_between_hops_loses_nothing(spark):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    land(spark, landing, golden_rows())
    wh = P.Warehouse(spark, root)
    P.run_bronze(wh, stream(spark, landing))
    # Stop here; the next run resumes silver and audit from their checkpoints.
    wh = P.refresh(spark, stream(spark, landing), root)
    c = counts(wh)
    assert (c["bronze_enrollment"], c["silver_enrollment"], c["silver_audit"]) == (10, 10, 4)


def test_committed_batch_is_never_rewritten(spark):
    t = BatchTable(spark, tempfile.mkdtemp(prefix="bt-") + "/t", monitors.YEAR_TOTALS_SCHEMA)
    df = spark.createDataFrame([(2014, 5)], monitors.YEAR_TOTALS_SCHEMA)
    assert t.write(df, 0) is True
    assert t.write(spark.createDataFrame([(2014, 99)], monitors.YEAR_TOTALS_SCHEMA), 0) is False
    assert [tuple(r) for r in t.latest_by(["year"]).collect()] == [(2014, 5)]


def test_stateful_year_totals_resume(spark):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="mon-")
    land(spark, landing, golden_rows([FALL]))
    wh = P.Warehouse(spark, root + "/wh")
    P.run_bronze(wh, stream(spark, landing))
    q, table = monitors.year_totals_stream(wh.bronze.stream(), root + "/totals")
    q.awaitTermination()
    land(spark, landing, golden_rows(OTHERS))
    P.run_bronze(wh, stream(spark, landing))
    q, table = monitors.year_totals_stream(wh.bronze.stream(), root + "/totals")
    q.awaitTermination()
    assert dict(tuple(r) for r in table.latest_by(["year"]).collect()) == {2014: 239, 2026: 141}


def test_silver_stream_publishes_rule_metrics(spark, sf001):
    from rostra.plans import checks
    from rostra.streaming import jobs

    got = {r["rule"]: (r["passed"], r["failed"]) for r in jobs.stream_expectation_metrics(spark, sf001).collect()}
    # Over the first version of every path, as the stream reads them.
    from rostra.operators import quality, versions
    from rostra.operators.cleaning import to_bronze
    from rostra.operators.enrich import with_period
    from rostra.sources import tables

    b = with_period(to_bronze(versions.earliest_versions(tables.sheet_rows(spark, sf001))))
    b = quality.with_reference_flags(b, tables.read(spark, sf001, "course_catalog"), tables.read(spark, sf001, "academic_terms"))
    want = {r["rule"]: (r["passed"], r["failed"]) for r in quality.rule_metrics(b, quality.enrollment_rules()).collect()}
    assert got == want
    assert set(got) == {r["rule"] for r in checks.expectation_metrics(spark, sf001).collect()}


def test_earliest_version_counts_whatever_the_order_of_arrival(spark):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    first = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
    later = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    land(spark, landing, sheet_rows(FALL, report(GOLDEN[FALL]), later))
    land(spark, landing, sheet_rows(FALL, report(GOLDEN[FALL][:1]), first))
    wh = P.Warehouse(spark, root)
    P.run_bronze(wh, stream(spark, landing, per_trigger=1))
    assert wh.read("bronze_enrollment").count() == 1


def test_a_correction_without_data_rows_removes_the_earlier_rows(spark):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    later = dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    table = monitors.VersionedBronze(spark, root)
    land(spark, landing, golden_rows([FALL]))
    monitors.versioned_bronze_stream(stream(spark, landing), table).awaitTermination()
    assert table.read().count() == 3
    land(spark, landing, sheet_rows(FALL, report([]), later))
    monitors.versioned_bronze_stream(stream(spark, landing), table).awaitTermination()
    assert table.read().count() == 0


def test_metrics_survive_a_stop_after_silver(spark):
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    land(spark, landing, golden_rows())
    wh = P.Warehouse(spark, root)
    P.run_bronze(wh, stream(spark, landing))
    P.run_silver_and_audit(wh)
    for _ in range(2):
        wh = P.refresh(spark, stream(spark, landing), root)
        assert {r["passed"] + r["failed"] for r in P.expectation_metrics(wh).collect()} == {10}


def test_workbook_files_reach_every_table(spark, tmp_path):
    folder = tmp_path / "landing" / "c1" / "2014-09-30"
    folder.mkdir(parents=True)
    for path, rows in GOLDEN.items():
        (folder / path.rsplit("/", 1)[1]).write_bytes(workbook([("Enrollment", report(rows))]))
    (folder / "r_broken.xlsx").write_bytes(b"PK cut off")
    root = str(tmp_path / "wh")
    totals = []
    for _ in range(2):
        wh = P.refresh_workbooks(spark, workbooks.landed_workbooks(spark, str(tmp_path / "landing"), streaming=True), root)
        totals.append({r["dataset"]: (r["rows"], r["students"]) for r in P.stored_totals(wh).collect()})
    assert totals[0] == totals[1]
    assert totals[0]["bronze_enrollment"] == (10, None) and totals[0]["total_by_year"] == (2, 380)
    assert {name: spark.table(f"{wh.database}.{name}").count() for name in P.DATASETS} == {k: n for k, (n, _) in totals[0].items()}
    assert [r["path"].rsplit("/", 1)[1] for r in P.unreadable_workbooks(wh).collect()] == ["r_broken.xlsx"]


def test_an_empty_workbook_counts_as_the_version_of_its_path(spark):
    path = "file:/l/c1/2014-09-30/r_fall_2014.xlsx"
    found = [(path, dt.datetime(2020, k, 1), 1, workbook([("Enrollment", grid)])) for k, grid in ((1, []), (2, report(GOLDEN[FALL])))]
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="wh-")
    spark.createDataFrame(found, WORKBOOK_FILES_SCHEMA).write.mode("append").parquet(landing)
    wh = P.refresh_workbooks(spark, spark.readStream.schema(WORKBOOK_FILES_SCHEMA).parquet(landing), root)
    assert wh.read("bronze_enrollment").count() == 0


def bursts_one_by_one(landings, gap):
    """``landings`` maps (path, time) to data rows."""
    out, last = [], max(at for _, at in landings)
    for (path, at), rows in sorted(landings.items(), key=lambda x: (x[0][0].split("/")[-3], x[0][1])):
        campus = path.split("/")[-3]
        if out and out[-1][0] == campus and at - out[-1][2] <= gap:
            out[-1][2:5] = at, out[-1][3] + 1, out[-1][4] + rows
        else:
            out.append([campus, at, at, 1, rows])
    return sorted((*b, last - b[2] > gap) for b in out)


def test_bursts_in_any_order_and_over_restarts(spark):
    # Made up for the test: pauses around a day long, landings read late and in parts.
    rng = random.Random(2)
    landings, rows, at = {}, [], dt.datetime(2020, 1, 1)
    for k in range(60):
        at += dt.timedelta(hours=rng.choice([1, 10, 23, 24, 25, 60]), microseconds=rng.choice([0, 0, 1]))
        path, grid = f"file:/l/c{rng.randrange(2)}/x/{k}_fall_2019.xlsx", report(GOLDEN[FALL][:rng.randrange(3)])
        landings[path, at] = len(grid) - len(report([]))
        rows += sheet_rows(path, grid, at)
    rng.shuffle(rows)
    landing, root = tempfile.mkdtemp(prefix="landing-"), tempfile.mkdtemp(prefix="bursts-")
    for part in range(3):
        land(spark, landing, rows[part::3])
        q, table = monitors.landing_stream(stream(spark, landing), root)
        q.awaitTermination()
    for hours in (24, 11):
        got = sorted(tuple(r) for r in monitors.landing_bursts(table, hours).collect())
        assert got == bursts_one_by_one(landings, dt.timedelta(hours=hours))


def test_course_records_over_batches_in_any_order(spark, tmp_path):
    # Landings made up for the test; the second batch is older, the third brings another course.
    landing, at = str(tmp_path / "landing"), lambda day: dt.datetime(2020, 1, day, tzinfo=dt.timezone.utc)
    for day, course, title in ((5, 1, "new"), (2, 1, "old"), (3, 2, "other")):
        land(spark, landing, sheet_rows(f"file:/l/c1/x/{day}.xlsx", [row(course, title, "N", 1, "D", "I", "1 0 0 0 0 0 0 1")] * 2, at(day)))
        q, table = monitors.course_stream(stream(spark, landing), str(tmp_path / "courses"))
        q.awaitTermination()
    got = {r.Course_Title: (r.first_seen.day, r.last_seen.day) for r in monitors.course_table(table).collect()}
    assert got == {"new": (2, 5), "other": (3, 3)}
    assert table.read().where("batch_id = 2").count() == 1
    # Text is compared after the join that leaves only the last landing of each course.
    records = course_records(bronze_with_version(spark.read.schema(SHEET_ROWS_SCHEMA).parquet(landing)))
    plan = records._jdf.queryExecution().executedPlan().toString()
    assert "SortAggregate" not in plan[plan.index("HashJoin"):]


def many_reports(n=600):
    """Small reports made up for the test, each under a path of its own; the last is corrected later."""
    at = dt.datetime(2020, 1, 1, tzinfo=dt.timezone.utc)
    paths = [f"file:/l/c1/x/{random.Random(k).getrandbits(64)}_fall_2019.xlsx" for k in range(n)]
    rows = [r for p in paths for r in sheet_rows(p, [row(1, "T", "N", 1, "D", "I", "1 0 0 0 0 0 0 1")], at)]
    return rows + sheet_rows(paths[-1], [row(2, "T", "N", 1, "D", "I", "5 0 0 0 0 0 0 5")], at + dt.timedelta(1))


def test_streams_run_compiled_and_leave_the_session_as_it_was(spark, tmp_path):
    limit, seen = "spark.sql.codegen.hugeMethodLimit", []
    land(spark, str(tmp_path / "landing"), many_reports(1))
    before = spark.conf.get(limit)
    each_batch(stream(spark, str(tmp_path / "landing")), str(tmp_path / "c"), lambda batch, _: seen.append(batch.sparkSession.conf.get(limit))).awaitTermination()
    assert seen == ["8000"] and spark.conf.get(limit) == before


def test_rows_are_not_shuffled_to_pick_versions(spark, tmp_path, monkeypatch):
    plans, write = {}, BatchTable.write

    def watched(table, df, batch_id):
        plans[table.path.rsplit("/", 1)[1]] = df._jdf.queryExecution().executedPlan().toString()
        return write(table, df, batch_id)

    monkeypatch.setattr(BatchTable, "write", watched)
    monkeypatch.setattr("rostra.streaming.ledger.TASK_ROWS", 20)
    land(spark, str(tmp_path / "landing"), many_reports())
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "4k")
    try:
        bronze, ledger = P.Warehouse(spark, str(tmp_path / "wh")), Ledger(spark, str(tmp_path / "ledger"))
        P.run_bronze(bronze, stream(spark, str(tmp_path / "landing")))
        ledger.run(stream(spark, str(tmp_path / "landing"))).awaitTermination()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    for name in ("data", "loads"):
        assert "BroadcastHashJoin" in plans[name] and "SortMergeJoin" not in plans[name]
    # The more rows there are, the more tasks sum them.
    assert int(re.search(r"hashpartitioning\(.*, (\d+)\), REPARTITION_BY_NUM", plans["loads"])[1]) >= 600 // 20
    assert bronze.read("bronze_enrollment").agg(F.count("*"), F.sum("UGrad")).first()[:] == (600, 600)
    assert ledger.totals().agg(F.sum("sections"), F.sum("UGrad")).first()[:] == (600, 604)


def test_a_batch_is_read_once_for_its_versions(spark, tmp_path):
    rows, read = many_reports(), spark.sparkContext.accumulator(0)

    def counted(batches):
        for batch in batches:
            read.add(batch.num_rows)
            yield batch

    land(spark, str(tmp_path / "landing"), rows)
    wh = P.Warehouse(spark, str(tmp_path / "wh"))
    P.run_bronze(wh, stream(spark, str(tmp_path / "landing")).mapInArrow(counted, SHEET_ROWS_SCHEMA))
    assert wh.read("bronze_enrollment").count() == 600
    # Once to list what has landed, once to pick versions and once for the rows themselves.
    assert read.value == 3 * len(rows)
