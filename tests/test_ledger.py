"""Totals kept by changes against totals worked out anew, over any batches and stops."""

import datetime as dt
import random

import pytest

from rostra import layout
from rostra.operators.aggregates import in_years
from rostra.operators.cleaning import to_bronze
from rostra.operators.enrich import to_silver
from rostra.operators.versions import latest_versions
from rostra.plans import enrollment
from rostra.sources.tables import SHEET_ROWS_SCHEMA, sheet_rows as read_sheet_rows, stream_table
from rostra.streaming.ledger import KEYS, Ledger
from tests import sheets


def land(spark, folder, rows):
    spark.createDataFrame(rows, SHEET_ROWS_SCHEMA).coalesce(1).write.mode("append").parquet(f"{folder}/sheet_rows.parquet")


def made_up_rows(rng, n):
    """Reports of few paths in many versions; some have no section, and some years count nowhere."""
    out = []
    for _ in range(n):
        path = f"file:/l/c1/x/{rng.randrange(6)}_fall_{rng.choice([2012, 2019, 2020])}.xlsx"
        sections = [sheets.row(rng.randrange(4), "T", rng.choice(["A", None]), k, "D", "I", f"{rng.randrange(3)} 0 0 0 0 0 0 {rng.choice(['0', '5', 'n/a', '-7'])}")
                    for k in range(rng.randrange(4))]
        landed = dt.datetime(2021, rng.randrange(1, 13), rng.randrange(1, 28), rng.randrange(24), tzinfo=dt.timezone.utc)
        out.append(sheets.sheet_rows(path, sheets.report(sections), landed))
    return out


def anew(spark, folder):
    rows = in_years(to_silver(to_bronze(latest_versions(read_sheet_rows(spark, folder)))))
    found = {}
    for r in rows.collect():
        sums = found.setdefault(tuple(r[k] for k in KEYS), [0] * 9)
        for i, value in enumerate([1, *(r[c] for c in layout.COUNT_COLUMNS)]):
            sums[i] += value
    return found


def stored(df):
    return {tuple(r)[:6]: list(r)[6:] for r in df.collect()}


def test_any_batching_equals_full_computation(spark, tmp_path):
    rng, folder = random.Random(8), str(tmp_path / "landing")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    for drop in range(3):
        versions = {(r[0][0], r[0][1]): r for r in made_up_rows(rng, 9)}
        rows = [r for version in versions.values() for r in version]
        rng.shuffle(rows)  # rows of one version come in different files
        for k in range(3):
            land(spark, folder, rows[k::3])
        ledger.run(stream_table(spark, folder, "sheet_rows", SHEET_ROWS_SCHEMA, max_files_per_trigger=1)).awaitTermination()
        totals = ledger.totals()
        assert stored(totals) == anew(spark, folder)
    assert ledger.changes.last_batch() == 8
    gold = spark.read.parquet(f"{ledger.root}/total_by_year/v=9")
    assert sorted(map(tuple, gold.collect())) == sorted(map(tuple, enrollment.gold_total_by_year(totals).collect()))
    # A run without new rows changes nothing.
    ledger.run(stream_table(spark, folder, "sheet_rows", SHEET_ROWS_SCHEMA)).awaitTermination()
    assert ledger.changes.last_batch() == 8 and stored(ledger.totals()) == stored(totals)


@pytest.mark.parametrize("table", ["versions", "loads", "changes"])
def test_a_stop_between_writes_loses_and_doubles_nothing(spark, tmp_path, monkeypatch, table):
    rng, folder = random.Random(9), str(tmp_path / "landing")
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    read = lambda: stream_table(spark, folder, "sheet_rows", SHEET_ROWS_SCHEMA)
    land(spark, folder, [r for version in made_up_rows(rng, 6) for r in version])
    ledger.run(read()).awaitTermination()
    land(spark, folder, [r for version in made_up_rows(rng, 6) for r in version])
    write = getattr(ledger, table).write

    def stop(df, batch_id):
        write(df, batch_id)
        raise OSError("stopped")

    with monkeypatch.context() as patch:
        patch.setattr(getattr(ledger, table), "write", stop)
        with pytest.raises(Exception, match="stopped"):
            ledger.run(read()).awaitTermination()
    ledger.run(read()).awaitTermination()
    assert stored(ledger.totals()) == anew(spark, folder)


def test_months_of_landing_are_pruned(spark, tmp_path):
    path = "file:/l/c1/x/r_fall_2019.xlsx"
    grid = sheets.report([sheets.row(1, "T", "N", 1, "D", "I", "1 0 0 0 0 0 0 1")])
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    ledger.add(spark.createDataFrame([r for month in (1, 2) for r in sheets.sheet_rows(path.replace("r_", f"{month}_"), grid, dt.datetime(2021, month, 9))], SHEET_ROWS_SCHEMA), 0)
    february = ledger.loads.read().where("landed_in in ('2021-02')")
    assert february.count() == 1 and "PartitionFilters: [isnotnull(landed_in" in february._jdf.queryExecution().executedPlan().toString()


def test_nothing_landed(spark, tmp_path):
    assert Ledger(spark, str(tmp_path)).totals().count() == 0


def test_large_first_runs_take_several_batches(spark, tmp_path):
    rng, folder = random.Random(7), str(tmp_path / "landing")
    for _ in range(4):
        land(spark, folder, [r for version in made_up_rows(rng, 2) for r in version])
    ledger = Ledger(spark, str(tmp_path / "ledger"))
    ledger.run(stream_table(spark, folder, "sheet_rows", SHEET_ROWS_SCHEMA, max_bytes_per_trigger=1)).awaitTermination()
    assert ledger.changes.last_batch() == 3 and stored(ledger.totals()) == anew(spark, folder)
