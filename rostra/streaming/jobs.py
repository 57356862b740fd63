"""The incremental jobs as functions of a data folder: each reads the landed
sheet rows as a stream into a fresh folder under the session's checkpoint
directory and returns the stored result."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostra import layout as _layout
from rostra.plans import checks as _checks
from rostra.plans import enrollment as _E
from rostra.plans.history import _LATEST_SILVER
from rostra.sources import tables
from rostra.sources.tables import SHEET_ROWS_SCHEMA, WORKBOOK_FILES_SCHEMA
from rostra.streaming.ingest import WorkbookBronzeTable, ingest_workbooks
from rostra.storage import new_run_dir
from rostra.streaming import monitors
from rostra.streaming.ledger import Ledger
from rostra.streaming import pipeline as P


def sheet_stream(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.stream_table(spark, data_dir, "sheet_rows", SHEET_ROWS_SCHEMA)


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze appended incrementally: the first version of each path, once."""
    wh = P.Warehouse(spark, new_run_dir(spark, "incremental_ingest"))
    P.run_bronze(wh, sheet_stream(spark, data_dir))
    return wh.read("bronze_enrollment")


def stream_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver kept current by a stream over the stored bronze table."""
    wh = P.Warehouse(spark, new_run_dir(spark, "stream_silver"))
    P.run_bronze(wh, sheet_stream(spark, data_dir))
    P.run_silver_and_audit(wh)
    return wh.read("silver_enrollment")


def stream_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """The audit table kept current by its own stream over stored bronze."""
    wh = P.Warehouse(spark, new_run_dir(spark, "stream_audit"))
    P.run_bronze(wh, sheet_stream(spark, data_dir))
    P.run_silver_and_audit(wh)
    return wh.read("silver_audit")


def refresh_from(spark: SparkSession, data_dir: str, root: str) -> P.Warehouse:
    return P.refresh(spark, sheet_stream(spark, data_dir), root,
                     tables.read(spark, data_dir, "course_catalog"), tables.read(spark, data_dir, "academic_terms"))


def enrollment_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """One run of the whole flow; stored row count per dataset."""
    return P.stored_row_counts(refresh_from(spark, data_dir, new_run_dir(spark, "enrollment_refresh")))


def workbook_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """The whole flow from workbook files; rows and students stored per dataset."""
    files = tables.stream_table(spark, data_dir, "report_workbooks", WORKBOOK_FILES_SCHEMA)
    return P.stored_totals(P.refresh_workbooks(spark, files, new_run_dir(spark, "workbook_refresh")))


def stream_expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality-rule metrics as a refresh publishes them with each micro-batch."""
    return P.expectation_metrics(refresh_from(spark, data_dir, new_run_dir(spark, "stream_expectation_metrics")))


def table_metadata(spark: SparkSession, data_dir: str) -> DataFrame:
    """Layer tag and comment of each dataset the refresh stores."""
    return P.table_descriptions(refresh_from(spark, data_dir, new_run_dir(spark, "table_metadata")))


def stream_total_by_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per-year totals maintained by a stateful stream over incremental bronze."""
    root = new_run_dir(spark, "stream_total_by_year")
    wh = P.Warehouse(spark, f"{root}/warehouse")
    P.run_bronze(wh, sheet_stream(spark, data_dir))
    q, table = monitors.year_totals_stream(wh.bronze.stream(), f"{root}/totals")
    q.awaitTermination()
    return table.latest_by(["year"]).orderBy("year")


def daily_landing_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Files, sheet rows and data rows landed per day, from a stateful stream."""
    q, table = monitors.landing_stream(sheet_stream(spark, data_dir), new_run_dir(spark, "daily_landing_summary"))
    q.awaitTermination()
    return monitors.daily_summary(table)


def landing_bursts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each campus's landings in bursts with pauses of over a day between them, and whether
    a burst is finished, from a stateful stream."""
    q, table = monitors.landing_stream(sheet_stream(spark, data_dir), new_run_dir(spark, "landing_bursts"))
    q.awaitTermination()
    return monitors.landing_bursts(table)


def workbook_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze ingested incrementally from workbook files; unreadable files go to
    the table's quarantine."""
    table = WorkbookBronzeTable(spark, new_run_dir(spark, "workbook_bronze"))
    files = tables.stream_table(spark, data_dir, "report_workbooks", WORKBOOK_FILES_SCHEMA)
    ingest_workbooks(files, table).awaitTermination()
    return table.data.read().drop("batch_id")


def latest_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze where each corrected report replaces its earlier version."""
    table = monitors.VersionedBronze(spark, new_run_dir(spark, "latest_report_versions"))
    monitors.versioned_bronze_stream(sheet_stream(spark, data_dir), table).awaitTermination()
    return table.read()


def gold_delta(spark: SparkSession, data_dir: str) -> DataFrame:
    """Totals per course, year and term over the current version of each report, kept by
    adding what each landing changes; the gold tables are stored from them."""
    ledger = Ledger(spark, new_run_dir(spark, "gold_delta"))
    ledger.run(sheet_stream(spark, data_dir)).awaitTermination()
    return ledger.totals().withColumnsRenamed({column: name for name, column in _E.BREAKDOWN_MEASURES.items()})


def course_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """Current record per course, maintained as reports land."""
    q, table = monitors.course_stream(sheet_stream(spark, data_dir), new_run_dir(spark, "course_dimension"))
    q.awaitTermination()
    return monitors.course_table(table)


# ---------------------------------------------------------------------------
# DuckDB statements of the stored results: the batch rules applied to the first
# landed version of every file path.

_EARLIEST_SHEET_SQL = """(SELECT s.* FROM sheet_rows s
  JOIN (SELECT file_path, min(landed_at) AS landed_at FROM sheet_rows GROUP BY 1) v USING (file_path, landed_at))"""


def _on_earliest(sql: str) -> str:
    return sql.replace("FROM sheet_rows\n", f"FROM {_EARLIEST_SHEET_SQL} es\n")


INCREMENTAL_INGEST_SQL = _on_earliest(_E.BRONZE_ENROLLMENT_SQL)
STREAM_SILVER_SQL = _on_earliest(_E.SILVER_ENROLLMENT_SQL)
STREAM_AUDIT_SQL = _on_earliest(_E.SILVER_AUDIT_SQL)
STREAM_TOTAL_BY_YEAR_SQL = _on_earliest(_E.TOTAL_BY_YEAR_SQL)

ENROLLMENT_REFRESH_SQL = " UNION ALL ".join(
    f"SELECT '{name}' AS dataset, CAST(count(*) AS BIGINT) AS rows FROM ({_on_earliest(sql)}) x"
    for name, sql in [
        ("bronze_enrollment", _E.BRONZE_ENROLLMENT_SQL),
        ("silver_enrollment", _E.SILVER_ENROLLMENT_SQL),
        ("silver_audit", _E.SILVER_AUDIT_SQL),
        ("ugrad_by_year", _E.UGRAD_BY_YEAR_SQL),
        ("total_by_year", _E.TOTAL_BY_YEAR_SQL),
        ("top_courses", _E.TOP_COURSES_SQL),
        ("top_courses_by_term", _E.TOP_COURSES_BY_TERM_SQL),
    ]
)

GOLD_DELTA_SQL = f"""
SELECT {', '.join(_layout.COURSE_KEY)}, year, term, count(*) AS sections,
       {', '.join(f'CAST(sum({c}) AS BIGINT) AS {name}' for name, c in _E.BREAKDOWN_MEASURES.items())}
FROM ({_LATEST_SILVER}) s WHERE year BETWEEN {_layout.FIRST_YEAR} AND {_layout.LAST_YEAR} GROUP BY ALL"""

STREAM_EXPECTATION_METRICS_SQL = _on_earliest(_checks.EXPECTATION_METRICS_SQL)

DAILY_LANDING_SUMMARY_SQL = """
SELECT CAST(timezone('UTC', landed_at) AS DATE) AS landing_date, count(DISTINCT (file_path, landed_at)) AS files,
       count(*) AS sheet_rows,
       count(*) FILTER (WHERE coalesce(_c0 IS NOT NULL AND NOT contains(_c0, 'Class Enrollment Summary')
         AND NOT contains(_c0, 'Time run:') AND _c0 <> 'Course ID' AND NOT starts_with(_c0, 'Grand Total')
         AND _c0 <> 'and' AND NOT contains(_c1, 'Class Acad Career Code') AND NOT contains(_c1, 'Rows 1 -'), false)) AS data_rows
FROM sheet_rows GROUP BY 1"""

LANDING_BURSTS_SQL = f"""
WITH l AS (SELECT file_path, timezone('UTC', s.landed_at) AS moment, count(b.landed_at) AS data_rows
           FROM sheet_rows s LEFT JOIN ({_E.BRONZE_SQL}) b
             ON b.source_file_path = s.file_path AND b.landed_at = s.landed_at AND b.row_number = s.row_number GROUP BY ALL),
c AS (SELECT *, string_split(file_path, '/')[-3] AS campus FROM l WHERE len(string_split(file_path, '/')) >= 3),
n AS (SELECT *, moment - lag(moment) OVER w > INTERVAL 24 HOUR AS new FROM c WINDOW w AS (PARTITION BY campus ORDER BY moment)),
b AS (SELECT *, count(*) FILTER (WHERE new) OVER (PARTITION BY campus ORDER BY moment) AS burst FROM n)
SELECT campus, min(moment) AS started_at, max(moment) AS ended_at, count(*) AS landings, CAST(sum(data_rows) AS BIGINT) AS data_rows,
       (SELECT max(moment) FROM l) - max(moment) > INTERVAL 24 HOUR AS finished
FROM b GROUP BY campus, burst"""
