"""The enrollment refresh: landed sheet rows -> bronze -> silver and audit ->
gold, incrementally and restartably.

Order of work on every run:

1. the bronze stream appends the earliest version of every newly landed path;
2. independent streams read the new bronze rows: one appends silver, one the audit
   copy of incomplete rows, and one counts the rows that pass each quality rule;
   each has its own checkpoint and commits every micro-batch exactly once;
3. after both have committed, the four gold tables are recomputed in full from
   the stored silver table; each run writes a new version folder (``v=<n>``),
   committed by a rename, and the catalog entry is pointed at it, so readers
   switch from one complete version to the next;
4. the tables are registered with comments and layer tags.

A rerun with nothing new changes nothing; a run stopped anywhere resumes from the
checkpoints without losing or repeating rows.  Nothing is deleted: earlier gold
versions stay until an operator removes them.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rostra import layout
from rostra.operators import aggregates as agg
from rostra.operators import quality
from rostra.operators.enrich import to_audit, to_silver, with_period
from rostra.plans import enrollment as E
from rostra.storage import COMPILED, last_sink_batch, list_dirs, path_exists, settings, write_committed
from rostra.streaming.batches import BatchTable
from rostra.streaming.ingest import BronzeTable, WorkbookSheetTable, each_batch, ingest_bronze, ingest_workbooks

COMMENTS = {
    "bronze_enrollment": "Bronze layer: data rows of every landed enrollment report, columns named by position, with the source file path",
    "silver_enrollment": "Silver layer: enrollment rows typed and filled, with year and term from the file name and a flag for incomplete rows",
    "silver_audit": "Silver layer: audit copy of incomplete enrollment rows in their original text, with per-column null indicators",
    "ugrad_by_year": "Gold layer: undergraduate enrollments per year, 2014 to 2026",
    "total_by_year": "Gold layer: all enrollments per year, 2014 to 2026",
    "top_courses": "Gold layer: the five courses with the most enrollments, 2014 to 2026",
    "top_courses_by_term": "Gold layer: year and term breakdown of the five top courses, 2014 to 2026",
}
QUALITY = {"bronze_enrollment": "bronze", "silver_enrollment": "silver", "silver_audit": "silver"}
DATASETS = list(COMMENTS)
GOLD = ["ugrad_by_year", "total_by_year", "top_courses", "top_courses_by_term"]


METRICS_SCHEMA = T.StructType([
    T.StructField("rule", T.StringType()),
    T.StructField("passed", T.LongType()),
    T.StructField("failed", T.LongType()),
])


class Warehouse:
    """Folder layout of one deployment: ``<root>/<dataset>/...``."""

    def __init__(self, spark: SparkSession, root: str, database: str | None = None):
        self.spark = spark
        self.root = root.rstrip("/")
        self.database = database or "enrollment_" + hashlib.sha1(self.root.encode()).hexdigest()[:10]
        self.bronze = BronzeTable(spark, f"{self.root}/bronze_enrollment")
        self.metrics = BatchTable(spark, f"{self.root}/expectation_metrics/data", METRICS_SCHEMA)

    def stream_dir(self, name: str) -> str:
        return f"{self.root}/{name}"

    def gold_version(self, name: str) -> int | None:
        versions = [int(d[2:]) for d in list_dirs(self.spark, f"{self.root}/{name}") if d.startswith("v=")]
        return max(versions) if versions else None

    def data_path(self, name: str) -> str:
        if name == "bronze_enrollment":
            return self.bronze.data.path
        if name in GOLD:
            return f"{self.root}/{name}/v={self.gold_version(name) or 0}"
        return f"{self.root}/{name}/data"

    def read(self, name: str) -> DataFrame:
        if name == "bronze_enrollment":
            return self.bronze.read()
        return self.spark.read.parquet(self.data_path(name))


def append_stream(df: DataFrame, out_dir: str) -> StreamingQuery:
    """Append a stream to ``<out_dir>/data`` with its checkpoint in
    ``<out_dir>/_checkpoint``; processes what is available, then stops."""
    with settings(df.sparkSession, COMPILED):
        return (
            df.writeStream.format("parquet")
            .outputMode("append")
            .option("checkpointLocation", f"{out_dir}/_checkpoint")
            .option("path", f"{out_dir}/data")
            .trigger(availableNow=True)
            .start()
        )


def run_bronze(wh: Warehouse, sheet_stream: DataFrame) -> None:
    ingest_bronze(sheet_stream, wh.bronze).awaitTermination()


def metrics_stream(wh: Warehouse, catalog: DataFrame | None, terms: DataFrame | None) -> StreamingQuery:
    """Count passed and failed rows per quality rule in every micro-batch of new bronze
    rows, and store the counts under its number, so that a stop loses or repeats none.
    Reference rules are judged if the registrar's tables are given."""
    rules = quality.enrollment_rules()
    known = catalog is not None and terms is not None
    if not known:
        rules = {k: v for k, v in rules.items() if not k.startswith("known_")}

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        rows = with_period(batch)
        wh.metrics.write(quality.rule_metrics(quality.with_reference_flags(rows, catalog, terms) if known else rows, rules), batch_id)

    return each_batch(wh.bronze.stream(), wh.stream_dir("expectation_metrics") + "/_checkpoint", per_batch)


def expectation_metrics(wh: Warehouse) -> DataFrame:
    """Passed and failed rows per rule over every batch so far."""
    return wh.metrics.read().groupBy("rule").agg(F.sum("passed").alias("passed"), F.sum("failed").alias("failed"))


def run_silver_and_audit(wh: Warehouse) -> None:
    if not path_exists(wh.spark, wh.bronze.data.path):
        return
    silver_q = append_stream(to_silver(wh.bronze.stream()), wh.stream_dir("silver_enrollment"))
    audit_q = append_stream(to_audit(wh.bronze.stream()), wh.stream_dir("silver_audit"))
    silver_q.awaitTermination()
    audit_q.awaitTermination()


def rebuild_gold(wh: Warehouse) -> None:
    """Recompute and replace the four gold tables from the stored silver table, which is
    read once: all four follow from its sums per course, year and term.  Their version
    is the number of silver batches, so without new ones nothing is written."""
    if not path_exists(wh.spark, wh.data_path("silver_enrollment") + "/_spark_metadata"):
        return
    version = last_sink_batch(wh.spark, wh.data_path("silver_enrollment")) + 1

    keys = [*layout.COURSE_KEY, "year", "term"]
    sums = agg.totals_by(wh.read("silver_enrollment"), keys, {c: c for c in layout.COUNT_COLUMNS})
    store_gold(stored_version(wh.spark, wh.root, "_course_terms", version, sums), wh.root, version)


def stored_version(spark: SparkSession, root: str, name: str, version: int, df: DataFrame) -> DataFrame:
    """``df`` as version ``version`` of a table, read back; a version that exists stays."""
    path = f"{root}/{name}/v={version}"
    write_committed(df, spark, path)
    return spark.read.schema(df.schema).parquet(path)


def store_gold(sums: DataFrame, root: str, version: int) -> None:
    """Write the four gold tables from sums per course, year and term."""
    for name, table in (("top_courses", E.gold_top_courses), ("ugrad_by_year", E.gold_ugrad_by_year),
                        ("total_by_year", E.gold_total_by_year), ("top_courses_by_term", E.gold_top_courses_by_term)):
        stored_version(sums.sparkSession, root, name, version, table(sums))


def register_tables(wh: Warehouse) -> None:
    """Catalog entries over the stored folders, with comments and layer tags."""
    spark = wh.spark
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {wh.database}")
    for name in DATASETS:
        path = wh.data_path(name)
        if not path_exists(spark, path):
            continue
        table = f"{wh.database}.{name}"
        if not spark.catalog.tableExists(table):
            comment = COMMENTS[name].replace("'", "")
            spark.sql(f"CREATE TABLE {table} USING parquet LOCATION '{path}' COMMENT '{comment}'")
        elif name in GOLD:
            spark.sql(f"ALTER TABLE {table} SET LOCATION '{path}'")
            spark.catalog.refreshTable(table)
        if name == "bronze_enrollment":
            spark.catalog.recoverPartitions(table)
        if name in QUALITY:
            spark.sql(f"ALTER TABLE {table} SET TBLPROPERTIES ('quality' = '{QUALITY[name]}')")


def refresh(spark: SparkSession, sheet_stream: DataFrame, root: str, catalog: DataFrame | None = None,
            terms: DataFrame | None = None) -> Warehouse:
    """One restartable run of the whole enrollment flow into ``root``.  With the
    course catalog and academic terms, the metrics cover the reference rules too."""
    wh = Warehouse(spark, root)
    run_bronze(wh, sheet_stream)
    metrics_q = metrics_stream(wh, catalog, terms) if path_exists(spark, wh.bronze.data.path) else None
    run_silver_and_audit(wh)
    if metrics_q:
        metrics_q.awaitTermination()
    rebuild_gold(wh)
    register_tables(wh)
    return wh


def refresh_workbooks(spark: SparkSession, files_stream: DataFrame, root: str, catalog: DataFrame | None = None,
                      terms: DataFrame | None = None) -> Warehouse:
    """:func:`refresh` from workbook files.  Their sheet rows are stored first, under
    ``<root>/workbooks`` with the unreadable files in ``quarantine``; so the earliest
    version of a path that can be read is the one that counts, with or without rows."""
    sheets = WorkbookSheetTable(spark, f"{root.rstrip('/')}/workbooks")
    ingest_workbooks(files_stream, sheets).awaitTermination()
    if not path_exists(spark, sheets.data.path):
        return Warehouse(spark, root)
    return refresh(spark, sheets.data.stream(), root, catalog, terms)


def unreadable_workbooks(wh: Warehouse) -> DataFrame:
    """Workbook files that could not be read, by path, with the reason."""
    return WorkbookSheetTable(wh.spark, f"{wh.root}/workbooks").quarantine.read().drop("batch_id")


ENROLLED = ["Total", "total_ugrad_enrollments", "total_enrollments", "Total_enrollments"]


def stored_totals(wh: Warehouse) -> DataFrame:
    """Per stored dataset its ``rows`` and ``students``, the sum of its enrollments; NULL
    for bronze and audit, which hold text."""
    found = []
    for name in DATASETS:
        rows, students = 0, 0
        if path_exists(wh.spark, wh.data_path(name)):
            df = wh.read(name)
            column = next(c for c in ENROLLED if c in df.columns)
            students = F.lit(0) if df.schema[column].dataType == T.StringType() else F.coalesce(F.sum(F.col(column).cast("long")), F.lit(0))
            rows, students = df.agg(F.count("*"), students).first()
        found.append((name, rows, None if name in ("bronze_enrollment", "silver_audit") else students))
    return wh.spark.createDataFrame(found, "dataset string, rows bigint, students bigint")


def stored_row_counts(wh: Warehouse) -> DataFrame:
    return stored_totals(wh).drop("students")


def table_descriptions(wh: Warehouse) -> DataFrame:
    """Dataset, ``quality`` tag and comment of each registered table."""
    spark = wh.spark
    rows = []
    for name in DATASETS:
        table = f"{wh.database}.{name}"
        if not spark.catalog.tableExists(table):
            continue
        comment = spark.catalog.getTable(table).description
        props = {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {table}").collect()}
        rows.append((name, props.get("quality"), comment))
    schema = T.StructType([
        T.StructField("dataset", T.StringType()),
        T.StructField("quality", T.StringType()),
        T.StructField("comment", T.StringType()),
    ])
    return spark.createDataFrame(rows, schema)
