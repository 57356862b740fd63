"""Stateful streams: running aggregates kept in Spark's checkpointed state
store, and keyed tables maintained by merge on read.

An aggregation runs in ``update`` mode; each micro-batch's changed groups are
appended to a :class:`BatchTable` and the current table is, per key, the row of
the latest batch.  Replays of a committed batch are skipped, and the state store
resumes from the checkpoint, so nothing is counted twice after a restart.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rostra import layout
from rostra.functions.keys import campus_of
from rostra.functions.periods import utc_date
from rostra.operators import aggregates as agg
from rostra.operators.cleaning import is_data_row, to_bronze
from rostra.operators.enrich import to_silver
from rostra.plans.history import course_records, merged_records
from rostra.streaming.batches import BatchTable
from rostra.streaming.ingest import VERSIONS_SCHEMA, each_batch


def keyed_updates(df: DataFrame, table: BatchTable, checkpoint: str) -> StreamingQuery:
    """Run a streaming aggregate in update mode into a merge-on-read table."""

    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.write(batch, batch_id)

    return (
        df.writeStream.outputMode("update")
        .foreachBatch(per_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )


YEAR_TOTALS_SCHEMA = T.StructType([T.StructField("year", T.IntegerType()), T.StructField("total_enrollments", T.LongType())])


def year_totals_stream(bronze_stream: DataFrame, root: str) -> tuple[StreamingQuery, BatchTable]:
    """Per-year enrollment totals of the gold window, kept current as bronze grows."""
    silver = agg.in_years(to_silver(bronze_stream))
    totals = silver.groupBy("year").agg(agg.total("Total", "total_enrollments"))
    table = BatchTable(bronze_stream.sparkSession, f"{root}/data", YEAR_TOTALS_SCHEMA)
    return keyed_updates(totals, table, f"{root}/_checkpoint"), table


VERSION_LOAD_SCHEMA = T.StructType([
    T.StructField("landing_date", T.DateType()),
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
    T.StructField("sheet_rows", T.LongType()),
    T.StructField("data_rows", T.LongType()),
])


def landing_stream(sheet_stream: DataFrame, root: str) -> tuple[StreamingQuery, BatchTable]:
    """Sheet rows and usable data rows per landed file version, by landing date.
    State is per version, so distinct files per day stay exact."""
    per_version = sheet_stream.groupBy(
        utc_date("landed_at").alias("landing_date"), "file_path", "landed_at"
    ).agg(F.count(F.lit(1)).alias("sheet_rows"), F.count_if(is_data_row()).alias("data_rows"))
    table = BatchTable(sheet_stream.sparkSession, f"{root}/data", VERSION_LOAD_SCHEMA)
    return keyed_updates(per_version, table, f"{root}/_checkpoint"), table


def daily_summary(table: BatchTable) -> DataFrame:
    current = table.latest_by(["file_path", "landed_at"])
    return current.groupBy("landing_date").agg(
        F.count(F.lit(1)).alias("files"),
        F.sum("sheet_rows").alias("sheet_rows"),
        F.sum("data_rows").alias("data_rows"),
    )


def landing_bursts(table: BatchTable, gap_hours: int = 24) -> DataFrame:
    """Each campus's landings in bursts, from the state that :func:`landing_stream` keeps.

    A landing at most ``gap_hours`` after the one before belongs to its burst; a burst is
    ``finished`` once anything has landed later than that after it.  A landing that is read
    late extends its burst or joins two.  Landings are first summed by stretches of
    ``gap_hours``, which no burst ends within, so a campus has as many rows to go through as
    the time it reports over has stretches, however much it lands."""
    gap = gap_hours * 3_600_000_000
    landings = table.latest_by(["file_path", "landed_at"])
    at = F.unix_micros("landed_at")
    stretches = (landings.withColumn("campus", campus_of("file_path")).where("campus is not null")
                 .groupBy("campus", F.floor(at / gap).alias("stretch"))
                 .agg(F.min("landed_at").alias("started_at"), F.max("landed_at").alias("ended_at"), F.count("*").alias("landings"), F.sum("data_rows").alias("data_rows")))
    in_order = Window.partitionBy("campus").orderBy("stretch")
    pause = F.unix_micros("started_at") - F.unix_micros(F.lag("ended_at").over(in_order))
    numbered = stretches.withColumn("new", (F.coalesce(pause, F.lit(gap + 1)) > gap).cast("int")).withColumn("burst", F.sum("new").over(in_order))
    last = landings.agg(F.max(at)).scalar()
    return (numbered.groupBy("campus", "burst").agg(F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"),
                                                    F.sum("landings").alias("landings"), F.sum("data_rows").alias("data_rows"))
            .withColumn("finished", last - F.unix_micros("ended_at") > gap).drop("burst"))


COURSE_STATE_SCHEMA = T.StructType([
    T.StructField("course_id", T.StringType()),
    T.StructField("_rec", T.StructType([T.StructField(c, T.StringType()) for c in
                                        ["Course_Title", "Course_Name", "Course_Department"]])),
    T.StructField("_order", T.StructType([
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("row_number", T.IntegerType()),
        T.StructField("source_file_path", T.StringType()),
    ])),
    T.StructField("first_seen", T.TimestampType()),
    T.StructField("last_seen", T.TimestampType()),
])


def course_stream(sheet_stream: DataFrame, root: str) -> tuple[StreamingQuery, BatchTable]:
    """Current record per course, updated as newer report rows land."""
    table = BatchTable(sheet_stream.sparkSession, f"{root}/data", COURSE_STATE_SCHEMA)

    def merge(batch: DataFrame, batch_id: int) -> None:
        if table.committed(batch_id):
            return
        new = course_records(to_bronze(batch, keep=["landed_at", "row_number"]))
        known = table.latest_by(["course_id"]).withColumn("_new", F.lit(False))
        both = new.withColumn("_new", F.lit(True)).unionByName(known)
        table.write(merged_records(both, F.max("_new").alias("_new")).where("_new"), batch_id)

    return each_batch(sheet_stream, f"{root}/_checkpoint", merge), table


def course_table(table: BatchTable) -> DataFrame:
    return table.latest_by(["course_id"]).select("course_id", "_rec.*", "first_seen", "last_seen")


VERSIONED_BRONZE_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in layout.BRONZE_COLUMNS]
    + [T.StructField("landed_at", T.TimestampType())]
)


class VersionedBronze:
    """Bronze rows of every version in ``data``, tagged with ``landed_at``, and all
    versions, those without data rows too, in ``versions``."""

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.data = BatchTable(spark, f"{self.root}/data", VERSIONED_BRONZE_SCHEMA)
        self.versions = BatchTable(spark, f"{self.root}/versions", VERSIONS_SCHEMA)

    def read(self) -> DataFrame:
        """Rows of the latest version of each path: a correction replaces all earlier
        rows, even if it has none itself."""
        latest = self.versions.read().groupBy(F.col("file_path").alias("source_file_path")).agg(F.max("landed_at").alias("landed_at"))
        return self.data.read().drop("batch_id").join(latest, ["source_file_path", "landed_at"], "left_semi").drop("landed_at")


def versioned_bronze_stream(sheet_stream: DataFrame, table: VersionedBronze) -> StreamingQuery:
    def per_batch(batch: DataFrame, batch_id: int) -> None:
        table.data.write(to_bronze(batch, keep=["landed_at"]), batch_id)
        table.versions.write(batch.groupBy("file_path").agg(F.max("landed_at").alias("landed_at")), batch_id)

    return each_batch(sheet_stream, f"{table.root}/_checkpoint", per_batch)
