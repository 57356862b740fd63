"""Incremental bronze: append newly landed report rows, reading each file path
once.

A file version is ``(file_path, landed_at)``.  The earliest version of a path counts;
later ones (corrections overwritten in place) are never read.  Files do not arrive in
landing order, so a first stream lists the versions of everything that has landed, and
the stream that reads the rows picks from that list.  A path keeps the version picked
for it, across micro-batches and restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rostra import layout
from rostra.operators.cleaning import to_bronze
from rostra.operators.versions import VERSION, without_versions
from rostra.sources import workbooks as wb
from rostra.sources.tables import SHEET_ROWS_SCHEMA
from rostra.storage import COMPILED, settings
from rostra.streaming.batches import BatchTable

BRONZE_SCHEMA = T.StructType([T.StructField(c, T.StringType()) for c in layout.BRONZE_COLUMNS])
VERSIONS_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()),
    T.StructField("landed_at", T.TimestampType()),
])


class BronzeTable:
    """A bronze table folder: ``data`` (per-batch Parquet), ``_landed`` (the versions
    seen), ``_versions`` (the one read for each path), ``_left_out`` (those not read) and
    their checkpoints."""

    def __init__(self, spark: SparkSession, root: str, schema: T.StructType = BRONZE_SCHEMA):
        self.root = root.rstrip("/")
        self.data = BatchTable(spark, f"{self.root}/data", schema)
        self.landed = BatchTable(spark, f"{self.root}/_landed", VERSIONS_SCHEMA)
        self.versions = BatchTable(spark, f"{self.root}/_versions", VERSIONS_SCHEMA)
        self.left_out = BatchTable(spark, f"{self.root}/_left_out", VERSIONS_SCHEMA)

    def read(self) -> DataFrame:
        return self.data.read().drop("batch_id")

    def stream(self) -> DataFrame:
        return self.data.stream()


def first_versions(batch: DataFrame, landed: DataFrame, accepted: DataFrame) -> DataFrame:
    """The version to read of each path of ``batch`` that is not in ``accepted``: the
    earliest in ``landed`` or, for files that arrived since, in the batch itself."""
    new = batch.groupBy("file_path").agg(F.min("landed_at").alias("landed_at")).join(accepted, "file_path", "left_anti")
    before = landed.select(*VERSION).join(new, "file_path", "left_semi")
    return new.union(before).groupBy("file_path").agg(F.min("landed_at").alias("landed_at"))


def other_versions(batch: DataFrame, wanted: DataFrame, table: BatchTable, batch_id: int) -> DataFrame:
    """Versions of a micro-batch that are not ``wanted``, stored in ``table``.  They are few,
    which is then known, so that rows are held against them without a shuffle."""
    table.write(batch.select(*VERSION).distinct().join(wanted.select(*VERSION), VERSION, "left_anti"), batch_id)
    return table.read_batch(batch_id)


def each_batch(stream: DataFrame, checkpoint: str, write) -> StreamingQuery:
    """Hand what is available to ``write(batch, batch_id)``, then stop."""
    with settings(stream.sparkSession, COMPILED):
        return (stream.writeStream.foreachBatch(write).option("checkpointLocation", checkpoint)
                .trigger(availableNow=True).start())


def spread(batch: DataFrame) -> DataFrame:
    """A micro-batch made of a few large files arrives in fewer partitions than the
    cluster has cores; spread it so parsing, writing and every downstream stream
    reading its files run in parallel.  A batch of many files is left as it is."""
    cores = batch.sparkSession.sparkContext.defaultParallelism
    if batch.rdd.getNumPartitions() < cores:
        return batch.repartition(cores)
    return batch


def ingest_bronze(sheet_stream: DataFrame, table: BronzeTable) -> StreamingQuery:
    """Start the bronze stream (``availableNow``): earliest versions only, furniture
    stripped, columns named, appended exactly once per micro-batch."""

    def list_versions(batch: DataFrame, batch_id: int) -> None:
        table.landed.write(batch.groupBy("file_path").agg(F.min("landed_at").alias("landed_at")), batch_id)

    def append_rows(batch: DataFrame, batch_id: int) -> None:
        if table.data.committed(batch_id):
            return
        # All questions about the batch's versions are answered from one reading of its rows.
        seen = batch.select(*VERSION).distinct().persist()
        try:
            # A replay finds the versions stored and reads the same rows again.
            table.versions.write(first_versions(seen, table.landed.read(), table.versions.read()), batch_id)
            left_out = other_versions(seen, table.versions.read(), table.left_out, batch_id)
        finally:
            seen.unpersist()
        table.data.write(to_bronze(without_versions(spread(batch), left_out)), batch_id)

    each_batch(sheet_stream.select(*VERSION), f"{table.root}/_landed_checkpoint", list_versions).awaitTermination()
    return each_batch(sheet_stream, f"{table.root}/_checkpoint", append_rows)


QUARANTINE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType()),
    T.StructField("modification_time", T.TimestampType()),
    T.StructField("reason", T.StringType()),
])


class WorkbookBronzeTable:
    """Bronze decoded from workbook files: ``data`` and ``quarantine`` (unreadable
    files by path, with the reason), both committed per micro-batch."""

    schema = BRONZE_SCHEMA

    def __init__(self, spark: SparkSession, root: str):
        self.root = root.rstrip("/")
        self.data = BatchTable(spark, f"{self.root}/data", self.schema)
        self.quarantine = BatchTable(spark, f"{self.root}/quarantine", QUARANTINE_SCHEMA)

    def rows(self, grid: DataFrame) -> DataFrame:
        return to_bronze(grid, path_col="path")


class WorkbookSheetTable(WorkbookBronzeTable):
    """Like :class:`WorkbookBronzeTable`, with every sheet row as it was read, for
    :func:`ingest_bronze` to go on from.  Each readable version has a row without cells as
    well, so that one with an empty sheet counts as a version."""

    schema = SHEET_ROWS_SCHEMA

    def rows(self, grid: DataFrame) -> DataFrame:
        return grid.withColumnsRenamed({"path": "file_path", "modification_time": "landed_at"})


def ingest_workbooks(files_stream: DataFrame, table: WorkbookBronzeTable) -> StreamingQuery:
    """Start the workbook stream (``availableNow``): decode each newly landed file
    version on executors, append its rows, and quarantine unreadable files."""

    def per_batch(files: DataFrame, batch_id: int) -> None:
        if table.quarantine.committed(batch_id):
            return
        decoded = wb.decode(files).persist()
        try:
            table.data.write(table.rows(wb.readable(decoded)), batch_id)
            table.quarantine.write(wb.unreadable(decoded), batch_id)
        finally:
            decoded.unpersist()

    return each_batch(files_stream, f"{table.root}/_checkpoint", per_batch)
