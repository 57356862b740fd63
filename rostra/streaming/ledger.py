"""Gold totals kept current by what each landing changes.

The current version of a report is the one landed last so far.  For every micro-batch the
ledger stores, in this order and under the batch's number:

* ``versions``: the reports whose current version the batch brings or adds rows to, and
  the version that each replaces;
* ``loads``: the sums of those versions' new rows per course, year and term, in a folder
  for each month of landing;
* ``changes``: those sums, less what the replaced versions had brought.

Replaced sums are looked up in the months that the replaced versions landed in; no row is
read again.  Batches only look at earlier ones, so a batch that is replayed after a stop
writes the same and skips what is there.  Totals are the last stored totals plus the
changes since, and the gold tables follow from them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from rostra import layout
from rostra.functions.periods import utc_date
from rostra.operators.aggregates import in_years
from rostra.operators.cleaning import to_bronze
from rostra.operators.enrich import to_silver
from rostra.operators.versions import VERSION, without_versions
from rostra.storage import list_dirs
from rostra.streaming.batches import BatchTable
from rostra.streaming.ingest import VERSIONS_SCHEMA, each_batch, other_versions
from rostra.streaming.pipeline import store_gold, stored_version

KEYS = [*layout.COURSE_KEY, "year", "term"]
SUMS = ["sections", *layout.COUNT_COLUMNS]
#: Rows that a task sums at once.  Reports have few rows of the same course, so a task holds
#: nearly as many sums.
TASK_ROWS = 500_000

CHANGES_SCHEMA = T.StructType(
    [T.StructField(c, T.StringType()) for c in layout.COURSE_KEY]
    + [T.StructField("year", T.IntegerType()), T.StructField("term", T.StringType())]
    + [T.StructField(c, T.LongType()) for c in SUMS])
REPLACED_SCHEMA = T.StructType([*VERSIONS_SCHEMA.fields, T.StructField("replaced", T.TimestampType())])
LOADS_SCHEMA = T.StructType([*VERSIONS_SCHEMA.fields, *CHANGES_SCHEMA.fields, T.StructField("landed_in", T.StringType())])


def _month(landed_at: str):
    return F.date_format(utc_date(landed_at), "yyyy-MM")


def _summed(df: DataFrame, keys: list[str]) -> DataFrame:
    return df.groupBy(*keys).agg(*(F.sum(c).alias(c) for c in SUMS))


class Ledger:
    def __init__(self, spark: SparkSession, root: str):
        self.spark, self.root = spark, root.rstrip("/")
        self.versions = BatchTable(spark, f"{self.root}/versions", REPLACED_SCHEMA)
        self.loads = BatchTable(spark, f"{self.root}/loads", LOADS_SCHEMA, partition_by=["landed_in"])
        self.left_out = BatchTable(spark, f"{self.root}/left_out", VERSIONS_SCHEMA)
        self.changes = BatchTable(spark, f"{self.root}/changes", CHANGES_SCHEMA)

    def add(self, batch: DataFrame, batch_id: int) -> None:
        """Store what a micro-batch of sheet rows changes."""
        if self.changes.committed(batch_id):
            return
        own, before = F.col("batch_id") == batch_id, F.col("batch_id") < batch_id
        if not self.versions.committed(batch_id):
            landed = batch.groupBy("file_path").agg(F.max("landed_at").alias("landed_at"))
            known = (self.versions.read().where(before).join(landed, "file_path", "left_semi")
                     .groupBy("file_path").agg(F.max("landed_at").alias("known")))
            current = landed.join(known, "file_path", "left").where("known is null or landed_at >= known")
            self.versions.write(current.withColumn("replaced", F.when(F.col("known") < F.col("landed_at"), F.col("known"))), batch_id)
        current = self.versions.read().where(own)

        if not self.loads.committed(batch_id):
            rows = to_bronze(without_versions(batch, other_versions(batch, current, self.left_out, batch_id)), keep=["landed_at"])
            silver = in_years(to_silver(rows, keep=["source_file_path", "landed_at"])).withColumnRenamed("source_file_path", "file_path")
            # Whole reports go to a task, in as many tasks as keep each of them small.
            silver = silver.repartition(max(self.spark.sparkContext.defaultParallelism, batch.count() // TASK_ROWS + 1), *VERSION)
            longs = silver.withColumns({"sections": F.lit(1), **{c: F.col(c).cast("long") for c in layout.COUNT_COLUMNS}})
            sums = _summed(longs, [*VERSION, *KEYS]).withColumn("landed_in", _month("landed_at"))
            self.loads.write(sums.hint("rebalance", "landed_in"), batch_id)

        replaced = current.where("replaced is not null").select("file_path", F.col("replaced").alias("landed_at"))
        months = [r[0] for r in replaced.select(_month("landed_at")).distinct().collect()]
        gone = self.loads.read().where(before & F.col("landed_in").isin(months)).join(replaced, VERSION, "left_semi")
        both = self.loads.read().where(own).select(*KEYS, *SUMS).union(gone.select(*KEYS, *((-F.col(c)).alias(c) for c in SUMS)))
        moved = F.array(*SUMS) != F.array(*(F.lit(0).cast("long") for _ in SUMS))
        self.changes.write(_summed(both, KEYS).where(moved), batch_id)

    def run(self, sheet_stream: DataFrame) -> StreamingQuery:
        """Add what has landed, then stop."""
        return each_batch(sheet_stream, f"{self.root}/_checkpoint", self.add)

    def totals(self) -> DataFrame:
        """Totals per course, year and term over current versions, stored for the last batch
        together with the gold tables made from them."""
        last = self.changes.last_batch()
        if last is None:
            return self.spark.createDataFrame([], CHANGES_SCHEMA)
        stored = [int(d[2:]) for d in list_dirs(self.spark, f"{self.root}/totals") if d.startswith("v=")]
        since = max((v for v in stored if v <= last), default=0)
        new = self.changes.read().where(F.col("batch_id") >= since).select(*KEYS, *SUMS)
        if since:
            new = new.union(self.spark.read.schema(CHANGES_SCHEMA).parquet(f"{self.root}/totals/v={since}"))
        totals = stored_version(self.spark, self.root, "totals", last + 1, _summed(new, KEYS).where("sections > 0"))
        store_gold(totals, self.root, last + 1)
        return totals
