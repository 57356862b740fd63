"""Tables written one micro-batch at a time.

Each micro-batch goes to its own folder ``batch_id=<n>``, written to a fresh
staging folder and renamed into place once complete, so readers (batch or
streaming) see a batch whole or not at all.  A micro-batch replayed after a
failure finds its folder and writes nothing, so every batch lands exactly once
however often the stream restarts.  Readers see the folders as one table with a
``batch_id`` column.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostra.storage import list_dirs, path_exists, write_committed


class BatchTable:
    """``partition_by`` names columns whose values get folders of their own within a
    batch, so that readers can leave out the others."""

    def __init__(self, spark: SparkSession, path: str, schema: T.StructType, partition_by: list[str] | None = None):
        self.spark = spark
        self.path = path.rstrip("/")
        self.schema = schema
        self.partition_by = partition_by

    def batch_path(self, batch_id: int) -> str:
        return f"{self.path}/batch_id={batch_id}"

    def committed(self, batch_id: int) -> bool:
        return path_exists(self.spark, self.batch_path(batch_id))

    def write(self, df: DataFrame, batch_id: int) -> bool:
        """Write one batch unless it is already committed; True if written."""
        if self.committed(batch_id):
            return False
        cols = df.select(*[f.name for f in self.schema.fields])
        return write_committed(cols, self.spark, self.batch_path(batch_id), self.partition_by)

    def read_batch(self, batch_id: int) -> DataFrame:
        """The rows of one committed batch, whose size Spark then knows."""
        return self.spark.read.schema(self.schema).parquet(self.batch_path(batch_id))

    def last_batch(self) -> int | None:
        """The latest batch that is committed."""
        return max((int(d.split("=")[1]) for d in list_dirs(self.spark, self.path) if d.startswith("batch_id=")), default=None)

    @property
    def full_schema(self) -> T.StructType:
        return T.StructType(self.schema.fields + [T.StructField("batch_id", T.LongType())])

    def read(self) -> DataFrame:
        """All committed rows, with the ``batch_id`` that wrote them."""
        if not path_exists(self.spark, self.path):
            return self.spark.createDataFrame([], self.full_schema)
        return self.spark.read.schema(self.full_schema).parquet(self.path)

    def stream(self) -> DataFrame:
        """New rows as a stream, for the streams that consume this table."""
        return self.spark.readStream.schema(self.full_schema).option("maxFileAge", "36500d").parquet(self.path).drop("batch_id")

    def latest_by(self, keys: list[str]) -> DataFrame:
        """Per key, the row of the greatest batch: the current value of a table
        whose batches carry updated rows (merge on read)."""
        w = Window.partitionBy(*keys).orderBy(F.col("batch_id").desc())
        return self.read().withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn", "batch_id")
