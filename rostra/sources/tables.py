"""Named Parquet tables in a data folder, as ``<folder>/<name>.parquet``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from rostra import layout

SHEET_ROWS_SCHEMA = T.StructType(
    [
        T.StructField("file_path", T.StringType()),
        T.StructField("landed_at", T.TimestampType()),
        T.StructField("row_number", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in layout.RAW_COLUMNS]
)

WORKBOOK_FILES_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("content", T.BinaryType()),
    ]
)


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Batch scan of one table of the data folder."""
    return spark.read.parquet(table_path(data_dir, name))


def sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every row of every landed report sheet, with a fixed 14-column string grid."""
    return spark.read.schema(SHEET_ROWS_SCHEMA).parquet(table_path(data_dir, "sheet_rows"))


def stream_table(spark: SparkSession, data_dir: str, name: str, schema: T.StructType,
                 max_files_per_trigger: int | None = None, max_bytes_per_trigger: int = 256 << 30) -> DataFrame:
    """Streaming scan of one table of the data folder; each new Parquet file that
    lands under the table's name is read once.  A micro-batch takes files up to the given
    number or else, by default, the given size, so a first run over years of files is done
    in steps that each commit.

    ``maxFileAge`` is lifted so back-filled files with old modification times are
    not skipped."""
    from rostra.storage import is_dir

    reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    else:
        reader = reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
    path = table_path(data_dir, name)
    if is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(data_dir)
