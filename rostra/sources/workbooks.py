"""Workbook files to grid rows, as a Spark job parallel across files.

The input has the columns a binary file listing gives (``path``,
``modification_time``, ``length``, ``content``), so the same code serves
``spark.read.format("binaryFile")``, ``readStream.format("binaryFile")`` and a
table of landed workbook bytes.  Decoding runs on executors in ``mapInArrow``;
each file is decoded by one task and its rows leave in bounded Arrow batches.
Input batches are bounded by ``spark.sql.execution.arrow.maxBytesPerBatch``
(64 MB by default), so a worker holds at most that plus the file it decodes.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rostra import layout
from rostra.sources.xlsx import UnreadableWorkbook, Workbook, is_lock_file
from rostra.shipping import ship_with_tasks

ship_with_tasks(__name__)

GRID_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("row_number", T.IntegerType()),
    ]
    + [T.StructField(c, T.StringType()) for c in layout.RAW_COLUMNS]
    + [T.StructField("error", T.StringType())]
)

INVENTORY_SCHEMA = T.StructType(
    [
        T.StructField("path", T.StringType()),
        T.StructField("modification_time", T.TimestampType()),
        T.StructField("length", T.LongType()),
        T.StructField("status", T.StringType()),
        T.StructField("sheets", T.IntegerType()),
        T.StructField("first_sheet", T.StringType()),
        T.StructField("grid_rows", T.LongType()),
    ]
)

OUTPUT_BATCH_ROWS = 4096
GRID_WIDTH = len(layout.RAW_COLUMNS)

# A sheet whose XML inflates to at most this is decoded whole before any of its
# rows leave, so a file that fails half-way yields nothing; larger sheets are
# checked in a first pass and streamed in a second.
WHOLE_FILE_BUFFER_BYTES = 64 << 20


def _grid_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    width = GRID_WIDTH
    names = [f.name for f in GRID_SCHEMA.fields]

    def flush(buf):
        cols = list(zip(*buf)) if buf else [[] for _ in names]
        arrays = [
            pa.array(cols[0], pa.string()),
            pa.array(cols[1], pa.timestamp("us", tz="UTC")),
            pa.array(cols[2], pa.int32()),
        ] + [pa.array(cols[3 + i], pa.string()) for i in range(width)] + [pa.array(cols[3 + width], pa.string())]
        return pa.RecordBatch.from_arrays(arrays, names=names)

    buf: list[tuple] = []
    for batch in batches:
        paths = batch.column("path").to_pylist()
        times = batch.column("modification_time").to_pylist()
        contents = batch.column("content")
        for i, path in enumerate(paths):
            if is_lock_file(path):
                continue
            try:
                book = Workbook(contents[i].as_py())
                if book.first_sheet_size() > WHOLE_FILE_BUFFER_BYTES:
                    # Too big to hold: prove the file readable first, then stream it.
                    for _ in book.rows(width):
                        pass
                    rows = book.rows(width)
                else:
                    rows = list(book.rows(width))
                for row_number, cells in rows:
                    buf.append((path, times[i], row_number, *cells, None))
                    if len(buf) >= OUTPUT_BATCH_ROWS:
                        yield flush(buf)
                        buf = []
                buf.append((path, times[i], None, *([None] * width), None))
            except UnreadableWorkbook as e:
                buf.append((path, times[i], None, *([None] * width), str(e)))
    if buf:
        yield flush(buf)


def _inventory_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        out = {f.name: [] for f in INVENTORY_SCHEMA.fields}
        for path, mtime, length, content in zip(
            batch.column("path").to_pylist(),
            batch.column("modification_time").to_pylist(),
            batch.column("length").to_pylist(),
            batch.column("content"),
        ):
            status, sheets, first, rows = "lock_file", None, None, None
            if not is_lock_file(path):
                try:
                    book = Workbook(content.as_py())
                    rows = sum(1 for _ in book.rows())
                    status, sheets, first = "ok", len(book.sheets), book.sheets[0][0] if book.sheets else None
                except UnreadableWorkbook:
                    status, sheets, first, rows = "unreadable", None, None, None
            for k, v in zip(out, [path, mtime, length, status, sheets, first, rows]):
                out[k].append(v)
        yield pa.RecordBatch.from_arrays(
            [
                pa.array(out["path"], pa.string()),
                pa.array(out["modification_time"], pa.timestamp("us", tz="UTC")),
                pa.array(out["length"], pa.int64()),
                pa.array(out["status"], pa.string()),
                pa.array(out["sheets"], pa.int32()),
                pa.array(out["first_sheet"], pa.string()),
                pa.array(out["grid_rows"], pa.int64()),
            ],
            names=list(out),
        )


def _spread(files: DataFrame) -> DataFrame:
    """Spread files over the cluster's cores when the listing arrives in fewer
    partitions than that (a table of many workbooks in one Parquet row group)."""
    if files.isStreaming:
        return files
    cores = files.sparkSession.sparkContext.defaultParallelism
    if files.rdd.getNumPartitions() < cores:
        return files.repartition(cores, "path")
    return files


def decode(files: DataFrame) -> DataFrame:
    """Every row element of every readable workbook, plus one row without a
    ``row_number`` per file, which holds the ``error`` if it is unreadable.  Lock files
    yield nothing."""
    cols = files.select("path", "modification_time", "content")
    return _spread(cols).mapInArrow(_grid_batches, GRID_SCHEMA)


def readable(decoded: DataFrame) -> DataFrame:
    """Rows of readable workbooks, among them the row without number or cells that each
    has, even with an empty first sheet."""
    return decoded.where(F.col("error").isNull()).drop("error")


def grid_rows(decoded: DataFrame) -> DataFrame:
    return readable(decoded).where(F.col("row_number").isNotNull())


def unreadable(decoded: DataFrame) -> DataFrame:
    """Side output: unreadable workbook versions by path, with the reason."""
    return decoded.where(F.col("error").isNotNull()).select("path", "modification_time", F.col("error").alias("reason"))


def inventory(files: DataFrame) -> DataFrame:
    """Status, sheet count, first sheet name and grid row count of every file."""
    return _spread(files.select("path", "modification_time", "length", "content")).mapInArrow(
        _inventory_batches, INVENTORY_SCHEMA
    )


def landed_workbooks(spark, folder: str, streaming: bool = False, max_files_per_trigger: int | None = None) -> DataFrame:
    """Workbook files of a landing folder (and its subfolders) as a binary file
    listing, batch or streaming.  The extension is matched in any case, so a
    report named ``.XLSX`` is still read (its name then gives no period and its
    rows reach the audit table)."""
    reader = spark.readStream if streaming else spark.read
    reader = (
        reader.format("binaryFile")
        .option("pathGlobFilter", "*.[xX][lL][sS][xX]")
        .option("recursiveFileLookup", "true")
    )
    if streaming:
        reader = reader.schema(BINARY_FILE_SCHEMA).option("maxFileAge", "36500d")
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    df = reader.load(folder)
    return df.select("path", F.col("modificationTime").alias("modification_time"), "length", "content")


BINARY_FILE_SCHEMA = T.StructType([
    T.StructField("path", T.StringType(), False),
    T.StructField("modificationTime", T.TimestampType(), False),
    T.StructField("length", T.LongType(), False),
    T.StructField("content", T.BinaryType(), True),
])
