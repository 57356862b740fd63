"""Report versions: a version is one landing of a file path, ``(file_path,
landed_at)``.  Corrections overwrite a path with a later version; the same report
may also land twice under different paths.

Everything here works on the small per-version table first and only then touches
the rows, through a join against that table, so no step gathers a whole report
or a whole path into one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rostra import layout
from rostra.storage import publish

VERSION = ["file_path", "landed_at"]


def version_bounds(sheet: DataFrame) -> DataFrame:
    """Earliest and latest ``landed_at`` of every file path."""
    return sheet.groupBy("file_path").agg(
        F.min("landed_at").alias("first_landed_at"), F.max("landed_at").alias("last_landed_at")
    )


def rows_of_versions(sheet: DataFrame, versions: DataFrame) -> DataFrame:
    """Sheet rows belonging to the given ``(file_path, landed_at)`` versions."""
    v = versions.select(*VERSION)
    return sheet.join(v, VERSION, "left_semi")


def earliest_versions(sheet: DataFrame) -> DataFrame:
    """Rows of the first landed version of each path (later corrections ignored)."""
    b = version_bounds(sheet).select("file_path", F.col("first_landed_at").alias("landed_at"))
    return rows_of_versions(sheet, b)


def superseded_versions(sheet: DataFrame) -> DataFrame:
    """Versions that a later one of their path replaced.  They are stored, so that their
    number is known and rows can be held against them without a shuffle."""
    last = F.max("landed_at").over(Window.partitionBy("file_path"))
    old = sheet.select(*VERSION).distinct().withColumn("last", last).where("landed_at < last").select(*VERSION)
    return publish(old, sheet.sparkSession, "superseded-versions")[0]


def without_versions(rows: DataFrame, versions: DataFrame) -> DataFrame:
    """Rows of all versions but the given ones; rows that lack a path or landing time belong
    to no version.  Versions to leave out are few, those to keep as many as reports."""
    return rows.where("file_path is not null and landed_at is not null").join(versions, VERSION, "left_anti")


def latest_versions(sheet: DataFrame) -> DataFrame:
    """Rows of the latest landed version of each path (corrections replace)."""
    return without_versions(sheet, superseded_versions(sheet))


def row_hash(columns: list[str], salt: str) -> Column:
    """64-bit hash of a row's values in which NULL differs from every text and
    positions matter."""
    parts: list[Column] = [F.lit(salt)]
    for c in columns:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


FINGERPRINT = ["data_rows", "_h1", "_h2", "_h3", "_h4"]


def content_fingerprints(bronze_rows: DataFrame, key: list[str]) -> DataFrame:
    """Order-independent fingerprint of the multiset of data rows of each version: row
    count plus sums of the halves of two row hashes, 128 bits in all.  Halves are summed
    as their sums fit a bigint for any report that a spreadsheet can hold."""
    halves = [half(row_hash(layout.DATA_COLUMNS, salt)) for salt in ("a", "b")
              for half in (lambda h: F.shiftrightunsigned(h, 32), lambda h: h.bitwiseAND(F.lit((1 << 32) - 1)))]
    return bronze_rows.groupBy(*key).agg(F.count(F.lit(1)).alias("data_rows"), *(F.sum(h).alias(name) for h, name in zip(halves, FINGERPRINT[1:])))


def duplicate_groups(fingerprints: DataFrame) -> DataFrame:
    """Versions whose contents equal another version's: ``first_path`` is the
    earliest landed (then smaller path) of the group, ``copies`` its size.

    Groups are summarised by a partial aggregate and joined back, so a report
    landed very many times is never sorted or gathered in one task."""
    first = F.min(F.struct("landed_at", "file_path"))
    groups = fingerprints.groupBy(*FINGERPRINT).agg(F.count(F.lit(1)).alias("copies"), first.alias("_first"))
    return fingerprints.join(groups, FINGERPRINT).select(
        *fingerprints.columns,
        "copies",
        F.col("_first.file_path").alias("first_path"),
        F.col("_first.landed_at").alias("_first_landed"),
    )


def changed_positions(old: str, new: str) -> Column:
    """Positions 0..13 where two grids differ, NULL equal to NULL."""
    return F.array_compact(F.array(*[
        F.when(~F.col(f"{old}{i}").eqNullSafe(F.col(f"{new}{i}")), F.lit(i)) for i in range(14)
    ]))
