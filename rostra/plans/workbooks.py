"""Ingest straight from landed workbook files: decode, inventory and bronze."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rostra.operators.cleaning import to_bronze
from rostra.sources import tables
from rostra.sources import workbooks as wb


def workbook_files(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "report_workbooks")


def workbook_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Headerless 14-cell grid rows of the first sheet of every readable workbook."""
    return wb.grid_rows(wb.decode(workbook_files(spark, data_dir)))


def unreadable_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Workbook versions that could not be decoded, with the reason."""
    return wb.unreadable(wb.decode(workbook_files(spark, data_dir)))


def workbook_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which landed files are readable reports, lock files or broken, and their sheets."""
    return wb.inventory(workbook_files(spark, data_dir))


def workbook_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows decoded from workbook files, with the workbook path as lineage."""
    return to_bronze(workbook_rows(spark, data_dir), path_col="path")
