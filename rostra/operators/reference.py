"""Joins against the registrar's small reference tables."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rostra.functions.keys import department_key


def department_names(departments: DataFrame) -> DataFrame:
    """One row per department matching key: the registrar's name, college and id."""
    return (
        departments.select(
            department_key("dept_name").alias("_dept_key"),
            "dept_name",
            "college",
            "dept_id",
        )
        .groupBy("_dept_key")
        .agg(
            F.min("dept_name").alias("_dept_name"),
            F.min_by("college", "dept_name").alias("_college"),
            F.min_by("dept_id", "dept_name").alias("_dept_id"),
        )
    )


def with_department(df: DataFrame, departments: DataFrame, col: str = "Course_Department") -> DataFrame:
    """Add ``department``: the registrar's name equal to ``col`` after trimming,
    collapsing white space and ignoring case, else ``col`` unchanged; and
    ``college``, NULL when nothing matched."""
    names = department_names(departments)
    joined = df.withColumn("_dept_key", department_key(col)).join(names, "_dept_key", "left")
    return (
        joined.withColumn("department", F.coalesce(F.col("_dept_name"), F.col(col)))
        .withColumn("college", F.col("_college"))
        .drop("_dept_key", "_dept_name", "_college", "_dept_id")
    )
