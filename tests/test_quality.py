"""Quality gate and reference-join guards."""

import pytest
from pyspark.sql import functions as F

from rostra.operators.cleaning import to_bronze
from rostra.plans import checks, enrollment
from rostra.sources.tables import SHEET_ROWS_SCHEMA
from tests.sheets import golden_rows


def test_split_keeps_every_row_once(spark, sf001):
    kept, quarantined = checks.split_by_rules(spark, sf001)
    n_silver = enrollment.silver_enrollment(spark, sf001).count()
    assert kept.count() + quarantined.count() == n_silver
    assert quarantined.where(F.size("failed_rules") == 0).count() == 0
    assert quarantined.where(F.col("source_file_path").isNull()).count() == 0
    rules = {r[0] for r in quarantined.select(F.explode("failed_rules")).distinct().collect()}
    assert rules <= {"complete", "counts_non_negative", "counts_parse", "known_course", "known_period"}
    assert kept.columns == enrollment.silver_enrollment(spark, sf001).columns


def test_flag_and_drop_agree(spark, sf001):
    flagged = checks.expect_flag(spark, sf001)
    assert flagged.where(F.size("failed_rules") == 0).count() == checks.expect_drop(spark, sf001).count()


def test_strict_gate_publishes_only_clean_counts(spark):
    rows = spark.createDataFrame(golden_rows(), SHEET_ROWS_SCHEMA)
    table, n = checks.publish_strict(to_bronze(rows), spark)
    assert n == table.count() == 10
    # A cell made up for the test: a word where a count belongs.
    with pytest.raises(checks.MalformedCounts, match="10 malformed count cells in 10 rows"):
        checks.publish_strict(to_bronze(rows.withColumn("_c6", F.lit("many"))), spark)
