"""Data-quality checks of landed reports: rejected furniture, expectations,
malformed and negative counts, reference checks, header and footer checks, late
reports, catalog drift and column profiles."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra import layout
from rostra.functions.counts import is_malformed, parse_count
from rostra.functions.keys import campus_of
from rostra.functions.periods import utc_date
from rostra.operators import quality
from rostra.operators.cleaning import is_data_row, rejection_reason
from rostra.operators.enrich import silver_projection, to_silver, violation, with_period
from rostra.plans.enrollment import BRONZE_SQL, PERIOD_SQL, SILVER_SQL, bronze, naive_utc
from rostra.sources import tables
from rostra.storage import publish

VERSION = ["file_path", "landed_at"]
TERMS = ["Spring", "Fall"]


def rejected_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every sheet row bronze drops, with the number of the first keep-test failed."""
    sheet = tables.sheet_rows(spark, data_dir)
    return sheet.where(~is_data_row()).select(
        "file_path", "landed_at", "row_number", "_c0", "_c1", rejection_reason().alias("reason")
    )


def file_periods(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reporting year and term of every landed file path, from its name."""
    paths = tables.sheet_rows(spark, data_dir).select(F.col("file_path").alias("source_file_path")).distinct()
    p = with_period(paths)
    return p.select(
        F.col("source_file_path").alias("file_path"),
        "filename",
        F.col("year_extracted").alias("year"),
        F.col("term_extracted").alias("term"),
        (F.col("year_extracted").isNotNull() & (F.col("term_extracted") != "Unknown")).alias("has_period"),
    )


def checked_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows with their period and the reference flags the rules need."""
    return quality.with_reference_flags(
        with_period(bronze(spark, data_dir)),
        tables.read(spark, data_dir, "course_catalog"),
        tables.read(spark, data_dir, "academic_terms"),
    )


def expect_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every silver row with the names of the quality rules it fails."""
    df = checked_bronze(spark, data_dir)
    return df.select(*silver_projection(), quality.failed_rules(quality.enrollment_rules()).alias("failed_rules"))


def flagged_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    df = checked_bronze(spark, data_dir)
    return df.select(
        *silver_projection(keep=["source_file_path"]),
        quality.failed_rules(quality.enrollment_rules()).alias("failed_rules"),
    )


SILVER_COLS = layout.DATA_COLUMNS + ["year", "term", "has_expectation_violation"]


def split_by_rules(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Store silver rows split by the quality rules in one pass: ``outcome=kept``
    for rows passing every rule, ``outcome=quarantined`` for the rest with their
    failed rule names and file.  Returns (kept, quarantined) read back."""
    flagged = flagged_rows(spark, data_dir).withColumn(
        "outcome", F.when(F.size("failed_rules") == 0, F.lit("kept")).otherwise(F.lit("quarantined"))
    )
    stored, _ = publish(flagged, spark, "quality_gate", partition_by=["outcome"])
    kept = stored.where(F.col("outcome") == "kept").select(*SILVER_COLS)
    quarantined = stored.where(F.col("outcome") == "quarantined").drop("outcome")
    return kept, quarantined


def expect_drop(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows passing every quality rule; failing rows are stored only in the
    quarantine half of the same write."""
    return split_by_rules(spark, data_dir)[0]


def quarantined_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows failing a rule, with the rule names and their file."""
    return flagged_rows(spark, data_dir).where(F.size("failed_rules") > 0)


def expectation_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Passed and failed rows per quality rule over all silver rows."""
    return quality.rule_metrics(checked_bronze(spark, data_dir), quality.enrollment_rules())


def count_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row per bronze count cell: file, course, section, column name and text."""
    b = bronze(spark, data_dir)
    return b.unpivot(
        ["source_file_path", "Course_ID", "Course_Section_Code"], layout.COUNT_COLUMNS, "column_name", "cell"
    )


def range_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count cells holding a negative number."""
    cells = count_cells(spark, data_dir).withColumn("value", parse_count("cell"))
    return cells.where(F.col("value") < 0)


def malformed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Present count cells that are not a usable integer (silver turns them into 0)."""
    return count_cells(spark, data_dir).where(is_malformed("cell"))


class MalformedCounts(ValueError):
    """Raised instead of publishing rows with count cells that are no usable integer."""

    def __init__(self, rows: int, cells: int):
        super().__init__(f"{cells} malformed count cells in {rows} rows")
        self.rows, self.cells = rows, cells


def publish_strict(bronze_rows: DataFrame, spark: SparkSession) -> tuple[DataFrame, int]:
    """Store the rows as silver in a new table if every count cell is usable, else raise
    :class:`MalformedCounts`.  Returns the table and its row count.  Tables published
    before are never touched."""
    bad = sum((is_malformed(c).cast("long") for c in layout.COUNT_COLUMNS), F.lit(0))
    rows, cells = bronze_rows.agg(F.count("*"), F.coalesce(F.sum(bad), F.lit(0))).first()
    if cells:
        raise MalformedCounts(rows, cells)
    stored, _ = publish(to_silver(bronze_rows, strict=True), spark, "strict_silver")
    return stored, stored.count()


def strict_silver(spark: SparkSession, data_dir: str) -> DataFrame:
    """Outcome of publishing silver behind the gate of :func:`publish_strict`."""
    try:
        _, rows = publish_strict(bronze(spark, data_dir), spark)
        outcome = (True, rows, 0, rows)
    except MalformedCounts as e:
        outcome = (False, e.rows, e.cells, 0)
    return spark.createDataFrame([outcome], "passed boolean, checked_rows bigint, malformed_cells bigint, published_rows bigint")


def report_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms from 2014 to 2026 for which a campus has landed no usable report, from the
    first it reported to the last that any campus did; ``undated`` counts its files
    without a period, which may hold the missing term."""
    files = with_period(bronze(spark, data_dir).select("source_file_path").distinct()).withColumn("campus", campus_of("source_file_path"))
    year, term = F.col("year_extracted"), F.col("term_extracted")
    known = F.coalesce(year.isNotNull() & term.isin(TERMS), F.lit(False))
    slot = F.when(known & year.between(layout.FIRST_YEAR, layout.LAST_YEAR), (year - layout.FIRST_YEAR) * 2 + (term == TERMS[1]).cast("int"))
    campuses = files.where("campus is not null").groupBy("campus").agg(F.collect_set(slot).alias("seen"), F.count_if(~known).alias("undated"))
    last = campuses.agg(F.max(F.array_max("seen"))).scalar()
    return (campuses.where(F.size("seen") > 0)
            .select("campus", "undated", "seen", F.explode(F.sequence(F.array_min("seen"), last)).alias("slot"))
            .where(~F.array_contains("seen", F.col("slot")))
            .select("campus", (F.lit(layout.FIRST_YEAR) + F.floor(F.col("slot") / 2)).cast("int").alias("year"),
                    F.when(F.col("slot") % 2 == 0, TERMS[0]).otherwise(TERMS[1]).alias("term"), "undated"))


def reference_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows whose course or reporting period the registrar does not know."""
    df = checked_bronze(spark, data_dir).where(~F.col("_known_course") | ~F.col("_known_period"))
    return df.select(
        "source_file_path",
        "Course_ID",
        F.coalesce("year_extracted", F.lit(0)).alias("year"),
        "term_extracted",
        (~F.col("_known_course")).alias("unknown_course"),
        (~F.col("_known_period")).alias("unknown_period"),
    ).withColumnRenamed("term_extracted", "term")


def _header_struct() -> Column:
    return F.struct(*[F.col(c) for c in layout.RAW_COLUMNS])


def header_mismatch_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report versions whose first header row differs from the assumed column
    positions (trimmed, case-insensitive), or that have no header row."""
    sheet = tables.sheet_rows(spark, data_dir)
    is_header = F.col("_c0") == F.lit(layout.HEADER_MARKER)
    first = sheet.groupBy(*VERSION).agg(F.min(F.when(is_header, F.col("row_number"))).alias("row_number"))
    # A version's header row may be stored more than once, as equal copies.
    headers = sheet.where(is_header).select(*VERSION, "row_number", _header_struct().alias("h")).dropDuplicates([*VERSION, "row_number"])
    per = first.join(headers, [*VERSION, "row_number"], "left")
    diffs = F.array_compact(F.array(*[
        F.when(
            F.coalesce(F.lower(F.trim(F.col(f"h._c{i}"))) != F.lit(name.lower()), F.lit(True)), F.lit(i)
        )
        for i, name in enumerate(layout.EXPECTED_HEADER)
    ]))
    out = per.select(*VERSION, F.when(F.col("h").isNotNull(), diffs).alias("mismatched"))
    return out.where(F.col("mismatched").isNull() | (F.size("mismatched") > 0))


ROWS_FOOTER_PATTERN = r"^Rows 1 - ([0-9]+) \(All Rows\)$"


def footer_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each report version against its own footers: stated row count and grand
    total versus the data rows read.  One aggregation pass over the sheet rows."""
    sheet = tables.sheet_rows(spark, data_dir)
    kept = is_data_row()
    rows_n = F.nullif(F.regexp_extract("_c1", ROWS_FOOTER_PATTERN, 1), F.lit("")).try_cast("bigint")
    is_total = F.coalesce(F.col("_c0").startswith(layout.GRAND_TOTAL_MARKER), F.lit(False))
    per = sheet.groupBy(*VERSION).agg(
        F.count_if(kept).alias("data_rows"),
        F.min_by(rows_n, F.when(rows_n.isNotNull(), F.col("row_number"))).alias("stated_rows"),
        F.min_by(parse_count("_c13", "bigint"), F.when(is_total, F.col("row_number"))).alias("stated_total"),
        F.sum(F.when(kept, F.coalesce(parse_count("_c13"), F.lit(0))).cast("bigint")).alias("summed_total"),
    )
    per = per.withColumn("summed_total", F.coalesce("summed_total", F.lit(0).cast("bigint")))
    matches = F.when(
        F.col("stated_rows").isNotNull() & F.col("stated_total").isNotNull(),
        (F.col("stated_rows") == F.col("data_rows")) & (F.col("stated_total") == F.col("summed_total")),
    )
    return per.withColumn("matches", matches)


def late_reports(spark: SparkSession, data_dir: str, grace_days: int = 30) -> DataFrame:
    """Report versions that landed more than ``grace_days`` after their term
    ended, counting from the UTC date of the landing."""
    versions = tables.sheet_rows(spark, data_dir).select(
        "landed_at", F.col("file_path").alias("source_file_path")
    ).distinct()
    v = with_period(versions)
    terms = (
        tables.read(spark, data_dir, "academic_terms").select(
            F.col("year").alias("_y"), F.col("term").alias("_t"), "ends_on"
        )
    )
    j = v.join(terms, (v["year_extracted"] == terms["_y"]) & (v["term_extracted"] == terms["_t"]), "inner")
    j = j.withColumn("days_late", F.datediff(utc_date("landed_at"), F.col("ends_on")).cast("int"))
    return j.where(F.col("days_late") > grace_days).select(
        F.col("source_file_path").alias("file_path"),
        "landed_at",
        F.col("year_extracted").alias("year"),
        F.col("term_extracted").alias("term"),
        "ends_on",
        "days_late",
    )


def catalog_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per catalog course, report rows whose title or department disagrees with
    the registrar (exact comparison)."""
    from rostra.plans.enrollment import silver

    catalog = tables.read(spark, data_dir, "course_catalog")
    depts = tables.read(spark, data_dir, "departments")
    ref = catalog.join(depts.select("dept_id", "dept_name"), "dept_id", "left").select(
        F.col("course_id").alias("_cid"), F.col("course_title").alias("_cat_title"),
        F.col("dept_name").alias("_cat_dept")
    )
    pre = silver(spark, data_dir).groupBy("Course_ID", "Course_Title", "Course_Department").agg(
        F.count(F.lit(1)).alias("_n"))
    j = pre.join(ref, pre["Course_ID"] == F.col("_cid"), "inner")
    n = F.col("_n")
    return j.groupBy(F.col("_cid").alias("course_id")).agg(
        F.sum(n).alias("rows"),
        F.sum(F.when(~F.col("Course_Title").eqNullSafe(F.col("_cat_title")), n).otherwise(0)).alias("title_mismatch"),
        F.sum(F.when(~F.col("Course_Department").eqNullSafe(F.col("_cat_dept")), n).otherwise(0)).alias("department_mismatch"),
    )


def audit_by_file(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data-quality summary of each report file, all its versions pooled."""
    b = with_period(bronze(spark, data_dir))
    return b.groupBy("source_file_path").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(violation()).alias("flagged"),
        F.count_if(quality.all_of([F.col(c).isNotNull() for c in layout.COUNT_COLUMNS]) == F.lit(False)).alias("null_counts"),
        F.count_if(quality.all_of([F.col(c).isNotNull() for c in layout.TEXT_COLUMNS]) == F.lit(False)).alias("null_text"),
        F.count_if(F.col("year_extracted").isNull()).alias("no_year"),
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, distinct values and text lengths of each bronze column.

    Values are first reduced to one row per (column, value) with a partial
    aggregate, so a column is never gathered into one task."""
    b = bronze(spark, data_dir)
    long = b.unpivot([], layout.BRONZE_COLUMNS, "column_name", "value")
    per_value = long.groupBy("column_name", "value").agg(F.count(F.lit(1)).alias("n"))
    return per_value.groupBy("column_name").agg(
        F.sum(F.when(F.col("value").isNotNull(), F.col("n")).otherwise(0)).alias("non_null"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).alias("nulls"),
        F.count("value").alias("distinct"),
        F.min(F.length("value")).alias("min_length"),
        F.max(F.length("value")).alias("max_length"),
    )


INT_TEXT = r"^ *[+-]?[0-9]+ *$"
DOUBLE_TEXT = r"^ *[+-]?([0-9]+([.][0-9]*)?|[.][0-9]+)([eE][+-]?[0-9]+)? *$"


def is_exact_double(cell: Column) -> Column:
    """True for the text of a number that a double holds without loss: finite, no more than
    15 significant digits, and not rounded to 0."""
    digits = F.btrim(F.regexp_replace(F.regexp_replace(cell, "[eE].*", ""), "[^0-9]", ""), F.lit("0"))
    value = F.abs(F.trim(cell).try_cast("double"))
    exact = (digits == "") | ((F.length(digits) <= 15) & (value > 0) & (value < float("inf")))
    short = (F.length(cell) <= 15) & ~F.lower(cell).contains("e")
    return F.when(~cell.rlike(DOUBLE_TEXT), False).when(short, True).otherwise(F.coalesce(exact, F.lit(False)))


def inferred_column_types(spark: SparkSession, data_dir: str) -> DataFrame:
    """One frozen type per raw column: the first of int, bigint, double, string
    that every non-NULL cell converts to exactly.  One aggregation pass."""
    b = bronze(spark, data_dir)
    aggs = []
    for name in layout.DATA_COLUMNS:
        c = F.col(name)
        t = F.trim(c)
        is_int_text = c.rlike(INT_TEXT)
        aggs += [
            F.count(c).alias(f"n_{name}"),
            F.count_if(c.isNotNull() & ~(is_int_text & t.try_cast("int").isNotNull())).alias(f"i_{name}"),
            F.count_if(c.isNotNull() & ~(is_int_text & t.try_cast("bigint").isNotNull())).alias(f"l_{name}"),
            F.count_if(~is_exact_double(c)).alias(f"d_{name}"),
        ]
    wide = b.agg(*aggs)
    rows = ", ".join(
        f"'{raw}', '{name}', CASE WHEN n_{name} = 0 THEN 'string' WHEN i_{name} = 0 THEN 'int' "
        f"WHEN l_{name} = 0 THEN 'bigint' WHEN d_{name} = 0 THEN 'double' ELSE 'string' END, n_{name}"
        for raw, name in zip(layout.RAW_COLUMNS, layout.DATA_COLUMNS)
    )
    return wide.selectExpr(f"stack({len(layout.DATA_COLUMNS)}, {rows}) AS (column_name, bronze_name, inferred_type, non_null)")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

def _count_sql(c: str) -> str:
    return f"try_cast(nullif(regexp_extract({c}, '^ *([+-]?[0-9]+)([.][0-9]*)? *$', 1), '') AS INTEGER)"


REJECTED_ROWS_SQL = """
SELECT file_path, landed_at, row_number, _c0, _c1,
  CASE WHEN _c0 IS NULL THEN 1
       WHEN contains(_c0, 'Class Enrollment Summary') THEN 2
       WHEN contains(_c0, 'Time run:') THEN 3
       WHEN _c0 = 'Course ID' THEN 4
       WHEN starts_with(_c0, 'Grand Total') THEN 5
       WHEN _c0 = 'and' THEN 6
       WHEN _c1 IS NULL OR contains(_c1, 'Class Acad Career Code') THEN 7
       WHEN contains(_c1, 'Rows 1 -') THEN 8 END AS reason
FROM sheet_rows
WHERE NOT coalesce(_c0 IS NOT NULL AND NOT contains(_c0, 'Class Enrollment Summary')
  AND NOT contains(_c0, 'Time run:') AND _c0 <> 'Course ID' AND NOT starts_with(_c0, 'Grand Total')
  AND _c0 <> 'and' AND NOT contains(_c1, 'Class Acad Career Code') AND NOT contains(_c1, 'Rows 1 -'), false)
"""

FILE_PERIODS_SQL = f"""
SELECT DISTINCT source_file_path AS file_path, filename, year_extracted AS year, term_extracted AS term,
       year_extracted IS NOT NULL AND term_extracted <> 'Unknown' AS has_period
FROM ({PERIOD_SQL.replace(f"FROM ({BRONZE_SQL}) b", "FROM (SELECT DISTINCT file_path AS source_file_path FROM sheet_rows) b")}) p
"""

_CHECKED_SQL = f"""(SELECT p.*, c.course_id IS NOT NULL AS known_course, t.year IS NOT NULL AS known_period
  FROM ({PERIOD_SQL}) p
  LEFT JOIN (SELECT DISTINCT course_id FROM course_catalog) c ON p.Course_ID = c.course_id
  LEFT JOIN (SELECT DISTINCT year, term FROM academic_terms) t
    ON p.year_extracted = t.year AND p.term_extracted = t.term)"""

_RULES_SQL = {
    "complete": "NOT (" + " OR ".join(f"{c} IS NULL" for c in layout.DATA_COLUMNS + ["year_extracted"]) + ")",
    "counts_non_negative": " AND ".join(f"coalesce({_count_sql(c)} >= 0, true)" for c in layout.COUNT_COLUMNS),
    "counts_parse": " AND ".join(f"({c} IS NULL OR {_count_sql(c)} IS NOT NULL)" for c in layout.COUNT_COLUMNS),
    "known_course": "known_course",
    "known_period": "known_period",
}

_FAILED_SQL = "list_filter([" + ", ".join(
    f"CASE WHEN NOT coalesce({_RULES_SQL[n]}, false) THEN '{n}' END" for n in sorted(_RULES_SQL)
) + "], lambda x: x IS NOT NULL)"

_SILVER_SELECT = (
    ", ".join(f"coalesce({c}, 'Unknown') AS {c}" for c in layout.TEXT_COLUMNS) + ", "
    + ", ".join(f"coalesce({_count_sql(c)}, 0) AS {c}" for c in layout.COUNT_COLUMNS)
    + ", coalesce(year_extracted, 0) AS year, term_extracted AS term, "
    + "(" + " OR ".join(f"{c} IS NULL" for c in layout.DATA_COLUMNS + ["year_extracted"]) + ") AS has_expectation_violation"
)

EXPECT_FLAG_SQL = f"SELECT {_SILVER_SELECT}, {_FAILED_SQL} AS failed_rules FROM {_CHECKED_SQL} k"

EXPECT_DROP_SQL = f"SELECT {_SILVER_SELECT} FROM {_CHECKED_SQL} k WHERE len({_FAILED_SQL}) = 0"

QUARANTINED_ROWS_SQL = f"""SELECT {_SILVER_SELECT}, source_file_path, {_FAILED_SQL} AS failed_rules
FROM {_CHECKED_SQL} k WHERE len({_FAILED_SQL}) > 0"""

EXPECTATION_METRICS_SQL = " UNION ALL ".join(
    f"SELECT '{n}' AS rule, count(*) FILTER (WHERE coalesce({r}, false)) AS passed, "
    f"count(*) FILTER (WHERE NOT coalesce({r}, false)) AS failed FROM {_CHECKED_SQL} k"
    for n, r in sorted(_RULES_SQL.items())
)

_CELLS_SQL = f"""(UNPIVOT (SELECT source_file_path, Course_ID, Course_Section_Code, {', '.join(layout.COUNT_COLUMNS)}
                  FROM ({BRONZE_SQL}) b)
  ON {', '.join(layout.COUNT_COLUMNS)} INTO NAME column_name VALUE cell)"""

RANGE_CHECK_SQL = f"""
SELECT source_file_path, Course_ID, Course_Section_Code, column_name, cell, {_count_sql('cell')} AS value
FROM {_CELLS_SQL} u WHERE {_count_sql('cell')} < 0"""

MALFORMED_COUNTS_SQL = f"""
SELECT source_file_path, Course_ID, Course_Section_Code, column_name, cell
FROM {_CELLS_SQL} u WHERE cell IS NOT NULL AND {_count_sql('cell')} IS NULL"""

STRICT_SILVER_SQL = f"""
SELECT bad = 0 AS passed, n AS checked_rows, bad AS malformed_cells, CASE WHEN bad = 0 THEN n ELSE 0 END AS published_rows
FROM (SELECT (SELECT count(*) FROM ({BRONZE_SQL}) b) AS n, (SELECT count(*) FROM ({MALFORMED_COUNTS_SQL}) m) AS bad) x"""

REPORT_GAPS_SQL = f"""
WITH f AS (SELECT DISTINCT source_file_path, split_part(source_file_path, '/', -3) AS campus, year_extracted AS year, term_extracted AS term
           FROM ({PERIOD_SQL}) p WHERE source_file_path LIKE '%/%/%'),
t AS (SELECT y.year, s.term, y.year * 2 + s.k AS slot FROM range(2014, 2027) y(year), (VALUES ('Spring', 0), ('Fall', 1)) s(term, k)),
r AS (SELECT DISTINCT campus, slot FROM f JOIN t USING (year, term)),
c AS (SELECT campus, min(slot) AS first, (SELECT max(slot) FROM r) AS last FROM r GROUP BY 1),
u AS (SELECT campus, count(*) FILTER (WHERE year IS NULL OR term = 'Unknown' OR term IS NULL) AS undated FROM f GROUP BY 1)
SELECT campus, CAST(t.year AS INT) AS year, t.term, undated FROM c JOIN u USING (campus) JOIN t ON t.slot BETWEEN first AND last
WHERE NOT EXISTS (SELECT 1 FROM r WHERE r.campus = c.campus AND r.slot = t.slot)"""

REFERENCE_CHECK_SQL = f"""
SELECT source_file_path, Course_ID, coalesce(year_extracted, 0) AS year, term_extracted AS term,
       NOT known_course AS unknown_course, NOT known_period AS unknown_period
FROM {_CHECKED_SQL} k WHERE NOT known_course OR NOT known_period"""

HEADER_MISMATCH_FILES_SQL = f"""
WITH v AS (SELECT DISTINCT file_path, landed_at FROM sheet_rows),
h AS (SELECT file_path, landed_at, arg_min(struct_pack({', '.join(f'c{i} := _c{i}' for i in range(14))}), row_number) AS h
      FROM sheet_rows WHERE _c0 = 'Course ID' GROUP BY ALL),
m AS (SELECT v.file_path, v.landed_at,
        CASE WHEN h.h IS NOT NULL THEN list_filter([{', '.join(f"CASE WHEN coalesce(lower(trim(h.h.c{i})) <> '{n.lower()}', true) THEN {i} END" for i, n in enumerate(layout.EXPECTED_HEADER))}], lambda x: x IS NOT NULL) END AS mismatched
      FROM v LEFT JOIN h USING (file_path, landed_at))
SELECT * FROM m WHERE mismatched IS NULL OR len(mismatched) > 0"""

FOOTER_RECONCILIATION_SQL = f"""
WITH v AS (SELECT DISTINCT file_path, landed_at FROM sheet_rows),
d AS (SELECT source_file_path AS file_path, landed_at, count(*) AS data_rows,
             CAST(sum(coalesce({_count_sql('Total')}, 0)) AS BIGINT) AS summed_total
      FROM ({BRONZE_SQL}) b GROUP BY ALL),
r AS (SELECT file_path, landed_at, arg_min(CAST(regexp_extract(_c1, '^Rows 1 - ([0-9]+) \\(All Rows\\)$', 1) AS BIGINT), row_number) AS stated_rows
      FROM sheet_rows WHERE regexp_matches(_c1, '^Rows 1 - ([0-9]+) \\(All Rows\\)$') GROUP BY ALL),
g AS (SELECT file_path, landed_at, arg_min(CAST({_count_sql('_c13')} AS BIGINT), row_number) AS stated_total
      FROM sheet_rows WHERE starts_with(_c0, 'Grand Total') GROUP BY ALL)
SELECT v.file_path, v.landed_at, coalesce(d.data_rows, 0) AS data_rows, r.stated_rows, g.stated_total,
       coalesce(d.summed_total, 0) AS summed_total,
       CASE WHEN r.stated_rows IS NOT NULL AND g.stated_total IS NOT NULL
            THEN r.stated_rows = coalesce(d.data_rows, 0) AND g.stated_total = coalesce(d.summed_total, 0) END AS matches
FROM v LEFT JOIN d USING (file_path, landed_at) LEFT JOIN r USING (file_path, landed_at)
     LEFT JOIN g USING (file_path, landed_at)"""

LATE_REPORTS_SQL = f"""
WITH p AS ({PERIOD_SQL.replace(f"FROM ({BRONZE_SQL}) b", "FROM (SELECT DISTINCT file_path AS source_file_path, landed_at FROM sheet_rows) b")})
SELECT source_file_path AS file_path, landed_at, year_extracted AS year, term_extracted AS term, t.ends_on,
       CAST(date_diff('day', t.ends_on, CAST(timezone('UTC', landed_at) AS DATE)) AS INTEGER) AS days_late
FROM p JOIN academic_terms t ON p.year_extracted = t.year AND p.term_extracted = t.term
WHERE date_diff('day', t.ends_on, CAST(timezone('UTC', landed_at) AS DATE)) > 30"""

CATALOG_DRIFT_SQL = f"""
SELECT c.course_id, count(*) AS rows,
       count(*) FILTER (WHERE s.Course_Title IS DISTINCT FROM c.course_title) AS title_mismatch,
       count(*) FILTER (WHERE s.Course_Department IS DISTINCT FROM d.dept_name) AS department_mismatch
FROM ({SILVER_SQL}) s JOIN course_catalog c ON s.Course_ID = c.course_id
LEFT JOIN departments d ON c.dept_id = d.dept_id
GROUP BY c.course_id"""

AUDIT_BY_FILE_SQL = f"""
SELECT source_file_path, count(*) AS rows,
       count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in layout.DATA_COLUMNS + ['year_extracted'])}) AS flagged,
       count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in layout.COUNT_COLUMNS)}) AS null_counts,
       count(*) FILTER (WHERE {' OR '.join(f'{c} IS NULL' for c in layout.TEXT_COLUMNS)}) AS null_text,
       count(*) FILTER (WHERE year_extracted IS NULL) AS no_year
FROM ({PERIOD_SQL}) p GROUP BY source_file_path"""

COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS column_name, count({c}) AS non_null, count(*) - count({c}) AS nulls, "
    f"count(DISTINCT {c}) AS distinct, CAST(min(length({c})) AS INTEGER) AS min_length, "
    f"CAST(max(length({c})) AS INTEGER) AS max_length FROM ({BRONZE_SQL}) b"
    for c in layout.BRONZE_COLUMNS
)

INFERRED_COLUMN_TYPES_SQL = " UNION ALL ".join(
    f"""SELECT '{raw}' AS column_name, '{c}' AS bronze_name,
  CASE WHEN count({c}) = 0 THEN 'string'
       WHEN bool_and({c} IS NULL OR (regexp_matches({c}, '{INT_TEXT}') AND try_cast(trim({c}) AS INTEGER) IS NOT NULL)) THEN 'int'
       WHEN bool_and({c} IS NULL OR (regexp_matches({c}, '{INT_TEXT}') AND try_cast(trim({c}) AS BIGINT) IS NOT NULL)) THEN 'bigint'
       WHEN bool_and({c} IS NULL OR (regexp_matches({c}, '{DOUBLE_TEXT}') AND coalesce(
              CAST(try_cast(trim({c}) AS DOUBLE) AS DECIMAL(38, 12)) = try_cast(trim({c}) AS DECIMAL(38, 12)), false))) THEN 'double'
       ELSE 'string' END AS inferred_type, count({c}) AS non_null FROM ({BRONZE_SQL}) b"""
    for raw, c in zip(layout.RAW_COLUMNS, layout.DATA_COLUMNS)
)


REJECTED_ROWS_SQL = naive_utc(REJECTED_ROWS_SQL, ["landed_at"])
HEADER_MISMATCH_FILES_SQL = naive_utc(HEADER_MISMATCH_FILES_SQL, ["landed_at"])
FOOTER_RECONCILIATION_SQL = naive_utc(FOOTER_RECONCILIATION_SQL, ["landed_at"])
LATE_REPORTS_SQL = naive_utc(LATE_REPORTS_SQL, ["landed_at"])
