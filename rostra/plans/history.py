"""Report history: duplicate landings, corrected versions and what changed, rows
repeated inside a report, and the current record of each course."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rostra import layout
from rostra.functions.counts import parse_count
from rostra.functions.keys import course_id_key
from rostra.operators import aggregates as agg
from rostra.operators import versions as ver
from rostra.operators.cleaning import to_bronze
from rostra.operators.enrich import to_silver, with_period
from rostra.operators.overlap import containing_pairs, row_digest
from rostra.plans.enrollment import BRONZE_SQL, SILVER_SQL, _count_sql, naive_utc
from rostra.sources import tables
from rostra.storage import publish


def bronze_with_version(sheet: DataFrame) -> DataFrame:
    return to_bronze(sheet, keep=["landed_at", "row_number"])


def duplicate_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report versions landed more than once with identical data rows."""
    b = bronze_with_version(tables.sheet_rows(spark, data_dir)).withColumnRenamed("source_file_path", "file_path")
    fp = ver.content_fingerprints(b, ver.VERSION)
    groups = ver.duplicate_groups(fp).where(F.col("copies") >= 2)
    return groups.select("file_path", "landed_at", "first_path", "copies", "data_rows")


def near_duplicate_reports(spark: SparkSession, data_dir: str, min_share: float = 0.8) -> DataFrame:
    """Pairs of report versions that share at least ``min_share`` of the smaller one's data
    rows, without being exact copies.

    Exact copies are compared as one, and stand for themselves again in the result."""
    b = bronze_with_version(tables.sheet_rows(spark, data_dir)).withColumnRenamed("source_file_path", "file_path")
    groups = ver.duplicate_groups(ver.content_fingerprints(b, ver.VERSION))
    first = F.struct(F.col("_first_landed").alias("landed_at"), F.col("first_path").alias("file_path"))
    members, _ = publish(groups.select(*ver.VERSION, "data_rows", first.alias("content")), spark, "report-contents")
    # Rows carry a number for their report, which is far shorter than its path.
    number = F.xxhash64(*ver.VERSION)
    firsts = members.where((F.col("content.file_path") == F.col("file_path")) & (F.col("content.landed_at") == F.col("landed_at")))
    sizes = firsts.select(number.alias("collection"), F.col("data_rows").alias("size"))
    rows = b.select(number.alias("collection"), row_digest(layout.DATA_COLUMNS).alias("row")).groupBy("collection", "row").agg(F.count("*").alias("n"))
    counts, _ = publish(rows.join(F.broadcast(sizes), "collection"), spark, "report-rows")
    landing = F.struct("landed_at", "file_path", "data_rows")
    copies = lambda content, name: members.select(F.xxhash64("content.file_path", "content.landed_at").alias(content), landing.alias(name))
    pairs = containing_pairs(counts, min_share).join(copies("a", "x"), "a").join(copies("b", "y"), "b")
    pairs = pairs.select(F.least("x", "y").alias("first"), F.greatest("x", "y").alias("second"), "shared_rows")
    return pairs.select(F.col("first.file_path").alias("first_path"), F.col("first.landed_at").alias("first_landed_at"),
                        F.col("second.file_path").alias("second_path"), F.col("second.landed_at").alias("second_landed_at"),
                        F.col("first.data_rows").alias("first_rows"), F.col("second.data_rows").alias("second_rows"), "shared_rows",
                        (F.col("shared_rows") / F.least("first.data_rows", "second.data_rows")).alias("share"))


def repeated_section_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Data rows occurring more than once within one report version.

    Only a hash of each row and its version is shuffled to find them; the few rows whose
    hash repeats are then compared in full."""
    b = bronze_with_version(tables.sheet_rows(spark, data_dir)).withColumnRenamed("source_file_path", "file_path")
    b = b.where("file_path is not null and landed_at is not null").withColumn("_hash", ver.row_hash([*ver.VERSION, *layout.DATA_COLUMNS], "a"))
    # Half the hash is enough to pick rows by, and keeps the table of repeated ones small.
    half = F.hash("_hash").alias("_half")
    repeated, _ = publish(b.groupBy("_hash").agg(F.count("*").alias("n")).where("n > 1").select(half).distinct(), spark, "repeated-hashes")
    rows = b.withColumn("_half", half).join(repeated, "_half", "left_semi")
    return rows.groupBy(*ver.VERSION, *layout.DATA_COLUMNS).agg(F.count(F.lit(1)).alias("occurrences")).where(F.col("occurrences") >= 2)


def restated_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Enrollments per year without double counting and lost totals, and what each cause
    takes off or adds to the ``reported`` figure.

    Causes are judged in this order, each row once: its version was ``superseded``, its
    report ``landed_twice``, it is ``repeated`` within the report, its Total is ``missing``
    and the six categories give it."""
    b = with_period(bronze_with_version(tables.sheet_rows(spark, data_dir))).withColumnRenamed("source_file_path", "file_path")
    b = agg.in_years(b.withColumn("year", F.col("year_extracted"))).where("file_path is not null")
    six = [parse_count(c).cast("long") for c in layout.CATEGORY_COLUMNS]
    usable = F.coalesce(parse_count("Total"), F.lit(0)).cast("long")
    lost = F.when(parse_count("Total").isNull(), F.coalesce(sum(six[1:], six[0]), F.lit(0))).otherwise(F.lit(0)).cast("long")
    old, twice = uncounted_versions(tables.sheet_rows(spark, data_dir))
    causes = old.withColumn("cause", F.lit("superseded")).union(twice.withColumn("cause", F.lit("landed_twice")))
    known = b.join(causes, ver.VERSION, "left").withColumn("landed", F.unix_micros("landed_at").cast("string"))
    # Only rows of versions that count are told apart; the others are summed where they are read.
    row = F.when(F.col("cause").isNull() & F.col("landed").isNotNull(), row_digest(["file_path", "landed", *layout.DATA_COLUMNS]))
    rows = known.select("year", "cause", row.alias("row"), usable.alias("total"), lost.alias("lost"))
    # Equal rows have equal totals.
    different = rows.groupBy("year", "cause", "row").agg(F.sum("total").alias("reported"), F.first("total").alias("total"), F.first("lost").alias("lost"))
    part = lambda value, when, name: F.sum(F.when(when, value).otherwise(F.lit(0))).alias(name)
    counts = F.col("row").isNotNull()
    years = different.groupBy("year").agg(
        F.sum("reported").alias("reported"), *(part(F.col("reported"), F.col("cause") == c, c) for c in ("superseded", "landed_twice")),
        part(F.col("reported") - F.col("total"), counts, "repeated"), part(F.col("lost"), counts, "missing"))
    return years.withColumn("restated", F.expr("reported - superseded - landed_twice - repeated + missing"))


def latest_report_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze over the latest version of every file path: a corrected report
    replaces all rows of the version it overwrote."""
    return to_bronze(ver.latest_versions(tables.sheet_rows(spark, data_dir)))


def uncounted_versions(sheet: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Versions whose rows do not count: those superseded by a later one of their path and,
    of reports that still stand under several paths, all but the earliest landing."""
    old = ver.superseded_versions(sheet)
    b = bronze_with_version(ver.without_versions(sheet, old)).withColumnRenamed("source_file_path", "file_path")
    groups = ver.duplicate_groups(ver.content_fingerprints(b, ver.VERSION))
    again = groups.where((F.col("file_path") != F.col("first_path")) | (F.col("landed_at") != F.col("_first_landed")))
    return old, publish(again.select(*ver.VERSION), sheet.sparkSession, "repeated-landings")[0]


def deduplicated_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows counted once per report, with the ``landed_at`` of their version."""
    sheet = tables.sheet_rows(spark, data_dir)
    for versions in uncounted_versions(sheet):
        sheet = ver.without_versions(sheet, versions)
    return bronze_with_version(sheet)


def deduplicated_enrollment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Silver rows counted once per report: the latest correction of each path,
    and of reports landed under several paths only the earliest landing."""
    silver = to_silver(deduplicated_bronze(spark, data_dir), keep=["source_file_path"])
    out = silver.select("source_file_path", *[c for c in silver.columns if c != "source_file_path"])
    return publish(out, spark, "deduplicated_enrollment")[0]


def report_version_diffs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Row-by-row changes of each corrected report against the version it
    overwrote; a row missing on one side counts as all-NULL there."""
    sheet = tables.sheet_rows(spark, data_dir)
    versions = sheet.select(*ver.VERSION).distinct()
    w = Window.partitionBy("file_path").orderBy("landed_at")
    pairs = versions.withColumn("old_landed_at", F.lag("landed_at").over(w)).where(
        F.col("old_landed_at").isNotNull()
    ).withColumnRenamed("landed_at", "new_landed_at")
    # Once stored, the few corrected versions are known to be few, and only their rows are shuffled.
    pairs, _ = publish(pairs.withColumnRenamed("file_path", "_path"), spark, "corrected-versions")

    def side(landed_col: str, prefix: str) -> DataFrame:
        j = sheet.join(pairs, (sheet["file_path"] == pairs["_path"]) & (sheet["landed_at"] == pairs[landed_col]))
        return j.select(
            F.col("_path").alias("file_path"), "old_landed_at", "new_landed_at", "row_number",
            *[F.col(c).alias(f"{prefix}{i}") for i, c in enumerate(layout.RAW_COLUMNS)],
        )

    new = side("new_landed_at", "n")
    old = side("old_landed_at", "o")
    both = new.join(old, ["file_path", "old_landed_at", "new_landed_at", "row_number"], "full_outer")
    diff = both.withColumn("changed", ver.changed_positions("o", "n"))
    return diff.where(F.size("changed") > 0).select(
        "file_path", "old_landed_at", "new_landed_at", "row_number", "changed"
    )


def course_records(bronze_rows: DataFrame) -> DataFrame:
    """Current record per course from bronze rows carrying ``landed_at`` and
    ``row_number``: fields of the latest row (greatest landed_at, row_number,
    file path), first and last sighting.

    Only times are aggregated over all rows, which needs no sorting; text is compared among
    the rows that landed last for their course."""
    df = bronze_rows.withColumn("course_id", course_id_key("Course_ID"))
    order = F.struct("landed_at", "row_number", "source_file_path")
    fields = F.struct(*[F.coalesce(F.col(c), F.lit("Unknown")).alias(c)
                        for c in ["Course_Title", "Course_Name", "Course_Department"]])
    seen = df.groupBy(F.col("course_id").alias("_id")).agg(F.min("landed_at").alias("first_seen"), F.max("landed_at").alias("last_seen"))
    # Once stored, courses are known to be few, and rows meet them without a shuffle.
    seen, _ = publish(seen, df.sparkSession, "course-sightings")
    last = df.join(seen, (F.col("course_id") == F.col("_id")) & F.col("landed_at").eqNullSafe(F.col("last_seen")))
    return merged_records(last.select("course_id", fields.alias("_rec"), order.alias("_order"), "first_seen", "last_seen"))


def merged_records(records: DataFrame, *more: Column) -> DataFrame:
    """One record per course out of several, such as those of separate batches."""
    return records.groupBy("course_id").agg(
        F.max_by("_rec", "_order").alias("_rec"),
        F.max("_order").alias("_order"),
        F.min("first_seen").alias("first_seen"),
        F.max("last_seen").alias("last_seen"),
        *more,
    )


def course_dimension(spark: SparkSession, data_dir: str) -> DataFrame:
    """One current record per course, as the reports last described it."""
    recs = course_records(bronze_with_version(tables.sheet_rows(spark, data_dir)))
    return recs.select("course_id", "_rec.*", "first_seen", "last_seen")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results.

_DATA = ", ".join(layout.DATA_COLUMNS)
_CONTENT_SQL = f"""(SELECT source_file_path AS file_path, landed_at, count(*) AS data_rows,
         list(struct_pack({', '.join(f'{c} := {c}' for c in layout.DATA_COLUMNS)})
              ORDER BY {', '.join(f'{c} NULLS FIRST' for c in layout.DATA_COLUMNS)}) AS content
  FROM ({{src}}) b GROUP BY ALL)"""

DUPLICATE_REPORTS_SQL = f"""
WITH c AS {_CONTENT_SQL.format(src=BRONZE_SQL)}
SELECT file_path, landed_at,
       arg_min(file_path, (landed_at, file_path)) OVER (PARTITION BY content) AS first_path,
       count(*) OVER (PARTITION BY content) AS copies, data_rows
FROM c QUALIFY count(*) OVER (PARTITION BY content) >= 2"""

NEAR_DUPLICATE_REPORTS_SQL = f"""
WITH c AS (SELECT source_file_path AS p, landed_at AS l, {_DATA}, count(*) AS n FROM ({BRONZE_SQL}) b GROUP BY ALL),
r AS (SELECT *, sum(n) OVER (PARTITION BY p, l) AS size FROM c),
s AS (SELECT x.p AS first_path, x.l AS first_landed_at, y.p AS second_path, y.l AS second_landed_at, CAST(any_value(x.size) AS BIGINT) AS first_rows,
             CAST(any_value(y.size) AS BIGINT) AS second_rows, CAST(sum(least(x.n, y.n)) AS BIGINT) AS shared_rows
      FROM r x JOIN r y ON (x.l, x.p) < (y.l, y.p) AND {' AND '.join(f'x.{c} IS NOT DISTINCT FROM y.{c}' for c in layout.DATA_COLUMNS)}
      GROUP BY ALL)
SELECT *, shared_rows / least(first_rows, second_rows) AS share FROM s
WHERE share >= 0.8 AND NOT (shared_rows = first_rows AND shared_rows = second_rows)"""

REPEATED_SECTION_ROWS_SQL = f"""
SELECT source_file_path AS file_path, landed_at, {_DATA}, count(*) AS occurrences
FROM ({BRONZE_SQL}) b GROUP BY ALL HAVING count(*) >= 2"""

_LATEST_SHEET_SQL = """(SELECT s.* FROM sheet_rows s
  JOIN (SELECT file_path, max(landed_at) AS landed_at FROM sheet_rows GROUP BY 1) v USING (file_path, landed_at))"""

LATEST_REPORT_VERSIONS_SQL = f"""
SELECT {', '.join(layout.BRONZE_COLUMNS)} FROM ({BRONZE_SQL.replace('FROM sheet_rows', 'FROM ' + _LATEST_SHEET_SQL + ' ls')}) b"""

_LATEST_SILVER = SILVER_SQL.replace("FROM sheet_rows", "FROM " + _LATEST_SHEET_SQL + " ls")
_LATEST_BRONZE = BRONZE_SQL.replace("FROM sheet_rows", "FROM " + _LATEST_SHEET_SQL + " ls")

DEDUPLICATED_ENROLLMENT_SQL = f"""
WITH c AS {_CONTENT_SQL.format(src=_LATEST_BRONZE)},
k AS (SELECT file_path, landed_at FROM c
      QUALIFY row_number() OVER (PARTITION BY content ORDER BY landed_at, file_path) = 1)
SELECT source_file_path, {_DATA}, year, term, has_expectation_violation
FROM ({_LATEST_SILVER}) s JOIN k ON s.source_file_path = k.file_path AND s.landed_at = k.landed_at"""

_SIX = " + ".join(f"CAST({_count_sql('b.' + c)} AS BIGINT)" for c in layout.CATEGORY_COLUMNS)
RESTATED_TOTALS_SQL = f"""
WITH c AS {_CONTENT_SQL.format(src=_LATEST_BRONZE)},
k AS (SELECT file_path, landed_at FROM c QUALIFY row_number() OVER (PARTITION BY content ORDER BY landed_at, file_path) = 1),
s AS (SELECT s.year, s.Total AS total, {_SIX} AS six, {_count_sql('b.Total')} IS NULL AS lost,
             s.landed_at < (SELECT max(landed_at) FROM sheet_rows x WHERE x.file_path = s.source_file_path) AS old, k.file_path IS NULL AS twice,
             row_number() OVER (PARTITION BY b.source_file_path, b.landed_at, {', '.join('b.' + c for c in layout.DATA_COLUMNS)}) > 1 AS again
      FROM ({SILVER_SQL}) s JOIN ({BRONZE_SQL}) b USING (source_file_path, landed_at, row_number)
      LEFT JOIN k ON k.file_path = source_file_path AND k.landed_at = s.landed_at WHERE year BETWEEN 2014 AND 2026)
SELECT year, * REPLACE (CAST(reported AS BIGINT) AS reported), CAST(reported - superseded - landed_twice - repeated + missing AS BIGINT) AS restated FROM (
SELECT year, sum(total) AS reported, CAST(coalesce(sum(total) FILTER (WHERE old), 0) AS BIGINT) AS superseded,
       CAST(coalesce(sum(total) FILTER (WHERE NOT old AND twice), 0) AS BIGINT) AS landed_twice,
       CAST(coalesce(sum(total) FILTER (WHERE NOT old AND NOT twice AND again), 0) AS BIGINT) AS repeated,
       CAST(coalesce(sum(six) FILTER (WHERE NOT old AND NOT twice AND NOT again AND lost), 0) AS BIGINT) AS missing
FROM s GROUP BY year) t"""

REPORT_VERSION_DIFFS_SQL = f"""
WITH v AS (SELECT DISTINCT file_path, landed_at FROM sheet_rows),
p AS (SELECT file_path, landed_at AS new_landed_at,
             lag(landed_at) OVER (PARTITION BY file_path ORDER BY landed_at) AS old_landed_at FROM v),
pp AS (SELECT * FROM p WHERE old_landed_at IS NOT NULL),
n AS (SELECT pp.file_path, old_landed_at, new_landed_at, row_number, {', '.join(f'_c{i} AS n{i}' for i in range(14))}
      FROM sheet_rows s JOIN pp ON s.file_path = pp.file_path AND s.landed_at = pp.new_landed_at),
o AS (SELECT pp.file_path, old_landed_at, new_landed_at, row_number, {', '.join(f'_c{i} AS o{i}' for i in range(14))}
      FROM sheet_rows s JOIN pp ON s.file_path = pp.file_path AND s.landed_at = pp.old_landed_at),
j AS (SELECT * FROM n FULL OUTER JOIN o USING (file_path, old_landed_at, new_landed_at, row_number)),
d AS (SELECT file_path, old_landed_at, new_landed_at, row_number,
             list_filter([{', '.join(f'CASE WHEN o{i} IS DISTINCT FROM n{i} THEN {i} END' for i in range(14))}], lambda x: x IS NOT NULL) AS changed
      FROM j)
SELECT * FROM d WHERE len(changed) > 0"""

COURSE_DIMENSION_SQL = f"""
WITH b AS (SELECT *, CASE WHEN regexp_matches(trim(Course_ID), '^[0-9]+$') AND length(trim(Course_ID)) < 6
                          THEN lpad(trim(Course_ID), 6, '0') ELSE trim(Course_ID) END AS cid FROM ({BRONZE_SQL}) x)
SELECT cid AS course_id,
       arg_max(coalesce(Course_Title, 'Unknown'), (landed_at, row_number, source_file_path)) AS Course_Title,
       arg_max(coalesce(Course_Name, 'Unknown'), (landed_at, row_number, source_file_path)) AS Course_Name,
       arg_max(coalesce(Course_Department, 'Unknown'), (landed_at, row_number, source_file_path)) AS Course_Department,
       min(landed_at) AS first_seen, max(landed_at) AS last_seen
FROM b GROUP BY cid"""


DUPLICATE_REPORTS_SQL = naive_utc(DUPLICATE_REPORTS_SQL, ["landed_at"])
NEAR_DUPLICATE_REPORTS_SQL = naive_utc(NEAR_DUPLICATE_REPORTS_SQL, ["first_landed_at", "second_landed_at"])
REPEATED_SECTION_ROWS_SQL = naive_utc(REPEATED_SECTION_ROWS_SQL, ["landed_at"])
REPORT_VERSION_DIFFS_SQL = naive_utc(REPORT_VERSION_DIFFS_SQL, ["old_landed_at", "new_landed_at"])
COURSE_DIMENSION_SQL = naive_utc(COURSE_DIMENSION_SQL, ["first_seen", "last_seen"])
