"""Reports held against the registrar's tables: courses, departments, terms and offerings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rostra import layout
from rostra.functions.keys import course_id_key, name_key
from rostra.functions.periods import last_segment, period_of_path
from rostra.operators.edits import nearest_names
from rostra.operators.enrich import to_silver, with_period
from rostra.operators.matching import follow_links, last_of_chain
from rostra.operators.reference import department_names
from rostra.operators.versions import VERSION
from rostra.plans.enrollment import BRONZE_SQL, SILVER_SQL, bronze, silver
from rostra.plans.history import _CONTENT_SQL, _LATEST_BRONZE, DEDUPLICATED_ENROLLMENT_SQL, deduplicated_bronze
from rostra.sources import tables
from rostra.storage import publish


def catalog_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    return tables.read(spark, data_dir, "course_catalog").select("course_id").distinct()


def unknown_course_match(spark: SparkSession, data_dir: str, max_edits: int = 2) -> DataFrame:
    """For every reported course that the catalog does not know by its ID, the catalog
    course whose name is the same or differs in at most ``max_edits`` characters."""
    named = bronze(spark, data_dir).where("Course_Name is not null")
    reported = named.groupBy("Course_ID", "Course_Name").agg(F.count("*").alias("n"))
    unknown = (reported.groupBy(course_id_key("Course_ID").alias("course_id"), name_key("Course_Name").alias("course_name")).agg(F.sum("n").alias("sections"))
               .join(catalog_ids(spark, data_dir), "course_id", "left_anti"))
    known = tables.read(spark, data_dir, "course_catalog").select(name_key("course_name").alias("name"), F.col("course_id").alias("id"))
    found = nearest_names(unknown.select(F.col("course_name").alias("name")), known, max_edits)
    return (unknown.join(found, F.col("course_name") == F.col("name"), "left")
            .select("course_id", "course_name", "sections", F.col("id").alias("suggested_id"), "edits"))


def moved_columns(sheet: DataFrame) -> DataFrame:
    """Report versions whose header holds the expected names in another order, with
    ``places``: where each expected column stands.  Only header rows are grouped."""
    expected = [name.lower() for name in layout.EXPECTED_HEADER]
    names = F.array(*(F.lower(F.trim(c)) for c in layout.RAW_COLUMNS))
    header = sheet.where(F.col("_c0") == layout.HEADER_MARKER).groupBy(*VERSION).agg(F.min_by(names, "row_number").alias("names"))
    wanted = F.array(*map(F.lit, expected))
    moved = header.where((F.array_sort("names") == F.array_sort(wanted)) & (F.col("names") != wanted))
    return moved.select(*VERSION, F.transform(wanted, lambda n: (F.array_position("names", n) - 1).cast("int")).alias("places"))


def cell_of(position: int) -> Column:
    """The cell of an expected column, wherever ``places`` says it stands."""
    own = F.col(layout.DATA_COLUMNS[position])
    return F.when(F.col("places").isNull(), own).otherwise(F.get(F.array(*layout.DATA_COLUMNS), F.col("places")[position]))


def righted_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze rows counted once per report, with columns that a report holds in another
    order put right by its header."""
    moved = moved_columns(tables.sheet_rows(spark, data_dir)).withColumnRenamed("file_path", "source_file_path")
    # Once stored, the few such reports are known to be few, and rows meet them without a shuffle.
    moved, _ = publish(moved, spark, "moved-columns")
    rows = deduplicated_bronze(spark, data_dir).join(moved, ["source_file_path", "landed_at"], "left")
    return rows.select("source_file_path", *(cell_of(i).alias(c) for i, c in enumerate(layout.DATA_COLUMNS)))


def section_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """One fact row per reported section, counted once per report, with keys into the
    course catalog, the departments and the academic terms; a key is NULL where the
    registrar knows no such thing."""
    rows = righted_rows(spark, data_dir)
    typed = to_silver(rows, keep=["source_file_path"]).withColumns({"_id": course_id_key("Course_ID"), "_dept_key": name_key("Course_Department")})
    terms = tables.read(spark, data_dir, "academic_terms").groupBy("year", "term").agg(F.min("term_code").alias("term_code"))
    known = catalog_ids(spark, data_dir).withColumnRenamed("course_id", "known_id")
    facts = (typed.join(known, F.col("_id") == F.col("known_id"), "left")
             .join(department_names(tables.read(spark, data_dir, "departments")), "_dept_key", "left").join(terms, ["year", "term"], "left"))
    out = facts.select("source_file_path", F.col("known_id").alias("course_id"), F.col("_dept_id").alias("dept_id"), "term_code", F.col("Course_Section_Code").alias("section"),
                       F.col("Instructor_Full_Name").alias("instructor"), *layout.COUNT_COLUMNS)
    return publish(out, spark, "section_facts")[0]


def offering_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Courses reported in a term they were not offered in, and offered courses that no
    report shows, over the terms for which there are reports."""
    terms = tables.read(spark, data_dir, "academic_terms").select("term_code", "year", "term")
    periods = terms.select("year", "term").distinct()
    raw = to_silver(deduplicated_bronze(spark, data_dir)).groupBy("Course_ID", "year", "term").agg(F.count("*").alias("n"))
    reported = (raw.join(periods, ["year", "term"], "left_semi")
                .groupBy(course_id_key("Course_ID").alias("course_id"), "year", "term").agg(F.sum("n").alias("sections")))
    offered = (tables.read(spark, data_dir, "course_offerings").join(terms, "term_code")
               .select(course_id_key("course_id").alias("course_id"), "year", "term").distinct()
               .join(reported.select("year", "term").distinct(), ["year", "term"], "left_semi").withColumn("offered", F.lit(True)))
    differ = reported.join(offered, ["course_id", "year", "term"], "full_outer").where("sections is null or offered is null")
    known = catalog_ids(spark, data_dir).withColumn("in_catalog", F.lit(True))
    no = lambda c, value: F.coalesce(c, F.lit(value)).alias(c)
    return differ.join(known, "course_id", "left").select("course_id", "year", "term", no("offered", False), no("sections", 0), no("in_catalog", False))


def course_successions(spark: SparkSession, data_dir: str) -> DataFrame:
    """The course that continued each discontinued one under a new ID, recognised by its name
    and department, and the course that the chain of successors has led to."""
    seen = (with_period(bronze(spark, data_dir)).where("year_extracted > 0")
            .groupBy("Course_ID", "Course_Name", "Course_Department").agg(F.min("year_extracted").alias("first_year"), F.max("year_extracted").alias("last_year"))
            .withColumnRenamed("Course_ID", "reported_id").withColumn("thing", course_id_key("reported_id")))
    seen, _ = publish(seen.withColumn("_dept_key", name_key("Course_Department")), spark, "course-years")
    courses = seen.groupBy("thing").agg(F.min("first_year").alias("first_year"), F.max("last_year").alias("last_year"))
    departments = department_names(tables.read(spark, data_dir, "departments")).select("_dept_key")
    label = F.when(F.col("Course_Name").isNotNull(), F.struct(name_key("Course_Name").alias("name"), "_dept_key")).alias("label")
    links = last_of_chain(follow_links(courses, seen.join(departments, "_dept_key").select("thing", label).distinct()))
    return links.select(F.col("thing").alias("course_id"), F.col("successor").alias("successor_id"), "gap_years", F.col("current").alias("current_id"))


def date_in_name(path: Column | str) -> Column:
    """The date beside the text that gives a report's year: four digits after ``_2024``, or
    the first two numbers of ``3.19.24``; NULL if there is none or no such day."""
    name = last_segment(path)
    year = period_of_path(path)[1].cast("string")
    four = F.regexp_extract(name, layout.FOUR_DIGIT_YEAR_PATTERN + "([0-9]{4})?", 2)
    two = [F.lpad(F.regexp_extract(name, r"(\d{1,2})\.(\d{1,2})\.\d{2}", k), 2, "0") for k in (1, 2)]
    in_full = name.rlike(layout.FOUR_DIGIT_YEAR_PATTERN)
    month, day = (F.when(in_full, F.substring(four, 1 + 2 * k, 2)).otherwise(two[k]) for k in (0, 1))
    return F.concat_ws("-", year, month, day).try_cast("date")


def term_of_day(terms: DataFrame) -> DataFrame:
    """``day``, ``term_code`` and ``term`` for every day within a term; of overlapping terms
    the one that starts last, then the smaller code.  Dates meet it by equality."""
    days = terms.where("starts_on <= ends_on").select("*", F.explode(F.sequence("starts_on", "ends_on")).alias("day"))
    last = F.struct((-F.unix_date("starts_on")).alias("start"), "term_code", "term")
    return days.groupBy("day").agg(F.min(last).alias("last")).select("day", "last.term_code", "last.term")


def dated_terms(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reports with a year but no term in their name, and the term that the date in the
    name lies in, if any."""
    year, term = period_of_path("file_path")[1:]
    files = tables.sheet_rows(spark, data_dir).select("file_path").distinct().where(year.isNotNull() & (term == "Unknown"))
    days = term_of_day(tables.read(spark, data_dir, "academic_terms"))
    return (files.select("file_path", year.alias("year"), date_in_name("file_path").alias("name_date"))
            .join(days, F.col("name_date") == F.col("day"), "left").drop("day"))


def silver_with_dated_terms(spark: SparkSession, data_dir: str, found: DataFrame) -> DataFrame:
    """Silver with the terms of :func:`dated_terms` in place of 'Unknown'."""
    dated = found.where("term is not null").select(F.col("file_path").alias("source_file_path"), F.col("term").alias("_term"))
    rows = silver(spark, data_dir, keep=["source_file_path"]).join(dated, "source_file_path", "left")
    return rows.withColumn("term", F.coalesce("_term", "term")).drop("_term")


def term_from_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Terms of reports that are named by a date; silver with these terms is stored too."""
    found, _ = publish(dated_terms(spark, data_dir), spark, "dated_terms")
    publish(silver_with_dated_terms(spark, data_dir, found), spark, "silver_with_dated_terms")
    return found


# ---------------------------------------------------------------------------
# The same results in DuckDB SQL.


def _course_id_sql(c: str) -> str:
    return f"CASE WHEN regexp_full_match(trim({c}), '[0-9]+') AND length(trim({c})) < 6 THEN lpad(trim({c}), 6, '0') ELSE trim({c}) END"


def _name_sql(c: str) -> str:
    return f"lower(trim(regexp_replace({c}, '\\s+', ' ', 'g')))"


UNKNOWN_COURSE_MATCH_SQL = f"""
WITH u AS (SELECT {_course_id_sql('Course_ID')} AS course_id, {_name_sql('Course_Name')} AS course_name, count(*) AS sections
           FROM ({BRONZE_SQL}) b WHERE Course_Name IS NOT NULL GROUP BY ALL),
c AS (SELECT course_id AS id, {_name_sql('course_name')} AS name FROM course_catalog),
p AS (SELECT course_name, id, levenshtein(course_name, name) AS edits FROM (SELECT DISTINCT course_name FROM u) x, c
      WHERE abs(length(course_name) - length(name)) <= 2),
best AS (SELECT course_name, edits, id FROM p WHERE edits <= 2 QUALIFY row_number() OVER (PARTITION BY course_name ORDER BY edits, id) = 1)
SELECT course_id, u.course_name, sections, id AS suggested_id, CAST(edits AS INTEGER) AS edits
FROM u LEFT JOIN best ON u.course_name = best.course_name WHERE course_id NOT IN (SELECT id FROM c)"""

_HEADER_NAMES = "[" + ", ".join(f"lower(trim({c}))" for c in layout.RAW_COLUMNS) + "]"
_EXPECTED_NAMES = "[" + ", ".join(f"'{n.lower()}'" for n in layout.EXPECTED_HEADER) + "]"
_RIGHTED_BRONZE = f"""
SELECT {', '.join(f"CASE WHEN moved THEN [{', '.join(layout.DATA_COLUMNS)}][list_position(names, '{n.lower()}')] ELSE {c} END AS {c}"
                  for c, n in zip(layout.DATA_COLUMNS, layout.EXPECTED_HEADER))}, source_file_path, b.landed_at, row_number
FROM ({BRONZE_SQL}) b LEFT JOIN (
  SELECT file_path, landed_at, arg_min({_HEADER_NAMES}, row_number) AS names, list_sort(names) = list_sort({_EXPECTED_NAMES}) AS moved
  FROM sheet_rows WHERE _c0 = 'Course ID' GROUP BY ALL) h ON h.file_path = source_file_path AND h.landed_at = b.landed_at
"""

SECTION_FACTS_SQL = f"""
WITH c AS {_CONTENT_SQL.format(src=_LATEST_BRONZE)},
k AS (SELECT file_path, landed_at FROM c QUALIFY row_number() OVER (PARTITION BY content ORDER BY landed_at, file_path) = 1)
SELECT source_file_path, g.course_id, d.dept_id, term_code, Course_Section_Code AS section, Instructor_Full_Name AS instructor,
       {', '.join('s.' + c for c in layout.COUNT_COLUMNS)}
FROM ({SILVER_SQL.replace(BRONZE_SQL, _RIGHTED_BRONZE)}) s JOIN k ON s.source_file_path = k.file_path AND s.landed_at = k.landed_at
LEFT JOIN course_catalog g ON g.course_id = {_course_id_sql('s.Course_ID')}
LEFT JOIN departments d ON {_name_sql('dept_name')} = {_name_sql('Course_Department')}
LEFT JOIN academic_terms t ON t.year = s.year AND t.term = s.term"""

OFFERING_CHECK_SQL = f"""
WITH r AS (SELECT {_course_id_sql('Course_ID')} AS course_id, year, term, count(*) AS sections FROM ({DEDUPLICATED_ENROLLMENT_SQL}) d
           WHERE (year, term) IN (SELECT (year, term) FROM academic_terms) GROUP BY ALL),
o AS (SELECT DISTINCT {_course_id_sql('course_id')} AS course_id, year, term FROM course_offerings JOIN academic_terms USING (term_code)
      WHERE (year, term) IN (SELECT (year, term) FROM r))
SELECT course_id, year, term, sections IS NULL AS offered, coalesce(sections, 0) AS sections, course_id IN (SELECT course_id FROM course_catalog) AS in_catalog
FROM (SELECT *, true AS was FROM o) o FULL JOIN r USING (course_id, year, term) WHERE was IS NULL OR sections IS NULL"""

TERM_FROM_DATE_SQL = r"""
WITH f AS (SELECT file_path, regexp_extract(file_path, '([^/]+)\.xlsx$', 1) AS stem FROM (SELECT DISTINCT file_path FROM sheet_rows)),
p AS (SELECT file_path, regexp_extract(stem, '_(?:19|20)\d\d', 0) AS four, regexp_extract(stem, '_(?:19|20)\d\d([0-9]{4})?', 1) AS after,
             regexp_extract(stem, '(\d{1,2})\.(\d{1,2})\.(\d{2})', ['m', 'd', 'y']) AS dots
      FROM f WHERE NOT regexp_matches(stem, '[fF]all|[sS]pring')),
n AS (SELECT file_path, CASE WHEN four <> '' THEN substr(four, 2)::INT ELSE 2000 + try_cast(dots.y AS INT) END AS year,
             try_cast(CASE WHEN four <> '' THEN substr(four, 2) || '-' || after[1:2] || '-' || after[3:4]
                           ELSE year || '-' || dots.m || '-' || dots.d END AS DATE) AS name_date FROM p)
SELECT file_path, year, name_date, term_code, term
FROM n LEFT JOIN (SELECT name_date AS day, term_code, term FROM (SELECT DISTINCT name_date FROM n) JOIN academic_terms ON name_date BETWEEN starts_on AND ends_on
                  QUALIFY row_number() OVER (PARTITION BY name_date ORDER BY starts_on DESC, term_code) = 1) t ON name_date = day
WHERE year IS NOT NULL"""
