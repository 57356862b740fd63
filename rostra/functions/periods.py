"""Reporting period of a report, derived from its file name only.

The stem is the last path segment when it ends in ``.xlsx`` (exact case), without
that ending, or ``''``.  The path is taken as Spark lists it (URL-encoded, so a
space is ``%20``) and is never decoded.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostra import layout


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_stem(path: Column | str) -> Column:
    """Last path segment without ``.xlsx``; ``''`` when the path does not end so.

    Equal to group 1 of ``([^/]+)[.]xlsx$`` but built from ``substring_index``,
    which costs one backward scan instead of a backtracking regex per row."""
    seg = F.substring_index(_col(path), "/", -1)
    return F.when(seg.endswith(".xlsx"), seg.substr(F.lit(1), F.length(seg) - 5)).when(seg.isNotNull(), F.lit(""))


def last_segment(path: Column | str) -> Column:
    return F.substring_index(_col(path), "/", -1)


def period_of_path(path: Column | str) -> tuple[Column, Column, Column]:
    """``(stem, year, term)`` of a report path, as :func:`file_stem`,
    :func:`year_of` and :func:`term_of` would give them.

    The patterns run on the last path segment rather than on the stem: the
    ``.xlsx`` ending holds no digit, underscore or keyword letter next to the stem,
    so no match can reach into it, and the segment is far cheaper to recompute
    where a pushed-down filter inlines it."""
    seg = last_segment(path)
    valid = seg.endswith(".xlsx")
    stem = F.when(valid, seg.substr(F.lit(1), F.length(seg) - 5)).when(seg.isNotNull(), F.lit(""))
    year = F.when(valid, year_of(seg))
    term = F.when(valid, term_of(seg)).otherwise(F.lit("Unknown"))
    return stem, year, term


def year_of(
    stem: Column | str,
    four_digit: str = layout.FOUR_DIGIT_YEAR_PATTERN,
    dotted_date: str = layout.DOTTED_DATE_YEAR_PATTERN,
) -> Column:
    """Year of a stem: the first ``_19dd``/``_20dd``, else ``20`` + the ``yy`` of the
    first ``m.d.yy``, else NULL.  Both patterns are unanchored, as in the reports'
    naming habits (``r_3.19.2024`` reads as 2020)."""
    s = _col(stem)
    # The cheap contains() guards skip the regex for stems that cannot match, and
    # nullif keeps the empty no-match result away from try_cast, whose failed
    # parse is several times slower than a NULL.
    four = F.when(s.contains("_"), F.nullif(F.regexp_extract(s, four_digit, 1), F.lit("")))
    two = F.when(s.contains("."), F.nullif(F.regexp_extract(s, dotted_date, 1), F.lit("")))
    return F.coalesce(four.try_cast("int"), (F.lit(2000) + two.try_cast("int")).cast("int"))


def term_of(stem: Column | str) -> Column:
    """``Fall`` if the stem contains ``fall``/``Fall``, else ``Spring`` for
    ``spring``/``Spring``, else ``Unknown``.  Substring tests, case-sensitive."""
    s = _col(stem)
    return (
        F.when(s.contains("fall") | s.contains("Fall"), F.lit("Fall"))
        .when(s.contains("spring") | s.contains("Spring"), F.lit("Spring"))
        .otherwise(F.lit("Unknown"))
    )


def utc_date(ts: Column | str) -> Column:
    """Calendar date of an instant in UTC, whatever the session time zone."""
    return F.to_date(F.convert_timezone(None, F.lit("UTC"), _col(ts)))
