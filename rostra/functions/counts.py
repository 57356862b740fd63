"""Typing of count cells.

A count cell is usable when it is an optionally signed run of digits with an
optional fractional part and surrounding spaces (``' 12 '``, ``'12.0'``, ``'7.5'``);
its value is the integer part when that fits a 32-bit int.  Everything else
(``''``, ``'n/a'``, ``'1,234'``, ``'1e2'``, ``'3000000000'``) is NULL.  The rule
is the same whatever the session's ANSI mode.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from rostra import layout


def parse_count(cell: Column | str, kind: str = "int") -> Column:
    """Lenient integer value of a count cell, NULL when unusable or too large for ``kind``."""
    c = F.col(cell) if isinstance(cell, str) else cell
    # Fast path: a cell that is already the canonical text of an int (``27``,
    # ``-1``) matches the pattern with that value; only other cells pay for the regex.
    direct = c.try_cast(kind)
    canonical = F.when(direct.cast("string") == c, direct)
    digits = F.nullif(F.regexp_extract(c, layout.COUNT_PATTERN, 1), F.lit(""))
    return F.coalesce(canonical, digits.try_cast(kind))


def is_malformed(cell: Column | str) -> Column:
    """True for a present cell that :func:`parse_count` cannot use."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return c.isNotNull() & parse_count(c).isNull()


def strict_count(cell: Column | str, name: str) -> Column:
    """Like :func:`parse_count` but fails the job on a present, unusable cell."""
    c = F.col(cell) if isinstance(cell, str) else cell
    return F.when(
        is_malformed(c),
        F.raise_error(F.concat(F.lit(f"malformed count in {name}: '"), c, F.lit("'"))),
    ).otherwise(parse_count(c))
