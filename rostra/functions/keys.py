"""Normalised keys that reconcile free text across reports."""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType
from rostra.shipping import ship_with_tasks


ship_with_tasks(__name__)

def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def course_id_key(course_id: Column | str) -> Column:
    """Trimmed course ID, left-padded with zeros to six characters when it is all
    digits and shorter (leading zeros lost by the spreadsheet come back)."""
    t = F.trim(_col(course_id))
    return F.when(t.rlike("^[0-9]+$") & (F.length(t) < 6), F.lpad(t, 6, "0")).otherwise(t)


def name_key(name: Column | str) -> Column:
    """Matching key for the name of a course or department: white-space runs collapsed,
    ends trimmed, lower case."""
    return F.lower(F.trim(F.regexp_replace(_col(name), r"\s+", " ")))


department_key = name_key


def campus_of(path: Column | str) -> Column:
    """Campus folder of a landed report: the third-last ``/`` segment of its path; NULL
    for a path of fewer segments."""
    return F.try_element_at(F.split(_col(path), "/"), F.lit(-3))


@F.pandas_udf(StringType())
def nfc(s: pd.Series) -> pd.Series:
    """Unicode NFC form, so composed and decomposed accents compare equal."""
    return s.map(lambda v: None if v is None else unicodedata.normalize("NFC", v))


def instructor_key(name: Column | str) -> Column:
    """Instructor value: NFC form with ends trimmed, otherwise as reported (case kept,
    a team entry ``A; B`` stays one value)."""
    return F.trim(nfc(_col(name)))
