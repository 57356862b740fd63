"""Column -> Column building blocks shared by batch and streaming jobs."""

from rostra.functions.counts import parse_count, strict_count
from rostra.functions.keys import campus_of, course_id_key, department_key, instructor_key, nfc
from rostra.functions.periods import file_stem, term_of, year_of

__all__ = [
    "campus_of",
    "course_id_key",
    "department_key",
    "file_stem",
    "instructor_key",
    "nfc",
    "parse_count",
    "strict_count",
    "term_of",
    "year_of",
]
