"""The enrollment report layout: column names, furniture markers and the expected header."""

RAW_COLUMNS = [f"_c{i}" for i in range(14)]

# Descriptive columns of a section row, in sheet order (columns A..F).
TEXT_COLUMNS = [
    "Course_ID",
    "Course_Title",
    "Course_Name",
    "Course_Section_Code",
    "Course_Department",
    "Instructor_Full_Name",
]

# Student-category counts of a section row, in sheet order (columns G..N).
COUNT_COLUMNS = ["UGrad", "Grad", "NonDegree", "XReg", "VUS", "Employee", "Withdraw", "Total"]

DATA_COLUMNS = TEXT_COLUMNS + COUNT_COLUMNS
BRONZE_COLUMNS = DATA_COLUMNS + ["source_file_path"]

# A course, for rankings, is this exact tuple of silver values.
COURSE_KEY = ["Course_ID", "Course_Title", "Course_Name", "Course_Department"]

# The six counts that make up a category mix (Withdraw and Total excluded).
CATEGORY_COLUMNS = ["UGrad", "Grad", "NonDegree", "XReg", "VUS", "Employee"]

# Header text the report shows above each data column, positions 0..13.
EXPECTED_HEADER = [
    "Course ID",
    "Course Title",
    "Course Name",
    "Course Section Code",
    "Course Department",
    "Instructor Full Name",
    "UGrad",
    "Grad",
    "NonDegree",
    "XReg",
    "VUS",
    "Employee",
    "Withdraw",
    "Total",
]

# Furniture markers, in the order the keep-tests apply them (1-based test numbers).
TITLE_MARKER = "Class Enrollment Summary"  # test 2, _c0 contains
RUN_TIME_MARKER = "Time run:"  # test 3, _c0 contains
HEADER_MARKER = "Course ID"  # test 4, _c0 equals
GRAND_TOTAL_MARKER = "Grand Total"  # test 5, _c0 starts with
CRITERIA_CONNECTOR = "and"  # test 6, _c0 equals
CRITERIA_MARKER = "Class Acad Career Code"  # test 7, _c1 contains
ROW_COUNT_MARKER = "Rows 1 -"  # test 8, _c1 contains

# Reporting-period patterns applied to the file stem.
STEM_PATTERN = r"([^/]+)\.xlsx$"
FOUR_DIGIT_YEAR_PATTERN = r"_(19\d{2}|20\d{2})"
DOTTED_DATE_YEAR_PATTERN = r"\d{1,2}\.\d{1,2}\.(\d{2})"

# A count cell is usable when it matches this; group 1 is its integer part.
COUNT_PATTERN = r"^ *([+-]?[0-9]+)([.][0-9]*)? *$"

# The gold window of the published reports.
FIRST_YEAR = 2014
LAST_YEAR = 2026

# Instructor values that name nobody in particular.
PLACEHOLDER_INSTRUCTORS = ["Unknown", "Staff"]

TERMS = ["Fall", "Spring", "Unknown"]
