"""Star schema definition: a fact table with one row per quiz attempt, and five dimensions."""

from studymart.sources.spec import ColumnSpec, TableSpec

DIM_STUDENT = TableSpec(
    "dim_student",
    (
        ColumnSpec("student_key", "bigint", required=True),
        ColumnSpec("student_id", "bigint", required=True),
        ColumnSpec("name", "string", required=True, max_length=100),
        ColumnSpec("signup_cohort", "string", required=True, max_length=7),
    ),
    key=("student_key",),
)
DIM_INSTRUCTOR = TableSpec(
    "dim_instructor",
    (
        ColumnSpec("instructor_key", "bigint", required=True),
        ColumnSpec("instructor_id", "bigint", required=True),
        ColumnSpec("name", "string", required=True, max_length=100),
    ),
    key=("instructor_key",),
)
DIM_QUIZ = TableSpec(
    "dim_quiz",
    (
        ColumnSpec("quiz_key", "bigint", required=True),
        ColumnSpec("quiz_id", "bigint", required=True),
        ColumnSpec("quiz_title", "string", required=True, max_length=200),
        ColumnSpec("module_number", "int"),
        ColumnSpec("max_score", "int", required=True),
    ),
    key=("quiz_key",),
)
DIM_DATE = TableSpec(
    "dim_date",
    (
        ColumnSpec("date_key", "int", required=True),
        ColumnSpec("full_date", "date", required=True),
        ColumnSpec("day", "int", required=True),
        ColumnSpec("month", "int", required=True),
        ColumnSpec("quarter", "int", required=True),
        ColumnSpec("year", "int", required=True),
    ),
    key=("date_key",),
)
DIM_COURSE = TableSpec(
    "dim_course",
    (
        ColumnSpec("course_key", "bigint", required=True),
        ColumnSpec("course_id", "bigint", required=True),
        ColumnSpec("version_no", "int", required=True),
        ColumnSpec("title", "string", required=True, max_length=200),
        ColumnSpec("category", "string", max_length=100),
        ColumnSpec("price", "decimal(6,2)", required=True),
        ColumnSpec("effective_date", "date", required=True),
        ColumnSpec("end_date", "date"),
        ColumnSpec("is_current", "boolean", required=True, default=True),
    ),
    key=("course_key",),
)
FACT = TableSpec(
    "fact_quiz_attempt",
    (
        ColumnSpec("attempt_key", "bigint", required=True),
        ColumnSpec("student_key", "bigint", required=True, parent="dim_student"),
        ColumnSpec("course_key", "bigint", required=True, parent="dim_course"),
        ColumnSpec("instructor_key", "bigint", required=True, parent="dim_instructor"),
        ColumnSpec("quiz_key", "bigint", required=True, parent="dim_quiz"),
        ColumnSpec("date_key", "int", required=True, parent="dim_date"),
        ColumnSpec("score", "int", required=True),
        ColumnSpec("max_score", "int", required=True),
        ColumnSpec("time_spent_seconds", "int", required=True),
        ColumnSpec("attempt_number", "int", required=True),
        ColumnSpec("pass_flag", "int", required=True),
    ),
    key=("attempt_key",),
)

DIMENSIONS = (DIM_STUDENT, DIM_INSTRUCTOR, DIM_QUIZ, DIM_DATE, DIM_COURSE)
WAREHOUSE_TABLES = (*DIMENSIONS, FACT)
