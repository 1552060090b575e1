"""Schemas and readers for extracts of the learning platform's transactional database."""

from collections import ChainMap
from collections.abc import Iterator, Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from studymart.functions.dates import day_start
from studymart.sources.spec import ColumnSpec, Tables, TableSpec

# As-of dates for the current source tables and for the previous load retained in ``prior_extract``.
EXTRACT_DATE = date(2026, 1, 1)
PRIOR_LOAD_DATE = date(2025, 10, 1)

STUDENT = TableSpec(
    "student",
    (
        ColumnSpec("student_id", "bigint", required=True),
        ColumnSpec("name", "string"),
        ColumnSpec("signup_date", "date"),
    ),
    key=("student_id",),
)
INSTRUCTOR = TableSpec(
    "instructor",
    (
        ColumnSpec("instructor_id", "bigint", required=True),
        ColumnSpec("name", "string"),
    ),
    key=("instructor_id",),
)
CATEGORY = TableSpec(
    "category",
    (
        ColumnSpec("category_id", "bigint", required=True),
        ColumnSpec("category_name", "string"),
    ),
    key=("category_id",),
)
COURSE = TableSpec(
    "course",
    (
        ColumnSpec("course_id", "bigint", required=True),
        ColumnSpec("title", "string"),
        ColumnSpec("category_id", "bigint", parent="category"),
        ColumnSpec("instructor_id", "bigint", parent="instructor"),
        ColumnSpec("price", "decimal(8,2)"),
    ),
    key=("course_id",),
)
COURSE_MODULE = TableSpec(
    "course_module",
    (
        ColumnSpec("module_id", "bigint", required=True),
        ColumnSpec("course_id", "bigint", parent="course"),
        ColumnSpec("sequence", "int"),
    ),
    key=("module_id",),
)
QUIZ = TableSpec(
    "quiz",
    (
        ColumnSpec("quiz_id", "bigint", required=True),
        ColumnSpec("module_id", "bigint", parent="course_module"),
        ColumnSpec("title", "string"),
        ColumnSpec("max_score", "int"),
    ),
    key=("quiz_id",),
)
QUIZ_ATTEMPT = TableSpec(
    "quiz_attempt",
    (
        ColumnSpec("student_id", "bigint", parent="student"),
        ColumnSpec("quiz_id", "bigint", parent="quiz"),
        ColumnSpec("attempt_date", "timestamp_ntz"),
        ColumnSpec("score", "int"),
        ColumnSpec("time_spent_seconds", "int"),
        ColumnSpec("attempt_number", "int"),
        ColumnSpec("recorded_at", "timestamp_ntz", required=True),
    ),
    key=("student_id", "quiz_id", "attempt_number"),
)
ENROLLMENT = TableSpec(
    "enrollment",
    (
        ColumnSpec("enrollment_id", "bigint", required=True),
        ColumnSpec("course_id", "bigint", parent="course"),
        ColumnSpec("student_id", "bigint", parent="student"),
        ColumnSpec("enroll_date", "date"),
    ),
    key=("student_id", "course_id"),
)
SKILL = TableSpec(
    "skill",
    (
        ColumnSpec("skill_id", "bigint", required=True),
        ColumnSpec("skill_name", "string"),
    ),
    key=("skill_id",),
)
COURSE_SKILL_TAG = TableSpec(
    "course_skill_tag",
    (
        ColumnSpec("course_id", "bigint", parent="course"),
        ColumnSpec("skill_id", "bigint", parent="skill"),
    ),
    key=("course_id", "skill_id"),
)
COURSE_SNAPSHOT = TableSpec(
    "course_snapshot",
    (
        ColumnSpec("course_id", "bigint", required=True),
        ColumnSpec("extracted_at", "timestamp_ntz", required=True),
        ColumnSpec("title", "string"),
        ColumnSpec("category_id", "bigint"),
        ColumnSpec("instructor_id", "bigint"),
        ColumnSpec("price", "decimal(8,2)"),
    ),
    key=("course_id", "extracted_at"),
)
PRIOR_EXTRACT = TableSpec(
    "prior_extract",
    (
        ColumnSpec("source_table", "string", required=True),
        ColumnSpec("student_id", "bigint"),
        ColumnSpec("instructor_id", "bigint"),
        ColumnSpec("quiz_id", "bigint"),
        ColumnSpec("name", "string"),
        ColumnSpec("signup_date", "date"),
        ColumnSpec("module_id", "bigint"),
        ColumnSpec("max_score", "int"),
    ),
)

SOURCE_TABLES = {
    spec.name: spec
    for spec in (
        STUDENT,
        INSTRUCTOR,
        CATEGORY,
        COURSE,
        COURSE_MODULE,
        QUIZ,
        QUIZ_ATTEMPT,
        ENROLLMENT,
        SKILL,
        COURSE_SKILL_TAG,
        COURSE_SNAPSHOT,
        PRIOR_EXTRACT,
    )
}


class Sources(Mapping[str, DataFrame]):
    """The source tables in a folder, each stored as a file or folder named ``<name>.parquet``.

    Tables are loaded lazily with their declared schemas, so only the tables a job reads need to exist.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self._folder = folder
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            reader = self.spark.read.schema(SOURCE_TABLES[name].ddl)
            self._opened[name] = reader.parquet(f"{self._folder}/{name}.parquet")
        return self._opened[name]

    def __iter__(self) -> Iterator[str]:
        return iter(SOURCE_TABLES)

    def __len__(self) -> int:
        return len(SOURCE_TABLES)


def read_before_day_condition(cutoff_date: date) -> Column:
    """Return a predicate that matches attempts recorded before the start of ``cutoff_date``."""
    return col("recorded_at") < day_start(lit(cutoff_date))


def as_of_prior_load(sources: Tables) -> Tables:
    """Return the sources with the student, instructor and quiz tables as of the previous load."""
    prior_df = sources["prior_extract"].withColumn("title", col("name"))
    prior_tables = {
        spec.name: prior_df.filter(f"source_table = '{spec.name}'").select(spec.names)
        for spec in (STUDENT, INSTRUCTOR, QUIZ)
    }
    return ChainMap(prior_tables, sources)
