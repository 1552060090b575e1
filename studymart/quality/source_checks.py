"""Profile the source tables and validate them against warehouse constraints."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from studymart.operators import constraints
from studymart.operators.joins import union_all
from studymart.plans.schema import DIM_COURSE, DIM_INSTRUCTOR, DIM_QUIZ, DIM_STUDENT
from studymart.sources.platform import (
    COURSE_SKILL_TAG,
    ENROLLMENT,
    QUIZ_ATTEMPT,
    SOURCE_TABLES,
)
from studymart.sources.spec import Tables

# LIKE patterns that match warehouse table names.
WAREHOUSE_PATTERNS = ("dim_%", "fact_%")

# Tables whose natural key is not enforced by the source system.
UNENFORCED_KEYS = (QUIZ_ATTEMPT, ENROLLMENT, COURSE_SKILL_TAG)

# Source columns that populate a non-nullable warehouse column.
REQUIRED_COLUMNS = {
    "student": ("name", "signup_date"),
    "instructor": ("name",),
    "course": ("title", "instructor_id", "price"),
    "quiz": ("title", "max_score"),
    "quiz_attempt": (
        "student_id",
        "quiz_id",
        "attempt_date",
        "score",
        "time_spent_seconds",
        "attempt_number",
    ),
}

# Source-to-target mapping for warehouse columns with a length or precision limit.
BOUNDED_COLUMNS = {
    "student": {"name": DIM_STUDENT.column("name")},
    "instructor": {"name": DIM_INSTRUCTOR.column("name")},
    "category": {"category_name": DIM_COURSE.column("category")},
    "course": {
        "title": DIM_COURSE.column("title"),
        "price": DIM_COURSE.column("price"),
    },
    "quiz": {"title": DIM_QUIZ.column("quiz_title")},
}


def _with_table_name(df: DataFrame, table_name: str) -> DataFrame:
    return df.select(lit(table_name).alias("table_name"), "*")


def source_inventory(tables: Tables) -> DataFrame:
    """Return row counts ordered by table name, excluding warehouse tables."""
    return constraints.build_table_inventory(
        tables, exclude=WAREHOUSE_PATTERNS
    ).orderBy("table_name")


def source_profile(sources: Tables) -> DataFrame:
    """Return each source column's position, type, declared nullability and observed nulls."""
    profiles = (
        constraints.profile_columns(sources[name], spec)
        for name, spec in SOURCE_TABLES.items()
    )
    return union_all(profiles).orderBy("table_name", "ordinal_position")


def find_key_violations(sources: Tables) -> DataFrame:
    """Find natural keys that are duplicated or contain nulls, returning their values as ``key_1``, ``key_2``, etc."""
    results = []
    for spec in UNENFORCED_KEYS:
        key_columns = [
            col(key).cast("bigint").alias(f"key_{position}")
            for position, key in enumerate(spec.key, start=1)
        ]
        violations = constraints.check_primary_key(sources[spec.name], spec.key)
        results.append(
            _with_table_name(
                violations.select(*key_columns, "row_count", "problem"), spec.name
            )
        )
    return union_all(results)


def find_foreign_key_violations(sources: Tables) -> DataFrame:
    """Find foreign key values that are missing from their parent table."""
    return union_all(
        constraints.check_foreign_key(
            sources[spec.name], sources[column.parent], [column.name]
        ).selectExpr(
            f"'{spec.name}' AS child_table",
            f"'{column.name}' AS child_column",
            f"{column.name} AS missing_id",
            "row_count",
        )
        for spec in SOURCE_TABLES.values()
        for column in spec.columns
        if column.parent
    )


def count_missing_values(sources: Tables) -> DataFrame:
    """Count rows for each combination of required columns that are null."""
    return union_all(
        _with_table_name(constraints.check_not_null(sources[name], columns), name)
        for name, columns in REQUIRED_COLUMNS.items()
    )


def find_oversized_values(sources: Tables) -> DataFrame:
    """Find values that exceed the length or numeric range of their target warehouse column."""
    results = []
    for name, targets in BOUNDED_COLUMNS.items():
        columns = [
            replace(target, name=source_column)
            for source_column, target in targets.items()
        ]
        results.append(
            _with_table_name(
                constraints.check_bounds(
                    sources[name], SOURCE_TABLES[name].key[0], columns
                ),
                name,
            )
        )
    return union_all(results)
