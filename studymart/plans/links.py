"""Join source attempts to their course and category, for jobs that do not use the warehouse."""

from pyspark.sql import DataFrame

from studymart.operators.filters import select_non_null
from studymart.operators.joins import chain_join, lookup_join
from studymart.operators.skew import choose_task_count
from studymart.sources.spec import Tables


def quiz_courses(sources: Tables, *course_columns: str) -> DataFrame:
    """Map each ``quiz_id`` to its module's ``course_id``, dropping quizzes without one.

    If ``course_columns`` are given, add them and keep only quizzes whose course still exists and has no nulls in them.
    """
    joins = [
        (
            sources["course_module"]
            .select("module_id", "course_id")
            .filter("course_id IS NOT NULL"),
            "module_id",
        )
    ]
    if course_columns:
        joins.append(
            (
                select_non_null(sources["course"], "course_id", *course_columns),
                "course_id",
            )
        )
    return chain_join(sources["quiz"].select("quiz_id", "module_id"), joins).drop(
        "module_id"
    )


def with_course(
    attempts: DataFrame, sources: Tables, *course_columns: str
) -> DataFrame:
    """Inner join attempts to ``quiz_courses``, adding ``course_id`` and any ``course_columns``."""
    return lookup_join(
        attempts,
        quiz_courses(sources, *course_columns),
        ["quiz_id"],
        tasks=choose_task_count(attempts),
    )
