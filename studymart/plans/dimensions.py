"""Dimensions without history tracking: students, instructors, quizzes and the calendar."""

from collections.abc import Callable
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from studymart.functions.dates import date_key, date_parts, month_label, day_start
from studymart.operators.calendar import build_date_spine
from studymart.operators.joins import lookup_join
from studymart.operators.merge import insert_missing, upsert
from studymart.operators.screening import (
    Screening,
    conform_schema,
    build_constraint_rules,
)
from studymart.plans.quarantine import LoadCounts, write_with_quarantine
from studymart.plans.schema import DIM_DATE, DIM_INSTRUCTOR, DIM_QUIZ, DIM_STUDENT
from studymart.sources.spec import Tables, TableSpec
from studymart.sources.store import Draft


@dataclass(frozen=True)
class Type1Dimension:
    """An SCD Type 1 dimension keyed by source id, where updates overwrite existing rows.

    Skipped and rejected source rows leave the dimension unchanged. Rows deleted from the source are
    retained because existing facts still reference them.
    """

    spec: TableSpec
    screen: Callable[[Tables], Screening]

    def load(self, draft: Draft, sources: Tables) -> LoadCounts:
        """Upsert the source into the stored dimension and quarantine invalid rows."""
        screening = self.screen(sources).with_unique(self.spec.key)
        merged_df = upsert(
            draft.or_empty(self.spec),
            conform_schema(screening.accepted(), self.spec),
            self.spec.key,
        )
        return write_with_quarantine(
            draft,
            self.spec.name,
            screening,
            partial(draft.replace, self.spec.name, merged_df),
        )


def _validate_students(sources: Tables) -> Screening:
    derived_columns = {
        "student_key": col("student_id"),
        "signup_cohort": month_label("signup_date"),
    }
    return Screening(
        sources["student"].withColumns(derived_columns),
        reject=build_constraint_rules(DIM_STUDENT),
    )


def _validate_instructors(sources: Tables) -> Screening:
    instructors = sources["instructor"].withColumn(
        "instructor_key", col("instructor_id")
    )
    return Screening(instructors, reject=build_constraint_rules(DIM_INSTRUCTOR))


def _validate_quizzes(sources: Tables) -> Screening:
    quizzes = (
        sources["quiz"]
        .withColumnRenamed("title", "quiz_title")
        .selectExpr("quiz_id AS quiz_key", "*")
    )
    modules = sources["course_module"].selectExpr(
        "module_id", "sequence AS module_number", "true AS _has_module"
    )
    joined_df = lookup_join(quizzes, modules, ["module_id"], "left")
    return Screening(
        joined_df,
        skip={"no_module": "_has_module IS NULL"},
        reject=build_constraint_rules(DIM_QUIZ),
    )


STUDENTS = Type1Dimension(DIM_STUDENT, _validate_students)
INSTRUCTORS = Type1Dimension(DIM_INSTRUCTOR, _validate_instructors)
QUIZZES = Type1Dimension(DIM_QUIZ, _validate_quizzes)
TYPE_1_DIMENSIONS = (STUDENTS, INSTRUCTORS, QUIZZES)


def calendar_for(attempts: DataFrame) -> DataFrame:
    """Build date dimension rows for every day from the earliest attempt to the latest."""
    date_spine = build_date_spine(attempts, "attempt_date")
    return date_spine.select(
        date_key("full_date").alias("date_key"), "full_date", *date_parts("full_date")
    )


def load_calendar(draft: Draft, attempts: DataFrame) -> LoadCounts:
    """Extend the date dimension to cover all attempts without gaps. Existing dates are never removed."""
    existing_df = draft.or_empty(DIM_DATE)
    timestamps = attempts.select("attempt_date").union(
        existing_df.select(day_start(col("full_date")))
    )
    draft.replace(
        DIM_DATE.name,
        insert_missing(existing_df, calendar_for(timestamps), DIM_DATE.key),
    )
    return LoadCounts()
