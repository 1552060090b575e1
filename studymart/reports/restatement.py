"""Restatement reports that show how historical metrics change when recomputed with current data."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    expr,
    lag,
    last_day,
    lead,
    max_by,
)

from studymart.functions.dates import month_label, month_start
from studymart.functions.measures import is_passing, percent, sum_columns
from studymart.operators.filters import select_non_null
from studymart.operators.joins import lookup_join
from studymart.plans.links import quiz_courses
from studymart.reports.star import aggregate_facts
from studymart.sources.scratch import stage
from studymart.sources.spec import Tables

GRACE_DAYS = 7


def category_restatement(warehouse: Tables) -> DataFrame:
    """Count attempts and passes by the course's category at attempt time and its current category."""
    current_category = max_by("category", "version_no").over(
        Window.partitionBy("course_id")
    )
    versions_df = warehouse["dim_course"].select(
        "course_key",
        "course_id",
        col("category").alias("category_then"),
        current_category.alias("category_now"),
    )
    return (
        aggregate_facts(warehouse, "course_key")
        .join(versions_df, "course_key")
        .groupBy("category_then", "category_now")
        .agg(
            count_distinct("course_id").alias("courses"),
            *sum_columns("attempts", "passed")
        )
    )


def instructor_restatement(sources: Tables) -> DataFrame:
    """Count the attempts each instructor gains and loses when a reload attributes them to the current instructor.

    The historical instructor comes from the latest course snapshot as of the attempt, defaulting to the current one.
    """
    course_window = Window.partitionBy("course_id").orderBy("since")
    snapshots_df = select_non_null(
        sources["course_snapshot"], "course_id", "extracted_at", "instructor_id"
    ).distinct()
    assignments_df = (
        snapshots_df.toDF("course_id", "since", "former")
        .withColumn(
            "is_new", ~col("former").eqNullSafe(lag("former").over(course_window))
        )
        .filter("is_new")
        .withColumn("until", lead("since").over(course_window))
    )
    quizzes_df = stage(
        quiz_courses(sources, "instructor_id").withColumnRenamed(
            "instructor_id", "today"
        )
    )
    # Most courses never changed instructor, so join attempts only to the few assignments of former instructors.
    former_assignments_df = lookup_join(
        quizzes_df, assignments_df, ["course_id"], where=expr("former != today")
    )
    former_assignments_df = stage(
        former_assignments_df.select("quiz_id", "since", "until", "former")
    )
    in_assignment_period = expr(
        "attempt_date >= since AND (until IS NULL OR attempt_date < until)"
    )
    attempts = select_non_null(sources["quiz_attempt"], "quiz_id", "attempt_date")
    return (
        lookup_join(
            attempts, former_assignments_df, ["quiz_id"], "left", in_assignment_period
        )
        .groupBy("quiz_id", "former")
        .agg(count("*").alias("attempts"), count("former").alias("moved"))
        .join(quizzes_df, "quiz_id")
        .selectExpr(
            "stack(2, coalesce(former, today), attempts, 0L, 0L, moved, today, 0L, attempts, moved, 0L)"
            " AS (instructor_id, attempts_then, attempts_today, gained, lost)"
        )
        .groupBy("instructor_id")
        .agg(*sum_columns("attempts_then", "attempts_today", "gained", "lost"))
    )


def late_arrival_restatement(attempts: DataFrame) -> DataFrame:
    """Compare monthly attempt counts at close, a week later and now, and pass rates at close and now."""
    days_after_close = datediff("recorded_at", last_day("attempt_date"))
    is_on_time = days_after_close <= 0
    monthly_df = (
        select_non_null(attempts, "attempt_date", "score", "recorded_at")
        .groupBy(month_start("attempt_date").alias("month"))
        .agg(
            count_if(is_on_time).alias("attempts_at_close"),
            count_if(days_after_close <= GRACE_DAYS).alias("attempts_after_week"),
            count("*").alias("attempts_final"),
            count_if(is_on_time & is_passing()).alias("passed_at_close"),
            count_if(is_passing()).alias("passed_final"),
        )
    )
    return monthly_df.select(
        month_label("month").alias("attempt_month"),
        "attempts_at_close",
        "attempts_after_week",
        "attempts_final",
        percent("passed_at_close", "attempts_at_close").alias("pass_rate_at_close_pct"),
        percent("passed_final", "attempts_final").alias("pass_rate_final_pct"),
    )
