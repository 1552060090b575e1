"""Recipes for aggregating and comparing groups."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, count, to_date

from studymart.functions.dates import date_parts, month_label, month_start
from studymart.functions.measures import percent, rounded_ratio, threshold_flag
from studymart.operators.filters import select_non_null
from studymart.operators.olap import (
    cube_totals,
    first_group_value,
    mean_over_groups,
    rank_groups,
    rollup_totals,
)
from studymart.sources.platform import Sources
from studymart.sources.scratch import tidy


@tidy
def attempts_per_try(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count attempts by quiz and attempt number."""
    attempts = Sources(spark, source_dir)["quiz_attempt"]
    return attempts.groupBy("quiz_id", "attempt_number").agg(
        count("*").alias("attempts")
    )


@tidy
def scored_attempts_per_student(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count attempts with a non-null score per student, returning 0 for students with none."""
    sources = Sources(spark, source_dir)
    counts = (
        sources["quiz_attempt"]
        .groupBy("student_id")
        .agg(count("score").alias("scored_attempts"))
    )
    return (
        sources["student"]
        .select("student_id")
        .join(counts, "student_id", "left")
        .fillna(0, ["scored_attempts"])
    )


@tidy
def passes_per_quiz(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count passing attempts per quiz."""
    attempts = Sources(spark, source_dir)["quiz_attempt"]
    return attempts.groupBy("quiz_id").agg(
        F.sum(threshold_flag("score")).alias("passed")
    )


@tidy
def mean_score_per_quiz(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the unrounded mean score per quiz."""
    return (
        Sources(spark, source_dir)["quiz_attempt"]
        .groupBy("quiz_id")
        .agg(avg("score").alias("avg_score"))
    )


@tidy
def mean_score_per_student(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each student's mean score, rounded half away from zero to one decimal place."""
    attempts = Sources(spark, source_dir)["quiz_attempt"]
    return attempts.groupBy("student_id").agg(
        rounded_ratio(F.sum("score"), count("score")).alias("avg_score")
    )


@tidy
def pass_rate_per_quiz(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each quiz's pass rate as a percentage of its scored attempts."""
    attempts = Sources(spark, source_dir)["quiz_attempt"]
    pass_rate = percent(F.sum(threshold_flag("score")), count("score"))
    return attempts.groupBy("quiz_id").agg(pass_rate.alias("pass_rate_pct"))


@tidy
def attempt_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the earliest and latest attempt dates."""
    attempts = Sources(spark, source_dir)["quiz_attempt"]
    attempt_date = to_date("attempt_date")
    return attempts.agg(
        F.min(attempt_date).alias("first_day"), F.max(attempt_date).alias("last_day")
    )


@tidy
def enrollments_by_period(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count enrollments by quarter, with yearly subtotals and a grand total."""
    periods = Sources(spark, source_dir)["enrollment"].select(date_parts("enroll_date"))
    labels = {"year": "ALL YEARS", "quarter": "ALL QUARTERS"}
    return rollup_totals(
        periods, ["year", "quarter"], [count("*").alias("enrollments")], labels
    )


@tidy
def attempts_by_year_and_try(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube of attempt counts by year and attempt number, including the grand total."""
    attempts = Sources(spark, source_dir)["quiz_attempt"].selectExpr(
        "year(attempt_date) AS year", "attempt_number"
    )
    labels = {"year": "ALL YEARS", "attempt_number": "ALL TRIES"}
    return cube_totals(
        attempts, ["year", "attempt_number"], [count("*").alias("attempts")], labels
    )


@tidy
def course_popularity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank courses by enrollment count."""
    enrollments = select_non_null(Sources(spark, source_dir)["enrollment"], "course_id")
    counts = enrollments.groupBy("course_id").agg(count("*").alias("enrollments"))
    return rank_groups(counts, "enrollments", "popularity_rank")


@tidy
def enrollments_against_typical_month(
    spark: SparkSession, source_dir: str
) -> DataFrame:
    """Return monthly enrollment counts with the mean across all months."""
    return _monthly_enrollments(spark, source_dir).withColumn(
        "monthly_mean", mean_over_groups("enrollments")
    )


@tidy
def enrollments_against_first_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return monthly enrollment counts with the first month's count as a baseline."""
    monthly_counts = _monthly_enrollments(spark, source_dir)
    return monthly_counts.withColumn(
        "first_month", first_group_value("enrollments", "enroll_month")
    )


def _monthly_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    enrollments = select_non_null(
        Sources(spark, source_dir)["enrollment"], "enroll_date"
    )
    monthly_counts = enrollments.groupBy(
        month_start("enroll_date").alias("enroll_month")
    ).agg(count("*").alias("enrollments"))
    return monthly_counts.withColumn("enroll_month", month_label("enroll_month"))
