"""Recipes for deriving date, key and label columns."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, current_date, date_sub, datediff, lit

from studymart.functions.dates import date_key, date_parts, month_label
from studymart.plans.courses import with_category
from studymart.sources.platform import EXTRACT_DATE, Sources
from studymart.sources.scratch import tidy


@tidy
def signup_cohorts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each student's signup month."""
    return Sources(spark, source_dir)["student"].select(
        "student_id", month_label("signup_date").alias("signup_cohort")
    )


@tidy
def enrollment_date_keys(spark: SparkSession, source_dir: str) -> DataFrame:
    """Derive each enrollment's join key for the date dimension."""
    return Sources(spark, source_dir)["enrollment"].select(
        "enrollment_id", date_key("enroll_date").alias("date_key")
    )


@tidy
def enrollment_date_parts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Extract the day of month, month, quarter and year from each enrollment date."""
    return Sources(spark, source_dir)["enrollment"].select(
        "enrollment_id", *date_parts("enroll_date")
    )


@tidy
def attempts_for_export(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cast attempts to spreadsheet-safe types: 64-bit IDs to strings, timestamps to dates and flags to 0/1."""
    return Sources(spark, source_dir)["quiz_attempt"].select(
        col("student_id").cast("string"),
        col("quiz_id").cast("string"),
        col("attempt_date").cast("date").alias("attempt_day"),
        (col("attempt_number") > 1).cast("int").alias("is_retake"),
    )


@tidy
def student_tenure(
    spark: SparkSession, source_dir: str, as_of: date | None = EXTRACT_DATE
) -> DataFrame:
    """Compute each student's tenure in days, from signup to the day before ``as_of``. None uses the current date."""
    last_full_day = date_sub(current_date() if as_of is None else lit(as_of), 1)
    return Sources(spark, source_dir)["student"].select(
        "student_id",
        last_full_day.alias("last_full_day"),
        datediff(last_full_day, "signup_date").alias("tenure_days"),
    )


@tidy
def course_shelves(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each course's category name, defaulting to ``UNCATEGORIZED``."""
    sources = Sources(spark, source_dir)
    courses = with_category(sources["course"], sources["category"], "left")
    return courses.select(
        "course_id", coalesce("category", lit("UNCATEGORIZED")).alias("shelf")
    )
