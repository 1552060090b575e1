"""Recipes for filtering, labelling and sorting rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, col, count, desc, desc_nulls_first

from studymart.functions.measures import bucketize, threshold_flag
from studymart.operators.filters import filter_not_like
from studymart.operators.history import snapshot_as_of
from studymart.plans.derived import derive_course_versions
from studymart.reports.dashboard import TIME_BOUNDS, TIME_LABELS
from studymart.sources.platform import PRIOR_LOAD_DATE, Sources
from studymart.sources.scratch import tidy


@tidy
def price_list(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each course's title and list price. Unused columns are pruned from the scan."""
    return Sources(spark, source_dir)["course"].selectExpr(
        "course_id", "title AS course_title", "price AS list_price"
    )


@tidy
def never_changed_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return courses whose first version is still current."""
    versions = derive_course_versions(Sources(spark, source_dir))
    unchanged = versions.filter((col("version_no") == 1) & col("is_current"))
    return unchanged.select("course_id", "title", "category", "price")


@tidy
def tidy_quiz_titles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return quizzes whose title is non-empty and has no leading, trailing or consecutive spaces."""
    titles = Sources(spark, source_dir)["quiz"].select("quiz_id", "title")
    return filter_not_like(titles, "title", ["", " %", "% ", "%  %"])


@tidy
def prices_at_prior_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each course's price as of the previous load date."""
    versions = derive_course_versions(Sources(spark, source_dir))
    return snapshot_as_of(versions, PRIOR_LOAD_DATE).select(
        "course_id", "version_no", "price"
    )


@tidy
def graded_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each attempt with its pass flag."""
    attempts = Sources(spark, source_dir)["quiz_attempt"]
    return attempts.select(
        "student_id", "quiz_id", "score", threshold_flag("score").alias("pass_flag")
    )


@tidy
def banded_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign each attempt to a bucket by time spent."""
    time_bucket = bucketize("time_spent_seconds", TIME_BOUNDS, TIME_LABELS).alias(
        "time_bucket"
    )
    return Sources(spark, source_dir)["quiz_attempt"].select(
        "student_id", "quiz_id", "time_spent_seconds", time_bucket
    )


@tidy
def courses_by_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Sort courses by category, then by descending price, treating nulls as the largest value."""
    courses = Sources(spark, source_dir)["course"]
    return courses.orderBy(
        asc_nulls_last("category_id"), desc_nulls_first("price"), "course_id"
    )


@tidy
def some_attempts(spark: SparkSession, source_dir: str, rows: int = 5) -> DataFrame:
    """Preview up to ``rows`` arbitrary attempts. The scan stops once the limit is reached."""
    return Sources(spark, source_dir)["quiz_attempt"].limit(rows)


@tidy
def busiest_students(
    spark: SparkSession, source_dir: str, places: int = 10
) -> DataFrame:
    """Return the top ``places`` students by attempt count, avoiding a full sort."""
    attempts = Sources(spark, source_dir)["quiz_attempt"].filter(
        "student_id IS NOT NULL"
    )
    counts = attempts.groupBy("student_id").agg(count("*").alias("attempts"))
    return counts.orderBy(desc("attempts"), "student_id").limit(places)
