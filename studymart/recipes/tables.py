"""Recipes for reading, writing and merging tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import asc_nulls_last, lit, max_by

from studymart.operators.calendar import build_date_spine
from studymart.operators.keys import add_surrogate_keys
from studymart.operators.merge import (
    find_changed_rows,
    insert_missing,
    update_matching,
    upsert,
)
from studymart.sources.platform import (
    COURSE,
    PRIOR_LOAD_DATE,
    Sources,
    read_before_day_condition,
)
from studymart.sources.scratch import create_scratch_store, stage, tidy
from studymart.sources.spec import Tables


def _get_latest_course_snapshots(sources: Tables) -> DataFrame:
    """Return the latest archived snapshot of each course."""
    latest_values = (
        max_by(name, "extracted_at").alias(name)
        for name in COURSE.without("course_id").names
    )
    return sources["course_snapshot"].groupBy("course_id").agg(*latest_values)


@tidy
def all_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Read all attempts using the declared schema."""
    return Sources(spark, source_dir)["quiz_attempt"]


@tidy
def attempt_archive(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the attempts covered by the previous load, append the newer ones, and return the archive."""
    attempts = Sources(spark, source_dir)["quiz_attempt"]
    store = create_scratch_store(spark)
    in_prior_load = read_before_day_condition(PRIOR_LOAD_DATE)
    for batch_filter in (in_prior_load, ~in_prior_load):
        with store.draft() as draft:
            draft.append("attempt_archive", attempts.filter(batch_filter))
    return store.read()["attempt_archive"]


@tidy
def refreshed_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the latest course snapshots, overwrite them with the current courses, and return the stored table."""
    sources = Sources(spark, source_dir)
    store = create_scratch_store(spark)
    for courses in (_get_latest_course_snapshots(sources), sources["course"]):
        with store.draft() as draft:
            draft.replace("courses", courses)
    return store.read()["courses"]


@tidy
def repriced_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Upsert the current courses into the latest snapshots, updating title and price on a match."""
    sources = Sources(spark, source_dir)
    return upsert(
        _get_latest_course_snapshots(sources),
        sources["course"],
        ["course_id"],
        ["title", "price"],
    )


@tidy
def courses_ever_offered(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the current courses plus the latest snapshot of each course deleted from the source."""
    sources = Sources(spark, source_dir)
    return insert_missing(
        sources["course"], _get_latest_course_snapshots(sources), ["course_id"]
    )


@tidy
def course_availability(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the latest course snapshots, with ``on_sale`` false and a null price for courses deleted from the source."""
    sources = Sources(spark, source_dir)
    snapshots = stage(
        _get_latest_course_snapshots(sources).withColumn("on_sale", lit(True))
    )
    deleted_ids = snapshots.join(sources["course"], "course_id", "left_anti").select(
        "course_id"
    )
    return update_matching(
        snapshots, deleted_ids, {"on_sale": lit(False), "price": lit(None)}
    )


@tidy
def edited_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find courses whose title or price differs from their latest snapshot."""
    sources = Sources(spark, source_dir)
    return find_changed_rows(
        _get_latest_course_snapshots(sources),
        sources["course"],
        ["course_id"],
        ["title", "price"],
    )


@tidy
def numbered_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Assign deterministic, consecutive surrogate keys to attempts in chronological order."""
    sort_columns = (
        "attempt_date",
        "student_id",
        "quiz_id",
        "attempt_number",
        "score",
        "time_spent_seconds",
        "recorded_at",
    )
    attempts = Sources(spark, source_dir)["quiz_attempt"]
    return add_surrogate_keys(
        attempts, "attempt_key", [asc_nulls_last(name) for name in sort_columns]
    )


@tidy
def enrollment_days(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a date spine from the earliest to the latest enrollment date."""
    return build_date_spine(Sources(spark, source_dir)["enrollment"], "enroll_date")
