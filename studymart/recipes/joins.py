"""Recipes for joining tables."""

from pyspark.sql import DataFrame, SparkSession

from studymart.operators.history import join_current_version, point_in_time_join
from studymart.operators.joins import (
    bridge_join,
    chain_join,
    left_join,
    lookup_join,
    star_join,
)
from studymart.plans.derived import derive_archived_versions, derive_course_versions
from studymart.sources.platform import Sources
from studymart.sources.scratch import tidy


@tidy
def courses_with_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join courses to their category names, dropping courses with no matching category."""
    sources = Sources(spark, source_dir)
    return lookup_join(sources["course"], sources["category"], ["category_id"]).select(
        "course_id", "title", "category_name"
    )


@tidy
def attempts_with_instructor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join attempts through quiz and module to get their course and instructor IDs."""
    sources = Sources(spark, source_dir)
    join_path = [
        (sources["quiz"].drop("title"), "quiz_id"),
        (sources["course_module"], "module_id"),
        (sources["course"], "course_id"),
    ]
    attempts = chain_join(sources["quiz_attempt"], join_path)
    return attempts.select(
        "student_id", "quiz_id", "module_id", "course_id", "instructor_id", "score"
    )


@tidy
def named_enrollments(spark: SparkSession, source_dir: str) -> DataFrame:
    """Enrich enrollments with the student name and course title."""
    sources = Sources(spark, source_dir)
    enriched = star_join(
        sources["enrollment"],
        [(sources["student"], "student_id"), (sources["course"], "course_id")],
    )
    return enriched.selectExpr(
        "enrollment_id", "enroll_date", "name AS student_name", "title AS course_title"
    )


@tidy
def course_outlines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join courses to their modules. A course with no modules yields one row with null module columns."""
    sources = Sources(spark, source_dir)
    outlines = left_join(sources["course"], sources["course_module"], ["course_id"])
    return outlines.select("course_id", "title", "module_id", "sequence")


@tidy
def skill_offers(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the courses tagged with each skill, with their prices."""
    sources = Sources(spark, source_dir)
    skill_courses = bridge_join(
        sources["skill"],
        sources["course_skill_tag"],
        sources["course"],
        "skill_id",
        "course_id",
    )
    return skill_courses.select("skill_id", "skill_name", "course_id", "price")


@tidy
def enrollment_prices(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each enrollment to the course's list price as of the enrollment date."""
    sources = Sources(spark, source_dir)
    enriched = point_in_time_join(
        sources["enrollment"],
        derive_course_versions(sources),
        ["course_id"],
        "enroll_date",
    )
    return enriched.select(
        "enrollment_id", "course_id", "enroll_date", "version_no", "price"
    )


@tidy
def courses_with_archived_price(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join source courses to their current version in the archived history, if one exists."""
    sources = Sources(spark, source_dir)
    joined = join_current_version(
        sources["course"], derive_archived_versions(sources), ["course_id"]
    )
    return joined.selectExpr(
        "course_id",
        "price",
        "current IS NULL AS is_new",
        "current.price AS archived_price",
    )
