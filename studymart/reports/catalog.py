"""Course catalog reports built directly from the source tables, without validation or cleansing."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import asc_nulls_last, col, desc, lag, row_number

from studymart.operators.joins import bridge_join, star_join
from studymart.operators.merge import any_differs
from studymart.plans.courses import TRACKED_COLUMNS, with_category
from studymart.sources.spec import Tables


def course_catalog(sources: Tables) -> DataFrame:
    """Return courses with their category and instructor names, dropping those missing a category or instructor."""
    lookups = [
        (sources["category"], "category_id"),
        (sources["instructor"], "instructor_id"),
    ]
    enriched = star_join(sources["course"], lookups)
    columns = [
        "course_id",
        "title AS course_title",
        "category_name",
        "name AS instructor_name",
        "price",
    ]
    return enriched.selectExpr(*columns).orderBy("course_id")


def enrollments_per_course(sources: Tables) -> DataFrame:
    """Return enrollment counts per course in descending order, including courses with no enrollments."""
    counts = sources["enrollment"].groupBy("course_id").count()
    return (
        sources["course"]
        .join(counts, "course_id", "left")
        .selectExpr(
            "course_id",
            "title AS course_title",
            "coalesce(count, 0) AS total_enrollments",
        )
        .orderBy(desc("total_enrollments"), "course_id")
        .drop("course_id")
    )


def course_skills(sources: Tables) -> DataFrame:
    """Return one row per tag with a matching course and skill, ordered by course title."""
    tags = bridge_join(
        sources["course"],
        sources["course_skill_tag"],
        sources["skill"],
        "course_id",
        "skill_id",
    )
    sorted_tags = tags.orderBy(asc_nulls_last("title"), "course_id", "skill_id")
    return sorted_tags.selectExpr("title AS course_title", "skill_name")


def course_changes(sources: Tables) -> DataFrame:
    """Return changes to tracked columns between consecutive snapshots of each course.

    ``null_only`` flags rows where every change is to or from null, which only a null-safe comparison detects.
    """
    snapshots = with_category(
        sources["course_snapshot"].drop("instructor_id").distinct(), sources["category"]
    )
    course_window = Window.partitionBy("course_id").orderBy("extracted_at")
    comparison_columns = [
        column
        for name in TRACKED_COLUMNS
        for column in (
            lag(name).over(course_window).alias(f"old_{name}"),
            col(name).alias(f"new_{name}"),
        )
    ]
    return (
        snapshots.select(
            "course_id",
            "extracted_at",
            *comparison_columns,
            row_number().over(course_window).alias("position"),
        )
        .filter((col("position") > 1) & any_differs(TRACKED_COLUMNS, null_safe=True))
        .withColumn("null_only", ~any_differs(TRACKED_COLUMNS, null_safe=False))
        .drop("position")
    )
