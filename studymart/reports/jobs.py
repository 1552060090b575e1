"""Standalone report jobs that read a source directory and build the warehouse tables they need."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studymart.operators.history import snapshot_as_of
from studymart.plans import sandbox
from studymart.plans.derived import derive_course_versions, derive_warehouse
from studymart.reports import (
    catalog,
    dashboard,
    drilldown,
    export,
    inspection,
    pricing,
    restatement,
)
from studymart.sources.platform import Sources
from studymart.sources.scratch import create_scratch_folder, create_scratch_store, tidy
from studymart.sources.spec import Tables


def _build_warehouse(spark: SparkSession, source_dir: str) -> Tables:
    return derive_warehouse(Sources(spark, source_dir))


@tidy
def pass_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the pass rate by course category as of the attempt, with a grand total."""
    return dashboard.pass_rate_by_category(_build_warehouse(spark, source_dir))


@tidy
def score_by_category_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the average score by category and quarter, with all subtotals."""
    return dashboard.score_by_category_quarter(_build_warehouse(spark, source_dir))


@tidy
def instructor_ranking(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank instructors by the average score in their courses."""
    return dashboard.instructor_ranking(_build_warehouse(spark, source_dir))


@tidy
def score_by_time_spent(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the average score for each of three time-spent buckets."""
    return dashboard.score_by_time_spent(_build_warehouse(spark, source_dir))


@tidy
def attempt_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the drop-off from first attempts to later attempts."""
    return dashboard.attempt_funnel(_build_warehouse(spark, source_dir))


@tidy
def refresh_dashboard_tables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, publish the five dashboard reports, and reconcile them with the fact table."""
    warehouse = sandbox.full_load(Sources(spark, source_dir)).after
    return dashboard.publish_dashboard(warehouse, create_scratch_store(spark))


@tidy
def export_attempt_mart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, export it as a denormalized table in monthly CSV files, and read the export back."""
    warehouse = sandbox.full_load(Sources(spark, source_dir)).after
    return export.export_mart(warehouse, create_scratch_folder(spark, "mart").path)


@tidy
def fact_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return five rows of the stored fact table, with all columns."""
    return inspection.fact_preview(
        sandbox.with_facts(Sources(spark, source_dir)).read()
    )


@tidy
def top_student_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top ten (student name, course title) pairs by average score."""
    return inspection.top_student_courses(_build_warehouse(spark, source_dir))


@tidy
def course_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the full version history of each course."""
    return inspection.course_history(derive_course_versions(Sources(spark, source_dir)))


@tidy
def courses_valid_on(
    spark: SparkSession, source_dir: str, day: date = date(2024, 7, 1)
) -> DataFrame:
    """Return a snapshot of the course dimension as of ``day``."""
    return snapshot_as_of(derive_course_versions(Sources(spark, source_dir)), day).drop(
        "course_key"
    )


@tidy
def course_catalog(spark: SparkSession, source_dir: str) -> DataFrame:
    """List courses with their category and instructor names."""
    return catalog.course_catalog(Sources(spark, source_dir))


@tidy
def enrollments_per_course(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count enrollments per course, including courses with no enrollments."""
    return catalog.enrollments_per_course(Sources(spark, source_dir))


@tidy
def course_skills(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the skills that each course teaches."""
    return catalog.course_skills(Sources(spark, source_dir))


@tidy
def course_changes(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the changes to each course between consecutive extracts."""
    return catalog.course_changes(Sources(spark, source_dir))


@tidy
def calendar_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up activity by month, quarter and year, with a grand total."""
    return drilldown.calendar_rollup(_build_warehouse(spark, source_dir))


@tidy
def cohort_attempt_cube(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build a cube over signup cohort, category and attempt number."""
    return drilldown.cohort_attempt_cube(_build_warehouse(spark, source_dir))


@tidy
def instructor_rank_by_quarter(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rank instructors within each quarter and include their rank from the previous quarter."""
    return drilldown.instructor_rank_by_quarter(_build_warehouse(spark, source_dir))


@tidy
def top_courses_per_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the top five courses in each category by student count."""
    return drilldown.top_courses_per_category(_build_warehouse(spark, source_dir))


@tidy
def daily_activity_trend(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily, rolling seven-day and cumulative activity over a continuous date range."""
    return drilldown.daily_activity_trend(_build_warehouse(spark, source_dir))


@tidy
def pass_rate_by_skill(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the reach and pass rate of each skill."""
    sources = Sources(spark, source_dir)
    return drilldown.pass_rate_by_skill(
        derive_warehouse(sources), sources["course_skill_tag"], sources["skill"]
    )


@tidy
def category_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how attempts would be reclassified under each course's current category."""
    return restatement.category_restatement(_build_warehouse(spark, source_dir))


@tidy
def instructor_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count attempts attributed to an instructor who did not teach the course at the time."""
    return restatement.instructor_restatement(Sources(spark, source_dir))


@tidy
def late_arrival_restatement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Report how late-arriving attempts change monthly metrics after month-end close."""
    return restatement.late_arrival_restatement(
        Sources(spark, source_dir)["quiz_attempt"]
    )


@tidy
def enrollment_value_by_month(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly enrollment value at both enrollment-date and current prices."""
    sources = Sources(spark, source_dir)
    return pricing.enrollment_value_by_month(
        sources["enrollment"], derive_course_versions(sources)
    )


@tidy
def price_change_impact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count enrollments in the 30 days before and after each price change."""
    sources = Sources(spark, source_dir)
    return pricing.price_change_impact(
        sources["enrollment"], derive_course_versions(sources)
    )
