"""Standalone data quality jobs that run against a source directory."""

from pyspark.sql import DataFrame, SparkSession

from studymart.plans import sandbox
from studymart.plans.derived import derive_course_versions, derive_dimensions
from studymart.plans.schema import WAREHOUSE_TABLES
from studymart.quality import source_checks, warehouse_checks
from studymart.sources.platform import Sources
from studymart.sources.scratch import stage, tidy


@tidy
def table_inventory(spark: SparkSession, source_dir: str) -> DataFrame:
    """List the declared tables with their row counts, excluding warehouse tables."""
    all_tables = {
        **Sources(spark, source_dir),
        **{spec.name: spec.empty(spark) for spec in WAREHOUSE_TABLES},
    }
    return source_checks.source_inventory(all_tables)


@tidy
def column_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Profile each source column's schema definition and observed nulls."""
    return source_checks.source_profile(Sources(spark, source_dir))


@tidy
def check_primary_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find natural keys in the sources that are duplicated or contain nulls."""
    return source_checks.find_key_violations(Sources(spark, source_dir))


@tidy
def check_foreign_key(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find foreign keys in the sources that have no matching parent row."""
    return source_checks.find_foreign_key_violations(Sources(spark, source_dir))


@tidy
def check_not_null(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count source rows with nulls in columns the warehouse requires."""
    return source_checks.count_missing_values(Sources(spark, source_dir))


@tidy
def check_bounds(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find source values that exceed the length or numeric range of their warehouse column."""
    return source_checks.find_oversized_values(Sources(spark, source_dir))


@tidy
def audit_course_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Check each course's history for gaps, overlaps and drift from the source."""
    sources = Sources(spark, source_dir)
    return warehouse_checks.audit_course_history(
        stage(derive_course_versions(sources)), sources
    )


@tidy
def reconcile_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Summarize source attempts by load outcome."""
    sources = Sources(spark, source_dir)
    return warehouse_checks.reconcile_attempts(sources, derive_dimensions(sources))


@tidy
def quarantine_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load and count quarantined rows by table and reason."""
    return warehouse_checks.quarantine_summary(
        sandbox.full_load(Sources(spark, source_dir)).after
    )
