"""Reconcile the warehouse against its sources."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, desc, explode, lit

from studymart.functions.measures import sum_or_zero
from studymart.operators.history import join_current_version, audit_timeline
from studymart.operators.joins import union_all
from studymart.plans.courses import TRACKED_COLUMNS, with_category
from studymart.plans.facts import (
    REJECT_RULES,
    SKIP_RULES,
    with_exclusion_reason,
    build_quiz_lookup,
)
from studymart.plans.quarantine import quarantine_name
from studymart.plans.schema import WAREHOUSE_TABLES
from studymart.sources.spec import Tables

LOADED = "loaded"


def audit_course_history(dim_course: DataFrame, sources: Tables) -> DataFrame:
    """Check each course's history for gaps and overlaps, and compare its current version with the source.

    ``matches_source`` is null for courses deleted from the source.
    """
    source_courses = with_category(sources["course"], sources["category"], "left")
    match_expr = " AND ".join(f"current.{name} <=> {name}" for name in TRACKED_COLUMNS)
    drift = join_current_version(source_courses, dim_course, ["course_id"]).selectExpr(
        "course_id", f"{match_expr} AS matches_source"
    )
    return audit_timeline(dim_course, ["course_id"]).join(drift, "course_id", "left")


def reconcile_attempts(sources: Tables, dimensions: Tables) -> DataFrame:
    """Count source attempts and sum their scores by load outcome.

    The outcome is ``loaded`` or the first matching exclusion reason. Outcomes with no attempts report zeros.
    """
    attempts = sources["quiz_attempt"]
    validated = with_exclusion_reason(
        attempts, build_quiz_lookup(sources, dimensions), dimensions["dim_student"]
    )
    outcome_column = explode(lit([*SKIP_RULES, *REJECT_RULES, LOADED])).alias("outcome")
    outcomes = attempts.sparkSession.range(1, numPartitions=1).select(outcome_column)
    return (
        union_all(
            [
                validated.selectExpr(
                    f"coalesce(reason, '{LOADED}') AS outcome", "1 AS attempts", "score"
                ),
                outcomes,
            ]
        )
        .groupBy("outcome")
        .agg(
            sum_or_zero("attempts").alias("attempts"),
            sum_or_zero("score").alias("score_sum"),
        )
    )


def quarantine_summary(warehouse: Tables) -> DataFrame:
    """Count quarantined rows by table and reason, in descending order of count."""
    quarantine_tables = {
        spec.name: quarantine_name(spec.name) for spec in WAREHOUSE_TABLES
    }
    rejected = union_all(
        warehouse[quarantine_table].select(lit(name).alias("table_name"), "reason")
        for name, quarantine_table in quarantine_tables.items()
        if quarantine_table in warehouse
    )
    counts = rejected.groupBy("table_name", "reason").agg(count("*").alias("row_count"))
    return counts.orderBy(desc("row_count"), "table_name", "reason")
