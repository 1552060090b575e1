"""Keep the warehouse and the dashboard's pass rate KPI up to date between full loads."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, when
from pyspark.sql.streaming import DataStreamWriter

from studymart.functions.measures import percent, sum_or_zero, sum_columns
from studymart.operators.olap import TOTAL_MASK, rollup_totals
from studymart.operators.screening import Screening
from studymart.plans import courses
from studymart.plans.facts import (
    EXCLUDED_ATTEMPT_TABLES,
    select_fact_columns,
    validate_attempts,
)
from studymart.plans.incremental import add_attempts
from studymart.plans.quarantine import quarantine, quarantine_name
from studymart.plans.receipts import RECEIPTS, STREAM_FEED
from studymart.plans.schema import DIM_COURSE, FACT
from studymart.reports.dashboard import ALL_CATEGORIES
from studymart.reports.star import aggregate_facts, with_attributes
from studymart.session import run_in_parallel
from studymart.sources.spec import ColumnSpec, Tables, TableSpec
from studymart.sources.store import Draft, TableStore
from studymart.streaming.sinks import write_stream_to_store

LIVE_PASS_RATE = "live_pass_rate"
COURSES_SEEN = TableSpec(
    "courses_seen",
    (ColumnSpec("course_id", "bigint"), ColumnSpec("last_extract", "timestamp_ntz")),
)


def load_facts(
    attempts: DataFrame, routes: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Append incoming attempts to the store's fact table, resolving keys with the ``build_quiz_lookup`` result.

    Attempts that a load has already ingested from the source are skipped, and later incremental loads skip
    those ingested here. An attempt whose quiz or student is newer than the lookup and dimensions is
    retained for the next load to retry.
    """
    process_batch = partial(add_attempts, routes=routes, feed=STREAM_FEED)
    return write_stream_to_store(
        attempts,
        store,
        FACT.name,
        process_batch,
        growing=[FACT.name, *EXCLUDED_ATTEMPT_TABLES, RECEIPTS],
    )


def load_course_history(
    snapshots: DataFrame, categories: DataFrame, store: TableStore
) -> DataStreamWriter:
    """Merge incoming full or partial course extracts into the stored history.

    Each course's latest extract time is tracked as a high-water mark. A row with the same timestamp is
    skipped, and an older one is quarantined, because merging it would undo newer changes.
    """

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        last_extracts = draft.or_empty(COURSES_SEEN)
        base_screening = courses.validate_courses(
            courses.archived_extracts(batch_df).join(
                last_extracts, "course_id", "left"
            ),
            categories,
        )
        screening = Screening(
            base_screening.rows,
            skip={"repeat": "extracted_at <=> last_extract"} | base_screening.skip,
            reject={"out_of_order": "(extracted_at < last_extract) IS TRUE"}
            | base_screening.reject,
        )
        extract_times = last_extracts.union(
            batch_df.select("course_id", "extracted_at")
        )
        updated_last_extracts = extract_times.groupBy("course_id").agg(
            F.max("last_extract").alias("last_extract")
        )
        writes = {
            "history": lambda: courses.store_versions(
                draft, screening, courses.last_course_key(draft)
            ),
            "quarantine": lambda: quarantine(
                draft, DIM_COURSE.name, screening.labelled(), append=True
            ),
            "seen": lambda: draft.replace(COURSES_SEEN.name, updated_last_extracts),
        }
        run_in_parallel(draft.spark, writes)

    return write_stream_to_store(
        snapshots,
        store,
        DIM_COURSE.name,
        process_batch,
        growing=[quarantine_name(DIM_COURSE.name)],
    )


def live_pass_rate(
    attempts: DataFrame, routes: DataFrame, dimensions: Tables, store: TableStore
) -> DataStreamWriter:
    """Maintain the pass rate per category and overall, for attempts that pass fact table validation."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        star_tables = {
            **dimensions,
            FACT.name: select_fact_columns(
                validate_attempts(
                    batch_df, routes, dimensions["dim_student"]
                ).accepted()
            ),
        }
        metrics_df = with_attributes(
            aggregate_facts(star_tables, "course_key"),
            star_tables,
            dim_course=["category"],
        ).selectExpr(
            "category", "attempts AS total_attempts", "passed AS passed_attempts"
        )
        if LIVE_PASS_RATE in draft:
            metrics_df = metrics_df.unionByName(
                draft[LIVE_PASS_RATE].filter("NOT is_total").select(metrics_df.columns)
            )
        measures = [
            sum_or_zero("total_attempts").alias("total_attempts"),
            *sum_columns("passed_attempts"),
        ]
        is_total = col(TOTAL_MASK) == 1
        updated_df = rollup_totals(metrics_df, ["category"], measures).select(
            is_total.alias("is_total"),
            when(is_total, ALL_CATEGORIES).otherwise(col("category")).alias("category"),
            "total_attempts",
            "passed_attempts",
            percent("passed_attempts", "total_attempts").alias("pass_rate_pct"),
        )
        draft.replace(LIVE_PASS_RATE, updated_df)

    return write_stream_to_store(attempts, store, LIVE_PASS_RATE, process_batch)
