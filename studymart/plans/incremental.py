"""Incremental loads of newly arrived attempts. Batches are numbered, and replaying one is a no-op."""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, expr, lit, to_date

from studymart.functions.dates import month_label
from studymart.functions.measures import sum_columns, threshold_flag
from studymart.operators.filters import select_non_null
from studymart.operators.skew import aggregate_in_partitions, choose_task_count_by_rows
from studymart.plans.dimensions import load_calendar
from studymart.plans.facts import append_facts
from studymart.plans.links import with_course
from studymart.plans.receipts import STREAM_FEED, register_feed_attempts
from studymart.plans.schema import DIM_DATE, FACT
from studymart.session import run_in_parallel
from studymart.sources.scratch import (
    ScratchScope,
    observe_metrics,
    create_scratch_folder,
    stage,
)
from studymart.sources.spec import Tables
from studymart.sources.store import BATCH_NO, Draft, Snapshot, TableStore

DAILY_SUMMARY = "course_daily_summary"

_BATCH_FEED = "attempt_batches"


def add_attempts(
    draft: Draft, attempts: DataFrame, routes: DataFrame, feed: str
) -> None:
    """Append attempts to the fact table, deduplicating across feeds, and extend the date dimension to cover them."""
    with ScratchScope():
        batch = register_feed_attempts(draft, feed, attempts)
        loads = {
            DIM_DATE.name: partial(load_calendar, draft, batch.span()),
            FACT.name: partial(
                append_facts, draft, batch, routes, micro_batch=feed == STREAM_FEED
            ),
        }
        run_in_parallel(draft.spark, loads)


def append_fact_batch(
    store: TableStore, batch_no: int, attempts: DataFrame, routes: DataFrame
) -> bool:
    """Publish a batch of attempts using the lookup from ``build_quiz_lookup``. Return False if already loaded."""
    return store.apply_once(
        _BATCH_FEED,
        batch_no,
        lambda draft: add_attempts(draft, attempts, routes, _BATCH_FEED),
    )


def summarize_fact_batches(warehouse: Snapshot) -> DataFrame:
    """Aggregate facts by batch and attempt month, including each batch's surrogate key range."""
    month = expr("date_key div 100").alias("month")
    totals = (
        warehouse.with_batch_no(FACT.name)
        .groupBy(BATCH_NO, month)
        .agg(
            count("*").alias("facts"),
            F.sum("pass_flag").alias("passed"),
            F.sum("score").alias("score_sum"),
            F.min("attempt_key").alias("first_key"),
            F.max("attempt_key").alias("last_key"),
        )
    )
    batch_window = Window.partitionBy(BATCH_NO)
    return totals.select(
        BATCH_NO,
        expr("format_string('%04d-%02d', month div 100, month % 100)").alias(
            "attempt_month"
        ),
        "facts",
        "passed",
        "score_sum",
        F.min("first_key").over(batch_window).alias("batch_first_key"),
        F.max("last_key").over(batch_window).alias("batch_last_key"),
    )


def merge_summary_batch(
    store: TableStore, batch_no: int, attempts: DataFrame, sources: Tables
) -> bool:
    """Merge a batch of attempts, including late-arriving ones, into the daily summary per course.

    All metrics can be re-aggregated, so earlier attempts are not reread and only the affected month
    partitions are overwritten. Return False if the batch was already merged.
    """

    def merge(draft: Draft) -> None:
        with create_scratch_folder(store.spark, "summary") as scratch:
            metrics = stage(
                _to_summary_metrics(attempts, sources, batch_no), folder=scratch
            )
            summary, month = _merge_metrics(metrics), month_label("attempt_day")
            if DAILY_SUMMARY in draft:
                summary, observation = observe_metrics(
                    summary, months=collect_set(month)
                )
                batch_summary = stage(summary, folder=scratch)
                summary = _merge_metrics(
                    batch_summary.unionByName(
                        draft.partitions(DAILY_SUMMARY, observation.get["months"])
                    )
                )
            draft.replace_partitions(DAILY_SUMMARY, summary, month)

    return store.apply_once(DAILY_SUMMARY, batch_no, merge)


def _to_summary_metrics(
    attempts: DataFrame, sources: Tables, batch_no: int
) -> DataFrame:
    return with_course(
        select_non_null(attempts, "quiz_id", "attempt_date", "score"), sources
    ).select(
        "course_id",
        to_date("attempt_date").alias("attempt_day"),
        lit(1).alias("attempts"),
        threshold_flag("score").alias("passed"),
        col("score").alias("score_sum"),
        col("score").alias("best_score"),
        lit(batch_no).alias("first_batch"),
        lit(batch_no).alias("last_batch"),
    )


def _merge_metrics(figures: DataFrame) -> DataFrame:
    return aggregate_in_partitions(
        figures,
        ["course_id", "attempt_day"],
        _aggregate_by_course_and_day,
        choose_task_count_by_rows(figures),
    )


def _aggregate_by_course_and_day(figures: DataFrame) -> DataFrame:
    return figures.groupBy("course_id", "attempt_day").agg(
        *sum_columns("attempts", "passed", "score_sum"),
        F.max("best_score").alias("best_score"),
        F.min("first_batch").alias("first_batch"),
        F.max("last_batch").alias("last_batch"),
    )
