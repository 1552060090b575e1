"""Track whether students start a course soon after enrolling, from two streams that may both have late data.

A stream-stream join would keep every attempt in state and emit every matching pair. Instead, attempts
are pre-aggregated by student, course and day, and each micro-batch recomputes only the enrollments it
can affect, reading only the stored dates near its own.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, datediff, to_date
from pyspark.sql.streaming import DataStreamWriter

from studymart.functions.measures import sum_columns
from studymart.operators.calendar import filter_near_dates
from studymart.operators.filters import select_non_null
from studymart.operators.joins import lookup_join, union_all
from studymart.plans.links import with_course
from studymart.session import run_in_parallel
from studymart.sources.platform import ENROLLMENT
from studymart.sources.scratch import create_scratch_folder, stage
from studymart.sources.spec import Tables
from studymart.sources.store import Draft, TableStore
from studymart.streaming.sinks import KeyedTable, write_stream_to_store

ACTIVATION = KeyedTable("enrollment_activation", ["enrollment_id"])

_ACTIVE_DAYS = "active_days"
_JOIN_KEYS = ["student_id", "course_id"]


def enrollment_activation(
    enrollments: DataFrame,
    attempts: DataFrame,
    sources: Tables,
    store: TableStore,
    days: int = 14,
) -> DataStreamWriter:
    """Maintain, per enrollment, the student's attempt count in that course within the first ``days`` days."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_enrollments = batch_df.filter("enrollment_id IS NOT NULL").select(
            ENROLLMENT.names
        )
        active_days = (
            with_course(
                select_non_null(batch_df, "student_id", "quiz_id", "attempt_date"),
                sources,
            )
            .groupBy(*_JOIN_KEYS, to_date("attempt_date").alias("day"))
            .agg(
                count("*").alias("attempts"),
                F.min("attempt_date").alias("first_attempt_at"),
            )
        )
        appends = {
            ENROLLMENT.name: partial(
                draft.append,
                ENROLLMENT.name,
                new_enrollments.sortWithinPartitions("enroll_date"),
            ),
            _ACTIVE_DAYS: partial(
                draft.append, _ACTIVE_DAYS, active_days.sortWithinPartitions("day")
            ),
        }
        run_in_parallel(draft.spark, appends)
        with create_scratch_folder(draft.spark, "activation") as scratch:
            to_recompute = draft.last_written(ENROLLMENT.name)
            if ENROLLMENT.name in draft.base:
                new_active_days = draft.last_written(_ACTIVE_DAYS)
                existing_df = filter_near_dates(
                    draft.base[ENROLLMENT.name],
                    "enroll_date",
                    new_active_days.select("day"),
                    days,
                )
                affected_df = lookup_join(
                    existing_df,
                    new_active_days.select(_JOIN_KEYS).distinct(),
                    _JOIN_KEYS,
                    "left_semi",
                )
                to_recompute = to_recompute.unionByName(
                    stage(affected_df, folder=scratch)
                )
            nearby_active_days = filter_near_dates(
                draft[_ACTIVE_DAYS], "day", to_recompute.select("enroll_date"), days
            )
            ACTIVATION.upsert(
                draft, _join_active_days(to_recompute, nearby_active_days, days)
            )

    combined_stream = union_all([enrollments, attempts])
    return write_stream_to_store(
        combined_stream,
        store,
        ACTIVATION.name,
        process_batch,
        growing=[ENROLLMENT.name, _ACTIVE_DAYS],
    )


def _join_active_days(
    enrollments: DataFrame, active_days: DataFrame, days: int
) -> DataFrame:
    """Compute the activation metrics for each enrollment.

    Enrollments with the same student, course and date share one result, so the range join runs at
    daily grain on both sides.
    """
    group_keys = [*_JOIN_KEYS, "enroll_date"]
    in_window = datediff("day", "enroll_date").between(0, days - 1)
    metrics_df = (
        lookup_join(
            active_days,
            select_non_null(enrollments, *group_keys).distinct(),
            _JOIN_KEYS,
            where=in_window,
        )
        .groupBy(group_keys)
        .agg(
            *sum_columns("attempts"),
            F.min("first_attempt_at").alias("first_attempt_at")
        )
    )
    return lookup_join(enrollments, metrics_df, group_keys, "left").selectExpr(
        "enrollment_id",
        "coalesce(attempts, 0) AS attempts",
        "first_attempt_at",
        "attempts IS NOT NULL AS activated",
    )
