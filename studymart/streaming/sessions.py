"""Sessionize attempts, allowing arbitrarily late data to extend or merge study sessions.

Spark's built-in session windows either drop late rows or rewrite every session on every batch. Instead,
each micro-batch sessionizes its attempts together with the same students' stored attempts on nearby
dates, and writes only the sessions that changed. Time is bucketed into slots as long as the session gap,
so a slot never spans two sessions and a session can be keyed by its first slot.
"""

from datetime import timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    count_if,
    datediff,
    explode,
    expr,
    lag,
    lit,
    sequence,
    to_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from studymart.functions.measures import is_passing
from studymart.operators.calendar import filter_near_dates
from studymart.operators.filters import select_non_null
from studymart.operators.joins import lookup_join, union_all
from studymart.operators.skew import HotKeys
from studymart.sources.scratch import observe_metrics, stage
from studymart.sources.store import Draft, Snapshot, TableStore
from studymart.streaming.sinks import KeyedTable, write_stream_to_store

_ATTEMPTS = "session_attempts"
_SESSIONS = KeyedTable("study_sessions", ["student_id", "first_slot"])
_LONG_SESSIONS = "long_sessions"
# Sessions crossing more day boundaries than this are tracked, so only batches with that student read a wider range.
_DEFAULT_LOOKAROUND_DAYS = 1
_SLOT_KEYS = ["student_id", "slot"]


def study_sessions(
    attempts: DataFrame, store: TableStore, gap_minutes: int = 30
) -> DataStreamWriter:
    """Maintain each student's sessions: sequences of attempts that start at most ``gap_minutes`` apart."""

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        new_attempts = select_non_null(
            batch_df, "student_id", "attempt_date", also=("quiz_id", "score")
        )
        draft.append(
            _ATTEMPTS,
            new_attempts.withColumn(
                "day", to_date("attempt_date")
            ).sortWithinPartitions("day"),
        )
        changed_df = _compute_changed_sessions(
            _read_new_and_adjacent_attempts(
                draft, timedelta(minutes=gap_minutes).days + 1
            ),
            gap_minutes,
        )
        is_long = (
            datediff("last_attempt_at", "session_start") > _DEFAULT_LOOKAROUND_DAYS
        )
        changed_df, observation = observe_metrics(changed_df, long=count_if(is_long))
        _SESSIONS.upsert(draft, changed_df, delete_where=col("attempts") == 0)
        if observation.get["long"]:
            range_exprs = [
                "student_id",
                "to_date(session_start) AS first_day",
                "to_date(last_attempt_at) AS last_day",
            ]
            existing_ranges = [draft[_LONG_SESSIONS]] if _LONG_SESSIONS in draft else []
            date_ranges = union_all(
                [
                    draft.last_written(_SESSIONS.name)
                    .filter(is_long)
                    .selectExpr(*range_exprs),
                    *existing_ranges,
                ]
            )
            longest_ranges = date_ranges.groupBy("student_id", "first_day").agg(
                F.max("last_day").alias("last_day")
            )
            draft.replace(_LONG_SESSIONS, longest_ranges)

    return write_stream_to_store(
        attempts, store, _SESSIONS.name, process_batch, growing=[_ATTEMPTS]
    )


def _read_new_and_adjacent_attempts(draft: Draft, gap_days: int) -> DataFrame:
    """Return the batch's attempts, flagged ``is_new``, and the same students' stored attempts on nearby dates.

    The dates read fully cover every stored session that a new attempt could become part of.
    """
    new_attempts = draft.last_written(_ATTEMPTS).withColumn("is_new", lit(True))
    if _ATTEMPTS not in draft.base:
        return new_attempts
    days = new_attempts.select("day")
    if _LONG_SESSIONS in draft:
        is_near_session = expr(
            f"day BETWEEN first_day - {gap_days} AND last_day + {gap_days}"
        )
        date_ranges = lookup_join(
            new_attempts, draft[_LONG_SESSIONS], ["student_id"], where=is_near_session
        ).select("first_day", "last_day")
        days = days.union(
            date_ranges.distinct().select(explode(sequence("first_day", "last_day")))
        )
    existing_df = filter_near_dates(
        draft.base[_ATTEMPTS], "day", days, gap_days + _DEFAULT_LOOKAROUND_DAYS
    )
    adjacent_attempts = lookup_join(
        existing_df,
        new_attempts.select("student_id").distinct(),
        ["student_id"],
        "left_semi",
    )
    return new_attempts.unionByName(
        stage(adjacent_attempts).withColumn("is_new", lit(False))
    )


def _compute_changed_sessions(attempts: DataFrame, gap_minutes: int) -> DataFrame:
    slotted_df = attempts.withColumn(
        "slot", window("attempt_date", f"{gap_minutes} minutes").start
    )
    hot_keys = HotKeys(attempts, ["student_id"])
    is_hot = hot_keys.contain(["student_id"])
    non_skewed_df = slotted_df.filter(~is_hot).selectExpr(
        "*", "attempt_date AS first_at", "attempt_date AS last_at"
    )
    changed_df = _summarize(_sessionize(non_skewed_df, gap_minutes))
    if not hot_keys:
        return changed_df
    return changed_df.unionByName(
        _summarize(_sessionize_by_slot(slotted_df.filter(is_hot), gap_minutes))
    )


def _sessionize(intervals: DataFrame, gap_minutes: int) -> DataFrame:
    """Assign each time interval its session's ``first_slot``, keeping only sessions with new attempts."""
    student_window = Window.partitionBy("student_id").orderBy("first_at")
    is_same_session = col("first_at") <= lag("last_at").over(student_window) + expr(
        f"INTERVAL {gap_minutes} MINUTES"
    )
    return (
        intervals.withColumn(
            "_starts", when(is_same_session, None).otherwise(col("slot"))
        )
        .withColumn("first_slot", F.max("_starts").over(student_window))
        .withColumn(
            "_changed",
            F.max("is_new").over(Window.partitionBy("student_id", "first_slot")),
        )
        .filter("_changed")
        .drop("_starts", "_changed")
    )


def _sessionize_by_slot(attempts: DataFrame, gap_minutes: int) -> DataFrame:
    """Sessionize students with too many attempts for a single window partition.

    Pre-aggregate to slots, which are few per day, sessionize those, and join the result back to the attempts.
    """
    slots = attempts.groupBy(_SLOT_KEYS).agg(
        F.min("attempt_date").alias("first_at"),
        F.max("attempt_date").alias("last_at"),
        F.max("is_new").alias("is_new"),
    )
    return lookup_join(
        attempts,
        stage(_sessionize(slots, gap_minutes).select(*_SLOT_KEYS, "first_slot")),
        _SLOT_KEYS,
    )


def _summarize(sessionized_df: DataFrame) -> DataFrame:
    """Return one row per session, plus a tombstone for each stored slot whose session may have merged into another."""
    session_columns = "first_slot, attempt_date, quiz_id, score"
    tombstone_exprs = "if(is_new, NULL, nullif(slot, first_slot)), NULL, NULL, NULL"
    stacked_df = sessionized_df.selectExpr(
        "student_id",
        f"stack(2, {session_columns}, {tombstone_exprs}) AS ({session_columns})",
    )
    return (
        stacked_df.filter("first_slot IS NOT NULL")
        .groupBy(*_SESSIONS.keys)
        .agg(
            F.min("attempt_date").alias("session_start"),
            F.max("attempt_date").alias("last_attempt_at"),
            count("attempt_date").alias("attempts"),
            count_distinct("quiz_id").alias("quizzes"),
            count_if(is_passing()).alias("passed"),
        )
    )


def read_sessions(tables: Snapshot) -> DataFrame:
    """Return the current sessions, including those still open."""
    return _SESSIONS.read(tables).drop("first_slot")
