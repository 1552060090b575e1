"""Streaming jobs that read only the attempt stream.

The jobs pre-aggregate before updating state, so a hot quiz key or a burst of duplicates is reduced to
one row per task, and the cost of a micro-batch is proportional to its size.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count_if,
    current_timestamp,
    date_add,
    date_from_unix_date,
    datediff,
    expr,
    inline,
    lit,
    struct,
    to_date,
    when,
    window,
)
from pyspark.sql.streaming import DataStreamWriter

from studymart.functions.measures import (
    is_passing,
    rounded_ratio,
    sum_columns,
    threshold_flag,
)
from studymart.operators.calendar import filter_near_dates
from studymart.operators.filters import select_non_null
from studymart.operators.joins import union_all
from studymart.operators.skew import aggregate_in_partitions, choose_task_count_by_rows
from studymart.sources.scratch import stage
from studymart.sources.store import Draft, TableStore
from studymart.streaming.sinks import KeyedTable, write_stream_to_store

FIRST_DELIVERIES = "first_deliveries"
DELIVERED_BY_DAY = "delivered_by_day"
HOURLY_ACTIVITY = "hourly_activity"
EXCLUDED_ATTEMPTS = "set_aside_attempts"
GRADEBOOK = KeyedTable("gradebook", ["student_id", "quiz_id"])
LOW_PASS_ALERTS = KeyedTable("low_pass_alerts", ["quiz_id", "window_start"])


def deduplicate(attempts: DataFrame, store: TableStore) -> DataStreamWriter:
    """Append each attempt once, with its earliest ``recorded_at``, no matter how late its duplicates arrive.

    Each micro-batch is deduplicated against previously delivered attempts, which are stored sorted by day.
    Streaming state holds one row per day, not per attempt, and determines which of the batch's days must be
    read back. In a stream, ``current_timestamp`` is the batch timestamp, even on a retry, so a day recurs
    if and only if its first and last batch timestamps differ.
    """
    dedup_keys = [name for name in attempts.columns if name != "recorded_at"]
    attempt_day = coalesce(to_date("attempt_date"), date_from_unix_date(lit(0))).alias(
        "attempt_day"
    )
    day_state = (
        attempts.select(attempt_day, current_timestamp().alias("batch_time"))
        .groupBy("attempt_day")
        .agg((F.min("batch_time") != F.max("batch_time")).alias("recurs"))
    )

    def merge_duplicates(df: DataFrame) -> DataFrame:
        return df.groupBy(dedup_keys).agg(
            F.min("recorded_at").alias("recorded_at"), F.max("known").alias("known")
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        batch_df = stage(batch_df)
        input_dfs = [
            batch_df.filter("recurs IS NULL").select(
                *attempts.columns, lit(False).alias("known")
            )
        ]
        if DELIVERED_BY_DAY in draft:
            recurring_days = batch_df.filter("recurs").select("attempt_day")
            delivered_df = filter_near_dates(
                draft[DELIVERED_BY_DAY], "attempt_day", recurring_days, margin_days=0
            )
            input_dfs.append(delivered_df.select(*dedup_keys, lit(True).alias("known")))
        combined_df = union_all(input_dfs)
        new_df = (
            aggregate_in_partitions(
                combined_df,
                dedup_keys,
                merge_duplicates,
                choose_task_count_by_rows(combined_df),
            )
            .filter("NOT known")
            .drop("known")
        )
        draft.append(FIRST_DELIVERIES, new_df.sortWithinPartitions(attempt_day))
        draft.append(
            DELIVERED_BY_DAY,
            draft.last_written(FIRST_DELIVERIES).select(attempt_day, *dedup_keys),
        )

    stream = union_all([attempts, day_state])
    tables = [FIRST_DELIVERIES, DELIVERED_BY_DAY]
    return write_stream_to_store(
        stream, store, FIRST_DELIVERIES, process_batch, mode="update", growing=tables
    )


def hourly_activity(
    attempts: DataFrame, store: TableStore, max_delay_hours: int = 24
) -> DataStreamWriter:
    """Maintain hourly attempt counts, pass counts and mean scores. Undated and late rows go to a side table.

    Lateness is based on each row's own arrival delay, so the result does not depend on batch boundaries.
    """
    is_on_time = expr(
        f"(recorded_at <= attempt_date + INTERVAL {max_delay_hours} HOURS) IS TRUE"
    )
    additive_columns = ["attempts", "passed", "scored", "score_sum"]

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        reason = expr("if(attempt_date IS NULL, 'no_date', 'late')")
        draft.append(
            EXCLUDED_ATTEMPTS, batch_df.filter(~is_on_time).withColumn("reason", reason)
        )
        metrics_df = batch_df.filter(is_on_time).select(
            window("attempt_date", "1 hour").start.alias("window_start"),
            lit(1).alias("attempts"),
            threshold_flag("score").alias("passed"),
            col("score").isNotNull().cast("int").alias("scored"),
            col("score").alias("score_sum"),
        )
        if HOURLY_ACTIVITY in draft:
            metrics_df = metrics_df.unionByName(
                draft[HOURLY_ACTIVITY].drop("avg_score")
            )
        hourly_df = metrics_df.groupBy("window_start").agg(
            *sum_columns(*additive_columns)
        )
        draft.replace(
            HOURLY_ACTIVITY,
            hourly_df.withColumn("avg_score", rounded_ratio("score_sum", "scored")),
        )

    return write_stream_to_store(
        attempts, store, HOURLY_ACTIVITY, process_batch, growing=[EXCLUDED_ATTEMPTS]
    )


def low_pass_alerts(
    attempts: DataFrame,
    store: TableStore,
    days: int = 7,
    min_attempts: int = 10,
    below_pct: int = 40,
) -> DataStreamWriter:
    """Maintain low pass rate alerts per quiz and sliding window. Late attempts can raise or clear an alert.

    One state row holds the counts of ``days`` consecutive windows, so an attempt updates at most two rows.
    """
    attempts_with_block = select_non_null(
        attempts, "quiz_id", "attempt_date", "score"
    ).withColumn(
        "block",
        to_date(window("attempt_date", f"{2 * days - 1} days", f"{days} days").start),
    )

    def aggregate_window(offset_days: int) -> Column:
        in_window = datediff("attempt_date", "block").between(
            offset_days, offset_days + days - 1
        )
        return struct(
            date_add("block", offset_days).alias("window_start"),
            count_if(in_window).alias("attempts"),
            count_if(in_window & is_passing()).alias("passed"),
        )

    def process_batch(draft: Draft, batch_df: DataFrame) -> None:
        # Counts only increase, so a window below min_attempts cannot have an existing alert to clear.
        eligible_windows = batch_df.select("quiz_id", inline("windows")).filter(
            col("attempts") >= min_attempts
        )
        LOW_PASS_ALERTS.upsert(
            draft,
            eligible_windows,
            delete_where=expr(f"100 * passed >= {below_pct} * attempts"),
        )

    blocks = attempts_with_block.groupBy("quiz_id", "block").agg(
        array(*map(aggregate_window, range(days))).alias("windows")
    )
    return write_stream_to_store(
        blocks, store, LOW_PASS_ALERTS.name, process_batch, mode="update"
    )


def gradebook(attempts: DataFrame, store: TableStore) -> DataStreamWriter:
    """Maintain the best score, latest score and first pass time per student and quiz, regardless of arrival order."""
    latest_attempt = F.max(struct("attempt_date", "score"))
    grades = (
        select_non_null(attempts, "student_id", "quiz_id", "attempt_date", "score")
        .groupBy("student_id", "quiz_id")
        .agg(
            F.max("score").alias("best_score"),
            latest_attempt["attempt_date"].alias("latest_at"),
            latest_attempt["score"].alias("latest_score"),
            F.min(when(is_passing(), col("attempt_date"))).alias("first_pass_at"),
        )
    )
    return write_stream_to_store(
        grades, store, GRADEBOOK.name, GRADEBOOK.upsert, mode="update"
    )
