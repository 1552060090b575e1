"""Track received attempts so that each is ingested exactly once.

The same attempt can arrive through several *feeds*, such as the batch source table and a stream.
Attempts have no ID, and identical rows are legitimate repeats, so the warehouse keeps the maximum number of
copies of a row delivered by any one feed. A receipt records how many ``copies`` a feed delivered and how many
were ingested (``taken``). Receipts are sorted by arrival day, and only the days in the incoming batch are read.
"""

from collections.abc import Collection
from dataclasses import dataclass
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    date_from_unix_date,
    explode,
    greatest,
    least,
    lit,
    to_date,
    unix_date,
    when,
    xxhash64,
)

from studymart.functions.measures import sum_or_zero
from studymart.operators.joins import union_all
from studymart.operators.skew import Profile, choose_partition_count
from studymart.session import get_large_table_codec
from studymart.sources.files import list_input_files
from studymart.sources.platform import QUIZ_ATTEMPT
from studymart.sources.scratch import stage
from studymart.sources.store import Draft, Snapshot

RECEIPTS = "attempt_receipts"
SOURCE_FEED, STREAM_FEED = "source", "stream"

_SOURCE_FILES = "attempt_source_files"
# Counter keys in ``marks``: source rows, rows ingested from other feeds but not yet in the source, and erased rows.
_IN_SOURCE = "attempts_in_source"
_AHEAD = "attempts_ahead_of_source"
_ERASED = "attempts_erased"
# While all attempts come from a single feed, this mark holds its name and its batches can skip reconciliation.
_ONLY_FEED = "only_attempt_feed"
_IDENTITY_COLUMNS = ["arrival_day", "recorded_at", "fingerprint"]
_COPIES_PER_ROW = 1 << 16


class UnbalancedLoad(Exception):
    """Raised when the stored and received attempt counts would not match. Nothing is published."""


@dataclass(frozen=True)
class AttemptBatch:
    """A batch of attempts to load."""

    attempts: DataFrame

    @cached_property
    def profile(self) -> Profile:
        """The batch's row count, date range and hot keys, computed lazily in a single scan."""
        date_bounds = {
            f"{bound}_day": F.expr(f"unix_date(to_date({bound}(attempt_date)))")
            for bound in ("min", "max")
        }
        return Profile(self.attempts, ["quiz_id", "student_id"], **date_bounds)

    def span(self) -> DataFrame:
        """Return the earliest and latest attempt days as two ``attempt_date`` rows."""
        days = array(
            *(lit(self.profile[bound]).cast("int") for bound in ("min_day", "max_day"))
        )
        date_bounds = self.attempts.sparkSession.range(1, numPartitions=1).select(
            explode(days).alias("day")
        )
        return date_bounds.select(
            date_from_unix_date("day").cast("timestamp_ntz").alias("attempt_date")
        )


def fingerprint() -> Column:
    """Hash all attempt columns, cast to their declared types. Null flags are included because xxhash64 skips nulls."""
    values = [col(column.name).cast(column.type) for column in QUIZ_ATTEMPT.columns]
    return xxhash64(*values, *(value.isNull() for value in values))


def start_full_load(draft: Draft, source: DataFrame) -> AttemptBatch:
    """Reset the receipts and counters, then register and return the whole source."""
    draft.forget(RECEIPTS, _IN_SOURCE, _AHEAD, _ERASED, _ONLY_FEED)
    return register_feed_attempts(draft, SOURCE_FEED, source)


def register_feed_attempts(
    draft: Draft, feed: str, attempts: DataFrame
) -> AttemptBatch:
    """Record a feed's new attempts, and return those not already ingested from another feed."""
    if draft.marks.setdefault(_ONLY_FEED, feed) != feed:
        return AttemptBatch(_reconcile(draft, feed, attempts))
    batch = AttemptBatch(attempts)
    batch.profile.take_during(
        lambda df: _append_receipts(
            draft, feed, _mark_all_ingested(_with_identity_columns(df))
        )
    )
    _update_counters(draft, feed, batch.profile.count, batch.profile.count)
    return batch


def register_source_attempts(draft: Draft, source: DataFrame) -> DataFrame:
    """Register and return source attempts not yet ingested, regardless of when they were recorded.

    If the only change since the last load is new files, read just those. Otherwise, scan once to find the
    arrival days whose row count or checksum changed. Raise UnbalancedLoad if source rows were removed.
    """
    files = list_input_files(source) if _SOURCE_FILES in draft else None
    if files is not None and draft[_SOURCE_FILES].subtract(files).isEmpty():
        new_paths = [
            file.file_path for file in files.subtract(draft[_SOURCE_FILES]).collect()
        ]
        return _reconcile(
            draft,
            SOURCE_FEED,
            source.filter(col("_metadata.file_path").isin(new_paths)),
        )
    changed_days = _find_changed_days(draft, source)
    return _reconcile(
        draft,
        SOURCE_FEED,
        _filter_by_arrival_days(_with_identity_columns(source), changed_days),
        restated_days=changed_days,
    )


def note_source_files(draft: Draft, source: DataFrame) -> None:
    """Record the fully processed input files, if the source is a plain set of files."""
    draft.forget(_SOURCE_FILES)
    if (files := list_input_files(source)) is not None:
        draft.replace(_SOURCE_FILES, files)


def carry_over(warehouse: Snapshot, draft: Draft) -> None:
    """Copy the receipts to another warehouse, renaming the stream feed so that a replay counts as a new feed."""
    if RECEIPTS in warehouse:
        feed = when(col("feed") == STREAM_FEED, f"earlier {STREAM_FEED}").otherwise(
            col("feed")
        )
        draft.replace(
            RECEIPTS,
            warehouse[RECEIPTS]
            .withColumn("feed", feed)
            .sortWithinPartitions("arrival_day"),
        )
        draft.marks[_ONLY_FEED] = ""


def record_erased_attempts(draft: Draft, erased_count: int) -> None:
    """Add to the erased attempt counter. Receipts hold no attempt payload and are kept to prevent re-ingestion."""
    draft.marks[_ERASED] = draft.marks.get(_ERASED, 0) + erased_count


def check_row_counts(warehouse: Snapshot, stored_count: int) -> None:
    """Raise UnbalancedLoad unless ``stored_count`` (fact, skipped and rejected rows) accounts for every attempt."""
    source_count, ahead_count, erased_count = (
        warehouse.marks.get(key, 0) for key in (_IN_SOURCE, _AHEAD, _ERASED)
    )
    if stored_count != source_count + ahead_count - erased_count:
        raise UnbalancedLoad(
            f"the warehouse would hold {stored_count} attempts, but the source has {source_count}, "
            f"other feeds brought {ahead_count} more and {erased_count} were erased"
        )


def _arrival_day() -> Column:
    return coalesce(to_date("recorded_at"), date_from_unix_date(lit(0)))


def _with_identity_columns(attempts: DataFrame) -> DataFrame:
    return attempts.withColumns(
        {"arrival_day": _arrival_day(), "fingerprint": fingerprint()}
    )


def _mark_all_ingested(attempts: DataFrame) -> DataFrame:
    one = lit(1).cast("long")
    return attempts.withColumns({"copies": one, "taken": one})


def _collect_arrival_days(df: DataFrame) -> list[int]:
    return [row[0] for row in df.select(unix_date("arrival_day")).distinct().collect()]


def _filter_by_arrival_days(df: DataFrame, days: Collection[int]) -> DataFrame:
    days_sql = ", ".join(f"date_from_unix_date({day})" for day in days)
    return df.filter(f"arrival_day IN ({days_sql})" if days else "false")


def _read_receipts(draft: Draft) -> DataFrame:
    schema = "arrival_day date, recorded_at timestamp_ntz, fingerprint long, feed string, copies long, taken long"
    return (
        draft[RECEIPTS]
        if RECEIPTS in draft
        else draft.spark.createDataFrame([], schema).limit(0)
    )


def _find_changed_days(draft: Draft, source: DataFrame) -> list[int]:
    negated_receipts = (
        _read_receipts(draft)
        .filter(col("feed") == SOURCE_FEED)
        .selectExpr("arrival_day", "fingerprint", "-copies")
    )
    signed_counts = (
        _with_identity_columns(source)
        .selectExpr("arrival_day", "fingerprint", "1L AS sign")
        .union(negated_receipts)
    )
    # Sum 24-bit slices of the hash to avoid overflow.
    delta_exprs = [
        "sign",
        "sign * (fingerprint & 16777215)",
        "sign * shiftright(fingerprint, 40)",
    ]
    has_changed = F.expr(
        " OR ".join(f"sum({expr}) != 0" for expr in delta_exprs)
    ).alias("changed")
    changed_days = (
        signed_counts.groupBy(unix_date("arrival_day"))
        .agg(has_changed)
        .filter("changed")
    )
    return [row[0] for row in changed_days.collect()]


def _reconcile(
    draft: Draft, feed: str, attempts: DataFrame, restated_days: list[int] | None = None
) -> DataFrame:
    """Compare attempts with same-day receipts as multisets, record new receipts, and stage the rows to ingest.

    The attempts are additions to the feed or, with ``restated_days``, its full snapshot for those days.
    Days without receipts need no comparison, so their attempts are ingested without a shuffle.
    """
    if draft.marks.setdefault(_ONLY_FEED, feed) != feed:
        draft.marks[_ONLY_FEED] = ""
    incoming = _with_identity_columns(attempts).withColumn("offered", lit(1))
    days = restated_days
    if days is None:
        days = _collect_arrival_days(incoming)
    existing_receipts = _filter_by_arrival_days(_read_receipts(draft), days)
    known_days = _collect_arrival_days(existing_receipts)
    prior_copies = sum_or_zero(when(col("feed") == feed, col("copies")))
    copies_delta = sum_or_zero("offered") - (
        0 if restated_days is None else prior_copies
    )
    reconciled = (
        union_all([_filter_by_arrival_days(incoming, known_days), existing_receipts])
        .groupBy(_IDENTITY_COLUMNS)
        .agg(
            *(
                F.max(name).alias(name)
                for name in QUIZ_ATTEMPT.names
                if name not in _IDENTITY_COLUMNS
            ),
            copies_delta.alias("new_copies"),
            greatest(prior_copies + copies_delta - sum_or_zero("taken"), lit(0)).alias(
                "to_take"
            ),
        )
        .withColumnsRenamed({"new_copies": "copies", "to_take": "taken"})
    )
    new_day_attempts = _mark_all_ingested(
        _filter_by_arrival_days(incoming, sorted(set(days) - set(known_days)))
    ).select(reconciled.columns)
    changes = stage(
        reconciled.filter("copies != 0").union(new_day_attempts),
        codec=get_large_table_codec(draft.spark),
    )
    agg_exprs = [
        sum_or_zero("copies"),
        sum_or_zero("taken"),
        F.max("taken"),
        sum_or_zero(least("copies", lit(0))),
    ]
    received_count, ingested_count, max_ingested_copies, negative_delta = changes.agg(
        *agg_exprs
    ).first()
    if negative_delta:
        raise UnbalancedLoad(
            f"{-negative_delta} attempts have left the source or changed there; run a full load"
        )
    _append_receipts(draft, feed, changes)
    _update_counters(draft, feed, received_count, ingested_count)

    # Explode heavily duplicated rows in chunks to spread the work across tasks.
    chunks = changes.filter("taken > 0").selectExpr(
        "*", f"explode(sequence(1, taken, {_COPIES_PER_ROW})) AS first"
    )
    if (max_ingested_copies or 0) > _COPIES_PER_ROW:
        chunks = chunks.repartition(
            choose_partition_count(attempts), "fingerprint", "first"
        )
    exploded = chunks.selectExpr(
        "*", f"explode(sequence(first, least(first + {_COPIES_PER_ROW - 1}, taken)))"
    )
    return exploded.select(QUIZ_ATTEMPT.names)


def _append_receipts(draft: Draft, feed: str, df: DataFrame) -> None:
    receipts = df.select(*_IDENTITY_COLUMNS, lit(feed).alias("feed"), "copies", "taken")
    draft.append(RECEIPTS, receipts.sortWithinPartitions("arrival_day"))


def _update_counters(
    draft: Draft, feed: str, received_count: int, ingested_count: int
) -> None:
    source_count = received_count if feed == SOURCE_FEED else 0
    draft.marks[_IN_SOURCE] = draft.marks.get(_IN_SOURCE, 0) + source_count
    draft.marks[_AHEAD] = draft.marks.get(_AHEAD, 0) + ingested_count - source_count
