"""SCD Type 2 history: one row per version of an entity, valid from ``effective_date`` to ``end_date``.

Both dates are inclusive, and a null end date marks an open version. ``version_no`` numbers an
entity's versions from 1, and ``is_current`` flags the open one. A second change on the same day
leaves an empty version that ends the day before it starts; it is retained but never valid.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    count,
    count_if,
    date_sub,
    datediff,
    expr,
    lag,
    last,
    lead,
    lit,
    row_number,
    struct,
    to_date,
    when,
)
from pyspark.sql.window import WindowSpec

from studymart.operators.joins import lookup_join, union_all


def is_valid_on(as_of_date: Column) -> Column:
    """Return whether a version is valid on the given date."""
    return (as_of_date >= col("effective_date")) & (
        col("end_date").isNull() | (as_of_date <= col("end_date"))
    )


def is_empty_version() -> Column:
    """Return whether a version ends before it starts."""
    return expr("(end_date < effective_date) IS TRUE")


def snapshot_as_of(history: DataFrame, as_of_date: date) -> DataFrame:
    """Return the versions that are valid on the given date."""
    return history.filter(is_valid_on(lit(as_of_date)))


def point_in_time_join(
    events: DataFrame,
    history: DataFrame,
    keys: Sequence[str],
    time_column: str,
    how: str = "inner",
) -> DataFrame:
    """Join each event to the version valid on its date, using an equi-join with a residual range predicate."""
    return lookup_join(
        events, history, keys, how, where=is_valid_on(to_date(time_column))
    )


def join_current_version(
    source: DataFrame, history: DataFrame, keys: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join each source row to its entity's current version as the struct ``current``, null if there is none."""
    current = history.filter("is_current").select(
        *keys, struct(*history.columns).alias("current")
    )
    return source.join(current, list(keys), how)


def scd2_merge(
    history: DataFrame,
    extracts: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    history_start: date,
    ignore_nulls_in: str | None = None,
) -> DataFrame:
    """Merge any number of successive extracts into an SCD Type 2 history in a single shuffle.

    ``extracts`` has the keys, the tracked columns, ``load_date`` and ``extracted_at`` (which orders
    loads within a day, nulls last), with one row per entity and load. A row that differs from its
    entity's current version expires it on the previous day and opens a new one. An entity's first
    version is backdated to ``history_start`` so that older events match it; an entity that reappears
    after its history was closed resumes on the load date. Entities absent from all extracts are unchanged.

    For the tracked column ``ignore_nulls_in``, a null on either side does not count as a change.
    New versions have nulls in columns that exist only in the history, such as its surrogate key.
    """
    rows = union_all(
        [history, extracts.select(*keys, *tracked_columns, "load_date", "extracted_at")]
    )
    version_window = Window.partitionBy(*keys).orderBy(
        asc_nulls_last("version_no"), "load_date", asc_nulls_last("extracted_at")
    )
    is_first = row_number().over(version_window) == 1
    start_conditions = [
        col("version_no").isNotNull(),
        is_first,
        lag("end_date").over(version_window).isNotNull(),
    ]
    start_conditions += [
        ~col(name).eqNullSafe(lag(name).over(version_window))
        for name in tracked_columns
        if name != ignore_nulls_in
    ]
    effective_date = coalesce(
        "effective_date", when(is_first, lit(history_start)), "load_date"
    )
    rows = rows.withColumns(
        {"_opens": reduce(or_, start_conditions), "effective_date": effective_date}
    )
    if ignore_nulls_in:
        rows = rows.withColumn(
            "_opens",
            col("_opens") | _non_null_value_changed(ignore_nulls_in, version_window),
        )

    end_date = coalesce(
        "end_date", date_sub(lead("effective_date").over(version_window), 1)
    )
    validity_columns = {
        "version_no": row_number().over(version_window),
        "end_date": end_date,
        "is_current": end_date.isNull(),
    }
    return rows.filter("_opens").withColumns(validity_columns).select(history.columns)


def _non_null_value_changed(name: str, version_window: WindowSpec) -> Column:
    """Return whether a change in this column alone opens a version, ignoring nulls on either side.

    A version opened with null stays null until another column changes. A version opened with a
    non-null value always holds the latest non-null value, since each different value opens a new version.
    """
    preceding_window = version_window.rowsBetween(Window.unboundedPreceding, -1)
    opened_with_value = last(
        when(col("_opens"), col(name).isNotNull()), ignorenulls=True
    ).over(preceding_window)
    return opened_with_value & (
        col(name) != last(name, ignorenulls=True).over(preceding_window)
    )


def audit_timeline(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Count each entity's total, current and empty versions, and the gaps and overlaps between non-empty ones."""
    version_window = Window.partitionBy(*keys).orderBy(
        is_empty_version(), "effective_date", "version_no"
    )
    has_predecessor = ~is_empty_version() & (row_number().over(version_window) > 1)
    # A predecessor with no end date overlaps any version that follows it.
    days_since_previous_end = coalesce(
        datediff("effective_date", lag("end_date").over(version_window)), lit(0)
    )
    return (
        history.withColumn("step", when(has_predecessor, days_since_previous_end))
        .groupBy(*keys)
        .agg(
            count("*").alias("versions"),
            count_if("is_current").alias("current_versions"),
            count_if(is_empty_version()).alias("empty_versions"),
            count_if(col("step") > 1).alias("gap_count"),
            count_if(col("step") < 1).alias("overlap_count"),
        )
    )
