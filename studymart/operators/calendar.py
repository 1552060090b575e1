"""Date spines and date range filters."""

from functools import reduce
from itertools import pairwise
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    date_from_unix_date,
    datediff,
    explode,
    lit,
    sequence,
    to_date,
    unix_date,
)
from pyspark.sql.types import DateType

MAX_PERIODS = 16


def build_date_spine(df: DataFrame, column: str) -> DataFrame:
    """Return one ``full_date`` per day from the column's minimum to its maximum, or no rows if it has no values.

    The input is aggregated to two dates first, so the output size depends only on the date range.
    """
    date_range = df.agg(
        to_date(F.min(column)).alias("first"), to_date(F.max(column)).alias("last")
    )
    day_offsets = date_range.select(
        "first", explode(sequence(lit(0), datediff("last", "first"))).alias("offset")
    )
    return day_offsets.select(date_add("first", "offset").alias("full_date"))


def filter_near_dates(
    df: DataFrame, column: str, dates_df: DataFrame, margin_days: int
) -> DataFrame:
    """Filter to a few date ranges that cover every date in the single-column ``dates_df``, plus a margin.

    Simple range predicates let Parquet skip non-matching data in files sorted by the column.
    The column must be a date: for TIMESTAMP_NTZ, Spark reports the filter as pushed down but skips nothing.
    Widely scattered dates are merged into shared ranges, so the result may include extra rows.
    """
    if not isinstance(df.schema[column].dataType, DateType):
        raise TypeError(
            f"{column} must be a date, or else the whole table would be read"
        )
    epoch_days_df = (
        dates_df.select(unix_date(to_date(dates_df.columns[0]))).dropna().distinct()
    )
    epoch_days = sorted(row[0] for row in epoch_days_df.collect())
    if not epoch_days:
        return df.limit(0)
    gaps = [
        (prev_day, next_day)
        for prev_day, next_day in pairwise(epoch_days)
        if next_day - prev_day > 2 * margin_days + 1
    ]
    largest_gaps = sorted(gaps, key=lambda gap: gap[0] - gap[1])[: MAX_PERIODS - 1]
    boundaries = sorted(
        [epoch_days[0], epoch_days[-1], *(day for gap in largest_gaps for day in gap)]
    )

    def to_date_literal(epoch_day: int) -> Column:
        return date_from_unix_date(lit(epoch_day))

    range_predicates = (
        (col(column) >= to_date_literal(start - margin_days))
        & (col(column) < to_date_literal(end + margin_days + 1))
        for start, end in zip(boundaries[::2], boundaries[1::2])
    )
    return df.filter(reduce(or_, range_predicates))
