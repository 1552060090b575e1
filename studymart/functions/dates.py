"""Date expressions. Timestamps are truncated to dates first, so results do not depend on a time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    date_format,
    dayofmonth,
    expr,
    month,
    quarter,
    to_date,
    trunc,
    year,
)


def month_label(timestamp: Column | str) -> Column:
    """Format the year and month as a string, such as ``2024-02``."""
    return date_format(to_date(timestamp), "yyyy-MM")


def month_start(timestamp: Column | str) -> Column:
    """Return the first day of the month. Cheaper to group by than the label, which can be derived afterwards."""
    return trunc(to_date(timestamp), "month")


def date_key(date: Column | str) -> Column:
    """Convert a date to a ``yyyyMMdd`` integer key, such as 20240210."""
    return year(date) * 10000 + month(date) * 100 + dayofmonth(date)


def date_from_key(key: str) -> Column:
    """Convert a ``date_key`` back to a date."""
    return expr(
        f"make_date(int(floor({key} / 10000)), int(pmod({key}, 10000) div 100), pmod({key}, 100))"
    )


def date_parts(date: Column | str) -> list[Column]:
    """Extract the ``day`` (of the month), ``month``, ``quarter`` and ``year`` columns from a date."""
    return [
        dayofmonth(date).alias("day"),
        month(date).alias("month"),
        quarter(date).alias("quarter"),
        year(date).alias("year"),
    ]


def day_start(date: Column) -> Column:
    """Convert a date to a midnight timestamp without a time zone."""
    return date.cast("timestamp_ntz")
