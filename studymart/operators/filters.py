"""Row filters."""

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit


def select_non_null(
    df: DataFrame, *columns: str, also: Sequence[str] = ()
) -> DataFrame:
    """Select ``columns`` from rows where all of them are non-null, plus the nullable columns in ``also``."""
    return df.filter(" AND ".join(f"`{name}` IS NOT NULL" for name in columns)).select(
        *columns, *also
    )


def filter_not_like(df: DataFrame, column: str, patterns: Sequence[str]) -> DataFrame:
    """Drop rows that match any of the SQL LIKE patterns. Note that ``_`` matches any single character."""
    return df.filter(
        reduce(and_, (~col(column).like(pattern) for pattern in patterns), lit(True))
    )
