"""Running sums and lags within ordered groups, including groups too large for a single task.

Non-skewed groups use a plain window. Groups with hot keys are range-partitioned by sort order, each
range is windowed in its own task, and the carry-over from preceding ranges is joined back.
The ordering must be total within a group, and the keys must be non-null.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    expr,
    lag,
    max_by,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from studymart.operators.skew import HotKeys, choose_partition_count
from studymart.sources.scratch import stage

_RANGE_COLUMN = "_range"


@dataclass(frozen=True)
class RunningSumSpec:
    """Named integer running sums that reset for each group, or for each subgroup defined by ``within``."""

    values: Mapping[str, Column]
    within: Sequence[str] = ()


def with_running_sums(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    specs: Sequence[RunningSumSpec],
    hot: HotKeys | None,
) -> DataFrame:
    """Add running sums that include the current row. List the coarsest spec first so that all share one shuffle."""

    def add_window_sums(df: DataFrame, partition_columns: Sequence[str]) -> DataFrame:
        for spec in specs:
            running_window = Window.partitionBy(
                *partition_columns, *spec.within
            ).orderBy(*order_by)
            running_window = running_window.rowsBetween(
                Window.unboundedPreceding, Window.currentRow
            )
            df = df.withColumns(
                {
                    name: F.sum(value).over(running_window)
                    for name, value in spec.values.items()
                }
            )
        return df

    if not hot:
        return add_window_sums(rows, keys)
    hot_rows = _range_partition_hot_keys(rows, keys, order_by, hot)
    hot_result = add_window_sums(hot_rows, [*keys, _RANGE_COLUMN])
    for spec in specs:
        range_keys = [*keys, *spec.within, _RANGE_COLUMN]
        preceding_window = (
            Window.partitionBy(*range_keys[:-1])
            .orderBy(_RANGE_COLUMN)
            .rowsBetween(Window.unboundedPreceding, -1)
        )
        range_totals = hot_rows.groupBy(*range_keys).agg(
            *(F.sum(value).alias(name) for name, value in spec.values.items())
        )
        carry_over = struct(
            *(F.sum(name).over(preceding_window).alias(name) for name in spec.values)
        )
        hot_result = (
            hot_result.join(
                range_totals.select(*range_keys, carry_over.alias("_carried")),
                range_keys,
            )
            .withColumns(
                {
                    name: expr(f"`{name}` + coalesce(_carried.`{name}`, 0)")
                    for name in spec.values
                }
            )
            .drop("_carried")
        )
    return add_window_sums(rows.filter(~hot.contain(keys)), keys).unionByName(
        hot_result.drop(_RANGE_COLUMN)
    )


def with_lag(
    rows: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    column: str,
    name: str,
    hot: HotKeys,
) -> DataFrame:
    """Add the previous row's value of ``column`` as ``name``; null for the first row of each group."""
    group_window = Window.partitionBy(*keys).orderBy(*order_by)
    if not hot:
        return rows.withColumn(name, lag(column).over(group_window))
    hot_rows = _range_partition_hot_keys(rows, keys, order_by, hot)
    range_keys = [*keys, _RANGE_COLUMN]
    last_values = hot_rows.groupBy(*range_keys).agg(
        max_by(column, struct(*order_by)).alias("_last")
    )
    carry_over = (
        lag("_last")
        .over(Window.partitionBy(*keys).orderBy(_RANGE_COLUMN))
        .alias("_carried")
    )
    range_window = Window.partitionBy(*range_keys).orderBy(*order_by)
    previous_value = when(
        row_number().over(range_window) == 1, col("_carried")
    ).otherwise(lag(column).over(range_window))
    hot_result = hot_rows.join(
        last_values.select(*range_keys, carry_over), range_keys
    ).select(*rows.columns, previous_value.alias(name))
    return (
        rows.filter(~hot.contain(keys))
        .withColumn(name, lag(column).over(group_window))
        .unionByName(hot_result)
    )


def _range_partition_hot_keys(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[str], hot: HotKeys
) -> DataFrame:
    """Range-partition hot-key rows. Boundaries are sampled, so the result is staged to keep them stable across reads."""
    partitioned = rows.filter(hot.contain(keys)).repartitionByRange(
        max(choose_partition_count(rows), hot.partitions), *keys, *order_by
    )
    return stage(partitioned.withColumn(_RANGE_COLUMN, spark_partition_id()))
