"""OLAP operators: rollups, cubes, rankings and comparisons across groups."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_first,
    avg,
    coalesce,
    col,
    desc,
    first,
    grouping_id,
    lit,
)

from studymart.operators.joins import lookup_join
from studymart.operators.keys import add_surrogate_keys

TOTAL_MASK = "total_mask"


def rollup_totals(
    rows: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Column],
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate by each prefix of the dimensions, down to the grand total. See ``cube_totals``."""
    return _aggregate_with_totals(
        rows, rows.rollup(*dimensions), dimensions, measures, labels or {}
    )


def cube_totals(
    rows: DataFrame,
    dimensions: Sequence[str],
    measures: Sequence[Column],
    labels: Mapping[str, str] | None = None,
) -> DataFrame:
    """Aggregate by every subset of the dimensions.

    ``total_mask`` is the grouping id: one bit per rolled-up dimension, the first being most significant.
    A dimension in ``labels`` is cast to string with nulls replaced by its label, so only the mask tells
    a total from a null in the data. As in standard SQL, empty input still produces a grand total.
    """
    return _aggregate_with_totals(
        rows, rows.cube(*dimensions), dimensions, measures, labels or {}
    )


def _aggregate_with_totals(
    rows: DataFrame,
    grouped: GroupedData,
    dimensions: Sequence[str],
    measures: Sequence[Column],
    labels: Mapping[str, str],
) -> DataFrame:
    aggregated = grouped.agg(grouping_id().cast("int").alias(TOTAL_MASK), *measures)
    # Spark omits the grand total for empty input, so add a fallback row that is dropped if the real total exists.
    fallback_total = rows.limit(0).agg(
        lit(2 ** len(dimensions) - 1).alias(TOTAL_MASK),
        lit(1).alias("_spare"),
        *measures
    )
    dedup_window = Window.partitionBy(TOTAL_MASK, *dimensions).orderBy(
        asc_nulls_first("_spare")
    )
    totals = (
        aggregated.unionByName(fallback_total, allowMissingColumns=True)
        .withColumn("_choice", F.row_number().over(dedup_window))
        .filter("_choice = 1")
        .drop("_choice", "_spare")
    )
    labelled_columns = {
        name: coalesce(col(name).cast("string"), lit(label))
        for name, label in labels.items()
    }
    return totals.withColumns(labelled_columns)


def rank_groups(
    groups: DataFrame, measure: str, name: str, within: Sequence[str] = ()
) -> DataFrame:
    """Rank by a measure, descending; ties share a rank and leave a gap. All columns used must be non-null.

    A ranking window would sort each partition in a single task. Instead, rows are numbered by a
    distributed sort, and the rank is the first row number of a tie relative to the first of its partition.
    """
    numbered = add_surrogate_keys(groups, "_position", [*within, desc(measure)])

    def with_min_position(
        rows: DataFrame, keys: Sequence[str], alias: str
    ) -> DataFrame:
        return lookup_join(
            rows, numbered.groupBy(*keys).agg(F.min("_position").alias(alias)), keys
        )

    ranked = with_min_position(numbered, [*within, measure], name)
    if within:
        ranked = with_min_position(ranked, within, "_top").withColumn(
            name, col(name) - col("_top") + 1
        )
    return ranked.select(*groups.columns, name)


def top_per_group(
    rows: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the top ``limit`` rows of each group, with their 1-based row number as ``place``.

    For limits up to 1,000, Spark applies the group limit in each task before the shuffle, so skewed groups are safe.
    """
    row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return rows.withColumn("place", row_number).filter(col("place") <= limit)


def mean_over_groups(measure: Column | str) -> Column:
    """Return the unweighted mean of a measure over all rows. Runs in a single task, so use only with few groups."""
    return avg(measure).over(Window.partitionBy())


def first_group_value(measure: Column | str, order_by: Column | str) -> Column:
    """Return the measure of the first row in sort order. Runs in a single task, so use only with few groups."""
    return first(measure).over(Window.orderBy(order_by))
