"""Star schema query helpers: aggregate the fact table by its keys first, then join dimensions to the result."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from studymart.functions.dates import date_parts, date_from_key
from studymart.functions.measures import rounded_ratio, sum_columns
from studymart.operators.joins import star_join
from studymart.operators.skew import (
    aggregate_in_partitions,
    is_small,
    choose_task_count_by_rows,
)
from studymart.plans.schema import DIMENSIONS, FACT
from studymart.sources.scratch import stage
from studymart.sources.spec import Tables

ADDITIVE_MEASURES = ("attempts", "passed", "score_sum")

_DIMENSION_KEYS = {spec.name: spec.key[0] for spec in DIMENSIONS}


def aggregate_facts(warehouse: Tables, *group_cols: str) -> DataFrame:
    """Aggregate ``ADDITIVE_MEASURES`` by the given fact and calendar columns.

    Calendar columns are derived from the date key, so the date dimension is not joined. Grouping by student
    barely reduces the row count, so it runs in tasks of bounded size, partitioned by student.
    """
    fact_df = warehouse[FACT.name]
    if set(group_cols) - set(FACT.names):
        fact_df = fact_df.withColumn("full_date", date_from_key("date_key")).select(
            "*", *date_parts("full_date")
        )
    if "student_key" in group_cols and not is_small(fact_df):
        staged_df = stage(
            fact_df.selectExpr(
                *group_cols,
                "1 AS attempts",
                "pass_flag AS passed",
                "score AS score_sum"
            )
        )
        num_tasks = choose_task_count_by_rows(staged_df)
        return aggregate_in_partitions(
            staged_df,
            ["student_key"],
            lambda df: df.groupBy(*group_cols).agg(*sum_columns(*ADDITIVE_MEASURES)),
            num_tasks,
        )
    return fact_df.groupBy(*group_cols).agg(
        count("*").alias("attempts"),
        F.sum("pass_flag").alias("passed"),
        F.sum("score").alias("score_sum"),
    )


def with_attributes(
    totals_df: DataFrame, warehouse: Tables, **dim_columns: list[str]
) -> DataFrame:
    """Join dimension attributes, e.g. ``dim_course=["category"]``, to aggregates that contain the dimension keys."""
    dimensions = [
        (
            warehouse[name].selectExpr(_DIMENSION_KEYS[name], *columns),
            _DIMENSION_KEYS[name],
        )
        for name, columns in dim_columns.items()
    ]
    if not all(is_small(dimension) for dimension, _ in dimensions):
        # Materialize the aggregates so that the join's hot key detection does not recompute them.
        totals_df = stage(totals_df)
    return star_join(totals_df, dimensions)


def avg_score(name: str = "avg_score") -> Column:
    return rounded_ratio("score_sum", "attempts").alias(name)
