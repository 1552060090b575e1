"""Reports that join enrollments to course price history.

Enrollments are pre-aggregated by course and day. Even the most popular course then has at most
one row per day, which avoids skew in the joins on ``course_id``.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, datediff, expr, lag, max_by, when

from studymart.functions.dates import month_label, month_start
from studymart.functions.measures import sum_or_zero, sum_columns
from studymart.operators.filters import select_non_null
from studymart.operators.history import is_valid_on, is_empty_version


def _count_daily_enrollments(enrollments: DataFrame) -> DataFrame:
    valid_df = select_non_null(enrollments, "course_id", "enroll_date")
    return valid_df.groupBy("course_id", "enroll_date").agg(
        count("*").alias("enrollments")
    )


def enrollment_value_by_month(
    enrollments: DataFrame, dim_course: DataFrame
) -> DataFrame:
    """Compute enrollment value by month and category at both enrollment-date and current list prices."""
    prices_df = dim_course.withColumn(
        "price_now", max_by("price", "version_no").over(Window.partitionBy("course_id"))
    )
    return (
        _count_daily_enrollments(enrollments)
        .join(prices_df, "course_id")
        .filter(is_valid_on(col("enroll_date")))
        .groupBy(month_start("enroll_date").alias("enroll_month"), "category")
        .agg(
            *sum_columns("enrollments"),
            expr("CAST(sum(enrollments * price) AS decimal(20,2)) AS value_then"),
            expr("CAST(sum(enrollments * price_now) AS decimal(20,2)) AS value_now"),
        )
        .withColumn("enroll_month", month_label("enroll_month"))
    )


def price_change_impact(
    enrollments: DataFrame, dim_course: DataFrame, window_days: int = 30
) -> DataFrame:
    """Count enrollments in the ``window_days`` before and after each price change; the change date counts as after."""
    previous_price = lag("price").over(
        Window.partitionBy("course_id").orderBy("effective_date")
    )
    changes_df = (
        dim_course.filter(~is_empty_version())
        .withColumn("old_price", previous_price)
        .selectExpr(
            "course_id",
            "effective_date AS change_date",
            "old_price",
            "price AS new_price",
        )
        .filter("old_price != new_price")
    )
    day_offset = datediff("enroll_date", "change_date")
    join_condition = (col("course_id") == col("enrolled_in")) & day_offset.between(
        -window_days, window_days - 1
    )
    return (
        changes_df.join(
            _count_daily_enrollments(enrollments).withColumnRenamed(
                "course_id", "enrolled_in"
            ),
            join_condition,
            "left",
        )
        .groupBy(*changes_df.columns)
        .agg(
            sum_or_zero(when(day_offset < 0, col("enrollments"))).alias(
                "enrollments_before"
            ),
            sum_or_zero(when(day_offset >= 0, col("enrollments"))).alias(
                "enrollments_after"
            ),
        )
    )
