"""Daily demand forecasting."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    date_add,
    datediff,
    explode,
    expr,
    lit,
    sequence,
    try_divide,
)

from studymart.functions.dates import day_start
from studymart.plans.links import with_course
from studymart.sources.scratch import stage
from studymart.sources.spec import Tables

# Exponential decay half-lives, in weeks, for the category level and the weekly seasonality.
LEVEL_HALF_LIFE = 3
SEASONAL_HALF_LIFE = 26


def forecast_daily_attempts(
    sources: Tables, first_day: date, days: int = 28
) -> DataFrame:
    """Forecast daily attempts per category starting at ``first_day``, using only earlier data.

    The forecast is the category's exponentially smoothed weekly volume times the weekday's share of
    weekly volume. Shares are pooled across categories because small categories are too noisy alone.
    All days in a week have the same weight, so it does not matter which weekday the history ends on.
    """
    history = sources["quiz_attempt"].filter(
        col("attempt_date") < day_start(lit(first_day))
    )
    day_offset = datediff("attempt_date", lit(first_day)).alias("day")
    daily_counts = stage(
        with_course(history, sources, "category_id")
        .groupBy("category_id", day_offset)
        .count()
    )
    weeks_ago = expr("(-1 - day) div 7")
    weekday = expr("pmod(day, 7)")

    def decayed_count(half_life: float) -> Column:
        return F.sum(col("count") * 0.5 ** (weeks_ago / half_life))

    # Total weight of all weeks since the category's first attempt, including weeks with no attempts.
    total_weight = (1 - 0.5 ** ((F.max(weeks_ago) + 1) / LEVEL_HALF_LIFE)) / (
        1 - 0.5 ** (1 / LEVEL_HALF_LIFE)
    )
    levels = daily_counts.groupBy("category_id").agg(
        (decayed_count(LEVEL_HALF_LIFE) / total_weight).alias("weekly")
    )
    seasonality = (
        daily_counts.groupBy(weekday.alias("weekday"))
        .agg(decayed_count(SEASONAL_HALF_LIFE).alias("volume"))
        .withColumn(
            "share", try_divide("volume", F.sum("volume").over(Window.partitionBy()))
        )
    )
    return (
        levels.withColumn("day", explode(sequence(lit(0), lit(days - 1))))
        .join(seasonality, weekday == col("weekday"), "left")
        .select(
            "category_id",
            date_add(lit(first_day), "day").alias("forecast_day"),
            expr("weekly * coalesce(share, 0) AS attempts_forecast"),
        )
    )
