"""Inactivity (churn) prediction for recently active students."""

from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, datediff, lit, log1p, when

from studymart.functions.dates import day_start
from studymart.models.logistic import fit_logistic_regression
from studymart.operators.filters import select_non_null
from studymart.sources.platform import read_before_day_condition

RECENT_DAYS = 90
LATEST_DAYS = 30


def predict_inactivity(
    attempts: DataFrame, cutoff: date, horizon_days: int = 30
) -> DataFrame:
    """Predict the ``risk`` of no attempt within the horizon for students active in the 90 days before the cutoff.

    Only attempts both made and recorded before the cutoff are used. The model is trained on
    features as of one horizon earlier, so that the labels are known by the cutoff.
    """
    history = select_non_null(
        attempts, "student_id", "attempt_date", "recorded_at"
    ).filter(
        read_before_day_condition(cutoff)
        & (col("attempt_date") < day_start(lit(cutoff)))
    )
    features = [
        log1p(name)
        for name in (
            "days_idle",
            "days_known",
            "attempts",
            "recent_attempts",
            "latest_attempts",
        )
    ]
    risk = fit_logistic_regression(
        _build_activity_features(history, cutoff - timedelta(days=horizon_days)),
        features,
        ~col("came_back"),
    )
    return _build_activity_features(history, cutoff).select(
        "student_id", "recent_attempts", "days_idle", risk.alias("risk")
    )


def _build_activity_features(attempts: DataFrame, as_of_date: date) -> DataFrame:
    """Build features for recently active students as of the start of the day, plus the ``came_back`` label."""
    days_before = datediff(lit(as_of_date), "attempt_date")
    age_days = when(
        (days_before > 0) & read_before_day_condition(as_of_date), days_before
    )
    return (
        attempts.groupBy("student_id")
        .agg(
            F.min(age_days).alias("days_idle"),
            F.max(age_days).alias("days_known"),
            count(age_days).alias("attempts"),
            count_if(age_days <= RECENT_DAYS).alias("recent_attempts"),
            count_if(age_days <= LATEST_DAYS).alias("latest_attempts"),
            F.max(days_before <= 0).alias("came_back"),
        )
        .filter("recent_attempts > 0")
    )
