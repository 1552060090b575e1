"""Standalone jobs that run each model against a source directory.

The default cutoffs precede the end of the data, so predictions can be validated against actual outcomes.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from studymart.models import (
    difficulty,
    forecast,
    inactivity,
    passing,
    recommendations,
    regression,
    segments,
)
from studymart.sources.platform import Sources
from studymart.sources.scratch import tidy


@tidy
def adjusted_quiz_difficulty(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate each quiz's mean first-attempt score, adjusted for student ability."""
    return difficulty.estimate_quiz_difficulty(
        Sources(spark, source_dir)["quiz_attempt"]
    )


@tidy
def calibrate_quizzes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate quiz difficulty, quiz discrimination and student ability on a common scale."""
    sources = Sources(spark, source_dir)
    return difficulty.calibrate_quizzes(sources["quiz_attempt"], sources["quiz"])


@tidy
def predict_pass(
    spark: SparkSession, source_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Predict the pass probability of each attempt on or after the cutoff, training on earlier attempts."""
    sources = Sources(spark, source_dir)
    return passing.backtest(sources["quiz_attempt"], sources["quiz"], cutoff)


@tidy
def predict_inactivity(
    spark: SparkSession, source_dir: str, cutoff: date = date(2025, 10, 1)
) -> DataFrame:
    """Predict each recently active student's risk of taking no quiz in the 30 days from the cutoff."""
    return inactivity.predict_inactivity(
        Sources(spark, source_dir)["quiz_attempt"], cutoff
    )


@tidy
def fit_score_model(spark: SparkSession, source_dir: str) -> DataFrame:
    """Regress score on log time spent and attempt number for each category."""
    return regression.fit_score_model(Sources(spark, source_dir))


@tidy
def segment_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster students into five segments by activity, score, time spent and retake rate."""
    return segments.segment_students(Sources(spark, source_dir)["quiz_attempt"])


@tidy
def recommend_courses(
    spark: SparkSession, source_dir: str, cutoff: date = date(2025, 7, 1)
) -> DataFrame:
    """Recommend five courses per student, based on enrollments before the cutoff."""
    sources = Sources(spark, source_dir)
    return recommendations.recommend_courses(
        sources["enrollment"], sources["course"], cutoff
    )


@tidy
def forecast_daily_attempts(
    spark: SparkSession, source_dir: str, first_day: date = date(2025, 11, 1)
) -> DataFrame:
    """Forecast daily attempts per category for the four weeks starting at ``first_day``."""
    return forecast.forecast_daily_attempts(Sources(spark, source_dir), first_day)
