"""Pass probability prediction for quiz attempts."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, expr, greatest, lit, ln, signum

from studymart.functions.dates import day_start
from studymart.functions.measures import PASS_MARK, is_passing, normalize_score
from studymart.models.logistic import fit_logistic_regression
from studymart.operators.filters import select_non_null
from studymart.operators.joins import lookup_join
from studymart.operators.skew import HotKeys
from studymart.sources.scratch import observe_metrics, stage

ATTEMPT_KEYS = ["student_id", "quiz_id", "attempt_number"]
# Number of pseudo-observations used to shrink each effect towards zero.
PRIOR_WEIGHT = 3


class PassModel:
    """Logistic regression on quiz easiness, student strength, maximum score and attempt number.

    Easiness and strength are smoothed mean residuals of past scores, and zero for unseen quizzes or students.
    Training features are computed leave-one-out, excluding the example's own student-quiz pair,
    to prevent target leakage.
    """

    def __init__(self, attempts: DataFrame, quizzes: DataFrame):
        self._max_scores = quizzes.select("quiz_id", "max_score")
        scored_attempts = select_non_null(attempts, *ATTEMPT_KEYS, "score")
        pair_scores = scored_attempts.groupBy("student_id", "quiz_id").agg(
            avg("score").alias("score")
        )
        pair_scores = lookup_join(
            pair_scores,
            self._max_scores,
            ["quiz_id"],
            "left",
            hot=HotKeys(scored_attempts, ["quiz_id"]),
        )
        pair_scores, observation = observe_metrics(
            pair_scores.withColumn("share", normalize_score()).drop("score"),
            mean=avg("share"),
        )
        pair_scores = stage(pair_scores).withColumn(
            "residual", col("share") - (observation.get["mean"] or 0.0)
        )

        self._easiness, pair_scores = _fit_effect(
            pair_scores, "quiz_id", "easiness", HotKeys(scored_attempts, ["quiz_id"])
        )
        self._strength, pair_scores = _fit_effect(
            stage(pair_scores),
            "student_id",
            "strength",
            HotKeys(scored_attempts, ["student_id"]),
        )
        log_attempt_number = ln(greatest("attempt_number", lit(1)))
        features = [
            col("easiness"),
            col("strength"),
            normalize_score(lit(PASS_MARK)),
            log_attempt_number,
            signum(log_attempt_number),
        ]
        train_df = lookup_join(scored_attempts, pair_scores, ["student_id", "quiz_id"])
        self._probability = fit_logistic_regression(train_df, features, is_passing())

    def predict(self, attempts: DataFrame) -> DataFrame:
        """Predict ``pass_probability`` for each distinct attempt. Only the ``ATTEMPT_KEYS`` columns are read."""
        attempt_keys = select_non_null(attempts, *ATTEMPT_KEYS)
        quiz_features = self._max_scores.join(self._easiness, "quiz_id", "full_outer")
        features_df = lookup_join(
            attempt_keys.distinct(),
            quiz_features,
            ["quiz_id"],
            "left",
            hot=HotKeys(attempt_keys, ["quiz_id"]),
        )
        features_df = lookup_join(
            features_df,
            self._strength,
            ["student_id"],
            "left",
            hot=HotKeys(attempt_keys, ["student_id"]),
        )
        return features_df.fillna(0.0, ["easiness", "strength"]).select(
            *ATTEMPT_KEYS, self._probability.alias("pass_probability")
        )


def _fit_effect(
    pair_scores: DataFrame, key: str, effect_name: str, hot_keys: HotKeys
) -> tuple[DataFrame, DataFrame]:
    """Return the effect per key, and the pairs with their leave-one-out effect subtracted from ``residual``."""
    totals = stage(
        pair_scores.groupBy(key)
        .agg(F.sum("residual"), count("*") + PRIOR_WEIGHT)
        .toDF(key, "total", "weight")
    )
    leave_one_out_effect = expr("(total - residual) / (weight - 1)")
    column_updates = {
        effect_name: leave_one_out_effect,
        "residual": col("residual") - leave_one_out_effect,
    }
    adjusted_pairs = lookup_join(pair_scores, totals, [key], hot=hot_keys).withColumns(
        column_updates
    )
    return totals.selectExpr(
        key, f"total / weight AS {effect_name}"
    ), adjusted_pairs.drop("total", "weight")


def backtest(attempts: DataFrame, quizzes: DataFrame, cutoff: date) -> DataFrame:
    """Train on attempts before the cutoff and predict the scored attempts on or after it."""
    is_before_cutoff = col("attempt_date") < day_start(lit(cutoff))
    return PassModel(attempts.filter(is_before_cutoff), quizzes).predict(
        attempts.filter(~is_before_cutoff & col("score").isNotNull())
    )
