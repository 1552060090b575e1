"""Quiz difficulty adjusted for student ability, estimated by alternating quiz and student updates."""

import logging
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    expr,
    greatest,
    lit,
    sqrt,
    when,
)

from studymart.analytics.assessment import get_best_scores
from studymart.functions.measures import (
    PASS_MARK,
    DEFAULT_MAX_SCORE,
    max_score_or_default,
)
from studymart.models import blocks, item_response
from studymart.models.item_response import PRIOR_WEIGHT
from studymart.operators.filters import select_non_null
from studymart.operators.joins import RepeatedLookup, lookup_join, union_all
from studymart.operators.skew import preaggregate_hot_keys, choose_task_count
from studymart.sources.files import OwnFolder
from studymart.sources.scratch import observe_metrics, create_scratch_folder, stage

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class _Results:
    """Student-quiz ``result`` rows, prepared for repeated joins with student or quiz estimates."""

    rows: DataFrame
    mean: float
    with_students: RepeatedLookup
    with_quizzes: RepeatedLookup
    scratch: OwnFolder

    def per_quiz(self, students: DataFrame, *aggregates: Column) -> DataFrame:
        return self.with_students.join(students).groupBy("quiz_id").agg(*aggregates)

    def per_student(self, quizzes: DataFrame, *aggregates: Column) -> DataFrame:
        """Join the quiz estimates and aggregate by student. Staging them first truncates the lineage each iteration."""
        return (
            self.with_quizzes.join(stage(quizzes, folder=self.scratch))
            .groupBy("student_id")
            .agg(*aggregates)
        )


@contextmanager
def _prepare_results(tries: DataFrame, result: Column) -> Iterator[_Results]:
    results = tries.select("student_id", "quiz_id", result.alias("result"))
    results, metrics = observe_metrics(results, mean=avg("result"))
    with create_scratch_folder(tries.sparkSession, "results") as scratch:
        results = stage(results, folder=scratch)
        mean = metrics.get["mean"] or 0.0
        with RepeatedLookup(results, ["student_id"]) as student_lookup, RepeatedLookup(
            results, ["quiz_id"]
        ) as quiz_lookup:
            yield _Results(results, mean, student_lookup, quiz_lookup, scratch)


def _get_first_attempt_scores(attempts: DataFrame) -> DataFrame:
    return get_best_scores(attempts.filter("attempt_number = 1"))


def estimate_quiz_difficulty(attempts: DataFrame, iterations: int = 10) -> DataFrame:
    """Estimate each quiz's mean first-attempt score, both raw and adjusted to a student of average ability.

    Fits ``result = mean + quiz effect + student effect`` by ridge-regularized alternating least squares.
    """
    with _prepare_results(
        _get_first_attempt_scores(attempts), col("best_score")
    ) as results:
        effect = _smoothed_mean(f"result - {results.mean}D - effect", 0.0).alias(
            "effect"
        )
        quiz_aggs = [
            effect,
            count("*").alias("students"),
            avg("result").alias("raw_mean"),
        ]
        quizzes = (
            results.rows.withColumn("effect", lit(0.0))
            .groupBy("quiz_id")
            .agg(*quiz_aggs)
        )
        for _ in range(iterations - 1):
            quizzes = results.per_quiz(
                results.per_student(quizzes.select("quiz_id", "effect"), effect),
                *quiz_aggs,
            )
        return stage(
            quizzes.withColumn("adjusted_mean", col("effect") + results.mean).drop(
                "effect"
            )
        )


def calibrate_quizzes(
    attempts: DataFrame,
    quizzes: DataFrame,
    tolerance: float = 1e-3,
    max_iterations: int = 200,
) -> DataFrame:
    """Calibrate quizzes and students on a common scale by fitting the continuous response model (Samejima, 1973) with EM.

    An attempt's score as a fraction of the maximum is ``level + slope * ability + retake_gain * ln(attempt_number)``
    plus Gaussian noise, with standard normal abilities. A student therefore reaches the pass mark on a first
    attempt with probability ``Phi(discrimination * (ability - difficulty))``. Returns one row per ``quiz`` and
    per ``student`` with a scored attempt; the standard error applies to the ability estimate.

    Attempts are deduplicated, a null attempt number counts as a first attempt, and unknown quizzes use the default
    maximum score. The fit converges when no level, slope or gain changes by ``tolerance``, as a fraction of that maximum.
    """
    keys = ["quiz_id", "student_id"]
    scored = select_non_null(
        attempts, *keys, "score", also=("attempt_number", "attempt_date")
    )
    num_tasks = choose_task_count(scored)
    id_type = scored.select(coalesce(*keys)).dtypes[0][1]
    # Range partitions are balanced, and split a quiz only if it lies on a boundary or is too large for one block.
    responses = preaggregate_hot_keys(
        scored, scored.columns, lambda hot: hot.distinct(), num_tasks
    ).repartitionByRange(num_tasks, *scored.columns)
    responses = responses.distinct().select(
        *(col(key).cast(id_type) for key in keys),
        col("score").cast("double"),
        F.log(greatest("attempt_number", lit(1))).alias("practice"),
    )
    with create_scratch_folder(attempts.sparkSession, "results") as scratch:
        packed = blocks.pack_blocks(responses, keys, scratch)
        quiz_locations = lookup_join(
            blocks.get_key_locations(packed, "quiz_id"),
            quizzes.select("quiz_id", "max_score"),
            keys[:1],
            "left",
        )
        max_score = max_score_or_default().cast("double").alias("points")
        quiz_metadata = quiz_locations.select(
            "block", lit("on_offer").alias("name"), "position", max_score
        )
        with blocks.hold(packed, keys, quiz_metadata, scratch) as persisted_blocks:
            fitted, retake_gain = item_response.fit(
                persisted_blocks, id_type, tolerance, max_iterations, scratch, log
            )
            return stage(_to_common_scale(fitted, retake_gain))


def _to_common_scale(fitted: DataFrame, retake_gain: float) -> DataFrame:
    is_quiz = col("entity") == "quiz"
    estimates = col("estimates")
    level, slope, noise_variance = (
        when(is_quiz, estimates[index]) for index in range(3)
    )
    ability, ability_variance = (when(~is_quiz, estimates[index]) for index in range(2))
    return fitted.select(
        "entity",
        "entity_id",
        "responses",
        ((PASS_MARK / DEFAULT_MAX_SCORE - level) / slope).alias("difficulty"),
        (slope / sqrt(noise_variance)).alias("discrimination"),
        when(is_quiz, retake_gain).alias("retake_gain"),
        ability.alias("ability"),
        sqrt(ability_variance).alias("standard_error"),
    )


def _smoothed_mean(value_expr: str, prior: float) -> Column:
    return expr(
        f"(sum({value_expr}) + {PRIOR_WEIGHT * prior}D) / (count(*) + {PRIOR_WEIGHT})"
    )
