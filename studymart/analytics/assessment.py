"""Quiz analytics: retakes, student rankings and item statistics.

Ranks and medians are computed from per-quiz score histograms to avoid skew on popular quizzes:
each window partition holds one row per distinct score rather than one per student.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_distinct,
    count_if,
    covar_pop,
    expr,
    stddev_pop,
    try_divide,
    when,
)

from studymart.functions.measures import (
    PASS_MARK,
    is_passing,
    percent,
    rounded_ratio,
    sum_or_zero,
)
from studymart.operators.filters import select_non_null
from studymart.operators.joins import lookup_join, union_all
from studymart.operators.olap import first_group_value
from studymart.operators.skew import HotKeys
from studymart.sources.scratch import stage

MIN_STUDENTS_TO_CORRELATE = 3


def get_best_scores(attempts: DataFrame) -> DataFrame:
    """Return each student's ``best_score`` on each quiz."""
    scored_attempts = select_non_null(attempts, "quiz_id", "student_id", "score")
    return scored_attempts.groupBy("quiz_id", "student_id").agg(
        F.max("score").alias("best_score")
    )


def _build_score_histogram(best_scores: DataFrame) -> DataFrame:
    """Count the students ``at`` and ``below`` each best score per quiz, along with the quiz's total ``takers``."""
    quiz_window = Window.partitionBy("quiz_id")
    score_counts = best_scores.groupBy("quiz_id", "best_score").agg(
        count("*").alias("at")
    )
    count_below = F.sum("at").over(quiz_window.orderBy("best_score")) - col("at")
    return score_counts.withColumns(
        {"below": count_below, "takers": F.sum("at").over(quiz_window)}
    )


def rank_students_by_quiz(attempts: DataFrame) -> DataFrame:
    """Return each student's rank on each quiz they took and the percentage of takers who scored lower."""
    best_scores = get_best_scores(attempts)
    score_ranks = _build_score_histogram(best_scores).select(
        "quiz_id",
        "best_score",
        "takers",
        expr("takers - below - at + 1 AS score_rank"),
        percent("below", "takers").alias("beats_pct"),
    )
    return lookup_join(
        best_scores,
        score_ranks,
        ["quiz_id", "best_score"],
        hot=HotKeys(attempts, ["quiz_id", "score"]),
    )


def analyze_quiz_items(attempts: DataFrame, quizzes: DataFrame) -> DataFrame:
    """Compute each quiz's median best score, pass counts at the fixed and relative pass marks, and discrimination.

    Discrimination is the correlation between a student's best score on the quiz and their mean on other quizzes.
    """
    max_scores = quizzes.select("quiz_id", "max_score")
    best_scores = stage(
        lookup_join(
            get_best_scores(attempts),
            max_scores,
            ["quiz_id"],
            "left_semi",
            hot=HotKeys(attempts, ["quiz_id"]),
        )
    )
    is_median_bin = expr("2 * below <= takers AND takers <= 2 * (below + at)")
    passes_relative_mark = expr(f"100L * best_score >= {PASS_MARK}L * max_score")
    quiz_stats = (
        _build_score_histogram(best_scores)
        .join(max_scores, "quiz_id")
        .groupBy("quiz_id")
        .agg(
            F.sum("at").alias("students"),
            avg(when(is_median_bin, col("best_score"))).alias("median_result"),
            sum_or_zero(when(is_passing("best_score"), col("at"))).alias(
                "passed_fixed"
            ),
            F.sum(
                when(col("max_score") > 0, col("at") * passes_relative_mark.cast("int"))
            ).alias("passed_relative"),
        )
    )
    return quiz_stats.join(_compute_discrimination(best_scores), "quiz_id", "left")


def _compute_discrimination(best_scores: DataFrame) -> DataFrame:
    student_totals = best_scores.groupBy("student_id").agg(
        F.sum("best_score").alias("total"), count("*").alias("quizzes")
    )
    score_pairs = lookup_join(
        best_scores, student_totals.filter("quizzes > 1"), ["student_id"]
    ).selectExpr(
        "quiz_id",
        "best_score AS here",
        "(total - best_score) / (quizzes - 1) AS elsewhere",
    )
    is_defined = f"count(*) >= {MIN_STUDENTS_TO_CORRELATE} AND min(here) < max(here) AND min(elsewhere) < max(elsewhere)"
    correlation = try_divide(
        covar_pop("here", "elsewhere"), stddev_pop("here") * stddev_pop("elsewhere")
    )
    return score_pairs.groupBy("quiz_id").agg(
        when(expr(is_defined), F.round(correlation, 6)).alias("discrimination")
    )


def build_retake_funnel(attempts: DataFrame) -> DataFrame:
    """Count the students, student-quiz pairs and first passes at each attempt number."""
    attempt_outcomes = stage(
        select_non_null(attempts, "student_id", "quiz_id", "attempt_number", "score")
        .groupBy("student_id", "quiz_id", "attempt_number")
        .agg(F.max(is_passing()).alias("passed"))
    )
    attempt_counts = attempt_outcomes.groupBy("attempt_number").agg(
        count_distinct("student_id").alias("students"), count("*").alias("pairs")
    )
    # Pairs that never pass get a null attempt_number and only count towards the total.
    first_passes = (
        attempt_outcomes.groupBy("student_id", "quiz_id")
        .agg(F.min(when(col("passed"), col("attempt_number"))).alias("attempt_number"))
        .groupBy("attempt_number")
        .agg(count("*").alias("first_passes"))
    )
    count_cols = ["students", "pairs", "first_passes"]
    # The windows below are unpartitioned, but their input is only one row per attempt number.
    cumulative_passes = F.sum("first_passes").over(Window.orderBy("attempt_number"))
    return (
        union_all([attempt_counts, first_passes])
        .groupBy("attempt_number")
        .agg(*(sum_or_zero(name).alias(name) for name in count_cols))
        .withColumn("all_pairs", F.sum("first_passes").over(Window.partitionBy()))
        .filter("attempt_number IS NOT NULL")
        .select(
            "attempt_number",
            *count_cols,
            percent("students", first_group_value("students", "attempt_number")).alias(
                "pct_of_first_students"
            ),
            percent(cumulative_passes, "all_pairs").alias("passed_so_far_pct"),
        )
    )


def compute_retake_score_gain(attempts: DataFrame) -> DataFrame:
    """Compute the score gain between consecutive attempts, aggregated per quiz.

    Each attempt is emitted under its own attempt number and the next, so one aggregation pairs consecutive attempts.
    """
    retakes = (
        select_non_null(attempts, "student_id", "quiz_id", "attempt_number", "score")
        .selectExpr(
            "student_id",
            "quiz_id",
            "stack(2, attempt_number + 0L, NULL, score, attempt_number + 1L, score, NULL) AS (number, before, after)",
        )
        .groupBy("student_id", "quiz_id", "number")
        .agg(
            F.max("before").alias("before"),
            F.max("after").cast("bigint").alias("after"),
        )
        .dropna(subset=["before", "after"])
    )
    gain = col("after") - col("before")
    return retakes.groupBy("quiz_id").agg(
        count("*").alias("retakes"),
        count_if(gain > 0).alias("improved"),
        count_if(is_passing("after") & ~is_passing("before")).alias("rescued"),
        rounded_ratio(F.sum(gain), count("*")).alias("avg_gain"),
    )
