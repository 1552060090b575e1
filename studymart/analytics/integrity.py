"""Detection of possible account sharing and leaked answers. Results are leads for review, not proof."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    count_if,
    expr,
    greatest,
    least,
    lit,
    ln,
    when,
)

from studymart.functions.measures import normalize_score
from studymart.operators.filters import select_non_null
from studymart.operators.joins import lookup_join
from studymart.operators.ordered import RunningSumSpec, with_running_sums
from studymart.operators.skew import HotKeys, aggregate_in_partitions, choose_task_count
from studymart.sources.scratch import observe_metrics, stage

# Per-quiz statistics are smoothed towards a platform-wide prior with the weight of this many takers.
PRIOR_TAKERS = 5
# Z-scores are clipped to this magnitude to limit the effect of outliers, such as a quiz left open for days.
Z_LIMIT = 4.0

_ATTEMPT_COLUMNS = ["student_id", "quiz_id", "attempt_date", "time_spent_seconds"]


def overlapping_attempts(attempts: DataFrame) -> DataFrame:
    """Find the students who had different quizzes open at the same time.

    A sweep line over start and end times counts overlaps without materializing the pairs. An attempt's
    overlap count is the number of attempts that start before it ends, minus those that end before it
    starts. Subtracting the same count within its own quiz leaves the overlaps with other quizzes.
    """
    timed_attempts = select_non_null(attempts, *_ATTEMPT_COLUMNS).filter(
        "time_spent_seconds > 0"
    )
    # Each attempt produces two events: a start and an end.
    num_partitions = 2 * choose_task_count(timed_attempts)
    hot_keys = HotKeys(timed_attempts, ["student_id"], num_partitions)
    is_hot = hot_keys.contain(["student_id"])
    # For non-skewed keys, every step of the sweep reuses a single shuffle on student_id.
    non_skewed_overlaps = _count_overlaps(
        timed_attempts.filter(~is_hot)
        .repartition(num_partitions, "student_id")
        .distinct()
    )
    if not hot_keys:
        return non_skewed_overlaps
    skewed_attempts = aggregate_in_partitions(
        timed_attempts.filter(is_hot),
        _ATTEMPT_COLUMNS,
        lambda df: df.distinct(),
        num_partitions,
    )
    return non_skewed_overlaps.unionByName(_count_overlaps(skewed_attempts, hot_keys))


def _count_overlaps(attempts: DataFrame, hot_keys: HotKeys | None = None) -> DataFrame:
    end_time_expr = "attempt_date + make_dt_interval(0, 0, 0, time_spent_seconds)"
    events = attempts.selectExpr(
        *_ATTEMPT_COLUMNS,
        f"stack(2, attempt_date, 1, {end_time_expr}, 0) AS (moment, is_start)",
    )
    is_start = col("is_start")
    sum_specs = [
        RunningSumSpec({"started": is_start, "ended": 1 - is_start}),
        RunningSumSpec(
            {"started_here": is_start, "ended_here": 1 - is_start}, within=["quiz_id"]
        ),
    ]
    # End events sort before start events at the same timestamp, so back-to-back attempts do not overlap.
    order_cols = ["moment", "is_start", "quiz_id", "time_spent_seconds"]
    running_counts = with_running_sums(
        events, ["student_id"], order_cols, sum_specs, hot_keys
    )
    if hot_keys:
        running_counts = running_counts.repartition(
            hot_keys.partitions, *_ATTEMPT_COLUMNS
        )
    other_quiz_starts = expr("started - started_here")
    other_quiz_ends = expr("ended - ended_here")
    return (
        running_counts.groupBy(_ATTEMPT_COLUMNS)
        .agg(
            F.sum(
                when(is_start == 1, -other_quiz_ends).otherwise(other_quiz_starts)
            ).alias("partners"),
            F.sum(is_start * (other_quiz_starts - other_quiz_ends)).alias(
                "open_at_start"
            ),
        )
        .filter("partners > 0")
        .groupBy("student_id")
        .agg(
            F.sum("open_at_start").alias("overlapping_pairs"),
            count("*").alias("attempts_involved"),
            expr(
                "min(attempt_date) FILTER (WHERE open_at_start > 0) AS first_overlap_at"
            ),
        )
    )


def detect_suspicious_students(
    attempts: DataFrame,
    quizzes: DataFrame,
    min_quizzes: int = 3,
    min_score_z: float = 0.75,
    min_speed_z: float = 1.75,
) -> DataFrame:
    """Flag students whose scores and speed are both unusually high compared with other takers of the same quizzes.

    ``score_z`` and ``speed_z`` are the student's mean per-quiz z-scores for score and speed (negative
    log of time spent). High scores and fast attempts are each common on their own, so a student is
    ``flagged`` only if both reach their thresholds over at least ``min_quizzes`` quizzes.
    ``suspicion`` is the smaller of the two z-score-to-threshold ratios, for ranking the cases.
    """
    timed_attempts = select_non_null(
        attempts, "student_id", "quiz_id", "score", "time_spent_seconds"
    ).filter("time_spent_seconds > 0")
    student_quiz_means = timed_attempts.groupBy("student_id", "quiz_id").agg(
        avg("score").alias("score"), avg(-ln("time_spent_seconds")).alias("speed")
    )
    features = lookup_join(
        student_quiz_means,
        quizzes,
        ["quiz_id"],
        "left",
        hot=HotKeys(timed_attempts, ["quiz_id"]),
    )
    feature_cols = ("score", "speed")
    features, global_moments = observe_metrics(
        features.select(
            "student_id", "quiz_id", normalize_score().alias("score"), "speed"
        ),
        **{
            f"{name}_{power}": avg(col(name) ** power)
            for name in feature_cols
            for power in (1, 2)
        },
    )
    features = stage(features)

    def smoothed_moment(name: str, power: int) -> Column:
        prior = PRIOR_TAKERS * (global_moments.get[f"{name}_{power}"] or 0.0)
        return (
            (F.sum(col(name) ** power) + prior) / (count("*") + PRIOR_TAKERS)
        ).alias(f"{name}_{power}")

    def z_score(name: str) -> Column:
        unclipped_z = expr(
            f"({name} - {name}_1) / sqrt(greatest({name}_2 - {name}_1 * {name}_1, 1e-9))"
        )
        return greatest(least(unclipped_z, lit(Z_LIMIT)), lit(-Z_LIMIT))

    quiz_moments = features.groupBy("quiz_id").agg(
        *(smoothed_moment(name, power) for name in feature_cols for power in (1, 2))
    )
    suspicion = least(col("score_z") / min_score_z, col("speed_z") / min_speed_z)
    return (
        lookup_join(features, quiz_moments, ["quiz_id"])
        .groupBy("student_id")
        .agg(
            count("*").alias("quizzes"),
            count_if(
                (z_score("score") >= min_score_z) & (z_score("speed") >= min_speed_z)
            ).alias("unusual_quizzes"),
            *(avg(z_score(name)).alias(f"{name}_z") for name in feature_cols),
        )
        .withColumns(
            {
                "suspicion": suspicion,
                "flagged": (suspicion >= 1) & (col("quizzes") >= min_quizzes),
            }
        )
    )
