"""Validate models against reference implementations, synthetic ground truth or held-out data after the cutoff."""

from collections import Counter, defaultdict
from datetime import date, datetime, timedelta
from itertools import pairwise

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import expr

from studymart import plain_sql
from studymart.analytics.integrity import detect_suspicious_students
from studymart.models import (
    difficulty,
    forecast,
    inactivity,
    jobs,
    passing,
    recommendations,
    regression,
    segments,
)
from studymart.sources.platform import QUIZ_ATTEMPT, Sources
from tests.support import connect_duckdb, make_df, collect_tuples

BASE_TIME = datetime(2025, 1, 1)


def make_attempt(
    student_id=1, quiz_id=1, began=BASE_TIME, score=50, seconds=100, number=1
) -> tuple:
    return student_id, quiz_id, began, int(score), int(seconds), number, began


def one_quiz_per_category(num_categories: int) -> dict[str, list[tuple]]:
    keys = range(1, num_categories + 1)
    return {
        "quiz": [(key, key, "Knots", 100) for key in keys],
        "course_module": [(key, key, 1) for key in keys],
        "course": [(key, "Sails", key, 1, None) for key in keys],
    }


def area_under_curve(labels: pd.Series, scores: pd.Series) -> float:
    positives = labels.sum()
    return (
        (scores.rank()[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


def test_adjusted_difficulty_matches_pandas_reference(
    spark, nothing_is_small, awkward_dir
):
    results = (
        connect_duckdb(awkward_dir)
        .sql(
            """SELECT student_id, quiz_id, max(score)::DOUBLE AS result FROM quiz_attempt
           WHERE attempt_number = 1 AND student_id + quiz_id + score IS NOT NULL GROUP BY ALL"""
        )
        .df()
    )
    mean, effects = results.result.mean(), 0.0
    for key in ["quiz_id", "student_id"] * 9 + ["quiz_id"]:
        residuals = (results.result - mean - effects).groupby(results[key])
        effects = residuals.transform("sum") / (residuals.transform("size") + 5)
    expected = (
        results.assign(fit=mean + effects)
        .groupby("quiz_id")
        .agg({"result": ["size", "mean"], "fit": "first"})
    )
    fitted = jobs.adjusted_quiz_difficulty(spark, awkward_dir)
    np.testing.assert_allclose(
        sorted(collect_tuples(fitted)), expected.reset_index().to_numpy(), rtol=1e-9
    )


def test_calibration_recovers_true_parameters(spark, make_sources):
    rng = np.random.default_rng(0)
    ability = rng.normal(size=500)
    true_difficulty = rng.uniform(-1, 1.5, size=30)
    slope = rng.uniform(0.03, 0.12, size=30)
    max_scores = rng.choice([100, 400], size=30)
    score_ratios = (
        0.6
        + slope * (ability[:, None] - true_difficulty)
        + rng.normal(0, 0.06, size=(500, 30))
    )
    attempted_pairs = np.argwhere(rng.random((500, 30)) < 0.5).tolist()
    attempts = [
        make_attempt(
            student, quiz, score=round(score_ratios[student, quiz] * max_scores[quiz])
        )
        for student, quiz in attempted_pairs
    ]
    # Students who fail retake the quiz and score higher. Student 0's first attempts are dropped, leaving only retakes.
    retake_ratios = (
        0.6
        + slope * (ability[:, None] - true_difficulty)
        + 0.1 * np.log(2)
        + rng.normal(0, 0.06, size=(500, 30))
    )
    retake_pairs = [
        (student, quiz)
        for student, quiz in attempted_pairs
        if score_ratios[student, quiz] < 0.6
    ]
    attempts = [row for row in attempts if row[0] != 0]
    for student, quiz in retake_pairs:
        attempts.append(
            make_attempt(
                student,
                quiz,
                score=round(retake_ratios[student, quiz] * max_scores[quiz]),
                number=2,
            )
        )
    edge_case_rows = [make_attempt(None), make_attempt(quiz_id=777), attempts[0]]
    quizzes = [
        (quiz_id, 1, "Knots", int(max_score))
        for quiz_id, max_score in enumerate(max_scores)
    ]
    sources = make_sources(quiz_attempt=attempts + edge_case_rows, quiz=quizzes)

    fitted = (
        difficulty.calibrate_quizzes(sources["quiz_attempt"], sources["quiz"])
        .orderBy("entity_id")
        .toPandas()
    )
    quiz_params = fitted[fitted.entity == "quiz"]
    student_params = fitted[fitted.entity == "student"]
    assert list(quiz_params.entity_id) == [*range(30), 777] and list(
        student_params.entity_id
    ) == list(range(500))
    assert (
        quiz_params.responses.sum()
        == student_params.responses.sum()
        == len(attempts) + 1
    )
    quiz_params = quiz_params[:30]
    assert quiz_params.retake_gain.to_numpy() == pytest.approx(0.1, abs=0.01)
    assert np.abs(quiz_params.difficulty - true_difficulty).mean() < 0.2
    assert np.corrcoef(quiz_params.discrimination, slope)[0, 1] > 0.9
    assert np.corrcoef(student_params.ability, ability)[0, 1] > 0.95
    assert (
        np.abs(student_params.ability - ability) < 2 * student_params.standard_error
    ).mean() > 0.85


def test_calibration_stops_at_tolerance_and_logs_non_convergence(
    spark, awkward_dir, caplog
):
    sources = Sources(spark, awkward_dir)
    with caplog.at_level("DEBUG", difficulty.__name__):
        difficulty.calibrate_quizzes(
            sources["quiz_attempt"], sources["quiz"], tolerance=0.005
        )
    deltas = [
        record.args[0]
        for record in caplog.records
        if record.name == difficulty.__name__
    ]
    assert deltas[-1] < 0.005 <= min(deltas[:-1]) and "not converged" not in caplog.text
    difficulty.calibrate_quizzes(
        sources["quiz_attempt"], sources["quiz"], max_iterations=1
    )
    assert "not converged" in caplog.text
    assert difficulty.calibrate_quizzes(
        sources["quiz_attempt"].filter("score < -99"), sources["quiz"]
    ).isEmpty()


def test_flags_only_students_who_are_both_fast_and_high_scoring(spark, make_sources):
    rng = np.random.default_rng(1)
    outlier_profiles = {0: (25, 0.2), 1: (25, 1.0), 2: (-10, 0.2)}
    attempts = [
        make_attempt(None),
        make_attempt(seconds=0),
        make_attempt(900, score=100, seconds=5),
        make_attempt(5, quiz_id=777),
    ]
    for student_id in range(150):
        score_offset, time_factor = outlier_profiles.get(student_id, (0, 1.0))
        for quiz_id in range(1, 7):
            score = rng.normal(45 + 4 * quiz_id + score_offset, 8)
            seconds = 200 * quiz_id * time_factor * rng.lognormal(0, 0.3)
            attempts.append(
                make_attempt(student_id, quiz_id, score=score, seconds=seconds)
            )
    sources = make_sources(quiz_attempt=attempts, **one_quiz_per_category(6))
    scored_students = detect_suspicious_students(
        sources["quiz_attempt"], sources["quiz"]
    ).collect()
    assert len(scored_students) == 151
    assert [row.student_id for row in scored_students if row.flagged] == [0]


def test_pass_predictions_beat_base_rate_without_data_leakage(spark, sample_dir):
    sources = Sources(spark, sample_dir)
    cutoff = date(2025, 7, 1)
    attempts = sources["quiz_attempt"].drop("time_spent_seconds").dropna().toPandas()
    is_train = attempts.attempt_date < pd.Timestamp(cutoff)
    predictions = (
        jobs.predict_pass(spark, sample_dir).orderBy(passing.ATTEMPT_KEYS).toPandas()
    )
    held_out = attempts[~is_train].merge(
        predictions, how="outer", validate="many_to_one"
    )
    assert not held_out.isna().any(axis=None)
    passed = held_out.score >= 60
    base_rate = (attempts[is_train].score >= 60).mean()
    assert area_under_curve(passed, held_out.pass_probability) > 0.75
    assert ((held_out.pass_probability - passed) ** 2).mean() < 0.85 * (
        (base_rate - passed) ** 2
    ).mean()

    masked_cols = {
        name: expr(f"{name} * int(attempt_date < '{cutoff}')")
        for name in ("score", "time_spent_seconds")
    }
    masked_predictions = passing.backtest(
        sources["quiz_attempt"].withColumns(masked_cols), sources["quiz"], cutoff
    )
    np.testing.assert_allclose(
        masked_predictions.orderBy(passing.ATTEMPT_KEYS).toPandas(),
        predictions,
        atol=1e-9,
    )


def test_inactivity_risk_ranks_students_without_data_leakage(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir)
        .sql(
            """SELECT student_id, count(*) FILTER (is_recent) AS recent_attempts, min(age) FILTER (is_recent) AS days_idle,
                  count(*) FILTER (age BETWEEN -29 AND 0) = 0 AS stayed_away
           FROM (SELECT *, DATE '2025-10-01' - attempt_date::DATE AS age,
                        age BETWEEN 1 AND 90 AND recorded_at < DATE '2025-10-01' AS is_recent FROM quiz_attempt)
           WHERE student_id IS NOT NULL GROUP BY student_id HAVING recent_attempts > 0 ORDER BY student_id"""
        )
        .df()
    )
    predictions = (
        jobs.predict_inactivity(spark, sample_dir).orderBy("student_id").toPandas()
    )
    np.testing.assert_array_equal(predictions.iloc[:, :3], expected.iloc[:, :3])
    assert area_under_curve(expected.stayed_away, predictions.risk) > 0.63

    pre_cutoff_df = Sources(spark, sample_dir)["quiz_attempt"].filter(
        "greatest(attempt_date, recorded_at) < '2025-10-01'"
    )
    pre_cutoff_predictions = (
        inactivity.predict_inactivity(pre_cutoff_df, date(2025, 10, 1))
        .orderBy("student_id")
        .toPandas()
    )
    np.testing.assert_allclose(pre_cutoff_predictions.risk, predictions.risk, atol=1e-9)


def test_predicted_probability_is_one_half_without_history(spark, make_sources):
    sources = make_sources(quiz_attempt=[make_attempt()])
    assert collect_tuples(
        passing.backtest(sources["quiz_attempt"], sources["quiz"], date(2024, 1, 1))
    ) == [(1, 1, 1, 0.5)]
    assert collect_tuples(
        inactivity.predict_inactivity(sources["quiz_attempt"], date(2025, 1, 3))
    ) == [(1, 1, 2, 0.5)]


def test_score_model_matches_least_squares(spark, sample_dir):
    observations = (
        connect_duckdb(sample_dir)
        .sql(
            f"""SELECT category_id, 1.0::DOUBLE, ln(time_spent_seconds), attempt_number, score
            FROM ({plain_sql.statement("course_attempts")})
            WHERE time_spent_seconds > 0 AND category_id + attempt_number + score IS NOT NULL"""
        )
        .df()
    )
    expected = []
    for category_id, group in observations.groupby("category_id"):
        values = group.to_numpy(float)
        coefficients, residual, *_ = np.linalg.lstsq(values[:, 1:4], values[:, 4])
        expected.append(
            [
                category_id,
                len(group),
                *coefficients,
                1 - residual[0] / len(group) / values[:, 4].var(),
            ]
        )
    np.testing.assert_allclose(
        sorted(collect_tuples(jobs.fit_score_model(spark, sample_dir))),
        expected,
        rtol=1e-8,
    )


def test_score_model_returns_nulls_for_degenerate_inputs(make_sources):
    observations = {
        1: [(7, 1, 10), (7, 2, 20), (7, 3, 35)],
        2: [(10, 1, 10), (20, 1, 20), (30, 1, 35)],
        3: [(10, 1, 10), (20, 2, 20), (40, 3, 35), (80, 4, 30)],
        4: [(10, 1, 50), (20, 1, 50), (20, 2, 50)],
    }
    attempts = [
        make_attempt(1, key, BASE_TIME, score, seconds, number)
        for key, rows in observations.items()
        for seconds, number, score in rows
    ]
    fits = sorted(
        collect_tuples(
            regression.fit_score_model(
                make_sources(quiz_attempt=attempts, **one_quiz_per_category(4))
            )
        )
    )
    assert [fit[2:] for fit in fits] == [(None,) * 4] * 3 + [(50.0, 0.0, 0.0, None)]


def test_segments_have_low_within_cluster_variance(spark, sample_dir):
    expected = (
        connect_duckdb(sample_dir)
        .sql(
            """SELECT student_id, ln(count(*)), avg(score), avg(ln(time_spent_seconds)), avg((attempt_number > 1)::INT)
           FROM quiz_attempt WHERE time_spent_seconds > 0 AND student_id + score + attempt_number IS NOT NULL
           GROUP BY student_id ORDER BY student_id"""
        )
        .df()
    )
    students = jobs.segment_students(spark, sample_dir).orderBy("student_id").toPandas()
    np.testing.assert_allclose(students.iloc[:, :5], expected)
    features = students.iloc[:, 1:5]
    scaled = ((features - features.mean()) / features.std(ddof=0)).to_numpy()
    centroids = np.array(
        [scaled[students.segment == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((scaled[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == students.segment).mean() > 0.97
    assert ((scaled - centroids[students.segment]) ** 2).sum() < 0.5 * (scaled**2).sum()


@pytest.mark.parametrize(
    "scores, used", [([], 0), ([50, 50, 50], 1), ([10, 90, 90], 2)]
)
def test_segment_count_is_limited_by_distinct_feature_vectors(spark, scores, used):
    attempts = make_df(
        spark,
        QUIZ_ATTEMPT.ddl,
        [
            make_attempt(student_id, score=score)
            for student_id, score in enumerate(scores)
        ],
    )
    assert (
        segments.segment_students(attempts).select("segment").distinct().count() == used
    )


def get_course_sequences(source_dir: str) -> tuple[dict, dict]:
    """Return each student's courses in enrollment order, split into before the cutoff and on or after it."""
    histories = defaultdict(list)
    held_out = defaultdict(list)
    query = """SELECT student_id, course_id, min(enroll_date) AS day FROM enrollment SEMI JOIN course USING (course_id)
               WHERE student_id IS NOT NULL AND enroll_date IS NOT NULL GROUP BY ALL ORDER BY day, course_id"""
    for student_id, course_id, enroll_date in (
        connect_duckdb(source_dir).sql(query).fetchall()
    ):
        (histories if enroll_date < date(2025, 7, 1) else held_out)[student_id].append(
            course_id
        )
    return histories, held_out


def collect_recommendations(spark, source_dir: str) -> dict[int, list[int]]:
    recommended = defaultdict(list)
    for student_id, rank, course_id in sorted(
        collect_tuples(jobs.recommend_courses(spark, source_dir))
    ):
        recommended[student_id].append(course_id)
        assert rank == len(recommended[student_id])
    return recommended


def test_recommendations_beat_popularity_baseline(spark, sample_dir):
    histories, held_out = get_course_sequences(sample_dir)
    student_counts = Counter(
        course for history in histories.values() for course in history
    )
    by_popularity = sorted(
        student_counts, key=lambda course: (-student_counts[course], course)
    )
    baseline = {
        student_id: [course for course in by_popularity if course not in history][:5]
        for student_id, history in histories.items()
    }

    def count_hits(recommended: dict[int, list[int]]) -> int:
        return sum(
            bool(set(courses) & set(held_out[student_id]))
            for student_id, courses in recommended.items()
        )

    assert count_hits(collect_recommendations(spark, sample_dir)) > 1.2 * count_hits(
        baseline
    )


@pytest.mark.parametrize("data", ["awkward", "sample"])
def test_recommendations_match_brute_force_over_full_histories(
    spark, nothing_is_small, awkward_dir, data_dir, data
):
    source_dir = awkward_dir if data == "awkward" else str(data_dir / "sf0.001")
    histories, _ = get_course_sequences(source_dir)
    transitions = Counter(
        transition for history in histories.values() for transition in pairwise(history)
    )
    outgoing_counts = Counter(src for src, _ in transitions.elements())
    candidates = {course for history in histories.values() for course in history}
    recommended = collect_recommendations(spark, source_dir)

    def score_course(history: list[int], course: int) -> float:
        return max(
            recommendations.RECENCY_DECAY**age
            * transitions[src, course]
            / (outgoing_counts[src] + recommendations.PRIOR_STUDENTS)
            for age, src in enumerate(reversed(history))
        )

    for student_id, history in histories.items():
        assert len(set(recommended[student_id])) == len(
            recommended[student_id]
        ) and set(recommended[student_id]) <= candidates - set(history)
        top_scores = sorted(
            (score_course(history, course) for course in candidates - set(history)),
            reverse=True,
        )[:5]
        assert [
            score_course(history, course) for course in recommended[student_id]
        ] == pytest.approx(top_scores)


def test_forecast_beats_seasonal_naive_baseline(spark, sample_dir):
    query = f"SELECT category_id, attempt_date::DATE FROM ({plain_sql.statement('course_attempts')})"
    actual = Counter(connect_duckdb(sample_dir).sql(query).fetchall())
    first_day = date(2025, 11, 1)
    forecasts = collect_tuples(jobs.forecast_daily_attempts(spark, sample_dir))
    categories = {
        category
        for category, day in actual
        if category is not None and day and day < first_day
    }
    assert len({row[:2] for row in forecasts}) == len(forecasts) == 28 * len(categories)

    def get_baseline_date(day: date) -> date:
        return first_day + timedelta(days=(day - first_day).days % 7 - 7)

    model_error = sum(
        (value - actual[category, day]) ** 2 for category, day, value in forecasts
    )
    naive_error = sum(
        (actual[category, get_baseline_date(day)] - actual[category, day]) ** 2
        for category, day, _ in forecasts
    )
    assert model_error < 0.7 * naive_error


def test_forecast_repeats_weekly_pattern_and_ignores_future_data(make_sources):
    history = [
        make_attempt(began=BASE_TIME + timedelta(days=day))
        for day in range(-35, 0)
        for _ in range(day % 7)
    ]
    sources = make_sources(
        quiz_attempt=history + [make_attempt()] * 50, **one_quiz_per_category(1)
    )
    forecasts = sorted(
        collect_tuples(
            forecast.forecast_daily_attempts(sources, BASE_TIME.date(), days=14)
        )
    )
    assert [value for _, _, value in forecasts] == pytest.approx(
        [day % 7 for day in range(14)]
    )
