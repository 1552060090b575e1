"""Compare sketch-based and sample-based estimates with exact results."""

from itertools import combinations

import pytest

from studymart import plain_sql
from studymart.analytics import estimates, jobs
from studymart.sources.platform import Sources
from tests.support import bag, connect_duckdb, collect_tuples


@pytest.fixture(params=["sample_dir", "awkward_dir"])
def source_dir(request) -> str:
    return request.getfixturevalue(request.param)


def query_attempts(source_dir: str, columns: str, clauses: str) -> list[tuple]:
    attempts_sql = plain_sql.statement("course_attempts")
    return (
        connect_duckdb(source_dir)
        .sql(f"SELECT {columns} FROM ({attempts_sql}) {clauses}")
        .fetchall()
    )


def test_approx_active_students_is_within_tolerance_at_every_cube_level(
    spark, source_dir
):
    exact = query_attempts(
        source_dir,
        "category_id, strftime(attempt_date, '%Y-%m') AS month, count(*), count(DISTINCT student_id)",
        "WHERE category_id + student_id IS NOT NULL AND attempt_date IS NOT NULL GROUP BY CUBE (category_id, month)",
    )
    estimated = {
        row[:3]: row[3]
        for row in collect_tuples(jobs.approx_active_students(spark, source_dir))
    }
    assert estimated == pytest.approx({row[:3]: row[3] for row in exact}, rel=0.03)


def test_approx_time_quantiles_are_observed_values_within_rank_tolerance(
    spark, source_dir
):
    clauses = "WHERE time_spent_seconds IS NOT NULL GROUP BY course_id"
    durations_by_course = dict(
        query_attempts(source_dir, "course_id, list(time_spent_seconds)", clauses)
    )
    for course_id, count, *quantiles in collect_tuples(
        jobs.approx_time_quantiles(spark, source_dir)
    ):
        durations = durations_by_course.pop(course_id)
        assert count == len(durations)
        for probability, seconds in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            assert seconds in durations
            assert (
                sum(duration < seconds for duration in durations)
                <= (probability + 0.002) * count + 1
            )
            assert (
                sum(duration <= seconds for duration in durations)
                >= (probability - 0.002) * count - 1
            )
    assert not durations_by_course


def test_category_overlap_covers_every_category_pair(spark, source_dir):
    query = """SELECT category_id, list(student_id) FROM enrollment JOIN course USING (course_id)
               WHERE category_id + student_id IS NOT NULL GROUP BY category_id"""
    student_sets = {
        category: set(students)
        for category, students in connect_duckdb(source_dir).sql(query).fetchall()
    }
    pairs = combinations(sorted(student_sets), 2)
    expected = [
        (
            a,
            b,
            len(student_sets[a] | student_sets[b]),
            len(student_sets[a] & student_sets[b]),
        )
        for a, b in pairs
    ]
    assert (
        sorted(collect_tuples(jobs.approx_category_overlap(spark, source_dir)))
        == expected
    )


def test_category_overlap_is_within_tolerance_beyond_sketch_capacity(spark):
    enrollments = spark.range(600_000).selectExpr(
        "id % 2 AS course_id", "id div 2 + id % 2 * 200000 AS student_id"
    )
    overlap = estimates.estimate_category_overlap(
        enrollments, spark.range(2).selectExpr("id AS course_id", "id AS category_id")
    )
    assert overlap.first()[2:] == pytest.approx((500_000, 100_000), abs=15_000)


def test_sampled_pass_rates_are_within_tolerance_and_exact_for_small_categories(
    spark, source_dir
):
    clauses = "WHERE category_id + score IS NOT NULL GROUP BY category_id ORDER BY category_id"
    exact = query_attempts(
        source_dir, "category_id, count(*), 100 * avg((score >= 60)::INT)", clauses
    )
    expected = [
        (key, n, min(n, 2000), pytest.approx(rate, abs=4 if n > 2000 else 1e-9))
        for key, n, rate in exact
    ]
    assert sorted(collect_tuples(jobs.sampled_pass_rate(spark, source_dir))) == expected


def test_stratified_sample_is_drawn_without_replacement_and_depends_on_seed(
    spark, awkward_dir
):
    sources = Sources(spark, awkward_dir)
    attempts = sources["quiz_attempt"]
    sample_a, sample_b = (
        bag(
            estimates.draw_stratified_sample(sources, 20, seed).select(attempts.columns)
        )
        for seed in (1, 2)
    )
    assert sample_a != sample_b and sample_a.total() == sample_b.total() > 0
    assert sample_a <= bag(attempts)
