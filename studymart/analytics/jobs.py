"""Standalone analytics jobs that read from a directory of source tables."""

from pyspark.sql import DataFrame, SparkSession

from studymart.analytics import (
    assessment,
    audiences,
    engagement,
    estimates,
    integrity,
    paths,
)
from studymart.operators.overlap import Overlaps
from studymart.sources.platform import Sources
from studymart.sources.scratch import create_scratch_store, tidy


def _load_audiences(spark: SparkSession, source_dir: str) -> Overlaps:
    return audiences.build_course_audiences(Sources(spark, source_dir)["enrollment"])


def _write_and_reload(name: str, rows: DataFrame) -> DataFrame:
    store = create_scratch_store(rows.sparkSession)
    with store.draft() as draft:
        draft.replace(name, rows)
    return store.read()[name]


@tidy
def cohort_retention(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute monthly retention for each signup cohort."""
    sources = Sources(spark, source_dir)
    return engagement.compute_cohort_retention(
        sources["student"], sources["quiz_attempt"]
    )


@tidy
def study_streaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each student's daily study streaks and longest break."""
    return engagement.compute_study_streaks(Sources(spark, source_dir)["quiz_attempt"])


@tidy
def module_dropoff(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute student drop-off across each course's modules."""
    return engagement.compute_module_dropoff(Sources(spark, source_dir))


@tidy
def student_course_progress(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each enrolled student's progress in each course."""
    return engagement.compute_course_progress(Sources(spark, source_dir))


@tidy
def student_retake_funnel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count the students and first passes at each attempt number."""
    return assessment.build_retake_funnel(Sources(spark, source_dir)["quiz_attempt"])


@tidy
def retake_score_gain(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the score gain between consecutive attempts, per quiz."""
    return assessment.compute_retake_score_gain(
        Sources(spark, source_dir)["quiz_attempt"]
    )


@tidy
def quiz_item_analysis(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each quiz's median score, passes at the fixed and relative marks, and discrimination."""
    sources = Sources(spark, source_dir)
    return assessment.analyze_quiz_items(sources["quiz_attempt"], sources["quiz"])


@tidy
def quiz_standings(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each student's rank and percentile on each quiz they took."""
    return assessment.rank_students_by_quiz(Sources(spark, source_dir)["quiz_attempt"])


@tidy
def overlapping_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find students who had different quizzes open at the same time."""
    return integrity.overlapping_attempts(Sources(spark, source_dir)["quiz_attempt"])


@tidy
def detect_suspicious_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute each student's z-scores for score and speed, and flag outliers for review."""
    sources = Sources(spark, source_dir)
    return integrity.detect_suspicious_students(
        sources["quiz_attempt"], sources["quiz"]
    )


@tidy
def course_co_enrollment(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top five co-enrolled courses for each course."""
    return audiences.compute_co_enrollment(_load_audiences(spark, source_dir))


@tidy
def approx_similar_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find course pairs whose audiences have a high Jaccard similarity."""
    return audiences.find_similar_courses(_load_audiences(spark, source_dir))


@tidy
def course_families(spark: SparkSession, source_dir: str) -> DataFrame:
    """Cluster courses by audience overlap."""
    return audiences.cluster_courses(_load_audiences(spark, source_dir))


@tidy
def course_bundles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find sets of up to four courses that are frequently taken together."""
    return audiences.find_course_bundles(_load_audiences(spark, source_dir))


@tidy
def course_flow_rank(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score courses by PageRank over the course transition graph."""
    return paths.compute_course_page_rank(Sources(spark, source_dir)["enrollment"])


@tidy
def course_path_lengths(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute shortest paths from the most popular course over frequent transitions."""
    return paths.compute_course_path_lengths(Sources(spark, source_dir)["enrollment"])


@tidy
def approx_active_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a sketch per category and month, then estimate distinct students at every aggregation level."""
    sketches = _write_and_reload(
        "student_sketches", estimates.build_student_sketches(Sources(spark, source_dir))
    )
    return estimates.estimate_active_students(sketches)


@tidy
def approx_time_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the p50, p90 and p99 time spent per course."""
    return estimates.estimate_time_quantiles(Sources(spark, source_dir))


@tidy
def approx_heavy_quizzes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the quizzes that account for a large share of all attempts."""
    return estimates.find_heavy_hitter_quizzes(
        Sources(spark, source_dir)["quiz_attempt"]
    )


@tidy
def approx_category_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimate the number of students in the union and intersection of each category pair."""
    sources = Sources(spark, source_dir)
    return estimates.estimate_category_overlap(sources["enrollment"], sources["course"])


@tidy
def sampled_pass_rate(spark: SparkSession, source_dir: str) -> DataFrame:
    """Store a random sample of each category's attempts, and estimate pass rates from it."""
    return estimates.estimate_pass_rate(
        _write_and_reload(
            "attempt_sample",
            estimates.draw_stratified_sample(Sources(spark, source_dir)),
        )
    )
