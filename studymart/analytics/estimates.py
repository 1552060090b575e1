"""Approximate metrics from sketches and samples whose size does not grow with the input."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    greatest,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    least,
    percentile_approx,
    rand,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
)

from studymart.functions.dates import month_label, month_start
from studymart.functions.measures import is_passing, sum_columns
from studymart.operators.filters import select_non_null
from studymart.operators.joins import lookup_join
from studymart.operators.keys import number_staged_rows
from studymart.operators.olap import top_per_group
from studymart.plans.links import quiz_courses, with_course
from studymart.sources.scratch import stage
from studymart.sources.spec import Tables

# Sketches use 2 ** 14 buckets, giving a standard error of about 0.8%.
SKETCH_BITS = 14
# Approximate quantiles have a relative rank error of at most 1 / 1000.
QUANTILE_ACCURACY = 1000


def build_student_sketches(sources: Tables) -> DataFrame:
    """Compute the attempt count and a HyperLogLog ``sketch`` of student ids per category and month.

    Sketches are mergeable, so those built from new attempts can be appended to the stored ones.
    """
    attempts = select_non_null(
        sources["quiz_attempt"], "quiz_id", "student_id", "attempt_date"
    )
    return (
        with_course(attempts, sources, "category_id")
        .groupBy("category_id", month_start("attempt_date").alias("attempt_month"))
        .agg(
            count("*").alias("attempts"),
            hll_sketch_agg("student_id", SKETCH_BITS).alias("sketch"),
        )
        .withColumn("attempt_month", month_label("attempt_month"))
    )


def estimate_active_students(sketches: DataFrame) -> DataFrame:
    """Estimate distinct students over a category and month cube, using only ``build_student_sketches`` output."""
    distinct_students = hll_sketch_estimate(hll_union_agg("sketch")).alias("students")
    return sketches.cube("category_id", "attempt_month").agg(
        *sum_columns("attempts"), distinct_students
    )


def estimate_time_quantiles(
    sources: Tables, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate percentiles of time spent per course. Results are observed values, not interpolated."""
    attempts = with_course(
        select_non_null(sources["quiz_attempt"], "quiz_id", "time_spent_seconds"),
        sources,
    )
    quantiles = [percentile / 100 for percentile in percentiles]
    quantile_seconds = percentile_approx(
        "time_spent_seconds", quantiles, QUANTILE_ACCURACY
    )
    return attempts.groupBy("course_id").agg(
        count("*").alias("attempts"),
        *(
            quantile_seconds[i].alias(f"p{percentile}_seconds")
            for i, percentile in enumerate(percentiles)
        ),
    )


def find_heavy_hitter_quizzes(
    attempts: DataFrame, support_denominator: int = 2000
) -> DataFrame:
    """Return the quizzes that account for at least ``1 / support_denominator`` of all attempts.

    Counts are partially aggregated before the shuffle, so exact counts cost little more than a sketch would.
    """
    counts = stage(
        select_non_null(attempts, "quiz_id")
        .groupBy("quiz_id")
        .agg(count("*").alias("attempts"))
    )
    counts_with_total = counts.withColumn(
        "total_attempts", counts.agg(F.sum("attempts")).scalar()
    )
    return counts_with_total.filter(
        col("attempts") * support_denominator >= col("total_attempts")
    )


def estimate_category_overlap(enrollments: DataFrame, courses: DataFrame) -> DataFrame:
    """Estimate the number of students in the union and intersection of each pair of categories.

    Enrollments are aggregated into one theta sketch per category. Each sketch is then joined to those
    with a lower row number, so the self-join produces exactly one row per pair.
    """
    course_categories = select_non_null(courses, "course_id", "category_id")
    category_enrollments = lookup_join(
        select_non_null(enrollments, "course_id", "student_id"),
        course_categories,
        ["course_id"],
    )
    sketches = category_enrollments.groupBy("category_id").agg(
        theta_sketch_agg("student_id", SKETCH_BITS).alias("sketch")
    )
    indexed_sketches = number_staged_rows(stage(sketches), "position")
    exploded_sketches = indexed_sketches.filter("position > 1").selectExpr(
        "category_id AS other_id",
        "sketch AS other_sketch",
        "explode(sequence(1L, position - 1)) AS position",
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch", "other_sketch", SKETCH_BITS)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch", "other_sketch")
    )
    return exploded_sketches.join(indexed_sketches, "position").select(
        least("category_id", "other_id").alias("category_a"),
        greatest("category_id", "other_id").alias("category_b"),
        union_size.alias("either_students"),
        least(intersection_size, union_size).alias("shared_students"),
    )


def draw_stratified_sample(
    sources: Tables, sample_size: int = 2000, seed: int = 0
) -> DataFrame:
    """Sample ``sample_size`` scored attempts per category (all if it has fewer) and add the category's ``population``.

    Selects the rows with the smallest random keys. Rows whose key is above a threshold based on the
    category's size are filtered out map-side (Meng, 2013), so only about ``sample_size`` rows per
    category are sorted. The oversampling margin keeps the probability of a shortfall below 10 ** -20.
    """
    attempts = sources["quiz_attempt"].filter("score IS NOT NULL")
    quizzes = quiz_courses(sources, "category_id").drop("course_id")
    attempt_counts = attempts.groupBy("quiz_id").count().join(quizzes, "quiz_id")
    populations = stage(
        attempt_counts.groupBy("category_id").agg(F.sum("count").alias("population"))
    )
    oversample_size = sample_size + 10 * sample_size**0.5 + 100
    quizzes_with_population = lookup_join(quizzes, populations, ["category_id"])
    keyed_attempts = lookup_join(
        attempts.withColumn("draw", rand(seed)), quizzes_with_population, ["quiz_id"]
    )
    candidates = keyed_attempts.filter(
        col("draw") * col("population") < oversample_size
    )
    return top_per_group(candidates, ["category_id"], ["draw"], sample_size).drop(
        "draw", "place"
    )


def estimate_pass_rate(sample: DataFrame) -> DataFrame:
    """Estimate each category's pass rate from the output of ``draw_stratified_sample``."""
    return sample.groupBy("category_id", "population").agg(
        count("*").alias("sampled"),
        (100 * count_if(is_passing()) / count("*")).alias("pass_rate_pct"),
    )
