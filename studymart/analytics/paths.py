"""Graph analytics on students' course-to-course transitions."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc

from studymart.operators.filters import select_non_null
from studymart.operators.graph import page_rank, find_shortest_paths
from studymart.operators.joins import lookup_join
from studymart.operators.ordered import with_lag
from studymart.operators.skew import HotKeys
from studymart.sources.scratch import stage


def build_student_paths(
    enrollments: DataFrame, courses: DataFrame | None = None
) -> DataFrame:
    """Return each student's distinct courses with the first ``enrolled_on`` date and ``previous_course`` by that date.

    If ``courses`` is given, enrollments are filtered to those courses first.
    """
    valid_enrollments = select_non_null(
        enrollments, "student_id", "course_id", "enroll_date"
    )
    filtered_enrollments = (
        valid_enrollments
        if courses is None
        else lookup_join(
            valid_enrollments, courses.select("course_id"), ["course_id"], "left_semi"
        )
    )
    first_enrollments = filtered_enrollments.groupBy("student_id", "course_id").agg(
        F.min("enroll_date").alias("enrolled_on")
    )
    hot_keys = HotKeys(valid_enrollments, ["student_id"])
    return with_lag(
        first_enrollments,
        ["student_id"],
        ["enrolled_on", "course_id"],
        "course_id",
        "previous_course",
        hot_keys,
    )


def count_course_transitions(paths: DataFrame) -> DataFrame:
    """Count the students (``weight``) per ``src`` to ``dst`` transition. ``src`` is null for a student's first course."""
    transitions = paths.selectExpr("previous_course AS src", "course_id AS dst")
    return transitions.groupBy("src", "dst").agg(count("*").alias("weight"))


def compute_course_page_rank(
    enrollments: DataFrame, iterations: int = 20, damping: float = 0.85
) -> DataFrame:
    """Score courses by PageRank over the course transition graph to identify common destinations."""
    transitions = stage(count_course_transitions(build_student_paths(enrollments)))
    ranks = page_rank(
        transitions.selectExpr("dst AS node"),
        transitions.filter("src IS NOT NULL"),
        iterations,
        damping,
    )
    return ranks.withColumnsRenamed(
        {
            "node": "course_id",
            "weight_in": "moves_in",
            "weight_out": "moves_out",
            "rank": "flow_rank",
        }
    )


def compute_course_path_lengths(
    enrollments: DataFrame, min_students: int = 3
) -> DataFrame:
    """Compute shortest path lengths from the most popular course over frequent transitions; null if unreachable."""
    transitions = stage(count_course_transitions(build_student_paths(enrollments)))
    courses = transitions.groupBy(col("dst").alias("node")).agg(
        F.sum("weight").alias("students")
    )
    edges = transitions.filter(col("src").isNotNull() & (col("weight") >= min_students))
    shortest_paths = find_shortest_paths(
        edges, courses.orderBy(desc("students"), "node").limit(1)
    )
    return courses.join(shortest_paths, "node", "left").selectExpr(
        "node AS course_id", "hops", "via AS via_course_id"
    )
