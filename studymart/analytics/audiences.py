"""Audience overlap between courses. All counts are exact; see ``operators.overlap`` for the implementation."""

from pyspark.sql import DataFrame

from studymart.operators.graph import connected_components
from studymart.operators.joins import lookup_join
from studymart.operators.overlap import Overlaps


def build_course_audiences(enrollments: DataFrame) -> Overlaps:
    """Build the student-course memberships once for reuse by the analyses in this module."""
    return Overlaps(enrollments, member="student_id", item="course_id")


def compute_co_enrollment(
    audiences: Overlaps, places: int = 5, min_shared: int = 2
) -> DataFrame:
    """Return the top co-enrolled courses for each course. A ``lift`` above 1 means more overlap than chance."""
    return audiences.best_partners(places, min_shared).selectExpr(
        "item AS course_id",
        "place",
        "other AS other_course_id",
        "shared AS shared_students",
        f"shared * {audiences.member_count}D / (CAST(size AS double) * other_size) AS lift",
    )


def find_similar_courses(
    audiences: Overlaps, min_similarity_pct: int = 20
) -> DataFrame:
    """Return the course pairs whose audiences have a Jaccard similarity of at least ``min_similarity_pct``."""
    return audiences.pairs(min_jaccard_pct=min_similarity_pct).selectExpr(
        "least(item_1, item_2) AS course_a",
        "greatest(item_1, item_2) AS course_b",
        "if(item_1 < item_2, size_1, size_2) AS students_a",
        "if(item_1 < item_2, size_2, size_1) AS students_b",
        "shared / (size_1 + size_2 - shared) AS similarity",
    )


def cluster_courses(
    audiences: Overlaps, min_shared: int = 3, min_similarity_pct: int = 10
) -> DataFrame:
    """Cluster courses into connected components by audience overlap, using the smallest course id as ``family_id``."""
    edges = audiences.spanning_links(min_shared, min_similarity_pct)
    components = connected_components(edges).toDF("course_id", "family_id")
    components_with_size = lookup_join(
        components, components.groupBy("family_id").count(), ["family_id"]
    )
    return (
        audiences.memberships.selectExpr("item AS course_id")
        .distinct()
        .join(components_with_size, "course_id", "left")
        .selectExpr(
            "course_id",
            "coalesce(family_id, course_id) AS family_id",
            "coalesce(count, 1) AS family_size",
        )
    )


def find_course_bundles(
    audiences: Overlaps, min_students: int = 20, max_courses: int = 4
) -> DataFrame:
    """Find frequent itemsets of courses taken by at least ``min_students`` students.

    ``all_confidence`` is the fraction of students in the bundle's most popular course who take the whole bundle.
    """
    return audiences.frequent_sets(min_students, max_courses).selectExpr(
        *(
            f"try_element_at(sort_array(items), {n}) AS course_{n}"
            for n in range(1, max_courses + 1)
        ),
        "size(items) AS bundle_size",
        "shared AS students",
        "shared / largest_size AS all_confidence",
    )
