"""Ad hoc queries for inspecting a loaded warehouse."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import desc

from studymart.functions.measures import sum_columns
from studymart.plans.schema import FACT
from studymart.reports.star import avg_score, aggregate_facts, with_attributes
from studymart.sources.spec import Tables


def fact_preview(warehouse: Tables, rows: int = 5) -> DataFrame:
    """Return a few arbitrary fact rows to show the table's grain. The scan stops once the limit is reached."""
    return warehouse[FACT.name].limit(rows).orderBy("attempt_key")


def top_student_courses(warehouse: Tables, places: int = 10) -> DataFrame:
    """Return the top (student name, course title) pairs by rounded average score.

    Students or courses that share a name are grouped together, and a renamed course is split by title.
    """
    enriched_df = with_attributes(
        aggregate_facts(warehouse, "student_key", "course_key"),
        warehouse,
        dim_student=["name AS student_name"],
        dim_course=["title AS course_title"],
    )
    return (
        enriched_df.groupBy("student_name", "course_title")
        .agg(*sum_columns("attempts", "score_sum"))
        .select("student_name", "course_title", "attempts", avg_score())
        .orderBy(desc("avg_score"), "student_name", "course_title")
        .limit(places)
    )


def course_history(dim_course: DataFrame) -> DataFrame:
    """Return all course versions with their validity ranges, ordered by course and effective date."""
    sorted_df = dim_course.orderBy("course_id", "effective_date", "version_no")
    return sorted_df.select(
        "course_id", "title", "price", "effective_date", "end_date", "is_current"
    )
