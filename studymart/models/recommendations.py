"""Which course a student might take next."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    explode,
    expr,
    grouping,
    lit,
    sequence,
    struct,
)

from studymart.analytics.paths import count_course_transitions, build_student_paths
from studymart.operators.joins import lookup_join, union_all
from studymart.operators.keys import add_surrogate_keys
from studymart.operators.olap import top_per_group
from studymart.operators.skew import choose_partition_count
from studymart.sources.scratch import stage

# Every course of a student counts, each half as much as the next newer.
RECENCY_DECAY = 0.5
# A move's probability is shrunk as if this many more students had gone elsewhere.
PRIOR_STUDENTS = 10

# The latest courses are read first, to learn what score the older ones must beat. This changes no result.
_INITIAL_READ_DEPTH = 3
_POSITIONS_PER_ROW = 1024


def recommend_courses(
    enrollments: DataFrame, courses: DataFrame, cutoff: date, places: int = 5
) -> DataFrame:
    """Recommend courses that a student has not taken, from the enrollments before the cutoff.

    A course scores by the likeliest move to it from any course of the student, discounted by that
    course's age; courses without such a move follow by popularity. The result is exact without
    scoring every course. A student with n courses finds enough new ones among the first
    n + ``places`` of any ranked list, and a list is left as soon as it cannot reach the last place.
    """
    past = enrollments.filter(col("enroll_date") < lit(cutoff))
    paths = stage(build_student_paths(past, courses))
    entries = _rank_successors(count_course_transitions(paths))
    history = _build_student_history(paths, places)

    def best(offers: list[DataFrame]) -> DataFrame:
        new_courses = (
            union_all(
                [*offers, paths.selectExpr("student_id", "course_id", "true AS taken")]
            )
            .groupBy("student_id", "course_id")
            .agg(F.min("offer").alias("offer"), F.max("taken").alias("taken"))
            .filter("taken IS NULL")
        )
        return top_per_group(new_courses, ["student_id"], ["offer"], places)

    by_popularity = (
        history.filter("age = 0").withColumn("recency", lit(0.0)).drop("source")
    )
    latest = union_all(
        [history.filter(col("age") < _INITIAL_READ_DEPTH), by_popularity]
    ).withColumn("to_beat", lit(0.0))
    so_far = stage(best([_score_candidates(latest, entries)]))
    last_places = so_far.groupBy("student_id").agg(
        F.min(-col("offer.cost")).alias("to_beat")
    )
    # A weight too small for a double adds nothing, which leaves even a huge account about a thousand lists.
    older = history.filter(f"age >= {_INITIAL_READ_DEPTH} AND recency > 0").join(
        last_places, "student_id"
    )
    return best([so_far, _score_candidates(older, entries)]).select(
        "student_id", "place", "course_id"
    )


def _rank_successors(moves: DataFrame) -> DataFrame:
    """Each ``source`` course's successors, and all courses under a null source, numbered through, commonest first."""
    both = moves.groupingSets([("src", "dst"), ("dst",)], "src", "dst").agg(
        F.sum("weight").alias("weight"), grouping("src").alias("is_overall")
    )
    entries = both.filter("src IS NOT NULL OR is_overall = 1").selectExpr(
        "src AS source", "dst AS course_id", "weight"
    )
    return add_surrogate_keys(
        entries, "position", ["source", desc("weight"), "course_id"]
    )


def _build_student_history(paths: DataFrame, places: int) -> DataFrame:
    """Every course of a student as a ``source``, with its ``age`` from 0 and the ``depth`` to read its list to."""
    numbered = add_surrogate_keys(
        paths, "number", ["student_id", desc("enrolled_on"), desc("course_id")]
    )
    students = numbered.groupBy("student_id").agg(
        F.min("number").alias("newest"), count("*").alias("courses")
    )
    aged = lookup_join(numbered, students, ["student_id"]).selectExpr(
        "student_id",
        "course_id AS source",
        "number - newest AS age",
        f"courses + {places} AS depth",
    )
    return stage(aged.withColumn("recency", F.pow(lit(RECENCY_DECAY), "age")))


def _score_candidates(wanted: DataFrame, entries: DataFrame) -> DataFrame:
    """The entries of the wanted lists that can reach the score ``to_beat``. The least ``offer`` is the best."""
    lists = entries.groupBy(struct("source").alias("list")).agg(
        F.min("position").alias("first"),
        count("*").alias("length"),
        F.max("weight").alias("heaviest"),
        F.sum("weight").alias("total"),
    )
    # Weights fall along a list, so its n-th entry holds at most an n-th of the total.
    reach = "bigint(least(length, depth, try_divide(trust * total, to_beat) + 1))"
    # Positions are counted out in blocks, so that one huge account does not do it all in one task.
    blocks = (
        lookup_join(wanted.withColumn("list", struct("source")), lists, ["list"])
        .withColumn("trust", col("recency") / (col("total") + PRIOR_STUDENTS))
        .filter("trust * heaviest >= to_beat")
        .selectExpr("student_id", "trust", "first", f"first + {reach} - 1 AS last")
        .withColumn(
            "first", explode(sequence("first", "last", lit(_POSITIONS_PER_ROW)))
        )
        .repartition(choose_partition_count(wanted), "student_id", "first")
        .withColumn(
            "position",
            expr(
                f"explode(sequence(first, least(first + {_POSITIONS_PER_ROW - 1}, last)))"
            ),
        )
    )
    offers = lookup_join(blocks, entries.drop("source"), ["position"])
    return offers.selectExpr(
        "student_id", "course_id", "struct(-trust * weight AS cost, position) AS offer"
    )
