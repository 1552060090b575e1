"""Pre-validation identifies attempts guaranteed to load before the shuffle, without changing validation results."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from studymart.plans import facts
from studymart.quality.warehouse_checks import reconcile_attempts
from studymart.sources.platform import QUIZ_ATTEMPT, Sources
from studymart.sources.scratch import stage
from tests.support import ScanLog, bag, make_df, collect_tuples, setting, write_sources

BITMAP_ONLY_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold", "2k"
START = date(2000, 1, 1)
# Course 1 has a contiguous version history, 2 has a gap, 3 has expired, 4 starts late and 5 has no version.
VERSIONS = [
    (1, 1, START, date(2024, 2, 29)),
    (2, 1, date(2024, 3, 1), None),
    (3, 2, START, date(2024, 2, 28)),
    (4, 2, date(2024, 3, 1), None),
    (5, 3, START, date(2024, 2, 29)),
    (6, 4, date(2010, 1, 1), None),
    *((course_id + 1, course_id, START, None) for course_id in range(6, 12)),
]
DAYS = [
    None,
    datetime(1999, 12, 31, 23),
    datetime(2005, 1, 1),
    datetime(2024, 2, 29, 23),
    datetime(2024, 3, 1),
]
MEASURES = [(70, 100, 1), (None, 100, 1), (70, None, 1), (70, 100, None)]
ATTEMPTS = [
    (student_id, quiz_id, day, *measures, datetime(2024, 4, 1))
    for student_id, quiz_id, day, measures in product(
        [1, 2, None], [*range(1, 13), None], DAYS, MEASURES
    )
]
TYPICAL_ATTEMPTS = [
    (1, 1, datetime(2024, 3, 1), 70, 100, 1, datetime(2024, 4, 1))
] * 5000


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Sources:
    """Create source tables with missing values and broken references.

    Quiz 6 has no loaded instructor, 7 has no max score, 9 has no course and 10 has no module. Quiz 12 does not exist.
    """
    tables = {
        "quiz": [(key, key, "Quiz", None if key == 7 else 100) for key in range(1, 12)],
        "course_module": [(key, key, 1) for key in range(1, 12) if key != 10],
        "course": [
            (key, "Course", 1, 2 if key == 6 else 1, None)
            for key in range(1, 12)
            if key != 9
        ],
        "quiz_attempt": ATTEMPTS + TYPICAL_ATTEMPTS,
    }
    return Sources(spark, write_sources(tmp_path_factory.mktemp("sources"), tables))


@pytest.fixture(scope="module")
def dimensions(spark) -> dict:
    tables = {
        "dim_student": ("student_key bigint", [(1,)]),
        "dim_instructor": ("instructor_key bigint", [(1,)]),
        "dim_quiz": ("quiz_key bigint", [(key,) for key in range(1, 13) if key != 8]),
        "dim_course": (
            "course_key bigint, course_id bigint, effective_date date, end_date date",
            VERSIONS,
        ),
    }
    return {
        name: stage(make_df(spark, *table).coalesce(1))
        for name, table in tables.items()
    }


def test_prevalidated_attempts_are_shuffled_without_timestamps(
    spark, sources, dimensions
):
    inputs = (
        sources["quiz_attempt"],
        facts.build_quiz_lookup(sources, dimensions),
        dimensions["dim_student"],
    )
    full_df = stage(facts.validate_attempts(*inputs).labelled())
    with setting(spark, *BITMAP_ONLY_BROADCAST_THRESHOLD):
        pruned_df = stage(facts.validate_attempts(*inputs, light=True).labelled())
    assert {reason for (reason,) in bag(full_df.select("reason"))} == {
        None,
        *facts.SKIP_RULES,
        *facts.REJECT_RULES,
    }
    assert bag(pruned_df.drop("attempt_date", "recorded_at")) == bag(
        full_df.drop("attempt_date", "recorded_at")
    )
    excluded_rows = [
        bag(df.dropna(subset="reason").select(QUIZ_ATTEMPT.names))
        for df in (pruned_df, full_df)
    ]
    assert excluded_rows[0] == excluded_rows[1]
    null_timestamp_counts = (
        pruned_df.filter("attempt_date IS NULL AND recorded_at IS NULL")
        .groupBy("quiz_id")
        .count()
    )
    assert sorted(collect_tuples(null_timestamp_counts)) == [
        (1, len(TYPICAL_ATTEMPTS) + 2),
        (4, 2),
        (11, 2),
    ]


def test_reconciliation_does_not_shuffle_prevalidated_attempts(
    spark, sources, dimensions
):
    quiz_lookup = facts.build_quiz_lookup(sources, dimensions)
    full_df = facts.validate_attempts(
        sources["quiz_attempt"], quiz_lookup, dimensions["dim_student"]
    ).labelled()
    expected = bag(
        full_df.fillna("loaded", "reason")
        .groupBy("reason")
        .agg(count("*"), F.sum("score"))
    )
    scan_log = ScanLog(spark)
    with setting(spark, *BITMAP_ONLY_BROADCAST_THRESHOLD):
        assert bag(reconcile_attempts(sources, dimensions)) == expected
    assert max(scan_log.rows_shuffled()) < len(ATTEMPTS)
