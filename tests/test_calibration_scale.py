"""Calibration is independent of how attempts are partitioned and does not reshuffle them on each iteration."""

import pandas as pd
import pytest

from studymart.models.difficulty import calibrate_quizzes
from tests.support import ScanLog, setting

NUM_ATTEMPTS = 6000


@pytest.fixture
def tables(spark):
    """Return attempts and quizzes, with a third of the attempts skewed to one quiz and a duplicate row for quiz 5."""
    attempts = spark.range(NUM_ATTEMPTS).selectExpr(
        "id % 997 AS student_id",
        "if(id % 3 = 0, 0, id % 401) AS quiz_id",
        "int(id % 997 % 40 + pmod(hash(id), 50)) AS score",
        "int(1 + id % 4 div 3) AS attempt_number",
        "timestamp_seconds(id) AS attempt_date",
    )
    return attempts, spark.range(401).selectExpr(
        "if(id = 400, 5, id) AS quiz_id", "int(80 + id % 30) AS max_score"
    )


def test_iteration_does_not_reshuffle_attempts_or_students(
    spark, nothing_is_small, tables
):
    shuffled_counts = []
    for iterations in (1, 2):
        scan_log = ScanLog(spark)
        calibrate_quizzes(*tables, max_iterations=iterations)
        shuffled_counts.append(sum(scan_log.rows_shuffled()))
    assert (
        shuffled_counts[0] > NUM_ATTEMPTS
        and shuffled_counts[1] - shuffled_counts[0] < NUM_ATTEMPTS / 10
    )


def test_estimates_are_independent_of_partition_count(spark, tables):
    def run_calibration() -> pd.DataFrame:
        return (
            calibrate_quizzes(*tables, max_iterations=2)
            .orderBy("entity", "entity_id")
            .toPandas()
        )

    with setting(spark, "spark.sql.shuffle.partitions", "1"):
        baseline = run_calibration()
    pd.testing.assert_frame_equal(run_calibration(), baseline, rtol=1e-9, atol=1e-12)
    assert set(baseline.groupby("entity").responses.sum()) == {
        NUM_ATTEMPTS + tables[0].filter("quiz_id = 5").count()
    }
