"""Attempts are compared against existing receipts only if their arrival date already has receipts."""

from collections import Counter
from datetime import datetime

from studymart.plans import receipts
from studymart.sources.platform import QUIZ_ATTEMPT
from tests.support import ScanLog, bag, make_df


def make_attempts(arrival_day: int, count: int) -> list[tuple]:
    return [
        (
            student_id,
            1,
            datetime(2024, 3, 1),
            70,
            100,
            1,
            datetime(2024, 3, arrival_day),
        )
        for student_id in range(count)
    ]


def test_attempts_with_new_arrival_dates_are_registered_without_shuffle(spark, store):
    initial_rows = make_attempts(1, 5)
    new_rows = make_attempts(1, 7) + make_attempts(2, 1000) + make_attempts(2, 3)
    source_df = make_df(spark, QUIZ_ATTEMPT.ddl, initial_rows + new_rows)
    with store.draft() as draft:
        receipts.register_source_attempts(
            draft, make_df(spark, QUIZ_ATTEMPT.ddl, initial_rows)
        )
        scan_log = ScanLog(spark)
        assert bag(receipts.register_source_attempts(draft, source_df)) == Counter(
            new_rows
        )
        assert max(scan_log.rows_shuffled()) < 100
        assert receipts.register_source_attempts(draft, source_df).isEmpty()
        receipts.check_row_counts(draft, len(initial_rows + new_rows))
