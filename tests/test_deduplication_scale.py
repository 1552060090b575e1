from collections import Counter

from studymart.sources.platform import QUIZ_ATTEMPT
from studymart.streaming import attempts
from tests.support import ScanLog, bag
from tests.test_streaming import LandingFolder, timestamp_at, make_attempt


def test_deduplication_keeps_state_per_day_and_scans_only_previously_seen_days(
    spark, tmp_path, store
):
    landing = LandingFolder(spark, QUIZ_ATTEMPT, tmp_path)

    def ingest_and_count_state_rows(*rows: tuple) -> int:
        landing.deliver(*rows)
        query = (
            attempts.deduplicate(landing.stream, store)
            .trigger(availableNow=True)
            .start()
        )
        query.awaitTermination()
        return query.lastProgress.stateOperators[0].numRowsTotal

    history = [
        make_attempt(timestamp_at(minutes, days))
        for minutes in range(100)
        for days in range(3)
    ]
    new_attempt = make_attempt(timestamp_at(days=50))
    assert ingest_and_count_state_rows(*history) == 3
    scan_log = ScanLog(spark)
    assert ingest_and_count_state_rows(new_attempt) == 4
    assert not any(scan_log.rows_read(attempts.DELIVERED_BY_DAY))
    assert (
        ingest_and_count_state_rows(
            make_attempt(timestamp_at(7, 1), received=timestamp_at(days=400))
        )
        == 4
    )
    assert bag(store.read()[attempts.FIRST_DELIVERIES]) == Counter(
        [*history, new_attempt]
    )
