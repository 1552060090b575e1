from datetime import date, datetime, timedelta

import pytest

from studymart.operators.calendar import (
    MAX_PERIODS,
    build_date_spine,
    filter_near_dates,
)
from studymart.sources.scratch import stage
from tests.support import ScanLog, make_df, collect_tuples


def test_date_spine_is_inclusive_and_empty_for_all_null_input(spark):
    timestamps = make_df(
        spark,
        "at timestamp_ntz",
        [(datetime(2024, 3, 1),), (None,), (datetime(2024, 2, 28, 23, 59),)],
    )
    assert collect_tuples(build_date_spine(timestamps, "at")) == [
        (date(2024, 2, 28),),
        (date(2024, 2, 29),),
        (date(2024, 3, 1),),
    ]
    assert collect_tuples(build_date_spine(timestamps.filter("at IS NULL"), "at")) == []


def end_of_day(day_offset: int) -> datetime:
    return datetime(1969, 1, 1, 23, 59) + timedelta(days=day_offset)


@pytest.fixture(scope="module")
def near(spark):
    staged = stage(
        make_df(
            spark,
            "day int, at date",
            [(day, end_of_day(day).date()) for day in range(2000)],
        )
    )

    def filter_near_days(days: list[int]):
        timestamps = make_df(
            spark,
            "moment timestamp_ntz",
            [(None,), *((end_of_day(day),) for day in days)],
        )
        return filter_near_dates(staged, "at", timestamps, margin_days=1)

    return filter_near_days


def test_date_filter_is_exact_for_few_ranges(near):
    assert sorted(row.day for row in near([5, 6, 900]).collect()) == [
        4,
        5,
        6,
        7,
        899,
        900,
        901,
    ]
    assert near([]).isEmpty()


def test_date_filter_is_pushed_down_to_scan(spark):
    staged = stage(
        spark.range(400_000, numPartitions=2).selectExpr(
            "date_from_unix_date(int(id div 400)) AS at"
        )
    )
    scan_log = ScanLog(spark)
    assert (
        filter_near_dates(
            staged,
            "at",
            make_df(spark, "day date", [(date(1971, 1, 1),)]),
            margin_days=1,
        ).count()
        == 1200
    )
    assert 1200 <= sum(scan_log.rows_read("stage-")) <= 40_000


def test_date_filter_rejects_timestamp_column_that_prevents_data_skipping(spark):
    timestamps = make_df(spark, "at timestamp_ntz", [(end_of_day(0),)])
    with pytest.raises(TypeError, match="must be a date"):
        filter_near_dates(timestamps, "at", timestamps, margin_days=1)


def test_date_filter_covers_all_dates_when_ranges_exceed_max_periods(near):
    days = [step**2 for step in range(1, 2 * MAX_PERIODS)]
    matched_days = {row.day for row in near(days).collect()}
    assert (
        {day + offset for day in days for offset in (-1, 0, 1)}
        < matched_days
        < set(range(days[-1] + 2))
    )
