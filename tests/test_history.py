from collections import Counter
from datetime import date, datetime, timedelta
from itertools import product

import pytest

from studymart.operators.history import (
    join_current_version,
    point_in_time_join,
    scd2_merge,
    audit_timeline,
    snapshot_as_of,
)
from tests.support import bag, make_df, collect_tuples

START = date(2000, 1, 1)
HISTORY_SCHEMA = "id int, version_no int, price int, label string, effective_date date, end_date date, is_current boolean"
EXTRACTS_SCHEMA = (
    "id int, price int, label string, load_date date, extracted_at timestamp_ntz"
)
LOAD_TIMES = [
    datetime(2024, 1, 1),
    datetime(2024, 2, 1, 8),
    datetime(2024, 2, 1, 20),
    datetime(2024, 3, 1),
]
STATES = [None, *product([1, 2], ["a", "b", None])]


def day(day_of_month: int) -> date:
    return date(2024, 1, day_of_month)


def build_expected_history(extracts: list[tuple], null_safe: bool) -> Counter:
    versions_by_id: dict[int, list[list]] = {}
    for entity_id, price, label, load_date, _ in sorted(
        extracts, key=lambda row: row[-1]
    ):
        versions = versions_by_id.setdefault(entity_id, [])
        if versions:
            current = versions[-1]
            if current[2] == price and (
                current[3] == label or (not null_safe and None in (current[3], label))
            ):
                continue
            current[5:] = [load_date - timedelta(days=1), False]
        versions.append(
            [
                entity_id,
                len(versions) + 1,
                price,
                label,
                load_date if versions else START,
                None,
                True,
            ]
        )
    return Counter(
        tuple(version) for versions in versions_by_id.values() for version in versions
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("first_batch", [0, 1, 2, 3])
def test_scd2_merge_matches_row_by_row_merge_for_all_four_load_sequences(
    spark, null_safe, first_batch
):
    extracts = [
        (entity_id, *state, load_time.date(), load_time)
        for entity_id, states in enumerate(product(STATES, repeat=len(LOAD_TIMES)))
        for state, load_time in zip(states, LOAD_TIMES)
        if state
    ]
    history = make_df(spark, HISTORY_SCHEMA, [])
    for batch_times in (LOAD_TIMES[:first_batch], LOAD_TIMES[first_batch:]):
        batch = make_df(
            spark, EXTRACTS_SCHEMA, [row for row in extracts if row[-1] in batch_times]
        )
        history = scd2_merge(
            history,
            batch,
            ["id"],
            ["price", "label"],
            START,
            None if null_safe else "label",
        )
    assert bag(history) == build_expected_history(extracts, null_safe)


def test_scd2_merge_opens_new_version_on_load_date_for_expired_key(spark):
    expired_version = (1, 1, 5, "a", START, day(9), False)
    extract = make_df(spark, EXTRACTS_SCHEMA, [(1, 5, "a", day(20), None)])
    merged = scd2_merge(
        make_df(spark, HISTORY_SCHEMA, [expired_version]),
        extract,
        ["id"],
        ["price", "label"],
        START,
    )
    assert sorted(collect_tuples(merged)) == [
        expired_version,
        (1, 2, 5, "a", day(20), None, True),
    ]


@pytest.fixture
def twice_changed(spark):
    versions = [(START, day(9), False), (day(10), day(9), False), (day(10), None, True)]
    return make_df(
        spark,
        HISTORY_SCHEMA,
        [
            (1, version_no, version_no, "a", *validity)
            for version_no, validity in enumerate(versions, start=1)
        ],
    )


def test_point_in_time_join_uses_version_effective_on_event_date(spark, twice_changed):
    timestamps = [
        datetime(1999, 12, 31, 23),
        datetime(2024, 1, 9, 23, 59, 59),
        datetime(2024, 1, 10),
        None,
    ]
    events = make_df(
        spark, "id int, at timestamp_ntz", [(1, timestamp) for timestamp in timestamps]
    )
    joined = point_in_time_join(events, twice_changed, ["id"], "at", "left")
    assert bag(joined.select("at", "version_no")) == Counter(
        zip(timestamps, [None, 1, 3, None])
    )


def test_same_day_changes_resolve_to_latest_version(spark, twice_changed):
    assert [
        row.version_no for row in snapshot_as_of(twice_changed, day(10)).collect()
    ] == [3]
    matched = join_current_version(
        make_df(spark, "id int", [(1,), (2,)]), twice_changed, ["id"]
    )
    assert sorted(collect_tuples(matched.select("id", "current.version_no"))) == [
        (1, 3),
        (2, None),
    ]


def test_timeline_audit_detects_gaps_overlaps_and_multiple_open_versions(
    spark, twice_changed
):
    ranges_by_id = {
        2: [(1, 5), (7, None)],
        3: [(1, 5), (5, None)],
        4: [(1, None), (5, None)],
    }
    invalid_rows = [
        (
            entity_id,
            version_no,
            0,
            "a",
            day(start_day),
            end_day and day(end_day),
            end_day is None,
        )
        for entity_id, ranges in ranges_by_id.items()
        for version_no, (start_day, end_day) in enumerate(ranges, start=1)
    ]
    audit = audit_timeline(
        twice_changed.union(make_df(spark, HISTORY_SCHEMA, invalid_rows)), ["id"]
    )
    assert sorted(collect_tuples(audit)) == [
        (1, 3, 1, 1, 0, 0),
        (2, 2, 1, 0, 1, 0),
        (3, 2, 1, 0, 0, 1),
        (4, 2, 2, 0, 0, 1),
    ]
