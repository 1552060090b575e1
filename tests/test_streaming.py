"""Streaming jobs produce the same results regardless of micro-batch boundaries and restarts."""

from collections import Counter
from datetime import date, datetime, timedelta
from decimal import Decimal
from itertools import count, pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import col

from studymart import plain_sql
from studymart.plans.facts import build_quiz_lookup
from studymart.sources.platform import COURSE_SNAPSHOT, ENROLLMENT, QUIZ_ATTEMPT
from studymart.sources.store import Draft, TableStore
from studymart.streaming import activation, attempts, sessions, sinks, warehouse
from studymart.streaming.feeds import run_available_now, read_landing_stream
from studymart.streaming.sinks import KeyedTable
from tests.support import (
    ScanLog,
    make_arrow_table,
    bag,
    connect_duckdb,
    make_df,
    collect_tuples,
    setting,
)

NOON = datetime(2025, 3, 10, 12)


def timestamp_at(minutes: float = 0, days: int = 0) -> datetime:
    return NOON + timedelta(minutes=minutes, days=days)


def make_attempt(
    began: datetime | None,
    score: int | None = 70,
    quiz_id: int | None = 1,
    received=None,
) -> tuple:
    return 1, quiz_id, began, score, 60, 1, received or began


class LandingFolder:
    """Landing directory where tests write Parquet files for one source table."""

    def __init__(self, spark, spec, parent):
        self._spec = spec
        self._folder = parent / spec.name
        self._numbers = count()
        self._folder.mkdir()
        self.stream = read_landing_stream(spark, spec, str(self._folder))

    def deliver(self, *rows: tuple) -> None:
        pq.write_table(
            make_arrow_table(self._spec.ddl, rows),
            self._folder / f"{next(self._numbers)}.parquet",
        )


@pytest.fixture
def landing(spark, tmp_path) -> LandingFolder:
    return LandingFolder(spark, QUIZ_ATTEMPT, tmp_path)


@pytest.fixture
def run(landing, store):
    """Return a helper that writes attempts, restarts a job to process available data, and returns the stored tables."""

    def write_and_run(job, *rows: tuple):
        landing.deliver(*rows)
        run_available_now(job(landing.stream, store))
        return store.read()

    return write_and_run


@pytest.mark.parametrize(
    "published_first", [False, True], ids=["before publishing", "after publishing"]
)
def test_crash_recovery_does_not_lose_or_duplicate_rows(
    monkeypatch, run, published_first
):
    first, second, third = (
        make_attempt(timestamp_at(minutes)) for minutes in (0, 1, 2)
    )
    original_publish = Draft.publish

    def simulate_crash(draft: Draft) -> None:
        if published_first:
            original_publish(draft)
        raise RuntimeError("crash made up for the test")

    run(attempts.deduplicate, first)
    with monkeypatch.context() as patch, pytest.raises(StreamingQueryException):
        patch.setattr(Draft, "publish", simulate_crash)
        run(attempts.deduplicate, first, second)
    tables = run(attempts.deduplicate, second, third)
    assert sorted(collect_tuples(tables[attempts.FIRST_DELIVERIES])) == [
        first,
        second,
        third,
    ]


@pytest.mark.parametrize(
    "job", [attempts.deduplicate, attempts.gradebook, attempts.low_pass_alerts]
)
def test_state_store_defaults_to_rocksdb(spark, tmp_path, job):
    default_session = spark.newSession()
    landing = LandingFolder(default_session, QUIZ_ATTEMPT, tmp_path)
    landing.deliver(make_attempt(timestamp_at()))
    query = (
        job(landing.stream, TableStore(default_session, str(tmp_path / "store")))
        .trigger(availableNow=True)
        .start()
    )
    query.awaitTermination()
    assert "rocksdbPutCount" in query.lastProgress.stateOperators[0].customMetrics


def test_custom_state_store_provider_is_not_overridden(spark, landing, store):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with setting(spark, provider_key, "org.example.OwnProvider"):
        attempts.gradebook(landing.stream, store)
        assert spark.conf.get(provider_key) == "org.example.OwnProvider"


def test_deduplicate_keeps_earliest_received_record(run):
    original = make_attempt(timestamp_at(), received=timestamp_at(1))
    undated = make_attempt(None, None, None, received=timestamp_at(5))
    run(
        attempts.deduplicate,
        make_attempt(timestamp_at(), received=timestamp_at(9)),
        original,
        original,
        undated,
    )
    tables = run(
        attempts.deduplicate,
        make_attempt(None, None, None, received=timestamp_at(days=400)),
        make_attempt(timestamp_at(), score=71),
    )
    assert bag(tables[attempts.FIRST_DELIVERIES]) == Counter(
        [original, undated, make_attempt(timestamp_at(), score=71)]
    )


def test_lateness_is_evaluated_per_row(run):
    run(
        attempts.hourly_activity,
        make_attempt(timestamp_at(days=300), 10, received=timestamp_at()),
        make_attempt(timestamp_at(5), 59),
    )
    late = make_attempt(timestamp_at(10), received=timestamp_at(10.01, days=1))
    undated = make_attempt(None, received=timestamp_at())
    at_threshold = make_attempt(timestamp_at(59), 60, received=timestamp_at(59, days=1))
    tables = run(
        attempts.hourly_activity,
        at_threshold,
        make_attempt(timestamp_at(1), None),
        late,
        undated,
    )
    hourly_df = tables[attempts.HOURLY_ACTIVITY].select(
        "window_start", "attempts", "passed", "avg_score"
    )
    assert sorted(collect_tuples(hourly_df)) == [
        (timestamp_at(), 3, 1, 59.5),
        (timestamp_at(days=300), 1, 0, 10.0),
    ]
    assert bag(tables[attempts.EXCLUDED_ATTEMPTS]) == Counter(
        [(*late, "late"), (*undated, "no_date")]
    )


def test_late_passing_attempts_clear_alerts(run):
    def get_alert_days(tables) -> list[int]:
        return sorted(
            row.window_start.day
            for row in attempts.LOW_PASS_ALERTS.read(tables).collect()
        )

    assert (
        get_alert_days(
            run(attempts.low_pass_alerts, *[make_attempt(timestamp_at(), 10)] * 9)
        )
        == []
    )
    assert get_alert_days(
        run(attempts.low_pass_alerts, make_attempt(timestamp_at(), 90))
    ) == [4, 5, 6, 7, 8, 9, 10]
    assert get_alert_days(
        run(attempts.low_pass_alerts, *[make_attempt(timestamp_at(days=-2), 90)] * 5)
    ) == [9, 10]


def test_older_attempt_does_not_overwrite_latest_grade(run):
    run(
        attempts.gradebook,
        make_attempt(timestamp_at(days=5), 61),
        make_attempt(timestamp_at(days=5), 40),
    )
    tables = run(attempts.gradebook, make_attempt(timestamp_at(), 95))
    assert collect_tuples(attempts.GRADEBOOK.read(tables)) == [
        (1, 1, 95, timestamp_at(days=5), 61, timestamp_at())
    ]


@pytest.mark.parametrize(
    "other_students", [0, 200], ids=["hot student", "ordinary student"]
)
def test_late_attempts_extend_and_merge_sessions(run, other_students):
    def get_student_sessions(tables) -> list[tuple]:
        return sorted(
            collect_tuples(
                sessions.read_sessions(tables)
                .filter("student_id = 1")
                .drop("student_id")
            )
        )

    other_attempts = [
        (student_id, *make_attempt(timestamp_at())[1:])
        for student_id in range(2, 2 + other_students)
    ]
    before_merge = run(
        sessions.study_sessions,
        make_attempt(timestamp_at(0)),
        make_attempt(timestamp_at(60), 10, quiz_id=2),
        make_attempt(timestamp_at(90.001)),
        *other_attempts,
    )
    last_session = (timestamp_at(90.001), timestamp_at(90.001), 1, 1, 1)
    assert get_student_sessions(before_merge) == [
        (timestamp_at(0), timestamp_at(0), 1, 1, 1),
        (timestamp_at(60), timestamp_at(60), 1, 1, 0),
        last_session,
    ]
    after_merge = run(
        sessions.study_sessions,
        make_attempt(timestamp_at(30), quiz_id=None),
        make_attempt(timestamp_at(-20)),
    )
    assert get_student_sessions(after_merge) == [
        (timestamp_at(-20), timestamp_at(60), 4, 2, 3),
        last_session,
    ]


def test_multi_day_session_is_extended_without_splitting(run):
    run(
        sessions.study_sessions,
        *(make_attempt(timestamp_at(30 * step)) for step in range(400)),
        make_attempt(timestamp_at(days=-40)),
    )
    tables = run(sessions.study_sessions, make_attempt(timestamp_at(30 * 400)))
    actual = sorted(
        collect_tuples(
            sessions.read_sessions(tables).select("session_start", "attempts")
        )
    )
    assert actual == [(timestamp_at(days=-40), 1), (timestamp_at(), 401)]


def test_single_day_batch_prunes_history_scan_despite_long_session(spark, run):
    history = [
        (student_id, *make_attempt(timestamp_at(days=-day))[1:])
        for day in range(1000)
        for student_id in range(2, 202)
    ]
    run(
        sessions.study_sessions,
        *history,
        *(make_attempt(timestamp_at(-30 * step)) for step in range(48 * 300)),
    )
    scan_log = ScanLog(spark)
    tables = run(
        sessions.study_sessions, (2, *make_attempt(timestamp_at(10, days=-500))[1:])
    )
    assert 0 < max(scan_log.rows_read("session_attempts")) <= len(history) / 5
    extended_df = (
        sessions.read_sessions(tables)
        .filter("attempts = 2")
        .select("student_id", "session_start")
    )
    assert collect_tuples(extended_df) == [(2, timestamp_at(days=-500))]


def test_activation_handles_enrollments_and_attempts_in_either_order(
    spark, tmp_path, make_sources, run
):
    sources = make_sources(quiz=[(1, 5, "Knots", 100)], course_module=[(5, 50, 1)])
    enrollments = LandingFolder(spark, ENROLLMENT, tmp_path)

    def job(stream, store):
        return activation.enrollment_activation(
            enrollments.stream, stream, sources, store
        )

    enrollments.deliver((1, 50, 1, NOON.date()), (2, None, 1, NOON.date()))
    run(job, make_attempt(timestamp_at(days=-1)), make_attempt(timestamp_at(days=14)))
    enrollments.deliver((3, 50, 1, timestamp_at(days=-1).date()))
    tables = run(
        job, make_attempt(timestamp_at(days=13)), make_attempt(timestamp_at(days=13))
    )
    expected = [
        (1, 2, timestamp_at(days=13), True),
        (2, 0, None, False),
        (3, 1, timestamp_at(days=-1), True),
    ]
    assert sorted(collect_tuples(activation.ACTIVATION.read(tables))) == expected


def test_course_history_handles_split_duplicate_and_stale_snapshots(
    spark, tmp_path, make_sources, store
):
    snapshots = LandingFolder(spark, COURSE_SNAPSHOT, tmp_path)
    categories = make_sources(category=[(1, "Boats")])["category"]

    def make_snapshot(course_id: int, days: int, price: int) -> tuple:
        return course_id, timestamp_at(days=days), "Knots", 1, 1, Decimal(price)

    previous_keys = set()
    batches = [
        [make_snapshot(1, 0, 10), make_snapshot(2, 0, 10), make_snapshot(1, 1, 20)],
        [make_snapshot(2, 1, 30), make_snapshot(1, 1, 20)],
    ]
    for batch in [*batches, [make_snapshot(1, 0, 10)]]:
        snapshots.deliver(*batch)
        run_available_now(
            warehouse.load_course_history(snapshots.stream, categories, store)
        )
        keys = set(
            collect_tuples(
                store.read()["dim_course"].select(
                    "course_key", "course_id", "version_no"
                )
            )
        )
        assert keys >= previous_keys
        previous_keys = keys
    history = store.read()["dim_course"].select("course_id", "price", "effective_date")
    start_date = date(2000, 1, 1)
    change_date = timestamp_at(days=1).date()
    assert sorted(collect_tuples(history)) == [
        (1, 10, start_date),
        (1, 20, change_date),
        (2, 10, start_date),
        (2, 30, change_date),
    ]
    assert collect_tuples(
        store.read()["rejected_dim_course"].select("course_id", "reason")
    ) == [(1, "out_of_order")]


@pytest.mark.parametrize(
    "statement, job, read",
    [
        ("stream_study_sessions", sessions.study_sessions, sessions.read_sessions),
        (
            "stream_low_pass_alerts",
            attempts.low_pass_alerts,
            attempts.LOW_PASS_ALERTS.read,
        ),
        ("stream_gradebook", attempts.gradebook, attempts.GRADEBOOK.read),
    ],
)
def test_results_are_independent_of_arrival_order_and_batch_size(
    run, awkward_dir, statement, job, read
):
    conn = connect_duckdb(awkward_dir)
    unordered_rows = conn.table("quiz_attempt").fetchall()
    for start, end in pairwise([0, 3, 900, 2500, len(unordered_rows)]):
        tables = run(job, *unordered_rows[start:end])
    expected = Counter(conn.sql(plain_sql.statement(statement)).fetchall())
    assert expected and bag(read(tables)) == expected


def test_small_streaming_appends_are_compacted(monkeypatch, run):
    monkeypatch.setattr(sinks, "APPENDS_PER_MERGE", 2)
    rows = [make_attempt(timestamp_at(minutes)) for minutes in range(5)]
    versions = [run(attempts.deduplicate, row) for row in rows]
    assert [len(tables.folders(attempts.FIRST_DELIVERIES)) for tables in versions] == [
        1,
        2,
        2,
        3,
        2,
    ]
    assert sorted(collect_tuples(versions[-1][attempts.FIRST_DELIVERIES])) == rows


def test_compaction_preserves_keyed_table_contents(spark, store):
    table, expected = KeyedTable("grades", ["key"], compact_above=2), {}
    for batch_no, rows in enumerate(
        [[(1, 1), (2, 2)], [(1, None), (3, 3)], [(2, -1)], [(3, -1)], [(2, 5)]]
    ):
        changes = make_df(spark, "key int, value int", rows)
        with Draft(store.read(), batch_no) as draft:
            table.upsert(draft, changes, delete_where=col("value") < 0)
        expected = {
            key: value for key, value in (expected | dict(rows)).items() if value != -1
        }
        assert bag(table.read(store.read())) == Counter(expected.items())
        assert len(store.read().folders("grades")) <= 2
