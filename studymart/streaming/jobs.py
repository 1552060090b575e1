"""Standalone streaming jobs that run against a source directory.

Each job replays the data that had arrived by the previous load, stops, resumes with the remaining data,
and returns its output table.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from studymart.plans import sandbox
from studymart.plans.derived import derive_dimensions
from studymart.plans.facts import build_quiz_lookup, with_course_version
from studymart.plans.schema import DIM_COURSE
from studymart.sources.platform import PRIOR_LOAD_DATE, SOURCE_TABLES, Sources
from studymart.sources.scratch import create_scratch_store, tidy
from studymart.sources.store import Snapshot, TableStore
from studymart.streaming import activation, attempts, sessions, warehouse
from studymart.streaming.feeds import Feed, replay

_ARRIVAL_COLUMNS = {
    "quiz_attempt": "recorded_at",
    "course_snapshot": "extracted_at",
    "enrollment": "enroll_date",
}


def _run_replay(
    job: Callable[..., DataStreamWriter],
    sources: Sources,
    *tables: str,
    store: TableStore | None = None
) -> Snapshot:
    store = store or create_scratch_store(sources.spark)
    feeds = [
        Feed(SOURCE_TABLES[name], sources[name], _ARRIVAL_COLUMNS[name])
        for name in tables
    ]
    replay(partial(job, store=store), feeds, stops=[PRIOR_LOAD_DATE])
    return store.read()


@tidy
def stream_fact_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load streamed attempts into the fact table exactly once and return them with their course versions."""
    sources = Sources(spark, source_dir)
    store = sandbox.with_dimensions(sources)
    job = partial(warehouse.load_facts, routes=build_quiz_lookup(sources, store.read()))
    return with_course_version(_run_replay(job, sources, "quiz_attempt", store=store))


@tidy
def stream_course_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the course history built from streamed extracts."""
    sources = Sources(spark, source_dir)
    job = partial(warehouse.load_course_history, categories=sources["category"])
    return _run_replay(job, sources, "course_snapshot")[DIM_COURSE.name]


@tidy
def stream_pass_rate_by_category(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the live pass rate per category and overall."""
    sources = Sources(spark, source_dir)
    dimensions = derive_dimensions(sources)
    job = partial(
        warehouse.live_pass_rate,
        routes=build_quiz_lookup(sources, dimensions),
        dimensions=dimensions,
    )
    return _run_replay(job, sources, "quiz_attempt")[warehouse.LIVE_PASS_RATE]


@tidy
def stream_dedup_attempts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return deduplicated attempts, keeping the first delivery of each."""
    return _run_replay(
        attempts.deduplicate, Sources(spark, source_dir), "quiz_attempt"
    )[attempts.FIRST_DELIVERIES]


@tidy
def stream_hourly_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return hourly attempt counts, pass counts and mean scores, excluding rows more than a day late."""
    tables = _run_replay(
        attempts.hourly_activity, Sources(spark, source_dir), "quiz_attempt"
    )
    return tables[attempts.HOURLY_ACTIVITY].select(
        "window_start", "attempts", "passed", "avg_score"
    )


@tidy
def stream_low_pass_alerts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active alerts for quizzes with a low pass rate over a seven-day window."""
    tables = _run_replay(
        attempts.low_pass_alerts, Sources(spark, source_dir), "quiz_attempt"
    )
    return attempts.LOW_PASS_ALERTS.read(tables)


@tidy
def stream_gradebook(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each student's best and latest score on each quiz."""
    return attempts.GRADEBOOK.read(
        _run_replay(attempts.gradebook, Sources(spark, source_dir), "quiz_attempt")
    )


@tidy
def stream_study_sessions(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each student's study sessions."""
    return sessions.read_sessions(
        _run_replay(sessions.study_sessions, Sources(spark, source_dir), "quiz_attempt")
    )


@tidy
def stream_enrollment_activation(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return whether each enrollment led to an attempt within 14 days."""
    sources = Sources(spark, source_dir)
    job = partial(activation.enrollment_activation, sources=sources)
    return activation.ACTIVATION.read(
        _run_replay(job, sources, "enrollment", "quiz_attempt")
    )
