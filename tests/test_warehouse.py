"""Tests for reports and incremental loads on a warehouse small enough to verify by hand."""

import shutil
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from studymart.jobs import JOBS
from studymart.plans.facts import build_quiz_lookup, with_course_version
from studymart.plans.incremental import (
    DAILY_SUMMARY,
    append_fact_batch,
    merge_summary_batch,
)
from studymart.plans.options import LoadOptions
from studymart.plans.schema import WAREHOUSE_TABLES
from studymart.quality.warehouse_checks import quarantine_summary, reconcile_attempts
from studymart.sources.files import get_input_root_paths
from studymart.sources.platform import QUIZ_ATTEMPT, Sources
from tests.support import (
    ScanLog,
    bag,
    make_df,
    collect_tuples,
    list_scratch_folders,
    write_sources,
)

FACT = "fact_quiz_attempt"
START = date(2000, 1, 1)
CHANGE_DAY = date(2024, 3, 1)
LATER = date(2024, 5, 1)
SORTED_KEY_OPTIONS = LoadOptions(sorted_keys=True)


def make_attempt(
    student_id, quiz_id, began: str, score, seconds=100, number=1
) -> tuple:
    return (
        student_id,
        quiz_id,
        datetime.fromisoformat(began),
        score,
        seconds,
        number,
        datetime(2024, 4, 30),
    )


def make_course(
    course_id: int, title: str, category_id: int, instructor_id: int, price: int
) -> tuple:
    return course_id, title, category_id, instructor_id, Decimal(price)


# All people and courses are synthetic test data.
TABLES = {
    "student": [
        (1, "Kim", date(2023, 12, 31)),
        (2, "Lee", date(2024, 1, 1)),
        (3, "Kim", date(2024, 2, 10)),
    ],
    "instructor": [(1, "Ash"), (2, "Blair"), (3, "Ash"), (4, "Casey")],
    "category": [(1, "Data"), (2, "Design"), (3, "Marketing")],
    "course": [
        make_course(10, "SQL", 2, 1, 55),
        make_course(20, "UX", 2, 2, 30),
        make_course(30, "Ads", 3, 3, 20),
        make_course(40, "SEO", 3, 4, 25),
    ],
    "course_module": [(100, 10, 1), (200, 20, 1), (300, 30, 2), (400, 40, 1)],
    "quiz": [
        (1, 100, "Joins", 100),
        (2, 200, "Grids", 100),
        (3, 300, "Bids", 50),
        (4, 400, "Links", 100),
    ],
    "quiz_attempt": [
        make_attempt(1, 1, "2024-02-29 23:59:59", 59, 299),
        make_attempt(1, 1, "2024-03-01 00:00:00", 60, 300, number=2),
        make_attempt(1, 1, "2024-04-01 09:00:00", 91, 600, number=3),
        make_attempt(2, 2, "2024-03-31 12:00:00", 65, 599),
        make_attempt(3, 3, "2024-04-02 08:00:00", 50, 100),
        make_attempt(2, 4, "2024-02-28 10:00:00", 40, 200),
    ],
    "enrollment": [(1, 10, 1, None), (2, 10, 2, None), (3, 20, 2, None)],
    "skill": [(1, "Analysis"), (2, "Writing")],
    "course_skill_tag": [(10, 1), (40, 1), (40, 2)],
}


@pytest.fixture(scope="module")
def sources(spark, tmp_path_factory) -> Sources:
    return Sources(spark, write_sources(tmp_path_factory.mktemp("sources"), TABLES))


def collect_tables(tables) -> dict:
    return {spec.name: bag(tables[spec.name]) for spec in WAREHOUSE_TABLES}


def collect_versions(tables, course_id: int) -> list[tuple]:
    versions_df = (
        tables["dim_course"].filter(col("course_id") == course_id).orderBy("version_no")
    )
    return collect_tuples(
        versions_df.select("course_key", "effective_date", "end_date", "is_current")
    )


@pytest.fixture
def faulty_sources(make_sources) -> Sources:
    skipped = [
        make_attempt(1, 99, "2024-03-05", 70),
        make_attempt(1, 1, "1999-12-31", 70),
    ]
    rejected = [
        make_attempt(99, 1, "2024-03-05", 70),
        make_attempt(1, 1, "2024-03-05", None),
    ]
    faulty_tables = {
        "quiz_attempt": [*TABLES["quiz_attempt"], *skipped, *rejected],
        "student": [*TABLES["student"], (1, "Kim again", START), (4, "n" * 101, START)],
        "course": [make_course(10, "SQL", 2, 1, 10000), *TABLES["course"][1:]],
    }
    return make_sources(**TABLES | faulty_tables)


def test_quarterly_report_scans_attempts_once_and_leaves_no_unused_scratch_folders(
    spark, tmp_path
):
    scan_log = ScanLog(spark)
    folders_before = list_scratch_folders(spark)
    report_df = JOBS["score_by_category_quarter"](
        spark, write_sources(tmp_path, TABLES)
    )
    assert report_df.count() and scan_log.rows_read("quiz_attempt.parquet") == [6]
    assert all(
        any(name in root for root in get_input_root_paths(report_df))
        for name in list_scratch_folders(spark) - folders_before
    )


def test_summary_batch_overwrites_only_affected_month_partitions(spark, sources, store):
    merge_summary_batch(store, 1, sources["quiz_attempt"], sources)
    folders_before = set(store.read().folders(DAILY_SUMMARY))
    merge_summary_batch(
        store,
        2,
        make_df(spark, QUIZ_ATTEMPT.ddl, [make_attempt(2, 1, "2024-03-01 10:00", 80)]),
        sources,
    )
    snapshot = store.read()
    assert [
        folder[-7:] for folder in folders_before - set(snapshot.folders(DAILY_SUMMARY))
    ] == ["2024-03"]
    assert snapshot[DAILY_SUMMARY].count() == 6
    assert collect_tuples(snapshot[DAILY_SUMMARY].filter("last_batch = 2")) == [
        (10, CHANGE_DAY, 2, 2, 140, 80, 1, 2)
    ]
