"""Tests for course history repair, student data erasure and star schema export."""

from datetime import datetime
from decimal import Decimal
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from studymart.plans import jobs
from studymart.plans.erasure import erase_students
from studymart.plans.facts import with_course_version
from studymart.plans.repair import insert_late_extract
from tests.support import list_scratch_folders
from tests.test_warehouse import make_course


def make_extract(extract_date: str, course_id: int, title: str, price: int) -> tuple:
    return course_id, datetime.fromisoformat(extract_date), title, 2, 1, Decimal(price)


def test_erasure_job_leaves_no_stale_warehouse_in_scratch(spark, awkward_dir):
    folders_before = list_scratch_folders(spark)
    assert jobs.erase_students(spark, awkward_dir).count() == 3
    assert not any(
        name.startswith("store-")
        for name in list_scratch_folders(spark) - folders_before
    )
