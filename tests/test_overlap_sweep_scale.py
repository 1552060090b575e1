import re
from collections import Counter

from studymart import plain_sql
from studymart.analytics.integrity import overlapping_attempts
from studymart.operators import skew
from studymart.sources.platform import Sources
from tests.support import bag, connect_duckdb, get_physical_plan


def test_overlap_partition_count_scales_with_input_size(
    monkeypatch, spark, nothing_is_small, awkward_dir
):
    attempts = Sources(spark, awkward_dir)["quiz_attempt"]
    monkeypatch.setattr(
        skew,
        "INPUT_BYTES_PER_TASK",
        skew.estimate_input_bytes(attempts) // 10,
        raising=False,
    )
    overlaps = overlapping_attempts(attempts)
    assert re.search(
        r"hashpartitioning\(student_id#\w+, 20\)", get_physical_plan(overlaps)
    )
    assert bag(overlaps) == Counter(
        connect_duckdb(awkward_dir)
        .sql(plain_sql.statement("overlapping_attempts"))
        .fetchall()
    )
