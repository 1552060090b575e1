"""A bitmap of dense keys avoids a shuffle even when it exceeds the session's broadcast threshold."""

import random

import pytest

from studymart.operators import joins
from studymart.plans import incremental
from studymart.sources.scratch import stage
from tests.support import bag, make_df, get_physical_plan, setting

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


@pytest.mark.parametrize(
    "threshold, max_words, as_bits",
    [("1k", 1000, True), ("1k", 100, False), ("-1", 1000, False)],
    ids=["within the bound", "beyond the bound", "broadcasts off"],
)
def test_bitmap_broadcast_has_separate_size_limit(
    spark, monkeypatch, threshold, max_words, as_bits
):
    monkeypatch.setattr(joins, "MAX_BITMAP_WORDS", max_words)
    edge_case_keys = make_df(spark, "key bigint", [(-(2**63),), (2**63 - 1,), (None,)])
    known_keys = stage(
        spark.range(-20_000, 20_000, 3).toDF("key").union(edge_case_keys)
    )
    df = (
        spark.range(-21_000, 21_000, 7)
        .toDF("key")
        .union(edge_case_keys)
        .union(edge_case_keys)
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, threshold):
        flagged = joins.flag_known_keys(df, known_keys, "key", "flag")
        assert ("_bits" in get_physical_plan(flagged)) == as_bits
        assert bag(flagged) == bag(
            df.join(known_keys.selectExpr("key", "true AS flag"), "key", "left")
        )
