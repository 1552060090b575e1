"""A warehouse load shuffles each attempt once and writes compressed output."""

from pathlib import Path

import pyarrow.parquet as pq
import pytest

from studymart.operators import joins
from studymart.sources.scratch import stage
from tests.support import bag, make_df, get_physical_plan, setting
from tests.test_warehouse import START, TABLES, make_attempt

STUDENTS, ATTEMPTS = 20_000, 50_000
BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"


def make_large_tables() -> dict[str, list[tuple]]:
    return TABLES | {
        "student": [(key, f"Student {key}", START) for key in range(STUDENTS)],
        "quiz_attempt": [
            make_attempt(key % STUDENTS, 1 + key % 4, "2024-03-05", key % 100)
            for key in range(ATTEMPTS)
        ],
    }


@pytest.mark.parametrize(
    "key, as_bits",
    [("id * 2", True), ("xxhash64(id)", False)],
    ids=["dense", "scattered"],
)
def test_flag_known_keys_matches_left_join(spark, key, as_bits):
    edge_case_keys = make_df(spark, "key bigint", [(-(2**63),), (2**63 - 1,), (None,)])
    known_keys = stage(
        spark.range(-10_000, 10_000).selectExpr(f"{key} AS key").union(edge_case_keys)
    )
    df = (
        spark.range(-200, 200)
        .toDF("key")
        .union(known_keys.filter("key % 100 = 0"))
        .union(edge_case_keys)
    )
    with setting(spark, BROADCAST_THRESHOLD_KEY, "40k"):
        flagged = joins.flag_known_keys(df, known_keys, "key", "flag")
        assert ("_bits" in get_physical_plan(flagged)) == as_bits
        assert bag(flagged) == bag(
            df.join(stage(known_keys.selectExpr("key", "true AS flag")), "key", "left")
        )


def test_compression_defaults_to_zstd_unless_set_in_session(spark, store):
    def write_and_get_codec() -> str:
        with store.draft() as draft:
            draft.replace("numbers", spark.range(10, numPartitions=1))
        (file,) = Path(store.read().folders("numbers")[0]).glob("*.parquet")
        return pq.ParquetFile(file).metadata.row_group(0).column(0).compression

    assert write_and_get_codec() == "ZSTD"
    with setting(spark, "spark.sql.parquet.compression.codec", "gzip"):
        assert write_and_get_codec() == "GZIP"
