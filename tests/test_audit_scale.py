import pytest

from studymart.operators.constraints import audit_tables
from tests.support import ScanLog, collect_tuples, list_scratch_folders, setting
from tests.test_constraints import BOOK

LOW_BROADCAST_THRESHOLD = "spark.sql.autoBroadcastJoinThreshold", "20k"


def test_valid_foreign_keys_are_audited_without_shuffling_every_key(spark):
    shelves = spark.range(-10_000, 10_000).toDF("shelf_id")
    books = shelves.selectExpr(
        "shelf_id AS book_id", "shelf_id", "'a' AS title", "1 AS price"
    )
    scan_log = ScanLog(spark)
    assert collect_tuples(audit_tables({"shelf": shelves, "book": books}, [BOOK])) == []
    assert max(scan_log.rows_shuffled()) < 1000
    for drop_condition, orphan_count in [
        ("shelf_id = -1", 1),
        ("shelf_id BETWEEN 64 AND 127", 64),
    ]:
        tables = {"shelf": shelves.filter(f"NOT ({drop_condition})"), "book": books}
        assert collect_tuples(audit_tables(tables, [BOOK])) == [
            ("book", "unknown_shelf_id", orphan_count)
        ]


def test_valid_foreign_keys_are_not_shuffled_by_every_task(spark):
    shelves = spark.range(64_000).toDF("shelf_id")
    columns = (
        "id AS book_id",
        "id % 1000 * 64 AS shelf_id",
        "'a' AS title",
        "1 AS price",
    )
    books = spark.range(40_000, numPartitions=40).selectExpr(*columns)
    scan_log = ScanLog(spark)
    folders_before = list_scratch_folders(spark)
    with setting(spark, *LOW_BROADCAST_THRESHOLD):
        assert (
            collect_tuples(audit_tables({"shelf": shelves, "book": books}, [BOOK]))
            == []
        )
    assert max(scan_log.rows_shuffled()) < 2000
    assert list_scratch_folders(spark) == folders_before


@pytest.mark.parametrize("key", ["id", "xxhash64(id)"], ids=["dense", "scattered"])
def test_audit_counts_foreign_key_violations_in_large_table(spark, key):
    ids = spark.range(-10_000, 10_000)
    books = ids.selectExpr(
        "id AS book_id", f"{key} AS shelf_id", "'a' AS title", "1 AS price"
    )
    with setting(spark, *LOW_BROADCAST_THRESHOLD):
        for drop_condition, orphan_count in [
            ("id = -1", 1),
            ("id BETWEEN 64 AND 127", 64),
            ("true", 20_000),
        ]:
            tables = {
                "shelf": ids.filter(f"NOT ({drop_condition})").selectExpr(
                    f"{key} AS shelf_id"
                ),
                "book": books,
            }
            assert collect_tuples(audit_tables(tables, [BOOK])) == [
                ("book", "unknown_shelf_id", orphan_count)
            ]
