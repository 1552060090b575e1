from pyspark.sql.functions import asc_nulls_last, col, desc, lit

from studymart.operators.keys import (
    fill_missing_keys,
    number_cached_rows,
    number_staged_rows,
    add_surrogate_keys,
)
from studymart.operators.merge import (
    find_changed_rows,
    insert_missing,
    update_matching,
    upsert,
)
from studymart.sources.scratch import stage
from tests.support import make_df, collect_tuples, setting

PEOPLE_SCHEMA = "id int, name string, city string"


def test_surrogate_keys_match_global_row_number_regardless_of_partitioning(spark):
    df = spark.range(3000).selectExpr(
        "if(id % 3 = 0, 5, nullif(id * 7919 % 1000, 13)) AS value"
    )
    sorted_values = sorted(
        (row.value for row in df.collect()), key=lambda value: (value is None, value)
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        for repartitioned in (df.coalesce(1), df.repartition(23)):
            numbered = add_surrogate_keys(
                repartitioned, "key", [asc_nulls_last("value")], start=10
            )
            assert sorted(collect_tuples(numbered)) == list(
                enumerate(sorted_values, start=10)
            )


def test_large_duplicate_group_is_sorted_across_multiple_partitions(
    spark, nothing_is_small
):
    duplicates = spark.range(4000, numPartitions=16).select(
        lit(1).alias("a"), (col("id") * 0).alias("b")
    )
    numbered = add_surrogate_keys(duplicates, "key", ["a", desc("b")])
    assert len(numbered.inputFiles()) >= 4
    assert sorted(row.key for row in numbered.collect()) == list(range(1, 4001))


def test_cached_rows_are_numbered_without_gaps_after_unpersist(spark):
    cached = spark.range(1000, numPartitions=10).persist()
    numbered = number_cached_rows(
        cached.filter("id >= 250 AND id % 3 = 0"), "key", start=5
    )
    cached.unpersist(blocking=True)
    assert sorted(row.key for row in numbered.collect()) == list(range(5, 255))
    assert collect_tuples(number_cached_rows(cached.filter("id < 0"), "key")) == []


def test_staged_rows_are_numbered_without_gaps_across_files(spark):
    with setting(spark, "spark.sql.files.maxRecordsPerFile", "70"):
        staged = stage(spark.range(1000, numPartitions=3))
    assert sorted(
        row.key for row in number_staged_rows(staged, "key").collect()
    ) == list(range(1, 1001))


def test_only_missing_keys_are_filled(spark):
    df = make_df(spark, "key bigint, name string", [(None, "c"), (4, "b"), (None, "a")])
    assert sorted(collect_tuples(fill_missing_keys(df, "key", ["name"], start=5))) == [
        (4, "b"),
        (5, "a"),
        (6, "c"),
    ]
    assert sorted(
        row.key for row in fill_missing_keys(df, "key", start=5).collect()
    ) == [4, 5, 6]


def test_upsert_overwrites_only_listed_columns_even_with_null(spark):
    target = make_df(spark, PEOPLE_SCHEMA, [(1, "kept", "A"), (2, "old", "B")])
    source = make_df(spark, PEOPLE_SCHEMA, [(2, None, "ignored"), (3, "new", "C")])
    merged = upsert(target, source, ["id"], ["name"])
    assert sorted(collect_tuples(merged)) == [
        (1, "kept", "A"),
        (2, None, "B"),
        (3, "new", "C"),
    ]


def test_insert_missing_preserves_existing_rows(spark):
    target = make_df(spark, PEOPLE_SCHEMA, [(1, "old", "A")])
    source = make_df(spark, PEOPLE_SCHEMA, [(1, "new", "B"), (2, "new", None)])
    assert sorted(collect_tuples(insert_missing(target, source, ["id"]))) == [
        (1, "old", "A"),
        (2, "new", None),
    ]


def test_update_matching_does_not_insert_or_duplicate_rows(spark):
    target = make_df(spark, PEOPLE_SCHEMA, [(1, "a", "A"), (2, "b", "B")])
    updated = update_matching(
        target, make_df(spark, "id int", [(2,), (2,), (9,)]), {"city": col("name")}
    )
    assert sorted(collect_tuples(updated)) == [(1, "a", "A"), (2, "b", "b")]


def test_changes_to_or_from_null_are_detected_only_when_null_safe(spark):
    old = make_df(
        spark,
        PEOPLE_SCHEMA,
        [(1, "a", "A"), (2, "b", None), (3, "c", None), (4, "d", "D")],
    )
    new = make_df(
        spark,
        PEOPLE_SCHEMA,
        [(1, "x", None), (2, "b", "B"), (3, "c", None), (5, "e", "E")],
    )
    for null_safe, expected in ((False, [1]), (True, [1, 2])):
        changed = find_changed_rows(old, new, ["id"], ["name", "city"], null_safe)
        assert sorted(row.id for row in changed.collect()) == expected
