import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, spark_partition_id

from studymart.operators.joins import (
    LOOKUP_JOIN_TYPES,
    RepeatedLookup,
    chain_join,
    left_join,
    lookup_join,
)
from studymart.operators.skew import HotKeys, Profile, is_small
from studymart.sources.scratch import stage
from tests.support import (
    ScanLog,
    bag,
    make_df,
    collect_tuples,
    get_physical_plan,
    setting,
)


@pytest.fixture(scope="module")
def events(spark):
    """Return skewed events: a third are duplicates of one row, a third have a null key, and the rest are uniform."""
    key_expr = "CASE id % 3 WHEN 0 THEN 7 WHEN 1 THEN NULL ELSE id % 500 END AS key"
    return spark.range(6000, numPartitions=32).selectExpr(
        key_expr, "if(id % 3 = 0, 0, id) AS amount"
    )


@pytest.fixture(scope="module")
def table(spark):
    return spark.range(800).selectExpr("int(id div 2) AS key", "id AS detail")


@pytest.mark.parametrize("how", LOOKUP_JOIN_TYPES)
def test_salted_lookup_matches_plain_join(nothing_is_small, events, table, how):
    is_even = expr("(amount + detail) % 2 = 0")
    salted = lookup_join(events, table, ["key"], how, where=is_even)
    expected = events.join(
        table.withColumnRenamed("key", "other"), expr("key = other") & is_even, how
    ).drop("other")
    assert "_salt" in get_physical_plan(salted)
    assert bag(salted) == bag(expected)


def test_salting_distributes_duplicates_and_null_keys_across_partitions(
    spark, nothing_is_small, events, table
):
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        joined = lookup_join(events, table.filter("detail % 2 = 0"), ["key"], "left")
        rows_per_partition = bag(joined.select(spark_partition_id()))
    assert max(rows_per_partition.values()) < rows_per_partition.total() / 4


def test_broadcasts_only_tables_known_to_be_small(spark, events, table):
    staged = stage(table)
    assert "BroadcastHashJoin" in get_physical_plan(
        lookup_join(events, staged, ["key"], "left")
    )
    assert not is_small(spark.createDataFrame(spark.sparkContext.emptyRDD(), "key int"))
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "100"):
        assert "Broadcast" not in get_physical_plan(
            lookup_join(events, staged, ["key"], "left")
        )


@pytest.mark.parametrize(
    "count, detail",
    [(2000, "repeat('x', 10000)"), (1_000_000, "0L")],
    ids=["wide", "long"],
)
def test_large_highly_compressed_table_is_not_broadcast(spark, events, count, detail):
    compressed = stage(
        spark.range(count, numPartitions=1).selectExpr(
            "id div 1000 AS key", f"{detail} AS detail"
        )
    )
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "1m"):
        assert is_small(compressed)
        assert "Broadcast" not in get_physical_plan(
            lookup_join(events, compressed, ["key"], "left")
        )


def test_profiles_multiple_columns_in_single_scan(spark, events):
    staged, scan_log = stage(events), ScanLog(spark)
    profile = Profile(staged, ["key", "amount"], highest=F.max("amount"))
    assert (profile.count, profile["highest"]) == (6000, 5999)
    for column, hot_values in {"key": {(7,), (None,)}, "amount": {(0,)}}.items():
        assert (
            set(
                collect_tuples(
                    events.filter(profile.hot(column).contain([column])).select(column)
                )
            )
            == hot_values
        )
    assert scan_log.rows_read("stage-") == [6000]
    assert Profile(events.limit(0), ["key"]).count == 0


def test_hot_keys_detects_keys_that_cause_partition_skew(spark, events):
    hot_keys = HotKeys(events, ["key"])
    assert set(
        collect_tuples(events.filter(hot_keys.contain(["key"])).select("key"))
    ) == {(7,), (None,)}
    assert not HotKeys(spark.range(1000), ["id"])
    assert not HotKeys(spark.range(0), ["id"])


def test_lookup_join_rejects_full_outer_join(events, table):
    with pytest.raises(ValueError, match="how must be"):
        lookup_join(events, table, ["key"], "full_outer")


@pytest.mark.parametrize(
    "kept", ["true", "key != 7"], ids=["with hot keys", "without hot keys"]
)
def test_repeated_lookup_shuffles_input_once(nothing_is_small, events, table, kept):
    events = events.filter(kept)
    with RepeatedLookup(events, ["key"]) as lookup:
        for subset in (table.filter("detail % 2 = 0"), table.filter("detail > 10")):
            joined = lookup.join(subset)
            assert "InMemoryTableScan" in get_physical_plan(joined)
            assert bag(joined) == bag(events.join(subset, "key"))


def test_left_chain_join_returns_nulls_from_first_unmatched_join(spark):
    base_df = make_df(spark, "a int", [(1,), (2,), (3,), (None,)])
    join_steps = [
        (make_df(spark, "a int, b int", [(1, 10), (2, 20)]), "a"),
        (make_df(spark, "b int, c int", [(10, 100)]), "b"),
    ]
    assert set(collect_tuples(chain_join(base_df, join_steps, "left"))) == {
        (1, 10, 100),
        (2, 20, None),
        (3, None, None),
        (None,) * 3,
    }
    assert collect_tuples(chain_join(base_df, join_steps)) == [(1, 10, 100)]


def test_left_join_keeps_parents_without_children(nothing_is_small, events, table):
    parents = table.selectExpr("bigint(detail) AS key", "detail")
    assert bag(left_join(parents, events, ["key"])) == bag(
        parents.join(events, "key", "left")
    )
