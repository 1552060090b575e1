from collections import Counter
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from math import floor

from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, rank

from studymart.functions.dates import date_key, date_parts, month_label
from studymart.functions.measures import (
    bucketize,
    percent,
    rounded_ratio,
    normalize_score,
    threshold_flag,
)
from studymart.operators.olap import (
    cube_totals,
    rank_groups,
    rollup_totals,
    top_per_group,
)
from studymart.recipes.rows import courses_by_price
from tests.support import (
    bag,
    make_df,
    collect_tuples,
    get_physical_plan,
    setting,
    write_sources,
)


def test_rounded_ratio_is_exact_and_rounds_half_away_from_zero(spark):
    pairs = [
        (numerator, denominator)
        for numerator in range(-250, 250)
        for denominator in (1, 3, 4, 20, 40, 200)
    ]
    pairs += [(10**15 - 1, 2 * 10**16), (10**15, 2 * 10**16), (4996, 100_000)]

    def compute_expected_ratio(numerator: int, denominator: int) -> float:
        return (
            (1 if numerator > 0 else -1)
            * floor(Fraction(10 * abs(numerator), denominator) + Fraction(1, 2))
            / 10
        )

    ratios = make_df(spark, "top bigint, bottom bigint", pairs).select(
        rounded_ratio("top", "bottom")
    )
    assert collect_tuples(ratios) == [
        (compute_expected_ratio(*pair),) for pair in pairs
    ]


def test_percent_is_null_for_zero_denominator_or_null_numerator(spark):
    df = make_df(
        spark,
        "part int, whole int",
        [(1, 16), (2**31 - 1, 2**31 - 1), (0, 0), (None, 5)],
    )
    assert collect_tuples(df.select(percent("part", "whole"))) == [
        (6.3,),
        (100.0,),
        (None,),
        (None,),
    ]


def test_threshold_flag_and_bucketize_handle_boundary_values(spark):
    values = make_df(spark, "value int", [(-1,), (59,), (60,), (100,), (None,)])
    labelled = values.select(
        threshold_flag("value"), bucketize("value", [60, 100], ["low", "mid", "high"])
    )
    assert collect_tuples(labelled) == [
        (0, "low"),
        (0, "low"),
        (1, "mid"),
        (1, "high"),
        (0, "high"),
    ]


def test_normalize_score_clamps_and_handles_zero_or_null_max_score(spark):
    scores = make_df(
        spark,
        "score int, max_score int",
        [(25, 50), (70, 50), (-1, 50), (30, 0), (30, None)],
    )
    assert collect_tuples(scores.select(normalize_score())) == [
        (0.5,),
        (1.0,),
        (0.0,),
        (0.3,),
        (0.3,),
    ]


def test_date_expressions_ignore_session_time_zone(spark):
    timestamps = make_df(spark, "at timestamp_ntz", [(datetime(2024, 12, 31, 23, 59),)])
    for time_zone in ("Pacific/Kiritimati", "America/Los_Angeles"):
        with setting(spark, "spark.sql.session.timeZone", time_zone):
            derived = timestamps.select(
                month_label("at"), date_key("at"), *date_parts("at")
            )
            assert collect_tuples(derived) == [("2024-12", 20241231, 31, 12, 4, 2024)]


def test_only_grouping_id_distinguishes_total_from_null_group(spark):
    df = make_df(spark, "kind string", [("a",), (None,), (None,)])
    totals = rollup_totals(df, ["kind"], [count("*").alias("n")], {"kind": "ALL"})
    assert bag(totals) == Counter([("a", 0, 1), ("ALL", 0, 2), ("ALL", 1, 3)])


def test_empty_input_returns_grand_total_row(spark):
    measures = [count("*").alias("n"), F.sum("b").alias("total")]
    for aggregate_fn in (rollup_totals, cube_totals):
        assert collect_tuples(
            aggregate_fn(make_df(spark, "a int, b int", []), ["a", "b"], measures)
        ) == [(None, None, 3, 0, None)]


def test_distributed_ranks_match_window_ranks(spark, nothing_is_small):
    groups = spark.range(900).selectExpr(
        "id", "least(id % 5, 2) AS part", "if(id % 3 = 0, 40, id % 83) AS measure"
    )
    with setting(spark, "spark.sql.adaptive.coalescePartitions.enabled", "false"):
        for partition_columns in ([], ["part"]):
            expected = groups.withColumn(
                "rank",
                rank().over(
                    Window.partitionBy(*partition_columns).orderBy(desc("measure"))
                ),
            )
            assert bag(
                rank_groups(groups, "measure", "rank", partition_columns)
            ) == bag(expected)


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    top_rows = top_per_group(
        spark.range(100).withColumn("part", col("id") % 2), ["part"], [desc("id")], 2
    )
    assert sorted(collect_tuples(top_rows)) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert "row_number(), 2, Partial" in get_physical_plan(top_rows)


def test_courses_sort_by_category_and_price_with_nulls_as_largest(spark, tmp_path):
    expected = [
        (7, 1, None),
        (2, 1, 9),
        (5, 1, 9),
        (1, 1, 3),
        (6, 2, 5),
        (4, None, None),
        (3, None, 1),
    ]
    courses = [
        (key, "Knots", category, 1, price and Decimal(price))
        for key, category, price in sorted(expected)
    ]
    result = courses_by_price(spark, write_sources(tmp_path, {"course": courses}))
    assert (
        collect_tuples(result.select("course_id", "category_id", "price")) == expected
    )
