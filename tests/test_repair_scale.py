"""A repair shuffles only the fact rows of changed courses."""

from pyspark.sql.functions import expr

from studymart.operators import joins
from studymart.plans.repair import restated_facts
from studymart.sources.scratch import stage
from tests.support import ScanLog, bag, make_df, collect_tuples, setting
from tests.test_warehouse import FACT


def test_facts_of_unchanged_courses_are_counted_without_row_level_comparison(spark):
    def make_warehouse(num_facts: int, course_key_expr: str, price_expr: str) -> dict:
        versions = spark.range(100, numPartitions=1).selectExpr("id AS course_id")
        versions = versions.selectExpr(
            "*",
            f"{course_key_expr} AS course_key",
            f"{price_expr} AS price",
            "1 AS version_no",
        )
        constant_cols = {
            "title": "'SQL'",
            "category": "'Data'",
            "effective_date": "DATE '2000-01-01'",
        }
        constant_cols |= {"end_date": "date(NULL)", "is_current": "true"}
        fact_df = spark.range(num_facts, numPartitions=1).selectExpr(
            "id + 1 AS attempt_key", "id % 100 AS course_id"
        )
        return {
            "dim_course": stage(
                versions.withColumns(
                    {name: expr(value) for name, value in constant_cols.items()}
                )
            ),
            FACT: stage(
                fact_df.selectExpr("attempt_key", f"{course_key_expr} AS course_key")
            ),
        }

    before = make_warehouse(10_000, "course_id", "10")
    after = make_warehouse(
        10_100, "if(course_id = 7, 100, course_id)", "if(course_id = 7, 20, 10)"
    )
    scan_log = ScanLog(spark)
    actual = collect_tuples(
        restated_facts(before, after).select("course_id", "facts", "facts_restated")
    )
    assert sorted(actual) == [
        (course_id, 101, 101 if course_id == 7 else 1) for course_id in range(100)
    ]
    assert max(scan_log.rows_shuffled()) < 1000


def test_sparse_lookup_join_shuffles_only_matching_rows(spark):
    df = stage(
        spark.range(50_000)
        .toDF("key")
        .union(make_df(spark, "key bigint", [(None,), (0,)]))
    )
    lookup_df = stage(
        spark.range(1000).selectExpr(
            "id % 500 AS key", "id AS place", "sha2(string(id), 512) AS text"
        )
    )
    condition = expr("place > 100")
    scan_log = ScanLog(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "40k"):
        actual = bag(joins.sparse_lookup_join(df, lookup_df, "key", condition))
    assert max(scan_log.rows_shuffled()) <= 2000
    assert actual == bag(joins.lookup_join(df, lookup_df, ["key"], "left", condition))
