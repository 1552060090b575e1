from pyspark.sql.functions import spark_partition_id

from studymart.operators import skew
from studymart.plans.incremental import DAILY_SUMMARY, merge_summary_batch
from studymart.sources.store import Draft
from tests.support import bag


def test_daily_summary_merge_has_bounded_partition_size(monkeypatch, spark, store):
    sources = {
        "quiz": spark.range(100).selectExpr("id AS quiz_id", "id AS module_id"),
        "course_module": spark.range(100).selectExpr(
            "id AS module_id", "id AS course_id"
        ),
    }
    attempt_date_expr = "CAST(date_add(DATE '2024-01-01', int(id div 100)) AS timestamp_ntz) AS attempt_date"
    attempts_df = spark.range(3000).selectExpr(
        "id % 100 AS quiz_id", attempt_date_expr, "70 AS score"
    )
    max_partition_sizes = []
    original_replace_partitions = Draft.replace_partitions

    def spy_replace_partitions(draft, name, df, partition):
        max_partition_sizes.append(max(bag(df.select(spark_partition_id())).values()))
        original_replace_partitions(draft, name, df, partition)

    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200, raising=False)
    monkeypatch.setattr(Draft, "replace_partitions", spy_replace_partitions)
    for batch_no in (1, 2):
        merge_summary_batch(store, batch_no, attempts_df, sources)
    assert len(max_partition_sizes) == 2 and max(max_partition_sizes) < 300
    assert bag(store.read()[DAILY_SUMMARY].drop("course_id", "attempt_day")) == {
        (2, 2, 140, 70, 1, 2): 3000
    }
