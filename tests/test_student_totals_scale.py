from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, spark_partition_id

from studymart.operators import skew
from studymart.plans.schema import FACT
from studymart.reports.star import aggregate_facts
from tests.support import bag

NUM_FACTS = 6000


def make_skewed_facts(spark: SparkSession) -> DataFrame:
    return spark.range(NUM_FACTS).selectExpr(
        "if(id % 3 = 0, 0, id % 997) AS student_key",
        "int((2023 + id % 2) * 10000 + (1 + id % 11) * 100 + 5) AS date_key",
        "int(id % 100) AS score",
        "int(id % 100 >= 60) AS pass_flag",
    )


def test_student_totals_have_bounded_partition_size(
    monkeypatch, spark, nothing_is_small
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200, raising=False)
    fact_df = make_skewed_facts(spark)
    totals_df = aggregate_facts({FACT.name: fact_df}, "student_key", "date_key")
    assert max(bag(totals_df.select(spark_partition_id())).values()) < 400
    expected_df = fact_df.groupBy("student_key", "date_key").agg(
        count("*"), F.sum("pass_flag"), F.sum("score")
    )
    assert bag(totals_df) == bag(expected_df)
