import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lag

from studymart.operators.ordered import RunningSumSpec, with_running_sums, with_lag
from studymart.operators.skew import HotKeys
from tests.support import bag


@pytest.fixture(params=["hot groups", "even groups"])
def rows(spark, request):
    key_expr = (
        "if(id % 4 < 3, id % 2, id % 97)"
        if request.param == "hot groups"
        else "id % 97"
    )
    columns = [
        f"{key_expr} AS key",
        "id * 7919 % 2003 AS at",
        "id % 5 AS kind",
        "id % 11 - 3 AS amount",
    ]
    df = spark.range(2000).selectExpr(*columns, "nullif(id % 3, 0) AS label")
    assert bool(HotKeys(df, ["key"])) == (request.param == "hot groups")
    return df


def test_running_sums_match_native_window(rows):
    specs = [
        RunningSumSpec({"total": col("amount")}),
        RunningSumSpec({"of_kind": col("amount")}, within=["kind"]),
    ]
    expected = rows.select(
        "*",
        F.sum("amount").over(Window.partitionBy("key").orderBy("at")),
        F.sum("amount").over(Window.partitionBy("key", "kind").orderBy("at")),
    )
    assert bag(
        with_running_sums(rows, ["key"], ["at"], specs, HotKeys(rows, ["key"]))
    ) == bag(expected)


def test_lag_matches_native_window(rows):
    expected = rows.withColumn(
        "before", lag("label").over(Window.partitionBy("key").orderBy("at"))
    )
    assert bag(
        with_lag(rows, ["key"], ["at"], "label", "before", HotKeys(rows, ["key"]))
    ) == bag(expected)
