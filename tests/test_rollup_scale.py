from pyspark.sql.functions import count, count_distinct, expr

from studymart.operators import skew
from studymart.plans.schema import FACT
from studymart.reports.drilldown import calendar_rollup
from tests.support import ScanLog, bag
from tests.test_student_totals_scale import NUM_FACTS, make_skewed_facts


def test_rollup_counts_distinct_students_at_all_levels_with_one_shuffle(
    monkeypatch, spark, nothing_is_small
):
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 200, raising=False)
    fact_df = make_skewed_facts(spark)
    report = calendar_rollup({FACT.name: fact_df})
    scan_log = ScanLog(spark)
    actual = bag(report.select("year", "quarter", "month", "attempts", "students"))
    assert 0 < sum(scan_log.rows_shuffled()) < NUM_FACTS
    levels = map(
        expr,
        [
            "date_key div 10000",
            "(date_key div 100 % 100 + 2) div 3",
            "date_key div 100 % 100",
        ],
    )
    assert actual == bag(
        fact_df.rollup(*levels).agg(count("*"), count_distinct("student_key"))
    )
