from studymart.plans.facts import with_course_version
from studymart.sources.scratch import stage
from tests.support import ScanLog, collect_tuples, setting
from tests.test_warehouse import FACT


def test_long_course_titles_do_not_cause_fact_table_shuffle(spark):
    columns = "id AS course_key", "id + 1 AS course_id", "1 AS version_no"
    title_expr = "concat_ws('', transform(sequence(1, 8), part -> sha2(string(8 * id + part), 512))) AS title"
    warehouse = {
        "dim_course": stage(
            spark.range(1000, numPartitions=1).selectExpr(*columns, title_expr)
        ),
        FACT: stage(
            spark.range(20_000).selectExpr(
                "id AS attempt_key", "id % 1000 AS course_key"
            )
        ),
    }
    scan_log = ScanLog(spark)
    with setting(spark, "spark.sql.autoBroadcastJoinThreshold", "40k"):
        actual = collect_tuples(with_course_version(warehouse))
    assert sorted(actual) == [
        (key, key % 1000, key % 1000 + 1, 1) for key in range(20_000)
    ]
    assert max(scan_log.rows_shuffled(), default=0) < 1000
