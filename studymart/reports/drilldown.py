"""Drill-down reports on the fact table, with exact distinct student counts."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_distinct,
    date_add,
    desc,
    expr,
    grouping_id,
    lag,
    lead,
    least,
    struct,
    unix_date,
    when,
)

from studymart.functions.measures import (
    percent,
    precise_ratio,
    sum_or_zero,
    sum_columns,
)
from studymart.operators.joins import lookup_join, union_all
from studymart.operators.olap import (
    TOTAL_MASK,
    rank_groups,
    rollup_totals,
    top_per_group,
)
from studymart.reports.star import (
    ADDITIVE_MEASURES,
    avg_score,
    aggregate_facts,
    with_attributes,
)
from studymart.sources.scratch import stage
from studymart.sources.spec import Tables

TREND_DAYS = 7


def calendar_rollup(warehouse: Tables) -> DataFrame:
    """Roll up attempts, distinct students, pass rate and mean score by month, quarter, year and overall.

    Each student is counted only in their first active month of a period. This makes the distinct counts
    additive, so the rollup only needs one input row per month.
    """
    levels = ["year", "quarter", "month"]
    grain_columns = {
        "month": levels,
        "quarter": levels[:2],
        "year": levels[:1],
        "all": [],
    }
    student_window = Window.partitionBy("student_key").orderBy(*levels)

    def is_first_in_period(grain: str) -> Column:
        period = struct("student_key", *grain_columns[grain])
        return col("student_key").isNotNull() & ~period.eqNullSafe(
            lag(period).over(student_window)
        )

    first_flags = {
        f"new_in_{grain}": is_first_in_period(grain).cast("int")
        for grain in grain_columns
    }
    totals = aggregate_facts(warehouse, *levels, "student_key").withColumns(first_flags)
    monthly_totals = totals.groupBy(*levels).agg(
        *sum_columns(*ADDITIVE_MEASURES, *first_flags)
    )
    measures = [
        *(sum_or_zero(name).alias(name) for name in ("attempts", *first_flags)),
        *sum_columns("passed", "score_sum"),
    ]
    grain = expr(
        f"CASE {TOTAL_MASK} WHEN 0 THEN 'month' WHEN 1 THEN 'quarter' WHEN 3 THEN 'year' ELSE 'all' END"
    )
    return rollup_totals(monthly_totals, levels, measures).select(
        grain.alias("grain"),
        *levels,
        "attempts",
        coalesce(
            *(when(grain == name, col(f"new_in_{name}")) for name in grain_columns)
        ).alias("students"),
        percent("passed", "attempts").alias("pass_rate_pct"),
        avg_score(),
    )


def cohort_attempt_cube(warehouse: Tables) -> DataFrame:
    """Build a cube by signup cohort, category and attempt number. ``total_mask`` distinguishes totals from null values.

    Each student belongs to one cohort, so distinct student counts are additive across cohorts. Only the
    other two dimensions are expanded per student, which halves the number of shuffled rows.
    """
    totals = with_attributes(
        aggregate_facts(warehouse, "student_key", "course_key", "attempt_number"),
        warehouse,
        dim_course=["category"],
        dim_student=["signup_cohort"],
    )
    cohort = "signup_cohort"
    category = "category"
    attempt_number = "attempt_number"
    grouping_sets = [
        (cohort, category, attempt_number),
        (cohort, category),
        (cohort, attempt_number),
        (cohort,),
    ]
    by_cohort = totals.groupingSets(
        grouping_sets, cohort, category, attempt_number
    ).agg(
        grouping_id().alias("mask"),
        count_distinct("student_key").alias("students"),
        *sum_columns(*ADDITIVE_MEASURES),
    )
    cohort_rollup_expr = f"inline(array(struct(mask, {cohort}), struct(mask + 4 AS mask, NULL AS {cohort})))"
    cube_inputs = [
        by_cohort.selectExpr(
            cohort_rollup_expr, category, attempt_number, "students", *ADDITIVE_MEASURES
        ),
        totals.sparkSession.range(1, numPartitions=1).selectExpr(
            "7L AS mask", "0L AS attempts", "0L AS students"
        ),
    ]
    return (
        union_all(cube_inputs)
        .groupBy(
            col("mask").cast("int").alias(TOTAL_MASK), cohort, category, attempt_number
        )
        .agg(*sum_columns("attempts", "students", "passed", "score_sum"))
        .withColumn("avg_score", avg_score())
        .drop("score_sum")
    )


def instructor_rank_by_quarter(warehouse: Tables) -> DataFrame:
    """Rank instructors by mean score within each quarter and include their rank in the previous quarter."""
    group_keys = ["year", "quarter", "instructor_key"]
    mean = precise_ratio("score_sum", "attempts").alias("mean")
    mean_scores = aggregate_facts(warehouse, *group_keys).select(
        *group_keys, "attempts", avg_score(), mean
    )
    previous_quarter_window = (
        Window.partitionBy("instructor_key")
        .orderBy(expr("year * 4 + quarter"))
        .rangeBetween(-1, -1)
    )
    ranked = rank_groups(
        mean_scores, "mean", "score_rank", within=["year", "quarter"]
    ).drop("mean")
    return ranked.withColumn(
        "previous_rank", F.max("score_rank").over(previous_quarter_window)
    )


def top_courses_per_category(warehouse: Tables, places: int = 5) -> DataFrame:
    """Return the top courses per category by distinct student count, with their share of the category's attempts."""
    totals = aggregate_facts(warehouse, "student_key", "course_key")
    by_course = stage(
        with_attributes(totals, warehouse, dim_course=["category", "course_id"])
        .groupBy("category", "course_id")
        .agg(count_distinct("student_key").alias("students"), *sum_columns("attempts"))
    )
    by_category = by_course.groupBy(col("category").alias("of_category")).agg(
        F.sum("attempts").alias("all_attempts")
    )
    return (
        top_per_group(
            by_course,
            ["category"],
            [desc("students"), desc("attempts"), "course_id"],
            places,
        )
        .join(by_category, expr("category <=> of_category"))
        .select(
            "category",
            "place",
            "course_id",
            "students",
            "attempts",
            percent("attempts", "all_attempts").alias("share_of_category_pct"),
        )
    )


def daily_activity_trend(warehouse: Tables) -> DataFrame:
    """Return attempts and active students for every calendar day, with rolling seven-day and cumulative metrics.

    Each day a student is active emits a +1 delta, offset by a -1 seven days later or on their next active
    day, whichever comes first. The running sum of these deltas is the exact seven-day distinct student count.
    """
    next_active_day = lead("full_date").over(
        Window.partitionBy("student_key").orderBy("full_date")
    )
    deltas = (
        aggregate_facts(warehouse, "student_key", "full_date")
        .withColumn("leaves", least(date_add("full_date", TREND_DAYS), next_active_day))
        .selectExpr(
            "stack(2, full_date, attempts, passed, 1L, 1L, leaves, 0L, 0L, 0L, -1L)"
            " AS (full_date, attempts, passed, students, arrivals)"
        )
    )
    calendar = warehouse["dim_date"].selectExpr("full_date", "true AS in_calendar")
    measures = [
        sum_or_zero(name).alias(name)
        for name in ("attempts", "passed", "students", "arrivals")
    ]
    daily_totals = (
        union_all([deltas, calendar])
        .groupBy("full_date")
        .agg(*measures, F.max("in_calendar").alias("in_calendar"))
    )

    # These windows are unpartitioned, but the input has only one row per day.
    cumulative_window = Window.orderBy(unix_date("full_date"))
    rolling_window = cumulative_window.rangeBetween(1 - TREND_DAYS, 0)
    return (
        daily_totals.select(
            "full_date",
            "attempts",
            "students",
            F.sum("attempts").over(rolling_window).alias("attempts_7d"),
            F.sum("arrivals").over(cumulative_window).alias("students_7d"),
            percent(
                F.sum("passed").over(rolling_window),
                F.sum("attempts").over(rolling_window),
            ).alias("pass_rate_7d_pct"),
            F.sum("attempts").over(cumulative_window).alias("attempts_to_date"),
            "in_calendar",
        )
        .filter("in_calendar")
        .drop("in_calendar")
    )


def pass_rate_by_skill(
    warehouse: Tables, tags: DataFrame, skills: DataFrame
) -> DataFrame:
    """Return course, student and attempt counts and the pass rate for each skill.

    Tags are deduplicated, so each fact counts once per skill of its course.
    """
    totals = with_attributes(
        aggregate_facts(warehouse, "student_key", "course_key"),
        warehouse,
        dim_course=["course_id"],
    )
    totals = stage(totals.select("course_id", "student_key", "attempts", "passed"))
    tags = (
        tags.select("course_id", "skill_id")
        .distinct()
        .join(skills, "skill_id", "left_semi")
    )
    skill_totals = (
        totals.groupBy("course_id")
        .agg(*sum_columns("attempts", "passed"))
        .join(tags, "course_id")
        .groupBy("skill_id")
        .agg(count("*").alias("courses"), *sum_columns("attempts", "passed"))
    )
    student_count = count_distinct("student_key").alias("students")
    students_per_skill = (
        lookup_join(totals, tags, ["course_id"]).groupBy("skill_id").agg(student_count)
    )
    return (
        skills.join(
            skill_totals.join(students_per_skill, "skill_id"), "skill_id", "left"
        )
        .fillna(0, ["courses", "students", "attempts"])
        .withColumn("pass_rate_pct", percent("passed", "attempts"))
        .select(
            "skill_id", "skill_name", "courses", "students", "attempts", "pass_rate_pct"
        )
    )
