"""Student engagement metrics: retention, streaks and course progress."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    datediff,
    expr,
    first,
    lag,
    min_by,
    row_number,
    struct,
    to_date,
    when,
)

from studymart.functions.dates import month_label, month_start
from studymart.functions.measures import is_passing, percent
from studymart.operators.filters import select_non_null
from studymart.operators.joins import lookup_join
from studymart.operators.skew import HotKeys
from studymart.plans.links import quiz_courses
from studymart.sources.spec import Tables


def compute_cohort_retention(students: DataFrame, attempts: DataFrame) -> DataFrame:
    """Compute the percentage of each signup cohort that attempts a quiz in its signup month and each later month."""
    cohorts = select_non_null(students, "student_id", "signup_date").withColumn(
        "cohort", month_start("signup_date")
    )
    cohort_sizes = cohorts.groupBy("cohort").agg(count("*").alias("cohort_size"))
    active_months = (
        select_non_null(attempts, "student_id", "attempt_date")
        .select("student_id", month_start("attempt_date").alias("month"))
        .distinct()
    )
    return (
        active_months.join(cohorts, "student_id")
        .filter("month >= cohort")
        .groupBy("cohort", "month")
        .agg(count("*").alias("active_students"))
        .join(cohort_sizes, "cohort")
        .select(
            month_label("cohort").alias("signup_cohort"),
            expr(
                "12 * (year(month) - year(cohort)) + month(month) - month(cohort) AS month_offset"
            ),
            "cohort_size",
            "active_students",
            percent("active_students", "cohort_size").alias("retention_pct"),
        )
    )


def compute_study_streaks(attempts: DataFrame) -> DataFrame:
    """Compute each student's daily study streaks and longest break. Days are deduplicated before windowing."""
    active_days = select_non_null(
        attempts.withColumn("day", to_date("attempt_date")), "student_id", "day"
    ).distinct()
    student_window = Window.partitionBy("student_id").orderBy("day")
    is_streak_start = expr("idle_days IS NULL OR idle_days > 0")
    streak_length = datediff("day", "streak_start") + 1
    return (
        active_days.withColumn(
            "idle_days", datediff("day", lag("day").over(student_window)) - 1
        )
        .withColumn(
            "streak_start",
            F.max(when(is_streak_start, col("day"))).over(student_window),
        )
        .groupBy("student_id")
        .agg(
            count("*").alias("active_days"),
            count_if(is_streak_start).alias("streaks"),
            F.max(streak_length).cast("bigint").alias("longest_streak"),
            min_by("streak_start", struct(-streak_length, "streak_start")).alias(
                "longest_start"
            ),
            expr("CAST(max(nullif(idle_days, 0)) AS bigint) AS longest_break"),
        )
    )


def compute_module_dropoff(sources: Tables) -> DataFrame:
    """Count the students who reach each funnel stage of a course, and those among them who skipped no earlier stage.

    A stage is a module position that contains a quiz. A student has no gaps up to the n-th
    stage if and only if it is also the n-th stage they reached, in module order.
    """
    modules = (
        sources["course_module"].withColumnRenamed("sequence", "module_number").dropna()
    )
    quizzes = lookup_join(
        sources["quiz"].select("quiz_id", "module_id"), modules, ["module_id"]
    ).drop("module_id")
    stage_keys = ["course_id", "module_number"]
    course_window = Window.partitionBy("course_id").orderBy("module_number")
    student_course_window = Window.partitionBy("course_id", "student_id").orderBy(
        "module_number"
    )
    stages = (
        quizzes.select(stage_keys)
        .distinct()
        .withColumn("stage_no", row_number().over(course_window))
    )
    stage_counts = (
        lookup_join(
            select_non_null(sources["quiz_attempt"], "student_id", "quiz_id"),
            quizzes,
            ["quiz_id"],
        )
        .select(*stage_keys, "student_id")
        .distinct()
        .withColumn("reached_as", row_number().over(student_course_window))
        .groupBy(*stage_keys, "reached_as")
        .count()
    )
    return (
        stages.join(stage_counts, stage_keys, "left")
        .groupBy(stage_keys)
        .agg(
            expr("coalesce(sum(count), 0) AS students"),
            expr("sum(if(reached_as = stage_no, count, 0)) AS students_unbroken"),
        )
        .withColumn(
            "pct_of_first",
            percent("students_unbroken", first("students").over(course_window)),
        )
    )


def compute_course_progress(sources: Tables) -> DataFrame:
    """Compute the quizzes attempted and passed, status and completion time per enrolled student and course."""
    enrollments = sources["enrollment"]
    attempts = sources["quiz_attempt"]
    quizzes = quiz_courses(sources)
    enrollment_keys = ["student_id", "course_id"]
    quiz_outcomes = (
        select_non_null(
            attempts, "student_id", "quiz_id", "attempt_date", also=("score",)
        )
        .groupBy("student_id", "quiz_id")
        .agg(F.min(when(is_passing(), col("attempt_date"))).alias("passed_at"))
    )
    course_activity = (
        lookup_join(
            quiz_outcomes, quizzes, ["quiz_id"], hot=HotKeys(attempts, ["quiz_id"])
        )
        .groupBy(enrollment_keys)
        .agg(
            count("*").alias("quizzes_tried"),
            count("passed_at").alias("quizzes_passed"),
            F.max("passed_at").alias("last_pass"),
        )
    )
    first_enrollments = (
        enrollments.dropna(subset=enrollment_keys)
        .groupBy(enrollment_keys)
        .agg(F.min("enroll_date").alias("enrolled_on"))
    )
    quiz_totals = quizzes.groupBy("course_id").agg(count("*").alias("quizzes_total"))
    count_cols = ["quizzes_total", "quizzes_tried", "quizzes_passed"]
    all_passed = col("quizzes_passed") == col("quizzes_total")
    status = (
        when(col("quizzes_tried") == 0, "not_started")
        .when(all_passed, "completed")
        .otherwise("in_progress")
    )
    progress = first_enrollments.join(course_activity, enrollment_keys, "left")
    return (
        lookup_join(
            progress,
            quiz_totals,
            ["course_id"],
            "left",
            hot=HotKeys(enrollments, ["course_id"]),
        )
        .fillna(0, count_cols)
        .withColumns(
            {"status": status, "completed_at": when(all_passed, col("last_pass"))}
        )
        .select(*enrollment_keys, "enrolled_on", *count_cols, "status", "completed_at")
    )
