"""Resolve dimension keys for quiz attempts and load the fact table, in full or in batches.

Quiz-level attributes are resolved first by joining the smaller tables. Attempts are then checked
against the student dimension and joined on ``quiz_id``, with no global sort required.
"""

from contextlib import ExitStack
from functools import partial

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    expr,
    lead,
    lit,
    row_number,
    to_date,
    unix_date,
    when,
)

from studymart.functions.dates import date_key
from studymart.functions.measures import threshold_flag
from studymart.operators.history import is_empty_version
from studymart.operators.joins import (
    chain_join,
    flag_by_bitmap,
    flag_known_keys,
    lookup_join,
    star_join,
    union_all,
)
from studymart.operators.keys import (
    number_cached_rows,
    number_staged_rows,
    add_surrogate_keys,
)
from studymart.operators.screening import ACCEPTED, REJECTED, SKIPPED, Screening
from studymart.operators.skew import (
    Profile,
    is_small,
    choose_task_count_by_rows,
    choose_task_count,
)
from studymart.plans import receipts
from studymart.plans.options import DEFAULT_LOAD_OPTIONS, LoadOptions
from studymart.plans.quarantine import LoadCounts, quarantine, quarantine_name
from studymart.plans.receipts import AttemptBatch
from studymart.plans.schema import FACT
from studymart.session import get_large_table_codec, run_in_parallel
from studymart.sources.platform import QUIZ_ATTEMPT
from studymart.sources.scratch import ScratchScope, observe_metrics, stage
from studymart.sources.spec import Tables
from studymart.sources.store import Draft

SKIP_RULES = {
    "no_date": "_day IS NULL",
    "no_quiz": "_has_quiz IS NULL",
    "no_module": "_has_module IS NULL",
    "no_course": "_has_course IS NULL",
    "no_version": "(_day BETWEEN _valid_from AND coalesce(_valid_to, _day)) IS NOT TRUE",
}
REJECT_RULES = {
    "null_measure": "score IS NULL OR time_spent_seconds IS NULL OR attempt_number IS NULL OR max_score IS NULL",
    "student_not_loaded": "_student_loaded IS NULL",
    "quiz_not_loaded": "_quiz_loaded IS NULL",
    "instructor_not_loaded": "_instructor_loaded IS NULL",
}
SKIPPED_ATTEMPTS = f"skipped_{FACT.name}"
EXCLUDED_ATTEMPT_TABLES = (SKIPPED_ATTEMPTS, quarantine_name(FACT.name))

# A valid attempt passes every rule if all lookup rows for its quiz are valid and the first is already effective.
_VALID_ATTEMPT_CONDITION = """
    _student_loaded AND score IS NOT NULL AND time_spent_seconds IS NOT NULL AND attempt_number IS NOT NULL
"""
_VALID_LOOKUP_CONDITION = """
    _has_module AND _has_course AND _quiz_loaded AND _instructor_loaded AND max_score IS NOT NULL
    AND _valid_from IS NOT NULL AND (_valid_to IS NULL OR datediff(_until, _valid_to) <= 1)
"""

_LAST_KEY = "last_attempt_key"
_MEASURES = ("score", "max_score", "time_spent_seconds", "attempt_number")
_TIMESTAMP_COLUMNS = ("attempt_date", "recorded_at")
_STAGED_COLUMNS = (
    "student_id",
    "quiz_id",
    "instructor_id",
    "course_key",
    *_MEASURES,
    *_TIMESTAMP_COLUMNS,
    "_day",
)


def build_quiz_lookup(sources: Tables, dimensions: Tables) -> DataFrame:
    """Build and stage a lookup of fact attributes with one row per quiz and course version.

    Unmatched references are kept as nulls. A quiz's ``[_from, _until)`` ranges cover all dates without
    overlap, so any dated attempt at a known quiz matches exactly one row.
    """
    version_window = Window.partitionBy("course_id").orderBy("effective_date")
    versions = (
        dimensions["dim_course"]
        .filter(~is_empty_version())
        .select(
            "course_id",
            "course_key",
            col("effective_date").alias("_valid_from"),
            col("end_date").alias("_valid_to"),
            when(row_number().over(version_window) > 1, col("effective_date")).alias(
                "_from"
            ),
            lead("effective_date").over(version_window).alias("_until"),
        )
    )
    quizzes = sources["quiz"].selectExpr(
        "quiz_id", "module_id", "max_score", "true AS _has_quiz"
    )
    loaded_quizzes = dimensions["dim_quiz"].selectExpr(
        "quiz_key AS quiz_id", "true AS _quiz_loaded"
    )
    modules = sources["course_module"].selectExpr(
        "module_id", "course_id", "true AS _has_module"
    )
    courses = sources["course"].selectExpr(
        "course_id", "instructor_id", "true AS _has_course"
    )
    instructors = dimensions["dim_instructor"].selectExpr(
        "instructor_key AS instructor_id", "true AS _instructor_loaded"
    )

    joins = [
        (modules, "module_id"),
        (courses, "course_id"),
        (instructors, "instructor_id"),
    ]
    quiz_lookup = lookup_join(
        chain_join(quizzes, joins, "left"), versions, ["course_id"], "left"
    ).drop("module_id", "course_id")
    return stage(quiz_lookup.join(loaded_quizzes, "quiz_id", "left"))


def validate_attempts(
    attempts: DataFrame,
    routes: DataFrame,
    dim_student: DataFrame,
    profile: Profile | None = None,
    light: bool = False,
) -> Screening:
    """Validate attempts against the student dimension and the quiz lookup (``routes``), keeping one row each.

    With ``light``, the timestamps of known-valid attempts are set to null to reduce the shuffle size.
    """
    profile = AttemptBatch(attempts).profile if profile is None else profile
    df = _with_student(attempts, dim_student, profile)
    if light:
        df = _nullify_timestamps(_flag_known_valid(df, routes), col("_sure")).drop(
            "_sure"
        )
    return _validate_against_lookup(df, routes, profile, choose_task_count(attempts))


def with_exclusion_reason(
    attempts: DataFrame, routes: DataFrame, dim_student: DataFrame
) -> DataFrame:
    """Add each attempt's skip or reject ``reason``, or null if accepted. Known-valid attempts are not shuffled."""
    profile = AttemptBatch(attempts).profile
    flagged = _flag_known_valid(_with_student(attempts, dim_student, profile), routes)
    validated = _validate_against_lookup(
        flagged.filter("NOT _sure"), routes, profile, choose_task_count(attempts)
    ).labelled()
    return union_all([validated, flagged.filter("_sure")]).select(
        *attempts.columns, "reason"
    )


def _with_student(
    attempts: DataFrame, dim_student: DataFrame, profile: Profile
) -> DataFrame:
    students = dim_student.selectExpr("student_key AS student_id")
    return _with_attempt_day(
        flag_known_keys(
            attempts,
            students,
            "student_id",
            "_student_loaded",
            profile.hot("student_id"),
        )
    )


def _validate_against_lookup(
    attempts: DataFrame, routes: DataFrame, profile: Profile, num_tasks: int
) -> Screening:
    in_date_range = expr(
        "_day >= coalesce(_from, _day) AND (_until IS NULL OR _day < _until)"
    )
    joined = lookup_join(
        attempts,
        routes,
        ["quiz_id"],
        "left",
        in_date_range,
        profile.hot("quiz_id"),
        num_tasks,
    )
    return Screening(joined, skip=SKIP_RULES, reject=REJECT_RULES)


def _flag_known_valid(attempts: DataFrame, routes: DataFrame) -> DataFrame:
    """Add a ``_sure`` flag for attempts known to pass every rule for any course version, without shuffling them.

    False means unknown, not invalid. All rows are false if the lookup is small or its quiz IDs do not fit a bitmap.
    """
    if not is_small(routes):
        valid_quizzes = (
            routes.groupBy("quiz_id")
            .agg(expr(f"every(({_VALID_LOOKUP_CONDITION}) IS TRUE) AS sound"))
            .filter("sound")
        )
        if (
            flagged := flag_by_bitmap(attempts, valid_quizzes, "quiz_id", "_sound_quiz")
        ) is not None:
            latest_start = (
                routes.filter("_from IS NULL")
                .agg(F.max(unix_date("_valid_from")))
                .first()[0]
            )
            is_known_valid = (
                col("_sound_quiz")
                & expr(_VALID_ATTEMPT_CONDITION)
                & (unix_date("_day") >= lit(latest_start))
            )
            return flagged.withColumn("_sure", is_known_valid.eqNullSafe(True)).drop(
                "_sound_quiz"
            )
    return attempts.withColumn("_sure", lit(False))


def select_fact_columns(accepted: DataFrame) -> DataFrame:
    """Project accepted attempts onto the fact schema, excluding the surrogate key."""
    return accepted.select(
        col("student_id").alias("student_key"),
        "course_key",
        col("instructor_id").alias("instructor_key"),
        col("quiz_id").alias("quiz_key"),
        date_key("_day").alias("date_key"),
        *_MEASURES,
        threshold_flag("score").alias("pass_flag"),
    )


def get_pending_attempts(
    draft: Draft, source: DataFrame, options: LoadOptions = DEFAULT_LOAD_OPTIONS
) -> AttemptBatch:
    """Register and return the attempts to load: the whole source, or only those not yet loaded if incremental.

    Previously skipped and rejected attempts are retried, as their student, quiz or course may have been loaded since.
    """
    if not options.incremental:
        return receipts.start_full_load(draft, source)
    excluded = [
        draft[name].select(QUIZ_ATTEMPT.names)
        for name in EXCLUDED_ATTEMPT_TABLES
        if name in draft
    ]
    return AttemptBatch(
        union_all([receipts.register_source_attempts(draft, source), *excluded])
    )


def load_facts(
    draft: Draft,
    sources: Tables,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
    delivery: AttemptBatch | None = None,
) -> LoadCounts:
    """Load pending attempts against the draft's dimensions, and rebuild the skipped and rejected tables.

    A full load overwrites the fact table and restarts its keys at 1; an incremental load appends. Raise
    UnbalancedLoad if the fact, skipped and rejected row counts do not add up to the attempts received.
    """
    delivery = delivery or get_pending_attempts(draft, sources["quiz_attempt"], options)
    draft.forget(*EXCLUDED_ATTEMPT_TABLES)
    if not options.incremental:
        draft.forget(FACT.name, _LAST_KEY)
    existing_count = draft[FACT.name].count() if FACT.name in draft else 0
    with ScratchScope():
        steps = {
            "facts": lambda: append_facts(
                draft, delivery, build_quiz_lookup(sources, draft), options.sorted_keys
            ),
            "files": partial(
                receipts.note_source_files, draft, sources["quiz_attempt"]
            ),
        }
        counts = run_in_parallel(draft.spark, steps)["facts"]
    receipts.check_row_counts(draft, existing_count + delivery.profile.count)
    return counts


def append_facts(
    draft: Draft,
    delivery: AttemptBatch,
    routes: DataFrame,
    sorted_keys: bool = False,
    micro_batch: bool = False,
) -> LoadCounts:
    """Append attempts to the fact, skipped or rejected table, continuing the key sequence without reading stored facts.

    The join result is staged so that the joins run once. A ``micro_batch`` is cached instead, so a stream writes
    each row once. Raise UnbalancedLoad unless each attempt ends up in exactly one of the three tables.
    """
    last_key = draft.marks.get(_LAST_KEY, 0)
    with ScratchScope(), ExitStack() as cleanup:
        classified = _classify_attempts(draft, delivery, routes)
        if micro_batch:
            cleanup.callback(classified.persist().unpersist)
        else:
            classified = stage(
                classified, "status", codec=get_large_table_codec(draft.spark)
            )
        facts = select_fact_columns(classified.filter(col("status") == ACCEPTED))
        if sorted_keys:
            facts = add_surrogate_keys(
                facts, "attempt_key", ["date_key", *facts.columns], last_key + 1
            )
        else:
            facts = (number_cached_rows if micro_batch else number_staged_rows)(
                facts, "attempt_key", last_key + 1
            )
        facts, write_metrics = observe_metrics(facts, rows=count("*"))
        excluded = classified.filter(col("status") != ACCEPTED)
        skipped = excluded.filter(col("status") == SKIPPED).select(
            *QUIZ_ATTEMPT.names, "reason"
        )
        writes = {
            ACCEPTED: partial(draft.append, FACT.name, facts),
            SKIPPED: partial(draft.append, SKIPPED_ATTEMPTS, skipped),
            REJECTED: partial(quarantine, draft, FACT.name, excluded, append=True),
        }
        counts = run_in_parallel(draft.spark, writes)[REJECTED]
    if (
        stored_count := write_metrics.get["rows"] + counts.skipped + counts.rejected
    ) != delivery.profile.count:
        raise receipts.UnbalancedLoad(
            f"{delivery.profile.count} attempts would be stored as {stored_count} rows"
        )
    draft.marks[_LAST_KEY] = last_key + write_metrics.get["rows"]
    return counts


def _with_attempt_day(attempts: DataFrame) -> DataFrame:
    return attempts.withColumn("_day", to_date("attempt_date"))


def _nullify_timestamps(attempts: DataFrame, is_accepted: Column) -> DataFrame:
    """Null out the timestamps of accepted attempts. They are about half the row size, and facts need only the date."""
    return attempts.withColumns(
        {name: when(~is_accepted, col(name)) for name in _TIMESTAMP_COLUMNS}
    )


def _classify_attempts(
    draft: Draft, delivery: AttemptBatch, routes: DataFrame
) -> DataFrame:
    """Label each attempt with its ``status``, keeping only the columns the output tables need."""
    validation = validate_attempts(
        delivery.attempts, routes, draft["dim_student"], delivery.profile, light=True
    )
    return _nullify_timestamps(validation.labelled(), col("status") == ACCEPTED).select(
        *_STAGED_COLUMNS, "reason", "status"
    )


def with_course_version(warehouse: Tables) -> DataFrame:
    """Return the fact table with ``course_id`` and ``version_no`` joined from the course dimension."""
    fact = warehouse[FACT.name]
    versions = warehouse["dim_course"].select("course_key", "course_id", "version_no")
    if not is_small(versions):
        # Without the dimension's text columns, this projection may be small enough to broadcast.
        versions = stage(versions, codec=get_large_table_codec(fact.sparkSession))
    return star_join(fact, [(versions, "course_key")], choose_task_count_by_rows(fact))
