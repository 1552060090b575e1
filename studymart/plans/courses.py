"""The SCD Type 2 course dimension, which tracks changes to title, category and price."""

from datetime import date, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, to_date, when

from studymart.operators.history import join_current_version, scd2_merge
from studymart.operators.joins import lookup_join, union_all
from studymart.operators.keys import fill_missing_keys
from studymart.operators.merge import any_differs, update_matching
from studymart.operators.screening import (
    ACCEPTED,
    Screening,
    conform_schema,
    build_constraint_rules,
    with_defaults,
)
from studymart.plans.options import DEFAULT_LOAD_OPTIONS, LoadOptions
from studymart.plans.quarantine import LoadCounts, write_with_quarantine
from studymart.plans.schema import DIM_COURSE
from studymart.session import run_in_parallel
from studymart.sources.platform import EXTRACT_DATE
from studymart.sources.scratch import ScratchScope
from studymart.sources.spec import Tables
from studymart.sources.store import Draft, Snapshot

# Effective date of a course's first version, so attempts that predate its first load still match it.
HISTORY_START = date(2000, 1, 1)
TRACKED_COLUMNS = ("title", "category", "price")
STAGED_COURSES = "staged_course"
# A repair can delete versions. This high-water mark prevents their surrogate keys from being reused.
LAST_RETIRED_KEY = "last_retired_course_key"

_UNVERSIONED_SPEC = DIM_COURSE.without("course_key", "version_no")
_ATTRIBUTES_SPEC = _UNVERSIONED_SPEC.without("effective_date", "end_date", "is_current")


def default_load_date(sources: Tables) -> date:
    """Return the extract date of the live tables or of the latest archived course extract, whichever is later."""
    latest_snapshot_date = (
        sources["course_snapshot"].agg(to_date(F.max("extracted_at"))).first()[0]
    )
    return max(EXTRACT_DATE, latest_snapshot_date or EXTRACT_DATE)


def archived_extracts(snapshots: DataFrame) -> DataFrame:
    """Deduplicate ``course_snapshot`` rows and derive ``load_date`` from the extraction time."""
    return snapshots.distinct().withColumn("load_date", to_date("extracted_at"))


def live_extract(courses: DataFrame, load_date: date) -> DataFrame:
    """Return the live ``course`` table as an extract, ordered after any archived extract from the same day."""
    return courses.withColumns(
        {"extracted_at": lit(None).cast("timestamp_ntz"), "load_date": lit(load_date)}
    )


def with_category(
    courses: DataFrame, categories: DataFrame, how: str = "inner"
) -> DataFrame:
    """Add each course's category name as ``category``."""
    category_names = categories.selectExpr(
        "category_id", "category_name AS category", "true AS _has_category"
    )
    return lookup_join(courses, category_names, ["category_id"], how)


def validate_courses(extracts: DataFrame, categories: DataFrame) -> Screening:
    """Skip courses with an unknown category and reject those that violate the dimension's constraints."""
    joined_df = with_category(extracts, categories, "left")
    return Screening(
        joined_df,
        skip={"no_category": "_has_category IS NULL"},
        reject=build_constraint_rules(_ATTRIBUTES_SPEC),
    )


def merge_versions(
    history: DataFrame, screening: Screening, null_safe: bool = False
) -> DataFrame:
    """Merge the accepted rows into the SCD2 history. New versions have no ``course_key`` yet.

    A category name changing to or from null counts as a change only if ``null_safe`` is set.
    """
    # Compare prices at the stored precision. Extra source decimals would otherwise create a version on every load.
    accepted_df = screening.accepted().withColumn(
        "price", col("price").cast(DIM_COURSE.column("price").type)
    )
    return scd2_merge(
        history,
        accepted_df,
        ["course_id"],
        TRACKED_COLUMNS,
        HISTORY_START,
        None if null_safe else "category",
    )


def store_versions(
    draft: Draft,
    screening: Screening,
    last_key: int,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> None:
    """Merge validated rows into the stored history, assigning new versions surrogate keys after ``last_key``."""
    versions = merge_versions(draft.or_empty(DIM_COURSE), screening, options.null_safe)
    key_order = ["course_id", "version_no"] if options.sorted_keys else []
    with ScratchScope():
        draft.replace(
            DIM_COURSE.name,
            fill_missing_keys(versions, "course_key", key_order, last_key + 1),
        )


def load_courses(
    draft: Draft,
    extracts: DataFrame,
    categories: DataFrame,
    options: LoadOptions = DEFAULT_LOAD_OPTIONS,
) -> LoadCounts:
    """Load one or more extracts. Raise ValueError if any predates a stored version's effective date."""
    check_unique = partial(
        validate_courses(extracts, categories).with_unique,
        ["course_id", "load_date", "extracted_at"],
    )
    checks = {
        "screening": check_unique,
        "last_key": partial(last_course_key, draft, extracts),
    }
    screening, last_key = run_in_parallel(draft.spark, checks).values()
    write_versions = partial(store_versions, draft, screening, last_key, options)
    return write_with_quarantine(draft, DIM_COURSE.name, screening, write_versions)


def last_course_key(warehouse: Snapshot, loads: DataFrame | None = None) -> int:
    """Return the highest key ever assigned. Raise ValueError if a ``load_date`` precedes a stored ``effective_date``."""
    if DIM_COURSE.name not in warehouse:
        return 0
    existing_df = warehouse[DIM_COURSE.name].selectExpr(
        "course_key", "effective_date", "date(NULL) AS load_date"
    )
    combined_df = (
        existing_df
        if loads is None
        else union_all([existing_df, loads.select("load_date")])
    )
    max_key, latest_start, load_date = combined_df.selectExpr(
        "max(course_key)", "max(effective_date)", "min(load_date)"
    ).first()
    if load_date and latest_start and load_date < latest_start:
        raise ValueError(
            f"cannot load courses as of {load_date}: a stored version starts on {latest_start}"
        )
    return max(max_key or 0, warehouse.marks.get(LAST_RETIRED_KEY, 0))


def expire_deleted_courses(draft: Draft, courses: DataFrame, load_date: date) -> None:
    """Expire the current version of each course deleted from the source, ending it the day before ``load_date``."""
    history = draft[DIM_COURSE.name]
    last_course_key(
        draft, draft.spark.range(1).select(lit(load_date).alias("load_date"))
    )
    deleted_keys = (
        history.filter("is_current")
        .join(courses, "course_id", "left_anti")
        .select("course_key")
    )
    expiry_values = {
        "end_date": lit(load_date - timedelta(days=1)),
        "is_current": lit(False),
    }
    draft.replace(
        DIM_COURSE.name, update_matching(history, deleted_keys, expiry_values)
    )


def preview_load(
    history: DataFrame, courses: DataFrame, categories: DataFrame
) -> DataFrame:
    """Dry-run a load of ``courses`` and return the resulting action for each course."""
    labelled_df = validate_courses(courses, categories).labelled()
    comparison_df = join_current_version(
        labelled_df, history, ["course_id"], "full_outer"
    ).withColumns(
        {f"old_{name}": col(f"current.{name}") for name in TRACKED_COLUMNS}
        | {f"new_{name}": col(name) for name in TRACKED_COLUMNS}
    )
    action = (
        when(col("status").isNull(), "gone")
        .when(col("status") != ACCEPTED, col("status"))
        .when(col("current").isNull(), "new")
        .when(any_differs(TRACKED_COLUMNS, null_safe=False), "changed")
        .otherwise("unchanged")
    )
    return comparison_df.select(
        "course_id",
        action.alias("action"),
        col("current.version_no").alias("current_version_no"),
        col("current.effective_date").alias("current_since"),
    )


def stage_extracts(draft: Draft, snapshots: DataFrame) -> LoadCounts:
    """Stage raw extracts in the dimension's schema, without versioning, and quarantine invalid rows."""
    extracts = with_defaults(
        snapshots.withColumn("effective_date", to_date("extracted_at")),
        _UNVERSIONED_SPEC,
    )
    screening = Screening(extracts, reject=build_constraint_rules(_UNVERSIONED_SPEC))
    staged_df = conform_schema(screening.accepted(), _UNVERSIONED_SPEC)
    return write_with_quarantine(
        draft,
        STAGED_COURSES,
        screening,
        partial(draft.replace, STAGED_COURSES, staged_df),
    )
