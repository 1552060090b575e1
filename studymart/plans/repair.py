"""Backfill late-arriving course snapshots into the stored SCD Type 2 history."""

from collections import ChainMap
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, lit, struct, to_date, when

from studymart.functions.dates import date_from_key
from studymart.functions.measures import sum_or_zero
from studymart.operators.history import is_valid_on
from studymart.operators.joins import (
    flag_known_keys,
    lookup_join,
    sparse_lookup_join,
    union_all,
)
from studymart.operators.keys import fill_missing_keys
from studymart.operators.screening import REJECTED
from studymart.plans import courses
from studymart.plans.derived import derive_course_versions
from studymart.plans.etl import require_constraints
from studymart.plans.facts import SKIPPED_ATTEMPTS, append_facts, build_quiz_lookup
from studymart.plans.quarantine import quarantine_name
from studymart.plans.receipts import AttemptBatch
from studymart.plans.schema import DIM_COURSE, FACT
from studymart.sources.scratch import ScratchScope, stage
from studymart.sources.spec import Tables
from studymart.sources.store import Draft, TableStore

_VERSION_COLUMNS = DIM_COURSE.without("course_key").names


def insert_late_extract(
    store: TableStore, sources: Tables, late_rows: DataFrame, load_date: date
) -> bool:
    """Backfill late-arriving ``course_snapshot`` rows and return whether the warehouse changed.

    The history of each course in ``late_rows`` is rebuilt from the late extract, the archive in
    ``sources`` and the live table as loaded on ``load_date``. The archive must contain the extracts of
    all earlier loads. Unchanged versions keep their surrogate keys. Existing facts also keep their keys
    and are remapped to the version valid on the attempt date. Attempts previously skipped because of a
    missing course version are retried.
    """
    base = store.read()
    with ScratchScope():
        affected_ids = stage(late_rows.select("course_id").distinct())

        def filter_affected(df: DataFrame) -> DataFrame:
            return lookup_join(df, affected_ids, ["course_id"], "left_semi")

        archive = filter_affected(sources["course_snapshot"]).unionByName(late_rows)
        extracts = ChainMap(
            {"course_snapshot": archive, "course": filter_affected(sources["course"])},
            sources,
        )
        rebuilt = derive_course_versions(extracts, load_date).withColumn(
            "is_wanted", lit(True)
        )
        merged = union_all([filter_affected(base[DIM_COURSE.name]), rebuilt]).groupBy(
            _VERSION_COLUMNS
        )
        merged = merged.agg(
            F.max("course_key").alias("course_key"),
            F.max("is_wanted").alias("is_wanted"),
        )
        changes = stage(
            merged.filter("course_key IS NULL OR is_wanted IS NULL").select(
                DIM_COURSE.names
            )
        )

        quarantined = base[quarantine_name(DIM_COURSE.name)]
        validated = courses.validate_courses(
            courses.archived_extracts(late_rows), sources["category"]
        ).labelled()
        rejected = stage(
            validated.filter(col("status") == REJECTED)
            .select(quarantined.columns)
            .subtract(quarantined)
        )
        has_version_changes = not changes.isEmpty()
        if not has_version_changes and rejected.isEmpty():
            return False
        with Draft(base) as draft:
            draft.append(quarantine_name(DIM_COURSE.name), rejected)
            if has_version_changes:
                _replace_versions(draft, changes)
                _retry_missing_version_attempts(draft, sources)
                require_constraints(draft, [DIM_COURSE, FACT])
    return True


def restated_facts(before: Tables, after: Tables) -> DataFrame:
    """Count the facts per course version, and those a backfill added or whose tracked course attributes it changed."""
    old = before[DIM_COURSE.name].select(
        col("course_key").alias("old_key"),
        struct(*courses.TRACKED_COLUMNS).alias("old"),
    )
    diff = lookup_join(
        stage(
            _diff_fact_course_keys(before, after)
            .groupBy("course_key", "old_key")
            .count()
        ),
        old,
        ["old_key"],
        "left",
    )
    restated_count = when(
        ~struct(*courses.TRACKED_COLUMNS).eqNullSafe(col("old")), col("count")
    )
    versions = (
        after[DIM_COURSE.name]
        .join(diff, "course_key", "left")
        .groupBy(DIM_COURSE.names)
    )
    counts = sum_or_zero("count").alias("facts"), sum_or_zero(restated_count).alias(
        "facts_restated"
    )
    return versions.agg(*counts).drop("course_key")


def _diff_fact_course_keys(before: Tables, after: Tables) -> DataFrame:
    """Return each fact's ``course_key`` after a backfill and its ``old_key``, which is null for new facts.

    Facts are only remapped within courses that had a version removed, so only those facts are joined.
    All others are either unchanged or new, with an ``attempt_key`` above the previous maximum.
    """
    old, new = (
        tables[DIM_COURSE.name].select("course_key", "course_id")
        for tables in (before, after)
    )
    affected_ids = old.join(new, "course_key", "left_anti").select("course_id")
    affected_keys = stage(
        old.union(new)
        .join(affected_ids, "course_id", "left_semi")
        .select("course_key")
        .distinct()
    )
    old_facts, new_facts = (
        flag_known_keys(tables[FACT.name], affected_keys, "course_key", "_movable")
        for tables in (before, after)
    )
    old_facts = old_facts.filter("_movable").selectExpr(
        "attempt_key", "course_key AS old_key"
    )
    key_pairs = (
        new_facts.filter("_movable")
        .join(old_facts, "attempt_key", "left")
        .select("course_key", "old_key")
    )
    previous_max_key = before[FACT.name].agg(F.max("attempt_key")).first()[0] or 0
    unchanged_key = when(col("attempt_key") <= previous_max_key, col("course_key"))
    return key_pairs.union(
        new_facts.filter("_movable IS NULL").select("course_key", unchanged_key)
    )


def _replace_versions(draft: Draft, changes: DataFrame) -> None:
    """Delete the versions in ``changes`` that have a surrogate key, insert the rest, and remap attempts' course keys."""
    deletes = changes.dropna(subset="course_key")
    inserts = changes.filter("course_key IS NULL")
    draft.marks[courses.LAST_RETIRED_KEY] = last_key = courses.last_course_key(draft)
    history = (
        draft[DIM_COURSE.name]
        .join(deletes, "course_key", "left_anti")
        .unionByName(inserts)
    )
    draft.replace(
        DIM_COURSE.name, fill_missing_keys(history, "course_key", start=last_key + 1)
    )

    candidate_versions = draft[DIM_COURSE.name].selectExpr(
        "course_id", "course_key AS new_key", "effective_date", "end_date"
    )
    key_mapping = stage(
        deletes.select("course_key", "course_id")
        .join(candidate_versions, "course_id")
        .drop("course_id")
    )

    def remap_course_keys(table_name: str, attempt_date: Column) -> None:
        remapped = sparse_lookup_join(
            draft[table_name],
            key_mapping,
            "course_key",
            where=is_valid_on(attempt_date),
        )
        remapped = remapped.withColumn("course_key", coalesce("new_key", "course_key"))
        draft.replace(table_name, remapped.select(draft[table_name].columns))

    remap_course_keys(FACT.name, date_from_key("date_key"))
    remap_course_keys(quarantine_name(FACT.name), to_date("attempt_date"))


def _retry_missing_version_attempts(draft: Draft, sources: Tables) -> None:
    skipped = draft[SKIPPED_ATTEMPTS]
    is_missing_version = col("reason") == "no_version"
    draft.replace(SKIPPED_ATTEMPTS, skipped.filter(~is_missing_version))
    append_facts(
        draft,
        AttemptBatch(skipped.filter(is_missing_version).drop("reason")),
        build_quiz_lookup(sources, draft),
    )
