"""Self-contained load jobs. Each reads a source directory and runs in a new scratch warehouse.

To load a persistent warehouse, call the same steps with your own ``TableStore``, or use the command line.
"""

from collections import ChainMap
from collections.abc import Callable
from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit, to_date

from studymart.operators.joins import union_all
from studymart.plans import (
    courses,
    derived,
    dimensions,
    erasure,
    etl,
    facts,
    incremental,
    repair,
    sandbox,
)
from studymart.plans.options import LoadOptions
from studymart.plans.schema import DIM_COURSE, DIM_DATE, FACT, WAREHOUSE_TABLES
from studymart.sources.platform import (
    EXTRACT_DATE,
    PRIOR_LOAD_DATE,
    Sources,
    read_before_day_condition,
    as_of_prior_load,
)
from studymart.sources.scratch import ScratchScope, create_scratch_store, stage, tidy
from studymart.sources.spec import Tables, TableSpec
from studymart.sources.store import TableStore


@tidy
def run_full_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a full load on the previously loaded warehouse, and return a load summary per table."""
    return sandbox.full_load(Sources(spark, source_dir)).summary()


@tidy
def run_incremental_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Seed a warehouse with the prior load's facts, run an incremental load, and return a summary per table."""
    sources = Sources(spark, source_dir)
    store = sandbox.backfilled(sources)
    with store.draft() as draft:
        prior_attempts = sources["quiz_attempt"].filter(
            read_before_day_condition(PRIOR_LOAD_DATE)
        )
        facts.load_facts(draft, ChainMap({"quiz_attempt": prior_attempts}, sources))
    return etl.run_etl(
        sources,
        store,
        courses.default_load_date(sources),
        LoadOptions(incremental=True),
    ).summary()


@tidy
def run_first_etl(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run an initial load from the current source tables only, and report each table's row count and date range."""
    warehouse = etl.run_etl(
        Sources(spark, source_dir), create_scratch_store(spark), EXTRACT_DATE
    ).after
    date_templates = {
        DIM_COURSE.name: "{}(effective_date)",
        DIM_DATE.name: "{}(full_date)",
        FACT.name: "to_date(CAST({}(date_key) AS string), 'yyyyMMdd')",
    }

    def build_coverage_exprs(spec: TableSpec) -> list[str]:
        template = date_templates.get(spec.name, "CAST(NULL AS date)")
        return [
            "count(*) AS row_count",
            f"{template.format('min')} AS first_day",
            f"{template.format('max')} AS last_day",
        ]

    return _aggregate_per_table(warehouse, build_coverage_exprs)


@tidy
def run_full_etl_strict(spark: SparkSession, source_dir: str) -> DataFrame:
    """Run a strict, all-or-nothing load, and report each table's violation count and visible row count."""
    sources = Sources(spark, source_dir)
    store = sandbox.backfilled(sources)
    load_date = courses.default_load_date(sources)
    try:
        counts, published = (
            etl.run_etl(sources, store, load_date, LoadOptions(strict=True)).counts,
            True,
        )
    except etl.LoadRefused as error:
        counts, published = error.counts, False

    def build_outcome_exprs(spec: TableSpec) -> list[str]:
        return [
            f"{counts[spec.name].rejected}L AS violations",
            f"{published} AS published",
            "count(*) AS visible_rows",
        ]

    return _aggregate_per_table(store.read(), build_outcome_exprs)


@tidy
def run_full_etl_restart(spark: SparkSession, source_dir: str) -> DataFrame:
    """Simulate failure recovery: interrupt a load before the fact table, rerun it to completion, then run it again.

    Report the visible row and distinct key counts after each phase. Phases share only the warehouse location.
    """
    sources = Sources(spark, source_dir)
    location = sandbox.backfilled(sources).root.path
    load_date = courses.default_load_date(sources)

    def summarize_phase(phase: str) -> DataFrame:
        table_counts = _aggregate_per_table(
            TableStore(spark, location).read(),
            lambda spec: [
                "count(*) AS visible_rows",
                f"count(DISTINCT {spec.key[0]}) AS distinct_keys",
            ],
        )
        return table_counts.select(lit(phase).alias("phase"), "*")

    def interrupt_before_fact_load(step: str) -> None:
        if step == etl.DIMENSIONS_WRITTEN:
            raise InterruptedError(step)

    with suppress(InterruptedError):
        etl.run_etl(
            sources,
            TableStore(spark, location),
            load_date,
            progress=interrupt_before_fact_load,
        )
    summaries = [summarize_phase("stopped")]
    for phase in ("resumed", "repeated"):
        etl.run_etl(sources, TableStore(spark, location), load_date)
        summaries.append(summarize_phase(phase))
    return union_all(summaries)


@tidy
def load_dim_student(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the prior student extract, upsert the current one, and return the stored dimension with signup cohorts."""
    return _load_twice(dimensions.STUDENTS, Sources(spark, source_dir))


@tidy
def load_dim_instructor(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the prior instructor extract, upsert the current one, and return the stored dimension."""
    return _load_twice(dimensions.INSTRUCTORS, Sources(spark, source_dir))


@tidy
def load_dim_quiz(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the prior quiz extract, upsert the current one, and return the stored dimension with module positions."""
    return _load_twice(dimensions.QUIZZES, Sources(spark, source_dir))


@tidy
def load_dim_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the date dimension for the prior load's attempts, extend it to cover all attempts, and return it."""
    attempts = Sources(spark, source_dir)["quiz_attempt"]
    store = create_scratch_store(spark)
    for extract in (
        attempts.filter(read_before_day_condition(PRIOR_LOAD_DATE)),
        attempts,
    ):
        with store.draft() as draft:
            dimensions.load_calendar(draft, extract)
    return store.read()[DIM_DATE.name]


@tidy
def load_dim_course_scd2(spark: SparkSession, source_dir: str) -> DataFrame:
    """Replay the archived course extracts, merge the current one, and return the stored SCD2 history."""
    sources = Sources(spark, source_dir)
    return _create_store_with_history(
        sources, courses.default_load_date(sources)
    ).read()[DIM_COURSE.name]


@tidy
def load_fact_quiz_attempt(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild the fact table, and return it with each attempt's resolved course version."""
    return facts.with_course_version(
        sandbox.with_facts(Sources(spark, source_dir)).read()
    )


@tidy
def conform_schema(spark: SparkSession, source_dir: str) -> DataFrame:
    """Conform the raw course extracts to the warehouse schema, and return the valid staged rows."""
    store = create_scratch_store(spark)
    with store.draft() as draft:
        courses.stage_extracts(draft, Sources(spark, source_dir)["course_snapshot"])
    return store.read()[courses.STAGED_COURSES]


@tidy
def course_load_preview(spark: SparkSession, source_dir: str) -> DataFrame:
    """Dry-run the current course load, and report how each course would change."""
    sources = Sources(spark, source_dir)
    return courses.preview_load(
        derived.derive_archived_versions(sources),
        sources["course"],
        sources["category"],
    )


@tidy
def close_withdrawn_courses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Expire the stored versions of courses deleted from the source, and return the history."""
    sources = Sources(spark, source_dir)
    load_date = courses.default_load_date(sources)
    store = _create_store_with_history(sources, load_date)
    with store.draft() as draft:
        courses.expire_deleted_courses(draft, sources["course"], load_date)
    return store.read()[DIM_COURSE.name]


@tidy
def append_new_facts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the fact table in batches by arrival time, replay the last batch, and report what each batch added."""
    sources = Sources(spark, source_dir)
    store = sandbox.with_dimensions(sources)
    quiz_lookup = facts.build_quiz_lookup(sources, store.read())
    for batch_no, attempts in _build_attempt_batches(sources["quiz_attempt"]):
        incremental.append_fact_batch(store, batch_no, attempts, quiz_lookup)
    return incremental.summarize_fact_batches(store.read())


@tidy
def merge_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build the daily course summary in batches by arrival time, replay the last batch, and return the summary."""
    sources = Sources(spark, source_dir)
    store = create_scratch_store(spark)
    for batch_no, attempts in _build_attempt_batches(sources["quiz_attempt"]):
        incremental.merge_summary_batch(store, batch_no, attempts, sources)
    return store.read()[incremental.DAILY_SUMMARY]


@tidy
def backfill_course_history(
    spark: SparkSession, source_dir: str, delayed: date = date(2024, 10, 1)
) -> DataFrame:
    """Load without the course extract dated ``delayed``, backfill it, and report the restated facts per version."""
    sources = Sources(spark, source_dir)
    archive = sources["course_snapshot"]
    is_delayed = to_date("extracted_at") == lit(delayed)
    on_time_sources = ChainMap(
        {"course_snapshot": archive.filter(~is_delayed)}, sources
    )
    store = create_scratch_store(spark)
    load_date = courses.default_load_date(sources)
    etl.backfill(on_time_sources, store)
    before = etl.run_etl(on_time_sources, store, load_date).after
    repair.insert_late_extract(
        store, on_time_sources, archive.filter(is_delayed), load_date
    )
    return repair.restated_facts(before, store.read())


@tidy
def erase_students(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the warehouse, erase students deleted from the source, and report the rows removed from each table."""
    sources = Sources(spark, source_dir)
    target = create_scratch_store(spark)
    # Exiting the scope deletes the original warehouse, including all its earlier versions.
    with ScratchScope() as scope:
        before = sandbox.full_load(sources).after
        after = erasure.erase_students(before, sources["student"], target)
        return scope.keep(stage(erasure.erasure_summary(before, after)))


def _build_attempt_batches(attempts: DataFrame) -> list[tuple[int, DataFrame]]:
    """Split attempts into two batches at the prior load date, repeating the second to simulate a replay."""
    before_prior_load = read_before_day_condition(PRIOR_LOAD_DATE)
    new_attempts = attempts.filter(~before_prior_load)
    return [
        (1, attempts.filter(before_prior_load)),
        (2, new_attempts),
        (2, new_attempts),
    ]


def _load_twice(dimension: dimensions.Type1Dimension, sources: Sources) -> DataFrame:
    store = create_scratch_store(sources.spark)
    for extract in (as_of_prior_load(sources), sources):
        with store.draft() as draft:
            dimension.load(draft, extract)
    return store.read()[dimension.spec.name]


def _create_store_with_history(sources: Sources, load_date: date) -> TableStore:
    store = create_scratch_store(sources.spark)
    archived = courses.archived_extracts(sources["course_snapshot"])
    for extracts in (archived, courses.live_extract(sources["course"], load_date)):
        with store.draft() as draft:
            courses.load_courses(draft, extracts, sources["category"])
    return store


def _aggregate_per_table(
    warehouse: Tables, build_exprs: Callable[[TableSpec], list[str]]
) -> DataFrame:
    """Return one row of SQL aggregates for each warehouse table."""
    return union_all(
        warehouse[spec.name].selectExpr(
            f"'{spec.name}' AS table_name", *build_exprs(spec)
        )
        for spec in WAREHOUSE_TABLES
    )
