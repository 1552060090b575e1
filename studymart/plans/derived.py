"""The warehouse as a view over the sources, for running reports without publishing tables.

It applies the same rules and yields the same rows as ``backfill`` followed by ``run_etl``.
The fact table is not materialized, so Spark prunes the columns a report does not use. It has no
``attempt_key``, and its course keys are unique but not consecutive.
"""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import monotonically_increasing_id

from studymart.operators.merge import replay_upserts
from studymart.plans import courses
from studymart.plans.dimensions import TYPE_1_DIMENSIONS, Type1Dimension, calendar_for
from studymart.plans.facts import (
    select_fact_columns,
    build_quiz_lookup,
    validate_attempts,
)
from studymart.plans.schema import DIM_COURSE, DIM_DATE, FACT
from studymart.session import run_in_parallel
from studymart.sources.platform import as_of_prior_load
from studymart.sources.scratch import stage
from studymart.sources.spec import Tables


def derive_archived_versions(sources: Tables) -> DataFrame:
    """Build course versions from the archived extracts, with null surrogate keys."""
    return _build_versions(
        sources, courses.archived_extracts(sources["course_snapshot"])
    )


def derive_course_versions(sources: Tables, load_date: date | None = None) -> DataFrame:
    """Build course versions from the archived extracts and the live table, with null surrogate keys."""
    live_df = courses.live_extract(
        sources["course"], load_date or courses.default_load_date(sources)
    )
    return _build_versions(
        sources,
        courses.archived_extracts(sources["course_snapshot"]).unionByName(live_df),
    )


def _build_versions(sources: Tables, extracts: DataFrame) -> DataFrame:
    screening = courses.validate_courses(extracts, sources["category"])
    return courses.merge_versions(DIM_COURSE.empty(extracts.sparkSession), screening)


def get_dimension_builders(
    sources: Tables, load_date: date | None = None
) -> dict[str, Callable[[], DataFrame]]:
    """Return a builder for each dimension. Course keys are non-deterministic until the history is written."""

    def build_course_history() -> DataFrame:
        return derive_course_versions(sources, load_date).withColumn(
            "course_key", monotonically_increasing_id() + 1
        )

    def replay_loads(dimension: Type1Dimension) -> DataFrame:
        return replay_upserts(
            [dimension.screen(prior_sources), dimension.screen(sources)], dimension.spec
        )

    prior_sources = as_of_prior_load(sources)
    builders = {
        DIM_COURSE.name: build_course_history,
        DIM_DATE.name: partial(calendar_for, sources["quiz_attempt"]),
    }
    return builders | {
        dimension.spec.name: partial(replay_loads, dimension)
        for dimension in TYPE_1_DIMENSIONS
    }


def derive_dimensions(
    sources: Tables, load_date: date | None = None
) -> dict[str, DataFrame]:
    """Build and stage the five dimensions in parallel. Only the calendar stays lazy, as it scans all attempts."""

    def build_dimension(name: str) -> DataFrame:
        return builders[name]() if name == DIM_DATE.name else stage(builders[name]())

    builders = get_dimension_builders(sources, load_date)
    return run_in_parallel(
        sources["quiz_attempt"].sparkSession,
        {name: partial(build_dimension, name) for name in builders},
    )


def derive_warehouse(sources: Tables, load_date: date | None = None) -> Tables:
    """Build the five dimensions and the fact table."""
    dimensions = derive_dimensions(sources, load_date)
    screening = validate_attempts(
        sources["quiz_attempt"],
        build_quiz_lookup(sources, dimensions),
        dimensions["dim_student"],
    )
    return dimensions | {FACT.name: select_fact_columns(screening.accepted())}
