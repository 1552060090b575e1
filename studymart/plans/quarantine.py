"""Quarantine each table's rejected rows in ``rejected_<table>``, along with the rejection reason."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count_if

from studymart.operators.screening import ACCEPTED, REJECTED, SKIPPED, Screening
from studymart.session import run_in_parallel
from studymart.sources.scratch import observe_metrics
from studymart.sources.store import Draft


@dataclass(frozen=True)
class LoadCounts:
    """Counts of source rows skipped or rejected by a load."""

    skipped: int = 0
    rejected: int = 0


def quarantine_name(table: str) -> str:
    return f"rejected_{table}"


def _status_count_exprs() -> dict[str, Column]:
    return {status: count_if(col("status") == status) for status in (SKIPPED, REJECTED)}


def count_excluded_rows(labelled: DataFrame) -> LoadCounts:
    """Count the skipped and rejected rows from ``Screening.labelled`` without writing anything."""
    return LoadCounts(*labelled.agg(*_status_count_exprs().values()).first())


def quarantine(
    draft: Draft, table: str, labelled: DataFrame, append: bool = False
) -> LoadCounts:
    """Write the rejected rows from ``Screening.labelled`` to the quarantine table.

    Loads that read the whole source overwrite the table; loads that read only new rows set ``append``.
    """
    observed_df, observation = observe_metrics(labelled, **_status_count_exprs())
    internal_columns = [name for name in labelled.columns if name.startswith("_")]
    rejected = observed_df.filter(col("status") == REJECTED).drop(
        "status", *internal_columns
    )
    if append and quarantine_name(table) in draft:
        rejected = rejected.select(draft[quarantine_name(table)].columns)
    (draft.append if append else draft.replace)(quarantine_name(table), rejected)
    return LoadCounts(**observation.get)


def write_with_quarantine(
    draft: Draft, table: str, validation: Screening, write_accepted: Callable[[], None]
) -> LoadCounts:
    """Write the accepted rows and quarantine the rejected rows in parallel."""
    writes = {
        ACCEPTED: write_accepted,
        REJECTED: lambda: quarantine(draft, table, validation.labelled()),
    }
    return run_in_parallel(draft.spark, writes)[REJECTED]
