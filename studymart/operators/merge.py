"""Key-based change detection and merge operations. Each merge returns the updated table."""

from collections.abc import Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, expr, lit, struct, when

from studymart.operators.joins import union_all
from studymart.operators.screening import Screening
from studymart.sources.spec import TableSpec


def upsert(
    target: DataFrame,
    source: DataFrame,
    keys: Sequence[str],
    update_columns: Sequence[str] | None = None,
) -> DataFrame:
    """Apply an SCD Type 1 merge: insert new keys, overwrite ``update_columns`` (default: all) and keep other rows.

    A null in the source overwrites like any other value. Keys must be unique on both sides.
    """
    keys = list(keys)
    value_columns = [name for name in target.columns if name not in keys]
    columns_to_update = value_columns if update_columns is None else update_columns
    old = target.select(*keys, struct(*value_columns).alias("old"))
    new = source.select(*keys, struct(*value_columns).alias("new"))

    def build_merge_expr(name: str) -> str:
        if name in keys:
            return f"`{name}`"
        preferred, fallback = (
            ("new", "old") if name in columns_to_update else ("old", "new")
        )
        return f"if({preferred} IS NULL, {fallback}.`{name}`, {preferred}.`{name}`) AS `{name}`"

    return old.join(new, keys, "full_outer").selectExpr(
        *map(build_merge_expr, target.columns)
    )


def replay_upserts(loads: Sequence[Screening], spec: TableSpec) -> DataFrame:
    """Compute the result of upserting the loads in order, using a single aggregation.

    Each key takes its values from the latest load in which it appears exactly once and is accepted.
    """
    all_loads = union_all(
        load.rows.selectExpr(
            *spec.names, f"{load_index} AS _load", f"{load.condition} AS _accepted"
        )
        for load_index, load in enumerate(loads)
    )

    def get_latest_valid_value(name: str) -> Column:
        when_clauses = (
            f"WHEN count_if(_load = {load_index}) = 1 AND any(_load = {load_index} AND _accepted)"
            f" THEN max(if(_load = {load_index}, `{name}`, NULL))"
            for load_index in reversed(range(len(loads)))
        )
        return expr(f"CASE {' '.join(when_clauses)} END AS `{name}`")

    merged = all_loads.groupBy(*spec.key).agg(
        *map(get_latest_valid_value, ["_accepted", *spec.without(*spec.key).names])
    )
    return merged.filter("_accepted").select(spec.names)


def insert_missing(
    target: DataFrame, source: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Insert source rows whose key is not in the target, leaving existing rows unchanged."""
    return target.unionByName(source.join(target, list(keys), "left_anti"))


def update_matching(
    target: DataFrame, key_rows: DataFrame, assignments: Mapping[str, Column]
) -> DataFrame:
    """Apply the assignments to target rows that match ``key_rows`` on all of its columns."""
    flagged = target.join(
        key_rows.distinct().withColumn("_matched", lit(True)), key_rows.columns, "left"
    )
    updates = {
        name: when(col("_matched"), value).otherwise(col(name))
        for name, value in assignments.items()
    }
    return flagged.withColumns(updates).select(target.columns)


def any_differs(tracked_columns: Sequence[str], null_safe: bool) -> Column:
    """Return whether any ``old_<name>`` differs from its ``new_<name>``. Null differs from non-null only if ``null_safe``."""
    template = (
        "NOT (`old_{0}` <=> `new_{0}`)"
        if null_safe
        else "(`old_{0}` != `new_{0}`) IS TRUE"
    )
    return reduce(or_, (expr(template.format(name)) for name in tracked_columns))


def find_changed_rows(
    old: DataFrame,
    new: DataFrame,
    keys: Sequence[str],
    tracked_columns: Sequence[str],
    null_safe: bool = False,
) -> DataFrame:
    """Return the keys present in both tables whose tracked values differ, with ``old_`` and ``new_`` columns."""

    def prefix_columns(rows: DataFrame, prefix: str) -> DataFrame:
        return rows.select(
            *keys, *(col(name).alias(f"{prefix}_{name}") for name in tracked_columns)
        )

    return (
        prefix_columns(old, "old")
        .join(prefix_columns(new, "new"), list(keys))
        .filter(any_differs(tracked_columns, null_safe))
    )
