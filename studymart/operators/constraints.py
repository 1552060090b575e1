"""Constraint checks and data profiling. Parquet does not enforce constraints, so each check queries for violations."""

from collections.abc import Collection, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat_ws,
    count,
    expr,
    get,
    inline,
    lit,
    posexplode,
    shiftright,
    struct,
    when,
)

from studymart.operators.filters import filter_not_like
from studymart.operators.joins import flag_by_bitmap, union_all, bitmap_position
from studymart.operators.screening import build_constraint_rules, bounded_size_sql
from studymart.operators.skew import is_small
from studymart.sources.scratch import ScratchScope
from studymart.sources.spec import ColumnSpec, Tables, TableSpec


def check_primary_key(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return key values that contain a null (``null_key``) or are not unique (``duplicate``), with row counts."""
    has_null_key = reduce(or_, (col(key).isNull() for key in keys))
    violation_type = when(has_null_key, "null_key").when(
        col("row_count") > 1, "duplicate"
    )
    key_counts = df.groupBy(*keys).agg(count("*").alias("row_count"))
    return key_counts.withColumn("problem", violation_type).dropna(subset="problem")


def check_foreign_key(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return non-null keys missing from the parent, with row counts. Aggregating before the join avoids skew."""
    key_counts = (
        child.dropna(subset=list(keys))
        .groupBy(*keys)
        .agg(count("*").alias("row_count"))
    )
    return key_counts.join(parent, list(keys), "left_anti")


def check_not_null(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count rows with nulls in the given columns, grouped by the comma-separated list of null columns."""
    missing_columns = concat_ws(
        ",", *(when(col(name).isNull(), name) for name in columns)
    )
    rows_with_nulls = df.filter(reduce(or_, (col(name).isNull() for name in columns)))
    return rows_with_nulls.groupBy(missing_columns.alias("missing_columns")).agg(
        count("*").alias("row_count")
    )


def check_bounds(
    df: DataFrame, id_column: str, columns: Sequence[ColumnSpec]
) -> DataFrame:
    """Return one row per value that exceeds its column's length or numeric bound."""
    bound_checks = [
        struct(
            lit(column.name).alias("column_name"),
            col(id_column).alias("row_id"),
            expr(bounded_size_sql(column)).cast("decimal(12,2)").alias("observed"),
            lit(column.bound).cast("decimal(12,2)").alias("allowed"),
        )
        for column in columns
    ]
    return df.select(inline(array(*bound_checks))).filter("observed > allowed")


def audit_tables(tables: Tables, specs: Collection[TableSpec]) -> DataFrame:
    """Count violations of all declared primary key, foreign key, not-null and bound constraints.

    Each table's primary key must be a single integer column. Returns ``table_name``, ``rule`` and
    ``violations``, omitting rules with no violations.
    """
    violation_dfs = []
    for spec in specs:
        df = tables[spec.name]
        table_name_sql = f"'{spec.name}' AS table_name"
        violation_dfs.append(
            _audit_rows(df, spec).selectExpr(table_name_sql, "rule", "row_count")
        )
        if foreign_keys := [column for column in spec.columns if column.parent]:
            violation_dfs.append(
                _audit_foreign_keys(df, foreign_keys, tables).selectExpr(
                    table_name_sql, "rule", "row_count"
                )
            )
    return (
        union_all(violation_dfs)
        .groupBy("table_name", "rule")
        .agg(F.sum("row_count").alias("violations"))
    )


def _audit_foreign_keys(
    df: DataFrame, foreign_keys: Sequence[ColumnSpec], parents: Tables
) -> DataFrame:
    """Check all of a table's foreign keys in one scan by unpivoting them into (index, key value) pairs.

    That scan runs eagerly. If it finds violations, a second scan counts the orphaned rows.
    """
    fk_pairs = posexplode(array(*(fk.name for fk in foreign_keys))).alias("link", "key")
    parent_keys = union_all(
        parents[fk.parent].selectExpr(f"{index} AS link", f"`{fk.name}` AS key")
        for index, fk in enumerate(foreign_keys)
    )
    rule = get(lit([f"unknown_{fk.name}" for fk in foreign_keys]), "link").alias("rule")
    with ScratchScope():
        unverified_keys = (
            _nullify_matched_keys(df, foreign_keys, parents)
            .select(fk_pairs)
            .dropna(subset="key")
        )
        keys_to_recheck = df.select(fk_pairs).filter(
            col("link").isin(_find_violated_foreign_keys(unverified_keys, parent_keys))
        )
    return check_foreign_key(keys_to_recheck, parent_keys, ["link", "key"]).select(
        rule, "row_count"
    )


def _nullify_matched_keys(
    df: DataFrame, foreign_keys: Sequence[ColumnSpec], parents: Tables
) -> DataFrame:
    """Set foreign key values to null if they are found in a broadcast bitmap of the parent's keys.

    Each task of a large table sees keys from across the parent, so shuffling them would scale with both table sizes.
    """
    if is_small(df):
        return df
    for fk in foreign_keys:
        if (
            flagged_df := flag_by_bitmap(df, parents[fk.parent], fk.name, "_known")
        ) is not None:
            df = flagged_df.withColumn(
                fk.name, when(col("_known").isNull(), col(fk.name))
            ).drop("_known")
    return df


def _find_violated_foreign_keys(
    child_keys: DataFrame, parent_keys: DataFrame
) -> list[int]:
    """Return the indices of foreign keys with orphaned values. Keys are shuffled as bitmaps, 64 per row."""
    word_index, bit_mask = bitmap_position("key")
    key_bits = union_all(
        [
            child_keys.withColumn("used", bit_mask),
            parent_keys.withColumn("known", bit_mask),
        ]
    )
    orphan_bitmaps = key_bits.groupBy("link", word_index).agg(
        expr("bit_or(used) & ~coalesce(bit_or(known), 0L) AS unknown")
    )
    return [
        row.link
        for row in orphan_bitmaps.filter("unknown != 0")
        .select("link")
        .distinct()
        .collect()
    ]


def _audit_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Count duplicate keys, missing values and out-of-bounds values in one scan.

    Keys are tracked in bitmaps, 64 per group. Generated keys are dense, so this shuffles far fewer
    rows than grouping by the key itself.
    """
    (key,) = spec.key
    distinct_count_sql = (
        f"coalesce(bit_count(bit_or(shiftleft(1L, CAST(`{key}` & 63 AS int)))), 0)"
    )
    count_exprs = {"repeated_key": f"count(`{key}`) - {distinct_count_sql}"}
    count_exprs |= {
        rule: f"count_if({condition})"
        for rule, condition in build_constraint_rules(spec).items()
    }
    map_entries_sql = ", ".join(
        f"'{rule}', {count_expr}" for rule, count_expr in count_exprs.items()
    )
    bucket_counts = df.groupBy(shiftright(key, 6)).agg(
        expr(f"map({map_entries_sql}) AS counts")
    )
    return bucket_counts.selectExpr("explode(counts) AS (rule, row_count)").filter(
        "row_count > 0"
    )


def profile_columns(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return each column's declared position, type and nullability, with row and null counts from one scan."""
    profile_exprs = [
        f"named_struct('table_name', '{spec.name}', 'column_name', '{column.name}', 'ordinal_position', {position},"
        f" 'data_type', '{column.type}', 'is_nullable', '{'NO' if column.required else 'YES'}',"
        f" 'row_count', count(*), 'null_count', count_if(`{column.name}` IS NULL))"
        for position, column in enumerate(spec.columns, start=1)
    ]
    return df.agg(array(*map(expr, profile_exprs)).alias("columns")).select(
        inline("columns")
    )


def build_table_inventory(tables: Tables, exclude: Sequence[str] = ()) -> DataFrame:
    """Return table names and row counts. Tables matching an ``exclude`` pattern are optimized away without a scan."""
    row_counts = (
        df.agg(lit(name), count("*")).toDF("table_name", "row_count")
        for name, df in tables.items()
    )
    return filter_not_like(union_all(row_counts), "table_name", exclude)
