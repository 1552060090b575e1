"""Row-level validation that classifies a load's input as accepted, skipped or rejected."""

from collections.abc import Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, lit, struct

from studymart.operators.joins import lookup_join
from studymart.sources.scratch import observe_metrics, stage
from studymart.sources.spec import ColumnSpec, TableSpec

ACCEPTED = "accepted"
SKIPPED = "skipped"
REJECTED = "rejected"

# Maps each reason to the SQL condition that triggers it. Conditions must never evaluate to null.
Rules = dict[str, str]


@dataclass(frozen=True)
class Screening:
    """A DataFrame and its validation rules. The first matching rule determines a row's reason.

    Skipped rows are out of the load's scope. Rejected rows are in scope but invalid.
    """

    rows: DataFrame
    reject: Rules
    skip: Rules = field(default_factory=dict)

    @property
    def condition(self) -> str:
        """SQL predicate for rows matching no rule, as plain conjuncts that Spark can push down into scans and joins."""
        return (
            " AND ".join(
                f"NOT ({predicate})" for predicate in (self.skip | self.reject).values()
            )
            or "true"
        )

    def accepted(self) -> DataFrame:
        return self.rows.filter(self.condition)

    def labelled(self) -> DataFrame:
        """Return all rows with ``reason`` (null if accepted) and ``status`` columns."""
        reason_exprs = "".join(
            f"if({predicate}, '{reason}', NULL), "
            for reason, predicate in (self.skip | self.reject).items()
        )
        skip_cases = "".join(
            f"WHEN reason = '{reason}' THEN '{SKIPPED}' " for reason in self.skip
        )
        status_expr = f"CASE WHEN reason IS NULL THEN '{ACCEPTED}' {skip_cases}ELSE '{REJECTED}' END AS status"
        return self.rows.selectExpr(
            "*", f"coalesce({reason_exprs}string(NULL)) AS reason"
        ).selectExpr("*", status_expr)

    def with_unique(self, keys: Sequence[str]) -> "Screening":
        """Add a rule that rejects every row with a duplicate key. Skipped rows count towards duplicates.

        Duplicates are detected eagerly, which avoids a join in the usual case where there are none.
        """
        key_struct = struct(*keys).alias("_key")
        duplicate_keys = (
            self.rows.groupBy(*keys)
            .count()
            .filter("count > 1")
            .select(key_struct, lit(True).alias("_repeated"))
        )
        duplicate_keys, observation = observe_metrics(duplicate_keys, keys=count("*"))
        duplicate_keys = stage(duplicate_keys)
        if not observation.get["keys"]:
            return self
        flagged_df = lookup_join(
            self.rows.select("*", key_struct), duplicate_keys, ["_key"], "left"
        )
        return Screening(
            flagged_df,
            self.reject | {"repeated_key": "_repeated IS NOT NULL"},
            self.skip,
        )


def bounded_size_sql(column: ColumnSpec) -> str:
    """Build SQL for the value checked against a column's bound: string length in code points, or absolute value."""
    return (
        f"length(`{column.name}`)"
        if column.type == "string"
        else f"abs(`{column.name}`)"
    )


def build_constraint_rules(spec: TableSpec) -> Rules:
    """Build a not-null rule for each required column and a size rule for each bounded column."""
    rules = {}
    for column in spec.columns:
        if column.required:
            rules[f"null_{column.name}"] = f"`{column.name}` IS NULL"
        if column.bound is not None:
            rules[f"oversized_{column.name}"] = (
                f"({bounded_size_sql(column)} > {column.bound}) IS TRUE"
            )
    return rules


def with_defaults(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Add any columns of ``spec`` missing from ``df``, filled with their default values."""
    existing_names = set(df.columns)
    missing_columns = [
        column for column in spec.columns if column.name not in existing_names
    ]
    return df.withColumns(
        {
            column.name: lit(column.default).cast(column.type)
            for column in missing_columns
        }
    )


def conform_schema(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Apply the types, column order and defaults of ``spec``. Filter out invalid rows first."""
    casts = [
        f"CAST(`{column.name}` AS {column.type}) AS `{column.name}`"
        for column in spec.columns
    ]
    return with_defaults(df, spec).selectExpr(*casts)
