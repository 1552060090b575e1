"""Table specifications: the single source of truth for read schemas, validation and audit rules."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, replace
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

Tables = Mapping[str, DataFrame]


@dataclass(frozen=True)
class ColumnSpec:
    """A column's type and constraints. ``parent`` declares a foreign key to that table's key of the same name."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: object = None
    parent: str | None = None

    @property
    def bound(self) -> int | Decimal | None:
        """The maximum string length or maximum absolute decimal value, or None if neither applies."""
        if decimal_match := re.fullmatch(r"decimal\((\d+),(\d+)\)", self.type):
            precision, scale = map(int, decimal_match.groups())
            return Decimal(f"{'9' * precision}e-{scale}")
        return self.max_length


@dataclass(frozen=True)
class TableSpec:
    """A table's columns in storage order and its expected unique key."""

    name: str
    columns: tuple[ColumnSpec, ...]
    key: tuple[str, ...] = ()

    @property
    def names(self) -> list[str]:
        return [column.name for column in self.columns]

    @property
    def ddl(self) -> str:
        return ", ".join(f"`{column.name}` {column.type}" for column in self.columns)

    def column(self, name: str) -> ColumnSpec:
        return self.columns[self.names.index(name)]

    def without(self, *names: str) -> "TableSpec":
        """Return a copy of this spec without the given columns, such as those generated later in a load."""
        key = () if set(names) & set(self.key) else self.key
        return replace(
            self,
            columns=tuple(
                column for column in self.columns if column.name not in names
            ),
            key=key,
        )

    def empty(self, spark: SparkSession) -> DataFrame:
        """Return a DataFrame with this schema that the optimizer recognizes as empty."""
        null_exprs = [
            f"CAST(NULL AS {column.type}) AS `{column.name}`" for column in self.columns
        ]
        return spark.range(0).selectExpr(*null_exprs).limit(0)
