from collections import Counter
from decimal import Decimal

import pyarrow.parquet as pq

from studymart.operators.constraints import audit_tables
from studymart.operators.screening import (
    Screening,
    conform_schema,
    build_constraint_rules,
)
from studymart.quality import jobs
from studymart.quality.source_checks import source_inventory
from studymart.sources.platform import SOURCE_TABLES
from studymart.sources.spec import ColumnSpec, TableSpec
from tests.support import ARROW_TYPES, bag, make_df, collect_tuples

SHELF = TableSpec(
    "shelf", (ColumnSpec("shelf_id", "int", required=True),), key=("shelf_id",)
)
BOOK = TableSpec(
    "book",
    (
        ColumnSpec("book_id", "bigint", required=True),
        ColumnSpec("shelf_id", "int", parent="shelf"),
        ColumnSpec("title", "string", required=True, max_length=3),
        ColumnSpec("price", "decimal(4,2)"),
        ColumnSpec("in_stock", "boolean", default=True),
    ),
    key=("book_id",),
)
BOOKS_SCHEMA = "book_id bigint, shelf_id int, title string, price decimal(8,2)"


def test_audit_counts_each_violation_type(spark):
    valid_rows = [
        (key, None, "\U0001f600" * 3, Decimal("-99.99"))
        for key in (-65, -1, 0, 63, 64, 127, 2**62)
    ]
    invalid_rows = [
        (63, 1, "abcd", None),
        (-1, 7, None, None),
        (-1, 7, "", Decimal("-100.00")),
        (None, 1, "a", None),
    ]

    def count_violations(books: list[tuple]) -> dict[str, int]:
        tables = {
            "shelf": make_df(spark, "shelf_id int", [(1,)]),
            "book": make_df(spark, BOOKS_SCHEMA, books),
        }
        return {
            f"{table}.{rule}": count
            for table, rule, count in collect_tuples(
                audit_tables(tables, [SHELF, BOOK])
            )
        }

    assert count_violations(valid_rows) == {}
    assert count_violations(valid_rows + invalid_rows) == {
        "book.repeated_key": 3,
        "book.null_book_id": 1,
        "book.unknown_shelf_id": 2,
        "book.null_title": 1,
        "book.oversized_title": 1,
        "book.oversized_price": 1,
    }


def test_skip_rules_precede_reject_rules_and_skipped_rows_count_as_duplicates(spark):
    books = [
        (1, 1, "a", None),
        (2, None, None, None),
        (2, 1, "b", None),
        (3, 1, None, Decimal(500)),
    ]
    rules = Screening(
        make_df(spark, BOOKS_SCHEMA, books),
        reject=build_constraint_rules(BOOK),
        skip={"no_shelf": "shelf_id IS NULL"},
    )
    screening = rules.with_unique(["book_id"])
    assert collect_tuples(screening.accepted().select("book_id")) == [(1,)]
    assert bag(screening.labelled().select("status", "reason")) == Counter(
        [
            ("accepted", None),
            ("skipped", "no_shelf"),
            ("rejected", "repeated_key"),
            ("rejected", "null_title"),
        ]
    )


def test_conform_schema_reorders_casts_fills_and_drops_columns(spark):
    raw = make_df(
        spark,
        "extra int, price decimal(8,2), book_id int, title string",
        [(0, Decimal("1.50"), 1, "a")],
    )
    conformed = conform_schema(raw, BOOK)
    assert conformed.dtypes == [(column.name, column.type) for column in BOOK.columns]
    assert collect_tuples(conformed) == [(1, None, "a", Decimal("1.50"), True)]


def test_source_inventory_excludes_names_with_warehouse_prefixes(spark):
    names = ["quiz", "dim_quiz", "dimension", "facts", "fact", "Dim_quiz"]
    inventory = source_inventory(
        {name: spark.range(row_count) for row_count, name in enumerate(names)}
    )
    assert collect_tuples(inventory) == [("Dim_quiz", 5), ("fact", 4), ("quiz", 0)]


def test_column_profile_matches_parquet_files(spark, awkward_dir):
    type_names = {arrow_type: name for name, arrow_type in ARROW_TYPES.items()}
    expected = []
    for name in sorted(SOURCE_TABLES):
        table = pq.read_table(f"{awkward_dir}/{name}.parquet")
        for position, field in enumerate(table.schema, start=1):
            null_count = table[field.name].null_count
            expected.append(
                (
                    name,
                    field.name,
                    position,
                    type_names[field.type],
                    table.num_rows,
                    null_count,
                )
            )
    profile = jobs.column_profile(spark, awkward_dir).collect()
    assert [row[:4] + row[5:] for row in profile] == expected
    required_columns = [
        row.column_name
        for row in profile
        if row.table_name == "quiz_attempt" and row.is_nullable == "NO"
    ]
    assert required_columns == ["recorded_at"]
