"""Data erasure for students whose accounts were deleted.

A store retains every earlier version, so deleted rows would remain in its history. The warehouse is therefore
copied to a new location with no history. Erasure is complete only once the owner deletes the old location.
"""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, lit, when

from studymart.functions.measures import sum_or_zero
from studymart.operators.joins import flag_known_keys, union_all
from studymart.plans import receipts
from studymart.plans.etl import require_constraints
from studymart.plans.facts import EXCLUDED_ATTEMPT_TABLES
from studymart.plans.quarantine import quarantine_name
from studymart.plans.schema import DIM_STUDENT, FACT, WAREHOUSE_TABLES
from studymart.session import run_in_parallel
from studymart.sources.spec import Tables
from studymart.sources.store import Snapshot, TableStore

_SUMMARY_TABLES = {
    DIM_STUDENT.name: DIM_STUDENT.name,
    FACT.name: FACT.name,
    "rejected_attempts": quarantine_name(FACT.name),
}


def erase_students(
    warehouse: Snapshot, retained_students: DataFrame, target: TableStore
) -> Snapshot:
    """Copy every warehouse table to the empty ``target``, dropping rows of students not in ``retained_students``.

    Rows without a student are kept, and all values and keys are preserved. The tables are audited, then
    published atomically. Streams writing to the new location restart from scratch and skip data already loaded.
    """
    with target.draft() as draft:
        if draft.base.version:
            raise ValueError(f"{target.root.path} already holds a warehouse")

        def copy_table(name: str) -> None:
            draft.replace(
                name, _drop_erased_students(warehouse[name], retained_students)
            )

        copy_tasks = {name: partial(copy_table, name) for name in warehouse}
        run_in_parallel(
            target.spark,
            copy_tasks
            | {receipts.RECEIPTS: partial(receipts.carry_over, warehouse, draft)},
        )
        # A stream's progress is valid only with its checkpoint, which is not copied.
        retained_marks = {
            mark: value
            for mark, value in warehouse.marks.items()
            if not mark.startswith("last_batch.stream.")
        }
        draft.marks.update(retained_marks | draft.marks)
        attempt_tables = [
            name for name in (FACT.name, *EXCLUDED_ATTEMPT_TABLES) if name in draft
        ]
        receipts.record_erased_attempts(
            draft,
            sum(
                warehouse[name].count() - draft[name].count() for name in attempt_tables
            ),
        )
        require_constraints(draft, WAREHOUSE_TABLES)
    return target.read()


def erasure_summary(before: Tables, after: Tables) -> DataFrame:
    """Compare row and student counts before and after erasure for the student dimension, fact and rejected attempts."""

    def summarize_table(label: str, name: str) -> DataFrame:
        student_col = _find_student_column(before[name])
        tagged_dfs = [
            before[name].selectExpr(student_col, "1 AS held"),
            after[name].selectExpr(student_col, "1 AS holds"),
        ]
        student_counts = (
            union_all(tagged_dfs)
            .groupBy(student_col)
            .agg(count("held").alias("held"), count("holds").alias("holds"))
        )
        return student_counts.agg(
            lit(label).alias("table_name"),
            sum_or_zero("held").alias("rows_before"),
            sum_or_zero("holds").alias("rows_after"),
            count(when(col("holds") == 0, col(student_col))).alias("students_erased"),
            count(when(col("holds") > 0, col(student_col))).alias("students_after"),
        )

    return union_all(
        summarize_table(label, name) for label, name in _SUMMARY_TABLES.items()
    )


def _find_student_column(df: DataFrame) -> str | None:
    return next(
        (name for name in ("student_id", "student_key") if name in df.columns), None
    )


def _drop_erased_students(df: DataFrame, retained_students: DataFrame) -> DataFrame:
    if (student_col := _find_student_column(df)) is None:
        return df
    retained_ids = retained_students.selectExpr(
        f"student_id AS {student_col}"
    ).distinct()
    return (
        flag_known_keys(df, retained_ids, student_col, "_stays")
        .filter(f"_stays OR {student_col} IS NULL")
        .drop("_stays")
    )
