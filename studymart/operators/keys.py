"""Gap-free integer surrogate keys, generated without moving all rows to a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count,
    expr,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
)

from studymart.operators.skew import is_small, choose_partition_count
from studymart.sources.files import OwnFolder
from studymart.sources.scratch import stage

# The offsets table holds one path and one number per file, so this many take a few tens of megabytes.
MAX_BROADCAST_FILES = 100_000


def number_staged_rows(
    staged: DataFrame, name: str, start: int = 1, file_order: str | None = None
) -> DataFrame:
    """Number the rows of whole Parquet files consecutively, without a shuffle.

    A key is the row's index in its file plus the number of rows in preceding files. Both are fixed
    once the files exist, so a retried task assigns the same keys. ``staged`` must come directly from
    ``stage`` and may be filtered only on its partition column. Files are ordered by their minimum
    ``file_order`` value if given, otherwise by path.
    """
    with_metadata = staged.selectExpr(
        "*", "_metadata.file_path AS _file", "_metadata.row_index AS _index"
    )
    file_stats = with_metadata.groupBy("_file").agg(
        count("*").alias("size"), F.min(file_order or lit(0)).alias("position")
    )
    preceding_row_count = F.sum("size").over(Window.orderBy("position", "_file")) - col(
        "size"
    )
    offsets = file_stats.select(
        "_file", (preceding_row_count + start).alias("_first_key")
    )
    if len(staged._jdf.inputFiles()) <= MAX_BROADCAST_FILES:
        offsets = broadcast(offsets)
    return with_metadata.join(offsets, "_file").select(
        expr("_first_key + _index").alias(name), *staged.columns
    )


def number_cached_rows(cached: DataFrame, name: str, start: int = 1) -> DataFrame:
    """Number the rows of a persisted, optionally filtered DataFrame consecutively without writing them.

    A lost partition is recomputed with the same rows, so it uses the same range of keys.
    """
    partition_sizes = dict(cached.groupBy(spark_partition_id()).count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(partition, 0)
            for partition in range(max(partition_sizes, default=0))
        ),
        initial=start,
    )
    # The lower 33 bits of this id are the row index within the partition.
    row_index = f"(monotonically_increasing_id() & {2**33 - 1})"
    key = expr(
        f"array({', '.join(f'{offset}L' for offset in offsets)})[spark_partition_id()] + {row_index}"
    )
    return cached.select(key.alias(name), "*")


def add_surrogate_keys(
    rows: DataFrame,
    name: str,
    order_by: Sequence[Column | str],
    start: int = 1,
    folder: OwnFolder | None = None,
) -> DataFrame:
    """Prepend a surrogate key column that numbers the rows in ``order_by`` order, counting from ``start``.

    The keys do not depend on the input partitioning, except among tied rows. Ties are broken by
    input partition id, so that a large group of duplicates is sorted across many tasks.
    """
    with_partition_id = rows.withColumn("_origin", spark_partition_id())
    sort_columns = [*order_by, "_origin"]
    if is_small(rows):
        sorted_rows = with_partition_id.orderBy(sort_columns)
    else:
        # Duplicates compress so well that Spark would coalesce their ranges without an explicit partition count.
        sorted_rows = with_partition_id.repartitionByRange(
            choose_partition_count(rows), *sort_columns
        ).sortWithinPartitions(sort_columns)
    staged = stage(
        sorted_rows.drop("_origin").withColumn(
            "_sorted", monotonically_increasing_id()
        ),
        folder=folder,
    )
    return number_staged_rows(staged, name, start, file_order="_sorted").drop("_sorted")


def fill_missing_keys(
    rows: DataFrame,
    name: str,
    order_by: Sequence[Column | str] = (),
    start: int = 1,
    folder: OwnFolder | None = None,
) -> DataFrame:
    """Assign consecutive keys from ``start`` to rows with a null key. Sorting is skipped if ``order_by`` is empty."""
    staged = stage(
        rows.withColumn("_keyless", col(name).isNull().cast("int")), "_keyless", folder
    )
    null_key_rows = staged.filter("_keyless = 1").drop(name)
    if order_by:
        numbered = add_surrogate_keys(null_key_rows, name, order_by, start, folder)
    else:
        numbered = number_staged_rows(null_key_rows, name, start)
    return staged.filter("_keyless = 0").unionByName(numbered).drop("_keyless")
