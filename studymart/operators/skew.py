"""Input size estimation and hot key detection, used to partition joins and windows."""

from collections.abc import Callable, Sequence
from functools import cached_property

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc, rand, xxhash64
from pyspark.sql.types import (
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

from studymart.sources.files import read_footer_totals, get_plan_leaves
from studymart.sources.scratch import observe_metrics, stage

# Any key outside the 1,000 most frequent accounts for less than 0.1% of the rows.
MAX_HOT_KEYS = 1000
# Enough for about 1,000 sampled rows per partition. The minimum fraction covers inputs of unknown size.
SAMPLE_BYTES_PER_PARTITION = 16 << 10
MIN_SAMPLE_FRACTION = 1e-4
# Maximum decompressed size of a broadcast table, as a multiple of the session's broadcast threshold.
MAX_EXPANSION = 8
# Narrow rows expand to tens of times their Parquet size when hashed and sorted in memory.
INPUT_BYTES_PER_TASK = 8 << 20
ROWS_PER_TASK = 400_000

_UNKNOWN_BYTES = 1 << 50
_MAX_FOOTERS = 32
_INPUT_BYTES_PER_FILE = 1 << 20
_FIXED_WIDTH = (BooleanType, DateType, NumericType, TimestampNTZType, TimestampType)


def estimate_input_bytes(rows: DataFrame) -> int:
    """Estimate the total size of a DataFrame's distinct inputs. Inputs of unknown size count as very large."""
    return sum(leaf.stats().sizeInBytes() for leaf in get_plan_leaves(rows))


def is_small(rows: DataFrame) -> bool:
    """Whether the inputs together are within the session's ``spark.sql.autoBroadcastJoinThreshold``.

    That bounds the DataFrame itself if it only filters, aggregates and joins many-to-one. Stage a
    DataFrame that multiplies its rows before asking.
    """
    return (
        estimate_input_bytes(rows)
        <= rows.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def fits_in_memory(df: DataFrame) -> bool:
    """Check whether a DataFrame that ``is_small`` on disk also fits in memory, based on row count times width.

    No string is larger than the uncompressed files containing it, so footer metadata is often sufficient.
    Otherwise a Spark job measures the rows.
    """
    max_bytes = MAX_EXPANSION * df.sparkSession._jconf.autoBroadcastJoinThreshold()
    fixed_row_bytes = 8 * (len(df.columns) + 1)
    variable_fields = [
        field for field in df.schema if not isinstance(field.dataType, _FIXED_WIDTH)
    ]
    if all(field.dataType == StringType() for field in variable_fields) and (
        totals := read_footer_totals(df, _MAX_FOOTERS)
    ):
        row_count, uncompressed_bytes = totals
        if (
            row_count * (fixed_row_bytes + len(variable_fields) * uncompressed_bytes)
            <= max_bytes
        ):
            return True
    width_exprs = [
        f"{fixed_row_bytes}L",
        *(
            f"coalesce(octet_length(string(`{field.name}`)), 0)"
            for field in variable_fields
        ),
    ]
    return (
        df.selectExpr(f"sum({' + '.join(width_exprs)})").first()[0] or 0
    ) <= max_bytes


def choose_partition_count(rows: DataFrame) -> int:
    """Return the session's shuffle partition count, capped at one per core for small inputs."""
    spark = rows.sparkSession
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return (
        min(num_partitions, spark.sparkContext.defaultParallelism)
        if is_small(rows)
        else num_partitions
    )


def choose_task_count(rows: DataFrame) -> int:
    """Choose a task count for narrow rows that bounds the input per task while using every core.

    Spark's own choice is capped at the session's shuffle partitions, which it coalesces by compressed size.
    """
    input_bytes = estimate_input_bytes(rows)
    num_partitions = choose_partition_count(rows)
    if input_bytes >= _UNKNOWN_BYTES:
        return num_partitions
    return max(
        min(num_partitions, rows.sparkSession.sparkContext.defaultParallelism),
        input_bytes // INPUT_BYTES_PER_TASK,
    )


def choose_task_count_by_rows(rows: DataFrame) -> int:
    """Like ``choose_task_count``, but based on row count instead of file size. ``rows`` should be cheap to count."""
    row_count = rows.count()
    num_cores = rows.sparkSession.sparkContext.defaultParallelism
    return max(
        1,
        min(num_cores, row_count * num_cores // ROWS_PER_TASK),
        row_count // ROWS_PER_TASK,
    )


def stage_compacted(rows: DataFrame) -> DataFrame:
    """Stage rows, coalescing to avoid many small files. For unordered results not much larger than their inputs."""
    spark = rows.sparkSession
    num_files = max(
        spark.sparkContext.defaultParallelism,
        estimate_input_bytes(rows) // _INPUT_BYTES_PER_FILE,
    )
    return stage(
        rows.coalesce(num_files)
        if num_files < int(spark.conf.get("spark.sql.shuffle.partitions"))
        else rows
    )


def _sample_fraction(rows: DataFrame, num_partitions: int | None = None) -> float:
    target_fraction = (
        (num_partitions or choose_partition_count(rows))
        * SAMPLE_BYTES_PER_PARTITION
        / max(estimate_input_bytes(rows), 1)
    )
    return min(1.0, max(MIN_SAMPLE_FRACTION, target_fraction))


class HotKeys:
    """Detects keys, including null, that would each fill more than half an average shuffle partition.

    Hot keys are estimated lazily from a sample. The estimate only affects partitioning: a false
    negative or false positive costs time but never changes a result. ``rows`` can therefore be any
    DataFrame that is cheap to scan and has a similar key distribution. Pass ``num_partitions`` if
    the shuffle will not use the session's partition count.
    """

    def __init__(
        self, rows: DataFrame, keys: Sequence[str], num_partitions: int | None = None
    ):
        self._rows = rows
        self._keys = keys
        self._partitions = num_partitions

    @cached_property
    def partitions(self) -> int:
        return self._partitions or choose_partition_count(self._rows)

    @cached_property
    def _fingerprints(self) -> list[int]:
        num_partitions = self.partitions
        fraction = _sample_fraction(self._rows, self.partitions)
        sample_df = (
            self._rows.select(*self._keys)
            .sample(fraction, seed=0)
            .select(xxhash64(*self._keys).alias("key"))
        )
        top_key_counts = dict(
            sample_df.rollup("key")
            .count()
            .orderBy(desc("count"))
            .take(MAX_HOT_KEYS + 1)
        )
        avg_partition_rows = top_key_counts.pop(None, 0) / num_partitions
        return [
            fingerprint
            for fingerprint, count in top_key_counts.items()
            if count > avg_partition_rows / 2
        ]

    def __bool__(self) -> bool:
        return bool(self._fingerprints)

    def contain(self, keys: Sequence[Column | str]) -> Column:
        """Return a predicate for rows with a hot key. Column types must match those of the sampled keys."""
        return xxhash64(*keys).isin(self._fingerprints)


def preaggregate_hot_keys(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    tasks: int,
) -> DataFrame:
    """Pre-aggregate rows with hot keys to avoid skew when shuffling by ``keys``. Other rows pass through."""
    hot_keys = HotKeys(rows, keys, tasks)
    if is_small(rows) or not hot_keys:
        return rows
    return rows.filter(~hot_keys.contain(keys)).unionByName(
        aggregate(rows.filter(hot_keys.contain(keys)))
    )


def aggregate_in_partitions(
    rows: DataFrame,
    keys: Sequence[str],
    aggregate: Callable[[DataFrame], DataFrame],
    tasks: int,
) -> DataFrame:
    """Run a high-cardinality aggregation with a bounded number of groups per task.

    ``aggregate`` must group by at least ``keys`` and accept its own output. ``rows`` should be cheap to scan.
    """
    return aggregate(
        preaggregate_hot_keys(rows, keys, aggregate, tasks).repartition(tasks, *keys)
    )


class Profile:
    """Lazily computes the row count, custom aggregates and per-column hot keys in a single scan."""

    def __init__(
        self, rows: DataFrame, /, columns: Sequence[str], **aggregates: Column
    ):
        self._rows = rows
        self._columns = list(columns)
        self._aggregates = aggregates

    def take_during(self, write: Callable[[DataFrame], None]) -> None:
        """Collect the metrics during ``write`` to avoid a separate scan. ``write`` must consume every row."""
        observed_df, observation = observe_metrics(self._sampled(), **self._measures())
        write(observed_df.drop("_sampled"))
        self._figures = observation.get

    @cached_property
    def _figures(self) -> dict:
        return (
            self._sampled()
            .agg(*(expr.alias(name) for name, expr in self._measures().items()))
            .first()
            .asDict()
        )

    def _sampled(self) -> DataFrame:
        return self._rows.withColumn("_sampled", rand(0) < _sample_fraction(self._rows))

    def _measures(self) -> dict[str, Column]:
        top_k_exprs = {
            f"_busiest_{name}": F.expr(
                f"approx_top_k(if(_sampled, xxhash64(`{name}`), NULL), {MAX_HOT_KEYS + 1})"
            )
            for name in self._columns
        }
        return {"_rows": F.count("*"), **top_k_exprs, **self._aggregates}

    @property
    def count(self) -> int:
        return self["_rows"]

    def __getitem__(self, name: str):
        """Return the value of the named aggregate over all rows."""
        return self._figures[name]

    def hot_fingerprints(self, column: str) -> list[int]:
        avg_partition_rows = (
            self.count
            * _sample_fraction(self._rows)
            / choose_partition_count(self._rows)
        )
        return [
            value
            for value, count in self[f"_busiest_{column}"]
            if value is not None and count > avg_partition_rows / 2
        ]

    def hot(self, column: str) -> HotKeys:
        return _ProfiledKeys(self._rows, column, self)


class _ProfiledKeys(HotKeys):
    def __init__(self, rows: DataFrame, column: str, profile: Profile):
        super().__init__(rows, [column])
        self._profile = profile

    @cached_property
    def _fingerprints(self) -> list[int]:
        return self._profile.hot_fingerprints(*self._keys)
