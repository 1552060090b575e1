"""Many-to-one joins that tolerate skewed join keys."""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    broadcast,
    col,
    count,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    shiftright,
    spark_partition_id,
    when,
)
from pyspark.sql.types import DateType, IntegralType, TimestampNTZType

from studymart.operators.skew import (
    HotKeys,
    fits_in_memory,
    is_small,
    choose_partition_count,
)
from studymart.sources.scratch import stage

LOOKUP_JOIN_TYPES = ("inner", "left", "left_semi", "left_anti")
# Salts are hashed to partitions, so an even distribution needs several salts per partition.
SALTS_PER_PARTITION = 8
# This many 64-bit words hold up to 67 million keys and take tens of megabytes as a broadcast table.
MAX_BITMAP_WORDS = 1 << 20
# Below this density, a bitmap saves little over a table of keys, so the normal broadcast limits apply.
MIN_KEYS_PER_WORD = 4

_SALT_COLUMN = "_salt"
_EXACT_TYPES = (IntegralType, DateType, TimestampNTZType)


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    where: Column | None = None,
    hot: HotKeys | None = None,
    tasks: int = 0,
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one or a few rows per key, optionally with an extra join condition.

    The table is broadcast if it is small both on disk and decompressed. Otherwise it is shuffled:
    rows with hot keys are salted across all partitions, and only the table's rows for those keys are
    replicated. If ``rows`` is expensive to compute, pass ``hot`` measured on its input. The shuffle
    uses ``tasks`` partitions if that exceeds the session's partition count.
    """
    if how not in LOOKUP_JOIN_TYPES:
        raise ValueError(f"how must be one of {LOOKUP_JOIN_TYPES}, not {how!r}")
    if is_small(table):
        if fits_in_memory(table):
            return _join(rows, broadcast(table), keys, how, where)
        # Force a sort-merge join, or Spark would broadcast the table based on its compressed size.
        table = table.hint("merge")
    hot = HotKeys(rows, keys) if hot is None else hot
    if not is_small(rows) and hot:
        salted = _SaltedRows(rows, keys, hot)
        rows = salted.rows
        table = salted.copies_of(table)
        keys = salted.keys
    if tasks and tasks > choose_partition_count(rows):
        rows = rows.repartition(tasks, *keys)
    return _join(rows, table, keys, how, where).drop(_SALT_COLUMN)


def bitmap_position(key: str) -> tuple[Column, Column]:
    """Return the 64-bit word index and the bit mask that locate an integer key in a bitmap."""
    return shiftright(col(key).cast("long"), 6), expr(
        f"shiftleft(1L, CAST(`{key}` & 63 AS int))"
    )


def flag_known_keys(
    rows: DataFrame,
    known_keys: DataFrame,
    key: str,
    name: str,
    hot: HotKeys | None = None,
) -> DataFrame:
    """Add the column ``name``: true if the key is in ``known_keys`` (which must be distinct), otherwise null.

    Integer key sets too large to broadcast are packed into a bitmap, 64 keys per row. If the bitmap can
    be broadcast, ``rows`` is not shuffled. Otherwise this falls back to ``lookup_join``.
    """
    flags = known_keys.select(key, lit(True).alias(name))
    if (
        not is_small(flags)
        and (flagged := flag_by_bitmap(rows, known_keys, key, name)) is not None
    ):
        return flagged
    return lookup_join(rows, flags, [key], "left", hot=hot)


def flag_by_bitmap(
    rows: DataFrame, known_keys: DataFrame, key: str, name: str
) -> DataFrame | None:
    """Flag keys like ``flag_known_keys`` without shuffling ``rows``; return None if a broadcast bitmap cannot be used."""
    if not all(
        isinstance(side.schema[key].dataType, IntegralType)
        for side in (rows, known_keys)
    ):
        return None
    if rows.sparkSession._jconf.autoBroadcastJoinThreshold() < 0:
        return None
    word_index, bit_mask = bitmap_position(key)
    bitmap = stage(
        known_keys.groupBy(word_index.alias("_word")).agg(
            bit_or(bit_mask).alias("_bits")
        )
    )
    if not _can_broadcast_bitmap(bitmap):
        return None
    joined = _join(
        rows.withColumn("_word", word_index), broadcast(bitmap), ["_word"], "left", None
    )
    return joined.withColumn(
        name, when(col("_bits").bitwiseAND(bit_mask) != 0, True)
    ).drop("_word", "_bits")


def _can_broadcast_bitmap(bitmap: DataFrame) -> bool:
    """Return whether the bitmap fits the normal broadcast limits, or is dense enough and within ``MAX_BITMAP_WORDS``."""
    if is_small(bitmap) and fits_in_memory(bitmap):
        return True
    word_count, key_count = bitmap.agg(count("*"), F.sum(bit_count("_bits"))).first()
    return (
        word_count <= MAX_BITMAP_WORDS
        and (key_count or 0) >= MIN_KEYS_PER_WORD * word_count
    )


def sparse_lookup_join(
    rows: DataFrame, table: DataFrame, key: str, where: Column | None = None
) -> DataFrame:
    """Left join for low match rates, shuffling only the rows whose key is in ``table``. ``rows`` may be read twice."""
    if is_small(table) and fits_in_memory(table):
        return _join(rows, broadcast(table), [key], "left", where)
    flagged = flag_known_keys(
        rows, stage(table.select(key).distinct()), key, "_in_table"
    )
    matched = lookup_join(flagged.filter("_in_table"), table, [key], "left", where)
    return union_all([matched, flagged.filter("_in_table IS NULL")]).drop("_in_table")


class RepeatedLookup:
    """Context manager that runs ``lookup_join`` on the same rows with a new table in each iteration.

    If the tables are too large to broadcast, the rows are salted, shuffled and sorted once, then persisted
    to executor disk so that only the tables are shuffled. Lost blocks are recomputed from ``rows``.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]):
        self._rows = rows
        self._keys = list(keys)
        self._salted: _SaltedRows | None = None

    def join(self, table: DataFrame) -> DataFrame:
        if is_small(table) or is_small(self._rows):
            return lookup_join(self._rows, table, self._keys)
        if self._salted is None:
            self._salted = _SaltedRows(
                self._rows, self._keys, HotKeys(self._rows, self._keys)
            )
            self._salted.keep_shuffled()
        return _join(
            self._salted.rows,
            self._salted.copies_of(table),
            self._salted.keys,
            "inner",
            None,
        ).drop(_SALT_COLUMN)

    def __enter__(self) -> "RepeatedLookup":
        return self

    def __exit__(self, exc_type, exc_value, traceback) -> None:
        if self._salted is not None:
            self._salted.rows.unpersist()


class _SaltedRows:
    """Rows with a salt column as an extra join key. The salt is 0 unless the row's key is hot.

    The salt hashes up to two exact-typed columns and the input partition id, which spreads even
    duplicate rows. It does not depend on row order, so a retried task produces the same salts.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str], hot: HotKeys):
        self._partitions = choose_partition_count(rows)
        self._salts = SALTS_PER_PARTITION * self._partitions
        self._is_hot = hot.contain(
            [col(key).try_cast(rows.schema[key].dataType) for key in keys]
        )
        exact_columns = [
            field.name
            for field in rows.drop(*keys).schema
            if isinstance(field.dataType, _EXACT_TYPES)
        ]
        salt = pmod(F.hash(spark_partition_id(), *exact_columns[:2]), self._salts)
        self.rows = rows.withColumn(_SALT_COLUMN, when(self._is_hot, salt).otherwise(0))
        self.keys = [*keys, _SALT_COLUMN] if hot else keys

    def copies_of(self, table: DataFrame) -> DataFrame:
        """Return the table with its hot-key rows replicated once per salt."""
        max_salt = when(self._is_hot, self._salts - 1).otherwise(0)
        return table.withColumn(_SALT_COLUMN, explode(sequence(lit(0), max_salt)))

    def keep_shuffled(self) -> None:
        sorted_rows = self.rows.repartition(
            self._partitions, *self.keys
        ).sortWithinPartitions(*self.keys)
        self.rows = sorted_rows.persist(StorageLevel.DISK_ONLY)


def _join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    how: str,
    where: Column | None,
) -> DataFrame:
    key_aliases = {key: f"_table_{key}" for key in keys}
    keys_equal = expr(
        " AND ".join(
            f"`{key}` = `{table_key}`" for key, table_key in key_aliases.items()
        )
    )
    condition = keys_equal if where is None else keys_equal & where
    return rows.join(table.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def chain_join(
    rows: DataFrame, lookups: Sequence[tuple[DataFrame, str]], how: str = "inner"
) -> DataFrame:
    """Join a chain of many-to-one lookups, each given as a table and its join key.

    The chain is joined from the last table backwards, so ``rows`` is joined only once.
    """
    (table, key), *remaining = lookups
    return lookup_join(
        rows, chain_join(table, remaining, how) if remaining else table, [key], how
    )


def star_join(
    fact: DataFrame, dimensions: Iterable[tuple[DataFrame, str]], tasks: int = 0
) -> DataFrame:
    """Inner join the fact table to each dimension on its given key, dropping unmatched rows."""
    rows = fact
    for dimension, key in dimensions:
        rows = lookup_join(
            rows, dimension, [key], hot=HotKeys(fact, [key]), tasks=tasks
        )
    return rows


def left_join(
    parents: DataFrame, children: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join parents to children (one-to-many). A plain left join would send all rows of a hot key to one task."""
    unmatched_parents = parents.join(
        children.select(*keys).distinct(), list(keys), "left_anti"
    )
    return union_all([unmatched_parents, lookup_join(children, parents, keys)])


def bridge_join(
    left: DataFrame, bridge: DataFrame, right: DataFrame, left_key: str, right_key: str
) -> DataFrame:
    """Resolve a many-to-many relationship, returning one row per bridge row that matches both sides."""
    return star_join(bridge, [(right, right_key), (left, left_key)])


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)
