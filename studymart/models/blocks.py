"""Block-partitioned bipartite data for iterative models that repeatedly aggregate by either key.

Rows are partitioned into blocks once and persisted on the executors. A key that spans several blocks has a master
("home") in one and mirrors ("guests") in the rest. In each step, mirrors send partial sums to the master, which
sends back its estimate. Both sides know the order of their shared keys, so only the values are shuffled.
"""

import pickle
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack, contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import first, posexplode, spark_partition_id, xxhash64

from studymart.operators.joins import union_all
from studymart.sources.files import OwnFolder
from studymart.sources.scratch import stage

BLOCKS_PER_TASK = 4

_BLOCK_SCHEMA = "block int, data binary"
_MESSAGE_SCHEMA = "block int, topic string, sender int, data binary"


class Block:
    """Task-local view of a block and its incoming messages. Per-key values are matrices with rows aligned to ``keys``."""

    def __init__(self, block_rows: pa.Table, messages: pa.Table):
        self.number = block_rows["block"][0].as_py()
        self._parts = {
            name: part
            for data in block_rows["data"]
            for name, part in pickle.loads(data.as_buffer()).items()
        }
        self._mail = messages.sort_by("sender")

    def __getitem__(self, name: str) -> Sequence[np.ndarray]:
        """Return a dictionary-encoded column as (distinct values, indices), or the columns of a metadata table."""
        return self._parts[name]

    def keys(self, column: str) -> np.ndarray:
        return self[column][0]

    def is_home(self, column: str) -> np.ndarray:
        return (
            np.bincount(
                self._route(f"guest {column}")[1], minlength=len(self.keys(column))
            )
            == 0
        )

    def to_homes(self, column: str, sums: np.ndarray) -> pa.Table:
        return self._send(f"guest {column}", sums)

    def to_guests(self, column: str, values: np.ndarray) -> pa.Table:
        return self._send(f"home {column}", values)

    def plus_guests(self, column: str, sums: np.ndarray) -> np.ndarray:
        """Add the partial sums sent by ``to_homes``, giving complete totals for this block's master keys."""
        positions = self._route(f"home {column}")[1]
        partial_sums = self.received(f"guest {column}", sums.shape[1])
        return sums + np.column_stack(
            [np.bincount(positions, values, len(sums)) for values in partial_sums.T]
        )

    def as_at_home(self, column: str, values: np.ndarray) -> np.ndarray:
        """Replace the values of mirror keys with the master values sent by ``to_guests``."""
        values = values.copy()
        values[self._route(f"guest {column}")[1]] = self.received(
            f"home {column}", values.shape[1]
        )
        return values

    def letters(
        self, topic: str, receivers: Sequence[int], payloads: Sequence[np.ndarray]
    ) -> pa.Table:
        columns = {
            "block": pa.array(receivers, pa.int32()),
            "topic": pa.array([topic] * len(payloads), pa.string()),
            "sender": pa.array([self.number] * len(payloads), pa.int32()),
            "data": pa.array(
                [np.asarray(values, float).tobytes() for values in payloads],
                pa.binary(),
            ),
        }
        return pa.table(columns)

    def received(self, topic: str, width: int) -> np.ndarray:
        payloads = self._mail["data"].filter(pc.equal(self._mail["topic"], topic))
        return np.frombuffer(b"".join(payloads.to_pylist())).reshape(-1, width)

    def _route(self, name: str) -> tuple[np.ndarray, np.ndarray]:
        peers, _, positions = self._parts.get(name, np.empty((3, 0), np.int32))
        return peers, positions

    def _send(self, route: str, values: np.ndarray) -> pa.Table:
        peers, positions = self._route(route)
        receivers, starts = np.unique(peers, return_index=True)
        return self.letters(route, receivers, np.split(values[positions], starts)[1:])


@dataclass(frozen=True)
class DistributedBlocks:
    """Blocks persisted on the executors, partitioned and sorted by block id so that only messages are shuffled."""

    held: DataFrame
    tasks: int

    def visit(
        self,
        step: Callable[[Block], pa.Table],
        *message_dfs: DataFrame,
        schema: str = _MESSAGE_SCHEMA,
    ) -> DataFrame:
        """Apply ``step`` to every block, cogrouped with its incoming messages."""

        def apply_step(block_rows: pa.Table, messages: pa.Table) -> pa.Table:
            return step(Block(block_rows, messages))

        messages = union_all(
            message_dfs
            or [self.held.sparkSession.createDataFrame([], _MESSAGE_SCHEMA).limit(0)]
        )
        return (
            self.held.groupBy("block")
            .cogroup(messages.groupBy("block"))
            .applyInArrow(apply_step, schema)
        )

    @contextmanager
    def exchange(
        self, initial_messages: DataFrame, *steps: Callable[[Block], pa.Table]
    ) -> Iterator[list[DataFrame]]:
        """Yield the initial messages and the output of each step. Each step receives all earlier messages.

        Each DataFrame is persisted, so it is shuffled only once for all its consumers.
        """
        with ExitStack() as cleanup:
            message_dfs = []
            for step in (None, *steps):
                outgoing = self.visit(step, *message_dfs) if step else initial_messages
                message_dfs.append(
                    outgoing.repartition(self.tasks, "block").persist(
                        StorageLevel.DISK_ONLY
                    )
                )
                cleanup.callback(message_dfs[-1].unpersist)
            yield message_dfs


def pack_blocks(rows: DataFrame, keys: Sequence[str], folder: OwnFolder) -> DataFrame:
    """Stage each partition as one block, with an array of distinct values per key. Rows must not contain nulls."""

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if batches := list(batches):
            table = pa.Table.from_batches(batches)
            encoded = {
                name: table[name].combine_chunks().dictionary_encode()
                for name in table.column_names
            }
            parts = {
                name: _dictionary_encode(column) for name, column in encoded.items()
            }
            key_arrays = {
                key: pa.ListArray.from_arrays(
                    [0, len(parts[key][0])], encoded[key].dictionary
                )
                for key in keys
            }
            yield pa.record_batch({"data": [pickle.dumps(parts)], **key_arrays})

    schema = ", ".join(
        [
            "data binary",
            *(
                f"{key} array<{rows.schema[key].dataType.simpleString()}>"
                for key in keys
            ),
        ]
    )
    return stage(
        rows.mapInArrow(pack_partition, schema).withColumn(
            "block", spark_partition_id()
        ),
        folder=folder,
    )


def get_key_locations(packed: DataFrame, key: str) -> DataFrame:
    """Return the ``block`` and ``position`` of each key value, one row per block that contains it."""
    return packed.select("block", posexplode(key).alias("position", key))


@contextmanager
def hold(
    packed: DataFrame, keys: Sequence[str], notes: DataFrame, folder: OwnFolder
) -> Iterator[DistributedBlocks]:
    """Persist packed blocks to executor disk. Lost blocks are recomputed from ``folder``.

    ``notes`` holds per-block metadata: ``block``, ``name`` and value columns, exposed in sorted order as ``block[name]``.
    """
    routes = union_all(_build_routing_table(packed, key) for key in keys)
    metadata = union_all(
        rows.groupBy("block", "name").applyInArrow(_serialize_routes, _BLOCK_SCHEMA)
        for rows in (routes, notes)
    )
    num_blocks = packed.count()
    num_tasks = max(
        1,
        min(num_blocks, packed.sparkSession.sparkContext.defaultParallelism),
        num_blocks // BLOCKS_PER_TASK,
    )
    blocks = packed.select("block", "data").union(stage(metadata, folder=folder))
    blocks = (
        blocks.repartition(num_tasks, "block")
        .sortWithinPartitions("block")
        .persist(StorageLevel.DISK_ONLY)
    )
    try:
        blocks.count()
        yield DistributedBlocks(blocks, num_tasks)
    finally:
        blocks.unpersist()


def _dictionary_encode(column: pa.DictionaryArray) -> tuple[np.ndarray, np.ndarray]:
    values = column.dictionary.to_numpy(zero_copy_only=False)
    return values, column.indices.to_numpy().astype(np.min_scalar_type(len(values)))


def _build_routing_table(packed: DataFrame, key: str) -> DataFrame:
    """Build routes both ways between each mirror and its master, chosen uniformly by hash from the key's blocks."""
    window = (
        Window.partitionBy(key)
        .orderBy(xxhash64(key, "block"), "block")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    master_columns = {
        "home": first("block").over(window),
        "place": first("position").over(window),
    }
    routes_expr = f"stack(2, block, 'guest {key}', home, place, position, home, 'home {key}', block, place, place)"
    mirrors = (
        get_key_locations(packed, key)
        .withColumns(master_columns)
        .filter("block != home")
    )
    return mirrors.selectExpr(f"{routes_expr} AS (block, name, peer, place, position)")


def _serialize_routes(rows: pa.Table) -> pa.Table:
    values = rows.drop_columns(["block", "name"])
    values = values.sort_by([(name, "ascending") for name in values.column_names])
    metadata = {
        rows["name"][0].as_py(): [column.to_numpy() for column in values.columns]
    }
    return pa.table({"block": rows["block"][:1], "data": [pickle.dumps(metadata)]})
