"""Pack tokenised documents into training sequences without splitting any document that fits in one sequence.

Chunks are hash-partitioned into shards of bounded size, and each shard is bin-packed independently. A sequence
holds at most two chunks longer than a third of its capacity, so those are paired first by greedy matching.
The remaining chunks are then placed using best-fit decreasing.
"""

import math
from bisect import bisect_left, bisect_right, insort
from collections import defaultdict
from collections.abc import Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    octet_length,
    pmod,
    sort_array,
    struct,
    xxhash64,
)
from pyspark.sql.types import StructType

from studymart.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    offsets_to_row_indices,
    slices_by_size,
)
from studymart.llm.blocks import repartition_round_robin
from studymart.llm.tokenizing import BatchEncoder
from studymart.llm.words import sanitize_text

# Approximate maximum number of tokens per shard. Each shard wastes at most about one sequence.
SHARD_TOKENS = 32 << 20

# Bytes of text per slice. Each distinct word is encoded only once per slice.
_SLICE_BYTES = 8 << 20


def pack_documents(
    docs: DataFrame,
    tokenizer_path: str,
    capacity: int,
    end_id: int,
    shard_tokens: int = SHARD_TOKENS,
) -> DataFrame:
    """Chunk documents with ``tokenize_into_chunks`` and assign each chunk a ``sequence_id`` and ``offset``."""
    chunks = tokenize_into_chunks(docs, tokenizer_path, capacity, end_id)
    return assign_chunks_to_sequences(
        chunks, capacity, estimate_shard_count(docs, capacity, shard_tokens)
    )


def estimate_shard_count(
    docs: DataFrame, capacity: int, shard_tokens: int = SHARD_TOKENS
) -> int:
    """Estimate the worst-case shard count, assuming one token per byte and a full sequence per chunk."""
    max_tokens = docs.agg(
        F.sum(coalesce(octet_length("text"), lit(0)).cast("long") + capacity)
    ).first()[0]
    return math.ceil((max_tokens or 1) / shard_tokens)


def tokenize_into_chunks(
    docs: DataFrame, tokenizer_path: str, capacity: int, end_id: int
) -> DataFrame:
    """Tokenise each row, append ``end_id``, and split the result into chunks of ``capacity`` tokens.

    Only a document's first chunk may be shorter. Each chunk has ``doc_id``, its index ``piece``, its
    ``start`` within the document, its ``length``, and its token ``ids`` as little-endian unsigned 32-bit
    integers. Null text is treated as empty and yields only ``end_id``. Duplicate rows and rows with a
    null id are processed normally. The tokenizer file is read on the driver.
    """
    if capacity < 1:
        raise ValueError("capacity must be at least 1")
    tokenizer_json = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for batch in batches:
            encoder = encoder or BatchEncoder(tokenizer_json.value)
            for part in slices_by_size(batch["text"], _SLICE_BYTES):
                ids, offsets = encoder.encode(batch["text"][part])
                yield _split_into_chunks(
                    batch["doc_id"][part],
                    np.insert(ids, offsets[1:], end_id),
                    np.diff(offsets) + 1,
                    capacity,
                )

    texts = docs.select(col("doc_id").cast("long"), sanitize_text("text").alias("text"))
    return texts.mapInArrow(
        tokenize_batches, "doc_id long, piece int, start long, length long, ids binary"
    )


def assign_chunks_to_sequences(
    chunks: DataFrame, capacity: int, shards: int
) -> DataFrame:
    """Add a ``sequence_id`` and a contiguous ``offset`` to rows that have ``doc_id``, ``piece`` and ``length``.

    Other columns are passed through. The assignment depends only on the rows and on ``shards``.
    """
    chunks = chunks.drop("sequence_id", "offset")

    def pack_shard(rows: pa.Table) -> pa.Table:
        rows = rows.sort_by(
            [("length", "descending"), ("doc_id", "ascending"), ("piece", "ascending")]
        )
        sequences, offsets = bin_pack_chunks(rows["length"].to_pylist(), capacity)
        global_ids = pa.array(sequences * shards + rows["sequence_id"].to_numpy())
        return (
            rows.drop("sequence_id")
            .append_column("sequence_id", global_ids)
            .append_column("offset", pa.array(offsets))
        )

    schema = StructType(
        [*chunks.schema, *StructType.fromDDL("sequence_id long, offset long")]
    )
    # The shard key is also the id of the shard's first sequence.
    sharded = chunks.withColumn(
        "sequence_id", pmod(xxhash64("doc_id", "piece", "length"), shards).cast("int")
    )
    return (
        repartition_round_robin(sharded, "sequence_id", shards, most_per_task=1)
        .groupBy("sequence_id")
        .applyInArrow(pack_shard, schema)
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return one row per ``sequence_id`` with its ``ids``, plus chunk ``doc_ids`` and ``offsets`` for attention masks."""
    chunks = sort_array(collect_list(struct("offset", "doc_id", "ids"))).alias("pieces")
    return (
        packed.groupBy("sequence_id")
        .agg(chunks)
        .selectExpr(
            "sequence_id",
            "aggregate(pieces.ids, X'', (joined, ids) -> concat(joined, ids)) AS ids",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
        )
    )


def bin_pack_chunks(lengths: list[int], capacity: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the sequence index and offset of each chunk. ``lengths`` must be sorted in descending order."""
    sequences = np.zeros(len(lengths), np.int64)
    offsets = np.zeros(len(lengths), np.int64)
    num_large = sum(3 * length > capacity for length in lengths)
    unmatched = _SizeBuckets()
    gaps = _SizeBuckets()
    num_sequences = 0
    for chunk in range(num_large):
        unmatched.add(lengths[chunk], chunk)
    while longest := unmatched.take_at_most(capacity):
        used, chunk = longest
        sequences[chunk] = num_sequences
        if best_fit := unmatched.take_at_most(capacity - used):
            length, chunk = best_fit
            sequences[chunk], offsets[chunk], used = num_sequences, used, used + length
        gaps.add(capacity - used, num_sequences)
        num_sequences += 1
    for chunk in range(num_large, len(lengths)):
        gap, sequence = gaps.take_at_least(lengths[chunk]) or (capacity, num_sequences)
        sequences[chunk], offsets[chunk], num_sequences = (
            sequence,
            capacity - gap,
            max(num_sequences, sequence + 1),
        )
        gaps.add(gap - lengths[chunk], sequence)
    return sequences, offsets


class _SizeBuckets:
    """Items bucketed by size. The ``take_*`` methods pop a ``(size, item)`` pair, or return None if no size qualifies."""

    def __init__(self):
        self._sizes: list[int] = []
        self._things: dict[int, list[int]] = defaultdict(list)

    def add(self, size: int, item: int) -> None:
        if not self._things[size]:
            insort(self._sizes, size)
        self._things[size].append(item)

    def take_at_most(self, size: int) -> tuple[int, int] | None:
        return self._take(bisect_right(self._sizes, size) - 1)

    def take_at_least(self, size: int) -> tuple[int, int] | None:
        return self._take(bisect_left(self._sizes, size))

    def _take(self, index: int) -> tuple[int, int] | None:
        if not 0 <= index < len(self._sizes):
            return None
        size = self._sizes[index]
        item = self._things[size].pop()
        if not self._things[size]:
            del self._sizes[index]
        return size, item


def _split_into_chunks(
    doc_ids: pa.Array, ids: np.ndarray, doc_lengths: np.ndarray, capacity: int
) -> pa.RecordBatch:
    counts = -(-doc_lengths // capacity)
    rows = offsets_to_row_indices(lengths_to_offsets(counts))
    chunk_indices = concat_ranges(np.zeros_like(counts), counts)
    stops = doc_lengths[rows] - (counts[rows] - 1 - chunk_indices) * capacity
    lengths = np.minimum(stops, capacity)
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(rows),
            "piece": chunk_indices.astype(np.int32),
            "start": stops - lengths,
            "length": lengths,
            "ids": pack_binary(
                ids.astype("<u4", copy=False), lengths_to_offsets(lengths)
            ),
        }
    )
