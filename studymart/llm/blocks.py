"""Partition documents into blocks of bounded size and compute corpus-wide document frequencies of their keys."""

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, octet_length, pmod, xxhash64
from pyspark.sql.types import StructType

from studymart.llm.arrays import pack_binary, find_run_offsets, unpack_binary

BLOCK_BYTES = 3 << 20

_LEVELS_PER_DOUBLING = 4


def quantize_frequency(doc_counts: np.ndarray | int) -> np.ndarray:
    """Quantize document counts to one-byte levels on a log scale. Level 0 means exactly one document."""
    return np.ceil(_LEVELS_PER_DOUBLING * np.log2(doc_counts)).astype(np.uint8)


def repartition_round_robin(
    df: DataFrame, key: str, n_groups: int, most_per_task: int = 8
) -> DataFrame:
    """Repartition by an integer ``key`` below ``n_groups``, assigning groups to partitions round-robin.

    Hash partitioning would cause skew. Each task gets at most ``most_per_task`` groups, regardless of session config.
    """
    shuffle_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return df.repartitionById(
        max(min(n_groups, shuffle_partitions), math.ceil(n_groups / most_per_task)), key
    )


class HashedBlock(Protocol):
    """A parsed block. ``keys`` holds each document's distinct 64-bit hashes, concatenated in document order."""

    keys: np.ndarray


class DocumentBlocks:
    """Documents hash-partitioned by ``doc_id`` into blocks of about ``block_bytes`` of text.

    Large sources and clusters of duplicate texts do not skew the blocks. The texts are shuffled once,
    and every step of a query reuses that shuffle.
    """

    def __init__(self, docs: DataFrame, block_bytes: int = BLOCK_BYTES):
        total_bytes = (
            docs.agg(F.sum(coalesce(octet_length("text"), lit(0)) + 16)).first()[0] or 0
        )
        self.count = max(
            math.ceil(total_bytes / block_bytes),
            docs.sparkSession.sparkContext.defaultParallelism,
        )
        block_id = pmod(xxhash64(coalesce("doc_id", xxhash64("text"))), self.count)
        self._rows = repartition_round_robin(
            docs.withColumn("block", block_id.cast("int")), "block", self.count
        )

    def meet(
        self,
        other: DataFrame,
        combine: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType | str,
    ) -> DataFrame:
        """Cogroup with ``other`` on ``block`` and apply ``combine``, with each block sorted by id and text."""

        def sort_and_combine(block: pa.Table, other_rows: pa.Table) -> pa.Table:
            return combine(_sort_block(block), other_rows)

        other_grouped = repartition_round_robin(other, "block", self.count).groupBy(
            "block"
        )
        return (
            self._rows.groupBy("block")
            .cogroup(other_grouped)
            .applyInArrow(sort_and_combine, schema)
        )

    def with_frequencies[Parsed: HashedBlock](
        self,
        parse: Callable[[pa.Table], Parsed],
        transform: Callable[[Parsed, np.ndarray], pa.Table],
        schema: str,
    ) -> DataFrame:
        """Apply ``transform`` to each parsed block and the corpus-wide ``quantize_frequency`` levels of its keys.

        Keys are pre-aggregated per block and shuffled as five bytes each, packed into one row per key
        bucket. Each level is shuffled back as one byte. A key has the same level in every block. Keys are
        truncated for the shuffle, so collisions can inflate a level, but level 0 is exact. Each block's
        document count for a key is capped at 255.
        """
        n_buckets = self.count

        def count_keys(block: pa.Table) -> pa.Table:
            keys, counts = np.unique(parse(_sort_block(block)).keys, return_counts=True)
            bucket_ids = ((keys >> 32) * n_buckets >> 32).astype(np.int32)
            bucket_offsets = find_run_offsets(bucket_ids)
            return pa.table(
                {
                    "bucket": bucket_ids[bucket_offsets[:-1]],
                    "block": pa.repeat(block["block"][0], len(bucket_offsets) - 1),
                    "tags": pack_binary(keys.astype(np.uint32), bucket_offsets),
                    "counts": pack_binary(
                        np.minimum(counts, 255).astype(np.uint8), bucket_offsets
                    ),
                }
            )

        def process_block(block: pa.Table, frequencies: pa.Table) -> pa.Table:
            # Buckets are key ranges, so sorting by bucket aligns the levels with the sorted keys.
            parsed = parse(block)
            levels = unpack_binary(frequencies.sort_by("bucket")["levels"])[0]
            return transform(
                parsed, levels[np.unique(parsed.keys, return_inverse=True)[1]]
            )

        key_counts = self._rows.groupBy("block").applyInArrow(
            count_keys, "bucket int, block int, tags binary, counts binary"
        )
        by_bucket = repartition_round_robin(key_counts, "bucket", n_buckets).groupBy(
            "bucket"
        )
        return self.meet(
            by_bucket.applyInArrow(
                _aggregate_frequencies, "bucket int, block int, levels binary"
            ),
            process_block,
            schema,
        )


def _sort_block(block: pa.Table) -> pa.Table:
    return block.sort_by([("doc_id", "ascending"), ("text", "descending")])


def _aggregate_frequencies(sent: pa.Table) -> pa.Table:
    tags, offsets = unpack_binary(sent["tags"], np.uint32)
    tag_indices = np.unique(tags, return_inverse=True)[1]
    levels = quantize_frequency(
        np.bincount(tag_indices, unpack_binary(sent["counts"])[0])
    )[tag_indices]
    return sent.select(["bucket", "block"]).append_column(
        "levels", pack_binary(levels, offsets)
    )
