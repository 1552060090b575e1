"""Detect benchmark contamination in training documents using spaced seeds (Ma, Tromp and Li, 2002).

A seed hashes the words at the 1 positions of a fixed mask, so it tolerates substitutions at the 0 positions.
Document seeds are joined to benchmark seeds, and each candidate is verified by comparing the surrounding words.
Words are lower-cased, and ASCII punctuation is treated as whitespace.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    coalesce,
    col,
    collect_set,
    count,
    expr,
    lit,
    shiftright,
    struct,
)

from studymart.llm.arrays import mix64, slices_by_size
from studymart.llm.words import (
    SLICE_BYTES,
    Words,
    split_normalized_words,
    sanitize_text,
)
from studymart.operators.joins import lookup_join, union_all
from studymart.sources.scratch import observe_metrics, stage, tidy

# The Bloom filter is capped at 16 MB. A higher false-positive rate only sends more seeds to the join.
_FILTER_BITS_PER_SEED = 128
_MAX_FILTER_BITS = 1 << 27
_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_SEED_SCHEMA = "owner long, seed long, mask string, place int, context array<long>"


@dataclass(frozen=True)
class OverlapRule:
    """Defines an overlap: a span of at most ``window`` aligned words, of which ``window - substitutions`` match.

    Items shorter than ``window`` allow proportionally fewer substitutions, rounded down, and items with fewer than
    ``verbatim_below`` words must match exactly. The ``masks`` are validated to detect every full-size overlap.
    Items that require fewer matches use contiguous seeds, short enough that at least one has no substitutions.
    """

    window: int = 16
    substitutions: int = 3
    verbatim_below: int = 8
    masks: tuple[str, ...] = ("1110111", "111000010011")

    def __post_init__(self):
        if any(mask[0] + mask[-1] != "11" for mask in self.masks):
            raise ValueError("masks must begin and end with 1")
        shifted_masks = [
            int(mask, 2) << shift
            for mask in self.masks
            for shift in range(self.window - len(mask) + 1)
        ]
        for substituted_positions in combinations(
            range(self.window), self.substitutions
        ):
            if all(
                mask & sum(1 << position for position in substituted_positions)
                for mask in shifted_masks
            ):
                raise ValueError(
                    f"the masks miss some windows with {self.substitutions} substitutions"
                )

    def needed(self, n_words: int) -> int:
        """Return the number of matching words required for an overlap with an item of ``n_words`` words."""
        max_substitutions = (
            0
            if n_words < self.verbatim_below
            else n_words * self.substitutions // self.window
        )
        return min(n_words - max_substitutions, self.window - self.substitutions)

    def masks_for(self, n_words: int) -> tuple[str, ...]:
        """Return masks that detect every overlap with an item of ``n_words`` words."""
        min_matches = self.needed(n_words)
        if min_matches == self.window - self.substitutions:
            return self.masks
        return ("1" * (n_words // (n_words - min_matches + 1)),)


@tidy
def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Find the document spans that overlap items in ``benchmark`` (``item_id``, ``text``).

    Return one row per document, item and alignment: ``doc_id``, ``item_id``, and the word range ``[start, stop)``
    covering its overlaps. Null and empty texts never match, and duplicate rows do not affect the result.
    """
    items = benchmark.select(
        col("item_id").cast("long").alias("owner"), sanitize_text("text").alias("text")
    )
    item_seeds = items.distinct().mapInArrow(
        partial(_extract_benchmark_seeds, rule=rule), f"{_SEED_SCHEMA}, needed int"
    )
    item_seeds, metrics = observe_metrics(
        item_seeds, seeds=count("*"), masks=array_join(collect_set("mask"), " ")
    )
    item_seeds = stage(item_seeds)
    bloom_filter = _build_bloom_filter(item_seeds, metrics.get["seeds"])
    texts = docs.select(
        col("doc_id").cast("long").alias("owner"), sanitize_text("text").alias("text")
    )
    extract_seeds = partial(
        _extract_document_seeds,
        window=rule.window,
        masks=metrics.get["masks"].split(),
        wanted=bloom_filter,
    )
    doc_seeds = stage(texts.mapInArrow(extract_seeds, _SEED_SCHEMA))

    seed_lookup = item_seeds.withColumnsRenamed(
        {"owner": "item_id", "place": "item_place", "context": "expected"}
    )
    # Each context starts at word index ``place`` and is null-padded outside the bounds of its text.
    matches_sql = "filter(transform(context, (word, i) -> if(word = expected[i], place + i, -1)), at -> at >= 0)"
    spans_sql = "transform(equal, (at, i) -> struct(at AS start, get(equal, i + needed - 1) + 1 AS stop))"
    verified_sql = (
        f"filter({spans_sql}, stretch -> stretch.stop - stretch.start <= {rule.window})"
    )
    hits = lookup_join(doc_seeds, seed_lookup, ["seed", "mask"]).selectExpr(
        "*", f"{matches_sql} AS equal", f"{verified_sql} AS verified"
    )
    alignments = hits.groupBy(
        col("owner").alias("doc_id"), "item_id", col("place") - col("item_place")
    )
    spans = alignments.agg(
        F.min(array_min("verified.start")).alias("start"),
        F.max(array_max("verified.stop")).alias("stop"),
    )
    return stage(
        spans.select("doc_id", "item_id", "start", "stop").dropna(subset="start")
    )


def detect_contamination(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Return one row per ``doc_id`` with a ``contaminated`` flag, ``n_items`` matched and ``longest_overlap``."""
    overlaps = benchmark_overlaps(docs, benchmark, rule)
    per_item = overlaps.groupBy("doc_id", "item_id").agg(
        F.max(col("stop") - col("start")).alias("words")
    )
    per_document = union_all(
        [docs.select(col("doc_id").cast("long")), per_item]
    ).groupBy("doc_id")
    return per_document.agg(
        (count("words") > 0).alias("contaminated"),
        count("words").alias("n_items"),
        coalesce(F.max("words"), lit(0)).alias("longest_overlap"),
    )


@tidy
def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rule: OverlapRule = OverlapRule()
) -> DataFrame:
    """Drop every row whose ``doc_id`` has an overlap, preserving all columns. Null ids are treated as equal."""
    join_key = struct(col("doc_id").cast("long").alias("id")).alias("key")
    contaminated_ids = stage(
        benchmark_overlaps(docs, benchmark, rule).select(join_key).distinct()
    )
    return lookup_join(
        docs.select(join_key, struct("*").alias("document")),
        contaminated_ids,
        ["key"],
        "left_anti",
    ).select("document.*")


def _build_bloom_filter(item_seeds: DataFrame, seeds: int) -> Broadcast:
    """Build and broadcast a size-capped Bloom filter. Each 32-bit half of a benchmark seed sets one bit."""
    n_bits = min(
        64 << (_FILTER_BITS_PER_SEED * seeds // 64).bit_length(), _MAX_FILTER_BITS
    )
    slots = item_seeds.selectExpr(
        f"explode(array(seed & {n_bits - 1}, shiftright(seed, 32) & {n_bits - 1})) AS slot"
    )
    cells = slots.groupBy(shiftright("slot", 6).alias("cell"))
    cells = cells.agg(expr("bit_or(shiftleft(1L, int(slot & 63))) AS bits")).toArrow()
    bitmap = np.zeros(n_bits // 64, "<i8")
    bitmap[cells["cell"].to_numpy()] = cells["bits"].to_numpy()
    return item_seeds.sparkSession.sparkContext.broadcast(bitmap.view(np.uint8))


def _extract_benchmark_seeds(
    batches: Iterator[pa.RecordBatch], rule: OverlapRule
) -> Iterator[pa.RecordBatch]:
    """Yield each item's seeds, using the masks for its length, along with its required number of matching words."""
    for item_ids, words in _iter_word_slices(batches):
        lengths, length_indices = np.unique(words.counts, return_inverse=True)
        min_matches = np.array(
            [rule.needed(length) for length in lengths.tolist()], np.int32
        )[length_indices]
        masks_by_length = [
            rule.masks_for(length) if length else () for length in lengths.tolist()
        ]
        for mask in set().union(*masks_by_length):
            seeds = _hash_spaced_seeds(words.hashes, mask)
            uses_mask = np.array(
                [mask in length_masks for length_masks in masks_by_length]
            )[length_indices]
            positions, rows = _filter_in_bounds(
                words, np.flatnonzero(np.repeat(uses_mask, words.counts)), mask
            )
            batch = _build_seed_batch(
                item_ids, words, mask, seeds, positions, rows, rule.window
            )
            yield batch.append_column("needed", pa.array(min_matches[rows]))


def _extract_document_seeds(
    batches: Iterator[pa.RecordBatch], window: int, masks: list[str], wanted: Broadcast
) -> Iterator[pa.RecordBatch]:
    """Yield the document seeds that pass the broadcast Bloom filter ``wanted``."""
    for doc_ids, words in _iter_word_slices(batches):
        for mask in masks:
            seeds = _hash_spaced_seeds(words.hashes, mask)
            positions, rows = _filter_in_bounds(
                words, _probe_bloom_filter(wanted.value, seeds), mask
            )
            yield _build_seed_batch(
                doc_ids, words, mask, seeds, positions, rows, window
            )


def _iter_word_slices(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[pa.Array, Words]]:
    for batch in batches:
        for row_slice in slices_by_size(batch["text"], SLICE_BYTES):
            yield batch["owner"][row_slice], split_normalized_words(
                batch["text"][row_slice]
            )


def _filter_in_bounds(
    words: Words, positions: np.ndarray, mask: str
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start positions where the mask fits within a single text, and their row indices."""
    rows = np.searchsorted(words.offsets, positions, "right") - 1
    in_bounds = positions + len(mask) <= words.offsets[rows + 1]
    return positions[in_bounds], rows[in_bounds]


def _build_seed_batch(
    owner_ids: pa.Array,
    words: Words,
    mask: str,
    seeds: np.ndarray,
    positions: np.ndarray,
    rows: np.ndarray,
    window: int,
) -> pa.RecordBatch:
    """Build a record batch of the seeds at the given positions and their surrounding word hashes."""
    context_positions = positions[:, None] + np.arange(len(mask) - window, window)
    return pa.record_batch(
        {
            "owner": owner_ids.take(rows),
            "seed": seeds[positions],
            "mask": pa.repeat(mask, len(positions)),
            "place": (context_positions[:, 0] - words.offsets[rows]).astype(np.int32),
            "context": _get_context_hashes(words, rows, context_positions),
        }
    )


def _hash_spaced_seeds(word_hashes: np.ndarray, mask: str) -> np.ndarray:
    """Hash the words selected by the mask at every start position."""
    seeds = np.zeros(max(len(word_hashes) - len(mask) + 1, 0), np.uint64)
    for shift, bit in enumerate(mask):
        if bit == "1":
            seeds *= _HASH_MULTIPLIER
            seeds += word_hashes[shift : shift + len(seeds)]
    return mix64(seeds).view(np.int64)


def _probe_bloom_filter(bitmap: np.ndarray, seeds: np.ndarray) -> np.ndarray:
    """Return the positions of the seeds that have both bits set in the Bloom filter."""

    def is_set(hashes: np.ndarray) -> np.ndarray:
        slots = hashes & (8 * len(bitmap) - 1)
        return (bitmap[slots >> 3] >> (slots & 7).astype(np.uint8) & 1).view(bool)

    positions = np.flatnonzero(is_set(seeds))
    return positions[is_set(seeds[positions] >> 32)]


def _get_context_hashes(
    words: Words, rows: np.ndarray, positions: np.ndarray
) -> pa.Array:
    """Return a list of word hashes per row of ``positions``, with nulls for positions outside that row's text."""
    out_of_bounds = (positions < words.offsets[rows, None]) | (
        positions >= words.offsets[rows + 1, None]
    )
    hashes = pa.array(
        words.hashes.take(positions.ravel(), mode="clip").view(np.int64),
        mask=out_of_bounds.ravel(),
    )
    return pa.ListArray.from_arrays(
        np.arange(len(rows) + 1) * positions.shape[1], hashes
    )
