"""Remove passages that occur in an earlier document, using matching statistics over sharded FM-indexes.

Querying every shard with every document would be quadratic, so the data is partitioned by content:

1. A window's *anchor* is its minimizer: the minimum hash among its shorter word n-grams. Identical windows
   have the same anchor, and consecutive windows that share an anchor form a *passage*.
2. Each passage is routed to its anchor's shard, or skipped if no other document has that anchor.
3. Each shard builds an FM-index of its distinct passages and queries it with all its passages. The
   matching statistics give the intervals that are long enough and occur in an earlier document.
4. The intervals are joined back to their documents and removed.

Hashes are only used for partitioning. The index compares the actual words.
"""

from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when
from pyspark.sql.types import StructType

from studymart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    row_sums,
    offsets_to_row_indices,
    find_run_offsets,
)
from studymart.llm.blocks import (
    BLOCK_BYTES,
    DocumentBlocks,
    repartition_round_robin,
    quantize_frequency,
)
from studymart.llm.fm_index import FmIndex
from studymart.llm.words import Words

MIN_WORDS = 50
# Anchors shared by more documents than this are hot keys; their passages are spread across shards to limit skew.
HOT_DOCUMENT_THRESHOLD = 512

_SHARDS_PER_BLOCK = 2
_PASSAGE_SCHEMA = "shard int, owner long, block int, row int, start int, passage binary"
_INTERVAL_SCHEMA = "block int, row int, start int, length int"
_RESULT_SCHEMA = "text string, n_words long, n_removed long, spans array<struct<start: long, length: long>>"


def find_duplicate_spans(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    block_bytes: int = BLOCK_BYTES,
    hot_threshold: int = HOT_DOCUMENT_THRESHOLD,
) -> DataFrame:
    """Find and remove every span of at least ``min_words`` words that also occurs in a document with a smaller id.

    Words are split on ASCII whitespace and compared exactly, and spans are matched against the original input.
    Each output row has ``doc_id``, the remaining ``text`` with its spacing preserved, ``n_words``, ``n_removed``
    and the removed ``spans``, measured in words. Null text stays null and has no words. Rows with the same id
    are processed separately and are not deduplicated against each other. Null ids sort last.
    ``block_bytes`` and ``hot_threshold`` are tuning parameters and do not affect the result.
    """
    rows = docs.select(col("doc_id").cast("long"), col("text").cast("string"))
    return _deduplicate_substrings(
        rows, "doc_id", min_words, block_bytes, hot_threshold
    )


def remove_duplicate_spans(
    docs: DataFrame, min_words: int = MIN_WORDS, length_column: str | None = None
) -> DataFrame:
    """Remove duplicate spans as in ``find_duplicate_spans``, preserving all input columns.

    Documents whose words are all removed are dropped. For modified texts, ``length_column`` is set to
    the new character count.
    """
    document = struct("*").withField("text", lit("")).alias("document")
    rows = docs.select(col("doc_id").cast("long"), col("text").cast("string"), document)
    deduplicated = _deduplicate_substrings(
        rows, "document", min_words, BLOCK_BYTES, HOT_DOCUMENT_THRESHOLD
    )
    restored = col("document").withField("text", col("text"))
    if length_column:
        length = when(
            col("n_removed") > 0,
            F.length("text").cast(docs.schema[length_column].dataType),
        )
        restored = restored.withField(
            length_column, length.otherwise(col("document")[length_column])
        )
    return (
        deduplicated.filter("n_removed = 0 OR n_removed < n_words")
        .select(restored.alias("document"))
        .select("document.*")
    )


def _deduplicate_substrings(
    rows: DataFrame, carried: str, min_words: int, block_bytes: int, hot_threshold: int
) -> DataFrame:
    if min_words < 1:
        raise ValueError("min_words must be at least 1")
    blocks = DocumentBlocks(rows, block_bytes)
    shards = _SHARDS_PER_BLOCK * blocks.count
    route = partial(_route, shards=shards, hot_level=quantize_frequency(hot_threshold))
    passages = blocks.with_frequencies(
        partial(_Passages, window=min_words), route, _PASSAGE_SCHEMA
    )
    by_shard = repartition_round_robin(passages, "shard", shards).groupBy("shard")
    intervals = by_shard.applyInArrow(
        lambda shard: _find_duplicate_intervals(shard, min_words), _INTERVAL_SCHEMA
    )
    schema = StructType([rows.schema[carried], *StructType.fromDDL(_RESULT_SCHEMA)])
    return blocks.meet(intervals, partial(_remove_spans, carried=carried), schema)


class _Passages:
    """The passages of one block, as parallel arrays of ``first`` word index, ``length``, ``row`` and ``anchor``."""

    def __init__(self, block: pa.Table, window: int):
        self.block = block
        self.window = window
        self.words = Words(block["text"])
        self.owners = block["doc_id"].fill_null(np.iinfo(np.int64).max).to_numpy()
        anchor_words = max(window // 2, 1)
        ngrams_per_window = window - anchor_words + 1
        starts, offsets = self.words.windows(window)
        hashes = self.words.sequence_hashes(
            np.arange(len(self.words.starts) - anchor_words + 1), anchor_words
        )
        anchors = _sliding_minimum(hashes, ngrams_per_window)[starts]
        rows = offsets_to_row_indices(offsets)

        # In repetitive text an anchor can repeat indefinitely, so cap each passage at ``ngrams_per_window`` windows.
        run_lengths = np.diff(find_run_offsets(anchors, rows))
        boundaries = np.flatnonzero(
            concat_ranges(np.zeros_like(run_lengths), run_lengths) % ngrams_per_window
            == 0
        )
        self.first = starts[boundaries]
        self.length = np.diff(boundaries, append=len(starts)) + window - 1
        self.row = rows[boundaries]
        self.anchor = mix64(anchors[boundaries])
        row_anchor_keys = self.anchor + mix64(self.row.astype(np.uint64))
        _, unique_indices, self.key_of = np.unique(
            row_anchor_keys, return_index=True, return_inverse=True
        )
        self.keys = self.anchor[unique_indices]


def _sliding_minimum(values: np.ndarray, width: int) -> np.ndarray:
    current_width = 1
    while current_width < width:
        step = min(current_width, width - current_width)
        values = np.minimum(values[:-step], values[step:])
        current_width = current_width + step
    return values


def _route(
    passages: _Passages, levels: np.ndarray, shards: int, hot_level: int
) -> pa.Table:
    """Assign each candidate passage to a shard that co-locates it with an earlier occurrence, if one exists.

    For hot anchors, duplicates within the block are routed to a separate shard, and only the earliest occurrence
    is processed further. It is split into individual windows, which are deduplicated the same way and then
    partitioned by their own hash.
    """
    words = passages.words
    block_id = passages.block["block"][0]
    levels = levels[passages.key_of]
    spans = np.stack([passages.first, passages.length, passages.row])
    route_by_anchor = (levels > 0) & (levels <= hot_level)
    routed = [spans[:, route_by_anchor]]
    routed_keys = [passages.anchor[route_by_anchor]]

    def route_local_duplicates(hot_spans: np.ndarray) -> np.ndarray:
        content_hashes = words.sequence_hashes(hot_spans[0], hot_spans[1])
        duplicates, earliest = _find_exact_duplicates(
            content_hashes, passages.owners[hot_spans[2]]
        )
        routed.append(hot_spans[:, duplicates])
        routed_keys.append(mix64(content_hashes[duplicates] + block_id.as_py()))
        return hot_spans[:, earliest]

    starts, lengths, rows = route_local_duplicates(spans[:, levels > hot_level])
    counts = lengths - passages.window + 1
    windows = np.stack(
        [
            concat_ranges(starts, counts),
            np.full(counts.sum(), passages.window),
            np.repeat(rows, counts),
        ]
    )
    windows = route_local_duplicates(windows)
    starts, lengths, rows = np.hstack([*routed, windows])
    shard_keys = np.concatenate(
        [*routed_keys, words.sequence_hashes(windows[0], windows[1])]
    )
    return pa.table(
        {
            "shard": (shard_keys % shards).astype(np.int32),
            "owner": passages.owners[rows],
            "block": pa.repeat(block_id, len(rows)),
            "row": rows.astype(np.int32),
            "start": (starts - words.offsets[rows]).astype(np.int32),
            "passage": words.passages(starts, lengths),
        }
    )


def _find_exact_duplicates(
    content_hashes: np.ndarray, doc_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Group entries by content hash and return two index arrays.

    The first holds every entry that also occurs in an earlier document, plus one earliest entry for each
    such group. The second holds all entries from the earliest document of every group.
    """
    order = np.lexsort((doc_ids, content_hashes))
    runs = find_run_offsets(content_hashes[order])
    first_in_group = order[runs[offsets_to_row_indices(runs)]]
    is_duplicate = doc_ids[order] > doc_ids[first_in_group]
    return (
        np.concatenate([order[is_duplicate], np.unique(first_in_group[is_duplicate])]),
        order[~is_duplicate],
    )


def _find_duplicate_intervals(shard: pa.Table, min_words: int) -> pa.Table:
    """Return the maximal intervals of at least ``min_words`` words that each passage shares with an earlier document."""
    encoded = shard["passage"].combine_chunks().dictionary_encode()
    passage_ids = encoded.indices.to_numpy()
    doc_ids = shard["owner"].to_numpy()
    min_doc_ids = np.full(len(encoded.dictionary), np.iinfo(np.int64).max)
    np.minimum.at(min_doc_ids, passage_ids, doc_ids)
    words = Words(encoded.dictionary)
    symbols = words.vocabulary()[1]
    index = FmIndex(symbols, words.offsets, min_doc_ids)

    # All later documents containing a passage get the same result, so each passage is queried at most twice.
    _, query_rows, query_ids = np.unique(
        2 * passage_ids + (doc_ids > min_doc_ids[passage_ids]),
        return_index=True,
        return_inverse=True,
    )
    sizes = words.counts[passage_ids[query_rows]]
    offsets = lengths_to_offsets(sizes)
    lengths = index.matching_statistics(
        symbols[concat_ranges(words.offsets[passage_ids[query_rows]], sizes)],
        offsets,
        doc_ids[query_rows],
    )
    match_starts = np.flatnonzero(
        (lengths >= min_words) & (np.diff(lengths, prepend=0) >= 0)
    )

    match_offsets = np.searchsorted(match_starts, offsets)
    counts = np.diff(match_offsets)[query_ids]
    match_starts = match_starts[concat_ranges(match_offsets[query_ids], counts)]
    rows = offsets_to_row_indices(lengths_to_offsets(counts))
    starts = shard["start"].to_numpy()[rows] + match_starts - offsets[query_ids[rows]]
    matches = shard.select(["block", "row"]).take(rows)
    return matches.append_column("start", pa.array(starts, pa.int32())).append_column(
        "length", pa.array(lengths[match_starts])
    )


def _remove_spans(block: pa.Table, intervals: pa.Table, carried: str) -> pa.Table:
    """Merge each document's intervals into spans, and remove them along with their trailing whitespace."""
    words = Words(block["text"])
    starts = words.offsets[intervals["row"].to_numpy()] + intervals["start"].to_numpy()
    start_counts = np.bincount(starts, minlength=len(words.starts) + 1)
    stop_counts = np.bincount(
        starts + intervals["length"].to_numpy(), minlength=len(start_counts)
    )
    is_removed = np.cumsum(start_counts - stop_counts)[:-1] > 0
    word_rows = offsets_to_row_indices(words.offsets)
    runs = find_run_offsets(is_removed, word_rows)
    starts = runs[:-1][is_removed[runs[:-1]]]
    stops = runs[1:][is_removed[runs[:-1]]]
    span_rows = word_rows[starts]

    text_ends = words.text_offsets[1:] - 1
    byte_starts = words.starts[starts]
    byte_lengths = (
        np.minimum(
            np.append(words.starts, len(words.data))[stops], text_ends[span_rows]
        )
        - byte_starts
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[concat_ranges(byte_starts, byte_lengths)] = keep_mask[text_ends] = False
    span_offsets = np.searchsorted(span_rows, np.arange(len(block) + 1))
    remaining_bytes = (
        np.diff(words.text_offsets) - 1 - row_sums(byte_lengths, span_offsets)
    )
    texts = pack_binary(
        words.data[keep_mask], lengths_to_offsets(remaining_bytes)
    ).view(pa.string())
    spans = pa.StructArray.from_arrays(
        [starts - words.offsets[span_rows], stops - starts], ["start", "length"]
    )
    return pa.table(
        {
            carried: block[carried],
            "text": pc.if_else(block["text"].is_valid(), texts, block["text"]),
            "n_words": words.counts,
            "n_removed": row_sums(stops - starts, span_offsets),
            "spans": pa.ListArray.from_arrays(span_offsets.astype(np.int32), spans),
        }
    )
