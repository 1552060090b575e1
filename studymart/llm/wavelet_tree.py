"""A Huffman-shaped wavelet tree, stored level by level (Claude, Navarro and Ordóñez, 2015)."""

import numpy as np

from studymart.llm.arrays import downcast_integers, lengths_to_offsets


class WaveletTree:
    """A sequence stored as one rank-indexed bitmap per bit of its symbols' Huffman codes.

    A symbol is stored only down to the level where its code ends, so the bitmaps use less than one bit per symbol
    above the sequence's entropy. Symbols are ordered by code length, then by value.
    """

    def __init__(self, symbols: np.ndarray, code_lengths: np.ndarray):
        self._lengths = code_lengths
        self._codes = _codes(code_lengths)
        self._levels = []
        for bit in range(code_lengths.max()):
            is_one = (self._codes[symbols] >> bit & 1).astype(bool)
            bitmap = np.packbits(
                np.pad(is_one, (0, 64 - len(is_one) % 64)), bitorder="little"
            ).view("<u8")
            rank_index = lengths_to_offsets(np.bitwise_count(bitmap)).astype(np.int32)
            num_terminal = np.count_nonzero(code_lengths[symbols] == bit + 1)
            self._levels.append(
                (bitmap, rank_index, len(symbols) - int(rank_index[-1]), num_terminal)
            )
            symbols = symbols[np.argsort(is_one, kind="stable")[num_terminal:]]

    @property
    def nbytes(self) -> int:
        bitmap_bytes = sum(
            bitmap.nbytes + rank_index.nbytes for bitmap, rank_index, *_ in self._levels
        )
        return bitmap_bytes + self._codes.nbytes + self._lengths.nbytes

    def sorted_position(self, symbols: np.ndarray, positions: np.ndarray) -> np.ndarray:
        """Count the stored symbols that sort before each query symbol, plus its occurrences before its position.

        The last axis of ``positions`` is aligned with ``symbols``.
        """
        # Sort by code length so that the symbols still active at each level form a suffix.
        order = np.argsort(self._lengths[symbols], kind="stable")
        level_starts = np.searchsorted(
            self._lengths[symbols[order]], np.arange(len(self._levels)), "right"
        )
        codes = self._codes[symbols[order]]
        positions = positions.take(order, axis=-1)
        level_offset = 0
        for bit, (bitmap, rank_index, num_zeros, num_terminal) in enumerate(
            self._levels
        ):
            level_positions = positions[..., level_starts[bit] :] - level_offset
            word_index = level_positions >> 6
            low_mask = (np.uint64(1) << (level_positions & 63).view(np.uint64)) - 1
            rank1 = rank_index[word_index] + np.bitwise_count(
                bitmap[word_index] & low_mask
            )
            level_positions -= rank1
            level_positions += (codes[level_starts[bit] :] >> bit & 1) * (
                num_zeros + rank1 - level_positions
            )
            positions[..., level_starts[bit] :] = level_positions + level_offset
            level_offset += num_terminal
        result = np.empty_like(positions)
        result[..., order] = positions
        return result


def compute_huffman_lengths(counts: np.ndarray) -> np.ndarray:
    """Compute each symbol's Huffman code length from the symbol frequencies.

    Each pass merges in pairs all trees that weigh no more than the lightest two combined, as no new tree can be lighter.
    """
    weights = counts
    tree_ids = np.arange(len(counts))
    lengths = np.zeros(len(counts), np.uint8)
    while len(weights) > 1:
        order = np.argsort(weights, kind="stable")
        weights = weights[order]
        tree_ids = np.argsort(order)[tree_ids]
        num_merged = np.searchsorted(weights, weights[0] + weights[1], "right") // 2 * 2
        lengths += tree_ids < num_merged
        tree_ids = np.where(
            tree_ids < num_merged, tree_ids // 2, tree_ids - num_merged // 2
        )
        weights = np.concatenate(
            [weights[:num_merged:2] + weights[1:num_merged:2], weights[num_merged:]]
        )
    return lengths


def _codes(lengths: np.ndarray) -> np.ndarray:
    """Assign LSB-first prefix codes of the given lengths so that codes ending at a level sort first in that level."""
    codes = np.zeros(len(lengths), np.int64)
    unused = np.zeros(1, np.int64)
    for bit in range(lengths.max()):
        unused = np.concatenate([unused, unused | 1 << bit])
        leaf_symbols = np.flatnonzero(lengths == bit + 1)
        codes[leaf_symbols], unused = (
            unused[: len(leaf_symbols)],
            unused[len(leaf_symbols) :],
        )
    return downcast_integers(codes)
