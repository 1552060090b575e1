"""A compressed FM-index over the integer sequences of one shard, with vectorized multi-pattern search.

See Ferragina and Manzini (2000) for the index, and Ohlebusch, Gog and Kügel (2010) for matching statistics
by backward search.
"""

import numpy as np

from studymart.llm.arrays import downcast_integers
from studymart.llm.wavelet_tree import WaveletTree, compute_huffman_lengths


class FmIndex:
    """An index over sequences of non-negative symbols. Each sequence has an integer owner id.

    Sequences are stored only as their Burrows-Wheeler transform in an entropy-coded wavelet tree, without a
    suffix array. A match is a range of sorted suffixes. The longest common prefix (LCP) array is used to widen
    the range, and per-suffix owner ranks identify its owners. Both use the smallest integer type that fits.
    """

    def __init__(self, symbols: np.ndarray, offsets: np.ndarray, owner_ids: np.ndarray):
        text = np.insert(symbols + 1, offsets[1:], 0)
        code_lengths = compute_huffman_lengths(np.bincount(text))
        tree_order = np.argsort(np.argsort(code_lengths, kind="stable"))
        suffix_array, lcp = _build_suffix_array(tree_order[text], is_end=text == 0)
        self._size = len(text)
        self._transform = WaveletTree(text[suffix_array - 1], code_lengths)
        self._common = _MinSegmentTree(lcp)
        self._owners, ranks = np.unique(owner_ids, return_inverse=True)
        self._owner_ranks = _MinSegmentTree(
            np.repeat(ranks, np.diff(offsets) + 1)[suffix_array]
        )

    @property
    def nbytes(self) -> int:
        return sum(
            part.nbytes
            for part in (self._transform, self._common, self._owners, self._owner_ranks)
        )

    def matching_statistics(
        self, symbols: np.ndarray, offsets: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return the length of the longest match starting at each position of each pattern.

        Only sequences with an owner id below the pattern's limit can match. Patterns must consist of indexed
        symbols and are scanned from right to left. A match that cannot be extended is shortened until it can.
        """
        statistics = np.zeros(len(symbols), np.int32)
        limits = np.searchsorted(self._owners, limits)
        patterns = np.flatnonzero(np.diff(offsets))
        positions = offsets[patterns + 1] - 1
        lengths = np.zeros(len(patterns), np.int64)
        bounds = np.repeat([[0], [self._size]], len(patterns), axis=1)
        while len(patterns):
            extended_bounds = self._transform.sorted_position(
                symbols[positions] + 1, bounds
            )
            found = self._owner_ranks.any_below(*extended_bounds, limits[patterns])
            to_shorten = ~found & (lengths > 0)
            bounds = np.where(found, extended_bounds, bounds)
            lengths += found
            statistics[positions] = lengths
            positions -= ~to_shorten
            lengths[to_shorten], bounds[0, to_shorten], bounds[1, to_shorten] = (
                self._shorten(*bounds[:, to_shorten])
            )
            active = positions >= offsets[patterns]
            patterns = patterns[active]
            positions = positions[active]
            lengths = lengths[active]
            bounds = bounds.compress(active, axis=1)
        return statistics

    def _shorten(
        self, low: np.ndarray, high: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the length and suffix range of the longest prefix that occurs more often than the full match."""
        length = np.maximum(self._common.values[low], self._common.values[high])
        parent_low = np.zeros_like(low)
        parent_high = np.full_like(high, self._size)
        nonzero = np.flatnonzero(length)
        parent_low[nonzero] = self._common.nearest_below(
            low[nonzero], length[nonzero], -1
        )
        parent_high[nonzero] = self._common.nearest_below(
            high[nonzero], length[nonzero], 1
        )
        return length, parent_low, parent_high


class _MinSegmentTree:
    """A segment tree with ``values`` as leaves, where node ``i`` is the minimum of nodes ``2i`` and ``2i + 1``."""

    def __init__(self, values: np.ndarray):
        self._tree = np.tile(downcast_integers(values), 2)
        stop = len(values)
        self.values, self.nbytes = self._tree[stop:], self._tree.nbytes
        while stop > 1:
            start = (stop + 1) // 2
            children = self._tree[2 * start : 2 * stop]
            self._tree[start:stop] = np.minimum(children[::2], children[1::2])
            stop = start

    def any_below(
        self, low: np.ndarray, high: np.ndarray, limits: np.ndarray
    ) -> np.ndarray:
        """Return whether each range ``[low, high)`` contains a value below its limit."""
        found = np.zeros(len(low), bool)
        active = np.flatnonzero(low < high)
        low = low[active] + len(self.values)
        high = high[active] + len(self.values)
        while len(active):
            found[active] = hit = (
                np.minimum(self._tree[low], self._tree[high - 1]) < limits[active]
            )
            low, high = (low + 1) >> 1, high >> 1
            unresolved = np.flatnonzero(~hit & (low < high))
            active = active[unresolved]
            low = low[unresolved]
            high = high[unresolved]
        return found

    def nearest_below(
        self, positions: np.ndarray, limits: np.ndarray, step: int
    ) -> np.ndarray:
        """Find the nearest index in direction ``step`` (1 or -1) with a value below the limit. One must exist."""
        nodes = positions + len(self.values)
        near_child_offset = int(step < 0)
        ascending = np.arange(len(nodes))
        while len(
            ascending := ascending[self._tree[nodes[ascending]] >= limits[ascending]]
        ):
            adjacent = nodes[ascending] + step
            nodes[ascending] = adjacent >> (adjacent & 1 == near_child_offset)
        descending = np.arange(len(nodes))
        while len(descending := descending[nodes[descending] < len(self.values)]):
            near_children = 2 * nodes[descending] + near_child_offset
            nodes[descending] = near_children ^ (
                self._tree[near_children] >= limits[descending]
            )
        return nodes - len(self.values)


def _build_suffix_array(
    text: np.ndarray, is_end: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Build the suffix array by prefix doubling, along with each suffix's LCP length with its predecessor.

    Each sequence terminator is treated as a unique symbol. The LCP array is padded with -1 at both ends.
    """
    size, ranks_by_level = len(text), []
    keys = text * size + is_end * np.arange(size)
    while True:
        unique_keys, ranks = np.unique(keys, return_inverse=True)
        if len(unique_keys) == size:
            break
        keys = ranks * size + np.roll(ranks, -(1 << len(ranks_by_level)))
        ranks_by_level.append(ranks.astype(np.int32))
    suffix_array = np.empty(size, np.int64)
    suffix_array[ranks] = np.arange(size)
    lcp = np.zeros(size - 1, np.int32)
    for level, ranks in reversed(list(enumerate(ranks_by_level))):
        lcp += (
            ranks[suffix_array[:-1] + lcp] == ranks[suffix_array[1:] + lcp]
        ) * np.int32(1 << level)
    return suffix_array, np.pad(lcp, 1, constant_values=-1)
