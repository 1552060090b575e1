import heapq

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from studymart.llm.wavelet_tree import WaveletTree, compute_huffman_lengths


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 10**6), min_size=1, max_size=60))
def test_encoded_size_matches_heap_based_huffman(counts):
    heap, expected_bits = sorted(counts), 0
    while len(heap) > 1:
        merged = heapq.heappop(heap) + heapq.heappop(heap)
        heapq.heappush(heap, merged)
        expected_bits += merged
    lengths = compute_huffman_lengths(np.array(counts))
    assert lengths @ np.array(counts) == expected_bits
    assert sum(1 << (64 - length) for length in lengths.tolist()) == 1 << 64


@settings(deadline=None, database=None)
@given(st.lists(st.integers(0, 2) | st.integers(0, 300), min_size=1, max_size=200))
def test_sorted_positions_match_brute_force(symbols):
    lengths = compute_huffman_lengths(np.bincount(symbols))
    entries = [(lengths[symbol], symbol, pos) for pos, symbol in enumerate(symbols)]
    queries = [
        *zip(reversed(symbols), range(len(symbols))),
        (symbols[0], len(symbols)),
        (0, len(symbols)),
    ]
    expected = [
        sum(entry < (lengths[symbol], symbol, pos) for entry in entries)
        for symbol, pos in queries
    ]
    assert (
        WaveletTree(np.array(symbols), lengths)
        .sorted_position(*np.array(queries).T)
        .tolist()
        == expected
    )


def test_memory_usage_scales_with_entropy_not_alphabet_size():
    symbols = np.concatenate([np.zeros(200_000, int), np.arange(1024)])
    assert 8 * WaveletTree(
        symbols, compute_huffman_lengths(np.bincount(symbols))
    ).nbytes < 2 * len(symbols)
