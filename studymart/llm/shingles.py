"""Word shingle sets and pairwise Jaccard comparison within a tile."""

from collections.abc import Iterator
from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from studymart.llm.arrays import (
    distinct_per_row,
    lengths_to_offsets,
    concat_ranges,
    offsets_to_row_indices,
)
from studymart.llm.words import Words

_BITMAP_BITS_PER_SHINGLE = 4


@dataclass(frozen=True)
class Similarity:
    """Similarity criterion: a Jaccard index of at least ``threshold`` over shingles of ``shingle_words`` words.

    Words are split on ASCII whitespace, and ASCII letters are lowercased. A text shorter than the shingle size
    forms a single shingle, and a text with no words never matches. Shingles are 64-bit hashes; the threshold
    is applied exactly.
    """

    shingle_words: int = 5
    threshold: float = 0.8

    def __post_init__(self):
        if self.shingle_words < 1 or not 0 < self.threshold <= 1:
            raise ValueError(
                "shingles need at least one word, and the threshold must be above 0 and at most 1"
            )

    @property
    def ratio(self) -> tuple[int, int]:
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def smallest_partner(self, sizes: np.ndarray) -> np.ndarray:
        """Return the minimum number of shingles that a set of each size must share with any similar set."""
        numerator, denominator = self.ratio
        return -(-sizes * numerator // denominator)


class ShingleSets:
    """The sorted distinct shingles of each text. Text ``i`` has ``keys[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, texts: pa.Array | pa.ChunkedArray, shingle_words: int):
        words = Words(pc.ascii_lower(texts))
        widths = np.minimum(words.counts, shingle_words)
        counts = np.where(widths > 0, words.counts - widths + 1, 0)
        hashes = words.sequence_hashes(
            concat_ranges(words.offsets[:-1], counts), np.repeat(widths, counts)
        )
        self.keys, self.offsets, _ = distinct_per_row(
            hashes, lengths_to_offsets(counts)
        )
        self.sizes = np.diff(self.offsets)

    def part(self, row: int) -> slice:
        return slice(self.offsets[row], self.offsets[row + 1])

    def overlap(self, row: int, other_row: int) -> int:
        """Return the exact intersection size of two sorted shingle sets."""
        left = self.keys[self.part(row)]
        right = self.keys[self.part(other_row)]
        return int(
            np.count_nonzero(left.take(left.searchsorted(right), mode="clip") == right)
        )

    def bitmaps(self) -> np.ndarray:
        """Return one fixed-width bitmap signature per set, in which each shingle sets the bit it hashes to."""
        num_bits = (
            64 << int(_BITMAP_BITS_PER_SHINGLE * self.sizes.mean() // 128).bit_length()
        )
        signatures = np.zeros((len(self.sizes), num_bits), bool)
        signatures[offsets_to_row_indices(self.offsets), self.keys & (num_bits - 1)] = (
            True
        )
        return np.packbits(signatures, axis=1).view(np.uint64)


class Tile:
    """A batch of texts to compare pairwise, in ascending order of shingle set size.

    Texts with ``side`` 0 are compared with all others; otherwise only texts on opposite sides are compared.
    """

    def __init__(
        self, texts: pa.ChunkedArray, sides: np.ndarray, similarity: Similarity
    ):
        self._sets = ShingleSets(texts, similarity.shingle_words)
        self._sides = sides
        self._numerator, self._denominator = similarity.ratio
        self._band_starts = np.searchsorted(
            self._sets.sizes, similarity.smallest_partner(self._sets.sizes)
        )
        self._bitmaps = self._sets.bitmaps()

    def links(self) -> Iterator[tuple[int, int, float]]:
        """Yield every similar pair with its Jaccard index."""
        unique_labels = np.arange(len(self._sides))
        for row in range(1, len(unique_labels)):
            for other_row in self._candidates(row, unique_labels):
                if jaccard := self._verified(row, other_row):
                    yield row, other_row, jaccard

    def groups(self, labels: np.ndarray) -> np.ndarray:
        """Return the minimum label in each text's connected component. Texts that already share a label are not compared."""
        labels = labels.copy()
        for row in range(1, len(labels)):
            candidates = self._candidates(row, labels)
            while len(candidates):
                other_row = candidates[0]
                candidates = candidates[1:]
                if self._verified(row, other_row):
                    min_label, max_label = sorted((labels[row], labels[other_row]))
                    labels[labels == max_label] = min_label
                    candidates = candidates[labels[candidates] != min_label]
        return labels

    def _candidates(self, row: int, labels: np.ndarray) -> np.ndarray:
        """Return earlier rows with a different label that pass the size and bitmap filters, by ascending Hamming distance.

        Each bit that differs between two signatures implies a shingle present in only one of the sets,
        which gives an upper bound on their overlap (Sandes, Teodoro and Melo, 2020).
        """
        size_band = slice(self._band_starts[row], row)
        is_eligible = (labels[size_band] != labels[row]) & (
            self._sides[size_band] * self._sides[row] <= 0
        )
        candidates = size_band.start + np.flatnonzero(is_eligible)
        distances = np.bitwise_count(
            self._bitmaps[candidates] ^ self._bitmaps[row]
        ).sum(axis=1, dtype=np.int64)
        total_size = self._sets.sizes[candidates] + self._sets.sizes[row]
        may_match = self._reaches((total_size - distances) // 2, total_size)
        return candidates[may_match][np.argsort(distances[may_match])]

    def _verified(self, row: int, other_row: int) -> float:
        """Return the Jaccard index if it meets the threshold, otherwise 0."""
        overlap = self._sets.overlap(row, other_row)
        total_size = int(self._sets.sizes[row] + self._sets.sizes[other_row])
        return (
            overlap / (total_size - overlap)
            if self._reaches(overlap, total_size)
            else 0.0
        )

    def _reaches(self, overlap, total_size):
        return overlap * self._denominator >= (total_size - overlap) * self._numerator
