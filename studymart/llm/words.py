"""Vectorized tokenization and hashing of Arrow text columns, without creating a Python object per word."""

import string
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column
from pyspark.sql.functions import coalesce, lit, make_valid_utf8

from studymart.llm.arrays import (
    mix64,
    lengths_to_offsets,
    pack_binary,
    concat_ranges,
    unpack_binary,
)

WHITESPACE = b" \t\n\v\f\r"
# Process text in slices of this size so that intermediate arrays fit in the CPU cache.
SLICE_BYTES = 1 << 20

_HASH_BASE = 0x9E3779B97F4A7C15
_INVERSE_HASH_BASE = pow(_HASH_BASE, -1, 1 << 64)
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)
_LONG_WORD_BYTES = 32


class Words:
    """A text column tokenized into words on the ``separators`` bytes. A null text has no words.

    Words are indexed across the whole column. Text ``i`` contains words ``offsets[i] .. offsets[i + 1]``,
    and word ``k`` is ``data[starts[k]:ends[k]]``. Every text in ``data`` is followed by a space.
    """

    def __init__(
        self, texts: pa.Array | pa.ChunkedArray, separators: bytes = WHITESPACE
    ):
        padded_texts = pc.binary_join_element_wise(
            texts.cast(pa.binary()), b"", b" ", null_handling="replace"
        )
        self.data, self.text_offsets = unpack_binary(padded_texts)
        in_word = self.data.tobytes().translate(
            bytes(byte not in separators for byte in range(256))
        )
        self._in_word = np.frombuffer(in_word, bool)
        boundaries = np.flatnonzero(np.diff(self._in_word, prepend=False))
        self.starts = boundaries[0::2].copy()
        self.ends = boundaries[1::2].copy()
        self.offsets = np.searchsorted(self.starts, self.text_offsets)
        self.counts = np.diff(self.offsets)

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each word."""
        return self._hash_bytes(self.ends - self.starts)

    def stem_hashes(self, length: int) -> np.ndarray:
        """Return a 64-bit hash of each word's first ``length`` bytes."""
        return mix64(
            self._hash_bytes(np.minimum(self.ends - self.starts, length)) + length
        )

    def _hash_bytes(self, lengths: np.ndarray) -> np.ndarray:
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        hashes = lengths.astype(np.uint64) * _HASH_BASE
        pending = slice(None)
        for offset in range(0, _LONG_WORD_BYTES, 8):
            masks = _LOW_BYTE_MASKS[np.minimum(lengths[pending] - offset, 8)]
            hashes[pending] = mix64(
                hashes[pending] ^ (uint64_view[self.starts[pending] + offset] & masks)
            )
            pending = np.flatnonzero(lengths > offset + 8)
        for index in pending:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] :][: lengths[index]]
            )
        return hashes

    @cached_property
    def _polynomial(self) -> tuple[np.ndarray, np.ndarray]:
        prefix_sums = np.zeros(len(self.starts) + 1, np.uint64)
        np.cumsum(
            self.hashes * np.cumprod(np.full(len(self.starts), _HASH_BASE, np.uint64)),
            out=prefix_sums[1:],
        )
        return prefix_sums, np.cumprod(
            np.full(len(prefix_sums), _INVERSE_HASH_BASE, np.uint64)
        )

    def sequence_hashes(
        self, start: np.ndarray, length: np.ndarray | int
    ) -> np.ndarray:
        """Return a 64-bit rolling hash of the ``length`` words at each ``start``, in constant time for any length."""
        prefix_sums, inverse_powers = self._polynomial
        return mix64(
            (prefix_sums[start + length] - prefix_sums[start]) * inverse_powers[start]
        )

    def windows(self, length: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the start index of every n-gram of ``length`` words within a text, with per-text offsets."""
        counts = np.maximum(self.counts - length + 1, 0)
        return concat_ranges(self.offsets[:-1], counts), lengths_to_offsets(counts)

    def vocabulary(self) -> tuple[pa.Array, np.ndarray]:
        """Return the distinct words as a binary array, and each word's index into it."""
        encoded = pack_binary(
            self.data[self._in_word], lengths_to_offsets(self.ends - self.starts)
        ).dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def passages(self, start: np.ndarray, length: np.ndarray) -> pa.Array:
        """Return the verbatim text of the ``length`` words at each ``start`` as a binary array."""
        byte_starts = self.starts[start]
        sizes = self.ends[start + length - 1] - byte_starts
        views = pa.LargeListViewArray.from_arrays(
            byte_starts, sizes, pa.array(self.data)
        )
        return pack_binary(views.flatten().to_numpy(), lengths_to_offsets(sizes))


def sanitize_text(text: Column | str) -> Column:
    """Replace invalid UTF-8 sequences and convert null to the empty string."""
    return coalesce(make_valid_utf8(text), lit(""))


def split_normalized_words(texts: pa.Array) -> Words:
    """Lower-case the output of ``sanitize_text`` and split it on whitespace and ASCII punctuation."""
    return Words(pc.utf8_lower(texts), WHITESPACE + string.punctuation.encode())
