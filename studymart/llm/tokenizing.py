"""Byte-level BPE encoding of Arrow columns, producing the same token ids as the ``tokenizers`` library.

Text is split at boundaries that no token can span, and each distinct chunk in a batch is encoded only once.
The merges run in ``tiktoken``, which is several times faster, using ranks from the same vocabulary file.
"""

import json
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import tiktoken
from tokenizers import Tokenizer

from studymart.llm.arrays import (
    lengths_to_offsets,
    pack_binary,
    row_sums,
    unpack_binary,
)

# The byte-level pre-tokenizer regex, and the bytes that map to themselves in the vocabulary.
_SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
# Rank-based merging is quadratic in word length, so chunks longer than this fall back to ``tokenizers``.
_LONG_CHUNK_BYTES = 2048


class BatchEncoder:
    """Encodes text with the tokenizer defined by a ``tokenizer.json``, without adding special tokens."""

    def __init__(self, tokenizer_json: str):
        self._definition = tokenizer_json
        config = json.loads(tokenizer_json)
        pre_tokenizer = config["pre_tokenizer"] or {}
        options = (
            pre_tokenizer.get("type"),
            pre_tokenizer.get("add_prefix_space"),
            pre_tokenizer.get("use_regex", True),
        )
        if (
            config["normalizer"]
            or config["model"]["type"] != "BPE"
            or options != ("ByteLevel", False, True)
        ):
            raise ValueError(
                "only byte-level BPE without a normalizer or a prefix space is supported"
            )
        byte_decoder = {
            0x100 + index: byte
            for index, byte in enumerate(
                sorted(set(range(256)) - set(_PRINTABLE_BYTES))
            )
        }
        added_tokens = {
            token["content"]: token["id"] for token in config["added_tokens"]
        }
        vocabulary = config["model"]["vocab"].items()
        ranks = {
            token.translate(byte_decoder).encode("latin-1"): rank
            for token, rank in vocabulary
            if token not in added_tokens
        }
        self._ranked = tiktoken.Encoding(
            "ranks",
            pat_str=_SPLIT_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=added_tokens,
        )
        token_to_id = ranks | {
            token.encode(): token_id for token, token_id in added_tokens.items()
        }
        self._token_bytes = np.zeros(max(token_to_id.values()) + 1, np.int32)
        self._token_bytes[list(token_to_id.values())] = list(map(len, token_to_id))

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        return Tokenizer.from_str(self._definition)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return unsigned 32-bit token ids and per-text offsets. The texts must be valid UTF-8."""
        data, offsets = unpack_binary(texts)
        is_boundary = _find_safe_split_points(data)
        is_boundary[offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        chunks = pack_binary(data, boundaries).dictionary_encode()
        token_ids, token_offsets = self._encode_chunks(
            *unpack_binary(chunks.dictionary)
        )
        counts = row_sums(
            np.diff(token_offsets)[chunks.indices.to_numpy()],
            np.searchsorted(boundaries, offsets),
        )
        return unpack_binary(
            pack_binary(token_ids, token_offsets).take(chunks.indices), np.uint32
        )[0], lengths_to_offsets(counts)

    def _encode_chunks(
        self, data: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode adjacent chunks as one string where safe, then recover per-chunk offsets from token byte lengths."""
        is_long = np.append(np.diff(offsets) > _LONG_CHUNK_BYTES, True)
        boundaries = np.flatnonzero(
            ~_find_safe_split_points(data)[offsets] | is_long | np.roll(is_long, 1)
        )
        ids: list[int] = []
        for start, stop in pairwise(boundaries.tolist()):
            text = data[offsets[start] : offsets[stop]].tobytes().decode()
            if is_long[start]:
                ids += self._tokenizer.encode(text, add_special_tokens=False).ids
            else:
                ids += self._ranked.encode(text, allowed_special="all")
        token_ids = np.array(ids, np.uint32)
        return token_ids, np.searchsorted(
            lengths_to_offsets(self._token_bytes[token_ids]), offsets
        )


def _find_safe_split_points(data: np.ndarray) -> np.ndarray:
    """Return a mask over offsets 0 to ``len(data)``, true where a space or newline follows a known non-whitespace character."""
    whitespace = np.flatnonzero((data[3:] == ord(" ")) | (data[3:] == ord("\n")))
    last = data[2:][whitespace]
    second_last = data[1:][whitespace]
    third_last = data[whitespace]
    is_safe = np.zeros(len(data) + 1, bool)
    # Printable ASCII, two-byte characters from U+00C0 on, and three-byte characters from U+4000 on.
    is_safe[3:][whitespace] = (
        (last > 0x20) & (last < 0x7F) | (second_last >= 0xC3) | (third_last >= 0xE4)
    )
    return is_safe
