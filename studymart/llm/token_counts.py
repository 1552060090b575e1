"""Count greedy WordPiece tokens in linear time, without materialising them (based on Song et al., 2021).

Greedy WordPiece tokenisation takes the longest vocabulary match at each position in a word. A naive
implementation rescans bytes after every token. This automaton never backtracks: when a byte has no edge in
the vocabulary trie, a failure link gives the number of completed tokens and the node to resume from.
"""

from collections import deque
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from studymart.llm.arrays import row_sums, slices_by_size
from studymart.llm.words import Words

CONTINUATION_PREFIX = "##"

_WORD_START, _INSIDE_WORD, _NO_LINK = 0, 1, -1
# Bytes of text per slice. Each distinct word is processed only once per slice.
_SLICE_BYTES = 8 << 20


def load_word_pieces(model_path: str) -> list[str]:
    """Load the non-special pieces of a SentencePiece model, prefixing continuation pieces with ``##``."""
    model = sentencepiece.SentencePieceProcessor(model_file=model_path)
    special_checks = (model.is_control, model.is_unknown, model.is_byte)
    pieces = [
        model.id_to_piece(piece_id)
        for piece_id in range(len(model))
        if not any(check(piece_id) for check in special_checks)
    ]
    word_pieces = [
        piece[1:] if piece.startswith("▁") else CONTINUATION_PREFIX + piece
        for piece in pieces
    ]
    return [piece for piece in word_pieces if piece and "▁" not in piece]


class PieceCounter:
    """A byte trie of a WordPiece vocabulary, with a failure link and a failure pop count at each node."""

    def __init__(self, vocabulary: Iterable[str]):
        self._edges: dict[int, int] = {}
        children: list[list[tuple[int, int]]] = [[], []]
        terminal_nodes = set()
        for piece in vocabulary:
            is_continuation = (
                piece.startswith(CONTINUATION_PREFIX) and piece != CONTINUATION_PREFIX
            )
            node = _INSIDE_WORD if is_continuation else _WORD_START
            for byte in piece[len(CONTINUATION_PREFIX) * is_continuation :].encode():
                if node << 8 | byte not in self._edges:
                    self._edges[node << 8 | byte] = len(children)
                    children[node].append((byte, len(children)))
                    children.append([])
                node = self._edges[node << 8 | byte]
            terminal_nodes.add(node)

        self._links = [_NO_LINK] * len(children)
        self._pops = [0] * len(children)
        queue = deque([_WORD_START, _INSIDE_WORD])
        while queue:
            parent = queue.popleft()
            for byte, node in children[parent]:
                queue.append(node)
                if node in terminal_nodes:
                    self._links[node], self._pops[node] = _INSIDE_WORD, 1
                    continue
                fallback = self._links[parent]
                pops = self._pops[parent]
                while fallback != _NO_LINK and fallback << 8 | byte not in self._edges:
                    fallback, pops = self._links[fallback], pops + self._pops[fallback]
                if fallback != _NO_LINK:
                    self._links[node], self._pops[node] = (
                        self._edges[fallback << 8 | byte],
                        pops,
                    )

    def pieces_in(self, word: bytes) -> int:
        """Return the number of pieces in a word, or 0 if greedy tokenisation fails."""
        edges = self._edges
        links = self._links
        pops = self._pops
        node, count = _WORD_START, 0
        for byte in word:
            while (next_node := edges.get(node << 8 | byte)) is None:
                node, count = links[node], count + pops[node]
                if node == _NO_LINK:
                    return 0
            node = next_node
        while node != _INSIDE_WORD:
            node, count = links[node], count + pops[node]
            if node == _NO_LINK:
                return 0
        return count

    def count(self, text: Column) -> Column:
        """Return a struct of ``n_words``, ``n_tokens`` and ``n_unknown`` for the full text, all 0 if it is null or empty.

        Words are split on ASCII whitespace and have no length limit. A word that cannot be tokenised counts
        as one unknown token.
        """

        @arrow_udf("n_words long, n_tokens long, n_unknown long")
        def count_tokens(texts: pa.Array) -> pa.Array:
            counts = np.hstack(
                [
                    self._count_all(Words(texts[part]))
                    for part in slices_by_size(texts, _SLICE_BYTES)
                ]
            )
            return pa.StructArray.from_arrays(
                list(counts), ["n_words", "n_tokens", "n_unknown"]
            )

        return count_tokens(text.cast("string"))

    def _count_all(self, words: Words) -> np.ndarray:
        distinct_words, word_ids = words.vocabulary()
        piece_counts = np.fromiter(
            map(self.pieces_in, distinct_words.to_numpy(zero_copy_only=False)), np.int32
        )[word_ids]
        unknown_counts = row_sums(piece_counts == 0, words.offsets)
        return np.stack(
            [
                words.counts,
                row_sums(piece_counts, words.offsets) + unknown_counts,
                unknown_counts,
            ]
        )
