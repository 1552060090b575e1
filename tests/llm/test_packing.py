import math
import zlib
from collections import defaultdict
from functools import cache
from itertools import accumulate
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from studymart.llm import jobs
from studymart.llm.packing import assemble_sequences, bin_pack_chunks, pack_documents
from studymart.llm.tokenizing import BatchEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, documents
from tests.support import collect_tuples

TEXT_FRAGMENTS = [
    *" \n\t\r\x1c\x85\u00a0\u2003\u2028\u3000",
    *"  aé漢😀7.ß",
    "'s",
    "the",
    "<|endoftext|>",
    "z" * 2100,
]


@cache
def vocabulary() -> str:
    return jobs.resolve_tokenizer_path(jobs.BYTE_LEVEL_VOCABULARY)


@cache
def encoders() -> tuple[BatchEncoder, Tokenizer]:
    return BatchEncoder(Path(vocabulary()).read_text()), Tokenizer.from_file(
        vocabulary()
    )


def plain_ids(text: str | None) -> list[int]:
    return encoders()[1].encode(text or "", add_special_tokens=False).ids


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join), max_size=5
    )
)
def test_chunked_encoding_matches_full_text_encoding(texts):
    ids, offsets = encoders()[0].encode(pa.array(texts, pa.string()))
    assert [part.tolist() for part in np.split(ids, offsets[1:])[:-1]] == list(
        map(plain_ids, texts)
    )


def test_rejects_unsupported_tokenizer():
    with pytest.raises(ValueError, match="only byte-level BPE"):
        BatchEncoder(Path(jobs.resolve_tokenizer_path("word_bpe_49k.json")).read_text())


def check_and_count_sequences(placements, capacity: int) -> int:
    """Assert that (sequence, offset, length) placements have no gap, overlap or overflow; return the sequence count."""
    sequences = defaultdict(list)
    for sequence, offset, length in sorted(placements):
        sequences[sequence].append((offset, length))
    for chunks in sequences.values():
        *starts, end = accumulate((length for _, length in chunks), initial=0)
        assert [offset for offset, _ in chunks] == starts and end <= capacity
    return len(sequences)


@settings(deadline=None, database=None)
@given(st.lists(st.integers(1, 30), max_size=80))
def test_bin_packing_is_valid_and_within_approximation_bound(lengths):
    lengths.sort(reverse=True)
    num_sequences = check_and_count_sequences(
        zip(*bin_pack_chunks(lengths, 30), lengths), 30
    )
    assert (
        num_sequences
        <= 1.5 * max(sum(lengths) / 30, sum(length > 15 for length in lengths)) + 1
    )


def test_pairs_large_chunks_and_uses_best_fit_for_small_chunks():
    sequences, offsets = bin_pack_chunks([70, 60, 50, 45, 35, 25, 5, 5, 5], 100)
    assert sequences.tolist()[:6] == [0, 1, 2, 2, 1, 0] and offsets.tolist() == [
        0,
        0,
        0,
        50,
        60,
        70,
        95,
        95,
        95,
    ]


def test_packing_preserves_token_ids_across_shards(spark):
    rows = list(
        enumerate([*EDGE_CASE_TEXTS, *(" a" * count for count in (30, 31, 32, 63, 64))])
    )
    rows += [rows[3], (None, "without an id")]
    packed_df = pack_documents(
        documents(spark, rows), vocabulary(), capacity=32, end_id=2, shard_tokens=3000
    )
    chunks, expected = packed_df.collect(), []
    for doc_id, ids in ((doc_id, [*plain_ids(text), 2]) for doc_id, text in rows):
        stops = range(len(ids) % 32 or 32, len(ids) + 1, 32)
        expected += [
            (str(doc_id), n, max(stop - 32, 0), ids[max(stop - 32, 0) : stop])
            for n, stop in enumerate(stops)
        ]
    actual = [
        (str(row.doc_id), row.piece, row.start, np.frombuffer(row.ids, "<u4").tolist())
        for row in chunks
    ]
    assert sorted(actual) == sorted(expected)

    sequences = {
        row.sequence_id: row.ids for row in assemble_sequences(packed_df).collect()
    }
    assert len(sequences) == check_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in chunks], 32
    )
    assert all(
        sequences[row.sequence_id][4 * row.offset :].startswith(row.ids)
        for row in chunks
    )


def test_sample_sequence_count_is_near_lower_bound(spark, sample_dir):
    ids = {
        row.doc_id: [*plain_ids(row.text), 2]
        for row in jobs.table(spark, sample_dir, "documents").collect()
    }
    chunks = jobs.packed_pieces(spark, sample_dir).collect()
    num_tokens = sum(map(len, ids.values()))
    assert sum(row.length for row in chunks) == num_tokens
    for row in chunks:
        assert row.ids_crc32 == zlib.crc32(
            np.array(ids[row.doc_id][row.start :][: row.length], "<u4")
        )
    num_sequences = check_and_count_sequences(
        [(row.sequence_id, row.offset, row.length) for row in chunks], 1024
    )
    assert num_sequences <= 1.01 * max(
        math.ceil(num_tokens / 1024), sum(row.length > 512 for row in chunks)
    )


def test_empty_input_returns_no_chunks(spark):
    assert (
        collect_tuples(
            pack_documents(documents(spark, []), vocabulary(), capacity=32, end_id=2)
        )
        == []
    )
