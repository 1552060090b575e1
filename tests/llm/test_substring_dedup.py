from collections import Counter
from random import Random

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from studymart.llm.arrays import lengths_to_offsets
from studymart.llm.fm_index import FmIndex
from studymart.llm.substring_dedup import remove_duplicate_spans, find_duplicate_spans
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_words,
    split_words,
)
from tests.support import collect_tuples, get_physical_plan

SEQUENCES = st.lists(
    st.tuples(st.lists(st.integers(0, 3), max_size=30), st.integers(0, 5)),
    min_size=1,
    max_size=8,
)


def as_arrays(
    sequences: list[tuple[list[int], int]],
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    symbols, doc_ids = zip(*sequences)
    return (
        np.array(sum(symbols, []), np.int32),
        lengths_to_offsets(np.array(list(map(len, symbols)))),
        np.array(doc_ids),
    )


@settings(deadline=None, database=None, max_examples=200)
@given(SEQUENCES, SEQUENCES)
def test_matching_statistics_match_brute_force(corpus, patterns):
    corpus = [*corpus, ([0, 1, 2, 3], 9)]

    def longest_match(suffix: bytes, limit: int) -> int:
        candidates = [
            b"",
            *(bytes(symbols) for symbols, doc_id in corpus if doc_id < limit),
        ]
        return max(
            length
            for length in range(len(suffix) + 1)
            if any(suffix[:length] in symbols for symbols in candidates)
        )

    expected = [
        longest_match(bytes(pattern[i:]), limit)
        for pattern, limit in patterns
        for i in range(len(pattern))
    ]
    assert (
        FmIndex(*as_arrays(corpus)).matching_statistics(*as_arrays(patterns)).tolist()
        == expected
    )


def test_supports_match_lengths_and_doc_ids_beyond_byte_range():
    long_text = Random(2).choices(range(5), k=400)
    corpus = [(long_text, 2**62), *(([5, doc_id + 6], doc_id) for doc_id in range(300))]
    patterns = [
        (long_text, 2**62 + 1),
        (long_text, 2**62),
        ([5, 305], 299),
        ([5, 305], 300),
    ]
    statistics = FmIndex(*as_arrays(corpus)).matching_statistics(*as_arrays(patterns))
    assert statistics.tolist() == [*range(400, 0, -1), *[0] * 400, 1, 0, 2, 1]


def test_index_uses_under_eight_bytes_per_word():
    symbols = np.unique(
        np.random.default_rng(3).zipf(1.5, 200_000), return_inverse=True
    )[1]
    index = FmIndex(
        symbols, np.arange(0, len(symbols) + 1, 20), np.arange(len(symbols) // 20) << 40
    )
    assert index.nbytes < 8 * len(symbols)


def make_corpus_with_duplicates() -> list[tuple]:
    """Build rows with exact and near duplicates, a recurring passage and line, small vocabularies and edge cases."""
    rng = Random(5)
    original = make_random_words(rng, 120)
    passage = make_random_words(rng, 30)
    line = make_random_words(rng, 9)
    texts = [
        *[original] * 6,
        *(apply_random_edits(rng, original, edits) for edits in range(1, 9)),
    ]
    texts += [
        make_random_words(rng, rng.randint(0, 20), 3)
        + span
        + make_random_words(rng, 8, 3)
        for span in [passage, line] * 25
    ]
    texts += [make_random_words(rng, rng.randint(1, 80), 2) for _ in range(20)] + [
        passage[:20] * 3,
        make_random_words(rng, 20_000),
    ]
    texts = [
        "".join(word + rng.choice([" ", " ", "\n", " \t"]) for word in text)
        for text in texts
    ] + 2 * EDGE_CASE_TEXTS
    rows = list(zip(rng.sample(range(-50, 10**6), len(texts)), texts))
    return [
        *rows,
        rows[0],
        (rows[20][0], texts[1]),
        (None, texts[2]),
        (None, "la " * 20),
        (2**62, texts[3]),
    ]


def brute_force(rows: list[tuple], window: int) -> Counter:
    first_seen, expected = {}, Counter()
    rows = [
        (doc_id, float("inf") if doc_id is None else doc_id, split_words(text))
        for doc_id, text in rows
    ]
    for doc_id, rank, words in sorted(rows, key=lambda row: row[1]):
        starts = range(len(words) - window + 1)
        duplicate_starts = [
            start
            for start in starts
            if first_seen.setdefault(tuple(words[start : start + window]), rank) < rank
        ]
        removed = frozenset(
            pos for start in duplicate_starts for pos in range(start, start + window)
        )
        remaining_words = tuple(
            word for pos, word in enumerate(words) if pos not in removed
        )
        expected[doc_id, len(words), len(removed), removed, remaining_words] += 1
    return expected


@pytest.mark.parametrize(
    "window, hot_documents", [(13, 512), (13, 3), (1, 2), (4, 1), (50, 4)]
)
def test_removed_words_match_brute_force(spark, window, hot_documents):
    rows = make_corpus_with_duplicates()
    actual = Counter()
    for row in find_duplicate_spans(
        documents(spark, rows), window, 16_000, hot_documents
    ).collect():
        removed = frozenset(
            pos for start, length in row.spans for pos in range(start, start + length)
        )
        actual[
            row.doc_id,
            row.n_words,
            row.n_removed,
            removed,
            tuple(split_words(row.text)),
        ] += 1
    assert actual == brute_force(rows, window)


def test_span_removal_preserves_whitespace_and_schema_and_drops_only_emptied_documents(
    spark,
):
    rows = [
        (1, "a b c"),
        (2, " x\ta b\nc  y\n"),
        (3, "a b c"),
        (4, None),
        (5, ""),
        (6, " p q r p q r "),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = remove_duplicate_spans(docs_df, min_words=3)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row[:3] for row in collect_tuples(deduplicated_df)) == [
        (*row, "block") for row in [rows[0], (2, " x\ty\n"), *rows[3:]]
    ]


def test_texts_are_shuffled_once(spark):
    result_df = find_duplicate_spans(
        documents(spark, [(1, "a b c"), (2, "a b c")]), min_words=2
    )
    result_df.collect()
    assert get_physical_plan(result_df).count(
        "ReusedExchange ("
    ) == 2 and "ENSURE_REQUIREMENTS" not in get_physical_plan(result_df)


def test_handles_empty_input_and_rejects_zero_min_words(spark):
    assert collect_tuples(find_duplicate_spans(documents(spark, []))) == []
    with pytest.raises(ValueError, match="at least 1"):
        find_duplicate_spans(documents(spark, []), min_words=0)
