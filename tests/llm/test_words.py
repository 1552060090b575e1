import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from studymart.llm.arrays import (
    distinct_per_row,
    pack_binary,
    concat_ranges,
    row_sums,
    slices_by_size,
    unpack_binary,
)
from studymart.llm.words import Words
from tests.llm.corpus import split_words

TEXT_FRAGMENTS = st.sampled_from(
    [" ", "\n", "\t", "a", "b", "\x00", "é", "\u00a0", "12345678", "x" * 31]
)
TEXTS = st.lists(
    st.none() | st.lists(TEXT_FRAGMENTS, max_size=25).map("".join), max_size=6
)


@settings(deadline=None, database=None)
@given(TEXTS)
def test_tokenization_matches_regex_and_hashes_match_only_for_equal_tokens(texts):
    words = Words(pa.array(["cut off", *texts], pa.string())[1:])
    expected = [word.encode() for text in texts for word in split_words(text)]
    vocabulary, indices = words.vocabulary()
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert vocabulary.take(indices).to_pylist() == expected
    assert (
        len(set(zip(words.hashes, expected)))
        == len(set(words.hashes))
        == len(set(expected))
    )

    starts, _ = words.windows(2)
    bigrams = [tuple(expected[start : start + 2]) for start in starts]
    hashes = words.sequence_hashes(starts, 2)
    assert len(set(zip(hashes, bigrams))) == len(set(hashes)) == len(set(bigrams))
    assert [
        tuple(passage.split()) for passage in words.passages(starts, 2).to_pylist()
    ] == bigrams


def test_ragged_array_helpers_handle_empty_rows():
    values = np.array([3, 1, 3, 3, 3], np.uint32)
    offsets = np.array([0, 0, 3, 3, 5, 5])
    assert row_sums(values, offsets).tolist() == [0, 7, 0, 6, 0]
    assert [array.tolist() for array in distinct_per_row(values, offsets)] == [
        [1, 3, 3],
        [0, 0, 2, 2, 3, 3],
        [1, 2, 2],
    ]
    assert [
        array.tolist()
        for array in unpack_binary(pack_binary(values, offsets)[2:], np.uint32)
    ] == [[3, 3], [0, 0, 2, 2]]
    assert concat_ranges(np.array([5, 9, 0]), np.array([2, 0, 1])).tolist() == [5, 6, 0]


def test_slices_by_size_covers_all_rows_without_splitting_texts():
    texts = pa.array(["ab", None, "c" * 20, "d", "e"])
    assert [
        texts[row_slice].to_pylist() for row_slice in slices_by_size(texts, 10)
    ] == [["ab", None, "c" * 20], ["d", "e"]]
