import re
import string
from itertools import combinations
from random import Random

import pytest

from studymart.llm import decontamination
from studymart.llm.decontamination import (
    OverlapRule,
    benchmark_overlaps,
    detect_contamination,
    drop_contaminated,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_words,
    split_words,
)
from tests.support import make_df, collect_tuples

# Synthetic benchmark question.
QUESTION = "Which of the seven harbour lights was lit first, and in which year did its keeper retire?"


def make_benchmark_df(spark, rows: list[tuple]):
    return make_df(spark, "item_id bigint, text string", rows)


def brute_force(docs: list[tuple], items: list[tuple]) -> list[tuple]:
    def tokenize(text: str | None) -> list[str]:
        return split_words(
            re.sub(f"[{re.escape(string.punctuation)}]", " ", (text or "").lower())
        )

    overlaps = []
    for doc_id, words in ((doc_id, tokenize(text)) for doc_id, text in set(docs)):
        for item_id, item_words in (
            (item_id, tokenize(text)) for item_id, text in set(items) if tokenize(text)
        ):
            min_matches = {8: 7, 9: 8, 10: 9, 11: 9, 12: 10, 13: 11, 14: 12}.get(
                len(item_words), min(13, len(item_words))
            )
            for shift in range(-len(item_words), len(words)):
                matches = [
                    i
                    for i, word in enumerate(item_words, shift)
                    if 0 <= i < len(words) and words[i] == word
                ]
                if spans := [
                    (a, b + 1)
                    for a, b in zip(matches, matches[min_matches - 1 :])
                    if b - a < 16
                ]:
                    overlaps.append((doc_id, item_id, spans[0][0], spans[-1][1]))
    return sorted(overlaps)


@pytest.mark.parametrize(
    "filter_bits", [64, 1 << 27], ids=["saturated filter", "roomy filter"]
)
def test_overlaps_match_brute_force(spark, monkeypatch, nothing_is_small, filter_bits):
    monkeypatch.setattr(decontamination, "_MAX_FILTER_BITS", filter_bits)
    rng = Random(4)
    items = [
        make_random_words(rng, length) for length in (5, 8, 12, 13, 14, 16, 25, 40)
    ] + [make_random_words(rng, 20, 2)]
    texts = [make_random_words(rng, 60, 2) for _ in range(5)]
    for item in items * 14:
        excerpt = item[rng.choice([0, 0, 2]) : len(item) - rng.choice([0, 0, 1])]
        edited = apply_random_edits(rng, excerpt, rng.randint(0, len(excerpt) // 4))
        texts.append(
            make_random_words(rng, rng.choice([0, 20]))
            + edited
            + make_random_words(rng, rng.choice([0, 20]))
        )
    docs = list(enumerate([*map(" ".join, texts), *EDGE_CASE_TEXTS]))
    items = list(enumerate([*map(" ".join, items), None, ""]))
    expected = brute_force(docs, items)
    assert 30 < len({row[0] for row in expected}) < 100
    overlaps_df = benchmark_overlaps(
        documents(spark, docs + docs[:20]), make_benchmark_df(spark, 2 * items)
    )
    assert sorted(collect_tuples(overlaps_df)) == expected


def test_detects_reworded_question_at_end_of_long_document(spark):
    reworded = (
        QUESTION.upper()
        .replace("SEVEN", "7")
        .replace("FIRST,", "earliest")
        .replace("ITS", "the")
    )
    rows = [
        (1, "filler " * 50_000 + reworded),
        (2, QUESTION[:60]),
        (3, None),
        (None, QUESTION),
        (2, QUESTION[:60]),
    ]
    docs_df = documents(spark, rows)
    benchmark_df = make_benchmark_df(spark, [(None, QUESTION)])
    actual = {
        row[0]: row[1:]
        for row in collect_tuples(detect_contamination(docs_df, benchmark_df))
    }
    assert actual == {
        1: (True, 1, 17),
        2: (False, 0, 0),
        3: (False, 0, 0),
        None: (True, 1, 17),
    }
    clean_df = drop_contaminated(docs_df, benchmark_df)
    assert clean_df.dtypes == docs_df.dtypes and sorted(
        row[0] for row in collect_tuples(clean_df)
    ) == [2, 2, 3]


def test_short_items_match_within_substitution_limit_at_any_position(spark):
    items, docs, expected = [], [], []
    for length, max_edits in enumerate([0] * 7 + [1] * 3 + [2] * 5, 1):
        item = [f"item{length}word{i}" for i in range(length)]
        items.append((length, " ".join(item)))
        for changed in (
            positions
            for count in range(max_edits + 2)
            for positions in combinations(range(length), count)
        ):
            if len(changed) <= max_edits:
                expected.append((len(docs), length))
            docs.append(
                (
                    len(docs),
                    " ".join(
                        "other" if i in changed else word for i, word in enumerate(item)
                    ),
                )
            )
    overlaps_df = benchmark_overlaps(
        documents(spark, docs), make_benchmark_df(spark, items)
    )
    assert sorted(collect_tuples(overlaps_df.select("doc_id", "item_id"))) == expected


def test_handles_empty_documents_or_benchmark(spark):
    assert collect_tuples(
        detect_contamination(
            documents(spark, [(1, QUESTION)]), make_benchmark_df(spark, [])
        )
    ) == [(1, False, 0, 0)]
    assert (
        collect_tuples(
            detect_contamination(
                documents(spark, []), make_benchmark_df(spark, [(1, QUESTION)])
            )
        )
        == []
    )


def test_rejects_masks_that_could_miss_overlaps():
    with pytest.raises(ValueError, match="miss some windows"):
        OverlapRule(masks=("111111",))
    with pytest.raises(ValueError, match="begin and end with 1"):
        OverlapRule(masks=("0110",))
