from fractions import Fraction
from itertools import combinations
from random import Random

import numpy as np
import pyarrow as pa
import pytest

from studymart.llm import jaccard_join
from studymart.llm.jaccard_join import (
    drop_similar_documents,
    similar_groups,
    find_similar_pairs,
)
from studymart.llm.shingles import ShingleSets, Similarity, Tile
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    documents,
    apply_random_edits,
    make_random_words,
    split_words,
)
from tests.support import bag, collect_tuples


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    """Build a large near-threshold cluster, a chain, texts of increasing size, shared boilerplate and edge cases."""
    rng = Random(2)
    original = make_random_words(rng, 150)
    long_text = make_random_words(rng, 400)
    boilerplate = make_random_words(rng, 40)
    texts = [
        *[original] * 5,
        *(apply_random_edits(rng, original, rng.randint(1, 5)) for _ in range(60)),
    ]
    texts += [long_text[start : start + 100] for start in range(0, 100, 7)] + [
        long_text[-size:] for size in range(20, 200, 9)
    ]
    texts += [
        boilerplate + make_random_words(rng, rng.randint(0, 12)) for _ in range(25)
    ]
    texts += [make_random_words(rng, rng.randint(1, 30), 2) for _ in range(30)] + [
        make_random_words(rng, 20_000)
    ]
    texts = [" ".join(text) for text in texts] + [
        "\n".join(original).upper(),
        "é",
        "É",
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
    ]
    return list(zip(rng.sample(range(-50, 10**12), len(texts)), texts))


def brute_force(rows: list[tuple], similarity: Similarity) -> tuple[dict, dict]:
    shingles, width = {}, similarity.shingle_words
    for doc_id, text in rows:
        words = [word.encode().lower() for word in split_words(text)]
        shingles[doc_id] = {
            tuple(words[i : i + width])
            for i in range(max(len(words) - width + 1, bool(words)))
        }
    pairs = combinations(
        sorted((doc_id for doc_id in shingles if shingles[doc_id]), reverse=True), 2
    )
    scores = {
        (a, b): Fraction(len(shingles[a] & shingles[b]), len(shingles[a] | shingles[b]))
        for a, b in pairs
        if shingles[a] & shingles[b]
    }
    return shingles, {
        pair: score
        for pair, score in scores.items()
        if score >= Fraction(str(similarity.threshold))
    }


@pytest.mark.parametrize(
    "similarity, tile_bytes",
    [
        (Similarity(4, 0.85), 1 << 20),
        (Similarity(4, 0.85), 4000),
        (Similarity(2, 0.5), 6000),
    ],
)
def test_groups_match_brute_force(
    spark, nothing_is_small, rows, similarity, tile_bytes
):
    shingles, edges = brute_force(rows, similarity)
    labels = {doc_id: doc_id for doc_id in shingles}
    for a, b in edges:
        merged = {labels[a], labels[b]}
        labels = {
            doc_id: min(merged) if label in merged else label
            for doc_id, label in labels.items()
        }
    groups_df = similar_groups(documents(spark, rows), similarity, tile_bytes)
    assert sorted(collect_tuples(groups_df)) == sorted(
        (doc_id, len(shingles[doc_id]), labels[doc_id]) for doc_id in shingles
    )


@pytest.mark.parametrize("tile_bytes", [1 << 20, 5000])
def test_pairs_match_brute_force(spark, rows, tile_bytes):
    shingles, edges = brute_force(rows, Similarity())
    canonical_ids = {
        doc_id: (
            min(other_id for other_id in shingles if shingles[other_id] == doc_shingles)
            if doc_shingles
            else doc_id
        )
        for doc_id, doc_shingles in shingles.items()
    }
    result = find_similar_pairs(documents(spark, rows), tile_bytes=tile_bytes)
    assert dict(collect_tuples(result.members.drop("n_shingles"))) == canonical_ids
    canonical_edges = [
        (a, b, float(score))
        for (a, b), score in edges.items()
        if (canonical_ids[a], canonical_ids[b]) == (a, b)
    ]
    assert sorted(collect_tuples(result.links)) == sorted(canonical_edges)


def test_similarity_threshold_is_inclusive(spark):
    words = [f"w{i}" for i in range(20)]
    rows = [(1, " ".join(words)), (2, " ".join(words[:17])), (3, " ".join(words[4:]))]
    groups_df = similar_groups(documents(spark, rows), Similarity(1, 0.85))
    assert sorted(collect_tuples(groups_df)) == [(1, 20, 1), (2, 17, 1), (3, 16, 3)]


def test_tile_prunes_intersections_using_signatures_and_labels(monkeypatch):
    rng = Random(1)
    intersections = []
    original_overlap = ShingleSets.overlap
    original = make_random_words(rng, 300)
    texts = [apply_random_edits(rng, original, 1) for _ in range(200)] + [
        make_random_words(rng, 300) for _ in range(200)
    ]
    monkeypatch.setattr(
        ShingleSets,
        "overlap",
        lambda *args: intersections.append(1) or original_overlap(*args),
    )
    tile = Tile(pa.array(map(" ".join, texts)), np.zeros(400, int), Similarity())
    assert tile.groups(np.arange(400)).tolist() == [0] * 200 + list(range(200, 400))
    assert len(intersections) == 199


@pytest.mark.parametrize(
    "shape, moves_per_text, components",
    [("chain", 23, 1), ("variants", 3, 1), ("templated", 3, 3000)],
)
def test_shuffle_volume_is_linear_for_group_spanning_100_tiles(
    spark, monkeypatch, shape, moves_per_text, components
):
    """Each text is shuffled to two chained blocks, plus one for each of its 20 prefix shingles in the chain case.

    The pivot adds less than one shuffled row per text. Variants are similar to their original but rarely to each
    other, and templated texts share most of their words without reaching the similarity threshold.
    """
    rng = Random(7)
    num_docs = 3000
    shuffle_counts = []
    original_compare = jaccard_join._JaccardJoin.compare
    words = make_random_words(rng, 5 * num_docs + 100)
    texts = {
        "chain": [words[5 * i :][:100] for i in range(num_docs)],
        "variants": [
            apply_random_edits(rng, words[:100], 2 * (i != 1234))
            for i in range(num_docs)
        ],
        "templated": [words[:85] + make_random_words(rng, 15) for _ in range(num_docs)],
    }[shape]

    def spy_compare(join, blocks_df, **kwargs):
        shuffle_counts.append(blocks_df.count())
        return original_compare(join, blocks_df, **kwargs)

    monkeypatch.setattr(jaccard_join._JaccardJoin, "compare", spy_compare)
    groups_df = similar_groups(
        documents(spark, list(enumerate(map(" ".join, texts)))), tile_bytes=25_000
    )
    assert bag(groups_df.select("component_id")) == {
        (component_id,): num_docs // components for component_id in range(components)
    }
    assert sum(shuffle_counts) <= moves_per_text * num_docs


def test_keeps_one_row_per_group_and_preserves_schema(spark):
    rows = [
        (5, "a b"),
        (3, "A  b"),
        (3, "A  b"),
        (7, "x"),
        (7, "y"),
        (8, None),
        (9, None),
        (None, "z"),
    ]
    docs_df = documents(spark, rows)
    deduplicated_df = drop_similar_documents(docs_df)
    assert deduplicated_df.dtypes == docs_df.dtypes
    assert sorted(row[:2] for row in collect_tuples(deduplicated_df)) == [
        (3, "A  b"),
        (7, "y"),
        (8, None),
        (9, None),
    ]


def test_handles_empty_input_and_rejects_zero_threshold(spark):
    assert collect_tuples(similar_groups(documents(spark, []))) == []
    with pytest.raises(ValueError, match="threshold"):
        Similarity(threshold=0)
