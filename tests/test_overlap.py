from collections import Counter, defaultdict
from itertools import combinations
from random import Random

import numpy as np
import pytest

from studymart.analytics.audiences import compute_co_enrollment, cluster_courses
from studymart.operators.overlap import Overlaps
from tests.support import bag, make_df, collect_tuples

ITEMS = range(45)


@pytest.fixture(scope="module")
def memberships() -> list[tuple]:
    """Return skewed (member, item) rows, including duplicates and nulls.

    Most members have few items, and some of them overlap heavily. Four members have about a third of the items and
    three have nearly all of them.
    """
    rng = Random(3)
    rows = [
        (member, int(25 * rng.random() ** 2))
        for member in range(70)
        for _ in range(rng.randint(1, 5))
    ]
    rows += [
        (member, item) for member in range(8) for item in rng.sample(range(20, 26), 5)
    ]
    rows += [
        (member, item)
        for member in range(100, 104)
        for item in rng.sample(ITEMS[:30], 14)
    ]
    rows += [
        (member, item) for member in range(200, 203) for item in rng.sample(ITEMS, 43)
    ]
    return [*rows, *rows[:20], (None, 1), (1, None)]


@pytest.fixture(scope="module")
def members_of(memberships) -> dict[int, set[int]]:
    members_by_item = defaultdict(set)
    for member, item in memberships:
        if None not in (member, item):
            members_by_item[item].add(member)
    return members_by_item


LIMITS = {
    "none busy": (100, 1024),
    "few busy": (6, 1024),
    "two words": (1, 1024),
    "more than fit a bitmap": (6, 2),
}


@pytest.fixture(scope="module", params=LIMITS.values(), ids=LIMITS)
def overlaps(spark, memberships, request) -> Overlaps:
    return Overlaps(
        make_df(spark, "who bigint, what bigint", memberships),
        "who",
        "what",
        *request.param,
    )


@pytest.mark.parametrize(
    "min_shared, min_jaccard_pct", [(1, 0), (4, 0), (1, 20), (3, 35)]
)
def test_pairs_match_brute_force(overlaps, members_of, min_shared, min_jaccard_pct):
    expected = Counter()
    for a, b in combinations(sorted(members_of), 2):
        shared = len(members_of[a] & members_of[b])
        union_size = len(members_of[a] | members_of[b])
        if shared >= min_shared and 100 * shared >= min_jaccard_pct * union_size:
            expected[a, b, shared] += 1
    pairs = overlaps.pairs(min_shared, min_jaccard_pct)
    assert (
        bag(
            pairs.selectExpr(
                "least(item_1, item_2)", "greatest(item_1, item_2)", "shared"
            )
        )
        == expected
    )


def test_top_co_enrollments_match_brute_force(overlaps, members_of):
    expected = []
    for item, members in members_of.items():
        neighbors = sorted(
            (-len(members & other_members), other)
            for other, other_members in members_of.items()
            if other != item
        )
        top_neighbors = [
            (other, -neg_shared) for neg_shared, other in neighbors if -neg_shared >= 2
        ][:3]
        expected += [
            (item, rank, *neighbor)
            for rank, neighbor in enumerate(top_neighbors, start=1)
        ]
    assert sorted(
        collect_tuples(compute_co_enrollment(overlaps, places=3).drop("lift"))
    ) == sorted(expected)


@pytest.mark.parametrize("min_shared, min_jaccard_pct", [(3, 45), (2, 70)])
def test_course_clusters_match_brute_force(
    overlaps, members_of, min_shared, min_jaccard_pct
):
    cluster_by_item = {item: item for item in members_of}
    for a, b in combinations(members_of, 2):
        shared = len(members_of[a] & members_of[b])
        union_size = len(members_of[a] | members_of[b])
        if shared >= min_shared and 100 * shared >= min_jaccard_pct * union_size:
            merged_labels = {cluster_by_item[a], cluster_by_item[b]}
            cluster_by_item = {
                item: min(merged_labels) if label in merged_labels else label
                for item, label in cluster_by_item.items()
            }
    assert 1 < len(set(cluster_by_item.values())) < len(cluster_by_item)
    assert (
        dict(
            collect_tuples(
                cluster_courses(overlaps, min_shared, min_jaccard_pct).drop(
                    "family_size"
                )
            )
        )
        == cluster_by_item
    )


def test_frequent_itemsets_match_brute_force(overlaps, members_of):
    support_counts = {
        itemset: len(set.intersection(*(members_of[item] for item in itemset)))
        for size in (2, 3, 4)
        for itemset in combinations(sorted(members_of), size)
    }
    expected = sorted(
        (itemset, support)
        for itemset, support in support_counts.items()
        if support >= 6
    )
    assert any(len(itemset) == 4 for itemset, _ in expected)
    assert (
        sorted(
            (tuple(sorted(row[0])), row.shared)
            for row in overlaps.frequent_sets(6, 4).collect()
        )
        == expected
    )


def test_members_with_all_items_do_not_cause_pair_explosion(spark):
    """Enumerating all item pairs for these two members would produce ten billion rows."""
    num_items = 100_000
    dense_overlaps = Overlaps(
        spark.range(2 * num_items).selectExpr("id % 2 AS who", "id div 2 AS what"),
        "who",
        "what",
    )
    assert dense_overlaps.pairs(min_shared=3).count() == 0
    neighbors = bag(
        compute_co_enrollment(dense_overlaps, places=2).select(
            "other_course_id", "shared_students"
        )
    )
    assert neighbors == {(0, 2): num_items - 1, (1, 2): num_items - 1, (2, 2): 2}


def test_edge_count_is_linear_for_items_with_identical_members(spark):
    num_items = 2000
    dense_overlaps = Overlaps(
        spark.range(3 * num_items).selectExpr("id % 3 AS who", "id div 3 AS what"),
        "who",
        "what",
    )
    assert dense_overlaps.spanning_links(3, 10).count() <= num_items
    assert bag(cluster_courses(dense_overlaps).drop("course_id")) == {
        (0, num_items): num_items
    }


def test_dense_random_memberships_produce_no_duplicate_candidate_pairs(spark):
    num_items, top_k = 2000, 5
    membership_matrix = np.random.default_rng(0).random((20, num_items)) < 0.5
    dense_overlaps = Overlaps(
        make_df(
            spark, "who bigint, what bigint", np.argwhere(membership_matrix).tolist()
        ),
        "who",
        "what",
    )
    empty_rankings = make_df(spark, "item bigint, shared bigint, place int", [])
    candidates = dense_overlaps.contenders(empty_rankings, top_k, 2)
    assert (
        candidates.count()
        == candidates.select("item_1", "item_2").distinct().count()
        < num_items * (num_items - 1) / 2
    )

    cooccurrence = membership_matrix.T.astype(int) @ membership_matrix
    np.fill_diagonal(cooccurrence, 0)
    top_neighbors = np.argsort(-cooccurrence, axis=1, kind="stable")[:, :top_k]
    expected = [
        (item, rank + 1, other, cooccurrence[item, other])
        for (item, rank), other in np.ndenumerate(top_neighbors)
    ]
    assert (
        sorted(
            collect_tuples(compute_co_enrollment(dense_overlaps, top_k).drop("lift"))
        )
        == expected
    )
