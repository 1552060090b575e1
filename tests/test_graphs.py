from collections import Counter
from itertools import pairwise
from random import Random

import pytest

from studymart import plain_sql
from studymart.analytics import jobs
from studymart.operators.graph import (
    LEVELS_PER_MERGE,
    connected_components,
    find_shortest_paths,
)
from tests.support import connect_duckdb, make_df, collect_tuples

EDGES_SCHEMA = "src bigint, dst bigint"


def breadth_first_search(edges: list[tuple], start: int) -> dict[int, tuple]:
    visited, frontier, hops = {start: (0, None)}, {start}, 0
    while frontier:
        hops += 1
        predecessors = {
            dst: src
            for src, dst in sorted(edges, reverse=True)
            if src in frontier and dst not in visited
        }
        visited |= {
            node: (hops, predecessor) for node, predecessor in predecessors.items()
        }
        frontier = set(predecessors)
    return visited


def test_connected_components_handles_long_chains_stars_and_cycles(spark):
    nodes = Random(5).sample(range(-500, 500), 400)
    chain = nodes[:250]
    star = nodes[250:390]
    cycle = nodes[390:]
    edges = [
        *pairwise(chain),
        *((star[0], leaf) for leaf in star),
        *pairwise([*cycle, cycle[0]]),
        (cycle[1], cycle[0]),
    ]
    expected = [
        (node, min(component))
        for component in (chain, star, cycle)
        for node in component
    ]
    assert sorted(
        collect_tuples(connected_components(make_df(spark, EDGES_SCHEMA, edges)))
    ) == sorted(expected)


def test_shortest_paths_follow_directed_edges_to_any_depth(spark):
    edges = [*pairwise(range(LEVELS_PER_MERGE + 4)), (5, 0), (0, -1), (-1, 2), (99, 0)]
    paths = find_shortest_paths(
        make_df(spark, EDGES_SCHEMA, edges), make_df(spark, "node bigint", [(0,)])
    )
    assert sorted((row.node, (row.hops, row.via)) for row in paths.collect()) == sorted(
        breadth_first_search(edges, 0).items()
    )


def course_moves(source_dir: str) -> tuple[Counter, Counter]:
    rows = (
        connect_duckdb(source_dir).sql(plain_sql.statement("course_moves")).fetchall()
    )
    return Counter(course for course, _ in rows), Counter(
        row for row in rows if row[1] is not None
    )


def test_path_lengths_match_brute_force(spark, sample_dir):
    student_counts, transitions = course_moves(sample_dir)
    start = min(student_counts, key=lambda course: (-student_counts[course], course))
    paths = breadth_first_search(
        [edge for edge, count in transitions.items() if count >= 3], start
    )
    expected = [(course, *paths.get(course, (None, None))) for course in student_counts]
    assert sorted(
        collect_tuples(jobs.course_path_lengths(spark, sample_dir))
    ) == sorted(expected)


def assert_flow_rank_equals_brute_force(spark, source_dir: str) -> None:
    courses, transitions = course_moves(source_dir)
    out_degree, in_degree = (
        Counter(edge[endpoint] for edge in transitions.elements())
        for endpoint in (0, 1)
    )
    ranks = dict.fromkeys(courses, 1 / len(courses))
    for _ in range(20):
        dangling_mass = sum(
            rank for course, rank in ranks.items() if not out_degree[course]
        )
        next_ranks = dict.fromkeys(
            courses, (0.15 + 0.85 * dangling_mass) / len(courses)
        )
        for (src, dst), count in transitions.items():
            next_ranks[dst] += 0.85 * ranks[src] * count / out_degree[src]
        ranks = next_ranks
    expected = [
        (key, in_degree[key], out_degree[key], pytest.approx(ranks[key], rel=1e-12))
        for key in sorted(courses)
    ]
    assert sorted(collect_tuples(jobs.course_flow_rank(spark, source_dir))) == expected


def test_page_rank_matches_brute_force(spark, sample_dir):
    assert_flow_rank_equals_brute_force(spark, sample_dir)


def test_page_rank_matches_brute_force_with_shuffle_joins(
    spark, nothing_is_small, awkward_dir
):
    assert_flow_rank_equals_brute_force(spark, awkward_dir)
