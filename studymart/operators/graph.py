"""Iterative graph algorithms on DataFrames of edges between the integer ids ``src`` and ``dst``.

Each iteration is a salted join and an aggregation, so high-degree nodes do not cause task skew.
State is written to the shared checkpoint folder, which truncates lineage and allows recovery
from the last checkpoint after an executor is lost.
"""

from itertools import count, cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, lit

from studymart.operators.joins import RepeatedLookup, lookup_join, union_all
from studymart.operators.skew import HotKeys, stage_compacted
from studymart.sources.scratch import (
    observe_metrics,
    create_scratch_folder,
    stage,
    tidy,
)

CHECKPOINT_INTERVAL = 4
LEVELS_PER_MERGE = 16

_MAX_ID = 2**63 - 1


def compute_degrees(nodes: DataFrame, edges: DataFrame) -> DataFrame:
    """Return the weighted in-degree (``weight_in``) and out-degree (``weight_out``) of each ``node``."""
    contributions = [
        nodes.selectExpr("node", "0L AS weight_in", "0L AS weight_out"),
        edges.selectExpr("dst AS node", "weight AS weight_in"),
        edges.selectExpr("src AS node", "weight AS weight_out"),
    ]
    return (
        union_all(contributions)
        .groupBy("node")
        .agg(*(F.sum(name).alias(name) for name in ("weight_in", "weight_out")))
    )


def page_rank(
    nodes: DataFrame, edges: DataFrame, iterations: int, damping: float
) -> DataFrame:
    """Return each node's weighted degrees and weighted PageRank (``rank``), starting from uniform ranks.

    Rank that is redistributed uniformly, by damping or from dangling nodes, is routed through a
    virtual node. This avoids a separate global sum in each iteration.
    """
    nodes, metrics = observe_metrics(
        compute_degrees(nodes, edges),
        count=F.count("*"),
        lowest=F.min("node"),
        highest=F.max("node"),
    )
    nodes = stage(nodes)
    if not metrics.get["count"]:
        return nodes.withColumn("rank", lit(0.0))
    virtual_node = (
        metrics.get["highest"] + 1
        if metrics.get["highest"] < _MAX_ID
        else metrics.get["lowest"] - 1
    )

    with create_scratch_folder(edges.sparkSession, "page-rank") as scratch:
        transitions = stage(
            _build_transitions(nodes, metrics.get["count"], edges, virtual_node),
            folder=scratch,
        )
        dst_node = col("dst").alias("node")
        new_rank = expr(
            f"sum(share * ({damping}D * rank + if(node = {virtual_node}, 1 - {damping}D, 0))) AS rank"
        )
        ranks = (
            transitions.filter(col("node") == virtual_node)
            .groupBy(dst_node)
            .agg(F.sum("share").alias("rank"))
        )
        with RepeatedLookup(transitions, ["node"]) as transition_lookup:
            for iteration in range(1, iterations + 1):
                ranks = transition_lookup.join(ranks).groupBy(dst_node).agg(new_rank)
                if iteration % CHECKPOINT_INTERVAL == 0 and iteration < iterations:
                    ranks = stage(ranks, folder=scratch)
            return nodes.join(stage(ranks), "node")


def _build_transitions(
    nodes: DataFrame, node_count: int, edges: DataFrame, virtual_node: int
) -> DataFrame:
    """Return the transition probability (``share``) from each ``node`` to each ``dst``, including the virtual node.

    The virtual node's rank is the total rank of all dangling nodes, so their incoming transitions are copied to it.
    """
    edges_with_degrees = lookup_join(
        edges.withColumnRenamed("src", "node"), nodes, ["node"]
    )
    from_virtual = nodes.selectExpr(
        f"{virtual_node} AS node", "node AS dst", f"1D / {node_count} AS share"
    )
    transitions = edges_with_degrees.selectExpr(
        "node", "dst", "weight / weight_out AS share"
    ).union(from_virtual)
    dangling_nodes = nodes.filter("weight_out = 0").selectExpr("node AS dst")
    to_virtual = lookup_join(
        transitions, dangling_nodes, ["dst"], "left_semi", hot=HotKeys(edges, ["dst"])
    ).withColumn("dst", lit(virtual_node))
    # Without dangling nodes, the virtual node would have no incoming edge and drop out of the iteration.
    self_loop = edges.sparkSession.sql(
        f"SELECT {virtual_node} AS node, {virtual_node} AS dst, 0D AS share"
    )
    return union_all([transitions, to_virtual, self_loop])


@tidy
def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of an undirected graph with the smallest node id in its ``component``.

    Alternates large-star and small-star steps (Kiveris et al., 2014), so the number of iterations
    is logarithmic rather than linear in path length. The algorithm has converged once two
    consecutive steps, one of each kind, change no edges.
    """
    canonical_edges = edges.filter("src != dst").selectExpr(
        "greatest(src, dst) AS high", "least(src, dst) AS low"
    )
    steps = cycle(
        [
            ("low", "high", "coalesce(lowest, low)"),
            ("high", "if(low = lowest, high, low)", "lowest"),
        ]
    )
    canonical_edges = stage(canonical_edges)
    unchanged_steps = 0
    while unchanged_steps < 2:
        canonical_edges, changed = _star_step(canonical_edges, *next(steps))
        unchanged_steps = 0 if changed else unchanged_steps + 1
    return stage_compacted(
        canonical_edges.selectExpr(
            "explode(array(high, low)) AS node", "low AS component"
        ).distinct()
    )


def _star_step(
    edges: DataFrame, centre_column: str, high_expr: str, low_expr: str
) -> tuple[DataFrame, bool]:
    """Rewire each edge using the ``lowest`` neighbour below its centre node; return the edges and whether any changed."""
    min_neighbours = edges.groupBy(col("high").alias(centre_column)).agg(
        F.min("low").alias("lowest")
    )
    rewired = (
        lookup_join(edges, min_neighbours, [centre_column], "left")
        .selectExpr(
            f"{high_expr} AS high", f"{low_expr} AS low", f"{low_expr} != low AS moved"
        )
        .groupBy("high", "low")
        .agg(F.max("moved").alias("moved"))
    )
    observed, metrics = observe_metrics(rewired, moved=count_if("moved"))
    return stage_compacted(observed.drop("moved")), metrics.get["moved"] > 0


def find_shortest_paths(edges: DataFrame, start_nodes: DataFrame) -> DataFrame:
    """Run a breadth-first search, returning each reachable ``node``, its ``hops`` and its smallest predecessor (``via``)."""
    edges = stage(edges.selectExpr("src AS via", "dst AS node"))
    hot = HotKeys(edges, ["via"])
    null_predecessor = lit(None).cast(edges.schema["via"].dataType)
    frontier = stage(
        start_nodes.select("node", null_predecessor.alias("via"), lit(0).alias("hops"))
    )
    levels = [frontier]
    for hops in count(1):
        visited = union_all(levels)
        frontier_edges = lookup_join(
            edges, frontier.selectExpr("node AS via"), ["via"], "left_semi", hot=hot
        )
        unvisited = (
            frontier_edges.groupBy("node")
            .agg(F.min("via").alias("via"))
            .join(visited, "node", "left_anti")
        )
        frontier, metrics = observe_metrics(
            unvisited.withColumn("hops", lit(hops)), nodes=F.count("*")
        )
        frontier = stage(frontier)
        if not metrics.get["nodes"]:
            return visited
        levels = (
            [*levels, frontier]
            if len(levels) < LEVELS_PER_MERGE
            else [stage(visited), frontier]
        )
