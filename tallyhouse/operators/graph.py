"""Graph algorithms implemented as iterative joins over an edge table with ``src`` and ``dst`` columns.

Each algorithm runs to convergence with no depth limit and materializes its state to the shared scratch
directory after every iteration. Messages are partially aggregated before the shuffle, so no single task
receives all the rows of a high-degree node. Edges are read many times, so materialize them first.
"""

import math
from collections.abc import Mapping
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import many_to_many_join, pairs_per_task, skew_join
from tallyhouse.scratch import DataFrameAccumulator, materialize, materialize_and_count

# Materializing the state costs more than one hop, so each iteration covers several hops.
_STEPS_PER_PASS = 4

# More orderings widen the rows but leave fewer unresolved nodes for the next labelling round.
_NUM_RANDOM_ORDERINGS = 8


def get_nodes(edges: DataFrame) -> DataFrame:
    """Return each distinct ``node`` that appears in an edge."""
    return edges.selectExpr("explode(array(src, dst)) AS node").distinct()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the shortest path length (``src``, ``dst``, ``hops``) for each reachable pair of distinct nodes."""
    return shortest_paths_from(edges, edges.select("src").distinct())


def shortest_paths_from(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Compute ``shortest_paths`` for the ``src`` nodes in ``sources``, which must be distinct.

    Uses breadth-first search: each iteration expands the previous frontier one hop at a time and stores only new pairs.
    If a high-degree node could cause a large fan-out, every hop is materialized, as the next join must count its keys.
    """
    adjacency = materialize(
        edges.where("src != dst").selectExpr("src AS via", "dst").distinct()
    )
    max_pairs_per_key = sources.count() * (
        adjacency.groupBy("via").count().agg(F.max("count")).first()[0] or 0
    )
    paths = DataFrameAccumulator()
    new_paths = paths.add(
        skew_join(
            adjacency.selectExpr("via AS src", "dst", "1 AS hops"),
            sources,
            ["src"],
            "left_semi",
        )
    )
    for depth in count(1, _STEPS_PER_PASS):
        frontier = new_paths.where(F.col("hops") == depth).select("src", "dst")
        candidate_paths = []
        if frontier.isEmpty():
            return paths.rows
        for hops in range(depth + 1, depth + _STEPS_PER_PASS + 1):
            expanded = many_to_many_join(
                frontier.toDF("src", "via"), adjacency, ["via"], max_pairs_per_key
            )
            frontier = expanded.where("src != dst").select("src", "dst").distinct()
            if max_pairs_per_key > pairs_per_task(edges.sparkSession):
                frontier = materialize(frontier)
            candidate_paths.append(frontier.withColumn("hops", F.lit(hops)))
        shortest = (
            reduce(DataFrame.union, candidate_paths)
            .groupBy("src", "dst")
            .agg(F.expr("min(hops) AS hops"))
        )
        new_paths = paths.add(shortest.join(paths.rows, ["src", "dst"], "left_anti"))


def strongly_connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its strongly connected ``component``, identified by the component's smallest node.

    Trivially acyclic edges are trimmed first. The remaining nodes are ranked in several random orderings, and each
    node's minimum-rank ancestor and descendant are computed per ordering. If they are the same node, it is the root
    of a resolved component. Nodes in one component have the same signature, so an edge between different signatures
    cannot be on a cycle and is dropped. The process then repeats on the small remaining subgraph.
    """
    node_ids = materialize(
        get_nodes(edges).withColumn("id", F.monotonically_increasing_id())
    )
    remaining = skew_join(edges, node_ids.toDF("src", "a"), ["src"])
    remaining = skew_join(remaining, node_ids.toDF("dst", "b"), ["dst"]).select(
        "a", "b"
    )
    resolved = [
        node_ids.where("false").selectExpr("id", "CAST(NULL AS array<bigint>) AS root")
    ]
    for seed in count():
        remaining, num_edges = _trim_acyclic_edges(remaining)
        if not num_edges:
            break
        labels, num_unresolved = materialize_and_count(
            _reachability_signatures(remaining, seed), "root IS NULL"
        )
        resolved.append(labels.where("root IS NOT NULL").drop("kind"))
        if not num_unresolved:
            break
        unresolved = labels.where("root IS NULL").drop("root")
        labelled_edges = skew_join(remaining, unresolved.toDF("a", "kind"), ["a"])
        remaining = skew_join(
            labelled_edges, unresolved.toDF("b", "kind"), ["b", "kind"]
        ).select("a", "b")
    return _label_by_min_node(
        node_ids.join(reduce(DataFrame.union, resolved), "id", "left")
    )


def longest_path_depths(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``depth``, the length of the longest path to it. The graph must be acyclic.

    Uses pointer jumping: each node tracks an ancestor (``far``), ``span`` edges away on its longest known path, and
    jumps to it at the start of an iteration. Known path lengths double each time, even if all nodes have shortcut edges.
    """
    in_edges = _incoming_edges_with_self_loops(edges).selectExpr(
        "*", "int(src != node) AS length"
    )
    reset_pointer_sql = "struct(depth + length AS depth, length AS span, src AS far)"
    extend_pointer_sql = "struct(depth + length AS depth, span + length AS span, far)"

    def aggregate_messages(messages: DataFrame, candidate_sql: str) -> DataFrame:
        changed = F.expr(
            "max(depth + length) > max(depth) FILTER (WHERE src = node) AS changed"
        )
        return (
            messages.groupBy("node")
            .agg(F.expr(f"max({candidate_sql}) AS best"), changed)
            .select("node", "best.*", "changed")
        )

    def send_messages(step_edges: DataFrame, state: DataFrame) -> DataFrame:
        return skew_join(
            step_edges, state.selectExpr("node AS src", "depth", "span", "far"), ["src"]
        )

    state = aggregate_messages(
        in_edges.withColumn("depth", F.lit(0)), reset_pointer_sql
    )
    while True:
        step_edges = in_edges.selectExpr("*", "false AS is_jump").union(
            state.selectExpr("far", "node", "span", "true")
        )
        state = aggregate_messages(
            send_messages(step_edges, state),
            f"if(is_jump, {extend_pointer_sql}, {reset_pointer_sql})",
        )
        for _ in range(_STEPS_PER_PASS - 1):
            state = aggregate_messages(
                send_messages(in_edges, state), extend_pointer_sql
            )
        state, num_changed = materialize_and_count(state, "changed")
        if not num_changed:
            return state.select("node", "depth")


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its weakly connected ``component``, identified by the component's smallest node.

    Each iteration contracts the graph by merging every node into its neighbour with the lowest hash.
    This shrinks even a long chain by a constant factor per iteration (Bögeholz, Brand and
    Todor, "In-database connected component analysis", 2020).
    """
    contractions = []
    for seed in count():
        ranked_endpoints = [
            f"named_struct('rank', xxhash64({seed}, {endpoint}), 'node', {endpoint})"
            for endpoint in ("src", "dst")
        ]
        leaders = (
            edges.selectExpr(
                "explode(array(src, dst)) AS node",
                f"least({', '.join(ranked_endpoints)}) AS lowest",
            )
            .groupBy("node")
            .agg(F.expr("min(lowest).node AS leader"))
        )
        contractions.append(leaders)
        contracted = skew_join(edges, leaders.toDF("src", "a"), ["src"])
        contracted = skew_join(contracted, leaders.toDF("dst", "b"), ["dst"]).where(
            "a != b"
        )
        edges = materialize(
            contracted.selectExpr(
                "least(a, b) AS src", "greatest(a, b) AS dst"
            ).distinct()
        )
        if edges.isEmpty():
            break

    # Resolve roots in reverse, starting from the smallest contraction, so that only one join is large.
    roots = contractions.pop()
    for leaders in reversed(contractions):
        resolved = skew_join(leaders, roots.toDF("leader", "root"), ["leader"], "left")
        roots = resolved.selectExpr("node", "coalesce(root, leader) AS leader")
    return _label_by_min_node(materialize(roots.toDF("node", "root")))


def _trim_acyclic_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop edges (``a``, ``b``) incident to a source or sink node, and return the remaining edges and their count.

    Repeats while each pass removes at least a quarter of the edges, so the total cost is a few times the first pass.
    """
    edges, num_edges = materialize_and_count(edges)
    prev_num_edges = math.inf
    while 0 < num_edges <= 0.75 * prev_num_edges:
        endpoints = edges.selectExpr("stack(2, a, true, b, false) AS (node, leaves)")
        internal_nodes = (
            endpoints.groupBy("node")
            .agg(F.expr("min(leaves) < max(leaves) AS is_inner"))
            .where("is_inner")
        )
        for endpoint in ("a", "b"):
            edges = skew_join(
                edges,
                internal_nodes.selectExpr(f"node AS {endpoint}"),
                [endpoint],
                "left_semi",
            )
        prev_num_edges = num_edges
        edges, num_edges = materialize_and_count(edges)
    return edges, num_edges


def _reachability_signatures(edges: DataFrame, seed: int) -> DataFrame:
    """Return each node ``id`` with a hash (``kind``) of its minimum ancestor and descendant ranks, and any ``root``."""
    # Label both directions at once, using even IDs for the forward graph and odd IDs for the reversed graph.
    doubled_edges = edges.selectExpr(
        "stack(2, 2 * a, 2 * b, 2 * b + 1, 2 * a + 1) AS (src, dst)"
    )
    # This hash is a permutation of the 64-bit integers, so ranks never collide.
    ranks = {
        f"rank_{ordering}": f"xxhash64({seed}, {ordering}, node div 2)"
        for ordering in range(_NUM_RANDOM_ORDERINGS)
    }
    min_ranks = f"array({', '.join(ranks)})"
    candidate_roots = f"transform(ancestors, (rank, i) -> if(rank = descendants[i], array({seed}, i, rank), NULL))"
    return (
        _propagate_minimums(doubled_edges, ranks)
        .groupBy(F.expr("node div 2 AS id"))
        .agg(
            F.expr(f"max({min_ranks}) FILTER (WHERE node & 1 = 0) AS ancestors"),
            F.expr(f"max({min_ranks}) FILTER (WHERE node & 1 = 1) AS descendants"),
        )
        .selectExpr(
            "id",
            "xxhash64(ancestors, descendants) AS kind",
            f"array_min({candidate_roots}) AS root",
        )
    )


def _label_by_min_node(node_roots: DataFrame) -> DataFrame:
    """Label each node with the smallest node that shares its ``root``. Nodes with a null root are singletons."""
    labels = node_roots.groupBy("root").agg(F.expr("min(node) AS name"))
    return skew_join(node_roots, labels, ["root"], "left").selectExpr(
        "node", "coalesce(name, node) AS component"
    )


def _incoming_edges_with_self_loops(edges: DataFrame) -> DataFrame:
    """Return the incoming edges as (``src``, ``node``), plus a self-loop for every node."""
    self_loops = get_nodes(edges).selectExpr("node AS src", "node")
    return materialize(edges.selectExpr("src", "dst AS node").union(self_loops))


def _propagate_minimums(
    edges: DataFrame, initial_exprs: Mapping[str, str]
) -> DataFrame:
    """Compute the minimum of each initial value over every ``node`` and its ancestors.

    ``initial_exprs`` maps column names to SQL expressions over ``node``. Each node also receives values from a ``far``
    ancestor whose distance doubles every iteration (pointer jumping), so chains and cycles converge quickly.
    """
    in_edges = _incoming_edges_with_self_loops(edges)
    state = (
        in_edges.groupBy("node")
        .agg(F.expr("coalesce(min(src) FILTER (WHERE src != node), node) AS far"))
        .selectExpr("*", *(f"{expr} AS {name}" for name, expr in initial_exprs.items()))
    )
    minimums = [F.min(name).alias(name) for name in initial_exprs]
    changed = " OR ".join(
        f"min({name}) < min({name}) FILTER (WHERE src = node)" for name in initial_exprs
    )
    while True:
        jump_edges = state.selectExpr("far AS src", "node")
        values = state
        for step_edges in [
            in_edges.union(jump_edges),
            *[in_edges] * (_STEPS_PER_PASS - 1),
        ]:
            messages = skew_join(
                step_edges, values.selectExpr("node AS src", *initial_exprs), ["src"]
            )
            values = messages.groupBy("node").agg(
                *minimums, F.expr(changed).alias("changed")
            )
        next_pointers = skew_join(
            jump_edges, state.selectExpr("node AS src", "far"), ["src"]
        )
        state, num_changed = materialize_and_count(
            values.join(next_pointers.select("node", "far"), "node"), "changed"
        )
        if not num_changed:
            return state.select("node", *initial_exprs)
