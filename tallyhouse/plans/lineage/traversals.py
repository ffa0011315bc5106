"""Transitive traversals of the dependency graph. All take the output of ``table_dependencies``."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import normalize_table_name
from tallyhouse.operators import graph
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.reach import find_reachable_nodes
from tallyhouse.scratch import materialize


def upstream_tables(dependencies: DataFrame) -> DataFrame:
    """Return each table's upstream tables, with the shortest hop count and whether each is a root node."""
    edges = _to_graph_edges(dependencies)
    non_root_nodes = edges.selectExpr("dst AS src", "true AS is_fed").distinct()
    return skew_join(
        graph.shortest_paths(edges), non_root_nodes, ["src"], "left"
    ).selectExpr(
        "dst AS table_name",
        "src AS upstream_table",
        "hops",
        "is_fed IS NULL AS is_origin",
    )


def alert_downstream_impact(alerts: DataFrame, dependencies: DataFrame) -> DataFrame:
    """Return tables downstream of a row count drop, which may now be missing rows themselves."""
    edges = _to_graph_edges(dependencies)
    alerted_names = alerts.where("is_over_less > 0").selectExpr(
        "lower(table_name) AS bare_name"
    )
    tables = graph.get_nodes(edges).withColumn(
        "bare_name", normalize_table_name("node")
    )
    alerted_nodes = materialize(
        skew_join(tables, alerted_names, ["bare_name"], "left_semi").select("node")
    )
    return (
        find_reachable_nodes(edges, alerted_nodes)
        .join(alerted_nodes.selectExpr("node", "true AS has_shrunk"), "node", "left")
        .selectExpr(
            "node AS affected_table",
            "starts AS causes",
            "hops",
            "nearest AS nearest_cause",
            "has_shrunk IS NOT NULL AS also_shrunk",
        )
    )


def lineage_cycles(dependencies: DataFrame) -> DataFrame:
    """Return each table in a cycle with the ID, size and edge count of its strongly connected component."""
    edges = _to_graph_edges(dependencies)
    components = materialize(graph.strongly_connected_components(edges))
    # Every table in a cycle has an outgoing edge within its component, so counting distinct sources gives the size.
    cycles = (
        _join_edge_units(edges, components)
        .where("src_unit = dst_unit")
        .groupBy(F.col("src_unit").alias("cycle_id"))
        .agg(
            F.expr("count(DISTINCT src) AS cycle_size"),
            F.expr("count(*) AS cycle_edges"),
        )
    )
    return skew_join(components.toDF("table_name", "cycle_id"), cycles, ["cycle_id"])


def rebuild_order(dependencies: DataFrame) -> DataFrame:
    """Assign tables to rebuild waves in topological order, treating each strongly connected component as one unit."""
    edges = _to_graph_edges(dependencies)
    components = materialize(graph.strongly_connected_components(edges))
    component_edges = (
        _join_edge_units(edges, components)
        .where("src_unit != dst_unit")
        .select("src_unit", "dst_unit")
    )
    waves = graph.longest_path_depths(
        materialize(component_edges.distinct().toDF("src", "dst"))
    ).toDF("unit_id", "wave")
    return skew_join(
        components.toDF("table_name", "unit_id"), waves, ["unit_id"], "left"
    ).fillna(0, ["wave"])


def _to_graph_edges(dependencies: DataFrame) -> DataFrame:
    return materialize(
        dependencies.selectExpr("source_table AS src", "target_table AS dst")
    )


def _join_edge_units(edges: DataFrame, components: DataFrame) -> DataFrame:
    return skew_join(
        skew_join(edges, components.toDF("src", "src_unit"), ["src"]),
        components.toDF("dst", "dst_unit"),
        ["dst"],
    )
