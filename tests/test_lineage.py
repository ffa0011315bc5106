"""Test lineage queries against a brute-force reference implementation on the same execution log."""

import re
from collections import Counter, defaultdict
from datetime import datetime
from itertools import pairwise

import pytest

from tallyhouse.plans.expected import expected_sql
from tallyhouse.plans.lineage import queries
from tallyhouse.plans.lineage.dependencies import stale_tables
from tallyhouse.sources import schemas
from tests import brute_force
from tests.brute_force import extract_lineage_edges, statements
from tests.expected_from_log import build_dependency_rows, latest_runs, successes
from tests.support import assert_same_rows, create_df, records, warehouse_database


@pytest.fixture
def log(warehouse):
    return records(warehouse, "exec_log")


@pytest.fixture
def logged(log):
    return [
        (run, stmt_no, stmt)
        for run in log
        for stmt_no, stmt in enumerate(statements(run["sql_code"]), start=1)
    ]


@pytest.fixture
def graph(log):
    return [row[:2] for row in build_dependency_rows(log)]


def test_log_statements(spark, warehouse, logged):
    expected = [
        (run["id"], stmt_no, stmt.raw_text, stmt.clean_text)
        for run, stmt_no, stmt in logged
    ]
    assert_same_rows(queries.log_statements(spark, warehouse), expected)


def test_statement_catalog(spark, warehouse, logged):
    expected = [
        (run["id"], stmt_no, stmt.verb, stmt.schema, stmt.table, stmt.title(stmt_no))
        for run, stmt_no, stmt in logged
    ]
    assert_same_rows(queries.statement_catalog(spark, warehouse), expected)


def test_statement_lineage(spark, warehouse, logged):
    expected = [
        (run["id"], stmt_no, *edge)
        for run, stmt_no, stmt in logged
        for edge in stmt.edges
    ]
    assert_same_rows(queries.statement_lineage(spark, warehouse), expected)


def test_lineage_errors(spark, warehouse, logged):
    expected = [
        (
            run["id"],
            stmt_no,
            run["function_name"],
            run["work_id"],
            stmt.error,
            stmt.raw_text,
        )
        for run, stmt_no, stmt in logged
        if stmt.error
    ]
    assert {row[4] for row in expected} == {"unclosed", "unbalanced", "dynamic"}
    assert_same_rows(queries.lineage_errors(spark, warehouse), expected)


def test_lineage_table_load(spark, warehouse, logged):
    expected = []
    for run, stmt_no, stmt in logged:
        edges = [
            (source, source.split(".")[0], target, target.split(".")[0])
            for source, target in stmt.edges
        ]
        escaped_sql = stmt.clean_text.replace("'", "''")
        metadata = (
            run["function_name"],
            run["work_step"],
            escaped_sql,
            stmt_no,
            run["work_id"],
            stmt.error,
            run["fun_time"],
        )
        expected += [
            (run["id"], *edge, *metadata)
            for edge in ([(None,) * 4] if stmt.error else edges)
        ]
    assert_same_rows(queries.lineage_table_load(spark, warehouse), expected)


def test_script_lineage_summary(spark, warehouse, log):
    expected = []
    for run in (run for run in log if run["sql_code"] is not None):
        stmts, edges = statements(run["sql_code"]), extract_lineage_edges(
            run["sql_code"]
        )
        sources = {source for source, _ in edges}
        targets = {target for _, target in edges}
        counts = len(stmts), sum(stmt.error is not None for stmt in stmts)
        tables = (
            sorted(sources - targets),
            sorted(targets - sources),
            sorted(sources & targets),
        )
        expected.append(
            (run["id"], run["function_name"], run["work_id"], *counts, *tables)
        )
    assert_same_rows(queries.script_lineage_summary(spark, warehouse), expected)


def test_table_dependencies(spark, warehouse, log):
    assert_same_rows(
        queries.table_dependencies(spark, warehouse), build_dependency_rows(log)
    )


def test_job_dependencies(spark, warehouse, log):
    reads, writes = defaultdict(set), defaultdict(set)
    for run in (run for run in latest_runs(log) if run["function_name"] is not None):
        for source, target in extract_lineage_edges(run["sql_code"]):
            reads[run["function_name"]].add(source)
            writes[run["function_name"]].add(target)
    expected = [
        (
            producer,
            consumer,
            len(shared_tables),
            min(shared_tables),
            bool(writes[consumer] & reads[producer]),
        )
        for producer in writes
        for consumer in reads
        if producer != consumer
        and (shared_tables := writes[producer] & reads[consumer])
    ]
    assert expected
    assert_same_rows(queries.job_dependencies(spark, warehouse), expected)


def test_lineage_drift(spark, warehouse, log):
    history_by_step = defaultdict(list)
    for run in successes(log):
        is_truncated = any(
            stmt.error in ("unclosed", "unbalanced")
            for stmt in statements(run["sql_code"])
        )
        if (
            None not in (run["function_name"], run["work_id"], run["begin_time"])
            and not is_truncated
        ):
            history_by_step[run["function_name"], run["work_id"]].append(
                (run, extract_lineage_edges(run["sql_code"]))
            )
    expected = [
        (
            run["id"],
            *step,
            run["begin_time"],
            *edge,
            "added" if edge in current_edges else "removed",
        )
        for step, history in history_by_step.items()
        for (_, previous_edges), (run, current_edges) in pairwise(history)
        for edge in previous_edges ^ current_edges
    ]
    assert_same_rows(queries.lineage_drift(spark, warehouse), expected)


def test_table_usage(spark, warehouse, graph):
    usable_snapshots = warehouse_database(warehouse).sql(
        expected_sql("usable_snapshots")
    )
    latest_counts = usable_snapshots.aggregate(
        "lower(table_name), last(row_count ORDER BY create_time, id)"
    )
    expected = []
    for name, row_count in latest_counts.fetchall():
        in_degree = len(
            {source for source, target in graph if target.endswith(f".{name}")}
        )
        out_degree = len(
            {target for source, target in graph if source.endswith(f".{name}")}
        )
        usage = [["unused", "source"], ["sink", "intermediate"]][in_degree > 0][
            out_degree > 0
        ]
        expected.append((name, row_count, in_degree, out_degree, usage))
    assert_same_rows(queries.table_usage(spark, warehouse), expected)


def test_stale_tables(spark, warehouse, log):
    dated_edges = [
        (source, target, last_seen)
        for source, target, *_, last_seen in build_dependency_rows(log)
        if last_seen
    ]
    sorted_runs = sorted(
        (run for run in successes(log) if run["begin_time"]),
        key=lambda run: run["begin_time"],
    )
    last_write_times = {
        stmt.target: run["begin_time"]
        for run in sorted_runs
        for stmt in statements(run["sql_code"])
    }
    expected = [
        (source, target, loaded_at, last_write_times[source], lag_hours)
        for source, target, loaded_at in dated_edges
        if source in last_write_times
        and (lag_hours := (last_write_times[source] - loaded_at).total_seconds() / 3600)
        > 24
    ]
    assert expected
    assert_same_rows(queries.stale_tables(spark, warehouse), expected)


def test_stale_tables_detects_source_writes_regardless_of_input(spark):
    loaded_at = datetime(2024, 1, 1)
    source_written_at = datetime(2024, 1, 3)
    scripts = [
        (
            loaded_at,
            "insert into dw.t select * from s.literal, s.staged, s.copied, s.untouched",
        ),
        (source_written_at, "insert into s.literal values (1)"),
        (source_written_at, "insert into s.staged select * from temporary_rows"),
        (source_written_at, "insert into s.copied select * from s.other"),
    ]
    runs = [
        {"id": 0, "begin_time": ts, "sql_code": script, "sql_status": "成功"}
        for ts, script in scripts
    ]
    expected = [
        (source, "dw.t", loaded_at, source_written_at, 48.0)
        for source in ["s.literal", "s.staged", "s.copied"]
    ]
    assert_same_rows(stale_tables(create_df(spark, schemas.EXEC_LOG, runs)), expected)


def test_upstream_tables(spark, warehouse, graph):
    targets = {target for _, target in graph}
    expected = [
        (table, upstream, hops, upstream not in targets)
        for upstream, distances in brute_force.compute_shortest_distances(graph).items()
        for table, hops in distances.items()
        if hops
    ]
    assert_same_rows(queries.upstream_tables(spark, warehouse), expected)


def test_alert_downstream_impact(spark, warehouse, graph):
    alerts = (
        warehouse_database(warehouse)
        .sql(expected_sql("row_count_alerts"))
        .filter("is_over_less > 0")
    )
    alerted_names = {name.lower() for (name,) in alerts.select("table_name").fetchall()}
    distances = brute_force.compute_shortest_distances(graph)
    alerted_tables = {
        table for table in distances if table.rpartition(".")[2] in alerted_names
    }
    expected = [
        (table, len(causes), *min(causes), table in alerted_tables)
        for table in distances
        if (
            causes := [
                (distances[cause][table], cause)
                for cause in alerted_tables - {table}
                if table in distances[cause]
            ]
        )
    ]
    assert expected
    assert_same_rows(queries.alert_downstream_impact(spark, warehouse), expected)


def test_lineage_cycles(spark, warehouse, graph):
    components = brute_force.units(graph)
    sizes = Counter(components.values())
    edge_counts = Counter(
        components[source]
        for source, target in graph
        if components[source] == components[target]
    )
    expected = [
        (table, name, sizes[name], edge_counts[name])
        for table, name in components.items()
        if sizes[name] > 1
    ]
    assert expected
    assert_same_rows(queries.lineage_cycles(spark, warehouse), expected)


def test_rebuild_order(spark, warehouse, graph):
    components = brute_force.units(graph)
    expected = [
        (table, components[table], level)
        for table, level in brute_force.compute_topological_levels(graph).items()
    ]
    assert_same_rows(queries.rebuild_order(spark, warehouse), expected)
