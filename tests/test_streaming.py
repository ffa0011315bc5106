"""Test that streaming jobs match their batch equivalents, given shuffled micro-batches and mid-run failures."""

import json
import os
import random
from collections.abc import Callable
from datetime import datetime, timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.expected import expected_sql
from tallyhouse.plans.lineage.statements import lineage_errors
from tallyhouse.plans.volumes.incremental import ARRIVAL_BATCH_COLUMN
from tallyhouse.plans.volumes.jobs import SNAPSHOT_LAYOUT
from tallyhouse.plans.volumes.snapshots import MonitorConfig
from tallyhouse.sources import schemas
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.json_folder import JsonFolder
from tallyhouse.sources.parquet_table import ParquetTable, by_day, by_hash
from tallyhouse.streaming import approvals, documents, job_log, monitor, queries
from tallyhouse.streaming.feeds import Feed, read_parquet_stream, create_folder_feed
from tests.awkward_rows import RUN_TIME
from tests.expected_from_log import (
    build_dependency_rows,
    build_diagram_document,
    get_diagram_runs,
)
from tests.support import (
    create_arrow_table,
    assert_same_rows,
    fail_once,
    records,
    warehouse_database,
)


class StreamingHarness:
    """Manage the landing directory, checkpoint and output tables for a streaming job under test."""

    def __init__(self, spark, folder: Path, warehouse: str, monkeypatch):
        self.spark = spark
        self.folder = folder
        self.warehouse = warehouse
        self.monkeypatch = monkeypatch
        self.landing = folder / "landing"
        self.landing.mkdir()

    def table(self, name: str, layout: str | None = None) -> ParquetTable:
        return ParquetTable(self.spark, str(self.folder / name), layout)

    def expected(self, query_name: str):
        return (
            warehouse_database(self.warehouse)
            .sql(expected_sql(query_name))
            .to_arrow_table()
        )

    def land(self, table_name: str, rows: list) -> None:
        file_index = len(list(self.landing.iterdir()))
        pq.write_table(
            create_arrow_table(schemas.SCHEMAS_BY_TABLE[table_name], rows),
            self.landing / f"{file_index}.parquet",
        )

    def feed(self, table_name: str, interval: timedelta | None = None) -> Feed:
        stream_df = read_parquet_stream(
            self.spark,
            str(self.landing),
            schemas.SCHEMAS_BY_TABLE[table_name],
            files_per_batch=1,
        )
        return Feed(stream_df, str(self.folder / "checkpoint"), interval)

    def run_with_a_stop(
        self,
        table_name: str,
        start_query: Callable[[Feed], StreamingQuery],
        last_write: tuple,
    ) -> None:
        """Stream a table in three shuffled batches. The second fails before, then after, its last write, so it runs three times."""
        rows = records(self.warehouse, table_name)
        random.Random(2).shuffle(rows)
        self.land(table_name, rows[0::3])
        start_query(self.feed(table_name)).awaitTermination()

        self.land(table_name, rows[1::3])
        fail_once(
            self.monkeypatch, *last_write, ConnectionError("stopped before the write")
        )
        with pytest.raises(StreamingQueryException, match="stopped before the write"):
            start_query(self.feed(table_name)).awaitTermination()
        fail_once(
            self.monkeypatch,
            *last_write,
            ConnectionError("stopped after the write"),
            after=True,
        )
        with pytest.raises(StreamingQueryException, match="stopped after the write"):
            start_query(self.feed(table_name)).awaitTermination()

        self.land(table_name, rows[2::3])
        start_query(self.feed(table_name)).awaitTermination()


@pytest.fixture
def site(spark, tmp_path, awkward_warehouse, monkeypatch) -> StreamingHarness:
    return StreamingHarness(spark, tmp_path, awkward_warehouse, monkeypatch)


@pytest.mark.parametrize("failing_write", ["upsert", "append"])
def test_row_count_alerts_and_labels_match_batch_after_restart(
    spark, site, failing_write
):
    snapshots = site.table("snapshots", SNAPSHOT_LAYOUT)
    alerts = site.table("warnings")
    rules_df = read_input(spark, site.warehouse, "row_rules")
    conflicts = site.table("conflicts")
    site.run_with_a_stop(
        "row_snapshots",
        lambda feed: monitor.monitor_row_counts(
            feed,
            rules_df,
            snapshots,
            alerts,
            lambda: MonitorConfig(RUN_TIME),
            conflicts,
        ),
        (snapshots, failing_write),
    )
    assert_same_rows(alerts.read(), site.expected("row_count_alerts"))
    assert_same_rows(
        snapshots.read().drop(ARRIVAL_BATCH_COLUMN),
        site.expected("row_count_monitor_pass"),
    )
    assert len(alerts.unused_folders()) == 1


def test_flow_diagrams_match_batch_after_restart(spark, site):
    latest_runs = site.table("latest", by_hash("function_name"))
    diagrams = JsonFolder(spark, str(site.folder / "flows"))
    site.run_with_a_stop(
        "exec_log",
        lambda feed: job_log.refresh_flows(feed, latest_runs, diagrams),
        (diagrams, "update"),
    )
    expected = {
        job: build_diagram_document(runs)
        for job, runs in get_diagram_runs(records(site.warehouse, "exec_log")).items()
    }
    assert {
        name: json.loads(document) for name, document in diagrams.read().collect()
    } == expected


def test_refreshes_diagrams_only_for_changed_jobs(spark, site):
    def make_run(
        run_id: int,
        job: str,
        hour: int,
        work_step: str | None = "load",
        status: str = "成功",
    ) -> dict:
        begin_time = datetime(2024, 1, 1, hour)
        return {
            "id": run_id,
            "function_name": job,
            "work_step": work_step,
            "begin_time": begin_time,
            "sql_status": status,
        }

    jobs = ["newer", "late", "failed", "untitled"]
    latest_runs = site.table("latest")
    diagrams = JsonFolder(spark, str(site.folder / "flows"))
    site.land("exec_log", [make_run(run_id, job, 5) for run_id, job in enumerate(jobs)])
    query = job_log.refresh_flows(
        site.feed("exec_log", timedelta(seconds=0.2)), latest_runs, diagrams
    )
    try:
        query.processAllAvailable()
    finally:
        query.stop()
    mtimes_before = {job: os.stat(diagrams.locate(job)).st_mtime_ns for job in jobs}

    second_batch = [
        make_run(4, "newer", 6),
        make_run(5, "late", 4),
        make_run(6, "failed", 6, status="失败"),
        make_run(7, "untitled", 6, None),
    ]
    site.land("exec_log", second_batch)
    job_log.refresh_flows(
        site.feed("exec_log"), latest_runs, diagrams
    ).awaitTermination()
    assert [
        job
        for job in jobs[:3]
        if os.stat(diagrams.locate(job)).st_mtime_ns == mtimes_before[job]
    ] == ["late", "failed"]
    assert diagrams.locate("untitled") is None


def test_dependencies_match_batch_after_restart(spark, site):
    tables = (
        site.table("job_edges", by_hash("target_table")),
        site.table("edges"),
        site.table("quarantine"),
    )
    site.run_with_a_stop(
        "exec_log",
        lambda feed: job_log.track_dependencies(feed, *tables),
        (tables[0], "accumulate"),
    )
    assert_same_rows(
        tables[1].read(), build_dependency_rows(records(site.warehouse, "exec_log"))
    )
    assert_same_rows(
        tables[2].read(), lineage_errors(read_input(spark, site.warehouse, "exec_log"))
    )


def test_failure_windows_match_batch_after_restart(site):
    windows = site.table("windows", by_day("window_start"))
    site.run_with_a_stop(
        "exec_log",
        lambda feed: job_log.count_failures(feed, windows),
        (windows, "merge"),
    )
    assert_same_rows(
        job_log.get_failing_windows(windows.read()),
        site.expected("stream_job_failure_windows"),
    )


def test_job_runs_match_batch_after_restart(site):
    runs = site.table("runs", job_log.JOB_RUN_LAYOUT)
    site.run_with_a_stop(
        "exec_log", lambda feed: job_log.stitch_job_runs(feed, runs), (runs, "merge")
    )
    assert_same_rows(runs.read(), site.expected("stream_job_runs"))


def test_decision_counts_match_batch_after_restart(spark, site):
    items_df = read_input(spark, site.warehouse, "approval_items")
    counts, processed = (
        site.table(name, approvals.DECISION_LAYOUT) for name in ("counts", "counted")
    )
    site.run_with_a_stop(
        "approval_history",
        lambda feed: approvals.count_decisions(feed, items_df, counts, processed),
        (processed, "append"),
    )
    assert_same_rows(counts.read(), site.expected("stream_approval_decisions"))


def test_document_ingest_matches_batch_after_restart(site):
    loaded = site.table("documents")
    skipped = site.table("skipped")
    site.run_with_a_stop(
        "permit_files",
        lambda feed: documents.ingest_files(feed, loaded, skipped),
        (loaded, "append"),
    )
    assert_same_rows(
        documents.build_ingest_ledger(loaded, skipped),
        site.expected("stream_document_ingest"),
    )


def test_ingests_files_regardless_of_modification_time(spark, site):
    loaded = site.table("documents")
    skipped = site.table("skipped")
    for filename, year in [("new.txt", 2024), ("old.txt", 1999)]:
        (site.landing / filename).write_text("文" * 21, encoding="utf-8")
        os.utime(site.landing / filename, (datetime(year, 1, 1).timestamp(),) * 2)
        feed = create_folder_feed(
            spark, str(site.landing), str(site.folder / "checkpoint")
        )
        documents.ingest_files(feed, loaded, skipped).awaitTermination()
    assert_same_rows(loaded.read().select("filename"), [("new.txt",), ("old.txt",)])


def test_records_hidden_and_empty_files_exactly_once_after_restart(
    spark, site, monkeypatch
):
    loaded = site.table("documents")
    skipped = site.table("skipped")

    def ingest_available_files() -> None:
        feed = create_folder_feed(
            spark, str(site.landing), str(site.folder / "checkpoint")
        )
        documents.ingest_files(feed, loaded, skipped).awaitTermination()

    (site.landing / "_a.txt").write_text("a" * 21)
    (site.landing / "empty.txt").touch()
    fail_once(monkeypatch, loaded, "append", ConnectionError("stopped"))
    with pytest.raises(StreamingQueryException, match="stopped"):
        ingest_available_files()
    (site.landing / ".b.txt").write_text("b" * 21)
    ingest_available_files()
    outcomes_df = documents.build_ingest_ledger(loaded, skipped).select(
        "filename", "outcome"
    )
    assert_same_rows(
        outcomes_df,
        [("_a.txt", "loaded"), (".b.txt", "loaded"), ("empty.txt", "too_short")],
    )


@pytest.mark.parametrize("job", ["flows", "dependencies", "runs", "decisions"])
def test_small_batch_rewrites_few_existing_files(
    spark, tmp_path, sample_warehouse, monkeypatch, job
):
    harness = StreamingHarness(spark, tmp_path, sample_warehouse, monkeypatch)
    items_df = read_input(spark, harness.warehouse, "approval_items")
    diagrams = JsonFolder(spark, str(tmp_path / "flows"))
    source_table, layouts, start_query = {
        "flows": (
            "exec_log",
            [by_hash("function_name")],
            lambda *args: job_log.refresh_flows(*args, diagrams),
        ),
        "dependencies": (
            "exec_log",
            [by_hash("target_table"), None, None],
            job_log.track_dependencies,
        ),
        "runs": ("exec_log", [job_log.JOB_RUN_LAYOUT], job_log.stitch_job_runs),
        "decisions": (
            "approval_history",
            [approvals.DECISION_LAYOUT] * 2,
            lambda feed, *tables: approvals.count_decisions(feed, items_df, *tables),
        ),
    }[job]
    tables = [
        harness.table(f"table{index}", layout) for index, layout in enumerate(layouts)
    ]
    rows_by_arrival = sorted(
        records(harness.warehouse, source_table),
        key=lambda row: next(iter(row.values())),
    )
    file_sets = []
    for batch in (rows_by_arrival[:-45], rows_by_arrival[-45:]):
        harness.land(source_table, batch)
        start_query(harness.feed(source_table), *tables).awaitTermination()
        file_sets.append(
            {file for table in tables for file in table.read().inputFiles()}
        )
    assert file_sets[1] - file_sets[0] and len(
        file_sets[0] - file_sets[1]
    ) <= 0.25 * len(file_sets[0])


def test_flow_refresh_query_lists_runs_in_each_diagram(spark, sample_warehouse):
    expected = []
    for job, runs in get_diagram_runs(records(sample_warehouse, "exec_log")).items():
        nodes, links = (
            build_diagram_document(runs)[key]
            for key in ["nodeDataArray", "linkDataArray"]
        )
        stages = [node["text"] for node in nodes if node.get("isGroup")]
        expected.append(
            (job, len(nodes), len(links), stages, sorted(run["id"] for run in runs))
        )
    assert_same_rows(queries.stream_flow_refresh(spark, sample_warehouse), expected)


def test_dependency_query_matches_batch(spark, sample_warehouse):
    expected = build_dependency_rows(records(sample_warehouse, "exec_log"))
    assert_same_rows(
        queries.stream_table_dependencies(spark, sample_warehouse), expected
    )
