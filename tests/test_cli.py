"""End-to-end tests for every CLI command."""

import json
from pathlib import Path

import pytest

from tallyhouse.cli import main
from tallyhouse.commands import batch, streams
from tallyhouse.plans.expected import expected_sql
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.parquet_table import ParquetTable
from tallyhouse.sources.table import SchemaMismatch
from tests.support import (
    assert_same_rows,
    get_data_dir,
    warehouse_database,
    write_warehouse,
)

# Maps each command to its options (the first names the main output table) and the reference SQL it must match.
JOBS = {
    "collect-counts": (
        "--snapshots {out} permits rules={data}/row_rules.parquet",
        None,
    ),
    "refresh-warnings": ("--warnings {out} --conflicts {out}2", "row_count_alerts"),
    "load-lineage": ("--lineage {out}", None),
    "quarantine-statements": ("--quarantine {out}", None),
    "load-approval-status": ("--status {out}", "latest_approval_status"),
    "quarantine-approvals": ("--quarantine {out}", None),
    "merge-actions": ("--newest {out}", "latest_action_merge"),
    "load-workload": ("--target {out}", "approval_workload_rollup"),
    "refresh-permits": ("--target {out} --rejects {out}2", "permit_code_refresh"),
    "backfill-permits": ("--target {out} --rejects {out}2", "permit_code_backfill"),
    "append-manual-permits": ("--target {out} --load-name january", "manual_permits"),
    "match-permits": ("--target {out}", "permit_registry_match"),
    "load-activation": ("--activation {out} --actor nightly", None),
    "ingest-documents": ("--documents {out} --skipped {out}2", "document_ingest"),
    "extract-pages": ("--pages {out} --broken {out}2", None),
    "load-certificates": (
        "--target {out} --column id --column certificate_no=证书编号",
        "certificate_load",
    ),
    "load-building-scale": (
        "--target {out} --alias parking=车位",
        "building_scale_table",
    ),
    "stream-warnings": (
        "--warnings {out} --snapshots {out}2 {feed}",
        "row_count_alerts",
    ),
    "stream-flows": ("--latest-runs {out} --diagrams {out}2 --buckets 2 {feed}", None),
    "stream-dependencies": (
        "--dependencies {out} --job-edges {out}2 --quarantine {out}3 {feed}",
        None,
    ),
    "stream-failures": ("--windows {out} --window 60 {feed}", None),
    "stream-job-runs": ("--job-runs {out} {feed}", "stream_job_runs"),
    "stream-decisions": (
        "--counts {out} --counted {out}2 {feed}",
        "stream_approval_decisions",
    ),
    "stream-documents": (
        "--documents {out} --skipped {out}2 {feed}",
        "document_ingest",
    ),
}


@pytest.fixture
def run(spark, tmp_path):
    """Provide a function that runs a command on the smallest warehouse and returns the table at ``{out}``."""

    def run_command(command_template: str) -> ParquetTable:
        output_path = str(tmp_path / "table")
        data_dir = get_data_dir("sf0.001")
        command = command_template.format(
            out=output_path,
            data=data_dir,
            feed=f"--checkpoint {tmp_path}/feed --catch-up",
        )
        main([*command.split(), "--data", data_dir, "--run-time", "2024-01-30T12:00"])
        return ParquetTable(spark, output_path)

    return run_command


def assert_matches_sql(table: ParquetTable, query_name: str) -> None:
    expected = (
        warehouse_database(get_data_dir("sf0.001"))
        .sql(expected_sql(query_name))
        .to_arrow_table()
    )
    common_columns = [
        column for column in expected.column_names if column in table.schema.names
    ]
    assert_same_rows(
        table.read().select(*common_columns), expected.select(common_columns)
    )


def test_every_job_is_covered():
    assert {command.name for command in batch.commands + streams.commands} == {
        *JOBS,
        "monitor-pass",
        "export-flows",
    }


@pytest.mark.parametrize("job", JOBS)
def test_job_writes_output_table(run, job):
    options, query_name = JOBS[job]
    table = run(f"{job} {options}")
    assert not table.read().isEmpty()
    if query_name:
        assert_matches_sql(table, query_name)


def test_snapshots_are_copied_labelled_compacted_and_truncated(run, capsys):
    run("copy {data}/row_snapshots.parquet --target {out} --by-day create_time")
    assert_matches_sql(
        run("monitor-pass --snapshots {out} --warnings {out}2"),
        "row_count_monitor_pass",
    )
    run("unused-folders --target {out}")
    (replaced_partition,) = capsys.readouterr().out.split()
    assert replaced_partition.endswith("2024-01-30")
    assert_matches_sql(
        run("copy {out} --target {out} --replace"), "row_count_monitor_pass"
    )
    assert_matches_sql(run("compact --target {out}"), "row_count_monitor_pass")
    assert run("truncate --target {out}").read().isEmpty()


def test_locates_exported_diagram_by_job_name(run, capsys):
    run("export-flows --diagrams {out}")
    run("locate-flow ops.p_sync_gate_events --diagrams {out}")
    assert (
        json.loads(Path(capsys.readouterr().out.strip()).read_bytes())["class"]
        == "GraphLinksModel"
    )
    run("export-flows --diagrams {out} --success-status never")
    run("retired-flows --diagrams {out}")
    assert "/ops.p_sync_gate_events-" in capsys.readouterr().out


def test_all_conflicting_rules_are_reported_by_default(spark, tmp_path):
    rules = [(f"table_{i}", threshold) for i in range(25) for threshold in (1.0, 2.0)]
    main(
        [
            "refresh-warnings",
            "--data",
            write_warehouse(tmp_path, {"row_rules": rules}),
            "--warnings",
            f"{tmp_path}/w",
        ]
    )
    assert_same_rows(
        ParquetTable(spark, f"{tmp_path}/w_conflicts").read(),
        {(name, 2) for name, _ in rules},
    )


def test_queries_are_listed_and_run(run, capsys):
    run("query")
    assert "stable_tables: " in capsys.readouterr().out
    assert_matches_sql(run("query stable_tables --output {out}"), "stable_tables")


def test_rejects_input_with_mismatched_schema(run):
    with pytest.raises(SchemaMismatch, match="lacks the columns"):
        run("load-lineage --exec-log {data}/row_rules.parquet --lineage {out}")


def test_missing_input_is_a_usage_error(spark, tmp_path, capsys):
    with pytest.raises(SystemExit):
        main(["load-lineage", "--lineage", str(tmp_path)])
    assert "give --exec-log or --data" in capsys.readouterr().err


def test_update_fails_atomically_on_duplicate_keys_unless_ordering_is_given(spark, run):
    run("copy {data}/permits.parquet --target {out}")
    update_command = (
        "update {data}/permit_sources.parquet --target {out} --key builders_license=licence"
        " --set date_of_issue --set contract_price"
    )
    with pytest.raises(Exception, match="different rows for the key"):
        run(update_command)
    assert_same_rows(
        run("unused-folders --target {out}").read(),
        read_input(spark, get_data_dir("sf0.001"), "permits"),
    )
    for _ in range(2):
        updated_table = run(
            f"{update_command} --where source_name='details' --latest-by date_of_issue --latest-by contract_price"
        )
        assert_matches_sql(updated_table, "permit_detail_update")


def test_workload_grains_are_configurable(run):
    result_df = run(
        "load-workload --target {out} --grain daily=status,action_day --grain all"
    ).read()
    assert result_df.columns[:3] == ["grain", "status", "action_day"]
    totals = dict(result_df.groupBy("grain").sum("action_count").collect())
    assert totals.keys() == {"daily", "all"} and totals["daily"] == totals["all"]


def test_scan_folder_loads_files_into_table(spark, run):
    files_table = run(
        "scan-folder {data} --pattern row_*.parquet --target {out} --parts {out}2"
    )
    expected_sizes = [
        (file.name, file.stat().st_size)
        for file in Path(get_data_dir("sf0.001")).glob("row_*.parquet")
    ]
    assert_same_rows(
        files_table.read().select("filename", "size_bytes"), expected_sizes
    )
    assert_same_rows(
        ParquetTable(spark, f"{files_table.path}2")
        .read()
        .selectExpr("filename", "length(content)"),
        expected_sizes,
    )
