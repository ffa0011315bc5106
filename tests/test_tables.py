"""Test the guarantees shared by all table types: atomic, idempotent and non-destructive writes."""

from datetime import date, datetime
from pathlib import Path
from urllib.parse import urlparse

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql.types import StructType

from tallyhouse.plans.approvals.jobs import merge_actions
from tallyhouse.plans.loading.queries import history_compaction
from tallyhouse.scratch import materialize, scratch_scope, get_shared_folder
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.parquet_table import (
    FOLDERS_PER_COMPACTION,
    ParquetTable,
    Rollup,
    by_day,
    by_hash,
)
from tallyhouse.sources.table import (
    Retry,
    SchemaMismatch,
    WriteFailedError,
    align_schema_by_position,
)
from tests.support import assert_same_rows, fail_once, create_df, warehouse_database

SCHEMA = "id bigint, note string"
NO_WAIT_RETRY_POLICY = Retry(attempts=3, wait_seconds=0)
SPARK_ERRORS = (PySparkException, Py4JJavaError)


@pytest.fixture
def notes(spark):
    return lambda *rows: create_df(spark, SCHEMA, rows)


@pytest.fixture
def failing_halfway(spark):
    return spark.range(0, 40, 1, 4).selectExpr(
        "id", "if(id = 39, raise_error('disk full'), 'new') AS note"
    )


def test_aligns_schema_by_position(spark):
    schema = StructType.fromDDL(SCHEMA)
    assert (
        align_schema_by_position(
            create_df(spark, "note bigint, id string", [(1, "a")]), schema
        )
        .first()
        .id
        == 1
    )
    for incompatible_schema in ["a bigint", "a string, b bigint"]:
        with pytest.raises(SchemaMismatch):
            align_schema_by_position(create_df(spark, incompatible_schema, []), schema)


def test_default_retry_policy_makes_ten_attempts_five_seconds_apart(monkeypatch):
    delays = []
    monkeypatch.setattr("time.sleep", delays.append)
    with pytest.raises(WriteFailedError) as exc_info:
        Retry().run(lambda: 1 / 0)
    assert delays == [5] * 9
    assert isinstance(exc_info.value.__cause__, ZeroDivisionError)


def test_uncommitted_files_are_not_read_and_are_listed_as_unused(
    spark, tmp_path, notes, monkeypatch
):
    table = ParquetTable(spark, str(tmp_path), retry=NO_WAIT_RETRY_POLICY)
    fail_once(monkeypatch, Folder, "publish_text", ConnectionError())
    table.append(notes((1, "a")))
    assert_same_rows(table.read(), [(1, "a")])
    (unused_folder,) = table.unused_folders()
    assert list(Path(unused_folder).glob("*.parquet"))
    assert not any(unused_folder in path for path in table.read().inputFiles())


def test_rejects_table_creation_over_unmanaged_files(spark, tmp_path, notes):
    notes((1, "plain")).write.parquet(str(tmp_path / "taken"))
    with pytest.raises(ValueError, match="holds other files"):
        ParquetTable(spark, str(tmp_path / "taken")).append(notes((2, "new")))


def test_write_conflict_fails_without_overwriting_concurrent_commit(
    spark, tmp_path, notes
):
    table = ParquetTable(spark, str(tmp_path)).create(SCHEMA)

    def merge_with_concurrent_write(existing_df, new_df):
        ParquetTable(spark, str(tmp_path)).append(notes((2, "quicker")))
        return existing_df.union(new_df)

    with pytest.raises(FileExistsError):
        table.merge(notes((1, "slower")), merge_with_concurrent_write)
    assert_same_rows(table.read(), [(2, "quicker")])


def test_reads_and_upserts_prune_daily_partitions(spark, tmp_path):
    schema = "id int, at timestamp_ntz, note string"
    timestamps = [datetime(2024, 1, day, 23, 30) for day in (1, 2, 3)]
    table = ParquetTable(spark, str(tmp_path), by_day("at"))
    table.append(
        create_df(
            spark,
            schema,
            [(row_id, ts, "old") for row_id, ts in enumerate([*timestamps, None])],
        )
    )
    files_before = set(table.read().inputFiles())
    table.upsert(create_df(spark, schema, [(2, timestamps[2], "new")]), ["id"])
    assert len(files_before - set(table.read().inputFiles())) == 1
    recent_df = table.read_after("at", datetime(2024, 1, 2, 12))
    assert_same_rows(recent_df, [(1, timestamps[1], "old"), (2, timestamps[2], "new")])
    assert not any("2024-01-01" in path for path in recent_df.inputFiles())


def test_compacts_small_merges_without_rewriting_base_files(spark, tmp_path):
    table = ParquetTable(spark, str(tmp_path), by_hash("key", 2))
    rollup = Rollup(["key"], {"times": "sum(times)"})
    table.accumulate(
        spark.range(50_000).selectExpr("nullif(id, 0) AS key", "1L AS times"), rollup
    )
    base_files = set(table.read().inputFiles())
    for _ in range(FOLDERS_PER_COMPACTION + 1):
        table.accumulate(
            spark.range(10).selectExpr("nullif(id, 0) AS key", "1L AS times"), rollup
        )
    reader = ParquetTable(spark, str(tmp_path))
    assert base_files < set(reader.read().inputFiles()) and len(
        reader.read().inputFiles()
    ) == 3 * len(base_files)
    assert_same_rows(
        reader.read().groupBy("times").count(),
        [(1, 49_990), (FOLDERS_PER_COMPACTION + 2, 10)],
    )
    null_key_df = reader.read_matching(create_df(spark, "key bigint", [(None,)]))
    assert len(null_key_df.inputFiles()) == 3
    assert_same_rows(null_key_df, [(None, FOLDERS_PER_COMPACTION + 2)])


def test_maintenance_deletes_only_files_written_by_current_run(
    spark, tmp_path, notes, monkeypatch
):
    ParquetTable(spark, str(tmp_path), by_hash("id", 2)).append(
        notes((0, "earlier run"))
    )
    (tmp_path / "data" / "_foreign").write_text("not the table's")
    table = ParquetTable(spark, str(tmp_path))
    table.replace(notes(*((row_id, "old") for row_id in range(1, 5))))
    table.upsert(notes((1, "new")), ["id"])
    table.append(notes((1, "more")))
    expected_rows = [(1, "new"), (1, "more"), (2, "old"), (3, "old"), (4, "old")]

    fail_once(monkeypatch, Folder, "publish_text", ConnectionError())
    with pytest.raises(ConnectionError):
        table.maintain()
    assert_same_rows(table.read(), expected_rows)
    table.maintain()
    assert_same_rows(table.read(), expected_rows)
    assert len(table.read().inputFiles()) == 2
    assert_same_rows(
        table.stored_rows().drop("file"), [*expected_rows, (0, "earlier run")]
    )
    assert (tmp_path / "data" / "_foreign").exists()
    with pytest.raises(PermissionError):
        Folder(spark, str(tmp_path)).remove_own("data")


def test_history_compaction_reduces_file_count_without_duplicating_rows(
    spark, warehouse
):
    actual = history_compaction(spark, warehouse).toArrow()
    daily_stats_sql = "SELECT create_time::DATE, count(*), min(id), max(id), count(*), 1 FROM row_snapshots GROUP BY 1"
    assert_same_rows(
        actual.drop_columns("files_before"),
        warehouse_database(warehouse).sql(daily_stats_sql).fetchall(),
    )
    assert min(actual["files_before"].to_pylist()) >= 3


def test_small_action_merge_does_not_rewrite_existing_files(
    spark, tmp_path, sample_warehouse
):
    history_df = read_input(spark, sample_warehouse, "approval_history")
    latest_actions = ParquetTable(spark, str(tmp_path))
    merge_actions(history_df, latest_actions)
    files_before = set(latest_actions.read().inputFiles())
    merge_actions(history_df.limit(45), latest_actions)
    assert files_before < set(latest_actions.read().inputFiles())


def test_scratch_scope_removes_only_its_own_files(spark):
    def get_single_input_file(df) -> Path:
        (uri,) = df.inputFiles()
        return Path(urlparse(uri).path)

    existing_file = get_single_input_file(materialize(spark.range(0, 3, 1, 1)))
    with scratch_scope(spark):
        scoped_file = get_single_input_file(materialize(spark.range(0, 3, 1, 1)))
        assert scoped_file.is_relative_to(urlparse(get_shared_folder(spark)).path)
    assert existing_file.exists() and not scoped_file.exists()
