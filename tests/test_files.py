"""Test files that exceed the row size limit and unreliable storage. All failures and corruption are simulated."""

import errno
import hashlib
import tempfile
from dataclasses import replace
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tallyhouse.operators.spread import repartition_by_cost
from tallyhouse.plans.documents import jobs, pages
from tallyhouse.sources.files import MAX_ROW_BYTES_SETTING, FileListing, scan_files
from tallyhouse.sources.parquet_table import create_scratch_table
from tallyhouse.sources.task_files import TaskFolder
from tallyhouse.streaming import documents
from tallyhouse.streaming.feeds import create_folder_feed
from tests import support
from tests.support import assert_same_rows


def create_flaky_folder(folder: Path, failure_counts_dir: Path) -> TaskFolder:
    """Return a folder that simulates read timeouts, counted down in same-named files in ``failure_counts_dir``."""

    class FlakyFolder(TaskFolder):
        def fetch(self, name: str, offset: int, size: int) -> bytes:
            counter_file = failure_counts_dir / name
            if counter_file.exists() and (remaining := int(counter_file.read_text())):
                counter_file.write_text(str(remaining - 1))
                raise TimeoutError(errno.ETIMEDOUT, "the store did not answer")
            return TaskFolder.fetch(self, name, offset, size)

    return FlakyFolder(f"file:{folder}", attempts=2, wait_seconds=0)


def populate_folder(folder: Path, contents: dict[str, bytes]) -> Path:
    folder.mkdir(exist_ok=True)
    for name, content in contents.items():
        (folder / name).write_bytes(content)
    return folder


@pytest.fixture
def small_rows(spark):
    with support.settings(spark, {MAX_ROW_BYTES_SETTING: 100}):
        yield


@settings(max_examples=300, deadline=None)
@given(
    text=st.text("ab|", max_size=30),
    step=st.integers(1, 12),
    chunk=st.integers(1, 9),
    most=st.integers(0, 9),
)
def test_reads_each_record_exactly_once_across_byte_ranges(text, step, chunk, most):
    with tempfile.TemporaryDirectory() as path:
        folder = TaskFolder(
            f"file:{populate_folder(Path(path), {'file': text.encode()})}",
            chunk_bytes=chunk,
        )
        splits = (range(start, start + step) for start in range(0, len(text) + 1, step))
        actual = [
            record.get("content")
            for split in splits
            for record in folder.records("file", b"|", split, most)
        ]
    assert actual == [
        record if len(record) <= most else None for record in text.encode().split(b"|")
    ]


def test_retries_only_transient_errors(tmp_path, monkeypatch):
    input_dir = populate_folder(
        tmp_path / "files", {"once": b"text", "always": b"text"}
    )
    folder = create_flaky_folder(
        input_dir,
        populate_folder(tmp_path / "failures", {"once": b"1", "always": b"9"}),
    )
    assert folder.read("once", 10)["content"] == b"text"
    assert folder.read("always", 10)["fault"] == "unavailable"
    monkeypatch.setattr("time.sleep", pytest.fail)
    assert folder.read("gone", 10)["fault"] == "missing"


def test_failed_write_preserves_original_and_leaves_no_temp_file(tmp_path):
    folder = TaskFolder(f"file:{populate_folder(tmp_path, {'file': b'old'})}")
    with pytest.raises(ConnectionError), folder.create("file") as stream:
        stream.write(b"new")
        raise ConnectionError
    assert {file.name: file.read_bytes() for file in tmp_path.iterdir()} == {
        "file": b"old"
    }


def test_scan_reports_size_and_digest_for_file_over_2gib(spark, tmp_path):
    populate_folder(tmp_path, {"small": b"abc"})
    with (tmp_path / "huge").open("wb") as sparse_file:
        sparse_file.seek(2**31)
        sparse_file.write(b"end")
    with (tmp_path / "huge").open("rb") as huge_file:
        digest = hashlib.file_digest(huge_file, "sha256").hexdigest()
    actual_df = scan_files(spark, str(tmp_path)).select(
        "filename", "size_bytes", "sha256", "content", "fault"
    )
    small_file_row = ("small", 3, hashlib.sha256(b"abc").hexdigest(), b"abc", None)
    assert_same_rows(
        actual_df, [small_file_row, ("huge", 2**31 + 3, digest, None, "oversized")]
    )


def test_repartition_by_cost_balances_skewed_costs(spark):
    df = spark.range(3_000).withColumn("cost", F.expr("if(id % 100 = 0, 500, 1)"))
    partitioned_df = repartition_by_cost(
        df, ["id"], F.col("cost"), per_task=1_000
    ).withColumn("task", F.spark_partition_id())
    partition_costs = partitioned_df.toPandas().groupby("task").cost.sum()
    assert partition_costs.sum() == 17_970 and partition_costs.max() <= 1_000 + 500


@pytest.mark.parametrize(
    ("address", "size", "tasks"),
    [
        ("file:/scans", 1_000, 26),
        ("s3a://scans", 1_000, 393),
        ("file:/scans", 1_000_000, 1_515),
    ],
)
def test_small_files_on_mounted_storage_use_fewer_partitions(
    spark, address, size, tasks
):
    listing_df = spark.range(200_000).selectExpr(
        "string(id) AS filename", f"{size}L AS size_bytes"
    )
    files = FileListing(listing_df, TaskFolder(address))
    for df in (files.describe(), files.parts()):
        assert df.rdd.getNumPartitions() == max(
            tasks, spark.sparkContext.defaultParallelism
        )


def test_describe_lists_empty_hidden_and_special_character_files_once(spark, tmp_path):
    contents = {"empty": b"", ".hidden": b"a", "_copy": b"a", "[许可] 100%": b"\xff"}
    populate_folder(populate_folder(tmp_path, contents) / "subfolder", {"below": b"b"})
    metadata_df = (
        FileListing.of(spark, str(tmp_path))
        .describe()
        .select("filename", "size_bytes", "sha256", "fault")
    )
    expected = [
        (name, len(content), hashlib.sha256(content).hexdigest(), None)
        for name, content in contents.items()
    ]
    assert_same_rows(metadata_df, expected)
    assert FileListing.of(spark, str(tmp_path), "*.pdf").describe().isEmpty()


@pytest.mark.usefixtures("small_rows", "scalable_plans")
def test_parts_cover_every_byte_of_oversized_file(spark, tmp_path):
    folder = populate_folder(tmp_path, {"large": bytes(range(250)), "empty": b""})
    (folder / "dangling").symlink_to(folder / "nowhere")
    files = FileListing.of(spark, str(folder))
    large_file_parts = [
        ("large", start, bytes(range(250))[start : start + 100], None)
        for start in (0, 100, 200)
    ]
    other_parts = [("empty", 0, b"", None), ("dangling", 0, None, "missing")]
    assert_same_rows(
        files.parts(100).drop("read_error"), large_file_parts + other_parts
    )
    metadata_df = files.describe().select("filename", "size_bytes", "fault")
    assert_same_rows(
        metadata_df,
        [("large", 250, None), ("empty", 0, None), ("dangling", None, "missing")],
    )


@pytest.mark.usefixtures("small_rows", "scalable_plans", "split_everything")
def test_record_numbers_are_sequential_across_file_splits(spark, tmp_path):
    contents = {
        "many": b"|".join(b"%d" % i * (i % 7) for i in range(300)),
        "empty": b"",
        "end": b"a|",
    }
    actual_df = FileListing.of(spark, str(populate_folder(tmp_path, contents))).records(
        b"|", range_bytes=50
    )
    expected = [
        (name, *record)
        for name, content in contents.items()
        for record in enumerate(content.split(b"|"), 1)
    ]
    assert_same_rows(actual_df.select("filename", "record_no", "content"), expected)


@pytest.mark.usefixtures("small_rows", "scalable_plans")
def test_large_documents_are_split_into_pages_without_failing_ingestion(
    spark, tmp_path
):
    pages_by_file = {
        "small": ["文" * 21],
        "padded": [f"第{i}页" + " " * 50 for i in range(11)],
        "blank": [" " * 60] * 3,
        "endless": ["文" * 30] * 5,
    }
    invalid_contents = {
        "torn": "文\f".encode() * 40 + b"\xff",
        "one_page": b"a\f" + b"x" * 101,
    }
    contents = {
        name: "\f".join(page_texts).encode()
        for name, page_texts in pages_by_file.items()
    }
    files = FileListing.of(
        spark, str(populate_folder(tmp_path, contents | invalid_contents))
    )
    errors = [
        ("torn", None, None, "undecodable"),
        ("one_page", None, None, "oversized"),
    ]
    expected = [
        (name, *page, None)
        for name, page_texts in pages_by_file.items()
        for page in enumerate(page_texts, 1)
    ]
    assert_same_rows(pages.read_all_pages(files), expected + errors)

    loaded = create_scratch_table(spark, "documents")
    skipped = create_scratch_table(spark, "skipped")
    jobs.ingest_documents(files, loaded, skipped)
    assert_same_rows(
        loaded.read(),
        [
            ("small", 1, "文" * 21),
            ("padded", 11, "".join(pages_by_file["padded"]).replace(" ", "")),
        ],
    )
    expected_skipped = [
        ("blank", "too_short", 3),
        ("endless", "oversized", 5),
        *((row[0], row[3], None) for row in errors),
    ]
    assert_same_rows(skipped.read(), expected_skipped)


@pytest.mark.usefixtures("small_rows")
def test_skips_decoding_oversized_and_unavailable_files(spark, tmp_path):
    folder = populate_folder(
        tmp_path / "files", {"small": b"abc", "large": b"x" * 101, "far": b"abc"}
    )
    flaky_folder = create_flaky_folder(
        folder, populate_folder(tmp_path / "failures", {"small": b"1", "far": b"9"})
    )
    actual_df = pages.read_all_pages(
        replace(FileListing.of(spark, str(folder)), folder=flaky_folder),
        lambda content: [content.decode()],
    )
    errors = [("large", None, None, "oversized"), ("far", None, None, "unavailable")]
    assert_same_rows(actual_df, [("small", 1, "abc", None), *errors])


@pytest.mark.usefixtures("small_rows")
def test_stream_retries_unavailable_files(spark, tmp_path):
    contents = dict.fromkeys(["blink", "outage", "dead"], b"a" * 21) | {
        "huge": b"x" * 101
    }
    folder = populate_folder(tmp_path / "files", contents)
    flaky_folder = create_flaky_folder(
        folder,
        populate_folder(
            tmp_path / "failures", {"blink": b"1", "outage": b"2", "dead": b"99"}
        ),
    )
    tables = create_scratch_table(spark, "documents"), create_scratch_table(
        spark, "skipped"
    )

    def run_ingestion() -> list:
        feed = replace(
            create_folder_feed(spark, str(folder), str(tmp_path / "checkpoint")),
            folder=flaky_folder,
        )
        documents.ingest_files(feed, *tables, batches_per_file=2).awaitTermination()
        return (
            documents.build_ingest_ledger(*tables)
            .select("filename", "outcome")
            .collect()
        )

    first_run_outcomes = [("blink", "loaded"), ("huge", "oversized")]
    assert_same_rows(run_ingestion(), first_run_outcomes)
    assert_same_rows(
        run_ingestion(),
        [*first_run_outcomes, ("outage", "loaded"), ("dead", "unavailable")],
    )
