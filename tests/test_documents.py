"""Tests for document ingestion from directories and with custom decoders. The corrupted files are synthetic."""

import zlib

import pytest
from pyspark.errors import PythonException

from tallyhouse.plans.documents import jobs, pages, structure
from tallyhouse.sources import schemas
from tallyhouse.sources.files import scan_files
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.parquet_table import create_scratch_table
from tests.support import assert_same_rows, create_df, records

PAGE = """某某市 第一人民医院综合楼建设项目工程
一期
2023年3月5日
本项目符合国土空间规划要求。123456789012345
1、第一条说明
2、第二条说明
"""


def create_files_df(spark, contents: dict[str, bytes | None]):
    return create_df(
        spark,
        schemas.PERMIT_FILES,
        [(name, None, content) for name, content in contents.items()],
    )


def test_page_lines_are_merged_into_segments(spark):
    segments_df = structure.page_segments(
        pages.get_readable_pages(
            pages.decode_files(create_files_df(spark, {"a": PAGE.encode()}))
        )
    )
    assert [
        row.segment_text for row in segments_df.orderBy("segment_no").collect()
    ] == [
        "某某市第一人民医院综合楼建设项目工程一期",
        "2023年3月5日",
        "本项目符合国土空间规划要求。",
        "123456789012345",
    ]


def test_concatenated_pages_match_original_files(spark, warehouse):
    decoded_df = pages.decode_files(read_input(spark, warehouse, "permit_files")).where(
        "error IS NULL"
    )
    restored = {
        row.filename: "\f".join(row.pages).encode() for row in decoded_df.collect()
    }
    assert restored == {
        file["filename"]: content
        for file in records(warehouse, "permit_files")
        if (content := file["content"]) is not None
        and content.decode(errors="ignore").encode() == content
    }


def test_scan_files_is_not_recursive(spark, tmp_path):
    for name in ["a b%20#.txt", "b.pdf", "older/c.txt", "year=2023/d.txt"]:
        (tmp_path / name).parent.mkdir(exist_ok=True)
        (tmp_path / name).write_text(name)
    for name in ["empty + 100%.txt", "older/empty.txt"]:
        (tmp_path / name).touch()
    result_df = scan_files(spark, str(tmp_path)).selectExpr(
        "filename", "string(content)"
    )
    assert_same_rows(
        result_df, [("a b%20#.txt",) * 2, ("b.pdf",) * 2, ("empty + 100%.txt", "")]
    )
    assert_same_rows(
        scan_files(spark, str(tmp_path), "*.pdf").select("filename"), [("b.pdf",)]
    )
    assert scan_files(spark, str(tmp_path), "*.doc").isEmpty()


def test_scan_files_reads_hidden_files_and_reports_unreadable_files(spark, tmp_path):
    names = ["_a.txt", ".b.txt", ".b.txt.crc", "_SUCCESS", "c:d [1].gz", "副本"]
    for name in names:
        (tmp_path / name).write_text(name)
    (tmp_path / "dangling").symlink_to(tmp_path / "nowhere")
    result_df = scan_files(spark, str(tmp_path)).selectExpr(
        "filename", "string(content)", "read_error"
    )
    assert_same_rows(
        result_df,
        [
            *((name, name, None) for name in names),
            ("dangling", None, "not a regular file"),
        ],
    )


def test_cleaning_phrases_and_length_threshold_are_configurable(spark):
    files_df = create_files_df(
        spark,
        {
            "kept": b"DRAFT ab\fc d",
            "short": b"DRAFT abc",
            "broken": b"\xff",
            "gone": None,
        },
    )
    documents_table = create_scratch_table(spark, "documents")
    skipped_table = create_scratch_table(spark, "skipped")
    jobs.ingest_documents(
        files_df,
        documents_table,
        skipped_table,
        structure.CleaningConfig(phrases=["DRAFT"], longer_than=3),
    )
    assert_same_rows(documents_table.read(), [("kept", 2, "abcd")])
    expected_skipped = [
        ("short", "too_short", 1),
        ("broken", "undecodable", None),
        ("gone", "missing", None),
    ]
    assert_same_rows(skipped_table.read(), expected_skipped)


def test_decoder_failure_quarantines_entire_file(spark):
    def inflate(content: bytes):
        for page in filter(None, content.split(b"|||")):
            yield zlib.decompress(page).decode()

    first_page = zlib.compress("第一页".encode())
    second_page = zlib.compress(b"")
    files_df = create_files_df(
        spark,
        {
            "good": first_page + b"|||" + second_page,
            "torn": first_page + b"|||" + second_page[:3],
            "blank": b"",
            "gone": None,
        },
    )
    pages_table = create_scratch_table(spark, "pages")
    quarantine_table = create_scratch_table(spark, "broken")
    jobs.store_pages(
        pages.file_pages(pages.decode_files(files_df, inflate)),
        pages_table,
        quarantine_table,
    )
    assert_same_rows(pages_table.read(), [("good", 1, "第一页"), ("good", 2, "")])
    expected_errors = [
        ("torn", "undecodable"),
        ("blank", "undecodable"),
        ("gone", "missing"),
    ]
    assert_same_rows(quarantine_table.read().drop("page_no"), expected_errors)


def test_missing_decoder_dependency_fails_the_job(spark):
    def decode_with_missing_dependency(content: bytes):
        raise ModuleNotFoundError("no decoder here")

    with pytest.raises(PythonException, match="no decoder here"):
        pages.decode_files(
            create_files_df(spark, {"a": b"x"}), decode_with_missing_dependency
        ).collect()
