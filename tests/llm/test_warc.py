"""Tests for derived WARC records. All pages and corrupted inputs are synthetic."""

import base64
import gzip
import hashlib
import io
import json
import random
import time
import tracemalloc
from html.parser import HTMLParser

import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st

from tallyhouse.llm.html_text import parse_page
from tallyhouse.llm.warc import (
    build_derivatives,
    read_archives,
    read_records,
    write_derivatives,
)
from tallyhouse.llm.warc_format import (
    MalformedRecordError,
    Message,
    decode_body,
    parse_record,
    split_archive,
)
from tests import support
from tests.llm.corpora import VERY_LONG_TEXT, with_extra_columns
from tests.support import assert_same_rows, get_data_dir, create_df

PAGE_HTML = """<!DOCTYPE html><html><head><title>Tea &amp; cake</title><meta name="author" content='A > B'>
<style>p {}</style><script>var end = "</p>";</script></head>
<body><!-- <p>hidden</p> --><h1>Café</h1><p>One <B>bold</B>
word, 1 < 2.<br>See <a title="href=no" HREF=/menu?a=1&amp;b=2>the menu</a>.</body></html>"""
EXPECTED_TEXT = "Tea & cake\nCafé\nOne bold word, 1 < 2.\nSee the menu."


def sha1(data: bytes) -> str:
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def record(
    name: str,
    body: bytes,
    http_headers: str = "Content-Type: text/html",
    kind: str = "response",
) -> bytes:
    block = f"HTTP/1.1 200 OK\r\n{http_headers}\r\n\r\n".encode() + body
    warc_header = (
        f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:{name}>\r\nWARC-Date: 2024-01-02T03:04:05Z\r\n"
        f"WARC-Target-URI: http://site.example/{name}\r\nWARC-Payload-Digest: {sha1(body)}\r\n"
        f"Content-Length: {len(block)}\r\n\r\n"
    )
    return warc_header.encode() + block + b"\r\n\r\n"


def build_derivatives_from_records(spark, *records: bytes | None):
    return build_derivatives(
        with_extra_columns(
            create_df(spark, "record binary", zip(records)), "block record_type"
        )
    )


def split_archive_bytes(archive: bytes) -> list[bytes]:
    return list(split_archive(io.BufferedReader(io.BytesIO(archive))))


def test_derived_records_reference_response_and_preserve_headers_and_content(spark):
    source = record(
        "tea",
        PAGE_HTML.encode(),
        "Content-Type: text/html\r\nVia: one\r\nVia: two,\r\n three",
    )
    metadata, conversion = build_derivatives_from_records(spark, source).collect()
    payload = json.loads(metadata.block)
    assert conversion.block == EXPECTED_TEXT
    assert payload["http_headers"] == [
        ["Content-Type", "text/html"],
        ["Via", "one"],
        ["Via", "two, three"],
    ]
    assert payload["warc_headers"] == list(map(list, parse_record(source).fields))
    assert (payload["title"], payload["metas"]) == ("Tea & cake", {"author": "A > B"})
    assert payload["links"] == [{"element": "a", "url": "/menu?a=1&b=2"}]
    assert f"WARC-Concurrent-To: {conversion.record_id}\r\n" in metadata.head
    assert metadata.record_id != conversion.record_id
    for row in (metadata, conversion):
        assert (row.source_payload_digest, row.source_is_intact) == (
            sha1(PAGE_HTML.encode()),
            True,
        )
        assert row.source_block_digest == sha1(parse_record(source).body)
        assert {
            "warc-type": row.record_type,
            "warc-refers-to": "<urn:tea>",
            "warc-target-uri": "http://site.example/tea",
            "warc-date": "2024-01-02T03:04:05Z",
            "warc-block-digest": sha1(row.block.encode()),
            "content-length": str(len(row.block.encode())),
        }.items() <= parse_record((row.head + row.block).encode()).by_name().items()


def test_decodes_http_encodings_and_charsets(spark):
    compressed = gzip.compress(PAGE_HTML.encode())
    chunks = b"".join(
        b"%x\r\n%s\r\n" % (len(part), part)
        for part in (compressed[:20], compressed[20:], b"")
    )
    records = [
        record(
            "chunked", chunks, "content-encoding: gzip\r\nTransfer-Encoding: chunked"
        ),
        record(
            "header",
            PAGE_HTML.encode("latin-1"),
            "Content-Type: text/html; charset=ISO-8859-1",
        ),
        record(
            "meta",
            b"<meta charset=cp1252>" + PAGE_HTML.encode("cp1252"),
            "Content-Type: text/html; charset=unknown",
        ),
        record("mark", PAGE_HTML.encode("utf-16")),
        record(
            "brotli",
            pa.compress(PAGE_HTML.encode(), "brotli", asbytes=True),
            "Content-Encoding: br",
        ),
        record(
            "zstandard",
            pa.compress(PAGE_HTML.encode(), "zstd", asbytes=True),
            "Content-Encoding: zstd",
        ),
        record("plain", EXPECTED_TEXT.encode(), "Content-Type: text/plain"),
    ]
    assert_same_rows(
        build_derivatives_from_records(spark, *records)
        .where("record_type = 'conversion'")
        .select("block"),
        [(EXPECTED_TEXT,)] * 7,
    )


@pytest.mark.parametrize(
    ("coding", "codec"), [("gzip", "gzip"), ("br", "brotli"), ("zstd", "zstd")]
)
def test_decompression_enforces_size_limit_and_rejects_corrupt_body(coding, codec):
    page = b"again " * 100_000
    response = Message(
        "", [("Content-Encoding", coding)], pa.compress(page, codec, asbytes=True)
    )
    assert decode_body(response, len(page)) == page
    with pytest.raises(MalformedRecordError, match="more than 599999 bytes"):
        decode_body(response, len(page) - 1)
    with pytest.raises(MalformedRecordError, match="cannot be inflated"):
        decode_body(Message("", response.fields, b"\xff" * 9))


def test_default_decompression_limit_allows_hundreds_of_megabytes():
    frame_of_spaces = pa.compress(b" " * (1 << 20), "zstd", asbytes=True)
    assert (
        len(
            decode_body(
                Message("", [("Content-Encoding", "zstd")], frame_of_spaces * 300)
            )
        )
        == 300 << 20
    )


class ReferenceHtmlParser(HTMLParser):
    """Extract visible text (without whitespace) and anchor URLs using the standard library's parser."""

    def __init__(self, source: str):
        super().__init__()
        self.shown, self.anchors = "", []
        self.feed(source)
        self.close()

    def handle_starttag(self, tag: str, attributes: list) -> None:
        self.anchors += [
            value
            for name, value in attributes
            if (tag, name) == ("a", "href") and value
        ]

    def handle_data(self, data: str) -> None:
        self.shown += (
            "" if self.cdata_elem in ("script", "style") else "".join(data.split())
        )


def test_sample_page_text_and_links_match_reference_parser(spark):
    pages = {
        str(page["page_id"]): page["html"]
        for page in support.records(get_data_dir("sf0.01"), "pages")
    }
    rows = build_derivatives_from_records(
        spark, *(record(name, source.encode()) for name, source in pages.items())
    ).collect()
    blocks = {(row.refers_to, row.record_type): row.block for row in rows}
    for name, source in pages.items():
        expected, links = (
            ReferenceHtmlParser(source),
            json.loads(blocks[f"<urn:{name}>", "metadata"])["links"],
        )
        assert "".join(blocks[f"<urn:{name}>", "conversion"].split()) == expected.shown
        assert [
            link["url"] for link in links if link["element"] == "a"
        ] == expected.anchors


def test_error_record_includes_source_file_and_digest(spark):
    result_df = build_derivatives(
        create_df(spark, "filename string, record binary", [("a.warc", b"junk")])
    )
    assert_same_rows(
        result_df.select("source_file", "source_block_digest"),
        [("a.warc", sha1(b"junk"))],
    )


def test_handles_edge_case_records(spark):
    records = [
        None,
        b"",
        record("cut", b"some text")[:-9],
        record("request", b"", kind="request"),
        record("image", b"\x89PNG", "Content-Type: image/png"),
        record("garbled", b"\xff", "Content-Encoding: gzip"),
        record("altered", b"before").replace(b"before", b"after!"),
        record("empty", b""),
        record("long", VERY_LONG_TEXT.encode()),
    ]
    text_expr = "if(record_type = 'conversion', block, NULL)"
    assert_same_rows(
        build_derivatives_from_records(spark, *records).selectExpr(
            "record_type", "refers_to", "source_is_intact", text_expr, "error"
        ),
        [
            *[("error", None, None, None, "not a WARC record")] * 2,
            ("error", None, None, None, "block is cut off"),
            ("metadata", "<urn:image>", True, None, None),
            ("metadata", "<urn:garbled>", True, None, "body cannot be inflated"),
            ("metadata", "<urn:altered>", False, None, None),
            ("conversion", "<urn:altered>", False, "after!", None),
            ("metadata", "<urn:empty>", True, None, None),
            ("conversion", "<urn:empty>", True, "", None),
            ("metadata", "<urn:long>", True, None, None),
            ("conversion", "<urn:long>", True, VERY_LONG_TEXT, None),
        ],
    )
    assert build_derivatives_from_records(spark).isEmpty()
    duplicates_df = build_derivatives_from_records(spark, *[record("twice", b"a")] * 2)
    assert (duplicates_df.count(), duplicates_df.distinct().count()) == (4, 2)


def test_archive_round_trip_is_lossless(spark, tmp_path):
    nested = record("inner", b"a\r\n\r\nb")
    sources = [
        record("tea", PAGE_HTML.encode()),
        record("outer", nested, "Content-Type: text/plain"),
    ]
    files_df = create_df(
        spark, "content binary", zip([b"".join(map(gzip.compress, sources)), b"", None])
    )
    derived_df = build_derivatives(read_records(files_df))
    write_derivatives(derived_df, str(tmp_path / "out"))
    written_df = spark.read.load(str(tmp_path / "out"), format="binaryFile")
    assert derived_df.count() == 4
    assert_same_rows(
        read_records(written_df),
        [((row.head + row.block).encode(),) for row in derived_df.collect()],
    )


def test_recovers_valid_records_from_corrupt_archive(spark):
    valid_record = record("sound", b"a")
    files_df = create_df(
        spark,
        "content binary",
        zip(
            [
                valid_record + b"noise",
                gzip.compress(valid_record) + gzip.compress(valid_record)[:30],
            ]
        ),
    )
    result_df = build_derivatives(read_records(files_df)).select("record_type")
    assert_same_rows(result_df, zip(["metadata", "conversion", "error"] * 2))


def test_streams_archives_from_directory(spark, tmp_path):
    sources = [
        record(f"r{size}", random.Random(size).randbytes(size))
        for size in (0, 70_000, 5 << 20, 9)
    ]
    archives = {
        "_plain.warc": b"".join(sources),
        "by record.warc.gz": b"".join(map(gzip.compress, sources)),
        "whole.warc.gz": gzip.compress(b"".join(sources)),
    }
    for name, content in {
        **archives,
        "empty.warc": b"",
        "notes.txt": b"no archive",
    }.items():
        (tmp_path / name).write_bytes(content)
    result_df = read_archives(spark, str(tmp_path), "*.warc*").selectExpr(
        "filename", "md5(record)"
    )
    assert_same_rows(
        result_df,
        [
            (name, hashlib.md5(source[:-4]).hexdigest())
            for name in archives
            for source in sources
        ],
    )
    assert read_archives(spark, str(tmp_path), "*.none").isEmpty()


def test_split_archive_uses_bounded_memory():
    archive = io.BufferedReader(
        io.BytesIO(gzip.compress(record("big", b"a" * (1 << 20))) * 100)
    )
    tracemalloc.start()
    try:
        assert sum(1 for _ in split_archive(archive)) == 100
        assert tracemalloc.get_traced_memory()[1] < 8 << 20
    finally:
        tracemalloc.stop()


@pytest.mark.parametrize(
    "damage",
    [
        b"noise\nover\n\nlines\n",
        record("lost", b"a\n\nb").replace(b"Content-Length", b"Content-Lungth"),
        record("lost", b"a").replace(b"Content-Length: ", b"Content-Length: 99999999"),
    ],
)
def test_parsing_resumes_after_corrupt_data(damage):
    first = record("first", b"a")
    last = record("last", b"z")
    before, _, after = split_archive_bytes(first + damage + last)
    assert (before, after) == (first[:-4], last[:-4])


def test_truncated_or_corrupt_gzip_member_does_not_affect_other_records():
    sources = [record(name, PAGE_HTML.encode()) for name in ("first", "middle", "last")]
    first, middle, last = (gzip.compress(source, mtime=0) for source in sources)
    for offset in range(1, len(middle)):
        for corrupted in (
            middle[:offset],
            middle[:offset] + bytes([middle[offset] ^ 0xFF]) + middle[offset + 1 :],
        ):
            before, *middle_records, after = split_archive_bytes(
                first + corrupted + last
            )
            assert (before, after) == (sources[0][:-4], sources[2][:-4])
            assert middle_records in ([b""], [sources[1][:-4]])


@given(st.integers(1, 400))
def test_records_can_span_gzip_members(member_size):
    sources = [record(name, PAGE_HTML.encode()) for name in "abc"]
    uncompressed = b"".join(sources)
    archive = b"".join(
        gzip.compress(uncompressed[offset : offset + member_size])
        for offset in range(0, len(uncompressed), member_size)
    )
    assert split_archive_bytes(archive) == [source[:-4] for source in sources]


@given(
    st.lists(
        st.sampled_from(
            [*"<>/='\" &;!-aé\n", "<a href", "<title>", "<script", "&#" + "9" * 5_000]
        )
    )
)
def test_parse_page_tolerates_malformed_markup(fragments):
    assert all(
        line == line.strip() != ""
        for line in parse_page("".join(fragments)).text.splitlines()
    )


@pytest.mark.parametrize(
    "opening", ["<a ", "<a b='", "<!--", "<script>", "<", "<a b= ", "<script></script "]
)
def test_unclosed_markup_takes_linear_time(opening):
    start_time = time.process_time()
    parse_page(opening * 100_000)
    assert time.process_time() - start_time < 2
