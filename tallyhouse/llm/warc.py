"""Derive metadata and plain-text records from the responses in WARC archives.

Each response produces a ``metadata`` record, whose JSON block contains all its WARC and HTTP headers plus the
page's title and links, and a ``conversion`` record with its text. Both reference the response in ``WARC-Refers-To``.
Their IDs are derived deterministically from the response, so task retries and reruns write the same records.

Each record is a row, so records can be filtered, joined and written like any table. Records are never shuffled.
"""

import io
import json
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.llm.html_text import decode, parse_page
from tallyhouse.llm.warc_format import (
    MAX_BLOCK_BYTES,
    RECORD_END,
    MalformedRecordError,
    Message,
    decode_body,
    digest,
    digest_matches,
    format_header,
    parse_record,
    split_archive,
)
from tallyhouse.operators.spread import repartition_by_cost
from tallyhouse.sources.files import BYTES_PER_TASK, list_files
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.task_files import TaskFolder

_RECORD_SCHEMA = pa.schema({"record": pa.binary()})
_RECORD_WITH_FILENAME_SCHEMA = pa.schema(
    {"filename": pa.string(), "record": pa.binary()}
)
_DERIVATIVE_SCHEMA = pa.schema(
    {
        "record_type": pa.string(),
        "record_id": pa.string(),
        "refers_to": pa.string(),
        "target_uri": pa.string(),
        "date": pa.string(),
        "source_block_digest": pa.string(),
        "source_payload_digest": pa.string(),
        "source_is_intact": pa.bool_(),
        "block_digest": pa.string(),
        "head": pa.string(),
        "block": pa.string(),
        "error": pa.string(),
        "source_file": pa.string(),
    }
)

_CONTENT_TYPES = {
    "metadata": "application/json",
    "conversion": "text/plain; charset=utf-8",
}
_HTML_TYPES = ("", "text/html", "application/xhtml+xml")

# Flush buffered rows to Spark once they reach approximately this size.
_BATCH_BYTES = 4 << 20


def read_archives(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the plain or gzipped archives directly in ``folder`` into ``filename`` and binary ``record`` columns.

    Files are partitioned by size and streamed, so a task holds one batch of records regardless of archive size.
    Empty files and folders produce no records. A corrupt section is returned as a malformed record, and the valid
    records after it are kept. A file that cannot be opened fails its task, which Spark then retries.
    """
    address = Folder(spark, folder).address

    def iter_records(filenames: Iterable[str]) -> Iterator[dict]:
        task_folder = TaskFolder(address)
        for name in filenames:
            with task_folder.open(name) as file:
                yield from (
                    {"filename": name, "record": record}
                    for record in split_archive(file)
                )

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filenames = (
            name for batch in batches for name in batch["filename"].to_pylist()
        )
        return _batch_rows(
            iter_records(filenames), _RECORD_WITH_FILENAME_SCHEMA, "record"
        )

    files_df = repartition_by_cost(
        list_files(spark, folder, pattern),
        ["filename"],
        F.col("size_bytes") + 1,
        BYTES_PER_TASK,
    )
    return files_df.mapInArrow(
        read_partition, from_arrow_schema(_RECORD_WITH_FILENAME_SCHEMA)
    )


def read_records(files_df: DataFrame) -> DataFrame:
    """Split small archives in the ``content`` column into ``record`` rows like ``read_archives``, skipping nulls."""

    def split_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        streams = (
            io.BytesIO(content.as_py() or b"")
            for batch in batches
            for content in batch["content"]
        )
        records = (
            record
            for stream in streams
            for record in split_archive(io.BufferedReader(stream))
        )
        return _batch_rows(
            ({"record": record} for record in records), _RECORD_SCHEMA, "record"
        )

    return files_df.select("content").mapInArrow(
        split_archives, from_arrow_schema(_RECORD_SCHEMA)
    )


def build_derivatives(df: DataFrame, max_bytes: int = MAX_BLOCK_BYTES) -> DataFrame:
    """Build derived records for each response in the binary ``record`` column. Other record types are skipped.

    Each row contains the record's ``head`` and ``block``, plus its main fields as columns. Declared source digests
    are preserved and missing ones are computed. ``source_is_intact`` indicates whether the declared digests match.

    Only HTML and plain text are converted; an empty page produces an empty conversion. A response whose body cannot
    be decoded produces its metadata with an ``error``. A null or malformed record produces one row of type ``error``,
    which is not a WARC record, with the digest of its bytes. ``source_file`` is set if the input has a ``filename``
    column. Duplicate responses produce duplicate rows with the same IDs. Other columns are ignored, and empty input
    produces empty output. Pages are never truncated. A body that decompresses to more than ``max_bytes``, by default
    roughly the row size limit, is not converted and is reported with an ``error``.
    """

    def derive_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sources = (
            source
            for batch in batches
            for source in zip(batch["filename"].to_pylist(), batch["record"])
        )
        derived = (
            (name, _derive_records(record.as_py() or b"", max_bytes))
            for name, record in sources
        )
        return _batch_rows(
            (row | {"source_file": name} for name, rows in derived for row in rows),
            _DERIVATIVE_SCHEMA,
            "block",
        )

    filename = (F.col("filename") if "filename" in df.columns else F.lit(None)).cast(
        "string"
    )
    return df.select("record", filename.alias("filename")).mapInArrow(
        derive_batches, from_arrow_schema(_DERIVATIVE_SCHEMA)
    )


def write_derivatives(df: DataFrame, path: str) -> None:
    """Write gzipped archives to a new path, under ``record_type=metadata`` and ``record_type=conversion``."""
    records_df = df.where("record_type != 'error'").select(
        "record_type", F.concat("head", "block")
    )
    records_df.write.partitionBy("record_type").text(
        path, compression="gzip", lineSep=RECORD_END
    )


def _derive_records(data: bytes, max_bytes: int) -> list[dict]:
    try:
        source = parse_record(data)
    except MalformedRecordError as error:
        return [
            {
                "record_type": "error",
                "error": str(error),
                "source_block_digest": digest(data),
            }
        ]
    headers = source.by_name()
    if headers.get("warc-type", "").lower() != "response":
        return []
    is_http = source.body.startswith(b"HTTP/")
    response = Message.parse(source.body) if is_http else Message("", [], source.body)
    contents = {"block": source.body, "payload": response.body}
    digest_checks = {
        digest_matches(headers.get(f"warc-{part}-digest"), content)
        for part, content in contents.items()
    }
    provenance = {
        "refers_to": headers.get("warc-record-id"),
        "target_uri": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        **{
            f"source_{part}_digest": headers.get(f"warc-{part}-digest")
            or digest(contents[part])
            for part in contents
        },
        "source_is_intact": min(digest_checks - {None}, default=None),
    }

    metadata = {
        "warc_headers": source.fields,
        "http_status": response.first_line,
        "http_headers": response.fields,
    }
    text = decode_error = None
    content_type = response.by_name().get("content-type", "")
    media_type = content_type.partition(";")[0].strip().lower()
    try:
        if is_http and media_type in (*_HTML_TYPES, "text/plain"):
            text = decode(decode_body(response, max_bytes), content_type)
    except MalformedRecordError as error:
        decode_error = str(error)
    if text is not None and media_type in _HTML_TYPES:
        page = parse_page(text)
        text = page.text
        metadata = metadata | {
            "title": page.title,
            "metas": page.metas,
            "links": page.links,
        }

    conversions = (
        [] if text is None else [_build_record("conversion", text, provenance, None)]
    )
    conversion_id = conversions[0]["record_id"] if conversions else None
    return [
        _build_record("metadata", json.dumps(metadata), provenance, conversion_id)
        | {"error": decode_error},
        *conversions,
    ]


def _build_record(
    record_type: str, content: str, provenance: dict, concurrent_to: str | None
) -> dict:
    block = content.encode(errors="replace")
    record_id = f"<{uuid.uuid5(uuid.NAMESPACE_URL, repr([record_type, *provenance.values()])).urn}>"
    headers = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        "WARC-Date": provenance["date"],
        "WARC-Target-URI": provenance["target_uri"],
        "WARC-Refers-To": provenance["refers_to"],
        "WARC-Concurrent-To": concurrent_to,
        "WARC-Block-Digest": digest(block),
        "Content-Type": _CONTENT_TYPES[record_type],
    }
    record_fields = {
        "record_type": record_type,
        "record_id": record_id,
        "block_digest": headers["WARC-Block-Digest"],
    }
    return (
        provenance
        | record_fields
        | {"head": format_header(headers, block), "block": block}
    )


def _batch_rows(
    rows: Iterable[dict], schema: pa.Schema, payload_col: str
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow batches of about ``_BATCH_BYTES``, estimating row size from ``payload_col``."""
    batch, size_bytes = [], 0
    for row in rows:
        batch.append(row)
        size_bytes += len(row.get(payload_col, "")) + 1_000
        if size_bytes >= _BATCH_BYTES:
            yield pa.RecordBatch.from_pylist(batch, schema)
            batch, size_bytes = [], 0
    yield pa.RecordBatch.from_pylist(batch, schema)
