"""Decode files into page text. Unreadable files get an ``error`` value instead of failing the job."""

import logging
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from itertools import islice

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.files import FileListing, get_max_row_bytes
from tallyhouse.sources.task_files import MISSING, OVERSIZED

UNDECODABLE = "undecodable"

PAGE_BREAK = "\f"

_DECODED_SCHEMA = pa.schema(
    {"filename": pa.string(), "pages": pa.list_(pa.string()), "error": pa.string()}
)

# Keep batches small because a file can have hundreds of pages.
_FILES_PER_BATCH = 64

Files = DataFrame | FileListing
"""A DataFrame with ``filename`` and ``content`` columns, or a listing of files not yet read."""


@dataclass(frozen=True)
class TableDecoder:
    """A decoder that runs as its own Spark job."""

    pages_of: Callable[[DataFrame], DataFrame]
    """Transforms a DataFrame of files into rows in the ``file_pages`` schema."""


FileDecoder = Callable[[bytes], Iterable[str]]
"""Returns the text of each page of a file, or raises if the file is corrupt."""

PageDecoder = FileDecoder | TableDecoder


def read_documents(
    files: Files, decoder: PageDecoder | None = None
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``decode_files`` rows for files decoded within a single row, and ``file_pages`` rows for any others.

    Text files over the row size limit are split into pages as they are read. A ``decoder`` needs the entire file,
    so when one is given, such files are marked ``oversized``.
    """
    if isinstance(files, DataFrame):
        if isinstance(decoder, TableDecoder):
            return decode_files(files.where("false")), decoder.pages_of(files)
        return decode_files(files, decoder), None
    fits_in_row = F.col("size_bytes") <= get_max_row_bytes(files.files.sparkSession)
    (decoded_files, pages), large_files = read_documents(
        files.where(fits_in_row).read(), decoder
    ), files.where(~fits_in_row)
    if decoder is not None:
        return (
            decoded_files.unionByName(
                large_files.files.select("filename", F.lit(OVERSIZED).alias("error")),
                True,
            ),
            pages,
        )
    return decoded_files, (
        None if large_files.files.isEmpty() else _stream_text_pages(large_files)
    )


def read_all_pages(files: Files, decoder: PageDecoder | None = None) -> DataFrame:
    """Return ``file_pages`` rows for every file, regardless of size."""
    decoded_files, pages = read_documents(files, decoder)
    return (
        file_pages(decoded_files)
        if pages is None
        else file_pages(decoded_files).unionByName(pages)
    )


def missing_content_error(files: DataFrame) -> Column:
    """Return the error for null content: the ``fault`` from a directory read if there is one, else ``missing``."""
    return F.coalesce(
        F.col("fault") if "fault" in files.columns else F.lit(None), F.lit(MISSING)
    )


def decode_files(files: DataFrame, decoder: FileDecoder | None = None) -> DataFrame:
    """Return one row per file with its ``filename`` and either its ``pages`` or an ``error``.

    Without a ``decoder``, files are read as strict UTF-8 and split on form feeds, with no Python UDF.
    """
    read_error = missing_content_error(files)
    if decoder is None:
        text = F.col("content").cast("string")
        return files.select(
            "filename",
            F.when(F.is_valid_utf8(text), F.split(text, PAGE_BREAK)).alias("pages"),
            F.when(text.isNull(), read_error)
            .when(~F.is_valid_utf8(text), UNDECODABLE)
            .alias("error"),
        )
    return _decode_with(
        files.select("filename", "content", read_error.alias("fault")), decoder
    )


def file_pages(decoded_files: DataFrame) -> DataFrame:
    """Explode ``decode_files`` output into one row per page, numbered from 1, and one null-page row per error."""
    return decoded_files.selectExpr(
        "filename", "posexplode_outer(pages)", "error"
    ).selectExpr("filename", "pos + 1 AS page_no", "col AS page_text", "error")


def get_readable_pages(decoded_files: DataFrame) -> DataFrame:
    """Return the ``file_pages`` output without error rows."""
    return file_pages(decoded_files).where("page_no IS NOT NULL").drop("error")


def _stream_text_pages(files: FileListing) -> DataFrame:
    """Split text files into pages at the byte level. As elsewhere, a file with an invalid page yields only an error."""
    # The form feed byte never occurs inside another UTF-8 character, so a file is valid if and only if every page is.
    text = F.col("content").cast("string")
    error = F.coalesce("fault", F.when(~F.is_valid_utf8(text), UNDECODABLE))
    pages = files.records(PAGE_BREAK.encode()).select(
        "filename",
        F.col("record_no").cast("int").alias("page_no"),
        text.alias("page_text"),
        error.alias("error"),
    )
    failed_files = materialize(
        pages.dropna(subset="error")
        .groupBy("filename")
        .agg(F.min("error").alias("error"))
    )
    return skew_join(
        pages, failed_files.drop("error"), ["filename"], "left_anti"
    ).unionByName(failed_files, True)


def _decode_with(files: DataFrame, decoder: FileDecoder) -> DataFrame:
    """Apply a custom decoder to each file, marking the file undecodable if the decoder raises or returns no pages."""

    def decode_file(filename: str, content: bytes | None, fault: str) -> dict:
        if content is None:
            return {"error": fault}
        try:
            pages = list(decoder(content))
        except (ImportError, MemoryError):
            raise
        except Exception as error:
            logging.getLogger(__name__).warning("Cannot read %s: %r", filename, error)
            pages = []
        return {"pages": pages} if pages else {"error": UNDECODABLE}

    def decode_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        decoded_rows = (
            {"filename": row["filename"]} | decode_file(**row)
            for batch in batches
            for row in batch.to_pylist()
        )
        while chunk := list(islice(decoded_rows, _FILES_PER_BATCH)):
            yield pa.RecordBatch.from_pylist(chunk, _DECODED_SCHEMA)

    return files.mapInArrow(decode_batches, from_arrow_schema(_DECODED_SCHEMA))
