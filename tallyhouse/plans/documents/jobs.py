"""Document jobs that write tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.plans.documents.pages import Files, PageDecoder, read_documents
from tallyhouse.plans.documents.structure import (
    LOADED,
    CleaningConfig,
    compute_outcomes_from_pages,
    compute_document_outcomes,
)
from tallyhouse.scratch import materialize
from tallyhouse.sources.table import Load, Table


def ingest_documents(
    files: Files,
    documents_table: Table,
    skipped_table: Table,
    config: CleaningConfig = CleaningConfig(),
    decoder: PageDecoder | None = None,
    load_id: Load | None = None,
) -> None:
    """Append each file's cleaned text to ``documents_table``, or its skip reason to ``skipped_table``.

    Files are decoded once, before either write, so a retried write does not decode them again.
    """
    store_outcomes(
        materialize(compute_file_outcomes(files, config, decoder)),
        documents_table,
        skipped_table,
        load_id,
    )


def compute_file_outcomes(
    files: Files, config: CleaningConfig, decoder: PageDecoder | None
) -> DataFrame:
    """Return one row per file in the ``compute_document_outcomes`` schema, regardless of file size."""
    decoded_files, pages = read_documents(files, decoder)
    outcomes = compute_document_outcomes(decoded_files, config)
    return (
        outcomes
        if pages is None
        else outcomes.unionByName(compute_outcomes_from_pages(pages, config))
    )


def store_outcomes(
    outcomes: DataFrame,
    documents_table: Table,
    skipped_table: Table,
    load_id: Load | None,
) -> None:
    """Split materialized ``compute_file_outcomes`` rows into loaded and skipped, and append each set to its table."""
    is_loaded = F.col("outcome") == LOADED
    skipped_table.append(outcomes.where(~is_loaded).drop("info"), load_id)
    documents_table.append(outcomes.where(is_loaded).drop("outcome"), load_id)


def store_pages(
    pages: DataFrame,
    pages_table: Table,
    errors_table: Table,
    load_id: Load | None = None,
) -> None:
    """Append the pages from ``file_pages`` to ``pages_table`` and the errors to ``errors_table``."""
    pages = materialize(pages)
    errors_table.append(pages.where("error IS NOT NULL").drop("page_text"), load_id)
    pages_table.append(pages.where("page_text IS NOT NULL").drop("error"), load_id)
