"""Entry points for the document jobs and reports, run against a warehouse directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.operators.spread import widen
from tallyhouse.plans.documents import jobs, pages, pdf, structure
from tallyhouse.sources.inputs import read_input
from tallyhouse.sources.parquet_table import create_scratch_table


def file_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the archive's raw page text, with an error row for each unreadable file."""
    return pages.file_pages(
        pages.decode_files(read_input(spark, data_dir, "permit_files"))
    )


def pdf_text_extraction(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract page text from the PDF permits, with an error row for each rejected file."""
    pages_table = create_scratch_table(spark, "pages")
    errors_table = create_scratch_table(spark, "broken-files")
    jobs.store_pages(
        pdf.pdf_pages(widen(read_input(spark, data_dir, "permit_pdfs"))),
        pages_table,
        errors_table,
    )
    return pages_table.read().unionByName(errors_table.read(), allowMissingColumns=True)


def document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the permit files and return each document's text without boilerplate or numbered notes."""
    documents_table = create_scratch_table(spark, "documents")
    skipped_table = create_scratch_table(spark, "skipped-files")
    jobs.ingest_documents(
        widen(read_input(spark, data_dir, "permit_files")),
        documents_table,
        skipped_table,
    )
    return documents_table.read().select("filename", "info")


def pdf_document_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the PDF permits and return one row per file with its outcome and, if loaded, its cleaned text."""
    documents_table = create_scratch_table(spark, "documents")
    skipped_table = create_scratch_table(spark, "skipped-files")
    jobs.ingest_documents(
        widen(read_input(spark, data_dir, "permit_pdfs")),
        documents_table,
        skipped_table,
        decoder=pdf.PDF_DECODER,
    )
    loaded = documents_table.read().withColumn("outcome", F.lit(structure.LOADED))
    return skipped_table.read().unionByName(loaded, allowMissingColumns=True)


def page_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge each page's wrapped lines into segments."""
    return structure.page_segments(_read_pages(spark, data_dir))


def page_fields(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each permit page into its identifying fields and remaining text."""
    return structure.page_fields(_read_pages(spark, data_dir))


def document_project_links(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match each document to a project and count its candidate projects."""
    return structure.project_links(
        page_fields(spark, data_dir), read_input(spark, data_dir, "project_registry")
    )


def approx_boilerplate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the lines that appear on many pages."""
    return structure.find_boilerplate_lines(_read_pages(spark, data_dir))


def _read_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    return pages.get_readable_pages(
        pages.decode_files(widen(read_input(spark, data_dir, "permit_files")))
    )
