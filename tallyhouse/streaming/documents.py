"""Streaming document ingestion."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.plans.documents.jobs import (
    compute_file_outcomes,
    ingest_documents,
    store_outcomes,
)
from tallyhouse.plans.documents.pages import PageDecoder
from tallyhouse.plans.documents.structure import LOADED, CleaningConfig
from tallyhouse.scratch import materialize
from tallyhouse.sources.table import Load, Table
from tallyhouse.sources.task_files import UNAVAILABLE
from tallyhouse.streaming.feeds import Feed, FolderFeed

# A file is recorded as unavailable after it has been unreachable for this many consecutive batches.
BATCHES_PER_FILE = 5


def ingest_files(
    feed: Feed,
    documents: Table,
    skipped: Table,
    cleaning_config: CleaningConfig = CleaningConfig(),
    decoder: PageDecoder | None = None,
    batches_per_file: int = BATCHES_PER_FILE,
) -> StreamingQuery:
    """Write each incoming file exactly once, either cleaned to ``documents`` or with a reason to ``skipped``.

    For a folder feed, files whose storage is unavailable are retried in later batches.
    """
    documents.create("filename string, page_count int, info string")
    skipped.create("filename string, outcome string, page_count int")

    def process_rows(files: DataFrame, load_id: Load) -> None:
        ingest_documents(files, documents, skipped, cleaning_config, decoder, load_id)

    def process_folder(_: DataFrame, load_id: Load) -> None:
        claimed = feed.claim(load_id, build_ingest_ledger(documents, skipped))
        outcomes = materialize(compute_file_outcomes(claimed, cleaning_config, decoder))
        is_unavailable = F.col("outcome") == UNAVAILABLE
        final_attempts = claimed.files.where(F.col("attempt") >= batches_per_file)
        retries_exhausted = outcomes.where(is_unavailable).join(
            final_attempts, "filename", "left_semi"
        )
        store_outcomes(
            outcomes.where(~is_unavailable).union(retries_exhausted),
            documents,
            skipped,
            load_id,
        )

    return feed.follow(
        process_folder if isinstance(feed, FolderFeed) else process_rows,
        documents,
        skipped,
    )


def build_ingest_ledger(documents: Table, skipped: Table) -> DataFrame:
    """Return every processed file with its ingestion outcome."""
    loaded = documents.read().withColumn("outcome", F.lit(LOADED))
    return skipped.read().unionByName(loaded, allowMissingColumns=True)
