"""Transform page text into cleaned documents, segments and fields."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions import page_text
from tallyhouse.functions.binding import once
from tallyhouse.functions.text import digit_match_key
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.files import get_max_row_bytes
from tallyhouse.sources.task_files import OVERSIZED

# The footer and issuer name printed on every page. The footer contains the name, so it must be removed first.
DEFAULT_PHRASES = ("注:本副本由云岫市规划档案馆出具，仅限窗口核验", "云岫市规划档案馆")

LOADED = "loaded"
TOO_SHORT = "too_short"


@dataclass(frozen=True)
class CleaningConfig:
    """Boilerplate to remove from pages, and the length a cleaned document must exceed."""

    phrases: Sequence[str] = DEFAULT_PHRASES
    notes_block: str = page_text.NOTES_BLOCK
    longer_than: int = 20

    def page(self, text: Column | str) -> Column:
        """Clean the text of a single page."""
        return page_text.clean_page(text, self.phrases, self.notes_block)


def compute_document_outcomes(
    decoded_files: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Return one row per file with its ``outcome``, ``page_count`` and, if it can be loaded, its cleaned text."""
    text = F.array_join(F.transform("pages", lambda page: config.page(page)), "")
    return _classify_documents(
        decoded_files.withColumn("page_count", F.array_size("pages")).withColumn(
            "text", once(text)
        ),
        config,
    )


def compute_outcomes_from_pages(
    pages: DataFrame, config: CleaningConfig = CleaningConfig()
) -> DataFrame:
    """Aggregate ``file_pages`` rows into the ``compute_document_outcomes`` schema, for files read page by page.

    Pages are cleaned before any shuffle and concatenated only once the document is known to fit in a row. Documents
    still over the limit after cleaning are marked ``oversized``; their pages can be stored individually instead.
    """
    cleaned = materialize(
        pages.select(
            "filename", "page_no", "error", config.page("page_text").alias("text")
        )
    )
    is_oversized = F.sum(F.octet_length("text")) > get_max_row_bytes(pages.sparkSession)
    error = F.coalesce(F.max("error"), F.when(is_oversized, OVERSIZED)).alias("error")
    files = materialize(
        cleaned.groupBy("filename").agg(error, F.max("page_no").alias("page_count"))
    )
    valid_pages = skew_join(
        cleaned.where("text != ''"),
        files.where("error IS NULL").select("filename"),
        ["filename"],
    )
    document_text = F.expr(
        "array_join(sort_array(collect_list(struct(page_no, text))).text, '') AS text"
    )
    return _classify_documents(
        files.join(
            valid_pages.groupBy("filename").agg(document_text), "filename", "left"
        ),
        config,
    )


def _classify_documents(documents: DataFrame, config: CleaningConfig) -> DataFrame:
    is_long_enough = F.length("text") > config.longer_than
    outcome = F.coalesce(
        "error", F.when(is_long_enough, LOADED), F.lit(TOO_SHORT)
    ).alias("outcome")
    return documents.select(
        "filename",
        outcome,
        "page_count",
        F.when(is_long_enough, F.col("text")).alias("info"),
    )


def page_segments(
    pages: DataFrame,
    config: CleaningConfig = CleaningConfig(),
    short_line_threshold: int = 12,
) -> DataFrame:
    """Merge each cleaned page's wrapped lines into segments. See ``page_text.merge_wrapped_lines`` for the rules."""
    segments = page_text.merge_wrapped_lines(
        config.page("page_text"), short_line_threshold
    )
    return pages.select("filename", "page_no", F.posexplode(segments)).selectExpr(
        "filename", "page_no", "pos + 1 AS segment_no", "col AS segment_text"
    )


def page_fields(
    pages: DataFrame, short_fragment_threshold: int = 7, min_segments: int = 3
) -> DataFrame:
    """Extract fields from each page with at least ``min_segments`` segments, using the first as the title."""
    return (
        pages.select(
            "filename",
            "page_no",
            once(
                page_text.extract_page_fields("page_text", short_fragment_threshold)
            ).alias("found"),
        )
        .select("filename", "page_no", "found.*")
        .where(F.size("segments") >= min_segments)
        .withColumns(
            {
                "title": F.get("segments", 0),
                "rest": page_text.remove_non_printable(
                    F.expr("array_join(slice(segments, 2, size(segments)), '')")
                ),
            }
        )
        .drop("segments")
    )


def project_links(fields: DataFrame, registry: DataFrame) -> DataFrame:
    """Left join each document to the project registry on the document's first permit number."""
    permit_numbers = (
        fields.where("permit_no IS NOT NULL")
        .groupBy("filename")
        .agg(F.expr("min_by(struct(permit_no, issue_date), page_no) AS first"))
        .select("filename", "first.*")
    )
    projects = (
        registry.select(
            digit_match_key("planning_permit").alias("permit_no"), "project_code"
        )
        .distinct()
        .groupBy("permit_no")
        .agg(
            F.expr("count(project_code) AS candidates"),
            F.expr("min(project_code) AS project_code"),
        )
    )
    return skew_join(permit_numbers, projects, ["permit_no"], "left").fillna(
        0, ["candidates"]
    )


def find_boilerplate_lines(pages: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Return lines that appear on at least ``min_share`` of all pages, as candidates for ``CleaningConfig.phrases``.

    Most lines are unique, so grouping by text would shuffle the whole archive. Instead, hashes are
    counted first, and only lines with a frequent hash are grouped by text.
    """
    distinct_page_lines = F.expr(
        r"array_distinct(regexp_extract_all(replace(page_text, ' '), '[^\r\n]+', 0))"
    )
    lines = pages.select(F.explode(distinct_page_lines).alias("line_text")).withColumn(
        "hash", F.xxhash64("line_text")
    )
    is_frequent = F.col("count") >= min_share * pages.count()
    frequent_hashes = materialize(lines.groupBy("hash").count().where(is_frequent))
    counts = (
        skew_join(lines, frequent_hashes, ["hash"], "left_semi")
        .groupBy("line_text")
        .count()
    )
    return counts.where(is_frequent).withColumnRenamed("count", "page_estimate")
