"""Column expressions for cleaning and segmenting the text of a document page.

Each page is processed within its row, so no shuffle is needed. To merge fragments into segments,
each fragment that starts a segment is prefixed with the original delimiter, which no fragment can
contain. Concatenating the fragments and splitting on that delimiter then yields the segments.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let

# Patterns found in planning documents: numbered notes, dates, the permit number and the footnote prefix.
NOTES_BLOCK = r"\n1、(?:[^\n]++\n)*+"
DATE_AT_LINE_START = r"\A[0-9]++年[0-9]++月[0-9]++日"
SPACED_DATE = "[0-9]{4} ?年 ?[0-9]{1,2} ?月 ?[0-9]{1,2} ?日"
PERMIT_NUMBER = "[0-9]{15}"
SENTENCE_END = "。"
FOOTNOTE_MARK = "注"


def clean_page(
    text: Column | str, phrases: Sequence[str], notes_pattern: str = NOTES_BLOCK
) -> Column:
    """Remove spaces, then each phrase in order, then any notes blocks from a page."""
    for phrase in [" ", *phrases]:
        text = F.replace(text, F.lit(phrase))
    return F.regexp_replace(text, notes_pattern, "")


def merge_wrapped_lines(page: Column, max_continuation_length: int) -> Column:
    """Merge a page's wrapped lines into an array of segments.

    A line of up to ``max_continuation_length`` characters is appended to the previous segment, unless it
    starts with a date. A permit number that follows a sentence in a longer line becomes its own segment.
    """
    permit_pattern = f"{SENTENCE_END}({PERMIT_NUMBER})"
    marker = F.lit("\n")

    def add_markers(line: Column, index: Column) -> Column:
        is_long = F.length(line) > max_continuation_length
        sentence = F.regexp_replace(line, PERMIT_NUMBER, "")
        permit_no = F.regexp_extract(line, permit_pattern, 1)
        return (
            F.when(
                is_long & line.rlike(permit_pattern),
                F.concat(marker, sentence, marker, permit_no),
            )
            .when(
                is_long | (index == 0) | line.rlike(DATE_AT_LINE_START),
                F.concat(marker, line),
            )
            .otherwise(line)
        )

    lines = F.regexp_extract_all(page, F.lit(r"(?!\z)([^\r\n]*+)(?:\r\n|\r|\n|\z)"), 1)
    return _split_at_markers(F.transform(lines, add_markers), r"\n")


def extract_page_fields(page: Column | str, max_continuation_length: int) -> Column:
    """Return a struct of the page's first ``issue_date``, first ``permit_no`` and remaining text as ``segments``.

    The remaining text is split on spaces and line feeds. A fragment of up to ``max_continuation_length``
    characters is appended to the previous segment. Longer fragments are dropped if they are footnotes.
    """

    def extract_and_remove(text: Column, pattern: str) -> Column:
        match = F.regexp_substr(text, F.lit(pattern))
        return F.struct(
            match.alias("found"), F.coalesce(F.replace(text, match), text).alias("rest")
        )

    def split_segments(text: Column) -> Column:
        fragments = F.filter(
            F.split(text, " "),
            lambda x: ~(
                x.startswith(FOOTNOTE_MARK) & (F.length(x) > max_continuation_length)
            ),
        )
        marked_fragments = F.transform(
            fragments,
            lambda fragment, index: F.when(
                (index == 0) | (F.length(fragment) > max_continuation_length),
                F.concat(F.lit(" "), fragment),
            ).otherwise(fragment),
        )
        return _split_at_markers(marked_fragments, " ")

    def build_fields(date_match: Column) -> Column:
        return let(
            extract_and_remove(date_match["rest"], PERMIT_NUMBER),
            lambda permit_match: F.struct(
                F.replace(date_match["found"], F.lit(" ")).alias("issue_date"),
                permit_match["found"].alias("permit_no"),
                split_segments(permit_match["rest"]).alias("segments"),
            ),
        )

    single_line = F.replace(page, F.lit("\n"), F.lit(" "))
    return let(
        let(single_line, lambda text: extract_and_remove(text, SPACED_DATE)),
        build_fields,
    )


def remove_non_printable(text: Column) -> Column:
    """Remove Unicode separator, control, format and unassigned characters from ``text``."""
    return F.regexp_replace(text, r"[\p{C}\p{Z}]+", "")


def _split_at_markers(fragments: Column, marker: str) -> Column:
    return F.regexp_extract_all(
        F.array_join(fragments, ""), F.lit(f"{marker}([^{marker}]*+)"), 1
    )
