"""Extract page text from PDF files using joins and window functions over a DataFrame of PDF objects.

A PDF is a graph of numbered objects. All files are exploded into one DataFrame of objects, and references are resolved
with joins: down the page tree, from a page to its content and fonts, and from a font to its character map. Content
stream operations are also rows, and window functions forward-fill the font and baseline. This distributes the pages of
a long file across tasks. Python is only used to decompress streams.

Supports unencrypted files with one cross-reference table, uncompressed or Flate streams, upright text, and fonts with
two-byte codes that are Unicode or have a ToUnicode map. Other files require a custom decoder.
"""

import zlib
from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions import pdf_syntax as pdf
from tallyhouse.functions.binding import once
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import row_number, scan
from tallyhouse.plans.documents.pages import (
    UNDECODABLE,
    TableDecoder,
    missing_content_error,
)
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.files import get_max_row_bytes

_OBJECT_KEY = ["filename", "number"]
_PAGE_KEY = ["filename", "page_no"]

# Sentinel object number for the trailer. No real PDF object can use it.
_TRAILER_OBJECT_NUMBER = 0

# Predefined encodings whose character codes are already UTF-16.
_UNICODE_ENCODING_PATTERN = r"\A/Uni\w+-(UCS2|UTF16)-H\z"

_SHOW_TEXT_OPERATORS = ["Tj", "TJ", "'", '"']
_NEXT_LINE_OPERATORS = ["T*", "'", '"']


def pdf_pages(files: DataFrame) -> DataFrame:
    """Decode PDF files into the ``file_pages`` schema. Each ``filename`` must be unique.

    A page's strings are concatenated in drawing order, adding only a line feed wherever the baseline changes. Pages
    without text yield an empty string. The whole file is ``undecodable`` if it is not a PDF, is truncated, has no
    pages, or has a page whose content or font is missing, corrupt or over the row size limit once decompressed.
    """
    objects = materialize(_parse_objects(files))
    leaves = _find_page_tree_leaves(objects)
    pages = materialize(
        scan(leaves.where("is_page"), ["filename"], ["path"], {"page_no": row_number()})
    )
    contents = materialize(_parse_content_streams(pages, objects))
    texts = materialize(
        _decode_page_texts(
            _extract_text_strings(contents), _resolve_fonts(pages, objects)
        )
    )

    invalid_dfs = (
        leaves.where("NOT is_page"),
        contents.where("operations IS NULL"),
        texts.where("page_text IS NULL"),
    )
    failed_files = reduce(
        DataFrame.union, (df.select("filename") for df in invalid_dfs)
    ).distinct()
    valid_pages = skew_join(
        pages.select(*_PAGE_KEY), failed_files, ["filename"], "left_anti"
    )
    decoded_pages = valid_pages.join(texts, _PAGE_KEY, "left").selectExpr(
        "filename", "int(page_no)", "coalesce(page_text, '')", "NULL"
    )
    errors = objects.where(F.col("number") == _TRAILER_OBJECT_NUMBER).join(
        valid_pages.where("page_no = 1"), "filename", "left_anti"
    )
    return errors.selectExpr(
        "filename", "NULL AS page_no", "NULL AS page_text", "error"
    ).union(decoded_pages)


PDF_DECODER = TableDecoder(pdf_pages)


def _parse_objects(files: DataFrame) -> DataFrame:
    """Return one row per file and object ``number``, with its ``head`` and decoded ``stream`` (null if undecodable).

    Every file also gets a trailer row, which holds the ``error`` to report if the file yields no pages.
    """
    content = F.col("content")
    xref = F.col("references")
    max_row_bytes = get_max_row_bytes(files.sparkSession)

    def decompress_stream(stream: bytes | None) -> bytes | None:
        decompressor = zlib.decompressobj()
        try:
            decompressed = decompressor.decompress(stream or b"", max_row_bytes)
        except zlib.error:
            return None
        return decompressed if decompressor.eof else None

    def decompress_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            offset, streams, buffered_bytes = 0, [], 0
            for stream, is_deflated in zip(
                batch["stream"].to_pylist(), batch["is_deflated"].to_pylist()
            ):
                streams.append(decompress_stream(stream) if is_deflated else stream)
                buffered_bytes += len(streams[-1] or b"")
                if buffered_bytes >= max_row_bytes // 8 or offset + len(streams) == len(
                    batch
                ):
                    other_columns = batch.drop_columns("stream").slice(
                        offset, len(streams)
                    )
                    yield other_columns.append_column(
                        "stream", pa.array(streams, pa.binary())
                    )
                    offset = offset + len(streams)
                    streams = []
                    buffered_bytes = 0

    trailer = F.struct(
        F.lit(_TRAILER_OBJECT_NUMBER).alias("number"),
        xref["table"].alias("head"),
        F.lit(None).alias("stream"),
    )
    indirect_objects = F.filter(
        pdf.extract_objects(content, xref),
        lambda obj: obj["number"] != _TRAILER_OBJECT_NUMBER,
    )
    error = (
        F.when(content.isNull(), missing_content_error(files))
        .otherwise(UNDECODABLE)
        .alias("error")
    )
    objects = files.select(
        "filename",
        "content",
        error,
        once(pdf.extract_xref_table(content)).alias("references"),
    )
    objects = objects.select(
        "filename",
        "error",
        F.inline(F.array_append(F.coalesce(indirect_objects, F.array()), trailer)),
    )

    stream_filter = pdf.entry("head", "Filter")
    is_deflated = stream_filter.rlike(r"\A\[?\s*/FlateDecode\s*\]?\z")
    should_decode = (stream_filter.isNull() | is_deflated) & ~pdf.entry(
        "head", "Subtype"
    ).eqNullSafe("/Image")
    encoded = objects.select(
        *_OBJECT_KEY, "head", "error", is_deflated.alias("is_deflated"), "stream"
    )
    encoded = encoded.withColumn("stream", F.when(should_decode, F.col("stream")))
    return (
        encoded.mapInArrow(decompress_batches, encoded.schema)
        .withColumn("stream", pdf.decode_latin1("stream"))
        .drop("is_deflated")
    )


def _lookup_object_part(
    df: DataFrame, object_number: Column, objects: DataFrame, part: str = "head"
) -> DataFrame:
    """Left join the ``part`` column of ``objects`` on filename and ``object_number``, giving null if unmatched."""
    return skew_join(
        df.withColumn("number", object_number).drop(part),
        objects.select(*_OBJECT_KEY, part),
        _OBJECT_KEY,
        "left",
    )


def _resolve_references(df: DataFrame, column: str, objects: DataFrame) -> DataFrame:
    """Replace each indirect reference in ``column`` with the referenced object's head."""
    joined = _lookup_object_part(df, pdf.parse_reference(column), objects)
    return joined.withColumn(
        column, F.expr(f"if(number IS NULL, {column}, head)")
    ).drop("number", "head")


def _find_page_tree_leaves(objects: DataFrame) -> DataFrame:
    """Return the page tree leaves with their ``path`` from the root, inherited ``resources`` and ``is_page`` flag."""
    trailers = objects.where(F.col("number") == _TRAILER_OBJECT_NUMBER).select(
        "filename", "head"
    )
    catalogs = _lookup_object_part(
        trailers, pdf.parse_reference(pdf.entry("head", "Root")), objects
    )
    root = pdf.parse_reference(pdf.entry("head", "Pages")).alias("kid")
    level = catalogs.select(
        "filename", root, F.expr("array(0) AS path"), F.expr("int(NULL) AS parent")
    )
    level = level.withColumn("resources", F.expr("string(NULL)"))
    leaves = []
    while True:
        # Accept a node only under its declared parent, so the traversal never follows cycles or shared subtrees.
        parent_matches = pdf.parse_reference(pdf.entry("head", "Parent")).eqNullSafe(
            F.col("parent")
        )
        node_type = F.when(parent_matches, pdf.entry("head", "Type"))
        nodes = materialize(
            _lookup_object_part(level, F.col("kid"), objects).select(
                *_OBJECT_KEY,
                "path",
                F.coalesce(pdf.entry("head", "Resources"), "resources").alias(
                    "resources"
                ),
                pdf.entry("head", "Contents").alias("contents"),
                node_type.eqNullSafe("/Page").alias("is_page"),
                F.when(
                    node_type == "/Pages",
                    F.array_distinct(pdf.references(pdf.entry("head", "Kids"))),
                ).alias("kids"),
            )
        )
        leaves.append(nodes.where("kids IS NULL").drop("number", "kids"))
        if nodes.where("kids IS NOT NULL").isEmpty():
            return reduce(DataFrame.union, leaves)
        children = nodes.selectExpr(
            "filename",
            "path",
            "number AS parent",
            "resources",
            "posexplode(kids) AS (at, kid)",
        )
        level = children.withColumn("path", F.array_append("path", F.col("at")))


def _parse_content_streams(pages: DataFrame, objects: DataFrame) -> DataFrame:
    """Return the ``operations`` of each page that has content, or null if any of that content is corrupt."""
    # A page's array of content streams may itself be an indirect object.
    array_objects = objects.where(F.col("head").startswith("["))
    resolved = _lookup_object_part(
        pages.select(*_PAGE_KEY, "contents"),
        pdf.parse_reference("contents"),
        array_objects,
    )
    stream_refs = resolved.select(
        *_PAGE_KEY, F.posexplode(pdf.references(F.coalesce("head", "contents")))
    )
    concat_streams_sql = (
        "array_join(sort_array(collect_list(struct(pos, stream))).stream, '\\n')"
    )
    return (
        _lookup_object_part(stream_refs, F.col("col"), objects, "stream")
        .repartition(get_shuffle_partitions(pages.sparkSession), *_PAGE_KEY)
        .groupBy(*_PAGE_KEY)
        .agg(
            F.expr(
                f"if(count(stream) = count(*), {concat_streams_sql}, NULL) AS content"
            )
        )
        .withColumn("operations", once(pdf.operations("content")))
        .selectExpr(
            *_PAGE_KEY,
            "if(array_join(operations, '') = content, operations, NULL) AS operations",
        )
    )


def _extract_text_strings(contents: DataFrame) -> DataFrame:
    """Return one row per text-showing operation, with its ``step``, ``codes``, font ``name`` and ``baseline``."""
    operator = F.col("operator")
    page_window = Window.partitionBy(*_PAGE_KEY).orderBy("step")

    def get_operand(index: int) -> Column:
        return pdf.get_number_operand("operation", index)

    def forward_fill(value: Column) -> Column:
        return F.last(value, ignorenulls=True).over(page_window)

    def build_origin(scale: Column, height: Column) -> Column:
        return F.struct("step", scale.alias("scale"), height.alias("height"))

    origin_reset = F.when(operator == "BT", build_origin(F.lit(1.0), F.lit(0.0)))
    text_state = {
        "name": forward_fill(
            F.when(operator == "Tf", pdf.get_name_operand("operation"))
        ),
        "leading": forward_fill(
            F.when(operator == "TL", get_operand(0)).when(
                operator == "TD", -get_operand(1)
            )
        ),
        "origin": forward_fill(
            origin_reset.when(
                operator == "Tm", build_origin(get_operand(3), get_operand(5))
            )
        ),
    }
    y_delta = F.when(operator.isin("Td", "TD"), get_operand(1)).when(
        operator.isin(_NEXT_LINE_OPERATORS), -F.col("leading")
    )
    y_offset = F.coalesce(
        F.sum(y_delta).over(
            Window.partitionBy(*_PAGE_KEY, "origin.step").orderBy("step")
        ),
        F.lit(0),
    )
    baseline = F.round(F.col("origin.height") + F.col("origin.scale") * y_offset, 3)
    return (
        contents.repartition(get_shuffle_partitions(contents.sparkSession), *_PAGE_KEY)
        .select(*_PAGE_KEY, F.posexplode("operations").alias("step", "operation"))
        .withColumn("operator", pdf.operator("operation"))
        .withColumns(text_state)
        .withColumn("baseline", baseline)
        .where(operator.isin(_SHOW_TEXT_OPERATORS))
        .select(
            *_PAGE_KEY,
            "step",
            "name",
            "baseline",
            once(pdf.extract_character_codes("operation")).alias("codes"),
        )
        .where("size(codes) > 0")
    )


def _resolve_fonts(pages: DataFrame, objects: DataFrame) -> DataFrame:
    """Return one row per page and font ``name``, with a ``unicode`` encoding flag and any ToUnicode map (``meanings``)."""
    resources = _resolve_references(
        pages.select(*_PAGE_KEY, "resources"), "resources", objects
    )
    font_dicts = _resolve_references(
        resources.select(*_PAGE_KEY, pdf.entry("resources", "Font").alias("fonts")),
        "fonts",
        objects,
    )
    page_fonts = materialize(
        font_dicts.select(
            *_PAGE_KEY, F.inline(pdf.extract_named_references("fonts"))
        ).dropDuplicates([*_PAGE_KEY, "name"])
    )

    fonts = _lookup_object_part(
        page_fonts.selectExpr("filename", "number AS font").distinct(),
        F.col("font"),
        objects,
    )
    fonts = _lookup_object_part(
        fonts, pdf.parse_reference(pdf.entry("head", "ToUnicode")), objects, "stream"
    )
    has_two_byte_codes = pdf.entry("head", "Subtype") == "/Type0"
    font_columns = ["filename", "font", "unicode"]
    cmaps = (
        fonts.where(has_two_byte_codes)
        .withColumn(
            "unicode", pdf.entry("head", "Encoding").rlike(_UNICODE_ENCODING_PATTERN)
        )
        .repartition(get_shuffle_partitions(pages.sparkSession), "filename", "font")
        .select(*font_columns, F.posexplode_outer(pdf.parse_tounicode_cmap("stream")))
        .groupBy(*font_columns, "col.code")
        .agg(F.expr("max_by(col.units, pos) AS units"))
        .groupBy(*font_columns)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(code, units)) FILTER (WHERE code IS NOT NULL)) AS meanings"
            )
        )
    )
    return skew_join(
        page_fonts, cmaps.withColumnRenamed("font", "number"), _OBJECT_KEY
    ).drop("number")


def _decode_page_texts(strings: DataFrame, fonts: DataFrame) -> DataFrame:
    """Return the ``page_text`` of each page that has text, or null if it uses a font with no Unicode mapping."""
    mapped_codes_sql = "if(size(meanings) > 0, transform(codes, code -> coalesce(meanings[code], 'FFFD')), NULL)"
    text = pdf.decode_utf16_hex(
        F.expr(f"array_join(if(unicode, codes, {mapped_codes_sql}), '')")
    )
    lines_sql = "transform(shown, (one, i) -> if(i = 0 OR one.baseline <=> shown[i - 1].baseline, '', '\\n') || one.text)"
    return (
        strings.join(fonts, [*_PAGE_KEY, "name"], "left")
        .groupBy(*_PAGE_KEY)
        .agg(
            F.sort_array(
                F.collect_list(F.struct("step", "baseline", text.alias("text")))
            ).alias("shown")
        )
        .selectExpr(
            *_PAGE_KEY,
            f"if(exists(shown, one -> one.text IS NULL), NULL, array_join({lines_sql}, '')) AS page_text",
        )
    )
