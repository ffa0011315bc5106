"""Bitmap inverted index for counting aligned token pairs from two vocabularies across a corpus.

Documents are indexed in *segments* of a few megabytes, and each has a ``slot`` within its segment. A *link* is one
occurrence of an aligned pair of token ids. For each pair, a segment stores one compressed bitmap of slots per *bit
plane*: plane k holds the documents whose link count for that pair has bit k set. ORing the planes gives the pair's
documents, and their weighted popcounts sum to its link count. The same postings map a pair's corpus-wide statistics
back to its documents, so each text is tokenized once and links are never exploded into rows. Each pair has at most
one row per segment, however frequent it is.
"""

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import bitmaps
from tallyhouse.llm.alignment import Alignment
from tallyhouse.llm.batches import to_list_array, offsets, iter_slices_by_bytes, places
from tallyhouse.llm.frames import build_padded_batch, generate_unique_ids, share
from tallyhouse.llm.tokenization import Tokenizer
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize

SEGMENT_BYTES = 4 << 20

PAIR_KEY = ["a_id", "b_id"]

_SIZE_COLUMNS = ["n_a", "n_b", "n_groups", "n_links"]
_INDEX_SCHEMA = f"""
    segment bigint, slot int, {", ".join(f"{name} bigint" for name in _SIZE_COLUMNS)}, groups string,
    a_id int, b_id int, planes array<binary>
"""

# Bytes of text aligned per batch. The intermediate arrays use about fifty times as much memory.
_ALIGNMENT_BATCH_BYTES = 1 << 20

# Both token ids and the slot are packed into one integer, which is the posting's sort key.
_ID_BITS = 24
_SLOT_BITS = (bitmaps.UNIVERSE_SIZE - 1).bit_length()


@dataclass(frozen=True)
class PairIndex:
    """The token alignment links of a corpus, stored as two materialized tables."""

    documents: DataFrame
    """One row per document: ``segment``, ``slot``, ``doc_id``, ``n_a``, ``n_b``, ``n_groups`` and ``n_links``."""
    postings: DataFrame
    """One row per ``segment``, ``a_id`` and ``b_id``, with the bitmaps in ``planes``."""


def index_pairs(
    documents: DataFrame,
    tokenizer_a: Tokenizer,
    tokenizer_b: Tokenizer,
    keep: Mapping[str, Column] | None = None,
    segment_bytes: int = SEGMENT_BYTES,
) -> PairIndex:
    """Align each full ``text`` as ``align_tokens`` does and index the links, in a single pass without a shuffle.

    ``keep`` maps column names to expressions over a text's ``groups`` to store with its document. A text without
    tokens has zero counts and no postings. Each row is a separate document, even if its ``doc_id`` is null or
    duplicated. Other columns are ignored, and empty input gives empty tables.
    """
    keep = dict(keep or {})
    texts = documents.select("doc_id", F.make_valid_utf8("text").alias("text"))
    schema = StructType(
        [texts.schema["doc_id"], *StructType.fromDDL(_INDEX_SCHEMA)]
    ).toNullable()
    arrow_schema = to_arrow_schema(schema)
    tokenizers = share(documents.sparkSession, (tokenizer_a, tokenizer_b))

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for segment_id, segment in zip(
            generate_unique_ids(), _iter_segments(batches, segment_bytes)
        ):
            yield from (
                build_padded_batch(arrow_schema, columns, segment=segment_id)
                for columns in _index_segment(segment, *tokenizers.value)
            )

    # Write both tables together so that a retried task replaces both its documents and its postings.
    indexed = texts.mapInArrow(index_partition, schema).withColumns(keep)
    materialized = materialize(indexed if "groups" in keep else indexed.drop("groups"))
    return PairIndex(
        materialized.where("slot IS NOT NULL").select(
            "segment", "slot", "doc_id", *_SIZE_COLUMNS, *keep
        ),
        materialized.where("slot IS NULL").select("segment", *PAIR_KEY, "planes"),
    )


def count_pairs(index: PairIndex) -> DataFrame:
    """Count the ``documents`` and ``links`` of each aligned (``a_id``, ``b_id``) pair and add an ``is_best`` flag.

    ``is_best`` is true for the pair with the most links for its ``b_id``, including ties.
    """

    def count_postings(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            plane_counts = batch["planes"].value_lengths().to_numpy()
            starts = offsets(plane_counts)[:-1]
            planes = bitmaps.to_dense_words(batch["planes"].flatten())
            link_counts = np.add.reduceat(
                bitmaps.popcounts(planes) << places(plane_counts), starts
            )
            doc_bitmaps = planes[starts]
            for plane in range(1, plane_counts.max()):
                doc_bitmaps[plane_counts > plane] |= planes[
                    starts[plane_counts > plane] + plane
                ]
            columns = [
                batch["a_id"],
                batch["b_id"],
                bitmaps.popcounts(doc_bitmaps),
                link_counts,
            ]
            yield pa.record_batch(columns, [*PAIR_KEY, "documents", "links"])

    segment_counts = index.postings.mapInArrow(
        count_postings, "a_id int, b_id int, documents bigint, links bigint"
    )
    sums = (F.sum(name).alias(name) for name in ("documents", "links"))
    pairs = materialize(segment_counts.groupBy(*PAIR_KEY).agg(*sums))
    max_links = pairs.groupBy("b_id").agg(F.expr("max(links) AS highest"))
    return skew_join(pairs, max_links, ["b_id"]).selectExpr(
        *pairs.columns, "links = highest AS is_best"
    )


def sum_over_links(index: PairIndex, scores: DataFrame) -> DataFrame:
    """Return the indexed documents with each integer column of ``scores`` summed over the document's links.

    ``scores`` must have at most one row per (``a_id``, ``b_id``). Null scores and missing pairs count as zero.
    Only the key columns of the postings are joined to it; the bitmaps are shuffled once, by segment.
    """
    score_cols = [name for name in scores.columns if name not in PAIR_KEY]
    aliases = [f"score_{i}" for i in range(len(score_cols))]
    score_exprs = (
        F.coalesce(scores[name].cast("long"), F.lit(0)).alias(alias)
        for name, alias in zip(score_cols, aliases)
    )
    scored = skew_join(
        index.postings.select("segment", *PAIR_KEY),
        scores.select(*PAIR_KEY, *score_exprs),
        PAIR_KEY,
    )

    def sum_scores_by_slot(postings: pa.Table, pair_scores: pa.Table) -> pa.Table:
        sort_order = np.argsort(_encode_pair_keys(postings))
        row_indices = sort_order[
            np.searchsorted(
                _encode_pair_keys(postings),
                _encode_pair_keys(pair_scores),
                sorter=sort_order,
            )
        ]
        planes = postings["planes"].combine_chunks().take(row_indices)
        plane_counts = planes.value_lengths().to_numpy()
        plane_indices, slots = bitmaps.decompress(planes.flatten())
        sums = {name: np.zeros(slots.max(initial=0) + 1, np.int64) for name in aliases}
        for name, slot_sums in sums.items():
            np.add.at(
                slot_sums,
                slots,
                (
                    np.repeat(pair_scores[name].to_numpy(), plane_counts)
                    << places(plane_counts)
                )[plane_indices],
            )
        all_slots = np.arange(slots.max(initial=0) + 1, dtype=np.int32)
        return pa.table(
            {
                "segment": pa.repeat(postings["segment"][0], len(all_slots)),
                "slot": all_slots,
                **sums,
            }
        )

    by_segment = index.postings.groupBy("segment").cogroup(
        scored.toDF("part", *PAIR_KEY, *aliases).groupBy("part")
    )
    schema = ", ".join(
        ["segment bigint", "slot int", *(f"{name} bigint" for name in aliases)]
    )
    summed = index.documents.join(
        by_segment.applyInArrow(sum_scores_by_slot, schema), ["segment", "slot"], "left"
    )
    totals = {
        name: F.coalesce(alias, F.lit(0)) for name, alias in zip(score_cols, aliases)
    }
    return summed.withColumns(totals).drop(
        "segment", "slot", *(set(aliases) - set(score_cols))
    )


def _iter_segments(
    batches: Iterator[pa.RecordBatch], max_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for chunk in iter_slices_by_bytes(batch["text"], max_bytes):
            starts = range(chunk.start, chunk.stop, bitmaps.UNIVERSE_SIZE)
            yield from (
                batch[start : min(start + bitmaps.UNIVERSE_SIZE, chunk.stop)]
                for start in starts
            )


def _index_segment(
    segment: pa.RecordBatch, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> Iterator[dict]:
    """Yield a segment's document columns in batches, followed by its posting columns."""
    link_chunks = []
    for chunk in iter_slices_by_bytes(segment["text"], _ALIGNMENT_BATCH_BYTES):
        alignment = Alignment.of(segment["text"][chunk], tokenizer_a, tokenizer_b)
        slots = np.arange(chunk.start, chunk.stop, dtype=np.int32)
        yield {
            "doc_id": segment["doc_id"][chunk],
            "slot": slots,
            "groups": alignment.groups(),
            **alignment.sizes(),
        }
        pair_keys = _encode_pair_keys(dict(zip(PAIR_KEY, alignment.linked_ids())))
        link_chunks.append(
            pair_keys << _SLOT_BITS | np.repeat(slots, np.diff(alignment.link_bounds))
        )
    if len(links := np.concatenate(link_chunks)):
        yield _build_postings(*np.unique(links, return_counts=True))


def _build_postings(entries: np.ndarray, counts: np.ndarray) -> dict:
    """Build bit-plane bitmaps from packed (pair, slot) entries in ascending order and their occurrence counts."""
    pair_keys = entries >> _SLOT_BITS
    slots = (entries & bitmaps.UNIVERSE_SIZE - 1).astype(np.uint16)
    is_first = np.diff(pair_keys, prepend=-1) != 0
    pair_indices = np.cumsum(is_first) - 1
    pair_keys = pair_keys[is_first]
    plane_counts = np.zeros(len(pair_keys), np.int64)
    planes = []
    while len(pair_indices):
        set_bit_indices = np.flatnonzero(counts & 1 == 1)
        planes.append(
            bitmaps.compress(
                pair_indices[set_bit_indices], slots[set_bit_indices], len(pair_keys)
            )
        )
        plane_counts[pair_indices] = len(planes)
        remaining = np.flatnonzero(counts > 1)
        pair_indices = pair_indices[remaining]
        slots = slots[remaining]
        counts = counts[remaining] >> 1
    planes_by_pair = pa.concat_arrays(planes).take(
        places(plane_counts) * len(pair_keys)
        + np.repeat(np.arange(len(pair_keys)), plane_counts)
    )
    a_ids, b_ids = np.divmod(pair_keys, 1 << _ID_BITS)
    return {
        "a_id": a_ids.astype(np.int32),
        "b_id": b_ids.astype(np.int32),
        "planes": to_list_array(plane_counts, planes_by_pair),
    }


def _encode_pair_keys(pairs: pa.Table | Mapping[str, np.ndarray]) -> np.ndarray:
    return np.asarray(pairs["a_id"], np.int64) << _ID_BITS | np.asarray(
        pairs["b_id"], np.int64
    )
