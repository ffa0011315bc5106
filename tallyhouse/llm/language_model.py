"""Text scoring with a probabilistic suffix tree language model trained on the corpus.

A text is tokenized into its words, with A-Z lowercased, followed by an end token. The root is a unigram model with
add-one smoothing over the full vocabulary. Longer contexts are added one depth per pass, since an n-gram can only be
frequent if the shorter n-grams it contains are. The frequency threshold is a fixed count regardless of corpus size, so
the vocabulary and the tree are unbounded and both stay distributed. Scoring broadcasts the entries above a fixed
fraction of all tokens (the head), which would otherwise be hot keys, and looks up the rest (the tail) in packed blocks.
The split of work between the two paths is therefore the same at any scale. Words and n-grams are compared by 64-bit
hashes.
"""

import math
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.llm import blocks
from tallyhouse.llm.batches import find, iter_slices_by_bytes
from tallyhouse.llm.frames import (
    DEFAULT_BROADCAST_ROWS,
    build_padded_batch,
    generate_unique_ids,
    share,
)
from tallyhouse.llm.suffix_tree import FIXED_POINT_UNIT, WEIGHT_COLUMNS, SuffixTree
from tallyhouse.llm.word_runs import KeySieve, Tokens, count_ngrams, count_words
from tallyhouse.scratch import materialize, new_scratch_path, scratch_scope

# Maximum number of weight rows to broadcast, at 40 bytes each. The rest use a distributed lookup.
HEAD_ROWS_SETTING = "spark.tallyhouse.modelHeadRows"
DEFAULT_HEAD_ROWS = 1_000_000

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# Bytes of text whose tail lookups are batched together, and the number of weight rows per lookup task.
_CHUNK_BYTES = 16 << 20
_WEIGHTS_PER_TASK = 250_000


@dataclass(frozen=True)
class TreeSettings:
    """Training settings for the suffix tree."""

    max_depth: int = 3
    """Maximum context length, in words."""
    min_count: int = 4
    """Minimum count for an n-gram to be considered frequent. Lower counts are mostly noise."""
    smoothing: float = 20.0
    """Weight of the suffix's prediction, as a pseudo-count of the longer context."""


@dataclass(frozen=True)
class LanguageModel:
    """Fitted model returned by ``fit_language_model``."""

    tokens: int
    distinct_tokens: int
    longest_run: int
    weights: DataFrame
    """Vocabulary and tree weights, as returned by ``SuffixTree.weights``."""


def fit_language_model(
    documents: DataFrame, settings: TreeSettings = TreeSettings()
) -> LanguageModel:
    """Fit a model on the full ``text`` of every row. Nulls are treated as empty, and texts are not deduplicated.

    For each next word that a context models explicitly, its divergence is penalised by the log of the total token
    count. This keeps spurious contexts out of the tree.
    """
    spark = documents.sparkSession
    texts_df = documents.select("text")
    # Only the weights outlive the scratch scope that holds the intermediate tree levels.
    weights_path = new_scratch_path(spark, "language-model")
    with _shuffle_cleanup_enabled(spark), scratch_scope(spark):
        vocabulary_df = materialize(count_words(texts_df))
        n_tokens, vocabulary_size = vocabulary_df.agg(
            F.coalesce(F.sum("count"), F.lit(0)), F.count("*")
        ).first()
        top_words = vocabulary_df.where(
            _build_top_count_filter(vocabulary_df, DEFAULT_BROADCAST_ROWS)
        ).toArrow()
        top_word_keys = top_words.sort_by([("count", "descending")])["key"].to_numpy()

        tree = SuffixTree.root(
            vocabulary_df, n_tokens + vocabulary_size + 1, settings.min_count
        )
        for depth in range(1, settings.max_depth + 1):
            if tree.runs.isEmpty():
                break
            frequent_ngrams = count_ngrams(
                texts_df,
                depth + 1,
                settings.min_count,
                tree.runs,
                top_word_keys,
                n_tokens,
            )
            tree = tree.grown(
                frequent_ngrams, settings.smoothing, penalty=math.log(n_tokens)
            )
        tree.weights().write.parquet(weights_path)
    return LanguageModel(
        n_tokens, vocabulary_size, tree.depth + 1, spark.read.parquet(weights_path)
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``mean_depth`` for each row.

    ``score`` is the log10 probability of the full text, with each token predicted from its longest matching context.
    ``base_score`` is the same under the unigram model alone. ``n_known`` counts the tokens seen in training.
    A null or empty text consists of just the end token. Rows with null or duplicate ids are scored independently.
    A model trained on no data has no known tokens and scores zero. Other columns are ignored, and empty input gives
    empty output.
    """
    spark = documents.sparkSession
    # For each order, the n-gram counts sum to at most the total token count, which bounds the size of the head.
    max_head_rows = int(spark.conf.get(HEAD_ROWS_SETTING, str(DEFAULT_HEAD_ROWS)))
    is_head = F.col("count") * float(max_head_rows) > model.longest_run * model.tokens
    head = model.weights.where(is_head).toArrow().sort_by("key")
    head_keys = head["key"].to_numpy()
    head_weights = {name: head[name].to_numpy() for name in WEIGHT_COLUMNS}
    broadcast_model = share(
        spark,
        (
            model.longest_run,
            KeySieve.of(model.weights.where("known = 0")),
            head_keys,
            head_weights,
        ),
    )
    n_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(model.weights.count() / _WEIGHTS_PER_TASK),
    )

    sums_ddl = ", ".join(f"{name} bigint" for name in ["n_tokens", *WEIGHT_COLUMNS])
    fields = StructType.fromDDL(
        f"chunk bigint, slot int, {sums_ddl}, {blocks.BLOCK_SCHEMA}"
    )
    schema = StructType([documents.schema["doc_id"], *fields]).toNullable()
    arrow_schema = to_arrow_schema(schema)

    def score_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[chunk_slice]
            for batch in batches
            for chunk_slice in iter_slices_by_bytes(batch["text"], _CHUNK_BYTES)
        )
        for chunk_id, chunk in zip(generate_unique_ids(), chunks):
            pending_lookups = []
            for row_slice in iter_slices_by_bytes(chunk["text"]):
                head_sums, tail_keys, text_indices = _score_head_ngrams(
                    Tokens.of(chunk["text"][row_slice]), *broadcast_model.value
                )
                slots = np.arange(row_slice.start, row_slice.stop, dtype=np.int32)
                yield build_padded_batch(
                    arrow_schema,
                    {"doc_id": chunk["doc_id"][row_slice], "slot": slots, **head_sums},
                    chunk=chunk_id,
                )
                pending_lookups.append((tail_keys, slots[text_indices]))
            for request in blocks.build_lookup_requests(
                *map(np.concatenate, zip(*pending_lookups)), n_partitions
            ):
                yield build_padded_batch(arrow_schema, request, chunk=chunk_id)

    partial_df = materialize(
        documents.select("doc_id", "text").mapInArrow(score_partition, schema)
    )
    requests_df = partial_df.where("slot IS NULL").select(
        "chunk", "part", "size", "block"
    )
    tail_df = model.weights.where(~is_head).select(
        "key", *(F.col(name).alias(f"rare_{name}") for name in WEIGHT_COLUMNS)
    )
    totals = {
        name: F.col(name) + F.coalesce(f"rare_{name}", F.lit(0))
        for name in WEIGHT_COLUMNS
    }
    base_score = totals["log_count"] * FIXED_POINT_UNIT - F.col(
        "n_tokens"
    ) * math.log10(model.tokens + model.distinct_tokens + 1)
    head_sums_df = partial_df.where("slot IS NOT NULL")
    return head_sums_df.join(
        blocks.sum_lookup_values(requests_df, tail_df, n_partitions),
        ["chunk", "slot"],
        "left",
    ).select(
        "doc_id",
        "n_tokens",
        totals["known"].alias("n_known"),
        base_score.alias("base_score"),
        (base_score + totals["gain"] * FIXED_POINT_UNIT).alias("score"),
        (totals["depth"] / F.col("n_tokens")).alias("mean_depth"),
    )


@contextmanager
def _shuffle_cleanup_enabled(spark: SparkSession) -> Iterator[None]:
    """Temporarily enable shuffle file cleanup after each step. Results are materialized, so no shuffle is reread."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)


def _build_top_count_filter(df: DataFrame, row_budget: int) -> Column:
    """Return a predicate on ``count`` that selects at most ``row_budget`` of the most frequent rows."""
    histogram = (
        df.groupBy(F.floor(8 * F.log2("count")))
        .agg(F.max("count"), F.count("*"))
        .collect()
    )
    for _, max_count, n_rows in sorted(histogram, reverse=True):
        row_budget -= n_rows
        if row_budget < 0:
            return F.col("count") > max_count
    return F.col("count") > 0


def _score_head_ngrams(
    tokens: Tokens,
    max_order: int,
    key_filter: KeySieve,
    head_keys: np.ndarray,
    head_weights: dict[str, np.ndarray],
) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Return each text's token count and the summed weights of its n-grams found in ``head_keys``.

    Also return the keys of the remaining n-grams that may be in the model, and the text index of each.
    """
    (unigram_keys, _), *ngrams = tokens.runs(max_order)
    end_indices = [np.flatnonzero(~tokens.is_start)]
    end_indices += [
        np.flatnonzero(is_complete & ~tokens.is_start & key_filter.passes(keys))
        for keys, is_complete in ngrams
    ]
    keys = np.concatenate(
        [
            order_keys[indices]
            for order_keys, indices in zip(
                [unigram_keys, *(keys for keys, _ in ngrams)], end_indices
            )
        ]
    )
    text_indices = tokens.owners[np.concatenate(end_indices)]
    encoded = pa.array(keys).dictionary_encode()
    lookup_indices = find(head_keys, encoded.dictionary.to_numpy())[
        encoded.indices.to_numpy()
    ]
    hits = np.flatnonzero(lookup_indices >= 0)
    misses = np.flatnonzero(lookup_indices < 0)

    sums = {"n_tokens": np.bincount(tokens.owners[end_indices[0]])}
    hit_text_indices = text_indices[hits]
    weight_indices = lookup_indices[hits]
    for name, values in head_weights.items():
        sums[name] = np.zeros_like(sums["n_tokens"])
        np.add.at(sums[name], hit_text_indices, values[weight_indices])
    return sums, keys[misses], text_indices[misses]
