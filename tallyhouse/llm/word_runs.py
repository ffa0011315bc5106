"""Exact word and n-gram counts for a corpus of any size.

Each word or n-gram is identified by a 64-bit hash, its ``key``. Most n-grams occur once, so they are shuffled in
packed blocks and only the frequent ones are materialized as rows. Blocks are partitioned by key after map-side
aggregation, so common words and phrases do not cause skew.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm import blocks
from tallyhouse.llm.batches import (
    Words,
    find,
    hashes,
    offsets,
    iter_slices_by_bytes,
    splitmix64,
)
from tallyhouse.llm.frames import share

# Target number of tokens per n-gram aggregation task, which bounds each task's memory use.
_TOKENS_PER_TASK = 1_000_000

# The Bloom filter has one 64-bit cell for every few keys. It is broadcast, so its size is capped at 64 MB.
_KEYS_PER_CELL = 6
_MAX_CELLS = 1 << 23


@dataclass(frozen=True)
class Tokens:
    """Flattened tokens for a batch of texts, with an end-of-text token both before and after each text."""

    hashes: np.ndarray
    codes: np.ndarray
    owners: np.ndarray
    is_start: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "Tokens":
        words = Words.of(texts)
        text_indices = np.repeat(np.arange(len(texts)), words.counts + 2)
        codes = np.full(len(text_indices), len(words.vocabulary))
        codes[np.arange(len(words.codes)) + 2 * words.owners() + 1] = words.codes
        is_start = np.zeros(len(text_indices), bool)
        is_start[offsets(words.counts + 2)[:-1]] = True
        # Words are never empty, so the empty string is safe to use as the end-of-text token.
        vocabulary_hashes = np.concatenate(
            [hashes(words.vocabulary), hashes(pa.array([""]))]
        )
        return cls(vocabulary_hashes.view(np.int64), codes, text_indices, is_start)

    def runs(self, max_length: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """For n = 1 to ``max_length``, yield the n-gram keys by end position and a mask of those within one text."""
        word_keys = self.hashes[self.codes]
        keys = word_keys
        is_valid = np.ones(len(word_keys), bool)
        yield keys, is_valid
        for _ in range(1, max_length):
            keys = _extend_ngram_keys(np.roll(keys, 1), word_keys)
            is_valid = np.roll(is_valid, 1) & ~self.is_start
            yield keys, is_valid


@dataclass(frozen=True)
class KeySieve:
    """A Bloom filter over a table's keys. Its false positive rate rises if the table exceeds its capacity."""

    cells: np.ndarray

    @classmethod
    def of(cls, df: DataFrame) -> "KeySieve":
        bitmask_sql = " | ".join(
            f"shiftleft(1L, int(shiftright(key, {shift}) & 63))" for shift in (32, 38)
        )
        num_cells = min(1 << (df.count() // _KEYS_PER_CELL).bit_length(), _MAX_CELLS)
        cell_index = F.col("key").bitwiseAND(num_cells - 1).alias("cell")
        populated_cells = (
            df.groupBy(cell_index)
            .agg(F.expr(f"bit_or({bitmask_sql}) AS bits"))
            .toArrow()
        )
        cells = np.zeros(num_cells, np.int64)
        cells[populated_cells["cell"].to_numpy()] = populated_cells["bits"].to_numpy()
        return cls(cells)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        cells = self.cells[keys & (len(self.cells) - 1)]
        return ((cells >> (keys >> 32 & 63)) & (cells >> (keys >> 38 & 63)) & 1).astype(
            bool
        )


def count_words(texts: DataFrame) -> DataFrame:
    """Return the ``key`` and ``count`` of each distinct token in the ``text`` column."""

    def get_token_keys(tokens: Tokens) -> np.ndarray:
        return tokens.hashes[tokens.codes[~tokens.is_start]]

    def count_per_batch(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if keys := [
                get_token_keys(Tokens.of(batch["text"][chunk]))
                for chunk in iter_slices_by_bytes(batch["text"])
            ]:
                yield pa.record_batch(
                    list(np.unique(np.concatenate(keys), return_counts=True)),
                    ["key", "count"],
                )

    return (
        texts.mapInArrow(count_per_batch, "key bigint, count bigint")
        .groupBy("key")
        .agg(F.sum("count").alias("count"))
    )


def count_ngrams(
    texts: DataFrame,
    n: int,
    min_count: int,
    lower_order_df: DataFrame,
    common_words: np.ndarray,
    total_tokens: int,
) -> DataFrame:
    """Return the ``key`` and ``count`` of each n-gram of ``n`` tokens that occurs at least ``min_count`` times.

    ``context`` is the key of the n-gram without its last word, and ``suffix`` is the key without its first. The
    remaining arguments are only optimizations: ``lower_order_df`` holds the keys of the frequent (n-1)-grams for
    pruning, and ``common_words`` are shuffled as indices into that array, which pack more compactly than keys.
    """
    spark = texts.sparkSession
    num_partitions = max(
        spark.sparkContext.defaultParallelism,
        math.ceil(total_tokens / _TOKENS_PER_TASK),
    )
    bloom_filter = share(spark, KeySieve.of(lower_order_df))
    vocab = share(spark, (common_words, np.argsort(common_words)))

    def pack_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for chunk in iter_slices_by_bytes(batch["text"]):
                tokens = Tokens.of(batch["text"][chunk])
                *_, (lower_order_keys, _), (keys, is_valid) = tokens.runs(n)
                may_be_frequent = bloom_filter.value.passes(lower_order_keys)
                end_positions = np.flatnonzero(
                    is_valid & may_be_frequent & np.roll(may_be_frequent, 1)
                )
                unique_indices, counts = _sum_counts_by_key(
                    keys[end_positions], np.ones(len(end_positions), np.int64)
                )
                end_positions, symbols = (
                    end_positions[unique_indices],
                    _to_symbols(tokens.hashes, *vocab.value)[tokens.codes],
                )
                columns = np.stack(
                    [
                        *(symbols[end_positions - lag] for lag in reversed(range(n))),
                        counts,
                    ]
                )
                yield pa.record_batch(
                    blocks.partition_into_blocks(
                        keys[end_positions], columns, num_partitions
                    )
                )

    def merge_partial_counts(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        if not (rows := [row for batch in batches for row in batch.to_pylist()]):
            return
        *symbols, counts = np.concatenate(
            [blocks.unpack_block(row, n + 1) for row in rows], axis=1
        )
        words = [_to_keys(column, vocab.value[0]) for column in symbols]
        unique_indices, counts = _sum_counts_by_key(
            reduce(_extend_ngram_keys, words), counts
        )
        words, counts = [
            column[unique_indices[counts >= min_count]] for column in words
        ], counts[counts >= min_count]
        keys, contexts, suffixes = (
            reduce(_extend_ngram_keys, span) for span in (words, words[:-1], words[1:])
        )
        yield pa.record_batch(
            [keys, counts, contexts, suffixes], ["key", "count", "context", "suffix"]
        )

    blocks_df = texts.mapInArrow(
        pack_partial_counts, blocks.BLOCK_SCHEMA
    ).repartitionById(num_partitions, "part")
    return blocks_df.mapInArrow(
        merge_partial_counts, "key bigint, count bigint, context bigint, suffix bigint"
    )


def _extend_ngram_keys(runs: np.ndarray, words: np.ndarray) -> np.ndarray:
    """Return the keys formed by appending one word to each n-gram in ``runs``."""
    return splitmix64(runs.view(np.uint64)).view(np.int64) ^ words


def _sum_counts_by_key(
    keys: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the index of one occurrence and the total count of each distinct key, in ascending key order."""
    sort_order = np.argsort(keys)
    sorted_keys = keys[sort_order]
    group_starts = np.flatnonzero(np.diff(sorted_keys, prepend=~sorted_keys[:1]))
    return sort_order[group_starts], np.add.reduceat(counts[sort_order], group_starts)


def _to_symbols(
    keys: np.ndarray, common_words: np.ndarray, sort_order: np.ndarray
) -> np.ndarray:
    symbols = keys.copy()
    indices = find(common_words[sort_order], keys)
    symbols[indices >= 0] = sort_order[indices[indices >= 0]]
    return symbols


def _to_keys(symbols: np.ndarray, common_words: np.ndarray) -> np.ndarray:
    keys = symbols.copy()
    is_index = (symbols >= 0) & (symbols < len(common_words))
    keys[is_index] = common_words[symbols[is_index]]
    return keys
