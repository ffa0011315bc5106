"""Word features for the language tagger: character n-grams, affixes and lexicon membership."""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import offsets, places, splitmix64

_HASH_BITS = 18
_MAX_NGRAM_LENGTH = 3
_MAX_AFFIX_LENGTH = 4


def normalize_words(words: pa.Array) -> pa.Array:
    """Lowercase each word and strip everything except letters and their combining marks."""
    return pc.replace_substring_regex(pc.utf8_lower(words), r"^\PL+|[^\pL\pM]\PL*", "")


@dataclass(frozen=True)
class WordFeatures:
    """Flattened feature indices and per-word feature counts for a batch. Every word has at least one feature."""

    numbers: np.ndarray
    counts: np.ndarray

    @staticmethod
    def range(lexicons: Sequence[pa.Array]) -> int:
        """Return the size of the feature space."""
        return 2**_HASH_BITS + len(lexicons)

    @classmethod
    def of(cls, words: pa.Array, lexicons: Sequence[pa.Array]) -> "WordFeatures":
        """Extract features from ``words``. Each word must be non-empty."""
        lengths = pc.utf8_length(words).to_numpy().astype(np.int64) + 2
        padded_text = "".join(
            f"<{word}>" for word in words.to_numpy(zero_copy_only=False)
        )
        code_points = np.frombuffer(padded_text.encode("utf-32-le"), np.uint32).astype(
            np.uint64
        )
        positions = places(lengths)
        remaining_chars = np.repeat(lengths, lengths) - positions

        # One row per character, with a column for each n-gram that starts there.
        max_width = _MAX_AFFIX_LENGTH + 1
        feature_indices = np.empty((len(code_points), max_width), np.int32)
        is_used = np.zeros(feature_indices.shape, bool)
        ngram_hashes = np.zeros_like(code_points)
        for width in range(1, max_width + 1):
            ngram_hashes = splitmix64(ngram_hashes + np.roll(code_points, 1 - width))
            feature_indices[:, width - 1] = ngram_hashes >> (64 - _HASH_BITS)
            is_affix = (positions == 0) | (remaining_chars == width)
            is_used[:, width - 1] = (remaining_chars >= width) & (
                is_affix | (width <= _MAX_NGRAM_LENGTH)
            )
        counts = np.add.reduceat(
            is_used.ravel(), offsets(lengths)[:-1] * max_width, dtype=np.int64
        )

        in_lexicon = [
            pc.is_in(words, lexicon).to_numpy(zero_copy_only=False)
            for lexicon in lexicons
        ]
        lexicon_indices, word_indices = np.nonzero(
            np.array(in_lexicon, bool).reshape(len(lexicons), len(words))
        )
        feature_indices = np.insert(
            feature_indices[is_used],
            offsets(counts)[word_indices],
            2**_HASH_BITS + lexicon_indices,
        )
        return cls(
            feature_indices, counts + np.bincount(word_indices, minlength=len(words))
        )

    def scores(self, weights: np.ndarray) -> np.ndarray:
        """Sum the feature weights for each word and label. ``weights`` has one row per label."""
        start_offsets = offsets(self.counts)[:-1]
        return np.stack(
            [np.add.reduceat(row[self.numbers], start_offsets) for row in weights],
            axis=1,
        )

    def totals(self, values: np.ndarray, num_features: int) -> np.ndarray:
        """Sum per-word ``values`` by label and feature. This is the transpose of ``scores``."""
        return np.stack(
            [
                np.bincount(self.numbers, np.repeat(column, self.counts), num_features)
                for column in values.T
            ]
        )
