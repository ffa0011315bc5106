"""Executor-side helpers for text similarity: shingle sets, MinHash signatures and a sequential Bayesian test."""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import accumulate

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import (
    Words,
    hashes,
    offsets,
    iter_slices_by_bytes,
    places,
    splitmix64,
)

_SHINGLE_BATCH_SIZE = 2048

# Maximum ratio of shingles to 64-bit parity words, kept low so that differing shingles rarely cancel out.
_SHINGLES_PER_WORD = 8


@dataclass(frozen=True)
class MinHashSettings:
    """Similarity threshold and MinHash LSH parameters for near-duplicate detection.

    With the defaults, a pair exactly at the threshold has a 5 in a million probability of sharing no band.
    The probability is far lower for more similar pairs.
    """

    min_percent: int = 75
    """Minimum Jaccard similarity, in percent, for two shingle sets to be near-duplicates."""
    shingle_words: int = 5
    bands: int = 32
    band_rows: int = 4
    batch_rows: int = 16
    """Number of signature values compared between posterior checks."""
    miss_probability: float = 1e-6
    """A pair is pruned once its posterior probability of meeting the threshold falls below this value."""
    seed: int = 0

    def shingle_sets(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield each text's sorted, distinct 64-bit shingle hashes. A text shorter than a shingle counts as one."""
        for row_slice in iter_slices_by_bytes(texts):
            words = Words.of(texts[row_slice])
            word_hashes = hashes(words.vocabulary)[words.codes]
            remaining_words = np.repeat(words.counts, words.counts) - places(
                words.counts
            )
            shingles = word_hashes
            for offset in range(1, self.shingle_words):
                shingles = np.where(
                    remaining_words > offset,
                    splitmix64(shingles) + np.roll(word_hashes, -offset),
                    shingles,
                )
            shingles = splitmix64(shingles)
            for start, count in zip(
                offsets(words.counts).tolist(), words.counts.tolist()
            ):
                text_shingles = np.sort(
                    shingles[
                        start : start
                        + max(count - self.shingle_words + 1, min(count, 1))
                    ]
                )
                yield np.concatenate(
                    [
                        text_shingles[:1],
                        text_shingles[1:][text_shingles[1:] != text_shingles[:-1]],
                    ]
                )

    def permutations(self) -> np.ndarray:
        """Return one odd multiplier per signature value. Each defines a permutation of the 32-bit integers."""
        return (
            np.random.default_rng(self.seed).integers(
                2**32, size=self.bands * self.band_rows, dtype=np.uint32
            )
            | 1
        )

    def least_matches(self) -> np.ndarray:
        """Return the minimum cumulative match count a pair needs after each batch to remain a candidate.

        Under a uniform prior, m matches among n values give the similarity a Beta(m + 1, n - m + 1) posterior.
        Its mass above the threshold t equals the Binomial(n + 1, t) CDF at m.
        """
        threshold = self.min_percent / 100
        min_matches = []
        for n in range(
            self.batch_rows, self.bands * self.band_rows + 1, self.batch_rows
        ):
            pmf = (
                math.comb(n + 1, m) * threshold**m * (1 - threshold) ** (n + 1 - m)
                for m in range(n)
            )
            min_matches.append(
                sum(cdf < self.miss_probability for cdf in accumulate(pmf))
            )
        return np.array(min_matches)

    def survivors(
        self, left: np.ndarray, right: np.ndarray, min_matches: np.ndarray
    ) -> np.ndarray:
        """Return the indices of the signature pairs that pass every batch. Pruned pairs skip the remaining batches."""
        candidates = np.arange(len(left))
        matches = np.zeros(len(left), np.int64)
        for batch_index, required_matches in enumerate(min_matches):
            batch = slice(
                batch_index * self.batch_rows, (batch_index + 1) * self.batch_rows
            )
            matches = matches + (
                left[candidates, batch] == right[candidates, batch]
            ).sum(axis=1)
            candidates = candidates[matches >= required_matches]
            matches = matches[matches >= required_matches]
        return candidates

    def may_be_linked(
        self, differing_bits: np.ndarray, summed_sizes: np.ndarray
    ) -> np.ndarray:
        """Return a mask of the pairs whose parity bits allow them to be near-duplicates, with no false negatives.

        Each differing bit implies a shingle in the symmetric difference. For sets of sizes a and b that meet the
        threshold t, that difference has at most (a + b) (1 - t) / (1 + t) shingles.
        """
        hamming_distances = np.bitwise_count(differing_bits).sum(axis=1, dtype=np.int64)
        return (100 + self.min_percent) * hamming_distances <= (
            100 - self.min_percent
        ) * summed_sizes

    def are_linked(self, left: np.ndarray, right: np.ndarray) -> bool:
        """Return whether the exact Jaccard similarity of two non-empty shingle sets meets the threshold."""
        merged = np.sort(np.concatenate([left, right]))
        intersection_size = int(np.count_nonzero(merged[1:] == merged[:-1]))
        return 100 * intersection_size >= self.min_percent * (
            len(merged) - intersection_size
        )


def signature(shingles: np.ndarray, permutations: np.ndarray) -> bytes:
    """Return the MinHash signature: the minimum shingle hash under each permutation, at four bytes each."""
    min_hashes = np.full(len(permutations), 2**32 - 1, np.uint32)
    for start in range(0, len(shingles), _SHINGLE_BATCH_SIZE):
        batch = shingles[start : start + _SHINGLE_BATCH_SIZE].astype(np.uint32)
        np.minimum(
            min_hashes,
            np.multiply.outer(batch, permutations).min(axis=0),
            out=min_hashes,
        )
    return min_hashes.tobytes()


def signature_matrix(signatures: pa.Array) -> np.ndarray:
    """Deserialize one or more signatures into a matrix with one row each."""
    return np.frombuffer(b"".join(signatures.to_pylist()), np.uint32).reshape(
        len(signatures), -1
    )


def parity_bits(shingles: np.ndarray) -> bytes:
    """Return a parity bitmap in which each shingle flips one bit. Its length in 64-bit words is a power of two."""
    bitmap = np.zeros(
        1 << (len(shingles) // _SHINGLES_PER_WORD).bit_length(), np.uint64
    )
    np.bitwise_xor.at(
        bitmap, (shingles >> 6) % len(bitmap), np.uint64(1) << (shingles & 63)
    )
    return bitmap.tobytes()


def parity_matrix(bitmaps: pa.Array) -> np.ndarray:
    """Deserialize one or more parity bitmaps into matrix rows, XOR-folding longer ones to the shortest length."""
    rows = [np.frombuffer(bitmap, np.uint64) for bitmap in bitmaps.to_pylist()]
    width = min(map(len, rows))
    return np.stack([np.bitwise_xor.reduce(row.reshape(-1, width)) for row in rows])
