"""FracMinHash text sketches, implemented as column expressions.

A sketch holds every distinct shingle hash in the lowest fraction of the hash range. Its size scales with
the text length, and a shingle is sampled consistently across texts. The fraction of one sketch found in
another therefore estimates containment even between a paragraph and a book, and the union of sketches is
the sketch of the union (Broder, 1997; Irber et al., "Lightweight compositional analysis of
metagenomes with FracMinHash", 2022).
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let
from tallyhouse.llm.words import words
from tallyhouse.operators.joins import skew_join


@dataclass(frozen=True)
class Sketcher:
    """Builds text sketches. Sketches can only be compared or merged if they use the same settings."""

    fraction: float = 1 / 8
    shingle_words: int = 5

    def __post_init__(self) -> None:
        if not 0 < self.fraction <= 1 or self.shingle_words < 1:
            raise ValueError(
                "the fraction must be above 0 and at most 1, and a shingle needs a word"
            )

    def sketch(self, text: Column | str) -> Column:
        """Return the sorted, sampled hashes of a whole text's lower-cased word shingles.

        A text shorter than a shingle is treated as one shingle, and duplicate shingles count once. If no hash is
        below the threshold, the minimum hash is kept as a fallback so that short texts still differ. The sketch is
        empty only if the text is null or has no words. It depends only on the text, so equal texts have equal sketches.
        """

        def hash_shingles(hashes: Column) -> Column:
            starts = F.sequence(
                F.lit(1),
                F.greatest(F.size(hashes) - (self.shingle_words - 1), F.lit(1)),
            )
            shingle_hashes = F.transform(
                starts,
                lambda start: F.xxhash64(F.slice(hashes, start, self.shingle_words)),
            )
            return F.when(F.size(hashes) > 0, shingle_hashes).otherwise(hashes)

        hashed_words = F.transform(words(F.lower(text)), lambda word: F.xxhash64(word))
        return let(let(hashed_words, hash_shingles), self._retained)

    def sample_size(self, sketch: Column | str) -> Column:
        """Count the hashes in a sketch that are below the threshold, and so are sampled in any text containing them.

        If this is zero, a ``containment`` of 0 is not evidence that the text is not contained.
        """
        return F.size(F.filter(sketch, lambda value: value <= self._threshold)).cast(
            "long"
        )

    def merge(self, *sketches: Column | str) -> Column:
        """Merge sketches into a sketch of the union of their shingles."""
        return let(F.concat(*sketches), self._retained)

    def merge_rows(self, documents: DataFrame) -> DataFrame:
        """Build a corpus-wide sketch of the ``text`` column, with one row per ``hash`` since its size is unbounded."""
        hashes_df = documents.select(F.explode(self.sketch("text")).alias("hash"))
        return hashes_df.where(F.col("hash") <= self._threshold).distinct()

    def contained_in(self, documents: DataFrame, corpus_sketch: DataFrame) -> DataFrame:
        """Estimate, per ``doc_id``, the fraction of shingles that occur in a corpus sketched by ``merge_rows``.

        ``containment`` is null for a document with no hash below the threshold. Rows with the same ID,
        including null, are aggregated together.
        """
        hashes_df = documents.select(
            "doc_id", F.explode_outer(self.sketch("text")).alias("hash")
        )
        joined_df = skew_join(
            hashes_df, corpus_sketch.withColumn("found", F.lit(True)), ["hash"], "left"
        )
        ratio = F.try_divide(
            F.count("found"), F.count_if(F.col("hash") <= self._threshold)
        )
        return joined_df.groupBy("doc_id").agg(ratio.alias("containment"))

    @property
    def _threshold(self) -> int:
        return int(self.fraction * 2**64) - 2**63 - 1

    def _retained(self, hashes: Column) -> Column:
        bound = F.greatest(F.array_min(hashes), F.lit(self._threshold))
        return F.sort_array(
            F.array_distinct(
                let(
                    bound,
                    lambda cutoff: F.filter(hashes, lambda value: value <= cutoff),
                )
            )
        )


def containment(query: Column | str, reference: Column | str) -> Column:
    """Estimate the fraction of query shingles in the reference. An empty text is contained only in an empty text.

    Interpret this alongside ``Sketcher.sample_size`` of ``query``. A text of n distinct shingles has no hash below the
    threshold with probability (1 - fraction) ** n: by default 88% up to 5 words, 45% at 10, 12% at 20 and 0.2% at 50.
    A longer text rarely retains the query's fallback hash, so the result is then usually 0 even if ``reference``
    fully contains the query.
    """
    ratio = F.try_divide(F.size(F.array_intersect(query, reference)), F.size(query))
    return F.coalesce(ratio, (F.size(reference) == 0).cast("double"))


def estimate_jaccard(left: Column | str, right: Column | str) -> Column:
    """Estimate the Jaccard similarity of two texts from their sketches. Return 1 if both are empty."""
    similarity = F.try_divide(
        F.size(F.array_intersect(left, right)), F.size(F.array_union(left, right))
    )
    return F.coalesce(similarity, F.lit(1.0))


def sketch_to_hex(sketch: Column | str) -> Column:
    """Encode a sketch as a string with 16 hexadecimal digits per hash."""
    return F.array_join(
        F.transform(sketch, lambda value: F.lpad(F.hex(value), 16, "0")), ""
    )


def sketch_from_hex(fingerprint: Column | str) -> Column:
    """Decode a sketch encoded by ``sketch_to_hex``."""

    def parse_hash(digits: Column) -> Column:
        high, low = (
            F.conv(F.substring(digits, start, 8), 16, 10).cast("long")
            for start in (1, 9)
        )
        return F.shiftleft(high, 32).bitwiseOR(low)

    return F.transform(F.regexp_extract_all(fingerprint, F.lit(".{16}"), 0), parse_hash)
