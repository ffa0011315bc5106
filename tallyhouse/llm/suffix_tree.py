"""A word-level probabilistic suffix tree stored as DataFrames.

Each node is a context: the words immediately preceding a position. A context becomes a state only if its
next-word distribution diverges enough from that of its suffix (the context without its first word). Otherwise
it backs off to the suffix (Ron, Singer and Tishby, "The power of amnesia", 1996).

Each state is stored as a delta from its suffix. The tree therefore reduces to a table of n-gram weights, and
a text's score is the sum of the weights of all its n-grams.
"""

import sys
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize

WEIGHT_COLUMNS = ["known", "log_count", "gain", "depth"]

# Logarithms are stored as integer multiples of this unit, so sums do not depend on aggregation order.
FIXED_POINT_UNIT = 2.0**-32


@dataclass(frozen=True)
class SuffixTree:
    """A tree of contexts up to a given depth. Words and n-grams are identified by their keys from ``word_runs``."""

    runs: DataFrame
    """The ``key`` and ``count`` of the highest-order frequent n-grams, which are the next level's contexts. ``chance``
    is the conditional probability of the last word, and ``depth`` is the depth of the state that predicts it."""
    parts: DataFrame
    """Unaggregated rows for ``weights``. A key may appear twice: once as a state and once as a word or successor."""
    depth: int = 0

    @classmethod
    def root(cls, vocabulary: DataFrame, total: int, min_count: int) -> "SuffixTree":
        """Build the root-only (unigram) tree, where a word's add-one smoothed probability is (count + 1) / ``total``."""
        frequent_words = vocabulary.where(F.col("count") >= min_count)
        unigrams = materialize(
            frequent_words.selectExpr(
                "key", "count", f"(count + 1) / {total}D AS chance", "0 AS depth"
            )
        )
        log_count = _to_fixed_point(F.log10(F.col("count") + 1))
        return cls(
            unigrams,
            vocabulary.withColumns({"known": F.lit(1), "log_count": log_count}),
        )

    def grown(
        self, frequent_ngrams: DataFrame, smoothing: float, penalty: float
    ) -> "SuffixTree":
        """Return the tree extended by one level, given the frequent n-grams of the next order.

        A context's distribution combines its counts with ``smoothing`` pseudocounts allocated by its suffix's
        distribution, with all infrequent next words pooled. The context becomes a state if its count times its
        Kullback-Leibler divergence from the suffix exceeds ``penalty`` times the number of frequent next words.
        """
        suffixes = self.runs.selectExpr("key AS suffix", "chance AS inherited", "depth")
        ngrams = materialize(
            skew_join(frequent_ngrams, suffixes, ["suffix"]).drop("suffix")
        )

        count = F.col("count")
        suffix_prob = F.col("inherited")
        total = F.col("total")
        depth = self.depth + 1
        # lift / smoothed_total is the ratio of a word's probability under the context to that under the suffix.
        lift = count / suffix_prob + smoothing
        smoothed_total = total + smoothing
        context_stats = ngrams.groupBy(F.col("context").alias("key")).agg(
            F.count("*").alias("singled_out"),
            F.sum(count).alias("their_count"),
            F.sum(suffix_prob).alias("their_chance"),
            F.sum(count * F.log(lift)).alias("their_logs"),
            # A state contributes only its additional depth over the longest state among its suffixes.
            (depth - F.max("depth")).alias("depth"),
        )
        rare_count = total - F.col("their_count")
        rare_lift = (
            rare_count
            / F.greatest(1 - F.col("their_chance"), F.lit(sys.float_info.epsilon))
            + smoothing
        )
        divergence = (
            F.col("their_logs")
            + rare_count * F.log(rare_lift)
            - total * F.log(smoothed_total)
        )
        states = materialize(
            context_stats.join(self.runs.selectExpr("key", "count AS total"), "key")
            .where(divergence > penalty * F.col("singled_out"))
            .select("key", "depth", "total", rare_lift.alias("other_lift"))
        )

        states_by_context = states.selectExpr("key AS context", "total", "other_lift")
        next_level = materialize(
            skew_join(ngrams, states_by_context, ["context"], "left").select(
                "key",
                "count",
                (suffix_prob * F.coalesce(lift / smoothed_total, F.lit(1.0))).alias(
                    "chance"
                ),
                F.when(total.isNotNull(), depth)
                .otherwise(F.col("depth"))
                .alias("depth"),
                _to_fixed_point(F.log10(lift / F.col("other_lift"))).alias("gain"),
            )
        )
        # A state's gain is the backoff weight for infrequent next words. A frequent successor adds a delta on top.
        backoff = _to_fixed_point(F.log10(F.col("other_lift") / smoothed_total))
        parts = self.parts.unionByName(
            states.select("key", total.alias("count"), "depth", backoff.alias("gain")),
            True,
        )
        successors = next_level.where("gain IS NOT NULL").select("key", "count", "gain")
        return SuffixTree(
            next_level.drop("gain"), parts.unionByName(successors, True), depth
        )

    def weights(self) -> DataFrame:
        """Return the ``count`` and per-occurrence weights for each word or n-gram ``key`` that affects a score.

        A word contributes 1 to ``known`` and log10(count + 1) to ``log_count``. Over a text, ``gain`` sums to the log10
        likelihood ratio of the tree to the root, and ``depth`` to the total length of the longest matching states.
        """
        parts = self.parts.withColumns(
            {
                name: F.lit(0)
                for name in WEIGHT_COLUMNS
                if name not in self.parts.columns
            }
        )
        sum_exprs = (
            F.expr(f"coalesce(sum({name}), 0) AS {name}") for name in WEIGHT_COLUMNS
        )
        return parts.groupBy("key").agg(F.max("count").alias("count"), *sum_exprs)


def _to_fixed_point(log_value: Column) -> Column:
    return F.rint(log_value / FIXED_POINT_UNIT).cast("long")
