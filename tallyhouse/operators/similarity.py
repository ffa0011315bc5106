"""Text similarity join that uses prefix filtering to avoid comparing all pairs."""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import once
from tallyhouse.functions.text import bigrams
from tallyhouse.operators.joins import many_to_many_join, skew_join
from tallyhouse.operators.spread import spread
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions


def find_similar_texts(
    left: DataFrame, right: DataFrame, threshold: Fraction
) -> DataFrame:
    """Return all text pairs whose bigram Jaccard ``similarity`` is at least ``threshold``, with no false negatives.

    Each input has one column of distinct texts, and the result keeps both column names. Once every text's
    bigrams are sorted from rare to common, two similar texts must share two bigrams in their prefixes (Wang,
    Li and Feng, "Can we beat the prefix filtering?", 2012). Only texts that share such a pair of rare
    bigrams are compared, so common words generate no candidates.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must be above 0 and at most 1")
    texts = (
        left.toDF("text")
        .withColumn("is_left", F.lit(True))
        .union(right.select("*", F.lit(False)))
    )
    tokens = spread(materialize(texts), ["text"]).withColumn(
        "token", F.explode(bigrams("text"))
    )
    pair_counts = tokens.groupBy("token").agg(
        F.expr("double(count_if(is_left)) * count_if(NOT is_left) AS pairs")
    )
    sorted_tokens = (
        skew_join(tokens, pair_counts, ["token"])
        .repartition(get_shuffle_partitions(left.sparkSession), "text")
        .groupBy("text", "is_left")
        .agg(F.expr("sort_array(collect_list(struct(pairs, token))) AS tokens"))
    )
    signatures = materialize(_prefix_signatures(sorted_tokens, threshold))

    def select_side(is_left: bool, prefix: str) -> DataFrame:
        columns = (
            F.col(name).alias(f"{prefix}_{name}")
            for name in ["text", "size", "most_shared"]
        )
        return signatures.where(F.col("is_left") == is_left).select(
            "signature", *columns
        )

    # Texts with x and y bigrams and an overlap of k match if k / (x + y - k) meets the threshold.
    can_meet_threshold = (
        f"least(left_most_shared, right_most_shared) * {threshold.numerator + threshold.denominator}L"
        f" >= (left_size + right_size) * {threshold.numerator}L"
    )
    candidates = (
        many_to_many_join(
            select_side(True, "left"), select_side(False, "right"), ["signature"]
        )
        .where(can_meet_threshold)
        .selectExpr("left_text", "right_text", "left_size + right_size AS sizes")
        .distinct()
    )
    overlap = F.size(F.array_intersect(bigrams("left_text"), bigrams("right_text")))
    return (
        candidates.withColumn("shared", once(overlap))
        .selectExpr(
            "left_text", "right_text", "shared / (sizes - shared) AS similarity"
        )
        .where(F.col("similarity") >= float(threshold))
        .toDF(*left.columns, *right.columns, "similarity")
    )


def _prefix_signatures(sorted_tokens: DataFrame, threshold: Fraction) -> DataFrame:
    """Return a signature per pair of prefix bigrams, with the maximum overlap if they are the first two matches."""
    min_overlap = f"(size(tokens) * {threshold.numerator}L + {threshold.denominator - 1}) div {threshold.denominator}"
    # When a single shared bigram can meet the threshold, each bigram is also paired with itself.
    prefix = f"transform(slice(tokens, 1, int(size(tokens) - {min_overlap} + 2)), (t, i) -> struct(t.pairs, t.token, i))"
    return (
        sorted_tokens.selectExpr(
            "text",
            "is_left",
            "size(tokens) AS size",
            f"{min_overlap} AS needed",
            f"filter({prefix}, t -> t.pairs > 0) AS prefix",
        )
        .selectExpr("*", "explode(prefix) AS first")
        .selectExpr(
            "*",
            "explode(filter(prefix, t -> t.i > first.i OR t.i = first.i AND needed = 1)) AS second",
        )
        .selectExpr(
            "text",
            "is_left",
            "size",
            "xxhash64(first.token, second.token) AS signature",
            "least(size, size - second.i + 1) AS most_shared",
        )
    )
