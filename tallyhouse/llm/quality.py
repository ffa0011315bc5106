"""Document quality ranking with a Bradley-Terry model.

A document's raw score (``merit``) is a weighted sum of its text features, and the probability that one document is
preferred to another is the logistic function of their raw score difference. The weights are therefore fitted by
logistic regression, without an intercept, on the feature differences of preference pairs (Bradley and Terry, 1952).
Raw scores only rank documents, so the rejection threshold is set at a quantile of them.
"""

import math
import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import Words, to_list_array, iter_slices_by_bytes
from tallyhouse.llm.frames import prefilter_by_key
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.logistic import sigmoid
from tallyhouse.scratch import materialize

# Each pattern defines one feature: the fraction of a text's words that match it.
_WORD_PATTERNS = {
    "plain": r"^[\pL\pM]+\pP?$",
    "without_letters": r"^\PL+$",
    "with_digits": r"\pN",
    "with_symbol_runs": r"[\pP\pS]{2}",
    "sentence_ends": r"[\pL\pM][.?!]$",
    "short": r"^\pL{1,3}\pP?$",
    "very_long": r"^.{25}",
}

_SHAPE_FEATURES = ("word_length", "length", "brevity", "capitals", "lines")
_REPETITION_FEATURES = ("stutter", "repeated_words", "repeated_pairs")
FEATURE_NAMES = (*_WORD_PATTERNS, *_SHAPE_FEATURES, *_REPETITION_FEATURES)

_UPPERCASE_BYTES = string.ascii_uppercase.encode()

# Bin width and absolute clipping bound of the raw score histogram used to estimate quantiles.
_BIN_WIDTH = 1e-3
_MAX_RAW_SCORE = 100.0

# Approximate size of the random groups within which labelled documents are paired.
_PAIRING_GROUP_SIZE = 1_000


@dataclass(frozen=True)
class QualityModel:
    """One weight per feature in ``FEATURE_NAMES``, and the raw score threshold below which a document is rejected."""

    weights: tuple[float, ...]
    cut: float


def fit_quality_model(
    documents: DataFrame, labels: DataFrame, reject_share: float | None = None
) -> QualityModel:
    """Fit a model on ``labels`` (``doc_id``, ``quality``), where higher quality is better and 0 means rejected.

    The threshold is the ``reject_share`` quantile of all documents' raw scores. By default, it is the quantile of
    the labelled documents' raw scores at their labelled rejection rate. Null, unmatched and conflicting labels are
    ignored. If all labels are equal, all raw scores are zero and nothing is rejected.
    """
    label_ranges = labels.groupBy("doc_id").agg(
        F.min("quality").alias("quality"), F.max("quality").alias("highest")
    )
    # Labels are sparse, so prefilter to avoid extracting features for most of the corpus during training.
    candidates = prefilter_by_key(
        documents.select("doc_id", "text"), labels, "doc_id"
    ).withColumn("measures", measures("text"))
    deduplicated = candidates.groupBy("doc_id").agg(F.min("measures").alias("measures"))
    labelled = materialize(
        deduplicated.join(
            label_ranges.where("quality = highest").drop("highest"), "doc_id"
        )
    )
    weights = fit_weights(labelled, sample_preference_pairs(labelled))
    if reject_share is None:
        features, (reject_share,) = (
            labelled,
            labelled.agg(F.avg((F.col("quality") <= 0).cast("int"))).first(),
        )
    else:
        features = documents.select(measures("text").alias("measures"))
    raw_scores = features.select(
        _compute_raw_score(weights, F.col("measures")).alias("merit")
    )
    return QualityModel(weights, compute_quantile(raw_scores, reject_share or 0.0))


def with_quality_scores(
    documents: DataFrame, model: QualityModel, score_at_cut: float = 0.5
) -> DataFrame:
    """Add each full ``text``'s raw score (``merit``), a 0-to-1 ``score`` that increases with it, and ``accepted``.

    A raw score exactly at the threshold maps to ``score_at_cut`` and is accepted, so ties are never split. Null text
    is treated as empty. Each row is scored on its text alone, existing columns with the output names are overwritten,
    and empty input gives empty output.
    """
    raw_score = _compute_raw_score(model.weights, measures("text"))
    log_odds = F.col("merit") - model.cut + math.log(score_at_cut / (1 - score_at_cut))
    accepted = F.col("merit") >= model.cut
    # Clamp so that rounding cannot put a score on the wrong side of the threshold.
    score = F.when(accepted, F.greatest(sigmoid(log_odds), F.lit(score_at_cut)))
    score = score.otherwise(
        F.least(sigmoid(log_odds), F.lit(math.nextafter(score_at_cut, 0)))
    )
    return documents.withColumn("merit", raw_score).withColumns(
        {"score": score, "accepted": accepted}
    )


def sample_preference_pairs(labelled: DataFrame, seed: int = 0) -> DataFrame:
    """Sample (``winner``, ``loser``) id pairs from distinct ids with a ``quality``, at most two per document.

    Documents are randomly grouped and ordered. Each loses to the nearest preceding document with the group's highest
    label and beats the nearest preceding one with the lowest, unless it has that label itself.
    """
    num_groups = math.ceil(labelled.count() / _PAIRING_GROUP_SIZE) or 1
    random_key = F.xxhash64(F.lit(seed), "doc_id")
    group_window = Window.partitionBy(F.pmod(random_key, F.lit(num_groups)))
    flagged = labelled.select(
        "doc_id",
        (F.col("quality") == F.max("quality").over(group_window)).alias("is_best"),
        (F.col("quality") == F.min("quality").over(group_window)).alias("is_worst"),
    )

    def find_preceding_id(flag_col: str) -> Column:
        preceding_id = F.last(
            F.when(F.col(flag_col), F.col("doc_id")), ignorenulls=True
        ).over(group_window.orderBy(random_key, "doc_id"))
        return F.when(~F.col(flag_col), preceding_id)

    paired = flagged.select(
        "doc_id",
        find_preceding_id("is_best").alias("better"),
        find_preceding_id("is_worst").alias("worse"),
    )
    return paired.selectExpr(
        "stack(2, better, doc_id, doc_id, worse) AS (winner, loser)"
    ).dropna()


def fit_weights(
    features: DataFrame, pairs: DataFrame, regularization: float = 3e-4
) -> tuple[float, ...]:
    """Fit weights to the preference ``pairs``, given the feature vector (``measures``) of each distinct ``doc_id``."""
    for role in ("winner", "loser"):
        pairs = skew_join(
            pairs,
            features.selectExpr(f"doc_id AS {role}", f"measures AS of_{role}"),
            [role],
        )
    differences = materialize(
        pairs.selectExpr("zip_with(of_winner, of_loser, (a, b) -> a - b) AS lead")
    )
    if differences.isEmpty():
        return (0.0,) * len(FEATURE_NAMES)
    training_data = differences.selectExpr(
        "stack(2, 1D, lead, 0D, transform(lead, x -> -x)) AS (label, lead)"
    )
    # The features already have similar scales, and standardising would inflate those that are nearly always zero.
    regression = LogisticRegression(
        fitIntercept=False, standardization=False, regParam=regularization, tol=1e-4
    )
    model = regression.fit(
        training_data.withColumn("features", array_to_vector("lead"))
    )
    # Round because the last digits depend on task completion order.
    return tuple(round(float(weight), 5) for weight in model.coefficients)


def compute_quantile(raw_scores: DataFrame, fraction: float) -> float:
    """Estimate the ``fraction`` quantile of ``merit`` from a histogram, as the midpoint of two adjacent values."""
    clipped_score = F.least(
        F.greatest("merit", F.lit(-_MAX_RAW_SCORE)), F.lit(_MAX_RAW_SCORE)
    )
    histogram = raw_scores.groupBy(F.floor(clipped_score / _BIN_WIDTH)).agg(
        F.min("merit"), F.max("merit"), F.count("*")
    )
    if not (bins := sorted(histogram.collect())):
        return 0.0
    _, bin_mins, bin_maxes, counts = zip(*bins)
    counts_below = np.cumsum([0, *counts[:-1]])
    split_index = int(np.abs(counts_below - fraction * sum(counts)).argmin())
    return (
        (bin_maxes[split_index - 1] + bin_mins[split_index]) / 2
        if split_index
        else bin_mins[0]
    )


def measures(text: Column | str) -> Column:
    """Return the language-agnostic features of the full text as an array, in ``FEATURE_NAMES`` order."""

    @F.arrow_udf("array<double>")
    def featurize(texts: pa.Array) -> pa.Array:
        features = np.concatenate(
            [_extract_features(texts[chunk]) for chunk in iter_slices_by_bytes(texts)]
        )
        return to_list_array(np.full(len(texts), len(FEATURE_NAMES)), features.ravel())

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    return featurize.asNondeterministic()(text)


def _compute_raw_score(weights: tuple[float, ...], features: Column) -> Column:
    return F.aggregate(
        F.zip_with(features, F.lit(list(weights)), lambda x, weight: x * weight),
        F.lit(0.0),
        lambda acc, x: acc + x,
    )


def _extract_features(texts: pa.Array) -> np.ndarray:
    words = Words.of(texts)
    encoded = texts.cast(pa.large_binary()).fill_null(b"").to_pylist()
    text_indices = words.owners()
    vocab_size = max(len(words.vocabulary), 1)
    is_bigram = text_indices[1:] == text_indices[:-1]

    def divide_by_word_count(totals: np.ndarray | list[int]) -> np.ndarray:
        return np.asarray(totals) / words.counts.clip(1)

    def sum_by_text(
        indices: np.ndarray, weights: np.ndarray | None = None
    ) -> np.ndarray:
        return np.bincount(indices, weights, len(texts))

    def average_over_words(vocab_values: pa.Array) -> np.ndarray:
        return divide_by_word_count(
            sum_by_text(
                text_indices, vocab_values.to_numpy(zero_copy_only=False)[words.codes]
            )
        )

    def compute_repeat_rate(keys: np.ndarray, keys_per_text: int) -> np.ndarray:
        keys = np.sort(keys)
        return divide_by_word_count(
            sum_by_text(keys[1:][keys[1:] == keys[:-1]] // keys_per_text)
        )

    word_keys = text_indices * vocab_size + words.codes
    features = {
        name: average_over_words(pc.match_substring_regex(words.vocabulary, pattern))
        for name, pattern in _WORD_PATTERNS.items()
    }
    features |= {
        "word_length": np.log1p(average_over_words(pc.utf8_length(words.vocabulary))),
        "length": np.log1p(words.counts),
        "brevity": 10 / (10 + words.counts),
        "capitals": np.log1p(
            divide_by_word_count(
                [
                    len(text) - len(text.translate(None, _UPPERCASE_BYTES))
                    for text in encoded
                ]
            )
        ),
        "lines": np.log1p(
            divide_by_word_count([text.count(b"\n") for text in encoded])
        ),
        "stutter": divide_by_word_count(
            sum_by_text(text_indices[1:][word_keys[1:] == word_keys[:-1]])
        ),
        "repeated_words": compute_repeat_rate(word_keys, vocab_size),
        "repeated_pairs": compute_repeat_rate(
            (word_keys[:-1] * vocab_size + words.codes[1:])[is_bigram], vocab_size**2
        ),
    }
    return np.stack([features[name] for name in FEATURE_NAMES], axis=1)
