"""Tests for the pairwise quality model. Both the clean and the corrupted texts are synthetic."""

import math
import random

import numpy as np
import pytest

from tallyhouse.llm.quality import (
    FEATURE_NAMES,
    fit_quality_model,
    fit_weights,
    measures,
    sample_preference_pairs,
    compute_quantile,
    with_quality_scores,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df

LABELS_SCHEMA = "doc_id bigint, quality int"


def generate_labelled_text(rng: random.Random) -> tuple[int, str]:
    words = [
        "".join(rng.choices("aeinrst", k=rng.randint(2, 8)))
        for _ in range(rng.randint(30, 200))
    ]
    if rng.random() < 0.7:
        return 1, " ".join(word + "." * (rng.random() < 0.1) for word in words)
    return 0, rng.choice(
        [" | ".join(words), "!! ".join(words).upper(), " ".join(sorted(words[:5] * 20))]
    )


def fit_reference_pairwise_model(
    feature_diffs: np.ndarray, regularization: float = 3e-4
) -> tuple[float, ...]:
    """Minimize the regularized mean logistic loss on winner-minus-loser features using Newton's method."""
    weights = np.zeros(feature_diffs.shape[1])
    penalty = regularization * len(feature_diffs) * np.eye(feature_diffs.shape[1])
    for _ in range(30):
        error_probs = 1 / (1 + np.exp(feature_diffs @ weights))
        hessian = (
            feature_diffs.T * (error_probs * (1 - error_probs)) @ feature_diffs
            + penalty
        )
        weights += np.linalg.solve(
            hessian, feature_diffs.T @ error_probs - penalty @ weights
        )
    return tuple(weights)


def test_features_match_hand_computed_values(spark):
    (values,) = (
        create_documents_df(spark, ["Go go\ngo now. 42 $$"])
        .select(measures("text"))
        .first()
    )
    counts = {
        "plain": 4,
        "without_letters": 2,
        "with_digits": 1,
        "with_symbol_runs": 1,
        "sentence_ends": 1,
    }
    counts |= {
        "short": 4,
        "very_long": 0,
        "stutter": 2,
        "repeated_words": 2,
        "repeated_pairs": 1,
    }
    log_inputs = {"word_length": 14 / 6, "length": 6, "capitals": 1 / 6, "lines": 1 / 6}
    expected = {name: count / 6 for name, count in counts.items()} | {
        "brevity": 10 / 16
    }
    assert dict(zip(FEATURE_NAMES, values)) == pytest.approx(
        expected | {name: math.log1p(x) for name, x in log_inputs.items()}
    )


def test_weights_are_recovered_from_noisy_preferences(spark):
    rng = random.Random(0)
    features = [[rng.gauss(0, 1), rng.gauss(0, 1)] for _ in range(200)]
    pairs = []
    for left, right in (rng.sample(range(200), 2) for _ in range(8_000)):
        margin = 2 * (features[left][0] - features[right][0]) - (
            features[left][1] - features[right][1]
        )
        pairs.append(
            (left, right)
            if rng.random() < 1 / (1 + math.exp(-margin))
            else (right, left)
        )
    features_df = create_df(
        spark, "doc_id bigint, measures array<double>", enumerate(features)
    )
    weights = fit_weights(
        features_df, create_df(spark, "winner bigint, loser bigint", pairs)
    )
    assert weights == pytest.approx((2, -1), abs=0.15)
    feature_diffs = np.array(
        [np.subtract(features[winner], features[loser]) for winner, loser in pairs]
    )
    assert weights == pytest.approx(
        fit_reference_pairwise_model(feature_diffs), abs=0.01
    )


def test_pairs_prefer_higher_quality_and_scale_with_document_count(spark):
    pairs = sample_preference_pairs(
        spark.range(3_000).selectExpr("id AS doc_id", "id % 3 AS quality")
    ).collect()
    assert all(pair.winner % 3 > pair.loser % 3 for pair in pairs)
    assert (
        len(pairs) <= 6_000
        and len({doc_id for pair in pairs for doc_id in pair}) > 2_980
    )


@pytest.mark.parametrize(
    ("share", "cut"), [(0, -500.0), (0.2, -249.5), (0.5, 2.0), (0.8, 6.0)]
)
def test_quantile_falls_between_values_without_splitting_ties(spark, share, cut):
    assert (
        compute_quantile(
            create_df(spark, "merit double", zip([-500.0, 1.0, 1.0, 3.0, 9.0])), share
        )
        == cut
    )


def test_classifies_unlabelled_documents(spark):
    rng = random.Random(0)
    labels, texts = zip(*(generate_labelled_text(rng) for _ in range(400)))
    documents_df = create_documents_df(spark, [*texts, *EDGE_CASE_TEXTS])
    unusable_labels = [
        (None, 1),
        (300, None),
        (9_999, 0),
        (301, 0),
        (301, 1),
        (0, labels[0]),
    ]
    model = fit_quality_model(
        documents_df,
        create_df(spark, LABELS_SCHEMA, [*enumerate(labels[:200]), *unusable_labels]),
    )
    actual = collect_sorted_by_id(
        with_quality_scores(documents_df, model, score_at_cut=0.3)
    )
    assert [row.accepted for row in actual[200:400]] == [
        label == 1 for label in labels[200:]
    ]
    assert all(
        0 <= row.score <= 1 and row.accepted == (row.score >= 0.3) for row in actual
    )
    assert actual[400].score == actual[401].score

    strict_model = fit_quality_model(
        documents_df,
        create_df(spark, LABELS_SCHEMA, enumerate(labels)),
        reject_share=0.6,
    )
    assert with_quality_scores(documents_df, strict_model).where(
        "NOT accepted"
    ).count() == pytest.approx(0.6 * len(actual), abs=2)


@pytest.mark.parametrize("labels", [[], [(1, 0)]])
def test_accepts_all_documents_when_no_preference_pairs_exist(spark, labels):
    rows = [(1, "a"), (1, "a"), (None, None)]
    documents_df = with_extra_columns(
        create_df(spark, "doc_id bigint, text string", rows), "quality measures score"
    )
    actual_df = with_quality_scores(
        documents_df,
        fit_quality_model(documents_df, create_df(spark, LABELS_SCHEMA, labels)),
    )
    assert_same_rows(
        actual_df, [(*row, "quality", "measures", 0.5, 0.0, True) for row in rows]
    )
