"""Tests for URL rules and gradient-boosted trees. All URLs are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.boosting import BoostingSettings, fit_trees, probability
from tallyhouse.llm.recipe import URL_RULES
from tallyhouse.llm.tables import read_table
from tallyhouse.llm.urls import (
    Rule,
    entropy,
    fit_url_model,
    classify_urls,
    apply_url_rules,
)
from tests.llm.corpora import runs_python, with_extra_columns
from tests.support import assert_same_rows, get_data_dir, create_df

LABELLED_SCHEMA = "url string, blocked boolean"

URL_RULE_CASES = [
    (
        "https://WWW.Example.ORG/es/1?x#y",
        "www.example.org",
        "/es/1",
        "example.org/es/",
        "block",
    ),
    ("http://example.org/en/19", "example.org", "/en/19", "example.org/en/1", "block"),
    ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
    ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
    ("x://com/de/\n?u=http://org/", "com", "/de/\n", "com/de/", "block"),
    ("http://example.org?/es/", "example.org", "", None, None),
    ("http://É.telecom:80/fr/", "É.telecom:80", "/fr/", None, None),
    ("example.org/es/", "", "", None, None),
    ("", "", "", None, None),
    (None, "", "", None, None),
]


def generate_labelled_url(rng: random.Random) -> tuple[str, bool]:
    name = "".join(rng.choices("abcdefgh", k=rng.randint(4, 12)))
    kind = rng.randrange(6)
    if kind == 0:
        return f"http://{name}{rng.randrange(10**6, 10**7)}.example/news", True
    if kind == 1:
        return f"http://{name}.example/go?a=b&c=d&e=f&g=h", True
    path = rng.choice(
        [
            "",
            "news",
            "docs/guide.html",
            "list?page=two",
            f"story/{rng.randrange(10**7)}",
        ]
    )
    return f"http://{name}.{'invalid' if kind == 2 else 'example'}/{path}", kind == 2


def test_longest_matching_rule_takes_precedence(spark):
    assert_same_rows(
        apply_url_rules(
            create_df(spark, "url string", [row[:1] for row in URL_RULE_CASES]),
            URL_RULES,
        ),
        URL_RULE_CASES,
    )


def test_entropy(spark):
    expected = [("", 0.0), ("aaaa", 0.0), ("ab𠀀.", 2.0), ("aabc", 1.5)]
    assert_same_rows(
        create_df(spark, "text string", expected).select(
            "text", entropy(F.col("text"))
        ),
        expected,
    )


def test_stump_uses_best_split_and_newton_step(spark):
    df = create_df(
        spark,
        "noise int, clue int, label boolean",
        [(n % 3, 10 * (n // 10), n >= 20) for n in range(40)],
    )
    prior, stump = fit_trees(
        df,
        ["noise", "clue"],
        "label",
        BoostingSettings(trees=1, depth=1, learning_rate=1, l2=1),
    )
    assert (prior.value, stump.feature, stump.bound) == (0, "clue", 15)
    assert [leaf.value for leaf in stump.children] == pytest.approx([-10 / 6, 10 / 6])


def test_boosted_stumps_fit_non_monotonic_target(spark):
    df = spark.range(900).selectExpr("int(id % 3) AS x", "id % 3 = 1 AS label")
    predicted_prob = probability(
        fit_trees(
            df, ["x"], "label", BoostingSettings(trees=6, depth=1, learning_rate=1)
        ),
        F.struct("x"),
    )
    assert df.where(F.abs(predicted_prob - F.col("label").cast("int")) > 0.2).isEmpty()


def predict_with_reference_boosting(
    features: np.ndarray, labels: np.ndarray, config: BoostingSettings
) -> np.ndarray:
    """Fit boosted trees with an exact greedy split search and return each example's predicted probability."""

    def compute_tree_updates(node_mask: np.ndarray, depth: int) -> np.ndarray:
        def leaf_score(mask: np.ndarray) -> float:
            return residuals[mask].sum() ** 2 / (hessians[mask].sum() + config.l2) / 2

        splits = (
            node_mask & (column <= threshold)
            for column in features.T
            for threshold in np.unique(column[node_mask])
        )
        left_mask = max(
            splits, key=lambda split: leaf_score(split) + leaf_score(node_mask & ~split)
        )
        if (
            depth
            and leaf_score(left_mask)
            + leaf_score(node_mask & ~left_mask)
            - leaf_score(node_mask)
            > config.min_gain
        ):
            return compute_tree_updates(left_mask, depth - 1) + compute_tree_updates(
                node_mask & ~left_mask, depth - 1
            )
        return (
            node_mask
            * config.learning_rate
            * residuals[node_mask].sum()
            / (hessians[node_mask].sum() + config.l2)
        )

    log_odds = np.full(len(labels), np.log((labels.sum() + 1) / ((~labels).sum() + 1)))
    for _ in range(config.trees):
        probs = 1 / (1 + np.exp(-log_odds))
        residuals, hessians = labels - probs, probs * (1 - probs)
        log_odds += compute_tree_updates(np.ones(len(labels), bool), config.depth)
    return 1 / (1 + np.exp(-log_odds))


def test_probabilities_match_reference_boosting(spark):
    rng = np.random.default_rng(0)
    config = BoostingSettings(trees=3, depth=2)
    features = rng.choice([-900, -3, 0, 7, 255, 256, 300, 2_000, 10**9], size=(300, 2))
    labels = ((features[:, 0] > 300) | (features[:, 1] < -3)) ^ (rng.random(300) < 0.1)
    df = create_df(
        spark, "a int, b int, label boolean", zip(*features.T.tolist(), labels.tolist())
    )
    predicted_prob = probability(
        fit_trees(df, ["a", "b"], "label", config), F.struct("a", "b")
    )
    expected = predict_with_reference_boosting(features, labels, config).tolist()
    assert_same_rows(
        df.select("a", "b", predicted_prob), zip(*features.T.tolist(), expected)
    )


def test_model_distinguishes_long_from_very_long_urls(spark):
    # Repeat a single letter so the URLs differ only in length.
    labelled_df = create_df(
        spark,
        LABELLED_SCHEMA,
        [("x" * (size + n), size > 300) for size in (300, 2_000) for n in range(20)],
    )
    classified_df = classify_urls(
        labelled_df, [], fit_url_model(labelled_df, BoostingSettings(trees=1, depth=1))
    )
    assert classified_df.where("blocked != (verdict = 'block')").isEmpty()


def test_unseen_urls_are_classified_by_lexical_features_unless_a_rule_matches(spark):
    rng = random.Random(0)
    train_rows = [
        *(generate_labelled_url(rng) for _ in range(600)),
        (None, False),
        ("http://unlabelled.example/", None),
    ]
    model = fit_url_model(
        create_df(spark, LABELLED_SCHEMA, train_rows), BoostingSettings(trees=4)
    )
    test_rows = [
        *(generate_labelled_url(rng) for _ in range(200)),
        ("http://trusted.invalid/", False),
    ]
    classified_df = classify_urls(
        create_df(spark, LABELLED_SCHEMA, test_rows),
        [Rule("allow", "trusted.invalid")],
        model,
    )
    assert_same_rows(
        classified_df.select("url", F.col("verdict") == "block"), test_rows
    )
    assert not runs_python(classified_df)


def test_model_generalizes_to_held_out_pages(spark):
    matched_df = apply_url_rules(
        read_table(spark, get_data_dir("sf0.1"), "pages"), URL_RULES
    ).where("rule IS NOT NULL")
    labelled_df = matched_df.selectExpr(
        "url", "verdict = 'block' AS blocked", "crc32(binary(url)) % 4 = 0 AS held_out"
    )
    classified_df = classify_urls(
        labelled_df.where("held_out"),
        [],
        fit_url_model(labelled_df.where("NOT held_out")),
    )
    (accuracy,) = classified_df.selectExpr(
        "avg(int((verdict = 'block') = blocked))"
    ).first()
    assert accuracy > 0.95


def test_model_trained_on_empty_input_blocks_nothing(spark):
    urls = [None, None, "", "http://a.example/" + "x/" * 100_000]
    df = with_extra_columns(
        create_df(spark, "url string", zip(urls)),
        "host verdict _features _domain_key suffix",
    )
    classified_df = classify_urls(
        df, [], fit_url_model(create_df(spark, LABELLED_SCHEMA, []))
    )
    expected = [
        (url, "allow", "_features", "_domain_key", "suffix", None, 0.5) for url in urls
    ]
    assert_same_rows(classified_df.drop("host", "path"), expected)
