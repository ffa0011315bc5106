"""A record linkage model, trained on manual matches, that links unreviewed permits to registry works.

A works record is a candidate if it matches the permit on any key in ``BLOCKING_KEYS``. A logistic regression scores
each pair on attribute similarity and on how many other works each attribute also matches. The score is monotonic in
agreement, so the exact best candidate can be found without scoring most of them, even in projects with many works.
Licences and the permits' own code columns are never used as features.
"""

import logging
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.text import bigrams, digit_match_key, name_match_key
from tallyhouse.operators.best_match import BlockingFeature, MatchSpace, JaccardFeature
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.logistic import LogOddsModel, fit_log_odds, sigmoid
from tallyhouse.scratch import materialize

logger = logging.getLogger(__name__)

HAND_MATCHED_LIST = "override"

# ``building`` is the number in a works name, which is usually robust to typos and rewording.
BLOCKING_KEYS = [
    ["name"],
    ["name", "address"],
    ["name", "number"],
    ["number", "building"],
    ["address", "building"],
    ["project", "building"],
    ["number", "address"],
    ["number"],
    ["address"],
    ["project"],
]

FEATURES = {
    **{f"by_{'_'.join(fields)}": BlockingFeature(fields) for fields in BLOCKING_KEYS},
    **{
        f"like_{field}": JaccardFeature(field, bigrams, doubt=8)
        for field in ["name", "project", "address"]
    },
    **{f"same_{field}": JaccardFeature(field) for field in ["number", "building"]},
}

# Keep all weights positive so that features the training data did not need can still break ties.
_MIN_WEIGHT = 0.25

# Weight all features equally when the training data lacks either positive or negative examples.
_FALLBACK_MODEL = LogOddsModel(-len(FEATURES) / 2, dict.fromkeys(FEATURES, 1.0))

_LICENCE_KEY = ["builders_license"]


def predict_works(
    permits: DataFrame,
    sources: DataFrame,
    registry: DataFrame,
    train_before: date,
    negatives_per_block: int = 64,
) -> DataFrame:
    """Predict the most likely works for each licence outside the training set, with its ``score`` and known code.

    The model trains on all manually matched licences first issued before ``train_before``. For each one, negative
    examples are downsampled to about ``negatives_per_block`` per blocking key. Sampling only affects training:
    a prediction is the best candidate across all of the licence's permits, with ties broken by the smallest code.
    """
    permit_attrs = materialize(_permit_match_attributes(permits))
    first_issued = permit_attrs.groupBy(*_LICENCE_KEY).agg(
        F.expr("min(date_of_issue) AS issued")
    )
    is_training = F.col("true_code").isNotNull() & (
        F.col("issued") < train_before
    ).eqNullSafe(True)
    licences = first_issued.join(
        _build_labels(sources, registry), _LICENCE_KEY, "left"
    ).withColumn("is_example", is_training)
    permit_attrs = materialize(skew_join(permit_attrs, licences, _LICENCE_KEY))

    match_space = MatchSpace(permit_attrs, _works_match_attributes(registry), FEATURES)
    examples = match_space.examples(
        permit_attrs.where("is_example").selectExpr("clues", "true_code AS label"),
        negatives_per_block,
    )
    fitted_model = fit_log_odds(
        examples, list(FEATURES), "hit", times=F.col("weight"), least_weight=_MIN_WEIGHT
    )
    model = fitted_model or _FALLBACK_MODEL
    matches = match_space.search(model.weights)
    logger.info(
        "Found the best works in %d comparisons under %s", matches.comparisons, model
    )
    best_match = F.expr(
        "min_by(answer, struct(-merit, answer)) FILTER (WHERE answer IS NOT NULL) AS works_code"
    )
    return (
        skew_join(permit_attrs.where("NOT is_example"), matches.best, ["clues"], "left")
        .groupBy(*_LICENCE_KEY, "true_code")
        .agg(best_match, F.expr("max(merit) AS merit"))
        .select(
            *_LICENCE_KEY,
            "works_code",
            sigmoid(model.intercept + F.col("merit")).alias("score"),
            "true_code",
        )
    )


def _build_labels(sources: DataFrame, registry: DataFrame) -> DataFrame:
    """Return licences manually matched to exactly one works code, where that code exists in the registry."""
    manual_matches = (
        sources.where(F.col("source_name") == HAND_MATCHED_LIST)
        .groupBy(F.col("licence").alias("builders_license"))
        .agg(
            F.expr(
                "if(min(works_code) = max(works_code), min(works_code), NULL) AS true_code"
            )
        )
    )
    return skew_join(
        manual_matches,
        registry.selectExpr("works_code AS true_code").distinct(),
        ["true_code"],
        "left_semi",
    )


def candidate_works(permits: DataFrame, registry: DataFrame) -> DataFrame:
    """Return the feature values of every candidate for the given permits, to help explain predictions."""
    permit_attrs = _permit_match_attributes(permits).drop("date_of_issue").distinct()
    pairs = MatchSpace(
        permit_attrs, _works_match_attributes(registry), FEATURES
    ).all_pairs()
    return skew_join(permit_attrs, pairs, ["clues"]).select(
        *_LICENCE_KEY, F.col("answer").alias("works_code"), *FEATURES
    )


def _permit_match_attributes(permits: DataFrame) -> DataFrame:
    attributes = _match_attributes(
        "sub_prj_name", "prj_name", "construction_address", "prj_land_planning_permit"
    )
    return permits.dropna(subset=_LICENCE_KEY).select(
        *_LICENCE_KEY, "date_of_issue", attributes
    )


def _works_match_attributes(registry: DataFrame) -> DataFrame:
    attributes = _match_attributes(
        "works_name", "project_name", "address", "planning_permit"
    )
    return registry.select(F.col("works_code").alias("answer"), attributes)


def _match_attributes(
    works_name: str, project_name: str, address: str, planning_permit: str
) -> Column:
    normalized_name = F.translate(works_name, "０１２３４５６７８９_", "0123456789")
    return F.struct(
        name_match_key(normalized_name).alias("name"),
        name_match_key(project_name).alias("project"),
        name_match_key(address).alias("address"),
        digit_match_key(planning_permit).alias("number"),
        digit_match_key(normalized_name).alias("building"),
    ).alias("clues")
