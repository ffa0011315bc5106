"""Predict run failures from features available at each run's start time.

Some steps are flaky and failures occur in bursts, so the model combines a step's historical failure
rate with the outcome of its previous run.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.times import to_calendar_date
from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.logistic import fit_probability, sigmoid
from tallyhouse.operators.ordered import previous_row, running_sum, scan
from tallyhouse.plans.runs.log import (
    STEP_KEY,
    filter_finished_runs,
    filter_identifiable_runs,
)
from tallyhouse.scratch import materialize

# Pseudocounts that give new steps a prior failure rate and smooth the rate for steps with few runs.
PRIOR_FAILURES = 0.2
PRIOR_SUCCESSES = 3.8

FEATURES = {
    "log_odds_so_far": f"ln((earlier_failures + {PRIOR_FAILURES}D) / (earlier_successes + {PRIOR_SUCCESSES}D))",
    "is_first_run": "last IS NULL",
    "last_failed": "coalesce(last.failures > 0, false)",
    "is_quick_retry": "coalesce(last.failures > 0 AND begin_time - last.begin_time < INTERVAL 1 HOUR, false)",
}


def score_runs(log: DataFrame, scoring_start_date: date) -> DataFrame:
    """Train on runs before ``scoring_start_date`` and predict the failure probability of the remaining runs."""
    runs = filter_finished_runs(filter_identifiable_runs(log)).select(
        "id", *STEP_KEY, "begin_time", "failed"
    )
    features = materialize(_build_start_features(runs))
    in_scoring_window = to_calendar_date("begin_time") >= scoring_start_date

    training_df = skew_join(
        runs.where(~in_scoring_window),
        features.where(~in_scoring_window),
        [*STEP_KEY, "begin_time"],
    )
    probability = fit_probability(training_df, list(FEATURES), "failed")
    if probability is None:
        probability = sigmoid(F.col("log_odds_so_far"))
    scoring_df = skew_join(
        runs.where(in_scoring_window),
        features.where(in_scoring_window),
        [*STEP_KEY, "begin_time"],
    )
    return scoring_df.select(
        "id", *STEP_KEY, "failed", probability.alias("probability")
    )


def _build_start_features(runs: DataFrame) -> DataFrame:
    """Build one feature row per step and start time.

    Runs with the same start time share a row, which prevents label leakage from duplicate log entries.
    """
    outcome_counts = runs.groupBy(*STEP_KEY, "begin_time").agg(
        F.expr("count_if(failed) AS failures"),
        F.expr("count_if(NOT failed) AS successes"),
    )
    history = scan(
        materialize(outcome_counts),
        STEP_KEY,
        ["begin_time"],
        {
            "all_failures": running_sum("failures"),
            "all_successes": running_sum("successes"),
            "last": previous_row("failures", "begin_time"),
        },
    )
    return history.selectExpr(
        "*",
        "all_failures - failures AS earlier_failures",
        "all_successes - successes AS earlier_successes",
    ).selectExpr(
        *STEP_KEY,
        "begin_time",
        *(f"{expr} AS {name}" for name, expr in FEATURES.items()),
    )
