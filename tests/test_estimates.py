"""Validate approximate queries against exact results, and models against holdout data."""

import math
import re
import unicodedata
from collections import Counter, defaultdict
from datetime import date, datetime

import pandas as pd
from pyspark.sql import functions as F

from tallyhouse.operators.logistic import fit_probability
from tallyhouse.plans.documents import queries as documents
from tallyhouse.plans.documents.structure import find_boilerplate_lines
from tallyhouse.plans.expected import expected_sql
from tallyhouse.plans.permits import queries as permits
from tallyhouse.plans.permits.match_model import (
    FEATURES,
    candidate_works,
    predict_works,
)
from tallyhouse.plans.runs import queries as runs
from tallyhouse.plans.runs.failure_model import score_runs
from tallyhouse.plans.staff import queries as staff
from tallyhouse.sources import schemas
from tallyhouse.sources.inputs import read_input, read_inputs
from tests.brute_force import extract_bigrams
from tests.support import assert_same_rows, create_df, records, warehouse_database

SCORING_START = datetime(2024, 1, 24)


def normalize_name(name: str | None) -> str:
    return "".join(
        char
        for char in name or ""
        if char == "_" or re.match("L|Nd|Nl", unicodedata.category(char))
    )


def get_min_code_by_name(folder: str) -> dict[str, str]:
    works_with_code = [
        works
        for works in records(folder, "project_registry")
        if works["works_code"] is not None
    ]
    sorted_works = sorted(
        works_with_code, key=lambda works: works["works_code"], reverse=True
    )
    return {
        name: works["works_code"]
        for works in sorted_works
        if (name := normalize_name(works["works_name"]))
    }


def compute_roc_auc(scores: pd.Series, failed: pd.Series) -> float:
    failures = failed.sum()
    successes = (~failed).sum()
    return (scores.rank()[failed].sum() - failures * (failures + 1) / 2) / (
        failures * successes
    )


def test_runtime_quantiles_are_within_half_percent_rank_error(spark, warehouse):
    runtimes = defaultdict(list)
    for run in records(warehouse, "exec_log"):
        if run["sql_status"] == "成功" and None not in (
            run["function_name"],
            run["fun_time"],
        ):
            runtimes[run["function_name"]] += (
                [run["fun_time"]] if 0 <= run["fun_time"] < math.inf else []
            )
    actual = runs.approx_runtime_quantiles(spark, warehouse).collect()
    assert sorted(row.function_name for row in actual) == sorted(runtimes)
    for row in actual:
        sorted_runtimes = sorted(runtimes[row.function_name])
        assert (row.runs, row.max_seconds) == (
            len(sorted_runtimes),
            sorted_runtimes[-1],
        )
        for estimate, quantile in [(row.p50, 0.5), (row.p95, 0.95), (row.p99, 0.99)]:
            min_rank = math.floor((quantile - 0.005) * row.runs)
            max_rank = math.ceil((quantile + 0.005) * row.runs)
            assert (
                sorted_runtimes[max(min_rank, 1) - 1]
                <= estimate
                <= sorted_runtimes[max_rank - 1]
            )


def test_active_staff_estimates_are_within_three_percent(spark, warehouse):
    all_rows = records(warehouse, "staff_records")
    valid_rows = [
        row
        for row in all_rows
        if row["is_deleted"] == 0 and row["person_id"] is not None
    ]
    groups_by_person = defaultdict(lambda: {("total", None)})
    for grain, code_col in [("company", "corp_code"), ("project", "prj_code")]:
        for row in (
            row
            for row in valid_rows
            if row["record_kind"] == f"{grain}_member" and row[code_col] is not None
        ):
            groups_by_person[row["person_id"]].add((grain, row[code_col]))
    active = {
        (*group, period, row["person_id"])
        for row in valid_rows
        if row["record_kind"] in ("exam", "training") and row["recorded_at"]
        for period, first_day in [("week", 24), ("month", 1)]
        if date(2024, 1, first_day) <= row["recorded_at"].date() <= date(2024, 1, 30)
        for group in groups_by_person[row["person_id"]]
    }
    exact_counts = Counter(entry[:3] for entry in active)
    estimates = {
        row[:3]: row.active_persons
        for row in staff.approx_active_staff(spark, warehouse).collect()
    }
    assert estimates.keys() == exact_counts.keys()
    assert all(
        abs(estimates[group] - count) <= 0.03 * count
        for group, count in exact_counts.items()
    )


def test_boilerplate_lines_match_exact_frequencies(spark, warehouse):
    pages = (
        warehouse_database(warehouse)
        .sql(expected_sql("file_pages"))
        .filter("error IS NULL")
        .select("page_text")
    )
    texts = [text.replace(" ", "") for (text,) in pages.fetchall()]
    exact_counts = Counter(
        line for text in texts for line in set(re.findall("[^\r\n]+", text))
    )
    expected = [
        (line, count)
        for line, count in exact_counts.items()
        if count >= 0.015 * len(texts)
    ]
    assert_same_rows(documents.approx_boilerplate_lines(spark, warehouse), expected)


def test_detects_boilerplate_in_high_cardinality_input(spark):
    long_page = "\n".join(["footer", *map(str, range(30_000))])
    pages_df = create_df(
        spark, "page_text string", [(long_page,), ("footer",), ("",), ("other",)]
    )
    assert_same_rows(find_boilerplate_lines(pages_df, min_share=0.5), [("footer", 2)])


def test_fuzzy_matching_finds_every_similar_pair(spark, warehouse):
    codes = {
        name: code
        for name, code in get_min_code_by_name(warehouse).items()
        if len(name) > 10
    }
    permit_names = {
        name
        for row in records(warehouse, "permits")
        if len(name := normalize_name(row["sub_prj_name"])) > 10
    }
    bigrams = {name: extract_bigrams(name) for name in permit_names | codes.keys()}
    expected = [
        (left, right, code, similarity)
        for left in permit_names - codes.keys()
        for right, code in codes.items()
        if (
            similarity := len(bigrams[left] & bigrams[right])
            / len(bigrams[left] | bigrams[right])
        )
        >= 0.75
    ]
    assert expected
    assert_same_rows(permits.fuzzy_works_match(spark, warehouse), expected)


def test_failure_model_outperforms_historical_failure_rate(spark, sample_warehouse):
    log = pd.DataFrame(records(sample_warehouse, "exec_log")).dropna(
        subset=["function_name", "work_id", "begin_time"]
    )
    log = log[log.sql_status.isin(["成功", "失败"])].assign(
        failed=lambda df: df.sql_status == "失败"
    )
    history = log[log.begin_time < SCORING_START]
    failure_rates = (
        history.groupby(["function_name", "work_id"]).failed.mean().rename("share")
    )
    scored = (
        runs.step_failure_model(spark, sample_warehouse)
        .toPandas()
        .join(failure_rates, on=["function_name", "work_id"])
    )

    assert sorted(scored.id) == sorted(log[log.begin_time >= SCORING_START].id)
    assert scored.probability.between(0, 1).all()
    baseline_auc = compute_roc_auc(
        scored.share.fillna(history.failed.mean()), scored.failed
    )
    assert compute_roc_auc(scored.probability, scored.failed) > baseline_auc


def test_run_scoring_does_not_leak_current_or_future_outcomes(spark, awkward_warehouse):
    log_df = read_input(spark, awkward_warehouse, "exec_log")
    cutoff = "TIMESTAMP_NTZ '2024-01-30 03:00:00'"
    flipped_status = (
        "CASE sql_status WHEN '成功' THEN '失败' WHEN '失败' THEN '成功' END"
    )
    flipped_df = log_df.withColumn(
        "sql_status",
        F.expr(f"if(begin_time >= {cutoff}, {flipped_status}, sql_status)"),
    )
    started_ids_df = log_df.where(f"begin_time <= {cutoff}").select("id")
    scores_df, flipped_scores_df = (
        score_runs(df, SCORING_START.date()).join(started_ids_df, "id")
        for df in (log_df, flipped_df)
    )
    assert scores_df.join(flipped_scores_df, ["id", "failed"], "left_anti").count() > 0
    assert_same_rows(scores_df.drop("failed"), flipped_scores_df.drop("failed"))


def test_match_model_outperforms_name_matching(spark, sample_warehouse):
    codes = get_min_code_by_name(sample_warehouse)
    name_matches = defaultdict(list)
    for permit in records(sample_warehouse, "permits"):
        name_matches[permit["builders_license"]] += filter(
            None, [codes.get(normalize_name(permit["sub_prj_name"]))]
        )
    predictions = permits.registry_match_model(spark, sample_warehouse).collect()
    holdout = [row for row in predictions if row.true_code is not None]
    baseline_correct = sum(
        min(name_matches[row.builders_license], default=None) == row.true_code
        for row in holdout
    )
    assert len(holdout) >= 20
    assert sum(row.works_code == row.true_code for row in holdout) > baseline_correct


def test_candidates_include_works_with_highest_code_in_block(spark, either_plan):
    names = [
        f"{place} hall"
        for place in [
            "north",
            "south",
            "east",
            "west",
            "garden",
            "river",
            "market",
            "quay",
        ]
    ]
    registry_df = create_df(
        spark,
        schemas.PROJECT_REGISTRY,
        [("p", "Park", f"w{i}", name) for i, name in enumerate(names)],
    )
    permits_df = create_df(
        spark,
        schemas.PERMITS,
        [{"builders_license": "a", "prj_name": "Park", "sub_prj_name": "quai hall"}],
    )
    candidates = candidate_works(permits_df, registry_df).collect()
    assert max(candidates, key=lambda row: row.like_name).works_code == "w7"
    assert len(candidates) == len(names)


def test_matches_works_with_only_common_bigrams_in_large_project(spark, either_plan):
    names = [*(f"garden hall annex {i}" for i in range(60)), "garden hall"]
    works = [("p", "Park", f"w{i:02}", name) for i, name in enumerate(names)]
    registry_df = create_df(spark, schemas.PROJECT_REGISTRY, works)
    sources_df = create_df(spark, schemas.PERMIT_SOURCES, [])
    permit = {
        "builders_license": "a",
        "prj_name": "Park",
        "sub_prj_name": "gardan hall",
    }
    [prediction] = predict_works(
        create_df(spark, schemas.PERMITS, [permit]),
        sources_df,
        registry_df,
        date(2022, 1, 1),
    ).collect()
    assert prediction.works_code == "w60"


def test_predictions_match_exhaustive_candidate_scoring(spark, sample_warehouse):
    permits_df, registry_df = read_inputs(
        spark, sample_warehouse, "permits", "project_registry"
    )
    # With no manually labelled matches, all features have equal weight.
    predictions_df = predict_works(
        permits_df,
        create_df(spark, schemas.PERMIT_SOURCES, []),
        registry_df,
        permits.HOLDOUT_START_DATE,
    )
    candidates = candidate_works(permits_df, registry_df).toPandas()
    candidates["loss"] = -candidates[list(FEATURES)].sum(axis=1).round(8)
    expected = (
        candidates.sort_values(["loss", "works_code"])
        .groupby("builders_license")
        .works_code.first()
    )
    assert_same_rows(
        predictions_df.select("builders_license", "works_code").dropna(),
        expected.items(),
    )


def test_model_learns_from_small_feature_differences(spark):
    train_df = spark.range(100).selectExpr(
        "id % 2 / 100 AS feature", "id % 2 = 1 AS label"
    )
    probability = fit_probability(train_df, ["feature"], "label")
    assert train_df.where(
        F.abs(probability - F.col("label").cast("int")) > 0.1
    ).isEmpty()


def test_match_model_returns_all_licences_outside_training_set(spark, warehouse):
    predictions_df = permits.registry_match_model(spark, warehouse)
    expected = (
        warehouse_database(warehouse).sql(expected_sql("untrained_licences")).fetchall()
    )
    assert_same_rows(predictions_df.select("builders_license", "true_code"), expected)
    assert predictions_df.where(
        "(works_code IS NULL) != (score IS NULL) OR score NOT BETWEEN 0 AND 1"
    ).isEmpty()


def test_match_model_ignores_holdout_labels_and_input_codes(spark, sample_warehouse):
    permits_df, sources_df, registry_df = read_inputs(
        spark, sample_warehouse, "permits", "permit_sources", "project_registry"
    )
    predictions_df = predict_works(
        permits_df, sources_df, registry_df, permits.HOLDOUT_START_DATE
    )
    masked_predictions_df = predict_works(
        permits_df.withColumns(
            {name: F.lit("x") for name in permits_df.columns if "_code_" in name}
        ),
        sources_df.join(
            predictions_df.selectExpr("builders_license AS licence"),
            "licence",
            "left_anti",
        ),
        registry_df,
        permits.HOLDOUT_START_DATE,
    )
    assert_same_rows(
        masked_predictions_df.select("builders_license", "works_code"),
        predictions_df.select("builders_license", "works_code"),
    )
