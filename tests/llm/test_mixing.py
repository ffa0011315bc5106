"""Tests for mixing sources according to target weights."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.frames import BROADCAST_ROWS_SETTING
from tallyhouse.llm.mixing import (
    compute_capped_targets,
    compute_source_mix,
    explode_copies,
)
from tallyhouse.llm.recipe import assign_source_weights
from tests.llm.corpora import EDGE_CASE_TEXTS, runs_python, with_extra_columns, words_of
from tests.support import assert_same_rows, create_df, settings

DOCUMENTS_SCHEMA = "doc_id bigint, source string, text string"
WEIGHTS_SCHEMA = "source string, weight double"


@pytest.mark.usefixtures("either_plan")
def test_weights_cycle_in_code_point_order_with_null_last(spark):
    sources_df = create_df(
        spark, "source string", zip(["b", None, "𠀀", "B", "b", "\uffff", ""])
    )
    assert_same_rows(
        assign_source_weights(sources_df),
        [("", 1), ("B", 2), ("b", 3), ("\uffff", 1), ("𠀀", 2), (None, 3)],
    )


def test_excess_budget_is_redistributed_until_no_source_exceeds_cap(spark):
    sizes = [
        ("tiny", 10),
        ("small", 100),
        ("big", 500),
        (None, 290),
        ("empty", 0),
        ("unweighed", 100),
    ]
    weights = [
        ("tiny", 6.0),
        ("small", 2.0),
        ("big", 0.5),
        ("big", 0.5),
        (None, 2.0),
        ("empty", 1.0),
        ("absent", 9.0),
    ]
    weights += [("unweighed", float("nan")), ("unweighed", None)]
    sources_df = create_df(spark, "source string, source_size bigint", sizes)
    targets = compute_capped_targets(
        sources_df, create_df(spark, WEIGHTS_SCHEMA, weights), budget=1, max_copies=3
    )
    expected = {
        "tiny": 30.0,
        "small": 300.0,
        "big": 670 / 3,
        None: 1_340 / 3,
        "empty": 0.0,
        "unweighed": 0.0,
    }
    assert_same_rows(targets.rows.select("source", "target"), expected.items())


def test_histogram_sampling_matches_full_sort_and_is_monotonic_in_budget(spark):
    rng = random.Random(0)
    rows = [
        (doc_id, rng.choice(["hot"] * 8 + ["b", None]), rng.randrange(1, 50))
        for doc_id in range(40_000)
    ]
    documents_df = create_df(spark, "doc_id bigint, source string, tokens bigint", rows)
    documents_df = documents_df.withColumn(
        "lot", F.shiftrightunsigned(F.xxhash64(F.lit(0), "doc_id"), 4)
    )
    weights_df = create_df(
        spark, WEIGHTS_SCHEMA, [("hot", 4.0), ("b", 1.0), (None, 1.0)]
    )
    small_mix, large_mix = (
        compute_source_mix(documents_df, weights_df, budget, size=F.col("tokens"))
        for budget in (0.5, 1.0)
    )
    assert not runs_python(large_mix)
    small_mix, large_mix = (
        mixed_df.toPandas().sort_values("lot") for mixed_df in (small_mix, large_mix)
    )
    assert (small_mix.copies.values <= large_mix.copies.values).all()
    for _, source_pdf in large_mix.groupby("source", dropna=False):
        full_passes, remainder = divmod(
            source_pdf.target.iloc[0], source_pdf.tokens.sum()
        )
        assert (
            source_pdf.copies
            == full_passes
            + (source_pdf.tokens.cumsum() - source_pdf.tokens / 2 <= remainder)
        ).all()


@pytest.mark.parametrize("broadcast_rows", [1_000, 0])
def test_handles_edge_case_rows(spark, broadcast_rows):
    rows = [(doc_id, "odd", text) for doc_id, text in enumerate(EDGE_CASE_TEXTS)]
    rows += [
        (None, None, "a b"),
        (None, None, "c"),
        (20, "copies", "x y"),
        (20, "copies", "x y"),
        (21, "blank", ""),
    ]
    extra_columns = "_source _plan lot threshold passes weight"
    documents_df = with_extra_columns(
        create_df(spark, DOCUMENTS_SCHEMA, rows), f"size copies {extra_columns}"
    )
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        mixed_df = compute_source_mix(documents_df, assign_source_weights(documents_df))
        actual = mixed_df.collect()
    assert_same_rows([row[:3] for row in actual], rows)
    assert all(row["size"] == len(words_of(row.text)) for row in actual)
    assert all(row[name] == name for row in actual for name in extra_columns.split())
    assert {
        (row.source, row.target, row.copies) for row in actual if row.source != "odd"
    } == {
        (None, 9.0, 3),
        ("copies", 12.0, 3),
        ("blank", 0.0, 0),
    }
    assert explode_copies(mixed_df).count() == sum(row.copies for row in actual)


def test_empty_input_returns_empty_mix(spark):
    assert (
        compute_source_mix(
            create_df(spark, DOCUMENTS_SCHEMA, []),
            create_df(spark, WEIGHTS_SCHEMA, [("a", 1.0)]),
        ).collect()
        == []
    )
