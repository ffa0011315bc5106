"""Test general-purpose operators against native Spark windows and joins, and brute-force results."""

import random
import statistics
from collections import Counter, defaultdict
from fractions import Fraction

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tallyhouse.operators import ordered, series
from tallyhouse.operators.joins import (
    PAIRS_PER_TASK_SETTING,
    many_to_many_join,
    skew_join,
    update_from,
)
from tallyhouse.operators.ranking import latest_per_key, top_per_key, top_rows
from tallyhouse.operators.similarity import find_similar_texts
from tallyhouse.operators.spread import (
    COPIES_PER_TASK_SETTING,
    analyse_distinct_texts,
    widen,
)
from tallyhouse.plans.permits.backfill import manual_permits
from tallyhouse.sources import schemas
from tests.brute_force import extract_bigrams
from tests.support import assert_same_rows, get_executed_plan, create_df, settings

SERIES_SCHEMA = "id int, key string, at int, value int"
SHUFFLE_SETTINGS = {
    "spark.sql.shuffle.partitions": 8,
    "spark.sql.adaptive.coalescePartitions.enabled": False,
}


@pytest.fixture(scope="module")
def points() -> list[tuple]:
    rng = random.Random(3)
    keys = ["hot"] * 6 + [None] * 3 + ["a", "b"]
    return [
        (row_id, rng.choice(keys), rng.randrange(12), rng.randrange(4))
        for row_id in range(150)
    ] + [(150, "alone", 0, 0)]


def get_max_partition_fraction(df) -> float:
    partition_sizes = Counter(
        df.select(F.spark_partition_id(), "*").toArrow().column(0).to_pylist()
    )
    return max(partition_sizes.values()) / partition_sizes.total()


@pytest.mark.usefixtures("split_everything")
def test_split_scan_matches_native_window(spark, points):
    df = create_df(spark, SERIES_SCHEMA, points).selectExpr(
        "id", "key", "nullif(at, 5) AS at", "if(id > 140, id, NULL) AS rare"
    )
    window = Window.partitionBy("key").orderBy("at", "id")
    cases = {
        "place": (ordered.row_number(), F.row_number().over(window)),
        "total": (ordered.running_sum("rare"), F.sum("rare").over(window)),
        "least": (ordered.running_min("rare"), F.min("rare").over(window)),
        "most": (ordered.running_max("rare"), F.max("rare").over(window)),
        "key_total": (
            ordered.key_sum("rare"),
            F.sum("rare").over(Window.partitionBy("key")),
        ),
        "key_most": (
            ordered.key_max("rare"),
            F.max("rare").over(Window.partitionBy("key")),
        ),
        "before": (ordered.previous_row("rare"), F.lag(F.struct("rare")).over(window)),
    }
    first_pass = {name: measure for name, (measure, _) in cases.items()}
    actual = ordered.scan(
        df,
        ["key"],
        ["at", "id"],
        first_pass,
        {"recent": ordered.preceding_values("place", 7)},
    )
    expected = df.withColumns({name: column for name, (_, column) in cases.items()})
    assert "_slice" in get_executed_plan(actual)
    assert_same_rows(
        actual,
        expected.withColumn(
            "recent", F.collect_list("place").over(window.rowsBetween(-7, -1))
        ),
    )


def test_scan_distributes_hot_key_with_identical_timestamps(spark):
    df = spark.range(200_000).selectExpr(
        "id", "if(id < 150000, -1, id div 10) AS key", "0 AS at"
    )
    with settings(spark, SHUFFLE_SETTINGS):
        numbered_df = ordered.scan(
            df, ["key"], ["at", "id"], {"place": ordered.row_number()}
        )
        assert get_max_partition_fraction(numbered_df) < 0.4
        assert numbered_df.where("key = -1 AND place != id + 1").isEmpty()


@pytest.mark.usefixtures("either_plan")
def test_medians_are_exact_with_and_without_weights(spark, points):
    values_by_key = defaultdict(list)
    for _, key, ts, value in points:
        values_by_key[key].append(ts * value)
    expected = [
        (key, float(statistics.median(values))) for key, values in values_by_key.items()
    ]
    df = create_df(spark, SERIES_SCHEMA, points).withColumn(
        "value", F.expr("at * value")
    )
    unweighted_df = series.with_median(df, ["key"], "value", "median", tiebreak=["id"])
    weighted_df = series.with_median(
        df.groupBy("key", "value").count(), ["key"], "value", "median", weight="count"
    )
    assert_same_rows(unweighted_df.select("key", "median").distinct(), expected)
    assert_same_rows(weighted_df.select("key", "median").distinct(), expected)


def test_skew_join_with_aggregated_lookup_allows_aqe_skew_optimization(spark):
    df = spark.range(0, 300_000, 1, 8).selectExpr(
        "if(id % 3 = 0, NULL, id % 5000) AS key", "xxhash64(id) AS noise"
    )
    lookup_df = (
        spark.range(10_000).groupBy(F.expr("nullif(id % 5000, 0) AS key")).count()
    )
    large_job_settings = SHUFFLE_SETTINGS | {
        "spark.sql.autoBroadcastJoinThreshold": -1,
        "spark.sql.adaptive.forceOptimizeSkewedJoin": False,
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": 2,
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "100k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "100k",
    }
    with settings(spark, large_job_settings):
        totals_df = skew_join(df, lookup_df, ["key"], "left").agg(
            F.max("noise"), F.sum("count")
        )
        assert "skew=true" in get_executed_plan(totals_df)


@pytest.mark.parametrize(
    ("nulls_match", "expected"), [(False, [(1, "a")]), (True, [(1, "a"), (None, "b")])]
)
def test_skew_join_matches_null_keys_only_when_enabled(spark, nulls_match, expected):
    left = create_df(spark, "key int", [(1,), (None,)])
    right = create_df(spark, "key int, tag string", [(1, "a"), (None, "b")])
    assert_same_rows(skew_join(left, right, ["key"], nulls_match=nulls_match), expected)


def test_many_to_many_join_distributes_high_fanout_key(spark):
    left = spark.range(400).selectExpr("if(id < 300, 0, id) AS key", "id AS a")
    right = spark.range(350).selectExpr("if(id < 100, 0, id) AS key", "id AS b")
    with settings(spark, SHUFFLE_SETTINGS | {PAIRS_PER_TASK_SETTING: 1000}):
        joined_df = many_to_many_join(left, right, ["key"])
        assert get_max_partition_fraction(joined_df) < 0.35
        assert_same_rows(joined_df, left.join(right, "key"))
        assert_same_rows(
            many_to_many_join(right, left, ["key"]), right.join(left, "key")
        )


@pytest.mark.usefixtures("split_everything")
def test_split_left_join_preserves_unmatched_and_duplicate_rows(spark):
    left = create_df(
        spark, "key int", zip([1] * 9 + [2] * 2 + [3] * 5 + [None] * 5 + [4, 5])
    )
    right = create_df(
        spark,
        "key int, tag int",
        [(key, 0) for key in [1] * 2 + [2] * 7 + [None] * 6 + [4, 6]],
    )
    assert_same_rows(
        many_to_many_join(left, right, ["key"], how="left"),
        left.join(right, "key", "left"),
    )


def test_manual_permits_distributes_licence_key_skewed_on_both_sides(spark):
    sources = create_df(
        spark,
        schemas.PERMIT_SOURCES,
        [("manual_1", "hot")] * 300 + [("details", "hot")] * 100,
    )
    with settings(spark, SHUFFLE_SETTINGS | {PAIRS_PER_TASK_SETTING: 1000}):
        permits = manual_permits(sources)
        assert permits.count() == 30_000 and get_max_partition_fraction(permits) < 0.35


def test_duplicate_texts_are_distributed_and_get_identical_results(spark):
    df = spark.range(6000).selectExpr(
        "id", "if(id < 4000, 'common', string(id div 2)) AS script"
    )
    with settings(spark, SHUFFLE_SETTINGS | {COPIES_PER_TASK_SETTING: 100}):
        actual = analyse_distinct_texts(
            df,
            F.col("script"),
            "id",
            lambda texts: texts.select("text_key", F.length("text")),
        )
        assert get_max_partition_fraction(actual) < 0.3
        assert_same_rows(actual, df.withColumn("size", F.length("script")))


def test_widen_repartitions_only_inputs_below_default_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    partitioned_df = spark.range(0, 100, 1, parallelism)
    assert widen(partitioned_df) is partitioned_df
    assert widen(spark.range(0, 100, 1, 1)).rdd.getNumPartitions() == parallelism


def test_update_from_writes_nulls_and_preserves_unmatched_and_excluded_rows(spark):
    target = create_df(
        spark,
        "key int, value string",
        [(1, "a"), (1, "a"), (2, "b"), (3, "locked"), (4, "d"), (None, "e")],
    )
    source = create_df(
        spark, "key int, new string", [(1, "x"), (2, None), (3, "y"), (None, "z")]
    )
    updated = update_from(
        target,
        source,
        ["key"],
        {"value": F.col("new")},
        where=F.col("value") != "locked",
    )
    assert_same_rows(
        updated, [(1, "x"), (1, "x"), (2, None), (3, "locked"), (4, "d"), (None, "e")]
    )


def test_update_from_does_not_fan_out_on_duplicate_source_keys(spark):
    target = create_df(spark, "key int, value string", [(1, "a"), (1, "b"), (2, "c")])
    source_rows = [
        (1, "old", 1),
        (1, None, 2),
        (1, "undated", None),
        *[(2, "copy", 1)] * 3,
        (3, "x", 1),
        (3, "y", 1),
    ]
    source = create_df(spark, "key int, new string, version int", source_rows)
    assignments = {"value": F.col("new")}
    updated = update_from(target, source, ["key"], assignments, order=["version"])
    assert_same_rows(updated, [(1, None), (1, None), (2, "copy")])
    assert_same_rows(
        update_from(target.where("key = 2"), source, ["key"], assignments),
        [(2, "copy")],
    )
    with pytest.raises(Exception, match='different rows for the key {"key":1}'):
        update_from(target, source, ["key"], assignments).collect()


def test_ranking_operators(spark):
    df = create_df(
        spark,
        SERIES_SCHEMA,
        [(1, "a", None, 9), (2, "a", 1, 7), (3, "a", 1, None), (4, None, None, 7)],
    )
    assert_same_rows(
        latest_per_key(df, ["key"], ["at", "id"]),
        [(3, "a", 1, None), (4, None, None, 7)],
    )
    assert_same_rows(
        top_rows(df, ["value", "key"], 3).select("place", "id"),
        [(1, 3), (2, 4), (3, 2)],
    )
    top_df = top_per_key(df, ["key"], [F.desc("id")], 2)
    assert_same_rows(top_df.select("id", "place"), [(3, 1), (2, 2), (4, 1)])
    assert "Partial" in get_executed_plan(top_df)


@pytest.mark.usefixtures("either_plan")
@pytest.mark.parametrize("threshold", [Fraction(3, 4), Fraction(1, 3), Fraction(1)])
def test_find_similar_texts_matches_brute_force_jaccard(spark, threshold):
    rng = random.Random(5)
    left, right = (
        {"".join(rng.choices("aab楼𠀀", k=rng.randrange(14))) for _ in range(150)}
        for _ in range(2)
    )
    expected = [
        (left_text, right_text, len(intersection) / len(union))
        for left_text in left
        for right_text in right
        if (intersection := extract_bigrams(left_text) & extract_bigrams(right_text))
        and len(intersection)
        >= threshold
        * len(union := extract_bigrams(left_text) | extract_bigrams(right_text))
    ]
    actual = find_similar_texts(
        create_df(spark, "one string", zip(left)),
        create_df(spark, "other string", zip(right)),
        threshold,
    )
    assert_same_rows(actual, expected)


def test_skew_join_preserves_columns_that_collide_with_internal_names(spark):
    left = create_df(spark, "key int, _right_key string", [(1, "left")])
    right = create_df(spark, "key int, __RIGHT_key string", [(1, "right")])
    assert_same_rows(skew_join(left, right, ["key"]), [(1, "left", "right")])
