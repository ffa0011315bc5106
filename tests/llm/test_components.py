"""Test connected components, computed by per-partition contraction, on graphs with known components."""

import random
from itertools import combinations, pairwise

import pytest

from tallyhouse.llm.components import find_connected_components
from tallyhouse.llm.frames import store
from tests.support import assert_same_rows, create_df, count_spark_jobs, settings

EDGES_SCHEMA = "src bigint, dst bigint"


@pytest.mark.parametrize("links_per_share", [10, 400, 1_000, 500_000])
def test_components_do_not_depend_on_partition_size(spark, links_per_share):
    rng = random.Random(0)
    nodes = rng.sample(range(2**62), 911)
    chain = nodes[:400]
    star = nodes[400:700]
    clique = nodes[700:720]
    singleton = nodes[720:721]
    pairs = list(zip(nodes[721::2], nodes[722::2]))
    edges = [
        *pairwise(chain),
        *((leaf, star[0]) for leaf in star[1:]),
        *combinations(clique, 2),
        (*singleton, *singleton),
    ]
    edges += pairs + [pair[::-1] for pair in pairs[:16]]
    assert len(edges) == 1_000
    rng.shuffle(edges)
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": 7}):
        result = find_connected_components(
            store(create_df(spark, EDGES_SCHEMA, edges)), links_per_share
        )
    expected_components = [chain, star, clique, singleton, *pairs]
    assert_same_rows(
        result.rows,
        [
            (node, min(component))
            for component in expected_components
            for node in component
        ],
    )
    assert result.size == len(nodes)


def test_long_chain_within_one_partition_runs_one_spark_job(spark):
    edges = store(
        spark.range(30_000).selectExpr("xxhash64(id) AS src", "xxhash64(id + 1) AS dst")
    )
    assert count_spark_jobs(spark, lambda: find_connected_components(edges)) == 1
    assert (
        find_connected_components(edges)
        .rows.groupBy("component")
        .count()
        .first()["count"]
        == 30_001
    )


def test_empty_graph_has_no_components(spark):
    assert_same_rows(
        find_connected_components(store(create_df(spark, EDGES_SCHEMA, []))).rows, []
    )
