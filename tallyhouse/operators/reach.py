"""Multi-source graph reachability, without materializing a row per (source, node) pair.

Sources are indexed, and each node tracks the sources that reach it in a bitset, several hundred per row. Bitsets advance
one edge per hop and are merged with OR, so cycles add nothing and high-degree nodes are aggregated before the shuffle
(Then et al., "The more the merrier: efficient multi-source graph traversal", 2014). Each pass stores only new bits.
"""

import math
from collections.abc import Callable
from functools import reduce
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.joins import many_to_many_join, pairs_per_task, skew_join
from tallyhouse.operators.ordered import row_number, scan
from tallyhouse.scratch import DataFrameAccumulator, materialize

# Materializing the state costs more than one hop, so each pass advances several hops.
_STEPS_PER_PASS = 4

# Each row holds one block of bitset words, indexed by ``shelf``. The sign bit is unused to prevent arithmetic overflow.
_WORDS = [f"word_{index}" for index in range(8)]
_WORD_BITS = 63
SOURCES_PER_ROW = len(_WORDS) * _WORD_BITS

_ANY_BIT_SET = f"({' | '.join(_WORDS)}) != 0"


def find_reachable_nodes(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Return every ``node`` reachable from a source other than itself.

    ``starts`` is the exact number of such sources, ``hops`` is the shortest distance from any of them, and ``nearest``
    is the smallest source at that distance. ``sources`` must have a single column of distinct nodes. Edges run from
    ``src`` to ``dst`` and may contain cycles and duplicates.
    """
    source_nodes = materialize(sources.toDF("node").withColumn("graph", F.lit(0)))
    source_index = scan(
        source_nodes, ["graph"], ["node"], {"number": row_number()}
    ).selectExpr("node", "number - 1 AS number")
    source_index = materialize(source_index)
    adjacency = edges.selectExpr("src AS via", "dst AS node").distinct()
    adjacency = materialize(skew_join(adjacency, source_index, ["node"], "left"))
    max_out_degree = (
        adjacency.groupBy("via").count().agg(F.max("count")).first()[0] or 0
    )
    max_pairs = math.ceil(source_index.count() / SOURCES_PER_ROW) * max_out_degree

    frontier = source_index.withColumn("shelf", F.expr(f"number div {SOURCES_PER_ROW}"))
    frontier = frontier.selectExpr("node", "shelf", *_per_word_exprs(_source_bit_sql))
    visited = DataFrameAccumulator()
    for first_hop in count(1, _STEPS_PER_PASS):
        last_hop = first_hop + _STEPS_PER_PASS - 1
        bitset_dfs = []
        for hops in range(first_hop, last_hop + 1):
            messages = many_to_many_join(
                frontier.withColumnRenamed("node", "via"), adjacency, ["via"], max_pairs
            )
            merge_exprs = _per_word_exprs(
                lambda word: f"bit_or({word} & ~{_source_bit_sql(word)})"
            )
            frontier = (
                messages.groupBy("node", "shelf")
                .agg(*map(F.expr, merge_exprs))
                .where(_ANY_BIT_SET)
            )
            if max_pairs > pairs_per_task(edges.sparkSession):
                frontier = materialize(frontier)
            bitset_dfs.append(frontier.withColumn("hops", F.lit(hops)))
        if first_hop > 1:
            bitset_dfs.append(
                visited.rows.selectExpr("node", "shelf", *_WORDS, "0 AS hops")
            )
        new_bits = visited.add(
            _newly_reached_bits(reduce(DataFrame.union, bitset_dfs), last_hop)
        )
        frontier = new_bits.select("node", "shelf", "newest.*").where(_ANY_BIT_SET)
        if frontier.isEmpty():
            break

    popcount = " + ".join(f"bit_count({word})" for word in _WORDS)
    aggregates = F.expr(f"sum({popcount}) AS starts"), F.expr("min(nearest) AS nearest")
    reachable_df = (
        visited.rows.groupBy("node")
        .agg(*aggregates)
        .select("node", "starts", "nearest.*")
    )
    return skew_join(
        reachable_df, source_index.toDF("nearest", "number"), ["number"]
    ).drop("number")


def _newly_reached_bits(bitsets: DataFrame, last_hop: int) -> DataFrame:
    """Return the newly set bits per node and block. Input rows with 0 ``hops`` hold the previously visited bits.

    ``newest`` holds the bits first set at ``last_hop``. ``nearest`` holds the closest source's distance and index.
    """

    def bit_or_if(word: str, condition: str) -> str:
        return f"bit_or(if({condition}, {word}, 0))"

    lowest_bit_offsets = (
        f"if({word} != 0, {index * _WORD_BITS} + bit_count(~{word} & ({word} - 1)), NULL)"
        for index, word in enumerate(_WORDS)
    )
    min_source_index = (
        f"shelf * {SOURCES_PER_ROW} + coalesce({', '.join(lowest_bit_offsets)})"
    )
    new_bit_exprs = _per_word_exprs(
        lambda word: f"bit_or({word}) & ~{bit_or_if(word, 'hops = 0')}"
    )
    frontier_exprs = _per_word_exprs(
        lambda word: f"bit_or({word}) & ~{bit_or_if(word, f'hops < {last_hop}')}"
    )
    nearest_expr = f"min(struct(hops, {min_source_index} AS number)) FILTER (WHERE hops > 0) AS nearest"
    aggregates = [
        *new_bit_exprs,
        f"struct({', '.join(frontier_exprs)}) AS newest",
        nearest_expr,
    ]
    return (
        bitsets.groupBy("node", "shelf")
        .agg(*map(F.expr, aggregates))
        .where(_ANY_BIT_SET)
    )


def _source_bit_sql(word: str) -> str:
    """Build SQL for the bit mask of source ``number``, or zero if it is outside this word of the row's ``shelf``."""
    is_in_word = (
        f"number div {_WORD_BITS} = shelf * {len(_WORDS)} + {_WORDS.index(word)}"
    )
    return f"if({is_in_word}, shiftleft(1L, int(number % {_WORD_BITS})), 0)"


def _per_word_exprs(build_expr: Callable[[str], str]) -> list[str]:
    return [f"{build_expr(word)} AS {word}" for word in _WORDS]
