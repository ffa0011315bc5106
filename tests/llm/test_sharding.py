"""Tests for randomly shuffling rows into shards of exact sizes."""

import math
from collections import Counter

import numpy as np
import pyarrow.parquet as pq
import pytest

from tallyhouse.llm.sharding import (
    assign_shards,
    sample_communication_matrix,
    write_shards,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    create_documents_df,
    runs_python,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df


def compute_round_robin_positions(
    num_rows: int, num_shards: int
) -> list[tuple[int, int]]:
    return [(i % num_shards, i // num_shards) for i in range(num_rows)]


def test_shard_positions_match_python_reference_shuffle(spark):
    input_df = spark.range(103).toDF("doc_id")
    num_blocks = 4
    seed = 5
    sort_key_exprs = (
        f"xxhash64({seed}, '{salt}', doc_id)" for salt in ("block", "segment")
    )
    keyed_rows = input_df.selectExpr(
        f"pmod(xxhash64({seed}, doc_id), {num_blocks})", *sort_key_exprs, "doc_id"
    ).collect()
    blocks = [
        sorted(row[1:] for row in keyed_rows if row[0] == block)
        for block in range(num_blocks)
    ]
    block_sizes = np.array(list(map(len, blocks)))
    matrix = sample_communication_matrix(
        block_sizes, np.array([26, 26, 26, 25]), np.random.default_rng(seed)
    )
    shuffled_rows = (
        (segment, *row[1:])
        for block, counts in zip(blocks, matrix)
        for row, segment in zip(block, np.repeat(range(num_blocks), counts))
    )
    expected = [
        (doc_id, *position)
        for (*_, doc_id), position in zip(
            sorted(shuffled_rows), sorted(compute_round_robin_positions(103, 5))
        )
    ]
    assert_same_rows(assign_shards(input_df, 5, seed=seed), expected)


def test_communication_matrix_follows_hypergeometric_distribution():
    rng, num_samples = np.random.default_rng(0), 4_000
    frequencies = Counter(
        sample_communication_matrix(np.array([3, 4, 3]), np.array([5, 2, 3]), rng)[1, 0]
        for _ in range(num_samples)
    )
    for count in range(5):
        expected = math.comb(5, count) * math.comb(5, 4 - count) / math.comb(10, 4)
        assert frequencies[count] / num_samples == pytest.approx(expected, abs=0.025)


def test_communication_matrix_has_exact_sums_for_a_trillion_rows():
    row_sums = np.array([10**12 - 7, 0, 7])
    column_sums = np.array([25 * 10**10] * 4)
    matrix = sample_communication_matrix(
        row_sums, column_sums, np.random.default_rng(0)
    )
    assert (
        (matrix.sum(axis=1) == row_sums).all()
        and (matrix.sum(axis=0) == column_sums).all()
        and (matrix >= 0).all()
    )


@pytest.mark.parametrize("rows", [0, 3, 1_003])
def test_slots_are_contiguous_and_shard_sizes_differ_by_at_most_one(spark, rows):
    sharded_df = assign_shards(spark.range(rows).toDF("doc_id"), 7)
    assert_same_rows(
        sharded_df.select("shard", "slot"), compute_round_robin_positions(rows, 7)
    )
    assert_same_rows(sharded_df.select("doc_id"), zip(range(rows)))
    assert not runs_python(sharded_df)


def test_order_is_random_and_depends_only_on_seed(spark):
    ids_df = spark.range(6_000).toDF("doc_id")
    sharded_pdf = assign_shards(ids_df, 6).toPandas().sort_values("doc_id")
    observed_counts = sharded_pdf.groupby([sharded_pdf.doc_id // 1_000, "shard"]).size()
    assert ((observed_counts - 1_000 / 6) ** 2 / (1_000 / 6)).sum() < 55
    assert abs(sharded_pdf.doc_id.corr(sharded_pdf.slot)) < 0.05
    assert_same_rows(
        assign_shards(ids_df.repartition(3), 6), sharded_pdf.itertuples(index=False)
    )
    reseeded_pdf = assign_shards(ids_df, 6, seed=1).toPandas().sort_values("doc_id")
    assert (
        reseeded_pdf.shard.values == sharded_pdf.shard.values
    ).mean() == pytest.approx(1 / 6, abs=0.03)


@pytest.mark.usefixtures("either_plan")
def test_null_ids_and_duplicate_rows_get_unique_positions(spark):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "a"),
        (None, None),
        (3, "same id"),
        *[(9, "copy")] * 30,
    ]
    input_df = create_df(spark, "doc_id bigint, text string", rows)
    sharded_df = assign_shards(input_df, 4)
    assert_same_rows(sharded_df.select("doc_id", "text"), rows)
    assert_same_rows(
        sharded_df.select("shard", "slot"), compute_round_robin_positions(len(rows), 4)
    )
    assert_same_rows(assign_shards(input_df.repartition(3), 4), sharded_df)


@pytest.mark.parametrize("copies", [1, 2])
def test_overwrites_only_shard_and_slot_columns(spark, copies):
    extra_columns = "ticket _ticket _place row lot rank block _result a.b"
    input_df = with_extra_columns(
        create_df(spark, "doc_id bigint", [(0,)] * copies),
        f"shard slot {extra_columns}",
    )
    assert_same_rows(
        assign_shards(input_df, 1),
        [(0, 0, slot, *extra_columns.split()) for slot in range(copies)],
    )


def test_files_contain_consecutive_slots(spark, tmp_path):
    write_shards(
        assign_shards(create_documents_df(spark, "abcdefghij"), 2),
        str(tmp_path / "shards"),
        rows_per_file=3,
    )
    files = sorted(tmp_path.rglob("*.parquet"))
    assert [pq.ParquetFile(file).read()["slot"].to_pylist() for file in files] == [
        [0, 1, 2],
        [3, 4],
    ] * 2


@pytest.mark.parametrize("stored_as", ["parquet", "json"])
def test_duplicate_rows_get_same_positions_from_files_and_memory(
    spark, tmp_path, stored_as
):
    input_df = spark.range(90, numPartitions=3).selectExpr(
        "nullif(id % 7, 0) AS doc_id", "string(id % 2) AS _metadata"
    )
    input_df.write.save(str(tmp_path / "rows"), stored_as)
    reloaded_df = spark.read.load(str(tmp_path / "rows"), stored_as, input_df.schema)
    assert_same_rows(assign_shards(reloaded_df, 4), assign_shards(input_df, 4))


def test_rows_exploded_after_read_get_unique_positions(spark, tmp_path):
    spark.range(20).toDF("doc_id").write.parquet(str(tmp_path / "rows"))
    exploded_df = spark.read.parquet(str(tmp_path / "rows")).selectExpr(
        "doc_id", "explode(array('a', 'a')) AS text"
    )
    sharded_df = assign_shards(exploded_df, 4)
    assert_same_rows(sharded_df.select("doc_id", "text"), exploded_df)
    assert_same_rows(
        sharded_df.select("shard", "slot"), [divmod(rank, 10) for rank in range(40)]
    )
