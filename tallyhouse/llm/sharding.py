"""Shuffle rows uniformly into exactly sized shards using a hypergeometric communication matrix.

The input is partitioned into blocks and the output into segments. The matrix holds the number of rows
each block sends to each segment, sampled from the distribution of those counts under a uniform permutation.
Each block permutes its rows and sends a contiguous range to each segment, which then permutes the rows it
receives. This yields a uniform permutation of all rows without a global sort (Gustedt, "Randomized
permutations in a coarse grained parallel environment", 2003).

Only a narrow row key (``ticket``) is permuted. A single join attaches the shard assignments to the full rows.
"""

import math

import numpy as np
from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import literal_table, unique_column_name, with_struct_fields
from tallyhouse.operators.ordered import row_number, scan
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

# The matrix is broadcast, so cap both dimensions to limit it to 8 MB.
MAX_MATRIX_SIDE = 1024


def assign_shards(
    df: DataFrame, num_shards: int, id_column: str = "doc_id", seed: int = 0
) -> DataFrame:
    """Add each row's ``shard`` and its ``slot`` within that shard, both numbered consecutively from 0.

    Shard sizes differ by at most one, with the larger shards first. If the input is empty or has fewer rows than
    shards, the trailing shards are empty. Every row gets a unique (shard, slot) pair, even with null ids, duplicate
    ids or fully duplicate rows. Existing ``shard`` and ``slot`` columns are overwritten; all other values, including
    texts of any length, pass through unchanged. Assignments depend on the data, the seed and the number of
    shuffle partitions, but not on row order or file layout.
    """
    if num_shards < 1:
        raise ValueError("there must be at least one shard")
    key_col = unique_column_name(df, "ticket")
    assignment_col = unique_column_name(df, "place")
    keyed_df, row_keys = _assign_row_keys(df, id_column, key_col)
    ranks, num_rows = assign_random_ranks(row_keys, seed)
    assignments = ranks.select(
        F.col("ticket").alias(key_col),
        _rank_to_shard_slot(num_rows, num_shards).alias(assignment_col),
    )
    return with_struct_fields(
        keyed_df.join(assignments, key_col), F.col(assignment_col)
    ).drop(key_col, assignment_col)


def write_shards(
    sharded_df: DataFrame, path: str, rows_per_file: int = 100_000
) -> None:
    """Write ``assign_shards`` output to a new path as Parquet, partitioned as ``shard=S/part=P`` and sorted by slot."""
    partitioned_df = sharded_df.withColumn(
        "part", F.expr(f"slot div {rows_per_file}")
    ).repartition("shard", "part")
    partitioned_df.sortWithinPartitions("shard", "part", "slot").write.partitionBy(
        "shard", "part"
    ).parquet(path)


def assign_random_ranks(row_keys: DataFrame, seed: int) -> tuple[DataFrame, int]:
    """Return each ``ticket`` with its zero-based ``rank`` in a uniform permutation, and the total row count.

    All randomness derives from the seed and the rows' distinct ``lot`` values, so task retries are deterministic.
    """
    spark = row_keys.sparkSession
    num_partitions = min(get_shuffle_partitions(spark), MAX_MATRIX_SIDE)
    blocks_df = row_keys.withColumn(
        "block",
        F.pmod(F.xxhash64(F.lit(seed), "lot"), F.lit(num_partitions)).cast("int"),
    )
    counts_by_block = dict(blocks_df.groupBy("block").count().collect())
    block_sizes = np.array(
        [counts_by_block.get(block, 0) for block in range(num_partitions)]
    )
    num_rows = int(block_sizes.sum())
    segment_size = max(1, math.ceil(num_rows / num_partitions))
    segment_sizes = np.diff(
        np.minimum(np.arange(num_partitions + 1) * segment_size, num_rows)
    )
    matrix = sample_communication_matrix(
        block_sizes, segment_sizes, np.random.default_rng(seed)
    )
    ranges_df = literal_table(
        spark,
        "block int, run_ends array<bigint>",
        enumerate(matrix.cumsum(axis=1).tolist()),
    )

    def permute_within(df: DataFrame, group_col: str) -> DataFrame:
        window = Window.partitionBy(group_col).orderBy(
            F.xxhash64(F.lit(seed), F.lit(group_col), "lot"), "ticket"
        )
        return df.repartitionById(num_partitions, group_col).withColumn(
            "position", F.row_number().over(window) - 1
        )

    routed_df = (
        permute_within(blocks_df, "block")
        .join(F.broadcast(ranges_df), "block")
        .withColumn("segment", F.lit(0))
    )
    for bit in reversed(range(num_partitions.bit_length())):
        candidate = f"segment + {1 << bit}"
        routed_df = routed_df.withColumn(
            "segment",
            F.expr(
                f"if(get(run_ends, {candidate} - 1) <= position, {candidate}, segment)"
            ),
        )
    shuffled_df = permute_within(
        routed_df.select("ticket", "lot", "segment"), "segment"
    )
    return (
        shuffled_df.selectExpr(
            "ticket", f"segment * {segment_size}L + position AS rank"
        ),
        num_rows,
    )


def sample_communication_matrix(
    row_sums: np.ndarray, column_sums: np.ndarray, rng: np.random.Generator
) -> np.ndarray:
    """Sample a matrix of block-to-segment counts under a uniform permutation, given its row and column sums."""
    matrix = np.zeros((len(row_sums), len(column_sums)), np.int64)
    remaining_capacity = column_sums.astype(np.int64)
    for block, block_size in enumerate(row_sums):
        matrix[block] = _sample_without_replacement(remaining_capacity, block_size, rng)
        remaining_capacity -= matrix[block]
    return matrix


def _sample_without_replacement(
    counts: np.ndarray, sample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Draw a multivariate hypergeometric sample. Unlike NumPy's sampler, this supports over a billion items.

    One Bernoulli trial per item selects a uniform subset of roughly the target size. Further rounds remove any
    surplus or fill any shortfall in the same way. All items are treated symmetrically, so the final subset is uniform.
    """
    sampled = np.zeros_like(counts)
    while shortfall := sample_size - sampled.sum():
        pool = counts - sampled if shortfall > 0 else sampled
        sampled = sampled + np.sign(shortfall) * rng.binomial(
            pool, abs(shortfall) / pool.sum()
        )
    return sampled


def _assign_row_keys(
    df: DataFrame, id_column: str, key_col: str
) -> tuple[DataFrame, DataFrame]:
    """Return ``df`` with a unique key column, and a table of those keys (``ticket``) and shuffle keys (``lot``)."""
    ids = df.select(F.col(id_column).alias("ticket"))
    if _is_unique_key(df, F.col(id_column)):
        return df.withColumn(key_col, F.col(id_column)), ids.withColumn(
            "lot", F.col("ticket")
        )
    # Surrogate ids vary between runs, so derive the shuffle key from the row's content hash and its row
    # number among duplicates, which are interchangeable.
    keyed_df = _with_stable_row_ids(df)
    content_hashes = materialize(
        keyed_df.selectExpr("ticket", "xxhash64(string(row)) AS content")
    )
    numbered_hashes = scan(
        content_hashes, ["content"], ["ticket"], {"copy": row_number()}
    )
    row_keys = numbered_hashes.selectExpr("ticket", "xxhash64(content, copy) AS lot")
    return keyed_df.select("row.*", F.col("ticket").alias(key_col)), row_keys


def _with_stable_row_ids(df: DataFrame) -> DataFrame:
    """Return each record as a ``row`` struct with a surrogate id (``ticket``) that is stable across reads.

    Rows read directly from Parquet derive the id from their file position. Any other input must be materialized.
    """
    row_struct = F.struct("*").alias("row")
    position_id = _file_position_id(df)
    if position_id is not None and _is_unique_key(df, position_id):
        return df.select(row_struct, position_id.alias("ticket"))
    return materialize(
        df.select(row_struct, F.monotonically_increasing_id().alias("ticket"))
    )


def _file_position_id(df: DataFrame) -> Column | None:
    """Derive an id from each row's Parquet file path and row index, or return None if that metadata is unavailable."""
    try:
        metadata = df.metadataColumn("_metadata")
        field_names = df.select(metadata).schema[0].dataType.names
    except AnalysisException:
        return None
    return (
        F.xxhash64(metadata["file_path"]).bitwiseXOR(metadata["row_index"])
        if "row_index" in field_names
        else None
    )


def _is_unique_key(df: DataFrame, key: Column) -> bool:
    return (
        df.groupBy(key.alias("value"))
        .count()
        .where("count > 1 OR value IS NULL")
        .isEmpty()
    )


def _rank_to_shard_slot(num_rows: int, num_shards: int) -> Column:
    """Map ``rank`` to a (shard, slot) struct, filling the shards sequentially in rank order."""
    base_size, num_large_shards = divmod(num_rows, num_shards)
    rows_in_large_shards = num_large_shards * (base_size + 1)

    def build_assignment(first_shard: int, first_rank: int, shard_size: int) -> Column:
        offset = f"(rank - {first_rank}L)"
        shard = f"int({first_shard} + {offset} div {shard_size}L)"
        slot = f"{offset} % {shard_size}L"
        return F.expr(f"named_struct('shard', {shard}, 'slot', {slot})")

    small_shard_expr = build_assignment(
        num_large_shards, rows_in_large_shards, max(base_size, 1)
    )
    return F.when(
        F.col("rank") < rows_in_large_shards, build_assignment(0, 0, base_size + 1)
    ).otherwise(small_shard_expr)
