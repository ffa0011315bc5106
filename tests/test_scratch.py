"""Test materialization of intermediate results."""

import pytest

from tallyhouse.scratch import materialize_and_count


@pytest.mark.parametrize(
    ("kept", "size", "even"),
    [("id < 9", 9, 4), ("xxhash64(id) = 0", 0, 0), ("false", 0, 0)],
)
def test_counts_rows_during_materialization(spark, kept, size, even):
    df = spark.range(100).groupBy("id").count().where(kept).join(spark.range(50), "id")
    materialized_df, match_count = materialize_and_count(df, "nullif(id, 0) % 2 = 0")
    assert (
        materialized_df.count(),
        match_count,
        materialize_and_count(materialized_df)[1],
    ) == (size, even, size)
