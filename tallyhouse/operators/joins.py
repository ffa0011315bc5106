"""Equi-joins that handle skewed join keys."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

# In a many-to-many join, a key that produces more rows than this is salted across tasks.
PAIRS_PER_TASK_SETTING = "spark.tallyhouse.pairsPerTask"
DEFAULT_PAIRS_PER_TASK = 1_000_000

# Salt buckets are hash-partitioned, so several per task are needed to keep every task busy.
_SHARES_PER_TASK = 4


def skew_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    how: str = "inner",
    nulls_match: bool = False,
) -> DataFrame:
    """Join on identically named columns in a way that lets Spark split skewed partitions.

    Adaptive query execution (AQE) broadcasts a side that turns out to be small. Otherwise it splits
    skewed partitions, but only if both sides come directly from a shuffle, which is not the case for
    a lookup table just grouped by the join key. Comparing with ``<=>`` forces a new shuffle on each
    side, so the skew optimization also applies to those lookups.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. Column order is preserved.
    """
    prefix = "_right_"
    while any(name.lower().startswith(prefix) for name in left.columns + right.columns):
        prefix = f"_{prefix}"
    right_keys = {key: prefix + key for key in on}
    if not nulls_match:
        keys_not_null = " AND ".join(f"`{key}` IS NOT NULL" for key in on)
        right = right.where(keys_not_null)
    join_condition = " AND ".join(
        f"`{key}` <=> `{right_key}`" for key, right_key in right_keys.items()
    )
    return left.join(
        right.withColumnsRenamed(right_keys), F.expr(join_condition), how
    ).drop(*right_keys.values())


def pairs_per_task(spark: SparkSession) -> int:
    """Return the maximum number of rows that one many-to-many join key may produce in a single task."""
    return int(spark.conf.get(PAIRS_PER_TASK_SETTING, str(DEFAULT_PAIRS_PER_TASK)))


def _count_pairs_per_key(
    left: DataFrame, right: DataFrame, on: Sequence[str]
) -> DataFrame:
    """Compute ``input_rows``, the output row count (``pairs``) and ``left_is_larger`` for each join key."""
    tagged_keys = left.selectExpr(*on, "1 AS _left").union(
        right.selectExpr(*on, "0 AS _left")
    )
    return tagged_keys.groupBy(*on).agg(
        F.expr("count(*) AS input_rows"),
        F.expr("double(sum(_left)) * sum(1 - _left) AS pairs"),
        F.expr("avg(_left) >= 0.5 AS left_is_larger"),
    )


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    max_pairs_per_key: float | None = None,
    how: str = "inner",
) -> DataFrame:
    """Perform an ``inner`` or ``left`` join on keys that may be skewed on both sides.

    AQE detects skew from a partition's input size, so it misses keys where a few megabytes fan out
    into billions of rows. For those keys, the larger side is salted and the smaller side is replicated
    to every salt bucket. Unless the caller passes a ``max_pairs_per_key`` within the per-task limit,
    both inputs are counted eagerly, so materialize expensive inputs first.
    """
    num_partitions = get_shuffle_partitions(left.sparkSession)
    max_pairs_per_task = pairs_per_task(left.sparkSession)
    right = right.dropna(subset=list(on))
    key_stats = _count_pairs_per_key(left, right, on)
    if max_pairs_per_key is None or max_pairs_per_key > max_pairs_per_task:
        max_pairs_per_key = key_stats.agg(F.max("pairs")).first()[0] or 0
    if max_pairs_per_key <= max_pairs_per_task:
        return skew_join(left, right, on, how)
    # AQE does not optimize the explicit repartition below, so hot keys with no matches are salted too.
    num_salts_sql = f"least(ceil(greatest(pairs, input_rows) / {max_pairs_per_task}), {_SHARES_PER_TASK * num_partitions})"
    hot_keys = materialize(
        key_stats.selectExpr(
            *on, f"{num_salts_sql} AS _shares", "left_is_larger AS _deal_left"
        ).where("_shares > 1")
    )

    def salt_and_repartition(
        df: DataFrame, is_salted_side: Column, marker_col: str
    ) -> DataFrame:
        # Salt by row ID to spread duplicate rows. The IDs are stable only after materialization.
        hot_rows = skew_join(df, hot_keys, on, nulls_match=True)
        with_ids = materialize(
            hot_rows.withColumn("_serial", F.monotonically_increasing_id())
        )
        row_salt = F.when(
            is_salted_side, F.expr("array(pmod(xxhash64(_serial), _shares))")
        )
        salts = F.explode(row_salt.otherwise(F.expr("sequence(0, _shares - 1)"))).alias(
            "_share"
        )
        unskewed_rows = skew_join(
            df, hot_keys, on, "left_anti", nulls_match=True
        ).selectExpr("*", "0L", "true")
        salted = with_ids.select(
            *df.columns, salts, is_salted_side.alias(marker_col)
        ).union(unskewed_rows)
        return salted.repartition(num_partitions, *on, "_share")

    is_left_salted = F.col("_deal_left")
    partitioned_right = salt_and_repartition(right, ~is_left_salted, "_partner").hint(
        "merge"
    )
    # A left row is replicated only if it has a match, though some salt buckets may not contain one.
    joined = salt_and_repartition(left, is_left_salted, "_is_single").join(
        partitioned_right, [*on, "_share"], how
    )
    joined = joined.where("_is_single OR _partner IS NOT NULL")
    return joined.select(
        *left.columns, *(name for name in right.columns if name not in on)
    )


def update_from(
    target: DataFrame,
    source: DataFrame,
    on: Sequence[str],
    assignments: Mapping[str, Column],
    where: Column | None = None,
    order: Sequence[Column | str] = (),
    unique_keys: bool = False,
) -> DataFrame:
    """Update target rows that match a source row and satisfy ``where``, like SQL's ``UPDATE ... FROM``.

    Other rows are unchanged, assigned nulls overwrite existing values, and no rows are inserted. The source is
    deduplicated by key, keeping the last row in ascending ``order`` (nulls first, ties broken by the other columns).
    Without ``order``, rows with the same key must be identical, or the job fails when a ``target`` row needs them.
    Non-key source column names must not collide with those of ``target``. Set ``unique_keys`` to skip deduplication
    if the source is already unique by ``on``.
    """
    updates = (
        source.withColumn("_is_disputed", F.lit(False))
        if unique_keys
        else _deduplicate_by_key(source, on, order)
    )
    conflict_error = F.raise_error(
        F.concat(
            F.lit("the source has different rows for the key "),
            F.to_json(F.struct(*on)),
        )
    )
    is_matched = F.when(F.col("_is_disputed"), conflict_error).otherwise(
        F.col("_is_disputed").isNotNull()
    )
    should_update = is_matched if where is None else is_matched & where
    updated_cols = {
        name: F.when(should_update, value).otherwise(F.col(name))
        for name, value in assignments.items()
    }
    return (
        skew_join(target, updates, on, "left")
        .withColumns(updated_cols)
        .select(*target.columns)
    )


def _deduplicate_by_key(
    source: DataFrame, on: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Keep the last row per key by ``order``. Without an order, flag keys with conflicting rows as ``_is_disputed``."""
    value_cols = [name for name in source.columns if name not in on]
    ranked_row = F.struct(
        F.struct(*order or [F.lit(0)]).alias("rank"),
        F.struct(F.lit(0), *value_cols).alias("row"),
    )
    has_conflict = F.lit(False) if order else F.min(ranked_row) != F.max(ranked_row)
    deduplicated = source.groupBy(*on).agg(
        F.max(ranked_row).alias("_offer"), has_conflict.alias("_is_disputed")
    )
    return deduplicated.select(
        *on,
        *(F.col("_offer.row")[name].alias(name) for name in value_cols),
        "_is_disputed",
    )
