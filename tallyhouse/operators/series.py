"""Calculations on ordered rows per key: streaks of equal values, medians, as-of joins and interval overlaps.

All of them are exact and use ``scan``, so a skewed key is distributed across many tasks.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.operators.ordered import (
    Scan,
    key_max,
    key_sum,
    previous_row,
    row_number,
    running_max,
    running_sum,
    scan,
)


def with_streaks(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], value_col: str
) -> DataFrame:
    """Annotate each row with its streak, the maximal run of consecutive rows with the same ``value_col``.

    Adds these columns, of which Spark computes only the ones that are used:

    - ``stretch_no``: the 1-based streak number within the key
    - ``stretch_rows``: the streak length up to and including this row
    - ``before_stretch``: a struct of ``value_col`` and ``order`` from the row before the streak; null if there is none
    - ``is_last``: whether this is the key's last row
    """
    is_streak_start = F.expr(
        f"_before IS NULL OR NOT `{value_col}` <=> _before.`{value_col}`"
    )
    windowed_df = scan(
        df,
        keys,
        order,
        {
            "_place": row_number(),
            "_size": key_sum(F.lit(1)),
            "_before": previous_row(value_col, *order),
        },
        {
            "stretch_no": running_sum(is_streak_start.cast("int")),
            "_start": running_max(
                F.when(is_streak_start, F.struct("_place", "_before"))
            ),
        },
    )
    return windowed_df.selectExpr(
        "* EXCEPT (_place, _size, _before, _start)",
        "_place - _start._place + 1 AS stretch_rows",
        "_start._before AS before_stretch",
        "_place = _size AS is_last",
    )


def with_dense_rank(
    df: DataFrame,
    keys: Sequence[str],
    value: Column,
    id_col: str,
    output_col: str,
    scan: Scan = scan,
) -> DataFrame:
    """Add the dense rank of ``value`` within each key. ``id_col`` lets tied rows be split across partitions."""
    is_new_value = ~F.col("_before").eqNullSafe(F.struct("_value"))
    return scan(
        df.withColumn("_value", value),
        keys,
        ["_value", id_col],
        {"_before": previous_row("_value")},
        {output_col: running_sum(is_new_value.cast("int"))},
    ).drop("_value", "_before")


def with_median(
    df: DataFrame,
    keys: Sequence[str],
    value_col: str,
    output_col: str,
    tiebreak: Sequence[str] = (),
    weight: str | None = None,
    scan: Scan = scan,
) -> DataFrame:
    """Add the exact median of a non-null ``value_col`` per key, averaging the middle two values for even counts.

    The median is found by rank, because Spark's ``median`` holds all of a key's values in one task's memory.
    Each row counts ``weight`` times, and ``tiebreak`` must distinguish rows with equal values.
    """
    row_weight = F.col(weight) if weight else F.lit(1)

    def value_at_rank(rank: str) -> Column:
        return F.when(
            F.expr(rank).between(F.col("_reached") - row_weight + 1, F.col("_reached")),
            F.col(value_col),
        )

    windowed_df = scan(
        df,
        keys,
        [value_col, *tiebreak],
        {"_reached": running_sum(row_weight), "_size": key_sum(row_weight)},
        {
            "_lower": key_max(value_at_rank("(_size + 1) div 2")),
            "_upper": key_max(value_at_rank("_size div 2 + 1")),
        },
    )
    return windowed_df.selectExpr(
        "* EXCEPT (_reached, _size, _lower, _upper)",
        f"(_lower + _upper) / 2 AS `{output_col}`",
    )


def asof_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    left_order: tuple[str, str],
    right_order: tuple[str, str],
) -> DataFrame:
    """Join each left row to its key's latest right row at or before its time, dropping unmatched rows.

    ``left_order`` and ``right_order`` each name a time column and a unique ID. Ties between right rows
    go to the highest ID, and null keys and times never match. Both sides are sorted into one timeline,
    so the join never fans out.
    """

    def to_timeline(df: DataFrame, order: tuple[str, str], is_left: bool) -> DataFrame:
        payload = F.struct(*(name for name in df.columns if name not in keys))
        return df.dropna(subset=[*keys, order[0]]).select(
            *keys,
            F.col(order[0]).alias("_time"),
            F.lit(is_left).alias("_is_row"),
            F.col(order[1]).alias("_id"),
            payload.alias("_row" if is_left else "_fact"),
        )

    timeline = to_timeline(left, left_order, True).unionByName(
        to_timeline(right, right_order, False), allowMissingColumns=True
    )
    latest_match = running_max(F.expr("if(_is_row, NULL, struct(_time, _id, _fact))"))
    windowed_df = scan(
        timeline, keys, ["_time", "_is_row", "_id"], {"_last": latest_match}
    )
    return windowed_df.where("_is_row AND _last IS NOT NULL").select(
        *keys, "_row.*", "_last._fact.*"
    )


def with_overlap_count(
    df: DataFrame, keys: Sequence[str], id_col: str, start_col: str, end_col: str
) -> DataFrame:
    """Add ``overlap_count``, the number of other intervals with the same key that overlap this one.

    Every interval must start before it ends, and adjacent intervals do not overlap. The count is derived from
    the number started before this one's end minus the number ended by its start, which avoids a self-join.
    """
    events = df.withColumn("_opens", F.expr("explode(array(0, 1))"))
    windowed_df = scan(
        events.withColumn(
            "_time", F.expr(f"if(_opens = 1, `{start_col}`, `{end_col}`)")
        ),
        keys,
        ["_time", "_opens", id_col],
        {"_begun": running_sum("_opens"), "_ended": running_sum(1 - F.col("_opens"))},
    )
    return windowed_df.groupBy(*df.columns).agg(
        F.expr("sum(if(_opens = 1, -_ended, _begun)) - 1 AS overlap_count")
    )
