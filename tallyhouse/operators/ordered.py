"""Window calculations that stay parallel when the keys are skewed.

A standard window sends all rows of a key to one task. ``scan`` isolates the skewed keys, range-partitions
their rows into slices and evaluates the window within each slice. Per-slice aggregates then carry state
across slice boundaries. All other keys use a standard window. The split only affects load balancing:
any choice of keys and slices gives the same result.
"""

from collections.abc import Callable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

# A key is skewed if its row count exceeds both this and the task average. Zero (for tests) splits every repeated key.
SPLIT_ABOVE_SETTING = "spark.tallyhouse.splitAboveRows"
DEFAULT_SPLIT_ABOVE = 100_000

# Key sizes are estimated from a sample in which a key at the skew threshold has about this many rows.
_SAMPLES_PER_OVERSIZED_KEY = 100

Scan = Callable[..., DataFrame]
"""A function with the same signature as ``scan``."""


@dataclass(frozen=True)
class WindowMeasure:
    """A window calculation, decomposed so that it can be evaluated per slice."""

    within: Callable[[WindowSpec], Column]
    """Computes a row's local value over the ordered rows of its slice."""
    summary: Callable[[Column], Column]
    """Aggregates a slice, given each row's sort key."""
    carried: Callable[[Column, WindowSpec], Column]
    """Computes the state carried in from other slices, over the key's ordered slice summaries."""
    combined: Callable[[Column, Column], Column]
    """Merges the carried state and the local value into the row's final value."""
    last_rows: int | None = None
    """If set, only this many trailing rows of each slice are summarized."""


def row_number() -> WindowMeasure:
    """Return a measure for the 1-based row number within each key."""
    return running_sum(F.lit(1))


def running_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative sum of ``value``, including the current row."""
    return _running_measure(
        value, F.sum, lambda carried, local: F.coalesce(carried + local, carried, local)
    )


def running_min(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative minimum of ``value``, including the current row."""
    return _running_measure(value, F.min, F.least)


def running_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the cumulative maximum of ``value``, including the current row."""
    return _running_measure(value, F.max, F.greatest)


def key_sum(value: Column | str) -> WindowMeasure:
    """Return a measure for the sum of ``value`` over all rows of the key."""
    return _whole_key_measure(value, F.sum)


def key_max(value: Column | str) -> WindowMeasure:
    """Return a measure for the maximum of ``value`` over all rows of the key."""
    return _whole_key_measure(value, F.max)


def previous_row(*columns: Column | str) -> WindowMeasure:
    """Return a measure for the previous row's ``columns`` as a struct, or null for the key's first row."""
    row = F.struct(*columns)
    return WindowMeasure(
        within=lambda rows: F.lag(row).over(rows),
        summary=lambda sort_key: F.max_by(row, sort_key),
        carried=lambda summary, window: F.lag(summary).over(window),
        combined=lambda carried, local: F.coalesce(local, carried),
    )


def preceding_values(value: str, count: int) -> WindowMeasure:
    """Return a measure that collects a non-null ``value`` from up to ``count`` preceding rows, oldest first."""

    def take_last(values: Column) -> Column:
        return F.slice(values, F.greatest(F.size(values) - count + 1, F.lit(1)), count)

    def collect_sorted(sort_key: Column) -> Column:
        return F.sort_array(
            F.collect_list(F.struct(sort_key.alias("position"), value))
        )[value]

    return WindowMeasure(
        within=lambda rows: F.collect_list(value).over(rows.rowsBetween(-count, -1)),
        summary=collect_sorted,
        carried=lambda summary, window: F.flatten(
            F.collect_list(summary).over(window.rowsBetween(-count, -1))
        ),
        combined=lambda carried, local: F.coalesce(
            take_last(F.concat(carried, local)), local
        ),
        last_rows=count,
    )


def scan(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *passes: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Add one column per named measure, computed over each key's rows in ascending ``order``.

    A later pass may use the columns of an earlier one. Nulls sort first, and null keys form their
    own group. ``order`` must break all ties. The input is eagerly counted and, if large, sampled,
    so materialize it first if it is expensive to compute.
    """
    return compute_per_key(
        rows, keys, lambda subset_df, scan_fn: scan_fn(subset_df, keys, order, *passes)
    )


def compute_per_key(
    rows: DataFrame,
    keys: Sequence[str],
    compute: Callable[[DataFrame, Scan], DataFrame],
) -> DataFrame:
    """Run a calculation with several scans over the same ``keys``, detecting skew only once.

    ``compute`` receives all rows for a subset of keys and a scan function. It must process each key independently.
    """
    skewed_keys = _find_skewed_keys(rows, keys)
    if skewed_keys is None:
        return compute(rows, _scan_unsliced)
    skewed_df, regular_df = (
        skew_join(rows, skewed_keys, keys, how, nulls_match=True)
        for how in ("left_semi", "left_anti")
    )
    return compute(regular_df, _scan_unsliced).unionByName(
        compute(skewed_df, _scan_in_slices)
    )


def _running_measure(
    value: Column | str, agg_fn: Callable, combine_fn: Callable
) -> WindowMeasure:
    start = Window.unboundedPreceding
    return WindowMeasure(
        within=lambda rows: agg_fn(value).over(
            rows.rowsBetween(start, Window.currentRow)
        ),
        summary=lambda sort_key: agg_fn(value),
        carried=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(start, -1)
        ),
        combined=combine_fn,
    )


def _whole_key_measure(value: Column | str, agg_fn: Callable) -> WindowMeasure:
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)
    return WindowMeasure(
        within=lambda rows: agg_fn(value).over(rows.rowsBetween(*unbounded_frame)),
        summary=lambda sort_key: agg_fn(value),
        carried=lambda summary, window: agg_fn(summary).over(
            window.rowsBetween(*unbounded_frame)
        ),
        combined=F.coalesce,
    )


def _find_skewed_keys(rows: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return the skewed keys, or None. Each exceeds the average task size, so there are fewer of them than tasks."""
    spark = rows.sparkSession
    split_above = int(spark.conf.get(SPLIT_ABOVE_SETTING, str(DEFAULT_SPLIT_ABOVE)))
    row_count = rows.count()
    if row_count <= split_above:
        return None
    threshold = (
        max(split_above, row_count // get_shuffle_partitions(spark))
        if split_above
        else 1
    )
    fraction = min(1.0, _SAMPLES_PER_OVERSIZED_KEY / threshold)
    sample_counts = (
        rows.select(*keys)
        .sample(fraction=fraction, seed=0)
        .groupBy(*keys)
        .agg(F.count("*").alias("_probes"))
    )
    skewed_keys = materialize(
        sample_counts.where(F.col("_probes") > threshold * fraction).drop("_probes")
    )
    return None if skewed_keys.isEmpty() else skewed_keys


def _scan_unsliced(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *passes: Mapping[str, WindowMeasure],
) -> DataFrame:
    window = Window.partitionBy(*keys).orderBy(*order)
    for measures in passes:
        rows = rows.withColumns(
            {name: measure.within(window) for name, measure in measures.items()}
        )
    return rows


def _scan_in_slices(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[Column | str],
    *passes: Mapping[str, WindowMeasure],
) -> DataFrame:
    # Range boundaries are sampled, so slice IDs are stable only after materialization.
    partitioned_df = rows.repartitionByRange(
        get_shuffle_partitions(rows.sparkSession), *keys, *order
    )
    rows = materialize(partitioned_df.withColumn("_slice", F.spark_partition_id()))
    for measures in passes:
        # Small enough to broadcast: at most one row per partition plus one per skewed key.
        carried_df = F.broadcast(
            _carry_between_slices(rows, keys, F.struct(*order), measures)
        )
        rows = _scan_unsliced(rows, [*keys, "_slice"], order, measures)
        rows = skew_join(rows, carried_df, [*keys, "_slice"], "left", nulls_match=True)
        rows = rows.withColumns(
            {
                name: measure.combined(F.col("_carried")[name], F.col(name))
                for name, measure in measures.items()
            }
        ).drop("_carried")
    return rows.drop("_slice")


def _carry_between_slices(
    rows: DataFrame,
    keys: Sequence[str],
    sort_key: Column,
    measures: Mapping[str, WindowMeasure],
) -> DataFrame:
    """Return one row per slice, with each measure's carried state in a ``_carried`` struct."""
    limits = {measure.last_rows for measure in measures.values()}
    if len(limits) > 1:
        raise ValueError("a measure over preceding rows needs a pass of its own")
    if last_rows := limits.pop():
        reverse_rank = F.row_number().over(
            Window.partitionBy(*keys, "_slice").orderBy(sort_key.desc())
        )
        rows = rows.withColumn("_from_end", reverse_rank).where(
            F.col("_from_end") <= last_rows
        )

    summaries = rows.groupBy(*keys, "_slice").agg(
        *(measure.summary(sort_key).alias(name) for name, measure in measures.items())
    )
    window = Window.partitionBy(*keys).orderBy("_slice")
    carried_cols = (
        measure.carried(F.col(name), window).alias(name)
        for name, measure in measures.items()
    )
    return summaries.select(*keys, "_slice", F.struct(*carried_cols).alias("_carried"))
