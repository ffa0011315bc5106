"""Aggregate the same measures at multiple grains into one table."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

Grains = Mapping[str, Sequence[str]]
"""Maps each grain name to its grouping columns. A grain with no columns is a grand total."""


def aggregate_by_grains(
    df: DataFrame, grains: Grains, measures: Mapping[str, Column]
) -> DataFrame:
    """Return one row per ``grain`` and group, with all grouping columns and the aggregates in ``measures``.

    Columns outside a row's grain are null; only ``grain`` distinguishes them from null grouping keys. A grand total
    produces a row even for empty input. All other grains share one pass, with partial aggregation before the shuffle.
    """
    names_by_set: dict[frozenset[str], list[str]] = {}
    for name, columns in grains.items():
        names_by_set.setdefault(frozenset(columns), []).append(name)
    keys = list(
        dict.fromkeys(column for columns in grains.values() for column in columns)
    )
    if not grains or "grain" in keys or {"grain", *keys} & set(measures):
        raise ValueError(
            "give at least one grain, and name its columns, the measures and 'grain' all differently"
        )
    aggregates = [measure.alias(name) for name, measure in measures.items()]

    results = []
    # Grouping sets return no rows for empty input, whereas a global aggregate always returns one.
    if total_grains := names_by_set.pop(frozenset(), None):
        results.append(df.agg(*aggregates).withColumn("grain", F.lit(total_grains)))
    if names_by_set:
        grouped = df.groupingSets(
            [[key for key in keys if key in columns] for columns in names_by_set], *keys
        )
        grain_cases = (
            F.when(F.col("grain") == _grouping_id(keys, grouping_set), F.lit(names))
            for grouping_set, names in names_by_set.items()
        )
        results.append(
            grouped.agg(F.grouping_id().alias("grain"), *aggregates).withColumn(
                "grain", F.coalesce(*grain_cases)
            )
        )
    combined = (
        results[0]
        if len(results) == 1
        else results[0].unionByName(results[1], allowMissingColumns=True)
    )
    return combined.select(F.explode("grain").alias("grain"), *keys, *measures)


def _grouping_id(keys: Sequence[str], grouping_set: frozenset[str]) -> int:
    """Compute the ``grouping_id`` bitmask: one bit set per excluded key, with the first key most significant."""
    return sum(
        1 << position
        for position, key in enumerate(reversed(keys))
        if key not in grouping_set
    )
