"""Weighted source mixing by hash-based sampling, with thresholds computed from histograms instead of a sort.

Each source is repeated in full as many times as fit into its target. The remainder is sampled from the
documents whose hash is below a threshold. To find the threshold, sizes are summed by source and hash bucket,
and only the bucket where the budget runs out is refined into smaller buckets. Samples are nested: a mix with
larger targets is a superset of a mix with smaller ones, so a corpus can grow without churn.

All tables stay distributed regardless of the number of sources, and the texts are only shuffled
if there are too many sources to broadcast.
"""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import (
    Stored,
    join_lookup,
    store,
    unique_column_name,
    with_struct_fields,
)
from tallyhouse.llm.words import word_count
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize

_HASH_BITS = 60
_BITS_PER_LEVEL = 12


def compute_source_mix(
    documents: DataFrame,
    weights_df: DataFrame,
    budget: float = 1.0,
    max_copies: int = 3,
    size: Column | None = None,
    seed: int = 0,
) -> DataFrame:
    """Add ``size``, ``source_size``, ``target`` and ``copies``, the number of times each document is sampled.

    ``documents`` must have ``doc_id`` and ``source``; ``size`` defaults to the word count of ``text``.
    ``weights_df`` has ``source`` and ``weight``. A total of ``budget`` times the corpus size is allocated to the
    sources by weight. Each target is capped at ``max_copies`` times the source's size, and the excess is
    redistributed to the other sources. Each source ends up within half a document of its target.

    Null is treated as a regular source. Duplicate weight rows are summed, and sources without a positive
    weight are excluded. Null or negative sizes count as zero, and those documents are still sampled normally.
    Rows with the same id get the same number of copies; rows with a null id are hashed by size instead.
    Documents are never truncated. Existing columns with the output names are overwritten, and empty input
    gives empty output.
    """
    size = F.greatest(
        (word_count("text") if size is None else size).cast("long"), F.lit(0)
    )
    hash_columns = ["doc_id", F.when(F.col("doc_id").isNull(), size)]
    sample_hash = F.shiftrightunsigned(
        F.xxhash64(F.lit(seed), *hash_columns), 64 - _HASH_BITS
    )
    hashed_df = materialize(
        documents.select("source", sample_hash.alias("lot"), size.alias("size"))
    )
    source_sizes_df = hashed_df.groupBy("source").agg(
        F.sum("size").alias("source_size")
    )
    targets = compute_capped_targets(source_sizes_df, weights_df, budget, max_copies)
    targets = targets.select(
        "*", "coalesce(bigint(try_divide(target, source_size)), 0) AS passes"
    )
    thresholds_df = _find_sampling_thresholds(
        hashed_df, targets.select("source", "target - passes * source_size AS wanted")
    )

    join_key = unique_column_name(documents, "source")
    plan_column = unique_column_name(documents, "plan")
    sampling_plans = skew_join(
        targets.rows, thresholds_df, ["source"], "left", nulls_match=True
    )
    sampling_plans = store(
        sampling_plans.select(
            F.col("source").alias(join_key), F.struct("*").alias(plan_column)
        )
    )
    joined_df = join_lookup(
        documents.withColumn(join_key, F.col("source")), sampling_plans, [join_key]
    )
    is_sampled = sample_hash < F.coalesce(F.col(plan_column)["threshold"], F.lit(0))
    copies = (F.col(plan_column)["passes"] + is_sampled.cast("int")).cast("int")
    result = F.struct(
        size.alias("size"),
        f"{plan_column}.source_size",
        f"{plan_column}.target",
        copies.alias("copies"),
    )
    return with_struct_fields(joined_df, result).drop(join_key, plan_column)


def explode_copies(mix_df: DataFrame) -> DataFrame:
    """Repeat each row from ``compute_source_mix`` ``copies`` times, adding a zero-based ``copy`` index."""
    return mix_df.where("copies > 0").withColumn(
        "copy", F.expr("explode(sequence(0, copies - 1))")
    )


def compute_capped_targets(
    source_sizes_df: DataFrame, weights_df: DataFrame, budget: float, max_copies: int
) -> Stored:
    """Return each ``source`` with its ``source_size`` and ``target``.

    All uncapped sources get the same allocation per unit of weight. The excess from capped sources is
    redistributed iteratively until no further source reaches its cap.
    """
    summed_weights_df = weights_df.groupBy("source").agg(
        F.sum(F.col("weight").cast("double")).alias("weight")
    )
    weighted_df = skew_join(
        source_sizes_df, summed_weights_df, ["source"], "left", nulls_match=True
    )
    cap_sql = f"{max_copies} * source_size AS cap"
    sources = store(
        weighted_df.selectExpr(
            "source", "source_size", "greatest(nanvl(weight, 0), 0) AS weight", cap_sql
        )
    )
    size_per_weight, previous_n_capped = 0.0, None
    while True:
        is_capped = F.col("weight") * size_per_weight >= F.col("cap")
        n_capped, remaining_budget, uncapped_weight = sources.rows.agg(
            F.count_if(is_capped),
            F.sum("source_size") * float(budget)
            - F.sum(F.when(is_capped, F.col("cap")).otherwise(0)),
            F.sum(F.when(~is_capped, F.col("weight"))),
        ).first()
        if n_capped == previous_n_capped or not uncapped_weight:
            return sources.select(
                "source",
                "source_size",
                f"least(double(cap), weight * {size_per_weight!r}D) AS target",
            )
        size_per_weight = max(size_per_weight, remaining_budget / uncapped_weight)
        previous_n_capped = n_capped


def _find_sampling_thresholds(hashed_df: DataFrame, budgets: Stored) -> DataFrame:
    """Return, per ``source``, the hash ``threshold`` below which the total document size is closest to ``wanted``."""
    boundary_buckets = budgets.select("source", "0L AS bucket", "wanted")
    threshold_dfs = []
    cumulative_window = Window.partitionBy("source").orderBy("bucket")
    for shift in range(_HASH_BITS, 0, -_BITS_PER_LEVEL):
        bucketed_df = hashed_df.where("size > 0").withColumn(
            "bucket", F.shiftright("lot", shift)
        )
        histogram_df = (
            join_lookup(bucketed_df, boundary_buckets, ["source", "bucket"])
            .groupBy(
                "source",
                "wanted",
                F.shiftright("lot", shift - _BITS_PER_LEVEL).alias("bucket"),
            )
            .agg(
                F.sum("size").alias("size"),
                F.min("lot").alias("first"),
                F.max("lot").alias("last"),
            )
        )
        boundary_df = materialize(
            histogram_df.withColumn(
                "wanted",
                F.col("wanted")
                - (F.sum("size").over(cumulative_window) - F.col("size")),
            ).where("wanted > 0 AND wanted <= size")
        )
        threshold_sql = "first + int(2 * wanted >= size) AS threshold"
        threshold_dfs.append(
            boundary_df.where("first = last").selectExpr("source", threshold_sql)
        )
        unresolved_df = boundary_df.where("first < last").select(
            "source", "bucket", "wanted"
        )
        boundary_buckets = Stored(unresolved_df, unresolved_df.count())
        if not boundary_buckets.size:
            break
    return reduce(DataFrame.union, threshold_dfs)
