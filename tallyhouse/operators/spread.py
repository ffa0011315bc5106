"""Repartitioning for CPU-bound work.

Spark sizes its partitions by bytes, so a few megabytes of well-compressed text end up in a single task
regardless of how long they take to process.
"""

import json
import math
from collections.abc import Callable, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.functions.binding import once
from tallyhouse.functions.text import digest
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

# A text that occurs more often than this is salted across tasks.
COPIES_PER_TASK_SETTING = "spark.tallyhouse.copiesPerTask"
DEFAULT_COPIES_PER_TASK = 20_000

# Caps the broadcast list of salted texts (40 bytes each): a text must also exceed 1 / MAX_SHARED_TEXTS of all rows.
MAX_SHARED_TEXTS = 500_000


def widen(scanned: DataFrame) -> DataFrame:
    """Repartition a file scan if it has at most half as many splits as there are cores.

    A large input already has enough splits and is returned unchanged.
    """
    cores = scanned.sparkSession.sparkContext.defaultParallelism
    return (
        scanned.repartition(cores)
        if 2 * scanned.rdd.getNumPartitions() <= cores
        else scanned
    )


def spread(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Hash-partition by ``keys`` into the full number of shuffle partitions, which AQE cannot coalesce."""
    return df.repartition(get_shuffle_partitions(df.sparkSession), F.xxhash64(*keys))


def repartition_by_cost(
    df: DataFrame, keys: Sequence[str], cost: Column, per_task: int
) -> DataFrame:
    """Repartition rows with unique ``keys`` so that their positive ``cost`` is balanced to within one row.

    Uses enough partitions to keep each one's cost within ``per_task`` and every core busy. ``df`` is read twice.
    """
    spark = df.sparkSession
    # Compute cumulative costs within hash buckets, so the driver only sums the bucket totals.
    num_buckets = get_shuffle_partitions(spark)
    bucket = F.pmod(F.xxhash64(*keys), F.lit(num_buckets)).cast("int")
    bucket_costs = dict(df.groupBy(bucket).agg(F.sum(cost)).collect())
    *offsets, total_cost = accumulate(
        (bucket_costs.get(bucket_id, 0) for bucket_id in range(num_buckets)), initial=0
    )
    num_partitions = max(
        spark.sparkContext.defaultParallelism, math.ceil(total_cost / per_task)
    )
    running_cost = F.sum(cost).over(Window.partitionBy(bucket).orderBy(*keys))
    midpoint = (
        F.get(F.from_json(F.lit(json.dumps(offsets)), "array<bigint>"), bucket)
        + running_cost
        - cost / 2
    )
    partition_id = F.floor(midpoint * num_partitions / max(total_cost, 1)).cast("int")
    return (
        df.withColumn("_task", partition_id)
        .repartitionById(num_partitions, "_task")
        .drop("_task")
    )


def analyse_distinct_texts(
    df: DataFrame, text: Column, id_col: str, analyse: Callable[[DataFrame], DataFrame]
) -> DataFrame:
    """Apply ``analyse`` to the distinct values of ``text`` and join the results back to the input rows.

    ``analyse`` receives the columns ``text`` and ``text_key``, and returns any number of rows per text
    with their ``text_key``. The join key is a digest, so duplicate texts are not shuffled repeatedly.
    Rows with a very frequent text are salted by ``id_col``, and its results are replicated for each salt.
    """
    texts = materialize(
        df.groupBy(text.alias("text")).count().withColumn("_digest", digest("text"))
    )
    row_count = texts.agg(F.sum("count")).first()[0] or 0
    copies_per_task = int(
        df.sparkSession.conf.get(COPIES_PER_TASK_SETTING, str(DEFAULT_COPIES_PER_TASK))
    )
    texts = texts.withColumn(
        "_salts",
        F.ceil(F.col("count") / max(copies_per_task, row_count / MAX_SHARED_TEXTS)),
    )
    keyed_texts = spread(texts, ["_digest"]).selectExpr(
        "text", "struct(_digest, _salts) AS text_key"
    )
    results = analyse(keyed_texts).selectExpr(
        "* EXCEPT (text_key)",
        "text_key._digest",
        "explode(sequence(0, text_key._salts - 1)) AS _salt",
    )
    salt_counts = texts.select("_digest", "_salts").where("_salts > 1")
    salted_df = (
        df.withColumn("_digest", once(digest(text)))
        .join(F.broadcast(salt_counts), "_digest", "left")
        .withColumn("_salt", F.expr(f"pmod(xxhash64(`{id_col}`), coalesce(_salts, 1))"))
    )
    # Use a sort-merge join, not a broadcast: both sides are far larger than Spark estimates from the compressed files.
    return salted_df.join(results.hint("merge"), ["_digest", "_salt"]).drop(
        "_digest", "_salt", "_salts"
    )
