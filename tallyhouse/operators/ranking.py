"""Latest-record and top-N selection, per key or overall. Each task prunes its rows before the shuffle."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def latest_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the last row for each key in ascending ``order``, with nulls sorted first.

    Null keys form their own group. ``order`` must break all ties between distinct rows.
    """
    value_cols = [name for name in df.columns if name not in keys]
    latest = F.max_by(F.struct(*value_cols), F.struct(*order)).alias("_latest")
    columns = [
        f"`{name}`" if name in keys else f"_latest.`{name}`" for name in df.columns
    ]
    return df.groupBy(*keys).agg(latest).selectExpr(*columns)


def top_per_key(
    df: DataFrame, keys: Sequence[str], order: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows for each key, with their 1-based rank in ``place``.

    Spark applies the limit in every map task as long as ``limit`` is within
    ``spark.sql.optimizer.windowGroupLimitThreshold``, 1,000 by default.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn("place", rank).where(F.col("place") <= limit)


def top_rows(df: DataFrame, order: Sequence[Column | str], limit: int) -> DataFrame:
    """Return the first ``limit`` rows in ascending ``order``, nulls first, with their 1-based rank in ``place``."""
    entries = df.select(
        F.struct(F.struct(*order).alias("rank"), F.struct("*").alias("row")).alias(
            "entry"
        )
    )
    top_entries = (
        entries.orderBy("entry")
        .limit(limit)
        .agg(F.sort_array(F.collect_list("entry")).alias("leaders"))
    )
    return top_entries.selectExpr("posexplode(leaders)").selectExpr(
        "pos + 1 AS place", "col.row.*"
    )
