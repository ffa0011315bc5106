"""Small DataFrame helpers shared by the corpus operators."""

import json
import pickle
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, replace
from itertools import accumulate, count

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext, cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize, materialize_and_count

# Maximum row count at which a narrow materialised table is broadcast.
BROADCAST_ROWS_SETTING = "spark.tallyhouse.broadcastRows"
DEFAULT_BROADCAST_ROWS = 200_000

# The prefilter bitmap is broadcast, so it is capped at this many 64-bit rows regardless of the number of keys.
_PREFILTER_ROWS = 1 << 17

# ``monotonically_increasing_id`` stores the row number in this many low bits, with the partition ID above them.
_ROW_BITS = 33


@dataclass(frozen=True)
class Stored:
    """A table materialised in the shared directory, with an upper bound on its row count."""

    rows: DataFrame
    size: int

    def select(self, *expressions: str) -> "Stored":
        """Project the table with SQL expressions, keeping its row count bound."""
        return replace(self, rows=self.rows.selectExpr(*expressions))


def store(df: DataFrame) -> Stored:
    """Materialise a DataFrame in the shared directory, counting rows during the write to avoid an extra job."""
    return Stored(*materialize_and_count(df))


def join_lookup(
    df: DataFrame, lookup: Stored, on: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join to a narrow lookup table, broadcasting it if it is small and splitting hot keys otherwise.

    The join is null-safe. Every use of the result broadcasts the table again, so materialise it if it is reused often.
    """
    broadcast_threshold = int(
        df.sparkSession.conf.get(BROADCAST_ROWS_SETTING, str(DEFAULT_BROADCAST_ROWS))
    )
    lookup_df = (
        F.broadcast(lookup.rows) if lookup.size <= broadcast_threshold else lookup.rows
    )
    return skew_join(df, lookup_df, on, how, nulls_match=True)


def prefilter_by_key(df: DataFrame, keys_df: DataFrame, key_col: str) -> DataFrame:
    """Keep every row whose ``key_col`` occurs in ``keys_df``, plus some false positives, without shuffling ``df``.

    This avoids expensive work on rows that a later join would drop. It uses a single-hash Bloom filter, so
    a million keys give a false positive rate of about 1/9.
    """

    def locate_bit(value: Column) -> tuple[Column, Column]:
        hashed = F.xxhash64(value)
        bit_index = F.shiftrightunsigned(hashed, 58).cast("int")
        return F.pmod(hashed, F.lit(_PREFILTER_ROWS)), F.call_function(
            "shiftleft", F.lit(1).cast("long"), bit_index
        )

    bucket_col = unique_column_name(df, "number")
    bits_col = unique_column_name(df, "bits")
    key_bucket, key_mask = locate_bit(
        F.col(key_col).try_cast(df.schema[key_col].dataType)
    )
    bitmap = keys_df.groupBy(key_bucket.alias(bucket_col)).agg(
        F.bit_or(key_mask).alias(bits_col)
    )
    row_bucket, row_mask = locate_bit(F.col(key_col))
    return df.join(
        F.broadcast(bitmap),
        (row_bucket == bitmap[bucket_col])
        & (row_mask.bitwiseAND(bitmap[bits_col]) != 0),
        "semi",
    )


def share(spark: SparkSession, model: object) -> Broadcast:
    """Broadcast a bounded-size model to the executors, using cloudpickle to include its class definitions."""

    class CloudpickleWrapper:
        def __reduce__(self) -> tuple:
            return pickle.loads, (cloudpickle.dumps(model),)

    return spark.sparkContext.broadcast(CloudpickleWrapper())


def literal_table(
    spark: SparkSession, schema: str, rows: Iterable[Sequence]
) -> DataFrame:
    """Embed a few rows as a literal in the query plan. Unlike ``createDataFrame``, this starts no Python worker."""
    fields = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(fields.names, row)) for row in rows])
    return spark.range(1, numPartitions=1).select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(fields)))
    )


def with_global_index(
    df: DataFrame, order_by: Sequence[str], index_col: str
) -> DataFrame:
    """Add a zero-based global row index in ascending ``order_by`` order, with nulls first. ``df`` is read twice.

    Each task indexes one range partition, so frequent values are not a problem, and the driver collects only one
    count per partition.
    """
    sorted_df = df.repartitionByRange(*order_by).sortWithinPartitions(*order_by)
    # Range boundaries are sampled, so they are only stable once materialised.
    indexed_df = materialize(
        sorted_df.withColumn(index_col, F.monotonically_increasing_id())
    )
    partition_id = F.shiftright(index_col, _ROW_BITS)
    local_index = F.col(index_col).bitwiseAND((1 << _ROW_BITS) - 1)
    sizes = dict(indexed_df.groupBy(partition_id).count().collect())
    offsets = accumulate(
        (sizes.get(i, 0) for i in range(max(sizes, default=0))), initial=0
    )
    offset = F.get(
        F.from_json(F.lit(json.dumps(list(offsets))), "array<bigint>"),
        partition_id.cast("int"),
    )
    return indexed_df.withColumn(index_col, offset + local_index)


def build_padded_batch(
    schema: pa.Schema, columns: Mapping[str, object], **constants: int
) -> pa.RecordBatch:
    """Build a batch with nulls for any missing ``schema`` columns, for a pass that writes several tables as one."""
    num_rows = len(next(iter(columns.values())))
    arrays = {
        **columns,
        **{name: np.full(num_rows, value) for name, value in constants.items()},
    }
    return pa.record_batch(
        [arrays.get(field.name, pa.nulls(num_rows, field.type)) for field in schema],
        schema,
    )


def generate_unique_ids() -> Iterator[int]:
    """Generate IDs within a task that are unique across its stage. They are only stable once materialised."""
    return count(TaskContext.get().partitionId() << _ROW_BITS)


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that is not a substring of any column name in ``df``."""
    name = f"_{base_name}"
    while any(name in column.lower() for column in df.columns):
        name += "_"
    return name


def with_struct_fields(df: DataFrame, struct: Column) -> DataFrame:
    """Add each field of a struct as a top-level column, replacing any column of the same name."""
    name = unique_column_name(df, "result")
    nested_df = df.withColumn(name, struct)
    return nested_df.withColumns(
        {field: F.col(name)[field] for field in nested_df.schema[name].dataType.names}
    ).drop(name)
