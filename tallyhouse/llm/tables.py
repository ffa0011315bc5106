"""Read tables from a corpus directory, where each is stored as ``<name>.parquet``."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.inputs import get_input_path


def read_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a corpus table using the schema stored in its Parquet files."""
    return spark.read.parquet(get_input_path(data_dir, table_name))


def in_fold(num_folds: int, fold_index: int) -> Column:
    """Return a predicate for whether ``doc_id`` is in the given fold, using CRC32 so other tools can reproduce it."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds
    ).eqNullSafe(fold_index)
