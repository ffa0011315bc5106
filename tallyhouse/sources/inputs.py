"""Read input tables from a warehouse folder."""

from pyspark.sql import DataFrame, SparkSession

from tallyhouse.sources import schemas


def get_input_path(data_dir: str, table: str) -> str:
    """Return the path of an input table, which is a Parquet file or a folder of Parquet files."""
    return f"{data_dir.rstrip('/')}/{table}.parquet"


def read_input(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(schemas.SCHEMAS_BY_TABLE[table]).parquet(
        get_input_path(data_dir, table)
    )


def read_inputs(spark: SparkSession, data_dir: str, *tables: str) -> list[DataFrame]:
    """Read several input tables and return them in the order given."""
    return [read_input(spark, data_dir, table) for table in tables]
