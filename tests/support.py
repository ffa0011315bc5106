"""Helpers for building small tables and comparing results."""

import io
import math
import os
import re
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager, redirect_stdout
from functools import cache
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tallyhouse.sources import schemas

# Warehouse jobs may use Python UDFs only to list, read and write individual files, and to decompress streams.
PLAN_ANTIPATTERNS = {
    "all pairs": "CartesianProduct|NestedLoopJoin",
    "Python per row": r"EvalPython|InPandas|InArrow (?!(listing|read|write|inflate)\()",
    "a window without keys": r"windowspecdefinition\((\w+#\d+L? (ASC|DESC)|specifiedwindowframe)",
}


def get_data_dir(scale: str) -> str:
    """Return the test warehouse directory for the given scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def create_arrow_table(schema: str, rows: Iterable[Mapping | tuple]) -> pa.Table:
    """Create an Arrow table from rows, filling missing columns with null."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    records = [
        row if isinstance(row, Mapping) else dict(zip(arrow_schema.names, row))
        for row in rows
    ]
    return pa.Table.from_pylist(records, arrow_schema)


def create_df(
    spark: SparkSession, schema: str, rows: Iterable[Mapping | tuple]
) -> DataFrame:
    """Create a DataFrame from rows, filling missing columns with null."""
    return spark.createDataFrame(
        create_arrow_table(schema, rows), StructType.fromDDL(schema)
    )


def write_warehouse(
    folder: Path, tables: Mapping[str, Iterable[Mapping | tuple]]
) -> str:
    """Write the warehouse tables as Parquet and return the directory. Omitted tables are written empty."""
    for name, schema in schemas.SCHEMAS_BY_TABLE.items():
        pq.write_table(
            create_arrow_table(schema, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def records(folder: str, table_name: str) -> list[dict]:
    """Read the rows of a warehouse table without Spark."""
    return pq.read_table(f"{folder}/{table_name}.parquet").to_pylist()


@cache
def warehouse_database(folder: str) -> duckdb.DuckDBPyConnection:
    """Return a DuckDB connection with a view for each table in a warehouse directory."""
    connection = duckdb.connect()
    for name in schemas.SCHEMAS_BY_TABLE:
        connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
    return connection


def to_sorted_tuples(rows: DataFrame | pa.Table | Iterable[tuple]) -> list[tuple]:
    """Convert rows to tuples and sort them deterministically."""
    if isinstance(rows, DataFrame):
        rows = rows.toArrow()
    if isinstance(rows, pa.Table):
        rows = zip(*(column.to_pylist() for column in rows.columns))
    return sorted((tuple(row) for row in rows), key=_sort_key)


def assert_same_rows(actual: DataFrame | pa.Table | Iterable[tuple], expected) -> None:
    """Assert that two multisets of rows are equal, comparing doubles to nine significant digits."""
    actual = to_sorted_tuples(actual)
    expected = to_sorted_tuples(expected)
    for got, wanted in zip(actual, expected):
        assert len(got) == len(wanted) and all(
            map(_values_match, got, wanted)
        ), f"{got} != {wanted}"
    assert len(actual) == len(expected), f"{len(actual)} rows, not {len(expected)}"


def get_physical_plan(df: DataFrame) -> str:
    """Return a DataFrame's physical plan as text."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain()
    return output.getvalue()


def find_plan_antipatterns(df: DataFrame) -> list[str]:
    """Return the names of the scalability antipatterns in a DataFrame's physical plan."""
    plan = get_physical_plan(df)
    return [
        name for name, pattern in PLAN_ANTIPATTERNS.items() if re.search(pattern, plan)
    ]


def get_executed_plan(df: DataFrame) -> str:
    """Run a query and return its final physical plan after adaptive query execution."""
    df.collect()
    return get_physical_plan(df).partition("== Initial Plan ==")[0]


def count_spark_jobs(spark: SparkSession, action: Callable[[], object]) -> int:
    """Count the Spark jobs triggered by an action, including broadcast jobs."""
    sc = spark.sparkContext
    job_group_id = uuid.uuid4().hex
    sc.setLocalProperty("spark.jobGroup.id", job_group_id)
    try:
        action()
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    sc._jsc.sc().listenerBus().waitUntilEmpty()
    return len(sc.statusTracker().getJobIdsForGroup(job_group_id))


def fail_once(
    monkeypatch: pytest.MonkeyPatch,
    target: object,
    method: str,
    error: Exception,
    after: bool = False,
) -> None:
    """Patch a method to raise on its next call. If ``after`` is true, call the original before raising."""
    original = getattr(target, method)

    def raise_error(*args, **kwargs):
        monkeypatch.setattr(target, method, original)
        if after:
            original(*args, **kwargs)
        raise error

    monkeypatch.setattr(target, method, raise_error)


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, object]) -> Iterator[None]:
    """Temporarily override Spark session config, restoring the original values on exit."""
    original_values = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, str(value))
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


def _sort_key(row: tuple) -> tuple:
    non_float_key = [repr(value) for value in row if not isinstance(value, float)]
    return (
        non_float_key,
        [f"{value:.6e}" for value in row if isinstance(value, float)],
        [value is None for value in row],
    )


def _values_match(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return (
            math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-7)
            or math.isnan(got)
            and math.isnan(wanted)
        )
    return got == wanted
