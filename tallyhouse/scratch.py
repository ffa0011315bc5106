"""Scratch storage for intermediate results, written to the cluster's shared folder to survive executor loss."""

import functools
import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from tallyhouse.sources.folders import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Above this many parts, query planning and file listing for the union take longer than compaction.
_PARTS_PER_COMPACTION = 6

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder configured for intermediate results. Only local sessions fall back to a temporary folder."""
    sc = spark.sparkContext
    if (
        checkpoint_dir := spark.conf.get(SHARED_FOLDER_SETTING, None)
        or sc.getCheckpointDir()
    ):
        return checkpoint_dir.rstrip("/")
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that every executor can reach"
        )
    return _get_local_temp_folder().name


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique, unused path in the shared folder."""
    parent = _scope.get() or f"{get_shared_folder(spark)}/tallyhouse"
    return f"{parent}/{prefix}-{uuid.uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Write the block's intermediate results to a new folder that is deleted on exit.

    DataFrames built inside the block must not be used after it exits.
    """
    with Folder(spark, get_shared_folder(spark)).temporary_subfolder(
        "tallyhouse"
    ) as path:
        token = _scope.set(path)
        try:
            yield
        finally:
            _scope.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once by writing them to Parquet in the shared folder and reading them back.

    This truncates the lineage like a checkpoint. It also enables column pruning in later steps
    and gives the optimizer the actual data size instead of an estimate that grows with every
    join in a loop.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "rows")
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_and_count(
    rows: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``rows`` and return them with the number that match a SQL ``condition``.

    Rows are counted during the write, which saves one scan per iteration when called in a loop.
    """
    observation = Observation()
    materialized = materialize(
        rows.observe(observation, F.count(F.when(F.expr(condition), 1)).alias("rows"))
    )
    return materialized, observation.get["rows"]


class DataFrameAccumulator:
    """Accumulates rows across iterations, writing each batch separately and compacting them periodically."""

    def __init__(self) -> None:
        self._parts: list[DataFrame] = []

    @property
    def rows(self) -> DataFrame:
        """The union of all rows added so far. Requires at least one call to ``add``."""
        return functools.reduce(DataFrame.union, self._parts)

    def add(self, rows: DataFrame) -> DataFrame:
        """Materialize and append ``rows``, and return the materialized batch."""
        if len(self._parts) == _PARTS_PER_COMPACTION:
            self._parts = [materialize(self.rows)]
        self._parts.append(materialize(rows))
        return self._parts[-1]


@functools.cache
def _get_local_temp_folder() -> tempfile.TemporaryDirectory:
    """Return the fallback scratch folder for local sessions, which is deleted when the process exits."""
    return tempfile.TemporaryDirectory(prefix="tallyhouse-", ignore_cleanup_errors=True)
