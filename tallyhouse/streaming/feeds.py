"""Streaming file sources and micro-batch execution."""

from collections.abc import Callable
from dataclasses import dataclass, replace
from datetime import timedelta
from functools import cached_property
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tallyhouse.scratch import materialize, scratch_scope
from tallyhouse.sources.files import FileListing, list_files
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.json_folder import JsonFolder
from tallyhouse.sources.parquet_table import ParquetTable
from tallyhouse.sources.table import Load, Table
from tallyhouse.sources.task_files import TaskFolder

DEFAULT_FILES_PER_BATCH = 10_000


@dataclass(frozen=True)
class Feed:
    """A streaming DataFrame with its checkpoint location and trigger interval."""

    rows: DataFrame
    checkpoint: str
    """Checkpoint folder on shared storage. It must be retained or reset together with the job's tables."""
    interval: timedelta | None = None
    """Trigger interval. If None, the job processes all available data and stops."""

    def own_table(self, name: str) -> ParquetTable:
        """Return a table under the checkpoint folder for storing the job's progress state."""
        return ParquetTable(
            self.rows.sparkSession, f"{self.checkpoint.rstrip('/')}/{name}"
        )

    def with_heartbeat(self) -> Self:
        """Return a copy of the feed that triggers a batch on every start and interval, even without new rows."""
        empty_stream = (
            _create_heartbeat_stream(self.rows.sparkSession).where("value < 0").select()
        )
        return replace(
            self, rows=self.rows.unionByName(empty_stream, allowMissingColumns=True)
        )

    def follow(
        self, handler: Callable[[DataFrame, Load], None], *outputs: Table | JsonFolder
    ) -> StreamingQuery:
        """Start a query that calls ``handler`` with each micro-batch and a load ID that is stable across restarts.

        Data that a batch supersedes in ``outputs`` is cleaned up when the next batch starts, which gives
        readers one interval to finish.
        """

        def run_batch(batch_df: DataFrame, batch_id: int) -> None:
            spark = batch_df.sparkSession
            query_id = spark.sparkContext.getLocalProperty("sql.streaming.queryId")
            load_id = Load(f"feed {query_id or self.checkpoint}", batch_id)
            for output in outputs:
                output.reclaim()
            with scratch_scope(spark):
                handler(batch_df, load_id)

        writer = self.rows.writeStream.foreachBatch(run_batch).option(
            "checkpointLocation", self.checkpoint
        )
        if self.interval is None:
            return writer.trigger(availableNow=True).start()
        return writer.trigger(
            processingTime=f"{self.interval.total_seconds()} seconds"
        ).start()


@dataclass(frozen=True, kw_only=True)
class FolderFeed(Feed):
    """A feed of the files arriving in a folder. Spark's file source skips empty and hidden files, so ``rows`` is
    only a heartbeat that triggers batches, and each batch must ``claim`` its files."""

    folder: TaskFolder
    pattern: str = "*"

    def claim(self, load_id: Load, processed: DataFrame) -> FileListing:
        """Claim new files, plus those from the previous batch whose ``filename`` is not in ``processed``.

        Each file carries an ``attempt`` number. Claims are persisted with the checkpoint, so a replayed batch
        gets the same files, excluding those already processed.
        """
        claims = self._claims.read()
        all_files = list_files(
            self.rows.sparkSession, self.folder.address, self.pattern
        )
        new_files = all_files.join(claims, "filename", "left_anti").withColumn(
            "attempt", F.lit(1)
        )

        def get_pending_files(batch_id: int) -> DataFrame:
            claimed = (
                self._claims.read()
                .where(F.col("batch_no") == batch_id)
                .drop("batch_no")
            )
            return claimed.join(processed.select("filename"), "filename", "left_anti")

        retry_files = get_pending_files(load_id.sequence - 1).withColumn(
            "attempt", F.col("attempt") + 1
        )
        self._claims.append(
            new_files.unionByName(retry_files).withColumn(
                "batch_no", F.lit(load_id.sequence)
            ),
            load_id,
        )
        self._claims.reclaim()
        return FileListing(
            materialize(get_pending_files(load_id.sequence)), self.folder
        )

    @cached_property
    def _claims(self) -> ParquetTable:
        return self.own_table("claims").create(
            "filename string, size_bytes bigint, attempt int, batch_no bigint"
        )


def read_parquet_stream(
    spark: SparkSession,
    path: str,
    schema: str,
    files_per_batch: int = DEFAULT_FILES_PER_BATCH,
) -> DataFrame:
    """Read a folder of Parquet files, or a single Parquet file, as a stream."""
    parent, separator, name = path.rstrip("/").rpartition("/")
    # By default, Spark ignores files more than a week older than the newest file it has seen.
    reader = spark.readStream.options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )
    # The file source rejects a plain file path, but accepts a glob that matches only that file.
    return reader.schema(schema).parquet(f"{parent}{separator}{{{name}}}")


def create_folder_feed(
    spark: SparkSession,
    folder: str,
    checkpoint: str,
    interval: timedelta | None = None,
    pattern: str = "*",
) -> FolderFeed:
    """Create a feed of the files matching ``pattern`` that arrive in a folder, excluding subfolders."""
    task_folder = TaskFolder(Folder(spark, folder).address)
    return FolderFeed(
        _create_heartbeat_stream(spark),
        checkpoint,
        interval,
        folder=task_folder,
        pattern=pattern,
    )


def _create_heartbeat_stream(spark: SparkSession) -> DataFrame:
    """Create a stream that emits one row per micro-batch, with ``value`` incrementing from zero."""
    return spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
