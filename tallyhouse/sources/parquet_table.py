"""Versioned Parquet tables with atomic commits.

Spark's overwrite mode deletes the old files before the new ones exist, and its append mode exposes a
load file by file. Here every write goes to a new folder and is committed by a small manifest that lists
the table's folders::

    <table>/data/<write id>/[table_part=<value>/]*.parquet
    <table>/versions/<number>.json

Writes never overwrite or delete files, so a failed job leaves the table unchanged and a running reader
keeps its snapshot. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import date, datetime
from itertools import accumulate, groupby
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tallyhouse.functions.times import timestamp_ntz_literal
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize, new_scratch_path
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.table import (
    Load,
    Retry,
    Table,
    create_empty_df,
    align_schema_by_name,
)

PARTITION_COLUMN = "table_part"
DEFAULT_BUCKETS = 8

# After an append, a partition's folders are compacted once this many are of a similar size.
FOLDERS_PER_COMPACTION = 8

# Folders of this size or larger do not benefit from compaction, unless the table has a rollup.
_LARGE_FOLDER_BYTES = 1 << 30


def by_day(column: str) -> str:
    """Return an expression that partitions a table by the calendar day of a timestamp column."""
    return f"CAST({column} AS date)"


def by_hash(column: str, num_buckets: int = DEFAULT_BUCKETS) -> str:
    """Return an expression that hash-partitions a table by ``column`` into a fixed number of buckets."""
    return f"pmod(xxhash64({column}), {num_buckets})"


@dataclass(frozen=True)
class Rollup:
    """An aggregation that groups rows by ``keys``, with a SQL aggregate for each remaining column.

    The aggregates must be order-independent and give the same result on partially aggregated rows.
    """

    keys: Sequence[str]
    aggregates: Mapping[str, str]

    @classmethod
    def latest(
        cls, keys: Sequence[str], columns: Sequence[str], order_by: Sequence[str]
    ) -> Self:
        """Keep the last row per key in ascending ``order_by`` order, which must break all ties between distinct rows."""
        sort_key = f"struct({', '.join(order_by)})"
        return cls(
            keys,
            {
                name: f"max_by(`{name}`, {sort_key})"
                for name in columns
                if name not in keys
            },
        )

    def __call__(self, rows: DataFrame) -> DataFrame:
        agg_exprs = (
            F.expr(aggregate).alias(name) for name, aggregate in self.aggregates.items()
        )
        return rows.groupBy(*self.keys).agg(*agg_exprs).select(*rows.columns)


@dataclass(frozen=True)
class _TableVersion:
    number: int
    schema: dict
    layout: str | None
    folders: list[str] = field(default_factory=list)
    loads: dict[str, int] = field(default_factory=dict)
    rollup: dict | None = None
    last_append: str | None = None

    @property
    def columns(self) -> StructType:
        return StructType.fromJson(self.schema)

    @property
    def part(self) -> Column:
        return F.expr(f"coalesce(CAST({self.layout} AS string), 'none')")

    def has(self, load: Load | None) -> bool:
        return load is not None and self.loads.get(load.name, -1) >= load.sequence


class ParquetTable(Table):
    """A versioned Parquet table stored in a folder.

    ``layout`` (``by_day`` or ``by_hash``) partitions a new table, so that a job reads and rewrites only
    the relevant partitions. An existing table keeps the layout it was created with.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: str | None = None,
        retry: Retry = Retry(),
    ):
        self.spark = spark
        self._folder = Folder(spark, path)
        self._layout = layout
        self._retry = retry

    @property
    def path(self) -> str:
        """The table's root path."""
        return self._folder.path

    @property
    def schema(self) -> StructType:
        return self._existing_version().columns

    @property
    def revision(self) -> int:
        """The current version number, incremented by every commit."""
        return self._existing_version().number

    def exists(self) -> bool:
        """Return whether the table has been created."""
        return self._folder.contains(_get_version_path(1))

    def create(self, schema: StructType | str) -> Self:
        if not self.exists():
            parsed_schema = (
                StructType.fromDDL(schema) if isinstance(schema, str) else schema
            )
            self._publish(self._version_for(parsed_schema), [])
        return self

    def read(self) -> DataFrame:
        version = self._existing_version()
        return self._read(version, version.folders)

    def read_after(self, column: str, start: datetime) -> DataFrame:
        version = self._existing_version()
        folders = version.folders
        if version.layout == by_day(column):
            folders = [
                folder
                for folder in folders
                if _parse_partition_value(folder) >= start.date().isoformat()
            ]
        return self._read(version, folders).where(
            F.col(column) > timestamp_ntz_literal(start)
        )

    def read_matching(self, keys_df: DataFrame) -> DataFrame:
        """Return the rows that match ``keys_df``, which must include the layout column and is evaluated twice.

        Only the matching partitions are scanned, and any rollup is applied only to the matching rows.
        """
        version = self._existing_version()
        return self._read(version, self._folders_holding(version, keys_df), keys_df)

    def append(self, rows: DataFrame, load: Load | None = None) -> None:
        self._append(rows, load, None)

    def accumulate(
        self, rows: DataFrame, rollup: Rollup, load: Load | None = None
    ) -> None:
        """Merge rows into the table using ``rollup``, as cheaply as an append (merge-on-read).

        New rows are stored alongside existing ones and aggregated with them on read or during compaction.
        The layout must depend only on key columns. An already committed ``load`` is skipped.
        """
        self._append(rollup(rows), load, asdict(rollup))

    def replace(self, rows: DataFrame, load: Load | None = None) -> None:
        version = self._version_for(rows.schema)
        if not version.has(load):
            self._publish(version, self._write(version, rows), load)

    def merge(
        self,
        rows: DataFrame,
        merge_fn: Callable[[DataFrame, DataFrame], DataFrame],
        load: Load | None = None,
    ) -> None:
        """Replace the partitions affected by ``rows`` with ``merge_fn(existing rows, rows)``.

        This suits daily partitioning, where a load touches few partitions. All rows that ``merge_fn`` needs to
        process together must be in those partitions. An already committed ``load`` is skipped.
        """
        version = self._version_for(rows.schema)
        if version.has(load):
            return
        rows = align_schema_by_name(rows, version.columns)
        if version.layout and version.folders:
            rows = materialize(rows)
        affected_folders = self._folders_holding(version, rows)
        self._exchange(
            version,
            affected_folders,
            merge_fn(self._read(version, affected_folders), rows),
            load,
        )

    def upsert(self, rows: DataFrame, keys: Sequence[str]) -> None:
        def upsert_rows(existing_df: DataFrame, updates_df: DataFrame) -> DataFrame:
            return skew_join(
                existing_df,
                updates_df.select(*keys),
                keys,
                "left_anti",
                nulls_match=True,
            ).unionByName(updates_df)

        self.merge(rows, upsert_rows)

    def revise_day(
        self, rows: DataFrame, keys: Sequence[str], column: str, day: date
    ) -> None:
        version = self._existing_version()
        if version.layout == by_day(column):
            self._exchange(
                version,
                [
                    name
                    for name in version.folders
                    if _parse_partition_value(name) == day.isoformat()
                ],
                rows,
            )
        else:
            self.upsert(rows, keys)

    def truncate(self) -> None:
        self._publish(self._existing_version(), [])

    def maintain(self) -> None:
        """Compact each partition's small folders into one with few files, then ``reclaim``. The data is unchanged."""
        self._merge_folders(len, least=2)
        self.reclaim()

    def reclaim(self) -> None:
        """Delete data written by this instance that the current version no longer references.

        This invalidates DataFrames that read earlier versions. Data written by other runs is never deleted;
        ``unused_folders`` lists it.
        """
        if self._folder.made and self.exists():
            for folder in self._unused_among(self._folder.made):
                self._folder.remove_own(folder)

    def unused_folders(self) -> list[str]:
        """List unreferenced folders from superseded or failed writes, for a retention policy to delete.

        Call this only when no writer is active: an in-progress write is indistinguishable from a failed one.
        """
        write_folders = [f"data/{name}" for name in self._folder.names("data")]
        return [f"{self.path}/{folder}" for folder in self._unused_among(write_folders)]

    def stored_rows(self) -> DataFrame:
        """Read all data files, including unreferenced ones, adding each row's source path as ``file``."""
        if not self._folder.contains("data"):
            return self.read().withColumn("file", F.lit(""))
        df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/data", recursiveFileLookup=True
        )
        return df.withColumn("file", F.col("_metadata.file_path"))

    def _append(self, rows: DataFrame, load: Load | None, rollup: dict | None) -> None:
        # An attempt can fail after committing, so retries need an ID to be idempotent even when no load is given.
        append_id = uuid.uuid4().hex

        def attempt_append() -> None:
            version = self._version_for(rows.schema)
            if not version.has(load) and version.last_append != append_id:
                version = replace(
                    version, rollup=rollup or version.rollup, last_append=append_id
                )
                self._publish(
                    version, version.folders + self._write(version, rows), load
                )
            self._merge_folders(
                _count_compaction_candidates, least=FOLDERS_PER_COMPACTION
            )

        self._retry.run(attempt_append)

    def _merge_folders(
        self, count_candidates: Callable[[list[int]], int], least: int
    ) -> None:
        """Compact each partition's smallest folders into one, if ``count_candidates`` selects ``least`` or more."""
        version = self._existing_version()
        folders_to_compact = []
        for _, partition_folders in groupby(
            sorted(version.folders, key=_parse_partition_value), _parse_partition_value
        ):
            if len(folders := list(partition_folders)) >= least:
                folders_by_size = sorted(
                    (self._folder.size_of(name), name) for name in folders
                )
                count = count_candidates(
                    [
                        size
                        for size, _ in folders_by_size
                        if version.rollup or size < _LARGE_FOLDER_BYTES
                    ]
                )
                folders_to_compact += [
                    name for _, name in folders_by_size[:count] if count >= least
                ]
        if folders_to_compact:
            self._exchange(
                version,
                folders_to_compact,
                self._read(version, folders_to_compact).hint("rebalance"),
            )

    def _folders_holding(self, version: _TableVersion, rows: DataFrame) -> list[str]:
        """Return the folders of the partitions that ``rows`` map to."""
        if not (version.layout and version.folders):
            return version.folders
        partition_values = {
            value for (value,) in rows.select(version.part).distinct().collect()
        }
        return [
            folder
            for folder in version.folders
            if _parse_partition_value(folder) in partition_values
        ]

    def _unused_among(self, write_folders: Sequence[str]) -> list[str]:
        """Return the unreferenced ``write_folders``, plus the unreferenced partitions of partly referenced ones."""
        referenced = set(self._existing_version().folders)
        referenced_parents = {folder.rpartition("/")[0] for folder in referenced}
        candidates = (
            self._partitions_in(folder) if folder in referenced_parents else [folder]
            for folder in write_folders
        )
        return sorted(
            folder
            for folders in candidates
            for folder in folders
            if folder not in referenced
        )

    def _read(
        self,
        version: _TableVersion,
        folders: Sequence[str],
        keys_df: DataFrame | None = None,
    ) -> DataFrame:
        if not folders:
            return create_empty_df(self.spark, version.columns)
        df = self.spark.read.schema(version.columns).parquet(
            *(f"{self.path}/{name}" for name in folders)
        )
        if keys_df is not None:
            df = skew_join(df, keys_df, keys_df.columns, "left_semi", nulls_match=True)
        is_compacted = len(set(map(_parse_partition_value, folders))) == len(folders)
        return (
            Rollup(**version.rollup)(df) if version.rollup and not is_compacted else df
        )

    def _write(self, version: _TableVersion, rows: DataFrame) -> list[str]:
        rows = align_schema_by_name(rows, version.columns)
        folder = self._folder.fresh_name("data/")
        if not version.layout:
            rows.write.parquet(f"{self.path}/{folder}")
            return [folder]
        # Rebalancing avoids small files and splits skewed partitions across tasks.
        partitioned_df = rows.withColumn(PARTITION_COLUMN, version.part).hint(
            "rebalance", PARTITION_COLUMN
        )
        partitioned_df.write.partitionBy(PARTITION_COLUMN).parquet(
            f"{self.path}/{folder}"
        )
        return self._partitions_in(folder)

    def _exchange(
        self,
        version: _TableVersion,
        old_folders: Sequence[str],
        rows: DataFrame,
        load: Load | None = None,
    ) -> None:
        """Commit a new version that replaces ``old_folders`` with ``rows``."""
        self._publish(
            version,
            sorted(set(version.folders) - set(old_folders))
            + self._write(version, rows),
            load,
        )

    def _partitions_in(self, folder: str) -> list[str]:
        return [
            f"{folder}/{name}"
            for name in self._folder.names(folder)
            if name.startswith(f"{PARTITION_COLUMN}=")
        ]

    def _publish(
        self, base_version: _TableVersion, folders: list[str], load: Load | None = None
    ) -> None:
        loads = base_version.loads | ({load.name: load.sequence} if load else {})
        version = replace(
            base_version, number=base_version.number + 1, folders=folders, loads=loads
        )
        self._folder.publish_text(
            _get_version_path(version.number), json.dumps(asdict(version), indent=1)
        )

    def _version_for(self, schema: StructType) -> _TableVersion:
        """Return the current version, or an empty initial version with ``schema`` if the table does not exist."""
        if self.exists():
            return self._existing_version()
        if set(self._folder.names(".")) - {"data", "versions"}:
            raise ValueError(
                f"{self.path} holds other files, which a table created there would hide"
            )
        return _TableVersion(0, schema.toNullable().jsonValue(), self._layout)

    def _existing_version(self) -> _TableVersion:
        # Version numbers are contiguous, so binary search finds the latest without an expensive directory listing.
        low, high = 0, 1
        while self._folder.contains(_get_version_path(high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._folder.contains(_get_version_path(mid)):
                low = mid
            else:
                high = mid
        if not low:
            raise FileNotFoundError(f"there is no table in {self.path}")
        return _TableVersion(
            **json.loads(self._folder.read_text(_get_version_path(low)))
        )


def create_scratch_table(
    spark: SparkSession, purpose: str, layout: str | None = None
) -> ParquetTable:
    """Return a new table in the cluster's shared scratch folder, for a job run only to inspect its result."""
    return ParquetTable(spark, new_scratch_path(spark, purpose), layout)


def _count_compaction_candidates(sizes: list[int]) -> int:
    """Return the length of the longest prefix of ascending ``sizes`` that totals at least twice its largest size.

    This limits write amplification: a row is rewritten only a logarithmic number of times as more loads arrive.
    """
    eligible_counts = (
        count
        for count, total in enumerate(accumulate(sizes), 1)
        if total >= 2 * sizes[count - 1]
    )
    return max(eligible_counts, default=0)


def _get_version_path(version_number: int) -> str:
    return f"versions/{version_number:010d}.json"


def _parse_partition_value(folder: str) -> str:
    return folder.partition("=")[2]
