"""Read a folder of files as a DataFrame, regardless of file names and sizes.

The folder listing is materialized as a table of names and sizes, which is used to balance the bytes read per task.
Files are read in chunks. A file that is too large for a row still gets a size and a hash, and can be split into parts
or records in parallel.
"""

from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from fnmatch import fnmatchcase
from itertools import chain, groupby
from operator import itemgetter
from typing import Self

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema, to_arrow_schema

from tallyhouse.operators.joins import skew_join
from tallyhouse.operators.ordered import running_sum, scan
from tallyhouse.operators.spread import repartition_by_cost
from tallyhouse.scratch import materialize
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.task_files import OVERSIZED, TaskFolder, iter_record_batches

# Maximum size of a file, record or assembled document in one row. A task needs several times as much memory.
MAX_ROW_BYTES_SETTING = "spark.tallyhouse.maxRowBytes"
DEFAULT_MAX_ROW_BYTES = 128 << 20

BYTES_PER_TASK = 128 << 20

_CONTENT_FIELDS = {
    "content": pa.binary(),
    "fault": pa.string(),
    "read_error": pa.string(),
}
_LISTING_SCHEMA = pa.schema({"filename": pa.string(), "size_bytes": pa.int64()})
_FILES_SCHEMA = pa.schema(
    [
        *_LISTING_SCHEMA,
        ("modified_at", pa.timestamp("us")),
        ("sha256", pa.string()),
        *_CONTENT_FIELDS.items(),
    ]
)
_RANGE_KEYS = ["filename", "start"]
_RANGE_CONTENT_SCHEMA = pa.schema(
    {
        "filename": pa.string(),
        "start": pa.int64(),
        "place": pa.int64(),
        **_CONTENT_FIELDS,
    }
)


def get_max_row_bytes(spark: SparkSession) -> int:
    """Return the session's limit on content size per row, in bytes."""
    return int(spark.conf.get(MAX_ROW_BYTES_SETTING, str(DEFAULT_MAX_ROW_BYTES)))


def scan_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Read the files directly in ``folder`` that match the glob ``pattern``. See ``FileListing.read`` for the schema.

    Includes empty files and files whose names start with a dot or an underscore.
    """
    return FileListing.of(spark, folder, pattern).read()


def list_files(spark: SparkSession, folder: str, pattern: str = "*") -> DataFrame:
    """Return the ``filename`` and ``size_bytes`` of each file that ``scan_files`` would currently read.

    Invalid UTF-8 bytes in a file name are replaced with ``?``.
    """
    task_folder = TaskFolder(Folder(spark, folder).address)

    def list_matching_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matching = (
            (name.encode(errors="replace"), size)
            for name, size in task_folder.sizes()
            if fnmatchcase(name, pattern)
        )
        return iter_record_batches(
            (dict(zip(_LISTING_SCHEMA.names, entry)) for entry in matching),
            _LISTING_SCHEMA,
        )

    return materialize(
        spark.range(1, numPartitions=1).mapInArrow(
            list_matching_files, from_arrow_schema(_LISTING_SCHEMA)
        )
    )


@dataclass(frozen=True)
class FileListing:
    """A listing of files in a folder whose contents have not been read yet."""

    files: DataFrame
    """One row per distinct ``filename``, with its ``size_bytes``."""
    folder: TaskFolder

    @classmethod
    def of(cls, spark: SparkSession, folder: str, pattern: str = "*") -> Self:
        """Create a listing from the result of ``list_files``."""
        return cls(
            list_files(spark, folder, pattern),
            TaskFolder(Folder(spark, folder).address),
        )

    def where(self, condition: Column) -> Self:
        """Return the listing filtered by ``condition``."""
        return replace(self, files=self.files.where(condition))

    def read(self, most_bytes: int | None = None) -> DataFrame:
        """Return ``filename``, ``size_bytes``, ``modified_at`` (UTC), ``sha256`` and ``content`` as of read time.

        If ``content`` is null, ``fault`` and ``read_error`` give the reason. The fault is ``oversized`` if the file
        exceeds ``most_bytes`` (default: the session limit), in which case its metadata is still populated. It is
        ``missing`` if the file is not found or access is denied, and ``unavailable`` if a transient error persisted
        through all retries.
        """
        folder = self.folder
        most_bytes = (
            get_max_row_bytes(self.files.sparkSession)
            if most_bytes is None
            else most_bytes
        )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            names = (
                name for batch in batches for name in batch["filename"].to_pylist()
            )
            return iter_record_batches(
                ({"filename": name, **folder.read(name, most_bytes)} for name in names),
                _FILES_SCHEMA,
            )

        balanced_df = repartition_by_cost(
            self.files,
            ["filename"],
            F.col("size_bytes") + folder.opening_bytes,
            BYTES_PER_TASK,
        )
        return balanced_df.select("filename").mapInArrow(
            read_partition, from_arrow_schema(_FILES_SCHEMA, prefer_timestamp_ntz=True)
        )

    def describe(self) -> DataFrame:
        """Return the result of ``read`` without ``content``. Tasks do not buffer it, so no size limit applies."""
        is_read_error = F.col("fault") != OVERSIZED
        metadata_df = self.read(most_bytes=0).drop("content")
        return metadata_df.withColumns(
            {
                name: F.when(is_read_error, F.col(name))
                for name in ("fault", "read_error")
            }
        )

    def parts(self, part_bytes: int = 4 << 20) -> DataFrame:
        """Split files of any size into parts, keyed by ``filename`` and ``start``, with ``content`` or a ``fault``.

        Each part is ``part_bytes`` long except the last part of a file, which is shorter and may be empty.
        """
        folder = self.folder
        return self._by_range(
            part_bytes, lambda name, offsets: [folder.part(name, offsets)]
        ).drop("place")

    def records(
        self, separator: bytes, range_bytes: int = BYTES_PER_TASK // 4
    ) -> DataFrame:
        """Split files on ``separator`` into rows of ``filename``, 1-based ``record_no``, and ``content`` or a ``fault``.

        A file with n separators has n + 1 records. Byte ranges are read in parallel, and records are numbered using
        the record counts of the preceding ranges. If reading a range fails, its last row reports the fault.
        """
        if len(separator) != 1:
            raise ValueError("a separator is a single byte")
        folder = self.folder
        max_row_bytes = get_max_row_bytes(self.files.sparkSession)
        records_df = materialize(
            self._by_range(
                range_bytes,
                lambda name, offsets: folder.records(
                    name, separator, offsets, max_row_bytes
                ),
            )
        )
        counts_df = materialize(records_df.groupBy(*_RANGE_KEYS).count())
        joined_df = skew_join(
            records_df,
            scan(counts_df, ["filename"], ["start"], {"up_to": running_sum("count")}),
            _RANGE_KEYS,
        )
        return joined_df.selectExpr(
            "filename", "up_to - count + place + 1 AS record_no", *_CONTENT_FIELDS
        )

    def _by_range(
        self, range_bytes: int, range_reader: Callable[[str, range], Iterable[dict]]
    ) -> DataFrame:
        """Apply ``range_reader`` to each byte range, adding its ``start`` offset and each row's index as ``place``."""

        def read_range(filename: str, start: int) -> Iterator[dict]:
            rows = range_reader(filename, range(start, start + range_bytes))
            return (
                {"filename": filename, "start": start, "place": index, **row}
                for index, row in enumerate(rows)
            )

        def read_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            rows_per_range = (
                read_range(**range_key)
                for batch in batches
                for range_key in batch.to_pylist()
            )
            return iter_record_batches(
                chain.from_iterable(rows_per_range), _RANGE_CONTENT_SCHEMA
            )

        ranges_df = self.files.withColumn(
            "start", F.expr(f"explode(sequence(0L, size_bytes, {range_bytes}L))")
        )
        cost = F.expr(
            f"least(size_bytes - start, {range_bytes}) + {self.folder.opening_bytes}"
        )
        balanced_df = repartition_by_cost(
            ranges_df, _RANGE_KEYS, cost, BYTES_PER_TASK
        ).select(*_RANGE_KEYS)
        return balanced_df.mapInArrow(
            read_partition, from_arrow_schema(_RANGE_CONTENT_SCHEMA)
        )


def write_files(
    parts_df: DataFrame, folder: str, order_by: Sequence[str] = ()
) -> DataFrame:
    """Eagerly write each row's ``content`` to its ``filename``, which must not contain a slash.

    Each file comes from one row or, with ``order_by``, from any number of rows in the same partition. These rows are
    sorted and streamed to the file, so it never has to fit in memory. Returns the remaining columns of each file's
    first row, plus an ``is_new`` flag.
    """
    target = TaskFolder(Folder(parts_df.sparkSession, folder).create().address)
    output_schema = (
        parts_df.drop("content", *order_by).withColumn("is_new", F.lit(True)).schema
    )
    arrow_schema = to_arrow_schema(output_schema)

    def write_file(name: str, rows: Iterator[dict]) -> dict:
        if "/" in name:
            raise ValueError(f"{name} would not be directly in the folder")
        first_row = next(rows) | {"is_new": not target.contains(name)}
        with target.create(name) as stream:
            for content in chain(
                [first_row.pop("content")], map(itemgetter("content"), rows)
            ):
                stream.write(content)
        return first_row

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (row for batch in batches for row in batch.to_pylist())
        return iter_record_batches(
            (write_file(*group) for group in groupby(rows, itemgetter("filename"))),
            arrow_schema,
        )

    return materialize(
        (
            parts_df.sortWithinPartitions("filename", *order_by)
            if order_by
            else parts_df
        ).mapInArrow(write_partition, output_schema)
    )
