"""Store one JSON file per document name, at a path derived from the name::

    <folder>/files/<name>-<digest>.json
    <folder>/index

Each task streams sorted elements to its own files, and a new document atomically replaces the previous
one. The index table tracks which names are current and which run created each file.
"""

import hashlib
import json
import re
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F

from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.files import FileListing, write_files
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.parquet_table import ParquetTable, Rollup
from tallyhouse.sources.task_files import TaskFolder

# A file name is a sanitized prefix of the document name plus a digest that prevents collisions between similar names.
_UNSAFE_CHARS_PATTERN = "[^A-Za-z0-9._-]"
_READABLE_PREFIX_LENGTH = 100
_DIGEST_LENGTH = 32

_INDEX_SCHEMA = "name string, is_current boolean, created_by string, revision bigint"
_LATEST_ENTRY_ROLLUP = Rollup.latest(
    ["name"], ["is_current", "created_by", "revision"], ["revision"]
)

_ELEMENT_ORDER = ["array_no", "position"]

# Maximum size in bytes of a single value in Arrow and Spark.
_MAX_STRING_LENGTH = 2**31 - 1024


@dataclass(frozen=True)
class JsonDocuments:
    """JSON objects of any size, each consisting of the same ``fixed`` members and one or more ``arrays``."""

    fixed: Mapping[str, object]
    arrays: Sequence[str]
    elements: DataFrame
    """One row per JSON-encoded ``element``, with its document ``name``, ``array_no`` and ``position``."""

    def parts(self) -> DataFrame:
        """Return each element and its surrounding JSON delimiters as ``content``, partitioned by file name."""
        fixed_json = "".join(
            f"{json.dumps(name)}:{json.dumps(value)},"
            for name, value in self.fixed.items()
        )
        first_opening, *other_openings = (
            f"{json.dumps(name)}:[" for name in self.arrays
        )
        delimiters = F.lit(
            [
                f"{{{fixed_json}{first_opening}",
                *(f"],{opening}" for opening in other_openings),
                "]}",
            ]
        )

        def concat_delimiters(from_array_no: Column, to_array_no: Column) -> Column:
            """Return the JSON text between two arrays. The document's start and end act as sentinel arrays."""
            return F.array_join(
                F.slice(delimiters, from_array_no + 2, to_array_no - from_array_no), ""
            )

        array_no = F.col("array_no")
        file_window = Window.partitionBy("filename").orderBy(*_ELEMENT_ORDER)
        prev_array_no = F.lag(array_no, 1, -1).over(file_window)
        prefix = F.when(prev_array_no == array_no, ",").otherwise(
            concat_delimiters(prev_array_no, array_no)
        )
        suffix = F.when(
            F.lead(array_no).over(file_window).isNull(),
            concat_delimiters(array_no, F.lit(len(self.arrays))),
        )
        content = (
            F.concat_ws("", prefix, "element", suffix).cast("binary").alias("content")
        )
        # An explicit partition count prevents adaptive query execution from coalescing the write tasks.
        num_partitions = get_shuffle_partitions(self.elements.sparkSession)
        partitioned_df = self.elements.withColumn(
            "filename", _file_name_column()
        ).repartition(num_partitions, "filename")
        return partitioned_df.select("name", "filename", *_ELEMENT_ORDER, content)


class JsonFolder:
    """A store of JSON documents keyed by a unique ``name``.

    When a name no longer has a document, its file is deleted if this instance created it. Files from other runs
    are never deleted; ``retired_files`` lists them.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._files = Folder(spark, f"{path.rstrip('/')}/files")
        self._index = ParquetTable(spark, f"{path.rstrip('/')}/index")
        self._run = uuid.uuid4().hex

    def replace(self, documents: JsonDocuments) -> None:
        """Replace all current documents with ``documents``."""
        self._write(documents, self._index.create(_INDEX_SCHEMA).read())

    def update(self, names_df: DataFrame, documents: JsonDocuments) -> None:
        """Rewrite only the files for the names in ``names_df``, retiring any of those names without a document."""
        self._write(
            documents, self._index.create(_INDEX_SCHEMA).read_matching(names_df)
        )

    def locate(self, name: str) -> str | None:
        """Return the path of the current document for ``name``, or None if there is none. Retired files are ignored."""
        if (
            not self._index.exists()
            or self._index.read()
            .where(F.col("name") == name)
            .where("is_current")
            .isEmpty()
        ):
            return None
        return f"{self._files.path}/{build_file_name(name)}"

    def read(self) -> DataFrame:
        """Return each current ``name`` with its JSON text as ``document``. Each document must fit in a row."""
        names_df = materialize(
            self._index.read()
            .where("is_current")
            .select("name", _file_name_column().alias("filename"))
        )
        listing = FileListing(
            names_df.withColumn("size_bytes", F.lit(0)), TaskFolder(self._files.address)
        )
        document_expr = "coalesce(string(content), raise_error(concat(filename, ': ', read_error))) AS document"
        return (
            listing.read(_MAX_STRING_LENGTH)
            .join(names_df, "filename")
            .selectExpr("name", document_expr)
        )

    def retired_files(self) -> DataFrame:
        """Return the ``path`` of each remaining file whose name is no longer current, for use by a retention policy."""
        retired_df = self._index.read().where(
            "NOT is_current AND created_by IS NOT NULL"
        )
        return retired_df.select(
            F.concat(F.lit(f"{self._files.path}/"), _file_name_column()).alias("path")
        )

    def reclaim(self) -> None:
        """Delete superseded index data written by this instance."""
        self._index.reclaim()

    def _write(self, documents: JsonDocuments, index_df: DataFrame) -> None:
        """Write the documents and update the index, retiring names in ``index_df`` that have no document."""
        written_df = write_files(documents.parts(), self._files.path, _ELEMENT_ORDER)
        is_from_this_run = F.col("created_by") == self._run
        self._remove(
            index_df.where(is_from_this_run).join(written_df, "name", "left_anti")
        )
        created_by = F.when(F.col("is_new"), self._run).when(
            F.col("is_new").isNotNull() | ~is_from_this_run,
            F.coalesce("created_by", F.lit("unknown")),
        )
        changes_df = written_df.join(
            index_df.where("created_by IS NOT NULL"), "name", "full"
        ).select(
            "name",
            F.col("is_new").isNotNull().alias("is_current"),
            created_by.alias("created_by"),
            F.lit(self._index.revision).cast("long").alias("revision"),
        )
        self._index.accumulate(changes_df, _LATEST_ENTRY_ROLLUP)

    def _remove(self, names_df: DataFrame) -> None:
        folder_uri = self._files.address

        def delete_files(rows: Iterator[Row]) -> None:
            task_folder = TaskFolder(folder_uri)
            for (filename,) in rows:
                task_folder.remove(filename)

        names_df.select(_file_name_column()).foreachPartition(delete_files)


def build_file_name(name: str) -> str:
    """Return the file name for a document name."""
    digest = hashlib.sha256(name.encode()).hexdigest()
    return f"{re.sub(_UNSAFE_CHARS_PATTERN, '_', name)[:_READABLE_PREFIX_LENGTH]}-{digest[:_DIGEST_LENGTH]}.json"


def _file_name_column() -> Column:
    prefix = F.substring(
        F.regexp_replace("name", _UNSAFE_CHARS_PATTERN, "_"), 1, _READABLE_PREFIX_LENGTH
    )
    return F.concat(
        prefix,
        F.lit("-"),
        F.substring(F.sha2("name", 256), 1, _DIGEST_LENGTH),
        F.lit(".json"),
    )
