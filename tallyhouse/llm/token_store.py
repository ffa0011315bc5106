"""Store a corpus as a single sequence of token ids, split across files for model training::

    <folder>/files/<task>-<number>-<attempt>.tokens    data files, in the format defined by ``token_format``
    <folder>/manifest                                  ordered list of files and their offsets in the sequence

Each task attempt writes uniquely named files. The manifest is replaced atomically and lists only files from
committed attempts, so a lost executor or failed job never exposes a partially written corpus.
"""

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from tallyhouse.llm.batches import (
    to_binary_array,
    to_list_array,
    offsets,
    iter_slices_by_bytes,
)
from tallyhouse.llm.frames import share
from tallyhouse.llm.token_format import (
    TOKEN_ID_DTYPE,
    PackingSettings,
    TokenFile,
    TokenFileBuilder,
)
from tallyhouse.llm.tokenization import Tokenizer
from tallyhouse.operators.ordered import row_number, running_sum, scan
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions
from tallyhouse.sources.folders import Folder
from tallyhouse.sources.parquet_table import ParquetTable
from tallyhouse.sources.task_files import TaskFolder

# Roll over to a new file after the document that reaches this token count. Until then, the compressed file is
# buffered in memory.
IDS_PER_FILE = 1 << 25

_IDS_PER_BATCH = 1 << 21


class TokenStore:
    """A directory of token files on shared storage."""

    def __init__(self, spark: SparkSession, path: str):
        self._files = Folder(spark, f"{path.rstrip('/')}/files")
        self._manifest = ParquetTable(spark, f"{path.rstrip('/')}/manifest")

    def write(
        self,
        documents: DataFrame,
        tokenizer: Tokenizer,
        eos_token_id: int,
        packing: PackingSettings = PackingSettings(),
        file_ids: int = IDS_PER_FILE,
    ) -> None:
        """Tokenize each ``text`` in full, append ``eos_token_id``, and write the tokens in ascending ``doc_id`` order.

        A null or empty text produces only the EOS token. Null doc ids sort first, and rows with duplicate doc ids are
        all kept, ordered by text hash. Other columns are ignored, and empty input produces a store with no files.
        Files from previous writes are dropped from the manifest but are not deleted.
        """
        address = self._files.create().address
        shared_tokenizer = share(documents.sparkSession, tokenizer)

        def write_partition(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            partition_id = TaskContext.get().partitionId()
            folder = TaskFolder(address)
            encoded = (
                part
                for batch in batches
                for part in _encode_documents(
                    batch, shared_tokenizer.value, eos_token_id
                )
            )
            for file_idx, (builder, last_doc_id) in enumerate(
                _pack_documents_into_files(encoded, packing, file_ids)
            ):
                file_name = f"{partition_id:06}-{file_idx:04}-{uuid.uuid4().hex}.tokens"
                content = builder.finish()
                folder.write(file_name, content)
                metadata = [
                    partition_id << 32 | file_idx,
                    file_name,
                    builder.n_documents,
                    builder.n_tokens,
                    len(content),
                ]
                yield pa.record_batch(
                    [*([value] for value in metadata), last_doc_id],
                    metadata_schema.names,
                )

        # Shuffle before tokenizing: range partitioning samples its input, so everything upstream runs twice.
        texts_df = documents.select("doc_id", "text", F.xxhash64("text").alias("tie"))
        sorted_df = texts_df.repartitionByRange("doc_id", "tie").sortWithinPartitions(
            "doc_id", "tie"
        )
        metadata_schema = StructType.fromDDL(
            "place bigint, file string, n_documents bigint, n_tokens bigint, n_bytes bigint"
        )
        metadata_schema.add("last_doc_id", documents.schema["doc_id"].dataType)
        sanitized_df = sorted_df.select(
            "doc_id", F.make_valid_utf8("text").alias("text")
        )
        files_df = materialize(
            sanitized_df.mapInArrow(write_partition, metadata_schema).withColumn(
                "store", F.lit(0)
            )
        )
        manifest_df = scan(
            files_df,
            ["store"],
            ["place"],
            {"file_no": row_number(), "stop": running_sum("n_tokens")},
        )
        self._manifest.replace(
            manifest_df.selectExpr(
                "file_no", "stop - n_tokens AS start", *metadata_schema.names[1:]
            )
        )

    def manifest(self) -> DataFrame:
        """Return each ``file`` with its one-based ``file_no``, ``start`` token offset, sizes and ``last_doc_id``."""
        return self._manifest.read()

    def read(
        self, offset_range: range | None = None, packed: bool = False
    ) -> DataFrame:
        """Return one row per stored document, with ``doc_id``, ``start``, ``n_tokens`` and ``ids``.

        ``start`` is the document's token offset in the corpus. If ``packed`` is set, ``ids`` is a binary column of
        little-endian 32-bit integers instead of an array. ``offset_range`` limits the result to documents that start
        within it; only the files and chunks containing those documents are read and decompressed.
        """
        address = self._files.address
        manifest_df = self.manifest()
        offset_range = range(2**63 - 1) if offset_range is None else offset_range

        def read_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            folder = TaskFolder(address)
            for entry in (entry for batch in batches for entry in batch.to_pylist()):
                with folder.open(entry["file"]) as stream:
                    yield from _read_document_batches(
                        TokenFile(stream), entry["start"], offset_range, packed
                    )

        token_fields = StructType.fromDDL(
            f"start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
        )
        output_schema = StructType(
            [
                StructField("doc_id", manifest_df.schema["last_doc_id"].dataType),
                *token_fields,
            ]
        )
        num_partitions = get_shuffle_partitions(manifest_df.sparkSession)
        return (
            manifest_df.where(
                f"start < {offset_range.stop} AND start + n_tokens > {offset_range.start}"
            )
            .repartitionById(num_partitions, F.expr(f"int(file_no % {num_partitions})"))
            .select("file", "start")
            .mapInArrow(read_files, output_schema)
        )


def _encode_documents(
    batch: pa.RecordBatch, tokenizer: Tokenizer, eos_token_id: int
) -> Iterator[tuple]:
    """Tokenize a batch in slices, yielding (doc ids, token counts, concatenated token ids) for each slice."""
    for row_slice in iter_slices_by_bytes(batch["text"]):
        token_ids = tokenizer.encode(batch["text"][row_slice])
        bounds = token_ids.offsets.to_numpy()
        yield batch["doc_id"][row_slice], np.diff(bounds) + 1, np.insert(
            token_ids.values.to_numpy(), bounds[1:], eos_token_id
        )


def _pack_documents_into_files(
    encoded: Iterator[tuple], packing: PackingSettings, file_ids: int
) -> Iterator[tuple]:
    """Pack consecutive whole documents into files, yielding each builder and a one-element array of its last doc id."""
    builder = TokenFileBuilder(packing)
    for doc_ids, token_counts, token_ids in encoded:
        bounds, start = offsets(token_counts), 0
        while start < len(token_counts):
            stop = min(
                np.searchsorted(bounds, bounds[start] + file_ids - builder.n_tokens),
                len(token_counts),
            )
            # take() copies the doc ids, so the builder does not keep the entire text batch in memory.
            file_doc_ids = doc_ids.take(np.arange(start, stop))
            builder.add(
                file_doc_ids,
                token_counts[start:stop],
                token_ids[bounds[start] : bounds[stop]],
            )
            start, last_doc_id = stop, file_doc_ids[-1:]
            if builder.n_tokens >= file_ids:
                yield builder, last_doc_id
                builder = TokenFileBuilder(packing)
    if builder.n_tokens:
        yield builder, last_doc_id


def _read_document_batches(
    file: TokenFile, file_offset: int, offset_range: range, packed: bool
) -> Iterator[pa.RecordBatch]:
    doc_offsets = file_offset + file.bounds[:-1]
    start, end = np.searchsorted(doc_offsets, [offset_range.start, offset_range.stop])
    while start < end:
        stop = min(
            np.searchsorted(file.bounds, file.bounds[start] + _IDS_PER_BATCH), end
        )
        token_counts = np.diff(file.bounds[start : stop + 1])
        token_ids = file.read(file.bounds[start], file.bounds[stop])
        doc_tokens = (
            to_binary_array(token_ids, offsets(token_counts) * TOKEN_ID_DTYPE.itemsize)
            if packed
            else to_list_array(token_counts, token_ids.view(np.int32))
        )
        columns = [
            file.doc_ids[start:stop],
            doc_offsets[start:stop],
            token_counts,
            doc_tokens,
        ]
        yield pa.record_batch(columns, ["doc_id", "start", "n_tokens", "ids"])
        start = stop
