"""A compressed, random-access file format for token ids.

The documents' token ids are concatenated and split into fixed-size *chunks*. Each chunk is transposed into
*planes*, each holding one byte or bit position of all its ids, and every plane is stored as one checksummed
Zstandard frame. Ids are small integers and frequent tokens have the smallest, so high-order planes compress
well, and all-zero high-order planes are omitted. File layout::

    chunk data        the planes of each chunk, least significant first
    chunk index       Arrow stream: byte offset and plane sizes of each chunk
    document index    Arrow stream: id and token count of each document
    trailer           little-endian: offsets of the two indexes, tokens per chunk, bits per plane, magic bytes
"""

import io
import struct
from dataclasses import dataclass
from typing import BinaryIO

import numpy as np
import pyarrow as pa
import zstandard

from tallyhouse.llm.batches import offsets

TOKEN_ID_DTYPE = np.dtype("<u4")

_TRAILER_FORMAT = "<QQIB8s"
_TRAILER_BYTES = struct.calcsize(_TRAILER_FORMAT)
_MAGIC_BYTES = b"TOKPLN01"
_CHUNK_INDEX_SCHEMA = pa.schema(
    {"offset": pa.int64(), "plane_sizes": pa.list_(pa.int32())}
)


@dataclass(frozen=True)
class PackingSettings:
    """Chunking and compression settings for token files."""

    chunk_ids: int = 1 << 16
    """Number of token ids per chunk. A chunk is the smallest unit a reader can decompress."""
    plane_bits: int = 8
    """8 for byte planes, which suit Zstandard's byte-oriented coding, or 1 for bit planes."""
    level: int = 3
    """Zstandard compression level."""

    def __post_init__(self) -> None:
        if self.plane_bits not in (1, 8) or self.chunk_ids < 1:
            raise ValueError("a plane has 1 or 8 bits, and a chunk has at least one id")


class TokenFileBuilder:
    """In-memory builder for one token file. Chunks are compressed as they fill up."""

    def __init__(self, packing: PackingSettings):
        self.n_tokens = 0
        self._packing = packing
        self._compressor = zstandard.ZstdCompressor(
            level=packing.level, write_checksum=True
        )
        self._content = io.BytesIO()
        self._waiting = np.empty(0, TOKEN_ID_DTYPE)
        self._chunks: list[dict] = []
        self._documents: list[pa.RecordBatch] = []

    @property
    def n_documents(self) -> int:
        """Number of documents added so far."""
        return sum(map(len, self._documents))

    def add(
        self, doc_ids: pa.Array, token_counts: np.ndarray, token_ids: np.ndarray
    ) -> None:
        """Append documents, given their token counts and concatenated token ids."""
        self._documents.append(
            pa.record_batch(
                {"doc_id": doc_ids, "n_tokens": token_counts.astype(np.int64)}
            )
        )
        self.n_tokens += len(token_ids)
        self._waiting = np.concatenate(
            [self._waiting, token_ids.astype(TOKEN_ID_DTYPE)]
        )
        while len(self._waiting) >= self._packing.chunk_ids:
            self._write_chunk()

    def finish(self) -> bytes:
        """Finalize the file and return its bytes. Requires at least one document."""
        if len(self._waiting):
            self._write_chunk()
        index_offsets = []
        for index in (
            pa.Table.from_pylist(self._chunks, _CHUNK_INDEX_SCHEMA),
            pa.Table.from_batches(self._documents),
        ):
            index_offsets.append(self._content.tell())
            with pa.ipc.new_stream(self._content, index.schema) as writer:
                writer.write_table(index.combine_chunks())
        packing = self._packing
        self._content.write(
            struct.pack(
                _TRAILER_FORMAT,
                *index_offsets,
                packing.chunk_ids,
                packing.plane_bits,
                _MAGIC_BYTES,
            )
        )
        return self._content.getvalue()

    def _write_chunk(self) -> None:
        chunk, self._waiting = np.split(self._waiting, [self._packing.chunk_ids])
        frames = [
            self._compressor.compress(plane)
            for plane in _to_planes(chunk, self._packing.plane_bits)
        ]
        self._chunks.append(
            {"offset": self._content.tell(), "plane_sizes": list(map(len, frames))}
        )
        self._content.writelines(frames)


class TokenFile:
    """Reader for a token file. Raises ``ValueError`` if the file is truncated or a plane being read is corrupt."""

    def __init__(self, stream: BinaryIO):
        self._stream = stream
        trailer_pos = stream.seek(0, io.SEEK_END) - _TRAILER_BYTES
        trailer = self._bytes(trailer_pos, _TRAILER_BYTES) if trailer_pos >= 0 else b""
        if not trailer.endswith(_MAGIC_BYTES):
            raise ValueError("this is not a whole token file")
        chunk_index_pos, doc_index_pos, self._chunk_ids, self._plane_bits, _ = (
            struct.unpack(_TRAILER_FORMAT, trailer)
        )
        self._chunks = (
            pa.ipc.open_stream(
                self._bytes(chunk_index_pos, doc_index_pos - chunk_index_pos)
            )
            .read_all()
            .to_pylist()
        )
        doc_index = pa.ipc.open_stream(
            self._bytes(doc_index_pos, trailer_pos - doc_index_pos)
        ).read_all()
        self._decompressor = zstandard.ZstdDecompressor()
        self.doc_ids: pa.Array = doc_index["doc_id"].combine_chunks()
        self.bounds: np.ndarray = offsets(doc_index["n_tokens"].to_numpy())
        """Starting token offset of each document within the file, followed by the total token count."""

    def read(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids in ``[start, stop)``, reading only the chunks that overlap that range."""
        chunk_indices = range(
            start // self._chunk_ids,
            min(-(-stop // self._chunk_ids), len(self._chunks)),
        )
        base_offset = chunk_indices.start * self._chunk_ids
        return np.concatenate(
            [np.empty(0, TOKEN_ID_DTYPE), *map(self._chunk, chunk_indices)]
        )[start - base_offset : stop - base_offset]

    def _chunk(self, chunk_idx: int) -> np.ndarray:
        entry = self._chunks[chunk_idx]
        frames = io.BytesIO(self._bytes(entry["offset"], sum(entry["plane_sizes"])))
        try:
            planes = [
                self._decompressor.decompress(frames.read(size))
                for size in entry["plane_sizes"]
            ]
        except zstandard.ZstdError as error:
            raise ValueError(f"chunk {chunk_idx} is damaged") from error
        size = min(self._chunk_ids, self.bounds[-1] - chunk_idx * self._chunk_ids)
        return _from_planes(planes, size, self._plane_bits)

    def _bytes(self, offset: int, size: int) -> bytes:
        self._stream.seek(offset)
        return self._stream.read(size)


def _to_planes(token_ids: np.ndarray, plane_bits: int) -> list[np.ndarray]:
    shifted = (
        (token_ids >> shift).astype(np.uint8)
        for shift in range(0, int(token_ids.max()).bit_length(), plane_bits)
    )
    return [
        low_bytes if plane_bits == 8 else np.packbits(low_bytes & 1, bitorder="little")
        for low_bytes in shifted
    ]


def _from_planes(planes: list[bytes], num_tokens: int, plane_bits: int) -> np.ndarray:
    token_ids = np.zeros(num_tokens, TOKEN_ID_DTYPE)
    for plane_idx, plane in enumerate(planes):
        values = np.frombuffer(plane, np.uint8)
        values = (
            values
            if plane_bits == 8
            else np.unpackbits(values, count=num_tokens, bitorder="little")
        )
        token_ids |= values.astype(TOKEN_ID_DTYPE) << plane_idx * plane_bits
    return token_ids
