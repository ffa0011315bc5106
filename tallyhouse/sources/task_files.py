"""Per-file I/O for executor tasks, on a shared mount or any store with an Arrow file system.

Spark's built-in readers skip some files and its writers generate their own file names, so neither works when
every file must be processed or looked up by name.
"""

import errno
import hashlib
import io
import os
import sys
import time
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import cached_property

import pyarrow as pa
from pyarrow import fs
from pyspark import cloudpickle

# Pickle this module by value so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

# Read failure types: a permanent error, a transient error, or content over the row size limit.
MISSING = "missing"
UNAVAILABLE = "unavailable"
OVERSIZED = "oversized"

_PERMANENT_ERRORS = (
    FileNotFoundError,
    PermissionError,
    IsADirectoryError,
    NotADirectoryError,
)
_PERMANENT_ERRNOS = (errno.ELOOP, errno.ENAMETOOLONG)

_ROWS_PER_BATCH = 10_000
_BYTES_PER_BATCH = 16 << 20

# Opening a file costs a system call on a mount, but a network request on any other store.
_MOUNT_OPEN_COST_BYTES = 16 << 10
_STORE_OPEN_COST_BYTES = 256 << 10


@dataclass(frozen=True)
class TaskFolder:
    """Access to the top-level files of a folder, given its fully qualified URI (see ``Folder.address``)."""

    address: str
    attempts: int = 4
    """Maximum consecutive attempts for a read that fails with a transient error, such as a timeout."""
    wait_seconds: float = 0.5
    """Backoff before the first retry. Doubles with each subsequent retry."""
    chunk_bytes: int = 4 << 20
    """Number of bytes per read. On an object store, each read is one request."""

    @property
    def opening_bytes(self) -> int:
        """Estimated cost of opening a file, as the bytes that could be read and hashed in the same time."""
        return _MOUNT_OPEN_COST_BYTES if self._is_mounted else _STORE_OPEN_COST_BYTES

    def sizes(self) -> Iterator[tuple[str, int]]:
        """Yield the name and size of each entry, excluding subfolders. Unknown sizes are reported as zero."""
        filesystem, path = self._store
        if self._is_mounted:
            with os.scandir(path) as entries:
                yield from filter(None, map(_get_name_and_size, entries))
        else:
            entries = filesystem.get_file_info(fs.FileSelector(path))
            yield from (
                (entry.base_name, entry.size) for entry in entries if entry.is_file
            )

    def contains(self, name: str) -> bool:
        """Return whether the named file exists."""
        filesystem, path = self._store
        return filesystem.get_file_info(f"{path}/{name}").is_file

    def open(self, name: str) -> io.BufferedReader:
        """Open a file as a seekable stream."""
        filesystem, path = self._store
        return io.BufferedReader(
            filesystem.open_input_file(f"{path}/{name}"), self.chunk_bytes
        )

    def fetch(self, name: str, offset: int, size: int) -> bytes:
        """Read up to ``size`` bytes starting at ``offset``, without retrying."""
        filesystem, path = self._store
        with filesystem.open_input_file(f"{path}/{name}") as file:
            return file.read_at(size, offset)

    def read(self, name: str, most_bytes: int) -> dict:
        """Return a file's ``modified_at``, ``size_bytes``, ``sha256`` and ``content``.

        Failures are reported in ``fault`` and ``read_error``. A file larger than ``most_bytes`` still has its size
        and hash computed, but its content is not held in memory.
        """
        digest, size, chunks = hashlib.sha256(), 0, []
        try:
            info = self._patiently(self._about, name)
            for chunk in self._chunks(name, range(info.size)):
                digest.update(chunk)
                size += len(chunk)
                chunks += [chunk] if info.size <= most_bytes else []
        except OSError as error:
            return _build_error_result(error)
        content = (
            {"content": b"".join(chunks)}
            if info.size <= most_bytes
            else _build_oversized_result(most_bytes)
        )
        return {
            "modified_at": info.mtime,
            "size_bytes": size,
            "sha256": digest.hexdigest(),
            **content,
        }

    def part(self, name: str, offsets: range) -> dict:
        """Return the ``content`` of a byte range of a file, or the ``fault`` on failure."""
        try:
            size = self._patiently(self._about, name).size
            return {
                "content": b"".join(
                    self._chunks(name, range(offsets.start, min(offsets.stop, size)))
                )
            }
        except OSError as error:
            return _build_error_result(error)

    def records(
        self, name: str, separator: bytes, byte_range: range, most_bytes: int
    ) -> Iterator[dict]:
        """Yield the ``content``, or the ``fault`` on failure, of each record that starts within ``byte_range``.

        Records start at the beginning of the file and after each single-byte ``separator``. The last record is read
        in full even if it extends past the range, so adjacent ranges yield every record exactly once.
        """
        offset = max(byte_range.start - 1, 0)
        parts = [] if byte_range.start == 0 else None
        size = 0
        try:
            for chunk in self._chunks(
                name, range(offset, self._patiently(self._about, name).size)
            ):
                for index, segment in enumerate(chunk.split(separator)):
                    if index:
                        if parts is not None:
                            yield {"content": b"".join(parts)}
                        offset, parts, size = (
                            offset + 1,
                            [] if offset + 1 in byte_range else None,
                            0,
                        )
                    offset, size = offset + len(segment), size + len(segment)
                    if parts is not None and size > most_bytes:
                        yield _build_oversized_result(most_bytes)
                        parts = None
                    if parts is not None:
                        parts.append(segment)
                    elif offset >= byte_range.stop:
                        return
        except OSError as error:
            yield _build_error_result(error)
        else:
            yield from [] if parts is None else [{"content": b"".join(parts)}]

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Open a stream for an atomic write. Readers see the old content until the block exits without an error."""
        filesystem, path = self._store
        temp_name = f".{uuid.uuid4().hex}.draft"
        try:
            with filesystem.open_output_stream(
                f"{path}/{temp_name}", compression=None, buffer_size=1 << 16
            ) as stream:
                yield stream
            filesystem.move(f"{path}/{temp_name}", f"{path}/{name}")
        except BaseException:
            self.remove(temp_name)
            raise

    def write(self, name: str, content: bytes) -> None:
        """Atomically create or overwrite a file."""
        with self.create(name) as stream:
            stream.write(content)

    def remove(self, name: str) -> None:
        """Delete a file if it exists; an earlier attempt may already have deleted it."""
        filesystem, path = self._store
        if self.contains(name):
            filesystem.delete_file(f"{path}/{name}")

    @property
    def _is_mounted(self) -> bool:
        return self.address.startswith("file:")

    @cached_property
    def _store(self) -> tuple[fs.FileSystem, str]:
        if self._is_mounted:
            return fs.LocalFileSystem(), self.address.removeprefix("file:")
        return fs.FileSystem.from_uri(self.address.replace("s3a://", "s3://", 1))

    def _about(self, name: str) -> fs.FileInfo:
        filesystem, path = self._store
        info = filesystem.get_file_info(f"{path}/{name}")
        if not info.is_file:
            raise FileNotFoundError("not a regular file")
        return info

    def _chunks(self, name: str, offsets: range) -> Iterator[bytes]:
        """Yield a byte range in chunks, each retried separately so an error does not restart a large read."""
        for offset in offsets[:: self.chunk_bytes]:
            yield self._patiently(
                self.fetch, name, offset, min(self.chunk_bytes, offsets.stop - offset)
            )

    def _patiently(self, func: Callable, *args: object):
        for attempt in range(self.attempts - 1):
            try:
                return func(*args)
            except OSError as error:
                if _is_permanent_error(error):
                    raise
                time.sleep(self.wait_seconds * 2**attempt)
        return func(*args)


def iter_record_batches(
    rows: Iterable[dict], schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    """Group rows into Arrow record batches, bounded by row count and total ``content`` size."""
    buffer, buffer_bytes = [], 0
    for row in rows:
        buffer.append(row)
        buffer_bytes += len(row.get("content", b""))
        if buffer_bytes >= _BYTES_PER_BATCH or len(buffer) >= _ROWS_PER_BATCH:
            yield pa.RecordBatch.from_pylist(buffer, schema)
            buffer, buffer_bytes = [], 0
    yield pa.RecordBatch.from_pylist(buffer, schema)


def _get_name_and_size(entry: os.DirEntry) -> tuple[str, int] | None:
    try:
        return None if entry.is_dir() else (entry.name, entry.stat().st_size)
    except OSError:
        return entry.name, 0


def _is_permanent_error(error: OSError) -> bool:
    return isinstance(error, _PERMANENT_ERRORS) or error.errno in _PERMANENT_ERRNOS


def _build_error_result(error: OSError) -> dict:
    return {
        "fault": MISSING if _is_permanent_error(error) else UNAVAILABLE,
        "read_error": str(error),
    }


def _build_oversized_result(most_bytes: int) -> dict:
    return {
        "fault": OVERSIZED,
        "read_error": f"more than the {most_bytes} bytes that a row may hold",
    }
