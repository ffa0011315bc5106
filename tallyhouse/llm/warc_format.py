"""Read and write individual WARC records and the HTTP responses they contain (ISO 28500, RFC 9112)."""

import base64
import hashlib
import io
import re
import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa

RECORD_END = "\r\n\r\n"

# Close to the row size limit. A larger declared block length or decompressed body is reported as malformed.
MAX_BLOCK_BYTES = 1 << 30

_READ_BYTES = 32 << 10
_ARROW_CODECS = {"br": "brotli", "zstd": "zstd"}
_GZIP_MAGIC = b"\x1f\x8b\x08"

_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_HEADER_CONTINUATION = re.compile(r"\r?\n[ \t]+")
_CHUNK_SIZE = re.compile(rb"(?:\r?\n)?([0-9A-Fa-f]+)[^\n]*\n")


class MalformedRecordError(ValueError):
    """Raised when a record cannot be parsed or decoded. The message gives the reason."""


@dataclass(frozen=True)
class Message:
    """A WARC record or HTTP response, consisting of a start line, header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    @classmethod
    def parse(cls, data: bytes) -> "Message":
        header, *body = _BLANK_LINE.split(data, maxsplit=1)
        first_line, *lines = _HEADER_CONTINUATION.sub(
            " ", header.decode(errors="replace")
        ).split("\n")
        split_lines = (line.partition(":") for line in lines)
        fields = [
            (name.strip(), value.strip()) for name, colon, value in split_lines if colon
        ]
        return cls(first_line.strip(), fields, b"".join(body))

    def by_name(self) -> dict[str, str]:
        """Return the header fields keyed by lowercase name, keeping the first value of any duplicate."""
        return {name.lower(): value for name, value in reversed(self.fields)}


def parse_record(data: bytes) -> Message:
    """Parse a WARC record, trimming its body to the declared ``Content-Length``."""
    record = Message.parse(data)
    if not record.first_line.startswith("WARC/"):
        raise MalformedRecordError("not a WARC record")
    length = _block_length(record)
    if length is None:
        raise MalformedRecordError("no valid Content-Length")
    if len(record.body) < length:
        raise MalformedRecordError("block is cut off")
    return Message(record.first_line, record.fields, record.body[:length])


def split_archive(file: io.BufferedReader) -> Iterator[bytes]:
    """Yield the records of a plain or gzipped archive.

    A corrupt section is yielded as a malformed record. Reading resumes at the next record or gzip member.
    """
    if not file.peek(len(_GZIP_MAGIC)).startswith(_GZIP_MAGIC):
        yield from _split_uncompressed(file)
    while file.peek(1):
        reader = _GzipMemberReader(file)
        try:
            yield from _split_uncompressed(io.BufferedReader(reader, _READ_BYTES))
        except (EOFError, zlib.error):
            yield b""
            _seek_gzip_start(file, reader.start + 1)


def format_header(fields: dict[str, str | None], block: bytes) -> str:
    """Format the WARC header for ``block``, including the trailing blank line. Fields set to None are omitted."""
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join(["WARC/1.1", *lines, f"Content-Length: {len(block)}", "", ""])


def digest(data: bytes) -> str:
    """Return the conventional WARC digest: a base32-encoded SHA-1 hash prefixed with ``sha1:``."""
    return "sha1:" + base64.b32encode(hashlib.sha1(data).digest()).decode()


def digest_matches(expected: str | None, data: bytes) -> bool | None:
    """Check a hex or base32 digest against ``data``. Return None if it is missing or its algorithm is unsupported."""
    algorithm, _, value = (expected or "").lower().partition(":")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, data).digest()
    return value == actual.hex() or value.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def decode_body(response: Message, max_bytes: int = MAX_BLOCK_BYTES) -> bytes:
    """Decode an HTTP body's transfer and content encodings. Decompression stops and raises beyond ``max_bytes``."""
    headers, body = response.by_name(), response.body
    encodings = f"{headers.get('content-encoding', '')},{headers.get('transfer-encoding', '')}".lower()
    for encoding in reversed(encodings.replace(",", " ").split()):
        if encoding == "chunked":
            body = _decode_chunked(body)
        elif encoding in ("gzip", "x-gzip", "deflate"):
            body = _inflate(body, max_bytes + 1)
        elif encoding in _ARROW_CODECS:
            body = _decompress(body, _ARROW_CODECS[encoding], max_bytes + 1)
        elif encoding != "identity":
            raise MalformedRecordError(f"unknown coding {encoding}")
        if len(body) > max_bytes:
            raise MalformedRecordError(f"body has more than {max_bytes} bytes")
    return body


class _GzipMemberReader(io.RawIOBase):
    """A reader for concatenated gzip members. Unlike ``GzipFile``, it tracks the current member's ``start`` offset."""

    def __init__(self, file: io.BufferedReader):
        self._file = file
        self._inflater = None
        self.start = file.tell()

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while True:
            offset = self._file.tell()
            data = self._file.read(_READ_BYTES)
            if self._inflater is None or self._inflater.eof:
                if not data:
                    return 0
                self._inflater, self.start = (
                    zlib.decompressobj(16 + zlib.MAX_WBITS),
                    offset,
                )
            decompressed = self._inflater.decompress(data, len(buffer))
            self._file.seek(
                -len(self._inflater.unused_data or self._inflater.unconsumed_tail),
                io.SEEK_CUR,
            )
            if decompressed:
                buffer[: len(decompressed)] = decompressed
                return len(decompressed)
            if not data:
                raise EOFError("gzip member is cut off")


def _seek_gzip_start(file: io.BufferedReader, offset: int) -> None:
    """Seek to the first gzip member at or after ``offset``, or to EOF if there is none."""
    file.seek(offset)
    buffer = b""
    while data := file.read(_READ_BYTES):
        buffer = buffer[1 - len(_GZIP_MAGIC) :] + data
        if (magic_index := buffer.find(_GZIP_MAGIC)) >= 0:
            file.seek(magic_index - len(buffer), io.SEEK_CUR)
            return


def _split_uncompressed(stream: io.BufferedReader) -> Iterator[bytes]:
    in_corrupt_section = False
    while line := stream.readline(_READ_BYTES):
        if line.startswith(b"WARC/"):
            header_lines = [line]
            while header_lines[-1].strip():
                header_lines.append(stream.readline())
            length = _block_length(Message.parse(b"".join(header_lines)))
            in_corrupt_section = length is None or length > MAX_BLOCK_BYTES
            yield b"".join(header_lines) + (
                b"" if in_corrupt_section else stream.read(length)
            )
        elif line.strip() and not in_corrupt_section:
            in_corrupt_section = True
            yield line


def _block_length(record: Message) -> int | None:
    content_length = record.by_name().get("content-length", "")
    return int(content_length) if re.fullmatch("[0-9]{1,10}", content_length) else None


def _decode_chunked(body: bytes) -> bytes:
    chunks, offset = [], 0
    while (size_match := _CHUNK_SIZE.match(body, offset)) and (
        size := int(size_match[1], 16)
    ):
        offset = min(size_match.end() + size, len(body))
        chunks.append(body[size_match.end() : offset])
    # Some crawlers store the dechunked body but leave the Transfer-Encoding header unchanged.
    return b"".join(chunks) if chunks or size_match else body


def _inflate(body: bytes, read_limit: int) -> bytes:
    for window_bits in (32 + zlib.MAX_WBITS, -zlib.MAX_WBITS):
        decompressor = zlib.decompressobj(window_bits)
        try:
            decompressed = decompressor.decompress(body, read_limit)
        except zlib.error:
            continue
        # Crawlers truncate long bodies, so accept incomplete streams.
        if decompressed or decompressor.eof or not body:
            return decompressed
    raise MalformedRecordError("body cannot be inflated")


def _decompress(body: bytes, codec: str, read_limit: int) -> bytes:
    decompressed = io.BytesIO()
    stream = pa.CompressedInputStream(pa.BufferReader(body), codec)
    try:
        while decompressed.tell() < read_limit and (chunk := stream.read(_READ_BYTES)):
            decompressed.write(chunk)
    except OSError as error:
        if not decompressed.tell():
            raise MalformedRecordError("body cannot be inflated") from error
    return decompressed.getvalue()
