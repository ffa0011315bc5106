"""Words of many texts at once, as arrays, for the operators that work on Arrow batches inside tasks."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# The working arrays take about thirty times the bytes of their texts.
MAX_SLICE_BYTES = 2 << 20


def iter_slices_by_bytes(
    texts: pa.Array, most_bytes: int = MAX_SLICE_BYTES
) -> Iterator[slice]:
    """Consecutive ranges of whole texts with about ``most_bytes`` each."""
    sizes = pc.binary_length(texts).fill_null(0).to_numpy().astype(np.int64)
    piece_of_text = (np.cumsum(sizes) - sizes) // most_bytes
    starts = np.flatnonzero(np.diff(piece_of_text, prepend=-1)).tolist()
    return map(slice, starts, [*starts[1:], len(texts)])


@dataclass(frozen=True)
class Words:
    """The words of some texts, laid end to end. They are split at ASCII white space, with A-Z in lower case."""

    vocabulary: pa.Array
    """The distinct words."""
    codes: np.ndarray
    """For each word, its place in the vocabulary."""
    counts: np.ndarray
    """For each text, its number of words. A null text has none."""

    @classmethod
    def of(cls, texts: pa.Array) -> "Words":
        parts = pc.ascii_split_whitespace(pc.ascii_lower(texts))
        flat = parts.flatten()
        is_word = pc.not_equal(flat, "")
        encoded = flat.filter(is_word).dictionary_encode()
        owners = pc.list_parent_indices(parts).filter(is_word).to_numpy()
        return cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            np.bincount(owners, minlength=len(texts)),
        )

    def owners(self) -> np.ndarray:
        """For each word, the number of its text."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


def hashes(strings: pa.Array) -> np.ndarray:
    """A 64-bit hash of each string."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def splitmix64(values: np.ndarray) -> np.ndarray:
    """64-bit numbers mapped one to one onto numbers that look random (the SplitMix64 finalizer)."""
    values = (values ^ (values >> 30)) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> 27)) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> 31)


def offsets(counts: np.ndarray) -> np.ndarray:
    """Where runs of the given lengths start when laid end to end, and then where the last one ends."""
    return np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def places(counts: np.ndarray) -> np.ndarray:
    """For each item of runs of the given lengths, its place within its run."""
    bounds = offsets(counts)
    return np.arange(bounds[-1]) - np.repeat(bounds[:-1], counts)


def find(ordered: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """The place of each wanted value in an ascending array, or -1."""
    if not len(ordered):
        return np.full(len(wanted), -1)
    nearest = np.minimum(np.searchsorted(ordered, wanted), len(ordered) - 1)
    return np.where(ordered[nearest] == wanted, nearest, -1)


def to_list_array(counts: np.ndarray, values: pa.Array | np.ndarray) -> pa.ListArray:
    """Values cut into lists of the given lengths."""
    return pa.ListArray.from_arrays(offsets(counts).astype(np.int32), values)


def get_bytes_and_offsets(values: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of values laid end to end, and where each value starts, followed by where the last one ends."""
    _, bounds, data = values.buffers()
    bounds = np.frombuffer(bounds, np.int32)[
        values.offset : values.offset + len(values) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]],
        bounds - bounds[0],
    )


def to_binary_array(data: np.ndarray, bounds: np.ndarray) -> pa.BinaryArray:
    """The bytes of an array between each two consecutive ``bounds``, without copying them."""
    buffers = [
        None,
        pa.py_buffer(bounds.astype(np.int32)),
        pa.py_buffer(np.ascontiguousarray(data).view(np.uint8)),
    ]
    return pa.Array.from_buffers(pa.binary(), len(bounds) - 1, buffers)
