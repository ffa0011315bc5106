"""Vectorized operations on small integer sets stored as compressed bitmaps.

Each set is a dense 4,096-bit bitmap or, if smaller, a sparse sorted array of 16-bit members. The byte length
identifies the encoding. These are the containers from Chambi, Lemire, Kaser and Godin, "Better bitmap performance
with Roaring bitmaps", 2016; a larger set is stored as a table with one container per integer range.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tallyhouse.llm.batches import get_bytes_and_offsets, to_binary_array, offsets

UNIVERSE_SIZE = 4096

_DENSE_BITMAP_BYTES = UNIVERSE_SIZE // 8
_MEMBER_DTYPE = np.dtype("<u2")


def compress(set_ids: np.ndarray, members: np.ndarray, num_sets: int) -> pa.BinaryArray:
    """Encode ``num_sets`` sets from parallel arrays of set ids and members, sorted by set id and then by member."""
    sizes = np.bincount(set_ids, minlength=num_sets)
    is_dense = sizes * _MEMBER_DTYPE.itemsize >= _DENSE_BITMAP_BYTES
    dense_indices = np.cumsum(is_dense) - 1
    sparse_indices = np.cumsum(~is_dense) - 1
    in_dense = is_dense[set_ids]
    bits = np.zeros((is_dense.sum(), _DENSE_BITMAP_BYTES), np.uint8)
    _set_bits(bits, dense_indices[set_ids[in_dense]], members[in_dense])
    dense = to_binary_array(
        bits.ravel(), np.arange(len(bits) + 1) * _DENSE_BITMAP_BYTES
    )
    sparse = to_binary_array(
        members[~in_dense].astype(_MEMBER_DTYPE),
        offsets(sizes[~is_dense]) * _MEMBER_DTYPE.itemsize,
    )
    return pa.concat_arrays([dense, sparse]).take(
        np.where(is_dense, dense_indices, len(dense) + sparse_indices)
    )


def decompress(sets: pa.BinaryArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the set ids and members that were passed to ``compress``, in no particular order."""
    dense_ids, bits, sparse_ids, members = _split_dense_and_sparse(sets)
    set_bits = np.flatnonzero(np.unpackbits(bits, bitorder="little").view(bool))
    return np.concatenate(
        [dense_ids[set_bits // UNIVERSE_SIZE], sparse_ids]
    ), np.concatenate([set_bits % UNIVERSE_SIZE, members])


def to_dense_words(sets: pa.BinaryArray) -> np.ndarray:
    """Convert each set to a dense row of 64-bit words for bitwise operations."""
    dense_ids, dense_bits, sparse_ids, members = _split_dense_and_sparse(sets)
    bits = np.zeros((len(sets), _DENSE_BITMAP_BYTES), np.uint8)
    bits[dense_ids] = dense_bits
    _set_bits(bits, sparse_ids, members)
    return bits.view(np.uint64)


def popcounts(words: np.ndarray) -> np.ndarray:
    """Return the cardinality of the set in each row of ``to_dense_words`` output."""
    return np.bitwise_count(words).sum(axis=1, dtype=np.int64)


def _split_dense_and_sparse(
    sets: pa.BinaryArray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Return the ids and bitmaps of the dense sets, then parallel arrays of set ids and members for the sparse sets."""
    sets = sets.cast(pa.binary())
    is_dense = pc.binary_length(sets).to_numpy() == _DENSE_BITMAP_BYTES
    bits, _ = get_bytes_and_offsets(sets.filter(is_dense))
    sparse_bytes, bounds = get_bytes_and_offsets(sets.filter(~is_dense))
    sparse_ids = np.repeat(
        np.flatnonzero(~is_dense), np.diff(bounds) // _MEMBER_DTYPE.itemsize
    )
    return (
        np.flatnonzero(is_dense),
        bits.reshape(-1, _DENSE_BITMAP_BYTES),
        sparse_ids,
        sparse_bytes.view(_MEMBER_DTYPE),
    )


def _set_bits(bits: np.ndarray, rows: np.ndarray, members: np.ndarray) -> None:
    # No bit is set twice, so ``add.at`` is equivalent to the much slower ``bitwise_or.at``.
    np.add.at(
        bits.reshape(-1),
        rows * _DENSE_BITMAP_BYTES + (members >> 3),
        np.uint8(1) << (members & 7).astype(np.uint8),
    )
