"""Shuffle large numbers of 64-bit keys in compressed blocks, at a few bytes per key, several times less than rows.

Keys are hashes, so they are evenly distributed across equal-width range partitions.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import find

BLOCK_SCHEMA = "part int, size bigint, block binary"

# Sentinel partition for the block that maps a chunk's keys to their requesting slots. It bypasses the lookup.
_REQUESTERS_PARTITION = -1


def partition_into_blocks(
    keys: np.ndarray, columns: np.ndarray, num_partitions: int
) -> dict[str, pa.Array]:
    """Range-partition ``columns`` by the sorted ``keys`` into ``BLOCK_SCHEMA`` columns, one block per partition."""
    partition_ids, starts = np.unique(
        ((keys >> 32) + 2**31) * num_partitions >> 32, return_index=True
    )
    return _to_block_columns(partition_ids, np.split(columns, starts, axis=1)[1:])


def unpack_block(row: dict, num_columns: int) -> np.ndarray:
    """Decompress a ``BLOCK_SCHEMA`` row into its ``num_columns`` columns."""
    byte_planes = np.frombuffer(
        pa.decompress(row["block"], 8 * num_columns * row["size"], "zstd"), np.uint8
    ).reshape(8, -1)
    return (
        np.stack(byte_planes, axis=1).view(np.int64).reshape(num_columns, row["size"])
    )


def build_lookup_requests(
    keys: np.ndarray, slots: np.ndarray, num_partitions: int
) -> Iterator[dict[str, pa.Array]]:
    """Yield the lookup request blocks for a chunk of texts, where ``slots`` identifies the text each key came from.

    Keys are deduplicated within the chunk, so each is requested only once.
    """
    if len(keys):
        order = np.argsort(keys)
        keys = keys[order]
        is_new = np.concatenate([[True], keys[1:] != keys[:-1]])
        yield _to_block_columns(
            [_REQUESTERS_PARTITION], [np.stack([slots[order], is_new])]
        )
        yield partition_into_blocks(keys[is_new], keys[is_new][None], num_partitions)


def sum_lookup_values(
    requests_df: DataFrame, lookup_df: DataFrame, num_partitions: int
) -> DataFrame:
    """Sum each integer column of ``lookup_df`` over the requested keys, per ``chunk`` and ``slot``.

    ``requests_df`` holds the blocks from ``build_lookup_requests`` with their ``chunk``, and ``lookup_df`` has at most
    one row per ``key``. Each task keeps one partition of the lookup table in memory and streams that partition's
    request blocks. Each chunk receives its responses in request order.
    """
    value_cols = [name for name in lookup_df.columns if name != "key"]

    def look_up_values(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        buffered = [np.empty((len(value_cols) + 1, 0), np.int64)]
        keys = None
        values = None
        for batch in batches:
            entries, requests = (
                batch[: batch["chunk"].null_count],
                batch[batch["chunk"].null_count :],
            )
            buffered.append(
                np.stack(
                    [
                        entries[name].fill_null(0).to_numpy()
                        for name in ["key", *value_cols]
                    ]
                )
            )
            for request in requests.select(
                ["chunk", "part", "size", "block"]
            ).to_pylist():
                if keys is None:
                    lookup = np.concatenate(buffered, axis=1)
                    lookup = lookup[:, np.argsort(lookup[0])]
                    # Missing keys get index -1, which selects the appended column of zeros.
                    keys = lookup[0]
                    values = np.pad(lookup[1:], [(0, 0), (0, 1)])
                results = values[:, find(keys, unpack_block(request, 1)[0])]
                yield pa.record_batch(
                    {
                        "chunk": [request["chunk"]],
                        **_to_block_columns([request["part"]], [results]),
                    }
                )

    def sum_by_slot(chunk: pa.Table) -> pa.Table:
        requesters, *responses = chunk.sort_by("part").to_pylist()
        slots, is_new = unpack_block(requesters, 2)
        key_indices = np.cumsum(is_new) - 1
        num_slots = slots.max() + 1
        sums = {name: np.zeros(num_slots, np.int64) for name in value_cols}
        for name, values in zip(
            value_cols,
            np.concatenate(
                [unpack_block(row, len(value_cols)) for row in responses], axis=1
            ),
        ):
            np.add.at(sums[name], slots, values[key_indices])
        return pa.table(
            {
                "chunk": np.full(num_slots, requesters["chunk"]),
                "slot": np.arange(num_slots, dtype=np.int32),
                **sums,
            }
        )

    entries_df = lookup_df.withColumn(
        "part",
        F.expr(
            f"int(shiftright((shiftright(key, 32) + {2**31}) * {num_partitions}, 32))"
        ),
    )
    combined_df = entries_df.unionByName(
        requests_df.where(F.col("part") != _REQUESTERS_PARTITION),
        allowMissingColumns=True,
    )
    entries_first_df = combined_df.repartitionById(
        num_partitions, "part"
    ).sortWithinPartitions("chunk")
    responses_df = entries_first_df.mapInArrow(
        look_up_values, f"chunk bigint, {BLOCK_SCHEMA}"
    )
    schema = ", ".join(
        ["chunk bigint", "slot int", *(f"{name} bigint" for name in value_cols)]
    )
    return (
        responses_df.unionByName(
            requests_df.where(F.col("part") == _REQUESTERS_PARTITION)
        )
        .groupBy("chunk")
        .applyInArrow(sum_by_slot, schema)
    )


def _to_block_columns(
    partition_ids: np.ndarray | list[int], blocks: list[np.ndarray]
) -> dict[str, pa.Array]:
    return {
        "part": pa.array(partition_ids, pa.int32()),
        "size": pa.array([block.shape[1] for block in blocks], pa.int64()),
        "block": pa.array(map(_compress_columns, blocks), pa.binary()),
    }


def _compress_columns(columns: np.ndarray) -> bytes:
    """Byte-shuffle and compress integers. Grouping bytes by significance helps because high bytes are mostly zero."""
    byte_planes = (
        np.ascontiguousarray(columns, np.int64).view(np.uint8).reshape(-1, 8).T
    )
    return pa.compress(np.ascontiguousarray(byte_planes).ravel(), "zstd", asbytes=True)
