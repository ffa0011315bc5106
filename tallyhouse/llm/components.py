"""Connected components of links between numbered nodes, in few jobs.

A loop of joins needs a pass for every halving of its largest component, and each pass leaves plans, broadcasts and
job records on the driver. So tasks first contract shares of the links in memory, however large or deep the components
within a share are. Only the bridges between shares are left to the loop.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.frames import Stored, join_lookup, store
from tallyhouse.operators.graph import connected_components
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize


def find_connected_components(links: Stored, links_per_share: int = 500_000) -> Stored:
    """Every ``node`` of the links (``src``, ``dst``) with its ``component``, the smallest node connected to it.

    ``links_per_share`` only says how many links a task holds at a time, to within a batch.
    """

    def contract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        share, size = [], 0
        for batch in batches:
            share.append(np.stack([batch["src"].to_numpy(), batch["dst"].to_numpy()]))
            if (size := size + len(batch)) >= links_per_share:
                yield _find_local_components(np.hstack(share))
                share, size = [], 0
        if size:
            yield _find_local_components(np.hstack(share))

    shares = math.ceil(links.size / links_per_share) or 1
    parts = store(
        links.rows.coalesce(shares).mapInArrow(
            contract, "node bigint, component bigint"
        )
    )
    if shares == 1:
        return parts
    # A node that occurs in several shares bridges its components there.
    lowest = materialize(
        parts.rows.groupBy("node").agg(F.min("component").alias("component"))
    )
    bridges = skew_join(
        parts.rows.toDF("node", "src"), lowest.toDF("node", "dst"), ["node"]
    ).where("src != dst")
    return merge_components(
        lowest,
        store(connected_components(materialize(bridges.drop("node").distinct()))),
    )


def merge_components(members: DataFrame, mergers: Stored) -> Stored:
    """Each ``node`` of either table with its ``component``. The nodes of ``mergers`` are components or new nodes."""
    merged = join_lookup(
        members,
        mergers.select("node AS component", "component AS merged"),
        ["component"],
        "left",
    )
    return store(
        merged.selectExpr("node", "coalesce(merged, component) AS component")
        .union(mergers.rows)
        .distinct()
    )


def _find_local_components(links: np.ndarray) -> pa.RecordBatch:
    """The ``node`` and ``component`` of links that stand in the columns of a matrix."""
    nodes, ends = np.unique(links, return_inverse=True)
    roots = np.arange(len(nodes))
    while (ends := ends[:, ends[0] != ends[1]]).size:
        np.minimum.at(roots, ends.max(axis=0), ends.min(axis=0))
        while ((further := roots[roots]) != roots).any():
            roots = further
        ends = roots[ends]
    return pa.record_batch([nodes, nodes[roots]], names=["node", "component"])
