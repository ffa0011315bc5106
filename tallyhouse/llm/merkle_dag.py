"""Merkle trees stored together as a content-addressed DAG that maps each node's digest to its children's digests.

A node's digest is the SHA-256 of its children's concatenated hex digests. Records are stored in *bundles*: subtrees a
few levels deep, keyed by their root digest. Building or traversing a tree therefore takes one shuffle per *tier* of
bundles instead of one per level, and identical subtrees are deduplicated.
"""

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import let, once
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize

PATH = "array<struct<before: array<string>, after: array<string>>>"
"""Schema of a proof path: the left and right siblings at each level of the path to a leaf."""

_RECORDS_SCHEMA = "array<struct<digest: string, children: array<string>>>"
_BUNDLE_KEY = ["digest", "levels"]


@dataclass(frozen=True)
class TreeLayout:
    """Branching factor and storage layout of a Merkle tree."""

    fanout: int = 2
    """Number of children per parent. The last parent of a level may have fewer, possibly just one."""
    bundle_levels: int = 6
    """Number of tree levels per bundle. Does not affect digests."""

    def __post_init__(self) -> None:
        if self.fanout < 2 or self.bundle_levels < 1:
            raise ValueError(
                "a node has room for at least two children, and a bundle has at least one level"
            )

    @property
    def span(self) -> int:
        """Maximum number of nodes directly below a bundle."""
        return self.fanout**self.bundle_levels

    def tiers(self, n_leaves: int) -> int:
        """Return the number of tiers needed for a tree with ``n_leaves`` leaves."""
        return next(
            n_tiers for n_tiers in range(1, 64) if self.span**n_tiers >= n_leaves
        )

    def levels(self, tier: int) -> Column:
        """Return the number of levels in ``tier`` for a tree of ``size`` leaves, or 0 if only one node remains."""
        subtree_sizes = (
            self.span**tier * self.fanout**level for level in range(self.bundle_levels)
        )
        return F.expr(
            " + ".join(f"int(size > {subtree_size})" for subtree_size in subtree_sizes)
        )


def grow(
    leaves_df: DataFrame, layout: TreeLayout, n_tiers: int
) -> tuple[DataFrame, DataFrame]:
    """Build Merkle trees from leaves with a ``tree`` id, tree ``size``, zero-based ``rank`` and ``digest``.

    Returns the roots (``tree``, ``size``, ``digest``) and the bundles (``tier``, ``digest``, ``levels``, ``records``).
    """
    nodes_df, bundle_dfs = leaves_df, []
    for tier in range(n_tiers):
        grouped_df = nodes_df.groupBy(
            "tree", "size", F.expr(f"rank div {layout.span} AS rank")
        ).agg(F.expr("sort_array(collect_list(struct(rank, digest))).digest AS row"))
        grouped_df = grouped_df.withColumn("levels", layout.levels(tier)).withColumn(
            "built", once(_hash_subtree(layout))
        )
        records_sql = "map_from_entries(array_distinct(built.records)) AS records"
        nodes_df = materialize(
            grouped_df.selectExpr(
                "tree", "size", "rank", "levels", "built.row[0] AS digest", records_sql
            )
        )
        bundle_dfs.append(
            nodes_df.select(
                F.lit(tier).alias("tier"), *_BUNDLE_KEY, "records"
            ).dropDuplicates(_BUNDLE_KEY)
        )
    return nodes_df.select("tree", "size", "digest"), reduce(
        DataFrame.union, bundle_dfs
    )


def trace_proof_paths(
    requests_df: DataFrame,
    roots_df: DataFrame,
    bundles_df: DataFrame,
    layout: TreeLayout,
    n_tiers: int,
) -> DataFrame:
    """Traverse each request's ``tree`` using the digits of its ``rank``, collecting the siblings at each level.

    ``roots_df`` holds each ``tree``'s ``size``, root ``digest`` and ``path`` prefix. Each request gets its leaf
    ``digest`` and the extended path, ordered root first; both are null for an unknown tree. Requests that share a
    rank prefix are deduplicated until their paths diverge, so the root does not become a hot key.
    """
    frontier_df = roots_df.selectExpr("tree", "0L AS rank", "size", "digest", "path")
    for tier in reversed(range(n_tiers)):
        tier_bundles_df = bundles_df.where(F.col("tier") == tier).drop("tier")
        subtrees_df = skew_join(
            frontier_df.withColumn("levels", layout.levels(tier)),
            tier_bundles_df,
            _BUNDLE_KEY,
        )
        tier_requests_df = (
            requests_df.selectExpr(
                "tree", f"rank div {layout.span**tier} AS rank"
            ).distinct()
            if tier
            else requests_df
        )
        joined_df = skew_join(
            tier_requests_df.withColumn("bundle", F.expr(f"rank div {layout.span}")),
            subtrees_df.withColumnRenamed("rank", "bundle"),
            ["tree", "bundle"],
            "left",
        )
        traversed_df = joined_df.withColumn("walk", once(_traverse_subtree(layout)))
        frontier_df = traversed_df.select(*tier_requests_df.columns, "size", "walk.*")
    return frontier_df.drop("size")


def compute_root_from_proof(leaf: Column | str, proof: Column | str) -> Column:
    """Compute the root digest from a leaf and its proof, ordered from leaf to root."""

    def hash_parent(digest: Column, siblings: Column) -> Column:
        return _hash_children(
            F.concat(siblings["before"], F.array(digest), siblings["after"])
        )

    return F.aggregate(proof, leaf, hash_parent)


def _hash_children(children: Column) -> Column:
    return F.sha2(F.array_join(children, ""), 256)


def _hash_subtree(layout: TreeLayout) -> Column:
    """Hash a ``row`` of nodes up by ``levels`` levels, returning the top ``row`` and the ``records`` of all new nodes."""

    def build_parent_level(acc: Column, _: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(acc["row"]), F.lit(layout.fanout))
        child_groups = F.transform(
            starts, lambda start: F.slice(acc["row"], start, layout.fanout)
        )
        records = F.transform(
            child_groups,
            lambda children: F.struct(
                _hash_children(children).alias("digest"), children.alias("children")
            ),
        )
        return let(
            records,
            lambda parents: _named_struct(
                row=parents["digest"], records=F.concat(parents, acc["records"])
            ),
        )

    initial_state = _named_struct(
        row=F.col("row"), records=F.array().cast(_RECORDS_SCHEMA)
    )
    return F.aggregate(
        F.array_repeat(F.lit(0), "levels"), initial_state, build_parent_level
    )


def _traverse_subtree(layout: TreeLayout) -> Column:
    """Traverse ``records`` using the last ``levels`` digits of ``rank``, returning the final ``digest`` and ``path``."""

    def descend(node: Column, place_value: Column) -> Column:
        child_index = (
            F.call_function("div", F.col("rank"), place_value) % layout.fanout
        ).cast("int")

        def select_child(children: Column) -> Column:
            siblings = _named_struct(
                before=F.slice(children, 1, child_index),
                after=F.slice(children, child_index + 2, layout.fanout),
            )
            return _named_struct(
                digest=F.get(children, child_index),
                path=F.array_append(node["path"], siblings),
            )

        return let(F.try_element_at("records", node["digest"]), select_child)

    place_values = F.lit(
        [layout.fanout**level for level in range(layout.bundle_levels)]
    )
    return F.aggregate(
        F.reverse(F.slice(place_values, 1, F.col("levels"))),
        F.struct("digest", "path"),
        descend,
    )


def _named_struct(**fields: Column) -> Column:
    return F.struct(*(value.alias(name) for name, value in fields.items()))
