"""Merkle manifests: a single root digest for a dataset, with a short inclusion proof for each row.

Each row is a leaf. A group's leaves, sorted by key, form a tree whose root is the group's *subroot*. The subroots,
sorted by group, are hashed into the dataset's *root*. Rows are hashed map-side, so digests are shuffled instead of texts.
"""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.frames import with_global_index
from tallyhouse.llm.merkle_dag import (
    PATH,
    TreeLayout,
    trace_proof_paths,
    compute_root_from_proof,
    grow,
)
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize
from tallyhouse.sources.folders import Folder

_TABLES = ["leaves", "groups", "top", "group_bundles", "root_bundles"]
_HEADER_FILE = "manifest.json"


@dataclass(frozen=True)
class ManifestSpec:
    """The columns that a manifest hashes, groups by and sorts by."""

    columns: Sequence[str]
    """Columns included in the leaf digest."""
    group: str
    key: str

    def leaf(self) -> Column:
        """Return the row's digest. Each column is encoded as ``<byte length>:<text>``, or as ``-`` if null."""
        values = (F.col(name).cast("string") for name in self.columns)
        length_prefixed = (
            F.concat(F.octet_length(value).cast("string"), F.lit(":"), value)
            for value in values
        )
        return F.sha2(
            F.concat(*(F.coalesce(field, F.lit("-")) for field in length_prefixed)), 256
        )


@dataclass(frozen=True)
class Manifest:
    """Merkle trees and metadata returned by ``build_manifest``."""

    coverage: ManifestSpec
    shape: TreeLayout
    root: str | None
    n_groups: int
    largest_group: int
    leaves: DataFrame
    """Each row's ``key``, ``leaf`` digest, group ``tree`` id and ``rank`` within that tree."""
    groups: DataFrame
    """Each ``group`` with its ``size``, ``subroot`` and ``tree`` id, which is its rank among the groups."""
    top: DataFrame
    """The row where every traversal starts: the root ``digest`` and the ``size`` of its ``tree`` of subroots."""
    group_bundles: DataFrame
    root_bundles: DataFrame

    def save(self, path: str) -> None:
        """Write the manifest to a new folder. The header is written last, so a partial write cannot be loaded."""
        folder = Folder(self.leaves.sparkSession, path)
        for name in _TABLES:
            getattr(self, name).write.parquet(f"{folder.path}/{name}")
        summary = {
            "root": self.root,
            "n_groups": self.n_groups,
            "largest_group": self.largest_group,
        }
        header = {
            "coverage": asdict(self.coverage),
            "shape": asdict(self.shape),
            **summary,
        }
        folder.publish_text(_HEADER_FILE, json.dumps(header, indent=1))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "Manifest":
        """Load a saved manifest from ``path``."""
        folder = Folder(spark, path)
        header = json.loads(folder.read_text(_HEADER_FILE))
        header |= {
            "coverage": ManifestSpec(**header["coverage"]),
            "shape": TreeLayout(**header["shape"]),
        }
        return cls(
            **header,
            **{name: spark.read.parquet(f"{folder.path}/{name}") for name in _TABLES},
        )


def build_manifest(
    df: DataFrame, spec: ManifestSpec, layout: TreeLayout = TreeLayout()
) -> Manifest:
    """Hash every row and build the Merkle trees.

    Null groups and keys sort first, and strings sort in byte order. Rows with the same key are ordered by leaf digest,
    and duplicate rows each get a leaf. A single leaf is its own subroot, and a single subroot is the root. Empty input
    has no root. Columns not in ``spec`` are ignored. Leaves are ranked by range partition, so groups can be any size.
    """
    columns = {"group": F.col(spec.group), "key": F.col(spec.key), "leaf": spec.leaf()}
    hashed_df = materialize(
        df.select(*(column.alias(name) for name, column in columns.items()))
    )
    indexed_df = with_global_index(hashed_df, list(columns), "position")
    group_ranges_df = materialize(
        indexed_df.groupBy("group").agg(
            F.expr("min(position) AS first"), F.expr("count(*) AS size")
        )
    )
    n_groups, max_group_size = group_ranges_df.agg(
        F.count("*"), F.expr("coalesce(max(size), 0)")
    ).first()
    groups_df = with_global_index(group_ranges_df, ["group"], "tree")
    joined_df = skew_join(indexed_df, groups_df, ["group"], nulls_match=True)
    leaves_df = materialize(
        joined_df.selectExpr("key", "leaf", "tree", "position - first AS rank", "size")
    )

    subroots_df, group_bundles_df = grow(
        leaves_df.withColumnRenamed("leaf", "digest"),
        layout,
        layout.tiers(max_group_size),
    )
    root_leaves_df = subroots_df.selectExpr(
        "0L AS tree", f"{n_groups}L AS size", "tree AS rank", "digest"
    )
    root_df, root_bundles_df = grow(root_leaves_df, layout, layout.tiers(n_groups))
    return Manifest(
        spec,
        layout,
        root_df.agg(F.max("digest")).first()[0],
        n_groups,
        max_group_size,
        leaves_df.drop("size"),
        groups_df.select("group", "tree").join(
            subroots_df.withColumnRenamed("digest", "subroot"), "tree"
        ),
        root_df,
        group_bundles_df,
        root_bundles_df,
    )


def add_inclusion_proofs(manifest: Manifest, positions_df: DataFrame) -> DataFrame:
    """Add ``leaf``, ``subroot`` and ``proof`` for each ``tree`` and ``rank`` by traversing from the root.

    A proof lists the siblings ``before`` and ``after`` the path at each level, from leaf to root. All three columns
    are null for a null position. ``positions_df`` is read once per tier, so materialize it if it is expensive to compute.
    """
    layout = manifest.shape
    root_df = manifest.top.withColumn("path", F.array().cast(PATH))
    requested_groups_df = skew_join(
        manifest.groups, positions_df.select("tree").distinct(), ["tree"], "left_semi"
    )
    requests_df = materialize(
        requested_groups_df.selectExpr("0L AS tree", "tree AS rank", "size AS leaves")
    )
    paths_df = trace_proof_paths(
        requests_df,
        root_df,
        manifest.root_bundles,
        layout,
        layout.tiers(manifest.n_groups),
    )
    subroots_df = materialize(
        paths_df.selectExpr("rank AS tree", "leaves AS size", "digest", "path")
    )

    requests_df = positions_df.select("tree", "rank", F.struct("*").alias("request"))
    requests_df = skew_join(
        requests_df,
        subroots_df.selectExpr("tree", "digest AS subroot"),
        ["tree"],
        "left",
    )
    paths_df = trace_proof_paths(
        requests_df,
        subroots_df,
        manifest.group_bundles,
        layout,
        layout.tiers(manifest.largest_group),
    )
    proof_columns = {
        "leaf": F.col("digest"),
        "subroot": F.col("subroot"),
        "proof": F.reverse("path"),
    }
    passthrough_columns = (
        F.col("request")[name].alias(name)
        for name in positions_df.columns
        if name.lower() not in proof_columns
    )
    return paths_df.select(
        *passthrough_columns,
        *(column.alias(name) for name, column in proof_columns.items()),
    )


def audit(manifest: Manifest, df: DataFrame) -> DataFrame:
    """Verify each row of a dataset copy against the root, using only the row and its inclusion proof.

    Returns each row's key, its ``leaf``, ``subroot``, ``root`` and ``proof`` from the manifest, the ``folded_root``
    recomputed from the row's current contents, and ``verified``, which is true if the two roots match. For duplicate
    keys, a row is compared with the first matching leaf, falling back to the key's first leaf. A row whose key is not
    in the manifest has no proof and fails verification. Rows missing from the copy can only be detected by rebuilding
    the root from the copy.
    """
    spec = manifest.coverage
    first_position = F.expr("min(struct(tree, rank))")
    hashed_df = df.select(F.col(spec.key).alias("key"), spec.leaf().alias("leaf"))
    for name, join_keys in {"equal": ["key", "leaf"], "namesake": ["key"]}.items():
        hashed_df = skew_join(
            hashed_df,
            manifest.leaves.groupBy(*join_keys).agg(first_position.alias(name)),
            join_keys,
            "left",
            nulls_match=True,
        )
    positions_df = hashed_df.selectExpr(
        "key", "leaf AS presented", "coalesce(equal, namesake) AS place"
    )
    expected_root = F.lit(manifest.root).cast("string")
    proofs_df = add_inclusion_proofs(
        manifest, materialize(positions_df.select("key", "presented", "place.*"))
    ).withColumn("root", expected_root)
    return (
        proofs_df.withColumn(
            "folded_root", compute_root_from_proof("presented", "proof")
        )
        .select(
            F.col("key").alias(spec.key),
            "leaf",
            "subroot",
            "root",
            "proof",
            "folded_root",
        )
        .withColumn(
            "verified", F.coalesce(F.col("folded_root") == expected_root, F.lit(False))
        )
    )


def proof_digest(proof: Column | str) -> Column:
    """Return the SHA-256 of a proof's siblings, level by level and left to right, for comparing proofs."""
    siblings = F.flatten(
        F.transform(proof, lambda level: F.concat(level["before"], level["after"]))
    )
    return F.sha2(F.array_join(siblings, ""), 256)
