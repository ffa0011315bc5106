"""Near-duplicate clustering using MinHash LSH, sequential Bayesian pruning and exact verification.

Documents whose signatures match in a band form candidate pairs. Their signatures are compared batch by batch, and
a pair is pruned as soon as the posterior indicates that it will not reach the similarity threshold. The remaining
pairs are verified on their full shingle sets (Satuluri and Parthasarathy, "Bayesian locality sensitive hashing for
fast similarity search", 2012).

A skewed bucket may hold a third of the corpus, so its pairs are never enumerated. Instead, buckets are processed
in five steps, none of which loses an edge that would merge two clusters:

1. Collapse documents with identical shingle sets into one node.
2. Compare each bucket member with the bucket's pivot, its most central member. This clusters most near duplicates.
3. Drop members with too few shingles that occur in any other cluster. This eliminates buckets caused only by a
   shared passage.
4. For members of skewed buckets, switch to prefix filtering on the rarest shingles where that yields fewer
   candidates. This eliminates buckets caused by templated text.
5. Compare the remaining probing members with the others, block by block, using only their sketches. This is the
   only superlinear step, and blocking distributes it across executors. A text is fetched only if one of its pairs
   survives pruning, and then only once per block pair.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.llm.components import find_connected_components, merge_components
from tallyhouse.llm.frames import Stored, join_lookup, store, unique_column_name
from tallyhouse.llm.minhash import (
    MinHashSettings,
    parity_bits,
    parity_matrix,
    signature,
    signature_matrix,
)
from tallyhouse.llm.prefix_lists import build_prefix_index, split_skewed_buckets
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize
from tallyhouse.session import get_shuffle_partitions

_SKETCH_TYPE = pa.struct(
    [("size", pa.int64()), ("digest", pa.binary()), ("signature", pa.binary())]
)
_SHINGLE_SET_TYPE = pa.struct([("set", pa.list_(pa.int64())), ("parity", pa.binary())])

# Grouping key for the two blocks of a bucket that a single task compares.
_BLOCK_PAIR_KEY = ["bucket", "low", "high"]

# A member with at most this many shingles occupies one slot in a block; larger members occupy more.
_SHINGLES_PER_SLOT = 2_000


def cluster_near_duplicates(
    documents: DataFrame,
    likeness: MinHashSettings = MinHashSettings(),
    block_size: int = 256,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each row of ``documents``.

    A cluster is a connected component of the near-duplicate graph, identified by its smallest id. Exactly one row
    per cluster is kept, and it has that id. A null or wordless text has no shingles and forms a singleton cluster.
    Rows are compared by text even if ids are duplicated, and null ids sort last. Texts are never truncated, other
    columns are ignored, and empty input gives empty output. ``block_size`` only controls how many bucket members
    are in each of the two blocks that a task compares.
    """
    return _assign_clusters(documents, likeness, block_size).drop("text_hash")


def drop_near_duplicates(
    documents: DataFrame,
    likeness: MinHashSettings = MinHashSettings(),
    block_size: int = 256,
) -> DataFrame:
    """Return the rows that ``cluster_near_duplicates`` marks as kept, with all their columns."""
    text_hash_col = unique_column_name(documents, "text_hash")
    keep_one_col = unique_column_name(documents, "keep_one")
    duplicates = store(
        _assign_clusters(documents, likeness, block_size)
        .groupBy("doc_id", F.col("text_hash").alias(text_hash_col))
        .agg(
            F.bool_or("kept").alias(keep_one_col), F.bool_and("kept").alias("keep_all")
        )
        .where("NOT keep_all")
        .drop("keep_all")
    )
    flagged = join_lookup(
        documents.withColumn(text_hash_col, F.xxhash64("text")),
        duplicates,
        ["doc_id", text_hash_col],
        "left",
    )
    deduplicated = flagged.where(F.col(keep_one_col).isNull())
    if not duplicates.rows.where(keep_one_col).isEmpty():
        deduplicated = deduplicated.union(
            flagged.where(keep_one_col).dropDuplicates(["doc_id", text_hash_col])
        )
    return deduplicated.drop(text_hash_col, keep_one_col)


def _assign_clusters(
    documents: DataFrame, likeness: MinHashSettings, block_size: int
) -> DataFrame:
    documents = documents.select(
        "doc_id", F.xxhash64("text").alias("text_hash"), "text"
    )
    sketches = materialize(_compute_sketches(documents, likeness))
    digest_counts = (
        sketches.where("size > 0")
        .groupBy("digest")
        .agg(F.min("row").alias("first_copy"), F.count("*").alias("n"))
    )
    rows = join_lookup(
        sketches, store(digest_counts.where("n > 1").drop("n")), ["digest"], "left"
    )
    rows = rows.withColumn("node", F.coalesce("first_copy", "row"))

    components = _find_duplicate_components(
        rows.where("size > 0 AND node = row"), documents, likeness, block_size
    )
    rows = join_lookup(rows, components, ["node"], "left").withColumn(
        "class", F.coalesce("component", "node")
    )
    sort_key = F.struct(
        F.col("doc_id").isNull().alias("unnamed"), "doc_id", "text_hash", "row"
    )
    clustered_rows = rows.where("first_copy IS NOT NULL OR component IS NOT NULL")
    representatives = store(
        clustered_rows.groupBy("class").agg(F.min(sort_key).alias("leader"))
    )
    return join_lookup(rows, representatives, ["class"], "left").selectExpr(
        "doc_id",
        "size AS n_shingles",
        "coalesce(leader.doc_id, doc_id) AS component_id",
        "coalesce(leader.row = row, true) AS kept",
        "text_hash",
    )


def _compute_sketches(documents: DataFrame, likeness: MinHashSettings) -> DataFrame:
    """Compute each document's set ``size``, ``digest``, ``signature`` and ``row`` id (stable once materialized)."""

    @F.arrow_udf(from_arrow_type(_SKETCH_TYPE))
    def sketch_texts(texts: pa.Array) -> pa.Array:
        permutations = likeness.permutations()
        sets = likeness.shingle_sets(texts)
        sketches = [
            (
                len(shingles),
                xxhash.xxh3_128_digest(shingles),
                signature(shingles, permutations),
            )
            for shingles in sets
        ]
        return pa.array(sketches, _SKETCH_TYPE)

    sketched = documents.select(
        "doc_id", "text_hash", sketch_texts("text").alias("sketch")
    )
    return sketched.select(
        F.monotonically_increasing_id().alias("row"), "doc_id", "text_hash", "sketch.*"
    )


def _find_duplicate_components(
    nodes: DataFrame, documents: DataFrame, likeness: MinHashSettings, block_size: int
) -> Stored:
    """Return the connected ``component`` of each ``node`` that has a near duplicate."""
    members = _assign_lsh_buckets(nodes, likeness)
    candidates = join_lookup(nodes, store(members.select("node").distinct()), ["node"])
    candidates = store(candidates.select("node", "doc_id", "text_hash", "signature"))
    candidate_keys = candidates.select("node", "doc_id", "text_hash")
    texts = (
        join_lookup(documents, candidate_keys, ["doc_id", "text_hash"])
        .select("node", "text")
        .dropDuplicates(["node"])
    )
    node_data = materialize(
        texts.join(candidates.rows.select("node", "signature"), "node")
    )

    pivot_edges = store(
        _verify_pairs(
            members.where("node != pivot").select("node", "pivot"), node_data, likeness
        )
    )
    pivot_components = find_connected_components(pivot_edges)
    non_pivots = join_lookup(
        members.where("node != pivot").drop("pivot"), pivot_components, ["node"], "left"
    )
    unresolved = _filter_multi_component_buckets(
        non_pivots.withColumn("component", F.coalesce("component", "node"))
    )
    sets = _compute_shingle_sets(unresolved, node_data, likeness)
    prefixes = build_prefix_index(sets, likeness.min_percent)
    eligible = _filter_multi_component_buckets(
        _filter_by_min_overlap(unresolved, prefixes, likeness)
    )
    block_members = _deal_into_blocks(
        materialize(split_skewed_buckets(eligible, prefixes)), block_size
    )
    block_edges = store(
        _verify_blocks(
            _prune_blocks(block_members, sets, likeness), node_data, likeness
        )
    )
    return (
        merge_components(pivot_components.rows, find_connected_components(block_edges))
        if block_edges.size
        else pivot_components
    )


def _assign_lsh_buckets(nodes: DataFrame, likeness: MinHashSettings) -> DataFrame:
    """Return one row per ``node`` and shared ``bucket``, with its ``size`` and the bucket's ``band`` and ``pivot``.

    The pivot is the member with the largest total size of shared buckets across its bands. In a group of edited
    copies, this is the one closest to the original.
    """
    band_bytes = 4 * likeness.band_rows
    bands = nodes.selectExpr(
        "*", f"explode(sequence(0, {likeness.bands - 1})) AS band"
    ).selectExpr(
        "node",
        "size",
        "band",
        f"xxhash64(band, substring(signature, 1 + band * {band_bytes}, {band_bytes})) AS bucket",
    )
    shared_buckets = store(bands.groupBy("bucket").count().where("count > 1"))
    total_bucket_size = F.sum("count").over(Window.partitionBy("node"))
    members = materialize(
        join_lookup(bands, shared_buckets, ["bucket"])
        .withColumn("company", total_bucket_size)
        .drop("count")
    )
    pivots = members.groupBy("bucket").agg(
        F.max(F.struct("company", "node"))["node"].alias("pivot")
    )
    return materialize(join_lookup(members.drop("company"), store(pivots), ["bucket"]))


def _verify_pairs(
    pairs: DataFrame, node_data: DataFrame, likeness: MinHashSettings
) -> DataFrame:
    """Return near-duplicate pairs as ``src`` and ``dst``. Texts are joined only to pairs that survive pruning."""
    min_matches = likeness.least_matches()

    @F.arrow_udf("boolean")
    def passes_pruning(left: pa.Array, right: pa.Array) -> pa.Array:
        passing_indices = likeness.survivors(
            signature_matrix(left), signature_matrix(right), min_matches
        )
        return pa.array(np.isin(np.arange(len(left)), passing_indices))

    @F.arrow_udf("boolean")
    def is_near_duplicate(left: pa.Array, right: pa.Array) -> pa.Array:
        matches = map(
            likeness.are_linked,
            likeness.shingle_sets(left),
            likeness.shingle_sets(right),
        )
        return pa.array(matches, pa.bool_())

    pairs = pairs.select(
        F.least(*pairs.columns).alias("src"), F.greatest(*pairs.columns).alias("dst")
    ).distinct()
    for column, predicate in (
        ("signature", passes_pruning),
        ("text", is_near_duplicate),
    ):
        for endpoint in ("src", "dst"):
            pairs = skew_join(
                pairs,
                node_data.selectExpr(
                    f"node AS {endpoint}", f"{column} AS of_{endpoint}"
                ),
                [endpoint],
            )
        pairs = pairs.where(predicate("of_src", "of_dst")).select("src", "dst")
    return pairs


def _filter_multi_component_buckets(members: DataFrame) -> DataFrame:
    """Keep the members of buckets that contain more than one ``component``."""
    mixed_buckets = (
        members.groupBy("bucket")
        .agg((F.min("component") < F.max("component")).alias("mixed"))
        .where("mixed")
    )
    return materialize(
        join_lookup(members, store(mixed_buckets.select("bucket")), ["bucket"])
    )


def _compute_shingle_sets(
    members: DataFrame, node_data: DataFrame, likeness: MinHashSettings
) -> DataFrame:
    """Return each member ``node`` with its ``component``, ``signature``, full shingle ``set`` and ``parity`` bits."""

    @F.arrow_udf(from_arrow_type(_SHINGLE_SET_TYPE))
    def shingle_texts(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                (shingles.view(np.int64), parity_bits(shingles))
                for shingles in likeness.shingle_sets(texts)
            ],
            _SHINGLE_SET_TYPE,
        )

    nodes = join_lookup(
        node_data, store(members.select("node", "component").distinct()), ["node"]
    )
    return materialize(
        nodes.withColumn("own", shingle_texts("text")).select(
            "node", "component", "signature", "own.*"
        )
    )


def _filter_by_min_overlap(
    members: DataFrame, prefixes: DataFrame, likeness: MinHashSettings
) -> DataFrame:
    """Keep the members that could still match a node of another component in their bucket.

    At threshold t, matching sets of sizes a and b share at least (a + b) t / (1 + t) shingles, and b is at least t a.
    A member's overlap with another component is bounded by how many of its shingles occur outside its own component.
    """
    max_overlaps = prefixes.groupBy("node").agg(F.max("rest").alias("count"))
    min_percent = likeness.min_percent
    eligible = join_lookup(members, store(max_overlaps), ["node"]).where(
        f"100 * count >= {min_percent} * size"
    )
    min_sizes = store(eligible.groupBy("bucket").agg(F.min("size").alias("smallest")))
    eligible = join_lookup(eligible, min_sizes, ["bucket"]).where(
        f"{100 + min_percent} * count >= {min_percent} * (size + smallest)"
    )
    return materialize(eligible.select(*members.columns))


def _deal_into_blocks(members: DataFrame, block_size: int) -> DataFrame:
    """Assign each member a ``block`` and replicate it for every block pair (``low``, ``high``) that block is in.

    Members of a bucket's largest component need no comparison with each other, and neither do non-probing members
    (``asks`` is false). The larger of these two groups goes into the inner blocks. All other members go into the
    outer blocks, which are paired with every block. A bucket that fits into one block is not split.
    """
    weight = f"greatest(size, {_SHINGLES_PER_SLOT})"
    block_capacity = block_size * _SHINGLES_PER_SLOT
    inner_weight = "greatest(max(weight), sum(idle))"
    layouts = (
        members.groupBy("bucket", "component")
        .agg(
            F.expr(f"sum({weight}) AS weight"),
            F.expr(f"sum(if(asks, 0, {weight})) AS idle"),
        )
        .groupBy("bucket")
        .agg(
            F.expr(
                "if(max(weight) >= sum(idle), max(struct(weight, component)).component, NULL) AS largest"
            ),
            F.expr(
                f"ceil((sum(weight) - {inner_weight}) / {block_capacity}) AS outer_blocks"
            ),
            F.expr(
                f"if(sum(weight) > {block_capacity}, ceil({inner_weight} / {block_capacity}), 0) AS inner_blocks"
            ),
        )
        .where("outer_blocks > 0")
    )
    is_inner = "inner_blocks > 0 AND coalesce(component = largest, NOT asks)"
    inner_block = "outer_blocks + pmod(xxhash64(node), inner_blocks)"
    outer_block = "pmod(xxhash64(node), outer_blocks)"
    paired_blocks = f"sequence(0, outer_blocks - 1 + if({is_inner}, 0, inner_blocks))"
    return (
        join_lookup(members, store(layouts), ["bucket"])
        .selectExpr(
            "*",
            f"if({is_inner}, {inner_block}, {outer_block}) AS block",
            f"explode({paired_blocks}) AS partner",
        )
        .selectExpr(
            *members.columns,
            "block",
            "least(block, partner) AS low",
            "greatest(block, partner) AS high",
        )
    )


def _prune_blocks(
    dealt: DataFrame, sets: DataFrame, likeness: MinHashSettings
) -> DataFrame:
    """Keep each block pair's members that still have a candidate, with a ``slot`` and a ``partners`` slot bitmask."""
    min_matches = likeness.least_matches()
    passthrough_cols = [*_BLOCK_PAIR_KEY, "node", "component"]

    def prune(block_pair: pa.Table) -> pa.Table:
        pair_mask = _candidate_pair_mask(block_pair, likeness, min_matches)
        paired_indices = np.flatnonzero(pair_mask.any(axis=0) | pair_mask.any(axis=1))
        bitmasks = pa.array(
            map(
                bytes,
                np.packbits(pair_mask[np.ix_(paired_indices, paired_indices)], axis=1),
            ),
            pa.binary(),
        )
        members = block_pair.select(passthrough_cols).take(paired_indices)
        return members.append_column(
            "slot", pa.array(np.arange(len(paired_indices)))
        ).append_column("partners", bitmasks)

    schema = (
        "".join(f"{name} bigint, " for name in passthrough_cols)
        + "slot bigint, partners binary"
    )
    return materialize(
        _group_by_block_pair(
            dealt, sets.select("node", "signature", "parity")
        ).applyInArrow(prune, schema)
    )


def _candidate_pair_mask(
    block_pair: pa.Table, likeness: MinHashSettings, min_matches: np.ndarray
) -> np.ndarray:
    """Return a boolean matrix of the member pairs that pass the sketch filters, each marked in one direction only."""
    band, low, high = (block_pair[name][0].as_py() for name in ("band", "low", "high"))
    blocks, components, sizes, is_probe = (
        block_pair[name].to_numpy() for name in ("block", "component", "size", "asks")
    )
    signatures = signature_matrix(block_pair["signature"])
    parities = parity_matrix(block_pair["parity"])
    bands = signatures.reshape(len(block_pair), likeness.bands, -1)
    pair_mask = np.zeros((len(block_pair), len(block_pair)), bool)
    for i in np.flatnonzero(blocks == low):
        is_other_component = (
            components > components[i] if low == high else components != components[i]
        )
        candidates = np.flatnonzero(
            (blocks == high) & is_other_component & (is_probe | is_probe[i])
        )
        band_matches = (bands[candidates] == bands[i]).all(axis=2)
        # Posting list pairs must share some bucket. Pairs that share several buckets are compared only in the first.
        candidates = candidates[
            (
                band_matches.any(axis=1)
                if band is None
                else ~band_matches[:, :band].any(axis=1)
            )
        ]
        if len(candidates):
            repeated_signature = np.broadcast_to(
                signatures[i], (len(candidates), signatures.shape[1])
            )
            candidates = candidates[
                likeness.survivors(
                    repeated_signature, signatures[candidates], min_matches
                )
            ]
            pair_mask[i, candidates] = likeness.may_be_linked(
                parities[candidates] ^ parities[i], sizes[candidates] + sizes[i]
            )
    return pair_mask


def _verify_blocks(
    candidates: DataFrame, node_data: DataFrame, likeness: MinHashSettings
) -> DataFrame:
    """Verify candidates and return a spanning forest of component edges (``src``, ``dst``) for each block pair."""

    def verify(block_pair: pa.Table) -> pa.Table:
        block_pair = block_pair.sort_by("slot")
        sets = list(likeness.shingle_sets(block_pair["text"].combine_chunks()))
        components = block_pair["component"].to_numpy().copy()
        edges = []
        for i, bitmask in enumerate(block_pair["partners"].to_pylist()):
            for j in np.flatnonzero(np.unpackbits(np.frombuffer(bitmask, np.uint8))):
                if components[i] != components[j] and likeness.are_linked(
                    sets[i], sets[j]
                ):
                    edges.append((components[i], components[j]))
                    components[components == components[j]] = components[i]
        return pa.table(
            list(np.array(edges, np.int64).reshape(-1, 2).T), names=["src", "dst"]
        )

    return _group_by_block_pair(
        candidates, node_data.select("node", "text")
    ).applyInArrow(verify, "src bigint, dst bigint")


def _group_by_block_pair(members: DataFrame, node_data: DataFrame) -> GroupedData:
    """Join ``node_data`` and group by block pair, using all shuffle partitions since small inputs can be CPU-heavy."""
    joined = skew_join(members, node_data, ["node"])
    return joined.repartition(
        get_shuffle_partitions(members.sparkSession), *_BLOCK_PAIR_KEY
    ).groupBy(*_BLOCK_PAIR_KEY)
