"""Exact prefix filtering for skewed LSH buckets, which regroups texts by their rarest shingles.

Texts from the same template land in the same buckets but differ in their rare shingles. With shingles sorted by
ascending frequency, the overlap of two sets is bounded by the number of shingles either has from their first shared
shingle onward. That shingle must therefore fall in a short prefix of the smaller set and a somewhat longer prefix of
the larger one (Xiao, Wang, Lin and Yu, "Efficient similarity joins for near duplicate detection", 2008).

Shingles that occur in exactly the same texts, such as those around one rare word, share a single posting list.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.frames import join_lookup, store
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize


def build_prefix_index(sets: DataFrame, min_percent: int) -> DataFrame:
    """Return each ``node`` with every posting ``list`` that could be its first overlap with a matching ``set``.

    Only matches in another ``component`` are considered. ``holders`` is the number of nodes in the list, and ``rest``
    counts the node's shingles from this list onward that also occur in other components. At threshold t, a set of
    size a shares at least t a shingles with any matching set, and at least 2 t a / (1 + t) with one that is no
    smaller. ``leads`` is true if ``rest`` also meets this second bound.
    """
    shingles = sets.selectExpr(
        "node", "component", "bigint(size(set)) AS size", "explode(set) AS shingle"
    )
    posting_lists = shingles.groupBy("shingle").agg(
        F.expr("count(*) AS holders"),
        F.expr("bit_xor(xxhash64(node)) AS list"),
        F.expr("min(component) < max(component) AS crosses"),
    )
    shingle_counts = (
        skew_join(shingles, posting_lists.where("crosses"), ["shingle"])
        .groupBy("node", "size", "holders", "list")
        .count()
    )
    suffix_size = F.sum("count").over(
        Window.partitionBy("node").orderBy(F.desc("holders"), "list")
    )
    prefixes = shingle_counts.withColumn("rest", suffix_size).where(
        f"100 * rest >= {min_percent} * size"
    )
    in_short_prefix = f"{100 + min_percent} * rest >= {2 * min_percent} * size AS leads"
    return materialize(
        prefixes.selectExpr("node", "list", "holders", "rest", in_short_prefix)
    )


def split_skewed_buckets(members: DataFrame, prefixes: DataFrame) -> DataFrame:
    """Union the LSH bucket ``members`` with posting list members, flagging the probing rows with ``asks``.

    A member is a ``node`` in a ``bucket``, with its ``size`` and ``component``. Posting lists become buckets with a
    null ``band``. Each node probes either its LSH buckets or its short-prefix lists (``leads``), whichever have fewer
    members in total. Two matching nodes from different components that share a bucket are therefore still compared
    where the smaller one probes.
    """
    sized_members = join_lookup(
        members, store(members.groupBy("bucket").count()), ["bucket"]
    )
    bucket_costs = sized_members.groupBy("node", "size", "component").agg(
        F.sum("count").alias("in_buckets")
    )
    list_costs = prefixes.groupBy("node").agg(
        F.expr("sum(if(leads, holders, 0)) AS in_lists")
    )
    probes_buckets = "in_buckets <= in_lists AS stays"
    nodes = store(
        bucket_costs.join(list_costs, "node").selectExpr(
            "node", "size", "component", probes_buckets
        )
    )

    bucket_members = join_lookup(
        members, nodes.select("node", "stays AS asks"), ["node"]
    )
    list_members = join_lookup(prefixes, nodes, ["node"])
    list_members = list_members.selectExpr(
        "node", "size", "component", "list AS bucket", "leads AND NOT stays AS asks"
    )
    return bucket_members.unionByName(list_members, allowMissingColumns=True)
