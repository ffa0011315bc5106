"""Tests for prefix filtering on rare shingles against a brute-force pairwise comparison."""

import random
from collections import defaultdict
from itertools import combinations

from tallyhouse.llm.prefix_lists import build_prefix_index, split_skewed_buckets
from tests.support import create_df


def test_splitting_skewed_bucket_keeps_all_similar_pairs_as_candidates(spark):
    rng = random.Random(0)
    sets = [
        {*range(rng.randint(9, 14)), *rng.sample(range(100, 160), rng.randint(0, 5))}
        for _ in range(300)
    ]
    rows = [
        (node, len(shingles), 0, 7, node // 2) for node, shingles in enumerate(sets)
    ]
    members_df = create_df(
        spark,
        "node bigint, size bigint, band int, bucket bigint, component bigint",
        rows,
    )
    shingles_df = create_df(
        spark, "node bigint, set array<bigint>", enumerate(map(sorted, sets))
    ).join(members_df, "node")

    member_buckets = defaultdict(set)
    probe_buckets = defaultdict(set)
    for member in split_skewed_buckets(
        members_df, build_prefix_index(shingles_df, 75)
    ).collect():
        member_buckets[member.node].add(member.bucket)
        if member.asks:
            probe_buckets[member.node].add(member.bucket)

    pairs = [(a, b) for a, b in combinations(range(len(sets)), 2) if a // 2 != b // 2]
    similar_pairs = {
        (a, b)
        for a, b in pairs
        if 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    }
    candidate_pairs = {
        (a, b)
        for a, b in pairs
        if probe_buckets[a] & member_buckets[b] or probe_buckets[b] & member_buckets[a]
    }
    assert any(7 not in probe_buckets[a] | probe_buckets[b] for a, b in similar_pairs)
    assert similar_pairs <= candidate_pairs
    assert len(candidate_pairs) < 0.8 * len(pairs)
