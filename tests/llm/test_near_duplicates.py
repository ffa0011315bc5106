"""Tests for near-duplicate clustering against a brute-force pairwise comparison."""

import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import near_duplicates
from tallyhouse.llm.frames import BROADCAST_ROWS_SETTING
from tallyhouse.llm.minhash import (
    MinHashSettings,
    parity_bits,
    parity_matrix,
    signature,
    signature_matrix,
)
from tallyhouse.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    generate_words,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df, count_spark_jobs, settings


def cluster_by_brute_force(texts: list[str | None]) -> list[tuple]:
    shingle_sets = []
    for words in map(words_of, texts):
        shingle_sets.append(
            {
                tuple(words[start : start + 5])
                for start in range(max(len(words) - 4, bool(words)))
            }
        )
    labels = list(range(len(texts)))
    for (i, left), (j, right) in combinations(enumerate(shingle_sets), 2):
        overlap = len(left & right)
        if overlap and 100 * overlap >= 75 * (len(left) + len(right) - overlap):
            min_label, max_label = sorted((labels[i], labels[j]))
            labels = [min_label if label == max_label else label for label in labels]
    return [
        (doc_id, len(shingle_sets[doc_id]), label, label == doc_id)
        for doc_id, label in enumerate(labels)
    ]


def apply_random_edits(
    rng: random.Random, words: list[str], num_edits: int
) -> list[str]:
    words = list(words)
    for position in rng.sample(range(len(words)), num_edits):
        words[position] = rng.choice(["x", "y", "z"])
    return words


def generate_from_template(
    rng: random.Random, num_texts: int, num_choices: int
) -> list[list[str]]:
    """Generate variants of a 250-word template, filling each of ten positions with one of ``num_choices`` values."""
    template = generate_words(rng, 250)
    return [
        [
            f"choice{rng.randrange(num_choices)}" if i % 25 == 12 else word
            for i, word in enumerate(template)
        ]
        for _ in range(num_texts)
    ]


@pytest.fixture(scope="module")
def hard_texts() -> list[str | None]:
    """Return edited copies without their original, chained overlaps, a shared passage and pairs at the threshold."""
    rng = random.Random(0)
    original, passage, chain_words, threshold_words = (
        generate_words(rng, size) for size in (90, 60, 400, 104)
    )
    groups = [
        [apply_random_edits(rng, original, rng.randint(1, 4)) for _ in range(150)],
        [chain_words[start : start + 100] for start in range(0, 300, 12)],
        [passage + generate_words(rng, rng.randint(4, 40)) for _ in range(80)],
        [threshold_words, threshold_words[:79], threshold_words[26:]],
        [["exact", "copy"]] * 20,
    ]
    texts = [" ".join(words) for group in groups for words in group]
    texts += EDGE_CASE_TEXTS * 2
    texts += [
        "ONE\n",
        "EXACT\tcopy",
        "copy exact",
        "é É\u00a0é \u3000 İ 𠀀 \x00",
        VERY_LONG_TEXT[9_000:],
    ]
    rng.shuffle(texts)
    return texts


@pytest.mark.parametrize(("block_size", "broadcast_rows"), [(256, 100_000), (16, 0)])
def test_clusters_match_brute_force(spark, hard_texts, block_size, broadcast_rows):
    with settings(spark, {BROADCAST_ROWS_SETTING: broadcast_rows}):
        actual_df = cluster_near_duplicates(
            create_documents_df(spark, hard_texts), block_size=block_size
        )
        assert_same_rows(actual_df, cluster_by_brute_force(hard_texts))


def test_job_count_is_bounded_for_star_and_chain_clusters(spark, hard_texts):
    documents_df = create_documents_df(spark, hard_texts)
    assert (
        count_spark_jobs(spark, lambda: drop_near_duplicates(documents_df).collect())
        <= 110
    )


def test_large_groups_are_resolved_without_pairwise_comparison(spark, monkeypatch):
    rng = random.Random(1)
    original = generate_words(rng, 100)
    passage = generate_words(rng, 70)
    texts = [original, *(apply_random_edits(rng, original, 2) for _ in range(600))]
    texts += [passage + generate_words(rng, 25) for _ in range(600)]
    compared_counts = []
    assign_blocks = near_duplicates._deal_into_blocks

    def assign_blocks_spy(members, block_size):
        compared_counts.append(members.select("node").distinct().count())
        return assign_blocks(members, block_size)

    monkeypatch.setattr(near_duplicates, "_deal_into_blocks", assign_blocks_spy)
    assert (
        cluster_near_duplicates(create_documents_df(spark, map(" ".join, texts)))
        .where("kept")
        .count()
        == 601
    )
    assert compared_counts == [0]


def test_variable_length_templated_texts_match_brute_force(spark):
    rng = random.Random(2)
    texts = [
        " ".join(words[: rng.randint(225, 250)])
        for words in generate_from_template(rng, 400, 25)
    ]
    expected = cluster_by_brute_force(texts)
    assert 50 < sum(is_kept for *_, is_kept in expected) < 350
    assert_same_rows(
        cluster_near_duplicates(create_documents_df(spark, texts), block_size=32),
        expected,
    )


def test_block_assignments_and_text_fetches_scale_linearly_for_templated_texts(
    spark, monkeypatch
):
    row_counts = {}
    prune_blocks = near_duplicates._prune_blocks

    def prune_blocks_spy(blocks_df, *args):
        candidates_df = prune_blocks(blocks_df, *args)
        row_counts.update(sketches=blocks_df.count(), texts=candidates_df.count())
        return candidates_df

    monkeypatch.setattr(near_duplicates, "_prune_blocks", prune_blocks_spy)
    for num_texts in (1_000, 4_000):
        cluster_near_duplicates(
            create_documents_df(
                spark,
                map(" ".join, generate_from_template(random.Random(3), num_texts, 200)),
            )
        )
        assert 0 < row_counts["sketches"] <= 15 * num_texts
        assert row_counts["texts"] <= num_texts


@pytest.mark.parametrize("size", [4, 64, 68, 1_000, 40_000])
def test_parity_filter_keeps_all_pairs_at_threshold(size):
    for hashes in np.random.default_rng(size).integers(
        2**64, size=(20, size), dtype=np.uint64
    ):
        subset = hashes[: size * 3 // 4]
        left, right = parity_matrix(
            pa.array([parity_bits(hashes), parity_bits(subset)])
        )
        assert (
            MinHashSettings()
            .may_be_linked(np.array([left ^ right]), np.array([size + len(subset)]))
            .all()
        )


def test_parity_filter_rejects_near_misses_that_pass_posterior_filter():
    for hashes in np.random.default_rng(0).integers(
        2**64, size=(50, 1_000), dtype=np.uint64
    ):
        left, right = parity_matrix(
            pa.array([parity_bits(hashes[:850]), parity_bits(hashes[150:])])
        )
        assert (
            not MinHashSettings()
            .may_be_linked(np.array([left ^ right]), np.array([1_700]))
            .any()
        )


@pytest.mark.parametrize(("shared", "least", "most"), [(150, 1, 1), (60, 0, 0)])
def test_posterior_filter_keeps_pairs_at_threshold_and_drops_dissimilar_pairs(
    shared, least, most
):
    minhash_settings = MinHashSettings()
    rng = np.random.default_rng(0)
    hash_sets = rng.integers(2**64, size=(500, 200), dtype=np.uint64)
    left, right = (
        signature_matrix(
            pa.array(
                [
                    signature(hashes[:size], minhash_settings.permutations())
                    for hashes in hash_sets
                ]
            )
        )
        for size in (200, shared)
    )
    assert (left == right).mean() == pytest.approx(shared / 200, abs=0.01)
    assert (
        least
        <= len(
            minhash_settings.survivors(left, right, minhash_settings.least_matches())
        )
        / 500
        <= most
    )


def test_minimum_match_counts_follow_beta_posterior():
    minhash_settings = MinHashSettings(miss_probability=1e-3)
    similarity = np.linspace(0, 1, 200_001)
    for num_batches, min_matches in enumerate(minhash_settings.least_matches(), 1):
        densities = [
            similarity**k * (1 - similarity) ** (16 * num_batches - k)
            for k in (min_matches - 1, min_matches)
        ]
        prob_below_min, prob_at_min = (
            density[similarity >= 0.75].sum() / density.sum() for density in densities
        )
        assert prob_below_min < 1e-3 <= prob_at_min


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        (1, "a b"),
        (1, "a b"),
        (2, "A B"),
        (2, "own"),
        (None, "a b"),
        (None, "c"),
        (None, "c"),
        (3, None),
        (4, ""),
    ]
    extra_columns = "kept component_id _text_hash _keep_one node row"
    deduplicated_df = drop_near_duplicates(
        with_extra_columns(
            create_df(spark, "doc_id bigint, text string", rows), extra_columns
        )
    )
    expected = [(1, "a b"), (2, "own"), (None, "c"), (3, None), (4, "")]
    assert_same_rows(
        deduplicated_df, [(*row, *extra_columns.split()) for row in expected]
    )
