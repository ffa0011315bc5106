"""Test cross-tokenizer alignment and the token pair index against a token-by-token reference implementation."""

import hashlib
from collections import Counter
from functools import cache
from itertools import accumulate

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm import bitmaps, queries, recipe
from tallyhouse.llm.alignment import align_tokens
from tallyhouse.llm.pair_index import count_pairs, index_pairs, sum_over_links
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_extra_columns,
    write_test_corpus,
)
from tests.llm.plain_tokenizers import (
    TRICKY_TEXTS,
    byte_ids,
    json_library,
    piece_ids,
    piece_library,
)
from tests.support import assert_same_rows, get_data_dir, records

TEXTS = [
    *EDGE_CASE_TEXTS,
    *TRICKY_TEXTS,
    "unbelievably tokenized",
    "unbelievably tokenized",
    "again " * 1_000,
]


def piece_bytes(token: int) -> bytes:
    piece = piece_library().id_to_piece(token)
    return (
        bytes([int(piece[1:-1], 16)])
        if piece.startswith("<0x")
        else piece.replace("▁", " ").encode()
    )


@cache
def aligned(
    text: str | None,
) -> tuple[list[int], list[int], list[tuple[int, int]], str]:
    """Return both tokenizers' IDs, the index pairs of overlapping tokens, and the serialized alignment groups."""
    a_ids, b_ids = byte_ids(text), piece_ids(text)
    if not text or b"".join(map(piece_bytes, b_ids)) != f" {text}".encode():
        return [], [], [], ""
    # A byte-level vocabulary entry has one character per byte.
    a_offsets = [
        0,
        *accumulate(
            len(json_library("byte_bpe_50k.json").id_to_token(token)) for token in a_ids
        ),
    ]
    b_offsets = [0, *accumulate(len(piece_bytes(token)) for token in b_ids)]
    byte_to_token_maps = [
        [
            index
            for index, (start, end) in enumerate(zip(offsets, offsets[1:]))
            for _ in range(start, end)
        ]
        for offsets in (a_offsets, b_offsets)
    ]
    shared_offsets = sorted({*a_offsets} & {*b_offsets})
    groups = (
        "|".join(
            ",".join(map(str, ids[indices[start] : indices[end - 1] + 1]))
            for ids, indices in zip((a_ids, b_ids), byte_to_token_maps)
        )
        for start, end in zip(shared_offsets, shared_offsets[1:])
    )
    return a_ids, b_ids, sorted(set(zip(*byte_to_token_maps))), ";".join(groups)


def get_aligned_token_pairs(text: str | None) -> list[tuple[int, int]]:
    a_ids, b_ids, links, _ = aligned(text)
    return [(a_ids[a_index], b_ids[b_index]) for a_index, b_index in links]


def count_token_pairs(texts: list) -> dict[tuple[int, int], tuple[int, int, bool]]:
    link_counts = Counter(
        pair for text in texts for pair in get_aligned_token_pairs(text)
    )
    doc_counts = Counter(
        pair for text in texts for pair in set(get_aligned_token_pairs(text))
    )
    max_count_by_b_id = {
        b_id: count for (_, b_id), count in reversed(link_counts.most_common())
    }
    return {
        pair: (doc_counts[pair], count, count == max_count_by_b_id[pair[1]])
        for pair, count in link_counts.items()
    }


def build_expected_rows(documents: list[tuple]) -> list[tuple]:
    pair_stats = count_token_pairs([text for _, text in documents])
    rows = []
    for doc_id, text in documents:
        (a_ids, b_ids, links, groups), link_stats = aligned(text), [
            pair_stats[pair] for pair in get_aligned_token_pairs(text)
        ]
        sums = [
            sum(is_best for *_, is_best in link_stats),
            sum(count for _, count, _ in link_stats),
        ]
        digest = groups and hashlib.sha256(groups.encode()).hexdigest()
        rows.append(
            (
                doc_id,
                len(a_ids),
                len(b_ids),
                groups.count("|"),
                len(links),
                *sums,
                digest,
            )
        )
    return rows


def test_token_alignment_matches_reference_on_sample_data(spark):
    documents = [
        (row["doc_id"], row["text"])
        for row in records(get_data_dir("sf0.001"), "documents")
    ]
    assert_same_rows(
        queries.token_alignment(spark, get_data_dir("sf0.001")),
        build_expected_rows(documents),
    )


def test_token_alignment_matches_reference_on_edge_cases_with_null_and_duplicate_ids(
    spark, tmp_path
):
    documents = [
        *enumerate(TEXTS),
        (None, "no id"),
        (None, "no id"),
        (3, "another three"),
    ]
    result_df = queries.token_alignment(
        spark, write_test_corpus(tmp_path, documents=documents)
    )
    assert_same_rows(result_df, build_expected_rows(documents))


def test_align_tokens_adds_ids_links_and_groups_and_preserves_input_columns(spark):
    documents_df = with_extra_columns(
        create_documents_df(spark, TEXTS), "links _result slot"
    )
    rows = collect_sorted_by_id(
        align_tokens(documents_df, *recipe.load_alignment_tokenizers())
    )
    assert [
        (row.a_ids, row.b_ids, list(map(tuple, row.links)), row.groups) for row in rows
    ] == [*map(aligned, TEXTS)]
    assert {(row._result, row.slot) for row in rows} == {("_result", "slot")}
    assert not rows[TEXTS.index("a▁ b")].a_ids


@pytest.mark.parametrize("segment_bytes", [2_000, 1 << 22])
def test_pair_counts_match_reference_for_sparse_and_overflowing_segments(
    spark, segment_bytes
):
    texts = [
        f"w{i % 40} " + "the " * (i % 11) for i in range(bitmaps.UNIVERSE_SIZE + 500)
    ]
    documents_df = with_extra_columns(
        create_documents_df(spark, texts), "segment slot planes a_id"
    ).coalesce(1)
    index = index_pairs(
        documents_df,
        *recipe.load_alignment_tokenizers(),
        {"groups": F.col("groups")},
        segment_bytes,
    )
    counts_df = count_pairs(index)
    expected = count_token_pairs(texts)
    assert_same_rows(counts_df, [(*pair, *stats) for pair, stats in expected.items()])

    scores_df = counts_df.where("a_id % 2 = 0").selectExpr(
        "a_id", "b_id", "if(b_id % 3 = 0, NULL, -documents) AS score_0"
    )
    sums = [
        -sum(
            expected[a_id, b_id][0]
            for a_id, b_id in get_aligned_token_pairs(text)
            if a_id % 2 == 0 and b_id % 3
        )
        for text in texts
    ]
    rows = collect_sorted_by_id(sum_over_links(index, scores_df))
    assert any(sums) and [(row.score_0, row.groups) for row in rows] == [
        *zip(sums, (aligned(text)[3] for text in texts))
    ]


def test_all_tied_pairs_for_a_token_are_marked_best(spark):
    texts = ["12", "13"]
    counts_df = count_pairs(
        index_pairs(
            create_documents_df(spark, texts), *recipe.load_alignment_tokenizers()
        )
    )
    token_id = piece_library().piece_to_id("1")
    assert [row.is_best for row in counts_df.collect() if row.b_id == token_id] == [
        True,
        True,
    ]
