"""Test scaled MinHash (FracMinHash) sketches."""

import random

import pytest
from pyspark.sql import functions as F

from tallyhouse.llm.fingerprints import (
    Sketcher,
    containment,
    sketch_from_hex,
    estimate_jaccard,
    sketch_to_hex,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    runs_python,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df

BOOK_WORDS = generate_words(random.Random(0), 20_000)
OTHER_WORDS = generate_words(random.Random(1), 2_000)


def test_sketch_contains_all_shingle_hashes_below_threshold(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a b c d e",
        "a b c d e f",
        "again " * 100,
        " ".join(OTHER_WORDS),
    ]
    sketch_columns = {
        "every": Sketcher(1).sketch("text"),
        "eighth": Sketcher().sketch("text"),
    }
    sketches_df = with_extra_columns(
        create_documents_df(spark, texts), "x hash"
    ).withColumns(sketch_columns)
    assert not runs_python(sketches_df)
    for row in sketches_df.withColumn(
        "read_back", sketch_from_hex(sketch_to_hex("eighth"))
    ).collect():
        words = words_of(row.text)
        shingles = {
            tuple(words[start : start + 5])
            for start in range(max(len(words) - 4, bool(words)))
        }
        assert len(row.every) == len(shingles) and row.every == sorted(row.every)
        assert row.eighth == (
            [value for value in row.every if value < -(2**63) + 2**61] or row.every[:1]
        )
        assert row.read_back == row.eighth


def test_estimates_containment_for_texts_of_very_different_lengths(spark):
    word_lists = [
        BOOK_WORDS[5_000:5_300],
        BOOK_WORDS[:2_000] + OTHER_WORDS,
        OTHER_WORDS,
        [word.upper() for word in BOOK_WORDS],
        [],
    ]
    documents_df = create_documents_df(spark, map("\n".join, word_lists)).withColumn(
        "book", F.lit(" ".join(BOOK_WORDS))
    )
    sketches_df = documents_df.withColumns(
        {name: Sketcher().sketch(name) for name in ("text", "book")}
    )
    rows = collect_sorted_by_id(
        sketches_df.select(
            "doc_id", containment("text", "book"), estimate_jaccard("text", "book")
        )
    )
    assert [row[1] for row in rows] == [1, pytest.approx(0.5, abs=0.07), 0, 1, 0]
    assert [row[2] for row in rows] == pytest.approx([0.015, 0.09, 0, 1, 0], abs=0.02)


def test_sample_size_distinguishes_empty_sample_from_zero_containment(spark):
    sketcher = Sketcher()
    excerpts = [
        " ".join(OTHER_WORDS[start : start + 10])
        for start in range(0, len(OTHER_WORDS), 10)
    ]
    documents_df = create_documents_df(spark, [*excerpts, "", None]).withColumn(
        "book", F.lit(" ".join(OTHER_WORDS))
    )
    sketches_df = documents_df.withColumns(
        {name: sketcher.sketch(name) for name in ("text", "book")}
    )
    rows = sketches_df.select(
        "text", sketcher.sample_size("text"), containment("text", "book")
    ).collect()
    for sketch, sample_size, containment_score in rows:
        assert sample_size == sum(value < -(2**63) + 2**61 for value in sketch)
        assert containment_score == (1 if sample_size else 0)
    assert sum(sample_size == 0 for _, sample_size, _ in rows) / len(
        rows
    ) == pytest.approx((7 / 8) ** 6, abs=0.1)


def test_self_similarity_is_one(spark):
    sketches_df = create_documents_df(spark, EDGE_CASE_TEXTS).select(
        Sketcher().sketch("text").alias("own")
    )
    assert_same_rows(
        sketches_df.select(
            containment("own", "own"), estimate_jaccard("own", "own")
        ).distinct(),
        [(1.0, 1.0)],
    )


def test_merged_sketches_equal_full_text_sketch(spark):
    cases = [
        (OTHER_WORDS[:1_004], OTHER_WORDS[1_000:], OTHER_WORDS),
        (OTHER_WORDS[:5], OTHER_WORDS[1:6], OTHER_WORDS[:6]),
        ([], [], []),
    ]
    texts_df = create_df(
        spark,
        "one string, other string, whole string",
        [tuple(map(" ".join, case)) for case in cases],
    )
    sketcher = Sketcher()
    sketches_df = texts_df.withColumns(
        {name: sketcher.sketch(name) for name in texts_df.columns}
    )
    assert sketches_df.where(
        sketcher.merge("one", "other") == F.col("whole")
    ).count() == len(cases)


def test_estimates_document_containment_in_corpus(spark):
    sketcher = Sketcher()
    corpus_sketch = sketcher.merge_rows(
        create_documents_df(spark, [" ".join(BOOK_WORDS), " ".join(BOOK_WORDS), None])
    )
    query_df = create_documents_df(
        spark, [" ".join(BOOK_WORDS[:500]), " ".join(OTHER_WORDS), None]
    )
    assert_same_rows(
        sketcher.contained_in(query_df, corpus_sketch), [(0, 1.0), (1, 0.0), (2, None)]
    )
    assert sketcher.contained_in(
        create_documents_df(spark, []),
        sketcher.merge_rows(create_documents_df(spark, [])),
    ).isEmpty()
