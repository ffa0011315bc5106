"""Test benchmark contamination detection and removal. All questions and answers are synthetic."""

import random

import pytest

from tallyhouse.llm.decontamination import find_contamination, remove_passages
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    VERY_LONG_TEXT,
    create_documents_df,
    generate_words,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df

BENCHMARK_SCHEMA = "item_id bigint, text string"
WORD_PATTERN = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def sliding_window_search(
    text: str | None, items: list[tuple], window_size: int
) -> tuple:
    words = words_of(text, WORD_PATTERN)
    matched_positions = set()
    item_ids = set()
    for item_id, item_words in (
        (item_id, words_of(item_text, WORD_PATTERN)) for item_id, item_text in items
    ):
        size = min(window_size, len(item_words))
        ngrams = {
            tuple(item_words[start : start + size])
            for start in range(len(item_words) - size + 1)
        } - {()}
        for start in (
            start
            for start in range(len(words))
            if tuple(words[start : start + size]) in ngrams
        ):
            matched_positions.update(range(start, start + size))
            item_ids.add(item_id)
    return (
        len(words),
        len(matched_positions),
        sorted(str(item_id) for item_id in item_ids - {None}),
    )


@pytest.mark.parametrize("automaton_bytes", [100_000, 120])
def test_contamination_matches_sliding_window_reference(spark, automaton_bytes):
    rng = random.Random(0)

    def generate_text(num_words: int) -> str:
        words = rng.choices(["a", "A", "ab", "é", "É", "b1"], k=num_words)
        return "".join(word + rng.choice([" ", ", ", "_", "\n"]) for word in words)

    items = [(item_id, generate_text(rng.randint(2, 7))) for item_id in range(12)]
    items += [
        items[0],
        (12, items[1][1]),
        (13, None),
        (14, "?!"),
        (None, "one"),
        (15, VERY_LONG_TEXT[-49:]),
    ]
    texts = [
        *(generate_text(rng.randint(1, 60)) for _ in range(150)),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:4],
    ]
    benchmark_df = create_df(spark, BENCHMARK_SCHEMA, items)
    result_df = find_contamination(
        create_documents_df(spark, texts),
        benchmark_df,
        window=4,
        automaton_bytes=automaton_bytes,
    )
    expected = [
        (doc_id, *sliding_window_search(text, items, 4))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


@pytest.mark.parametrize("window", [1, 2, 5, 10])
def test_detects_excerpts_at_any_offset_unless_shorter_than_window(spark, window):
    item_words = generate_words(random.Random(0), 23)
    items = [
        (0, " ".join(item_words)),
        (1, " ".join(item_words[5:10])),
        (2, " ".join(item_words[:window])),
    ]
    excerpts = [
        " ".join(item_words[start:end])
        for end in range(len(item_words) + 1)
        for start in range(end)
    ]
    texts = [*excerpts, *(f"before {excerpt} after" for excerpt in excerpts)]
    result_df = find_contamination(
        create_documents_df(spark, texts),
        create_df(spark, BENCHMARK_SCHEMA, items),
        window=window,
    )
    expected = [
        (doc_id, *sliding_window_search(text, items, window))
        for doc_id, text in enumerate(texts)
    ]
    assert_same_rows(
        result_df.select("doc_id", "n_words", "n_hit", "item_ids"), expected
    )


def test_passage_offsets_refer_to_original_text(spark):
    text = "𠀀 Über: WHICH  river,\nflows by Ulm? Well... the Danube!"
    item = ("q", "Which river flows by Ulm", "The Danube")
    benchmark_df = create_df(
        spark, "item_id string, question string, answer string", [item]
    )
    result_df = find_contamination(
        create_documents_df(spark, [text]),
        benchmark_df,
        fields=["question", "answer"],
        window=3,
    )
    (row,) = result_df.withColumn("rest", remove_passages("text", "passages")).collect()
    matched_texts = [text[passage.start : passage.end] for passage in row.passages]
    assert matched_texts == ["WHICH  river,\nflows by Ulm", "the Danube"]
    assert [(passage.first_word, passage.end_word) for passage in row.passages] == [
        (2, 7),
        (8, 10),
    ]
    assert row.rest == "𠀀 Über: ? Well... !"


def test_handles_duplicate_rows_column_name_collisions_and_empty_benchmark(spark):
    documents_df = with_extra_columns(
        create_df(spark, "doc_id bigint, text string", [(None, "a b")] * 2),
        "n_hit _found item_id",
    )
    result_df = find_contamination(documents_df, create_df(spark, BENCHMARK_SCHEMA, []))
    assert_same_rows(result_df, [(None, "a b", 0, "_found", "item_id", 2, [], [])] * 2)
