"""Test the probabilistic suffix tree against a dictionary-based reference implementation."""

import math
import random
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.language_model import (
    HEAD_ROWS_SETTING,
    TreeSettings,
    fit_language_model,
    score_texts,
)
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    generate_words,
    with_extra_columns,
    words_of,
)
from tests.support import assert_same_rows, create_df, settings

END_TOKEN = ""
SETTINGS = TreeSettings()


class ReferenceContextTree:
    def __init__(self, texts: list[str | None]):
        self.counts = Counter()
        counts_by_context = defaultdict(Counter)
        for tokens in ([END_TOKEN, *words_of(text), END_TOKEN] for text in texts):
            self.counts.update(tokens[1:])
            for position in range(1, len(tokens)):
                for depth in range(1, min(position, SETTINGS.max_depth) + 1):
                    counts_by_context[tuple(tokens[position - depth : position])][
                        tokens[position]
                    ] += 1
        self.total, self.states = self.counts.total(), {}
        for context in sorted(counts_by_context, key=len):
            self.consider(context, counts_by_context[context])

    def consider(self, context: tuple, next_counts: Counter) -> None:
        parent_probs = {
            word: self.chance(context[1:], word)
            for word in next_counts
            if next_counts[word] >= SETTINGS.min_count
        }
        counts = {word: next_counts[word] for word in parent_probs}
        counts[None], parent_probs[None] = next_counts.total() - sum(
            counts.values()
        ), 1 - sum(parent_probs.values())
        smoothing = SETTINGS.smoothing
        ratios = {
            word: (counts[word] / parent_probs[word] + smoothing)
            / (next_counts.total() + smoothing)
            for word in counts
        }
        divergence = sum(counts[word] * math.log(ratios[word]) for word in counts)
        if divergence > math.log(self.total) * max(len(counts) - 1, 1):
            self.states[context] = ratios

    def chance(self, context: tuple, word: str) -> float:
        if not context:
            return (self.counts[word] + 1) / (self.total + len(self.counts) + 1)
        ratios = self.states.get(context, {None: 1})
        return self.chance(context[1:], word) * ratios.get(word, ratios[None])

    def describe(self, text: str | None) -> tuple:
        tokens = [END_TOKEN, *words_of(text), END_TOKEN]
        positions = range(1, len(tokens))
        scores = [
            sum(
                math.log10(self.chance(tuple(tokens[max(i - depth, 0) : i]), tokens[i]))
                for i in positions
            )
            for depth in (0, SETTINGS.max_depth)
        ]
        return (
            len(tokens) - 1,
            sum(token in self.counts for token in tokens[1:]),
            *scores,
        )

    def mean_depth(self, text: str | None) -> float:
        tokens = [END_TOKEN, *words_of(text)]
        depths = range(1, SETTINGS.max_depth + 1)
        contexts = (
            [tuple(tokens[max(i - depth, 0) : i]) for depth in depths]
            for i in range(1, len(tokens) + 1)
        )
        return sum(
            max(len(suffix) * (suffix in self.states) for suffix in suffixes)
            for suffixes in contexts
        ) / len(tokens)


def generate_sentences(seed: int, count: int) -> list[str]:
    """Generate texts in which predicting the word after "of the" requires three words of context."""
    rng = random.Random(seed)
    phrases = ["Top of the hill", "end of the day", "bank of the river"]
    return [
        " ".join(
            f"{rng.choice(phrases)} {generate_words(rng, 1, 300)[0]}" for _ in range(4)
        )
        for _ in range(count)
    ]


def test_scores_match_reference_tree(spark):
    training_texts = [
        *generate_sentences(0, 200),
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS[:-1],
    ]
    texts = [
        "top of the hill",
        "top of the day",
        "hill the of top",
        "unseen words",
        *generate_sentences(1, 20),
        *EDGE_CASE_TEXTS,
    ]
    reference = ReferenceContextTree(training_texts)
    rows = collect_sorted_by_id(
        score_texts(
            create_documents_df(spark, texts),
            fit_language_model(create_documents_df(spark, training_texts)),
        )
    )
    for row, text in zip(rows, texts, strict=True):
        assert row[1:5] == pytest.approx(reference.describe(text), rel=1e-9)
    assert rows[0].score > rows[1].score > rows[2].score
    assert rows[0].mean_depth > rows[2].mean_depth

    assert ("top", "of", "the") in reference.states and ("w1",) not in reference.states
    for context in [("top", "of", "the"), ("the",), (END_TOKEN,)]:
        assert sum(
            reference.chance(context, word) for word in [*reference.counts, "unseen"]
        ) == pytest.approx(1)


def test_learns_rare_context_in_large_corpus(spark):
    filler_df = spark.range(5_000).selectExpr(
        "id AS doc_id", "repeat('a ', 1000) AS text"
    )
    model = fit_language_model(
        filler_df.union(
            create_documents_df(spark, ["quick zephyr"] * 4).select("doc_id", "text")
        )
    )
    assert model.tokens > 5_000_000
    [row] = score_texts(
        create_documents_df(spark, ["unseen quick zephyr"]), model
    ).collect()
    # Both words become context states: in all four occurrences, "zephyr" follows "quick" and the end token follows "zephyr".
    unigram_probs = [
        (count + 1) / (model.tokens + model.distinct_tokens + 1) for count in (4, 5_004)
    ]
    ratios = [
        (4 / prob + SETTINGS.smoothing) / (4 + SETTINGS.smoothing)
        for prob in unigram_probs
    ]
    assert row.score - row.base_score == pytest.approx(
        math.log10(math.prod(ratios)), rel=1e-9
    )
    assert row.mean_depth == 2 / 4


@pytest.mark.parametrize("broadcast_rows", [0, 40])
def test_scores_do_not_depend_on_broadcast_row_limit(spark, broadcast_rows):
    training_texts = generate_sentences(0, 200)
    texts = ["top of the day", "unseen words", None, *generate_sentences(1, 20)]
    reference = ReferenceContextTree(training_texts)
    with settings(spark, {HEAD_ROWS_SETTING: broadcast_rows}):
        rows = collect_sorted_by_id(
            score_texts(
                create_documents_df(spark, texts),
                fit_language_model(create_documents_df(spark, training_texts)),
            )
        )
    for row, text in zip(rows, texts, strict=True):
        assert row[1:] == pytest.approx(
            (*reference.describe(text), reference.mean_depth(text)), rel=1e-9
        )


def test_rows_with_null_or_duplicate_ids_are_scored_independently(spark):
    rows = [(None, "a b"), (1, "a b"), (1, "a b"), (1, "c"), (None, None)]
    documents_df = with_extra_columns(
        create_df(spark, "doc_id bigint, text string", rows), "score row key count walk"
    )
    reference = ReferenceContextTree([text for _, text in rows])
    result_df = score_texts(documents_df, fit_language_model(documents_df)).drop(
        "mean_depth"
    )
    assert_same_rows(
        result_df, [(doc_id, *reference.describe(text)) for doc_id, text in rows]
    )


def test_model_fit_on_empty_corpus_has_no_known_tokens(spark):
    result_df = score_texts(
        create_documents_df(spark, ["a b"]),
        fit_language_model(create_documents_df(spark, [])),
    )
    assert_same_rows(result_df, [(0, 3, 0, 0.0, 0.0, 0.0)])
