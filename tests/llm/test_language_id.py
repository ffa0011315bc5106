"""Test the language tagger on three synthetic languages."""

import math
import random
from itertools import pairwise, product

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import language_id
from tallyhouse.llm.crf import forward_backward, minimize
from tallyhouse.llm.language_id import TaggerSettings, fit_tagger, identify_languages
from tallyhouse.llm.word_features import WordFeatures
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    create_documents_df,
    with_extra_columns,
)
from tests.support import assert_same_rows, create_df

LABELLED_SCHEMA = "lang string, text string"
SYLLABLES = {"north": "sk ra ng ö ta", "south": "la mi ra ño ta", "east": "ши ко на ло"}


def phrase(rng: random.Random, language: str, num_words: int) -> str:
    return " ".join(
        "".join(rng.choices(SYLLABLES[language].split(), k=rng.randint(1, 4)))
        for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def tagger(session):
    rng = random.Random(0)
    rows = [
        (language, phrase(rng, language, 50))
        for language in SYLLABLES
        for _ in range(100)
    ]
    rows += [
        (None, "unlabelled"),
        ("digits", "123"),
        ("north", None),
        ("north", ""),
        *rows[:1] * 50,
    ]
    return fit_tagger(
        create_df(session, LABELLED_SCHEMA, rows), TaggerSettings(runs_per_language=300)
    )


def test_forward_backward_matches_brute_force_enumeration():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 0, 4, 1, 4])
    emissions = rng.normal(size=(11, 3))
    transitions = rng.normal(size=(3, 3))
    marginals = np.zeros((11, 3))
    transition_counts = np.zeros((3, 3))
    log_partition = 0.0
    for start, length in zip(np.cumsum(lengths) - lengths, lengths):
        weights = {}
        for labels in product(range(3), repeat=length):
            emission_score = sum(emissions[index] for index in enumerate(labels, start))
            weights[labels] = math.exp(
                emission_score
                + sum(transitions[label_pair] for label_pair in pairwise(labels))
            )
        total = sum(weights.values())
        log_partition += math.log(total)
        for labels, weight in weights.items():
            for index in enumerate(labels, start):
                marginals[index] += weight / total
            for label_pair in pairwise(labels):
                transition_counts[label_pair] += weight / total
    result = forward_backward(emissions, lengths, transitions)
    assert np.allclose(result.marginals, marginals) and np.allclose(
        result.steps, transition_counts
    )
    assert result.log_partition == pytest.approx(log_partition)


def test_words_share_features_for_common_ngrams_affixes_and_lexicons():
    words = ["station", "nation", "stat", "a", "öla"]
    lexicons = [["a", "stat"], [], ["a", "nation"]]

    def extract_features(word: str) -> set:
        padded = f"<{word}>"
        ngrams = {
            padded[start : start + width]
            for width in (1, 2, 3)
            for start in range(len(padded) - width + 1)
        }
        affixes = {
            affix for width in (4, 5) for affix in (padded[:width], padded[-width:])
        }
        return (
            ngrams
            | affixes
            | {index for index, lexicon in enumerate(lexicons) if word in lexicon}
        )

    features = WordFeatures.of(
        pa.array(words), [pa.array(lexicon, pa.string()) for lexicon in lexicons]
    )
    hashes = dict(
        zip(words, map(set, np.split(features.numbers, np.cumsum(features.counts))))
    )
    assert all(
        len(hashes[a] & hashes[b]) == len(extract_features(a) & extract_features(b))
        for a, b in product(words, repeat=2)
    )


def test_gradient_matches_finite_differences_and_fit_converges(spark, monkeypatch):
    def minimize_with_gradient_check(
        loss, initial_params: np.ndarray, iterations: int
    ) -> np.ndarray:
        point, *directions = np.random.default_rng(0).normal(
            size=(6, len(initial_params)), scale=0.3
        )
        for direction in directions:
            finite_difference = (
                loss(point + 1e-5 * direction)[0] - loss(point - 1e-5 * direction)[0]
            ) / 2e-5
            assert loss(point)[1] @ direction == pytest.approx(
                finite_difference, rel=1e-5
            )
        fitted_params = minimize(loss, initial_params, iterations)
        assert np.abs(loss(fitted_params)[1]).max() < 1e-2
        return fitted_params

    monkeypatch.setattr(language_id, "minimize", minimize_with_gradient_check)
    rows = [
        (language, phrase(random.Random(0), language, 60)) for language in SYLLABLES
    ]
    assert fit_tagger(
        create_df(spark, LABELLED_SCHEMA, rows), TaggerSettings(iterations=200)
    ).weights.any()


def test_fits_hundreds_of_languages_and_keeps_frequency_ties_in_lexicon(spark):
    rows = [(f"l{i:03}", f"{chr(0x4E00 + i) * 2} " * 3) for i in range(300)]
    tied_words = ["".join(letters) for letters in product("abcdef", repeat=4)]
    labelled_df = create_df(
        spark, LABELLED_SCHEMA, [*rows, ("tied", " ".join(tied_words))]
    )
    tagger = fit_tagger(labelled_df, TaggerSettings(iterations=15))
    assert sorted(tagger.lexicons[-1].to_pylist()) == tied_words
    assert identify_languages(labelled_df, tagger).where("lang != lang_pred").isEmpty()


def test_identifies_language_of_unseen_texts(spark, tagger):
    rng = random.Random(1)
    rows = [
        (language, phrase(rng, language, 8).upper())
        for language in SYLLABLES
        for _ in range(50)
    ]
    assert tagger.languages == sorted(SYLLABLES)
    assert (
        identify_languages(create_df(spark, LABELLED_SCHEMA, rows), tagger)
        .where("lang != lang_pred OR score > 1")
        .isEmpty()
    )


def test_detects_code_switching_and_tags_ambiguous_words_from_context(spark, tagger):
    text = (
        "skö ngsk, rata ösk ngö - 42 - lami ñola rata miño lala ñomi. Шико коло шина!"
    )
    (row,) = identify_languages(create_documents_df(spark, [text]), tagger).collect()
    assert list(map(tuple, row.segments)) == [
        (0, 5, "north"),
        (8, 14, "south"),
        (14, 17, "east"),
    ]
    assert (row.lang_pred, row.score) == ("south", pytest.approx(6 / 14, abs=0.03))


def test_long_texts_are_not_truncated_and_texts_without_letters_are_undetermined(
    spark, tagger
):
    late_switch_text = "skö ngsk " * 5_000 + "lami ñola " * 10_000
    rows = collect_sorted_by_id(
        identify_languages(
            create_documents_df(spark, [*EDGE_CASE_TEXTS, "\u0301", late_switch_text]),
            tagger,
        )
    )
    assert [row.lang_pred == "und" for row in rows] == [
        True,
        True,
        True,
        False,
        False,
        True,
        False,
        True,
        False,
    ]
    assert all(
        (row.score, row.segments) == (0, []) for row in rows if row.lang_pred == "und"
    )
    assert all(0 <= row.score <= 1 for row in rows)
    assert (rows[-1].lang_pred, rows[-1].score) == (
        "south",
        pytest.approx(2 / 3, abs=0.01),
    )


@pytest.mark.parametrize(
    ("examples", "language"), [([], "und"), ([("only", "word")], "only")]
)
def test_handles_insufficient_training_data_duplicate_rows_and_column_name_collisions(
    spark, examples, language
):
    documents_df = with_extra_columns(
        create_df(spark, "doc_id bigint, text string", [(None, "a")] * 2),
        "lang_pred _result lang",
    )
    result_df = identify_languages(
        documents_df, fit_tagger(create_df(spark, LABELLED_SCHEMA, examples))
    )
    assert_same_rows(
        result_df.drop("score", "segments"),
        [(None, "a", language, "_result", "lang")] * 2,
    )
