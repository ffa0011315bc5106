"""Tests comparing word-level encoding with whole-text encoding, and compressed bitmaps with sets."""

from dataclasses import replace
from itertools import product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bitmaps, recipe, tokenization
from tests.llm.corpora import EDGE_CASE_TEXTS
from tests.llm.plain_tokenizers import TRICKY_TEXTS, byte_ids, piece_ids, word_ids

TEXT_FRAGMENTS = st.sampled_from(
    [*"     \n\t\r \u0085  　▁́'sé汉1.A", "the", "<|endoftext|>"]
)
MARKS_AND_CAPITALS = st.sampled_from(
    [*'.,;:!?)("-<|>IJSTİΣ\u0307\u030c\u0308\u0338', "The", "<|ENDOFTEXT|>"]
)


@pytest.fixture(scope="module")
def tokenizers() -> list[tuple]:
    return list(
        zip(
            [recipe.load_training_tokenizer(), *recipe.load_alignment_tokenizers()],
            [word_ids, byte_ids, piece_ids],
        )
    )


@settings(max_examples=300, deadline=None)
@given(
    texts=st.lists(
        st.none() | st.text() | st.lists(TEXT_FRAGMENTS).map("".join), max_size=8
    )
)
def test_token_ids_match_whole_text_encoding(tokenizers, texts):
    for tokenizer, reference_encode in tokenizers:
        assert tokenizer.encode(
            pa.array(["x", *texts], pa.string())[1:]
        ).to_pylist() == list(map(reference_encode, texts))


@settings(max_examples=500, deadline=None)
@given(
    texts=st.lists(
        st.lists(TEXT_FRAGMENTS | MARKS_AND_CAPITALS).map("".join), max_size=8
    )
)
def test_punctuation_splitting_and_lowercasing_preserve_token_ids(tokenizers, texts):
    tokenizer, reference_encode = tokenizers[0]
    assert tokenizer.encode(pa.array(texts, pa.string())).to_pylist() == list(
        map(reference_encode, texts)
    )


def test_word_variants_are_deduplicated_and_encoded_in_batches(monkeypatch):
    words = ["".join(letters) for letters in product("abcdefghij", repeat=3)]
    texts = [f"{word.title()} {word}, {word}.\n{word}!\n\n{word}" for word in words]
    encoder_inputs = []
    encode_each = tokenization.JsonTokenizer._encode_each

    def encode_each_spy(tokenizer: tokenization.JsonTokenizer, parts: list[str]):
        encoder_inputs.extend(parts)
        return encode_each(tokenizer, parts)

    monkeypatch.setattr(tokenization.JsonTokenizer, "_encode_each", encode_each_spy)
    assert recipe.load_training_tokenizer().encode(pa.array(texts)).to_pylist() == list(
        map(word_ids, texts)
    )
    assert sorted(" ".join(encoder_inputs).split()) == sorted([*words, *",.!"])
    assert len(encoder_inputs) < len(words) / 50


def test_word_split_by_normalization_does_not_misalign_adjacent_words():
    # NFC decomposes U+0958 into a letter and a combining mark, each of which ends a word in this vocabulary.
    texts = ["before", "a\u0958b", "after"]
    assert recipe.load_training_tokenizer().encode(pa.array(texts)).to_pylist() == list(
        map(word_ids, texts)
    )


@pytest.mark.parametrize("by_word", [True, False])
def test_token_ids_are_unaffected_by_word_splitting_or_full_cache(
    tokenizers, monkeypatch, by_word
):
    monkeypatch.setattr(tokenization, "_MEMORY_BYTES", 2_000)
    for tokenizer, reference_encode in tokenizers:
        fresh_tokenizer = replace(tokenizer, by_word=by_word)
        for text in [*TRICKY_TEXTS, *EDGE_CASE_TEXTS, *TRICKY_TEXTS]:
            assert fresh_tokenizer.encode(
                pa.array([text], pa.string())
            ).to_pylist() == [reference_encode(text)]


def test_bitmaps_round_trip_using_smaller_encoding_at_every_density():
    rng = np.random.default_rng(0)
    sets = [
        np.sort(rng.choice(bitmaps.UNIVERSE_SIZE, size, replace=False))
        for size in (0, 300, 1, 255, 4096, 256, 0)
    ]
    set_ids = np.repeat(np.arange(len(sets)), list(map(len, sets)))
    compressed = bitmaps.compress(set_ids, np.concatenate(sets), len(sets))
    assert list(map(len, compressed.to_pylist())) == [0, 512, 2, 510, 512, 512, 0]
    assert sorted(zip(*bitmaps.decompress(compressed))) == list(
        zip(set_ids, np.concatenate(sets))
    )
    words = bitmaps.to_dense_words(compressed)
    assert bitmaps.popcounts(words).tolist() == list(map(len, sets))
    assert bitmaps.popcounts(words[[1]] | words[[3]]) == len({*sets[1], *sets[3]})
