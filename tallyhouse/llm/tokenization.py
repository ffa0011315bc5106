"""Batch tokenization using the vocabulary files of publicly available tokenizers.

The vocabulary file is read on the driver and shipped with the job, so executors do not need a local copy.
"""

import os
import string
from abc import ABC, abstractmethod
from collections.abc import Iterable
from dataclasses import dataclass, field, fields
from functools import cached_property
from itertools import chain, compress, count, repeat
from pathlib import Path
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from tallyhouse.llm.batches import get_bytes_and_offsets, to_binary_array, to_list_array

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Approximate memory limit for each worker's cache of token ids by word.
_MEMORY_BYTES = 160 << 20
_BYTES_PER_WORD = 120

_TEXTS_PER_CALL = 4096
_WORDS_PER_TEXT = 256

# UTF-8 lead bytes of the two- and three-byte character ranges that include whitespace or U+2581.
_TWO_BYTE_SPACE_LEAD_BYTES = [0xC2]
_THREE_BYTE_SPACE_LEAD_BYTES = [0xE1, 0xE2, 0xE3]

_IS_LETTER = np.isin(np.arange(256), list(string.ascii_letters.encode()))
_IS_PUNCTUATION = np.isin(np.arange(256), list(b'.,;:!?)"'))
_LOWER_CASE = np.frombuffer(bytes(range(256)).lower(), np.uint8)


@dataclass(frozen=True)
class Tokenizer(ABC):
    """Base class for tokenizers, combining a vocabulary with a text segmentation algorithm."""

    content: bytes = field(repr=False)
    by_word: bool = False
    """Whether to encode each distinct word once per worker, which gives the same ids several times faster. Requires
    that ``x + " " + y`` encodes to the ids of x followed by those of y whenever x ends in a visible character and y
    is non-empty."""

    @classmethod
    def load(cls, name: str, folder: str | None = None, **options: bool) -> Self:
        """Load a tokenizer file from ``folder``, which defaults to the ``TOKENIZER_DIR`` environment variable."""
        return cls(
            Path(folder or os.environ[TOKENIZER_DIR_ENV_VAR], name).read_bytes(),
            **options,
        )

    @property
    @abstractmethod
    def spellings(self) -> pa.BinaryArray:
        """Decoded bytes of each token, indexed by token id."""

    @abstractmethod
    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        """Encode each text directly with the underlying tokenizer library."""

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text without truncating it or adding special tokens. Nulls are treated as empty strings."""
        texts = texts.fill_null("")
        if not self.by_word:
            return self._encode_all(texts.to_pylist())
        words, first_word_indices = self._cut(texts)
        dict_encoded = words.dictionary_encode()
        token_ids = self._memory.recall(dict_encoded.dictionary, self).take(
            dict_encoded.indices
        )
        return pa.ListArray.from_arrays(
            token_ids.offsets.take(first_word_indices), token_ids.values
        )

    def _cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        return _split_into_words(texts)

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        return self._encode_all(words)

    def _encode_all(self, texts: list[str]) -> pa.ListArray:
        batches = [pa.array([], pa.list_(pa.int32()))]
        for start in range(0, len(texts), _TEXTS_PER_CALL):
            encoded = list(self._encode_each(texts[start : start + _TEXTS_PER_CALL]))
            batches.append(
                to_list_array(
                    list(map(len, encoded)),
                    np.fromiter(chain.from_iterable(encoded), np.int32),
                )
            )
        return pa.concat_arrays(batches)

    @cached_property
    def _memory(self) -> "_WordMemory":
        return _WordMemory()

    def __getstate__(self) -> dict:
        return {f.name: getattr(self, f.name) for f in fields(self)}


@dataclass(frozen=True)
class JsonTokenizer(Tokenizer):
    """Tokenizer for a ``tokenizers`` library ``.json`` file. ``spellings`` requires a byte-level vocabulary."""

    leading_space: bool = False
    """Whether to prepend a space to every text."""
    plain_specials: bool = False
    """Whether to treat special token strings in the input as ordinary text."""

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        # Byte-level vocabularies map printable Latin-1 bytes to themselves and the rest, in order, to U+0100 onward.
        printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
        byte_decoder = dict(
            zip(count(0x100), sorted(set(range(0x100)) - set(printable_bytes)))
        )
        tokens = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        return pa.array(
            [token.translate(byte_decoder).encode("latin-1") for token in tokens],
            pa.binary(),
        )

    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        texts = [f" {text}" for text in texts] if self.leading_space else texts
        return (
            encoding.ids
            for encoding in self._library.encode_batch_fast(
                texts, add_special_tokens=False
            )
        )

    @cached_property
    def _library(self) -> tokenizers.Tokenizer:
        # Disable the library's parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        tokenizer = tokenizers.Tokenizer.from_buffer(self.content)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        tokenizer.encode_special_tokens = self.plain_specials
        return tokenizer


@dataclass(frozen=True)
class EndOfWordSuffixTokenizer(JsonTokenizer):
    """Tokenizer for a CLIP-style ``.json`` file, where a suffix marks the last token of every word.

    Here ``by_word`` also assumes that token ids are insensitive to case and whitespace, and that punctuation ends
    a word. "Cat", "cat," and "cat" then share one cached encoding, and many words are batched into a single text.
    """

    def _cut(self, texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
        data, text_offsets = get_bytes_and_offsets(add_prefix_space(texts))
        punct_offsets = np.flatnonzero(_IS_PUNCTUATION[data])
        punct_offsets = punct_offsets[_IS_LETTER[data[punct_offsets - 1]]]
        data = np.insert(data, punct_offsets, ord(" "))
        text_offsets = text_offsets + np.searchsorted(punct_offsets, text_offsets)
        data[data == ord("\n")] = ord(" ")
        word_offsets = np.append(np.flatnonzero(data == ord(" ")), len(data))
        # Do not lowercase a letter before a combining mark, since the lowercase form may compose differently.
        first_char_offsets = word_offsets[word_offsets < len(data) - 2] + 1
        first_char_offsets = first_char_offsets[data[first_char_offsets + 1] < 0x80]
        data[first_char_offsets] = _LOWER_CASE[data[first_char_offsets]]
        return to_binary_array(data, word_offsets), np.searchsorted(
            word_offsets, text_offsets
        )

    def _encode_words(self, words: list[str]) -> pa.ListArray:
        is_alpha = np.fromiter(map(str.isalpha, words), bool, len(words))
        alpha_words = list(compress(words, is_alpha))
        batches = [self._encode_all(list(compress(words, ~is_alpha)))]
        for start in range(0, len(alpha_words), _WORDS_PER_TEXT):
            batches.append(
                self._encode_together(alpha_words[start : start + _WORDS_PER_TEXT])
            )
        return pa.concat_arrays(batches).take(
            np.argsort(np.argsort(is_alpha, stable=True), stable=True)
        )

    def _encode_together(self, words: list[str]) -> pa.ListArray:
        """Encode alphabetic words as a single text and split the ids at end-of-word tokens.

        Each word has at least one such token, so if the counts match, each has exactly one.
        """
        (encoded,) = self._encode_each([" ".join(words)])
        token_ids = np.array(encoded, np.int32)
        word_ends = np.flatnonzero(self._is_last[token_ids]) + 1
        return (
            to_list_array(np.diff(word_ends, prepend=0), token_ids)
            if len(word_ends) == len(words)
            else self._encode_all(words)
        )

    @cached_property
    def _is_last(self) -> np.ndarray:
        suffix = self._library.model.end_of_word_suffix
        tokens = map(self._library.id_to_token, range(self._library.get_vocab_size()))
        return np.array([token.endswith(suffix) for token in tokens])


@dataclass(frozen=True)
class SentencePieceTokenizer(Tokenizer):
    """Tokenizer for a SentencePiece ``.model`` file. SentencePiece itself prepends a space to every text."""

    @cached_property
    def spellings(self) -> pa.BinaryArray:
        def decode_token(token_id: int) -> bytes:
            piece = self._library.id_to_piece(token_id)
            return (
                bytes.fromhex(piece[3:5])
                if self._library.is_byte(token_id)
                else piece.replace("▁", " ").encode()
            )

        return pa.array(
            map(decode_token, range(self._library.get_piece_size())), pa.binary()
        )

    def _encode_each(self, texts: list[str]) -> Iterable[list[int]]:
        return self._library.encode(texts, num_threads=1)

    @cached_property
    def _library(self) -> sentencepiece.SentencePieceProcessor:
        return sentencepiece.SentencePieceProcessor(model_proto=self.content)


class _WordMemory:
    """Per-worker cache of token ids by word. It keeps the first words seen, which include the frequent ones."""

    def __init__(self) -> None:
        self._places: dict[bytes, int] = {}
        self._ids = pa.array([], pa.list_(pa.int32()))

    def recall(self, words: pa.BinaryArray, tokenizer: Tokenizer) -> pa.ListArray:
        """Look up the token ids of distinct, space-prefixed words, encoding any cache misses."""
        word_bytes = words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._places.get, word_bytes, repeat(-1)), np.int64, len(word_bytes)
        )
        cache_misses = word_bytes[cache_indices < 0].tolist()
        cache_indices[cache_indices < 0] = len(self._ids) + np.arange(len(cache_misses))
        token_ids = pa.concat_arrays(
            [
                self._ids,
                tokenizer._encode_words([word[1:].decode() for word in cache_misses]),
            ]
        )
        if 2 * token_ids.nbytes + _BYTES_PER_WORD * len(token_ids) <= _MEMORY_BYTES:
            self._places.update(zip(cache_misses, count(len(self._ids))))
            self._ids = token_ids
        return token_ids.take(cache_indices)


def add_prefix_space(texts: pa.Array) -> pa.BinaryArray:
    """Cast each text to binary and prepend a space."""
    return pc.binary_replace_slice(texts.cast(pa.binary()), 0, 0, b" ")


def _split_into_words(texts: pa.Array) -> tuple[pa.BinaryArray, np.ndarray]:
    """Split texts where ``by_word`` allows, returning the space-prefixed words and each text's offsets into them."""
    data, text_offsets = get_bytes_and_offsets(add_prefix_space(texts))
    is_boundary = np.append(data == ord(" "), False)
    space_offsets = np.flatnonzero(is_boundary)
    last, second_last, third_last = (
        data.take(space_offsets - lag, mode="clip") for lag in (1, 2, 3)
    )
    may_be_whitespace = np.isin(second_last, _TWO_BYTE_SPACE_LEAD_BYTES) | np.isin(
        third_last, _THREE_BYTE_SPACE_LEAD_BYTES
    )
    is_boundary[space_offsets[(last <= ord(" ")) | may_be_whitespace]] = False
    is_boundary[text_offsets[1:] - 1] = False
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return to_binary_array(data, word_offsets), np.searchsorted(
        word_offsets, text_offsets
    )
