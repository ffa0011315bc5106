"""Reference tokenization that calls the tokenizer libraries directly on one whole text at a time."""

import os
from functools import cache

import sentencepiece
from tokenizers import Tokenizer

# Synthetic texts covering whitespace variants, special-token strings and combining marks.
TRICKY_TEXTS = [
    " ",
    "a ",
    " a",
    "a  b   c ",
    "a \n b\r\n\n c",
    "it 's  'll",
    "x   y 　   z\u0085 \u0085",
    "<|endoftext|> a<|startoftext|>b <s> </s> <unk> <0x41>",
    "a▁ b",
    "▁",
    "e ́é İ ΑΣ Σ",
    "12 345,6 ½",
    "汉字 かな 。 한글 😀😀 \x00 \x7f \x1c \x1c",
]


@cache
def json_library(name: str, plain_specials: bool = False) -> Tokenizer:
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    tokenizer.encode_special_tokens = plain_specials
    return tokenizer


@cache
def piece_library() -> sentencepiece.SentencePieceProcessor:
    return sentencepiece.SentencePieceProcessor(
        os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    )


def word_ids(text: str | None) -> list[int]:
    return (
        json_library("word_bpe_49k.json")
        .encode(text or "", add_special_tokens=False)
        .ids
    )


def byte_ids(text: str | None) -> list[int]:
    return (
        json_library("byte_bpe_50k.json", True)
        .encode(f" {text or ''}", add_special_tokens=False)
        .ids
    )


def piece_ids(text: str | None) -> list[int]:
    return piece_library().encode(text or "")
