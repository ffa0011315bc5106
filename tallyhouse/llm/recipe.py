"""Corpus preparation settings shared by the queries and the pipeline."""

from pyspark.sql import DataFrame

from tallyhouse.llm.manifest import ManifestSpec
from tallyhouse.llm.quality import fit_quality_model, with_quality_scores
from tallyhouse.llm.tables import in_fold
from tallyhouse.llm.tokenization import (
    JsonTokenizer,
    SentencePieceTokenizer,
    Tokenizer,
    EndOfWordSuffixTokenizer,
)
from tallyhouse.llm.urls import Rule
from tallyhouse.operators.ordered import row_number, scan
from tallyhouse.scratch import materialize

NUM_SHARDS = 24

# The fold held out from each model's training data, as (number of folds, fold index).
LANGUAGE_MODEL_FOLD = (7, 2)
LANGUAGE_ID_FOLD = (4, 2)
QUALITY_FOLD = (5, 0)

# Minimum score (inclusive) for a document to count as high quality.
QUALITY_THRESHOLD = 0.3

URL_RULES = (
    Rule("allow", "org", "/"),
    Rule("block", "example.org", "/es/"),
    Rule("block", "example.org", "/en/1"),
    Rule("allow", "com", "/fr/"),
    Rule("block", "com", "/de/"),
)

MANIFEST_SPEC = ManifestSpec(
    ["doc_id", "source", "lang", "n_chars", "text"], group="lang", key="doc_id"
)

# End-of-sequence token id appended to every document in the token files.
EOS_TOKEN_ID = 2


def load_training_tokenizer(tokenizer_dir: str | None = None) -> Tokenizer:
    """Load the tokenizer used to write the token files."""
    return EndOfWordSuffixTokenizer.load(
        "word_bpe_49k.json", tokenizer_dir, by_word=True
    )


def load_alignment_tokenizers(
    tokenizer_dir: str | None = None,
) -> tuple[Tokenizer, Tokenizer]:
    """Load the two tokenizers used for vocabulary alignment."""
    return (
        JsonTokenizer.load(
            "byte_bpe_50k.json",
            tokenizer_dir,
            by_word=True,
            leading_space=True,
            plain_specials=True,
        ),
        SentencePieceTokenizer.load("piece_bpe_32k.model", tokenizer_dir, by_word=True),
    )


def assign_source_weights(documents: DataFrame) -> DataFrame:
    """Assign each ``source`` a ``weight``, cycling through 1, 2, 3 in name order with nulls last."""
    sources = materialize(
        documents.selectExpr(
            "0 AS corpus", "source IS NULL AS unnamed", "source"
        ).distinct()
    )
    ranked_sources = scan(
        sources, ["corpus"], ["unnamed", "source"], {"number": row_number()}
    )
    return ranked_sources.selectExpr("source", "(number - 1) % 3 + 1 AS weight")


def fit_and_score_quality(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """Fit a quality model on the labels outside the held-out fold and apply it using ``with_quality_scores``."""
    model = fit_quality_model(documents, labels.where(~in_fold(*QUALITY_FOLD)))
    return with_quality_scores(documents, model, score_at_cut=QUALITY_THRESHOLD)
