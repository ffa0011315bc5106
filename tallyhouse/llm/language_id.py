"""Word-level language identification with a linear-chain conditional random field (CRF).

Labels are only available per document, so the CRF learns language switches from synthetic sequences built by
concatenating runs of words in known languages. The runs are a bounded sample, while the lexicons are computed from
all labelled documents. At inference, forward-backward gives each word a marginal probability per language. The most
likely label of each word determines the segments, and the mean probabilities determine the document's language.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.binding import once
from tallyhouse.llm.batches import (
    MAX_SLICE_BYTES,
    Words,
    to_list_array,
    offsets,
    iter_slices_by_bytes,
    places,
)
from tallyhouse.llm.crf import forward_backward, minimize
from tallyhouse.llm.frames import share, with_struct_fields
from tallyhouse.llm.word_features import WordFeatures, normalize_words
from tallyhouse.llm.words import words
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize

UNDETERMINED = "und"

_RESULT_SCHEMA = "lang_pred string, score double, segments array<struct<first_word: int, end_word: int, lang: string>>"


@dataclass(frozen=True)
class TaggerSettings:
    """Training settings for the language tagger."""

    runs_per_language: int = 1_000
    """Maximum number of training runs sampled per language, up to sampling error."""
    most_runs: int = 10_000
    """Maximum number of runs overall, split equally across languages. Each gets at least ``runs_per_chain``."""
    run_words: int = 12
    runs_per_chain: int = 4
    lexicon_share: float = 1e-4
    """Minimum relative frequency for a word to enter its language's lexicon. Its inverse bounds the lexicon size."""
    l2: float = 1.0
    iterations: int = 40
    seed: int = 0


@dataclass(frozen=True)
class Tagger:
    """Fitted model returned by ``fit_tagger``. Per-language data follows the order of ``languages``."""

    languages: Sequence[str]
    lexicons: Sequence[pa.Array]
    columns: np.ndarray
    """Maps each feature to its column of ``weights``. Features unseen in training map to the last, all-zero column."""
    weights: np.ndarray
    transitions: np.ndarray


def fit_tagger(
    labelled_df: DataFrame, settings: TaggerSettings = TaggerSettings()
) -> Tagger:
    """Fit a tagger on the ``text`` and ``lang`` columns, ignoring documents with no language or no letters.

    Sampling is by content hash, so it is independent of ids and row order, and the sample is deduplicated. With no
    training data the tagger only predicts ``und``. Any number of languages is supported; each adds at most 1 MB to
    the model.
    """
    labelled_df = labelled_df.select("lang", "text").where(
        F.col("lang").isNotNull() & F.col("text").rlike(r"\p{L}")
    )
    text_counts_df = labelled_df.groupBy("lang").agg(F.approx_count_distinct("text"))
    text_counts = dict(sorted(text_counts_df.collect()))
    if not text_counts:
        return Tagger(
            [UNDETERMINED],
            [],
            np.full(WordFeatures.range([]), -1),
            np.zeros((1, 1)),
            np.zeros((1, 1)),
        )
    frequent_words = _find_frequent_words(labelled_df, settings.lexicon_share).toArrow()
    lexicons = [
        frequent_words.filter(pc.field("lang") == language)["word"].combine_chunks()
        for language in text_counts
    ]
    return _fit_crf(
        _sample_runs(labelled_df, text_counts, settings).toArrow(),
        list(text_counts),
        lexicons,
        settings,
    )


def identify_languages(documents: DataFrame, tagger: Tagger) -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``segments`` columns, computed from the full ``text``.

    The score is the expected fraction of words in the predicted language; ties go to the language that sorts first.
    A segment is a zero-based, end-exclusive word range with its ``lang``. Words without letters count towards these
    ranges but are not labelled. Null texts and texts without letters get ``und``, score 0 and no segments. Each
    prediction depends only on the row's text. Existing columns with the output names are overwritten, and empty
    input gives empty output.
    """
    broadcast_tagger = share(documents.sparkSession, tagger)
    slice_bytes = MAX_SLICE_BYTES * 8 // max(8, len(tagger.languages))

    @F.arrow_udf(_RESULT_SCHEMA)
    def tag_languages(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                _tag_texts(texts[row_slice], broadcast_tagger.value)
                for row_slice in iter_slices_by_bytes(texts, slice_bytes)
            ]
        )

    # Mark the UDF nondeterministic so that a filter on its result does not evaluate it a second time.
    return with_struct_fields(documents, tag_languages.asNondeterministic()("text"))


@dataclass(frozen=True)
class _Chains:
    """Flattened word sequences for a batch of texts, excluding words without letters."""

    vocabulary: pa.Array
    codes: np.ndarray
    owners: np.ndarray
    word_numbers: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> "_Chains":
        tokenized = Words.of(texts)
        normalized = normalize_words(tokenized.vocabulary)
        encoded = pc.if_else(
            pc.equal(normalized, ""), None, normalized
        ).dictionary_encode()
        codes = encoded.indices.fill_null(-1).to_numpy()[tokenized.codes]
        has_letters = codes >= 0
        return cls(
            encoded.dictionary,
            *(
                values[has_letters]
                for values in (codes, tokenized.owners(), places(tokenized.counts))
            ),
        )


def _tag_texts(texts: pa.Array, tagger: Tagger) -> pa.StructArray:
    chains = _Chains.of(texts)
    label_names = pa.array([*tagger.languages, UNDETERMINED])
    lengths = np.bincount(chains.owners, minlength=len(texts))
    features = WordFeatures.of(chains.vocabulary, tagger.lexicons)
    emission_scores = WordFeatures(
        tagger.columns[features.numbers], features.counts
    ).scores(tagger.weights)
    marginals = forward_backward(
        emission_scores[chains.codes], lengths, tagger.transitions
    ).marginals
    mean_probs = np.stack(
        [np.bincount(chains.owners, column, len(texts)) for column in marginals.T]
    ) / lengths.clip(1)

    labels = marginals.argmax(axis=1)
    first_indices = np.flatnonzero(
        np.diff(chains.owners * len(label_names) + labels, prepend=-1)
    )
    last_indices = np.append(first_indices, len(labels))[1:] - 1
    bounds = [
        chains.word_numbers[first_indices].astype(np.int32),
        chains.word_numbers[last_indices].astype(np.int32) + 1,
    ]
    segments = pa.StructArray.from_arrays(
        [*bounds, label_names.take(labels[first_indices])],
        ["first_word", "end_word", "lang"],
    )
    fields = {
        "lang_pred": label_names.take(
            np.where(lengths > 0, mean_probs.argmax(axis=0), len(tagger.languages))
        ),
        "score": mean_probs.max(axis=0).clip(0, 1),
        "segments": to_list_array(
            np.bincount(chains.owners[first_indices], minlength=len(texts)), segments
        ),
    }
    return pa.StructArray.from_arrays(list(fields.values()), list(fields))


def _find_frequent_words(labelled_df: DataFrame, min_frequency: float) -> DataFrame:
    """Return each ``lang`` and ``word`` with a relative frequency of at least ``min_frequency`` in that language."""

    def count_batch_words(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for language in batch["lang"].unique():
                texts = batch["text"].filter(pc.equal(batch["lang"], language))
                partial_counts = []
                for row_slice in iter_slices_by_bytes(texts):
                    tokenized = Words.of(texts[row_slice])
                    partial_counts.append(
                        pa.table(
                            {
                                "word": tokenized.vocabulary,
                                "count": np.bincount(tokenized.codes),
                            }
                        )
                    )
                counts = (
                    pa.concat_tables(partial_counts)
                    .group_by("word")
                    .aggregate([("count", "sum")])
                )
                columns = [
                    pa.repeat(language, len(counts)),
                    normalize_words(counts["word"]),
                    counts["count_sum"],
                ]
                yield from pa.table(columns, ["lang", "word", "count"]).to_batches()

    counts_df = labelled_df.mapInArrow(
        count_batch_words, "lang string, word string, count bigint"
    ).where("word != ''")
    counts_df = materialize(
        counts_df.groupBy("lang", "word").agg(F.sum("count").alias("count"))
    )
    totals_df = counts_df.groupBy("lang").agg(F.sum("count").alias("total"))
    frequent_df = skew_join(counts_df, totals_df, ["lang"]).where(
        F.col("count") >= min_frequency * F.col("total")
    )
    return frequent_df.select("lang", "word")


def _sample_runs(
    labelled_df: DataFrame, text_counts: dict[str, int], settings: TaggerSettings
) -> DataFrame:
    """Sample word runs per ``lang`` at random offsets across its texts. Each ``run`` gets a random sort key, ``lot``."""
    seed = settings.seed
    run_length = settings.run_words
    sample_size = min(
        settings.runs_per_language,
        max(settings.most_runs // len(text_counts), settings.runs_per_chain),
    )
    text_count = F.create_map(
        *(F.lit(value) for entry in text_counts.items() for value in entry)
    )[F.col("lang")]
    sampled_df = labelled_df.withColumn("texts", text_count).where(
        f"pmod(xxhash64({seed}, text), texts) < {sample_size}"
    )
    starts_sql = f"transform(sequence(1, size(words), {run_length}), at -> struct(xxhash64({seed}, size(words), at), at))"
    runs_df = (
        sampled_df.withColumn("words", once(words("text")))
        .withColumn(
            "at",
            F.expr(
                f"explode(slice(sort_array({starts_sql}).at, 1, int(greatest({sample_size} div texts, 1))))"
            ),
        )
        .selectExpr("lang", f"array_join(slice(words, at, {run_length}), ' ') AS run")
    )
    return runs_df.distinct().withColumn("lot", F.xxhash64(F.lit(seed), "lang", "run"))


def _fit_crf(
    runs: pa.Table,
    languages: list[str],
    lexicons: list[pa.Array],
    settings: TaggerSettings,
) -> Tagger:
    """Fit the CRF by maximising the L2-regularised likelihood of randomly concatenated runs."""
    runs = runs.sort_by("lot")
    n_labels = len(languages)
    chains = _Chains.of(runs["run"].combine_chunks())
    labels = pc.index_in(runs["lang"], pa.array(languages)).to_numpy()[chains.owners]
    lengths = np.bincount(chains.owners // settings.runs_per_chain)
    features = WordFeatures.of(chains.vocabulary, lexicons)
    active_features, feature_indices = np.unique(features.numbers, return_inverse=True)
    features = WordFeatures(feature_indices, features.counts)

    def compute_sufficient_stats(
        marginals: np.ndarray, transition_counts: np.ndarray
    ) -> np.ndarray:
        word_label_counts = np.stack(
            [np.bincount(chains.codes, column) for column in marginals.T], axis=1
        )
        return np.hstack(
            [
                transition_counts,
                features.totals(word_label_counts, len(active_features)),
            ]
        ).ravel()

    next_indices = np.setdiff1d(np.arange(len(labels)), offsets(lengths))
    observed_transitions = np.bincount(
        labels[next_indices - 1] * n_labels + labels[next_indices],
        minlength=n_labels**2,
    ).reshape(n_labels, n_labels)
    observed_stats = compute_sufficient_stats(
        np.eye(n_labels)[labels], observed_transitions
    )

    def compute_loss_and_gradient(params: np.ndarray) -> tuple[float, np.ndarray]:
        transitions, weights = np.hsplit(params.reshape(n_labels, -1), [n_labels])
        posterior = forward_backward(
            features.scores(weights)[chains.codes], lengths, transitions
        )
        loss = (
            posterior.log_partition
            - params @ observed_stats
            + settings.l2 / 2 * (params @ params)
        )
        return (
            loss,
            compute_sufficient_stats(posterior.marginals, posterior.steps)
            - observed_stats
            + settings.l2 * params,
        )

    fitted_params = minimize(
        compute_loss_and_gradient, np.zeros(len(observed_stats)), settings.iterations
    ).reshape(n_labels, -1)
    columns = np.full(WordFeatures.range(lexicons), -1, np.int32)
    columns[active_features] = np.arange(len(active_features))
    weights = np.pad(fitted_params[:, n_labels:].astype(np.float32), [(0, 0), (0, 1)])
    return Tagger(languages, lexicons, columns, weights, fitted_params[:, :n_labels])
