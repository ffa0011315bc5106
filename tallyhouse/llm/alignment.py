"""Token alignment between two tokenizers, for transferring a model's knowledge across vocabularies.

Both encode the text with a prefix space. A *link* pairs a token from A with a token from B whose byte ranges overlap.
Shared token boundaries split a text into *groups*, the shortest spans that decode to the same bytes on both sides.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    get_bytes_and_offsets,
    to_binary_array,
    iter_slices_by_bytes,
)
from tallyhouse.llm.frames import share, with_struct_fields
from tallyhouse.llm.tokenization import Tokenizer, add_prefix_space

# Separator after each id in serialized groups: within a side, after side A, after side B, and at the end of a text.
_SEPARATORS = [",", "|", ";", ""]


def align_tokens(
    documents: DataFrame, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
) -> DataFrame:
    """Add ``a_ids``, ``b_ids``, ``links`` and ``groups`` columns for each row's full ``text``, without a shuffle.

    A link holds the zero-based positions ``a`` and ``b`` of its two tokens. Groups are serialized as ``a1,a2|b1;a3|b2``.
    The arrays and groups are empty if the text is null or empty, or if it does not round-trip through both
    tokenizers. Duplicate rows produce identical results.
    """
    tokenizers = share(documents.sparkSession, (tokenizer_a, tokenizer_b))

    @F.arrow_udf(
        "a_ids array<int>, b_ids array<int>, links array<struct<a: int, b: int>>, groups string"
    )
    def align(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [
                Alignment.of(texts[chunk], *tokenizers.value).per_text()
                for chunk in iter_slices_by_bytes(texts)
            ]
        )

    return with_struct_fields(documents, align(F.make_valid_utf8("text")))


@dataclass(frozen=True)
class Alignment:
    """Tokens and links for a batch of texts, concatenated across the batch."""

    a_ids: pa.ListArray
    b_ids: pa.ListArray
    a_places: np.ndarray
    """Index of each link's token in the flattened values of ``a_ids``."""
    b_places: np.ndarray
    last_links: np.ndarray
    """Index of each group's last link."""

    @classmethod
    def of(
        cls, texts: pa.Array, tokenizer_a: Tokenizer, tokenizer_b: Tokenizer
    ) -> "Alignment":
        expected = add_prefix_space(texts.fill_null(""))
        a_ids = tokenizer_a.encode(texts)
        b_ids = tokenizer_b.encode(texts)
        round_trips = pc.and_(
            pc.equal(_decode_to_bytes(a_ids, tokenizer_a), expected),
            pc.equal(_decode_to_bytes(b_ids, tokenizer_b), expected),
        )
        has_tokens = pc.and_(round_trips, pc.not_equal(expected, b" ")).to_numpy(
            zero_copy_only=False
        )
        a_ids = _clear_dropped_lists(a_ids, ~has_tokens)
        b_ids = _clear_dropped_lists(b_ids, ~has_tokens)

        # Each interval between consecutive token boundaries (from either side) overlaps exactly one token per side.
        end_flags = np.zeros(expected.total_values_length + 1, np.uint8)
        end_flags[_token_end_offsets(a_ids, tokenizer_a)] = 1
        end_flags[_token_end_offsets(b_ids, tokenizer_b)] += 2
        end_flags = end_flags[np.flatnonzero(end_flags != 0)]
        a_indices, b_indices = (
            np.cumsum(is_end, dtype=np.int32) - is_end
            for is_end in (end_flags & 1, end_flags >> 1)
        )
        return cls(a_ids, b_ids, a_indices, b_indices, np.flatnonzero(end_flags == 3))

    @property
    def link_bounds(self) -> np.ndarray:
        """The index of each text's first link, followed by the total link count."""
        return np.searchsorted(self.a_places, self.a_ids.offsets.to_numpy())

    def linked_ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the A and B token ids of each link."""
        return (
            self.a_ids.values.to_numpy()[self.a_places],
            self.b_ids.values.to_numpy()[self.b_places],
        )

    def sizes(self) -> dict[str, np.ndarray]:
        """Return the token, group and link counts for each text."""
        bounds = {
            "n_a": self.a_ids.offsets.to_numpy(),
            "n_b": self.b_ids.offsets.to_numpy(),
            "n_groups": np.searchsorted(self.last_links, self.link_bounds),
            "n_links": self.link_bounds,
        }
        return {
            name: np.diff(starts).astype(np.int64) for name, starts in bounds.items()
        }

    def groups(self) -> pa.StringArray:
        """Serialize each text's groups to a string."""
        a_ends = self.a_places[self.last_links] + 1
        b_ends = self.b_places[self.last_links] + 1
        a_bounds = self.a_ids.offsets.to_numpy()
        b_bounds = self.b_ids.offsets.to_numpy()
        a_codes, b_codes = (
            ids.values.to_numpy() * len(_SEPARATORS) for ids in (self.a_ids, self.b_ids)
        )
        a_codes[a_ends - 1] += 1
        b_codes[b_ends - 1] += 2
        b_codes[np.unique(b_bounds)[1:] - 1] += 1

        run_lengths = np.diff(
            np.stack([a_ends, b_ends], axis=1), axis=0, prepend=0
        ).ravel()
        is_a = np.repeat(np.tile([True, False], len(a_ends)), run_lengths)
        codes = np.empty(len(is_a), np.int32)
        codes[np.flatnonzero(is_a)], codes[np.flatnonzero(~is_a)] = a_codes, b_codes
        data, bounds = get_bytes_and_offsets(
            _build_id_strings(codes.max(initial=0) + 1).take(codes)
        )
        return to_binary_array(data, bounds[a_bounds + b_bounds]).view(pa.string())

    def per_text(self) -> pa.StructArray:
        """Return one struct per text containing the columns that ``align_tokens`` adds."""
        bounds = self.link_bounds
        positions = [
            (indices - np.repeat(ids.offsets.to_numpy()[:-1], np.diff(bounds))).astype(
                np.int32
            )
            for indices, ids in (
                (self.a_places, self.a_ids),
                (self.b_places, self.b_ids),
            )
        ]
        links = pa.ListArray.from_arrays(
            bounds.astype(np.int32), pa.StructArray.from_arrays(positions, ["a", "b"])
        )
        columns = {
            "a_ids": self.a_ids,
            "b_ids": self.b_ids,
            "links": links,
            "groups": self.groups(),
        }
        return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _decode_to_bytes(ids: pa.ListArray, tokenizer: Tokenizer) -> pa.BinaryArray:
    data, bounds = get_bytes_and_offsets(tokenizer.spellings.take(ids.values))
    return to_binary_array(data, bounds[ids.offsets.to_numpy()])


def _clear_dropped_lists(ids: pa.ListArray, is_dropped: np.ndarray) -> pa.ListArray:
    counts = np.diff(ids.offsets.to_numpy())
    if not counts[is_dropped].any():
        return ids
    bounds = np.cumsum([0, *np.where(is_dropped, 0, counts)], dtype=np.int32)
    return pa.ListArray.from_arrays(
        bounds, ids.values.filter(np.repeat(~is_dropped, counts))
    )


def _token_end_offsets(ids: pa.ListArray, tokenizer: Tokenizer) -> np.ndarray:
    return np.cumsum(
        pc.binary_length(tokenizer.spellings).to_numpy()[ids.values.to_numpy()]
    )


def _build_id_strings(count: int) -> pa.BinaryArray:
    """Build a lookup table of the first ``count`` (decimal id + separator) strings, ordered by id, then separator."""
    ids, separators = np.divmod(np.arange(count), len(_SEPARATORS))
    id_strings = pc.binary_join_element_wise(
        pa.array(ids).cast(pa.string()), pa.array(_SEPARATORS).take(separators), ""
    )
    return id_strings.view(pa.binary())
