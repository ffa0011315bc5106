"""Finding benchmark passages in documents with an Aho-Corasick automaton.

Questions and answers are normalised to lower-case words and all go into one automaton. A document is
normalised in the same way and read once, whatever the number of items, and what is found is mapped back to
offsets in its original text. Nothing is shuffled.

An item's overlapping windows would put each of its words into the automaton many times. So it goes in once,
cut into tiles of half a window. Every window holds a whole tile, and where the automaton finds one, the few
windows around it are checked against the items' own.
"""

import math
import re
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import reduce

import ahocorasick
import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from tallyhouse.functions.text import digest
from tallyhouse.llm.frames import share, unique_column_name, with_struct_fields
from tallyhouse.operators.joins import skew_join
from tallyhouse.scratch import materialize

# Everything in ASCII but letters and digits separates words.
_WORD = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
_NORMALIZATION_TABLE = bytes(
    byte if _WORD.match(chr(byte)) else ord(" ") for byte in range(256)
).lower()

_PASSAGE_TYPE = pa.struct(
    [
        *((name, pa.int32()) for name in ("first_word", "end_word", "start", "end")),
        ("item_id", pa.string()),
    ]
)
_SCAN_RESULT_TYPE = pa.struct(
    [("n_words", pa.int64()), ("passages", pa.list_(_PASSAGE_TYPE))]
)


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    fields: Sequence[str] = ("text",),
    window: int = 10,
    automaton_bytes: int = 4_000_000,
) -> DataFrame:
    """Add ``n_words``, ``n_hit``, ``item_ids`` and ``passages`` to documents with a ``text``.

    ``benchmark`` has an ``item_id`` and the text ``fields``, such as a question and an answer. A field gives
    every run of ``window`` words, or is one window if it has fewer. A word inside an occurrence of any window
    is hit. A passage is a stretch of words hit by one item: its word range, its range of code points in the
    original text (both from 0, end excluded) and the item's id as a string. ``item_ids`` are sorted.

    Null and wordless texts neither hit nor are hit. Repeated items count once, and items that share a window
    are all named. An item with a null id hits words without being named. Each row is judged on its own and to
    its end. An empty benchmark hits nothing, columns named like the results are replaced, and no rows give none.

    An automaton takes some 40 times the bytes of its items and is broadcast. Whatever a benchmark has beyond
    ``automaton_bytes`` therefore goes into further automata. Each takes one more scan, of which only the hits are
    stored, and the words and items that are hit stay the same.
    """
    if window < 1:
        raise ValueError("a window needs a word")
    items = benchmark.select(
        F.col("item_id").cast("string"), F.explode(F.array(*fields)).alias("text")
    )
    parts = max(
        1,
        math.ceil(
            (items.agg(F.sum(F.octet_length("text"))).first()[0] or 0) / automaton_bytes
        ),
    )
    part_of_item = F.pmod(F.xxhash64("item_id", "text"), F.lit(parts))
    scans = (
        _scan_for_contamination(items.where(part_of_item == part), window)
        for part in range(parts)
    )

    found = unique_column_name(documents, "found")
    scanned = documents.withColumn(found, next(scans))
    passages = F.col(found)["passages"]
    key = unique_column_name(documents, "key")
    further = unique_column_name(documents, "further")
    if parts > 1:
        hits = _collect_passages_by_text(documents, scans).toDF(key, further)
        scanned = skew_join(
            scanned.withColumn(key, digest("text")), hits, [key], "left"
        )
        passages = F.concat(passages, F.coalesce(further, F.array()))
    passages = F.sort_array(passages)
    result = F.struct(
        F.col(found)["n_words"].alias("n_words"),
        _count_covered_words(passages).alias("n_hit"),
        F.sort_array(F.array_distinct(F.array_compact(passages["item_id"]))).alias(
            "item_ids"
        ),
        passages.alias("passages"),
    )
    return with_struct_fields(scanned, result).drop(found, key, further)


def remove_passages(text: Column | str, passages: Column | str) -> Column:
    """A text with the passages of ``find_contamination`` cut out, for those who would rather keep the rest."""

    def skip(kept: Column, passage: Column) -> Column:
        between = F.substr(
            text, kept["at"] + 1, F.greatest(passage["start"] - kept["at"], F.lit(0))
        )
        at = F.greatest(kept["at"], passage["end"])
        return F.struct(F.concat(kept["text"], between).alias("text"), at.alias("at"))

    nothing = F.struct(F.lit("").alias("text"), F.lit(0).alias("at"))
    return F.aggregate(
        passages,
        nothing,
        skip,
        lambda kept: F.concat(kept["text"], F.substr(text, kept["at"] + 1)),
    )


@dataclass(frozen=True)
class _Matcher:
    """What a task needs to find the windows of some items."""

    window: int
    automaton: ahocorasick.Automaton
    """From each tile, and each item that is shorter than a window, to its number of words."""
    hashes: np.ndarray
    """The ascending 64-bit hashes of the windows, once for each item that has one."""
    item_ids: np.ndarray
    """The item behind each hash."""

    @classmethod
    def of(
        cls, items: Iterable[tuple[str | None, str | None]], window: int
    ) -> "_Matcher":
        automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        hashes = []
        item_ids = []
        for item_id, text in items:
            if not (words := _normalize_words((text or "").encode())):
                continue
            width, tile = (
                (window, _max_tile_length(window))
                if len(words) >= window
                else (len(words), len(words))
            )
            for first in range(0, len(words) - tile + 1, tile):
                automaton.add_word(_pad_with_spaces(words[first : first + tile]), tile)
            own = {
                _hash_words(words[first : first + width])
                for first in range(len(words) - width + 1)
            }
            hashes += own
            item_ids += [item_id] * len(own)
        automaton.make_automaton()
        hashes = np.array(hashes, np.uint64)
        order = hashes.argsort()
        return cls(window, automaton, hashes[order], np.array(item_ids, object)[order])

    def occurrences(self, words: list[bytes]) -> Iterator[tuple[int, int, str | None]]:
        """The word range and the item of every occurrence of a window, from the start of a text to its end."""
        if not (ranges := sorted(set(self._candidates(words)))):
            return
        hashes = np.array(
            [_hash_words(words[first:end]) for first, end in ranges], np.uint64
        )
        lows, highs = (
            self.hashes.searchsorted(hashes, side).tolist()
            for side in ("left", "right")
        )
        for (first, end), low, high in zip(ranges, lows, highs):
            for item_id in self.item_ids[low:high]:
                yield first, end, item_id

    def _candidates(self, words: list[bytes]) -> Iterator[tuple[int, int]]:
        """The word range of each match, which may be a short item, and of each window around a tile."""
        normal = _pad_with_spaces(words)
        end = -1
        counted_to = 0
        for last_char, length in (
            self.automaton.iter(normal) if len(self.automaton) else ()
        ):
            end += normal.count(" ", counted_to, last_char + 1)
            counted_to = last_char + 1
            yield end - length, end
            if length == _max_tile_length(self.window):
                for first in range(
                    max(end - self.window, 0),
                    min(end - length, len(words) - self.window) + 1,
                ):
                    yield first, first + self.window


def _max_tile_length(window: int) -> int:
    """The length of the longest tiles of which a window holds a whole one wherever it starts."""
    return (window + 1) // 2


def _scan_for_contamination(items: DataFrame, window: int) -> Column:
    shared = share(items.sparkSession, _Matcher.of(items.distinct().collect(), window))

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        encoded = texts.cast(pa.large_binary()).fill_null(b"")
        return pa.array(
            [_find_passages(text.as_py(), shared.value) for text in encoded],
            _SCAN_RESULT_TYPE,
        )

    # Otherwise a filter on the result would be given a scan of its own.
    return scan.asNondeterministic()("text")


def _collect_passages_by_text(
    documents: DataFrame, scans: Iterable[Column]
) -> DataFrame:
    """The digest of each text that some scans hit, with the passages from all of them. One scan runs at a time."""
    found = (
        documents.select(
            digest("text").alias("digest"), scan["passages"].alias("passages")
        )
        for scan in scans
    )
    hits = reduce(
        DataFrame.union,
        (materialize(own.where("size(passages) > 0").distinct()) for own in found),
    )
    return materialize(
        hits.groupBy("digest").agg(
            F.flatten(F.collect_list("passages")).alias("passages")
        )
    )


def _find_passages(text: bytes, matcher: _Matcher) -> tuple[int, list[tuple]]:
    words = _normalize_words(text)
    stretches, latest = [], {}
    for first, end, item_id in matcher.occurrences(words):
        stretch = latest.get(item_id)
        if stretch and first <= stretch[1]:
            stretch[1] = max(stretch[1], end)
        else:
            latest[item_id] = [first, end, item_id]
            stretches.append(latest[item_id])
    spans = (
        [word.span() for word in _WORD.finditer(text.decode(errors="replace"))]
        if stretches
        else []
    )
    return len(words), [
        (first, end, spans[first][0], spans[end - 1][1], item_id)
        for first, end, item_id in stretches
    ]


def _normalize_words(text: bytes) -> list[bytes]:
    return text.translate(_NORMALIZATION_TABLE).split()


def _hash_words(words: list[bytes]) -> int:
    return xxhash.xxh3_64_intdigest(b" ".join(words))


def _pad_with_spaces(words: list[bytes]) -> str:
    """Words with one space around each, so that only whole words match, and with one character per byte."""
    return (b" " + b" ".join(words) + b" ").decode("latin-1")


def _count_covered_words(passages: Column) -> Column:
    """The number of words in passages that are sorted by their first word and may overlap."""

    def extend(covered: Column, passage: Column) -> Column:
        end = F.greatest(covered["end"], passage["end_word"])
        added = end - F.greatest(covered["end"], passage["first_word"])
        return F.struct((covered["words"] + added).alias("words"), end.alias("end"))

    nothing = F.struct(F.lit(0).cast("long").alias("words"), F.lit(0).alias("end"))
    return F.aggregate(passages, nothing, extend, lambda covered: covered["words"])
