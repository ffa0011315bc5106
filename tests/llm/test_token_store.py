"""Tests for token files: lossless round trips, reads by offset and corruption detection."""

import io
import struct
import zlib
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import queries, recipe
from tallyhouse.llm.token_format import PackingSettings, TokenFile, TokenFileBuilder
from tallyhouse.llm.token_store import TokenStore
from tests.llm.corpora import EDGE_CASE_TEXTS, create_documents_df, with_extra_columns
from tests.llm.plain_tokenizers import TRICKY_TEXTS, word_ids
from tests.support import assert_same_rows, get_data_dir, create_df, records


def build_packed_file(documents: list[list[int]], packing: PackingSettings) -> bytes:
    builder = TokenFileBuilder(packing)
    for doc_id, ids in enumerate(documents):
        builder.add(pa.array([doc_id]), np.array([len(ids)]), np.array(ids, np.int64))
    return builder.finish()


def stored_rows(documents: list[tuple]) -> list[tuple]:
    """Return the expected ``(doc_id, start, n_tokens, ids)`` rows for already sorted documents."""
    encoded = [[*word_ids(text), recipe.EOS_TOKEN_ID] for _, text in documents]
    offsets = accumulate(map(len, encoded), initial=0)
    return [
        (doc_id, start, len(ids), ids)
        for (doc_id, _), start, ids in zip(documents, offsets, encoded)
    ]


@pytest.fixture
def store(spark, tmp_path) -> TokenStore:
    return TokenStore(spark, str(tmp_path))


@settings(deadline=None)
@given(
    documents=st.lists(
        st.lists(st.integers(0, 1) | st.integers(0, 2**32 - 1)), min_size=1, max_size=5
    ),
    packing=st.builds(
        PackingSettings, st.integers(1, 20), st.sampled_from([1, 8]), st.just(3)
    ),
    start=st.integers(0, 30),
    length=st.integers(0, 30),
)
def test_token_ids_round_trip_at_any_offset(documents, packing, start, length):
    file = TokenFile(io.BytesIO(build_packed_file(documents, packing)))
    ids = sum(documents, [])
    assert [
        file.read(*bounds).tolist() for bounds in zip(file.bounds, file.bounds[1:])
    ] == documents
    assert file.read(start, start + length).tolist() == ids[start : start + length]


@pytest.mark.parametrize(
    ("plane_bits", "lowest_plane"), [(8, b"\x01\x02\x03"), (1, bytes([0b101]))]
)
def test_first_zstd_frame_contains_least_significant_plane(plane_bits, lowest_plane):
    content = build_packed_file(
        [[0x101, 0x002, 0x703]], PackingSettings(plane_bits=plane_bits)
    )
    assert (
        zstandard.ZstdDecompressor().decompressobj().decompress(content) == lowest_plane
    )


def test_corruption_is_detected_and_isolated_to_its_chunk():
    # Simulate corruption: flip one bit in the first plane, then truncate the file.
    content = bytearray(
        build_packed_file([list(range(200))], PackingSettings(chunk_ids=100))
    )
    content[30] ^= 1
    file = TokenFile(io.BytesIO(content))
    assert file.read(100, 200).tolist() == list(range(100, 200))
    with pytest.raises(ValueError, match="chunk 0 is damaged"):
        file.read(99, 101)
    for truncated in (content[:-1], b""):
        with pytest.raises(ValueError, match="not a whole token file"):
            TokenFile(io.BytesIO(truncated))


def test_token_files_query_matches_reference_tokenizer_on_sample_data(spark):
    documents = sorted(
        (row["doc_id"], row["text"])
        for row in records(get_data_dir("sf0.01"), "documents")
    )
    expected = [
        (*row, zlib.crc32(struct.pack(f"<{len(ids)}I", *ids)))
        for *row, ids in stored_rows(documents)
    ]
    assert_same_rows(queries.token_files(spark, get_data_dir("sf0.01")), expected)


@pytest.mark.parametrize("plane_bits", [1, 8])
def test_edge_case_texts_round_trip_in_order_across_files(
    spark, store, tmp_path, plane_bits
):
    texts = [*EDGE_CASE_TEXTS, *TRICKY_TEXTS, *TRICKY_TEXTS]
    documents_df = with_extra_columns(
        create_documents_df(spark, texts), "tie start ids file"
    ).repartition(3)
    store.write(
        documents_df,
        recipe.load_training_tokenizer(),
        recipe.EOS_TOKEN_ID,
        PackingSettings(64, plane_bits),
        file_ids=20,
    )
    expected = stored_rows(list(enumerate(texts)))
    reopened = TokenStore(spark, str(tmp_path))
    assert_same_rows(reopened.read(), expected)
    offset_range = range(expected[8][1], expected[20][1])
    assert_same_rows(reopened.read(offset_range), expected[8:20])
    file_sizes = {
        file.name: file.stat().st_size for file in (tmp_path / "files").iterdir()
    }
    assert len(file_sizes) > 4 and file_sizes == {
        row.file: row.n_bytes for row in reopened.manifest().collect()
    }


def test_null_ids_sort_first_and_duplicates_are_stored_in_deterministic_order(
    spark, store
):
    rows = [
        ("b", "one"),
        ("a", "two words"),
        (None, "no id"),
        ("b", "one"),
        ("b", "three more words"),
    ]
    results = []
    for input_rows in (rows, rows[::-1]):
        store.write(
            create_df(spark, "doc_id string, text string", input_rows),
            recipe.load_training_tokenizer(),
            2,
        )
        results.append(
            [
                (row.doc_id, row.ids)
                for row in sorted(store.read().collect(), key=lambda row: row.start)
            ]
        )
    assert results[0] == results[1] and [doc_id for doc_id, _ in results[0]] == [
        None,
        "a",
        "b",
        "b",
        "b",
    ]
    assert_same_rows(
        results[0], [(doc_id, [*word_ids(text), 2]) for doc_id, text in rows]
    )


def test_failed_write_preserves_existing_data(spark, store):
    store.write(
        create_documents_df(spark, ["kept"]), recipe.load_training_tokenizer(), 2
    )
    failing_df = create_documents_df(spark, ["lost"]).selectExpr(
        "doc_id", "string(raise_error(text)) AS text"
    )
    with pytest.raises(Exception, match="lost"):
        store.write(failing_df, recipe.load_training_tokenizer(), 2)
    assert_same_rows(store.read(), stored_rows([(0, "kept")]))
