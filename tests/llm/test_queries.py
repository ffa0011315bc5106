"""Tests for the corpus queries on sample and empty tables."""

import inspect
import zlib

import pandas as pd
import pytest

from tallyhouse.llm import queries
from tallyhouse.llm.__main__ import main
from tallyhouse.plans.expected import expected_sql
from tests.llm.corpora import connect_corpus_database, write_test_corpus
from tests.support import assert_same_rows, get_data_dir, records

QUERIES = [
    function
    for _, function in inspect.getmembers(queries)
    if inspect.getmodule(function) is queries
]


@pytest.fixture(scope="module")
def corpus() -> str:
    return get_data_dir("sf0.01")


def join_corpus_table(df, corpus_dir: str, table: str) -> pd.DataFrame:
    return df.toPandas().merge(pd.DataFrame(records(corpus_dir, table)), on="doc_id")


def assign_hash_folds(doc_ids: pd.Series, num_folds: int) -> pd.Series:
    return doc_ids.map(lambda doc_id: zlib.crc32(str(doc_id).encode()) % num_folds)


@pytest.mark.parametrize("query", QUERIES)
def test_query_returns_no_rows_for_empty_tables(spark, tmp_path, query):
    assert query(spark, write_test_corpus(tmp_path)).collect() == []


@pytest.mark.parametrize(
    "query", [queries.near_duplicates, queries.benchmark_contamination]
)
def test_query_matches_reference_sql(spark, corpus, query):
    actual_df = query(spark, corpus)
    expected = connect_corpus_database(corpus).sql(expected_sql(query.__name__))
    assert actual_df.columns == expected.columns
    assert_same_rows(actual_df, expected.fetchall())


def test_language_model_base_scores_match_unigram_sql_and_full_model_scores_higher(
    spark, corpus
):
    database = connect_corpus_database(corpus)
    ids_pdf = pd.DataFrame(records(corpus, "documents"))[["doc_id"]]
    database.register(
        "folds", ids_pdf.assign(held_out=assign_hash_folds(ids_pdf.doc_id, 7) == 2)
    )
    actual = queries.language_model_scores(spark, corpus).toArrow()
    expected = database.sql(expected_sql("unigram_scores")).fetchall()
    assert_same_rows(actual.drop_columns(["score", "mean_depth"]), expected)
    held_out_pdf = actual.to_pandas().query("held_out")
    assert (
        held_out_pdf.base_score.sum() < held_out_pdf.score.sum()
        and (held_out_pdf.score < 0).all()
    )


def test_every_document_is_in_one_shard_with_its_checksum(spark, corpus):
    actual_pdf = join_corpus_table(
        queries.shard_layout(spark, corpus), corpus, "documents"
    )
    assert sorted(actual_pdf.doc_id) == [
        row["doc_id"] for row in records(corpus, "documents")
    ]
    assert (
        actual_pdf["size"] == actual_pdf.text.str.encode("utf-8").map(len) + 8
    ).all()
    assert (
        actual_pdf.text_crc32 == actual_pdf.text.str.encode("utf-8").map(zlib.crc32)
    ).all()
    assert sorted(zip(actual_pdf.slot, actual_pdf.shard)) == [
        divmod(rank, 24) for rank in range(len(actual_pdf))
    ]


def test_each_source_is_within_half_a_document_of_target_size(spark, corpus):
    sources = queries.source_mix(spark, corpus).toPandas().groupby("source")
    assert sources.target.first().sum() == pytest.approx(sources["size"].sum().sum())
    assert (
        (sources.taken.sum() - sources.target.first()).abs()
        <= sources["size"].max() / 2
    ).all()


def test_predicts_language_of_held_out_documents(spark, corpus):
    actual_pdf = join_corpus_table(
        queries.document_languages(spark, corpus), corpus, "documents"
    )
    assert (actual_pdf.held_out == (assign_hash_folds(actual_pdf.doc_id, 4) == 2)).all()
    assert (actual_pdf.lang == actual_pdf.lang_pred)[actual_pdf.held_out].mean() > 0.98


def test_predicts_quality_of_held_out_documents(spark, corpus):
    actual_pdf = join_corpus_table(
        queries.document_quality(spark, corpus), corpus, "labels"
    )
    assert (actual_pdf.held_out == (assign_hash_folds(actual_pdf.doc_id, 5) == 0)).all()
    assert (actual_pdf.predicted == (actual_pdf.score >= 0.3)).all()
    assert (actual_pdf.quality == actual_pdf.predicted)[
        actual_pdf.held_out
    ].mean() > 0.98


def test_cli_writes_query_output(spark, corpus, tmp_path):
    main(
        ["shard_layout", "--data", corpus, "--output", str(tmp_path / "layout.parquet")]
    )
    assert len(records(str(tmp_path), "layout")) == len(records(corpus, "documents"))


def test_every_page_is_allowed_or_blocked(spark, corpus):
    actual_pdf = queries.url_verdicts(spark, corpus).toPandas()
    assert sorted(actual_pdf.page_id) == [
        row["page_id"] for row in records(corpus, "pages")
    ]
    mean_block_probs = (
        actual_pdf.dropna(subset="rule").groupby("verdict").block_chance.mean()
    )
    assert (
        set(actual_pdf.verdict) == {"allow", "block"}
        and mean_block_probs["block"] > mean_block_probs["allow"]
    )
