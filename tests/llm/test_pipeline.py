"""Tests for the pipeline stages on a corpus with injected defects. All texts, including junk, are synthetic."""

import random
from collections import Counter

import corpus_pipeline
from tallyhouse.llm.tables import read_table
from tallyhouse.scratch import materialize
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    SCHEMAS,
    with_extra_columns,
    write_test_corpus,
)
from tests.support import assert_same_rows, create_df


def collect_ids_by_stage(spark, documents_df, corpus_dir: str) -> dict[str, Counter]:
    columns, ids_by_stage = documents_df.columns, {}
    for name, stage in corpus_pipeline.STAGES:
        documents_df = materialize(stage(spark, documents_df, corpus_dir))
        assert documents_df.columns == columns + ["shard", "slot"] * (
            name == "sharding"
        )
        assert all(
            row[column] == column
            for row in documents_df.collect()
            for column in columns[5:]
        )
        ids_by_stage[name] = Counter(
            row.doc_id for row in documents_df.select("doc_id").collect()
        )
    return ids_by_stage


def test_each_stage_removes_only_expected_documents(spark, tmp_path):
    rng = random.Random(0)
    clean_texts = [
        " ".join(
            "".join(rng.choices("aeinrst", k=rng.randint(2, 8))) for _ in range(100)
        )
        for _ in range(120)
    ]
    question = " ".join(clean_texts.pop().split()[:15])
    texts = dict(enumerate(clean_texts))
    texts |= {
        200 + i: text.replace(" ", "$$ | ") for i, text in enumerate(clean_texts[:30])
    }
    texts |= {
        300: clean_texts[0],
        301: clean_texts[1] + " rest",
        400: f"{clean_texts[2][:300]} {question.capitalize()}.",
    }
    corpus_dir = write_test_corpus(
        tmp_path,
        documents=[
            (doc_id, text, "xx", "ab"[doc_id % 2], len(text))
            for doc_id, text in texts.items()
        ],
        labels=[
            (doc_id, int(doc_id < 200)) for doc_id in [*range(60), *range(200, 215)]
        ],
        benchmark=[(0, question)],
    )
    ids_by_stage = collect_ids_by_stage(
        spark, read_table(spark, corpus_dir, "documents"), corpus_dir
    )
    assert ids_by_stage["quality"] == Counter([*range(119), 300, 301, 400])
    assert ids_by_stage["near_duplicates"] == Counter([*range(119), 400])
    assert ids_by_stage["decontamination"] == Counter(range(119))
    assert Counter(doc_id % 2 for doc_id in ids_by_stage["mixing"].elements()) == {
        0: 40,
        1: 79,
    }
    assert ids_by_stage["sharding"] == ids_by_stage["mixing"]


def test_edge_case_rows_and_conflicting_columns_pass_through(spark, tmp_path):
    rows = [
        *enumerate(EDGE_CASE_TEXTS),
        (None, "no id"),
        (9, "repeated"),
        (9, "repeated"),
    ]
    extra_columns = (
        "document score merit accepted kept n_hit passages size target copies copy"
    )
    documents_df = with_extra_columns(
        create_df(spark, SCHEMAS["documents"], rows), extra_columns
    )
    ids_by_stage = collect_ids_by_stage(
        spark, documents_df, write_test_corpus(tmp_path)
    )
    assert ids_by_stage["quality"] == Counter(doc_id for doc_id, _ in rows)
    assert ids_by_stage["sharding"] == Counter({doc_id for doc_id, _ in rows})


def test_empty_corpus_produces_empty_shards(spark, tmp_path):
    assert_same_rows(
        corpus_pipeline.run(spark, write_test_corpus(tmp_path)).select(
            "doc_id", "shard", "slot"
        ),
        [],
    )
