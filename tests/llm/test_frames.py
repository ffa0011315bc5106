"""Test the DataFrame helpers shared by the corpus operators."""

from tallyhouse.llm.frames import prefilter_by_key, store
from tests.llm.corpora import with_extra_columns
from tests.support import count_spark_jobs


def test_store_materializes_and_counts_rows_in_one_job(spark):
    assert count_spark_jobs(spark, lambda: store(spark.range(100))) == 1
    for condition, expected_count in {
        "id < 7": 7,
        "id * id < 0": 0,
        "false": 0,
    }.items():
        assert (
            store(
                spark.range(100).where(condition).selectExpr("id % 10").distinct()
            ).size
            == expected_count
        )


def test_prefilter_keeps_all_matching_rows_with_few_false_positives(spark):
    df = with_extra_columns(
        spark.range(-50_000, 50_000).toDF("doc_id"), "_number _bits"
    )
    keys_df = df.where("doc_id % 10 = 0").selectExpr("int(doc_id) AS doc_id")
    filtered_df = prefilter_by_key(df, keys_df.union(keys_df), "doc_id")
    assert filtered_df.columns == df.columns
    assert (
        filtered_df.where("doc_id % 10 = 0").count() == 10_000
        and filtered_df.count() < 10_300
    )


def test_prefilter_with_no_keys_returns_no_rows(spark):
    assert prefilter_by_key(spark.range(100), spark.range(0), "id").isEmpty()
