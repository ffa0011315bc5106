"""Pipeline that transforms raw documents into shuffled training shards.

Each stage takes the session, the output of the previous stage, and the corpus directory for any additional
tables. Its output is materialized to shared storage before the next stage starts, so losing an executor
requires recomputing at most part of one stage. Stages preserve their input columns regardless of name and
return an empty DataFrame for empty input.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipe
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.mixing import compute_source_mix, explode_copies
from tallyhouse.llm.near_duplicates import drop_near_duplicates
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.tables import read_table
from tallyhouse.scratch import materialize


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Filter documents with the quality model, scoring null text as empty. Keep all rows if no labels are usable."""
    scored_df = recipe.fit_and_score_quality(
        _pack_documents(docs, "doc_id", "text"), read_table(spark, sf_dir, "labels")
    )
    return scored_df.where("accepted").select("document.*")


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop near-duplicates, keeping one row with the smallest ID per group. Documents with no words are kept."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain an n-gram from a benchmark item. Documents with no words are kept."""
    contamination_df = find_contamination(
        _pack_documents(docs, "text"), read_table(spark, sf_dir, "benchmark")
    )
    return contamination_df.where("n_hit = 0").select("document.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample each source, including null, to its weight. A document appears up to three times and keeps its ID."""
    mixed_df = compute_source_mix(
        _pack_documents(docs, "doc_id", "text", "source"),
        recipe.assign_source_weights(docs),
    )
    return explode_copies(mixed_df).select("document.*")


def shuffle_into_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each row, including duplicates, a unique (``shard``, ``slot``), overwriting those columns if present."""
    return assign_shards(docs, recipe.NUM_SHARDS)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality", keep_good_quality),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", keep_uncontaminated),
    ("mixing", mix_sources),
    ("sharding", shuffle_into_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on a corpus directory and return the documents with their shard assignments."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def _pack_documents(docs: DataFrame, *columns: str) -> DataFrame:
    """Select ``columns`` plus the full row as a ``document`` struct, so operators cannot overwrite input columns."""
    return docs.select(*columns, F.struct("*").alias("document"))
