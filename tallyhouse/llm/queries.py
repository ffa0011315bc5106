"""Queries that apply the corpus operators to the full tables in a corpus directory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import recipe
from tallyhouse.llm.decontamination import find_contamination
from tallyhouse.llm.language_id import fit_tagger, identify_languages
from tallyhouse.llm.language_model import fit_language_model, score_texts
from tallyhouse.llm.manifest import audit, build_manifest, proof_digest
from tallyhouse.llm.mixing import compute_source_mix
from tallyhouse.llm.near_duplicates import cluster_near_duplicates
from tallyhouse.llm.pair_index import PAIR_KEY, count_pairs, index_pairs, sum_over_links
from tallyhouse.llm.sharding import assign_shards
from tallyhouse.llm.tables import in_fold, read_table
from tallyhouse.llm.token_store import TokenStore
from tallyhouse.llm.urls import fit_url_model, classify_urls, apply_url_rules
from tallyhouse.llm.words import word_count
from tallyhouse.operators.spread import widen
from tallyhouse.scratch import materialize, new_scratch_path


def shard_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shuffle the documents into equal shards, with a size and checksum for auditing each slot."""
    doc_metadata = read_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(binary(coalesce(text, ''))) AS text_crc32",
    )
    sharded = assign_shards(doc_metadata, recipe.NUM_SHARDS)
    return sharded.selectExpr(
        *doc_metadata.columns,
        "'rows' AS law",
        "shard",
        "slot",
        "int(NULL) AS grown_shard"
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's likelihood under a corpus language model to detect garbled or boilerplate text."""
    documents = widen(read_table(spark, data_dir, "documents"))
    held_out = in_fold(*recipe.LANGUAGE_MODEL_FOLD)
    model = fit_language_model(documents.where(~held_out))
    train_tokens = F.lit(model.tokens).cast("long").alias("train_tokens")
    return score_texts(documents, model).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
        "mean_depth",
    )


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute how many words to sample from each document to match the target source weights."""
    documents = read_table(spark, data_dir, "documents")
    doc_sizes = materialize(
        documents.select("doc_id", "source", word_count("text").alias("size"))
    )
    mixed = compute_source_mix(
        doc_sizes, recipe.assign_source_weights(doc_sizes), size=F.col("size")
    )
    return mixed.selectExpr(
        "doc_id",
        "size",
        "source_size",
        "target",
        "copies * size AS taken",
        "source",
        "copies",
    )


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster exact and near-duplicate documents, and select one to keep per cluster."""
    return cluster_near_duplicates(widen(read_table(spark, data_dir, "documents")))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that quote benchmark items and would therefore inflate a model's evaluation scores."""
    contamination = find_contamination(
        *(read_table(spark, data_dir, table) for table in ("documents", "benchmark"))
    )
    return contamination.selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(item_ids, ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Identify each document's primary language and count its monolingual segments."""
    documents = widen(read_table(spark, data_dir, "documents"))
    held_out = in_fold(*recipe.LANGUAGE_ID_FOLD)
    tagged = identify_languages(
        documents.select("doc_id", "text"), fit_tagger(documents.where(~held_out))
    )
    n_segments = F.size("segments").alias("n_segments")
    return tagged.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", n_segments
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by its URL. URLs labelled by a rule train the model that classifies the rest."""
    pages = read_table(spark, data_dir, "pages").select("page_id", "url")
    model = fit_url_model(
        apply_url_rules(pages, recipe.URL_RULES).selectExpr(
            "url", "verdict = 'block' AS blocked"
        )
    )
    classified = classify_urls(pages, recipe.URL_RULES, model)
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "block_chance"
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a model trained on a small human-labelled subset."""
    documents = widen(read_table(spark, data_dir, "documents")).select("doc_id", "text")
    scored = recipe.fit_and_score_quality(
        documents, read_table(spark, data_dir, "labels")
    )
    held_out = in_fold(*recipe.QUALITY_FOLD).alias("held_out")
    return scored.select(
        "doc_id",
        held_out,
        "score",
        F.col("accepted").cast("int").alias("predicted"),
        "merit",
    )


def token_alignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Align two tokenizations of each document and score its overlapping token pairs by corpus frequency."""
    documents = widen(read_table(spark, data_dir, "documents").select("doc_id", "text"))
    digest = F.expr("if(groups = '', '', sha2(groups, 256))")
    index = index_pairs(
        documents, *recipe.load_alignment_tokenizers(), keep={"groups_sha256": digest}
    )
    scores = count_pairs(index).selectExpr(
        *PAIR_KEY, "int(is_best) AS n_best", "links AS count_sum"
    )
    return sum_over_links(index, scores).select(
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups_sha256",
    )


def manifest_audit(
    spark: SparkSession, data_dir: str, copy: DataFrame | None = None
) -> DataFrame:
    """Verify each row of ``copy`` (by default, the documents themselves) against the documents' Merkle root."""
    documents = read_table(spark, data_dir, "documents")
    audited = audit(
        build_manifest(documents, recipe.MANIFEST_SPEC),
        documents if copy is None else copy,
    )
    proof = proof_digest("proof").alias("proof_sha256")
    return audited.select(
        "doc_id", "leaf", "subroot", "root", proof, "folded_root", "verified"
    )


def token_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus as token files, then read them back and return each document's offset and checksum."""
    store = TokenStore(spark, new_scratch_path(spark, "tokens"))
    store.write(
        read_table(spark, data_dir, "documents"),
        recipe.load_training_tokenizer(),
        recipe.EOS_TOKEN_ID,
    )
    return store.read(packed=True).selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )
