"""Predefined corpus queries. Each takes a directory of Parquet tables and reads its input tables in full.

The directory contains ``documents`` (doc_id, text, lang, source), ``labels`` (doc_id, quality, toxic) for a subset
of the documents, and ``benchmark`` (item_id, text).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from wardflow.llm import quality, sharding, toxicity
from wardflow.llm.decontamination import find_contamination
from wardflow.llm.domains import DomainClassifier, fit_domain_classifier
from wardflow.llm.line_dedup import drop_duplicate_lines
from wardflow.llm.mixing import fit_mixture
from wardflow.llm.near_duplicates import find_near_duplicate_groups
from wardflow.llm.repeated_passages import find_repeated_passages
from wardflow.sources.dataset import table_path
from wardflow.sources.scratch import scratch_path

SHARDS = 24
LANGUAGE_WEIGHTS = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}

# Selects the 25% of documents whose labels are held out from training to evaluate the toxicity tagger.
HELD_OUT = "crc32(string(doc_id)) % 4 <=> 2"


def read_corpus_table(spark: SparkSession, data_dir: str, table_name: str) -> DataFrame:
    """Read a Parquet table from ``data_dir`` with all its columns."""
    return spark.read.parquet(table_path(data_dir, table_name))


def toxicity_tagger(spark: SparkSession, data_dir: str) -> toxicity.Tagger:
    """Train a toxicity tagger on the ``labels`` table, excluding the held-out set."""
    train_labels = read_corpus_table(spark, data_dir, "labels").filter(~expr(HELD_OUT))
    return toxicity.fit_from_document_labels(
        read_corpus_table(spark, data_dir, "documents"), train_labels
    )


def language_classifier(spark: SparkSession, data_dir: str) -> DomainClassifier:
    """Train a language classifier on the documents labeled as high quality."""
    documents = read_corpus_table(spark, data_dir, "documents")
    high_quality_ids = (
        read_corpus_table(spark, data_dir, "labels")
        .filter("quality = 1")
        .select("doc_id")
    )
    labels = documents.selectExpr("doc_id", "lang AS domain").join(
        high_quality_ids, "doc_id", "left_semi"
    )
    return fit_domain_classifier(documents, labels)


def mixing_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute document sampling rates so that token shares per language match :data:`LANGUAGE_WEIGHTS`."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return fit_mixture(
        documents, language_classifier(spark, data_dir), LANGUAGE_WEIGHTS
    ).rates()


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and summarize the matching benchmark items."""
    documents, benchmark = (
        read_corpus_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(documents, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def shard_placement(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's shard and slot among 24 shards, and its shard after a 25th is added.

    ``size`` is the text length in bytes plus 8 for the id. ``law`` indicates that the shard depends only on the id.
    """
    documents = read_corpus_table(spark, data_dir, "documents").selectExpr(
        "doc_id",
        "text",
        "coalesce(octet_length(text), 0) + 8L AS size",
        "crc32(coalesce(text, '')) AS text_crc32",
    )
    rebalanced_shard = sharding.placement(sharding.build_uniform_tree(SHARDS + 1))[
        "shard"
    ].alias("grown_shard")
    return sharding.assign_shards(
        documents, sharding.build_uniform_tree(SHARDS)
    ).select(
        "doc_id",
        "size",
        "text_crc32",
        lit("key").alias("law"),
        "shard",
        "slot",
        rebalanced_shard,
        "region",
        "rack",
    )


def repeated_bytes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's bytes covered by 200-byte windows repeated in the corpus, and hash the remaining bytes."""
    return find_repeated_passages(
        read_corpus_table(spark, data_dir, "documents")
    ).selectExpr(
        "doc_id",
        "n_bytes",
        "n_removed",
        "bigint(size(spans)) AS n_spans",
        "sha2(kept, 256) AS kept_sha256",
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity score, predicted label and toxic spans."""
    documents = read_corpus_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        documents, toxicity_tagger(spark, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}D) AS predicted",
        "toxic_tokens",
        "spans",
    )


def texts_without_duplicate_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text without lines within edit distance 1 of an earlier line in the corpus."""
    return drop_duplicate_lines(
        read_corpus_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics, failure bitmask, and results under the base and standard policies."""
    metrics = quality.write_quality_metrics(
        read_corpus_table(spark, data_dir, "documents"), scratch_path(spark, "ledger")
    )
    return quality.apply_policy(metrics, quality.STANDARD_POLICY).select(
        *(
            "doc_id",
            "n_words",
            "word_chars",
            "n_symbols",
            "n_dup_lines",
            "n_repeat_words",
        ),
        quality.fails(quality.BASE_POLICY).alias("base_failed"),
        *("kept", "failure_bits", "policy_version"),
    )


def near_duplicate_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group near-duplicate documents using three-word shingles and a Jaccard similarity threshold of 0.85."""
    return find_near_duplicate_groups(
        read_corpus_table(spark, data_dir, "documents"), width=3, threshold=0.85
    )
