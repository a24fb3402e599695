"""Build a sharded training corpus: filter toxicity, deduplicate, decontaminate and apply a target language mixture.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the directory of Parquet tables with the labels and
the benchmark. Its output is materialized to the cluster's shared storage before the next stage reads it. Every stage
preserves all input columns, regardless of their names, and returns an empty DataFrame for empty input.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.llm.decontamination import drop_contaminated
from wardflow.llm.frames import settle
from wardflow.llm.mixing import fit_mixture
from wardflow.llm.near_duplicates import drop_near_duplicates
from wardflow.llm.queries import (
    LANGUAGE_WEIGHTS,
    SHARDS,
    language_classifier,
    read_corpus_table,
    toxicity_tagger,
)
from wardflow.llm.sharding import assign_shards, build_uniform_tree
from wardflow.llm.toxicity import drop_toxic


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with a toxicity score of at least 0.3, based on text alone. Null and empty texts are kept."""
    return drop_toxic(docs, toxicity_tagger(spark, sf_dir))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest ID in each group connected by a Jaccard similarity of at least 0.8 on five-word shingles.

    Rows with no words or a null ID are not grouped. Rows with the same ID and text are deduplicated.
    """
    return drop_near_duplicates(docs)


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark word 10-gram or an entire shorter item. Rows with no words are kept."""
    return drop_contaminated(docs, read_corpus_table(spark, sf_dir, "benchmark"))


def mix_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample to the target language weights. Upsampling is disabled because it would reintroduce duplicates.

    Rows with no words are kept, and duplicate rows are kept or dropped together.
    """
    mixture = fit_mixture(
        docs, language_classifier(spark, sf_dir), LANGUAGE_WEIGHTS, max_rate=1.0
    )
    return mixture.resample(docs, systematic=True)


def place_in_shards(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or replace the ``region``, ``rack``, ``shard`` and ``slot`` columns. Each row gets a unique slot."""
    return assign_shards(docs, build_uniform_tree(SHARDS))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("mixing", mix_languages),
    ("sharding", place_in_shards),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``."""
    docs = read_corpus_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = settle(stage(spark, docs, sf_dir), name)
    return docs
