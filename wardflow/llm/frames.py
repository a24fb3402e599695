"""DataFrame helpers shared by the corpus operators."""

from __future__ import annotations

from collections.abc import Callable, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, expr, struct, xxhash64
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from wardflow.llm.arrays import split_into_blocks, record_batch
from wardflow.sources.scratch import stage_measured

# Composite key that identifies a document even when ids are null or duplicated.
DOCUMENT_KEY = ["doc_id", "text_key"]

# Row limit for broadcasting per-document results. At a few numbers per row, this is tens of megabytes.
MAX_BROADCAST_VERDICTS = 1_000_000

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def select_keyed_texts(documents: DataFrame) -> DataFrame:
    """Select only the :data:`DOCUMENT_KEY` columns and ``text``."""
    return documents.selectExpr(
        "bigint(doc_id) AS doc_id", "xxhash64(text) AS text_key", "string(text) AS text"
    )


def unique_column_name(rows: DataFrame, name: str) -> str:
    """Append underscores to ``name`` until it does not collide with any column of ``rows``."""
    existing_names = {column.lower() for column in rows.columns}
    while name in existing_names:
        name += "_"
    return name


def join_as_struct(
    documents: DataFrame, results: DataFrame, how: str = "left"
) -> tuple[DataFrame, str]:
    """Join ``results`` (one row per :data:`DOCUMENT_KEY`) as a struct column. Return the DataFrame and column name."""
    name = unique_column_name(documents, "facts")
    join_condition = expr(
        f"bigint(doc_id) <=> {name}.doc_id AND xxhash64(text) = {name}.text_key"
    )
    return (
        documents.join(
            results.select(struct(*results.columns).alias(name)), join_condition, how
        ),
        name,
    )


def explode_by_row_count(results: DataFrame) -> DataFrame:
    """Repeat each row ``n_rows`` times to restore one output row per original input row."""
    return results.selectExpr("*", "explode(sequence(1, n_rows)) AS repeat").drop(
        "n_rows", "repeat"
    )


def settle(rows: DataFrame, stage_name: str) -> DataFrame:
    """Materialize ``rows`` to shared storage and read them back. See :func:`materialize_and_count`."""
    return materialize_and_count(rows, stage_name)[0]


def materialize_and_count(rows: DataFrame, stage_name: str) -> tuple[DataFrame, int]:
    """Materialize ``rows`` to shared storage and return the resulting DataFrame and its row count.

    The materialized data survives executor loss, so cleanup is enabled for the upstream shuffle files. A job
    then only needs enough disk for its largest step, rather than for all steps combined.
    """
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        materialized, metrics = stage_measured(rows, stage_name)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)
    return materialized, metrics["rows"]


def materialize_for_join(rows: DataFrame, stage_name: str) -> DataFrame:
    """Materialize fixed-width rows for :func:`join_as_struct`, broadcasting small results to avoid shuffling text."""
    materialized, n_rows = materialize_and_count(rows, stage_name)
    return broadcast(materialized) if n_rows <= MAX_BROADCAST_VERDICTS else materialized


def sample_labelled_documents(
    documents: DataFrame, labels: DataFrame, sample_size: int
) -> DataFrame:
    """Return ``doc_id`` and ``label`` for up to ``sample_size`` labelled documents, sampled by a hash of their id.

    Null labels are ignored, and the maximum label is used when an id has several. The text column is not read.
    """
    valid_labels = labels.where("label IS NOT NULL").join(
        documents.select("doc_id"), "doc_id", "left_semi"
    )
    deduplicated = valid_labels.groupBy("doc_id").agg(F.max("label").alias("label"))
    return deduplicated.orderBy(xxhash64("doc_id"), "doc_id").limit(sample_size)


def with_texts(sample: DataFrame, documents: DataFrame) -> DataFrame:
    """Join one ``text`` to each row from :func:`sample_labelled_documents`, whose limit bounds the broadcast size."""
    joined = documents.selectExpr("doc_id", "string(text) AS text").join(
        broadcast(sample), "doc_id"
    )
    return joined.groupBy(*sample.columns).agg(F.max("text").alias("text"))


def arrow_schema(columns: str) -> pa.Schema:
    """Convert a Spark DDL string to an Arrow schema."""
    return to_arrow_schema(StructType.fromDDL(columns))


def make_text_udf(
    block_fn: Callable[[pa.Array], Mapping[str, np.ndarray | pa.Array]], columns: str
) -> Callable[[Column | str], Column]:
    """Create an Arrow UDF that applies ``block_fn`` to each block of texts and returns a struct of ``columns``."""
    schema = arrow_schema(columns)

    @arrow_udf(StructType.fromDDL(columns))
    def process_blocks(texts: pa.Array) -> pa.Array:
        batches = (
            record_batch(schema, **block_fn(texts[block]))
            for block in split_into_blocks(texts)
        )
        return pa.concat_arrays([batch.to_struct_array() for batch in batches])

    return process_blocks
