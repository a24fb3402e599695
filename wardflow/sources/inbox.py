"""Readers for the inbox, a landing directory with one subdirectory of CSV files per delivery.

Files must be fully written before they are moved in. Spark's ``binaryFile`` source skips empty files and cannot
load oversized ones, so those are discovered by listing the inbox. An oversized file is split into chunks with
consecutive ids, which are accepted or rejected as a unit.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from wardflow.operators.joins import lookup
from wardflow.sources.deliveries import LOADED, Layouts, validate_files
from wardflow.sources.files import Folder
from wardflow.sources.whole_files import (
    BINARY_FILE_SCHEMA,
    split_into_chunks,
    get_max_whole_file_bytes,
    literal_path,
    read_small_files,
)

_CHUNK_INDEX_BITS = 28


def read_inbox(spark: SparkSession, root: str, layouts: Layouts) -> DataFrame:
    """Read all inbox files as a DataFrame of delivered files."""
    return _read(spark, [f"{root}/*"], root, layouts, lambda files: files)


def watch_inbox(
    spark: SparkSession, root: str, max_bytes_per_trigger: int
) -> DataFrame:
    """Stream the ``path`` of each new file. Use :func:`read_batch_files` to read a micro-batch's files."""
    reader = spark.readStream.format("binaryFile").schema(BINARY_FILE_SCHEMA)
    return (
        reader.option("maxBytesPerTrigger", max_bytes_per_trigger)
        .load(f"{root}/*")
        .select("path")
    )


def read_batch_files(
    batch_df: DataFrame,
    root: str,
    layouts: Layouts,
    filter_unseen: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Read a micro-batch's delivered files, plus any empty or oversized ones ``filter_unseen`` selects by id."""
    # Spark lists every file in a micro-batch multiple times if any path contains a glob character such as "[".
    paths = [literal_path(row.path) for row in batch_df.distinct().collect()]
    return _read(batch_df.sparkSession, paths, root, layouts, filter_unseen)


def _read(
    spark: SparkSession,
    paths: list[str],
    root: str,
    layouts: Layouts,
    filter_listed: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    small_files = _to_delivered_files(read_small_files(spark, paths))
    max_bytes = get_max_whole_file_bytes(spark)
    empty_or_oversized = Folder(spark, root).files(
        lambda size: not 0 < size <= max_bytes, "*/*"
    )
    if not empty_or_oversized:
        return small_files
    listing = spark.createDataFrame(
        list(map(tuple, empty_or_oversized)),
        "path string, length bigint, modified bigint",
    )
    listing = listing.selectExpr(
        "path", "length", "timestamp_millis(modified) AS modificationTime"
    )
    selected_files = filter_listed(
        _to_delivered_files(
            listing.selectExpr(
                "*", "0L AS piece_no", "'' AS content", "md5('') AS checksum"
            )
        )
    )
    files = small_files.unionByName(selected_files.filter("length = 0"))
    oversized_paths = [
        row.path for row in selected_files.filter("length > 0").select("path").collect()
    ]
    if not oversized_paths:
        return files
    chunks = lookup(
        split_into_chunks(spark, oversized_paths),
        listing.drop("length"),
        "path",
        spread_by="piece_no",
    )
    return files.unionByName(
        _reject_files_with_invalid_chunks(_to_delivered_files(chunks), layouts)
    )


def _to_delivered_files(chunks: DataFrame) -> DataFrame:
    return chunks.selectExpr(
        f"shiftleft(xxhash64(path), {_CHUNK_INDEX_BITS}) + piece_no AS file_id",
        "xxhash64(regexp_replace(path, '/[^/]*$', '')) AS delivery_id",
        "substring_index(path, '/', -1) AS file_name",
        "TIMESTAMP_NTZ '1970-01-01' + unix_seconds(modificationTime) * INTERVAL 1 SECOND AS received_at",
        *("path", "length", "content", "checksum"),
    )


def _reject_files_with_invalid_chunks(chunks: DataFrame, layouts: Layouts) -> DataFrame:
    """For files with an invalid chunk, keep only the chunk with the checksum and empty it so validation fails."""
    invalid_paths = (
        validate_files(chunks, layouts)
        .filter(col("file_status") != LOADED)
        .select("path")
        .distinct()
    )
    is_valid_file = ~col("path").isin([row.path for row in invalid_paths.collect()])
    retained_chunks = chunks.filter(is_valid_file | col("checksum").isNotNull())
    return retained_chunks.withColumn(
        "content", when(is_valid_file, col("content")).otherwise("")
    )
