"""Readers that load CSV files of any size as rows of text with an MD5 checksum per file.

A small file becomes a single row. An oversized file is streamed through one task, because MD5 is sequential, and
split at record boundaries into *chunks* that each repeat the header. This keeps every value within a task's
memory and lets multiple tasks parse one file.
"""

from __future__ import annotations

import codecs
import hashlib
import re
from collections.abc import Callable, Iterator
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import expr

from wardflow.functions.csv_text import ENDS_OUTSIDE_QUOTES
from wardflow.session import clone_session
from wardflow.sources.files import Folder
from wardflow.sources.scratch import scratch_path

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

_MAX_VALUE_BYTES = 64 * 2**20
# Keep chunks small: they are stored as Parquet, which is read in batches of a few thousand values.
_CHUNK_BYTES = 2**15
_CHUNK_SCHEMA = (
    "path string, piece_no bigint, length bigint, content string, checksum string"
)
_NO_SPLIT_SETTINGS = dict.fromkeys(
    ["spark.sql.files.maxPartitionBytes", "spark.sql.files.openCostInBytes"], str(2**44)
)


def get_max_whole_file_bytes(spark: SparkSession) -> int:
    """Return the maximum size in bytes of a file that is read as a single value."""
    return min(
        _MAX_VALUE_BYTES, int(spark.conf.get("spark.sql.sources.binaryFile.maxLength"))
    )


def literal_path(path: str) -> str:
    """Escape glob characters so that Spark treats the path literally."""
    return re.sub(r"([\\*?{}\[\]])", r"\\\1", path)


def read_small_files(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Read each file at ``paths`` as one chunk with its ``modificationTime``, skipping empty and oversized files."""
    files = spark.read.format("binaryFile").schema(BINARY_FILE_SCHEMA).load(paths)
    return files.filter(F.col("length") <= get_max_whole_file_bytes(spark)).withColumns(
        {
            "piece_no": expr("0L"),
            "content": expr("string(content)"),
            "checksum": F.md5("content"),
        }
    )


def read_chunks(spark: SparkSession, path: str) -> DataFrame:
    """Read a file or directory as chunks with ``path``, ``piece_no``, ``length`` and ``content`` columns.

    Empty files are skipped. The last chunk of each file holds the ``checksum`` of the whole file.
    """
    chunks = read_small_files(spark, [path]).drop("modificationTime")
    max_bytes = get_max_whole_file_bytes(spark)
    oversized = Folder(spark, path).files(lambda size: size > max_bytes)
    return (
        chunks.unionByName(split_into_chunks(spark, [file.path for file in oversized]))
        if oversized
        else chunks
    )


def has_balanced_chunks(spark: SparkSession, path: str) -> bool:
    """Return whether every chunk of a file or directory is at most twice the average bytes per core."""
    sizes = [file.size for file in Folder(spark, path).files(lambda size: size > 0)]
    max_bytes = get_max_whole_file_bytes(spark)
    largest_chunk_bytes = max((size for size in sizes if size <= max_bytes), default=0)
    return largest_chunk_bytes * spark.sparkContext.defaultParallelism <= 2 * sum(sizes)


def split_into_chunks(spark: SparkSession, paths: list[str]) -> DataFrame:
    """Split oversized files into chunks, staged in scratch space so that each file is scanned only once."""
    lines = clone_session(spark, _NO_SPLIT_SETTINGS).read.text(
        list(map(literal_path, paths)), lineSep="\n"
    )
    lines = lines.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS path",
        "_metadata.file_size",
        "binary(value) AS line",
    )
    staging_path = scratch_path(spark, "pieces")
    lines.mapInArrow(
        _make_chunker(min(get_max_whole_file_bytes(spark), _CHUNK_BYTES)), _CHUNK_SCHEMA
    ).write.parquet(staging_path)
    return spark.read.schema(_CHUNK_SCHEMA).parquet(staging_path)


def _make_chunker(
    chunk_bytes: int,
) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Build a self-contained ``mapInArrow`` function, so executors do not need this library installed."""
    ends_outside_quotes = re.compile(ENDS_OUTSIDE_QUOTES.encode()).fullmatch
    bom = codecs.BOM_UTF8

    def chunk_lines(
        lines: Iterator[bytes], remaining_bytes: int
    ) -> Iterator[tuple[bytes, str | None]]:
        # Spark strips the BOM and trailing newline. The file size reveals whether they were present, but only
        # after the last line, so hash both with and without a BOM.
        hashers = hashlib.md5(), hashlib.md5(bom)
        header = b""
        prefix = b""
        buffer = bytearray()
        in_quotes = False
        for line in lines:
            if header and not in_quotes and len(buffer) >= chunk_bytes:
                for md5 in hashers:
                    md5.update(buffer)
                yield prefix + buffer, None
                remaining_bytes = remaining_bytes - len(buffer)
                buffer = bytearray()
                prefix = header
            buffer += line + b"\n"
            if b'"' in line:
                in_quotes = not ends_outside_quotes(b'"' + line if in_quotes else line)
            if not header and not in_quotes and line not in (b"", b"\r"):
                header = bytes(buffer)
        has_bom = remaining_bytes - len(buffer) > 0
        tail = buffer[: remaining_bytes - has_bom * len(bom)]
        md5 = hashers[has_bom]
        md5.update(tail)
        yield prefix + tail, md5.hexdigest()

    def chunk_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for row in zip(
                *(col.to_numpy(zero_copy_only=False) for col in batch.columns)
            )
        )
        for (path, size), file_rows in groupby(rows, lambda row: row[:2]):
            for chunk_index, (content, checksum) in enumerate(
                chunk_lines((row[2] for row in file_rows), int(size))
            ):
                text = pa.array([content], pa.binary()).view(pa.string())
                columns = [
                    [path],
                    [chunk_index],
                    [len(content)],
                    text,
                    pa.array([checksum], pa.string()),
                ]
                yield pa.record_batch(
                    columns, ["path", "piece_no", "length", "content", "checksum"]
                )

    return chunk_partition
