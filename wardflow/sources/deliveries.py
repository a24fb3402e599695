"""Parsing and validation of delivered CSV files. Each input row holds one file's full text, header included."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, md5

from wardflow.functions.csv_text import csv_fields, csv_records, has_surplus_fields_sql
from wardflow.functions.text import null_if_token, sql_list, sql_text
from wardflow.operators.joins import lookup
from wardflow.operators.sizes import estimate_parse_tasks
from wardflow.sources.scratch import stage

LOADED = "loaded"
FAILED = "failed"
IGNORED = "ignored"
MISSING = "missing_file"

# Maps each expected file name to its allowed columns.
Layouts = Mapping[str, Sequence[str]]

# Finding record boundaries is cheap but parsing fields is not, so parsing is distributed in chunks of this size.
RECORDS_PER_CHUNK = 5_000
_TYPICAL_RECORD_BYTES = 100


def split_files(
    files: DataFrame,
    layouts: Layouts,
    records_per_chunk: int = RECORDS_PER_CHUNK,
    deal_out: bool = True,
) -> DataFrame:
    """Parse each file's ``content`` into records. Small files are parsed in place; large ones are repartitioned.

    Every file produces a metadata row (``record_no`` 0) with its ``checksum``, ``row_count`` and ``file_status``.
    The status is ``ignored`` if the name is not in ``layouts``, and ``failed`` for a missing header, an unknown
    or duplicate column name, or a record with extra fields. A ``loaded`` file also produces its records, numbered
    from 1, with the columns of all layouts. Missing values, empty values and null tokens become null.
    Existing ``length`` and ``checksum`` columns are not recomputed, and other input columns are passed through.
    Set ``deal_out`` to False to skip the shuffle when the input already has enough parallelism for all cores.
    """
    passthrough_cols = [
        name for name in files.columns if name not in ("content", "length", "checksum")
    ]
    metadata_cols = ["file_status", "row_count", "checksum"]
    data_cols = list(
        dict.fromkeys(name for names in layouts.values() for name in names)
    )
    length = (
        col("length")
        if "length" in files.columns
        else expr("coalesce(octet_length(content), 0)")
    )
    is_small = length <= records_per_chunk * _TYPICAL_RECORD_BYTES

    def chunk_records(df: DataFrame) -> DataFrame:
        return (
            validate_files(df, layouts)
            .selectExpr(
                "*",
                f"explode(sequence(0, int(row_count), {records_per_chunk})) AS chunk_start",
            )
            .selectExpr(
                *passthrough_cols,
                *metadata_cols,
                "header",
                "chunk_start",
                f"if(row_count = 0, array(''), slice(records, chunk_start + 1, {records_per_chunk})) AS records",
            )
        )

    if deal_out:
        repartitioned = chunk_records(files.filter(~is_small)).repartition(
            estimate_parse_tasks(files), *passthrough_cols, "chunk_start"
        )
        chunks = chunk_records(files.filter(is_small)).union(repartitioned)
    else:
        chunks = chunk_records(files)
    return (
        chunks.selectExpr(
            "*",
            *(
                f"int(array_position(header, '{name}')) - 1 AS place_of_{name}"
                for name in data_cols
            ),
        )
        .selectExpr("*", "posexplode_outer(records) AS (place, record)")
        .selectExpr("*", "bigint(chunk_start + place) AS record_no")
        .withColumn("fields", csv_fields("if(record_no > 0, record, NULL)"))
        .selectExpr(
            *passthrough_cols,
            "record_no",
            *(f"if(record_no = 0, {name}, NULL) AS {name}" for name in metadata_cols),
            *(f"get(fields, place_of_{name}) AS {name}" for name in data_cols),
        )
        .withColumns({name: null_if_token(name) for name in data_cols})
    )


def validate_files(files: DataFrame, layouts: Layouts) -> DataFrame:
    """Add each file's unparsed ``records``, ``header``, ``file_status``, ``checksum`` and ``row_count``."""
    layout_cases = " ".join(
        f"WHEN {sql_text(name)} THEN array{sql_list(cols)}"
        for name, cols in layouts.items()
    )
    file_status = f"""CASE
        WHEN known_columns IS NULL THEN '{IGNORED}'
        WHEN header IS NULL OR size(array_intersect(header, known_columns)) < size(header) THEN '{FAILED}'
        WHEN exists(records, record -> {has_surplus_fields_sql("record", "size(header)")}) THEN '{FAILED}'
        ELSE '{LOADED}' END"""
    return (
        files.selectExpr("*", f"CASE file_name {layout_cases} END AS known_columns")
        .withColumn("records", csv_records("if(known_columns IS NULL, '', content)"))
        .withColumn("header", csv_fields("get(records, 0)"))
        .selectExpr("*", f"{file_status} AS file_status")
        .withColumn(
            "checksum",
            col("checksum") if "checksum" in files.columns else md5("content"),
        )
        .selectExpr(
            "*",
            f"bigint(if(file_status = '{LOADED}', size(records) - 1, 0)) AS row_count",
        )
    )


def csv_to_bronze(files: DataFrame, layouts: Layouts) -> DataFrame:
    """Return the records of all valid files, with ``fields`` ordered according to each file's layout."""
    expected_files = files.select("file_id", "file_name", "content").filter(
        col("file_name").isin(*layouts)
    )
    field_cases = " ".join(
        f"WHEN {sql_text(name)} THEN array({', '.join(cols)})"
        for name, cols in layouts.items()
    )
    return (
        split_files(expected_files, layouts)
        .filter("record_no > 0")
        .selectExpr(
            "file_id",
            "record_no",
            "file_name",
            f"CASE file_name {field_cases} END AS fields",
        )
    )


def file_checksum(files: DataFrame) -> DataFrame:
    """Return each file's size, MD5 and the lowest ``file_id`` with the same checksum, to detect duplicate files."""
    checksums = stage(
        files.selectExpr(
            "file_id",
            "file_name",
            "bigint(octet_length(content)) AS byte_count",
            "md5(content) AS checksum",
        ),
        "checksums",
    )
    first_ids = checksums.groupBy("checksum").agg(
        F.min("file_id").alias("first_file_id")
    )
    return lookup(checksums, first_ids, "checksum", spread_by="file_id").select(
        *checksums.columns, "first_file_id"
    )
