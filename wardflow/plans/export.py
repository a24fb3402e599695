"""Gold to extracts: export sorted CSV files with headers for dashboards, plus fingerprints and a refresh marker."""

from __future__ import annotations

import logging
from collections.abc import Mapping

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import array, col, desc_nulls_last, expr, get

from wardflow.functions.cells import cell_text, fingerprint
from wardflow.functions.text import sql_text
from wardflow.operators.frames import union_labelled
from wardflow.operators.ordering import number_rows
from wardflow.operators.sizes import coalesce_if_tiny
from wardflow.plans.gold import read_marts
from wardflow.plans.marts import MARTS, Mart
from wardflow.plans.warehouse import Run, Warehouse, utc_now
from wardflow.schemas import INT, LONG, TEXT, schema
from wardflow.session import run_concurrently
from wardflow.sources.csv_files import read_csv, read_header, write_csv
from wardflow.sources.dataset import LazyTables, Tables
from wardflow.sources.store import Batch, BatchMetadata

log = logging.getLogger(__name__)

REFRESH_MARKER = "meta_refresh"
EXTRACT_SCHEMAS = {
    **{name: mart.schema for name, mart in MARTS.items()},
    REFRESH_MARKER: schema(last_export_utc=TEXT, table_count=INT),
}


def format_for_export(rows: DataFrame) -> DataFrame:
    """Format every column as a plain string."""
    return rows.select(*(cell_text(field).alias(field.name) for field in rows.schema))


def apply_row_cap(
    rows: DataFrame, mart: Mart, row_count: int, cap: int | None
) -> DataFrame:
    """Limit a mart to its first ``cap`` rows, warning if ``row_count`` exceeds it. 0 or None means no limit."""
    if not cap or row_count <= cap:
        return rows
    log.warning("%s is cut to the first %d of its %d rows", mart.name, cap, row_count)
    return (
        number_rows(rows, mart.order(), "line_no")
        .filter(col("line_no") <= cap)
        .drop("line_no")
    )


def _size_and_fingerprint(rows: DataFrame) -> list[Column]:
    string_cols = [cell_text(field) for field in rows.schema]
    return [
        expr("count(*) AS row_count"),
        fingerprint(string_cols).alias("fingerprint"),
    ]


def table_fingerprint(rows: DataFrame) -> DataFrame:
    """Compute a table's ``row_count`` and ``fingerprint``, so copies can be compared without a row-level diff."""
    return rows.agg(*_size_and_fingerprint(rows))


def number_extract_lines(marts: Tables) -> DataFrame:
    """Return every mart row as a ``cells`` string array, with its ``line_no`` in the mart's extract.

    All marts share one distributed sort, using keys that reproduce each mart's :meth:`Mart.order`.
    """

    def with_sort_keys(mart: Mart, rows: DataFrame) -> DataFrame:
        first_field = mart.schema[0]
        return rows.select(
            array(*map(cell_text, mart.schema)).alias("cells"),
            expr(f"cast({mart.ranked_by or 'NULL'} AS decimal(22, 2)) AS measure"),
            expr(
                f"bigint({first_field.name if first_field.dataType == LONG else 'NULL'}) AS id"
            ),
        )

    lines_df = union_labelled(
        {name: with_sort_keys(MARTS[name], rows) for name, rows in marts.items()},
        "mart",
    )
    string_keys = [get("cells", index).asc_nulls_last() for index in (0, 1)]
    numbered_df = number_rows(
        lines_df,
        [desc_nulls_last("measure"), "id", *string_keys],
        "line_no",
        within=["mart"],
    )
    return numbered_df.select("mart", "line_no", "cells")


def publish_extracts(
    warehouse: Warehouse, run: Run, row_caps: Mapping[str, int] | None = None
) -> Batch:
    """Overwrite the extracts from the latest gold refresh, writing the refresh marker last.

    Each extract is a directory of CSV part files with headers, whose names sort in row order. ``row_caps``
    maps mart names to the maximum number of leading rows to export.
    """
    row_caps = row_caps or {}
    if unknown := row_caps.keys() - MARTS.keys():
        raise ValueError(f"Row caps for unknown marts: {sorted(unknown)}")
    gold_batch = warehouse.gold.latest()
    marts = read_marts(warehouse, gold_batch)

    def write_batch(path: str) -> BatchMetadata:
        def export_mart(name: str) -> BatchMetadata:
            row_count = gold_batch.facts["row_counts"][name]
            rows = apply_row_cap(
                coalesce_if_tiny(marts[name], row_count),
                MARTS[name],
                row_count,
                row_caps.get(name),
            )
            return _write_extract(rows, MARTS[name], row_count, f"{path}/{name}")

        extracts = dict(
            zip(marts, run_concurrently(warehouse.spark, export_mart, marts))
        )
        return {
            "extracts": extracts,
            "has_marker": _write_marker(warehouse.spark, path, len(extracts)),
        }

    return warehouse.extracts.replace_all(run.run_id, write_batch)


def _write_extract(
    rows: DataFrame, mart: Mart, row_count: int, path: str
) -> BatchMetadata:
    observation = Observation()
    sorted_df = rows.orderBy(mart.order()) if row_count > 1 else rows
    write_csv(
        format_for_export(sorted_df.observe(observation, *_size_and_fingerprint(rows))),
        path,
    )
    metrics = {name: int(value) for name, value in observation.get.items()}
    log.info(
        "Published %s: %d rows, fingerprint %d",
        mart.name,
        metrics["row_count"],
        metrics["fingerprint"],
    )
    return metrics


def _write_marker(spark: SparkSession, path: str, table_count: int) -> bool:
    """Write the refresh timestamp for dashboards. Extracts are usable without it, so a failure only logs a warning."""
    marker_df = spark.range(1, numPartitions=1).selectExpr(
        f"'{utc_now().isoformat()}' AS last_export_utc", f"{table_count} AS table_count"
    )
    try:
        write_csv(marker_df, f"{path}/{REFRESH_MARKER}")
    except (PySparkException, Py4JJavaError) as error:
        log.warning("The refresh marker was not written: %s", error)
        return False
    return True


def read_published_marts(warehouse: Warehouse) -> Tables:
    """Read the marts back from their latest extracts."""
    batch = warehouse.extracts.latest()
    return LazyTables(
        batch.facts["extracts"],
        lambda name: read_csv(
            warehouse.spark, f"{batch.path}/{name}", MARTS[name].schema
        ),
    )


def extract_names(batch: Batch) -> list[str]:
    """List the extracts in an export batch, with the refresh marker last if it was written."""
    return [
        *batch.facts["extracts"],
        *([REFRESH_MARKER] if batch.facts["has_marker"] else []),
    ]


def describe_extracts(warehouse: Warehouse) -> DataFrame:
    """Read the ``header`` and ``row_count`` from each published extract's files, including the refresh marker."""
    spark = warehouse.spark
    batch = warehouse.extracts.latest()
    names = extract_names(batch)

    def describe_extract(name: str) -> DataFrame:
        path = f"{batch.path}/{name}"
        header = ",".join(read_header(spark, path))
        extract_df = read_csv(spark, path, EXTRACT_SCHEMAS[name])
        return extract_df.selectExpr(
            f"{sql_text(header)} AS header", "count(*) AS row_count"
        )

    return union_labelled(
        dict(zip(names, run_concurrently(spark, describe_extract, names))),
        "extract_name",
    )
