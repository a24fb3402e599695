"""Streaming ingestion into the bronze and silver layers."""

from __future__ import annotations

from datetime import date
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from wardflow.operators.joins import prefilter_by_keys
from wardflow.operators.keys import dedupe_first, without_keys_of
from wardflow.plans.bronze import (
    FILE_LAYOUTS,
    load_manifest,
    read_loaded_files,
    store_deliveries,
)
from wardflow.plans.entities import Entity
from wardflow.plans.silver import TableLoad, load_silver, select_valid_rows
from wardflow.plans.warehouse import Run, Warehouse, utc_now
from wardflow.sources.deliveries import MISSING
from wardflow.sources.inbox import read_batch_files, watch_inbox
from wardflow.sources.scratch import stage_measured
from wardflow.streaming.runner import BYTES_PER_TRIGGER, start_stream


def ingest_files(
    warehouse: Warehouse, files: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Append a stream of delivered files to bronze and to the load manifest.

    Files that were already loaded are skipped by id; the same content under a new id is loaded again.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        _store_files(warehouse, _filter_unseen_files(warehouse, batch_df), label)

    return start_stream(warehouse, "bronze", files, process_batch, every=every)


def ingest_inbox(
    warehouse: Warehouse,
    root: str,
    every: str | None = None,
    bytes_per_trigger: int = BYTES_PER_TRIGGER,
) -> StreamingQuery:
    """Like :func:`ingest_files`, but for files of any size that land in the subdirectories of ``root``.

    Spark emits each path once, so only empty and oversized files are checked against those already loaded.
    """

    def process_batch(batch_df: DataFrame, label: str) -> None:
        _store_files(
            warehouse,
            read_batch_files(
                batch_df, root, FILE_LAYOUTS, partial(_filter_unseen_files, warehouse)
            ),
            label,
        )

    return start_stream(
        warehouse,
        "inbox",
        watch_inbox(warehouse.spark, root, bytes_per_trigger),
        process_batch,
        every=every,
    )


def _filter_unseen_files(warehouse: Warehouse, files: DataFrame) -> DataFrame:
    return without_keys_of(
        files, read_loaded_files(warehouse), ["file_id", "delivery_id"]
    )


def _store_files(warehouse: Warehouse, files: DataFrame, label: str) -> None:
    load = store_deliveries(warehouse, files, Run(run_id=label))
    # The rest of a delivery may arrive in a later micro-batch, so do not report files as missing.
    manifest = load_manifest(read_loaded_files(warehouse, [load])).filter(
        col("status") != MISSING
    )
    warehouse.load_manifest.append(manifest, label)


def validate_into_silver(
    warehouse: Warehouse,
    entity: Entity,
    bronze: DataFrame,
    today: date | None = None,
    every: str | None = None,
) -> StreamingQuery:
    """Run an entity's silver load on each micro-batch of its ``bronze`` rows.

    Rows are deduplicated against the silver table itself, so duplicates are detected however late they arrive.
    ``today`` defaults to the date on which each micro-batch runs.
    """
    stream_name = f"silver-{entity.name}"

    def process_batch(batch_df: DataFrame, label: str) -> None:
        run = Run(today or utc_now().date(), run_id=label)
        loads = load_silver(warehouse, {entity.name: batch_df}, run, [entity])
        _reconcile_out_of_order_rows(warehouse, loads[entity.name], stream_name)

    return start_stream(warehouse, stream_name, bronze, process_batch, every=every)


def _reconcile_out_of_order_rows(
    warehouse: Warehouse, load: TableLoad, stream_name: str
) -> None:
    """Keep the row with the lowest ``row_no`` per key, even when files are read out of order.

    This makes the result independent of micro-batch boundaries. Only rows added by this stream
    are corrected, and only the corrections are written.
    """
    key = load.entity.key
    table = warehouse.silver_table(load.entity.name)
    prior_batches = [
        batch
        for batch in table.batches()
        if batch.label.startswith(stream_name) and batch != load.added
    ]
    if not prior_batches:
        return
    incoming = dedupe_first(
        select_valid_rows(load.entity, load.verdicts), key, "row_no"
    )
    existing = prefilter_by_keys(
        table.read(prior_batches).selectExpr(key, "row_no AS stored_row_no"),
        incoming,
        [key],
    )
    corrections, metrics = stage_measured(
        incoming.join(existing, key).filter("row_no < stored_row_no"), "overtaken"
    )
    if metrics["rows"]:
        table.correct(corrections, load.added.label)
