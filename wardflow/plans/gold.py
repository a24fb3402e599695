"""Silver to gold: publish the marts atomically, by full refresh or by incremental update from new silver rows."""

from __future__ import annotations

import logging
import threading
from collections import ChainMap
from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, explode, lit

from wardflow import schemas
from wardflow.functions.numbers import total_or_zero
from wardflow.operators.frames import union_all, union_labelled
from wardflow.operators.key_sets import should_compare_bitmaps, build_key_set
from wardflow.operators.sizes import coalesce_if_tiny
from wardflow.plans.increments import (
    tag_pending_marts,
    child_tables,
    find_pending_rows,
    filter_still_pending,
    merge_or_rebuild_mart,
    with_parents,
)
from wardflow.plans.marts import MARTS, PAID, SUBTOTALS, Mart, paid_visits
from wardflow.plans.warehouse import Run, Warehouse, is_correction
from wardflow.session import run_concurrently
from wardflow.sources.dataset import LazyTables, Tables
from wardflow.sources.scratch import stage, stage_measured
from wardflow.sources.store import Batch, BatchFolder, BatchMetadata, write_parquet

log = logging.getLogger(__name__)

SilverState = Mapping[str, Sequence[Batch]]

_BUILT_ON_PAID_VISITS = {"revenue_by_department", "revenue_monthly"}


def refresh_marts(
    warehouse: Warehouse,
    run: Run,
    mart_names: Iterable[str] = MARTS,
    for_updates: bool = False,
) -> Tables:
    """Rebuild the marts from a single silver snapshot and publish them atomically.

    Readers see the previous refresh until every mart is written. ``for_updates`` also stores the pending rows
    (those with a missing parent), which the first :func:`update_marts` would otherwise have to scan for.
    An interrupted run reuses its completed marts on retry, unless silver has changed since.
    """
    mart_names = list(mart_names)
    state = _silver_state(warehouse)
    silver = _read_state(warehouse, state)
    child_names = child_tables(mart_names) if for_updates else []
    pending = LazyTables(
        child_names, lambda name: find_pending_rows(name, silver, mart_names)
    )
    silver_with_subtotals = _with_subtotals(silver, mart_names, run)
    persisted_dfs, lock = [], threading.Lock()

    @cache
    def get_paid_visits_inputs() -> Tables:
        tables = _prefilter_paid_visits(silver)
        if _BUILT_ON_PAID_VISITS.issubset(mart_names):
            # Spark reuses the cached plan in both marts, so their large join runs only once.
            persisted_dfs.append(paid_visits(tables).persist())
        return tables

    def build_mart(mart: Mart) -> DataFrame:
        if mart.name not in _BUILT_ON_PAID_VISITS:
            return mart.build(silver_with_subtotals, run.today)
        with lock:
            return mart.build(get_paid_visits_inputs(), run.today)

    try:
        return _publish(warehouse, run, mart_names, state, pending, build_mart)
    finally:
        for df in persisted_dfs:
            df.unpersist()


def _with_subtotals(silver: Tables, marts: Sequence[str], run: Run) -> Tables:
    """Return the silver tables plus the subtotals shared by ``marts``, each materialized once on first access."""
    locks = {
        name: threading.Lock()
        for name, subtotal in SUBTOTALS.items()
        if set(subtotal.marts).issubset(marts)
    }

    @cache
    def materialize_subtotal(name: str) -> DataFrame:
        subtotal_df, metadata = stage_measured(
            SUBTOTALS[name].build(silver, run.today), f"subtotal-{name}"
        )
        return coalesce_if_tiny(subtotal_df, metadata["rows"])

    def get_subtotal(name: str) -> DataFrame:
        with locks[name]:
            return materialize_subtotal(name)

    return ChainMap(LazyTables(locks, get_subtotal), silver)


def _prefilter_paid_visits(silver: Tables) -> Tables:
    """Return the inputs for :func:`paid_visits`, dropping appointments with no paid bill if its join would shuffle."""
    paid_df = silver["billing"].filter(PAID).select("appointment_id", "amount")
    if not should_compare_bitmaps(paid_df, silver["appointments"], "appointment_id"):
        return silver
    return ChainMap(
        {
            "appointments": build_key_set(paid_df, "appointment_id").narrow(
                silver["appointments"]
            )
        },
        silver,
    )


def update_marts(warehouse: Warehouse, run: Run) -> Tables:
    """Incrementally update the stored marts from new silver rows, giving the same result as a full refresh.

    Previously processed bills and prescriptions are not read. Other existing rows are read only for parent lookups
    or for the two non-additive marts. Gold tracks the silver batches it has processed, so the update is idempotent.
    Falls back to a full refresh if existing silver rows were replaced or corrected.
    """
    refresh = warehouse.gold.latest()
    stored_marts = read_marts(warehouse, refresh)
    processed_labels = refresh.facts["silver"]
    state = _silver_state(warehouse)
    new_batches = {
        name: [
            batch for batch in state[name] if batch.label not in processed_labels[name]
        ]
        for name in state
    }
    is_append_only = all(
        len(state[name]) - len(new_batches[name]) == len(processed_labels[name])
        for name in state
    )
    if not is_append_only or any(
        is_correction(batch) for batches in new_batches.values() for batch in batches
    ):
        return refresh_marts(warehouse, run, stored_marts, for_updates=True)
    increments = _read_state(warehouse, new_batches)
    silver = _read_state(warehouse, state)

    def enrich_with_parents(name: str) -> DataFrame:
        tagged_df = tag_pending_marts(name, increments[name], stored_marts)
        if name in refresh.facts.get("waiting", ()):
            pending_df = warehouse.spark.read.schema(tagged_df.schema).parquet(
                _part_path(refresh, f"waiting/{name}")
            )
        else:
            previous_silver = _read_state(
                warehouse,
                {
                    table: state[table][: len(processed_labels[table])]
                    for table in state
                },
            )
            pending_df = stage(
                find_pending_rows(name, previous_silver, stored_marts),
                f"waiting-{name}",
            )
        return stage(
            with_parents(name, tagged_df.unionByName(pending_df), silver),
            f"placed-{name}",
        )

    child_names = child_tables(stored_marts)
    enriched = dict(
        zip(
            child_names,
            run_concurrently(warehouse.spark, enrich_with_parents, child_names),
        )
    )

    def update_mart(mart: Mart) -> DataFrame:
        return merge_or_rebuild_mart(
            mart, stored_marts[mart.name], increments, enriched, silver, run.today
        )

    still_pending = {
        name: filter_still_pending(name, df) for name, df in enriched.items()
    }
    return _publish(
        warehouse, run, list(stored_marts), state, still_pending, update_mart
    )


def _silver_state(warehouse: Warehouse) -> SilverState:
    return {
        name: warehouse.silver_table(name).batches() for name in schemas.TABLE_NAMES
    }


def _read_state(warehouse: Warehouse, state: SilverState) -> Tables:
    return LazyTables(
        state,
        lambda name: warehouse.silver_table(name).read(state[name]).drop("row_no"),
    )


def _publish(
    warehouse: Warehouse,
    run: Run,
    mart_names: Sequence[str],
    state: SilverState,
    waiting: Tables,
    build_mart: Callable[[Mart], DataFrame],
) -> Tables:
    processed_labels = {
        name: [batch.label for batch in batches] for name, batches in state.items()
    }

    def write_refresh(path: str) -> BatchMetadata:
        parts = BatchFolder(warehouse.spark, path)

        def write_mart(name: str) -> int:
            run.before_step(f"gold.{name}")
            mart = MARTS[name]
            metadata = parts.add_named(
                name,
                lambda folder: write_parquet(build_mart(mart).to(mart.schema), folder),
            ).facts
            log.info("gold.%s: %d rows", name, metadata["rows"])
            return metadata["rows"]

        for name, pending_df in waiting.items():
            parts.add_named(f"waiting/{name}", partial(write_parquet, pending_df))
        return {
            "waiting": list(waiting),
            "row_counts": dict(
                zip(
                    mart_names,
                    run_concurrently(warehouse.spark, write_mart, mart_names),
                )
            ),
            "silver": processed_labels,
            "paths": {part.label: part.path for part in parts.batches()},
        }

    source_paths = [batch.path for batches in state.values() for batch in batches]
    inputs = {
        "silver": source_paths,
        "marts": list(mart_names),
        "today": run.today.isoformat(),
    }
    return read_marts(
        warehouse, warehouse.gold.replace_all(run.run_id, write_refresh, inputs)
    )


def _part_path(refresh: Batch, name: str) -> str:
    return refresh.facts.get("paths", {}).get(name, f"{refresh.path}/{name}")


def read_marts(warehouse: Warehouse, refresh: Batch | None = None) -> Tables:
    """Read the marts of a completed refresh, defaulting to the latest."""
    refresh = refresh or warehouse.gold.latest()
    return LazyTables(
        refresh.facts["row_counts"],
        lambda name: warehouse.spark.read.schema(MARTS[name].schema).parquet(
            _part_path(refresh, name)
        ),
    )


def control_totals(marts: Tables) -> DataFrame:
    """Return each mart's ``row_count`` and the sum of its control column, for reconciling copies of the mart."""
    controls = {
        name: df.selectExpr("1 AS row", f"{MARTS[name].control} AS control")
        for name, df in marts.items()
    }
    controls_df = union_labelled(controls, "mart")
    mart_names_df = controls_df.sparkSession.range(1).select(
        explode(lit(list(marts))).alias("mart")
    )
    return (
        union_all([controls_df, mart_names_df])
        .groupBy("mart")
        .agg(
            count("row").alias("row_count"),
            total_or_zero("control").alias("control_total"),
        )
    )
