"""Helpers for streaming queries with exactly-once writes to the warehouse.

Spark replays an incomplete micro-batch with the same id and the same rows. Every write is labelled
with its micro-batch id, so a replay performs only the writes that were not yet committed.

These jobs do not use watermarks, because rows can arrive months late and must not be dropped. Unbounded
state is therefore stored in warehouse tables rather than in executor memory.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from wardflow.plans.warehouse import Warehouse
from wardflow.sources.store import Table

# Process a backlog in micro-batches of roughly this size to limit reprocessing after a failure.
BYTES_PER_TRIGGER = 8 * 2**30


def start_stream(
    warehouse: Warehouse,
    name: str,
    stream_df: DataFrame,
    process_batch: Callable[[DataFrame, str], object],
    *,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Call ``process_batch(batch_df, label)`` for each micro-batch, resuming from the checkpoint for ``name``.

    ``every`` is the trigger interval, such as ``"1 minute"``. If omitted, the query processes all available
    data and then stops.
    """
    return (
        stream_df.writeStream.foreachBatch(
            lambda batch_df, batch_id: process_batch(batch_df, f"{name}-{batch_id}")
        )
        .outputMode(output_mode)
        .option("checkpointLocation", f"{warehouse.root}/streams/{name}/checkpoint")
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
        .start()
    )


def add_to_totals(
    totals: Table, increments: DataFrame, keys: Sequence[str], label: str
) -> None:
    """Merge ``increments`` into ``totals``, summing all non-key columns by ``keys``. Idempotent per label."""
    sum_cols = [
        F.sum(name).alias(name) for name in totals.schema.names if name not in keys
    ]
    totals.replace(
        totals.read().unionByName(increments).groupBy(*keys).agg(*sum_cols), label
    )
