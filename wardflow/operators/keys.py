"""Key-based deduplication, inserts and upserts.

Deduplication uses aggregation rather than a window function, so duplicates of a hot key are reduced
map-side instead of being shuffled to a single task.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr, max_by, min_by, struct

from wardflow.operators.joins import prefilter_by_keys
from wardflow.operators.key_sets import (
    KeyOverlap,
    compare_keys,
    should_compare_bitmaps,
    should_use_bitmap,
    find_candidate_duplicate_keys,
)


def dedupe_first(
    rows: DataFrame, key: str, order_by: str, count_as: str | None = None
) -> DataFrame:
    """Keep the row with the lowest ``order_by`` per key, optionally adding the key's row count as ``count_as``."""
    return _dedupe_by_key(rows, key, order_by, min_by, count_as)


def dedupe_last(
    rows: DataFrame, key: str, order_by: str, count_as: str | None = None
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key, optionally adding the key's row count as ``count_as``."""
    return _dedupe_by_key(rows, key, order_by, max_by, count_as)


def _dedupe_by_key(
    rows: DataFrame,
    key: str,
    order_by: str,
    agg_func: Callable[[Column, str], Column],
    count_as: str | None,
) -> DataFrame:
    payload = struct(*(name for name in rows.columns if name != key))
    deduped = rows.groupBy(key).agg(
        agg_func(payload, order_by).alias("_row"), count("*").alias("_copies")
    )
    return deduped.select(
        key, "_row.*", *([col("_copies").alias(count_as)] if count_as else [])
    )


def without_keys_of(
    rows: DataFrame, table: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Anti-join ``rows``, which has one row per key, against ``table``. Only the table's key columns are read."""
    return rows.join(
        prefilter_by_keys(table.select(*keys), rows, keys), list(keys), "left_anti"
    )


def compare_for_insert(
    target: DataFrame, incoming: DataFrame, key: str, children: Mapping[str, DataFrame]
) -> KeyOverlap | None:
    """Compare keys in one pass for both :func:`insert_if_absent` and later foreign key checks on ``children``.

    Small tables are left to a broadcast join. Return None if ``target`` or ``incoming`` can be broadcast,
    or if the key is not an integer.
    """
    existing_keys = target.select(key)
    if not should_compare_bitmaps(incoming, existing_keys, key):
        return None
    large_children = {
        name: rows for name, rows in children.items() if should_use_bitmap(rows, key)
    }
    return compare_keys(
        incoming, existing_keys, key, find_repeats=True, children=large_children
    )


def insert_if_absent(
    target: DataFrame,
    incoming: DataFrame,
    key: str,
    order_by: str,
    overlap: KeyOverlap | None = None,
) -> DataFrame:
    """Return the rows to append to ``target``: the first incoming row of each new key (first write wins).

    ``overlap`` is an optional precomputed result of :func:`compare_for_insert`.
    """
    overlap = overlap or compare_for_insert(target, incoming, key, children={})
    deduped = _dedupe_incoming(incoming, key, order_by, overlap)
    existing_keys = target.select(key)
    if overlap:
        present = overlap.present_set()
        if present.is_small:
            return present.mark(deduped, "_taken").filter("NOT _taken").drop("_taken")
        existing_keys = overlap.present()
    return without_keys_of(deduped, existing_keys, [key])


def _dedupe_incoming(
    rows: DataFrame, key: str, order_by: str, overlap: KeyOverlap | None
) -> DataFrame:
    """Apply :func:`dedupe_first` to a load of mostly unique keys, skipping the shuffle for those where possible."""
    candidate_keys = (
        find_candidate_duplicate_keys(rows, key, overlap)
        if should_use_bitmap(rows, key)
        else None
    )
    if not (candidate_keys and candidate_keys.is_small):
        return dedupe_first(rows, key, order_by)
    flagged = candidate_keys.mark(rows, "_repeated")
    is_unique = expr(f"NOT _repeated AND {key} IS NOT NULL") & col(order_by).isNotNull()
    unique_rows, candidate_rows = (
        flagged.filter(condition).drop("_repeated")
        for condition in (is_unique, ~is_unique)
    )
    return dedupe_first(candidate_rows, key, order_by).unionByName(unique_rows)


def upsert_latest(
    target: DataFrame, incoming: DataFrame, key: str, order_by: str
) -> DataFrame:
    """Upsert the latest incoming row of each key into ``target`` and return the full merged table.

    ``change_type`` marks each row as ``inserted``, ``updated`` or ``unchanged``. A row that differs only in
    ``order_by`` counts as unchanged.
    """
    value_cols = [name for name in target.columns if name != key]
    latest = (
        dedupe_last(incoming, key, order_by)
        .to(target.schema)
        .select(key, struct(*value_cols).alias("new"))
    )
    is_unchanged = " AND ".join(
        f"new.{name} <=> old.{name}" for name in value_cols if name != order_by
    )
    change_type = f"""CASE WHEN old IS NULL THEN 'inserted'
                           WHEN new IS NULL OR {is_unchanged} THEN 'unchanged'
                           ELSE 'updated' END"""
    return (
        target.select(key, struct(*value_cols).alias("old"))
        .join(latest, key, "full")
        .withColumn("change_type", expr(change_type))
        .withColumn("kept", expr("if(change_type = 'unchanged', old, new)"))
        .select(key, "kept.*", "change_type")
    )
