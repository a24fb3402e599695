"""Joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    explode,
    expr,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from wardflow.operators.frequent import frequent_values
from wardflow.operators.sizes import fits_broadcast, shuffle_partitions

# This threshold allows up to about 500 hot keys. Adaptive query execution (AQE) handles the remaining skew.
HOT_KEY_MIN_FRACTION = 0.002
_SALTS_PER_PARTITION = 4


def find_hot_keys(rows: DataFrame, *key_lists: Sequence[str]) -> list[int]:
    """Return the hashes of hot keys, including null, for one or more lists of key columns in a single pass."""
    hashes = explode(array(*(xxhash64(*keys) for keys in key_lists)))
    hot_hashes = frequent_values(
        rows, hashes, HOT_KEY_MIN_FRACTION / len(key_lists)
    ).filter("estimate > 1")
    return [row.value for row in hot_hashes.collect()]


def prefilter_by_keys(
    table: DataFrame, rows: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Filter a large ``table`` to the join keys in ``rows`` with a broadcast semi join.

    This avoids shuffling the whole stored table for a small load. ``table`` is returned unchanged
    if it can be broadcast itself, or if the keys of ``rows`` cannot.
    """
    key_values = rows.select(*keys)
    if fits_broadcast(table) or not fits_broadcast(key_values):
        return table
    return table.join(key_values, list(keys), "left_semi")


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    *,
    spread_by: str,
    how: str = "left",
    skew_of: DataFrame | None = None,
    hot: Callable[[], list[int]] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Join ``rows``, whose keys may be heavily skewed, to a lookup ``table`` with one row per key.

    If either side is small enough, Spark broadcasts it and the large side is not shuffled. Otherwise rows
    with a hot key are salted across all partitions by their ``spread_by`` column, which should vary
    within a key, and the matching row of ``table`` is replicated for every salt.

    Hot keys are detected in ``skew_of`` if given: a cheaper DataFrame with the same keys as ``rows``. Several
    joins can share that detection through the ``hot`` callback, which is only called when hot keys are needed.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``. A shuffle join uses at least ``tasks`` tasks.
    """
    keys = [on] if isinstance(on, str) else list(on)
    if fits_broadcast(table):
        return rows.join(table, keys, how)
    key_source = rows if skew_of is None else skew_of
    if fits_broadcast(key_source):
        return rows.join(
            table if how == "inner" else prefilter_by_keys(table, key_source, keys),
            keys,
            how,
        )
    hot_hashes = hot() if hot else find_hot_keys(key_source, keys)
    return salted_join(
        rows, table, keys, hot_hashes, spread_by=spread_by, how=how, tasks=tasks
    )


def salted_join(
    rows: DataFrame,
    table: DataFrame,
    keys: Sequence[str],
    hot: list[int],
    *,
    spread_by: str,
    how: str,
    tasks: int | None = None,
) -> DataFrame:
    """Run the shuffle join behind :func:`lookup`, given the result of :func:`find_hot_keys` for ``rows``."""
    join_keys = list(keys)
    if hot:
        rows, table = _add_salt(
            rows, table, _key_hash_in(keys, hot), spread_by, "_salt"
        )
        join_keys.append("_salt")
    if tasks:
        rows = rows.repartition(tasks, *join_keys)
        table = table.repartition(tasks, *join_keys)
    return rows.join(table, join_keys, how).drop("_salt")


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    *,
    spread_left_by: str,
    spread_right_by: str,
) -> DataFrame:
    """Run a many-to-many inner join that handles hot keys on both sides."""
    if fits_broadcast(left) or fits_broadcast(right):
        return left.join(right, list(keys))
    is_hot_left, is_hot_right = (
        _key_hash_in(keys, find_hot_keys(side, keys)) for side in (left, right)
    )
    left, right = _add_salt(left, right, is_hot_left, spread_left_by, "_left_salt")
    right, left = _add_salt(right, left, is_hot_right, spread_right_by, "_right_salt")
    return left.join(right, [*keys, "_left_salt", "_right_salt"]).drop(
        "_left_salt", "_right_salt"
    )


def _key_hash_in(keys: Sequence[str], hashes: list[int]) -> Column:
    hash_literals = ", ".join(f"{value}L" for value in hashes)
    return expr(
        f"xxhash64({', '.join(keys)}) IN ({hash_literals})" if hashes else "false"
    )


def _add_salt(
    skewed: DataFrame,
    replicated: DataFrame,
    is_hot: Column,
    spread_by: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Assign one salt to each hot row of ``skewed`` and explode hot rows of ``replicated`` across all salts.

    The salt is a hash of the row's data, so partitioning stays deterministic across task retries.
    """
    hot_salt_count = _SALTS_PER_PARTITION * shuffle_partitions(skewed)
    salt_count = when(is_hot, hot_salt_count).otherwise(1)
    return (
        skewed.withColumn(salt_col, pmod(F.hash(spread_by), salt_count)),
        replicated.withColumn(salt_col, explode(sequence(lit(0), salt_count - 1))),
    )
