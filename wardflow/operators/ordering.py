"""Row numbers, running totals and consecutive pairs over ordered data too large for a single task.

A window function sends each group to one task. These operators instead range-partition the data into *blocks*
of similar size, process each block independently, and then combine the results using per-block summaries.
The blocks are materialized in between, so both steps see the same partition boundaries even if tasks are retried.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    expr,
    lag,
    lead,
    lit,
    monotonically_increasing_id,
    spark_partition_id,
    struct,
)

from wardflow.sources.scratch import stage

Order = Sequence[Column | str]


def _range_partition(rows: DataFrame, order_by: Order) -> DataFrame:
    return rows.repartitionByRange(*order_by).withColumn("_block", spark_partition_id())


def _block_offset(within: Sequence[str], size_col: str) -> Column:
    preceding = (
        Window.partitionBy(*within)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return coalesce(F.sum(size_col).over(preceding), lit(0))


def number_rows(
    rows: DataFrame, order_by: Order, output_col: str, within: Sequence[str] = ()
) -> DataFrame:
    """Add consecutive row numbers ordered by ``order_by``, starting at 1 for each non-null ``within`` group."""
    sort_keys = [*within, *order_by]
    sorted_rows = _range_partition(rows, sort_keys).sortWithinPartitions(*sort_keys)
    blocks = stage(
        sorted_rows.withColumn("_place", monotonically_increasing_id()), "numbering"
    )
    offsets = (
        blocks.groupBy(*within, "_block")
        .agg(expr("count(*) AS size"), expr("min(_place) AS first_place"))
        .select(
            *within,
            "_block",
            (_block_offset(within, "size") - col("first_place")).alias("_shift"),
        )
    )
    return blocks.join(offsets, [*within, "_block"]).select(
        *rows.columns, expr("_place + _shift + 1").alias(output_col)
    )


def add_exclusive_running_sum(
    rows: DataFrame,
    order_by: Order,
    value_col: str,
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add the sum of ``value_col`` over all preceding rows in each non-null ``within`` group (0 for the first row)."""
    preceding = (
        Window.partitionBy(*within, "_block")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    blocks = stage(
        _range_partition(rows, [*within, *order_by]).withColumn(
            "_in_block", F.sum(value_col).over(preceding)
        ),
        "running-total",
    )
    offsets = (
        blocks.groupBy(*within, "_block")
        .agg(F.sum(value_col).alias("size"))
        .select(*within, "_block", _block_offset(within, "size").alias("_start"))
    )
    running_sum = expr("_start + coalesce(_in_block, 0)")
    return blocks.join(offsets, [*within, "_block"]).select(
        *rows.columns, running_sum.alias(output_col)
    )


def consecutive_pairs(
    rows: DataFrame, key: str, order_by: Sequence[str], value_col: str
) -> DataFrame:
    """Return ``value_col`` as ``earlier`` and ``later`` for each pair of consecutive rows with the same ``key``."""
    block_window = Window.partitionBy("_block").orderBy(key, *order_by)
    current = struct(col(key).alias("key"), col(value_col).alias("value"))
    blocks = stage(
        _range_partition(rows, [key, *order_by]).select(
            "_block",
            current.alias("current"),
            lag(current).over(block_window).alias("previous"),
            lead("_block").over(block_window).isNull().alias("ends_block"),
        ),
        "successions",
    )
    # Pair the first row of each block with the last row of the previous block if they share a key.
    boundary_window = Window.partitionBy("current.key").orderBy("_block", "ends_block")
    boundary_pairs = (
        blocks.filter("previous IS NULL OR ends_block")
        .withColumn("handed_over", lag("current").over(boundary_window))
        .filter("previous IS NULL")
        .selectExpr("handed_over AS previous", "current")
    )
    return (
        blocks.select("previous", "current")
        .union(boundary_pairs)
        .filter("previous.key = current.key")
        .selectExpr("previous.value AS earlier", "current.value AS later")
    )
