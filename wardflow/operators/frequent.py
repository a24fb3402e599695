"""Single-pass detection of frequent values (heavy hitters) using a fixed-size sketch."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from wardflow.operators.sizes import shuffle_partitions

_SKETCHES_PER_CORE = 2


def frequent_values(
    rows: DataFrame, value: Column | str, min_share: float
) -> DataFrame:
    """Return every ``value`` that occurs in at least ``min_share`` of the rows.

    Each result includes its approximate count (``estimate``) and the exact total ``row_count``.
    The sketch is sized for an error below 5% of ``min_share``, and the threshold is set 10% below
    ``min_share``. False positives near the threshold are possible, but there are no false negatives.
    """
    threshold = 0.9 * min_share
    top_k = int(2 / threshold)
    max_items_tracked = int(80 / min_share)
    # A single task merges the sketches, so their count must scale with cluster size, not data size.
    num_sketches = (
        _SKETCHES_PER_CORE * rows.sparkSession.sparkContext.defaultParallelism
    )
    return (
        rows.select(value)
        .toDF("value")
        .coalesce(max(num_sketches, shuffle_partitions(rows)))
        .selectExpr(
            f"approx_top_k(value, {top_k}, {max_items_tracked}) AS leaders",
            "count(*) AS row_count",
        )
        .selectExpr("inline(leaders) AS (value, estimate)", "row_count")
        .filter(col("estimate") >= threshold * col("row_count"))
    )
