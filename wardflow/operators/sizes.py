"""Broadcast and partitioning heuristics based on Spark's size estimates, which require no table scan."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum file split is 4 MB, which takes seconds to process if the rows have to be parsed.
_MIN_SPLIT_BYTES = 4 * 2**20
_MIN_BYTES_PER_TASK = 128 * 2**10
_MAX_BYTES_PER_TASK = 64 * 2**20
# An estimate above a petabyte means Spark does not know the size.
_UNKNOWN_SIZE = 2**50

# Sorting or hashing this many narrow rows takes about 100 MB.
ROWS_PER_SORT = 1_000_000
# This many narrow rows total about 1 MB, which AQE would coalesce into a single partition after a shuffle anyway.
TINY_ROWS = 10_000


def estimated_bytes(rows: DataFrame) -> int:
    """Return the optimizer's size estimate, which is measured for stored tables but far too high after a join."""
    return rows._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()


def fits_broadcast(rows: DataFrame) -> bool:
    """Whether ``rows`` is within ``spark.sql.autoBroadcastJoinThreshold``."""
    sql_conf = rows.sparkSession._jsparkSession.sessionState().conf()
    return estimated_bytes(rows) <= sql_conf.autoBroadcastJoinThreshold()


def shuffle_partitions(rows: DataFrame) -> int:
    """Return the initial number of partitions for a shuffle of ``rows``."""
    return int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))


def estimate_parse_tasks(rows: DataFrame) -> int:
    """Estimate the task count for CPU-heavy work on stored ``rows``: one per core, fewer if tiny, more if huge."""
    size_bytes = estimated_bytes(rows)
    cores = rows.sparkSession.sparkContext.defaultParallelism
    if size_bytes >= _UNKNOWN_SIZE:
        return max(cores, shuffle_partitions(rows))
    return max(
        min(size_bytes // _MIN_BYTES_PER_TASK, cores),
        size_bytes // _MAX_BYTES_PER_TASK,
        1,
    )


def estimate_sort_tasks(spark: SparkSession, row_count: int) -> int:
    """Estimate the task count needed to sort or join ``row_count`` narrow rows with bounded memory per task.

    By default Spark sizes tasks by compressed bytes, but ids take about 20 times as much space in memory.
    """
    return max(spark.sparkContext.defaultParallelism, row_count // ROWS_PER_SORT + 1)


def coalesce_if_tiny(rows: DataFrame, row_count: int) -> DataFrame:
    """Coalesce a tiny stored table to one partition so it can be grouped or sorted without a shuffle."""
    return rows.coalesce(1) if row_count <= TINY_ROWS and fits_broadcast(rows) else rows


def repartition_if_small(rows: DataFrame, row_id: str) -> DataFrame:
    """Repartition an input that would otherwise be parsed by only one or two tasks. Larger inputs are not shuffled."""
    tasks = estimate_parse_tasks(rows)
    return (
        rows.repartition(tasks, row_id)
        if tasks > 1 and estimated_bytes(rows) < 2 * _MIN_SPLIT_BYTES
        else rows
    )
