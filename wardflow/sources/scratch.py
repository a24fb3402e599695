"""Intermediate tables in the shared folder that the cluster names in ``spark.checkpoint.dir``."""

from __future__ import annotations

import re
import tempfile
import threading
import uuid

from pyspark.sql import Column, DataFrame, SparkSession

from wardflow.sources.store import BatchMetadata, write_parquet

_SETUP_LOCK = threading.Lock()


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether the session is in local mode, where all tasks share one process and one disk."""
    return re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master) is not None


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the session's checkpoint directory, which is shared by all executors and survives executor loss.

    If none is configured, fall back to a temporary directory in local mode only.
    """
    configured_dir = spark.conf.get("spark.checkpoint.dir", None)
    if configured_dir:
        return configured_dir.rstrip("/")
    sc = spark.sparkContext
    with _SETUP_LOCK:
        if sc.getCheckpointDir() is None:
            if not is_local_mode(spark):
                raise RuntimeError(
                    "Set spark.checkpoint.dir to a folder that all executors share."
                )
            sc.setCheckpointDir(tempfile.mkdtemp(prefix="wardflow-"))
        return sc.getCheckpointDir()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under this application's scratch directory."""
    app_id = spark.sparkContext.applicationId
    return f"{get_checkpoint_dir(spark)}/wardflow-{app_id}/{prefix}-{uuid.uuid4().hex[:12]}"


def stage(rows: DataFrame, prefix: str, **options: str) -> DataFrame:
    """Materialize ``rows`` in scratch space with the given Parquet writer ``options`` and read them back.

    The result is computed once, survives executor loss, and has accurate size statistics for join
    planning. Unlike ``checkpoint()``, it still supports column pruning.
    """
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    rows.write.options(**options).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def stage_measured(
    rows: DataFrame, prefix: str, **metrics: Column
) -> tuple[DataFrame, BatchMetadata]:
    """Like :func:`stage`, but also return the row count and aggregate ``metrics``, computed in the same pass."""
    spark = rows.sparkSession
    path = scratch_path(spark, prefix)
    metadata = write_parquet(rows, path, **metrics)
    return spark.read.schema(rows.schema).parquet(path), metadata
