"""Shared defaults and helpers for the built-in jobs."""

from __future__ import annotations

from datetime import date

from pyspark.sql import SparkSession

from wardflow.plans.warehouse import Warehouse
from wardflow.sources.scratch import scratch_path

# Default for the jobs' ``today`` parameter, fixed so that results do not depend on the system clock.
AS_OF = date(2025, 1, 1)


def create_empty_warehouse(spark: SparkSession) -> Warehouse:
    """Create an empty warehouse in the cluster's shared scratch directory."""
    return Warehouse(spark, scratch_path(spark, "warehouse"))


def create_seeded_warehouse(spark: SparkSession, data_dir: str) -> Warehouse:
    """Create a warehouse with its silver layer seeded from the typed tables in ``data_dir``."""
    return create_empty_warehouse(spark).adopt_silver(data_dir)
