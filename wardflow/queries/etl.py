"""End-to-end ETL jobs."""

from __future__ import annotations

from collections.abc import Collection
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, explode, expr, lit

from wardflow.operators.frames import union_all, union_labelled
from wardflow.operators.key_sets import count_keys
from wardflow.plans import bronze
from wardflow.plans.entities import ENTITIES
from wardflow.plans.etl import Load, get_last_run
from wardflow.plans.export import read_published_marts, table_fingerprint
from wardflow.plans.extract import read_landed_tabs
from wardflow.plans.gold import control_totals, read_marts
from wardflow.plans.marts import MARTS, revenue_by_department
from wardflow.plans.silver import dq_counts, load_silver
from wardflow.plans.warehouse import Run
from wardflow.queries.common import AS_OF, create_seeded_warehouse
from wardflow.sources.dataset import Tables, raw_tables, read_table


def etl_full_run(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Run all five stages on the raw tables and return the control totals of the published extracts."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    Load(warehouse, source=raw_tables(spark, data_dir)).run(Run(today))
    return control_totals(read_published_marts(warehouse))


class InjectedFailure(Exception):
    """Raised to deliberately interrupt a run and test recovery."""


RECOVERY_TEST_STAGES = ("silver", "gold")

# The recovery test fails just before these steps: after appointments are stored, and after half the marts are written.
STOP_IN_SILVER = ("rejects.appointments",)
STOP_IN_GOLD = tuple(f"gold.{name}" for name in MARTS)[len(MARTS) // 2 :]


def run_until(load: Load, run: Run, stop_before: Collection[str]) -> None:
    """Run silver and gold, stopping before any step in ``stop_before``. Raise ``RuntimeError`` if none is reached."""

    def inject_failure(step: str) -> None:
        if step in stop_before:
            raise InjectedFailure(f"planned stop before {step}")

    try:
        load.run(replace(run, before_step=inject_failure), RECOVERY_TEST_STAGES)
    except InjectedFailure:
        return
    raise RuntimeError(f"The run ended without reaching any of {sorted(stop_before)}.")


def etl_restart_after_stop(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Test recovery by interrupting a run in the silver stage and again in the gold stage, resuming each time.

    Each restart relies only on state persisted in the warehouse. Returns the row, distinct key and
    logged reject counts for each silver table, which should match those of an uninterrupted run.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    load = Load(warehouse, bronze_tables=raw_tables(spark, data_dir))
    run_until(load, Run(today), STOP_IN_SILVER)
    run_until(load, get_last_run(warehouse), STOP_IN_GOLD)
    run = get_last_run(warehouse)
    load.run(run, RECOVERY_TEST_STAGES)

    counts_by_table = {
        name: count_keys(df, ENTITIES[name].key).withColumnRenamed(
            "row_count", "stored_rows"
        )
        for name, df in warehouse.silver().items()
    }
    reject_counts_df = (
        warehouse.reject_log.read()
        .filter(col("run_id") == run.run_id)
        .groupBy("table_name")
        .count()
    )
    return (
        union_labelled(counts_by_table, "table_name")
        .join(reject_counts_df, "table_name", "left")
        .selectExpr(
            "table_name",
            "stored_rows",
            "distinct_keys",
            "coalesce(count, 0) AS logged_rejects",
        )
    )


def deliveries_to_silver(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Load delivered CSV files through bronze into silver in arrival order and return the data quality counts."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    run = Run(today)
    bronze.load_deliveries(warehouse, read_table(spark, data_dir, "landing_files"), run)
    return dq_counts(
        warehouse, load_silver(warehouse, bronze.read_numbered_bronze(warehouse), run)
    )


def workbooks_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract all workbooks to landing, load the complete ones into bronze and return the load manifest."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    Load(warehouse, source=read_table(spark, data_dir, "sheet_rows")).run(
        Run(), ("extract", "bronze")
    )
    return warehouse.load_manifest.read()


def workbooks_to_extracts(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Run all five stages on the workbooks and return row counts by stage and table.

    Export rows also include the extract's control total and the fingerprint of its source mart.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    Load(warehouse, source=read_table(spark, data_dir, "sheet_rows")).run(Run(today))

    def count_rows(tables: Tables) -> DataFrame:
        counts_by_table = {
            name: df.selectExpr("count(*) AS row_count") for name, df in tables.items()
        }
        return union_labelled(counts_by_table, "table_name")

    counts_by_stage = {
        "landing": read_landed_tabs(warehouse).selectExpr(
            "tab AS table_name", "row_count"
        ),
        "bronze": count_rows(
            {name: bronze.read_bronze_table(warehouse, name) for name in ENTITIES}
        ),
        "rejects": warehouse.reject_log.read().selectExpr(
            "table_name", "1L AS row_count"
        ),
        "silver": count_rows(warehouse.silver()),
    }
    table_names_df = spark.range(1, numPartitions=1).select(
        explode(lit(list(ENTITIES))).alias("table_name")
    )
    row_counts_df = (
        union_labelled(
            {
                stage: union_all([df, table_names_df])
                for stage, df in counts_by_stage.items()
            },
            "stage",
        )
        .groupBy("stage", "table_name")
        .agg(expr("coalesce(sum(row_count), 0) AS row_count"))
    )
    fingerprints = {
        name: table_fingerprint(df).drop("row_count")
        for name, df in read_marts(warehouse).items()
    }
    exports_df = control_totals(read_published_marts(warehouse)).join(
        union_labelled(fingerprints, "mart"), "mart"
    )
    return union_all(
        [
            row_counts_df,
            exports_df.withColumnRenamed("mart", "table_name").withColumn(
                "stage", lit("export")
            ),
        ]
    )


def revenue_after_load(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Validate and load the raw tables into silver, then return paid revenue per department."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    load_silver(warehouse, raw_tables(spark, data_dir), Run(today))
    return revenue_by_department(warehouse.silver())
