"""Jobs that load the raw tables into silver and audit rejected and skipped rows."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from wardflow.operators.frames import union_all
from wardflow.plans import audit, history
from wardflow.plans.entities import BILLING, PATIENTS, with_ancestors
from wardflow.plans.silver import (
    dq_counts,
    load_silver,
    preview_load,
    row_outcomes,
    upsert_silver,
)
from wardflow.plans.warehouse import Run
from wardflow.queries.common import (
    AS_OF,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from wardflow.sources.dataset import Tables, raw_tables, silver_tables


def _get_load_outcomes(
    spark: SparkSession, data_dir: str, table_name: str, today: date
) -> DataFrame:
    warehouse = create_seeded_warehouse(spark, data_dir)
    loads = load_silver(
        warehouse, raw_tables(spark, data_dir), Run(today), with_ancestors(table_name)
    )
    return row_outcomes(warehouse, loads[table_name])


def silver_patients(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Load raw patients and return each row's outcome (inserted, skipped or rejected) and any reject reason."""
    return _get_load_outcomes(spark, data_dir, "patients", today)


def silver_doctors(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Load raw doctors and return each row's outcome."""
    return _get_load_outcomes(spark, data_dir, "doctors", today)


def silver_appointments(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Load raw appointments after their parent tables and return each row's outcome."""
    return _get_load_outcomes(spark, data_dir, "appointments", today)


def silver_prescriptions(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Load raw prescriptions after their parent tables and return each row's outcome."""
    return _get_load_outcomes(spark, data_dir, "prescriptions", today)


def silver_billing(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Load raw bills after their parent tables and return each row's outcome."""
    return _get_load_outcomes(spark, data_dir, "billing", today)


def silver_build(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Load all five raw tables and return the data quality counts and resulting row count for each."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    return dq_counts(
        warehouse, load_silver(warehouse, raw_tables(spark, data_dir), Run(today))
    )


def silver_incremental_runs(
    spark: SparkSession,
    data_dir: str,
    today: date = AS_OF,
    cutoff_dates: Sequence[date] = (date(2024, 5, 1), date(2024, 9, 1)),
) -> DataFrame:
    """Load the rows received before each of ``cutoff_dates``, then all rows, and return data quality counts per run.

    Each run revalidates previously rejected rows, so a row loads once its late-arriving parent is in silver.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    raw = raw_tables(spark, data_dir)
    snapshots = [
        {name: df.filter(to_date("received_at") < cutoff) for name, df in raw.items()}
        for cutoff in cutoff_dates
    ]
    return union_all(
        dq_counts(
            warehouse, load_silver(warehouse, bronze_tables, Run(today))
        ).selectExpr(f"{run_no} AS run_no", "*")
        for run_no, bronze_tables in enumerate([*snapshots, raw], start=1)
    )


def quarantine_rejects(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Load all five raw tables and return the reject log, with the raw values and one reject reason per row."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    load_silver(warehouse, raw_tables(spark, data_dir), Run(today))
    return warehouse.reject_log.read().select(
        "table_name", "row_no", "row_data", "error_reason"
    )


def insert_if_absent(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Load raw patients twice to exercise idempotency and return the silver table with each row's origin."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    for run in (Run(today), Run(today)):
        load_silver(warehouse, raw_tables(spark, data_dir), run, [PATIENTS])
    patients_df = warehouse.silver_table("patients").read()
    return patients_df.selectExpr(
        *PATIENTS.columns, "if(row_no IS NULL, 'stored', 'inserted') AS origin"
    )


def billing_upsert_latest(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Upsert the latest valid version of each raw bill and return the silver table with each row's change type."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    raw = raw_tables(spark, data_dir)
    run = Run(today)
    load_silver(warehouse, raw, run, with_ancestors("appointments"))
    return upsert_silver(warehouse, BILLING, raw["billing"], run).drop("row_no")


def patient_history(
    spark: SparkSession,
    data_dir: str,
    today: date = AS_OF,
    cutoff_date: date = date(2024, 7, 1),
) -> DataFrame:
    """Seed an SCD Type 2 patient history from silver, apply two batches of updates and return all versions."""
    warehouse = create_empty_warehouse(spark)
    raw_patients_df = raw_tables(spark, data_dir)["patients"]
    history.initialize_history(warehouse, silver_tables(spark, data_dir)["patients"])
    is_before_cutoff = to_date("received_at") < cutoff_date
    for batch_filter in (is_before_cutoff, ~is_before_cutoff):
        history.update_history(
            warehouse, raw_patients_df.filter(batch_filter), Run(today)
        )
    return history.patient_history(warehouse).read()


def _preview_silver_load(spark: SparkSession, data_dir: str, today: date) -> Tables:
    return preview_load(
        spark, raw_tables(spark, data_dir), silver_tables(spark, data_dir), today
    )


def reject_reason_summary(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Count rejected raw rows by table, month received and validation rule."""
    return audit.reject_reason_summary(_preview_silver_load(spark, data_dir, today))


def reject_root_causes(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Trace each row rejected for a missing parent to its root cause: an ancestor that was rejected or never received."""
    return audit.reject_root_causes(_preview_silver_load(spark, data_dir, today))


def ignored_update_report(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return valid updates that the load skips because the key already exists, such as bills later marked paid."""
    return audit.ignored_update_report(
        _preview_silver_load(spark, data_dir, today), silver_tables(spark, data_dir)
    )
