"""Jobs that train each model on the typed tables and score its holdout set."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardflow.models import demand, linkage, outcomes
from wardflow.plans.entities import PATIENTS
from wardflow.plans.silver import load_silver
from wardflow.plans.warehouse import Run
from wardflow.queries.common import (
    AS_OF,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from wardflow.sources.dataset import raw_tables, read_table

CUTOFF_DATE = date(2023, 7, 1)


def cancellation_risk_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the cancellation probability of appointments on or after ``cutoff_date``, training on earlier ones."""
    return outcomes.cancellation_risk(
        create_seeded_warehouse(spark, data_dir), cutoff_date, Run()
    )


def pending_payment_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the probability that bills on or after ``cutoff_date`` remain unpaid, training on earlier ones."""
    return outcomes.pending_payment_risk(
        create_seeded_warehouse(spark, data_dir), cutoff_date, Run()
    )


def bill_amount_model(
    spark: SparkSession, data_dir: str, cutoff_date: date = CUTOFF_DATE
) -> DataFrame:
    """Predict the amounts of bills on or after ``cutoff_date``, training on earlier ones."""
    return outcomes.predict_bill_amount(
        create_seeded_warehouse(spark, data_dir), cutoff_date, Run()
    )


def appointment_demand_forecast(
    spark: SparkSession, data_dir: str, start: date = date(2023, 12, 1)
) -> DataFrame:
    """Return forecast and actual daily appointment counts per department for the four weeks from ``start``."""
    return demand.forecast_demand(
        create_seeded_warehouse(spark, data_dir), start, Run()
    )


def fuzzy_patient_linkage(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Load raw patients, then link records of the same person by fuzzy matching to tolerate typos and changed details."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    run = Run(today)
    load_silver(warehouse, raw_tables(spark, data_dir), run, [PATIENTS])
    return linkage.link_patients(warehouse, warehouse.silver()["patients"], run)


def branch_patient_linkage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Link patient records from the main and branch registers, using clerical reviews as training labels."""
    patients_df = read_table(spark, data_dir, "patients").union(
        read_table(spark, data_dir, "branch_patients")
    )
    return linkage.link_patients(
        create_empty_warehouse(spark),
        patients_df,
        Run(),
        read_table(spark, data_dir, "patient_reviews"),
    )
