"""Reports, approximate aggregations and graph analyses over the typed tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import estimates, integrity, networks, reports
from wardflow.plans.warehouse import Run
from wardflow.queries.common import AS_OF, create_seeded_warehouse
from wardflow.sources.dataset import read_table, silver_tables


def visit_fact_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite and return the visit fact table, which has one denormalized row per appointment."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    return warehouse.store(
        "facts/visits", reports.visit_facts(warehouse.silver()), Run()
    )


def patient_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per patient summarizing visits, doctors, medicines and billed amounts."""
    return reports.patient_summary(silver_tables(spark, data_dir))


def billing_integrity_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return billing anomalies that validation does not catch, one row per finding."""
    return reports.billing_integrity_audit(silver_tables(spark, data_dir))


def silver_integrity_check(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Count the rows that violate each key, allowed-value and range constraint of the silver schema."""
    return integrity.silver_integrity_check(silver_tables(spark, data_dir), today)


def imported_integrity_check(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Run the integrity check on silver plus the imported rows, to count violations before accepting them."""
    silver = integrity.with_imported_rows(
        silver_tables(spark, data_dir), read_table(spark, data_dir, "imported_rows")
    )
    return integrity.silver_integrity_check(silver, today)


def receivables_ageing(
    spark: SparkSession, data_dir: str, closing_date: date = date(2023, 12, 31)
) -> DataFrame:
    """Aggregate unpaid bills by department and ageing bucket as of ``closing_date``."""
    return reports.receivables_ageing(silver_tables(spark, data_dir), closing_date)


def revenue_drilldown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid and pending revenue by month, department and payment method, with all subtotals."""
    return reports.revenue_drilldown(silver_tables(spark, data_dir))


def department_amount_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return bills whose amounts are high outliers within their department."""
    return reports.department_amount_outliers(silver_tables(spark, data_dir))


def medicine_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of medicines that are co-prescribed at multiple visits."""
    return reports.medicine_pairs(silver_tables(spark, data_dir))


def return_visit_rates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the 30-day return rate of completed visits, by department and month."""
    return reports.return_visit_rates(silver_tables(spark, data_dir))


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate percentiles of bill amounts, per department and overall."""
    return estimates.approx_amount_quantiles(silver_tables(spark, data_dir))


def approx_distinct_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct patient counts per department, by month and over all time."""
    return estimates.approx_distinct_patients(silver_tables(spark, data_dir))


def approx_frequent_medicines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return medicines that appear in at least 1% of prescriptions, with approximate counts."""
    return estimates.approx_frequent_medicines(silver_tables(spark, data_dir))


def patient_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster patient records that likely refer to the same person (entity resolution)."""
    return networks.patient_identity_clusters(silver_tables(spark, data_dir))


def doctor_flow_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank doctors by incoming patient flow from other doctors."""
    return networks.doctor_flow_rank(silver_tables(spark, data_dir))
