"""Data profiling queries over the typed tables, available per chart or as a full report."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from wardflow.operators.frames import union_all
from wardflow.plans import profiles
from wardflow.plans.warehouse import Run
from wardflow.queries.common import create_empty_warehouse, create_seeded_warehouse
from wardflow.sources.dataset import raw_tables, silver_tables


def profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the tables for all ten charts and return their metrics."""
    return profiles.report_figures(
        spark, profiles.write_report(create_seeded_warehouse(spark, data_dir), Run())
    )


def tolerant_profile_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the unvalidated raw tables and return the metrics from two reports.

    The first uses every column. The second simulates schema drift by dropping ``doctor_id`` and
    ``payment_method`` and renaming ``appointment_date`` to ``scheduled_date``, so it skips three charts.
    """
    warehouse = create_empty_warehouse(spark)
    raw = raw_tables(spark, data_dir)
    drifted = {
        **raw,
        "appointments": raw["appointments"]
        .drop("doctor_id")
        .withColumnRenamed("appointment_date", "scheduled_date"),
        "billing": raw["billing"].drop("payment_method"),
    }
    reports = [
        profiles.write_report(warehouse, Run(), tables) for tables in (raw, drifted)
    ]
    return union_all(
        profiles.report_figures(spark, report).selectExpr(
            f"{report_no} AS report_no", "*"
        )
        for report_no, report in enumerate(reports, start=1)
    )


def appointments_per_doctor_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for the number of appointments per doctor."""
    return profiles.appointments_per_doctor_box(silver_tables(spark, data_dir))


def amount_outlier_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the quartiles of bill amounts and the number of high outliers."""
    return profiles.amount_outlier_summary(silver_tables(spark, data_dir))


def amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a histogram of bill amounts with 40 equal-width bins."""
    return profiles.amount_histogram(silver_tables(spark, data_dir))


def daily_appointments_recent(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments per day over the last six months of the data."""
    return profiles.daily_appointments_recent(silver_tables(spark, data_dir))


def status_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by status."""
    return profiles.status_distribution(silver_tables(spark, data_dir))


def medicines_per_prescription(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return histograms of medicine counts per prescription and per appointment."""
    return profiles.medicines_per_prescription(silver_tables(spark, data_dir))


def amount_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return box plot statistics for bill amounts."""
    return profiles.amount_box(silver_tables(spark, data_dir))


def gender_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count patients by gender."""
    return profiles.gender_distribution(silver_tables(spark, data_dir))


def appointments_by_weekday(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count appointments by day of the week."""
    return profiles.appointments_by_weekday(silver_tables(spark, data_dir))


def billing_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum billed amounts by payment method, regardless of payment status."""
    return profiles.billing_by_payment_method(silver_tables(spark, data_dir))
