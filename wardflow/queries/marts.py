"""Jobs that compute each gold mart from the silver tables."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from wardflow.plans import marts
from wardflow.queries.common import AS_OF
from wardflow.sources.dataset import silver_tables


def revenue_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid revenue per department."""
    return marts.revenue_by_department(silver_tables(spark, data_dir))


def revenue_by_payment_method(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid revenue per payment method."""
    return marts.revenue_by_payment_method(silver_tables(spark, data_dir))


def total_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total paid revenue."""
    return marts.total_revenue(silver_tables(spark, data_dir))


def revenue_monthly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return paid revenue per appointment month."""
    return marts.revenue_monthly(silver_tables(spark, data_dir))


def appointment_utilization_doctor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appointment count and completion rate per doctor."""
    return marts.appointment_utilization_doctor(silver_tables(spark, data_dir))


def appointment_utilization_patient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the appointment count and completion rate per patient."""
    return marts.appointment_utilization_patient(silver_tables(spark, data_dir))


def doctor_performance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top two doctors in each department by number of patients seen."""
    return marts.doctor_performance(silver_tables(spark, data_dir))


def patient_insights(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return patient counts by age group and gender."""
    return marts.patient_insights(silver_tables(spark, data_dir), today)


def medicine_utilization(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the prescription count per medicine."""
    return marts.medicine_utilization(silver_tables(spark, data_dir))


def outstanding_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding balance per patient."""
    return marts.outstanding_revenue(silver_tables(spark, data_dir))


def appointments_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the total appointment count and overall completion rate."""
    return marts.appointments_summary(silver_tables(spark, data_dir))


def total_patients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of registered patients."""
    return marts.total_patients(silver_tables(spark, data_dir))


def dashboard_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the dashboard KPIs as a single row."""
    return marts.dashboard_summary(silver_tables(spark, data_dir))
