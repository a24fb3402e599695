"""Views that enrich detail rows with parent table columns, shared by reports, streams and models."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardflow.functions.numbers import total_or_zero
from wardflow.operators.joins import lookup
from wardflow.plans.marts import PAID, PENDING, departments, month_year
from wardflow.sources.dataset import Tables


def with_department(
    appointments: DataFrame, silver: Tables, how: str = "inner"
) -> DataFrame:
    """Add the doctor's ``department`` to ``appointments``. A left join keeps rows with no matching doctor."""
    return lookup(
        appointments,
        departments(silver),
        "doctor_id",
        spread_by="appointment_id",
        how=how,
    )


def bills_with_department(bills: DataFrame, silver: Tables) -> DataFrame:
    """Add the visit's ``appointment_date`` and ``department`` to each bill, dropping unmatched bills."""
    visits = with_department(silver["appointments"], silver).select(
        "appointment_id", "appointment_date", "department"
    )
    return lookup(bills, visits, "appointment_id", spread_by="bill_id", how="inner")


def billed_per_visit(bills: DataFrame, also_by: Sequence[str] = ()) -> DataFrame:
    """Compute ``bill_count``, ``paid_amount`` and ``pending_amount`` per appointment."""
    return bills.groupBy("appointment_id", *also_by).agg(
        expr("count(*) AS bill_count"),
        total_or_zero("amount", PAID).alias("paid_amount"),
        total_or_zero("amount", PENDING).alias("pending_amount"),
    )


def billed_totals() -> list[Column]:
    """Return aggregate expressions that roll up :func:`billed_per_visit` output, keeping its column names."""
    return [
        expr("sum(bill_count) AS bill_count"),
        total_or_zero("paid_amount").alias("paid_amount"),
        total_or_zero("pending_amount").alias("pending_amount"),
    ]


def billed_by_month_and_department(
    bills: DataFrame, silver: Tables, also_by: Sequence[str] = ()
) -> DataFrame:
    """Aggregate ``bills`` by ``month_year`` and ``department``, pre-aggregating before each of the two joins."""
    return (
        billed_per_visit(bills, also_by)
        .join(silver["appointments"], "appointment_id")
        .groupBy("doctor_id", month_year(), *also_by)
        .agg(*billed_totals())
        .join(departments(silver), "doctor_id")
        .groupBy("month_year", "department", *also_by)
        .agg(*billed_totals())
    )
