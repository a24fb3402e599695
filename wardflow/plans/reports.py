"""Reporting tables built from silver to supplement the gold marts."""

from __future__ import annotations

from datetime import date
from functools import cache, partial

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, count, datediff, expr, lit, unix_date

from wardflow.functions.numbers import percent, total, total_or_zero
from wardflow.operators.baskets import find_frequent_pairs
from wardflow.operators.distribution import to_hundredths, quartiles, value_counts
from wardflow.operators.frames import union_all
from wardflow.operators.joins import find_hot_keys, lookup
from wardflow.operators.sizes import estimate_sort_tasks
from wardflow.plans.marts import COMPLETED, PAID, PENDING, month_year
from wardflow.plans.views import (
    billed_by_month_and_department,
    billed_per_visit,
    billed_totals,
    bills_with_department,
    with_department,
)
from wardflow.sources.dataset import Tables
from wardflow.sources.scratch import stage

# Ageing bands as (maximum age in days, label), followed by the label for anything older.
AGE_BANDS = ((-1, "not_due"), (30, "0-30"), (60, "31-60"), (90, "61-90"))
OLDEST_AGE_BAND = "91+"


def _coalesce_to_zero(*columns: str) -> list[str]:
    return [f"coalesce({column}, 0) AS {column}" for column in columns]


def visit_facts(silver: Tables) -> DataFrame:
    """Build one denormalised row per appointment with its department, patient details, prescriptions and bills.

    Prescriptions and bills are each pre-aggregated to one row per visit to avoid join fan-out.
    """
    appointments = silver["appointments"]
    patients = silver["patients"].select("patient_id", "gender", "city")
    visits = with_department(appointments, silver, "left")
    visits = lookup(
        visits, patients, "patient_id", spread_by="appointment_id", skew_of=appointments
    )
    prescription_counts = (
        silver["prescriptions"]
        .groupBy("appointment_id")
        .agg(expr("count(*) AS prescription_count"))
    )
    return (
        visits.join(prescription_counts, "appointment_id", "left")
        .join(billed_per_visit(silver["billing"]), "appointment_id", "left")
        .selectExpr(
            *(
                "appointment_id",
                "appointment_date",
                "status",
                "patient_id",
                "doctor_id",
            ),
            *("department", "gender", "city"),
            *_coalesce_to_zero(
                "prescription_count", "bill_count", "paid_amount", "pending_amount"
            ),
        )
    )


def patient_summary(silver: Tables) -> DataFrame:
    """Summarise each patient's visits, distinct doctors and medicines, and paid and pending amounts."""
    appointments = silver["appointments"]
    visit_stats = appointments.groupBy("patient_id").agg(
        expr("count(*) AS total_appointments"),
        expr("count(DISTINCT doctor_id) AS doctor_count"),
        expr(f"min(if({COMPLETED}, appointment_date, NULL)) AS first_visit"),
        expr(f"max(if({COMPLETED}, appointment_date, NULL)) AS last_visit"),
    )
    patient_lookup = appointments.select("appointment_id", "patient_id")
    medicine_counts = (
        lookup(
            silver["prescriptions"],
            patient_lookup,
            "appointment_id",
            spread_by="prescription_id",
            how="inner",
        )
        .groupBy("patient_id")
        .agg(expr("count(DISTINCT medicine) AS medicine_count"))
    )
    billing_totals = (
        silver["billing"]
        .groupBy("patient_id")
        .agg(
            total("amount", PAID).alias("paid_amount"),
            total("amount", PENDING).alias("pending_amount"),
        )
    )
    return (
        silver["patients"]
        .join(visit_stats, "patient_id", "left")
        .join(medicine_counts, "patient_id", "left")
        .join(billing_totals, "patient_id", "left")
        .selectExpr(
            "patient_id",
            *_coalesce_to_zero("total_appointments", "doctor_count"),
            "first_visit",
            "last_visit",
            *_coalesce_to_zero("medicine_count", "paid_amount", "pending_amount"),
        )
    )


def billing_integrity_audit(silver: Tables) -> DataFrame:
    """Return one row per billing integrity issue that validation does not catch.

    A ``finding`` is a patient mismatch between bill and visit, a paid bill for a cancelled visit, a
    duplicate charge, a bill for an unknown appointment, or a completed visit without a bill.
    """
    bills = silver["billing"]
    appointments = silver["appointments"]
    charge_keys = ["appointment_id", "patient_id", "amount"]
    num_partitions = estimate_sort_tasks(
        bills.sparkSession, bills.count() + appointments.count()
    )
    get_hot_keys = cache(lambda: find_hot_keys(bills, ["appointment_id"], charge_keys))
    skew_aware_lookup = partial(
        lookup,
        spread_by="bill_id",
        skew_of=bills,
        hot=get_hot_keys,
        tasks=num_partitions,
    )
    bill_counts = bills.groupBy("appointment_id").count()
    duplicate_charges = (
        skew_aware_lookup(
            bills, bill_counts.filter("count > 1"), "appointment_id", how="inner"
        )
        .groupBy(*charge_keys)
        .agg(expr("min(bill_id) AS first_bill_id"), expr("count(*) AS copies"))
        .filter("copies > 1")
    )
    visits = appointments.selectExpr(
        "appointment_id", "patient_id AS visitor_id", "status"
    )
    enriched = skew_aware_lookup(
        skew_aware_lookup(bills, duplicate_charges, charge_keys),
        visits,
        "appointment_id",
    )
    checks = {
        "patient_mismatch": "patient_id != visitor_id",
        "paid_cancelled": f"{PAID} AND status = 'Cancelled'",
        "duplicate_charge": "bill_id > first_bill_id",
        "unknown_appointment": "visitor_id IS NULL",
    }
    check_exprs = ", ".join(
        f"if({condition}, '{name}', NULL)" for name, condition in checks.items()
    )
    findings = enriched.selectExpr(
        f"explode(array({check_exprs})) AS finding",
        "appointment_id",
        "bill_id",
        "amount",
    )
    # Avoid an anti join: Spark would optimise away the aggregation and shuffle all of a visit's bills to one task.
    unbilled_visits = (
        appointments.filter(COMPLETED)
        .repartition(num_partitions, "appointment_id")
        .join(
            bill_counts.repartition(num_partitions, "appointment_id"),
            "appointment_id",
            "left",
        )
        .filter("count IS NULL")
        .selectExpr("'unbilled_visit' AS finding", "appointment_id")
    )
    return union_all([findings.filter("finding IS NOT NULL"), unbilled_visits])


def receivables_ageing(silver: Tables, closing_date: date) -> DataFrame:
    """Aggregate pending bills by department and age band, measured in days from appointment to ``closing_date``."""
    bills = bills_with_department(silver["billing"].filter(PENDING), silver)
    when_clauses = " ".join(
        f"WHEN age <= {max_age} THEN '{label}'" for max_age, label in AGE_BANDS
    )
    return (
        bills.withColumn("age", datediff(lit(closing_date), "appointment_date"))
        .groupBy(
            "department",
            expr(f"CASE {when_clauses} ELSE '{OLDEST_AGE_BAND}' END AS age_band"),
        )
        .agg(
            expr("count(*) AS bill_count"),
            expr("count(DISTINCT patient_id) AS patient_count"),
            total_or_zero("amount").alias("pending_amount"),
        )
    )


def revenue_drilldown(silver: Tables) -> DataFrame:
    """Build a cube of billing totals by month, department and payment method, including all subtotals.

    ``detail_level`` is a bitmask of the grouping columns: 4 for month, 2 for department and 1 for method.
    The cube runs on pre-aggregated totals to avoid expanding each bill into eight rows.
    """
    base_totals = billed_by_month_and_department(
        silver["billing"], silver, also_by=["payment_method"]
    )
    return (
        base_totals.cube("month_year", "department", "payment_method")
        .agg(expr("int(7 - grouping_id()) AS detail_level"), *billed_totals())
        .select("detail_level", *base_totals.columns)
    )


def department_amount_outliers(silver: Tables) -> DataFrame:
    """Find bills whose amount exceeds their department's upper fence, computed from exact quartiles."""
    bills = bills_with_department(silver["billing"], silver).select(
        "bill_id", "department", "amount"
    )
    bills = stage(bills, "department-bills")
    fences = quartiles(
        value_counts(bills, to_hundredths("amount"), by=["department"]),
        by=["department"],
    )
    fences = stage(fences.select("department", "upper_fence"), "department-fences")
    return (
        lookup(bills, fences, "department", spread_by="bill_id")
        .filter(to_hundredths("amount") > col("upper_fence"))
        .selectExpr(*bills.columns, "upper_fence / 100 AS upper_threshold")
    )


def medicine_pairs(silver: Tables) -> DataFrame:
    """Find pairs of medicines prescribed together in at least two visits, with their ``lift``."""
    pairs = find_frequent_pairs(
        silver["prescriptions"], basket="appointment_id", item="medicine"
    )
    return pairs.toDF("medicine_a", "medicine_b", "visit_count", "lift")


def return_visit_rates(silver: Tables, within_days: int = 30) -> DataFrame:
    """Compute the share of completed visits with a return visit within ``within_days``, by department and month.

    Visits are pre-aggregated by patient, day and department. This bounds each window partition to the
    number of days times the number of departments, regardless of how many visits a patient has.
    """
    daily_visits = (
        with_department(silver["appointments"].filter(COMPLETED), silver, "left")
        .groupBy("patient_id", "appointment_date", "department")
        .agg(expr("count(*) AS visits"))
    )
    return_window = (
        Window.partitionBy("patient_id")
        .orderBy(unix_date("appointment_date"))
        .rangeBetween(1, within_days)
    )
    return (
        daily_visits.withColumn("returned", count("*").over(return_window) > 0)
        .filter("department IS NOT NULL")
        .groupBy("department", month_year())
        .agg(
            expr("sum(visits) AS visit_count"),
            expr("sum(if(returned, visits, 0)) AS returned_count"),
        )
        .withColumn("return_rate", percent("returned_count", "visit_count"))
    )
