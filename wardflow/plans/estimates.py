"""Approximate metrics from mergeable sketches, for when exact results would require a full shuffle."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, hll_sketch_agg, lit, percentile_approx

from wardflow.operators.frequent import frequent_values
from wardflow.plans.marts import month_year
from wardflow.plans.views import bills_with_department, with_department
from wardflow.sources.dataset import Tables


def approx_amount_quantiles(
    silver: Tables,
    percentiles: Sequence[int] = (25, 50, 75, 95, 99),
    accuracy: int = 10_000,
) -> DataFrame:
    """Estimate bill amount percentiles per department and overall (null department).

    Each result is an actual bill amount, with a relative rank error of about ``1 / accuracy`` at most.
    """
    bills_df = bills_with_department(silver["billing"], silver)
    quantiles = percentile_approx(
        "amount", [pct / 100 for pct in percentiles], accuracy
    )
    return (
        bills_df.rollup("department")
        .agg(
            expr("count(*) AS bill_count"),
            quantiles.alias("amount"),
            lit(list(percentiles)).alias("pct"),
        )
        .selectExpr("department", "bill_count", "inline(arrays_zip(pct, amount))")
        .select("department", "pct", "bill_count", "amount")
    )


def approx_distinct_patients(silver: Tables, log2_registers: int = 14) -> DataFrame:
    """Estimate distinct patients per department, by month and over all time (null month).

    The all-time estimate merges the monthly HyperLogLog sketches. Their standard error is 0.8% by default.
    """
    monthly_df = (
        with_department(silver["appointments"], silver)
        .groupBy("department", month_year())
        .agg(
            expr("count(*) AS appointments"),
            hll_sketch_agg("patient_id", log2_registers).alias("patients"),
        )
    )
    grouped = monthly_df.groupingSets(
        [["department", "month_year"], ["department"]], "department", "month_year"
    )
    return grouped.agg(
        expr("sum(appointments) AS appointment_count"),
        expr("hll_sketch_estimate(hll_union_agg(patients)) AS patient_estimate"),
    )


def approx_frequent_medicines(silver: Tables, min_share: float = 0.01) -> DataFrame:
    """Find medicines on approximately ``min_share`` or more of prescriptions, without counting the long tail."""
    frequent_df = frequent_values(silver["prescriptions"], "medicine", min_share)
    return frequent_df.toDF("medicine_name", "count_estimate", "total_prescriptions")
