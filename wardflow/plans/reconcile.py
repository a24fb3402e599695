"""Reconciliation of the persisted gold marts against silver detail rows.

Silver totals are computed independently, since reusing the mart queries would reproduce any errors in them.
Each check produces its own row, so one failure does not mask the others.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wardflow.operators.frames import union_all
from wardflow.plans.marts import PAID
from wardflow.plans.views import bills_with_department
from wardflow.sources.dataset import Tables

# The gold marts read by each group of checks.
COUNT_MARTS = ("total_patients", "appointments_summary")
REVENUE_MARTS = ("total_revenue", "outstanding_revenue")
DEPARTMENT_MARTS = ("revenue_by_department",)
CHECKED_MARTS = COUNT_MARTS + REVENUE_MARTS + DEPARTMENT_MARTS

_COUNT = "bigint"
_MONEY = "decimal(20, 2)"


def compare_totals(
    silver_df: DataFrame, gold_df: DataFrame, keys: Sequence[str], value_type: str
) -> DataFrame:
    """Sum ``value`` by ``keys`` in silver and gold, and compare the totals.

    A key missing from one side has a null total there, treated as 0 in ``difference``. ``ok`` is true only
    if both totals are non-null and equal.
    """
    combined = union_all(
        [
            silver_df.selectExpr(*keys, "value AS silver_value"),
            gold_df.selectExpr(*keys, "value AS gold_value"),
        ]
    )
    return (
        combined.groupBy(*keys)
        .agg(
            *(
                expr(f"cast(sum({column}) AS {value_type}) AS {column}")
                for column in ("silver_value", "gold_value")
            )
        )
        .selectExpr(
            "*",
            f"cast(coalesce(silver_value, 0) - coalesce(gold_value, 0) AS {value_type}) AS difference",
            "coalesce(silver_value = gold_value, false) AS ok",
        )
    )


def _compute_check_values(df: DataFrame, **aggregates: str) -> DataFrame:
    """Compute one ``(check_name, value)`` row per aggregate in a single scan of ``df``, replacing nulls with 0."""
    map_entries = ", ".join(
        f"'{name}', coalesce({aggregate}, 0)" for name, aggregate in aggregates.items()
    )
    return df.selectExpr(f"map({map_entries}) AS figures").selectExpr(
        "explode(figures) AS (check_name, value)"
    )


def reconcile_counts(silver: Tables, gold: Tables) -> DataFrame:
    """Compare patient, appointment and completed appointment counts between silver and gold."""
    silver_counts = [
        _compute_check_values(silver["patients"], total_patients="count(*)"),
        _compute_check_values(
            silver["appointments"],
            total_appointments="count(*)",
            completed_appointments="count_if(status = 'Completed')",
        ),
    ]
    gold_counts = [
        _compute_check_values(
            gold["total_patients"], total_patients="sum(total_patients)"
        ),
        _compute_check_values(
            gold["appointments_summary"],
            total_appointments="sum(total_appointments)",
            completed_appointments="sum(completed_appointments)",
        ),
    ]
    return compare_totals(
        union_all(silver_counts), union_all(gold_counts), ["check_name"], _COUNT
    )


def reconcile_revenue(silver: Tables, gold: Tables) -> DataFrame:
    """Check that paid revenue in gold matches silver, and that paid plus outstanding equals the total billed."""
    silver_totals = _compute_check_values(
        silver["billing"],
        all_billing="sum(amount)",
        paid_billing=f"sum(if({PAID}, amount, NULL))",
    )
    gold_totals = [
        _compute_check_values(
            gold["total_revenue"],
            all_billing="sum(total_revenue)",
            paid_billing="sum(total_revenue)",
        ),
        _compute_check_values(
            gold["outstanding_revenue"], all_billing="sum(pending_amount)"
        ),
    ]
    return compare_totals(silver_totals, union_all(gold_totals), ["check_name"], _MONEY)


def reconcile_by_department(silver: Tables, gold: Tables) -> DataFrame:
    """Compare each department's gold revenue with the sum of its paid bills, joined without pre-aggregation."""
    bills = bills_with_department(silver["billing"].filter(PAID), silver)
    silver_amounts = bills.selectExpr("department", "amount AS value")
    gold_totals = gold["revenue_by_department"].selectExpr(
        "department", "total_revenue AS value"
    )
    return compare_totals(silver_amounts, gold_totals, ["department"], _MONEY)


def reconcile_all(silver: Tables, gold: Tables) -> DataFrame:
    """Union all reconciliation checks. ``department`` is populated only for ``department_revenue`` checks."""
    checks = [
        reconcile_counts(silver, gold),
        reconcile_revenue(silver, gold),
        reconcile_by_department(silver, gold).withColumn(
            "check_name", lit("department_revenue")
        ),
    ]
    cast_exprs = (
        f"cast({name} AS {_MONEY}) AS {name}"
        for name in ("silver_value", "gold_value", "difference")
    )
    return union_all(checks).selectExpr("check_name", "department", *cast_exprs, "ok")
