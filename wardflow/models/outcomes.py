"""Prediction jobs for appointment cancellations, unpaid bills and bill amounts.

Each job trains on rows before ``cutoff``, stores the model, scores rows on or after that date, stores the
scores, and logs evaluation metrics against the actual outcomes.
"""

from __future__ import annotations

from datetime import date
from functools import cache

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, percentile_approx

from wardflow.functions.text import stripped_sql
from wardflow.models.metrics import area_under_roc, log_model_metrics
from wardflow.models.predictor import Predictor
from wardflow.operators.joins import find_hot_keys, lookup
from wardflow.plans.entities import MAX_AMOUNT, PLACEHOLDER_BIRTH_DATE
from wardflow.plans.marts import departments
from wardflow.plans.warehouse import Run, Warehouse
from wardflow.sources.dataset import Tables
from wardflow.sources.scratch import stage

CANCELLATION = Predictor(
    "cancellation_risk",
    row_id="appointment_id",
    categories=("specialty", "weekday", "has_age"),
    numbers=("age",),
    history_keys=("patient_id", "doctor_id"),
    binary=True,
)
PENDING_PAYMENT = Predictor(
    "pending_payment",
    row_id="bill_id",
    categories=("specialty", "method", "status", "is_free", "has_age"),
    numbers=("age", "log_amount"),
    history_keys=("payer_id",),
    binary=True,
)
BILL_AMOUNT = Predictor(
    "bill_amount",
    row_id="appointment_id",
    categories=("specialty", "weekday", "has_age"),
    numbers=("age",),
    history_keys=("doctor_id",),
    binary=False,
)


def _build_visit_features(silver: Tables) -> DataFrame:
    """Enrich appointments with doctor and patient features, staged once for both training and scoring.

    ``age`` is in decades, centred on 50. It is 0 when ``has_age`` is false, e.g. for the placeholder birth date.
    """
    visits = appointments = silver["appointments"]
    birth_dates = silver["patients"].selectExpr(
        "patient_id", f"nullif(dob, DATE '{PLACEHOLDER_BIRTH_DATE}') AS dob"
    )
    get_hot_keys = cache(
        lambda: find_hot_keys(appointments, ["doctor_id"], ["patient_id"])
    )
    for join_key, dimension in {
        "doctor_id": departments(silver),
        "patient_id": birth_dates,
    }.items():
        visits = lookup(
            visits,
            dimension,
            join_key,
            spread_by="appointment_id",
            skew_of=appointments,
            hot=get_hot_keys,
        )
    features = visits.selectExpr(
        *appointments.columns,
        f"lower({stripped_sql('department')}) AS specialty",
        "weekday(appointment_date) AS weekday",
        "dob IS NOT NULL AS has_age",
        "coalesce(datediff(appointment_date, dob) / 3652.5D - 5, 0) AS age",
    )
    return stage(features, "visits")


def _join_bills_to_visits(bills: DataFrame, visits: DataFrame) -> DataFrame:
    """Inner join ``bills`` to ``visits`` on ``appointment_id``."""
    return lookup(bills, visits, "appointment_id", spread_by="bill_id", how="inner")


def _fit_and_predict(
    warehouse: Warehouse,
    predictor: Predictor,
    df: DataFrame,
    labelled: DataFrame,
    cutoff: date,
    run: Run,
) -> DataFrame:
    predictor.train(warehouse, labelled, cutoff, run)
    return predictor.predict(warehouse, df.filter(col("appointment_date") >= cutoff))


def _score_risk(
    warehouse: Warehouse,
    predictor: Predictor,
    df: DataFrame,
    label_column: str,
    cutoff: date,
    run: Run,
) -> DataFrame:
    labelled = df.withColumn("label", expr(f"double({label_column})"))
    predictions = _fit_and_predict(warehouse, predictor, df, labelled, cutoff, run)
    scores = predictions.selectExpr(
        predictor.row_id, label_column, "round(prediction, 6) AS risk"
    )
    scores = warehouse.store(f"scores/{predictor.name}", scores, run)
    log_model_metrics(
        warehouse,
        predictor.name,
        run,
        area_under_roc=area_under_roc(scores, label_column, "risk"),
    )
    return scores


def cancellation_risk(warehouse: Warehouse, cutoff: date, run: Run) -> DataFrame:
    """Return the cancellation ``risk`` of each appointment from ``cutoff`` on, with the actual outcome if known."""
    cancelled = expr(
        "CASE status WHEN 'Cancelled' THEN true WHEN 'Completed' THEN false END"
    )
    visits = _build_visit_features(warehouse.silver()).withColumn(
        "cancelled", cancelled
    )
    return _score_risk(warehouse, CANCELLATION, visits, "cancelled", cutoff, run)


def pending_payment_risk(warehouse: Warehouse, cutoff: date, run: Run) -> DataFrame:
    """Return the non-payment ``risk`` of each bill from ``cutoff`` on, with its actual ``pending`` flag."""
    silver = warehouse.silver()
    bills = silver["billing"].selectExpr(
        "bill_id",
        "appointment_id",
        "patient_id AS payer_id",
        "coalesce(payment_method, '') AS method",
        "amount <= 0 AS is_free",
        "ln(amount) AS log_amount",
        "CASE payment_status WHEN 'Pending' THEN true WHEN 'Paid' THEN false END AS pending",
    )
    return _score_risk(
        warehouse,
        PENDING_PAYMENT,
        _join_bills_to_visits(bills, _build_visit_features(silver)),
        "pending",
        cutoff,
        run,
    )


def predict_bill_amount(warehouse: Warehouse, cutoff: date, run: Run) -> DataFrame:
    """Return each bill from ``cutoff`` on with its visit's ``expected_amount`` and the actual amount.

    The target is the mean log of a visit's non-zero amounts. The model therefore predicts the typical
    charge, and is robust to a few very large bills or a single visit with many bills.
    """
    silver = warehouse.silver()
    bills = silver["billing"].select("bill_id", "appointment_id", "amount")
    visits = _build_visit_features(silver)
    labelled = visits.join(
        bills.groupBy("appointment_id").agg(expr("avg(ln(amount)) AS label")),
        "appointment_id",
    )
    predictions = _fit_and_predict(
        warehouse, BILL_AMOUNT, visits, labelled, cutoff, run
    ).selectExpr(
        "appointment_id",
        f"round(least(exp(prediction), {MAX_AMOUNT}D), 2) AS expected_amount",
    )
    scores = warehouse.store(
        f"scores/{BILL_AMOUNT.name}",
        _join_bills_to_visits(bills, predictions).drop("appointment_id"),
        run,
    )

    training_bills = _join_bills_to_visits(
        bills, silver["appointments"].filter(col("appointment_date") < cutoff)
    )
    errors = scores.withColumn(
        "usual", training_bills.select(percentile_approx("amount", 0.5)).scalar()
    ).selectExpr(
        "avg(abs(amount - expected_amount)) AS mean_absolute_error",
        "double(avg(abs(amount - usual))) AS median_guess_error",
    )
    log_model_metrics(warehouse, BILL_AMOUNT.name, run, **errors.first().asDict())
    return scores
