"""Compute and store model evaluation metrics on held-out data."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from wardflow.operators.ordering import add_exclusive_running_sum
from wardflow.plans.warehouse import Run, Warehouse
from wardflow.sources.store import BatchMetadata

log = logging.getLogger(__name__)


def area_under_roc(
    predictions: DataFrame, label_column: str, score_column: str
) -> float | None:
    """Return the ROC AUC: the probability that a positive scores higher than a negative, with ties counting half.

    The result is exact for any number of distinct scores, and is None unless both classes are present.
    """
    class_counts = predictions.groupBy(score_column, lit(0).alias("curve")).agg(
        expr(f"count_if({label_column}) AS hits"),
        expr(f"count_if(NOT {label_column}) AS misses"),
    )
    ranked = add_exclusive_running_sum(
        class_counts, [score_column], "misses", "lower_misses", within=["curve"]
    )
    auc_sql = "try_divide(sum(hits * (lower_misses + misses / 2)), double(sum(hits)) * sum(misses))"
    return ranked.selectExpr(auc_sql).first()[0]


def log_model_metrics(
    warehouse: Warehouse, model_name: str, run: Run, **metrics: float | None
) -> None:
    """Log a model's held-out metrics and append them to its audit history in the warehouse."""
    log.info("Model %s on held-out rows: %s", model_name, metrics)
    warehouse.folder(f"audit/model_quality/{model_name}").add(
        run.run_id, lambda path: metrics
    )


def get_latest_metrics(warehouse: Warehouse, model_name: str) -> BatchMetadata:
    """Return the most recently logged metrics for a model."""
    return warehouse.folder(f"audit/model_quality/{model_name}").latest().facts
