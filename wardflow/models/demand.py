"""Forecast daily appointment counts per department.

The expected count is the product of the network's weekly level, a seasonal factor from previous years, the
department's share of weekly volume and the weekday's share. The full history is used, with exponential decay.
Levels are medians across weeks, and shares are computed after normalising every week to the same volume. The
forecast therefore tracks sustained growth but is robust to an outlier week, such as a bulk import. Shares for
small departments are noisy, so they are shrunk toward more stable priors. All departments are fitted at once,
by aggregation.
"""

from __future__ import annotations

from datetime import date, timedelta

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    datediff,
    explode,
    expr,
    get,
    lit,
    sequence,
    struct,
    try_divide,
)

from wardflow.models.metrics import log_model_metrics
from wardflow.plans.views import with_department
from wardflow.plans.warehouse import Run, Warehouse
from wardflow.sources.scratch import stage

WEEKS_PER_YEAR = 365.25 / 7
BASELINE_DAYS = 28

# Exponential decay half-lives, in weeks, for the recent and long-term estimates.
RECENT_HALF_LIFE = 3
LONG_TERM_HALF_LIFE = 52

# Pseudo-count of appointments used to shrink a ratio toward its prior.
PRIOR_APPOINTMENTS = 200


def forecast_demand(
    warehouse: Warehouse, start: date, run: Run, days: int = 28
) -> DataFrame:
    """Store and return ``forecast`` and ``actual`` counts for ``days`` days, training on data before ``start``.

    Logs the mean absolute error alongside that of a flat baseline: the department's mean over the last four weeks.
    """
    silver = warehouse.silver()
    counts = (
        with_department(silver["appointments"], silver)
        .groupBy("department", "appointment_date")
        .count()
    )
    daily_counts = stage(counts, "daily-demand")
    actuals = daily_counts.toDF("department", "forecast_date", "actual")
    forecast = (
        _build_forecast(daily_counts, start, days)
        .join(actuals, ["department", "forecast_date"], "left")
        .fillna({"actual": 0})
    )
    stored_forecast = warehouse.store("scores/appointment_demand", forecast, run)
    error_metrics = stored_forecast.selectExpr(
        "avg(abs(actual - forecast)) AS mean_absolute_error",
        "avg(abs(actual - flat)) AS flat_forecast_error",
    )
    log_model_metrics(
        warehouse, "appointment_demand", run, **error_metrics.first().asDict()
    )
    return stored_forecast.select("department", "forecast_date", "actual", "forecast")


def _decay_weighted_median(weekly_totals: np.ndarray) -> float:
    """Return the exponentially weighted median of weekly totals, which must be ordered most recent first."""
    weights = 0.5 ** (np.arange(len(weekly_totals)) / RECENT_HALF_LIFE)
    return float(
        np.quantile(weekly_totals, 0.5, weights=weights, method="inverted_cdf")
    )


def _forecast_weekly_level(history: DataFrame, days: int) -> float:
    """Forecast network-wide appointments per week. Only one total per week is collected to the driver."""
    totals_by_week = dict(history.groupBy("week").agg(F.sum("count")).collect())
    weekly_totals = np.zeros(max(totals_by_week, default=0) + 1)
    weekly_totals[list(totals_by_week)] = list(totals_by_week.values())

    horizon_weeks = -(-days // 7)
    observed = 0.0
    expected = 0.0
    for seasonal_lag in (
        np.arange(WEEKS_PER_YEAR, len(weekly_totals) - 1, WEEKS_PER_YEAR)
        .round()
        .astype(int)
    ):
        if level := _decay_weighted_median(weekly_totals[seasonal_lag:]):
            observed += horizon_weeks * np.median(
                weekly_totals[max(seasonal_lag - horizon_weeks, 0) : seasonal_lag]
            )
            expected += horizon_weeks * level
    return float(
        _decay_weighted_median(weekly_totals) * _smoothed_ratio(observed, expected)
    )


def _smoothed_ratio(
    observed: Column | float, expected: Column | float
) -> Column | float:
    return (observed + PRIOR_APPOINTMENTS) / (expected + PRIOR_APPOINTMENTS)


def _decayed_volume_aggregates() -> list[Column]:
    """Return decayed sums of normalised counts (``evened``): long-term (``usual``), ``recent`` and ``by_weekday``."""

    def sum_with_decay(half_life: int, condition: str = "true") -> Column:
        return expr(f"sum(if({condition}, evened * pow(0.5, week / {half_life}), 0))")

    by_weekday = array(
        *(
            sum_with_decay(LONG_TERM_HALF_LIFE, f"weekday(appointment_date) = {day}")
            for day in range(7)
        )
    )
    long_term_volume = sum_with_decay(LONG_TERM_HALF_LIFE)
    recent_volume = sum_with_decay(RECENT_HALF_LIFE)
    return [
        long_term_volume.alias("usual"),
        recent_volume.alias("recent"),
        by_weekday.alias("by_weekday"),
    ]


def _build_forecast(daily_counts: DataFrame, start: date, days: int) -> DataFrame:
    history = daily_counts.withColumn(
        "ago", datediff(lit(start), "appointment_date")
    ).filter("ago > 0")
    history = history.selectExpr("*", "(ago - 1) div 7 AS week")
    level = _forecast_weekly_level(history, days)
    history = history.withColumn(
        "evened", level * col("count") / F.sum("count").over(Window.partitionBy("week"))
    )
    horizon = explode(sequence(lit(start), lit(start + timedelta(days - 1))))

    long_term_volume = col("usual")
    weekday = F.weekday("forecast_date")
    long_term_share = try_divide(long_term_volume, "network.usual")
    department_share = long_term_share * _smoothed_ratio(
        col("recent"), long_term_share * col("network.recent")
    )
    network_weekday_share = try_divide(
        get("network.by_weekday", weekday), "network.usual"
    )
    weekday_share = (
        get("by_weekday", weekday) + PRIOR_APPOINTMENTS * network_weekday_share
    ) / (long_term_volume + PRIOR_APPOINTMENTS)

    # The median minimises absolute error, so approximate the Poisson median from its mean.
    median_sql = "if(mean >= ln(2), double(floor(mean + 1 / 3 - 0.02 / mean)), 0)"
    return (
        history.groupBy("department")
        .agg(
            *_decayed_volume_aggregates(),
            expr(
                f"sum(if(ago <= {BASELINE_DAYS}, count, 0)) / {BASELINE_DAYS} AS flat"
            ),
        )
        .select(
            "*",
            history.select(struct(*_decayed_volume_aggregates()))
            .scalar()
            .alias("network"),
            horizon.alias("forecast_date"),
        )
        .withColumn("mean", level * department_share * weekday_share)
        .selectExpr("department", "forecast_date", f"{median_sql} AS forecast", "flat")
    )
