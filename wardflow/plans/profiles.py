"""Exploratory data profiling of the clinic tables: the aggregates behind ten charts.

Input tables may be untyped or incomplete. String amounts and dates are parsed, and unparseable values are
excluded from the charts that use them. A report skips any chart whose required column is missing.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, expr

from wardflow.functions.dates import parse_date
from wardflow.functions.numbers import finite_number, total
from wardflow.functions.text import sql_list
from wardflow.operators.distribution import (
    box_statistics,
    high_outlier_summary,
    histogram,
    value_counts,
)
from wardflow.operators.frames import union_labelled
from wardflow.plans.warehouse import Run, Warehouse
from wardflow.session import run_concurrently
from wardflow.sources.dataset import Tables
from wardflow.sources.store import BatchMetadata

log = logging.getLogger(__name__)

WEEKDAYS = (
    "Monday",
    "Tuesday",
    "Wednesday",
    "Thursday",
    "Friday",
    "Saturday",
    "Sunday",
)

# Candidate names for the amount and date columns, in order of preference.
AMOUNT_COLUMNS = ("amount", "billing_amount", "total_amount")
DATE_COLUMNS = ("appointment_date", "date", "scheduled_date")


class MissingColumn(ValueError):
    """Raised when a table is missing a column required by a chart."""


def _resolve_column_name(df: DataFrame, *candidates: str) -> str:
    for name in candidates:
        if name in df.columns:
            return name
    raise MissingColumn(f"there is no column {' or '.join(candidates)}")


def _resolve_typed_column(
    df: DataFrame, candidates: Sequence[str], parser: Callable[[str], Column]
) -> Column:
    """Return the first candidate column that exists, applying ``parser`` if it is a string column."""
    name = _resolve_column_name(df, *candidates)
    return parser(name) if dict(df.dtypes)[name] == "string" else col(name)


def _with_typed_amount(
    silver: Tables, candidates: Sequence[str] = AMOUNT_COLUMNS
) -> DataFrame:
    return silver["billing"].withColumn(
        "amount", _resolve_typed_column(silver["billing"], candidates, finite_number)
    )


def _daily_counts(
    silver: Tables, candidates: Sequence[str] = DATE_COLUMNS
) -> DataFrame:
    appointments = silver["appointments"]
    return value_counts(
        appointments, _resolve_typed_column(appointments, candidates, parse_date)
    ).toDF("day", "n")


def _count_by_column(df: DataFrame, column: str) -> DataFrame:
    return value_counts(df, _resolve_column_name(df, column)).toDF(column, "n")


def appointments_per_doctor_box(silver: Tables) -> DataFrame:
    """Compute box plot statistics for appointments per doctor, excluding doctors with no appointments."""
    appointments = silver["appointments"]
    return box_statistics(
        appointments.groupBy(_resolve_column_name(appointments, "doctor_id")).count(),
        "count",
    )


def amount_outlier_summary(silver: Tables) -> DataFrame:
    """Compute the quartiles of all bill amounts and count the bills above the upper fence."""
    return high_outlier_summary(_with_typed_amount(silver), "amount")


def amount_histogram(silver: Tables, bins: int = 40) -> DataFrame:
    """Compute a histogram of all bill amounts."""
    return histogram(_with_typed_amount(silver), "amount", bins)


def amount_box(silver: Tables) -> DataFrame:
    """Compute box plot statistics for all bill amounts, including low and high outliers."""
    return box_statistics(_with_typed_amount(silver, ["amount"]), "amount")


def daily_appointments_recent(silver: Tables, months: int = 6) -> DataFrame:
    """Count appointments per day, looking back ``months`` month starts from the latest date in the data."""
    daily_counts = _daily_counts(silver)
    start = daily_counts.selectExpr(
        f"add_months(trunc(date_sub(max(day), 1), 'month'), {1 - months})"
    ).scalar()
    return daily_counts.filter(col("day") >= start).toDF(
        "appointment_date", "appointments"
    )


def status_distribution(silver: Tables) -> DataFrame:
    """Count appointments by status, excluding null statuses."""
    return _count_by_column(silver["appointments"], "status")


def gender_distribution(silver: Tables) -> DataFrame:
    """Count patients by gender."""
    return _count_by_column(silver["patients"], "gender")


def medicines_per_prescription(
    silver: Tables,
    keys: Sequence[str] = ("prescription_id", "appointment_id"),
    bins: int = 10,
) -> DataFrame:
    """Compute a histogram of medicine counts for each grouping column in ``keys``, ignoring null keys.

    The first column is required; the others are skipped if missing.
    """
    df = silver["prescriptions"]
    medicine_count = count(_resolve_column_name(df, "medicine")).alias("n")
    histograms = {
        key: histogram(
            df.filter(col(key).isNotNull()).groupBy(key).agg(medicine_count), "n", bins
        )
        for key in (
            _resolve_column_name(df, keys[0]),
            *(key for key in keys[1:] if key in df.columns),
        )
    }
    return union_labelled(histograms, "grouped_by")


def appointments_by_weekday(silver: Tables) -> DataFrame:
    """Count appointments by weekday (Monday = 1). The count is null for weekdays with no appointments."""
    daily_counts = _daily_counts(silver, ["appointment_date"])
    weekday_counts = daily_counts.groupBy(expr("weekday(day) + 1 AS weekday_no")).agg(
        expr("sum(n) AS n")
    )
    weekdays = daily_counts.sparkSession.range(
        len(WEEKDAYS), numPartitions=1
    ).selectExpr(
        "int(id + 1) AS weekday_no", f"array{sql_list(WEEKDAYS)}[id] AS weekday"
    )
    return weekdays.join(weekday_counts, "weekday_no", "left")


def billing_by_payment_method(silver: Tables) -> DataFrame:
    """Sum paid and unpaid bill amounts by payment method, excluding bills with a null method."""
    bills = _with_typed_amount(silver, ["amount"])
    bills = bills.filter(col(_resolve_column_name(bills, "payment_method")).isNotNull())
    total_amount = (
        expr("coalesce(sum(amount), 0)")
        if dict(bills.dtypes)["amount"] == "double"
        else total("amount")
    )
    return bills.groupBy("payment_method").agg(total_amount.alias("total_amount"))


@dataclass(frozen=True)
class Chart:
    """A chart definition: a profile query, the ``label`` and ``figure`` columns to plot, and a ``shown`` row filter.

    If ``label`` is None, the profile has a single row and each column is plotted as a value.
    """

    profile: Callable[[Tables], DataFrame]
    label: str | None = None
    figure: str = "n"
    shown: str = "true"

    def figures(self, df: DataFrame) -> DataFrame:
        """Convert the profile result ``df`` to ``(label, figure)`` rows."""
        if self.label is None:
            map_entries = ", ".join(f"'{name}', double({name})" for name in df.columns)
            return df.selectExpr(f"explode(map({map_entries})) AS (label, figure)")
        return df.filter(self.shown).selectExpr(
            f"string({self.label}) AS label", f"double({self.figure}) AS figure"
        )


CHARTS = {
    chart.profile.__name__: chart
    for chart in (
        Chart(appointments_per_doctor_box),
        Chart(amount_outlier_summary),
        Chart(amount_histogram, "bin"),
        Chart(daily_appointments_recent, "appointment_date", "appointments"),
        Chart(status_distribution, "status"),
        Chart(
            medicines_per_prescription, "bin", shown="grouped_by = 'prescription_id'"
        ),
        Chart(amount_box),
        Chart(gender_distribution, "gender"),
        Chart(appointments_by_weekday, "weekday"),
        Chart(billing_by_payment_method, "payment_method", "total_amount"),
    )
}


def write_report(
    warehouse: Warehouse, run: Run, tables: Tables | None = None
) -> dict[str, DataFrame]:
    """Write the profiles of ``tables`` (default: silver) to a new folder under ``reports``, keeping earlier reports.

    The folder is named after the run's timestamp. Charts with a missing column are skipped with a warning.
    """
    tables = warehouse.silver() if tables is None else tables

    def write_profiles(path: str) -> BatchMetadata:
        def write_profile(name: str) -> str | None:
            try:
                profile_df = CHARTS[name].profile(tables)
            except MissingColumn as exc:
                log.warning("Skipped the chart %s: %s", name, exc)
                return None
            profile_df.write.parquet(f"{path}/{name}")
            return profile_df.schema.toDDL()

        return {
            "schemas": dict(
                zip(CHARTS, run_concurrently(warehouse.spark, write_profile, CHARTS))
            )
        }

    report = warehouse.folder("reports").add(run.run_id, write_profiles)
    return {
        name: warehouse.spark.read.schema(schema_ddl).parquet(f"{report.path}/{name}")
        for name, schema_ddl in report.facts["schemas"].items()
        if schema_ddl
    }


def report_figures(spark: SparkSession, report: Tables) -> DataFrame:
    """Flatten a report to ``(chart, label, figure)`` rows. Each missing chart gets one row labelled ``skipped``."""
    skipped = spark.range(1, numPartitions=1).selectExpr(
        "'skipped' AS label", "double(NULL) AS figure"
    )
    figures = {
        name: chart.figures(report[name]) if name in report else skipped
        for name, chart in CHARTS.items()
    }
    return union_labelled(figures, "chart")
