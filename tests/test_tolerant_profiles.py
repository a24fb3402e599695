"""Tests for profiling untyped tables and tables with missing columns, using NumPy as the reference."""

import math

import numpy as np

from tests.support import assert_rows, connect_duckdb, collect_sorted_rows
from wardflow.plans import profiles
from wardflow.plans.warehouse import Run
from wardflow.queries import cleaning_sql, profiles_sql
from wardflow.queries.profiles import tolerant_profile_report

PROFILES_REQUIRING_DROPPED_COLUMNS = {
    "appointments_per_doctor_box",
    "billing_by_payment_method",
    "appointments_by_weekday",
}


def compute_distribution_stats(values):
    """Return the box plot statistics and the outlier summary for ``values``."""
    values = np.array(values, float)
    q1, median, q3 = (
        np.quantile(values, [0.25, 0.5, 0.75]) if len(values) else [math.nan] * 3
    )
    lower = q1 - 1.5 * (q3 - q1)
    upper = q3 + 1.5 * (q3 - q1)
    inliers = values[(values >= lower) & (values <= upper)]
    whiskers = {
        "whisker_lo": inliers.min(initial=q1),
        "whisker_hi": inliers.max(initial=q3),
    }
    upper_outlier_stats = {
        "upper_threshold": upper,
        "total_obs": len(values),
        "outlier_count": (values > upper).sum(),
    }
    return (
        {
            "q1": q1,
            "median": median,
            "q3": q3,
            **whiskers,
            "outlier_count": len(values) - len(inliers),
        },
        {"q1": q1, "q3": q3, "iqr": q3 - q1, **upper_outlier_stats},
    )


def compute_histogram(values, bins):
    return dict(enumerate(np.histogram(values, bins)[0])) if values else {}


def test_full_and_partial_reports_match_reference(spark, data_dir, caplog):
    with connect_duckdb(data_dir) as connection:

        def fetch(query):
            appointments_sql = "SELECT row_no AS appointment_id, appointment_date, r.status FROM typed_appointments"
            ctes = f"{cleaning_sql.TYPED_ROWS}, appointments AS ({appointments_sql})"
            return connection.sql(f"WITH {ctes} FROM ({query})").fetchall()

        bills = fetch(
            "SELECT payment_method, if(isfinite(number), number, NULL) FROM typed_billing"
        )
        amounts = [amount for _, amount in bills if amount is not None]
        medicine_counts = fetch(
            "SELECT prescription_id, count(medicine) FROM raw_prescriptions GROUP BY ALL"
        )
        workloads = [
            count
            for _, count in fetch(
                "SELECT doctor_id, count(*) FROM raw_appointments GROUP BY ALL"
            )
        ]
        gender_counts = fetch(
            "SELECT gender, count(*) FROM raw_patients WHERE gender IS NOT NULL GROUP BY ALL"
        )
        methods = {method for method, _ in bills} - {None}
        full_report = {
            "appointments_per_doctor_box": compute_distribution_stats(workloads)[0],
            "amount_box": compute_distribution_stats(amounts)[0],
            "amount_outlier_summary": compute_distribution_stats(amounts)[1],
            "amount_histogram": compute_histogram(amounts, 40),
            "medicines_per_prescription": compute_histogram(
                [10 * n for key, n in medicine_counts if key is not None], 10
            ),
            "daily_appointments_recent": dict(
                fetch(profiles_sql.RECENT_DAILY_APPOINTMENTS)
            ),
            "status_distribution": dict(fetch(profiles_sql.STATUS_COUNTS)),
            "gender_distribution": dict(gender_counts),
            "appointments_by_weekday": {
                day: count for _, day, count in fetch(profiles_sql.WEEKDAY_COUNTS)
            },
            "billing_by_payment_method": {
                method: sum(x or 0 for m, x in bills if m == method)
                for method in methods
            },
        }
    partial_report = {
        **full_report,
        **dict.fromkeys(PROFILES_REQUIRING_DROPPED_COLUMNS, {"skipped": None}),
    }
    expected = [
        (
            report_no,
            chart,
            str(label),
            None if value is None or math.isnan(value) else float(value),
        )
        for report_no, report in enumerate([full_report, partial_report], start=1)
        for chart, metrics in report.items()
        for label, value in metrics.items()
    ]
    assert_rows(tolerant_profile_report(spark, data_dir), expected)
    assert all(
        f"Skipped the chart {chart}" in caplog.text
        for chart in PROFILES_REQUIRING_DROPPED_COLUMNS
    )


def test_handles_amount_column_alias_and_extreme_values(spark, warehouse):
    raw_amounts = ["-1.7e308", "0.001", " 0.002 ", "0.003", "1.7e308", "1e999", "n/a"]
    stub_df = spark.range(1)
    tables = {
        "billing": spark.createDataFrame(zip(raw_amounts), "total_amount string"),
        "appointments": stub_df,
    }
    report = profiles.write_report(
        warehouse, Run(), {**tables, "patients": stub_df, "prescriptions": stub_df}
    )
    assert list(report) == ["amount_outlier_summary", "amount_histogram"]
    assert_rows(report["amount_outlier_summary"], [(0.001, 0.003, 0.002, 0.006, 5, 1)])
    assert collect_sorted_rows(
        report["amount_histogram"].filter("n > 0").select("bin", "n")
    ) == [(0, 1), (20, 3), (39, 1)]
