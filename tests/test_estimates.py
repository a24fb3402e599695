"""Tests that sketch-based estimates stay within their stated error bounds."""

from bisect import bisect_left, bisect_right
from collections import Counter

from tests.support import connect_duckdb, read_records, collect_sorted_rows
from wardflow.plans import estimates
from wardflow.queries import reports, reports_sql


def run_reference_query(data_dir, sql):
    with connect_duckdb(data_dir) as connection:
        return connection.sql(sql).fetchall()


def test_approx_quantiles_are_within_rank_error_bound(spark, data_dir):
    amounts_by_department = dict(
        run_reference_query(data_dir, reports_sql.SORTED_AMOUNTS)
    )
    actual = collect_sorted_rows(reports.approx_amount_quantiles(spark, data_dir))
    assert Counter(row[:2] for row in actual) == Counter(
        (name, pct) for name in amounts_by_department for pct in (25, 50, 75, 95, 99)
    )
    for department, pct, count, amount in actual:
        amounts = amounts_by_department[department]
        tolerance = 0.001 * count + 1
        assert count == len(amounts) and amount in amounts
        assert (
            bisect_left(amounts, amount) + 1 - tolerance
            <= count * pct / 100
            <= bisect_right(amounts, amount) + tolerance
        )


def test_distinct_patients_are_within_five_percent(spark, data_dir):
    expected = run_reference_query(data_dir, reports_sql.DISTINCT_PATIENTS)
    actual = {
        row[:3]: row[3]
        for row in collect_sorted_rows(
            reports.approx_distinct_patients(spark, data_dir)
        )
    }
    assert actual.keys() == {row[:3] for row in expected}
    assert all(
        abs(actual[row[:3]] - row[3]) <= max(3, 0.05 * row[3]) for row in expected
    )


def assert_frequent_items(actual, exact_counts):
    total = exact_counts.total()
    assert {name for name, count in exact_counts.items() if count >= 0.01 * total} <= {
        name for name, *_ in actual
    }
    for name, estimate, reported_total in actual:
        assert reported_total == total
        assert (
            exact_counts[name] >= 0.008 * total
            and abs(estimate - exact_counts[name]) <= 0.002 * total
        )


def test_frequent_medicines(spark, data_dir):
    exact_counts = Counter(
        row["medicine"] for row in read_records(data_dir, "prescriptions")
    )
    assert_frequent_items(
        collect_sorted_rows(reports.approx_frequent_medicines(spark, data_dir)),
        exact_counts,
    )


def test_frequent_medicines_when_long_tail_exceeds_sketch_capacity(spark):
    prescriptions = spark.range(200_000).selectExpr(
        """CASE WHEN id % 1000 < 10 THEN 'just enough' WHEN id % 1000 < 17 THEN 'too few'
                WHEN id % 1000 < 350 THEN 'hot' ELSE string(id) END AS medicine"""
    )
    actual = collect_sorted_rows(
        estimates.approx_frequent_medicines({"prescriptions": prescriptions})
    )
    assert_frequent_items(
        actual, Counter(dict(prescriptions.groupBy("medicine").count().collect()))
    )
