"""Check physical plans for regressions that would otherwise only show up at scale."""

import io
import re
from contextlib import redirect_stdout
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import collect_sorted_rows, write_dataset
from wardflow.operators import joins, sizes
from wardflow.plans import extract
from wardflow.plans.entities import BILLING
from wardflow.plans.marts import MARTS
from wardflow.plans.warehouse import Run
from wardflow.queries import cleaning, ingestion, marts, profiles, reports
from wardflow.queries.common import AS_OF
from wardflow.sources.dataset import read_table, silver_tables

QUERIES = [
    *(getattr(marts, name) for name in MARTS),
    profiles.amount_box,
    profiles.amount_histogram,
    profiles.daily_appointments_recent,
    cleaning.dedupe_first,
    cleaning.foreign_key_check,
    ingestion.csv_to_bronze,
    reports.revenue_drilldown,
    reports.return_visit_rates,
]


def get_query_plan(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as buffer:
        df.explain(mode)
    return buffer.getvalue()


@pytest.mark.parametrize("query", QUERIES, ids=lambda query: query.__name__)
def test_large_inputs_avoid_broadcasts_cross_joins_and_python_udfs(
    spark, awkward_dir, as_if_large, query
):
    assert not re.search(
        "Broadcast|Cartesian|Python|InPandas|InArrow",
        get_query_plan(query(spark, awkward_dir)),
    )


def test_predicate_pushdown_and_column_pruning(spark, awkward_dir):
    plan = get_query_plan(marts.revenue_by_department(spark, awkward_dir), "formatted")
    assert "EqualTo(payment_status,Paid)" in plan
    assert set(re.findall(r"ReadSchema: struct<(.*)>", plan)) == {
        "appointment_id:bigint,amount:decimal(10,2),payment_status:string",
        "appointment_id:bigint,doctor_id:bigint",
        "doctor_id:bigint,specialization:string",
    }


def test_bill_counts_use_partial_aggregation_before_shuffle(
    spark, awkward_dir, as_if_large
):
    plan = get_query_plan(reports.billing_integrity_audit(spark, awkward_dir))
    assert re.search(
        r"HashAggregate\(keys=\[appointment_id#\d+L\], functions=\[partial_count", plan
    )


@pytest.mark.parametrize("visits", [1000, 3000])
def test_audit_partition_size_stays_bounded_as_input_grows(
    spark, tmp_path, as_if_large, monkeypatch, visits
):
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    monkeypatch.setattr(sizes, "ROWS_PER_SORT", 100)
    data_dir = write_dataset(
        tmp_path,
        appointments=[
            (key, 1, 1, date(2023, 1, 1), "Completed") for key in range(visits)
        ],
        billing=[
            (key, 2, key, Decimal(5), "Paid", "Cash") for key in range(0, visits, 2)
        ],
    )
    counts_df = (
        reports.billing_integrity_audit(spark, data_dir)
        .groupBy(spark_partition_id())
        .count()
    )
    partition_sizes = [count for _, count in collect_sorted_rows(counts_df)]
    assert sum(partition_sizes) == visits and max(partition_sizes) <= 100


def test_small_input_files_are_not_shuffled(spark, awkward_dir):
    small_plan, large_plan, _ = get_query_plan(
        ingestion.csv_to_bronze(spark, awkward_dir)
    ).split("FileScan")
    assert "Exchange" not in small_plan and "<= 500000" in small_plan
    assert large_plan.count("Exchange") == 1 and "> 500000" in large_plan


def test_land_workbooks_scans_input_twice(spark, awkward_dir, warehouse):
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    sheet_rows_df = read_table(spark, awkward_dir, "sheet_rows")
    extract.land_workbooks(
        warehouse, sheet_rows_df.mapInArrow(count_rows, sheet_rows_df.schema), Run()
    )
    assert rows_read.value == 2 * sheet_rows_df.count()


def test_hot_key_detection_runs_once_for_two_foreign_keys(
    spark, awkward_dir, as_if_large, monkeypatch
):
    calls = []
    original_frequent_values = joins.frequent_values
    monkeypatch.setattr(
        joins,
        "frequent_values",
        lambda *args: calls.append(args) or original_frequent_values(*args),
    )
    validated_df = BILLING.judge(
        read_table(spark, awkward_dir, "raw_billing"),
        silver_tables(spark, awkward_dir),
        AS_OF,
    )
    assert (
        len(calls) == 1
        and len(re.findall(r"Join \[\w+#\d+L, _salt", get_query_plan(validated_df)))
        == 2
    )
