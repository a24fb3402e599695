"""Test that refreshing the revenue marts shuffles only paid visits."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows, write_dataset
from tests.test_plans import get_query_plan
from wardflow.plans import gold, marts
from wardflow.plans.warehouse import Run


@pytest.fixture
def stocked(spark, warehouse, tmp_path, as_if_large):
    """Return a warehouse with synthetic visits (a quarter paid, one duplicate, one null ID) and two orphan bills."""
    visits = [
        (key, 1, 1, date(2023, 1, 5), "Completed")
        for key in [*range(-4000, 4000), 0, None]
    ]
    billed_ids = [*range(-4000, 4000, 2), 9000, None]
    bills = [
        (bill_id, 1, key, Decimal(5), "Pending" if key and key % 4 else "Paid", None)
        for bill_id, key in enumerate(billed_ids)
    ]
    doctors = [(1, "Dr. Example", "Surgery", None, None, None)]
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10000")
    return warehouse.adopt_silver(
        write_dataset(
            tmp_path / "data", doctors=doctors, appointments=visits, billing=bills
        )
    )


def test_unpaid_visits_are_filtered_before_join(stocked, monkeypatch):
    join_inputs, original_join = [], marts.paid_visits
    monkeypatch.setattr(
        marts,
        "paid_visits",
        lambda silver: join_inputs.append(silver["appointments"])
        or original_join(silver),
    )
    refreshed_marts = gold.refresh_marts(
        stocked, Run(), ["revenue_by_department", "revenue_monthly"]
    )
    assert [visits_df.count() for visits_df in join_inputs] == [2001, 2001]
    assert_rows(refreshed_marts["revenue_by_department"], [("Surgery", 10005)])
    assert_rows(refreshed_marts["revenue_monthly"], [(date(2023, 1, 1), 10005)])


def test_small_doctors_table_avoids_shuffle_on_doctor_id(stocked):
    assert "hashpartitioning(doctor_id" not in get_query_plan(
        marts.revenue_by_department(stocked.silver())
    )
