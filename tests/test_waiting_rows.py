"""Tests for finding stored rows that are pending because a parent row has not arrived."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import assert_rows, collect_sorted_rows, write_dataset
from wardflow.plans import increments
from wardflow.plans.marts import MARTS
from wardflow.sources.dataset import silver_tables


@pytest.mark.parametrize(
    ("table", "orphans"),
    [("appointments", [2, 3, 4, 5]), ("billing", [2, 3, 4, 5, 6, 7])],
)
def test_large_table_joins_only_orphans_to_parents(
    spark, tmp_path, as_if_large, monkeypatch, table, orphans
):
    # Synthetic data: ID 9 does not exist in any parent table.
    day = date(2020, 1, 1)
    appointment_fks = [(1, 1), (1, 9), (1, None), (9, 1), (None, 1)]
    billing_fks = [(1, 1), (1, 2), (1, 3), (1, 9), (1, None), (9, 1), (None, 1), (1, 4)]
    data_dir = write_dataset(
        tmp_path,
        patients=[(1, "Ann Example", "F", day, None, None)],
        doctors=[(1, "Dr. Example", "Surgery", None, None, None)],
        appointments=[
            (key, *parent_ids, day, "Completed")
            for key, parent_ids in enumerate(appointment_fks, 1)
        ],
        billing=[
            (
                key,
                patient_id,
                appointment_id,
                Decimal(5),
                "Paid" if patient_id == 1 else "Pending",
                "Cash",
            )
            for key, (patient_id, appointment_id) in enumerate(billing_fks, 1)
        ],
    )
    silver = silver_tables(spark, data_dir)
    join_inputs = []
    join_parents = increments.with_parents
    expected_df = increments.filter_still_pending(
        table,
        join_parents(
            table, increments.tag_pending_marts(table, silver[table], MARTS), silver
        ),
    )
    monkeypatch.setattr(
        increments,
        "with_parents",
        lambda *args: join_inputs.append(args[1]) or join_parents(*args),
    )
    assert collect_sorted_rows(
        increments.find_pending_rows(table, silver, MARTS)
    ) == collect_sorted_rows(expected_df)
    assert_rows(join_inputs[0].select(join_inputs[0].columns[0]), zip(orphans))
