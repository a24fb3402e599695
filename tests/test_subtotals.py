"""Tests that a full refresh rolls up single-row marts from subtotals instead of rescanning silver for each one."""

from datetime import date
from decimal import Decimal

import pytest

from tests.support import collect_sorted_rows, write_dataset
from wardflow.plans import gold
from wardflow.plans.marts import MARTS
from wardflow.plans.warehouse import Run

DAY = date(2025, 1, 1)
TOTAL_MARTS = [
    "total_revenue",
    "appointments_summary",
    "total_patients",
    "dashboard_summary",
]
GROUPED_MARTS = [
    "revenue_by_payment_method",
    "appointment_utilization_doctor",
    "patient_insights",
]

# Synthetic rows with duplicate IDs, nulls, and missing or duplicated parent rows.
EDGE_CASE_ROWS = {
    "patients": [
        *[(1, "Ann Example", "F", date(1990, 1, 1), None, None)] * 2,
        (None,) * 6,
    ],
    "doctors": [*[(1, "Dr. Example", "Surgery", None, None, None)] * 2, (None,) * 6],
    "appointments": [
        *[(1, 1, 1, DAY, "Completed")] * 2,
        (2, 1, 9, DAY, "Completed"),
        (3, 1, 1, DAY, ""),
        (None,) * 5,
    ],
    "billing": [
        *[(1, 1, 1, Decimal("99999999.99"), "Paid", "Cash")] * 2,
        (2, 1, 9, Decimal(5), "Paid", None),
        (3, 1, 1, None, "Paid", "Card"),
        (4, 9, 1, Decimal(7), "Pending", "UPI"),
        (5, None, None, Decimal(3), None, "Cash"),
    ],
}


@pytest.mark.parametrize("tables", [EDGE_CASE_ROWS, {}], ids=["odd", "empty"])
def test_rollups_skip_detail_scans_and_match_standalone_builds(
    warehouse, tmp_path, monkeypatch, tables
):
    data_dir = write_dataset(tmp_path / "data", **tables)
    input_files = {}
    original_write = gold.write_parquet

    def record_inputs_and_write(df, path):
        input_files[path.rsplit("/", 1)[1]] = [
            file.rsplit("/", 1)[1] for file in df.inputFiles() if data_dir in file
        ]
        return original_write(df, path)

    monkeypatch.setattr(gold, "write_parquet", record_inputs_and_write)
    marts = gold.refresh_marts(
        warehouse.adopt_silver(data_dir), Run(DAY), GROUPED_MARTS + TOTAL_MARTS
    )
    for name, mart_df in marts.items():
        assert collect_sorted_rows(mart_df) == collect_sorted_rows(
            MARTS[name].build(warehouse.silver(), DAY)
        ), name
    assert [input_files[name] for name in TOTAL_MARTS] == [
        [],
        [],
        [],
        ["doctors.parquet"],
    ]
