"""Tests that sorting an extract requires sampling and a shuffle only for larger marts."""

import pytest

from tests.support import write_dataset
from tests.test_etl import read_extract_lines
from tests.test_plans import get_query_plan
from wardflow.plans import export, gold
from wardflow.plans.warehouse import Run


@pytest.mark.parametrize(
    "medicines, is_shuffled", [(0, False), (30, False), (11_000, True)]
)
def test_small_marts_are_sorted_without_shuffle(
    warehouse, tmp_path, monkeypatch, medicines, is_shuffled
):
    # Synthetic medicines, plus two prescriptions with the same ID and a null medicine.
    names = [f"medicine {i:05}" for i in range(medicines)]
    null_medicine_rows = [(0, 1, None, None, None)] * 2 if medicines else []
    prescriptions = [
        (i, 1, name, None, None) for i, name in enumerate(reversed(names))
    ] + null_medicine_rows
    warehouse.adopt_silver(
        write_dataset(tmp_path / "data", prescriptions=prescriptions)
    )
    gold.refresh_marts(warehouse, Run(), ["medicine_utilization"])
    plans, write_csv = [], export.write_csv
    monkeypatch.setattr(
        export,
        "write_csv",
        lambda df, path: plans.append(get_query_plan(df)) or write_csv(df, path),
    )
    header, lines = read_extract_lines(
        export.publish_extracts(warehouse, Run()), "medicine_utilization"
    )
    assert header == ["medicine_name", "prescription_count"]
    assert lines == ([["", "2"]] if null_medicine_rows else []) + [
        [name, "1"] for name in names
    ]
    assert ("Exchange" in plans[0]) == is_shuffled
