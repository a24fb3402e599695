"""Tests that a load scans each large table's keys once, for both new-row detection and foreign key checks.

The people and appointments in these rows are synthetic, and their errors are intentional.
"""

from collections import Counter
from datetime import date, datetime

import pytest

from tests.support import collect_sorted_rows, write_dataset
from wardflow.operators import key_sets
from wardflow.plans.entities import APPOINTMENTS, BILLING, PATIENTS, PRESCRIPTIONS
from wardflow.plans.silver import load_silver
from wardflow.plans.warehouse import Run, Warehouse
from wardflow.sources.dataset import raw_tables

DAY = date(2020, 1, 1)
RECEIVED = datetime(2024, 2, 1)
DOCTORS = [(1, "Dr. Example", "Surgery", None, None, None)]


def make_raw_rows(rows):
    return [(row_no, *row, RECEIVED) for row_no, row in enumerate(rows)]


@pytest.mark.parametrize(
    "limit, stored_twice", [("3000", []), ("-1", [7])], ids=["unique", "stored-twice"]
)
def test_single_key_scan_matches_join_results(
    spark, tmp_path, as_if_large, monkeypatch, limit, stored_twice
):
    incoming_keys = [
        *map(str, [*range(2500, 3500), 3100, 3200, 3200, 2**63 - 1]),
        None,
        "x",
    ]
    appointments = [
        (key, "1", "1", "2024-01-01", "Lost" if key == "3300" else "Completed")
        for key in incoming_keys
    ]
    foreign_keys = [
        *map(str, [*range(2900, 3600), -3001, -3000, 7, 7, 2**63 - 1, -(2**63)]),
        None,
        "",
    ]
    data_dir = write_dataset(
        tmp_path / "data",
        patients=[(1, "Ann Example", "F", DAY, None, None)],
        doctors=DOCTORS,
        appointments=[
            (key, 1, 1, DAY, "Completed")
            for key in [*range(-3000, 3000), None, *stored_twice]
        ],
        raw_appointments=make_raw_rows(appointments),
        raw_prescriptions=make_raw_rows(
            (str(i), key, "Aspirin", None, None)
            for i, key in enumerate(foreign_keys[::2])
        ),
        raw_billing=make_raw_rows(
            (str(i), "1", key, "5", "Paid", "Cash")
            for i, key in enumerate(foreign_keys)
        ),
    )

    def load_and_collect(threshold):
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
        warehouse = Warehouse(
            spark, str(tmp_path / f"warehouse{threshold}")
        ).adopt_silver(data_dir)
        load_results = load_silver(
            warehouse,
            raw_tables(spark, data_dir),
            Run(),
            [APPOINTMENTS, PRESCRIPTIONS, BILLING],
        )
        rejects = warehouse.reject_log.read().select(
            "table_name", "row_no", "row_data", "error_reason"
        )
        return [
            collect_sorted_rows(rejects),
            *(
                collect_sorted_rows(warehouse.silver_table(name).read())
                for name in load_results
            ),
        ]

    expected = load_and_collect("10m")
    scan_counts = Counter()
    original_packed = key_sets._packed
    monkeypatch.setattr(
        key_sets,
        "_packed",
        lambda df, *args: scan_counts.update(df.inputFiles())
        or original_packed(df, *args),
    )
    assert load_and_collect(limit) == expected
    assert {
        count for file, count in scan_counts.items() if "/appointments" in file
    } == {1}


def test_rerun_validates_foreign_keys_against_stored_rows(
    spark, warehouse, tmp_path, as_if_large
):
    data_dir = write_dataset(
        tmp_path / "data",
        doctors=DOCTORS,
        raw_patients=make_raw_rows(
            (key, "Ann Example", "f", "1990-01-01", None, None) for key in "12"
        ),
        raw_appointments=make_raw_rows(
            (key, key, "1", "2024-01-01", "Completed") for key in "12"
        ),
    )
    bronze = raw_tables(spark, data_dir)
    first_run = Run()
    warehouse.adopt_silver(data_dir)
    for run in (first_run, Run()):
        load_silver(
            warehouse,
            {"patients": bronze["patients"].filter("patient_id = '1'")},
            run,
            [PATIENTS],
        )
    load_silver(warehouse, bronze, first_run, [PATIENTS, APPOINTMENTS])
    assert collect_sorted_rows(
        warehouse.silver()["appointments"].select("patient_id")
    ) == [(1,)]
