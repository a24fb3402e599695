"""Tests that data quality counts derive table sizes from load metadata and count adopted rows only once."""

from datetime import date, datetime

from tests.support import collect_sorted_rows, write_dataset
from tests.test_plans import get_query_plan
from wardflow.operators.frames import union_all
from wardflow.plans.entities import PATIENTS
from wardflow.plans.silver import dq_counts, load_silver
from wardflow.plans.warehouse import Run
from wardflow.sources.dataset import raw_tables


def patient(key):
    """Return a synthetic patient row."""
    return key, "Ann Example", "F", date(1990, 1, 1), None, None


def test_dq_counts_scan_adopted_table_once_across_runs(spark, warehouse, tmp_path):
    # Synthetic registrations that include an existing, a duplicate and a null ID.
    keys = ["1", "2", "2", None, "3"]
    received_at = datetime(2024, 1, 1)
    raw_rows = [
        (i, key, "Ann Example", "f", "1990-01-01", None, None, received_at)
        for i, key in enumerate(keys)
    ]
    data_dir = write_dataset(
        tmp_path / "data", patients=map(patient, [1, 1, None]), raw_patients=raw_rows
    )
    raw_df = raw_tables(spark, data_dir)["patients"]
    warehouse.adopt_silver(data_dir)
    counts_df = union_all(
        dq_counts(
            warehouse,
            load_silver(
                warehouse,
                {"patients": raw_df.filter(raw_df.row_no < end)},
                Run(),
                [PATIENTS],
            ),
        )
        for end in (0, 3, 5)
    )
    assert [row[1:] for row in collect_sorted_rows(counts_df)] == [
        (0, 0, 0, 0, 3),
        (3, 3, 0, 1, 4),
        (5, 4, 1, 1, 5),
    ]
    assert [file.rsplit("/", 1)[1] for file in counts_df.inputFiles()] == [
        "patients.parquet"
    ]
    assert get_query_plan(counts_df).split("Initial Plan")[0].count("FileScan") == 1


def test_table_size_counts_corrected_rows_once(spark, warehouse):
    table = warehouse.silver_table("patients")
    assert collect_sorted_rows(table.size()) == [(0,)]
    for write, keys, expected_size in [
        (table.append, [1, 2], 2),
        (table.correct, [2, 2, 3], 3),
    ]:
        write(
            spark.createDataFrame(
                [(*patient(key), i) for i, key in enumerate(keys)], table.schema
            ),
            "load",
        )
        assert (
            collect_sorted_rows(table.size())
            == [(expected_size,)]
            == [(table.read().count(),)]
        )
