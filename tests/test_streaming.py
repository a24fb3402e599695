"""Tests that streaming results match batch results regardless of micro-batch boundaries, row order, or restarts."""

import os
import random
from datetime import date, datetime
from itertools import count, pairwise

import pytest
from pyspark.errors import StreamingQueryException

from tests.support import (
    assert_matches_sql,
    assert_rows,
    read_records,
    collect_sorted_rows,
    write_dataset,
    write_file,
)
from wardflow import schemas
from wardflow.plans import bronze
from wardflow.plans.entities import APPOINTMENTS, DOCTORS, PATIENTS
from wardflow.plans.silver import load_silver
from wardflow.plans.warehouse import Run
from wardflow.queries import loading_sql, streams, streams_sql
from wardflow.queries.common import AS_OF, create_empty_warehouse
from wardflow.session import clone_session
from wardflow.sources.dataset import raw_tables, read_table, stream_table
from wardflow.sources.files import Folder
from wardflow.streaming import ingest, matching, totals

FILES_PER_TABLE = 3


@pytest.fixture
def arriving(spark, awkward_dir, tmp_path):
    """Return a factory that splits a table's rows randomly into files and streams one file per micro-batch."""

    def create_stream(name):
        rows = [tuple(row.values()) for row in read_records(awkward_dir, name)]
        random.Random(name).shuffle(rows)
        for part in range(FILES_PER_TABLE):
            write_file(
                tmp_path / f"{name}.parquet" / f"{part}.parquet",
                name,
                rows[part::FILES_PER_TABLE],
            )
        return stream_table(spark, str(tmp_path), name, maxFilesPerTrigger=1)

    return create_stream


@pytest.fixture
def run_with_crashes(monkeypatch):
    """Return a runner that crashes a streaming query after each commit and restarts it until it completes."""

    def run(start_query):
        original_create_text = Folder.create_text

        def commit_and_crash(folder, name, text):
            original_create_text(folder, name, text)
            raise RuntimeError("crash after a write")

        with monkeypatch.context() as patch:
            patch.setattr(Folder, "create_text", commit_and_crash)
            for crash_count in count():
                try:
                    start_query().awaitTermination()
                    break
                except StreamingQueryException as error:
                    assert (
                        "crash after a write" in str(error)
                        and crash_count < 10 * FILES_PER_TABLE
                    )
        assert crash_count >= FILES_PER_TABLE

    return run


def test_files_are_ingested_exactly_once(
    spark, warehouse, awkward_dir, arriving, run_with_crashes
):
    files_df = arriving("landing_files")
    run_with_crashes(lambda: ingest.ingest_files(warehouse, files_df))
    batch_warehouse = create_empty_warehouse(spark)
    bronze.load_deliveries(
        batch_warehouse, read_table(spark, awkward_dir, "landing_files"), Run()
    )

    def collect_bronze_rows(target):
        tables = [
            bronze.read_loaded_files(target),
            *(bronze.read_bronze_table(target, name) for name in schemas.TABLE_NAMES),
        ]
        return [collect_sorted_rows(df.drop("load_no")) for df in tables]

    assert collect_bronze_rows(warehouse) == collect_bronze_rows(batch_warehouse)


def test_redelivered_file_is_skipped(spark, warehouse, tmp_path):
    for part, file_id in enumerate([1, 1, 2]):
        file_row = (file_id, 1, "billing.csv", datetime(2024, 1, 1), "bill_id\n7\n")
        write_file(
            tmp_path / "landing_files.parquet" / f"{part}.parquet",
            "landing_files",
            [file_row],
        )
        ingest.ingest_files(
            warehouse, stream_table(spark, str(tmp_path), "landing_files")
        ).awaitTermination()
    assert collect_sorted_rows(
        bronze.read_bronze_table(warehouse, "billing").select("file_id")
    ) == [(1,), (2,)]


def test_first_valid_rows_and_rejects_are_stored_once(
    spark, warehouse, awkward_dir, arriving, run_with_crashes
):
    load_silver(
        warehouse.adopt_silver(awkward_dir),
        raw_tables(spark, awkward_dir),
        Run(AS_OF),
        [PATIENTS, DOCTORS],
    )
    stream_df = arriving("raw_appointments")
    run_with_crashes(
        lambda: ingest.validate_into_silver(warehouse, APPOINTMENTS, stream_df, AS_OF)
    )

    loaded_sql = f"WITH {loading_sql.SILVER_LOAD} FROM loaded_appointments"
    assert_matches_sql(warehouse.silver()["appointments"], loaded_sql, awkward_dir)
    rejected_df = (
        warehouse.reject_log.read()
        .filter("table_name = 'appointments'")
        .select("row_no", "error_reason")
    )
    rejected_sql = f"SELECT row_no, error_reason FROM ({loading_sql.APPOINTMENT_OUTCOMES}) WHERE outcome = 'rejected'"
    assert_matches_sql(rejected_df, rejected_sql, awkward_dir)


def write_batches_in_order(data_dir, batches):
    """Write each batch of raw appointments to its own file, with increasing modification times."""
    for batch_no, rows in enumerate(batches, start=1):
        path = data_dir / "raw_appointments.parquet" / f"{batch_no}.parquet"
        write_file(path, "raw_appointments", rows)
        os.utime(path, (1000 * batch_no, 1000 * batch_no))


def make_raw_appointment(row_no, key, day="2024-01-01"):
    return row_no, str(key), "1", "1", day, "Completed", datetime(2024, 1, 1)


def test_late_keys_write_one_row_each_regardless_of_table_size(
    spark, warehouse, tmp_path
):
    parents = {
        "patients": [(1, "Ann", "F", date(1990, 1, 1), None, None)],
        "doctors": [(1, "Bo", "Eye", *[None] * 3)],
    }
    warehouse.adopt_silver(write_dataset(tmp_path / "typed", **parents))
    batches = [
        [make_raw_appointment(1000 + key, key) for key in range(20 * i, 20 * i + 20)]
        for i in range(10)
    ]
    write_batches_in_order(
        tmp_path,
        [[*rows, make_raw_appointment(100 - i, 0)] for i, rows in enumerate(batches)],
    )
    stream_df = stream_table(
        spark, str(tmp_path), "raw_appointments", maxFilesPerTrigger=1
    )
    ingest.validate_into_silver(
        warehouse, APPOINTMENTS, stream_df, AS_OF
    ).awaitTermination()

    table = warehouse.silver_table("appointments")
    assert [batch.facts["rows"] for batch in table.batches()[1:]] == [20] + [
        20,
        1,
    ] * 9 and not table.superseded()
    expected = [(0, 91), *((key, 1000 + key) for key in range(1, 200))]
    assert_rows(table.read().select("appointment_id", "row_no"), expected)


def test_rate_limited_stream_prunes_dedup_state_by_month(spark, tmp_path, monkeypatch):
    days = [f"2024-{month:02}-05" for month in range(1, 12)]
    write_batches_in_order(
        tmp_path,
        [
            [make_raw_appointment(1, 7, late), make_raw_appointment(2, 7, day)]
            for late, day in pairwise(days)
        ],
    )
    scanned_partitions = []
    original_without_keys_of = totals.without_keys_of

    def record_scanned_partitions(incoming_df, state_df, keys):
        scanned_partitions.append(
            [file.split("/")[-2] for file in state_df.inputFiles()]
        )
        return original_without_keys_of(incoming_df, state_df, keys)

    monkeypatch.setattr(totals, "without_keys_of", record_scanned_partitions)
    counts_df = streams.stream_daily_appointments(spark, str(tmp_path), pace=1)
    assert scanned_partitions == [
        [],
        *([f"month=2024{month:02}"] for month in range(2, 11)),
    ]
    assert_rows(
        counts_df.selectExpr("string(appointment_date)", "appointments"),
        [(day, 1) for day in days],
    )


def test_cloned_session_inherits_parent_config(spark, as_if_large):
    clone = clone_session(spark, {"spark.sql.shuffle.partitions": "3"})
    assert clone.conf.get("spark.sql.autoBroadcastJoinThreshold") == "-1"
    assert (
        clone.conf.get("spark.sql.shuffle.partitions"),
        spark.conf.get("spark.sql.shuffle.partitions"),
    ) == ("3", "8")


def test_monthly_revenue(warehouse, awkward_dir, arriving, run_with_crashes):
    warehouse.adopt_silver(awkward_dir)
    bills_df = arriving("billing")
    run_with_crashes(lambda: totals.track_monthly_revenue(warehouse, bills_df))
    assert_matches_sql(
        totals.monthly_revenue(warehouse).read(),
        streams_sql.MONTHLY_DEPARTMENT_REVENUE,
        awkward_dir,
    )


def test_daily_appointments(warehouse, awkward_dir, arriving, run_with_crashes):
    stream_df = arriving("raw_appointments")
    run_with_crashes(lambda: totals.track_daily_appointments(warehouse, stream_df))
    assert_matches_sql(
        totals.daily_appointments(warehouse).read(),
        streams_sql.DAILY_APPOINTMENTS,
        awkward_dir,
    )


def test_registration_quality(warehouse, awkward_dir, arriving, run_with_crashes):
    stream_df = arriving("raw_patients")
    run_with_crashes(
        lambda: totals.track_registration_quality(warehouse, stream_df, AS_OF)
    )
    assert_matches_sql(
        totals.registration_quality(warehouse).read(),
        streams_sql.REGISTRATION_QUALITY,
        awkward_dir,
    )


def test_bill_matching(warehouse, awkward_dir, arriving, run_with_crashes):
    bills_df = arriving("raw_billing")
    appointments_df = arriving("raw_appointments")
    run_with_crashes(lambda: matching.match_bills(warehouse, bills_df, appointments_df))
    assert_matches_sql(
        matching.get_bill_matches_table(warehouse).read(),
        streams_sql.BILL_MATCHES,
        awkward_dir,
    )
