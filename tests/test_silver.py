"""Tests for the silver load: rule precedence, first-write-wins deduplication, the reject log, and reruns.

All records are synthetic, and the invalid values are intentional.
"""

import json
from datetime import date, datetime
from decimal import Decimal

import pytest
from pyspark import TaskContext

from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
    write_dataset,
)
from wardflow import schemas
from wardflow.plans import history
from wardflow.plans.entities import BILLING, DOCTORS, DOCTORS_IN_FULL, PATIENTS
from wardflow.plans.integrity import silver_integrity_check
from wardflow.plans.silver import (
    ConstraintViolation,
    dq_counts,
    load_silver,
    upsert_silver,
)
from wardflow.plans.warehouse import Run
from wardflow.queries import loading, loading_sql, reports, reports_sql
from wardflow.sources.dataset import raw_tables, silver_tables

TODAY = date(2025, 1, 1)


@pytest.fixture
def bronze(spark, tmp_path_factory):
    """Return a factory that builds bronze tables from entity rows, with row numbers starting at 1."""

    def build(**tables):
        raw = {
            f"raw_{name}": [
                (row_no, *row, datetime(2024, 1, 1))
                for row_no, row in enumerate(rows, start=1)
            ]
            for name, rows in tables.items()
        }
        return raw_tables(
            spark, write_dataset(tmp_path_factory.mktemp("bronze"), **raw)
        )

    return build


def patient(key, name="Ann", dob="1990-01-01"):
    return key, name, "f", dob, None, "0123"


def doctor(key, experience="5", availability="Available"):
    return key, "Dr. Bo", "Heart", experience, "Ward", availability


def read_reject_log(warehouse):
    return warehouse.reject_log.read().select("table_name", "row_no", "error_reason")


def test_keeps_first_valid_row_per_key_across_loads(warehouse, bronze):
    rows = [
        patient("1", "Unborn", "2025-01-02"),
        patient("01", "First", "2025-01-01"),
        patient("+1", "Second"),
    ]
    result = load_silver(warehouse, bronze(patients=rows), Run(TODAY), [PATIENTS])[
        "patients"
    ]
    assert (result.checked, result.loaded, result.rejected, result.inserted) == (
        3,
        2,
        1,
        1,
    )

    next_result = load_silver(
        warehouse, bronze(patients=[patient("1", "Third")]), Run(TODAY), [PATIENTS]
    )["patients"]
    assert next_result.inserted == 0
    assert collect_sorted_rows(warehouse.silver()["patients"]) == [
        (1, "First", "F", TODAY, None, "0123")
    ]


def test_rejects_cascade_and_report_first_failed_rule(warehouse, bronze):
    tables = bronze(
        patients=[patient("1"), patient("2", dob="never"), patient(None, None)],
        doctors=[doctor("1"), doctor("2", "-1"), doctor("3", None)],
        appointments=[
            ("1", "1", "1", "2031-01-01", "COMPLETED"),
            ("2", "002", "2", "2024-01-01", "no show"),
            ("3", "9", "9", "2021-02-30", "no show"),
        ],
        prescriptions=[
            ("1.0", "1.0", " Aa ", None, "as needed"),
            ("2", "2.0", "", None, None),
        ],
        billing=[
            ("1", "1", "2", "5", "Paid", "cash"),
            ("2", "9", "1", "-0.001", "Paid", None),
        ],
    )
    load_silver(warehouse, tables, Run(TODAY))
    assert_rows(
        read_reject_log(warehouse),
        [
            ("patients", 2, "Invalid DOB"),
            ("patients", 3, "Invalid patient_id: None"),
            ("doctors", 2, "Negative experience not allowed"),
            ("doctors", 3, "Invalid years_experience: None"),
            ("appointments", 2, "Patient 2 not found in silver.patients"),
            ("appointments", 3, "Invalid appointment_date"),
            ("prescriptions", 2, "Invalid or missing appointment_id: 2.0"),
            ("billing", 1, "Appointment 2 not found in silver.appointments"),
            ("billing", 2, "Negative billing amount"),
        ],
    )
    assert collect_sorted_rows(warehouse.silver()["prescriptions"]) == [
        (1, 1, "Aa", None, None)
    ]


def test_reject_log_is_idempotent_on_retry_and_appends_on_new_run(warehouse, bronze):
    tables = bronze(patients=[patient("x"), patient("x")])
    first_run = Run(TODAY)
    for run in (first_run, first_run, Run(TODAY)):
        load_silver(warehouse, tables, run, [PATIENTS])
    counts_df = warehouse.reject_log.read().selectExpr(
        "count(*)",
        "count(DISTINCT reject_id)",
        "count(DISTINCT run_id)",
        "count(rejected_at)",
    )
    assert collect_sorted_rows(counts_df) == [(4, 4, 2, 4)]


def test_task_retries_do_not_drop_or_duplicate_rows(
    spark, warehouse, awkward_dir, as_if_large
):
    def fail_on_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("executor lost")

    raw = raw_tables(spark, awkward_dir)
    flaky_tables = {
        name: df.mapInArrow(fail_on_first_attempt, df.schema)
        for name, df in raw.items()
    }
    results = load_silver(warehouse.adopt_silver(awkward_dir), flaky_tables, Run(TODAY))
    assert_matches_sql(
        dq_counts(warehouse, results), loading_sql.QUALITY_COUNTS, awkward_dir
    )
    assert warehouse.reject_log.read().count() == sum(
        result.rejected for result in results.values()
    )


def test_fail_on_violation_aborts_load(warehouse, bronze):
    tables = bronze(patients=[patient("1"), patient("2", name=None)])
    with pytest.raises(ConstraintViolation, match="silver.patients"):
        load_silver(warehouse, tables, Run(TODAY), [PATIENTS], fail_on_violation=True)
    assert warehouse.silver()["patients"].isEmpty()


def test_aborted_load_logs_rejects_for_committed_tables(warehouse, bronze):
    tables = bronze(
        patients=[patient("1"), patient("one")],
        doctors=[("1", "Dr. Bo", "Heart", "5", None, None)],
        appointments=[
            ("1", "1", "1", "2024-01-01", "Completed"),
            ("2", "1", "1", "never", "Completed"),
        ],
        billing=[("1", "1", "1", "5", "Paid", "Barter")],
    )
    with pytest.raises(ConstraintViolation, match="silver.billing"):
        load_silver(warehouse, tables, Run(TODAY), fail_on_violation=True)
    assert_rows(
        warehouse.reject_log.read().select("table_name", "row_no"),
        [("patients", 2), ("appointments", 2)],
    )


def test_history_handles_late_and_replayed_records(spark, warehouse, awkward_dir):
    raw_df = raw_tables(spark, awkward_dir)["patients"]
    for batch_filter in ("row_no % 2 = 0", "true", "row_no % 3 = 0"):
        history.initialize_history(
            warehouse, silver_tables(spark, awkward_dir)["patients"]
        )
        history.update_history(warehouse, raw_df.filter(batch_filter), Run(TODAY))
    assert_matches_sql(
        history.patient_history(warehouse).read(),
        loading_sql.PATIENT_VERSIONS,
        awkward_dir,
    )
    assert not warehouse.reject_log.read().isEmpty()


def test_history_update_writes_only_affected_patients(
    spark, warehouse, bronze, sample_dir
):
    patients_df = silver_tables(spark, sample_dir)["patients"]
    history.initialize_history(warehouse, patients_df)
    changed_df = bronze(patients=[patient(str(patients_df.first().patient_id))])[
        "patients"
    ]
    history.update_history(warehouse, changed_df, Run(TODAY))
    history_table = history.patient_history(warehouse)
    patient_count = patients_df.count()
    assert [batch.facts["rows"] for batch in history_table.batches()] == [
        patient_count,
        2,
    ]

    versions = collect_sorted_rows(history_table.read())
    history.compact_history(warehouse, Run(TODAY))
    assert [batch.facts["rows"] for batch in history_table.batches()] == [
        patient_count + 1
    ]
    assert collect_sorted_rows(history_table.read()) == versions


@pytest.mark.parametrize(
    ("entity", "stored"),
    [
        (DOCTORS, [(1, None, None, None), (2, None, None, None)]),
        (DOCTORS_IN_FULL, [(1, 5, "Ward", "Available")]),
    ],
)
def test_optional_doctor_columns_are_stored_and_validated_only_when_enabled(
    warehouse, bronze, entity, stored
):
    load_silver(
        warehouse,
        bronze(doctors=[doctor("1"), doctor("2", availability="away")]),
        Run(TODAY),
        [entity],
    )
    assert (
        collect_sorted_rows(
            warehouse.silver()["doctors"].drop("name", "specialization")
        )
        == stored
    )


def test_upsert_keeps_last_valid_row_and_is_idempotent(warehouse, bronze):
    tables = bronze(
        patients=[patient("1")],
        doctors=[doctor("1")],
        appointments=[("1", "1", "1", "2024-01-01", "Completed")],
        billing=[
            ("1", "1", "1", "5", "Pending", "Cash"),
            ("1", "1", "1", "5", "Paid", None),
            ("1",) + (None,) * 5,
        ],
    )
    load_silver(warehouse, tables, Run(TODAY))
    for change_type in ("updated", "unchanged"):
        merged_df = upsert_silver(warehouse, BILLING, tables["billing"], Run(TODAY))
        assert collect_sorted_rows(merged_df.select("change_type")) == [(change_type,)]
        assert collect_sorted_rows(warehouse.silver()["billing"]) == [
            (1, 1, 1, Decimal(5), "Paid", None)
        ]


def test_loaded_tables_pass_integrity_check(spark, warehouse, awkward_dir):
    load_silver(warehouse, raw_tables(spark, awkward_dir), Run(TODAY))
    assert not warehouse.silver()["appointments"].isEmpty()
    assert (
        collect_sorted_rows(
            silver_integrity_check(warehouse.silver(), TODAY).filter("violations > 0")
        )
        == []
    )


def test_integrity_check_covers_constraints_not_enforced_by_parquet(spark, tmp_path):
    data_dir = write_dataset(
        tmp_path,
        patients=[
            (1, "Ann", "F", TODAY, None, None),
            (1, None, "x", date(2030, 1, 1), None, None),
        ],
        appointments=[
            (7, 1, 3, TODAY, None),
            (8, 1, 3, TODAY, "Done"),
            (9, 1, None, TODAY, None),
        ],
        billing=[(4, 1, 7, Decimal(-1), "Paid", None)],
    )
    assert_rows(
        reports.silver_integrity_check(spark, data_dir).filter("violations > 0"),
        [
            ("patients", "patient_id", "unique", 2, 1),
            ("patients", "name", "not_null", 1, 1),
            ("patients", "gender", "allowed_values", 1, 1),
            ("patients", "dob", "value_range", 1, 1),
            ("appointments", "doctor_id", "foreign_key", 2, 7),
            ("appointments", "doctor_id", "not_null", 1, 9),
            ("appointments", "status", "allowed_values", 1, 8),
            ("billing", "amount", "not_negative", 1, 4),
        ],
    )


def test_integrity_check_combines_imported_and_existing_rows(spark, sample_dir):
    violations_df = reports.imported_integrity_check(spark, sample_dir).filter(
        "table_name = 'billing'"
    )
    assert_matches_sql(
        violations_df.filter("rule_name IN ('unique', 'foreign_key')").select(
            "column_name", "violations"
        ),
        reports_sql.IMPORTED_BILL_KEY_VIOLATIONS,
        sample_dir,
    )


def test_reject_log_preserves_raw_values(spark, data_dir):
    expected = {}
    with connect_duckdb(data_dir) as connection:
        for name, schema in schemas.SILVER.items():
            outcomes_sql = f"WITH {loading_sql.SILVER_LOAD} SELECT r, error_reason FROM outcome_{name}"
            for raw, reason in connection.sql(
                f"{outcomes_sql} WHERE outcome = 'rejected'"
            ).fetchall():
                expected[name, raw["row_no"]] = {
                    column: raw[column] for column in schema.names
                }, reason
    actual = collect_sorted_rows(loading.quarantine_rejects(spark, data_dir))
    assert len(actual) == len(expected)
    assert {
        (name, row_no): (json.loads(data), reason)
        for name, row_no, data, reason in actual
    } == expected


def test_incremental_runs_build_on_previous_state(spark, data_dir):
    expected = []
    with connect_duckdb(data_dir) as connection:
        for run_no, cutoff in enumerate(
            ["2024-05-01", "2024-09-01", "9999-01-01"], start=1
        ):
            for name in schemas.TABLE_NAMES:
                source = connection.read_parquet(f"{data_dir}/raw_{name}.parquet")
                source.filter(f"received_at < '{cutoff}'").create_view(f"raw_{name}")
            expected += [
                (run_no, *row)
                for row in connection.sql(loading_sql.QUALITY_COUNTS).fetchall()
            ]
            for name in schemas.TABLE_NAMES:
                connection.sql(
                    f"WITH {loading_sql.SILVER_LOAD} FROM loaded_{name}"
                ).create(f"{name}_{run_no}")
            for name in schemas.TABLE_NAMES:
                connection.table(f"{name}_{run_no}").create_view(name)
    assert_rows(loading.silver_incremental_runs(spark, data_dir), expected)
