"""Type 2 slowly changing dimension (SCD2) of patient attributes, for point-in-time reporting.

Every valid patient record is retained, and the history is derived from those records. A load therefore recomputes
and writes versions only for patients with new records, late-arriving records are ordered correctly, and duplicate
records have no effect.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import lit, struct

from wardflow import schemas
from wardflow.operators.joins import lookup
from wardflow.operators.keys import dedupe_first, without_keys_of
from wardflow.operators.ordering import number_rows, consecutive_pairs
from wardflow.plans.entities import PATIENTS
from wardflow.plans.silver import quarantine_rejects, validate_and_store
from wardflow.plans.warehouse import Run, Warehouse
from wardflow.schemas import BOOLEAN, INT, LONG, UTC_TIMESTAMP, schema
from wardflow.sources.scratch import stage
from wardflow.sources.store import Batch, Table

_DETAILS = {column.name: column.dataType for column in schemas.SILVER["patients"][1:]}
_RECORDS = schema(patient_id=LONG, **_DETAILS, received_at=UTC_TIMESTAMP, row_no=LONG)
_VERSIONS = schema(
    patient_id=LONG,
    version_no=INT,
    **_DETAILS,
    valid_from=UTC_TIMESTAMP,
    valid_to=UTC_TIMESTAMP,
    is_current=BOOLEAN,
    load_no=INT,
)


class History(Table):
    """Merge-on-read table of patient versions. A load's rows for a patient supersede those of earlier loads."""

    def restate(self, versions_df: DataFrame, label: str) -> Batch:
        """Append the full history of the given patients, once per label. Other patients' rows are not rewritten."""
        return self.append(
            versions_df.withColumn("load_no", lit(len(self.batches()))), label
        )

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Return each patient's versions from their latest load, optionally limited to the given batches."""
        versions_df = super().read(batches)
        last_load_df = (
            versions_df.filter("load_no IS NOT NULL")
            .groupBy("patient_id")
            .agg(F.max("load_no").alias("last_load"))
        )
        joined_df = lookup(
            versions_df, last_load_df, "patient_id", spread_by="version_no"
        )
        return joined_df.filter("load_no <=> last_load").drop("load_no", "last_load")


def patient_history(warehouse: Warehouse) -> History:
    """Return the history table, with one row per patient and version.

    ``valid_from`` is null for the initial values, and ``valid_to`` is null for current ones.
    """
    return History(warehouse.spark, f"{warehouse.root}/history/patients", _VERSIONS)


def _records_table(warehouse: Warehouse) -> Table:
    return warehouse.table("history/patient_records", _RECORDS)


def initialize_history(warehouse: Warehouse, patients_df: DataFrame) -> None:
    """Seed version 1 of each patient from the typed ``patients_df``. No-op if the history is already initialized."""
    if not patient_history(warehouse).batches():
        _records_table(warehouse).append(patients_df, "start")
        patient_history(warehouse).append(
            patients_df.selectExpr("*", "1 AS version_no", "true AS is_current"),
            "start",
        )


def update_history(warehouse: Warehouse, bronze_df: DataFrame, run: Run) -> None:
    """Validate raw patient rows, quarantine the rejects, and update the history from the valid rows.

    Records are keyed and ordered by ``received_at`` and ``row_no``. A record that differs from the previous one
    closes that version and opens the next, even if it reverts to earlier values or the version had zero duration.
    After a failure, retry with the same ``run``.
    """
    validated_df = validate_and_store(warehouse, PATIENTS, bronze_df, run).rows
    quarantine_rejects(warehouse, {PATIENTS.name: validated_df}, run)
    records_table = _records_table(warehouse)
    history = patient_history(warehouse)
    new_records_df = without_keys_of(
        validated_df.filter("rule_name IS NULL"),
        records_table.read(),
        ["received_at", "row_no"],
    )
    new_batch = records_table.append(new_records_df, run.run_id)
    if new_batch.facts["rows"]:
        affected_ids_df = (
            records_table.read([new_batch]).select("patient_id").distinct()
        )
        affected_records_df = lookup(
            records_table.read(),
            affected_ids_df,
            "patient_id",
            spread_by="row_no",
            how="left_semi",
        )
        history.restate(_build_versions(affected_records_df), run.run_id)


def compact_history(warehouse: Warehouse, run: Run) -> None:
    """Rewrite the history without superseded rows, so that readers no longer have to filter them out."""
    history = patient_history(warehouse)
    batches = history.batches()
    if len(batches) > 1:
        history.replace(history.read(batches), f"{run.run_id}-compacted", batches)


def _build_versions(records_df: DataFrame) -> DataFrame:
    """Derive SCD2 versions from patient records.

    Records are paired and numbered in range-partitioned blocks, so this scales to any number of records per patient.
    """
    arrivals_df = stage(
        records_df.select(
            "patient_id",
            struct("received_at", "row_no").alias("arrival"),
            struct(
                "patient_id",
                "received_at",
                "row_no",
                struct(*_DETAILS).alias("details"),
            ).alias("record"),
        ),
        "patient-records",
    )
    first_records_df = dedupe_first(arrivals_df, "patient_id", "arrival").select(
        "record.*"
    )
    changes_df = consecutive_pairs(
        arrivals_df, "patient_id", ["arrival"], "record"
    ).filter("earlier.details != later.details")
    version_starts_df = stage(
        first_records_df.union(changes_df.select("later.*")), "opening-records"
    )
    versions_df = number_rows(
        version_starts_df,
        ["received_at", "row_no"],
        "version_no",
        within=["patient_id"],
    )
    version_ends_df = versions_df.selectExpr(
        "patient_id", "version_no - 1 AS version_no", "received_at AS valid_to"
    )
    return versions_df.join(
        version_ends_df, ["patient_id", "version_no"], "left"
    ).selectExpr(
        "patient_id",
        "int(version_no) AS version_no",
        "details.*",
        "received_at AS valid_from",
        "valid_to",
        "valid_to IS NULL AS is_current",
    )
