"""Audit reports on a load's validation results: rejected rows, their root causes, and ignored updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from wardflow.functions.numbers import percent
from wardflow.operators.frames import union_labelled
from wardflow.operators.joins import lookup
from wardflow.operators.keys import dedupe_first
from wardflow.operators.validation import validate_split
from wardflow.plans.entities import ENTITIES, PARENT_TABLES, Entity
from wardflow.plans.silver import select_valid_rows
from wardflow.sources.dataset import Tables
from wardflow.sources.scratch import stage

# Maps each rule that rejects orphan rows to the foreign key it checks.
_ORPHAN_RULES = {
    "Patient not found": "patient_id",
    "Doctor not found": "doctor_id",
    "Appointment not found": "appointment_id",
    "Invalid or missing appointment_id": "appointment_id",
}


def reject_reason_summary(validated: Tables) -> DataFrame:
    """Count rejects by table, month received and rule, with their percentage of that month's rows."""
    rule_results = {
        name: rows.select("received_at", "rule_name")
        for name, rows in validated.items()
    }
    month = expr("trunc(date(received_at), 'month') AS received_month")
    return (
        union_labelled(rule_results, "table_name")
        .groupBy("table_name", month, "rule_name")
        .agg(expr("count(*) AS rejected"))
        .withColumn(
            "checked",
            F.sum("rejected").over(Window.partitionBy("table_name", "received_month")),
        )
        .filter("rule_name IS NOT NULL")
        .withColumn("reject_rate", percent("rejected", "checked"))
    )


def _rejects_with_missing_parent(entity: Entity, validated: DataFrame) -> DataFrame:
    """Return a table's rejected rows with their id and, for orphans, the missing parent's table and id."""
    branches = [
        f"WHEN rule_name = '{rule}' AND {key} IS NOT NULL THEN struct('{entity.parents[key]}' AS table, {key} AS id)"
        for rule, key in _ORPHAN_RULES.items()
        if key in entity.parents
    ]
    parent_exprs = [f"CASE {' '.join(branches)} END AS sought"] if branches else []
    return validate_split(validated)[1].selectExpr(
        "row_no", "error_reason", f"{entity.key} AS id", *parent_exprs
    )


def reject_root_causes(validated: Tables) -> DataFrame:
    """Trace each orphan row to its root cause: a rejected ancestor row, or a parent that was never received.

    A missing parent has no valid row, so its first row, if any, is among the rejects. If that row is also an
    orphan, the trace continues to its parent. The table hierarchy has three levels, so ``hops`` is at most 2.
    """
    rejects = stage(
        union_labelled(
            {
                name: _rejects_with_missing_parent(ENTITIES[name], rows)
                for name, rows in validated.items()
            },
            "table_name",
        ),
        "rejects",
    )
    rejected_parents = rejects.filter(
        col("table_name").isin(*PARENT_TABLES)
    ).selectExpr(
        "struct(table_name AS table, id) AS root",
        "row_no AS root_row_no",
        "error_reason AS root_reason",
        "sought AS sought_in_turn",
    )
    causes = dedupe_first(rejected_parents, "root", "root_row_no")

    orphans = rejects.filter("sought IS NOT NULL").selectExpr(
        "table_name", "row_no", "sought AS root"
    )
    orphan_roots = lookup(orphans, causes, "root", spread_by="row_no").selectExpr(
        "table_name",
        "row_no",
        "coalesce(sought_in_turn, root) AS root",
        "if(sought_in_turn IS NULL, 1, 2) AS hops",
    )
    return lookup(orphan_roots, causes, "root", spread_by="row_no").selectExpr(
        "table_name",
        "row_no",
        "root.table AS root_table",
        "root.id AS root_id",
        "root_row_no",
        "root_reason",
        "hops",
    )


def ignored_update_report(validated: Tables, silver: Tables) -> DataFrame:
    """Report valid rows that differ from the silver record for their key, with the ``changed_columns``.

    Loads are first-write-wins, so these updates are silently skipped. ``silver`` may be a snapshot from
    before or after the load.
    """

    def find_ignored_updates(entity: Entity) -> DataFrame:
        key, *value_cols = entity.stored_columns
        values_sql = f"struct({', '.join(value_cols)})"
        valid_rows = select_valid_rows(entity, validated[entity.name])
        deduped = dedupe_first(
            valid_rows.selectExpr(key, "row_no", f"{values_sql} AS first"),
            key,
            "row_no",
            "copies",
        )
        existing = silver[entity.name].selectExpr(key, f"{values_sql} AS stored")
        # Most keys are new and occur only once. They cannot conflict, so filter them out early.
        candidates = (
            deduped.join(existing, key, "left")
            .filter("copies > 1 OR stored IS NOT NULL")
            .selectExpr(key, "coalesce(stored, first) AS kept")
        )
        changed_sql = ", ".join(
            f"if({name} <=> kept.{name}, NULL, '{name}')" for name in value_cols
        )
        return (
            lookup(valid_rows, candidates, key, spread_by="row_no", how="inner")
            .selectExpr(
                "row_no",
                f"{key} AS record_id",
                f"concat_ws(',', {changed_sql}) AS changed_columns",
            )
            .filter("changed_columns != ''")
        )

    return union_labelled(
        {name: find_ignored_updates(ENTITIES[name]) for name in validated}, "table_name"
    )
