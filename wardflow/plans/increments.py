"""Incremental updates for the additive marts, which consist of sums and counts.

Aggregating only the new rows and adding that delta to the stored mart is equivalent to a full rebuild. The exception
is late-arriving parents: a mart excludes rows with a missing parent, and must include them once the parent arrives.
Gold therefore stores those few *pending* rows, with the marts that have yet to count them in ``owed_to``, and each
update rechecks them instead of scanning all existing rows.
"""

from __future__ import annotations

from collections.abc import Callable, Collection
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from wardflow import schemas
from wardflow.functions.numbers import total
from wardflow.operators.joins import lookup
from wardflow.operators.key_sets import compare_keys
from wardflow.operators.sizes import fits_broadcast
from wardflow.plans.marts import (
    PAID,
    PENDING,
    Mart,
    completion_counts,
    completion_rate,
    month_year,
)
from wardflow.schemas import LONG, TOTAL
from wardflow.sources.dataset import Tables
from wardflow.sources.scratch import stage

# Additive marts that need no joins. Distinct counts, rankings and ages are not additive, so
# doctor_performance and patient_insights are listed neither here nor in _PARENT_JOIN_SPECS.
_PARENT_INDEPENDENT_MARTS = {
    "revenue_by_payment_method",
    "total_revenue",
    "medicine_utilization",
    "appointments_summary",
    "total_patients",
    "dashboard_summary",
}


@dataclass(frozen=True)
class _ParentJoinSpec:
    """Incremental update spec for a mart that joins a child ``table`` to a ``parent``.

    ``rows`` is a SQL filter on the child table, and ``change`` aggregates the matched rows into the mart's delta.
    """

    table: str
    rows: str
    parent: str
    change: Callable[[DataFrame], DataFrame]


def _sum_amounts_by(name: str, *group_cols: str) -> Callable[[DataFrame], DataFrame]:
    return lambda bills_df: bills_df.groupBy(*group_cols).agg(
        total("amount").alias(name)
    )


def _count_completions_by(role: str) -> Callable[[DataFrame], DataFrame]:
    return lambda appointments_df: appointments_df.groupBy(
        f"{role}_id", f"{role}_name"
    ).agg(*completion_counts())


_PARENT_JOIN_SPECS = {
    "revenue_by_department": _ParentJoinSpec(
        "billing", PAID, "doctor", _sum_amounts_by("total_revenue", "department")
    ),
    "revenue_monthly": _ParentJoinSpec(
        "billing", PAID, "appointment", _sum_amounts_by("total_revenue", "month_year")
    ),
    "outstanding_revenue": _ParentJoinSpec(
        "billing",
        PENDING,
        "patient",
        _sum_amounts_by("pending_amount", "patient_id", "patient_name"),
    ),
    "appointment_utilization_doctor": _ParentJoinSpec(
        "appointments", "true", "doctor", _count_completions_by("doctor")
    ),
    "appointment_utilization_patient": _ParentJoinSpec(
        "appointments", "true", "patient", _count_completions_by("patient")
    ),
}


def child_tables(marts: Collection[str]) -> list[str]:
    """Return the names of the tables that any of ``marts`` joins to a parent."""
    return sorted(
        {spec.table for name, spec in _PARENT_JOIN_SPECS.items() if name in marts}
    )


def tag_pending_marts(table: str, rows: DataFrame, marts: Collection[str]) -> DataFrame:
    """Add an ``owed_to`` array to new child ``rows``, listing the ``marts`` whose filter each row matches."""
    specs = {
        name: spec
        for name, spec in _PARENT_JOIN_SPECS.items()
        if name in marts and spec.table == table
    }
    tags_sql = ", ".join(
        f"if({spec.rows}, '{name}', NULL)" for name, spec in specs.items()
    )
    return rows.selectExpr("*", f"array_compact(array({tags_sql})) AS owed_to")


def with_parents(table: str, tagged_df: DataFrame, silver: Tables) -> DataFrame:
    """Enrich tagged rows with the parent columns the marts need, setting ``has_<parent>`` for each matched parent."""
    parents = {
        "appointment": silver["appointments"].select(
            "appointment_id", "doctor_id", month_year()
        ),
        "doctor": silver["doctors"].selectExpr(
            "doctor_id", "name AS doctor_name", "specialization AS department"
        ),
        "patient": silver["patients"].selectExpr("patient_id", "name AS patient_name"),
    }
    enriched_df = tagged_df
    for parent, parent_df in parents.items():
        if f"{parent}s" != table:
            key = f"{parent}_id"
            lookup_df = parent_df.selectExpr("*", f"true AS has_{parent}")
            enriched_df = lookup(
                enriched_df,
                lookup_df,
                key,
                spread_by=tagged_df.columns[0],
                skew_of=tagged_df if key in tagged_df.columns else None,
            )
    return enriched_df


def find_pending_rows(table: str, silver: Tables, marts: Collection[str]) -> DataFrame:
    """Scan a whole child table for pending rows (see :func:`filter_still_pending`).

    If the table is too large to broadcast, only its orphan rows are joined to the parents.
    """
    candidates_df = (
        silver[table] if fits_broadcast(silver[table]) else _find_orphans(table, silver)
    )
    return filter_still_pending(
        table,
        with_parents(table, tag_pending_marts(table, candidates_df, marts), silver),
    )


def _find_orphans(table: str, silver: Tables) -> DataFrame:
    """Find child rows with a missing direct or indirect parent by comparing key sets."""
    child_df = silver[table]
    appointments_df = silver["appointments"]
    missing_doctors = {
        "doctor_id": compare_keys(
            appointments_df, silver["doctors"], "doctor_id"
        ).absent()
    }
    missing_patients = {
        "patient_id": compare_keys(child_df, silver["patients"], "patient_id").absent()
    }
    if table == "appointments":
        return _filter_unresolved_references(
            child_df, missing_doctors | missing_patients
        )
    no_doctor_df = _filter_unresolved_references(
        appointments_df.select("appointment_id", "doctor_id"), missing_doctors
    ).select("appointment_id")
    unresolved_ids_df = (
        compare_keys(child_df, appointments_df, "appointment_id")
        .absent()
        .union(no_doctor_df)
        .distinct()
    )
    return _filter_unresolved_references(
        child_df,
        missing_patients | {"appointment_id": stage(unresolved_ids_df, "dead-ends")},
    )


def _filter_unresolved_references(
    rows: DataFrame, unresolved_keys: Tables
) -> DataFrame:
    """Return the rows where any of the given foreign keys is null or listed in ``unresolved_keys``."""
    flagged_df = rows
    for key, values_df in unresolved_keys.items():
        lookup_df = values_df.selectExpr(key, f"true AS {key}_listed")
        flagged_df = lookup(
            flagged_df, lookup_df, key, spread_by=rows.columns[0], skew_of=rows
        )
    is_orphan = " OR ".join(f"{key} IS NULL OR {key}_listed" for key in unresolved_keys)
    return stage(flagged_df.filter(is_orphan).select(*rows.columns), "orphans")


def filter_still_pending(table: str, enriched_df: DataFrame) -> DataFrame:
    """Filter the output of :func:`with_parents` to rows still missing a parent that at least one mart needs."""
    missing_parent_cases = " ".join(
        f"WHEN '{name}' THEN has_{spec.parent} IS NULL"
        for name, spec in _PARENT_JOIN_SPECS.items()
        if spec.table == table
    )
    tagged_df = enriched_df.selectExpr(
        *schemas.SILVER[table].names,
        f"filter(owed_to, to -> CASE to {missing_parent_cases} END) AS owed_to",
    )
    return tagged_df.filter("size(owed_to) > 0")


def merge_or_rebuild_mart(
    mart: Mart,
    stored_df: DataFrame,
    increments: Tables,
    enriched: Tables,
    silver: Tables,
    today: date,
) -> DataFrame:
    """Merge the delta into ``stored_df`` if the mart is additive; otherwise rebuild the mart from ``silver``.

    ``increments`` holds each table's new rows; ``enriched`` holds the new and pending rows after :func:`with_parents`.
    """
    if mart.name in _PARENT_INDEPENDENT_MARTS:
        delta_df = mart.build(increments, today)
    elif spec := _PARENT_JOIN_SPECS.get(mart.name):
        delta_df = spec.change(
            enriched[spec.table].filter(
                f"has_{spec.parent} AND array_contains(owed_to, '{mart.name}')"
            )
        )
    else:
        return mart.build(silver, today)
    sum_cols = [
        field.name
        for field in mart.schema
        if field.dataType in (LONG, TOTAL) and not field.name.endswith("_id")
    ]
    group_cols = [
        name for name in mart.schema.names if name not in (*sum_cols, "completion_rate")
    ]
    combined_df = stored_df.unionByName(delta_df, allowMissingColumns=True)
    merged_df = combined_df.groupBy(group_cols).agg(
        *(F.sum(name).alias(name) for name in sum_cols)
    )
    return (
        merged_df.select("*", completion_rate())
        if "completion_rate" in mart.schema.names
        else merged_df
    )
