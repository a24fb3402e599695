"""Integrity checks that validate the stored silver tables against all their schema constraints.

Parquet does not enforce keys or constraints. Loads do, but imported or manually edited tables may violate them.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardflow.operators.frames import union_all, union_labelled
from wardflow.operators.validation import (
    Constraint,
    allowed_values,
    count_violations,
    not_null,
)
from wardflow.plans import entities
from wardflow.plans.entities import Entity
from wardflow.sources.dataset import Tables


def _implied_by_row_rules(today: date) -> dict[str, list[Constraint]]:
    """Return the constraints that loads skip because their row-level validation rules already guarantee them."""
    return {
        "patients": [
            not_null("gender"),
            allowed_values(
                "gender", [*entities.GENDER_SPELLINGS, entities.OTHER_GENDER]
            ),
            not_null("dob"),
            Constraint("dob", "value_range", f"dob > DATE '{today.isoformat()}'"),
        ],
        "doctors": [],
        "appointments": [
            not_null("appointment_date"),
            allowed_values("status", entities.APPOINTMENT_STATUSES),
        ],
        "prescriptions": [not_null("medicine")],
        "billing": [
            not_null("amount"),
            Constraint("amount", "not_negative", "amount < 0"),
            not_null("payment_status"),
            allowed_values("payment_status", entities.PAYMENT_STATUSES),
        ],
    }


def silver_integrity_check(silver: Tables, today: date) -> DataFrame:
    """Return one row per table, column and rule, with its ``violations`` count and the lowest violating key."""
    implied_constraints = _implied_by_row_rules(today)

    def check_entity(entity: Entity) -> DataFrame:
        df = silver[entity.name].withColumn("key", col(entity.key))
        constraints = [
            *map(not_null, [entity.key, *entity.parents]),
            *implied_constraints[entity.name],
            *entity.constraints,
        ]
        duplicates_df = _count_rows_per_value(df, entity.key).filter("rows > 1")
        results = [
            count_violations(df, constraints, "key"),
            _summarize_violations(duplicates_df, entity.key, "unique"),
        ]
        for column, parent in entity.parents.items():
            orphans_df = _count_rows_per_value(df, column).join(
                silver[parent], column, "left_anti"
            )
            results.append(_summarize_violations(orphans_df, column, "foreign_key"))
        return union_all(results)

    entities_by_table = {**entities.ENTITIES, "doctors": entities.DOCTORS_IN_FULL}
    return union_labelled(
        {name: check_entity(entity) for name, entity in entities_by_table.items()},
        "table_name",
    )


def with_imported_rows(silver: Tables, imported_df: DataFrame) -> Tables:
    """Union each silver table with the unvalidated rows that an external system wrote for it."""
    return {
        name: df.union(imported_df.filter(col("table_name") == name).select(df.columns))
        for name, df in silver.items()
    }


def _count_rows_per_value(df: DataFrame, column: str) -> DataFrame:
    non_null_df = df.filter(f"{column} IS NOT NULL")
    return non_null_df.groupBy(column).agg(
        expr("count(*) AS rows"), expr("min(key) AS first_key")
    )


def _summarize_violations(
    violations_df: DataFrame, column: str, rule: str
) -> DataFrame:
    return violations_df.selectExpr(
        f"'{column}' AS column_name",
        f"'{rule}' AS rule_name",
        "coalesce(sum(rows), 0) AS violations",
        "min(first_key) AS first_key",
    )
