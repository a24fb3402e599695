"""Data quality reports on the bronze layer, for review before a load."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from wardflow.functions.numbers import is_negative_number
from wardflow.operators.columns import profile_text_columns
from wardflow.operators.frames import union_all, union_labelled
from wardflow.operators.keys import without_keys_of
from wardflow.operators.validation import count_violations
from wardflow.plans.entities import ENTITIES, PARENT_TABLES, Entity
from wardflow.sources.dataset import Tables

# Maps each standardised text column to its table.
STANDARDISED_COLUMNS = {
    "gender": "patients",
    "status": "appointments",
    "payment_status": "billing",
    "medicine": "prescriptions",
}


def raw_column_profile(bronze: Tables) -> DataFrame:
    """Profile every bronze column for missing, blank, distinct and longest values."""
    profiles = {
        name: profile_text_columns(bronze[name], entity.columns)
        for name, entity in ENTITIES.items()
    }
    return union_labelled(profiles, "table_name")


def standardize_text_values(bronze: Tables) -> DataFrame:
    """Return each raw categorical value with its standardised form (null if invalid) and row count."""
    value_mappings = {
        column: bronze[table]
        .groupBy(col(column).alias("raw_value"))
        .agg(expr("count(*) AS row_count"))
        .select(
            "raw_value",
            ENTITIES[table].parsers[column]("raw_value").alias("clean_value"),
            "row_count",
        )
        for column, table in STANDARDISED_COLUMNS.items()
    }
    return union_labelled(value_mappings, "column_name")


def range_check(bronze: Tables, today: date) -> DataFrame:
    """Find rows with a future birth date, negative experience or a negative amount, regardless of other errors."""
    checks = {
        "patients": ("dob", col("dob") > today),
        "doctors": ("years_experience", col("years_experience") < 0),
        "billing": ("amount", is_negative_number("raw.amount")),
    }
    violations = {
        name: ENTITIES[name]
        .parse(bronze[name])
        .filter(out_of_range)
        .selectExpr(
            "row_no", f"'{column}' AS column_name", f"raw.{column} AS raw_value"
        )
        for name, (column, out_of_range) in checks.items()
    }
    return union_labelled(violations, "table_name")


def constraint_check(bronze: Tables) -> DataFrame:
    """Count the rows that violate each table constraint. Unlike a load, this evaluates every rule independently."""
    violations = {
        name: count_violations(entity.parse(bronze[name]), entity.constraints, "row_no")
        for name, entity in ENTITIES.items()
        if entity.constraints
    }
    return union_labelled(violations, "table_name")


def foreign_key_check(bronze: Tables, silver: Tables) -> DataFrame:
    """Find bronze foreign keys with no parent in silver. ``awaiting_load`` is false if bronze has no parent either."""

    def select_parent_ids(name: str, column: str) -> DataFrame:
        return bronze[name].select(
            ENTITIES[name].parsers[column](column).alias("parent_id")
        )

    def find_missing_parents(parent: Entity) -> DataFrame:
        children = [
            name for name, child in ENTITIES.items() if parent.key in child.parents
        ]
        ids = union_labelled(
            {
                name: select_parent_ids(name, parent.key)
                for name in (parent.name, *children)
            },
            "source",
        )
        map_entries = ", ".join(
            f"'{name}', count_if(source = '{name}')" for name in children
        )
        reference_counts = ids.groupBy("parent_id").agg(
            expr(f"map({map_entries}) AS per_child"),
            expr(f"bool_or(source = '{parent.name}') AS awaiting_load"),
            expr("count(parent_id) AS readable"),
        )
        existing_keys = silver[parent.name].selectExpr(f"{parent.key} AS parent_id")
        return (
            without_keys_of(
                reference_counts.filter("readable > 0"), existing_keys, ["parent_id"]
            )
            .selectExpr(
                "*",
                "explode(per_child) AS (child_table, child_rows)",
                f"'{parent.key}' AS column_name",
            )
            .filter("child_rows > 0")
            .select(
                "child_table", "column_name", "parent_id", "child_rows", "awaiting_load"
            )
        )

    return union_all(find_missing_parents(ENTITIES[name]) for name in PARENT_TABLES)
