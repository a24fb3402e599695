"""Ordered row-level validation rules, table constraints and foreign key checks."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, elt, expr, lit, when

from wardflow.functions.text import sql_list, sql_text
from wardflow.operators.joins import find_hot_keys, lookup
from wardflow.operators.key_sets import KeyOverlap, compare_keys, should_compare_bitmaps


@dataclass(frozen=True)
class Rule:
    """A validation rule that rejects rows where ``fails`` is true; null counts as a pass.

    ``name`` is a fixed label for reporting. ``reason`` may include row values and defaults to the name.
    """

    name: str
    fails: Column
    reason: Column | None = None


@dataclass(frozen=True)
class Constraint:
    """A table constraint on one typed column. ``broken`` is an SQL predicate that is true for violations."""

    column: str
    kind: str
    broken: str

    def as_rule(self) -> Rule:
        """Return a rule that rejects rows violating this constraint."""
        return Rule(f"{CONSTRAINT_PREFIX}{self.column}", expr(self.broken))


CONSTRAINT_PREFIX = "Constraint: "


def not_null(column: str) -> Constraint:
    """Require a non-null value. Empty strings are allowed."""
    return Constraint(column, "not_null", f"{column} IS NULL")


def max_length(column: str, max_chars: int) -> Constraint:
    """Limit a string to ``max_chars`` Unicode characters."""
    return Constraint(column, "max_length", f"char_length({column}) > {max_chars}")


def value_range(
    column: str, low: int | None = None, high: int | Decimal | None = None
) -> Constraint:
    """Require a number to be within the given inclusive bounds."""
    conditions = [
        f"{column} {op} {bound}"
        for op, bound in (("<", low), (">", high))
        if bound is not None
    ]
    return Constraint(column, "value_range", " OR ".join(conditions))


def allowed_values(column: str, values: Sequence[str]) -> Constraint:
    """Require a string to be null or an exact match for one of ``values``."""
    return Constraint(column, "allowed_values", f"{column} NOT IN {sql_list(values)}")


def apply_rules(rows: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the ``rule_name`` and ``error_reason`` of the first rule each row fails, or null if all pass."""
    rule_no = coalesce(
        *(when(rule.fails, index) for index, rule in enumerate(rules, start=1))
    )
    names = [lit(rule.name) for rule in rules]
    reasons = [
        name if rule.reason is None else rule.reason for rule, name in zip(rules, names)
    ]
    failed_rule_no = col("_rule_no")
    return (
        rows.withColumn("_rule_no", rule_no)
        .withColumns(
            {
                "rule_name": when(
                    failed_rule_no.isNotNull(), elt(failed_rule_no, *names)
                ),
                "error_reason": when(
                    failed_rule_no.isNotNull(), elt(failed_rule_no, *reasons)
                ),
            }
        )
        .drop("_rule_no")
    )


def validate_split(validated: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split the output of :func:`apply_rules` into valid and rejected rows. Each row is in exactly one result."""
    return validated.filter("rule_name IS NULL"), validated.filter(
        "rule_name IS NOT NULL"
    )


def mark_known_keys(
    rows: DataFrame,
    parents: Mapping[str, DataFrame],
    *,
    spread_by: str,
    compared: Mapping[str, KeyOverlap] | None = None,
) -> DataFrame:
    """Add a ``<key>_known`` column for each foreign key: true if the key exists in its parent table, else null.

    When both sides are large, rows are joined only to the keys missing from the parent, which avoids a shuffle
    as long as those keys can be broadcast. ``compared`` supplies precomputed key overlaps to reuse.
    """
    get_hot_keys = cache(lambda: find_hot_keys(rows, *([key] for key in parents)))
    lookup_keys = partial(lookup, spread_by=spread_by, skew_of=rows, hot=get_hot_keys)
    flagged = rows
    for key, parent in parents.items():
        overlap = (compared or {}).get(key)
        if not overlap and should_compare_bitmaps(rows, parent.select(key), key):
            overlap = compare_keys(rows, parent, key)
        if overlap and overlap.is_unique:
            missing_keys = overlap.absent_set()
            if missing_keys.is_small:
                flagged = missing_keys.mark(
                    flagged.select(key, *flagged.drop(key).columns), "_absent"
                )
            else:
                flagged = lookup_keys(
                    flagged, overlap.absent().selectExpr(key, "true AS _absent"), key
                )
            is_known = expr(f"if({key} IS NULL OR _absent, NULL, true)")
            flagged = flagged.withColumn(f"{key}_known", is_known).drop("_absent")
        else:
            flagged = lookup_keys(
                flagged, parent.selectExpr(key, f"true AS {key}_known"), key
            )
    return flagged


def count_violations(
    rows: DataFrame, constraints: Sequence[Constraint], row_id: str
) -> DataFrame:
    """Return one row per constraint with its ``violations`` count and lowest violating ``row_id``, in one pass."""
    metrics_sql = ", ".join(
        f"""struct({sql_text(constraint.column)} AS column_name, {sql_text(constraint.kind)} AS rule_name,
                   count_if({constraint.broken}) AS violations,
                   min(CASE WHEN {constraint.broken} THEN {row_id} END) AS first_{row_id})"""
        for constraint in constraints
    )
    return rows.selectExpr(f"array({metrics_sql}) AS figures").selectExpr(
        "inline(figures)"
    )
