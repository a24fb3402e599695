"""Parsers and validation rules for loading the five clinic tables into silver."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date
from decimal import Decimal
from functools import partial
from graphlib import TopologicalSorter

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from wardflow import schemas
from wardflow.functions.dates import parse_date
from wardflow.functions.numbers import (
    is_negative_number,
    lenient_int,
    money,
    strict_int,
)
from wardflow.functions.text import map_synonyms, normalize_enum, require_text
from wardflow.operators.key_sets import KeyOverlap
from wardflow.operators.validation import (
    Constraint,
    Rule,
    allowed_values,
    apply_rules,
    mark_known_keys,
    max_length,
    not_null,
    value_range,
)
from wardflow.sources.dataset import Tables

# Canonical values stored in silver, and the accepted spellings of each gender.
GENDER_SPELLINGS = {"M": ("m", "male"), "F": ("f", "female")}
OTHER_GENDER = "Other"
AVAILABILITY_STATUSES = ("Available", "Unavailable")
APPOINTMENT_STATUSES = ("Scheduled", "Completed", "Cancelled")
PAYMENT_STATUSES = ("Paid", "Pending")
PAYMENT_METHODS = ("Cash", "Card", "UPI", "Insurance")

# Placeholders that clinics enter when a patient's name or birth date is unknown.
PLACEHOLDER_NAME = "unknown"
PLACEHOLDER_BIRTH_DATE = "1900-01-01"

MAX_AMOUNT = Decimal("99999999.99")
MAX_INT = 2**31 - 1


@dataclass(frozen=True)
class Entity:
    """Specification for transforming a bronze table into a silver table.

    ``parsers`` cast or standardise columns; other columns pass through unchanged. ``rules`` returns the ordered
    row-level rules for a load date, and ``constraints`` are checked after them. Both can reference the typed
    columns, the original strings in ``raw``, and ``<key>_known`` for each entry in ``parents`` (foreign key to
    parent table). ``unstored`` columns are left null in silver.
    """

    name: str
    parsers: Mapping[str, Callable[[str], Column]]
    rules: Callable[[date], list[Rule]]
    constraints: tuple[Constraint, ...] = ()
    parents: Mapping[str, str] = field(default_factory=dict)
    unstored: tuple[str, ...] = ()

    @property
    def columns(self) -> list[str]:
        """The table's columns, in order."""
        return schemas.SILVER[self.name].fieldNames()

    @property
    def key(self) -> str:
        """The primary key."""
        return self.columns[0]

    @property
    def stored_columns(self) -> list[str]:
        """The columns populated by a load."""
        return [name for name in self.columns if name not in self.unstored]

    def parse(self, bronze_df: DataFrame) -> DataFrame:
        """Parse columns to their types (null on failure), keeping the original strings in the ``raw`` struct."""
        typed_cols = [
            self.parsers[name](name).alias(name) if name in self.parsers else name
            for name in self.columns
        ]
        return bronze_df.select(
            "row_no",
            "received_at",
            expr(f"struct({', '.join(self.columns)}) AS raw"),
            *typed_cols,
        )

    def judge(
        self,
        bronze_df: DataFrame,
        silver: Tables,
        today: date,
        key_overlaps: Mapping[str, KeyOverlap] | None = None,
    ) -> DataFrame:
        """Return the validation result for every bronze row.

        Rejected rows have the ``rule_name`` and ``error_reason`` of their first failure, and their raw values as
        JSON in ``row_data``. All rows include the values that parsed successfully. ``key_overlaps`` holds any
        precomputed foreign key lookups for these rows.
        """
        parent_dfs = {key: silver[parent] for key, parent in self.parents.items()}
        df = mark_known_keys(
            self.parse(bronze_df), parent_dfs, spread_by="row_no", compared=key_overlaps
        )
        rules = self.rules(today) + [
            constraint.as_rule() for constraint in self.constraints
        ]
        return apply_rules(df, rules).selectExpr(
            "row_no",
            "received_at",
            "rule_name",
            "error_reason",
            "if(rule_name IS NULL, NULL, to_json(raw, map('ignoreNullFields', 'false'))) AS row_data",
            *self.stored_columns,
        )


def _rule_with_raw_value(name: str, failure_condition: str, column: str) -> Rule:
    """Build a rule whose error reason ends with the raw value of ``column``."""
    return Rule(
        name,
        expr(failure_condition),
        expr(f"'{name}: ' || coalesce(raw.{column}, 'None')"),
    )


def _parse_failure_rules(*columns: str) -> list[Rule]:
    return [
        _rule_with_raw_value(f"Invalid {column}", f"{column} IS NULL", column)
        for column in columns
    ]


def _foreign_key_rule(key: str, parent_table: str) -> Rule:
    entity_label = key.removesuffix("_id").capitalize()
    reason = expr(
        f"'{entity_label} ' || {key} || ' not found in silver.{parent_table}'"
    )
    return Rule(f"{entity_label} not found", expr(f"{key}_known IS NULL"), reason)


PATIENTS = Entity(
    "patients",
    parsers={
        "patient_id": strict_int,
        "gender": partial(
            map_synonyms, synonyms=GENDER_SPELLINGS, default=OTHER_GENDER
        ),
        "dob": parse_date,
    },
    rules=lambda today: [
        *_parse_failure_rules("patient_id"),
        Rule("Invalid DOB", expr(f"dob IS NULL OR dob > DATE '{today.isoformat()}'")),
    ],
    constraints=(
        not_null("name"),
        max_length("name", 100),
        max_length("city", 100),
        max_length("contact_no", 15),
    ),
)

DOCTORS = Entity(
    "doctors",
    parsers={"doctor_id": strict_int, "years_experience": strict_int},
    rules=lambda today: [
        *_parse_failure_rules("doctor_id", "years_experience"),
        Rule("Negative experience not allowed", expr("years_experience < 0")),
    ],
    constraints=(
        not_null("name"),
        max_length("name", 100),
        not_null("specialization"),
        max_length("specialization", 100),
    ),
    unstored=("years_experience", "department", "availability_status"),
)

# Variant that also stores the three doctor columns not used by any mart.
DOCTORS_IN_FULL = replace(
    DOCTORS,
    constraints=(
        *DOCTORS.constraints,
        value_range("years_experience", 0, MAX_INT),
        max_length("department", 100),
        allowed_values("availability_status", AVAILABILITY_STATUSES),
    ),
    unstored=(),
)

APPOINTMENTS = Entity(
    "appointments",
    parsers={
        "appointment_id": strict_int,
        "patient_id": strict_int,
        "doctor_id": strict_int,
        "appointment_date": parse_date,
        "status": partial(normalize_enum, allowed=APPOINTMENT_STATUSES),
    },
    parents={"patient_id": "patients", "doctor_id": "doctors"},
    rules=lambda today: [
        *_parse_failure_rules("appointment_id", "patient_id", "doctor_id"),
        Rule("Invalid appointment_date", expr("appointment_date IS NULL")),
        _foreign_key_rule("patient_id", "patients"),
        _foreign_key_rule("doctor_id", "doctors"),
        Rule("Invalid status", expr("status IS NULL")),
    ],
)

PRESCRIPTIONS = Entity(
    "prescriptions",
    parsers={
        "prescription_id": lenient_int,
        "appointment_id": lenient_int,
        "medicine": require_text,
        "duration_days": lenient_int,
    },
    parents={"appointment_id": "appointments"},
    rules=lambda today: [
        *_parse_failure_rules("prescription_id"),
        _rule_with_raw_value(
            "Invalid or missing appointment_id",
            "appointment_id_known IS NULL",
            "appointment_id",
        ),
        Rule("Medicine cannot be NULL or empty", expr("medicine IS NULL")),
    ],
    constraints=(
        max_length("medicine", 100),
        max_length("dosage", 50),
        value_range("duration_days", 0, MAX_INT),
    ),
)

BILLING = Entity(
    "billing",
    parsers={
        "bill_id": strict_int,
        "patient_id": strict_int,
        "appointment_id": strict_int,
        "amount": money,
        "payment_status": partial(normalize_enum, allowed=PAYMENT_STATUSES),
    },
    parents={"patient_id": "patients", "appointment_id": "appointments"},
    rules=lambda today: [
        *_parse_failure_rules("bill_id", "patient_id", "appointment_id", "amount"),
        Rule("Negative billing amount", is_negative_number("raw.amount")),
        _foreign_key_rule("patient_id", "patients"),
        _foreign_key_rule("appointment_id", "appointments"),
        Rule("Invalid payment_status", expr("payment_status IS NULL")),
    ],
    constraints=(
        value_range("amount", high=MAX_AMOUNT),
        allowed_values("payment_method", PAYMENT_METHODS),
    ),
)

ENTITIES = {
    entity.name: entity
    for entity in (PATIENTS, DOCTORS, APPOINTMENTS, PRESCRIPTIONS, BILLING)
}

PARENT_TABLES = tuple(
    dict.fromkeys(
        parent for entity in ENTITIES.values() for parent in entity.parents.values()
    )
)


def group_by_dependency_level(names: Collection[str]) -> list[tuple[str, ...]]:
    """Sort tables topologically into levels, parents first. Tables in the same level can load in parallel."""
    parents = {
        name: [parent for parent in ENTITIES[name].parents.values() if parent in names]
        for name in names
    }
    sorter = TopologicalSorter(parents)
    sorter.prepare()
    levels = []
    while sorter.is_active():
        levels.append(sorter.get_ready())
        sorter.done(*levels[-1])
    return levels


def with_ancestors(name: str) -> list[Entity]:
    """Return an entity and its transitive dependencies, in load order."""
    required = {name}
    for entity in reversed(ENTITIES.values()):
        if entity.name in required:
            required.update(entity.parents.values())
    return [entity for entity in ENTITIES.values() if entity.name in required]
