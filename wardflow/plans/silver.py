"""Bronze-to-silver load: validate rows, insert new keys and quarantine rejected rows."""

from __future__ import annotations

import logging
import operator
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import concat_ws, expr, lit

from wardflow.operators.frames import union_labelled
from wardflow.operators.key_sets import KeyOverlap
from wardflow.operators.keys import compare_for_insert, insert_if_absent, upsert_latest
from wardflow.operators.sizes import repartition_if_small
from wardflow.operators.validation import CONSTRAINT_PREFIX, validate_split
from wardflow.plans.entities import ENTITIES, Entity, group_by_dependency_level
from wardflow.plans.warehouse import Run, Warehouse, utc_timestamp_literal
from wardflow.session import run_concurrently
from wardflow.sources.dataset import LazyTables, Tables
from wardflow.sources.scratch import stage
from wardflow.sources.store import Batch, BatchMetadata, write_parquet

log = logging.getLogger(__name__)


class ConstraintViolation(ValueError):
    """Raised when ``fail_on_violation`` is set and rows pass the row-level rules but violate a table constraint."""


@dataclass(frozen=True)
class ValidationResults:
    """The persisted output of :meth:`Entity.judge`, with counts of checked, rejected and constraint-violating rows."""

    rows: DataFrame
    checked: int
    rejected: int
    violations: int


@dataclass(frozen=True)
class TableLoad:
    """The result of loading one silver table in a single run.

    ``verdicts`` holds the validation result for each bronze row (see :meth:`Entity.judge`). ``added`` is
    the batch that the run appended to the table.
    """

    entity: Entity
    verdicts: DataFrame
    added: Batch
    checked: int
    rejected: int

    @property
    def loaded(self) -> int:
        """The number of valid rows, before removing duplicates and existing keys."""
        return self.checked - self.rejected

    @property
    def inserted(self) -> int:
        """The number of new keys inserted by the run."""
        return self.added.facts["rows"]


def load_silver(
    warehouse: Warehouse,
    bronze: Tables,
    run: Run,
    entities: Iterable[Entity] = ENTITIES.values(),
    fail_on_violation: bool = False,
) -> dict[str, TableLoad]:
    """Load ``entities`` in dependency order, so that rejections cascade from parent rows to their children.

    The load is insert-only: the first valid row for each new key is inserted and existing rows never change.
    Constraint violations are rejected like other invalid rows, unless ``fail_on_violation`` is set, which
    aborts the run before the affected table is modified. Rejects are logged as soon as their table is written.
    A single scan of a large table's keys serves both its own inserts and its children's foreign key checks.
    """
    selected = {entity.name: entity for entity in entities}
    results: dict[str, ValidationResults] = {}
    loads: dict[str, TableLoad] = {}
    parent_overlaps: dict[str, dict[str, KeyOverlap]] = {name: {} for name in selected}

    def validate(name: str) -> None:
        run.before_step(f"silver.{name}")
        results[name] = validate_and_store(
            warehouse, selected[name], bronze[name], run, parent_overlaps[name]
        )
        if fail_on_violation and results[name].violations:
            raise ConstraintViolation(
                f"{results[name].violations} rows break a constraint of silver.{name}"
            )

    def insert(name: str) -> None:
        child_names = [
            child
            for child, entity in selected.items()
            if name in entity.parents.values()
        ]
        children = LazyTables(
            child_names, lambda child: selected[child].parse(bronze[child])
        )
        loads[name], child_overlaps = _insert_new_keys(
            warehouse, selected[name], results[name], run, children
        )
        for child, overlap in child_overlaps.items():
            parent_overlaps[child][overlap.key] = overlap

    def log_rejects(table_names: Iterable[str]) -> None:
        quarantine_rejects(
            warehouse, {name: results[name].rows for name in table_names}, run
        )

    # Each dependency level's rejects are logged while the next level is validated, even if that validation fails.
    log_tasks = []
    for level in group_by_dependency_level(selected):
        run_concurrently(
            warehouse.spark,
            operator.call,
            [*log_tasks, *(partial(validate, name) for name in level)],
        )
        run_concurrently(warehouse.spark, insert, level)
        log_tasks = [partial(log_rejects, level)]
    run_concurrently(warehouse.spark, operator.call, log_tasks)
    return {name: loads[name] for name in selected}


def _insert_new_keys(
    warehouse: Warehouse,
    entity: Entity,
    results: ValidationResults,
    run: Run,
    children: Tables,
) -> tuple[TableLoad, Mapping[str, KeyOverlap]]:
    """Insert new keys once per run. Return the load result and any key overlaps computed for ``children``."""
    table = warehouse.silver_table(entity.name)
    batch, overlap = table.find(run.run_id), None
    # A rerun inserts nothing, so child tables must be validated against the existing keys only.
    if not batch:
        existing_df = table.read()
        valid_df = select_valid_rows(entity, results.rows)
        overlap = compare_for_insert(existing_df, valid_df, entity.key, children)
        batch = table.append(
            insert_if_absent(existing_df, valid_df, entity.key, "row_no", overlap),
            run.run_id,
        )
    table_load = TableLoad(
        entity, results.rows, batch, results.checked, results.rejected
    )
    log.info(
        "silver.%s: checked %d, loaded %d, rejected %d, inserted %d",
        entity.name,
        table_load.checked,
        table_load.loaded,
        table_load.rejected,
        table_load.inserted,
    )
    return table_load, overlap.children if overlap else {}


def upsert_silver(
    warehouse: Warehouse, entity: Entity, bronze: DataFrame, run: Run
) -> DataFrame:
    """Upsert the last valid row per key into one table, unlike :func:`load_silver`, which keeps the first.

    Parquet cannot be updated in place, so the whole table is rewritten. Returns the table with each row's
    ``change_type``: ``inserted``, ``updated`` or ``unchanged``.
    """
    results = validate_and_store(warehouse, entity, bronze, run)
    table = warehouse.silver_table(entity.name)
    merged_df = upsert_latest(
        table.read(), select_valid_rows(entity, results.rows), entity.key, "row_no"
    )
    batch = table.replace_all(run.run_id, lambda path: write_parquet(merged_df, path))
    quarantine_rejects(warehouse, {entity.name: results.rows}, run)
    return warehouse.spark.read.schema(merged_df.schema).parquet(batch.path)


def validate_and_store(
    warehouse: Warehouse,
    entity: Entity,
    bronze: DataFrame,
    run: Run,
    compared: Mapping[str, KeyOverlap] | None = None,
) -> ValidationResults:
    """Validate ``bronze`` against the current silver tables and persist the results, once per run.

    Silver and the reject log are both populated from these results, so the raw text is parsed only once
    and the two stay consistent across restarts.
    """

    def write_results(path: str) -> BatchMetadata:
        results_df = entity.judge(
            repartition_if_small(bronze, "row_no"),
            warehouse.silver(),
            run.today,
            compared,
        )
        counts = write_parquet(
            results_df,
            path,
            rejected=expr("count(rule_name)"),
            violations=expr(f"count_if(startswith(rule_name, '{CONSTRAINT_PREFIX}'))"),
        )
        return {**counts, "schema": results_df.schema.toDDL()}

    batch = warehouse.verdicts(entity.name).replace_all(run.run_id, write_results)
    metadata = batch.facts
    return ValidationResults(
        _read_validation_results(warehouse, batch),
        metadata["rows"],
        metadata["rejected"],
        metadata["violations"],
    )


def read_latest_validation_results(warehouse: Warehouse) -> Tables:
    """Read the validation results from the latest load of each table."""
    return LazyTables(
        ENTITIES,
        lambda name: _read_validation_results(
            warehouse, warehouse.verdicts(name).latest()
        ),
    )


def _read_validation_results(warehouse: Warehouse, batch: Batch) -> DataFrame:
    return warehouse.spark.read.schema(batch.facts["schema"]).parquet(batch.path)


def select_valid_rows(entity: Entity, results_df: DataFrame) -> DataFrame:
    """Select ``row_no`` and the cleaned columns of rows that passed validation, including duplicates."""
    valid_df, _ = validate_split(results_df)
    return valid_df.selectExpr("row_no", *entity.stored_columns)


def quarantine_rejects(
    warehouse: Warehouse, results: Mapping[str, DataFrame], run: Run
) -> None:
    """Append the rejected rows from each table's validation ``results`` to the reject log, once per run."""
    for name in results:
        run.before_step(f"rejects.{name}")
    rejected = {
        name: validate_split(df)[1].selectExpr(
            "row_no", "row_data", "rule_name", "error_reason"
        )
        for name, df in results.items()
    }
    entries = union_labelled(rejected, "table_name").withColumns(
        {
            "reject_id": concat_ws("/", lit(run.run_id), "table_name", "row_no"),
            "run_id": lit(run.run_id),
            "rejected_at": utc_timestamp_literal(run.started_at),
        }
    )
    warehouse.reject_log.append(entries, "-".join([run.run_id, *results]))


def dq_counts(warehouse: Warehouse, loads: Mapping[str, TableLoad]) -> DataFrame:
    """Return a run's ``checked``, ``loaded``, ``rejected`` and ``inserted`` counts and the total rows per table."""
    counts = {
        name: warehouse.silver_table(name)
        .size()
        .selectExpr(
            f"{table_load.checked}L AS checked",
            f"{table_load.loaded}L AS loaded",
            f"{table_load.rejected}L AS rejected",
            f"{table_load.inserted}L AS inserted",
            "stored_rows",
        )
        for name, table_load in loads.items()
    }
    return union_labelled(counts, "table_name")


def row_outcomes(warehouse: Warehouse, table_load: TableLoad) -> DataFrame:
    """Return each bronze row's outcome: ``inserted``, ``skipped`` (duplicate or existing key) or ``rejected``.

    Valid rows include their own cleaned values; rejected rows include the error reason.
    """
    table = warehouse.silver_table(table_load.entity.name)
    inserted_df = table.read([table_load.added]).selectExpr(
        "row_no", "true AS is_inserted"
    )
    return table_load.verdicts.join(inserted_df, "row_no", "left").selectExpr(
        "row_no",
        """CASE WHEN rule_name IS NOT NULL THEN 'rejected'
                WHEN is_inserted THEN 'inserted'
                ELSE 'skipped' END AS outcome""",
        "error_reason",
        *(
            f"cast(if(rule_name IS NULL, {name}, NULL) AS {table.schema[name].dataType.simpleString()}) AS {name}"
            for name in table_load.entity.stored_columns
        ),
    )


def preview_load(
    spark: SparkSession, bronze: Tables, silver: Tables, today: date
) -> dict[str, DataFrame]:
    """Dry-run a load of ``bronze`` into ``silver``, returning the validation results without modifying either."""
    results: dict[str, DataFrame] = {}

    def get_keys_after_load(name: str) -> DataFrame:
        entity = ENTITIES[name]
        incoming_df = select_valid_rows(entity, results[name])
        return (
            silver[name]
            .select(entity.key)
            .union(incoming_df.select(entity.key))
            .distinct()
        )

    def validate(name: str) -> DataFrame:
        parent_keys = LazyTables(ENTITIES, get_keys_after_load)
        return stage(
            ENTITIES[name].judge(
                repartition_if_small(bronze[name], "row_no"), parent_keys, today
            ),
            f"verdicts-{name}",
        )

    for level in group_by_dependency_level(ENTITIES):
        results.update(zip(level, run_concurrently(spark, validate, level)))
    return results
