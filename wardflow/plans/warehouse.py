"""Warehouse storage layout and the run context for jobs that write to it."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import UTC, date, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructField, StructType

from wardflow import schemas
from wardflow.operators.keys import dedupe_first
from wardflow.schemas import LONG, TEXT, UTC_TIMESTAMP, schema
from wardflow.sources.dataset import LazyTables, Tables, table_path
from wardflow.sources.files import Folder
from wardflow.sources.store import MARKERS, Batch, BatchFolder, Table

REJECT_LOG = schema(
    reject_id=TEXT,
    run_id=TEXT,
    table_name=TEXT,
    row_no=LONG,
    row_data=TEXT,
    rule_name=TEXT,
    error_reason=TEXT,
    rejected_at=UTC_TIMESTAMP,
)

LOAD_MANIFEST = schema(
    delivery_id=LONG,
    file_name=TEXT,
    table_name=TEXT,
    row_count=LONG,
    checksum=TEXT,
    status=TEXT,
)

_CORRECTION_SUFFIX = "-correction"


def utc_now() -> datetime:
    """Return the current UTC time, truncated to seconds."""
    return datetime.now(UTC).replace(microsecond=0)


def utc_timestamp_literal(timestamp: datetime) -> Column:
    """Return ``timestamp`` as a UTC ``TIMESTAMP_NTZ`` literal, independent of the session time zone."""
    return expr(f"TIMESTAMP_NTZ '{timestamp.astimezone(UTC):%Y-%m-%d %H:%M:%S}'")


def _new_run_id() -> str:
    return f"{utc_now():%Y%m%dT%H%M%SZ}-{uuid.uuid4().hex[:6]}"


@dataclass(frozen=True)
class Run:
    """The context for one job run. Writes are tagged with ``run_id``, so a rerun skips those already completed.

    ``today`` is the reference date for ages and birth date checks. ``before_step`` is called with each step's
    name (e.g. ``silver.billing``) before it starts; it can report progress or raise to abort the run.
    """

    today: date = field(default_factory=lambda: utc_now().date())
    run_id: str = field(default_factory=_new_run_id)
    started_at: datetime = field(default_factory=utc_now)
    before_step: Callable[[str], None] = lambda step: None


def is_correction(batch: Batch) -> bool:
    """Return whether a silver batch contains corrections, which override existing rows with the same key."""
    return batch.label.endswith(_CORRECTION_SUFFIX)


class SilverTable(Table):
    """A table with one row per key. Small corrections are merged on read to avoid rewriting the table."""

    def correct(self, df: DataFrame, label: str) -> Batch:
        """Append corrections that override existing rows by key. Among corrections, the lowest ``row_no`` wins."""
        return self.append(df, label + _CORRECTION_SUFFIX)

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read the given batches (default: all), applying any correction batches among them."""
        selected = self.batches() if batches is None else batches
        key = self.schema.names[0]
        base_df = super().read(
            [batch for batch in selected if not is_correction(batch)]
        )
        if not any(map(is_correction, selected)):
            return base_df
        corrections_df = super().read(list(filter(is_correction, selected)))
        return base_df.join(corrections_df, key, "left_anti").unionByName(
            dedupe_first(corrections_df, key, "row_no")
        )

    def size(self) -> DataFrame:
        """Return a single row with the ``stored_rows`` count, using batch metadata where possible to avoid a scan.

        Corrections override other rows, so a table with any corrections requires a full count.
        """
        batches = self.batches()
        counted = (
            []
            if any(map(is_correction, batches))
            else [batch for batch in batches if "rows" in batch.facts]
        )
        uncounted_df = self.read([batch for batch in batches if batch not in counted])
        return uncounted_df.selectExpr(
            f"count(*) + {sum(batch.facts['rows'] for batch in counted)}L AS stored_rows"
        )


class Warehouse:
    """Provides access to all warehouse layers under a single root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def folder(self, name: str) -> BatchFolder:
        """Return the batch folder at ``name``, relative to the root."""
        return BatchFolder(self.spark, f"{self.root}/{name}")

    def table(self, name: str, table_schema: StructType) -> Table:
        """Return the table at ``name``, relative to the root."""
        return Table(self.spark, f"{self.root}/{name}", table_schema)

    def store(self, name: str, df: DataFrame, run: Run) -> DataFrame:
        """Overwrite the table at ``name`` with ``df`` and read it back."""
        table = self.table(name, df.schema)
        return table.read([table.replace(df, run.run_id)])

    @property
    def landing(self) -> BatchFolder:
        """The CSV files of the latest extract."""
        return self.folder("landing")

    @property
    def bronze(self) -> BatchFolder:
        """Raw, unvalidated string data. Each batch holds rows for all five tables."""
        return self.folder("bronze")

    @property
    def gold(self) -> BatchFolder:
        """The latest refresh of the marts, as one batch."""
        return self.folder("gold")

    @property
    def extracts(self) -> BatchFolder:
        """The latest CSV extracts of the marts, as one batch."""
        return self.folder("extracts")

    @property
    def runs(self) -> BatchFolder:
        """The audit record of the latest load run."""
        return self.folder("audit/runs")

    @property
    def load_manifest(self) -> Table:
        """The status of each expected file in the latest bronze load."""
        return self.table("audit/load_manifest", LOAD_MANIFEST)

    @property
    def reject_log(self) -> Table:
        """The rejected rows from all tables and runs."""
        return self.table("audit/rejected_rows", REJECT_LOG)

    def verdicts(self, name: str) -> BatchFolder:
        """Return the folder of row-level validation results from a table's latest silver load."""
        return self.folder(f"audit/verdicts/{name}")

    def silver_table(self, name: str) -> SilverTable:
        """Return a silver table. ``row_no`` tracks lineage to bronze and is null for rows from :meth:`adopt_silver`."""
        table_schema = StructType([*schemas.SILVER[name], StructField("row_no", LONG)])
        return SilverTable(self.spark, f"{self.root}/silver/{name}", table_schema)

    def silver(self) -> Tables:
        """Return the five silver tables, each as a snapshot taken on first access."""
        return LazyTables(
            schemas.TABLE_NAMES,
            lambda name: self.silver_table(name).read().drop("row_no"),
        )

    def superseded(self) -> list[str]:
        """List obsolete folders that new readers will not use. They are safe to delete while no job is running."""
        markers = [
            path
            for depth in (1, 2, 3)
            for path in Folder(self.spark, self.root).find("*/" * depth + MARKERS)
        ]
        folders = (
            BatchFolder(self.spark, path.removesuffix(f"/{MARKERS}"))
            for path in markers
        )
        return [path for folder in folders for path in folder.superseded()]

    def adopt_silver(self, data_dir: str) -> Warehouse:
        """Bootstrap silver by registering the typed tables in ``data_dir``, without copying or modifying them."""
        for name in schemas.TABLE_NAMES:
            table = self.silver_table(name)
            if not table.batches():
                table.adopt("adopted", table_path(data_dir, name))
        return self
