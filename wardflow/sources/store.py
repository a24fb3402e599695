"""Parquet storage with atomic commits and idempotent writes.

A plain ``append`` duplicates rows when a job is retried, and a plain ``overwrite`` leaves readers with no data
if it fails midway. Instead, each write goes to a new subdirectory (a *batch*) and is committed only when a
versioned marker file lists it. Readers use the latest marker. Nothing is ever deleted or modified in place.

Each directory supports a single writer application at a time and any number of readers.
"""

from __future__ import annotations

import bisect
import hashlib
import json
import threading
import uuid
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass, field
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count
from pyspark.sql.types import StructType

from wardflow.sources.files import Folder

BatchMetadata = dict[str, Any]

MARKERS = "_markers"

_PUBLISH_LOCK = threading.Lock()


@dataclass(frozen=True)
class Batch:
    """A committed write: its idempotency key (``label``), directory (``path``) and metadata (``facts``)."""

    label: str
    path: str
    facts: BatchMetadata = field(default_factory=dict)


def write_parquet(rows: DataFrame, path: str, **metrics: Column) -> BatchMetadata:
    """Write ``rows`` to a new directory and return the row count and aggregate ``metrics`` from the same pass."""
    observation = Observation()
    metric_cols = [
        metric.alias(name) for name, metric in {"rows": count("*"), **metrics}.items()
    ]
    rows.observe(observation, *metric_cols).write.parquet(path)
    return observation.get


class BatchFolder:
    """A directory of batches whose latest commit marker lists the active ones."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self._markers = Folder(spark, f"{root}/{MARKERS}")
        self.root = self._markers.path.removesuffix(f"/{MARKERS}")

    def batches(self) -> list[Batch]:
        """Return the active batches, oldest first."""
        return self._listed_in(self._version())

    def find(self, label: str) -> Batch | None:
        """Return the active batch with this label, or None."""
        return next((batch for batch in self.batches() if batch.label == label), None)

    def latest(self) -> Batch:
        """Return the most recent active batch."""
        batches = self.batches()
        if not batches:
            raise FileNotFoundError(f"Nothing has been written to {self.root} yet.")
        return batches[-1]

    def superseded(self) -> list[str]:
        """Return the inactive subdirectories: replaced batches and failed or in-progress writes."""
        active_paths = {self._markers.path, *(batch.path for batch in self.batches())}
        all_paths = Folder(self.spark, self.root).find("*")
        return [
            path
            for path in all_paths
            if not any(f"{active}/".startswith(f"{path}/") for active in active_paths)
        ]

    def add(
        self,
        label: str,
        write: Callable[[str], BatchMetadata],
        replaces: Sequence[Batch] = (),
        inputs: BatchMetadata | None = None,
    ) -> Batch:
        """Call ``write`` with a new directory, then commit it as a batch that supersedes those in ``replaces``.

        The write is skipped if an active batch already has this label.
        Attempts with the same ``inputs`` use the same directory, so a retry can resume a partial write.
        """
        existing = self.find(label)
        if existing:
            return existing
        suffix = (
            hashlib.sha256(json.dumps(inputs).encode()).hexdigest()[:12]
            if inputs
            else uuid.uuid4().hex[:8]
        )
        path = f"{self.root}/{label}-{suffix}"
        return self._publish(Batch(label, path, write(path)), replaces)

    def replace_all(
        self,
        label: str,
        write: Callable[[str], BatchMetadata],
        inputs: BatchMetadata | None = None,
    ) -> Batch:
        """Like :meth:`add`, but replace all active batches."""
        return self.add(label, write, self.batches(), inputs)

    def add_named(self, label: str, write: Callable[[str], BatchMetadata]) -> Batch:
        """Like :meth:`add`, but write to a subdirectory named ``label`` unless an earlier attempt created it."""
        if Folder(self.spark, self.root).has(label):
            return self.add(label, write)
        path = f"{self.root}/{label}"
        return self.find(label) or self._publish(Batch(label, path, write(path)), ())

    def adopt(self, label: str, path: str) -> Batch:
        """Register external files as a batch without copying or modifying them."""
        return self.find(label) or self._publish(
            Batch(label, Folder(self.spark, path).path), ()
        )

    def _publish(self, batch: Batch, replaces: Sequence[Batch]) -> Batch:
        with _PUBLISH_LOCK:
            version = self._version()
            active_batches = [
                existing
                for existing in self._listed_in(version)
                if existing not in replaces
            ] + [batch]
            self._markers.create_text(
                f"{version + 1}.json",
                json.dumps([asdict(entry) for entry in active_batches]),
            )
        return batch

    def _version(self) -> int:
        """Return the latest marker version. Versions are contiguous, so an exponential search finds it."""

        def is_latest_or_later(version: int) -> bool:
            return not self._markers.has(f"{version + 1}.json")

        upper_bound = 0
        while not is_latest_or_later(upper_bound):
            upper_bound = 2 * upper_bound + 1
        return bisect.bisect_left(
            range(upper_bound), True, lo=(upper_bound + 1) // 2, key=is_latest_or_later
        )

    def _listed_in(self, version: int) -> list[Batch]:
        if version == 0:
            return []
        return [
            Batch(**entry)
            for entry in json.loads(self._markers.read_text(f"{version}.json"))
        ]


class Table(BatchFolder):
    """A :class:`BatchFolder` of Parquet batches that share a declared schema."""

    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        super().__init__(spark, root)
        self.schema = schema

    def read(self, batches: Sequence[Batch] | None = None) -> DataFrame:
        """Read a snapshot of the table, or only the given batches. Later writes do not affect the result."""
        selected_batches = self.batches() if batches is None else batches
        if not selected_batches:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *(batch.path for batch in selected_batches)
        )

    def append(self, rows: DataFrame, label: str, **metrics: Column) -> Batch:
        """Append ``rows`` and store the aggregate ``metrics`` in the batch's ``facts``. Idempotent per label."""
        return self.replace(rows, label, batches=(), **metrics)

    def replace(
        self,
        rows: DataFrame,
        label: str,
        batches: Sequence[Batch] | None = None,
        **metrics: Column,
    ) -> Batch:
        """Replace the whole table, or only the given batches, with ``rows``. Idempotent per label."""
        replaces = self.batches() if batches is None else batches
        return self.add(
            label,
            lambda path: write_parquet(rows.to(self.schema), path, **metrics),
            replaces,
        )


def create_empty_df(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create a DataFrame that the optimizer recognizes as an empty relation."""
    null_exprs = [
        f"cast(NULL AS {column.dataType.simpleString()}) AS {column.name}"
        for column in schema
    ]
    return spark.range(1).selectExpr(*null_exprs).filter("false")
