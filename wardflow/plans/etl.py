"""Run the full ETL pipeline or selected stages: extract, bronze, silver, gold, export."""

from __future__ import annotations

import logging
import time
from collections.abc import Collection, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame

from wardflow.plans import bronze, export, extract, feeds, gold, silver
from wardflow.plans.entities import DOCTORS_IN_FULL, ENTITIES
from wardflow.plans.warehouse import Run, Warehouse
from wardflow.sources.dataset import Tables

log = logging.getLogger(__name__)

STAGES = ("extract", "bronze", "silver", "gold", "export")


@dataclass(frozen=True)
class Load:
    """ETL pipeline for one warehouse. Each stage reads the previous stage's stored output, so it can run alone.

    ``source`` is the input to the extract stage: the five source tables by name, or a DataFrame of workbook
    rows. If set, ``bronze_tables`` overrides stored bronze as the input to the silver stage.
    """

    warehouse: Warehouse
    source: Tables | DataFrame | None = None
    bronze_tables: Tables | None = None
    row_caps: Mapping[str, int] = field(default_factory=dict)
    keep_all_doctor_columns: bool = False
    fail_on_violation: bool = False

    def run(self, run: Run, stages: Collection[str] = STAGES) -> None:
        """Run ``stages`` in pipeline order, stopping at the first failure.

        The run is recorded first, so that :func:`get_last_run` can retrieve it for a restart.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        metadata = {
            "today": run.today.isoformat(),
            "started_at": run.started_at.isoformat(),
        }
        self.warehouse.runs.replace_all(run.run_id, lambda path: metadata)
        stage_runners = (
            self._extract,
            self._bronze,
            self._silver,
            self._gold,
            self._export,
        )
        for stage, run_stage in zip(STAGES, stage_runners):
            if stage in stages:
                run.before_step(stage)
                with _log_stage_duration(stage):
                    run_stage(run)

    def _extract(self, run: Run) -> None:
        if self.source is None:
            raise ValueError("The extract stage needs a source.")
        land_source = (
            extract.land_workbooks
            if isinstance(self.source, DataFrame)
            else extract.land_raw_tables
        )
        land_source(self.warehouse, self.source, run)

    def _bronze(self, run: Run) -> None:
        landing_batch = self.warehouse.landing.latest()
        if landing_batch.facts["source"] == "workbooks":
            files_df = extract.landed_workbook_files(self.warehouse, run)
            bronze.load_deliveries(self.warehouse, files_df, run, truncate=True)
        else:
            bronze.load_folder(self.warehouse, landing_batch.path, run, truncate=True)

    def _silver(self, run: Run) -> None:
        entities = (
            {**ENTITIES, "doctors": DOCTORS_IN_FULL}
            if self.keep_all_doctor_columns
            else ENTITIES
        )
        tables = self.bronze_tables or bronze.read_numbered_bronze(self.warehouse)
        silver.load_silver(
            self.warehouse, tables, run, entities.values(), self.fail_on_violation
        )

    def _gold(self, run: Run) -> None:
        gold.refresh_marts(self.warehouse, run)

    def _export(self, run: Run) -> None:
        export.publish_extracts(self.warehouse, run, self.row_caps)
        feeds.refresh_feed_views(self.warehouse)


def get_last_run(warehouse: Warehouse) -> Run:
    """Return the warehouse's latest run. Rerunning it resumes unfinished work without repeating completed work."""
    batch = warehouse.runs.latest()
    return Run(
        today=date.fromisoformat(batch.facts["today"]),
        run_id=batch.label,
        started_at=datetime.fromisoformat(batch.facts["started_at"]),
    )


@contextmanager
def _log_stage_duration(stage: str) -> Iterator[None]:
    start_time = time.monotonic()
    try:
        yield
    except Exception as error:
        log.error(
            "Stage %s stopped after %.1f s: %s",
            stage,
            time.monotonic() - start_time,
            error,
        )
        raise
    log.info("Stage %s took %.1f s", stage, time.monotonic() - start_time)
