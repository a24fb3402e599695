"""Stable view names for extracts, so dashboards pick up new exports without being reconfigured.

Each export is written to a new directory, so readers never see partially written files. A *feed* is a view
in the session catalog that is atomically repointed to that directory. With a shared metastore, any SQL client
of the cluster can query it.
"""

from __future__ import annotations

import hashlib

from wardflow.functions.text import sql_text
from wardflow.plans.export import EXTRACT_SCHEMAS, REFRESH_MARKER, extract_names
from wardflow.plans.warehouse import Warehouse
from wardflow.session import run_concurrently
from wardflow.sources.csv_files import READ_OPTIONS


def feed_view_name(warehouse: Warehouse, extract: str) -> str:
    """Return an extract's view name, which depends only on the extracts root path and the extract name."""
    return f"default.wardflow_{_short_hash(warehouse.extracts.root)}_{extract}"


def refresh_feed_views(warehouse: Warehouse) -> dict[str, str]:
    """Point each feed view at the latest export, refresh marker last, and return the view names by extract."""
    spark = warehouse.spark
    batch = warehouse.extracts.latest()
    view_names = {
        extract: feed_view_name(warehouse, extract) for extract in extract_names(batch)
    }
    options = ", ".join(
        f"{name} {sql_text(str(value))}" for name, value in READ_OPTIONS.items()
    )
    suffix = f"_files_{_short_hash(batch.path)}"

    def refresh_view(extract: str) -> None:
        table = view_names[extract] + suffix
        location = sql_text(f"{batch.path}/{extract}")
        columns = EXTRACT_SCHEMAS[extract].toDDL()
        spark.sql(
            f"CREATE TABLE IF NOT EXISTS {table} ({columns}) USING csv OPTIONS ({options}) LOCATION {location}"
        )
        spark.sql(
            f"CREATE OR REPLACE VIEW {view_names[extract]} AS SELECT * FROM {table}"
        )

    run_concurrently(spark, refresh_view, batch.facts["extracts"])
    if REFRESH_MARKER in view_names:
        refresh_view(REFRESH_MARKER)
    return view_names


def _short_hash(path: str) -> str:
    return hashlib.sha256(path.encode()).hexdigest()[:10]
