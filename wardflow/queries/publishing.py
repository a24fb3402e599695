"""Queries that refresh the marts, export them, and reconcile them against silver."""

from __future__ import annotations

from collections.abc import Mapping
from datetime import date
from types import MappingProxyType

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, map_from_arrays

from wardflow.operators.frames import union_all, union_labelled
from wardflow.operators.ordering import number_rows
from wardflow.plans import export, feeds, reconcile
from wardflow.plans.entities import with_ancestors
from wardflow.plans.gold import control_totals, refresh_marts, update_marts
from wardflow.plans.marts import MARTS
from wardflow.plans.silver import load_silver
from wardflow.plans.warehouse import Run
from wardflow.queries.common import AS_OF, create_seeded_warehouse
from wardflow.sources.dataset import raw_tables
from wardflow.sources.scratch import stage

ROW_LIMITS = MappingProxyType(
    {
        "appointment_utilization_doctor": 300,
        "appointment_utilization_patient": 300,
        "outstanding_revenue": 200,
    }
)


def gold_refresh(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Refresh all 13 marts atomically and return their row counts and control totals."""
    return control_totals(
        refresh_marts(create_seeded_warehouse(spark, data_dir), Run(today))
    )


def gold_incremental_refresh(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Build three revenue marts, load the raw tables into silver, and update the marts incrementally.

    Returns each group in the marts with its amount before and after the update.
    """
    warehouse = create_seeded_warehouse(spark, data_dir)
    mart_names = ["revenue_by_department", "revenue_monthly", "outstanding_revenue"]
    before = refresh_marts(warehouse, Run(today), mart_names, for_updates=True)
    run = Run(today)
    load_silver(warehouse, raw_tables(spark, data_dir), run, with_ancestors("billing"))
    after = update_marts(warehouse, run)

    def get_amounts(marts: Mapping[str, DataFrame], alias: str) -> DataFrame:
        amounts_by_mart = {
            name: df.selectExpr(
                f"string({df.columns[0]}) AS group_key",
                f"{MARTS[name].control} AS {alias}",
            )
            for name, df in marts.items()
        }
        return union_labelled(amounts_by_mart, "mart")

    return get_amounts(before, "amount_before").join(
        get_amounts(after, "amount_after"), ["mart", "group_key"], "right"
    )


def publish_extracts(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Refresh the marts, publish them as CSV, and return the header and size of each extract."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    run = Run(today)
    refresh_marts(warehouse, run)
    export.publish_extracts(warehouse, run)
    return export.describe_extracts(warehouse)


def dashboard_feed_refresh(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Export the marts before and after loading the raw tables into silver.

    Both exports are read through the first export's view names, simulating a dashboard that connects once.
    Returns the view name, row count and control total of each extract after each export.
    """
    warehouse, initial_views, snapshots = (
        create_seeded_warehouse(spark, data_dir),
        None,
        [],
    )
    for export_no in (1, 2):
        run = Run(today)
        if export_no == 2:
            load_silver(warehouse, raw_tables(spark, data_dir), run)
        refresh_marts(warehouse, run)
        export.publish_extracts(warehouse, run)
        feed_views = feeds.refresh_feed_views(warehouse)
        initial_views = initial_views or feed_views
        view_name_col = map_from_arrays(
            lit(list(feed_views)), lit(list(feed_views.values()))
        )[col("mart")]
        totals_df = control_totals(
            {name: spark.table(initial_views[name]) for name in MARTS}
        )
        totals_df = totals_df.withColumns(
            {"export_no": lit(export_no), "address": view_name_col}
        )
        snapshots.append(
            stage(
                totals_df.select(
                    "export_no", "mart", "address", "row_count", "control_total"
                ),
                "feed-totals",
            )
        )
    return union_all(snapshots)


def export_format(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return all 13 marts formatted for reporting tools, as numbered rows of string values."""
    return export.number_extract_lines(
        refresh_marts(create_seeded_warehouse(spark, data_dir), Run(today))
    )


def export_row_cap(
    spark: SparkSession, data_dir: str, row_limits: Mapping[str, int] = ROW_LIMITS
) -> DataFrame:
    """Return the top rows of the three doctor- and patient-level marts, for a destination with a row limit."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    marts = refresh_marts(warehouse, Run(), ROW_LIMITS)
    row_counts = warehouse.gold.latest().facts["row_counts"]
    limited_marts = {
        name: export.apply_row_cap(
            df, MARTS[name], row_counts[name], row_limits.get(name)
        ).selectExpr(
            f"{df.columns[0]} AS entity_id",
            f"{df.columns[1]} AS entity_name",
            f"cast({MARTS[name].ranked_by} AS decimal(20, 2)) AS measure",
        )
        for name, df in marts.items()
    }
    df = union_labelled(limited_marts, "mart")
    ranked_df = number_rows(
        df, [df.measure.desc(), "entity_id"], "line_no", within=["mart"]
    )
    return ranked_df.selectExpr(
        "mart", "int(line_no) AS line_no", "entity_id", "entity_name", "measure"
    )


def table_fingerprint(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Return the row count and order-independent fingerprint of each of the 13 marts."""
    marts = refresh_marts(create_seeded_warehouse(spark, data_dir), Run(today))
    return union_labelled(
        {name: export.table_fingerprint(df) for name, df in marts.items()}, "mart"
    )


def reconcile_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the count marts and reconcile them against the silver patients and appointments tables."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    return reconcile.reconcile_counts(
        warehouse.silver(), refresh_marts(warehouse, Run(), reconcile.COUNT_MARTS)
    )


def reconcile_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the paid and outstanding revenue marts and reconcile them against silver billing totals."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    return reconcile.reconcile_revenue(
        warehouse.silver(), refresh_marts(warehouse, Run(), reconcile.REVENUE_MARTS)
    )


def reconcile_by_department(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh revenue by department and reconcile it against the silver billing table."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    gold = refresh_marts(warehouse, Run(), reconcile.DEPARTMENT_MARTS)
    return reconcile.reconcile_by_department(warehouse.silver(), gold)


def reconcile_stale_gold(
    spark: SparkSession, data_dir: str, today: date = AS_OF
) -> DataFrame:
    """Build gold, load the raw tables into silver, and reconcile the now-stale gold against silver."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    run = Run(today)
    gold = refresh_marts(warehouse, run, reconcile.CHECKED_MARTS)
    load_silver(warehouse, raw_tables(spark, data_dir), run, with_ancestors("billing"))
    return reconcile.reconcile_all(warehouse.silver(), gold)
