"""Tests for gold marts, extracts, reconciliation, restarts and the CLI."""

import csv
import logging
from dataclasses import replace
from datetime import date, datetime, timedelta
from decimal import Decimal
from functools import partial
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import desc, explode

from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    collect_sorted_rows,
)
from wardflow import cli
from wardflow.plans import export, feeds, gold, profiles, reconcile
from wardflow.plans.entities import BILLING, PATIENTS
from wardflow.plans.etl import Load, get_last_run
from wardflow.plans.marts import MARTS
from wardflow.plans.silver import load_silver, upsert_silver
from wardflow.plans.warehouse import Run, SilverTable
from wardflow.queries import etl, etl_sql, loading_sql, publishing, publishing_sql
from wardflow.sources.dataset import raw_tables

TODAY = date(2025, 1, 1)


@pytest.fixture
def stocked(warehouse, awkward_dir):
    return warehouse.adopt_silver(awkward_dir)


def crash_before(failing_step):
    def before_step(step):
        if step == failing_step:
            raise RuntimeError("crash")

    return before_step


def assert_matches_full_rebuild(warehouse):
    for name, mart_df in gold.read_marts(warehouse).items():
        assert collect_sorted_rows(mart_df) == collect_sorted_rows(
            MARTS[name].build(warehouse.silver(), TODAY)
        ), name


def read_extract_lines(batch, name):
    """Return an extract's header and the records from all its part files, in file order."""
    parts = []
    for file in sorted(Path(urlparse(batch.path).path, name).glob("part-*")):
        with file.open(newline="") as csv_file:
            parts.append(list(csv.reader(csv_file)))
    return parts[0][0], [record for part in parts for record in part[1:]]


def test_readers_see_previous_refresh_until_restart_completes(
    spark, stocked, awkward_dir
):
    totals_before = collect_sorted_rows(
        gold.control_totals(gold.refresh_marts(stocked, Run(TODAY)))
    )
    load = Load(stocked, bronze_tables=raw_tables(spark, awkward_dir))
    run = Run(TODAY, before_step=crash_before("gold.total_patients"))
    with pytest.raises(RuntimeError, match="crash"):
        load.run(run, ["silver", "gold", "export"])
    assert (
        collect_sorted_rows(gold.control_totals(gold.read_marts(stocked)))
        == totals_before
    )
    assert not stocked.extracts.batches()

    assert replace(get_last_run(stocked), before_step=run.before_step) == run
    load.run(get_last_run(stocked), ["silver", "gold"])
    assert list(gold.read_marts(stocked)) == list(MARTS)
    assert_matches_full_rebuild(stocked)


def test_run_until_stops_at_requested_step(spark, stocked, awkward_dir):
    load = Load(stocked, bronze_tables=raw_tables(spark, awkward_dir))
    etl.run_until(load, Run(TODAY), etl.STOP_IN_SILVER)
    loaded_tables = [
        name
        for name in stocked.silver()
        if stocked.silver_table(name).find(get_last_run(stocked).run_id)
    ]
    assert loaded_tables == ["patients", "doctors", "appointments"]
    assert collect_sorted_rows(
        stocked.reject_log.read().select("table_name").distinct()
    ) == [("doctors",), ("patients",)]

    etl.run_until(load, get_last_run(stocked), etl.STOP_IN_GOLD)
    assert stocked.reject_log.read().select("table_name").distinct().count() == 5
    [incomplete_path] = stocked.gold.superseded()
    assert (
        0 < len(list(Path(urlparse(incomplete_path).path).iterdir())) < len(MARTS)
        and not stocked.gold.batches()
    )

    with pytest.raises(RuntimeError, match="without reaching"):
        etl.run_until(load, get_last_run(stocked), ["no such step"])
    assert list(gold.read_marts(stocked)) == list(MARTS)


def test_gold_update_skips_old_bills_and_handles_late_arriving_parents(
    spark, stocked, awkward_dir, monkeypatch
):
    def count_deferred_bills():
        return (
            spark.read.parquet(f"{stocked.gold.latest().path}/waiting/billing")
            .select(explode("owed_to"))
            .count()
        )

    gold.refresh_marts(stocked, Run(TODAY), for_updates=True)
    deferred_before = count_deferred_bills()
    raw = raw_tables(spark, awkward_dir)
    batches_read = []
    original_read = SilverTable.read
    for predicate in ("row_no % 2 = 0", "true"):
        load_results = load_silver(
            stocked,
            {name: df.filter(predicate) for name, df in raw.items()},
            Run(TODAY),
        )
        batches_read.clear()
        with monkeypatch.context() as patch:
            patch.setattr(
                SilverTable,
                "read",
                lambda table, batches: batches_read.extend(batches)
                or original_read(table, batches),
            )
            gold.update_marts(stocked, Run(TODAY))
        assert [batch for batch in batches_read if "billing" in batch.path] == [
            load_results["billing"].added
        ]
    assert count_deferred_bills() < deferred_before
    assert_matches_full_rebuild(stocked)


def test_dashboard_sees_each_export_without_reconnecting(spark, data_dir):
    after_load_sql = f"WITH {loading_sql.SILVER_LOAD} FROM {loading_sql.after_load(publishing_sql.CONTROL_TOTALS)}"
    expected_sql = f"SELECT 1 AS export_no, * FROM ({publishing_sql.CONTROL_TOTALS}) UNION ALL SELECT 2, * FROM ({after_load_sql})"
    actual_df = publishing.dashboard_feed_refresh(spark, data_dir)
    assert_matches_sql(actual_df.drop("address"), expected_sql, data_dir)
    addresses = set(collect_sorted_rows(actual_df.select("address", "mart")))
    assert len(addresses) == len(dict(addresses)) == len(MARTS)


def test_feed_updates_are_visible_to_another_session(spark, stocked, awkward_dir):
    dashboard_session, counts = spark.newSession(), []
    for source in (None, raw_tables(spark, awkward_dir)):
        if source:
            load_silver(stocked, source, Run(TODAY), [PATIENTS])
        gold.refresh_marts(stocked, Run(TODAY), ["total_patients"])
        Load(stocked).run(Run(TODAY), ["export"])
        counts += collect_sorted_rows(
            dashboard_session.table(feeds.feed_view_name(stocked, "total_patients"))
        )
    assert counts == [(40,), (stocked.silver()["patients"].count(),)]
    assert (
        dashboard_session.table(feeds.feed_view_name(stocked, "meta_refresh"))
        .first()
        .table_count
        == 1
    )


def test_gold_update_is_idempotent_and_detects_upserted_rows(
    spark, stocked, awkward_dir
):
    raw = raw_tables(spark, awkward_dir)
    gold.refresh_marts(stocked, Run(TODAY))
    for _ in range(2):
        load_silver(stocked, raw, Run(TODAY))
        gold.update_marts(stocked, Run(TODAY))
    gold.update_marts(stocked, Run(TODAY))
    assert_matches_full_rebuild(stocked)

    upsert_silver(stocked, BILLING, raw["billing"], Run(TODAY))
    gold.update_marts(stocked, Run(TODAY))
    assert_matches_full_rebuild(stocked)


def test_reconciliation_detects_one_cent_difference_and_missing_department(stocked):
    marts = dict(gold.refresh_marts(stocked, Run(TODAY), reconcile.CHECKED_MARTS))
    marts["total_revenue"] = marts["total_revenue"].selectExpr(
        "total_revenue + 0.01 AS total_revenue"
    )
    marts["total_patients"] = marts["total_patients"].limit(0)
    missing_department, revenue = marts["revenue_by_department"].first()
    marts["revenue_by_department"] = marts["revenue_by_department"].replace(
        missing_department, "Elsewhere"
    )
    failed_checks = reconcile.reconcile_all(stocked.silver(), marts).filter(
        "NOT ok AND check_name != 'all_billing'"
    )
    assert_rows(
        failed_checks.select("check_name", "department", "difference"),
        [
            ("paid_billing", None, Decimal("-0.01")),
            ("total_patients", None, Decimal(40)),
            ("department_revenue", missing_department, revenue),
            ("department_revenue", "Elsewhere", -revenue),
        ],
    )


def test_published_extracts_match_mart_headers_and_row_counts(spark, data_dir):
    with connect_duckdb(data_dir) as connection:
        control_totals = connection.sql(publishing_sql.CONTROL_TOTALS).fetchall()
    expected = [
        (name, ",".join(MARTS[name].schema.names), row_count)
        for name, row_count, _ in control_totals
    ]
    marker = ("meta_refresh", "last_export_utc,table_count", 1)
    assert_rows(publishing.publish_extracts(spark, data_dir), [*expected, marker])


@pytest.mark.parametrize("rows_per_file", [1000, 2])
def test_extract_files_contain_expected_rows_in_order(
    stocked, awkward_dir, as_if_large, monkeypatch, caplog, rows_per_file
):
    monkeypatch.setattr(
        export, "write_csv", partial(export.write_csv, rows_per_file=rows_per_file)
    )
    marts = gold.refresh_marts(stocked, Run(TODAY))
    batch = export.publish_extracts(
        stocked, Run(TODAY), {"outstanding_revenue": 3, "doctor_performance": 0}
    )
    assert f"first 3 of its {marts['outstanding_revenue'].count()} rows" in caplog.text

    with connect_duckdb(awkward_dir) as connection:
        lines = connection.sql(
            f"FROM ({publishing_sql.NUMBERED_LINES}) ORDER BY line_no"
        ).fetchall()
        fingerprints = {
            name: value
            for name, _, value in connection.sql(publishing_sql.FINGERPRINTS).fetchall()
        }
    for name, mart in MARTS.items():
        expected = [
            [cell or "" for cell in cells]
            for mart_name, _, cells in lines
            if mart_name == name
        ]
        is_truncated = name == "outstanding_revenue"
        assert read_extract_lines(batch, name) == (
            mart.schema.names,
            expected[:3] if is_truncated else expected,
        )
        assert (
            batch.facts["extracts"][name]["fingerprint"] == fingerprints[name]
        ) != is_truncated

    _, [(exported_at, table_count)] = read_extract_lines(batch, "meta_refresh")
    assert (
        datetime.fromisoformat(exported_at).utcoffset() == timedelta(0)
        and table_count == "13"
    )


def test_refresh_marker_write_failure_only_logs_warning(stocked, monkeypatch, caplog):
    gold.refresh_marts(stocked, Run(TODAY), ["total_patients"])
    monkeypatch.setattr(export, "REFRESH_MARKER", "total_patients")
    export.publish_extracts(stocked, Run(TODAY))
    assert "marker was not written" in caplog.text
    assert collect_sorted_rows(
        export.read_published_marts(stocked)["total_patients"]
    ) == [(40,)]


def test_fingerprint_ignores_row_order_but_not_nulls(spark):
    df = spark.createDataFrame([(1, "a"), (2, None), (2, None)], "id int, text string")
    fingerprint = collect_sorted_rows(export.table_fingerprint(df))
    assert (
        collect_sorted_rows(
            export.table_fingerprint(df.repartition(3).orderBy(desc("id")))
        )
        == fingerprint
    )
    assert collect_sorted_rows(export.table_fingerprint(df.fillna(""))) != fingerprint


@pytest.mark.parametrize(
    ("latest", "first"),
    [(date(2024, 8, 15), date(2024, 3, 1)), (date(2024, 8, 1), date(2024, 2, 1))],
)
def test_recent_period_starts_on_month_boundary(spark, latest, first):
    appointments = spark.createDataFrame(
        [(latest - timedelta(days_ago),) for days_ago in range(300)],
        "scheduled_date date",
    )
    recent_df = profiles.daily_appointments_recent({"appointments": appointments})
    assert collect_sorted_rows(
        recent_df.selectExpr("min(appointment_date)", "max(appointment_date)")
    ) == [(first, latest)]


def test_cli_runs_pipeline_stage_by_stage(warehouse, awkward_dir, caplog, capsys):
    def run_cli(*args):
        return cli.main([*args, "--warehouse", warehouse.root, "--today", "2025-01-01"])

    caplog.set_level(logging.INFO, "wardflow")
    assert run_cli("adopt", awkward_dir) == 0
    assert run_cli("run", "extract", "--tables", awkward_dir) == 0
    for stage in ("bronze", "silver", "gold", "export"):
        assert run_cli("run", stage) == 0
        assert f"Stage {stage} took" in caplog.text
    assert run_cli("run", "--tables", awkward_dir) == 0
    published_totals = gold.control_totals(export.read_published_marts(warehouse))
    assert_matches_sql(published_totals, etl_sql.PUBLISHED_CONTROL_TOTALS, awkward_dir)

    assert run_cli("profile") == run_cli("profile") == 0
    assert len(warehouse.folder("reports").batches()) == 2
    # Some stored bills are neither paid nor pending, and no mart accounts for those.
    assert run_cli("reconcile") == 1
    assert run_cli("audit") == 0
    assert warehouse.folder("audit/root_causes").latest().facts["rows"] > 0

    capsys.readouterr()
    assert run_cli("superseded") == 0
    old_gold_paths = [
        path
        for path in capsys.readouterr().out.split()
        if path.startswith(warehouse.gold.root)
    ]
    assert len(old_gold_paths) == 1 and old_gold_paths != [warehouse.gold.latest().path]
