"""Command-line interface for running warehouse jobs."""

from __future__ import annotations

import argparse
import logging
import os
from collections.abc import Callable, Sequence
from datetime import date

from wardflow.plans import audit, bronze, database, gold, integrity, profiles, reconcile
from wardflow.plans.etl import STAGES, Load, get_last_run
from wardflow.plans.silver import read_latest_validation_results
from wardflow.plans.warehouse import Run, Warehouse, utc_now
from wardflow.session import build_session
from wardflow.sources.dataset import raw_tables, read_table
from wardflow.sources.inbox import read_inbox
from wardflow.sources.jdbc import Database
from wardflow.streaming.ingest import ingest_inbox

log = logging.getLogger(__name__)

# A command returns the exit status, or None for success.
Command = Callable[[Warehouse, Run, argparse.Namespace], int | None]


def _run(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Run the full ETL pipeline or a single stage."""
    source = None
    if args.tables:
        source = raw_tables(warehouse.spark, args.tables)
    elif args.workbooks:
        source = read_table(warehouse.spark, args.workbooks, "sheet_rows")
    pipeline = Load(
        warehouse,
        source,
        row_caps=dict(args.cap),
        keep_all_doctor_columns=args.keep_all_doctor_columns,
        fail_on_violation=args.fail_on_violation,
    )
    pipeline.run(
        get_last_run(warehouse) if args.resume else run,
        STAGES if args.stage == "all" else [args.stage],
    )


def _register_silver_tables(
    warehouse: Warehouse, run: Run, args: argparse.Namespace
) -> None:
    """Initialize silver from existing typed Parquet tables, without copying them."""
    warehouse.adopt_silver(args.folder)


def _load_files(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Append CSV files to bronze."""
    if args.folder:
        bronze.load_folder(warehouse, args.folder, run, args.truncate)
    else:
        files = read_inbox(warehouse.spark, args.deliveries, bronze.FILE_LAYOUTS)
        bronze.load_deliveries(warehouse, files, run, args.truncate)


def _watch(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Append delivered CSV files to bronze as they arrive, each exactly once."""
    ingest_inbox(warehouse, args.deliveries, args.every).awaitTermination()


def _update_gold(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Incrementally merge new silver rows into the gold marts."""
    gold.update_marts(warehouse, run)


def _profile(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Profile the silver tables and write the results as a new report."""
    profiles.write_report(warehouse, run)


def _reconcile(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> int:
    """Reconcile gold against silver; the exit status is 1 if they differ."""
    checks_df = reconcile.reconcile_all(warehouse.silver(), gold.read_marts(warehouse))
    failed_df = warehouse.store("audit/reconciliation", checks_df, run).filter("NOT ok")
    failure_count = failed_df.count()
    if not failure_count:
        log.info("Gold agrees with silver")
        return 0
    log.error(
        "%d checks failed; all checks are stored in %s/audit/reconciliation",
        failure_count,
        warehouse.root,
    )
    failed_df.show(truncate=False)
    return 1


def _audit(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Write audit reports on the last load's rejects and ignored updates, and on silver integrity."""
    validation_results = read_latest_validation_results(warehouse)
    silver = warehouse.silver()
    warehouse.store(
        "audit/reject_reasons", audit.reject_reason_summary(validation_results), run
    )
    warehouse.store(
        "audit/root_causes", audit.reject_root_causes(validation_results), run
    )
    warehouse.store(
        "audit/ignored_updates",
        audit.ignored_update_report(validation_results, silver),
        run,
    )
    warehouse.store(
        "audit/integrity", integrity.silver_integrity_check(silver, run.today), run
    )


def _list_superseded(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """List the folders that can be deleted while no job is running."""
    for path in warehouse.superseded():
        print(path)


def _sync_database(warehouse: Warehouse, run: Run, args: argparse.Namespace) -> None:
    """Rebuild a database's gold tables from its silver tables, overwriting the warehouse's silver layer."""
    credentials = {
        "user": os.environ.get("WARDFLOW_DB_USER"),
        "password": os.environ.get("WARDFLOW_DB_PASSWORD"),
    }
    properties = {
        name: value for name, value in credentials.items() if value is not None
    }
    database.sync_gold(Database(warehouse.spark, args.url, properties), warehouse, run)


def _parse_row_limit(text: str) -> tuple[str, int]:
    mart, _, limit = text.partition("=")
    return mart, int(limit)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="wardflow", description="Run a clinic network's data warehouse."
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, action: Command) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=action.__doc__, description=action.__doc__
        )
        subparser.add_argument(
            "--warehouse",
            required=True,
            metavar="DIR",
            help="root folder of the warehouse",
        )
        subparser.add_argument(
            "--today",
            type=date.fromisoformat,
            help="date for ages and births (default: UTC today)",
        )
        subparser.set_defaults(action=action)
        return subparser

    run = add_command("run", _run)
    run.add_argument("stage", nargs="?", default="all", choices=[*STAGES, "all"])
    source_group = run.add_mutually_exclusive_group()
    source_group.add_argument(
        "--tables",
        metavar="DIR",
        help="extract from the raw_<table>.parquet in this folder",
    )
    source_group.add_argument(
        "--workbooks",
        metavar="DIR",
        help="extract from the sheet_rows.parquet in this folder",
    )
    run.add_argument(
        "--resume",
        action="store_true",
        help="with the same arguments, finish the last run",
    )
    run.add_argument(
        "--cap",
        type=_parse_row_limit,
        action="append",
        default=[],
        metavar="MART=ROWS",
        help="cut an extract",
    )
    run.add_argument(
        "--keep-all-doctor-columns",
        action="store_true",
        help="store experience, department, status",
    )
    run.add_argument(
        "--fail-on-violation",
        action="store_true",
        help="stop if a row breaks a table constraint",
    )

    add_command("adopt", _register_silver_tables).add_argument(
        "folder", help="holds patients.parquet and the other four tables"
    )

    load = add_command("load-files", _load_files)
    files_group = load.add_mutually_exclusive_group(required=True)
    files_group.add_argument(
        "--folder", metavar="DIR", help="holds patients.csv and the other four files"
    )
    files_group.add_argument(
        "--deliveries", metavar="DIR", help="holds one such folder per delivery"
    )
    load.add_argument("--truncate", action="store_true", help="empty bronze first")

    watch = add_command("watch", _watch)
    watch.add_argument("deliveries", help="holds one folder of CSV files per delivery")
    watch.add_argument(
        "--every",
        metavar="INTERVAL",
        help="keep looking, say every '1 minute' (default: catch up)",
    )

    add_command("update-gold", _update_gold)
    add_command("profile", _profile)
    add_command("reconcile", _reconcile)
    add_command("audit", _audit)
    add_command("superseded", _list_superseded)
    add_command("sync-database", _sync_database).add_argument(
        "url", help="JDBC URL of the database"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("wardflow").setLevel(logging.INFO)
    warehouse = Warehouse(build_session(), args.warehouse)
    return args.action(warehouse, Run(args.today or utc_now().date()), args) or 0
