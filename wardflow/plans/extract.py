"""Source to landing: write tables or spreadsheet workbooks as cleaned CSV files with headers."""

from __future__ import annotations

import logging
import operator
from functools import partial

from pyspark.sql import DataFrame, Observation, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat_ws,
    count,
    expr,
    floor,
    lit,
    md5,
    when,
)

from wardflow import schemas
from wardflow.functions.cells import cell_text, fingerprint
from wardflow.functions.csv_text import csv_line
from wardflow.functions.text import sql_list, sql_text
from wardflow.operators.cleaning import (
    drop_empty_columns,
    drop_empty_rows,
    normalize_headers,
)
from wardflow.operators.frames import union_labelled
from wardflow.operators.grids import clean_lines, describe_grids, summarize_grid_blocks
from wardflow.operators.joins import lookup
from wardflow.operators.sizes import shuffle_partitions
from wardflow.plans.warehouse import Run, Warehouse, utc_timestamp_literal
from wardflow.schemas import INT, LONG, TEXT, schema
from wardflow.session import run_concurrently
from wardflow.sources.csv_files import combined_checksum, write_csv
from wardflow.sources.dataset import Tables
from wardflow.sources.scratch import stage, stage_measured
from wardflow.sources.store import Batch, BatchMetadata, create_empty_df
from wardflow.sources.whole_files import read_chunks

log = logging.getLogger(__name__)

TAB = ("workbook_id", "tab")
_PART = ("workbook_id", "file_name", "part")

# Each part file is later read as a single value, so large tabs are split at about this many lines or bytes.
LINES_PER_PART = 100_000
BYTES_PER_PART = 16 * 2**20
_BLOCKS_PER_PART = 400

EXTRACT_REPORT = schema(
    workbook_id=LONG,
    tab=TEXT,
    status=TEXT,
    row_count=LONG,
    column_count=INT,
    checksum=TEXT,
    path=TEXT,
)


def land_raw_tables(warehouse: Warehouse, sources: Tables, run: Run) -> Batch:
    """Overwrite the landing area with one ``<name>.csv`` directory per source table.

    Empty rows are dropped and headers normalised. Empty columns are dropped unless they are in the bronze schema,
    which would only add them back as nulls. The source's ``row_no`` is preserved; ``received_at`` is dropped.
    """

    def write_batch(path: str) -> BatchMetadata:
        def land_table(name: str) -> BatchMetadata:
            df = sources[name].drop("received_at")
            extra_cols = [
                column for column in df.columns if column not in schemas.RAW[name].names
            ]
            df = normalize_headers(drop_empty_columns(df, among=extra_cols))
            df = drop_empty_rows(
                df, among=[column for column in df.columns if column != "row_no"]
            )
            hash_input = concat_ws(
                ",",
                lit(df.columns),
                fingerprint([cell_text(field) for field in df.schema]),
            )
            observation = Observation()
            df = df.observe(
                observation,
                count("*").alias("row_count"),
                md5(hash_input).alias("checksum"),
            )
            write_csv(df, f"{path}/{name}.csv")
            log.info("Landed %s/%s.csv: %s", path, name, observation.get)
            return observation.get

        return {
            "source": "tables",
            "tables": dict(
                zip(sources, run_concurrently(warehouse.spark, land_table, sources))
            ),
        }

    return warehouse.landing.replace_all(run.run_id, write_batch)


def describe_landed_tables(warehouse: Warehouse) -> DataFrame:
    """Return the ``row_count``, ``checksum``, ``path`` and ``part_checksums`` of each landed table.

    ``part_checksums`` holds the MD5s of the part files, ordered by path. ``checksum`` covers the header and rows
    regardless of how they are split into files, so it only changes when the source does.
    """
    batch = warehouse.landing.latest()
    summaries = {}
    for name, metadata in batch.facts["tables"].items():
        path = f"{batch.path}/{name}.csv"
        summaries[name] = (
            read_chunks(warehouse.spark, path)
            .filter("checksum IS NOT NULL")
            .selectExpr(
                f"{metadata['row_count']}L AS row_count",
                f"'{metadata['checksum']}' AS checksum",
                f"{sql_text(path)} AS path",
                "sort_array(collect_list(struct(path, checksum))).checksum AS part_checksums",
            )
        )
    return union_labelled(summaries, "table_name")


def land_workbooks(
    warehouse: Warehouse,
    sheet_rows: DataFrame,
    run: Run,
    lines_per_part: int = LINES_PER_PART,
) -> DataFrame:
    """Overwrite the landing area with the five entity tabs of every workbook, and return a per-tab report.

    Tabs are processed in load order. A workbook's first missing tab is marked ``missing_tab`` and stops only that
    workbook; its remaining tabs are ``not_run``. A ``landed`` tab is a directory of CSV part files with headers,
    ``files/workbook_id=<id>/file_name=<tab>.csv``. The input is scanned twice: to profile the tabs and to write them.
    """

    def write_batch(path: str) -> BatchMetadata:
        block_size = max(lines_per_part // _BLOCKS_PER_PART, 1)
        blocks_df = stage(summarize_grid_blocks(sheet_rows, TAB, block_size), "outline")
        tabs_df, counts = stage_measured(
            _plan_tabs(
                blocks_df,
                describe_grids(blocks_df, TAB).join(
                    _compute_part_boundaries(blocks_df, lines_per_part), list(TAB)
                ),
            ),
            "tabs",
            landed=expr("count_if(status = 'landed')"),
            stopped=expr("count_if(status = 'missing_tab')"),
        )
        parts_df = stage(
            _build_csv_parts(
                sheet_rows, tabs_df.filter("status = 'landed'"), block_size
            ),
            "parts",
        )
        write_files = partial(parts_df.write.partitionBy(*_PART).text, f"{path}/files")
        write_report = partial(
            _build_extract_report(tabs_df, parts_df, f"{path}/files").write.parquet,
            f"{path}/report",
        )
        run_concurrently(warehouse.spark, operator.call, [write_files, write_report])
        log.info("Landed %d tabs under %s/files", counts["landed"], path)
        if counts["stopped"]:
            log.error(
                "%d workbooks lack a tab and were stopped there; see %s/report",
                counts["stopped"],
                path,
            )
        return {"source": "workbooks", "landed_tabs": counts["landed"]}

    return _read_extract_report(
        warehouse, warehouse.landing.replace_all(run.run_id, write_batch)
    )


def _read_extract_report(warehouse: Warehouse, batch: Batch) -> DataFrame:
    return warehouse.spark.read.schema(EXTRACT_REPORT).parquet(f"{batch.path}/report")


def read_landed_tabs(warehouse: Warehouse) -> DataFrame:
    """Read the report written by the latest :func:`land_workbooks` call."""
    return _read_extract_report(warehouse, warehouse.landing.latest())


def _compute_part_boundaries(blocks_df: DataFrame, lines_per_part: int) -> DataFrame:
    """Compute each tab's ``cuts``: the first block of each part, based on data size rather than line numbers."""
    part_fraction = expr(
        f"greatest(sum(lines) / {lines_per_part}, sum(bytes) / {BYTES_PER_PART}) AS share"
    )
    preceding_window = (
        Window.partitionBy(*TAB)
        .orderBy("block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        blocks_df.groupBy(*TAB, "block")
        .agg(part_fraction)
        .withColumn(
            "part", coalesce(floor(F.sum("share").over(preceding_window)), lit(0))
        )
        .groupBy(*TAB, "part")
        .agg(expr("min(block) AS block"))
        .groupBy(*TAB)
        .agg(expr("sort_array(collect_list(block)) AS cuts"))
    )


def _plan_tabs(blocks_df: DataFrame, grids_df: DataFrame) -> DataFrame:
    """Return one row per workbook and expected tab, with its grid metadata and ``status``."""
    expected_df = (
        blocks_df.select("workbook_id")
        .distinct()
        .selectExpr(
            "workbook_id",
            f"posexplode(array{sql_list(schemas.TABLE_NAMES)}) AS (turn, tab)",
        )
    )
    first_missing = expr("min(if(header_line IS NULL, turn, NULL))").over(
        Window.partitionBy("workbook_id")
    )
    return (
        expected_df.join(grids_df, list(TAB), "left")
        .withColumn("stop", first_missing)
        .selectExpr(
            *grids_df.columns,
            "CASE WHEN turn = stop THEN 'missing_tab' WHEN turn > stop THEN 'not_run' ELSE 'landed' END AS status",
        )
    )


def _build_csv_parts(
    sheet_rows: DataFrame, tabs_df: DataFrame, block_size: int
) -> DataFrame:
    """Build each part's ``content`` without the trailing newline. Tab schemas differ, so CSV is formatted here."""
    records_df = clean_lines(sheet_rows, tabs_df, TAB, also=["cuts"]).selectExpr(
        "* EXCEPT (cuts)",
        f"size(filter(cuts, cut -> cut <= line_no div {block_size})) - 1 AS part",
    )
    headers_df = tabs_df.selectExpr(
        *TAB,
        "columns.column_name AS cells",
        "explode(sequence(0, size(cuts) - 1)) AS part",
    )
    line = when(expr("size(cells) > 0"), csv_line("cells")).otherwise("")
    # Set the partition count explicitly so that many small parts are not all formatted in a single task.
    return (
        records_df.unionByName(headers_df, allowMissingColumns=True)
        .withColumns({"file_name": expr("tab || '.csv'"), "line": line})
        .repartition(shuffle_partitions(sheet_rows), *_PART)
        .groupBy(*_PART)
        .agg(
            expr(
                r"array_join(sort_array(collect_list((line_no, sheet_row_id, line))).line, '\n') AS content"
            )
        )
    )


def _build_extract_report(
    tabs_df: DataFrame, parts_df: DataFrame, folder: str
) -> DataFrame:
    """Return each planned tab's status, row and column counts, and the checksum and path of its part files."""
    checksums_df = parts_df.groupBy(
        "workbook_id", expr("replace(file_name, '.csv') AS tab")
    ).agg(combined_checksum(r"md5(content || '\n')").alias("checksum"))
    path_expr = f"concat({sql_text(folder)}, '/workbook_id=', workbook_id, '/file_name=', tab, '.csv')"
    return tabs_df.join(checksums_df, list(TAB), "left").selectExpr(
        *TAB,
        "status",
        "if(status = 'landed', row_count, 0) AS row_count",
        "if(status = 'landed', size(columns), 0) AS column_count",
        "checksum",
        f"if(status = 'landed', {path_expr}, NULL) AS path",
    )


def landed_workbook_files(warehouse: Warehouse, run: Run) -> DataFrame:
    """Read landed files as bronze deliveries, one per workbook, excluding workbooks with a missing tab."""
    batch = warehouse.landing.latest()
    if not batch.facts["landed_tabs"]:
        return create_empty_df(warehouse.spark, schemas.DELIVERED_FILES)
    incomplete_df = (
        _read_extract_report(warehouse, batch)
        .filter("status = 'missing_tab'")
        .select("workbook_id")
    )
    parts_df = warehouse.spark.read.format("binaryFile").load(f"{batch.path}/files")
    return lookup(
        parts_df, incomplete_df, "workbook_id", spread_by="path", how="left_anti"
    ).select(
        expr("bigint(part) AS file_id"),
        expr("bigint(workbook_id) AS delivery_id"),
        "file_name",
        utc_timestamp_literal(run.started_at).alias("received_at"),
        "length",
        expr("string(content) AS content"),
    )
