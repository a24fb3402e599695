"""Jobs that ingest workbooks and delivered files into the landing and bronze layers."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from wardflow import schemas
from wardflow.operators import grids
from wardflow.operators.frames import union_all
from wardflow.plans import bronze, extract
from wardflow.plans.warehouse import Run
from wardflow.queries.common import create_empty_warehouse
from wardflow.sources import deliveries
from wardflow.sources.dataset import raw_tables, read_table
from wardflow.sources.scratch import stage


def _describe_tabs(sheet_rows_df: DataFrame) -> DataFrame:
    return grids.describe_grids(
        stage(grids.summarize_grid_blocks(sheet_rows_df, extract.TAB), "outline"),
        extract.TAB,
    )


def clean_sheet_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the data rows of every workbook tab, dropping completely empty rows and columns."""
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    return grids.clean_lines(
        sheet_rows_df, stage(_describe_tabs(sheet_rows_df), "tabs"), extract.TAB
    ).drop("sheet_row_id")


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the normalised name, position and non-empty cell count of each used column in every workbook tab."""
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    return grids.grid_columns(_describe_tabs(sheet_rows_df), extract.TAB)


def extract_to_landing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write every workbook's five entity tabs to landing as CSV and return each tab's status, size and checksum."""
    sheet_rows_df = read_table(spark, data_dir, "sheet_rows")
    return extract.land_workbooks(
        create_empty_warehouse(spark), sheet_rows_df, Run()
    ).drop("path")


def land_raw_tables(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the five raw tables to landing as cleaned CSV and return their row counts, checksums and part file MD5s."""
    warehouse = create_empty_warehouse(spark)
    extract.land_raw_tables(warehouse, raw_tables(spark, data_dir), Run())
    return extract.describe_landed_tables(warehouse).drop("path")


def landing_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Round-trip raw patients through landing CSV files and return the bronze rows, with string values preserved."""
    warehouse = create_empty_warehouse(spark)
    run = Run()
    landing = extract.land_raw_tables(
        warehouse, {"patients": read_table(spark, data_dir, "raw_patients")}, run
    )
    bronze.load_folder(warehouse, landing.path, run, truncate=True)
    patients_df = bronze.read_bronze_table(warehouse, "patients")
    return patients_df.selectExpr(
        "record_no AS row_no", *schemas.SILVER["patients"].names
    )


def file_checksum(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivered file's size and MD5, and the first file with identical content."""
    return deliveries.file_checksum(read_table(spark, data_dir, "landing_files"))


def csv_to_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse every readable delivered file into string records, mapping fields to table columns by name."""
    return deliveries.csv_to_bronze(
        read_table(spark, data_dir, "landing_files"), bronze.FILE_LAYOUTS
    )


def bronze_load_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Truncate bronze, load all delivered files and return the load manifest."""
    warehouse = create_empty_warehouse(spark)
    bronze.load_deliveries(
        warehouse, read_table(spark, data_dir, "landing_files"), Run(), truncate=True
    )
    return warehouse.load_manifest.read()


def bronze_load_append(
    spark: SparkSession, data_dir: str, cutoff_date: date = date(2024, 7, 1)
) -> DataFrame:
    """Append delivered files to bronze in two runs split at ``cutoff_date`` and return a summary per run and table."""
    warehouse = create_empty_warehouse(spark)
    files_df = read_table(spark, data_dir, "landing_files")
    is_before_cutoff = to_date("received_at") < cutoff_date
    summaries = []
    for run_no, batch_filter in enumerate(
        [is_before_cutoff, ~is_before_cutoff], start=1
    ):
        load = bronze.load_deliveries(warehouse, files_df.filter(batch_filter), Run())
        summaries.append(
            bronze.load_summary(warehouse, load).selectExpr(f"{run_no} AS run_no", "*")
        )
    return union_all(summaries)
