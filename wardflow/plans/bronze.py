"""Landing to bronze: load CSV files into five string-typed tables and write a load manifest.

Each load is a single batch, so the five tables are updated atomically. The batch is a Parquet directory
partitioned by ``section``: one partition for each table's records, and one for file metadata.
"""

from __future__ import annotations

import logging
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import col, count, expr, lit, when

from wardflow import schemas
from wardflow.functions.text import sql_list
from wardflow.operators.frames import union_all, union_labelled
from wardflow.operators.joins import lookup
from wardflow.operators.ordering import number_rows, add_exclusive_running_sum
from wardflow.plans.warehouse import Run, Warehouse, utc_timestamp_literal
from wardflow.schemas import INT, LONG, TEXT, UTC_TIMESTAMP, schema, text_columns
from wardflow.session import run_concurrently
from wardflow.sources.csv_files import combined_checksum, read_header
from wardflow.sources.dataset import LazyTables, Tables
from wardflow.sources.deliveries import FAILED, IGNORED, LOADED, MISSING, split_files
from wardflow.sources.files import Folder
from wardflow.sources.scratch import stage
from wardflow.sources.store import Batch, BatchMetadata, create_empty_df
from wardflow.sources.whole_files import has_balanced_chunks, read_chunks

log = logging.getLogger(__name__)

FILE_LAYOUTS = {
    f"{name}.csv": columns.names for name, columns in schemas.SILVER.items()
}

FILES = "files"
_FILE = {
    "load_no": INT,
    "received_at": UTC_TIMESTAMP,
    "delivery_id": LONG,
    "file_id": LONG,
}
_SECTIONS = {
    FILES: schema(
        **_FILE,
        file_name=TEXT,
        file_status=TEXT,
        row_count=LONG,
        last_record_no=LONG,
        checksum=TEXT,
    ),
    **{
        name: schema(**_FILE, record_no=LONG, **text_columns(columns.names))
        for name, columns in schemas.SILVER.items()
    },
}

TABLE_NAME = "'bronze.' || replace(file_name, '.csv') AS table_name"


def load_deliveries(
    warehouse: Warehouse, files_df: DataFrame, run: Run, truncate: bool = False
) -> Batch:
    """Append delivered files to bronze, or overwrite it if ``truncate`` is set, and replace the manifest.

    Unreadable files are skipped entirely without failing the load. Records are not deduplicated.
    """
    batch = store_deliveries(warehouse, files_df, run, truncate)
    _replace_manifest(warehouse, batch)
    return batch


def store_deliveries(
    warehouse: Warehouse, files_df: DataFrame, run: Run, truncate: bool = False
) -> Batch:
    """Write all five tables in one job, like :func:`load_deliveries` but without updating the manifest."""

    def write_batch(path: str, load_no: int) -> BatchMetadata:
        df = split_files(files_df, FILE_LAYOUTS).selectExpr(
            "*",
            f"{load_no} AS load_no",
            "row_count AS last_record_no",
            f"if(record_no = 0, '{FILES}', replace(file_name, '.csv')) AS section",
        )
        df.write.partitionBy("section").parquet(path)
        output_dir = Folder(warehouse.spark, path)
        sections = [
            section for section in _SECTIONS if output_dir.has(f"section={section}")
        ]
        return {"sections": sections, "one_file_per_table": False}

    return _publish(warehouse, run, truncate, write_batch)


def load_folder(
    warehouse: Warehouse, folder: str, run: Run, truncate: bool = False
) -> Batch:
    """Load each of the five tables from ``<table>.csv``, a file or a directory of part files of any size.

    Parsing rules are the same as for delivered files. Missing or unreadable files are skipped and reported, so
    ``truncate`` leaves their tables empty. Records are numbered by ``row_no`` if present, otherwise in file order.
    """
    spark = warehouse.spark
    source = Folder(spark, folder)

    def write_batch(path: str, load_no: int) -> BatchMetadata:
        lineage = {
            "load_no": lit(load_no),
            "received_at": utc_timestamp_literal(run.started_at),
            "delivery_id": lit(load_no),
            "file_id": lit(0),
        }

        def load_table(name: str) -> tuple[str, DataFrame]:
            metadata = {"file_status": MISSING, "row_count": 0}
            if source.has(f"{name}.csv"):
                metadata = _write_records(
                    spark,
                    f"{source.path}/{name}.csv",
                    name,
                    lineage,
                    f"{path}/section={name}",
                )
            literals = {
                column: lit(value)
                for column, value in {**metadata, "file_name": f"{name}.csv"}.items()
            }
            metadata_df = spark.range(1, numPartitions=1).withColumns(
                {**lineage, **literals}
            )
            return metadata["file_status"], metadata_df.to(_SECTIONS[FILES])

        statuses, metadata_dfs = zip(
            *run_concurrently(spark, load_table, schemas.TABLE_NAMES)
        )
        union_all(metadata_dfs).coalesce(1).write.parquet(f"{path}/section={FILES}")
        loaded_tables = [
            name
            for name, status in zip(schemas.TABLE_NAMES, statuses)
            if status == LOADED
        ]
        return {"sections": [FILES, *loaded_tables], "one_file_per_table": True}

    batch = _publish(warehouse, run, truncate, write_batch)
    _replace_manifest(warehouse, batch)
    return batch


def _write_records(
    spark: SparkSession, file: str, name: str, lineage: dict[str, Column], path: str
) -> BatchMetadata:
    """Write one CSV table's records to ``path`` and return its load status, row count and checksum."""
    chunks_df = read_chunks(spark, file).withColumn("file_name", lit(name))
    layouts = {name: ["row_no", *schemas.SILVER[name].names]}
    df = split_files(chunks_df, layouts, deal_out=not has_balanced_chunks(spark, file))
    df = df.selectExpr("*", "record_no > 0 AS is_record")
    if "row_no" in (column.strip('"\r') for column in read_header(spark, file)):
        df = df.selectExpr("*", "try_cast(row_no AS bigint) AS number")
    else:
        df = number_rows(
            df, ["path", "piece_no", "record_no"], "number", within=["is_record"]
        )
    observation = Observation()
    df = df.observe(
        observation,
        expr("count_if(is_record) AS row_count"),
        expr("max(if(is_record, number, NULL)) AS last_record_no"),
        expr(
            f"count_if(if(is_record, number IS NULL, file_status = '{FAILED}')) AS faults"
        ),
        expr("count(checksum) AS parts"),
        combined_checksum("checksum").alias("checksum"),
    )
    records_df = df.filter("is_record").withColumns(
        {**lineage, "record_no": col("number")}
    )
    records_df.to(_SECTIONS[name]).write.parquet(path)
    if observation.get["faults"] or not observation.get["parts"]:
        log.warning(
            "Refused %s: no usable header, or a record with surplus fields or without its row_no",
            file,
        )
        return {
            "file_status": FAILED,
            "row_count": 0,
            "checksum": observation.get["checksum"],
        }
    return {"file_status": LOADED, **observation.get}


def _publish(
    warehouse: Warehouse,
    run: Run,
    truncate: bool,
    write: Callable[[str, int], BatchMetadata],
) -> Batch:
    """Call ``write`` with an output path and load number, and publish the sections it writes as one batch."""
    existing = warehouse.bronze.batches()
    load_no = 1 if truncate else len(existing) + 1
    return warehouse.bronze.add(
        run.run_id,
        lambda path: write(path, load_no),
        replaces=existing if truncate else (),
    )


def _replace_manifest(warehouse: Warehouse, batch: Batch) -> None:
    manifest = warehouse.load_manifest.replace(
        load_manifest(read_loaded_files(warehouse, [batch])),
        batch.label,
        records=expr("coalesce(sum(row_count), 0)"),
        skipped=expr(f"count_if(status != '{LOADED}')"),
    )
    log.info("bronze: loaded %d records", manifest.facts["records"])
    if manifest.facts["skipped"]:
        log.warning(
            "bronze: %d files were missing or failed; see the load manifest",
            manifest.facts["skipped"],
        )


def load_manifest(files_df: DataFrame) -> DataFrame:
    """Return one row per delivery and expected file, with its status: loaded, failed or missing.

    A multipart file is ``failed`` if any part failed. Its checksum is the MD5 of the parts' sorted MD5s.
    """
    # Explode each file over all five expected names, so a delivery with only unexpected files still gets its rows.
    is_present = f"file_name = expected AND file_status != '{MISSING}'"
    return (
        files_df.selectExpr("*", f"explode(array{sql_list(FILE_LAYOUTS)}) AS expected")
        .selectExpr(
            "delivery_id",
            "expected AS file_name",
            *(
                f"if({is_present}, {name}, NULL) AS {name}"
                for name in ("row_count", "checksum", "file_status")
            ),
        )
        .groupBy("delivery_id", "file_name", expr(TABLE_NAME))
        .agg(
            expr("coalesce(sum(row_count), 0) AS row_count"),
            when(count("checksum") > 0, combined_checksum("checksum")).alias(
                "checksum"
            ),
            expr(
                f"""CASE bool_and(file_status = '{LOADED}')
                    WHEN true THEN '{LOADED}' WHEN false THEN '{FAILED}' ELSE '{MISSING}' END AS status"""
            ),
        )
    )


def count_files_by_table(files_df: DataFrame, *extra_group_cols: Column) -> DataFrame:
    """Count loaded files, failed files and rows per bronze table in the output of :func:`read_loaded_files`.

    A file read in chunks is counted once, using the chunk that carries its checksum.
    """
    return (
        files_df.filter(col("file_status") != IGNORED)
        .groupBy(expr(TABLE_NAME), *extra_group_cols)
        .agg(
            expr(
                f"count_if(file_status = '{LOADED}' AND checksum IS NOT NULL) AS files_loaded"
            ),
            expr(
                f"count_if(file_status = '{FAILED}' AND checksum IS NOT NULL) AS files_failed"
            ),
            expr("sum(row_count) AS row_count"),
        )
    )


def load_summary(warehouse: Warehouse, batch: Batch) -> DataFrame:
    """Return each table's file counts and ``rows_added`` for ``batch``, along with its current total row count."""
    totals = {
        f"bronze.{name}": read_bronze_table(warehouse, name).selectExpr(
            "count(*) AS rows_total"
        )
        for name in schemas.TABLE_NAMES
    }
    added_df = count_files_by_table(
        read_loaded_files(warehouse, [batch])
    ).withColumnRenamed("row_count", "rows_added")
    return added_df.join(
        union_labelled(totals, "table_name"), "table_name", "right"
    ).fillna(0)


def _read_section(
    warehouse: Warehouse, section: str, batches: Sequence[Batch] | None
) -> DataFrame:
    batches = warehouse.bronze.batches() if batches is None else batches
    paths = [
        f"{batch.path}/section={section}"
        for batch in batches
        if section in batch.facts["sections"]
    ]
    if not paths:
        return create_empty_df(warehouse.spark, _SECTIONS[section])
    return warehouse.spark.read.schema(_SECTIONS[section]).parquet(*paths)


def read_loaded_files(
    warehouse: Warehouse, batches: Sequence[Batch] | None = None
) -> DataFrame:
    """Read the status, row count and checksum of every file in ``batches`` (default: all current batches)."""
    return _read_section(warehouse, FILES, batches)


def read_bronze_table(
    warehouse: Warehouse, name: str, batches: Sequence[Batch] | None = None
) -> DataFrame:
    """Read a bronze table's string columns, with the load, file and record lineage of each row."""
    return _read_section(warehouse, name, batches)


def read_numbered_bronze(warehouse: Warehouse) -> Tables:
    """Read the bronze tables as input for the silver load, with a ``row_no`` that continues across files.

    Files are ordered by load, then by time received. Only the file metadata is sorted, not the records.
    """
    batches = warehouse.bronze.batches()
    offsets_df = None
    if len(batches) > 1 or not all(
        batch.facts["one_file_per_table"] for batch in batches
    ):
        files_df = read_loaded_files(warehouse, batches).filter("row_count > 0")
        offsets_df = stage(
            add_exclusive_running_sum(
                files_df, list(_FILE), "last_record_no", "start", ["file_name"]
            ),
            "file-starts",
        )

    def read_table(name: str) -> DataFrame:
        df = read_bronze_table(warehouse, name, batches)
        if offsets_df is None:
            return df.withColumnRenamed("record_no", "row_no").to(schemas.RAW[name])
        table_offsets_df = offsets_df.filter(col("file_name") == f"{name}.csv").select(
            *_FILE, "start"
        )
        df = lookup(df, table_offsets_df, list(_FILE), spread_by="record_no")
        return df.withColumn("row_no", expr("start + record_no")).to(schemas.RAW[name])

    return LazyTables(schemas.TABLE_NAMES, read_table)
