"""Readers for a directory of input tables, each a Parquet file or directory named ``<name>.parquet``."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator, Mapping
from functools import cache

from pyspark.sql import DataFrame, SparkSession

from wardflow import schemas

Tables = Mapping[str, DataFrame]

INPUT_SCHEMAS = {
    **schemas.SILVER,
    **{f"raw_{name}": raw_schema for name, raw_schema in schemas.RAW.items()},
    "landing_files": schemas.DELIVERED_FILES,
    "sheet_rows": schemas.SHEET_ROWS,
    "imported_rows": schemas.IMPORTED_ROWS,
    "branch_patients": schemas.SILVER["patients"],
    "patient_reviews": schemas.PATIENT_REVIEWS,
}


class LazyTables(Tables):
    """Mapping of table names to DataFrames, loaded on first access so a job lists only the files it needs."""

    def __init__(self, names: Iterable[str], loader: Callable[[str], DataFrame]):
        self._names = tuple(names)
        self._read = cache(loader)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._names:
            raise KeyError(name)
        return self._read(name)

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def table_path(data_dir: str, name: str) -> str:
    """Return the path of a table under ``data_dir``."""
    return f"{data_dir}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(table_path(data_dir, name))


def silver_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the five typed silver tables in ``data_dir``."""
    return LazyTables(
        schemas.TABLE_NAMES, lambda name: read_table(spark, data_dir, name)
    )


def raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Return the five ``raw_`` tables in ``data_dir``, keyed by their silver table names."""
    return LazyTables(
        schemas.TABLE_NAMES, lambda name: read_table(spark, data_dir, f"raw_{name}")
    )


def stream_table(
    spark: SparkSession, data_dir: str, name: str, **options: str | int
) -> DataFrame:
    """Read an input table as a file stream, rate-limited by ``options`` such as ``maxBytesPerTrigger``."""
    # The file source accepts a directory or a glob, but not a single file. A glob matches either layout.
    pattern = table_path(data_dir, f"{{{name}}}")
    return (
        spark.readStream.schema(INPUT_SCHEMAS[name]).options(**options).parquet(pattern)
    )
