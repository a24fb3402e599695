"""Read and write CSV files with headers, preserving text exactly on a round trip."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

# Multiline CSV files are not splittable and are each read by a single task, so limit their size.
ROWS_PER_FILE = 500_000

# Spark's defaults trim values, treat a backslash as an escape, and drop NUL characters inside quotes.
_DIALECT = {
    "header": True,
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
READ_OPTIONS = {
    **_DIALECT,
    "multiLine": True,
    "lineSep": "\n",
    "enforceSchema": False,
    "mode": "FAILFAST",
}


def write_csv(rows: DataFrame, path: str, rows_per_file: int = ROWS_PER_FILE) -> None:
    """Write ``rows`` to a new directory of UTF-8 part files, each with a header.

    Nulls are written as empty fields. An empty DataFrame produces a header-only file.
    """
    # Quote nulls in single-column tables: an unquoted empty field is a blank line, which is skipped on read.
    null_value = '""' if len(rows.columns) == 1 else ""
    rows.write.options(
        **_DIALECT, nullValue=null_value, maxRecordsPerFile=rows_per_file
    ).csv(path)


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return the column names of a CSV file, or of the first part file in a directory."""
    return spark.read.options(**_DIALECT, multiLine=True).csv(path).columns


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files written by :func:`write_csv`, failing if a header or value does not match ``schema``."""
    return spark.read.options(**READ_OPTIONS).schema(schema).csv(path)


def combined_checksum(checksum_expr: str) -> Column:
    """Build an aggregate expression that combines the MD5 checksums of a table's part files.

    The result is the file's own MD5 for a single file, otherwise the MD5 of the sorted, concatenated MD5s.
    """
    checksums = f"sort_array(collect_list({checksum_expr}))"
    return expr(
        f"if(size({checksums}) = 1, get({checksums}, 0), md5(array_join({checksums}, '')))"
    )
