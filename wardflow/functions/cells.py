"""Format typed values as plain text cells for reporting tools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    conv,
    expr,
    lit,
    md5,
    substring,
)
from pyspark.sql.types import (
    DoubleType,
    FloatType,
    StructField,
    TimestampNTZType,
    TimestampType,
    TimeType,
)

from wardflow.functions.text import sql_name

# Null marker and cell separator used to serialize a row for fingerprinting.
NULL_MARKER = "__NA__"
CELL_SEPARATOR = "\x1f"


def cell_text(field: StructField) -> Column:
    """Cast a column to string, with ISO dates, times truncated to seconds, full-scale decimals and NaN as null."""
    column = sql_name(field.name)
    string_sql = f"string({column})"
    if isinstance(field.dataType, (TimestampType, TimestampNTZType, TimeType)):
        string_sql = f"substring_index({string_sql}, '.', 1)"
    elif isinstance(field.dataType, (FloatType, DoubleType)):
        string_sql = f"CASE WHEN NOT isnan({column}) THEN {string_sql} END"
    return expr(string_sql)


def fingerprint(cells: Sequence[Column]) -> Column:
    """Return an aggregate checksum that is independent of row order: the exact sum of 60-bit row hashes."""
    serialized_row = array_join(array(*cells), CELL_SEPARATOR, NULL_MARKER)
    row_hash = conv(substring(md5(serialized_row), 1, 15), 16, 10).cast("decimal(28,0)")
    return coalesce(F.sum(row_hash), lit(0))
