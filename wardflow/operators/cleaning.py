"""DataFrame cleaning: drop empty rows and columns, normalize headers and coerce column types."""

from __future__ import annotations

import re
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, isnull, when

from wardflow.functions.text import WHITE_SPACE, sql_name

# Header values treated as a missing column name.
BLANK_HEADERS = ("", "nan", "None")

# The default name that Spark's CSV reader gives a column with an empty header.
_UNNAMED_BY_SPARK = re.compile(r"_c\d+")


def _is_non_empty_sql(name: str) -> str:
    return f"string({sql_name(name)}) != ''"


def drop_empty_rows(df: DataFrame, among: Sequence[str] | None = None) -> DataFrame:
    """Drop rows that are null or empty in all of the ``among`` columns (default: all columns)."""
    columns = df.columns if among is None else among
    return df.filter(" OR ".join(map(_is_non_empty_sql, columns)) or "false")


def drop_empty_columns(df: DataFrame, among: Sequence[str] | None = None) -> DataFrame:
    """Drop columns that are null or empty in every row. Triggers a scan of the ``among`` columns."""
    columns = df.columns if among is None else among
    if not columns:
        return df
    non_empty_counts = df.selectExpr(
        *(f"count_if({_is_non_empty_sql(name)})" for name in columns)
    ).first()
    return df.drop(
        *(name for name, count in zip(columns, non_empty_counts) if count == 0)
    )


def normalize_headers(df: DataFrame) -> DataFrame:
    """Trim column names and rename unnamed columns to ``col_<position>`` (zero-based)."""

    def is_blank(name: str) -> bool:
        return name in BLANK_HEADERS or _UNNAMED_BY_SPARK.fullmatch(name) is not None

    columns = [
        f"col_{i}" if is_blank(name) else name.strip(WHITE_SPACE)
        for i, name in enumerate(df.columns)
    ]
    return df.toDF(*columns)


def coerce_columns(
    df: DataFrame, parser: Callable[[str], Column], columns: Sequence[str]
) -> DataFrame:
    """Parse the string ``columns`` with ``parser``, recording each row's first failure in ``failed_column``."""
    parsed = df.withColumns({name: parser(sql_name(name)) for name in columns})
    failures = (when(isnull(sql_name(name)), name) for name in columns)
    return parsed.withColumn("failed_column", coalesce(*failures))
