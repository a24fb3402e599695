"""Profile string columns before type conversion."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardflow.functions.text import sql_list, sql_name, stripped_sql


def profile_text_columns(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return one row per column with its row, null, blank and exact distinct counts, and its maximum length.

    The table is scanned once. Counts are partially aggregated before the shuffle, which is keyed by
    value, so neither a column nor a frequent value becomes a hot key.
    """
    counts = (
        df.selectExpr(
            f"posexplode(array({', '.join(map(sql_name, columns))})) AS (place, value)"
        )
        .groupBy("place", "value")
        .count()
    )
    zero_counts = df.sparkSession.range(len(columns), numPartitions=1).selectExpr(
        "int(id)", "NULL", "0L"
    )
    return (
        counts.union(zero_counts)
        .groupBy(expr(f"array{sql_list(columns)}[place] AS column_name"))
        .agg(
            expr("sum(count) AS row_count"),
            expr("sum(if(value IS NULL, count, 0)) AS null_count"),
            expr(f"sum(if({stripped_sql('value')} = '', count, 0)) AS blank_count"),
            expr("count(value) AS distinct_count"),
            expr("max(char_length(value)) AS max_length"),
        )
    )
