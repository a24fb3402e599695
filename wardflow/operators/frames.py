"""Helpers for unioning multiple DataFrames."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import DataFrame

from wardflow.functions.text import sql_text


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def union_labelled(dfs: Mapping[str, DataFrame], label_column: str) -> DataFrame:
    """Apply :func:`union_all`, with each DataFrame's name in a leading column named by ``label_column``."""
    return union_all(
        df.selectExpr(f"{sql_text(name)} AS {label_column}", "*")
        for name, df in dfs.items()
    )
