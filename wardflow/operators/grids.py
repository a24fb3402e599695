"""Bulk cleaning of spreadsheet grids.

A grid is the set of lines that share a key. Each line has a ``line_no``, a ``sheet_row_id`` and ``cells``, and
the line with the lowest ``line_no`` is the header. A cell is empty if it is null, zero-length or out of bounds.
Grids are only summarised through aggregations, so a grid's lines are never collected into a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from wardflow.functions.text import sql_list, stripped_sql
from wardflow.operators.cleaning import BLANK_HEADERS
from wardflow.operators.joins import lookup


def summarize_grid_blocks(
    lines: DataFrame, keys: Sequence[str], block_size: int = 2**31
) -> DataFrame:
    """Compute the statistics needed to describe and split the grids, in a single pass over their cells.

    Lines are grouped by ``block`` of line numbers and by the indices of their non-empty cells (``places``).
    """
    indices_sql = (
        "array_compact(transform(cells, (cell, place) -> if(cell != '', place, NULL)))"
    )
    return lines.groupBy(
        *keys,
        expr(f"line_no div {block_size} AS block"),
        expr(f"{indices_sql} AS places"),
    ).agg(
        expr("count(*) AS lines"),
        expr("sum(octet_length(array_join(cells, ','))) AS bytes"),
        expr("min(struct(line_no, sheet_row_id, cells)) AS first"),
    )


def describe_grids(block_stats: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return each grid's ``header_line``, ``row_count`` of non-empty data lines, and ``columns``.

    ``block_stats`` is the output of :func:`summarize_grid_blocks`. ``columns`` lists the columns that contain
    data, each with its output ``column_index``, its ``source_index`` in the grid, a cleaned ``column_name``
    and its count of ``filled_cells``.
    """
    grid_stats = block_stats.groupBy(*keys).agg(
        expr("min(first).line_no AS header_line"),
        expr("min(first).cells AS header"),
        expr("sum(if(size(places) > 0, lines, 0)) AS filled_lines"),
    )
    column_stats = (
        block_stats.selectExpr(*keys, "lines", "explode(places) AS source_index")
        .groupBy(*keys, "source_index")
        .agg(expr("sum(lines) AS filled"))
        .groupBy(*keys)
        .agg(expr("sort_array(collect_list(struct(source_index, filled))) AS tallies"))
    )
    # The line and cell counts include the header, so subtract it here.
    header_cell = "get(header, tally.source_index)"
    data_cell_count = f"tally.filled - if({header_cell} != '', 1, 0)"
    return grid_stats.join(column_stats, list(keys), "left").selectExpr(
        *keys,
        "header_line",
        "filled_lines - if(array_max(header) != '', 1, 0) AS row_count",
        f"""transform(filter(coalesce(tallies, array()), tally -> {data_cell_count} > 0), (tally, place) -> struct(
                place AS column_index,
                tally.source_index AS source_index,
                if({header_cell} NOT IN {sql_list(BLANK_HEADERS)}, {stripped_sql(header_cell)}, 'col_' || place) AS column_name,
                {data_cell_count} AS filled_cells
            )) AS columns""",
    )


def grid_columns(grids: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Explode the ``columns`` array from :func:`describe_grids` into one row per column."""
    return grids.selectExpr(*keys, "inline_outer(columns)").filter(
        "column_index IS NOT NULL"
    )


def clean_lines(
    lines: DataFrame, grids: DataFrame, keys: Sequence[str], also: Sequence[str] = ()
) -> DataFrame:
    """Return the non-empty data lines of ``grids``, with unused columns dropped and empty cells set to null.

    ``grids`` is the output of :func:`describe_grids`. ``also`` lists extra columns of it to add to each line.
    """
    layouts = grids.selectExpr(
        *keys, *also, "header_line", "columns.source_index AS kept"
    )
    return (
        lookup(lines, layouts, keys, spread_by="line_no", how="inner")
        .filter("line_no > header_line AND array_max(cells) != ''")
        .withColumn(
            "cells", expr("transform(kept, place -> nullif(get(cells, place), ''))")
        )
        .select(*keys, *also, "line_no", "sheet_row_id", "cells")
    )
