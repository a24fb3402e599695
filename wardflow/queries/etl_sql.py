"""DuckDB reference queries for :mod:`wardflow.queries.etl`."""

from wardflow.queries.loading_sql import QUALITY_COUNTS, SILVER_LOAD, after_load
from wardflow.queries.marts_sql import REVENUE_BY_DEPARTMENT
from wardflow.queries.publishing_sql import CONTROL_TOTALS

_TEXT_COLUMNS = "COLUMNS(* EXCLUDE (row_no, received_at))"
_CSV_ROUND_TRIP_CTES = ", ".join(
    f"""raw_{table} AS (
        SELECT row_no, received_at,
               if({_TEXT_COLUMNS} IN ('', 'NA', 'N/A', 'n/a', 'NULL', 'null', 'NaN', 'nan', 'None', '#N/A'), NULL, {_TEXT_COLUMNS})
        FROM main.raw_{table})"""
    for table in ("patients", "doctors", "appointments", "prescriptions", "billing")
)

PUBLISHED_CONTROL_TOTALS = (
    f"WITH {_CSV_ROUND_TRIP_CTES}, {SILVER_LOAD} FROM {after_load(CONTROL_TOTALS)}"
)

UNINTERRUPTED_RUN_COUNTS = f"""
SELECT table_name, stored_rows, stored_rows AS distinct_keys, rejected AS logged_rejects FROM ({QUALITY_COUNTS})
"""

REVENUE_AFTER_LOAD = f"WITH {SILVER_LOAD} FROM {after_load(REVENUE_BY_DEPARTMENT)}"
