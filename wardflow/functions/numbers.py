"""Numeric parsing and exact decimal arithmetic for monetary amounts and rates.

Every cast is guarded by a regex, because Spark's casts also accept non-numeric input such as ``12d``, ``inf``
and control characters. Results are the same with ANSI mode on or off.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F

from wardflow.functions.text import sql_text, stripped_sql

_UNSIGNED = r"(?:[0-9]++\.?+[0-9]*+|\.[0-9]++)(?:[eE][+-]?[0-9]++)?+\z"
_WHOLE_NUMBER = sql_text(r"^[+-]?[0-9]++\z")
_DECIMAL_NUMBER = sql_text(rf"^[+-]?{_UNSIGNED}")
_PLAIN_AMOUNT = sql_text(r"^[0-9]{1,15}+(?:\.[0-9]{1,15}+)?\z")
_NEGATIVE_NUMBER = sql_text(rf"^-(?=[0.]*+[1-9]){_UNSIGNED}")

MONEY_SATURATION = 10**15


def _convert_if_matches_sql(
    column: str, pattern: str, convert: Callable[[str], str]
) -> str:
    """Build SQL that converts values matching ``pattern``. Trimming is a fallback: it is slower and rarely needed."""
    branches = (
        f"WHEN {expr} RLIKE {pattern} THEN {convert(expr)}"
        for expr in (column, stripped_sql(column))
    )
    return f"CASE {' '.join(branches)} END"


def strict_int(column: str) -> Column:
    """Parse an optionally signed integer as a bigint, trimming whitespace. ``88.0`` and ``1e3`` return null."""
    return F.expr(
        _convert_if_matches_sql(column, _WHOLE_NUMBER, "try_cast({} AS bigint)".format)
    )


def lenient_int(column: str) -> Column:
    """Parse any decimal number as a bigint, truncating toward zero: ``88.0`` becomes 88 and ``3.9`` becomes 3."""
    double_sql = _convert_if_matches_sql(column, _DECIMAL_NUMBER, "double({})".format)
    # Exclude 2**63, the first out-of-range double, which the cast would otherwise clamp to the maximum bigint.
    return F.expr(f"try_cast(nullif({double_sql}, double({2**63})) AS bigint)")


def finite_number(column: str) -> Column:
    """Parse any decimal number as an unrounded double. Return null if it is invalid or overflows a double."""
    double_sql = _convert_if_matches_sql(column, _DECIMAL_NUMBER, "double({})".format)
    return F.expr(f"nullif(nullif({double_sql}, double('inf')), double('-inf'))")


def money(column: str) -> Column:
    """Parse an amount to two decimal places, rounding half away from zero. Return null if it is invalid.

    Magnitudes above ``MONEY_SATURATION`` are clamped to that bound, so that a range check can distinguish
    "too large" from "not a number".
    """
    trimmed = stripped_sql(column)
    # The double is only used to select the branch; the decimal is cast from the string to preserve precision.
    return F.expr(
        f"""CASE WHEN {column} RLIKE {_PLAIN_AMOUNT} THEN cast({column} AS decimal(18, 2))
                 WHEN {trimmed} RLIKE {_DECIMAL_NUMBER} THEN CASE
                     WHEN abs(double({trimmed})) < 1e-3 THEN 0
                     WHEN abs(double({trimmed})) < {MONEY_SATURATION} THEN cast({trimmed} AS decimal(18, 2))
                     ELSE if(startswith({trimmed}, '-'), -{MONEY_SATURATION}.00, {MONEY_SATURATION}.00)
                 END END"""
    )


def is_negative_number(column: str) -> Column:
    """Check whether the string is a strictly negative number: true for ``-0.001``, false for ``-0.00``."""
    return F.expr(
        f"contains({column}, '-') AND {stripped_sql(column)} RLIKE {_NEGATIVE_NUMBER}"
    )


def percent(numerator: str, denominator: str) -> Column:
    """Return ``100 * numerator / denominator`` rounded half up to two places, or null if ``denominator`` is 0.

    Uses integer arithmetic on basis points, because floating point would round 23 of 160 to 14.37 instead of 14.38.
    """
    basis_points = f"(20000 * cast({numerator} AS decimal(19)) + {denominator}) div (2 * nullif({denominator}, 0))"
    return F.expr(f"cast(({basis_points}) * 0.01 AS decimal(5, 2))")


def total(column: str, condition: str = "true") -> Column:
    """Sum the rows matching ``condition`` as an exact two-place decimal. Return null if no rows match."""
    return F.expr(
        f"cast(sum(CASE WHEN {condition} THEN {column} END) AS decimal(20, 2))"
    )


def total_or_zero(column: str, condition: str = "true") -> Column:
    """Like :func:`total`, but return 0 if there are no values to sum."""
    return F.expr(
        f"cast(coalesce(sum(CASE WHEN {condition} THEN {column} END), 0) AS decimal(20, 2))"
    )
