"""Mixed-format date parsing and date arithmetic."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import dayofmonth, floor, month, year

from wardflow.functions.text import sql_text, stripped_sql


@dataclass(frozen=True)
class DateFormat:
    """A date format, defined by a regex that must match the whole string and a Spark datetime pattern.

    Without a ``pattern``, the string must start with year-month-day, and anything after the day is ignored.
    """

    shape: str
    pattern: str | None = None

    def branch_sql(self, expr: str) -> str:
        """Return the ``WHEN`` clause that parses ``expr`` if it matches this format."""
        parse_sql = (
            f"try_to_date({expr}, {sql_text(self.pattern)})"
            if self.pattern
            else f"try_cast({expr} AS date)"
        )
        anchored_regex = sql_text(rf"^{self.shape}\z")
        return f"WHEN {expr} RLIKE {anchored_regex} THEN {parse_sql}"


_YEAR = "(?!0000)[0-9]{4}"
_MONTH = "(?:0?[1-9]|1[0-2])"
_DAY = "[0-9]{1,2}"
_TIME = "(?:[01]?[0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Month-first formats take precedence whenever the first number is a valid month.
SUPPORTED_DATE_FORMATS = (
    DateFormat(f"{_YEAR}-{_MONTH}-{_DAY}(?:[ T]{_TIME})?"),
    DateFormat(f"{_YEAR}/{_MONTH}/{_DAY}", "yyyy/M/d"),
    DateFormat(f"{_MONTH}/{_DAY}/{_YEAR}", "M/d/yyyy"),
    DateFormat(f"{_DAY}/{_MONTH}/{_YEAR}", "d/M/yyyy"),
    DateFormat(f"{_MONTH}-{_DAY}-{_YEAR}", "M-d-yyyy"),
    DateFormat(f"{_DAY}-{_MONTH}-{_YEAR}", "d-M-yyyy"),
    DateFormat(f"{_YEAR}[0-9]{{4}}", "yyyyMMdd"),
    DateFormat(f"[A-Za-z]{{3}} {_DAY}, {_YEAR}", "MMM d, yyyy"),
)


def parse_date(
    column: str, formats: Sequence[DateFormat] = SUPPORTED_DATE_FORMATS
) -> Column:
    """Parse the trimmed string with the first matching format; return null if none matches or the date is invalid.

    Dispatching on a regex runs at most one date parser per value. The first format is assumed to be
    the most common, so it is tried on the untrimmed string as a fast path.
    """
    branches = [
        formats[0].branch_sql(column),
        *(fmt.branch_sql(stripped_sql(column)) for fmt in formats),
    ]
    return F.expr(f"CASE {' '.join(branches)} END")


def age_in_years(birth_date: Column, as_of_date: Column) -> Column:
    """Return the age in whole years. A 29 February birthday falls on 1 March in non-leap years."""

    def to_yyyymmdd(date_col: Column) -> Column:
        return year(date_col) * 10000 + month(date_col) * 100 + dayofmonth(date_col)

    return floor((to_yyyymmdd(as_of_date) - to_yyyymmdd(birth_date)) / 10000)
