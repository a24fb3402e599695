"""String normalisation functions.

The parsers in this package take a column *name* and build a single SQL expression, which keeps long
``CASE`` chains readable and plans quick to build. Names are parsed as SQL, so ``raw.amount`` is a struct field.
"""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column
from pyspark.sql.functions import expr

# Every character with Unicode's White_Space property. Spark's built-in trim removes only U+0020.
WHITE_SPACE = (
    "\t\n\v\f\r \u0085\u00a0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Strings that represent a missing value in a CSV file.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "NULL", "null", "NaN", "nan", "None", "#N/A")


def sql_text(value: str) -> str:
    """Escape and quote ``value`` as a Spark SQL string literal."""
    escaped = value.replace("\\", "\\\\").replace("'", "\\'")
    return f"'{escaped}'"


def sql_list(values: Iterable[str]) -> str:
    """Format ``values`` as a list of literals for a SQL ``IN`` clause."""
    return f"({', '.join(map(sql_text, values))})"


def sql_name(name: str) -> str:
    """Quote a column name as a Spark SQL identifier. It may contain dots, spaces or backticks."""
    return "`" + name.replace("`", "``") + "`"


def stripped_sql(column: str) -> str:
    """Return the SQL for :func:`strip`, for use inside larger expressions."""
    return f"btrim({column}, {sql_text(WHITE_SPACE)})"


def strip(column: str) -> Column:
    """Trim leading and trailing Unicode whitespace."""
    return expr(stripped_sql(column))


def require_text(column: str) -> Column:
    """Trim whitespace and convert empty strings to null."""
    return expr(f"nullif({stripped_sql(column)}, '')")


def map_synonyms(
    column: str, synonyms: Mapping[str, Iterable[str]], default: str
) -> Column:
    """Map each string to its canonical value, ignoring case and surrounding whitespace.

    ``synonyms`` lists the lowercase variants of each canonical value. Unmatched values and nulls map to ``default``.
    """
    normalised = f"lower({stripped_sql(column)})"
    branches = " ".join(
        f"WHEN {normalised} IN {sql_list(variants)} THEN {sql_text(canonical)}"
        for canonical, variants in synonyms.items()
    )
    return expr(f"CASE {branches} ELSE {sql_text(default)} END")


def normalize_enum(column: str, allowed: Iterable[str]) -> Column:
    """Return the ``allowed`` value that matches the string as is or in sentence case, or null if none does.

    Whitespace is not trimmed. ``initcap`` is unsuitable here because it capitalises every word.
    """
    values = sql_list(allowed)
    capitalised = f"upper(left({column}, 1)) || lower(substr({column}, 2))"
    return expr(
        f"CASE WHEN {column} IN {values} THEN {column} WHEN {capitalised} IN {values} THEN {capitalised} END"
    )


def null_if_token(column: str, tokens: Iterable[str] = NULL_TOKENS) -> Column:
    """Replace values that exactly match one of ``tokens`` with null."""
    return expr(f"CASE WHEN {column} NOT IN {sql_list(tokens)} THEN {column} END")
