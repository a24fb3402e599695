"""Parse and serialize CSV data stored in a string column.

Spark's CSV source applies one schema to all files by position. Each delivered file has its own
header, so the files are parsed with these expressions instead.

Fields are comma-separated. A double-quoted field may contain commas, line breaks and doubled quotes.
Records end in LF or CRLF, and a backslash is not an escape character.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import expr

from wardflow.functions.text import sql_text

# Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_FIELD = r'(?:"(?:[^"]++|"")*+")?+(?:[^,\r\n]++|\r(?!\n))*+'
_RECORD = sql_text(rf"(?!\r?\n|\z){_FIELD}(?:,{_FIELD})*+")
_FIELD_AFTER_COMMA = sql_text(f",({_FIELD})")
_ENCLOSING_QUOTES = sql_text(r'^"((?:[^"]++|"")*+)"')
_BYTE_ORDER_MARK = sql_text("\ufeff")

# Matches a line that starts a record and has no unterminated quoted field.
_CLOSED_FIELD = r'(?:"(?:[^"]++|"")*+"|(?!"))[^,]*+'
ENDS_OUTSIDE_QUOTES = f"{_CLOSED_FIELD}(?:,{_CLOSED_FIELD})*+"


def csv_records(content: str) -> Column:
    """Split file content into an array of record strings, dropping the byte-order mark and empty lines."""
    without_bom = f"if(startswith({content}, {_BYTE_ORDER_MARK}), substr({content}, 2), {content})"
    return expr(
        rf"""CASE WHEN contains({content}, '"') THEN regexp_extract_all({without_bom}, {_RECORD}, 0)
                  ELSE array_remove(split(replace({without_bom}, '\r\n', '\n'), '\n'), '') END"""
    )


def csv_fields(record: str) -> Column:
    """Split a record into an array of fields, removing enclosing quotes and unescaping doubled quotes."""
    unquoted = (
        f"""replace(regexp_replace(field, {_ENCLOSING_QUOTES}, '$1'), '""', '"')"""
    )
    return expr(f"""CASE WHEN contains({record}, '"')
                 THEN transform(regexp_extract_all(',' || {record}, {_FIELD_AFTER_COMMA}, 1),
                                field -> if(startswith(field, '"'), {unquoted}, field))
                 ELSE split({record}, ',') END""")


def has_surplus_fields_sql(record: str, width: str) -> str:
    """Return a SQL predicate for records with more than ``width`` fields, using a comma count as a cheap prefilter."""
    comma_count = f"octet_length({record}) - octet_length(replace({record}, ','))"
    return f"({comma_count} >= {width} AND regexp_count(',' || {record}, {_FIELD_AFTER_COMMA}) > {width})"


def csv_line(cells: str) -> Column:
    """Serialize a string array as a CSV record. Nulls become empty fields, and the line itself is never empty."""
    field_sql = r"""CASE WHEN cell RLIKE '[",\r\n\ufeff]' THEN '"' || replace(cell, '"', '""') || '"'
                     ELSE coalesce(cell, '') END"""
    return expr(
        f"""coalesce(nullif(array_join(transform({cells}, cell -> {field_sql}), ','), ''), '""')"""
    )
