"""Metadata and plain-text records derived from the responses in a web archive.

Each derivative is a separate WARC record. It references its source response in ``WARC-Refers-To``, copies the
response's URI, date and digests, and links to the other derivative. Ids are derived deterministically from the
response, so task retries write identical bytes. Responses are converted map-side, without a shuffle.
"""

from __future__ import annotations

from string import ascii_uppercase, digits

from pyspark.sql import DataFrame

from wardflow.llm.frames import settle
from wardflow.llm.responses import read_responses
from wardflow.llm.web_archives import write_archives

# SQL expression for each WARC header field. Null fields are omitted; the date is mandatory, so it has a default.
_HEADER = {
    "WARC-Type": "warc_type",
    "WARC-Record-ID": "record_id",
    "WARC-Date": "coalesce(source_date, '1970-01-01T00:00:00Z')",
    "WARC-Target-URI": "target_uri",
    "WARC-Refers-To": "refers_to",
    "WARC-Concurrent-To": "nullif(conversion_id, record_id)",
    "WARC-Metadata-Record-ID": "nullif(metadata_id, record_id)",
    "WARC-Source-Block-Digest": "source_block_digest",
    "WARC-Source-Payload-Digest": "source_payload_digest",
    "WARC-Block-Digest": "block_digest",
    "Content-Type": "if(warc_type = 'metadata', 'application/json', 'text/plain; charset=utf-8')",
    "Content-Length": "octet_length(content)",
}


def build_derivatives(records: DataFrame) -> DataFrame:
    """Build a ``metadata`` and a ``conversion`` row, each with a new ``record``, for every response in ``record``.

    The metadata is JSON: all WARC and HTTP headers, the digests and their validity, and the page's title
    and links. The conversion is the full text in UTF-8, and is omitted if the payload has no text.

    Malformed responses are converted on a best-effort basis, with ``problem`` set as in ``read_responses``.
    A null or non-WARC value produces one row with only ``problem`` set. Other record types are skipped.
    Empty pages produce empty text, duplicate responses produce duplicate rows, and empty input produces no rows.
    Other columns are not read.
    """
    return build_derivatives_from_responses(read_responses(records))


def build_derivatives_from_responses(responses: DataFrame) -> DataFrame:
    """Like :func:`build_derivatives`, but take ``read_responses`` output, for example filtered to status 200."""
    page_sql = "if(page IS NULL, NULL, struct(page.title, page.links)) AS page"
    json_sql = f"to_json(struct(warc, http, block, payload, {page_sql}, problem), map('ignoreNullFields', 'false'))"
    records_sql = f"""array(
        struct('metadata' AS warc_type, metadata_id AS record_id, {json_sql} AS content),
        struct('conversion' AS warc_type, conversion_id AS record_id, page.text AS content))"""
    header_sql = ", ".join(f"'{name}: ' || {value}" for name, value in _HEADER.items())
    source_cols = [
        "refers_to",
        "target_uri",
        "source_date",
        "source_block_digest",
        "source_payload_digest",
    ]
    return (
        responses.withColumnsRenamed(
            {"record_id": "declared_id", "date": "source_date"}
        )
        .selectExpr(
            "*",
            f"coalesce(declared_id, {_derived_id_sql('response', 'to_json(warc)')}) AS refers_to",
            "block.digest AS source_block_digest",
            "payload.digest AS source_payload_digest",
        )
        .selectExpr(
            "*",
            f"{_derived_id_sql('metadata', 'refers_to')} AS metadata_id",
            f"if(page IS NULL, NULL, {_derived_id_sql('conversion', 'refers_to')}) AS conversion_id",
        )
        .selectExpr(
            "*",
            f"inline_outer(slice({records_sql}, 1, int(warc IS NOT NULL) + int(page IS NOT NULL)))",
        )
        .selectExpr("*", "sha1(content) AS sha1")
        .selectExpr("*", f"'sha1:' || {_hex_to_base32_sql('sha1')} AS block_digest")
        .selectExpr(
            *("warc_type", "record_id", *source_cols, "block_digest", "problem"),
            rf"binary(concat_ws('\r\n', 'WARC/1.1', {header_sql}) || '\r\n\r\n' || content || '\r\n\r\n') AS record",
        )
    )


def write_derivatives(records: DataFrame, path: str) -> DataFrame:
    """Write the derivatives to new archives in ``metadata`` and ``conversion`` under ``path``. Return a manifest."""
    derivatives = settle(build_derivatives(records), "derivatives")
    for warc_type in ("metadata", "conversion"):
        write_archives(
            derivatives.filter(derivatives.warc_type == warc_type),
            f"{path}/{warc_type}",
        )
    return derivatives.drop("record")


def _derived_id_sql(warc_type: str, key_sql: str) -> str:
    """Build SQL for a deterministic UUIDv8 record id from a hash of the type, key and response block digest."""
    hash_sql = f"md5(concat('{warc_type}', {key_sql}, block.digest))"
    return f"regexp_replace({hash_sql}, '(.{{8}})(.{{4}}).(.{{3}}).(.{{3}})(.*)', '<urn:uuid:$1-$2-8$3-8$4-$5>')"


def _hex_to_base32_sql(sha1: str) -> str:
    """Build SQL that converts a 40-digit hex digest to RFC 4648 Base32, ten digits at a time."""
    groups = ", ".join(
        f"lpad(conv(substr({sha1}, {start}, 10), 16, 32), 8, '0')"
        for start in range(1, 41, 10)
    )
    return f"translate(concat({groups}), '{digits}{ascii_uppercase[:22]}', '{ascii_uppercase}234567')"
