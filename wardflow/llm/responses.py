"""Parse web archive (WARC) response records into a typed DataFrame for filtering and joining."""

from __future__ import annotations

import re
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame

from wardflow.llm.arrays import split_into_blocks
from wardflow.llm.frames import arrow_schema
from wardflow.llm.web_archives import (
    RECORD_END,
    Message,
    get_content_length,
    digest,
    digest_matches,
    parse_message,
)
from wardflow.llm.web_pages import parse_page, decompress_payload, decode_chunked_body

_HEADER_FIELDS_TYPE = "array<struct<name: string, value: string>>"
_DIGEST_CHECK_TYPE = "struct<length: bigint, digest: string, intact: boolean>"
RESPONSE_SCHEMA = f"""record_id string, date string, target_uri string,
    warc struct<version: string, fields: {_HEADER_FIELDS_TYPE}>,
    http struct<status_line: string, status: int, fields: {_HEADER_FIELDS_TYPE}>,
    block {_DIGEST_CHECK_TYPE}, payload {_DIGEST_CHECK_TYPE},
    page struct<title: string, text: string, links: array<struct<url: string, text: string>>>,
    problem string"""

NOT_WARC = "not_warc"

_STATUS_LINE = re.compile(r"HTTP/\S+ +([0-9]{3})\b")


def read_responses(records: DataFrame) -> DataFrame:
    """Parse each response in the ``record`` column into a :data:`RESPONSE_SCHEMA` row, skipping other record types.

    Header order and duplicate headers are preserved. ``digest`` is the declared digest, or a computed one if none
    is declared; ``intact`` indicates whether a declared digest matches. ``page`` is null unless the payload is HTML
    or plain text.

    ``problem`` is null or one of ``truncated``, ``not_http``, ``wrong_digest`` and ``undecodable``; malformed
    responses are parsed on a best-effort basis. A null or non-WARC value produces a row with only ``problem`` set,
    to ``not_warc``. Other input columns are not read.
    """
    schema = arrow_schema(RESPONSE_SCHEMA)

    def parse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in split_into_blocks(batch["record"]):
                responses = filter(
                    None, map(_parse_response, batch["record"][block].to_pylist())
                )
                yield pa.RecordBatch.from_pylist(list(responses), schema)

    return records.selectExpr("binary(record) AS record").mapInArrow(
        parse_batches, RESPONSE_SCHEMA
    )


def _parse_response(content: bytes | None) -> dict | None:
    record = parse_message(content or b"")
    if not record.first_line.startswith("WARC/"):
        return {"problem": NOT_WARC}
    warc_headers = record.by_name()
    if warc_headers.get("warc-type", "").lower() != "response":
        return None
    content_length = get_content_length(warc_headers)
    is_complete = content_length is not None and content_length <= len(record.body)
    block = (
        record.body[:content_length]
        if is_complete
        else record.body.removesuffix(RECORD_END)
    )

    http = parse_message(block)
    status_match = _STATUS_LINE.match(http.first_line)
    http = http if status_match else Message("", [], block)
    http_headers = http.by_name()
    payload = (
        decode_chunked_body(http.body)
        if "chunked" in http_headers.get("transfer-encoding", "").lower()
        else http.body
    )
    decompressed = decompress_payload(
        payload, http_headers.get("content-encoding", "").lower()
    )

    # Some crawlers compute the payload digest before decoding the chunked transfer encoding.
    digest_checks = {
        "block": _check_digest(warc_headers.get("warc-block-digest"), block),
        "payload": _check_digest(
            warc_headers.get("warc-payload-digest"), payload, http.body
        ),
    }
    problems = {
        "truncated": (content_length or 0) > len(block)
        or "warc-truncated" in warc_headers,
        "not_http": not status_match,
        "wrong_digest": any(
            check["intact"] is False for check in digest_checks.values()
        ),
        "undecodable": decompressed is None,
    }
    return {
        "record_id": warc_headers.get("warc-record-id") or None,
        "date": warc_headers.get("warc-date") or None,
        "target_uri": warc_headers.get("warc-target-uri") or None,
        "warc": (record.first_line, record.fields),
        "http": status_match and (http.first_line, int(status_match[1]), http.fields),
        **digest_checks,
        "page": (
            parse_page(decompressed, http_headers.get("content-type", ""))
            if status_match and decompressed is not None
            else None
        ),
        "problem": next(
            (name for name, detected in problems.items() if detected), None
        ),
    }


def _check_digest(
    declared_digest: str | None, content: bytes, raw_content: bytes | None = None
) -> dict:
    intact = digest_matches(declared_digest, content)
    if intact is False and raw_content is not None:
        intact = digest_matches(declared_digest, raw_content)
    return {
        "length": len(content),
        "digest": declared_digest or digest(content),
        "intact": intact,
    }
