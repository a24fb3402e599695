"""Read and write web archive (WARC, ISO 28500) files with one ``record`` per row, and parse their records."""

from __future__ import annotations

import base64
import hashlib
import re
from collections import deque
from collections.abc import Iterator
from itertools import groupby
from typing import NamedTuple

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

RECORD_END = b"\r\n\r\n"

_RECORD_START = b"WARC/1."
_BLANK_LINE = re.compile(rb"\r?\n\r?\n")
_FOLDED_LINE = re.compile(r"\r?\n[ \t]+")
_HEADER_FIELD = re.compile(r"^([^:\n]+):[ \t]*([^\r\n]*)", re.MULTILINE)
_BATCH_BYTES = 8 * 2**20


class Message(NamedTuple):
    """A WARC record or HTTP response, consisting of a start line, ordered header fields and a body."""

    first_line: str
    fields: list[tuple[str, str]]
    body: bytes

    def by_name(self) -> dict[str, str]:
        """Return the first value of each header, keyed by lowercase name."""
        return {name.lower(): value.rstrip() for name, value in reversed(self.fields)}


def parse_message(content: bytes) -> Message:
    """Split a message at its first blank line, unfolding folded headers and skipping header lines without a colon."""
    head, *body = _BLANK_LINE.split(content, maxsplit=1)
    first_line, _, header_text = head.decode(errors="replace").partition("\n")
    return Message(
        first_line.rstrip(),
        _HEADER_FIELD.findall(_FOLDED_LINE.sub(" ", header_text)),
        b"".join(body),
    )


def get_content_length(headers: dict[str, str]) -> int | None:
    """The Content-Length, if it is a number."""
    value = headers.get("content-length", "")
    return int(value) if re.fullmatch(r"[0-9]{1,18}", value) else None


def digest(content: bytes) -> str:
    """Return the conventional WARC labelled digest: Base32-encoded SHA-1 with a ``sha1:`` prefix."""
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def digest_matches(declared_digest: str | None, content: bytes) -> bool | None:
    """Check a hex or Base32 labelled digest against ``content``. Return None if absent or of an unknown algorithm."""
    label, _, expected = (declared_digest or "").lower().partition(":")
    algorithm = label.replace("-", "")
    if algorithm not in ("md5", "sha1", "sha256", "sha512"):
        return None
    actual = hashlib.new(algorithm, content).digest()
    return expected == actual.hex() or expected.rstrip("=") == base64.b32encode(
        actual
    ).decode().lower().rstrip("=")


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read plain or gzipped WARC files of any size incrementally, as rows of ``archive`` path and ``record`` bytes.

    Spark splits the input at every apparent record boundary. A record that contains a nested archive is
    reassembled using its declared length, unless it crosses an input split of a plain file; gzipped files are
    not splittable. A record with an incorrect length is passed through without losing the adjacent records.
    """
    fragments = spark.read.text(path, lineSep=(RECORD_END + _RECORD_START).decode())
    fragments_with_path = fragments.selectExpr(
        "_metadata.file_path AS archive", "binary(value) AS record"
    )
    return fragments_with_path.mapInArrow(
        _reassemble_record_batches, "archive string, record binary"
    )


def write_archives(
    records: DataFrame,
    path: str,
    records_per_file: int = 50_000,
    compression: str = "gzip",
) -> None:
    """Write the non-null values of ``record`` to a new directory of WARC files, without a shuffle."""
    without_terminator = expr(
        f"string(substring(record, 1, length(record) - {len(RECORD_END)}))"
    )
    writer = records.filter("record IS NOT NULL").select(without_terminator).write
    writer.option("maxRecordsPerFile", records_per_file).text(
        path, compression, lineSep=RECORD_END.decode()
    )


def _reassemble_record_batches(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    rows = (row for batch in batches for row in batch.to_pylist())
    buffer, buffered_bytes = [], 0
    for archive, archive_rows in groupby(rows, lambda row: row["archive"]):
        for record in _reassemble_fragments(row["record"] for row in archive_rows):
            buffer.append({"archive": archive, "record": record})
            buffered_bytes += len(record)
            if buffered_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer)
                buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.RecordBatch.from_pylist(buffer)


def _reassemble_fragments(fragments: Iterator[bytes]) -> Iterator[bytes]:
    """Restore separators and merge fragments whose combined length exactly matches the length the first declares."""
    separator = RECORD_END + _RECORD_START
    lookahead = deque()
    while (
        first := lookahead.popleft() if lookahead else next(fragments, None)
    ) is not None:
        first = first if first.startswith(_RECORD_START) else _RECORD_START + first
        record = parse_message(first + RECORD_END)
        remaining_bytes = (
            (get_content_length(record.by_name()) or 0)
            + len(RECORD_END)
            - len(record.body)
        )
        consumed = []
        while (
            remaining_bytes > 0
            and (
                fragment := lookahead.popleft() if lookahead else next(fragments, None)
            )
            is not None
        ):
            consumed.append(fragment)
            remaining_bytes -= len(separator) + len(fragment)
        # The last fragment of a file still includes its record terminator.
        if remaining_bytes in (0, -len(RECORD_END)):
            yield separator.join([first, *consumed]) + (
                b"" if remaining_bytes else RECORD_END
            )
        else:
            lookahead.extendleft(reversed(consumed))
            yield first.removesuffix(RECORD_END) + RECORD_END
