"""Test WARC archives and their derivative records. All pages, addresses and corrupt records are synthetic."""

import base64
import gzip
import hashlib
import json
import time
import zlib

import pyarrow as pa
import pytest

from tests.llm.corpus import (
    LONG_TEXT,
    assert_rows_equal,
    collect_sorted_tuples,
    read_rows,
    with_conflicting_columns,
)
from wardflow.llm import web_pages
from wardflow.llm.derivatives import (
    build_derivatives,
    build_derivatives_from_responses,
    write_derivatives,
)
from wardflow.llm.responses import read_responses
from wardflow.llm.web_archives import parse_message, read_archives, write_archives
from wardflow.llm.web_pages import parse_html

PAGE = """<!DOCTYPE html><html><head><title> Caf&eacute;
 menu</title><style>p { color: red }</style><script>var end = "</p>";</script></head>
<body><!-- <p>hidden</p> --><h1>Soup &amp; <b>bre</b>ad</h1>1 < 2<br>
<A title='a > b' HREF="/next?a=1&amp;copy=2">Next <i>page</i></A><p>Café
  ouvert</body></html>"""
TEXT = "Soup & bread\n1 < 2\nNext page\nCafé ouvert"


def sha1(content):
    return "sha1:" + base64.b32encode(hashlib.sha1(content).digest()).decode()


def compress(content, codec):
    return pa.compress(content, codec, asbytes=True)


def format_record(fields, block):
    header = "".join(f"{name}: {value}\r\n" for name, value in fields if value)
    return (
        f"WARC/1.1\r\n{header}Content-Length: {len(block)}\r\n\r\n".encode()
        + block
        + b"\r\n\r\n"
    )


def make_response_record(body, *headers, **overrides):
    block = "\r\n".join(["HTTP/1.1 200 OK", *headers, "", ""]).encode() + body
    defaults = {
        "Type": "response",
        "Record_ID": f"<urn:test:{zlib.crc32(block)}>",
        "Date": "2024-05-06T07:08:09Z",
        "Target_URI": "https://example.org/menu",
        "Block_Digest": sha1(block),
        "Payload_Digest": sha1(body),
    }
    warc_fields = [
        (f"WARC-{name.replace('_', '-')}", value)
        for name, value in (defaults | overrides).items()
    ]
    return format_record(warc_fields, block)


def make_records_df(spark, records):
    return spark.createDataFrame(
        [(record,) for record in records], "record binary"
    ).coalesce(1)


def parse_and_verify_record(record):
    """Verify a record's content length and block digest, then return its header fields and block."""
    message = parse_message(record)
    fields = dict(message.fields)
    block = message.body.removesuffix(b"\r\n\r\n")
    assert int(fields["Content-Length"]) == len(block) and fields[
        "WARC-Block-Digest"
    ] == sha1(block)
    return fields, block


def test_derivatives_are_linked_and_preserve_source_headers_and_digests(spark):
    headers = [
        "Content-Type: text/html",
        "Set-Cookie: a=1",
        "Set-Cookie: b=2",
        "X-Folded: one\r\n two",
    ]
    source = make_response_record(PAGE.encode(), *headers, IP_Address="192.0.2.1")
    source_fields, _ = parse_and_verify_record(source)
    rows = build_derivatives(
        with_conflicting_columns(make_records_df(spark, [source]))
    ).collect()
    (metadata_fields, metadata_json), (conversion_fields, text) = (
        parse_and_verify_record(row.record) for row in rows
    )

    for row, fields in zip(rows, (metadata_fields, conversion_fields)):
        assert (row.warc_type, row.record_id, row.problem) == (
            fields["WARC-Type"],
            fields["WARC-Record-ID"],
            None,
        )
        assert (
            row.refers_to == fields["WARC-Refers-To"] == source_fields["WARC-Record-ID"]
        )
        assert all(
            fields[f"WARC-{name}"] == source_fields[f"WARC-{name}"]
            for name in ("Date", "Target-URI")
        )
        for part in ("Block", "Payload"):
            assert (
                fields[f"WARC-Source-{part}-Digest"]
                == source_fields[f"WARC-{part}-Digest"]
            )
    assert metadata_fields["WARC-Concurrent-To"] == conversion_fields["WARC-Record-ID"]
    assert (
        conversion_fields["WARC-Metadata-Record-ID"]
        == metadata_fields["WARC-Record-ID"]
    )

    metadata = json.loads(metadata_json)
    assert {
        field["name"]: field["value"] for field in metadata["warc"]["fields"]
    } == source_fields
    assert [": ".join(field.values()) for field in metadata["http"]["fields"]] == [
        *headers[:3],
        "X-Folded: one two",
    ]
    assert metadata["block"]["intact"] and metadata["payload"]["intact"]
    assert metadata["page"] == {
        "title": "Café menu",
        "links": [{"url": "/next?a=1&copy=2", "text": "Next page"}],
    }
    assert text.decode() == TEXT


def test_handles_encodings_corrupt_records_and_edge_cases(spark):
    page = PAGE.encode()
    gzipped = gzip.compress(PAGE.encode())
    chunked = b"5;x=y\r\n%s\r\n%x\r\n%s\r\n0\r\n\r\n" % (
        gzipped[:5],
        len(gzipped) - 5,
        gzipped[5:],
    )
    encoding_headers = ["Transfer-Encoding: chunked", "Content-Encoding: gzip"]
    omitted_fields = dict.fromkeys(
        ["Record_ID", "Date", "Target_URI", "Block_Digest", "Payload_Digest"]
    )
    cases = [
        (
            make_response_record(
                chunked, *encoding_headers, Payload_Digest=sha1(gzipped)
            ),
            None,
            TEXT,
        ),
        (
            make_response_record(
                zlib.compress(page, wbits=-15), "Content-Encoding: deflate"
            ),
            None,
            TEXT,
        ),
        (
            make_response_record(compress(page, "brotli"), "Content-Encoding: br"),
            None,
            TEXT,
        ),
        (
            make_response_record(compress(page, "zstd"), "Content-Encoding: zstd"),
            None,
            TEXT,
        ),
        (
            make_response_record(
                compress(gzipped, "brotli"), "Content-Encoding: gzip, BR"
            ),
            None,
            TEXT,
        ),
        (make_response_record(b"", "Content-Encoding: gzip"), None, ""),
        (
            make_response_record(
                PAGE.encode("latin-1"), "Content-Type: text/html; charset=ISO-8859-1"
            ),
            None,
            TEXT,
        ),
        (
            make_response_record(("<meta charset='cp1252'>" + PAGE).encode("cp1252")),
            None,
            TEXT,
        ),
        (
            make_response_record(
                PAGE.encode("utf-16"), "Content-Type: text/html; charset=ascii"
            ),
            None,
            TEXT,
        ),
        (
            make_response_record(page, "Content-Type: text/html; charset=rot13"),
            None,
            TEXT,
        ),
        (
            make_response_record(
                page,
                Block_Digest=None,
                Payload_Digest=f"SHA-256:{hashlib.sha256(page).hexdigest()}",
            ),
            None,
            TEXT,
        ),
        (make_response_record(page, **omitted_fields), None, TEXT),
        (
            make_response_record(b" <b>\xff\n", "Content-Type: text/plain"),
            None,
            " <b>�\n",
        ),
        (
            make_response_record(b"+2AA-", "Content-Type: text/plain; charset=utf-7"),
            None,
            "?",
        ),
        (make_response_record(b""), None, ""),
        (make_response_record(f"<p>{LONG_TEXT}".encode()), None, LONG_TEXT),
        (make_response_record(b"\x89PNG", "Content-Type: image/png"), None, None),
        (
            make_response_record(page, Payload_Digest=sha1(b"other")),
            "wrong_digest",
            TEXT,
        ),
        (make_response_record(b"cut short here")[:-9], "truncated", "cut short"),
        (
            make_response_record(gzipped[:-20], "Content-Encoding: gzip"),
            "undecodable",
            None,
        ),
        (
            make_response_record(
                compress(page, "brotli")[:-20], "Content-Encoding: br"
            ),
            "undecodable",
            None,
        ),
        (
            make_response_record(page, "Content-Encoding: gzip, zstd"),
            "undecodable",
            None,
        ),
        (make_response_record(page, "Content-Encoding: compress"), "undecodable", None),
        (
            format_record([("WARC-Type", "response")], b"example.org. IN A 192.0.2.1"),
            "not_http",
            None,
        ),
    ]
    non_responses = [
        make_response_record(page, Type="request"),
        None,
        b"",
        b"\xff junk",
    ]
    rows = build_derivatives(
        make_records_df(spark, [case[0] for case in cases] + non_responses)
    ).collect()
    texts = [
        row.warc_type == "conversion"
        and parse_and_verify_record(row.record)[1].decode()
        for row in rows
    ]
    actual = [(row.warc_type, row.problem, text) for row, text in zip(rows, texts)]
    expected = []
    for _, problem, text in cases:
        expected += [("metadata", problem, False)] + [("conversion", problem, text)] * (
            text is not None
        )
    assert actual == expected + [(None, "not_warc", False)] * 3
    assert all(
        row.refers_to and row.source_payload_digest for row in rows if row.record
    )


@pytest.mark.parametrize(
    ("coding", "codec"), [("gzip", "gzip"), ("br", "brotli"), ("zstd", "zstd")]
)
def test_decompression_enforces_size_limit(monkeypatch, coding, codec):
    monkeypatch.setattr(web_pages, "MAX_UNPACKED_BYTES", 2**20)
    assert web_pages.decompress_payload(
        compress(bytes(2**20 - 1), codec), coding
    ) == bytes(2**20 - 1)
    assert (
        web_pages.decompress_payload(compress(bytes(2**20 + 1), codec), coding) is None
    )


def test_duplicate_responses_yield_identical_records_and_empty_input_yields_no_rows(
    spark,
):
    single_result = collect_sorted_tuples(
        build_derivatives(make_records_df(spark, [make_response_record(b"page")]))
    )
    assert_rows_equal(
        build_derivatives(make_records_df(spark, [make_response_record(b"page")] * 2)),
        single_result * 2,
    )
    assert_rows_equal(build_derivatives(make_records_df(spark, [])), [])


def test_responses_can_be_filtered_before_conversion(spark):
    not_found = make_response_record(b"gone").replace(b"200 OK", b"404 No")
    ok_df = read_responses(
        make_records_df(spark, [not_found, make_response_record(b"here")])
    ).filter("http.status = 200")
    assert [
        parse_and_verify_record(row.record)[1]
        for row in build_derivatives_from_responses(ok_df).collect()
    ][1:] == [b"here"]


@pytest.mark.parametrize(
    "piece",
    [
        "<",
        "<a ",
        '<a b="',
        "<a b='c' ",
        "<!--",
        "<script>",
        "<!",
        "<a href=x>",
        "&#1111",
    ],
)
def test_parsing_malformed_html_avoids_quadratic_time(piece):
    start_time = time.process_time()
    parse_html(piece * 100_000 + "&#" + "1" * 5000)
    assert time.process_time() - start_time < 5


@pytest.mark.parametrize("compression", ["none", "gzip"])
def test_archive_round_trip_preserves_bytes(spark, tmp_path, compression):
    nested = make_response_record(b"one") + make_response_record(b"two")
    records = [
        make_response_record(body)
        for body in (
            nested,
            b"",
            b"\r\n\r\n",
            bytes(range(256)),
            LONG_TEXT.encode(),
            nested,
        )
    ]
    records.insert(2, format_record([("WARC-Type", "warcinfo")], b""))
    write_archives(
        make_records_df(spark, [*records, None]), str(tmp_path / "warc"), 3, compression
    )
    assert_rows_equal(
        read_archives(spark, str(tmp_path / "warc")).select("record"),
        [(record,) for record in records],
    )


def test_invalid_content_length_loses_no_records_with_per_record_gzip(spark, tmp_path):
    corrupt_record = make_response_record(b"one").replace(
        b"Content-Length: ", b"Content-Length: 1"
    )
    records = [
        corrupt_record,
        make_response_record(b"two"),
        make_response_record(b"three"),
    ]
    (tmp_path / "crawl.warc.gz").write_bytes(b"".join(map(gzip.compress, records)))
    assert_rows_equal(
        read_archives(spark, str(tmp_path)).select("record"),
        [(record,) for record in records],
    )


def test_writes_derivative_archives_for_sample_pages(spark, sample_dir, tmp_path):
    pages = read_rows(sample_dir, "pages", "page_id", "html")
    crawl_df = make_records_df(
        spark,
        [
            make_response_record(html.encode(), Record_ID=f"<urn:test:{page_id}>")
            for page_id, html in pages
        ],
    )
    write_archives(crawl_df, str(tmp_path / "crawl"))
    index_df = write_derivatives(
        read_archives(spark, str(tmp_path / "crawl")), str(tmp_path / "out")
    )
    assert index_df.filter("problem IS NULL").count() == 2 * len(pages)
    for warc_type in ("metadata", "conversion"):
        written = [
            parse_and_verify_record(row.record)
            for row in read_archives(spark, str(tmp_path / "out" / warc_type)).collect()
        ]
        source_ids = sorted(fields["WARC-Refers-To"] for fields, _ in written)
        assert source_ids == sorted(f"<urn:test:{page_id}>" for page_id, _ in pages)
    assert all(
        text and b"track(" not in text and b"</" not in text for _, text in written
    )
