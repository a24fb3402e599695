"""Tests for workbook and CSV ingestion into landing and bronze, using Python's csv module as the reference.

The files and names written by these tests are synthetic, and their errors are intentional.
"""

import csv
import hashlib
import io
import os
import random
from collections import Counter, defaultdict
from datetime import date, datetime
from itertools import takewhile
from pathlib import Path
from urllib.parse import urlparse

import pytest
from pyspark.sql.functions import spark_partition_id

from tests.support import (
    assert_matches_sql,
    assert_rows,
    connect_duckdb,
    read_records,
    collect_sorted_rows,
    write_dataset,
)
from wardflow import cli, schemas
from wardflow.functions.text import NULL_TOKENS
from wardflow.operators import cleaning
from wardflow.plans import bronze, extract
from wardflow.plans.warehouse import Run
from wardflow.queries import etl, ingestion, loading_sql, publishing_sql, streams
from wardflow.sources import deliveries
from wardflow.sources.dataset import read_table

COLUMNS_BY_FILE = {
    f"{name}.csv": schema.names for name, schema in schemas.SILVER.items()
}


@pytest.fixture(params=["whole", "in pieces"])
def file_sizes(request, spark):
    """Run a test with the default binaryFile size limit, then with one that nearly every file exceeds."""
    if request.param == "in pieces":
        spark.conf.set("spark.sql.sources.binaryFile.maxLength", "10")
    yield
    spark.conf.unset("spark.sql.sources.binaryFile.maxLength")


def md5(text):
    return hashlib.md5(text.encode()).hexdigest()


def csv_rows(text):
    return [row for row in csv.reader(io.StringIO(text, newline="")) if row]


def as_loaded(text):
    return None if text in NULL_TOKENS else text


def records_in(file):
    """Return a delivered file's records in table column order, or None if the file should be rejected."""
    columns = COLUMNS_BY_FILE[file["file_name"]]
    header, *records = csv_rows(file["content"].removeprefix("\ufeff")) or [[]]
    if (
        not header
        or len(set(header) & set(columns)) < len(header)
        or any(len(row) > len(header) for row in records)
    ):
        return None
    return [
        [as_loaded(dict(zip(header, row)).get(name)) for name in columns]
        for row in records
    ]


def expected_files(data_dir):
    return [
        file
        for file in read_records(data_dir, "landing_files")
        if file["file_name"] in COLUMNS_BY_FILE
    ]


def count_load_results(files):
    """Return the expected counts of loaded files, failed files and loaded records."""
    accepted = [records for records in map(records_in, files) if records is not None]
    return len(accepted), len(files) - len(accepted), sum(map(len, accepted))


def cleaned_grids(data_dir):
    """Map each tab to its non-empty columns, as (index, source index, name, value count), and non-empty rows."""
    grids = defaultdict(list)
    for line in sorted(
        read_records(data_dir, "sheet_rows"), key=lambda line: line["line_no"]
    ):
        non_empty_cells = {
            source_idx: cell for source_idx, cell in enumerate(line["cells"]) if cell
        }
        grids[line["workbook_id"], line["tab"]].append(
            (line["line_no"], non_empty_cells)
        )
    cleaned = {}
    for tab, ((_, header), *lines) in grids.items():
        column_counts = sorted(
            Counter(source_idx for _, cells in lines for source_idx in cells).items()
        )
        columns = [
            (
                i,
                source_idx,
                (
                    f"col_{i}"
                    if header.get(source_idx) in (None, "nan", "None")
                    else header[source_idx].strip()
                ),
                count,
            )
            for i, (source_idx, count) in enumerate(column_counts)
        ]
        cleaned[tab] = columns, [
            (line_no, [cells.get(source_idx) for source_idx, _ in column_counts])
            for line_no, cells in lines
            if cells
        ]
    return cleaned


def generate_csv_edge_cases(count):
    """Generate synthetic values that combine edge cases for CSV writers and readers."""
    rng = random.Random(3)
    tokens = ['"', '""', ",", "\n", "\r", "\r\n", "\\", '\\"', " ", "\t", "#"]
    tokens += ["007", "é", "𠮷", "\ufeff", "NA", "'", "\0"]
    return ["".join(rng.choices(tokens, k=rng.randint(1, 5))) for _ in range(count)] + [
        "x" * 50_000
    ]


def test_csv_to_bronze(spark, data_dir):
    expected = [
        (file["file_id"], record_no, file["file_name"], fields)
        for file in expected_files(data_dir)
        for record_no, fields in enumerate(records_in(file) or [], start=1)
    ]
    assert_rows(ingestion.csv_to_bronze(spark, data_dir), expected)


@pytest.mark.parametrize("quoting", [csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
def test_csv_to_bronze_preserves_edge_case_values(spark, tmp_path, quoting):
    values = generate_csv_edge_cases(2000)
    content = io.StringIO()
    csv.writer(content, quoting=quoting).writerows(
        [("dosage", "medicine"), *zip(values, reversed(values))]
    )
    file = (1, 1, "prescriptions.csv", datetime(2024, 1, 1), content.getvalue())
    bronze_df = ingestion.csv_to_bronze(
        spark, write_dataset(tmp_path, landing_files=[file])
    )
    expected = zip(
        range(1, len(values) + 1),
        map(as_loaded, values),
        map(as_loaded, reversed(values)),
    )
    assert_rows(bronze_df.selectExpr("record_no", "fields[3]", "fields[2]"), expected)


def test_large_file_is_split_across_partitions(spark):
    content = "bill_id\n" + "".join(f"{key}\n" for key in range(1, 1001))
    files_df = spark.createDataFrame(
        [(1, "billing.csv", content)], "file_id long, file_name string, content string"
    )
    records_df = deliveries.split_files(files_df, COLUMNS_BY_FILE, records_per_chunk=10)
    expected = [(0, None, 1000), *((key, str(key), None) for key in range(1, 1001))]
    assert_rows(records_df.select("record_no", "bill_id", "row_count"), expected)
    assert (
        max(
            size
            for _, size in collect_sorted_rows(
                records_df.groupBy(spark_partition_id()).count()
            )
        )
        < 300
    )


def test_file_checksum(spark, data_dir):
    first_id_by_content = {}
    expected = [
        (
            file["file_id"],
            file["file_name"],
            len(file["content"].encode()),
            md5(file["content"]),
            first_id_by_content.setdefault(file["content"], file["file_id"]),
        )
        for file in sorted(
            read_records(data_dir, "landing_files"), key=lambda file: file["file_id"]
        )
    ]
    assert_rows(ingestion.file_checksum(spark, data_dir), expected)


def test_manifest_has_five_files_per_delivery(spark, data_dir):
    files = {
        (file["delivery_id"], file["file_name"]): file
        for file in read_records(data_dir, "landing_files")
    }

    def build_manifest_entry(file):
        if file is None:
            return 0, None, "missing_file"
        files_loaded, _, row_count = count_load_results([file])
        return row_count, md5(file["content"]), "loaded" if files_loaded else "failed"

    expected = [
        (
            delivery_id,
            name,
            f"bronze.{name[:-4]}",
            *build_manifest_entry(files.get((delivery_id, name))),
        )
        for delivery_id in {delivery_id for delivery_id, _ in files}
        for name in COLUMNS_BY_FILE
    ]
    assert_rows(ingestion.bronze_load_replace(spark, data_dir), expected)


def test_append_load_accumulates_rows_across_runs(spark, data_dir):
    expected = []
    for name in schemas.TABLE_NAMES:
        files = [
            file
            for file in expected_files(data_dir)
            if file["file_name"] == f"{name}.csv"
        ]
        first = count_load_results(
            [file for file in files if file["received_at"].date() < date(2024, 7, 1)]
        )
        second = count_load_results(
            [file for file in files if file["received_at"].date() >= date(2024, 7, 1)]
        )
        expected += [
            (1, f"bronze.{name}", *first, first[2]),
            (2, f"bronze.{name}", *second, first[2] + second[2]),
        ]
    assert_rows(ingestion.bronze_load_append(spark, data_dir), expected)


def test_streaming_ingest_reports_daily_load_counts(spark, data_dir):
    files_by_table_day = defaultdict(list)
    for file in expected_files(data_dir):
        files_by_table_day[
            f"bronze.{file['file_name'][:-4]}", file["received_at"].date()
        ].append(file)
    assert_rows(
        streams.stream_bronze_ingest(spark, data_dir),
        [
            (*key, *count_load_results(files))
            for key, files in files_by_table_day.items()
        ],
    )


def test_deliveries_load_into_silver_in_arrival_order(spark, data_dir, tmp_path):
    tables = {
        name: [tuple(row.values()) for row in read_records(data_dir, name)]
        for name in schemas.TABLE_NAMES
    }
    for file in sorted(
        expected_files(data_dir),
        key=lambda file: (file["received_at"], file["delivery_id"]),
    ):
        raw_rows = tables.setdefault(f"raw_{file['file_name'][:-4]}", [])
        for fields in records_in(file) or []:
            raw_rows.append((len(raw_rows) + 1, *fields, file["received_at"]))
    reference_dir = write_dataset(tmp_path, **tables)
    assert_matches_sql(
        etl.deliveries_to_silver(spark, data_dir),
        loading_sql.QUALITY_COUNTS,
        reference_dir,
    )


def test_truncate_clears_all_tables_and_append_continues_row_numbers(
    spark, warehouse, awkward_dir
):
    files_df = read_table(spark, awkward_dir, "landing_files")
    bronze.load_deliveries(warehouse, files_df, Run())
    bronze.load_deliveries(
        warehouse, files_df.filter("delivery_id = 2"), Run(), truncate=True
    )
    assert bronze.read_bronze_table(warehouse, "billing").isEmpty()

    bronze.load_deliveries(warehouse, files_df, Run())
    patients = bronze.read_numbered_bronze(warehouse)["patients"].select(
        "row_no", "patient_id"
    )
    assert_rows(
        patients,
        enumerate(["77", "78", None, "0077", None, None, "77", "78", None], start=1),
    )


def test_clean_sheet_rows(spark, data_dir):
    expected = [
        (*tab, *line)
        for tab, (_, lines) in cleaned_grids(data_dir).items()
        for line in lines
    ]
    assert_rows(ingestion.clean_sheet_rows(spark, data_dir), expected)


def test_normalize_headers(spark, data_dir):
    expected = [
        (*tab, *column)
        for tab, (columns, _) in cleaned_grids(data_dir).items()
        for column in columns
    ]
    assert_rows(ingestion.normalize_headers(spark, data_dir), expected)


def test_workbook_extraction_stops_at_first_missing_tab(spark, data_dir):
    grids, expected = cleaned_grids(data_dir), []
    for workbook in {workbook for workbook, _ in grids}:
        status = "landed"
        for tab in schemas.TABLE_NAMES:
            if status != "landed":
                status = "not_run"
            elif (workbook, tab) not in grids:
                status = "missing_tab"
            columns, lines = grids[workbook, tab] if status == "landed" else ([], [])
            expected.append(
                (workbook, tab, status, len(lines), len(columns), status == "landed")
            )
    report = ingestion.extract_to_landing(spark, data_dir)
    assert_rows(report.withColumn("checksum", report.checksum.isNotNull()), expected)


@pytest.mark.parametrize("lines_per_part", [1000, 7])
def test_landed_tabs_match_cleaned_grids(spark, warehouse, awkward_dir, lines_per_part):
    grids = cleaned_grids(awkward_dir)
    report = extract.land_workbooks(
        warehouse, read_table(spark, awkward_dir, "sheet_rows"), Run(), lines_per_part
    )
    for tab in report.filter("status = 'landed'").collect():
        files = sorted(
            Path(urlparse(tab.path).path).glob("part=*/part-*"),
            key=lambda file: int(file.parent.name[5:]),
        )
        parts = [file.read_bytes().decode() for file in files]
        columns, lines = grids[tab.workbook_id, tab.tab]
        header = [[name for _, _, name, _ in columns]] if columns else []
        assert all(csv_rows(part)[:1] == header for part in parts)
        landed_rows = [row for part in parts for row in csv_rows(part)[1:]]
        assert landed_rows == [[cell or "" for cell in cells] for _, cells in lines]
        checksums = sorted(map(md5, parts))
        assert tab.checksum == (
            checksums[0] if len(checksums) == 1 else md5("".join(checksums))
        )


def test_landed_workbooks_load_into_bronze(spark, awkward_dir):
    """Workbook 2 loads nothing into bronze: its patients tab is landed, but a later tab is missing."""
    manifest = etl.workbooks_to_bronze(spark, awkward_dir).filter("status = 'loaded'")
    assert_rows(
        manifest.select("delivery_id", "file_name", "row_count"),
        [(1, "prescriptions.csv", 40)],
    )


def test_workbooks_to_extracts_end_to_end(spark, data_dir, tmp_path):
    grids = cleaned_grids(data_dir)
    landed_counts = Counter()
    tables = {
        name: [tuple(row.values()) for row in read_records(data_dir, name)]
        for name in schemas.TABLE_NAMES
    }
    raw = {name: [] for name in schemas.TABLE_NAMES}
    for workbook in sorted({workbook for workbook, _ in grids}):
        tabs = list(
            takewhile(lambda tab: (workbook, tab) in grids, schemas.TABLE_NAMES)
        )
        for tab in tabs:
            (columns, lines), content = grids[workbook, tab], io.StringIO()
            landed_counts[tab] += len(lines)
            csv.writer(content).writerows(
                [[name for _, _, name, _ in columns], *(cells for _, cells in lines)]
            )
            if len(tabs) == len(raw):
                records = (
                    records_in(
                        {"file_name": f"{tab}.csv", "content": content.getvalue()}
                    )
                    or []
                )
                raw[tab] += [
                    (row_no, *fields, datetime(2024, 1, 1))
                    for row_no, fields in enumerate(records, len(raw[tab]))
                ]

    marts_sql = f"FROM ({publishing_sql.CONTROL_TOTALS}) NATURAL JOIN ({publishing_sql.FINGERPRINTS})"
    with connect_duckdb(
        write_dataset(tmp_path, **tables, **{f"raw_{tab}": raw[tab] for tab in raw})
    ) as connection:
        counts = connection.sql(
            f"SELECT table_name, rejected, stored_rows FROM ({loading_sql.QUALITY_COUNTS})"
        )
        export_sql = f"WITH {loading_sql.SILVER_LOAD} SELECT 'export', * FROM {loading_sql.after_load(marts_sql)}"
        expected = [
            (stage, tab, count, None, None)
            for tab, *quality_counts in counts.fetchall()
            for stage, count in zip(
                ["landing", "bronze", "rejects", "silver"],
                [landed_counts[tab], len(raw[tab]), *quality_counts],
            )
        ] + connection.sql(export_sql).fetchall()
    assert_rows(etl.workbooks_to_extracts(spark, data_dir), expected)


def test_part_count_depends_on_row_count_not_line_numbers(spark, warehouse):
    sparse = [
        (line_no, 1, "patients", 100_000 * line_no, [str(line_no)])
        for line_no in range(6)
    ]
    clustered = [
        (line_no, 2, "patients", line_no, [str(line_no)])
        for line_no in [*range(29), 2**31 - 1]
    ]
    report = extract.land_workbooks(
        warehouse,
        spark.createDataFrame(sparse + clustered, schemas.SHEET_ROWS),
        Run(),
        12,
    )
    paths = dict(
        report.filter("status = 'landed'").select("workbook_id", "path").collect()
    )
    assert [
        len(list(Path(urlparse(paths[workbook]).path).glob("part=*")))
        for workbook in (1, 2)
    ] == [1, 3]


def expected_bronze_rows(data_dir, name):
    rows = [list(row.values())[:-1] for row in read_records(data_dir, f"raw_{name}")]
    return [
        (row_no, *map(as_loaded, values)) for row_no, *values in rows if any(values)
    ]


def test_landing_round_trip(spark, data_dir):
    assert_rows(
        ingestion.landing_round_trip(spark, data_dir),
        expected_bronze_rows(data_dir, "patients"),
    )


def test_landing_round_trip_preserves_edge_case_values(spark, tmp_path, file_sizes):
    values = generate_csv_edge_cases(3000)
    rows = [
        (row_no, *values[row_no : row_no + 6], datetime(2024, 1, 1))
        for row_no in range(len(values) - 5)
    ]
    data_dir = write_dataset(tmp_path, raw_patients=rows)
    assert_rows(
        ingestion.landing_round_trip(spark, data_dir),
        expected_bronze_rows(data_dir, "patients"),
    )


def test_landed_tables_report_row_counts_and_checksums(spark, data_dir):
    report = ingestion.land_raw_tables(spark, data_dir).selectExpr(
        "table_name", "row_count", "length(checksum)"
    )
    assert_rows(
        report,
        [
            (name, len(expected_bronze_rows(data_dir, name)), 32)
            for name in schemas.TABLE_NAMES
        ],
    )


def test_landed_table_checksum_is_independent_of_partitioning(
    spark, warehouse, awkward_dir, file_sizes
):
    patients = read_table(spark, awkward_dir, "raw_patients")
    checksums = []
    for source_df in (patients.coalesce(1), patients.repartition(3), patients.limit(5)):
        extract.land_raw_tables(warehouse, {"patients": source_df}, Run())
        summary = extract.describe_landed_tables(warehouse).first()
        parts = sorted(Path(urlparse(summary.path).path).glob("part-*"))
        assert summary.part_checksums == [
            hashlib.md5(part.read_bytes()).hexdigest() for part in parts
        ]
        checksums.append(summary.checksum)
    assert checksums[0] == checksums[1] != checksums[2]


# Covers mixed line endings, unusual quoting, BOMs, leading and trailing blank lines, and missing final newlines.
MIXED_FILES = {
    "patients.csv": 'patient_id,name\r\n1,"a\r\nb"\r\n2,5" nail\r\n3,"""\n\n"',
    "doctors.csv": "\ufeffdoctor_id,name\r\n1,Bo\n2,Al\n",
    "appointments.csv": "appointment_id,status\n1,Completed\r\n2,Cancelled\r\n",
    "prescriptions.csv": '\ufeff\r\n\n"medicine",dosage\n"a\n","\nb"\n"c\rd",e',
    "billing.csv": "bill_id\n1\n\n2\n3\n4\n5\n6\n7\n\n\n",
}


def assert_bronze_matches_files(warehouse, files):
    """Assert that bronze and the manifest match ``files`` as parsed by Python's csv module."""
    manifest = warehouse.load_manifest.read().filter("status != 'missing_file'")
    entries = [
        (file["file_name"], md5(file["content"]), records_in(file)) for file in files
    ]
    assert_rows(
        manifest.select("file_name", "checksum", "row_count", "status"),
        [
            (name, checksum, len(rows or []), "failed" if rows is None else "loaded")
            for name, checksum, rows in entries
        ],
    )
    for name, table in bronze.read_numbered_bronze(warehouse).items():
        expected = [
            row
            for file_name, _, rows in entries
            if file_name == f"{name}.csv"
            for row in rows or []
        ]
        assert_rows(table.drop("row_no", "received_at"), expected)


def test_load_folder_uses_delivery_parsing_rules(warehouse, tmp_path, file_sizes):
    for name, content in MIXED_FILES.items():
        (tmp_path / name).write_bytes(content.encode())
    bronze.load_folder(warehouse, str(tmp_path), Run())
    assert_bronze_matches_files(
        warehouse,
        [{"file_name": name, "content": text} for name, text in MIXED_FILES.items()],
    )


@pytest.mark.parametrize(
    "command",
    [["load-files", "--deliveries"], ["watch"]],
    ids=lambda command: command[0],
)
def test_cli_loads_files_on_disk_using_delivery_parsing_rules(
    warehouse, awkward_dir, tmp_path, file_sizes, command
):
    files = [
        {"delivery_id": "a b+[c]%", "file_name": name, "content": text}
        for name, text in MIXED_FILES.items()
    ]
    files += [{"delivery_id": "empty", "file_name": "billing.csv", "content": ""}]
    files += [
        {
            "delivery_id": "late fault",
            "file_name": "billing.csv",
            "content": MIXED_FILES["billing.csv"] + "8,9",
        }
    ]
    for file in files + read_records(awkward_dir, "landing_files"):
        path = tmp_path / "inbox" / str(file["delivery_id"]) / file["file_name"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
    assert (
        cli.main([*command, str(tmp_path / "inbox"), "--warehouse", warehouse.root])
        == 0
    )
    assert_bronze_matches_files(warehouse, files + expected_files(awkward_dir))


def test_load_folder_handles_valid_malformed_and_missing_files(
    warehouse, tmp_path, file_sizes
):
    contents = {
        "patients.csv": '\ufeffcontact_no,patient_id,name\r\n0123,2,"Lee, ""A"""\r\n\r\nN/A,1\r\n',
        "doctors.csv": "doctor_id,room\n1,2\n",
        "appointments.csv": "",
        "billing.csv": "bill_id,amount\n1,2\n3,4,\n",
    }
    for name, content in contents.items():
        (tmp_path / name).write_bytes(content.encode())
    bronze.load_folder(warehouse, str(tmp_path), Run())

    assert_rows(
        warehouse.load_manifest.read().select(
            "file_name", "status", "row_count", "checksum"
        ),
        [
            ("patients.csv", "loaded", 2, md5(contents["patients.csv"])),
            ("doctors.csv", "failed", 0, md5(contents["doctors.csv"])),
            ("appointments.csv", "failed", 0, md5("")),
            ("prescriptions.csv", "missing_file", 0, None),
            ("billing.csv", "failed", 0, md5(contents["billing.csv"])),
        ],
    )
    tables = bronze.read_numbered_bronze(warehouse)
    expected = [
        (1, "2", 'Lee, "A"', None, None, None, "0123"),
        (2, "1", None, None, None, None, None),
    ]
    assert_rows(tables["patients"].drop("received_at"), expected)
    assert tables["billing"].isEmpty()


def test_delivery_folders_can_be_loaded_or_watched(warehouse, tmp_path):
    def write_delivery_file(folder, name, content):
        file = tmp_path / "inbox" / folder / name
        file.parent.mkdir(parents=True, exist_ok=True)
        file.write_text(content)
        os.utime(file, (86_400, 86_400))

    def run_cli_and_collect_bills(*args):
        assert (
            cli.main([*args, str(tmp_path / "inbox"), "--warehouse", warehouse.root])
            == 0
        )
        return collect_sorted_rows(
            bronze.read_bronze_table(warehouse, "billing").selectExpr(
                "bill_id", "string(received_at)"
            )
        )

    first = ("1", "1970-01-02 00:00:00")
    second = ("2", "1970-01-02 00:00:00")
    write_delivery_file("north", "billing.csv", "bill_id\n1\n")
    assert run_cli_and_collect_bills("watch") == [first]
    write_delivery_file("south", "billing.csv", "amount,bill_id\n5,2\n")
    assert run_cli_and_collect_bills("watch") == [first, second]
    assert (
        collect_sorted_rows(warehouse.load_manifest.read().select("status"))
        == [("loaded",)] * 2
    )
    assert run_cli_and_collect_bills("load-files", "--deliveries") == [
        first,
        first,
        second,
        second,
    ]
    assert warehouse.load_manifest.read().count() == 10


def test_row_order_is_preserved_across_file_splits(
    spark, warehouse, tmp_path, as_if_large, file_sizes
):
    (tmp_path / "billing.csv").write_text(
        "bill_id\n" + "".join(f"{key}\n" for key in range(1, 3001))
    )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "1000")
    try:
        bronze.load_folder(warehouse, str(tmp_path), Run())
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    bills = bronze.read_numbered_bronze(warehouse)["billing"].select(
        "row_no", "bill_id"
    )
    assert_rows(bills, [(key, str(key)) for key in range(1, 3001)])


def test_cleaning_drops_empty_rows_and_columns_and_normalizes_headers(spark):
    df = spark.createDataFrame(
        [("1", None, "", " "), (None, None, "", "")],
        "a string, b string, c string, d string",
    )
    df = df.toDF(" id.no\t", "empty", "blank", "nan")
    cleaned_df = cleaning.normalize_headers(
        cleaning.drop_empty_columns(cleaning.drop_empty_rows(df))
    )
    assert cleaned_df.columns == ["id.no", "col_1"]
    assert collect_sorted_rows(cleaned_df) == [("1", " ")]
