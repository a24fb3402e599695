"""Test the column parsers on synthetic edge cases and against plain Python on generated text."""

import math
import re
import sys
from datetime import date, datetime
from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit

from wardflow.functions.cells import cell_text
from wardflow.functions.dates import DateFormat, age_in_years, parse_date
from wardflow.functions.numbers import (
    MONEY_SATURATION,
    is_negative_number,
    lenient_int,
    money,
    percent,
    strict_int,
)
from wardflow.functions.text import (
    WHITE_SPACE,
    map_synonyms,
    normalize_enum,
    null_if_token,
    require_text,
)

NUMBER = re.compile(r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?")


def run_parser(spark, parser, texts):
    df = spark.createDataFrame([(text,) for text in texts], "text string")
    return [row[0] for row in df.select(parser("text")).collect()]


def assert_parses(spark, parser, cases):
    assert dict(zip(cases, run_parser(spark, parser, cases))) == cases


@pytest.fixture(params=["true", "false"])
def either_ansi_mode(spark, request):
    spark.conf.set("spark.sql.ansi.enabled", request.param)
    yield
    spark.conf.unset("spark.sql.ansi.enabled")


def test_white_space_matches_unicode_definition():
    information_separators = set("\x1c\x1d\x1e\x1f")
    spaces = {char for char in map(chr, range(sys.maxunicode)) if char.isspace()}
    assert set(WHITE_SPACE) == spaces - information_separators


def test_strict_int(spark, either_ansi_mode):
    valid = {
        "007": 7,
        "+5": 5,
        "\t-3\u00a0\n": -3,
        "0" * 30 + "1": 1,
        str(-(2**63)): -(2**63),
    }
    invalid = [
        None,
        "",
        "+",
        "88.0",
        "1e3",
        "1_000",
        "1 2",
        "٣",
        "\x017",
        str(2**63),
        "9" * 22,
    ]
    assert_parses(spark, strict_int, valid | dict.fromkeys(invalid))


def test_lenient_int(spark, either_ansi_mode):
    valid = {
        "88.0": 88,
        "3.9": 3,
        "-0.5": 0,
        "-7": -7,
        "1e3": 1000,
        " 5. ": 5,
        ".9": 0,
        "1e-999": 0,
    }
    boundary_cases = {
        "9007199254740993": 9007199254740992,
        str(-(2**63)): -(2**63),
        str(2**63 - 1): None,
    }
    invalid = [
        None,
        "",
        ".",
        "1d",
        "2f",
        "inf",
        "NaN",
        "0x10",
        "1e",
        "1e19",
        "-1e19",
        "1e999",
    ]
    assert_parses(spark, lenient_int, valid | boundary_cases | dict.fromkeys(invalid))


def test_money(spark, either_ansi_mode):
    valid = {
        "2.675": "2.68",
        "-2.675": "-2.68",
        "0.005": "0.01",
        "0.004" + "9" * 60: "0",
        "99999999.995": "100000000",
        "1.2e3": "1200",
        "40.": "40",
        "0e99999999999": "0",
        "0" * 50 + "1": "1",
        "1" + "0" * 50 + "e-49": "10",
        "1e400": MONEY_SATURATION,
        "-1e40": -MONEY_SATURATION,
    }
    invalid = [None, "", "NaN", "inf", "12d", "1,250.00", "₹5", "-+1"]
    assert_parses(
        spark,
        money,
        {text: Decimal(value) for text, value in valid.items()}
        | dict.fromkeys(invalid),
    )


def test_is_negative_number_uses_raw_text(spark):
    cases = {
        "-0.001": True,
        " -1e-999": True,
        "-.5": True,
        "-0.00": False,
        "-0e5": False,
        "1e-3": False,
        "-5x": False,
    }
    assert_parses(spark, is_negative_number, cases)


@settings(
    max_examples=8,
    deadline=None,
    database=None,
    suppress_health_check=list(HealthCheck),
)
@given(st.lists(st.text("0159.-+e \t", max_size=6), min_size=300, max_size=300))
def test_numeric_parsers_match_python(spark, texts):
    numbers = [
        text.strip() if NUMBER.fullmatch(text.strip()) else None for text in texts
    ]

    def truncate_to_long(number):
        return math.trunc(float(number)) if abs(float(number)) < 2**63 else None

    def round_to_cents(number):
        clamped = max(-MONEY_SATURATION, min(MONEY_SATURATION, Decimal(number)))
        return Decimal(clamped).quantize(Decimal("0.01"), ROUND_HALF_UP)

    assert run_parser(spark, lenient_int, texts) == [
        number and truncate_to_long(number) for number in numbers
    ]
    assert run_parser(spark, money, texts) == [
        number and round_to_cents(number) for number in numbers
    ]


def test_parse_date(spark, either_ansi_mode):
    fifth_of_january = [
        "2020-01-05",
        "2020-1-5 7:05:59",
        "2020-01-05T23:59:59",
        "2020/1/05",
        "1/5/2020",
        "01-05-2020",
        "20200105",
        "jAN 05, 2020",
        "\u2003Jan 5, 2020\n",
    ]
    edge_cases = {
        "13/04/2020": date(2020, 4, 13),
        "29-2-2020": date(2020, 2, 29),
        "0001-01-01": date(1, 1, 1),
        "10/10/1582": date(1582, 10, 10),
        "99991231": date(9999, 12, 31),
    }
    invalid = [
        *(
            None,
            "",
            "2020",
            "2020-01",
            "20-01-05",
            "0000-01-01",
            "1/1/0000",
            "2021-02-30",
            "29/2/2021",
        ),
        *(
            "2020-01-05 junk",
            "2020-01-05 24:00:00",
            "2020-01-05 1:60:00",
            "2020-01-05 1:05",
            "1/5-2020",
        ),
        *(
            "January 5, 2020",
            "Foo 5, 2020",
            "Feb 30, 2020",
            "20201301",
            "2020-01-05t01:00:00",
        ),
    ]
    valid = dict.fromkeys(fifth_of_january, date(2020, 1, 5)) | edge_cases
    assert_parses(spark, parse_date, valid | dict.fromkeys(invalid))


def test_parse_date_prefers_month_first_format(spark):
    def reference_parse_date(text):
        for fmt in ("%m/%d/%Y", "%d/%m/%Y"):
            try:
                return datetime.strptime(text, fmt).date()
            except ValueError:
                continue
        return None

    texts = [f"{first}/{second}/2024" for first in range(33) for second in range(33)]
    assert run_parser(spark, parse_date, texts) == list(
        map(reference_parse_date, texts)
    )


def test_parse_date_accepts_custom_formats(spark):
    custom_formats = [DateFormat(r"\d\d\.\d\d\.\d{4}", "dd.MM.yyyy")]
    cases = {"05.01.2020": date(2020, 1, 5), "2020-01-05": None}
    assert_parses(spark, lambda column: parse_date(column, custom_formats), cases)


def test_enum_and_text_normalization(spark):
    def normalize_gender(column):
        return map_synonyms(column, {"M": ["m", "male"], "F": ["f"]}, "it's other")

    assert_parses(
        spark,
        normalize_gender,
        {"\tMALE ": "M", "f": "F", "x": "it's other", None: "it's other"},
    )
    statuses = {
        "COMPLETED": "Completed",
        "no SHOW": "No show",
        " Completed": None,
        "": None,
        None: None,
    }
    assert_parses(
        spark, lambda column: normalize_enum(column, ["Completed", "No show"]), statuses
    )
    assert_parses(
        spark, require_text, {" aB c\n": "aB c", "\u00a0": None, "": None, None: None}
    )
    assert_parses(
        spark, null_if_token, {"N/A": None, "": None, " N/A": " N/A", "none": "none"}
    )


def test_leap_day_age_increments_in_march_of_non_leap_years(spark):
    days = [date(2022, 2, 28), date(2022, 3, 1), date(2024, 2, 29), date(2004, 2, 28)]
    ages = [age_in_years(lit(date(2004, 2, 29)), lit(day)) for day in days]
    assert list(spark.range(1).select(ages).first()) == [17, 18, 20, -1]


def test_percent_is_exact_and_rounds_half_up(spark):
    counts_df = spark.createDataFrame(
        [(23, 160), (1, 3), (0, 0), (2**60, 2**60)], "part long, whole long"
    )
    rates = [row[0] for row in counts_df.select(percent("part", "whole")).collect()]
    assert rates == [Decimal("14.38"), Decimal("33.33"), None, Decimal("100.00")]


def test_cell_text(spark):
    cases = {
        "DATE '2024-03-09'": "2024-03-09",
        "TIMESTAMP_NTZ '2024-09-29 02:30:00.75'": "2024-09-29 02:30:00",
        "TIMESTAMP '2024-03-09 01:02:03'": "2024-03-09 01:02:03",
        "INTERVAL 2 DAYS": "INTERVAL '2' DAY",
        "cast(0.5 AS decimal(20, 2))": "0.50",
        "double('NaN')": None,
        "1.5D": "1.5",
        "true": "true",
        "string(NULL)": None,
    }
    df = spark.range(1).selectExpr(
        *(f"{expr} AS `a.{idx}`" for idx, expr in enumerate(cases))
    )
    assert list(df.select(*map(cell_text, df.schema)).first()) == list(cases.values())
