"""Type coercion and validation of bronze string columns before loading."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, isnull, when

from wardflow.functions.dates import parse_date
from wardflow.functions.numbers import (
    is_negative_number,
    lenient_int,
    money,
    strict_int,
)
from wardflow.operators import keys
from wardflow.operators.cleaning import coerce_columns
from wardflow.operators.frames import union_labelled
from wardflow.plans import quality
from wardflow.plans.entities import MAX_AMOUNT
from wardflow.queries.common import AS_OF
from wardflow.sources.dataset import raw_tables, read_table, silver_tables


def coerce_int_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the ID columns of raw appointments as strict integers and report each row's first failed column."""
    id_columns = ["appointment_id", "patient_id", "doctor_id"]
    return coerce_columns(
        read_table(spark, data_dir, "raw_appointments").select("row_no", *id_columns),
        strict_int,
        id_columns,
    )


def coerce_int_lenient(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse the integer columns of raw prescriptions, accepting values that a spreadsheet formatted as decimals."""
    int_columns = ["prescription_id", "appointment_id", "duration_days"]
    prescriptions_df = read_table(spark, data_dir, "raw_prescriptions")
    return coerce_columns(prescriptions_df, lenient_int, int_columns).select(
        "row_no", *int_columns
    )


def coerce_money(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw bill amounts as decimals and label each ``ok``, ``unreadable``, ``negative`` or ``too_large``."""
    bills_df = read_table(spark, data_dir, "raw_billing").withColumn(
        "value", money("amount")
    )
    validation_status = (
        when(isnull("value"), "unreadable")
        .when(is_negative_number("amount"), "negative")
        .when(col("value") > MAX_AMOUNT, "too_large")
        .otherwise("ok")
    )
    return bills_df.withColumn("verdict", validation_status).selectExpr(
        "row_no",
        "cast(if(verdict = 'ok', value, NULL) AS decimal(10, 2)) AS amount",
        "verdict",
    )


def coerce_date(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse raw birth and appointment dates in any supported format."""
    raw = raw_tables(spark, data_dir)
    dates_by_table = {
        table_name: raw[table_name].select(
            "row_no", parse_date(column).alias("parsed_date")
        )
        for table_name, column in (
            ("patients", "dob"),
            ("appointments", "appointment_date"),
        )
    }
    return union_labelled(dates_by_table, "table_name")


def dedupe_first(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw appointments, returning the first row and the row count for each parseable ID."""
    appointments_df = read_table(spark, data_dir, "raw_appointments").drop(
        "received_at"
    )
    valid_id_df = appointments_df.withColumn(
        "appointment_id", strict_int("appointment_id")
    ).filter("appointment_id IS NOT NULL")
    return keys.dedupe_first(valid_id_df, "appointment_id", "row_no", count_as="copies")


def standardize_text_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map each raw gender, status, payment status and medicine value to its standardised form."""
    return quality.standardize_text_values(raw_tables(spark, data_dir))


def range_check(spark: SparkSession, data_dir: str, today: date = AS_OF) -> DataFrame:
    """Return raw rows with a future birth date, negative experience or a negative amount."""
    return quality.range_check(raw_tables(spark, data_dir), today)


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return raw foreign keys with no parent in silver, flagging those whose parent is awaiting load."""
    return quality.foreign_key_check(
        raw_tables(spark, data_dir), silver_tables(spark, data_dir)
    )


def constraint_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each silver table constraint."""
    return quality.constraint_check(raw_tables(spark, data_dir))


def raw_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the null, blank and distinct counts and the maximum length of every raw column."""
    return quality.raw_column_profile(raw_tables(spark, data_dir))
