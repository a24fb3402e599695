"""Queries that run each streaming job until all available input files are processed.

``pace`` is the maximum input size of a micro-batch in bytes (``maxBytesPerTrigger``).
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import to_date

from wardflow.plans import bronze
from wardflow.plans.entities import APPOINTMENTS, DOCTORS, PATIENTS
from wardflow.plans.silver import load_silver
from wardflow.plans.warehouse import Run
from wardflow.queries.common import (
    AS_OF,
    create_empty_warehouse,
    create_seeded_warehouse,
)
from wardflow.session import clone_session
from wardflow.sources.dataset import raw_tables, stream_table
from wardflow.streaming import ingest, matching, totals
from wardflow.streaming.runner import BYTES_PER_TRIGGER


def stream_bronze_ingest(
    spark: SparkSession, data_dir: str, pace: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Stream landing files into bronze and return file and row counts per table and day."""
    warehouse = create_empty_warehouse(spark)
    stream_df = stream_table(spark, data_dir, "landing_files", maxBytesPerTrigger=pace)
    ingest.ingest_files(warehouse, stream_df).awaitTermination()
    return bronze.count_files_by_table(
        bronze.read_loaded_files(warehouse),
        to_date("received_at").alias("received_date"),
    )


def stream_silver_appointments(
    spark: SparkSession,
    data_dir: str,
    today: date = AS_OF,
    pace: int = BYTES_PER_TRIGGER,
) -> DataFrame:
    """Load patients and doctors, stream validated appointments into silver, and return the inserted rows."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    load_silver(warehouse, raw_tables(spark, data_dir), Run(today), [PATIENTS, DOCTORS])
    stream_df = stream_table(
        spark, data_dir, "raw_appointments", maxBytesPerTrigger=pace
    )
    ingest.validate_into_silver(
        warehouse, APPOINTMENTS, stream_df, today
    ).awaitTermination()
    key_col, *value_cols = APPOINTMENTS.columns
    return (
        warehouse.silver_table("appointments")
        .read()
        .filter("row_no IS NOT NULL")
        .select(key_col, "row_no", *value_cols)
    )


def stream_revenue_monthly(
    spark: SparkSession, data_dir: str, pace: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Incrementally aggregate the billing stream into paid and pending revenue by month and department."""
    warehouse = create_seeded_warehouse(spark, data_dir)
    stream_df = stream_table(spark, data_dir, "billing", maxBytesPerTrigger=pace)
    totals.track_monthly_revenue(warehouse, stream_df).awaitTermination()
    return totals.monthly_revenue(warehouse).read()


def stream_daily_appointments(
    spark: SparkSession, data_dir: str, pace: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Count distinct appointments per day in the raw stream, and how many arrived over a week late."""
    warehouse = create_empty_warehouse(spark)
    stream_df = stream_table(
        spark, data_dir, "raw_appointments", maxBytesPerTrigger=pace
    )
    totals.track_daily_appointments(warehouse, stream_df).awaitTermination()
    return totals.daily_appointments(warehouse).read()


def stream_quality_counts(
    spark: SparkSession,
    data_dir: str,
    today: date = AS_OF,
    pace: int = BYTES_PER_TRIGGER,
    shuffle_partitions: int = 4,
) -> DataFrame:
    """Count streamed patient registrations by received date and first validation error.

    Spark keeps one state store per shuffle partition. The state is only one row per day, so
    ``shuffle_partitions`` can be small.
    """
    warehouse = create_empty_warehouse(spark)
    stream_session = clone_session(
        spark, {"spark.sql.shuffle.partitions": str(shuffle_partitions)}
    )
    stream_df = stream_table(
        stream_session, data_dir, "raw_patients", maxBytesPerTrigger=pace
    )
    totals.track_registration_quality(warehouse, stream_df, today).awaitTermination()
    return totals.registration_quality(warehouse).read()


def stream_bill_matching(
    spark: SparkSession, data_dir: str, pace: int = BYTES_PER_TRIGGER
) -> DataFrame:
    """Join the bill and appointment streams on ``appointment_id``, for rows received at most 30 days apart."""
    warehouse = create_empty_warehouse(spark)
    bills_df, appointments_df = (
        stream_table(spark, data_dir, name, maxBytesPerTrigger=pace)
        for name in ("raw_billing", "raw_appointments")
    )
    matching.match_bills(warehouse, bills_df, appointments_df).awaitTermination()
    return matching.get_bill_matches_table(warehouse).read()
