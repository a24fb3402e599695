"""Streaming aggregations that maintain running totals, updating past days and months as late data arrives."""

from __future__ import annotations

from collections.abc import Collection, Sequence
from datetime import date

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import collect_set, expr
from pyspark.sql.streaming import StreamingQuery

from wardflow.operators.keys import without_keys_of
from wardflow.operators.validation import CONSTRAINT_PREFIX
from wardflow.plans.entities import APPOINTMENTS, PATIENTS
from wardflow.plans.views import billed_by_month_and_department
from wardflow.plans.warehouse import Warehouse
from wardflow.schemas import DATE, LONG, TEXT, TOTAL, schema
from wardflow.sources.scratch import stage_measured
from wardflow.sources.store import Batch, BatchMetadata, Table, create_empty_df
from wardflow.streaming.runner import add_to_totals, start_stream

_EVENT_SCHEMA = schema(appointment_id=LONG, appointment_date=DATE, mark=TEXT)
_MONTH_KEY_EXPR = "year(appointment_date) * 100 + month(appointment_date)"


def monthly_revenue(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`track_monthly_revenue`."""
    table_schema = schema(
        month_year=DATE,
        department=TEXT,
        bill_count=LONG,
        total_revenue=TOTAL,
        pending_revenue=TOTAL,
    )
    return warehouse.table("live/monthly_revenue", table_schema)


def track_monthly_revenue(
    warehouse: Warehouse, bills: DataFrame, every: str | None = None
) -> StreamingQuery:
    """Aggregate a stream of typed bills into paid and pending revenue by visit month and department."""

    def process_batch(batch_df: DataFrame, label: str) -> None:
        increments = billed_by_month_and_department(
            batch_df, warehouse.silver()
        ).withColumnsRenamed(
            {"paid_amount": "total_revenue", "pending_amount": "pending_revenue"}
        )
        add_to_totals(
            monthly_revenue(warehouse), increments, ["month_year", "department"], label
        )

    return start_stream(warehouse, "monthly-revenue", bills, process_batch, every=every)


def daily_appointments(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`track_daily_appointments`."""
    table_schema = schema(
        appointment_date=DATE, appointments=LONG, late_appointments=LONG
    )
    return warehouse.table("live/daily_appointments", table_schema)


def track_daily_appointments(
    warehouse: Warehouse,
    bronze: DataFrame,
    late_after_days: int = 7,
    every: str | None = None,
) -> StreamingQuery:
    """Count distinct appointments per day from a raw stream, and how many were first reported late.

    Each appointment produces up to two deduplicated events: ``seen``, and ``on_time`` if any of its rows arrived
    on time. The late count is ``seen`` minus ``on_time``, so it is independent of arrival order. Events are
    partitioned by appointment month, and each micro-batch reads only the partitions for the months it contains.
    """
    event_store = warehouse.folder("streams/daily-appointments/marks")
    event_types_sql = f"""CASE WHEN appointment_id IS NULL THEN array()
                      WHEN delay <= {late_after_days} THEN array('seen', 'on_time')
                      WHEN delay IS NOT NULL THEN array('seen') END"""
    events = (
        APPOINTMENTS.parse(bronze)
        .withColumn("delay", expr("datediff(date(received_at), appointment_date)"))
        .selectExpr(
            "appointment_id", "appointment_date", f"explode({event_types_sql}) AS mark"
        )
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        new_batch = event_store.add(
            label,
            lambda path: _write_unseen_events(batch_df, event_store.batches(), path),
        )
        increments = (
            _read_events(batch_df.sparkSession, [new_batch], new_batch.facts["months"])
            .groupBy("appointment_date")
            .agg(
                expr("count_if(mark = 'seen') AS appointments"),
                expr("sum(if(mark = 'seen', 1, -1)) AS late_appointments"),
            )
        )
        add_to_totals(
            daily_appointments(warehouse), increments, ["appointment_date"], label
        )

    return start_stream(
        warehouse, "daily-appointments", events, process_batch, every=every
    )


def _write_unseen_events(
    batch_df: DataFrame, prior_batches: Sequence[Batch], path: str
) -> BatchMetadata:
    events, metrics = stage_measured(
        batch_df.distinct(), "marks", months=collect_set(expr(_MONTH_KEY_EXPR))
    )
    new_events = without_keys_of(
        events,
        _read_events(batch_df.sparkSession, prior_batches, set(metrics["months"])),
        _EVENT_SCHEMA.names,
    )
    observation = Observation()
    rebalanced = new_events.withColumn("month", expr(_MONTH_KEY_EXPR)).hint(
        "rebalance", "month"
    )
    rebalanced.observe(
        observation, collect_set("month").alias("months")
    ).write.partitionBy("month").parquet(path)
    return {"months": sorted(observation.get["months"])}


def _read_events(
    spark: SparkSession, batches: Sequence[Batch], months: Collection[int]
) -> DataFrame:
    paths = [
        f"{batch.path}/month={month}"
        for batch in batches
        for month in batch.facts["months"]
        if month in months
    ]
    return (
        spark.read.schema(_EVENT_SCHEMA).parquet(*paths)
        if paths
        else create_empty_df(spark, _EVENT_SCHEMA)
    )


def registration_quality(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`track_registration_quality`."""
    count_fields = dict.fromkeys(
        ["checked", "loaded", "invalid_id", "invalid_dob", "constraint_failures"], LONG
    )
    return warehouse.table(
        "live/registration_quality", schema(received_date=DATE, **count_fields)
    )


def track_registration_quality(
    warehouse: Warehouse, bronze: DataFrame, today: date, every: str | None = None
) -> StreamingQuery:
    """Count a stream of raw patient rows by received date and first failed validation rule.

    The state is only one row per calendar day, so it is kept in Spark's state store and emitted in complete mode.
    """
    daily_counts = (
        PATIENTS.judge(bronze, {}, today)
        .groupBy(expr("date(received_at) AS received_date"))
        .agg(
            expr("count(*) AS checked"),
            expr("count_if(rule_name IS NULL) AS loaded"),
            expr("count_if(rule_name = 'Invalid patient_id') AS invalid_id"),
            expr("count_if(rule_name = 'Invalid DOB') AS invalid_dob"),
            expr(
                f"count_if(startswith(rule_name, '{CONSTRAINT_PREFIX}')) AS constraint_failures"
            ),
        )
    )

    def process_batch(batch_df: DataFrame, label: str) -> None:
        table = registration_quality(warehouse)
        if table.find(label):
            # Spark commits state only when the batch is consumed, so force an action even if a replay skips the write.
            batch_df.count()
        table.replace(batch_df, label)

    return start_stream(
        warehouse,
        "registration-quality",
        daily_counts,
        process_batch,
        every=every,
        output_mode="complete",
    )
