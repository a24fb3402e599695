"""Streaming join of bills to appointments, regardless of arrival order."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import BooleanType

from wardflow.functions.numbers import strict_int
from wardflow.operators.frames import union_labelled
from wardflow.operators.joins import skew_join
from wardflow.plans.warehouse import Warehouse
from wardflow.schemas import INT, LONG, TEXT, UTC_TIMESTAMP, schema
from wardflow.sources.store import Batch, Table
from wardflow.streaming.runner import start_stream

_ARRIVAL_SCHEMA = schema(
    side=TEXT, row_no=LONG, appointment_id=LONG, received_at=UTC_TIMESTAMP, day=INT
)


def get_bill_matches_table(warehouse: Warehouse) -> Table:
    """Return the output table of :func:`match_bills`."""
    table_schema = schema(
        bill_row_no=LONG,
        appointment_row_no=LONG,
        appointment_id=LONG,
        bill_came_first=BooleanType(),
    )
    return warehouse.table("live/bill_matches", table_schema)


def match_bills(
    warehouse: Warehouse,
    bills: DataFrame,
    appointments: DataFrame,
    within_days: int = 30,
    every: str | None = None,
) -> StreamingQuery:
    """Join raw bills and appointments on ``appointment_id`` if received at most ``within_days`` days apart.

    A native stream-stream join would have to drop late rows or keep unbounded state. Instead, each
    micro-batch's join keys are persisted with their date range, and later micro-batches read only the
    stored batches that overlap their join window.
    """
    arrivals = warehouse.table("streams/bill-matching/arrivals", _ARRIVAL_SCHEMA)
    key_cols = [
        "row_no",
        strict_int("appointment_id").alias("appointment_id"),
        "received_at",
    ]
    combined = union_labelled(
        {"bill": bills.select(key_cols), "appointment": appointments.select(key_cols)},
        "side",
    )

    def is_within_window(left: Batch, right: Batch) -> bool:
        if not (left.facts["rows"] and right.facts["rows"]):
            return False
        gap_days = max(
            left.facts["first_day"] - right.facts["last_day"],
            right.facts["first_day"] - left.facts["last_day"],
        )
        return gap_days <= within_days

    def process_batch(batch_df: DataFrame, label: str) -> None:
        valid_df = batch_df.filter("appointment_id IS NOT NULL").withColumn(
            "day", expr("unix_date(date(received_at))")
        )
        new_batch = arrivals.append(
            valid_df, label, first_day=F.min("day"), last_day=F.max("day")
        )
        candidate_batches = [
            batch
            for batch in arrivals.batches()
            if batch != new_batch and is_within_window(batch, new_batch)
        ]
        new_df, prior_df, all_df = (
            arrivals.read(batches)
            for batches in (
                [new_batch],
                candidate_batches,
                [*candidate_batches, new_batch],
            )
        )
        matches = _join_within_window(new_df, all_df, within_days).union(
            _join_within_window(prior_df, new_df, within_days)
        )
        get_bill_matches_table(warehouse).append(matches, label)

    return start_stream(
        warehouse, "bill-matching", combined, process_batch, every=every
    )


def _join_within_window(
    bill_source: DataFrame, appointment_source: DataFrame, within_days: int
) -> DataFrame:
    """Run a range join as a binned equi-join: a bill's window spans two bins of ``2 * within_days`` days."""
    bin_days = max(2 * within_days, 1)
    first_bin = f"floor((day - {within_days}) / {bin_days})"
    bills = bill_source.filter("side = 'bill'").selectExpr(
        "row_no AS bill_row_no",
        "appointment_id",
        "received_at AS billed_at",
        f"explode(array({first_bin}, {first_bin} + 1)) AS period",
    )
    appointments = appointment_source.filter("side = 'appointment'").selectExpr(
        "row_no AS appointment_row_no",
        "appointment_id",
        "received_at AS booked_at",
        f"floor(day / {bin_days}) AS period",
    )
    candidates = skew_join(
        bills,
        appointments,
        ["appointment_id", "period"],
        spread_left_by="bill_row_no",
        spread_right_by="appointment_row_no",
    )
    return candidates.filter(
        f"abs(billed_at - booked_at) <= INTERVAL {within_days} DAYS"
    ).selectExpr(
        "bill_row_no",
        "appointment_row_no",
        "appointment_id",
        "billed_at < booked_at AS bill_came_first",
    )
