"""The 13 gold marts, each defined as a function of the silver tables.

Detail rows are always pre-aggregated to one row per join key before a shuffle join. Parent keys are unique,
so the result is the same, less data is shuffled, and a hot doctor, patient or appointment key cannot
skew the join.

Marts that are built together can receive :data:`SUBTOTALS` among their input tables, and then roll those up
instead of each scanning the detail rows.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    asc_nulls_last,
    col,
    desc,
    desc_nulls_last,
    expr,
    lit,
    row_number,
)
from pyspark.sql.types import StructType

from wardflow.functions.dates import age_in_years
from wardflow.functions.numbers import percent, total, total_or_zero
from wardflow.operators.frames import union_all
from wardflow.operators.sizes import fits_broadcast
from wardflow.schemas import DATE, LONG, RATE, TEXT, TOTAL, schema
from wardflow.sources.dataset import Tables

PAID = "payment_status = 'Paid'"
PENDING = "payment_status = 'Pending'"
COMPLETED = "status = 'Completed'"

# Age groups as (inclusive upper bound in completed years, label), and the label for all older patients.
AGE_GROUPS = ((17, "0-17"), (35, "18-35"), (50, "36-50"), (65, "51-65"))
OLDEST_AGE_GROUP = "65+"


def departments(silver: Tables) -> DataFrame:
    """Map each ``doctor_id`` to a ``department``. Reports use specialization, which is always populated."""
    return silver["doctors"].selectExpr("doctor_id", "specialization AS department")


def month_year() -> Column:
    """Truncate the appointment date to the first day of its month."""
    return expr("trunc(appointment_date, 'month') AS month_year")


def paid_visits(silver: Tables) -> DataFrame:
    """Return one row per appointment with a paid bill: its doctor, date and total ``paid`` amount."""
    paid_df = (
        silver["billing"]
        .filter(PAID)
        .groupBy("appointment_id")
        .agg(total("amount").alias("paid"))
    )
    return paid_df.join(silver["appointments"], "appointment_id").select(
        "doctor_id", "appointment_date", "paid"
    )


def revenue_by_department(silver: Tables) -> DataFrame:
    """Sum paid revenue per department, excluding bills with no matching appointment or doctor."""
    paid_df = paid_visits(silver)
    departments_df = departments(silver)
    if not fits_broadcast(departments_df):
        paid_df = paid_df.groupBy("doctor_id").agg(total("paid").alias("paid"))
    return (
        paid_df.join(departments_df, "doctor_id")
        .groupBy("department")
        .agg(total("paid").alias("total_revenue"))
    )


def amounts_by_method(silver: Tables) -> DataFrame:
    """Sum the ``amount`` of paid and pending bills per payment status and method."""
    bills_df = silver["billing"].filter(f"{PAID} OR {PENDING}")
    return bills_df.groupBy("payment_status", "payment_method").agg(
        total("amount").alias("amount")
    )


def _get_amounts_source(silver: Tables) -> DataFrame:
    return silver["amounts_by_method" if "amounts_by_method" in silver else "billing"]


def revenue_by_payment_method(silver: Tables) -> DataFrame:
    """Sum paid revenue per payment method. Null methods form their own group."""
    if "amounts_by_method" in silver:
        return (
            silver["amounts_by_method"]
            .filter(PAID)
            .selectExpr("payment_method", "amount AS total_revenue")
        )
    return (
        silver["billing"]
        .filter(PAID)
        .groupBy("payment_method")
        .agg(total("amount").alias("total_revenue"))
    )


def total_revenue(silver: Tables) -> DataFrame:
    """Return total paid revenue as a single row; null if there are no paid bills."""
    return (
        _get_amounts_source(silver)
        .filter(PAID)
        .agg(total("amount").alias("total_revenue"))
    )


def revenue_monthly(silver: Tables) -> DataFrame:
    """Sum paid revenue by appointment month, since bills have no date column."""
    return (
        paid_visits(silver)
        .groupBy(month_year())
        .agg(total("paid").alias("total_revenue"))
    )


def completion_counts() -> list[Column]:
    return [
        expr("count(*) AS total_appointments"),
        expr(f"sum(if({COMPLETED}, 1, 0)) AS completed_appointments"),
    ]


def completion_rate() -> Column:
    """Return ``completed_appointments`` as a percentage of ``total_appointments``."""
    return percent("completed_appointments", "total_appointments").alias(
        "completion_rate"
    )


def completions_by(silver: Tables, role: str) -> DataFrame:
    """Return :func:`completion_counts` per doctor or patient, including unmatched and null IDs."""
    if f"completions_by_{role}" in silver:
        return silver[f"completions_by_{role}"]
    return silver["appointments"].groupBy(f"{role}_id").agg(*completion_counts())


def _completion_totals(silver: Tables) -> DataFrame:
    if "completions_by_doctor" in silver:
        return silver["completions_by_doctor"].selectExpr(
            "coalesce(sum(total_appointments), 0) AS total_appointments",
            "sum(completed_appointments) AS completed_appointments",
        )
    return silver["appointments"].agg(*completion_counts())


def _utilization(silver: Tables, role: str, dimension_table: str) -> DataFrame:
    join_key = f"{role}_id"
    names_df = silver[dimension_table].selectExpr(join_key, f"name AS {role}_name")
    return names_df.join(completions_by(silver, role), join_key).select(
        "*", completion_rate()
    )


def appointment_utilization_doctor(silver: Tables) -> DataFrame:
    """Return appointment counts and completion rate for each doctor with at least one appointment."""
    return _utilization(silver, "doctor", "doctors")


def appointment_utilization_patient(silver: Tables) -> DataFrame:
    """Return appointment counts and completion rate for each patient with at least one appointment."""
    return _utilization(silver, "patient", "patients")


def doctor_performance(silver: Tables, top_n: int = 2) -> DataFrame:
    """Return the ``top_n`` doctors per department by distinct patient count, breaking ties by lowest ID.

    Spark also applies the rank limit before the shuffle, so even a large department shuffles few rows.
    """
    patient_counts_df = (
        silver["appointments"]
        .groupBy("doctor_id")
        .agg(expr("count(DISTINCT patient_id) AS patients"))
    )
    doctors_df = silver["doctors"].join(patient_counts_df, "doctor_id", "left")
    rank_window = Window.partitionBy("department").orderBy(
        desc("patient_count"), "doctor_id"
    )
    return (
        doctors_df.selectExpr(
            "doctor_id",
            "specialization AS department",
            "name AS doctor_name",
            "coalesce(patients, 0) AS patient_count",
        )
        .withColumn("place", row_number().over(rank_window))
        .filter(col("place") <= top_n)
        .drop("place")
    )


def patient_insights(silver: Tables, today: date) -> DataFrame:
    """Count patients by age group (as of ``today``) and gender."""
    if "patient_groups" in silver:
        return silver["patient_groups"]
    ages_df = silver["patients"].select(
        "gender", age_in_years(col("dob"), lit(today)).alias("age")
    )
    when_clauses = " ".join(
        f"WHEN age <= {max_age} THEN '{label}'" for max_age, label in AGE_GROUPS
    )
    age_group = expr(f"CASE {when_clauses} ELSE '{OLDEST_AGE_GROUP}' END AS age_group")
    return ages_df.groupBy(age_group, "gender").agg(expr("count(*) AS patient_count"))


def medicine_utilization(silver: Tables) -> DataFrame:
    """Count prescriptions per medicine name, without normalizing spelling."""
    medicines_df = silver["prescriptions"].selectExpr("medicine AS medicine_name")
    return medicines_df.groupBy("medicine_name").agg(
        expr("count(*) AS prescription_count")
    )


def outstanding_revenue(silver: Tables) -> DataFrame:
    """Sum pending amounts by the bill's patient, who may differ from the appointment's patient."""
    outstanding_df = (
        silver["billing"]
        .filter(PENDING)
        .groupBy("patient_id")
        .agg(total("amount").alias("pending_amount"))
    )
    return (
        silver["patients"]
        .selectExpr("patient_id", "name AS patient_name")
        .join(outstanding_df, "patient_id")
    )


def appointments_summary(silver: Tables) -> DataFrame:
    """Return total and completed appointment counts and the completion rate; (0, null, null) if there are none."""
    return _completion_totals(silver).select("*", completion_rate())


def total_patients(silver: Tables) -> DataFrame:
    """Count registered patients."""
    if "patient_groups" in silver:
        return silver["patient_groups"].selectExpr(
            "coalesce(sum(patient_count), 0) AS total_patients"
        )
    return silver["patients"].selectExpr("count(*) AS total_patients")


def dashboard_summary(silver: Tables) -> DataFrame:
    """Return the dashboard KPIs as a single row, scanning each table at most once. Counts and sums default to 0."""
    metrics_df = union_all(
        [
            total_patients(silver),
            silver["doctors"].selectExpr("count(*) AS total_doctors"),
            _completion_totals(silver),
            _get_amounts_source(silver).agg(
                total("amount", PAID).alias("paid"),
                total("amount", PENDING).alias("pending"),
            ),
        ]
    )
    count_cols = [
        "total_patients",
        "total_doctors",
        "total_appointments",
        "completed_appointments",
    ]
    return metrics_df.agg(
        *(expr(f"coalesce(sum({column}), 0) AS {column}") for column in count_cols),
        total_or_zero("paid").alias("total_revenue"),
        total_or_zero("pending").alias("pending_revenue"),
    ).select(*count_cols, completion_rate(), "total_revenue", "pending_revenue")


@dataclass(frozen=True)
class Mart:
    """Definition of a gold table: its query, schema, and reconciliation and export settings.

    ``control`` is the column summed for the mart's control total. Extracts are sorted by
    ``ranked_by`` descending, if set, and then by the first two columns.
    """

    query: Callable[..., DataFrame]
    schema: StructType
    control: str
    ranked_by: str | None = None
    depends_on_today: bool = False

    @property
    def name(self) -> str:
        """The gold table name, taken from its query function."""
        return self.query.__name__

    def build(self, silver: Tables, today: date) -> DataFrame:
        """Build the mart from the given silver tables."""
        return (
            self.query(silver, today) if self.depends_on_today else self.query(silver)
        )

    def order(self) -> list[Column]:
        """Return the sort expressions for an extract. The order is deterministic, with no ties."""
        rank_order = [desc_nulls_last(self.ranked_by)] if self.ranked_by else []
        return rank_order + [asc_nulls_last(name) for name in self.schema.names[:2]]


@dataclass(frozen=True)
class Subtotal:
    """A shared aggregate of one silver table. The first of its ``marts`` requires it, and the rest can roll it up."""

    build: Callable[[Tables, date], DataFrame]
    marts: tuple[str, ...]


SUBTOTALS = {
    "amounts_by_method": Subtotal(
        lambda silver, today: amounts_by_method(silver),
        ("revenue_by_payment_method", "total_revenue", "dashboard_summary"),
    ),
    "completions_by_doctor": Subtotal(
        lambda silver, today: completions_by(silver, "doctor"),
        ("appointment_utilization_doctor", "appointments_summary", "dashboard_summary"),
    ),
    "patient_groups": Subtotal(
        patient_insights, ("patient_insights", "total_patients", "dashboard_summary")
    ),
}

_COMPLETION = {
    "total_appointments": LONG,
    "completed_appointments": LONG,
    "completion_rate": RATE,
}

MARTS = {
    mart.name: mart
    for mart in (
        Mart(
            revenue_by_department,
            schema(department=TEXT, total_revenue=TOTAL),
            control="total_revenue",
        ),
        Mart(
            revenue_by_payment_method,
            schema(payment_method=TEXT, total_revenue=TOTAL),
            control="total_revenue",
            ranked_by="total_revenue",
        ),
        Mart(total_revenue, schema(total_revenue=TOTAL), control="total_revenue"),
        Mart(
            revenue_monthly,
            schema(month_year=DATE, total_revenue=TOTAL),
            control="total_revenue",
        ),
        Mart(
            appointment_utilization_doctor,
            schema(doctor_id=LONG, doctor_name=TEXT, **_COMPLETION),
            control="completed_appointments",
            ranked_by="completion_rate",
        ),
        Mart(
            appointment_utilization_patient,
            schema(patient_id=LONG, patient_name=TEXT, **_COMPLETION),
            control="completed_appointments",
            ranked_by="completion_rate",
        ),
        Mart(
            doctor_performance,
            schema(
                doctor_id=LONG, department=TEXT, doctor_name=TEXT, patient_count=LONG
            ),
            control="patient_count",
        ),
        Mart(
            patient_insights,
            schema(age_group=TEXT, gender=TEXT, patient_count=LONG),
            control="patient_count",
            depends_on_today=True,
        ),
        Mart(
            medicine_utilization,
            schema(medicine_name=TEXT, prescription_count=LONG),
            control="prescription_count",
            ranked_by="prescription_count",
        ),
        Mart(
            outstanding_revenue,
            schema(patient_id=LONG, patient_name=TEXT, pending_amount=TOTAL),
            control="pending_amount",
            ranked_by="pending_amount",
        ),
        Mart(
            appointments_summary,
            schema(**_COMPLETION),
            control="completed_appointments",
        ),
        Mart(total_patients, schema(total_patients=LONG), control="total_patients"),
        Mart(
            dashboard_summary,
            schema(
                total_patients=LONG,
                total_doctors=LONG,
                **_COMPLETION,
                total_revenue=TOTAL,
                pending_revenue=TOTAL,
            ),
            control="pending_revenue",
        ),
    )
}
