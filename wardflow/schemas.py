"""Explicit schemas for the source and silver tables. No job uses schema inference."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)

TEXT = StringType()
BOOLEAN = BooleanType()
INT = IntegerType()
LONG = LongType()
DATE = DateType()
UTC_TIMESTAMP = TimestampNTZType()
AMOUNT = DecimalType(10, 2)
TOTAL = DecimalType(20, 2)
RATE = DecimalType(5, 2)


def schema(**columns: DataType) -> StructType:
    """Build a schema of nullable columns in the given order."""
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


def text_columns(column_names: Iterable[str]) -> dict[str, DataType]:
    """Map each column name to ``StringType``, for use with :func:`schema`."""
    return dict.fromkeys(column_names, TEXT)


# Parent tables are listed before their child tables. The first column of each table is its primary key.
SILVER = {
    "patients": schema(
        patient_id=LONG, name=TEXT, gender=TEXT, dob=DATE, city=TEXT, contact_no=TEXT
    ),
    "doctors": schema(
        doctor_id=LONG,
        name=TEXT,
        specialization=TEXT,
        years_experience=INT,
        department=TEXT,
        availability_status=TEXT,
    ),
    "appointments": schema(
        appointment_id=LONG,
        patient_id=LONG,
        doctor_id=LONG,
        appointment_date=DATE,
        status=TEXT,
    ),
    "prescriptions": schema(
        prescription_id=LONG,
        appointment_id=LONG,
        medicine=TEXT,
        dosage=TEXT,
        duration_days=INT,
    ),
    "billing": schema(
        bill_id=LONG,
        patient_id=LONG,
        appointment_id=LONG,
        amount=AMOUNT,
        payment_status=TEXT,
        payment_method=TEXT,
    ),
}

TABLE_NAMES = tuple(SILVER)

# Raw rows: all source columns are strings, and ``row_no`` records arrival order.
RAW = {
    name: schema(row_no=LONG, **text_columns(columns.names), received_at=UTC_TIMESTAMP)
    for name, columns in SILVER.items()
}

# One row per delivered file, including its full content.
DELIVERED_FILES = schema(
    file_id=LONG,
    delivery_id=LONG,
    file_name=TEXT,
    received_at=UTC_TIMESTAMP,
    content=TEXT,
)

# One record per worksheet row.
SHEET_ROWS = schema(
    sheet_row_id=LONG, workbook_id=LONG, tab=TEXT, line_no=INT, cells=ArrayType(TEXT)
)

# Manual reviews of whether two patient records refer to the same person; ``same_person`` is null if undecided.
PATIENT_REVIEWS = schema(
    review_id=LONG,
    patient_id=LONG,
    other_patient_id=LONG,
    same_person=BOOLEAN,
    reviewed_on=DATE,
)

# Unvalidated rows from an external system; ``table_name`` is the target silver table.
IMPORTED_ROWS = schema(
    row_no=LONG,
    table_name=TEXT,
    **{field.name: field.dataType for table in SILVER.values() for field in table},
)
