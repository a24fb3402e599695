"""DuckDB reference queries for :mod:`wardflow.queries.cleaning`, and the shared CTEs that parse raw rows."""

from wardflow.schemas import SILVER

_WHITESPACE_PATTERN = r"[\t-\r\x{85}\p{Z}]"
_NUMBER_PATTERN = r"[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?"
_DATE_FORMATS = (
    (r"\d{4}-\d\d?-\d\d?", "%Y-%m-%d"),
    (r"\d{4}-\d\d?-\d\d? \d\d?:\d\d:\d\d", "%Y-%m-%d %H:%M:%S"),
    (r"\d{4}-\d\d?-\d\d?T\d\d?:\d\d:\d\d", "%Y-%m-%dT%H:%M:%S"),
    (r"\d{4}/\d\d?/\d\d?", "%Y/%m/%d"),
    (r"\d\d?/\d\d?/\d{4}", "%m/%d/%Y"),
    (r"\d\d?/\d\d?/\d{4}", "%d/%m/%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%m-%d-%Y"),
    (r"\d\d?-\d\d?-\d{4}", "%d-%m-%Y"),
    (r"\d{8}", "%Y%m%d"),
    (r"[A-Za-z]{3} \d\d?, \d{4}", "%b %d, %Y"),
)


def _strip(expr: str) -> str:
    return f"regexp_replace({expr}, '^{_WHITESPACE_PATTERN}+|{_WHITESPACE_PATTERN}+$', '', 'g')"


def _parse_strict_int(expr: str) -> str:
    return rf"if(regexp_full_match({_strip(expr)}, '[+-]?\d+'), try_cast({_strip(expr)} AS BIGINT), NULL)"


def _parse_double(expr: str) -> str:
    return f"if(regexp_full_match({_strip(expr)}, '{_NUMBER_PATTERN}'), try_cast({_strip(expr)} AS DOUBLE), NULL)"


def _parse_lenient_int(expr: str) -> str:
    return f"try_cast(trunc({_parse_double(expr)}) AS BIGINT)"


def _parse_date(expr: str) -> str:
    parse_attempts = ", ".join(
        f"if(regexp_full_match({_strip(expr)}, '{pattern}'), try_strptime({_strip(expr)}, '{date_format}'), NULL)"
        for pattern, date_format in _DATE_FORMATS
    )
    return f"list_filter([{parse_attempts}], lambda moment: year(moment) >= 1)[1]::DATE"


def _standardise_code(expr: str, allowed: str) -> str:
    return f"list_intersect([upper({expr}[1]) || lower({expr}[2:])], [{allowed}])[1]"


# CTEs that expose each raw row as the struct ``r``, alongside its typed columns.
TYPED_ROWS = f"""
typed_patients AS (
    SELECT r, row_no, received_at, {_parse_strict_int("patient_id")} AS patient_id, name,
           CASE WHEN lower({_strip("gender")}) IN ('m', 'male') THEN 'M'
                WHEN lower({_strip("gender")}) IN ('f', 'female') THEN 'F' ELSE 'Other' END AS gender,
           {_parse_date("dob")} AS dob, city, contact_no
    FROM raw_patients r),
typed_doctors AS (
    SELECT r, row_no, received_at, {_parse_strict_int("doctor_id")} AS doctor_id, name, specialization,
           {_parse_strict_int("years_experience")} AS years_experience
    FROM raw_doctors r),
typed_appointments AS (
    SELECT r, row_no, received_at, {_parse_strict_int("appointment_id")} AS appointment_id,
           {_parse_strict_int("patient_id")} AS patient_id, {_parse_strict_int("doctor_id")} AS doctor_id,
           {_parse_date("appointment_date")} AS appointment_date,
           {_standardise_code("status", "'Scheduled', 'Completed', 'Cancelled'")} AS status
    FROM raw_appointments r),
typed_prescriptions AS (
    SELECT r, row_no, received_at, {_parse_lenient_int("prescription_id")} AS prescription_id,
           {_parse_lenient_int("appointment_id")} AS appointment_id, nullif({_strip("medicine")}, '') AS medicine,
           dosage, {_parse_lenient_int("duration_days")} AS duration_days
    FROM raw_prescriptions r),
typed_billing AS (
    SELECT r, row_no, received_at, {_parse_strict_int("bill_id")} AS bill_id, {_parse_strict_int("patient_id")} AS patient_id,
           {_parse_strict_int("appointment_id")} AS appointment_id, {_parse_double("r.amount")} AS number,
           if(number >= 0, try_cast({_strip("r.amount")} AS DECIMAL(10, 2)), NULL) AS amount,
           {_standardise_code("payment_status", "'Paid', 'Pending'")} AS payment_status, payment_method
    FROM raw_billing r)
"""

STRICT_IDS = f"""
WITH {TYPED_ROWS}
SELECT row_no, appointment_id, patient_id, doctor_id,
       CASE WHEN appointment_id IS NULL THEN 'appointment_id' WHEN patient_id IS NULL THEN 'patient_id'
            WHEN doctor_id IS NULL THEN 'doctor_id' END AS failed_column
FROM typed_appointments
"""

LENIENT_INTEGERS = f"""
WITH {TYPED_ROWS}
SELECT row_no, prescription_id, appointment_id, duration_days FROM typed_prescriptions
"""

AMOUNT_VALIDATION_RESULTS = f"""
WITH {TYPED_ROWS}
SELECT row_no, amount,
       CASE WHEN number IS NULL THEN 'unreadable' WHEN number < 0 THEN 'negative'
            WHEN amount IS NULL THEN 'too_large' ELSE 'ok' END AS verdict
FROM typed_billing
"""

PARSED_DATES = f"""
WITH {TYPED_ROWS}
SELECT 'patients' AS table_name, row_no, dob AS parsed_date FROM typed_patients
UNION ALL SELECT 'appointments', row_no, appointment_date FROM typed_appointments
"""

FIRST_APPOINTMENT_ROWS = f"""
WITH {TYPED_ROWS}
SELECT appointment_id, row_no, r.patient_id AS patient_id, r.doctor_id AS doctor_id,
       r.appointment_date AS appointment_date, r.status AS status,
       count(*) OVER (PARTITION BY appointment_id) AS copies
FROM typed_appointments
WHERE appointment_id IS NOT NULL
QUALIFY row_no = min(row_no) OVER (PARTITION BY appointment_id)
"""

STANDARDISED_VALUES = f"""
WITH {TYPED_ROWS}
SELECT *, count(*) AS row_count
FROM (SELECT 'gender' AS column_name, r.gender AS raw_value, gender AS clean_value FROM typed_patients
      UNION ALL SELECT 'status', r.status, status FROM typed_appointments
      UNION ALL SELECT 'payment_status', r.payment_status, payment_status FROM typed_billing
      UNION ALL SELECT 'medicine', r.medicine, medicine FROM typed_prescriptions)
GROUP BY ALL
"""

OUT_OF_RANGE_ROWS = f"""
WITH {TYPED_ROWS}
SELECT 'patients' AS table_name, row_no, 'dob' AS column_name, r.dob AS raw_value
FROM typed_patients WHERE dob > DATE '2025-01-01'
UNION ALL
SELECT 'doctors', row_no, 'years_experience', r.years_experience FROM typed_doctors WHERE years_experience < 0
UNION ALL
SELECT 'billing', row_no, 'amount', r.amount FROM typed_billing WHERE number < 0
"""

MISSING_PARENTS = f"""
WITH {TYPED_ROWS},
named AS (
    SELECT 'appointments' AS child_table, 'patient_id' AS column_name, patient_id AS parent_id
    FROM typed_appointments
    UNION ALL SELECT 'appointments', 'doctor_id', doctor_id FROM typed_appointments
    UNION ALL SELECT 'prescriptions', 'appointment_id', appointment_id FROM typed_prescriptions
    UNION ALL SELECT 'billing', 'patient_id', patient_id FROM typed_billing
    UNION ALL SELECT 'billing', 'appointment_id', appointment_id FROM typed_billing),
stored(column_name, parent_id) AS (
    SELECT 'patient_id', patient_id FROM patients
    UNION SELECT 'doctor_id', doctor_id FROM doctors
    UNION SELECT 'appointment_id', appointment_id FROM appointments),
coming(column_name, parent_id) AS (
    SELECT 'patient_id', patient_id FROM typed_patients
    UNION SELECT 'doctor_id', doctor_id FROM typed_doctors
    UNION SELECT 'appointment_id', appointment_id FROM typed_appointments)
SELECT named.*, count(*) AS child_rows, count(coming.parent_id) > 0 AS awaiting_load
FROM named ANTI JOIN stored USING (column_name, parent_id) LEFT JOIN coming USING (column_name, parent_id)
WHERE named.parent_id IS NOT NULL
GROUP BY ALL
"""

_CONSTRAINTS = (
    ("patients", "name", "not_null", "name IS NULL"),
    ("patients", "name", "max_length", "length(name) > 100"),
    ("patients", "city", "max_length", "length(city) > 100"),
    ("patients", "contact_no", "max_length", "length(contact_no) > 15"),
    ("doctors", "name", "not_null", "name IS NULL"),
    ("doctors", "name", "max_length", "length(name) > 100"),
    ("doctors", "specialization", "not_null", "specialization IS NULL"),
    ("doctors", "specialization", "max_length", "length(specialization) > 100"),
    ("prescriptions", "medicine", "max_length", "length(medicine) > 100"),
    ("prescriptions", "dosage", "max_length", "length(dosage) > 50"),
    (
        "prescriptions",
        "duration_days",
        "value_range",
        "duration_days NOT BETWEEN 0 AND 2147483647",
    ),
    ("billing", "amount", "value_range", "number > 0 AND amount IS NULL"),
    (
        "billing",
        "payment_method",
        "allowed_values",
        "payment_method NOT IN ('Cash','Card','UPI','Insurance')",
    ),
)

CONSTRAINT_VIOLATIONS = f"WITH {TYPED_ROWS}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule_name,
               count(*) AS violations, min(row_no) AS first_row_no
        FROM typed_{table} WHERE {violation_condition}"""
    for table, column, rule, violation_condition in _CONSTRAINTS
)

COLUMN_PROFILE = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, '{column}' AS column_name, count(*) AS row_count,
               count(*) - count({column}) AS null_count, count(*) FILTER ({_strip(column)} = '') AS blank_count,
               count(DISTINCT {column}) AS distinct_count, max(length({column}))::INT AS max_length
        FROM raw_{table}"""
    for table, schema in SILVER.items()
    for column in schema.names
)
