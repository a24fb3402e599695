"""DuckDB reference queries for :mod:`wardflow.queries.loading`."""

from wardflow.queries.cleaning_sql import TYPED_ROWS

_COLUMNS = {
    "patients": ("patient_id", "name", "gender", "dob", "city", "contact_no"),
    "doctors": ("doctor_id", "name", "specialization"),
    "appointments": (
        "appointment_id",
        "patient_id",
        "doctor_id",
        "appointment_date",
        "status",
    ),
    "prescriptions": (
        "prescription_id",
        "appointment_id",
        "medicine",
        "dosage",
        "duration_days",
    ),
    "billing": (
        "bill_id",
        "patient_id",
        "appointment_id",
        "amount",
        "payment_status",
        "payment_method",
    ),
}


def _invalid_value_cases(*columns: str) -> str:
    return " ".join(
        f"WHEN {name} IS NULL THEN 'Invalid {name}: ' || coalesce(r.{name}, 'None')"
        for name in columns
    )


def _missing_parent_case(parent_entity: str) -> str:
    key = f"{parent_entity.lower()}_id"
    table = f"{parent_entity.lower()}s"
    return f"""WHEN {key} NOT IN (SELECT {key} FROM loaded_{table})
               THEN '{parent_entity} ' || {key} || ' not found in silver.{table}'"""


_REJECT_REASONS = {
    "patients": f"""
        {_invalid_value_cases("patient_id")}
        WHEN dob IS NULL OR dob > DATE '2025-01-01' THEN 'Invalid DOB'
        WHEN name IS NULL OR length(name) > 100 THEN 'Constraint: name'
        WHEN length(city) > 100 THEN 'Constraint: city'
        WHEN length(contact_no) > 15 THEN 'Constraint: contact_no'""",
    "doctors": f"""
        {_invalid_value_cases("doctor_id", "years_experience")}
        WHEN years_experience < 0 THEN 'Negative experience not allowed'
        WHEN name IS NULL OR length(name) > 100 THEN 'Constraint: name'
        WHEN specialization IS NULL OR length(specialization) > 100 THEN 'Constraint: specialization'""",
    "appointments": f"""
        {_invalid_value_cases("appointment_id", "patient_id", "doctor_id")}
        WHEN appointment_date IS NULL THEN 'Invalid appointment_date'
        {_missing_parent_case("Patient")} {_missing_parent_case("Doctor")}
        WHEN status IS NULL THEN 'Invalid status'""",
    "prescriptions": f"""
        {_invalid_value_cases("prescription_id")}
        WHEN appointment_id IS NULL OR appointment_id NOT IN (SELECT appointment_id FROM loaded_appointments)
            THEN 'Invalid or missing appointment_id: ' || coalesce(r.appointment_id, 'None')
        WHEN medicine IS NULL THEN 'Medicine cannot be NULL or empty'
        WHEN length(medicine) > 100 THEN 'Constraint: medicine'
        WHEN length(dosage) > 50 THEN 'Constraint: dosage'
        WHEN duration_days NOT BETWEEN 0 AND 2147483647 THEN 'Constraint: duration_days'""",
    "billing": f"""
        {_invalid_value_cases("bill_id", "patient_id", "appointment_id")}
        WHEN number IS NULL THEN 'Invalid amount: ' || coalesce(r.amount, 'None')
        WHEN number < 0 THEN 'Negative billing amount'
        {_missing_parent_case("Patient")} {_missing_parent_case("Appointment")}
        WHEN payment_status IS NULL THEN 'Invalid payment_status'
        WHEN amount IS NULL THEN 'Constraint: amount'
        WHEN payment_method NOT IN ('Cash', 'Card', 'UPI', 'Insurance') THEN 'Constraint: payment_method'""",
}

# CTEs for each table: ``outcome_<table>`` holds per-row load outcomes and ``loaded_<table>`` the post-load contents.
SILVER_LOAD = TYPED_ROWS + "".join(f""",
judged_{table} AS (SELECT *, CASE {_REJECT_REASONS[table]} END AS error_reason FROM typed_{table}),
outcome_{table} AS MATERIALIZED (
    SELECT *, CASE WHEN error_reason IS NOT NULL THEN 'rejected'
                   WHEN {key} IN (SELECT {key} FROM {table}) THEN 'skipped'
                   WHEN row_no > min(row_no) OVER (PARTITION BY {key}, error_reason) THEN 'skipped'
                   ELSE 'inserted' END AS outcome
    FROM judged_{table}),
loaded_{table} AS (
    SELECT {key}, {", ".join(value_columns)} FROM {table}
    UNION ALL SELECT {key}, {", ".join(value_columns)} FROM outcome_{table} WHERE outcome = 'inserted')
""" for table, (key, *value_columns) in _COLUMNS.items())

_ALL_OUTCOMES = " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, row_no, received_at, outcome, error_reason, {columns[0]} AS id
        FROM outcome_{table}"""
    for table, columns in _COLUMNS.items()
)


def _build_outcomes_query(table: str) -> str:
    select_list = ", ".join(
        f"if(error_reason IS NULL, {name}, NULL){'::INT' if name == 'duration_days' else ''} AS {name}"
        for name in _COLUMNS[table]
    )
    return f"WITH {SILVER_LOAD} SELECT row_no, outcome, error_reason, {select_list} FROM outcome_{table}"


PATIENT_OUTCOMES = _build_outcomes_query("patients")
DOCTOR_OUTCOMES = _build_outcomes_query("doctors")
APPOINTMENT_OUTCOMES = _build_outcomes_query("appointments")
PRESCRIPTION_OUTCOMES = _build_outcomes_query("prescriptions")
BILL_OUTCOMES = _build_outcomes_query("billing")

QUALITY_COUNTS = f"WITH {SILVER_LOAD}" + " UNION ALL ".join(
    f"""SELECT '{table}' AS table_name, count(*) AS checked, count(*) - count(error_reason) AS loaded,
               count(error_reason) AS rejected, count(*) FILTER (outcome = 'inserted') AS inserted,
               (SELECT count(*) FROM loaded_{table}) AS stored_rows
        FROM outcome_{table}"""
    for table in _COLUMNS
)

PATIENTS_WITH_ORIGIN = f"""
WITH {SILVER_LOAD}
SELECT *, if(patient_id IN (SELECT patient_id FROM patients), 'stored', 'inserted') AS origin
FROM loaded_patients
"""

PATIENT_VERSIONS = f"""
WITH {SILVER_LOAD},
records AS (
    SELECT *, row(name, gender, dob, city, contact_no) AS details FROM (
        FROM patients UNION ALL BY NAME
        SELECT {", ".join(_COLUMNS["patients"])}, received_at, row_no FROM outcome_patients WHERE error_reason IS NULL)
    QUALIFY details IS DISTINCT FROM
            lag(details) OVER (PARTITION BY patient_id ORDER BY received_at NULLS FIRST, row_no))
SELECT patient_id, (row_number() OVER arrival)::INT AS version_no, name, gender, dob, city, contact_no,
       received_at AS valid_from, lead(received_at) OVER arrival AS valid_to, valid_to IS NULL AS is_current
FROM records WINDOW arrival AS (PARTITION BY patient_id ORDER BY received_at NULLS FIRST, row_no)
"""

UPSERTED_BILLS = f"""
WITH {SILVER_LOAD},
latest AS (
    SELECT {", ".join(_COLUMNS["billing"])} FROM outcome_billing WHERE error_reason IS NULL
    QUALIFY row_no = max(row_no) OVER (PARTITION BY bill_id))
SELECT *, 'inserted' AS change_type FROM latest ANTI JOIN billing USING (bill_id)
UNION ALL SELECT *, 'updated' FROM (FROM latest EXCEPT FROM billing) SEMI JOIN billing USING (bill_id)
UNION ALL SELECT *, 'unchanged' FROM (FROM latest INTERSECT FROM billing)
UNION ALL SELECT *, 'unchanged' FROM billing ANTI JOIN latest USING (bill_id)
"""

REJECTS_BY_RULE = f"""
WITH {SILVER_LOAD},
named AS (
    SELECT table_name, date_trunc('month', received_at)::DATE AS received_month,
           CASE WHEN error_reason LIKE 'Invalid%' THEN split_part(error_reason, ':', 1)
                WHEN error_reason LIKE '% not found %' THEN split_part(error_reason, ' ', 1) || ' not found'
                ELSE error_reason END AS rule_name,
           count(*) OVER (PARTITION BY table_name, received_month) AS checked
    FROM ({_ALL_OUTCOMES}))
SELECT table_name, received_month, rule_name, count(*) AS rejected, checked,
       ((20000 * rejected + checked) // (2 * checked) * 0.01)::DECIMAL(5, 2) AS reject_rate
FROM named WHERE rule_name IS NOT NULL
GROUP BY table_name, received_month, rule_name, checked
"""

ROOT_CAUSES = f"""
WITH RECURSIVE {SILVER_LOAD},
wants(table_name, row_no, parent, id) AS (
    SELECT table_name, row_no, split_part(error_reason, '.', 2), split_part(error_reason, ' ', 2)::BIGINT
    FROM ({_ALL_OUTCOMES}) WHERE regexp_matches(error_reason, '^(Patient|Doctor|Appointment) ')
    UNION ALL
    SELECT 'prescriptions', row_no, 'appointments', appointment_id FROM outcome_prescriptions
    WHERE error_reason LIKE 'Invalid or missing%' AND appointment_id IS NOT NULL),
steps AS (
    SELECT wants.*, cause.row_no AS cause_row_no, cause.error_reason AS cause_reason
    FROM wants LEFT JOIN (
        FROM ({_ALL_OUTCOMES}) QUALIFY row_no = min(row_no) OVER (PARTITION BY table_name, id)
    ) cause ON cause.table_name = wants.parent AND cause.id = wants.id),
trails AS (
    SELECT *, 1 AS hops FROM steps
    UNION ALL
    SELECT t.table_name, t.row_no, s.parent, s.id, s.cause_row_no, s.cause_reason, hops + 1
    FROM trails t JOIN steps s ON s.table_name = t.parent AND s.row_no = t.cause_row_no)
SELECT table_name, row_no, parent AS root_table, id AS root_id, cause_row_no AS root_row_no,
       cause_reason AS root_reason, hops
FROM trails QUALIFY hops = max(hops) OVER (PARTITION BY table_name, row_no)
"""


def _build_changes_query(table: str) -> str:
    key, *value_columns = _COLUMNS[table]
    diff_exprs = ", ".join(
        f"if(sent.{name} IS DISTINCT FROM kept.{name}, '{name}', NULL)"
        for name in value_columns
    )
    return f"""
        SELECT '{table}' AS table_name, row_no, {key} AS record_id, concat_ws(',', {diff_exprs}) AS changed_columns
        FROM outcome_{table} sent JOIN loaded_{table} kept USING ({key})
        WHERE outcome = 'skipped' AND changed_columns != ''"""


IGNORED_UPDATES = f"WITH {SILVER_LOAD}" + " UNION ALL ".join(
    map(_build_changes_query, _COLUMNS)
)


def after_load(query: str) -> str:
    """Build a subquery that runs ``query`` against the post-load tables defined by :data:`SILVER_LOAD`."""
    table_ctes = ", ".join(f"{table} AS (FROM loaded_{table})" for table in _COLUMNS)
    return f"(WITH {table_ctes} FROM ({query}))"
