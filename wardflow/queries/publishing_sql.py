"""DuckDB SQL equivalents of the queries in :mod:`wardflow.queries.publishing`."""

from wardflow.queries import marts_sql as marts
from wardflow.queries.loading_sql import SILVER_LOAD, after_load

# Mart name -> (query, control total column, primary sort column of the extract).
_MARTS = {
    "revenue_by_department": (marts.REVENUE_BY_DEPARTMENT, "total_revenue", None),
    "revenue_by_payment_method": (
        marts.REVENUE_BY_PAYMENT_METHOD,
        "total_revenue",
        "total_revenue",
    ),
    "total_revenue": (marts.TOTAL_REVENUE, "total_revenue", None),
    "revenue_monthly": (marts.REVENUE_MONTHLY, "total_revenue", None),
    "appointment_utilization_doctor": (
        marts.APPOINTMENT_UTILIZATION_DOCTOR,
        "completed_appointments",
        "completion_rate",
    ),
    "appointment_utilization_patient": (
        marts.APPOINTMENT_UTILIZATION_PATIENT,
        "completed_appointments",
        "completion_rate",
    ),
    "doctor_performance": (marts.DOCTOR_PERFORMANCE, "patient_count", None),
    "patient_insights": (marts.PATIENT_INSIGHTS, "patient_count", None),
    "medicine_utilization": (
        marts.MEDICINE_UTILIZATION,
        "prescription_count",
        "prescription_count",
    ),
    "outstanding_revenue": (
        marts.OUTSTANDING_REVENUE,
        "pending_amount",
        "pending_amount",
    ),
    "appointments_summary": (
        marts.APPOINTMENTS_SUMMARY,
        "completed_appointments",
        None,
    ),
    "total_patients": (marts.TOTAL_PATIENTS, "total_patients", None),
    "dashboard_summary": (marts.DASHBOARD_SUMMARY, "pending_revenue", None),
}

_CELLS = "list_value(UNPACK(COLUMNS(*)::VARCHAR))"

CONTROL_TOTALS = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, count(*) AS row_count,
               coalesce(sum({control_col}), 0)::DECIMAL(20, 2) AS control_total FROM ({query})"""
    for name, (query, control_col, _) in _MARTS.items()
)

FINGERPRINTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, count(*) AS row_count,
               coalesce(sum(('0x' || md5(array_to_string(
                   list_transform(cells, lambda cell: coalesce(cell, '__NA__')), chr(31)))[:15])::BIGINT), 0
               )::DECIMAL(38, 0) AS fingerprint
        FROM (SELECT {_CELLS} AS cells FROM ({query}))"""
    for name, (query, _, _) in _MARTS.items()
)

NUMBERED_LINES = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, row_number() OVER (ORDER BY {sort_col or "NULL"} DESC, line) AS line_no,
               {_CELLS} AS cells
        FROM ({query}) line"""
    for name, (query, _, sort_col) in _MARTS.items()
)

ROW_LIMITED_MARTS = " UNION ALL ".join(
    f"""SELECT '{name}' AS mart, row_number() OVER (ORDER BY {_MARTS[name][2]} DESC, {entity}_id)::INT AS line_no,
               {entity}_id AS entity_id, {entity}_name AS entity_name, {_MARTS[name][2]}::DECIMAL(20, 2) AS measure
        FROM ({_MARTS[name][0]}) QUALIFY line_no <= {row_limit}"""
    for name, entity, row_limit in (
        ("appointment_utilization_doctor", "doctor", 300),
        ("appointment_utilization_patient", "patient", 300),
        ("outstanding_revenue", "patient", 200),
    )
)

_REVENUE_GROUPS = f"""
SELECT 'revenue_by_department' AS mart, department AS group_key, total_revenue AS amount
FROM ({marts.REVENUE_BY_DEPARTMENT})
UNION ALL SELECT 'revenue_monthly', month_year::VARCHAR, total_revenue FROM ({marts.REVENUE_MONTHLY})
UNION ALL SELECT 'outstanding_revenue', patient_id::VARCHAR, pending_amount FROM ({marts.OUTSTANDING_REVENUE})
"""

REVENUE_BEFORE_AND_AFTER = f"""
WITH {SILVER_LOAD}
SELECT mart, group_key, earlier.amount AS amount_before, later.amount AS amount_after
FROM ({_REVENUE_GROUPS}) earlier FULL JOIN {after_load(_REVENUE_GROUPS)} later USING (mart, group_key)
"""

_COUNTS = """
SELECT 'total_patients' AS check_name, count(*) AS figure FROM patients
UNION ALL SELECT 'total_appointments', count(*) FROM appointments
UNION ALL SELECT 'completed_appointments', count(*) FROM appointments WHERE status = 'Completed'
"""
_SILVER_BILLING_TOTALS = """
SELECT 'all_billing' AS check_name, coalesce(sum(amount), 0) AS figure FROM billing
UNION ALL SELECT 'paid_billing', coalesce(sum(amount), 0) FROM billing WHERE payment_status = 'Paid'
"""
_GOLD_BILLING_TOTALS = f"""
SELECT 'all_billing' AS check_name,
       coalesce(({marts.TOTAL_REVENUE}), 0) + coalesce(sum(pending_amount), 0) AS figure
FROM ({marts.OUTSTANDING_REVENUE})
UNION ALL SELECT 'paid_billing', coalesce(({marts.TOTAL_REVENUE}), 0)
"""
_DEPARTMENTS = (
    f"SELECT department, total_revenue AS figure FROM ({marts.REVENUE_BY_DEPARTMENT})"
)


def _build_reconciliation_query(
    silver_sql: str, gold_sql: str, join_key: str, sql_type: str = "DECIMAL(20, 2)"
) -> str:
    return f"""
        SELECT {join_key}, s.figure::{sql_type} AS silver_value, g.figure::{sql_type} AS gold_value,
               (coalesce(s.figure, 0) - coalesce(g.figure, 0))::{sql_type} AS difference,
               (s.figure = g.figure) IS TRUE AS ok
        FROM ({silver_sql}) s FULL JOIN ({gold_sql}) g USING ({join_key})"""


COUNT_CHECKS = _build_reconciliation_query(_COUNTS, _COUNTS, "check_name", "BIGINT")
REVENUE_CHECKS = _build_reconciliation_query(
    _SILVER_BILLING_TOTALS, _GOLD_BILLING_TOTALS, "check_name"
)
DEPARTMENT_CHECKS = _build_reconciliation_query(
    _DEPARTMENTS, _DEPARTMENTS, "department"
)

STALE_GOLD_CHECKS = f"""
WITH {SILVER_LOAD}
SELECT coalesce(check_name, 'department_revenue') AS check_name, department, silver_value, gold_value,
       difference, ok
FROM ({_build_reconciliation_query(after_load(_COUNTS), _COUNTS, "check_name")}
      UNION ALL BY NAME {_build_reconciliation_query(after_load(_SILVER_BILLING_TOTALS), _GOLD_BILLING_TOTALS, "check_name")}
      UNION ALL BY NAME {_build_reconciliation_query(after_load(_DEPARTMENTS), _DEPARTMENTS, "department")})
"""
