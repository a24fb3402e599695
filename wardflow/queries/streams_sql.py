"""DuckDB batch queries that reproduce the final results of :mod:`wardflow.queries.streams`."""

from wardflow.queries.cleaning_sql import TYPED_ROWS
from wardflow.queries.loading_sql import SILVER_LOAD
from wardflow.queries.reports_sql import (
    BILLS_WITH_DEPARTMENT,
    PAID_TOTAL,
    PENDING_TOTAL,
)

ADDED_APPOINTMENTS = f"""
WITH {SILVER_LOAD}
SELECT appointment_id, row_no, patient_id, doctor_id, appointment_date, status
FROM outcome_appointments WHERE outcome = 'inserted'
"""

MONTHLY_DEPARTMENT_REVENUE = f"""
SELECT month_year, department, count(*) AS bill_count, {PAID_TOTAL} AS total_revenue,
       {PENDING_TOTAL} AS pending_revenue
FROM {BILLS_WITH_DEPARTMENT} GROUP BY ALL
"""

DAILY_APPOINTMENTS = f"""
WITH {TYPED_ROWS}
SELECT appointment_date, count(*) AS appointments,
       count(*) FILTER (reported::DATE - appointment_date > 7) AS late_appointments
FROM (SELECT appointment_id, appointment_date, min(received_at) AS reported FROM typed_appointments
      WHERE appointment_id IS NOT NULL AND appointment_date IS NOT NULL GROUP BY ALL)
GROUP BY ALL
"""

REGISTRATION_QUALITY = f"""
WITH {SILVER_LOAD}
SELECT received_at::DATE AS received_date, count(*) AS checked, count(*) - count(error_reason) AS loaded,
       count(*) FILTER (error_reason LIKE 'Invalid patient_id%') AS invalid_id,
       count(*) FILTER (error_reason = 'Invalid DOB') AS invalid_dob,
       count(*) FILTER (error_reason LIKE 'Constraint%') AS constraint_failures
FROM outcome_patients GROUP BY ALL
"""

BILL_MATCHES = f"""
WITH {TYPED_ROWS}
SELECT bill.row_no AS bill_row_no, visit.row_no AS appointment_row_no, appointment_id,
       bill.received_at < visit.received_at AS bill_came_first
FROM typed_billing bill JOIN typed_appointments visit USING (appointment_id)
WHERE bill.received_at BETWEEN visit.received_at - INTERVAL 720 HOUR AND visit.received_at + INTERVAL 720 HOUR
"""
