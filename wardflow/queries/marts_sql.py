"""DuckDB SQL equivalents of the queries in :mod:`wardflow.queries.marts`."""

_COMPLETED = "count(*) FILTER (status = 'Completed')"
_COMPLETION_RATE = f"((20000 * {_COMPLETED} + count(*)) // (2 * nullif(count(*), 0)) * 0.01)::DECIMAL(5, 2)"

REVENUE_BY_DEPARTMENT = """
SELECT specialization AS department, sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM billing JOIN appointments USING (appointment_id) JOIN doctors USING (doctor_id)
WHERE payment_status = 'Paid' GROUP BY ALL
"""

REVENUE_BY_PAYMENT_METHOD = """
SELECT payment_method, sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM billing WHERE payment_status = 'Paid' GROUP BY ALL
"""

TOTAL_REVENUE = "SELECT sum(amount)::DECIMAL(20, 2) AS total_revenue FROM billing WHERE payment_status = 'Paid'"

REVENUE_MONTHLY = """
SELECT date_trunc('month', appointment_date)::DATE AS month_year, sum(amount)::DECIMAL(20, 2) AS total_revenue
FROM billing JOIN appointments USING (appointment_id) WHERE payment_status = 'Paid' GROUP BY ALL
"""


def _build_utilization_query(entity: str) -> str:
    return f"""
        SELECT {entity}_id, name AS {entity}_name, count(*) AS total_appointments,
               {_COMPLETED} AS completed_appointments, {_COMPLETION_RATE} AS completion_rate
        FROM appointments JOIN {entity}s USING ({entity}_id) GROUP BY ALL"""


APPOINTMENT_UTILIZATION_DOCTOR = _build_utilization_query("doctor")
APPOINTMENT_UTILIZATION_PATIENT = _build_utilization_query("patient")

DOCTOR_PERFORMANCE = """
FROM (SELECT doctor_id, specialization AS department, name AS doctor_name,
             (SELECT count(DISTINCT patient_id) FROM appointments WHERE doctor_id = doctors.doctor_id)
                 AS patient_count
      FROM doctors)
QUALIFY rank() OVER (PARTITION BY department ORDER BY patient_count DESC, doctor_id) <= 2
"""

PATIENT_INSIGHTS = """
SELECT CASE WHEN dob <= DATE '2025-01-01' - INTERVAL 66 YEAR THEN '65+'
            WHEN dob <= DATE '2025-01-01' - INTERVAL 51 YEAR THEN '51-65'
            WHEN dob <= DATE '2025-01-01' - INTERVAL 36 YEAR THEN '36-50'
            WHEN dob <= DATE '2025-01-01' - INTERVAL 18 YEAR THEN '18-35'
            ELSE '0-17' END AS age_group,
       gender, count(*) AS patient_count
FROM patients GROUP BY ALL
"""

MEDICINE_UTILIZATION = """
SELECT medicine AS medicine_name, count(*) AS prescription_count FROM prescriptions GROUP BY ALL
"""

OUTSTANDING_REVENUE = """
SELECT patient_id, name AS patient_name, sum(amount)::DECIMAL(20, 2) AS pending_amount
FROM billing JOIN patients USING (patient_id) WHERE payment_status = 'Pending' GROUP BY ALL
"""

APPOINTMENTS_SUMMARY = f"""
SELECT count(*) AS total_appointments, if(count(*) > 0, {_COMPLETED}, NULL) AS completed_appointments,
       {_COMPLETION_RATE} AS completion_rate
FROM appointments
"""

TOTAL_PATIENTS = "SELECT count(*) AS total_patients FROM patients"

DASHBOARD_SUMMARY = f"""
FROM ({TOTAL_PATIENTS})
POSITIONAL JOIN (SELECT count(*) AS total_doctors FROM doctors)
POSITIONAL JOIN (SELECT * REPLACE (coalesce(completed_appointments, 0) AS completed_appointments)
                 FROM ({APPOINTMENTS_SUMMARY}))
POSITIONAL JOIN (
    SELECT coalesce(sum(amount) FILTER (payment_status = 'Paid'), 0)::DECIMAL(20, 2) AS total_revenue,
           coalesce(sum(amount) FILTER (payment_status = 'Pending'), 0)::DECIMAL(20, 2) AS pending_revenue
    FROM billing)
"""
