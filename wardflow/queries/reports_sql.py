"""DuckDB SQL that computes exact results for the queries in :mod:`wardflow.queries.reports`."""

PAID_TOTAL = "coalesce(sum(amount) FILTER (payment_status = 'Paid'), 0)::DECIMAL(20, 2)"
PENDING_TOTAL = (
    "coalesce(sum(amount) FILTER (payment_status = 'Pending'), 0)::DECIMAL(20, 2)"
)

BILLS_WITH_DEPARTMENT = """(
    SELECT billing.*, appointment_date, date_trunc('month', appointment_date)::DATE AS month_year,
           specialization AS department
    FROM billing JOIN appointments USING (appointment_id) JOIN doctors USING (doctor_id))
"""

VISIT_FACTS = f"""
SELECT appointment_id, appointment_date, status, patient_id, doctor_id, specialization AS department, gender, city,
       (SELECT count(*) FROM prescriptions WHERE appointment_id = visit.appointment_id) AS prescription_count,
       (SELECT count(*) FROM billing WHERE appointment_id = visit.appointment_id) AS bill_count,
       (SELECT {PAID_TOTAL} FROM billing WHERE appointment_id = visit.appointment_id) AS paid_amount,
       (SELECT {PENDING_TOTAL} FROM billing WHERE appointment_id = visit.appointment_id) AS pending_amount
FROM appointments visit LEFT JOIN doctors USING (doctor_id) LEFT JOIN patients USING (patient_id)
"""

PATIENT_SUMMARY = f"""
SELECT patient_id, count(appointment_id) AS total_appointments, count(DISTINCT doctor_id) AS doctor_count,
       min(appointment_date) FILTER (status = 'Completed') AS first_visit,
       max(appointment_date) FILTER (status = 'Completed') AS last_visit,
       (SELECT count(DISTINCT medicine) FROM prescriptions JOIN appointments USING (appointment_id)
        WHERE patient_id = patients.patient_id) AS medicine_count,
       (SELECT {PAID_TOTAL} FROM billing WHERE patient_id = patients.patient_id) AS paid_amount,
       (SELECT {PENDING_TOTAL} FROM billing WHERE patient_id = patients.patient_id) AS pending_amount
FROM patients LEFT JOIN appointments USING (patient_id)
GROUP BY patients.patient_id
"""

BILLING_FINDINGS = """
SELECT 'patient_mismatch' AS finding, appointment_id, bill_id, amount
FROM billing JOIN appointments USING (appointment_id) WHERE billing.patient_id != appointments.patient_id
UNION ALL
SELECT 'paid_cancelled', appointment_id, bill_id, amount
FROM billing JOIN appointments USING (appointment_id) WHERE payment_status = 'Paid' AND status = 'Cancelled'
UNION ALL
SELECT 'duplicate_charge', appointment_id, bill_id, amount
FROM billing QUALIFY bill_id > min(bill_id) OVER (PARTITION BY appointment_id, patient_id, amount)
UNION ALL
SELECT 'unknown_appointment', appointment_id, bill_id, amount
FROM billing ANTI JOIN appointments USING (appointment_id)
UNION ALL
SELECT 'unbilled_visit', appointment_id, NULL, NULL
FROM appointments ANTI JOIN billing USING (appointment_id) WHERE status = 'Completed'
"""

RECEIVABLES_BY_AGE = f"""
SELECT department,
       CASE WHEN waited > 90 THEN '91+' WHEN waited > 60 THEN '61-90' WHEN waited > 30 THEN '31-60'
            WHEN waited >= 0 THEN '0-30' ELSE 'not_due' END AS age_band,
       count(*) AS bill_count, count(DISTINCT patient_id) AS patient_count, {PENDING_TOTAL} AS pending_amount
FROM (SELECT *, DATE '2023-12-31' - appointment_date AS waited FROM {BILLS_WITH_DEPARTMENT})
WHERE payment_status = 'Pending' GROUP BY ALL
"""

REVENUE_CUBE = f"""
SELECT (7 - grouping(month_year, department, payment_method))::INT AS detail_level,
       month_year, department, payment_method,
       count(*) AS bill_count, {PAID_TOTAL} AS paid_amount, {PENDING_TOTAL} AS pending_amount
FROM {BILLS_WITH_DEPARTMENT}
GROUP BY CUBE (month_year, department, payment_method) HAVING count(*) > 0
"""

HIGH_OUTLIER_BILLS = f"""
SELECT bill_id, department, amount, fence / 100 AS upper_threshold
FROM (SELECT *, (amount::DECIMAL(18, 2) * 100)::BIGINT AS cents,
             quantile_cont(cents, [0.25, 0.75]) OVER (PARTITION BY department) AS q,
             q[2] + 1.5::DOUBLE * (q[2] - q[1]) AS fence
      FROM {BILLS_WITH_DEPARTMENT})
WHERE cents > fence
"""

MEDICINE_PAIRS = """
WITH given AS (
    SELECT *, count(*) OVER (PARTITION BY medicine) AS visits
    FROM (SELECT DISTINCT appointment_id, medicine FROM prescriptions))
SELECT a.medicine AS medicine_a, b.medicine AS medicine_b, count(*) AS visit_count,
       count(*) * (SELECT count(DISTINCT appointment_id) FROM given) / (a.visits * b.visits) AS lift
FROM given a JOIN given b ON a.appointment_id = b.appointment_id AND a.medicine < b.medicine
GROUP BY a.medicine, b.medicine, a.visits, b.visits HAVING count(*) >= 2
"""

RETURN_RATES = """
WITH visits AS (FROM appointments WHERE status = 'Completed')
SELECT specialization AS department, date_trunc('month', appointment_date)::DATE AS month_year,
       count(*) AS visit_count,
       count(*) FILTER (EXISTS (
           FROM visits later WHERE later.patient_id = visits.patient_id
               AND later.appointment_date - visits.appointment_date BETWEEN 1 AND 30)) AS returned_count,
       ((20000 * returned_count + visit_count) // (2 * visit_count) * 0.01)::DECIMAL(5, 2) AS return_rate
FROM visits JOIN doctors USING (doctor_id)
GROUP BY 1, 2
"""

SORTED_AMOUNTS = f"""
SELECT department, list(amount ORDER BY amount) AS amounts FROM {BILLS_WITH_DEPARTMENT}
GROUP BY ROLLUP (department) HAVING count(*) > 0
"""

DISTINCT_PATIENTS = """
SELECT specialization AS department, date_trunc('month', appointment_date)::DATE AS month_year,
       count(*) AS appointment_count, count(DISTINCT patient_id) AS patient_count
FROM appointments JOIN doctors USING (doctor_id) GROUP BY specialization, ROLLUP (month_year)
"""


def _with_imported(table_name: str) -> str:
    return f"(FROM {table_name} UNION ALL BY NAME FROM imported_rows WHERE table_name = '{table_name}')"


IMPORTED_BILL_KEY_VIOLATIONS = f"""
WITH bills AS {_with_imported("billing")}
SELECT 'bill_id' AS column_name, count(bill_id) AS violations
FROM (FROM bills QUALIFY count(*) OVER (PARTITION BY bill_id) > 1)
UNION ALL SELECT 'patient_id', count(patient_id) FROM bills ANTI JOIN {_with_imported("patients")} USING (patient_id)
UNION ALL SELECT 'appointment_id', count(appointment_id)
FROM bills ANTI JOIN {_with_imported("appointments")} USING (appointment_id)
"""
