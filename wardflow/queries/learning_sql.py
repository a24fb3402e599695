"""DuckDB queries for the holdout sets and baselines used to evaluate :mod:`wardflow.queries.learning`."""

_DATED_BILLS = "FROM billing JOIN appointments USING (appointment_id)"

HOLDOUT_CANCELLATIONS = """
SELECT appointment_id, CASE status WHEN 'Cancelled' THEN true WHEN 'Completed' THEN false END AS cancelled
FROM appointments WHERE appointment_date >= '2023-07-01'
"""

HOLDOUT_PENDING_BILLS = f"""
SELECT bill_id, CASE payment_status WHEN 'Pending' THEN true WHEN 'Paid' THEN false END AS pending
{_DATED_BILLS} WHERE appointment_date >= '2023-07-01'
"""

HOLDOUT_AMOUNTS = (
    f"SELECT bill_id, amount {_DATED_BILLS} WHERE appointment_date >= '2023-07-01'"
)

TRAINING_MEDIAN_AMOUNT = (
    f"SELECT median(amount) {_DATED_BILLS} WHERE appointment_date < '2023-07-01'"
)

_DEMAND = """
SELECT specialization AS department, ahead::DATE AS forecast_date,
       count(*) FILTER (appointment_date = ahead) AS actual,
       count(*) FILTER (appointment_date BETWEEN '2023-11-03' AND '2023-11-30') / 28 AS flat
FROM (SELECT *, unnest(range(DATE '2023-12-01', DATE '2023-12-29', INTERVAL 1 DAY)) AS ahead
      FROM appointments JOIN doctors USING (doctor_id))
GROUP BY 1, 2 HAVING min(appointment_date) < '2023-12-01'
"""

ACTUAL_DEMAND = f"SELECT * EXCLUDE (flat) FROM ({_DEMAND})"

BASELINE_FORECAST_MAE = f"SELECT avg(abs(actual - flat)) FROM ({_DEMAND})"
