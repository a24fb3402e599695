"""DuckDB SQL equivalents of the queries in :mod:`wardflow.queries.profiles`.

Values are scaled by 100 so that quartiles and IQR fences are multiples of 1/8, which doubles represent exactly.
"""

_AMOUNTS = "SELECT (amount::DECIMAL(18, 2) * 100)::BIGINT AS v FROM billing"


def _with_quartiles(values_query: str) -> str:
    return f"""(
        SELECT v, quantile_cont(v, 0.25) OVER () AS low, quantile_cont(v, 0.5) OVER () AS middle,
               quantile_cont(v, 0.75) OVER () AS high, 1.5::DOUBLE * (high - low) AS reach
        FROM ({values_query}))"""


def _build_box_plot_query(values_query: str) -> str:
    return f"""
        SELECT min(low) / 100 AS q1, min(middle) / 100 AS median, min(high) / 100 AS q3,
               min(least(v, low)) FILTER (v >= low - reach) / 100 AS whisker_lo,
               max(greatest(v, high)) FILTER (v <= high + reach) / 100 AS whisker_hi,
               count(*) FILTER (v NOT BETWEEN low - reach AND high + reach) AS outlier_count
        FROM {_with_quartiles(values_query)}"""


def _build_histogram_query(values_query: str, num_bins: int) -> str:
    return f"""
        WITH points AS ({values_query}),
        edges AS (
            SELECT unnest(range({num_bins})) AS bin, min(v) - if(min(v) = max(v), 50, 0) AS least_value,
                   if(min(v) = max(v), 100, max(v) - min(v)) AS span
            FROM points HAVING count(*) > 0),
        bins AS (SELECT bin, least_value * {num_bins} + bin * span AS low, low + span AS high FROM edges)
        SELECT bin::INT AS bin, low / {100 * num_bins} AS lo, high / {100 * num_bins} AS hi, count(v) AS n
        FROM bins LEFT JOIN points ON v * {num_bins} >= low AND v * {num_bins} < high + if(bin = {num_bins - 1}, 1, 0)
        GROUP BY ALL"""


WORKLOAD_BOX_PLOT = _build_box_plot_query(
    "SELECT count(*) * 100 AS v FROM appointments GROUP BY doctor_id"
)
AMOUNT_BOX_PLOT = _build_box_plot_query(_AMOUNTS)
AMOUNT_HISTOGRAM = _build_histogram_query(_AMOUNTS, 40)

HIGH_AMOUNT_SUMMARY = f"""
SELECT min(low) / 100 AS q1, min(high) / 100 AS q3, min(high - low) / 100 AS iqr,
       min(high + reach) / 100 AS upper_threshold, count(*) AS total_obs,
       count(*) FILTER (v > high + reach) AS outlier_count
FROM {_with_quartiles(_AMOUNTS)}
"""

MEDICINE_HISTOGRAMS = " UNION ALL ".join(
    f"""SELECT '{group_key}' AS grouped_by, *
        FROM ({_build_histogram_query(f"SELECT count(*) * 100 AS v FROM prescriptions GROUP BY {group_key}", 10)})"""
    for group_key in ("prescription_id", "appointment_id")
)

RECENT_DAILY_APPOINTMENTS = """
SELECT appointment_date, count(*) AS appointments FROM appointments
WHERE appointment_date >= (SELECT date_trunc('month', max(appointment_date) - 1) - INTERVAL 5 MONTH
                           FROM appointments)
GROUP BY ALL
"""

STATUS_COUNTS = "SELECT status, count(*) AS n FROM appointments WHERE status IS NOT NULL GROUP BY ALL"

GENDER_COUNTS = "SELECT gender, count(*) AS n FROM patients GROUP BY ALL"

WEEKDAY_COUNTS = """
SELECT isodow(sample_day)::INT AS weekday_no, dayname(sample_day) AS weekday,
       nullif(count(appointment_id), 0) AS n
FROM range(DATE '2024-01-01', DATE '2024-01-08', INTERVAL 1 DAY) week(sample_day)
LEFT JOIN appointments ON isodow(appointment_date) = isodow(sample_day)
GROUP BY ALL
"""

BILLED_BY_METHOD = """
SELECT payment_method, sum(amount)::DECIMAL(20, 2) AS total_amount
FROM billing WHERE payment_method IS NOT NULL GROUP BY ALL
"""

_ONE_ROW_CHARTS = " UNION ALL ".join(
    f"""SELECT '{chart}' AS chart, label, figure
        FROM (SELECT COLUMNS(*)::DOUBLE FROM ({query})) UNPIVOT INCLUDE NULLS (figure FOR label IN (COLUMNS(*)))"""
    for chart, query in (
        ("appointments_per_doctor_box", WORKLOAD_BOX_PLOT),
        ("amount_outlier_summary", HIGH_AMOUNT_SUMMARY),
        ("amount_box", AMOUNT_BOX_PLOT),
    )
)

REPORT_METRICS = f"""
{_ONE_ROW_CHARTS}
UNION ALL SELECT 'amount_histogram', bin::VARCHAR, n FROM ({AMOUNT_HISTOGRAM})
UNION ALL SELECT 'medicines_per_prescription', bin::VARCHAR, n FROM ({MEDICINE_HISTOGRAMS})
          WHERE grouped_by = 'prescription_id'
UNION ALL SELECT 'status_distribution', * FROM ({STATUS_COUNTS})
UNION ALL SELECT 'gender_distribution', * FROM ({GENDER_COUNTS})
UNION ALL SELECT 'appointments_by_weekday', weekday, n FROM ({WEEKDAY_COUNTS})
UNION ALL SELECT 'daily_appointments_recent', appointment_date::VARCHAR, appointments
          FROM ({RECENT_DAILY_APPOINTMENTS})
UNION ALL SELECT 'billing_by_payment_method', * FROM ({BILLED_BY_METHOD})
"""
