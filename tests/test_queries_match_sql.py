"""Test that every built-in query with a SQL equivalent matches DuckDB on column names, types and rows."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from tests.support import LARGE_TABLE_CONF, assert_matches_sql
from wardflow.queries import (
    cleaning,
    cleaning_sql,
    etl,
    etl_sql,
    loading,
    loading_sql,
    marts,
    marts_sql,
    profiles,
    profiles_sql,
    publishing,
    publishing_sql,
    reports,
    reports_sql,
    streams,
    streams_sql,
)

REFERENCE_SQL = {
    cleaning.coerce_int_strict: cleaning_sql.STRICT_IDS,
    cleaning.coerce_int_lenient: cleaning_sql.LENIENT_INTEGERS,
    cleaning.coerce_money: cleaning_sql.AMOUNT_VALIDATION_RESULTS,
    cleaning.coerce_date: cleaning_sql.PARSED_DATES,
    cleaning.dedupe_first: cleaning_sql.FIRST_APPOINTMENT_ROWS,
    cleaning.standardize_text_values: cleaning_sql.STANDARDISED_VALUES,
    cleaning.range_check: cleaning_sql.OUT_OF_RANGE_ROWS,
    cleaning.foreign_key_check: cleaning_sql.MISSING_PARENTS,
    cleaning.constraint_check: cleaning_sql.CONSTRAINT_VIOLATIONS,
    cleaning.raw_column_profile: cleaning_sql.COLUMN_PROFILE,
    loading.silver_patients: loading_sql.PATIENT_OUTCOMES,
    loading.silver_doctors: loading_sql.DOCTOR_OUTCOMES,
    loading.silver_appointments: loading_sql.APPOINTMENT_OUTCOMES,
    loading.silver_prescriptions: loading_sql.PRESCRIPTION_OUTCOMES,
    loading.silver_billing: loading_sql.BILL_OUTCOMES,
    loading.silver_build: loading_sql.QUALITY_COUNTS,
    loading.insert_if_absent: loading_sql.PATIENTS_WITH_ORIGIN,
    loading.billing_upsert_latest: loading_sql.UPSERTED_BILLS,
    loading.patient_history: loading_sql.PATIENT_VERSIONS,
    loading.reject_reason_summary: loading_sql.REJECTS_BY_RULE,
    loading.reject_root_causes: loading_sql.ROOT_CAUSES,
    loading.ignored_update_report: loading_sql.IGNORED_UPDATES,
    marts.revenue_by_department: marts_sql.REVENUE_BY_DEPARTMENT,
    marts.revenue_by_payment_method: marts_sql.REVENUE_BY_PAYMENT_METHOD,
    marts.total_revenue: marts_sql.TOTAL_REVENUE,
    marts.revenue_monthly: marts_sql.REVENUE_MONTHLY,
    marts.appointment_utilization_doctor: marts_sql.APPOINTMENT_UTILIZATION_DOCTOR,
    marts.appointment_utilization_patient: marts_sql.APPOINTMENT_UTILIZATION_PATIENT,
    marts.doctor_performance: marts_sql.DOCTOR_PERFORMANCE,
    marts.patient_insights: marts_sql.PATIENT_INSIGHTS,
    marts.medicine_utilization: marts_sql.MEDICINE_UTILIZATION,
    marts.outstanding_revenue: marts_sql.OUTSTANDING_REVENUE,
    marts.appointments_summary: marts_sql.APPOINTMENTS_SUMMARY,
    marts.total_patients: marts_sql.TOTAL_PATIENTS,
    marts.dashboard_summary: marts_sql.DASHBOARD_SUMMARY,
    publishing.gold_refresh: publishing_sql.CONTROL_TOTALS,
    publishing.gold_incremental_refresh: publishing_sql.REVENUE_BEFORE_AND_AFTER,
    publishing.export_format: publishing_sql.NUMBERED_LINES,
    publishing.export_row_cap: publishing_sql.ROW_LIMITED_MARTS,
    publishing.table_fingerprint: publishing_sql.FINGERPRINTS,
    publishing.reconcile_counts: publishing_sql.COUNT_CHECKS,
    publishing.reconcile_revenue: publishing_sql.REVENUE_CHECKS,
    publishing.reconcile_by_department: publishing_sql.DEPARTMENT_CHECKS,
    publishing.reconcile_stale_gold: publishing_sql.STALE_GOLD_CHECKS,
    etl.etl_full_run: etl_sql.PUBLISHED_CONTROL_TOTALS,
    etl.etl_restart_after_stop: etl_sql.UNINTERRUPTED_RUN_COUNTS,
    etl.revenue_after_load: etl_sql.REVENUE_AFTER_LOAD,
    profiles.profile_report: profiles_sql.REPORT_METRICS,
    profiles.appointments_per_doctor_box: profiles_sql.WORKLOAD_BOX_PLOT,
    profiles.amount_outlier_summary: profiles_sql.HIGH_AMOUNT_SUMMARY,
    profiles.amount_histogram: profiles_sql.AMOUNT_HISTOGRAM,
    profiles.daily_appointments_recent: profiles_sql.RECENT_DAILY_APPOINTMENTS,
    profiles.status_distribution: profiles_sql.STATUS_COUNTS,
    profiles.medicines_per_prescription: profiles_sql.MEDICINE_HISTOGRAMS,
    profiles.amount_box: profiles_sql.AMOUNT_BOX_PLOT,
    profiles.gender_distribution: profiles_sql.GENDER_COUNTS,
    profiles.appointments_by_weekday: profiles_sql.WEEKDAY_COUNTS,
    profiles.billing_by_payment_method: profiles_sql.BILLED_BY_METHOD,
    reports.visit_fact_table: reports_sql.VISIT_FACTS,
    reports.patient_summary: reports_sql.PATIENT_SUMMARY,
    reports.billing_integrity_audit: reports_sql.BILLING_FINDINGS,
    reports.receivables_ageing: reports_sql.RECEIVABLES_BY_AGE,
    reports.revenue_drilldown: reports_sql.REVENUE_CUBE,
    reports.department_amount_outliers: reports_sql.HIGH_OUTLIER_BILLS,
    reports.medicine_pairs: reports_sql.MEDICINE_PAIRS,
    reports.return_visit_rates: reports_sql.RETURN_RATES,
    streams.stream_silver_appointments: streams_sql.ADDED_APPOINTMENTS,
    streams.stream_revenue_monthly: streams_sql.MONTHLY_DEPARTMENT_REVENUE,
    streams.stream_daily_appointments: streams_sql.DAILY_APPOINTMENTS,
    streams.stream_quality_counts: streams_sql.REGISTRATION_QUALITY,
    streams.stream_bill_matching: streams_sql.BILL_MATCHES,
}


@pytest.fixture(scope="module")
def comparisons(request, spark, sample_dir, awkward_dir, empty_dir):
    """Submit all selected comparisons to a thread pool, since a single small job leaves most cores idle."""
    large_table_session = spark.newSession()
    for name, value in LARGE_TABLE_CONF.items():
        large_table_session.conf.set(name, value)
    inputs = {
        "sample": (spark, sample_dir),
        "awkward": (large_table_session, awkward_dir),
        "empty": (spark, empty_dir),
    }

    def compare(query, tables):
        session, data_dir = inputs[tables]
        assert_matches_sql(query(session, data_dir), REFERENCE_SQL[query], data_dir)

    selected_cases = [
        item.callspec.params
        for item in request.session.items
        if item.module is request.module
    ]
    pool = ThreadPoolExecutor(6)
    yield {
        (case["query"], case["tables"]): pool.submit(compare, **case)
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("tables", ["sample", "awkward", "empty"])
@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_matches_reference_sql(comparisons, query, tables):
    comparisons[query, tables].result()
