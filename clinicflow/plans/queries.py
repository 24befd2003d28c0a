"""Runnable queries: each takes a session and the folder holding the eight source tables
(`<root>/<table>.parquet`) and returns the query's DataFrame.

Datasets and reports are lazy plans; jobs (snapshots, warehouse, exports, merges) do their writes
below a fresh folder under the shared checkpoint root and return what they wrote, read back.
Parameters that the reports fix (thresholds, the as-of date) are stated here.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from clinicflow.operators import (
    analytics,
    anonymity,
    approx,
    billing,
    curated,
    models,
    network,
    pairs,
    patients,
    prescribing,
    quality,
    reports,
    visits,
)
from clinicflow.plans import jobs, upkeep
from clinicflow.session import work_dir
from clinicflow.sources.schemas import TABLES
from clinicflow.sources.sinks import preview
from clinicflow.sources.tables import conform, read_sources, read_table, table_path
from clinicflow.streaming import deadlines
from clinicflow.streaming import jobs as streams

# The date ages are measured on in the age queries, so reruns agree.
AS_OF = "2025-01-01"


def _s(spark: SparkSession, root: str):
    return read_sources(spark, root)


# Curated datasets.
def patients_with_full_name(spark, root):
    return curated.patients_with_full_name(_s(spark, root))


def doctors_with_full_name(spark, root):
    return curated.doctors_with_full_name(_s(spark, root))


def patients_with_formatted_dob(spark, root):
    return curated.patients_with_formatted_dob(_s(spark, root))


def appointments_with_formatted_date(spark, root):
    return curated.appointments_with_formatted_date(_s(spark, root))


def appointments_with_names(spark, root):
    return curated.appointments_with_names(_s(spark, root))


def total_billed(spark, root):
    return curated.total_billed(_s(spark, root))


def appointments_count(spark, root):
    return curated.appointments_count(_s(spark, root))


def hypertension_patients(spark, root):
    return curated.hypertension_patients(_s(spark, root))


def average_billing(spark, root):
    return curated.average_billing(_s(spark, root))


def max_min_billing(spark, root):
    return curated.max_min_billing(_s(spark, root))


def appointments_with_period(spark, root):
    return curated.appointments_with_period(_s(spark, root))


def prescriptions_with_medication(spark, root):
    return curated.prescriptions_with_medication(_s(spark, root))


def condition_count(spark, root):
    return curated.condition_count(_s(spark, root))


def billing_with_appointments(spark, root):
    return curated.billing_with_appointments(_s(spark, root))


def treatments_count(spark, root):
    return curated.treatments_count(_s(spark, root))


def doctor_medication_stats(spark, root):
    return curated.doctor_medication_stats(_s(spark, root))


def total_treatments_per_patient(spark, root):
    return curated.total_treatments_per_patient(_s(spark, root))


# Analytic views.
def average_patient_age(spark, root):
    return analytics.average_patient_age(_s(spark, root), as_of=AS_OF)


def total_revenue_by_doctor(spark, root):
    return analytics.total_revenue_by_doctor(_s(spark, root))


def average_treatments_per_appointment(spark, root):
    return analytics.average_treatments_per_appointment(_s(spark, root))


def high_billing_patients(spark, root):
    return analytics.high_billing_patients(_s(spark, root), threshold=1000)


def unique_medications_per_doctor(spark, root):
    return analytics.unique_medications_per_doctor(_s(spark, root))


def appointment_duration(spark, root):
    return analytics.appointment_duration(_s(spark, root))


def billing_per_appointment_period(spark, root):
    return analytics.billing_per_appointment_period(_s(spark, root))


def patients_with_multiple_conditions(spark, root):
    return analytics.patients_with_multiple_conditions(_s(spark, root))


def average_appointment_duration_by_doctor(spark, root):
    return analytics.average_appointment_duration_by_doctor(_s(spark, root))


def appointments_by_doctor(spark, root):
    return analytics.appointments_by_doctor(_s(spark, root))


def high_value_bills(spark, root):
    return analytics.high_value_bills(_s(spark, root), threshold=1000)


def doctor_activity_summary(spark, root):
    return analytics.doctor_activity_summary(_s(spark, root))


def appointment_treatment_details(spark, root):
    return analytics.appointment_treatment_details(_s(spark, root))


def revenue_statistics(spark, root):
    return analytics.revenue_statistics(_s(spark, root))


def highest_billing_patient(spark, root):
    return analytics.highest_billing_patient(_s(spark, root), k=1)


def condition_trends(spark, root):
    return analytics.condition_trends(_s(spark, root))


# Reports.
def patient_appointment_summary(spark, root):
    return reports.patient_appointment_summary(_s(spark, root))


def doctor_performance_report(spark, root):
    return reports.doctor_performance_report(_s(spark, root))


def billing_analysis_report(spark, root):
    return reports.billing_analysis_report(_s(spark, root))


def condition_distribution_report(spark, root):
    return reports.condition_distribution_report(_s(spark, root))


def treatment_summary_report(spark, root):
    return reports.treatment_summary_report(_s(spark, root))


# Checks.
def snapshot_row_counts(spark, root):
    return quality.snapshot_row_counts(_s(spark, root))


def check_primary_key(spark, root):
    return quality.check_primary_key(_s(spark, root))


def check_not_null(spark, root):
    return quality.check_not_null(_s(spark, root))


def profile_source_tables(spark, root):
    return quality.profile_source_tables(_s(spark, root))


def check_allowed_values(spark, root):
    return quality.check_allowed_values(_s(spark, root))


def check_type_bounds(spark, root):
    return quality.check_type_bounds(_s(spark, root))


def check_references(spark, root):
    return quality.check_references(_s(spark, root))


def validate_source_tables(spark, root):
    return quality.validate_source_tables(_s(spark, root), work_dir(spark, "validate_source_tables"))


# Billing, visit and patient analytics.
def billing_patient_mismatch(spark, root):
    return billing.billing_patient_mismatch(_s(spark, root))


def monthly_revenue_by_specialty(spark, root):
    return billing.monthly_revenue_by_specialty(_s(spark, root))


def revenue_running_total(spark, root):
    return billing.revenue_running_total(_s(spark, root))


def top_doctors_by_revenue_per_specialty(spark, root):
    return billing.top_doctors_by_revenue_per_specialty(_s(spark, root), k=3)


def patient_age_band_billing(spark, root):
    return billing.patient_age_band_billing(_s(spark, root), as_of=AS_OF)


def appointments_without_bill_or_treatment(spark, root):
    return visits.appointments_without_bill_or_treatment(_s(spark, root))


def latest_appointment_per_patient(spark, root):
    return visits.latest_appointment_per_patient(_s(spark, root))


def appointments_by_weekday_and_hour(spark, root):
    return visits.appointments_by_weekday_and_hour(_s(spark, root))


def repeat_visits_within_30_days(spark, root):
    return visits.repeat_visits_within_30_days(_s(spark, root))


def doctor_double_bookings(spark, root):
    return visits.doctor_double_bookings(_s(spark, root))


def first_diagnosis_per_condition(spark, root):
    return visits.first_diagnosis_per_condition(_s(spark, root))


def treatment_to_bill_lag(spark, root):
    return billing.treatment_to_bill_lag(_s(spark, root))


def new_patients_by_month(spark, root):
    return visits.new_patients_by_month(_s(spark, root))


def readmission_within_30_days_by_condition(spark, root):
    return visits.readmission_within_30_days_by_condition(_s(spark, root))


def doctor_weekly_load(spark, root):
    return visits.doctor_weekly_load(_s(spark, root))


def medication_side_effect_counts(spark, root):
    return prescribing.medication_side_effect_counts(_s(spark, root))


def patient_profile(spark, root):
    return patients.patient_profile(_s(spark, root))


def duplicate_patient_candidates(spark, root):
    return patients.duplicate_patient_candidates(_s(spark, root))


def patient_identity_clusters(spark, root):
    return patients.patient_identity_clusters(_s(spark, root))


def doctor_shared_patient_rank(spark, root):
    return network.doctor_shared_patient_rank(_s(spark, root))


def medication_co_prescription_pairs(spark, root):
    return pairs.medication_co_prescription_pairs(_s(spark, root), min_patients=2)


def condition_cooccurrence_pairs(spark, root):
    return pairs.condition_cooccurrence_pairs(_s(spark, root))


# Approximate and sampled aggregates.
def approx_distinct_patients_per_doctor(spark, root):
    return approx.approx_distinct_patients_per_doctor(_s(spark, root))


def approx_bill_amount_quantiles_by_specialty(spark, root):
    return approx.approx_bill_amount_quantiles_by_specialty(_s(spark, root))


def approx_top_conditions(spark, root):
    return approx.approx_top_conditions(_s(spark, root))


def sampled_revenue_by_year(spark, root):
    return approx.sampled_revenue_by_year(_s(spark, root), fraction=0.01, seed=42)


def patient_retention_cohorts(spark, root):
    return visits.patient_retention_cohorts(_s(spark, root))


def billing_outliers(spark, root):
    return billing.billing_outliers(_s(spark, root))


def patient_timeline(spark, root):
    return patients.patient_timeline(_s(spark, root))


def _courses(spark, root):
    """How many days each prescription was meant to last."""
    return spark.read.schema("prescriptionid bigint, coursedays int").parquet(table_path(root, "prescription_courses"))


def medication_adherence_gaps(spark, root):
    return prescribing.medication_adherence_gaps(read_table(spark, root, "prescriptions"), _courses(spark, root))


def polypharmacy_periods(spark, root):
    return prescribing.polypharmacy_periods(read_table(spark, root, "prescriptions"), _courses(spark, root))


def anonymous_patient_groups(spark, root):
    return anonymity.anonymous_patient_groups(_s(spark, root), k=10)


# Jobs.
def extract_snapshot(spark, root):
    return jobs.extract_snapshot(_s(spark, root), work_dir(spark, "extract_snapshot"))


EXTRACT_SNAPSHOT_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS Dataset, CASE WHEN count(*) = 0 THEN 'skipped_empty' ELSE 'written' END AS Status, "
    f"count(*) AS RowCount FROM {t}"
    for t in TABLES
)


def _run_database(spark, name: str) -> tuple[str, str]:
    run = uuid.uuid4().hex
    return f"clinicflow_{name}_{run[:12]}", f"{work_dir(spark, name, run)}/database"


def build_warehouse(spark, root):
    database, location = _run_database(spark, "warehouse")
    return jobs.build_warehouse(spark, root, database, location, suffix=".parquet")


def reference_sql(name: str) -> str:
    """The reference SQL of a dataset, view or report, found beside its code."""
    for module in (curated, analytics, reports):
        text = getattr(module, f"{name.upper()}_SQL", None)
        if text is not None:
            return text
    raise KeyError(name)


def _manifest_sql(names, status: str, step: str | None = None) -> str:
    """Row counts of each named dataset's reference SQL as (Step?, Dataset, Status, RowCount) rows."""
    first = f"'{step}' AS Step, " if step else ""
    return "\nUNION ALL\n".join(
        f"SELECT {first}'{n}' AS Dataset, {status} AS Status, count(*) AS RowCount FROM ({reference_sql(n).strip()})"
        for n in names
    )


BUILD_WAREHOUSE_SQL = _manifest_sql(curated.WAREHOUSE_DATASETS, "'written'")


def register_views(spark, root):
    return jobs.register_views(_s(spark, root), as_of=AS_OF)


REGISTER_VIEWS_SQL = "\nUNION ALL\n".join(
    [f"SELECT '{t}' AS Name, 'table' AS Kind, count(*) AS RowCount FROM {t}" for t in TABLES]
    + [
        f"SELECT '{n}' AS Name, 'view' AS Kind, count(*) AS RowCount FROM ({reference_sql(n).strip()})"
        for n in list(jobs.CURATED_VIEWS) + list(jobs.ANALYTIC_VIEWS) + list(jobs.REPORT_VIEWS)
    ]
)


def export_reports(spark, root):
    """The reports of a warehouse that is built first; two of them also need source tables."""
    database, location = _run_database(spark, "export")
    jobs.build_warehouse(spark, root, database, location, suffix=".parquet")
    return jobs.export_reports(jobs.warehouse_sources(_s(spark, root), database), work_dir(spark, "export_reports"))


EXPORT_REPORTS_SQL = _manifest_sql(
    jobs.DEFAULT_EXPORTS, "CASE WHEN count(*) = 0 THEN 'skipped_empty' ELSE 'written' END"
)


def full_refresh(spark, root):
    database, location = _run_database(spark, "refresh")
    base = work_dir(spark, "full_refresh")
    return jobs.full_refresh(_s(spark, root), f"{base}/snapshot", database, f"{base}/reports", location)


FULL_REFRESH_SQL = "\nUNION ALL\n".join(
    [f"SELECT 'extract' AS Step, '{t}' AS Dataset, 'written' AS Status, count(*) AS RowCount FROM {t}" for t in TABLES]
    + [_manifest_sql(curated.WAREHOUSE_DATASETS, "'written'", "warehouse")]
    + [_manifest_sql(jobs.DEFAULT_EXPORTS, "'written'", "reports")]
)


def conform_source_schema(spark, root):
    """Appointments as stored (any column casing) given declared names, order and types."""
    return conform(spark.read.parquet(table_path(root, "appointments")), "appointments", canonical=True)


CONFORM_SOURCE_SCHEMA_SQL = """
SELECT appointmentid AS AppointmentID, patientid AS PatientID, doctorid AS DoctorID, appointmentdate AS AppointmentDate,
       reason AS Reason, enddate AS EndDate
FROM appointments
"""


def report_preview(spark, root):
    """The top 20 of total_billed by TotalBilled descending, then PatientID with NULL last."""
    report = curated.total_billed(_s(spark, root))
    return preview(report, [F.col("TotalBilled").desc(), F.col("PatientID").asc_nulls_last()], 20)


REPORT_PREVIEW_SQL = """
SELECT patientid AS PatientID, sum(amount) AS TotalBilled FROM (SELECT DISTINCT * FROM billing)
GROUP BY patientid ORDER BY TotalBilled DESC, PatientID ASC NULLS LAST LIMIT 20
"""


def snapshot_partitioned_by_month(spark, root):
    return jobs.snapshot_partitioned_by_month(
        read_table(spark, root, "billing"), f"{work_dir(spark, 'snapshot_partitioned_by_month')}/billing"
    )


SNAPSHOT_PARTITIONED_BY_MONTH_SQL = """
SELECT billingid, patientid, appointmentid, amount, billingdate, strftime(billingdate, '%Y-%m') AS BillingMonth FROM billing
"""


def merge_duplicate_patients(spark, root):
    """Patients registered more than once merged into one record each, with all their activity."""
    return upkeep.merge_duplicate_patients(_s(spark, root), work_dir(spark, "merge_duplicate_patients"))


MERGE_DUPLICATE_PATIENTS_SQL = upkeep.MERGE_DUPLICATE_PATIENTS_SQL


def archive_inactive_patients(spark, root):
    """Patients without activity since 2022, and all their records, moved to an archive."""
    base = work_dir(spark, "archive_inactive_patients")
    return upkeep.archive_inactive_patients(_s(spark, root), f"{base}/live", f"{base}/archive", "2022", "2022-01-01")


ARCHIVE_INACTIVE_PATIENTS_SQL = """
WITH active AS (
  SELECT patientid FROM appointments WHERE appointmentdate::DATE >= DATE '2022-01-01'
  UNION SELECT patientid FROM prescriptions WHERE prescriptiondate >= DATE '2022-01-01'
  UNION SELECT patientid FROM billing WHERE billingdate >= DATE '2022-01-01'
  UNION SELECT patientid FROM medical_history WHERE diagnosisdate >= DATE '2022-01-01'
), gone AS (SELECT patientid FROM patients p WHERE NOT EXISTS (FROM active a WHERE a.patientid = p.patientid)),
visits AS (SELECT appointmentid FROM appointments WHERE patientid IN (SELECT patientid FROM gone WHERE patientid IS NOT NULL)),
rows_of AS (
  SELECT 'patients' AS t, NOT EXISTS (FROM active a WHERE a.patientid = p.patientid) AS went FROM patients p
  UNION ALL SELECT 'treatments', EXISTS (FROM visits v WHERE v.appointmentid = x.appointmentid) FROM treatments x
  UNION ALL SELECT 'appointments', EXISTS (FROM gone g WHERE g.patientid = x.patientid) FROM appointments x
  UNION ALL SELECT 'prescriptions', EXISTS (FROM gone g WHERE g.patientid = x.patientid) FROM prescriptions x
  UNION ALL SELECT 'billing', EXISTS (FROM gone g WHERE g.patientid = x.patientid) FROM billing x
  UNION ALL SELECT 'medical_history', EXISTS (FROM gone g WHERE g.patientid = x.patientid) FROM medical_history x
)
SELECT t AS TableName, count(*) FILTER (NOT went) AS LiveRows, count(*) FILTER (went) AS ArchivedRows FROM rows_of GROUP BY t
"""


def deidentified_extract(spark, root):
    """A research copy of the tables under a secret drawn for this run and kept nowhere."""
    return upkeep.deidentified_extract(_s(spark, root), work_dir(spark, "deidentified_extract"), secrets.token_hex(32))


# Models.
def bill_amount_model(spark, root):
    return models.bill_amount_model(_s(spark, root), as_of=AS_OF)


def hypertension_risk_model(spark, root):
    return models.hypertension_risk_model(_s(spark, root), as_of=AS_OF)


def patient_segments(spark, root):
    return models.patient_segments(_s(spark, root))


def appointment_volume_forecast(spark, root):
    return models.appointment_volume_forecast(_s(spark, root))


# Streams: each replays the stored table as arriving files and returns the result after all arrived.
def stream_billing_ingest(spark, root):
    return streams.stream_billing_ingest(spark, root, work_dir(spark, "stream_billing_ingest"), "billing.parquet")


def stream_bill_dedup(spark, root):
    return streams.stream_bill_dedup(spark, root, work_dir(spark, "stream_bill_dedup"), "billing.parquet")


def stream_high_value_bill_alerts(spark, root):
    return streams.stream_high_value_bill_alerts(
        spark, root, work_dir(spark, "stream_high_value_bill_alerts"), threshold=1000, file_glob="billing.parquet"
    )


def stream_daily_revenue(spark, root):
    return streams.stream_daily_revenue(spark, root, work_dir(spark, "stream_daily_revenue"), "billing.parquet")


def stream_hourly_appointments_per_doctor(spark, root):
    return streams.stream_hourly_appointments_per_doctor(
        spark, root, work_dir(spark, "stream_hourly_appointments_per_doctor"), "appointments.parquet"
    )


def stream_weekly_revenue_sliding(spark, root):
    return streams.stream_weekly_revenue_sliding(
        spark, root, work_dir(spark, "stream_weekly_revenue_sliding"), "billing.parquet"
    )


def stream_care_episodes(spark, root):
    return streams.stream_care_episodes(spark, root, work_dir(spark, "stream_care_episodes"), file_glob="appointments.parquet")


def stream_unbilled_visits(spark, root):
    out = work_dir(spark, "stream_unbilled_visits")
    return deadlines.stream_unbilled_visits(
        spark, root, root, out, days=14, visit_glob="appointments.parquet", bill_glob="billing.parquet"
    )


def stream_overdue_followups(spark, root):
    out = work_dir(spark, "stream_overdue_followups")
    return deadlines.stream_overdue_followups(
        spark, root, root, out, days=180, prescription_glob="prescriptions.parquet", visit_glob="appointments.parquet"
    )
