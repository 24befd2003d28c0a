"""Physical plans: filters and column lists reach the scan, catalogs are broadcast, no Python
evaluation and no Cartesian products appear in the batch queries."""

from __future__ import annotations

import contextlib
import io

import pytest

from clinicflow.plans import queries as runs
from conftest import data_root

BATCH_QUERIES = [
    "appointments_with_names", "total_billed", "average_billing", "billing_with_appointments",
    "treatments_count", "doctor_medication_stats", "total_revenue_by_doctor",
    "average_treatments_per_appointment", "unique_medications_per_doctor",
    "average_appointment_duration_by_doctor", "doctor_activity_summary", "appointment_treatment_details",
    "highest_billing_patient", "patient_appointment_summary", "billing_analysis_report",
    "condition_distribution_report", "treatment_summary_report", "check_references",
    "monthly_revenue_by_specialty", "revenue_running_total", "top_doctors_by_revenue_per_specialty",
    "patient_age_band_billing", "appointments_without_bill_or_treatment", "latest_appointment_per_patient",
    "repeat_visits_within_30_days", "doctor_double_bookings", "first_diagnosis_per_condition",
    "patient_profile", "duplicate_patient_candidates", "medication_co_prescription_pairs",
    "condition_cooccurrence_pairs", "approx_bill_amount_quantiles_by_specialty", "sampled_revenue_by_year",
    "new_patients_by_month", "doctor_weekly_load", "medication_side_effect_counts",
    "readmission_within_30_days_by_condition", "treatment_to_bill_lag", "check_type_bounds", "check_not_null",
]


def plan_of(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain("formatted")
    return out.getvalue()


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.01"


def test_condition_filter_is_pushed_into_scan(spark, root):
    plan = plan_of(runs.hypertension_patients(spark, root))
    assert "PushedFilters: [IsNotNull(condition), EqualTo(condition,Hypertension)]" in plan


def test_threshold_filter_is_pushed_before_dedup(spark, root):
    plan = plan_of(runs.high_value_bills(spark, root))
    assert "GreaterThan(amount,1000.00)" in plan


def test_only_needed_columns_are_read(spark, root):
    plan = plan_of(runs.total_billed(spark, root))
    assert "ReadSchema: struct<billingid:bigint,patientid:bigint,amount:decimal(10,2)>" in plan


def test_doctor_catalog_is_broadcast(spark, root):
    assert "BroadcastHashJoin" in plan_of(runs.total_revenue_by_doctor(spark, root))


def test_latest_visit_uses_partial_aggregation_not_a_window(spark, root):
    plan = plan_of(runs.latest_appointment_per_patient(spark, root))
    assert "Window" not in plan
    assert "partial_max" in plan


@pytest.mark.parametrize("name", BATCH_QUERIES)
def test_no_python_or_cartesian_work(spark, root, name):
    plan = plan_of(getattr(runs, name)(spark, root))
    for forbidden in ("BatchEvalPython", "ArrowEvalPython", "CartesianProduct", "BroadcastNestedLoopJoin"):
        assert forbidden not in plan, forbidden


def test_distinct_billing_is_not_shuffled_again(spark, root):
    from dataclasses import replace

    from clinicflow.operators import curated
    from clinicflow.sources.tables import read_sources

    raw = read_sources(spark, root)
    assert plan_of(curated.total_billed(raw)).count("Arguments: hashpartitioning(") == 2
    done = replace(raw, billing_distinct=True)
    assert plan_of(curated.total_billed(done)).count("Arguments: hashpartitioning(") == 1


def test_repeat_visit_windows_are_split_by_day(spark, root):
    plan = plan_of(runs.repeat_visits_within_30_days(spark, root))
    assert "_day" in plan and "Window" in plan


def test_visits_are_not_shuffled_with_their_doctors_name(spark, root):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "20000")  # the doctors, not the patients
    try:
        plan = plan_of(runs.appointments_with_names(spark, root))
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
    exchanges = [part for part in plan.split("\n\n") if ") Exchange" in part]
    assert len(exchanges) == 2
    assert not any("DoctorName" in part for part in exchanges)
