"""Datasets and reports on the hand-built fixture, against results worked out by hand."""

from __future__ import annotations

from decimal import Decimal

import pytest

import fixture
from clinicflow.operators import analytics, curated, reports
from clinicflow.plans import jobs
from clinicflow.sources.schemas import TABLES


@pytest.fixture(scope="module")
def s(spark):
    return fixture.build(spark)


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_named_visits_drop_unknown_doctor(s):
    assert rows(curated.appointments_with_names(s), "AppointmentID") == [(101,), (102,), (104,), (105,)]
    named = {r.AppointmentID: r for r in curated.appointments_with_names(s).collect()}
    assert named[101].PatientName == "Ann Lee"
    assert named[101].DoctorName == "Dr. Eva Stone"
    assert named[101].AppointmentDateFormatted == "04-03-2024 11:59"


def test_totals_and_strict_threshold(s):
    assert rows(curated.total_billed(s), "PatientID", "TotalBilled") == [(1, Decimal("1000.01")), (2, Decimal("1000.00"))]
    assert rows(analytics.high_billing_patients(s, 1000), "PatientID") == [(1,)]


def test_mean_rounds_half_up(s):
    means = dict(rows(curated.average_billing(s), "AppointmentID", "AverageBillingAmount"))
    assert means[101] == Decimal("100.01")


def test_periods_at_noon_and_midnight(s):
    periods = dict(rows(curated.appointments_with_period(s), "AppointmentID", "AppointmentPeriod"))
    assert periods == {101: "Morning", 102: "Afternoon", 103: "Morning", 104: "Afternoon", 105: "Morning"}


def test_bills_keep_both_patients(s):
    b = {r.BillingID: r for r in curated.billing_with_appointments(s).collect()}
    assert sorted(b) == [401, 402, 404, 405]
    assert (b[405].BillingPatientID, b[405].AppointmentPatientID) == (2, 1)


def test_treatments_credited_through_visits(s):
    assert rows(curated.treatments_count(s), "PatientID", "TotalTreatments") == [(1, 3), (2, 1)]
    assert rows(curated.total_treatments_per_patient(s), "PatientID", "TotalTreatments") == [(1, 3), (2, 1)]


def test_doctor_medication_stats_with_and_without_names(s):
    stats = {r.DoctorID: r for r in curated.doctor_medication_stats(s).collect()}
    assert (stats[11].TotalMedications, stats[11].AverageMedications, stats[11].MedicationsPerPatient) == (3, 22.0, 1.5)
    assert 19 in stats
    named = {r.DoctorID for r in curated.doctor_medication_stats(s, with_names=True).collect()}
    assert named == {11}


def test_revenue_reaches_doctor_through_visit(s):
    assert rows(analytics.total_revenue_by_doctor(s), "DoctorID", "TotalRevenue") == [
        (11, Decimal("600.01")),
        (12, Decimal("600.00")),
    ]


def test_treatments_per_visit(spark, s):
    assert rows(analytics.average_treatments_per_appointment(s), "AppointmentID", "AvgTreatmentsPerAppointment") == [
        (101, 1.0), (102, 1.0), (103, 1.0), (104, 1.0)
    ]
    fewer = fixture.build(spark, treatments=[t for t in fixture.ROWS["treatments"] if t[0] != 203])
    assert rows(analytics.average_treatments_per_appointment(fewer), "AppointmentID", "AvgTreatmentsPerAppointment") == [
        (101, 0.67), (102, 0.67), (103, 0.67), (104, 1.0)
    ]


def test_unique_medications_count_names(s):
    assert dict(rows(analytics.unique_medications_per_doctor(s), "DoctorID", "UniqueMedications"))[11] == 2


def test_durations_and_their_mean(s):
    assert dict(rows(analytics.appointment_duration(s), "AppointmentID", "DurationMinutes")) == {
        101: 30.33, 102: 15.0, 103: 10.0, 104: 45.0, 105: None
    }
    assert rows(analytics.average_appointment_duration_by_doctor(s), "DoctorID", "AvgDuration") == [(11, 22.67), (12, 45.0)]


def test_billing_per_period_is_per_bill(s):
    assert rows(analytics.billing_per_appointment_period(s), "AppointmentPeriod", "TotalBilling", "AvgBilling") == [
        ("Afternoon", Decimal("1000.00"), Decimal("500.00")),
        ("Morning", Decimal("200.01"), Decimal("100.01")),
    ]


def test_multiple_conditions_records_or_distinct(s):
    assert rows(analytics.patients_with_multiple_conditions(s), "PatientID", "ConditionCount") == [(1, 2)]
    assert rows(analytics.patients_with_multiple_conditions(s, distinct=True), "PatientID") == []


def test_patient_summary_report(s):
    r = {x.AppointmentID: x for x in reports.patient_appointment_summary(s).collect()}
    assert sorted(r) == [101, 102, 104]
    assert (r[101].TotalBilled, r[101].AppointmentCount, r[101].HypertensionStatus) == (Decimal("1000.01"), 3, "Hypertension")
    assert (r[104].TotalBilled, r[104].AppointmentCount, r[104].HypertensionStatus) == (Decimal("1000.00"), 1, "No Hypertension")


def test_billing_analysis_extremes_include_orphan_bill(s):
    r = reports.billing_analysis_report(s).collect()
    assert len(r) == 4
    assert {x.MaxBillingAmount for x in r if x.PatientID == 1} == {Decimal("800.00")}


def test_condition_shares(s):
    assert rows(reports.condition_distribution_report(s), "Condition", "PatientCount", "Percentage") == [
        ("Asthma", 1, 25.0), ("Hypertension", 2, 50.0), ("hypertension", 1, 25.0)
    ]


def test_treatment_summary_keeps_duplicates(s):
    assert rows(reports.treatment_summary_report(s), "PatientID", "TotalTreatments", "AppointmentPeriod") == [
        (1, 3, "Afternoon"), (1, 3, "Morning"), (1, 3, "Morning"), (2, 1, "Afternoon")
    ]


def test_identity_clusters_follow_long_chains(spark):
    from clinicflow.operators import patients

    # Made-up patients linked in one long chain: neighbours share a phone, then an e-mail, alternately.
    n = 130  # longer than the round limit: settles only because labels jump along the chain
    rows = [
        (i + 1, f"First{i}", f"Last{i}", fixture.dt.date(1950, 1, 1) + fixture.dt.timedelta(days=i), "Other",
         f" t{i // 2} ", f"E{(i + 1) // 2}@example.org" if i % 7 else f"e{(i + 1) // 2}@EXAMPLE.org ")
        for i in range(n)
    ] + [(9999, "Solo", "Patient", fixture.dt.date(1960, 1, 1), "Male", "", None)]
    s = fixture.build(spark, patients=rows)
    clusters = {r.PatientID: (r.ClusterID, r.ClusterSize) for r in patients.patient_identity_clusters(s).collect()}
    assert {clusters[i + 1] for i in range(n)} == {(1, n)}
    assert clusters[9999] == (9999, 1)


def test_every_dataset_accepts_empty_tables(spark):
    empty = fixture.build(spark, **{t: [] for t in TABLES})
    for name, build in {**jobs.CURATED_VIEWS, **jobs.ANALYTIC_VIEWS, **jobs.REPORT_VIEWS}.items():
        out = build(empty).collect()
        if name == "average_patient_age":
            assert out[0].AverageAge is None
        else:
            assert out == [], name


def test_lower_case_or_mixed_case_columns_conform(spark):
    from clinicflow.sources.tables import conform

    raw = spark.createDataFrame([(1, 2, 3, fixture.ts(9, 0), "x")], "APPOINTMENTID long, PatientId long, doctorID long, AppointmentDate timestamp_ntz, REASON string")
    out = conform(raw, "appointments")
    assert out.columns == ["AppointmentID", "PatientID", "DoctorID", "AppointmentDate", "Reason", "EndDate"]
    assert out.collect()[0].EndDate is None
