"""The exported reports: per-visit, per-bill, per-doctor and per-condition summaries."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.operators.curated import (
    _ratio_sql,
    _two_step_mean_sql,
    appointments_count,
    appointments_with_names,
    appointments_with_period,
    billing_with_appointments,
    condition_count,
    doctor_medication_stats,
    hypertension_patients,
    max_min_billing,
    total_billed,
    treatments_count,
    with_doctor_names,
)
from clinicflow.operators.joins import in_large_groups, join_per_key
from clinicflow.sources.tables import Sources


def patient_appointment_summary(s: Sources) -> DataFrame:
    """Each named visit of a billed patient with billed total, visit count and hypertension status.

    The three per-patient facts are joined to each other first (each has one row per patient), then
    the visits join that single per-patient table once. Patients with several matching history records
    are reduced to one flag row before the join, so a visit never repeats. Stored visits already lie together by
    patient, so they are joined where they are.
    """
    flagged = hypertension_patients(s).select("PatientID").distinct().withColumn("flag", F.lit(True))
    visit_counts = appointments_count(s)
    per_patient = (
        total_billed(s)
        .filter(F.col("PatientID").isNotNull())
        .join(visit_counts, "PatientID")
        .join(flagged, "PatientID", "left")
        .select(
            F.col("PatientID").alias("pp_id"),
            "TotalBilled",
            "AppointmentCount",
            F.when(F.col("flag"), F.lit("Hypertension")).otherwise(F.lit("No Hypertension")).alias("HypertensionStatus"),
        )
    )
    visits = appointments_with_names(s)
    if appointments_with_names.__name__ in s.stored:
        joined = visits.join(per_patient, F.col("PatientID") == F.col("pp_id"))
    else:
        joined = join_per_key(visits, per_patient, "PatientID", "pp_id", visit_counts, ["AppointmentID"])
    return joined.select(
        "AppointmentID",
        "PatientID",
        "PatientName",
        "AppointmentDateFormatted",
        "Reason",
        "TotalBilled",
        "AppointmentCount",
        "HypertensionStatus",
    )


PATIENT_APPOINTMENT_SUMMARY_SQL = """
WITH n AS (
  SELECT a.appointmentid, a.patientid, p.firstname || ' ' || p.lastname AS pn,
         strftime(a.appointmentdate, '%d-%m-%Y %H:%M') AS f, a.reason
  FROM appointments a JOIN patients p ON a.patientid = p.patientid JOIN doctors d ON a.doctorid = d.doctorid
), tb AS (SELECT patientid, sum(amount) AS total FROM (SELECT DISTINCT * FROM billing) GROUP BY patientid),
   ac AS (SELECT patientid, count(*) AS cnt FROM appointments GROUP BY patientid),
   h AS (SELECT DISTINCT patientid FROM medical_history WHERE condition = 'Hypertension')
SELECT n.appointmentid AS AppointmentID, n.patientid AS PatientID, n.pn AS PatientName,
       n.f AS AppointmentDateFormatted, n.reason AS Reason, tb.total AS TotalBilled, ac.cnt AS AppointmentCount,
       CASE WHEN h.patientid IS NULL THEN 'No Hypertension' ELSE 'Hypertension' END AS HypertensionStatus
FROM n JOIN tb ON n.patientid = tb.patientid JOIN ac ON n.patientid = ac.patientid
LEFT JOIN h ON n.patientid = h.patientid
"""


def doctor_performance_report(s: Sources, with_names: bool = False) -> DataFrame:
    """Per non-NULL prescribing doctorid: prescriptions of known medications and mean medication id.

    The report's average is over a per-doctor constant, so it is read straight from
    `doctor_medication_stats` without joining the detail rows back. `with_names` adds FullName and
    keeps known doctors only.
    """
    result = doctor_medication_stats(s).filter(F.col("DoctorID").isNotNull()).select(
        "DoctorID",
        F.col("TotalMedications").alias("TotalPrescriptions"),
        F.col("AverageMedications").alias("AvgMedicationsPrescribed"),
    )
    return with_doctor_names(result, s) if with_names else result


DOCTOR_PERFORMANCE_REPORT_SQL = f"""
SELECT rx.doctorid AS DoctorID, count(*) AS TotalPrescriptions,
       {_ratio_sql("sum(rx.medicationid)", "count(*)")} AS AvgMedicationsPrescribed
FROM prescriptions rx JOIN (SELECT DISTINCT * FROM medications) m ON rx.medicationid = m.medicationid
WHERE rx.doctorid IS NOT NULL
GROUP BY rx.doctorid
"""


def billing_analysis_report(s: Sources) -> DataFrame:
    """Each distinct bill with a known visit and a patient, with the visit's mean bill and the
    patient's extremes over all of that patient's bills (also those without a known visit).

    A visit's mean bill only involves distinct bills that name that (known) visit, i.e. rows of the
    bill-to-visit join itself, so the means are aggregated from that join (before dropping bills
    without a patient) and joined back on the same key: billing is de-duplicated once and the join's
    partitioning is reused. The patient extremes need every bill and are one row per patient.
    """
    joined = billing_with_appointments(s)
    means = joined.groupBy(F.col("AppointmentID").alias("ab_id")).agg(
        F.round(F.avg("Amount"), 2).cast("decimal(11,2)").alias("AverageBillingAmount")
    )
    bills = joined.filter(F.col("BillingPatientID").isNotNull())
    extremes = max_min_billing(s).withColumnRenamed("PatientID", "mm_id")
    with_means = bills.join(means, bills.AppointmentID == F.col("ab_id"))
    stored = billing_with_appointments.__name__ in s.stored
    counted = in_large_groups(joined, "BillingPatientID") if stored else joined
    bill_counts = counted.groupBy("BillingPatientID").count()
    spread_by = ["AppointmentID", "BillingDate", "Amount"]  # columns of the report, so that no other is shuffled
    return join_per_key(with_means, extremes, "BillingPatientID", "mm_id", bill_counts, spread_by).select(
        F.col("BillingPatientID").alias("PatientID"),
        "AppointmentID",
        "Amount",
        "BillingDate",
        "Reason",
        "AppointmentPeriod",
        "AverageBillingAmount",
        "MaxBillingAmount",
        "MinBillingAmount",
    )


BILLING_ANALYSIS_REPORT_SQL = f"""
WITH b AS (SELECT DISTINCT * FROM billing),
ab AS (SELECT appointmentid, {_two_step_mean_sql("sum((amount * 100)::BIGINT)", "count(*)")} AS avgb
       FROM b GROUP BY appointmentid),
mm AS (SELECT patientid, max(amount) AS mx, min(amount) AS mn FROM billing GROUP BY patientid)
SELECT b.patientid AS PatientID, b.appointmentid AS AppointmentID, b.amount AS Amount, b.billingdate AS BillingDate,
       a.reason AS Reason, CASE WHEN hour(a.appointmentdate) < 12 THEN 'Morning' ELSE 'Afternoon' END AS AppointmentPeriod,
       ab.avgb AS AverageBillingAmount, mm.mx AS MaxBillingAmount, mm.mn AS MinBillingAmount
FROM b JOIN appointments a ON b.appointmentid = a.appointmentid
JOIN ab ON b.appointmentid = ab.appointmentid
JOIN mm ON b.patientid = mm.patientid
"""


def condition_distribution_report(s: Sources) -> DataFrame:
    """Each condition's record count and its unrounded share of all counted records, in percent.

    The history is scanned once: records are counted per condition text (partial aggregation), and the
    grand total is a window over those per-condition rows only. Condition texts are a short list, so
    that window's single partition holds a few hundred rows at most, however many records there are.
    """
    counts = condition_count(s)
    total = F.sum("PatientCount").over(Window.partitionBy()).cast("double")
    share = F.when(total > 0, F.col("PatientCount").cast("double") * 100.0 / total)
    return counts.select("Condition", "PatientCount", share.alias("Percentage"))


CONDITION_DISTRIBUTION_REPORT_SQL = """
WITH c AS (SELECT condition, count(patientid) AS n FROM medical_history GROUP BY condition)
SELECT condition AS Condition, n AS PatientCount,
       CASE WHEN sum(n) OVER () > 0 THEN n::DOUBLE * 100.0 / (sum(n) OVER ())::DOUBLE END AS Percentage
FROM c
"""


def treatment_summary_report(s: Sources) -> DataFrame:
    """One row per visit of each treated patient: the patient's overall total and the visit's period.

    A bag: identical rows stay. The total repeats on each row and must not be summed.
    """
    totals = treatments_count(s).filter(F.col("PatientID").isNotNull()).withColumnRenamed("PatientID", "tc_id")
    visits = appointments_with_period(s).select("AppointmentID", "PatientID", "AppointmentPeriod")
    return join_per_key(visits, totals, "PatientID", "tc_id", appointments_count(s), ["AppointmentID"]).select(
        "PatientID", "TotalTreatments", "AppointmentPeriod"
    )


TREATMENT_SUMMARY_REPORT_SQL = """
WITH t AS (
  SELECT a.patientid, count(*) AS tt FROM treatments x JOIN appointments a ON x.appointmentid = a.appointmentid
  WHERE a.patientid IS NOT NULL GROUP BY a.patientid
)
SELECT a.patientid AS PatientID, t.tt AS TotalTreatments,
       CASE WHEN hour(a.appointmentdate) < 12 THEN 'Morning' ELSE 'Afternoon' END AS AppointmentPeriod
FROM appointments a JOIN t ON a.patientid = t.patientid
"""

# The five reports, then the five analytic views that are exported alongside them.
REPORTS = (
    "patient_appointment_summary",
    "doctor_performance_report",
    "billing_analysis_report",
    "condition_distribution_report",
    "treatment_summary_report",
)
