"""Curated datasets: enriched tables and per-key rollups the warehouse stores.

Each function is a pure DataFrame transform over `Sources`: no actions, paths or sessions. The
reference SQL beside each function states the same result for DuckDB over the raw tables (lower-case
columns, registered under the table names); the tests compare the two.

Join plans: the catalogs (doctors, medications) never grow with activity, so Spark's size-checked
broadcast (autoBroadcastJoinThreshold, re-checked by adaptive execution on measured sizes) ships them
to the fact side; everything else joins by shuffling both sides on the key, and a hot patient key on
the fact side is split by adaptive skew-join handling. Aggregates run partial-then-final, so a patient
or doctor holding a large share of the rows is combined inside each map task before the shuffle.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import wraps

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import (
    date_text,
    datetime_text,
    day_period,
    distinct_medications,
    full_name,
    ratio_half_away,
)
from clinicflow.sources.tables import Sources


def stored_dataset(build: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
    """A dataset that is read from `Sources.stored` where it is there, and computed by `build` otherwise.

    A call with options always computes.
    """

    @wraps(build)
    def dataset(s: Sources, *args, **options) -> DataFrame:
        if args or options or build.__name__ not in s.stored:
            return build(s, *args, **options)
        return s.stored[build.__name__]

    return dataset


def patients_with_full_name(s: Sources) -> DataFrame:
    """Every patient with FullName = first name, one space, last name."""
    p = s.patients
    return p.select(
        p.patientid.alias("PatientID"),
        p.firstname.alias("FirstName"),
        p.lastname.alias("LastName"),
        p.dateofbirth.alias("DateOfBirth"),
        p.gender.alias("Gender"),
        p.phone.alias("Phone"),
        p.email.alias("Email"),
        full_name(p.firstname, p.lastname).alias("FullName"),
    )


PATIENTS_WITH_FULL_NAME_SQL = """
SELECT patientid AS PatientID, firstname AS FirstName, lastname AS LastName, dateofbirth AS DateOfBirth,
       gender AS Gender, phone AS Phone, email AS Email, firstname || ' ' || lastname AS FullName
FROM patients
"""


def doctors_with_full_name(s: Sources) -> DataFrame:
    """Every doctor with FullName; a title such as 'Dr. ' stays inside the first name."""
    d = s.doctors
    return d.select(
        d.doctorid.alias("DoctorID"),
        d.firstname.alias("FirstName"),
        d.lastname.alias("LastName"),
        d.specialty.alias("Specialty"),
        d.phone.alias("Phone"),
        d.email.alias("Email"),
        full_name(d.firstname, d.lastname).alias("FullName"),
    )


DOCTORS_WITH_FULL_NAME_SQL = """
SELECT doctorid AS DoctorID, firstname AS FirstName, lastname AS LastName, specialty AS Specialty,
       phone AS Phone, email AS Email, firstname || ' ' || lastname AS FullName
FROM doctors
"""


def patients_with_formatted_dob(s: Sources) -> DataFrame:
    """Patients with full name and the birth date as 'dd-MM-yyyy' text."""
    return patients_with_full_name(s).withColumn("DateOfBirthFormatted", date_text("DateOfBirth"))


PATIENTS_WITH_FORMATTED_DOB_SQL = """
SELECT patientid AS PatientID, firstname AS FirstName, lastname AS LastName, dateofbirth AS DateOfBirth,
       gender AS Gender, phone AS Phone, email AS Email, firstname || ' ' || lastname AS FullName,
       strftime(dateofbirth, '%d-%m-%Y') AS DateOfBirthFormatted
FROM patients
"""


def appointments_with_formatted_date(s: Sources) -> DataFrame:
    """Appointments with the start as 'dd-MM-yyyy HH:mm' (24-hour clock, seconds dropped)."""
    a = s.appointments
    return a.select(
        a.appointmentid.alias("AppointmentID"),
        a.patientid.alias("PatientID"),
        a.doctorid.alias("DoctorID"),
        a.appointmentdate.alias("AppointmentDate"),
        a.reason.alias("Reason"),
        a.enddate.alias("EndDate"),
        datetime_text(a.appointmentdate).alias("AppointmentDateFormatted"),
    )


APPOINTMENTS_WITH_FORMATTED_DATE_SQL = """
SELECT appointmentid AS AppointmentID, patientid AS PatientID, doctorid AS DoctorID,
       appointmentdate AS AppointmentDate, reason AS Reason, enddate AS EndDate,
       strftime(appointmentdate, '%d-%m-%Y %H:%M') AS AppointmentDateFormatted
FROM appointments
"""


@stored_dataset
def appointments_with_names(s: Sources) -> DataFrame:
    """Appointments with patient and doctor names; unknown or NULL patient/doctor drops the visit."""
    a = s.appointments
    p = s.patients.select(
        F.col("patientid").alias("p_id"), full_name("firstname", "lastname").alias("PatientName")
    )
    d = s.doctors.select(F.col("doctorid").alias("d_id"), full_name("firstname", "lastname").alias("DoctorName"))
    return (
        a.select("appointmentid", "patientid", "doctorid", "appointmentdate", "reason")
        .join(p, F.col("patientid") == F.col("p_id"))
        .join(d, F.col("doctorid") == F.col("d_id"))  # last, so that the visits don't carry this name through a shuffle
        .select(
            F.col("appointmentid").alias("AppointmentID"),
            F.col("patientid").alias("PatientID"),
            "PatientName",
            "DoctorName",
            datetime_text("appointmentdate").alias("AppointmentDateFormatted"),
            F.col("reason").alias("Reason"),
        )
    )


APPOINTMENTS_WITH_NAMES_SQL = """
SELECT a.appointmentid AS AppointmentID, a.patientid AS PatientID,
       p.firstname || ' ' || p.lastname AS PatientName, d.firstname || ' ' || d.lastname AS DoctorName,
       strftime(a.appointmentdate, '%d-%m-%Y %H:%M') AS AppointmentDateFormatted, a.reason AS Reason
FROM appointments a
JOIN patients p ON a.patientid = p.patientid
JOIN doctors d ON a.doctorid = d.doctorid
"""


@stored_dataset
def total_billed(s: Sources) -> DataFrame:
    """Exact total of amount per patient named on the bill; NULL patient is its own row."""
    return (
        s.bills()
        .groupBy(F.col("patientid").alias("PatientID"))
        .agg(F.sum("amount").alias("TotalBilled"))
    )


TOTAL_BILLED_SQL = """
SELECT patientid AS PatientID, sum(amount) AS TotalBilled
FROM (SELECT DISTINCT * FROM billing)
GROUP BY patientid
"""


@stored_dataset
def appointments_count(s: Sources) -> DataFrame:
    """Appointments per patientid, NULL and unknown patients included."""
    return s.appointments.groupBy(F.col("patientid").alias("PatientID")).agg(
        F.count(F.lit(1)).alias("AppointmentCount")
    )


APPOINTMENTS_COUNT_SQL = """
SELECT patientid AS PatientID, count(*) AS AppointmentCount FROM appointments GROUP BY patientid
"""


@stored_dataset
def hypertension_patients(s: Sources, condition: str = "Hypertension") -> DataFrame:
    """History records whose condition equals `condition` exactly (case and spaces matter).

    The equality is pushed into the Parquet scan, so row groups whose statistics exclude it are skipped.
    """
    h = s.medical_history
    return h.filter(h.condition == F.lit(condition)).select(
        h.historyid.alias("HistoryID"),
        h.patientid.alias("PatientID"),
        h.condition.alias("Condition"),
        h.diagnosisdate.alias("DiagnosisDate"),
        h.treatment.alias("Treatment"),
    )


HYPERTENSION_PATIENTS_SQL = """
SELECT historyid AS HistoryID, patientid AS PatientID, condition AS Condition,
       diagnosisdate AS DiagnosisDate, treatment AS Treatment
FROM medical_history WHERE condition = 'Hypertension'
"""


@stored_dataset
def average_billing(s: Sources) -> DataFrame:
    """Mean bill amount per appointmentid (NULL its own row), rounded to 6 places then to 2."""
    return (
        s.bills()
        .groupBy(F.col("appointmentid").alias("AppointmentID"))
        .agg(F.round(F.avg("amount"), 2).cast("decimal(11,2)").alias("AverageBillingAmount"))
    )


def _two_step_mean_sql(total_cents: str, n: str) -> str:
    """DuckDB text of a cents total / n rounded half away from zero to 6 places, then to 2 places."""
    micro = f"(sign({total_cents}) * ((abs({total_cents})::HUGEINT * 20000 + {n}) // (2 * {n})))"
    return f"(sign({micro}) * ((abs({micro}) * 2 + 10000) // 20000) / 100.0)::DECIMAL(11,2)"


AVERAGE_BILLING_SQL = f"""
SELECT appointmentid AS AppointmentID,
       {_two_step_mean_sql("sum((amount * 100)::BIGINT)", "count(*)")} AS AverageBillingAmount
FROM (SELECT DISTINCT * FROM billing)
GROUP BY appointmentid
"""


@stored_dataset
def max_min_billing(s: Sources) -> DataFrame:
    """Largest and smallest bill per patient on the bill; copies change nothing, so no de-duplication."""
    return s.billing.groupBy(F.col("patientid").alias("PatientID")).agg(
        F.max("amount").alias("MaxBillingAmount"), F.min("amount").alias("MinBillingAmount")
    )


MAX_MIN_BILLING_SQL = """
SELECT patientid AS PatientID, max(amount) AS MaxBillingAmount, min(amount) AS MinBillingAmount
FROM billing GROUP BY patientid
"""


@stored_dataset
def appointments_with_period(s: Sources) -> DataFrame:
    """Appointments with formatted start and AppointmentPeriod (Morning before 12:00, else Afternoon)."""
    return appointments_with_formatted_date(s).withColumn("AppointmentPeriod", day_period("AppointmentDate"))


APPOINTMENTS_WITH_PERIOD_SQL = """
SELECT appointmentid AS AppointmentID, patientid AS PatientID, doctorid AS DoctorID,
       appointmentdate AS AppointmentDate, reason AS Reason, enddate AS EndDate,
       strftime(appointmentdate, '%d-%m-%Y %H:%M') AS AppointmentDateFormatted,
       CASE WHEN hour(appointmentdate) < 12 THEN 'Morning' ELSE 'Afternoon' END AS AppointmentPeriod
FROM appointments
"""


@stored_dataset
def prescriptions_with_medication(s: Sources) -> DataFrame:
    """Prescriptions with the medication name; NULL or unknown medications drop the prescription."""
    m = distinct_medications(s.medications).select(
        F.col("medicationid").alias("m_id"), F.col("medicationname").alias("MedicationName")
    )
    rx = s.prescriptions
    return rx.join(m, rx.medicationid == F.col("m_id")).select(
        rx.prescriptionid.alias("PrescriptionID"),
        rx.patientid.alias("PatientID"),
        rx.doctorid.alias("DoctorID"),
        rx.medicationid.alias("MedicationID"),
        "MedicationName",
        rx.dosageinstructions.alias("DosageInstructions"),
        rx.prescriptiondate.alias("PrescriptionDate"),
    )


PRESCRIPTIONS_WITH_MEDICATION_SQL = """
SELECT rx.prescriptionid AS PrescriptionID, rx.patientid AS PatientID, rx.doctorid AS DoctorID,
       rx.medicationid AS MedicationID, m.medicationname AS MedicationName,
       rx.dosageinstructions AS DosageInstructions, rx.prescriptiondate AS PrescriptionDate
FROM prescriptions rx
JOIN (SELECT DISTINCT * FROM medications) m ON rx.medicationid = m.medicationid
"""


@stored_dataset
def condition_count(s: Sources) -> DataFrame:
    """History records with a patient per exact condition text, largest first (records, not patients)."""
    return (
        s.medical_history.groupBy(F.col("condition").alias("Condition"))
        .agg(F.count("patientid").alias("PatientCount"))
        .orderBy(F.col("PatientCount").desc(), F.col("Condition"))
    )


CONDITION_COUNT_SQL = """
SELECT condition AS Condition, count(patientid) AS PatientCount
FROM medical_history GROUP BY condition ORDER BY PatientCount DESC
"""


@stored_dataset
def billing_with_appointments(s: Sources) -> DataFrame:
    """Each distinct bill whose appointment exists, with the bill's and the appointment's patient."""
    b = s.bills()
    a = s.appointments.select(
        F.col("appointmentid").alias("a_id"),
        F.col("patientid").alias("AppointmentPatientID"),
        F.col("reason").alias("Reason"),
        day_period("appointmentdate").alias("AppointmentPeriod"),
    )
    return b.join(a, b.appointmentid == F.col("a_id")).select(
        b.billingid.alias("BillingID"),
        b.patientid.alias("BillingPatientID"),
        "AppointmentPatientID",
        b.appointmentid.alias("AppointmentID"),
        b.amount.alias("Amount"),
        b.billingdate.alias("BillingDate"),
        "Reason",
        "AppointmentPeriod",
    )


BILLING_WITH_APPOINTMENTS_SQL = """
SELECT b.billingid AS BillingID, b.patientid AS BillingPatientID, a.patientid AS AppointmentPatientID,
       b.appointmentid AS AppointmentID, b.amount AS Amount, b.billingdate AS BillingDate, a.reason AS Reason,
       CASE WHEN hour(a.appointmentdate) < 12 THEN 'Morning' ELSE 'Afternoon' END AS AppointmentPeriod
FROM (SELECT DISTINCT * FROM billing) b
JOIN appointments a ON b.appointmentid = a.appointmentid
"""


@stored_dataset
def treatments_count(s: Sources) -> DataFrame:
    """Treatments per patient, credited through the treatment's appointment; orphans dropped."""
    a = s.appointments.select(F.col("appointmentid").alias("a_id"), F.col("patientid").alias("PatientID"))
    return (
        s.treatments.select("appointmentid")
        .join(a, F.col("appointmentid") == F.col("a_id"))
        .groupBy("PatientID")
        .agg(F.count(F.lit(1)).alias("TotalTreatments"))
    )


TREATMENTS_COUNT_SQL = """
SELECT a.patientid AS PatientID, count(*) AS TotalTreatments
FROM treatments t JOIN appointments a ON t.appointmentid = a.appointmentid
GROUP BY a.patientid
"""


@stored_dataset
def doctor_medication_stats(s: Sources, with_names: bool = False) -> DataFrame:
    """Per prescribing doctorid (NULL and unknown included), over prescriptions of known medications.

    TotalMedications counts rows; AverageMedications is the mean MedicationID to 2 places (a mean of
    ids, as the warehouse has always defined it); MedicationsPerPatient is rows per distinct patient.
    The distinct count is exact and needs no Expand: rows are first combined per (doctor, patient),
    which also spreads a busy doctor over many reducers, then per doctor. `with_names` adds FullName
    and keeps known doctors only.
    """
    result = _doctor_medication_stats(s)
    return with_doctor_names(result, s) if with_names else result


def doctor_names(s: Sources) -> DataFrame:
    """Doctor id (as `d_id`) and FullName, for joining onto per-doctor aggregates (a catalog-sized side)."""
    return s.doctors.select(F.col("doctorid").alias("d_id"), full_name("firstname", "lastname").alias("FullName"))


def with_doctor_names(per_doctor: DataFrame, s: Sources) -> DataFrame:
    """A per-doctor result with FullName after DoctorID; rows of NULL or unknown doctors drop out."""
    named = per_doctor.join(doctor_names(s), per_doctor.DoctorID == F.col("d_id")).drop("d_id")
    return named.select("DoctorID", "FullName", *[c for c in per_doctor.columns if c != "DoctorID"])


def _doctor_medication_stats(s: Sources) -> DataFrame:
    per_patient = (
        prescriptions_with_medication(s)
        .groupBy("DoctorID", "PatientID")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("MedicationID").alias("id_sum"))
    )
    per_doctor = per_patient.groupBy("DoctorID").agg(
        F.sum("n").alias("TotalMedications"),
        F.sum("id_sum").alias("id_sum"),
        F.count("PatientID").alias("patients"),
    )
    return per_doctor.select(
        "DoctorID",
        "TotalMedications",
        ratio_half_away("id_sum", "TotalMedications", 2).alias("AverageMedications"),
        ratio_half_away("TotalMedications", "patients", 2).alias("MedicationsPerPatient"),
    )


def _ratio_sql(num: str, den: str, places: int = 2) -> str:
    """DuckDB text of num / den rounded half away from zero, exact on integers; NULL when den is 0."""
    scale = 10**places
    return (
        f"CASE WHEN ({den}) > 0 THEN sign({num}) * ((abs({num})::HUGEINT * {2 * scale} + ({den})) "
        f"// (2 * ({den}))) / {scale}.0 END"
    )


DOCTOR_MEDICATION_STATS_SQL = f"""
WITH pm AS (
  SELECT rx.patientid, rx.doctorid, rx.medicationid
  FROM prescriptions rx JOIN (SELECT DISTINCT * FROM medications) m ON rx.medicationid = m.medicationid
)
SELECT doctorid AS DoctorID, count(*) AS TotalMedications,
       {_ratio_sql("sum(medicationid)", "count(*)")} AS AverageMedications,
       {_ratio_sql("count(*)", "count(DISTINCT patientid)")} AS MedicationsPerPatient
FROM pm GROUP BY doctorid
"""


def total_treatments_per_patient(s: Sources) -> DataFrame:
    """Treatments per patient through appointments; the same dataset as `treatments_count`."""
    return treatments_count(s)


TOTAL_TREATMENTS_PER_PATIENT_SQL = TREATMENTS_COUNT_SQL

# The twelve datasets the warehouse stores, in build order.
WAREHOUSE_DATASETS = {
    "appointments_with_names": appointments_with_names,
    "total_billed": total_billed,
    "appointments_count": appointments_count,
    "hypertension_patients": hypertension_patients,
    "average_billing": average_billing,
    "max_min_billing": max_min_billing,
    "appointments_with_period": appointments_with_period,
    "prescriptions_with_medication": prescriptions_with_medication,
    "condition_count": condition_count,
    "billing_with_appointments": billing_with_appointments,
    "treatments_count": treatments_count,
    "doctor_medication_stats": doctor_medication_stats,
}
