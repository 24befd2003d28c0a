"""Analytic views over the source tables and curated datasets.

Every view aggregates its fact table before joining a lookup, so a join sees one row per key on the
lookup side and the fact side is reduced first; exact sums stay in decimals and rounded means use
exact integer arithmetic.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import (
    above,
    as_date,
    duration_centiminutes,
    duration_minutes,
    ratio_half_away,
)
from clinicflow.operators.curated import (
    _ratio_sql,
    _two_step_mean_sql,
    appointments_count,
    appointments_with_names,
    billing_with_appointments,
    doctor_names,
    prescriptions_with_medication,
    total_billed,
    treatments_count,
    with_doctor_names,
)
from clinicflow.operators.joins import join_per_key
from clinicflow.sources.tables import Sources


def average_patient_age(s: Sources, as_of: dt.date | str | None = None) -> DataFrame:
    """One row: mean age in years (whole days lived / 365.25) on `as_of`, rounded after averaging.

    Mean of days/365.25 equals 4 * sum(days) / (1461 * n), which is rounded exactly. Birth dates after
    `as_of` give negative ages and take part. NULL when there are no patients.
    """
    days = F.datediff(as_date(as_of), F.col("dateofbirth"))
    totals = s.patients.agg(F.sum(days.cast("long")).alias("days"), F.count(F.lit(1)).alias("n"))
    return totals.select(ratio_half_away(F.col("days") * 4, F.col("n") * 1461, 2).alias("AverageAge"))


AVERAGE_PATIENT_AGE_SQL = f"""
SELECT {_ratio_sql("sum(date_diff('day', dateofbirth, DATE '2025-01-01')) * 4", "count(*) * 1461")} AS AverageAge
FROM patients
"""


def total_revenue_by_doctor(s: Sources) -> DataFrame:
    """Exact bill total per known doctor, reached through each bill's appointment."""
    b = s.bills().select("appointmentid", "amount")
    a = s.appointments.select(F.col("appointmentid").alias("a_id"), "doctorid")
    revenue = (
        b.join(a, F.col("appointmentid") == F.col("a_id"))
        .groupBy("doctorid")
        .agg(F.sum("amount").alias("TotalRevenue"))
    )
    return revenue.join(doctor_names(s), F.col("doctorid") == F.col("d_id")).select(
        F.col("d_id").alias("DoctorID"), "FullName", "TotalRevenue"
    )


TOTAL_REVENUE_BY_DOCTOR_SQL = """
SELECT d.doctorid AS DoctorID, d.firstname || ' ' || d.lastname AS FullName, sum(b.amount) AS TotalRevenue
FROM (SELECT DISTINCT * FROM billing) b
JOIN appointments a ON b.appointmentid = a.appointmentid
JOIN doctors d ON a.doctorid = d.doctorid
GROUP BY d.doctorid, d.firstname, d.lastname
"""


def average_treatments_per_appointment(s: Sources) -> DataFrame:
    """Each visit of a treated patient with that patient's treatments per appointment, 2 places."""
    visit_counts = appointments_count(s)
    per_patient = (
        treatments_count(s)
        .filter(F.col("PatientID").isNotNull())
        .join(visit_counts, "PatientID")
        .select(
            F.col("PatientID").alias("p_id"),
            ratio_half_away("TotalTreatments", "AppointmentCount", 2).alias("AvgTreatmentsPerAppointment"),
        )
    )
    a = s.appointments.select("appointmentid", "patientid")
    return join_per_key(a, per_patient, "patientid", "p_id", visit_counts, ["appointmentid"]).select(
        F.col("appointmentid").alias("AppointmentID"), "AvgTreatmentsPerAppointment"
    )


AVERAGE_TREATMENTS_PER_APPOINTMENT_SQL = f"""
WITH t AS (
  SELECT a.patientid, count(*) AS tt FROM treatments x JOIN appointments a ON x.appointmentid = a.appointmentid
  WHERE a.patientid IS NOT NULL GROUP BY a.patientid
), c AS (SELECT patientid, count(*) AS ac FROM appointments GROUP BY patientid)
SELECT a.appointmentid AS AppointmentID, {_ratio_sql("t.tt", "c.ac")} AS AvgTreatmentsPerAppointment
FROM appointments a JOIN t ON a.patientid = t.patientid JOIN c ON a.patientid = c.patientid
"""


def high_billing_patients(s: Sources, threshold: float | int | str = 1000) -> DataFrame:
    """Patients (NULL patient its own row) whose billed total is strictly above `threshold`."""
    return total_billed(s).filter(above(F.col("TotalBilled"), threshold))


HIGH_BILLING_PATIENTS_SQL = """
SELECT patientid AS PatientID, sum(amount) AS TotalBilled
FROM (SELECT DISTINCT * FROM billing) GROUP BY patientid HAVING sum(amount) > 1000
"""


def unique_medications_per_doctor(s: Sources, with_names: bool = False) -> DataFrame:
    """Distinct medication names (not ids) each doctorid prescribed; NULL and unknown doctors included
    (unless `with_names`, which adds FullName and keeps known doctors only).

    Exact distinct count in two grouping steps: (doctor, name) pairs, then names per doctor.
    """
    pairs = prescriptions_with_medication(s).groupBy("DoctorID", "MedicationName").agg(F.lit(1).alias("_one"))
    result = pairs.groupBy("DoctorID").agg(F.count("MedicationName").alias("UniqueMedications"))
    return with_doctor_names(result, s) if with_names else result


UNIQUE_MEDICATIONS_PER_DOCTOR_SQL = """
SELECT rx.doctorid AS DoctorID, count(DISTINCT m.medicationname) AS UniqueMedications
FROM prescriptions rx JOIN (SELECT DISTINCT * FROM medications) m ON rx.medicationid = m.medicationid
GROUP BY rx.doctorid
"""


def appointment_duration(s: Sources) -> DataFrame:
    """Each appointment's length in minutes (whole seconds / 60, 2 places); NULL end gives NULL."""
    a = s.appointments
    return a.select(
        a.appointmentid.alias("AppointmentID"),
        a.patientid.alias("PatientID"),
        a.doctorid.alias("DoctorID"),
        a.appointmentdate.alias("AppointmentDate"),
        a.enddate.alias("EndDate"),
        duration_minutes(a.appointmentdate, a.enddate).alias("DurationMinutes"),
    )


_SECONDS_SQL = "date_diff('second', appointmentdate, enddate)"

APPOINTMENT_DURATION_SQL = f"""
SELECT appointmentid AS AppointmentID, patientid AS PatientID, doctorid AS DoctorID,
       appointmentdate AS AppointmentDate, enddate AS EndDate,
       {_ratio_sql(_SECONDS_SQL, "60")} AS DurationMinutes
FROM appointments
"""


def billing_per_appointment_period(s: Sources) -> DataFrame:
    """Exact total and per-bill mean (6 then 2 places) of distinct bills by visit period."""
    return billing_with_appointments(s).groupBy("AppointmentPeriod").agg(
        F.sum("Amount").alias("TotalBilling"),
        F.round(F.avg("Amount"), 2).cast("decimal(11,2)").alias("AvgBilling"),
    )


BILLING_PER_APPOINTMENT_PERIOD_SQL = f"""
WITH bw AS (
  SELECT b.amount, CASE WHEN hour(a.appointmentdate) < 12 THEN 'Morning' ELSE 'Afternoon' END AS period
  FROM (SELECT DISTINCT * FROM billing) b JOIN appointments a ON b.appointmentid = a.appointmentid
)
SELECT period AS AppointmentPeriod, sum(amount) AS TotalBilling,
       {_two_step_mean_sql("sum((amount * 100)::BIGINT)", "count(*)")} AS AvgBilling
FROM bw GROUP BY period
"""


def patients_with_multiple_conditions(s: Sources, distinct: bool = False) -> DataFrame:
    """Patientids (NULL its own group) with more than one history record; repeats count twice.

    With `distinct`, a condition text recorded repeatedly counts once (more than one distinct condition).
    """
    h = s.medical_history
    if distinct:
        h = h.select("patientid", "condition").distinct()
    return (
        h.groupBy(F.col("patientid").alias("PatientID"))
        .agg(F.count(F.lit(1)).alias("ConditionCount"))
        .filter(F.col("ConditionCount") > 1)
    )


PATIENTS_WITH_MULTIPLE_CONDITIONS_SQL = """
SELECT patientid AS PatientID, count(*) AS ConditionCount FROM medical_history
GROUP BY patientid HAVING count(*) > 1
"""


def average_appointment_duration_by_doctor(s: Sources) -> DataFrame:
    """Mean of the 2-place durations per known doctor, rounded again to 2 places exactly."""
    a = s.appointments
    per_doctor = (
        a.select("doctorid", duration_centiminutes(a.appointmentdate, a.enddate).alias("cm"))
        .groupBy("doctorid")
        .agg(F.sum("cm").alias("cm_sum"), F.count("cm").alias("n"))
    )
    return per_doctor.join(doctor_names(s), F.col("doctorid") == F.col("d_id")).select(
        F.col("d_id").alias("DoctorID"), "FullName", ratio_half_away("cm_sum", F.col("n") * 100, 2).alias("AvgDuration")
    )


_CENTIMINUTES_SQL = (
    f"(sign({_SECONDS_SQL}) * ((abs({_SECONDS_SQL})::HUGEINT * 200 + 60) // 120))"
)

AVERAGE_APPOINTMENT_DURATION_BY_DOCTOR_SQL = f"""
WITH cm AS (SELECT doctorid, {_CENTIMINUTES_SQL} AS cm FROM appointments)
SELECT d.doctorid AS DoctorID, d.firstname || ' ' || d.lastname AS FullName,
       {_ratio_sql("sum(cm.cm)", "count(cm.cm) * 100")} AS AvgDuration
FROM cm JOIN doctors d ON cm.doctorid = d.doctorid
GROUP BY d.doctorid, d.firstname, d.lastname
"""


def appointments_by_doctor(s: Sources) -> DataFrame:
    """Appointments per doctorid, NULL and unknown doctors included."""
    return s.appointments.groupBy(F.col("doctorid").alias("DoctorID")).agg(
        F.count(F.lit(1)).alias("TotalAppointments")
    )


APPOINTMENTS_BY_DOCTOR_SQL = """
SELECT doctorid AS DoctorID, count(*) AS TotalAppointments FROM appointments GROUP BY doctorid
"""


def high_value_bills(s: Sources, threshold: float | int | str = 1000) -> DataFrame:
    """Distinct bills with amount strictly above `threshold`.

    The threshold filter runs first and reaches the Parquet scan; only the surviving rows are
    shuffled for de-duplication (copies share every value, so they pass or fail together).
    """
    b = s.billing.filter(above(F.col("amount"), threshold))
    return s.bills(b).select("billingid", "patientid", "appointmentid", "amount", "billingdate")


HIGH_VALUE_BILLS_SQL = """
SELECT DISTINCT billingid, patientid, appointmentid, amount, billingdate FROM billing WHERE amount > 1000
"""


def doctor_activity_summary(s: Sources) -> DataFrame:
    """Every doctor with appointment, prescription and treatment counts, 0 where idle.

    Each fact is counted per doctorid first; the doctor catalog then left-joins three small aggregates.
    """
    a = s.appointments
    visits = a.groupBy(F.col("doctorid").alias("v_doc")).agg(F.count(F.lit(1)).alias("TotalAppointments"))
    rx = s.prescriptions.groupBy(F.col("doctorid").alias("r_doc")).agg(F.count(F.lit(1)).alias("TotalPrescriptions"))
    tx = (
        s.treatments.select("appointmentid")
        .join(a.select(F.col("appointmentid").alias("a_id"), F.col("doctorid").alias("t_doc")),
              F.col("appointmentid") == F.col("a_id"))
        .groupBy("t_doc")
        .agg(F.count(F.lit(1)).alias("TotalTreatments"))
    )
    d = doctor_names(s)
    return (
        d.join(visits, d.d_id == F.col("v_doc"), "left")
        .join(rx, d.d_id == F.col("r_doc"), "left")
        .join(tx, d.d_id == F.col("t_doc"), "left")
        .select(
            F.col("d_id").alias("DoctorID"),
            "FullName",
            F.coalesce("TotalAppointments", F.lit(0)).alias("TotalAppointments"),
            F.coalesce("TotalPrescriptions", F.lit(0)).alias("TotalPrescriptions"),
            F.coalesce("TotalTreatments", F.lit(0)).alias("TotalTreatments"),
        )
    )


DOCTOR_ACTIVITY_SUMMARY_SQL = """
WITH v AS (SELECT doctorid, count(*) AS n FROM appointments GROUP BY doctorid),
     r AS (SELECT doctorid, count(*) AS n FROM prescriptions GROUP BY doctorid),
     t AS (SELECT a.doctorid, count(*) AS n FROM treatments x JOIN appointments a ON x.appointmentid = a.appointmentid
           GROUP BY a.doctorid)
SELECT d.doctorid AS DoctorID, d.firstname || ' ' || d.lastname AS FullName,
       coalesce(v.n, 0) AS TotalAppointments, coalesce(r.n, 0) AS TotalPrescriptions, coalesce(t.n, 0) AS TotalTreatments
FROM doctors d LEFT JOIN v ON d.doctorid = v.doctorid LEFT JOIN r ON d.doctorid = r.doctorid
LEFT JOIN t ON d.doctorid = t.doctorid
"""


def appointment_treatment_details(s: Sources) -> DataFrame:
    """Named visits with each of their treatments; an untreated visit appears once with NULL fields."""
    t = s.treatments.select(
        F.col("appointmentid").alias("t_appt"),
        F.col("treatmentid").alias("TreatmentID"),
        F.col("treatmentdescription").alias("TreatmentDescription"),
        F.col("treatmentdate").alias("TreatmentDate"),
    )
    named = appointments_with_names(s)
    return named.join(t, named.AppointmentID == F.col("t_appt"), "left").drop("t_appt")


APPOINTMENT_TREATMENT_DETAILS_SQL = """
WITH n AS (
  SELECT a.appointmentid, a.patientid, p.firstname || ' ' || p.lastname AS pn, d.firstname || ' ' || d.lastname AS dn,
         strftime(a.appointmentdate, '%d-%m-%Y %H:%M') AS f, a.reason
  FROM appointments a JOIN patients p ON a.patientid = p.patientid JOIN doctors d ON a.doctorid = d.doctorid
)
SELECT n.appointmentid AS AppointmentID, n.patientid AS PatientID, n.pn AS PatientName, n.dn AS DoctorName,
       n.f AS AppointmentDateFormatted, n.reason AS Reason, t.treatmentid AS TreatmentID,
       t.treatmentdescription AS TreatmentDescription, t.treatmentdate AS TreatmentDate
FROM n LEFT JOIN treatments t ON n.appointmentid = t.appointmentid
"""


def revenue_statistics(s: Sources) -> DataFrame:
    """One row over distinct bills: count, exact total, mean (6 then 2 places), min and max."""
    return s.bills().agg(
        F.count(F.lit(1)).alias("BillCount"),
        F.sum("amount").alias("TotalBilling"),
        F.round(F.avg("amount"), 2).cast("decimal(11,2)").alias("AvgBilling"),
        F.min("amount").alias("MinBilling"),
        F.max("amount").alias("MaxBilling"),
    )


REVENUE_STATISTICS_SQL = f"""
SELECT count(*) AS BillCount, sum(amount) AS TotalBilling,
       {_two_step_mean_sql("sum((amount * 100)::BIGINT)", "count(*)")} AS AvgBilling,
       min(amount) AS MinBilling, max(amount) AS MaxBilling
FROM (SELECT DISTINCT * FROM billing)
"""


def highest_billing_patient(s: Sources, k: int = 1) -> DataFrame:
    """The k patients with the largest billed totals; the lower PatientID wins a tie.

    `orderBy(...).limit(k)` plans as a per-partition top-k followed by one merge of k rows per task,
    so no full sort or single-task gather of the totals happens.
    """
    top = (
        total_billed(s)
        .filter(F.col("PatientID").isNotNull())
        .orderBy(F.col("TotalBilled").desc(), F.col("PatientID").asc())
        .limit(k)
    )
    rank = F.row_number().over(Window.orderBy(F.col("TotalBilled").desc(), F.col("PatientID").asc()))
    return top.select("PatientID", "TotalBilled", rank.alias("Rank"))


HIGHEST_BILLING_PATIENT_SQL = """
SELECT patientid AS PatientID, sum(amount) AS TotalBilled,
       CAST(row_number() OVER (ORDER BY sum(amount) DESC, patientid) AS INTEGER) AS Rank
FROM (SELECT DISTINCT * FROM billing) WHERE patientid IS NOT NULL
GROUP BY patientid ORDER BY TotalBilled DESC, PatientID LIMIT 1
"""


def condition_trends(s: Sources) -> DataFrame:
    """Records with a patient per exact condition text and calendar year of diagnosis."""
    h = s.medical_history
    return h.groupBy(h.condition.alias("Condition"), F.year(h.diagnosisdate).alias("DiagnosisYear")).agg(
        F.count("patientid").alias("PatientCount")
    )


CONDITION_TRENDS_SQL = """
SELECT condition AS Condition, CAST(year(diagnosisdate) AS INTEGER) AS DiagnosisYear, count(patientid) AS PatientCount
FROM medical_history GROUP BY condition, year(diagnosisdate)
"""
