"""The curated datasets and reports as SQL views that the catalog keeps.

A view's definition is stored as text, so any session that uses the catalog can query it by name, and it always
reads the tables as they are. Views live in the database that holds the eight tables and name both without a prefix.
With a Hive metastore they outlive the application; Spark's built-in catalog keeps them as long as it runs.
"""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.plans.jobs import write_together
from clinicflow.session import configure
from clinicflow.sources.schemas import TABLES
from clinicflow.sources.sinks import ensure_database, manifest, replace_view, table_sink
from clinicflow.sources.tables import Sources, conform


def _rounded_ratio(total: str, count: str) -> str:
    """total / count with two places, halves away from zero, worked out in whole numbers."""
    return (
        f"CAST(sign({total}) * ((CAST(abs({total}) AS DECIMAL(38, 0)) * 200 + {count}) DIV (2 * {count})) AS DOUBLE) / 100"
    )


# Views may read those above them.
VIEWS = {
    "patients_with_full_name": """
        SELECT patientid AS PatientID, firstname AS FirstName, lastname AS LastName, dateofbirth AS DateOfBirth,
               gender AS Gender, phone AS Phone, email AS Email, concat(firstname, ' ', lastname) AS FullName
        FROM patients""",
    "doctors_with_full_name": """
        SELECT doctorid AS DoctorID, firstname AS FirstName, lastname AS LastName, specialty AS Specialty,
               phone AS Phone, email AS Email, concat(firstname, ' ', lastname) AS FullName
        FROM doctors""",
    "patients_with_formatted_dob": """
        SELECT *, date_format(DateOfBirth, 'dd-MM-yyyy') AS DateOfBirthFormatted FROM patients_with_full_name""",
    "appointments_with_formatted_date": """
        SELECT appointmentid AS AppointmentID, patientid AS PatientID, doctorid AS DoctorID,
               appointmentdate AS AppointmentDate, reason AS Reason, enddate AS EndDate,
               date_format(appointmentdate, 'dd-MM-yyyy HH:mm') AS AppointmentDateFormatted
        FROM appointments""",
    "appointments_with_names": """
        SELECT a.AppointmentID, a.PatientID, p.FullName AS PatientName, d.FullName AS DoctorName,
               a.AppointmentDateFormatted, a.Reason
        FROM appointments_with_formatted_date a
        JOIN patients_with_full_name p ON a.PatientID = p.PatientID
        JOIN doctors_with_full_name d ON a.DoctorID = d.DoctorID""",
    "total_billed": """
        SELECT patientid AS PatientID, sum(amount) AS TotalBilled
        FROM (SELECT DISTINCT * FROM billing) GROUP BY patientid""",
    "appointments_count": """
        SELECT patientid AS PatientID, count(*) AS AppointmentCount FROM appointments GROUP BY patientid""",
    "hypertension_patients": """
        SELECT historyid AS HistoryID, patientid AS PatientID, condition AS Condition,
               diagnosisdate AS DiagnosisDate, treatment AS Treatment
        FROM medical_history WHERE condition = 'Hypertension'""",
    "average_billing": """
        SELECT appointmentid AS AppointmentID, CAST(round(avg(amount), 2) AS DECIMAL(11, 2)) AS AverageBillingAmount
        FROM (SELECT DISTINCT * FROM billing) GROUP BY appointmentid""",
    "max_min_billing": """
        SELECT patientid AS PatientID, max(amount) AS MaxBillingAmount, min(amount) AS MinBillingAmount
        FROM billing GROUP BY patientid""",
    "appointments_with_period": """
        SELECT *, CASE WHEN hour(AppointmentDate) < 12 THEN 'Morning' ELSE 'Afternoon' END AS AppointmentPeriod
        FROM appointments_with_formatted_date""",
    "prescriptions_with_medication": """
        SELECT r.prescriptionid AS PrescriptionID, r.patientid AS PatientID, r.doctorid AS DoctorID,
               r.medicationid AS MedicationID, m.medicationname AS MedicationName,
               r.dosageinstructions AS DosageInstructions, r.prescriptiondate AS PrescriptionDate
        FROM prescriptions r JOIN (SELECT DISTINCT * FROM medications) m ON r.medicationid = m.medicationid""",
    "condition_count": """
        SELECT condition AS Condition, count(patientid) AS PatientCount
        FROM medical_history GROUP BY condition ORDER BY PatientCount DESC""",
    "billing_with_appointments": """
        SELECT b.billingid AS BillingID, b.patientid AS BillingPatientID, a.PatientID AS AppointmentPatientID,
               b.appointmentid AS AppointmentID, b.amount AS Amount, b.billingdate AS BillingDate, a.Reason,
               a.AppointmentPeriod
        FROM (SELECT DISTINCT * FROM billing) b
        JOIN appointments_with_period a ON b.appointmentid = a.AppointmentID""",
    "treatments_count": """
        SELECT a.patientid AS PatientID, count(*) AS TotalTreatments
        FROM treatments t JOIN appointments a ON t.appointmentid = a.appointmentid
        GROUP BY a.patientid""",
    "doctor_medication_stats": f"""
        SELECT DoctorID, count(*) AS TotalMedications,
               CASE WHEN count(*) > 0 THEN {_rounded_ratio("sum(MedicationID)", "count(*)")} END AS AverageMedications,
               CASE WHEN count(DISTINCT PatientID) > 0
                    THEN {_rounded_ratio("count(*)", "count(DISTINCT PatientID)")} END AS MedicationsPerPatient
        FROM prescriptions_with_medication GROUP BY DoctorID""",
    "patient_appointment_summary": """
        SELECT n.AppointmentID, n.PatientID, n.PatientName, n.AppointmentDateFormatted, n.Reason, b.TotalBilled,
               c.AppointmentCount,
               CASE WHEN h.PatientID IS NULL THEN 'No Hypertension' ELSE 'Hypertension' END AS HypertensionStatus
        FROM appointments_with_names n
        JOIN total_billed b ON n.PatientID = b.PatientID
        JOIN appointments_count c ON n.PatientID = c.PatientID
        LEFT JOIN (SELECT DISTINCT PatientID FROM hypertension_patients) h ON n.PatientID = h.PatientID""",
    "doctor_performance_report": """
        SELECT DoctorID, TotalMedications AS TotalPrescriptions, AverageMedications AS AvgMedicationsPrescribed
        FROM doctor_medication_stats WHERE DoctorID IS NOT NULL""",
    "billing_analysis_report": """
        SELECT b.BillingPatientID AS PatientID, b.AppointmentID, b.Amount, b.BillingDate, b.Reason, b.AppointmentPeriod,
               a.AverageBillingAmount, m.MaxBillingAmount, m.MinBillingAmount
        FROM billing_with_appointments b
        JOIN average_billing a ON b.AppointmentID = a.AppointmentID
        JOIN max_min_billing m ON b.BillingPatientID = m.PatientID""",
    "condition_distribution_report": """
        SELECT Condition, PatientCount,
               CASE WHEN sum(PatientCount) OVER () > 0
                    THEN PatientCount * 100D / sum(PatientCount) OVER () END AS Percentage
        FROM condition_count""",
    "treatment_summary_report": """
        SELECT t.PatientID, t.TotalTreatments, a.AppointmentPeriod
        FROM appointments_with_period a JOIN treatments_count t ON a.PatientID = t.PatientID""",
}


def store_tables(sources: Sources, database: str, location: str | None = None) -> DataFrame:
    """Store the eight tables in the database, each replaced in full, and report the rows stored."""
    spark = sources.patients.sparkSession
    ensure_database(spark, database, location)

    def write(table: str):
        return table_sink(conform(sources.table(table), table, canonical=False), f"`{database}`.`{table}`", table)

    return manifest(spark, write_together(spark, write, TABLES))


def session_in(spark: SparkSession, database: str) -> SparkSession:
    """Another session of the same application that finds the database's tables and views by name."""
    session = configure(spark.newSession())
    session.catalog.setCurrentDatabase(database)
    return session


def define_views(spark: SparkSession, database: str, names: Iterable[str] = tuple(VIEWS)) -> None:
    """Define the named views in the database that `store_tables` filled, replacing those of the same names.

    A view needs those that it reads: define all, or those that it names first.
    """
    session = session_in(spark, database)
    for name in names:
        replace_view(session, name, VIEWS[name], persistent=True)


def count_view_rows(session: SparkSession, names: Iterable[str] = tuple(VIEWS)) -> DataFrame:
    """(ViewName, RowCount): the rows that each view of the session's database returns now."""
    counts = [
        session.table(name).agg(F.count(F.lit(1)).alias("RowCount")).select(F.lit(name).alias("ViewName"), "RowCount")
        for name in names
    ]
    return reduce(DataFrame.unionByName, counts)
