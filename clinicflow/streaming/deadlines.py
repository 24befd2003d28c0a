"""Streams that report what did not happen in time: visits without a bill, patients not seen again.

Both wait for the other stream with a join whose rows fall due as time goes on. Time is the day that all streams have
reached; it moves with any arrival, so a report needs no new row of the visit or patient that it is about. Rows of
one day may come in any order and in several files. Every report is written once, also after a restart.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.streaming.runner import append_to_files, table_stream

# Dates are midnights. A day is over once a later one has begun: what falls due earlier than this before it is reported.
WAIT = "23 hours"

STREAM_UNBILLED_VISITS_SQL = """
WITH today AS (SELECT least((SELECT max(appointmentdate)::DATE FROM appointments), (SELECT max(billingdate) FROM billing)) AS day)
SELECT a.appointmentid AS AppointmentID, a.patientid AS PatientID, a.doctorid AS DoctorID,
       a.appointmentdate AS AppointmentDate, (a.appointmentdate::DATE + 14)::DATE AS DueDate
FROM appointments a, today
WHERE a.appointmentdate::DATE + 14 < today.day
  AND (SELECT max(billingdate) FROM billing) IS NOT NULL
  AND NOT EXISTS (SELECT 1 FROM billing b WHERE b.appointmentid = a.appointmentid AND b.billingdate <= a.appointmentdate::DATE + 14)
"""

STREAM_OVERDUE_FOLLOWUPS_SQL = """
WITH today AS (
  SELECT least(a.day, p.day) AS day FROM (SELECT max(appointmentdate)::DATE AS day FROM appointments) a,
         (SELECT max(prescriptiondate) AS day FROM prescriptions) p WHERE a.day IS NOT NULL AND p.day IS NOT NULL
), seen AS (
  SELECT DISTINCT patientid, appointmentdate::DATE AS day FROM appointments UNION SELECT patientid, prescriptiondate FROM prescriptions
), followed AS (
  SELECT patientid, day, lead(day) OVER (PARTITION BY patientid ORDER BY day) AS next FROM seen
)
SELECT DISTINCT p.patientid AS PatientID, p.prescriptiondate AS PrescriptionDate, (p.prescriptiondate + 180)::DATE AS DueDate
FROM prescriptions p JOIN followed f ON f.patientid = p.patientid AND f.day = p.prescriptiondate, today
WHERE p.prescriptiondate + 180 < today.day AND (f.next IS NULL OR f.next > p.prescriptiondate + 180)
"""


def _day(column: str) -> Column:
    return F.to_date(column).cast("timestamp")


def stream_unbilled_visits(
    spark: SparkSession,
    visits: str,
    bills: str,
    out: str,
    days: int = 14,
    visit_glob: str | None = None,
    bill_glob: str | None = None,
) -> DataFrame:
    """Every visit for which no bill was made within `days` days, once that time is over.

    `visits` and `bills` are folders of arriving Parquet files, of which the globs select some; both streams come in
    order of their dates. A bill made before the visit counts too, so the dates of bills stay in the stream's state.
    """
    waiting = (
        table_stream(spark, visits, "appointments", visit_glob)
        .select("appointmentid", "patientid", "doctorid", "appointmentdate", _day("appointmentdate").alias("visited"))
        .withWatermark("visited", WAIT)
    )
    billed = (
        table_stream(spark, bills, "billing", bill_glob)
        .filter(F.col("appointmentid").isNotNull())
        .select(F.col("appointmentid").alias("billed_visit"), _day("billingdate").alias("billed"))
        .withWatermark("billed", WAIT)
    )
    in_time = (F.col("appointmentid") == F.col("billed_visit")) & F.expr(f"billed <= visited + INTERVAL {days} DAYS")
    unbilled = (
        waiting.join(billed, in_time, "left")
        .filter(F.col("billed_visit").isNull())
        .select(
            F.col("appointmentid").alias("AppointmentID"),
            F.col("patientid").alias("PatientID"),
            F.col("doctorid").alias("DoctorID"),
            F.col("appointmentdate").alias("AppointmentDate"),
            F.date_add(F.to_date("appointmentdate"), days).alias("DueDate"),
        )
    )
    append_to_files(unbilled, f"{out}/result", f"{out}/_checkpoint")
    return spark.read.schema(unbilled.schema).parquet(f"{out}/result")


def stream_overdue_followups(
    spark: SparkSession,
    prescriptions: str,
    visits: str,
    out: str,
    days: int = 180,
    prescription_glob: str | None = None,
    visit_glob: str | None = None,
) -> DataFrame:
    """An alert for each patient's prescription day after which the patient wasn't seen for `days` days.

    A visit or another prescription on a later day stops it. The stream remembers one row for each patient and day, of
    the last `days` days only, so busy patients cost no more than the calendar allows.
    """

    def seen(table: str, date: str, patient: str, day: str) -> DataFrame:
        arriving = (prescriptions, prescription_glob) if table == "prescriptions" else (visits, visit_glob)
        return (
            table_stream(spark, arriving[0], table, arriving[1])
            .filter(F.col("patientid").isNotNull())
            .select(F.col("patientid").alias(patient), _day(date).alias(day))
            .withWatermark(day, WAIT)
            .dropDuplicates([patient, day])
        )

    due = seen("prescriptions", "prescriptiondate", "patient", "prescribed")
    again = seen("appointments", "appointmentdate", "seen_patient", "seen").unionByName(
        seen("prescriptions", "prescriptiondate", "seen_patient", "seen")
    )
    in_time = (
        (F.col("patient") == F.col("seen_patient"))
        & (F.col("seen") > F.col("prescribed"))
        & F.expr(f"seen <= prescribed + INTERVAL {days} DAYS")
    )
    overdue = (
        due.join(again, in_time, "left")
        .filter(F.col("seen_patient").isNull())
        .select(
            F.col("patient").alias("PatientID"),
            F.to_date("prescribed").alias("PrescriptionDate"),
            F.date_add(F.to_date("prescribed"), days).alias("DueDate"),
        )
    )
    append_to_files(overdue, f"{out}/result", f"{out}/_checkpoint")
    return spark.read.schema(overdue.schema).parquet(f"{out}/result")
