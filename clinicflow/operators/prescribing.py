"""Prescribing analytics: side effects, interrupted treatments and many medications at once."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import distinct_medications
from clinicflow.sources.tables import Sources


def medication_side_effect_counts(s: Sources) -> DataFrame:
    """Each side effect named in the catalog (comma-separated lists split, outer spaces trimmed, empty
    entries ignored, text otherwise exact) with the distinct medications listing it and the
    prescriptions of those medications.

    The split runs over the catalog, which never grows with activity; prescriptions are counted per
    medication first (partial aggregation), so the join meets one row per medication.
    """
    effects = (
        distinct_medications(s.medications)
        .select("medicationid", F.explode(F.split("sideeffects", ",")).alias("raw"))
        .select("medicationid", F.trim("raw").alias("SideEffect"))
        .filter(F.col("SideEffect") != "")
        .distinct()
    )
    per_medication = s.prescriptions.groupBy(F.col("medicationid").alias("rx_med")).agg(
        F.count(F.lit(1)).alias("rx")
    )
    return (
        effects.join(per_medication, effects.medicationid == F.col("rx_med"), "left")
        .groupBy("SideEffect")
        .agg(
            F.count(F.lit(1)).alias("Medications"),
            F.coalesce(F.sum("rx"), F.lit(0)).cast("long").alias("Prescriptions"),
        )
    )


MEDICATION_SIDE_EFFECT_COUNTS_SQL = """
WITH e AS (
  SELECT DISTINCT medicationid, trim(x) AS effect
  FROM (SELECT DISTINCT * FROM medications), unnest(string_split(sideeffects, ',')) t(x)
  WHERE trim(x) <> ''
), r AS (SELECT medicationid, count(*) AS n FROM prescriptions GROUP BY medicationid)
SELECT e.effect AS SideEffect, count(*) AS Medications, coalesce(sum(r.n), 0) AS Prescriptions
FROM e LEFT JOIN r ON e.medicationid = r.medicationid GROUP BY e.effect
"""


def medication_adherence_gaps(prescriptions: DataFrame, courses: DataFrame) -> DataFrame:
    """Prescriptions whose course ended before the patient's next prescription of the same medication.

    `courses` holds (prescriptionid, coursedays). Of a day's courses the longest counts; one that is missing
    or below 1 is unknown, and a day without a known course opens no gap. Rows are reduced to one per
    patient, medication and day before they are ordered.
    """
    known = courses.filter(F.col("coursedays") >= 1).select(F.col("prescriptionid").alias("c_id"), "coursedays")
    days = (
        prescriptions.filter(F.col("patientid").isNotNull() & F.col("medicationid").isNotNull())
        .join(known, F.col("prescriptionid") == F.col("c_id"), "left")
        .groupBy("patientid", "medicationid", "prescriptiondate")
        .agg(F.max("coursedays").alias("CourseDays"))
    )
    following = F.lead("prescriptiondate").over(Window.partitionBy("patientid", "medicationid").orderBy("prescriptiondate"))
    gap = F.datediff("NextPrescriptionDate", "prescriptiondate") - F.col("CourseDays")
    return days.withColumn("NextPrescriptionDate", following).withColumn("GapDays", gap).filter(F.col("GapDays") > 0).select(
        F.col("patientid").alias("PatientID"),
        F.col("medicationid").alias("MedicationID"),
        F.col("prescriptiondate").alias("PrescriptionDate"),
        "CourseDays",
        "NextPrescriptionDate",
        "GapDays",
    )


MEDICATION_ADHERENCE_GAPS_SQL = """
WITH d AS (
  SELECT r.patientid, r.medicationid, r.prescriptiondate AS d, max(CASE WHEN c.coursedays >= 1 THEN c.coursedays END) AS n
  FROM prescriptions r LEFT JOIN prescription_courses c ON r.prescriptionid = c.prescriptionid
  WHERE r.patientid IS NOT NULL AND r.medicationid IS NOT NULL GROUP BY ALL
), o AS (SELECT *, lead(d) OVER (PARTITION BY patientid, medicationid ORDER BY d) AS f FROM d)
SELECT patientid AS PatientID, medicationid AS MedicationID, d AS PrescriptionDate, n AS CourseDays,
       f AS NextPrescriptionDate, date_diff('day', d, f) - n AS GapDays
FROM o WHERE date_diff('day', d, f) > n
"""


def polypharmacy_periods(prescriptions: DataFrame, courses: DataFrame, min_medications: int = 5) -> DataFrame:
    """The longest runs of days on which a patient was on `min_medications` or more different medications.

    `courses` holds (prescriptionid, coursedays); courses of 1 to 365 days count. Courses of one medication
    that touch or overlap are first merged, so that each counts once a day; then each patient's starts and
    ends are summed per day. What is ordered per patient is bounded by days and medications, not by rows.
    """
    known = courses.filter(F.col("coursedays").between(1, 365)).select(F.col("prescriptionid").alias("c_id"), "coursedays")
    covers = (
        prescriptions.filter(F.col("patientid").isNotNull() & F.col("medicationid").isNotNull())
        .join(known, F.col("prescriptionid") == F.col("c_id"))
        .groupBy("patientid", "medicationid", F.col("prescriptiondate").alias("from"))
        .agg(F.max(F.date_add("prescriptiondate", F.col("coursedays"))).alias("to"))
    )
    per_medication = Window.partitionBy("patientid", "medicationid").orderBy("from")
    covered = F.max("to").over(per_medication.rowsBetween(Window.unboundedPreceding, -1))
    fresh = F.when(F.col("from") <= covered, 0).otherwise(1)
    merged = (
        covers.withColumn("fresh", fresh)
        .withColumn("run", F.sum("fresh").over(per_medication))
        .groupBy("patientid", "medicationid", "run")
        .agg(F.min("from").alias("from"), F.max("to").alias("to"))
    )
    change = F.array(
        F.struct(F.col("from").alias("day"), F.lit(1).alias("by")), F.struct(F.col("to").alias("day"), F.lit(-1).alias("by"))
    )
    changes = merged.select("patientid", F.explode(change).alias("x")).groupBy("patientid", "x.day").agg(F.sum("x.by").alias("by"))
    in_order = Window.partitionBy("patientid").orderBy("day")
    counted = changes.select(
        "patientid", "day", F.lead("day").over(in_order).alias("until"), F.sum("by").over(in_order).alias("medications")
    )
    enough = F.col("medications") >= min_medications
    opens = F.when(enough & ~F.coalesce(F.lag(enough).over(in_order), F.lit(False)), 1).otherwise(0)
    periods = counted.withColumn("opens", opens).withColumn("period", F.sum("opens").over(in_order)).filter(enough)
    return periods.groupBy(F.col("patientid").alias("PatientID"), "period").agg(
        F.min("day").alias("PeriodStart"),
        F.date_sub(F.max("until"), 1).alias("PeriodEnd"),
        F.max("medications").alias("MaxMedications"),
    ).drop("period")


POLYPHARMACY_PERIODS_SQL = """
WITH days AS (
  SELECT DISTINCT r.patientid AS p, r.medicationid AS m,
         unnest(generate_series(r.prescriptiondate, r.prescriptiondate + (c.coursedays - 1), INTERVAL 1 DAY))::DATE AS d
  FROM prescriptions r JOIN prescription_courses c ON r.prescriptionid = c.prescriptionid
  WHERE r.patientid IS NOT NULL AND r.medicationid IS NOT NULL AND c.coursedays BETWEEN 1 AND 365
), n AS (SELECT p, d, count(*) AS n FROM days GROUP BY p, d HAVING count(*) >= 5),
g AS (SELECT *, d - (row_number() OVER (PARTITION BY p ORDER BY d))::INTEGER AS g FROM n)
SELECT p AS PatientID, min(d) AS PeriodStart, max(d) AS PeriodEnd, max(n) AS MaxMedications FROM g GROUP BY p, g
"""
