"""Co-occurrence counts: medications prescribed to, and conditions recorded for, the same patients.

Both reduce their facts to distinct (patient, item) pairs first, which bounds any patient's rows by
the number of distinct items (a catalog for medications, a short list for conditions). The pair join
is an equi-join on the patient with the `a < b` order inside the join; adaptive skew handling splits a
patient partition that holds many items, and partial aggregation combines pair counts in each task
before the shuffle on the pair.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.functions.columns import distinct_medications
from clinicflow.sources.tables import Sources


def pair_counts(items: DataFrame, entity: str, item: str, min_count: int = 1) -> DataFrame:
    """For each unordered pair of different items, the distinct entities holding both (a < b)."""
    held = items.select(entity, item).filter(F.col(entity).isNotNull() & F.col(item).isNotNull()).distinct()
    left = held.select(F.col(entity).alias("e"), F.col(item).alias("a"))
    right = held.select(F.col(entity).alias("f"), F.col(item).alias("b"))
    pairs = left.join(right, (F.col("e") == F.col("f")) & (F.col("a") < F.col("b")))
    return pairs.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n")).filter(F.col("n") >= min_count)


def medication_co_prescription_pairs(s: Sources, min_patients: int = 2) -> DataFrame:
    """Pairs of known medication ids (smaller first) prescribed to at least `min_patients` patients."""
    known = distinct_medications(s.medications).select(F.col("medicationid").alias("m_id"))
    rx = s.prescriptions.select("patientid", "medicationid").join(
        known, F.col("medicationid") == F.col("m_id"), "left_semi"
    )
    return pair_counts(rx, "patientid", "medicationid", min_patients).select(
        F.col("a").alias("MedicationA"), F.col("b").alias("MedicationB"), F.col("n").alias("PatientCount")
    )


MEDICATION_CO_PRESCRIPTION_PAIRS_SQL = """
WITH h AS (
  SELECT DISTINCT rx.patientid, rx.medicationid FROM prescriptions rx
  WHERE rx.patientid IS NOT NULL AND rx.medicationid IN (SELECT medicationid FROM medications)
)
SELECT x.medicationid AS MedicationA, y.medicationid AS MedicationB, count(*) AS PatientCount
FROM h x JOIN h y ON x.patientid = y.patientid AND x.medicationid < y.medicationid
GROUP BY 1, 2 HAVING count(*) >= 2
"""


def condition_cooccurrence_pairs(s: Sources) -> DataFrame:
    """Pairs of exact condition texts (code-point order) recorded for the same patients."""
    return pair_counts(s.medical_history, "patientid", "condition", 1).select(
        F.col("a").alias("ConditionA"), F.col("b").alias("ConditionB"), F.col("n").alias("PatientCount")
    )


CONDITION_COOCCURRENCE_PAIRS_SQL = """
WITH h AS (SELECT DISTINCT patientid, condition FROM medical_history WHERE patientid IS NOT NULL)
SELECT x.condition AS ConditionA, y.condition AS ConditionB, count(*) AS PatientCount
FROM h x JOIN h y ON x.patientid = y.patientid AND x.condition < y.condition
GROUP BY 1, 2
"""
