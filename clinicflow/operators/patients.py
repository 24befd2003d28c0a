"""Patient analytics: one-row profiles, timelines, repeated registrations and identity clusters."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import distinct_medications, full_name
from clinicflow.operators.curated import treatments_count
from clinicflow.session import checkpoint_root
from clinicflow.sources.tables import Sources


def patient_profile(s: Sources) -> DataFrame:
    """One row per patient: visits, first and last visit, billed total, treatments, prescriptions and
    distinct conditions; counts are 0, never NULL.

    Every fact is aggregated per patient first, so each left join meets exactly one row per patient
    and all joins share the patient-id partitioning.
    """
    visits = s.appointments.groupBy(F.col("patientid").alias("v_id")).agg(
        F.count(F.lit(1)).alias("AppointmentCount"),
        F.min("appointmentdate").alias("FirstVisit"),
        F.max("appointmentdate").alias("LastVisit"),
    )
    billed = s.bills().groupBy(F.col("patientid").alias("b_id")).agg(
        F.sum("amount").alias("TotalBilled")
    )
    treated = treatments_count(s).select(F.col("PatientID").alias("t_id"), F.col("TotalTreatments").alias("tc"))
    rx = s.prescriptions.groupBy(F.col("patientid").alias("r_id")).agg(F.count(F.lit(1)).alias("rc"))
    conditions = (
        s.medical_history.groupBy("patientid", "condition")
        .agg(F.lit(1).alias("_one"))
        .groupBy(F.col("patientid").alias("c_id"))
        .agg(F.count(F.lit(1)).alias("cc"))
    )
    p = s.patients.select("patientid", full_name("firstname", "lastname").alias("FullName"))
    joined = (
        p.join(visits, p.patientid == F.col("v_id"), "left")
        .join(billed, p.patientid == F.col("b_id"), "left")
        .join(treated, p.patientid == F.col("t_id"), "left")
        .join(rx, p.patientid == F.col("r_id"), "left")
        .join(conditions, p.patientid == F.col("c_id"), "left")
    )
    return joined.select(
        F.col("patientid").alias("PatientID"),
        "FullName",
        F.coalesce("AppointmentCount", F.lit(0)).alias("AppointmentCount"),
        "FirstVisit",
        "LastVisit",
        "TotalBilled",
        F.coalesce("tc", F.lit(0)).alias("TreatmentCount"),
        F.coalesce("rc", F.lit(0)).alias("PrescriptionCount"),
        F.coalesce("cc", F.lit(0)).alias("ConditionCount"),
    )


PATIENT_PROFILE_SQL = """
WITH v AS (SELECT patientid, count(*) AS n, min(appointmentdate) AS f, max(appointmentdate) AS l FROM appointments GROUP BY patientid),
b AS (SELECT patientid, sum(amount) AS t FROM (SELECT DISTINCT * FROM billing) GROUP BY patientid),
t AS (SELECT a.patientid, count(*) AS n FROM treatments x JOIN appointments a ON x.appointmentid = a.appointmentid GROUP BY a.patientid),
r AS (SELECT patientid, count(*) AS n FROM prescriptions GROUP BY patientid),
c AS (SELECT patientid, count(DISTINCT condition) AS n FROM medical_history GROUP BY patientid)
SELECT p.patientid AS PatientID, p.firstname || ' ' || p.lastname AS FullName, coalesce(v.n, 0) AS AppointmentCount,
       v.f AS FirstVisit, v.l AS LastVisit, b.t AS TotalBilled, coalesce(t.n, 0) AS TreatmentCount,
       coalesce(r.n, 0) AS PrescriptionCount, coalesce(c.n, 0) AS ConditionCount
FROM patients p LEFT JOIN v ON p.patientid = v.patientid LEFT JOIN b ON p.patientid = b.patientid
LEFT JOIN t ON p.patientid = t.patientid LEFT JOIN r ON p.patientid = r.patientid LEFT JOIN c ON p.patientid = c.patientid
"""


def strip_space(c: Column) -> Column:
    """Remove leading and trailing white space (spaces, tabs, line breaks)."""
    return F.regexp_replace(c, r"^\s+|\s+$", "")


def identity_columns(p: DataFrame) -> list[Column]:
    """Normalized first name, last name (outer space removed, lower case) and birth date."""
    return [
        F.lower(strip_space(F.col("firstname"))).alias("k_first"),
        F.lower(strip_space(F.col("lastname"))).alias("k_last"),
        F.col("dateofbirth").alias("k_dob"),
    ]


def duplicate_patient_candidates(s: Sources) -> DataFrame:
    """Patients sharing normalized first name, last name and birth date with another patientid.

    Group sizes and roots are computed by aggregation (partial, skew-safe) and joined back to members;
    no group is gathered into one task.
    """
    members = (
        s.patients.filter(F.col("firstname").isNotNull() & F.col("lastname").isNotNull())
        .select("patientid", *identity_columns(s.patients))
        .distinct()
    )
    groups = (
        members.groupBy("k_first", "k_last", "k_dob")
        .agg(F.count(F.lit(1)).alias("GroupSize"), F.min("patientid").alias("GroupPatientID"))
        .filter(F.col("GroupSize") >= 2)
    )
    return members.join(groups, ["k_first", "k_last", "k_dob"]).select(
        F.col("patientid").alias("PatientID"), "GroupPatientID", "GroupSize"
    )


DUPLICATE_PATIENT_CANDIDATES_SQL = r"""
WITH m AS (
  SELECT DISTINCT patientid, lower(regexp_replace(firstname, '^\s+|\s+$', '', 'g')) AS f,
         lower(regexp_replace(lastname, '^\s+|\s+$', '', 'g')) AS l, dateofbirth AS d
  FROM patients WHERE firstname IS NOT NULL AND lastname IS NOT NULL
), g AS (SELECT f, l, d, count(*) AS n, min(patientid) AS r FROM m GROUP BY f, l, d HAVING count(*) >= 2)
SELECT m.patientid AS PatientID, g.r AS GroupPatientID, g.n AS GroupSize FROM m JOIN g USING (f, l, d)
"""


def _star_edges(p: DataFrame, key: Column) -> DataFrame:
    """Link every patient holding a non-empty `key` to the smallest patientid holding the same key.

    One edge per member (a star), never one per pair of members.
    """
    keyed = p.select("patientid", key.alias("key")).filter(F.col("key").isNotNull() & (F.col("key") != ""))
    roots = keyed.groupBy("key").agg(F.min("patientid").alias("root"))
    return keyed.join(roots, "key").filter(F.col("patientid") != F.col("root")).select(
        F.col("patientid").alias("a"), F.col("root").alias("b")
    )


def connected_components(edges: DataFrame, max_rounds: int = 100) -> DataFrame:
    """(node, label) where label is the smallest node of the node's connected component.

    Edges (a, b) are undirected. Each round offers every node its neighbours' labels (one join keyed by
    node), keeps the smallest (a grouped min with partial aggregation), lets every node jump to its
    label's label, and marks the nodes whose label dropped. The round is checkpointed to the shared checkpoint folder, so lineage stays one round deep
    and a lost executor recomputes at most one round; the convergence test then reads the checkpoint
    (no further shuffle). Stops when no label changes.
    """
    spark = edges.sparkSession
    checkpoint_root(spark)
    directions = F.array(
        F.struct(F.col("a").alias("a"), F.col("b").alias("b")), F.struct(F.col("b").alias("a"), F.col("a").alias("b"))
    )
    both = edges.select(F.explode(directions).alias("e")).select("e.a", "e.b")
    both = both.filter(F.col("a") != F.col("b")).distinct().checkpoint()
    labels = both.groupBy(F.col("a").alias("node")).agg(F.least(F.col("node"), F.min("b")).alias("label"))
    labels = labels.checkpoint()
    for _ in range(max_rounds):
        offered = (
            both.join(labels, both.a == labels.node)
            .groupBy(F.col("b").alias("o_node"))
            .agg(F.min("label").alias("offered"))
        )
        propagated = labels.join(offered, labels.node == F.col("o_node"), "left").select(
            "node",
            F.col("label").alias("before"),
            F.least("label", F.coalesce("offered", "label")).alias("label"),
        )
        # Pointer jumping: a node also takes its label's own label (same component, never larger),
        # so a long chain of links settles in a logarithmic number of rounds instead of its length.
        target = propagated.select(F.col("node").alias("t_node"), F.col("label").alias("t_label"))
        updated = (
            propagated.join(target, propagated.label == F.col("t_node"), "left")
            .select(
                "node",
                F.least("label", F.coalesce("t_label", "label")).alias("label"),
                "before",
            )
            .withColumn("dropped", F.col("label") < F.col("before"))
            .drop("before")
            .checkpoint()
        )
        labels = updated.select("node", "label")
        if updated.filter(F.col("dropped")).limit(1).count() == 0:
            return labels
    raise RuntimeError(f"components did not settle in {max_rounds} rounds")


def patient_identity_clusters(s: Sources) -> DataFrame:
    """Every patient with ClusterID (smallest patientid of its cluster) and ClusterSize.

    Patients link through a shared e-mail (outer space removed, case ignored), a shared phone (outer
    space removed) or equal normalized name and birth date; clusters are the connected groups of links.
    """
    p = s.patients
    identity = F.when(
        (strip_space(F.col("firstname")) != "") & (strip_space(F.col("lastname")) != "") & p.dateofbirth.isNotNull(),
        F.concat_ws(
            "\u0001",
            F.lower(strip_space(F.col("firstname"))),
            F.lower(strip_space(F.col("lastname"))),
            F.col("dateofbirth").cast("string"),
        ),
    )
    edges = (
        _star_edges(p, F.lower(strip_space(F.col("email"))))
        .unionByName(_star_edges(p, strip_space(F.col("phone"))))
        .unionByName(_star_edges(p, identity))
    )
    labels = connected_components(edges)
    clustered = (
        p.select("patientid")
        .distinct()
        .join(labels, F.col("patientid") == F.col("node"), "left")
        .select("patientid", F.coalesce("label", "patientid").alias("ClusterID"))
    )
    sizes = clustered.groupBy(F.col("ClusterID").alias("c_id")).agg(F.count(F.lit(1)).alias("ClusterSize"))
    return clustered.join(sizes, F.col("ClusterID") == F.col("c_id")).select(
        F.col("patientid").alias("PatientID"), "ClusterID", "ClusterSize"
    )


PATIENT_IDENTITY_CLUSTERS_SQL = r"""
WITH RECURSIVE p AS (
  SELECT DISTINCT patientid,
         nullif(lower(regexp_replace(email, '^\s+|\s+$', '', 'g')), '') AS em,
         nullif(regexp_replace(phone, '^\s+|\s+$', '', 'g'), '') AS ph,
         CASE WHEN regexp_replace(firstname, '^\s+|\s+$', '', 'g') <> ''
               AND regexp_replace(lastname, '^\s+|\s+$', '', 'g') <> '' AND dateofbirth IS NOT NULL THEN
           lower(regexp_replace(firstname, '^\s+|\s+$', '', 'g')) || chr(1) ||
           lower(regexp_replace(lastname, '^\s+|\s+$', '', 'g')) || chr(1) || CAST(dateofbirth AS VARCHAR) END AS idk
  FROM patients
), e AS (
  SELECT x.patientid AS a, y.patientid AS b FROM p x JOIN p y
    ON x.patientid <> y.patientid AND (x.em = y.em OR x.ph = y.ph OR x.idk = y.idk)
), cc(node, label) AS (
  SELECT patientid, patientid FROM p
  UNION
  SELECT e.b, cc.label FROM cc JOIN e ON cc.node = e.a
), l AS (SELECT node, min(label) AS label FROM cc GROUP BY node)
SELECT node AS PatientID, label AS ClusterID, count(*) OVER (PARTITION BY label) AS ClusterSize FROM l
"""


def patient_timeline(s: Sources) -> DataFrame:
    """Each patient's diagnoses, visits, treatments, prescriptions and bills, numbered in order of date.

    On one day events come in that order of types, then by id. A treatment belongs to its visit's patient.
    Numbering never gathers a patient in one task: events are numbered within each day, and a day starts
    from the number of events on the patient's earlier days.
    """
    visits = s.appointments.select(F.col("appointmentid").alias("a_id"), F.col("patientid").alias("visitor"))
    treated = s.treatments.join(visits, F.col("appointmentid") == F.col("a_id"))
    names = distinct_medications(s.medications).select(F.col("medicationid").alias("m_id"), "medicationname")
    prescribed = s.prescriptions.join(names, F.col("medicationid") == F.col("m_id"), "left")
    kinds = [
        ("Diagnosis", s.medical_history, "patientid", "diagnosisdate", "historyid", "condition"),
        ("Appointment", s.appointments, "patientid", "appointmentdate", "appointmentid", "reason"),
        ("Treatment", treated, "visitor", "treatmentdate", "treatmentid", "treatmentdescription"),
        ("Prescription", prescribed, "patientid", "prescriptiondate", "prescriptionid", "medicationname"),
        ("Bill", s.bills(), "patientid", "billingdate", "billingid", "amount"),
    ]
    events = reduce(
        DataFrame.unionByName,
        [
            rows.filter(F.col(patient).isNotNull()).select(
                F.col(patient).alias("PatientID"),
                F.to_date(date).alias("EventDate"),
                F.lit(rank).alias("rank"),
                F.lit(kind).alias("EventType"),
                F.col(key).alias("EventID"),
                F.col(detail).cast("string").alias("Detail"),
            )
            for rank, (kind, rows, patient, date, key, detail) in enumerate(kinds)
        ],
    )
    days = events.groupBy(F.col("PatientID").alias("p"), F.col("EventDate").alias("day")).count()
    earlier = Window.partitionBy("p").orderBy("day").rowsBetween(Window.unboundedPreceding, -1)
    days = days.withColumn("earlier", F.coalesce(F.sum("count").over(earlier), F.lit(0)))
    in_day = F.row_number().over(Window.partitionBy("PatientID", "EventDate").orderBy("rank", "EventID"))
    numbered = events.withColumn("in_day", in_day)
    same_day = (F.col("PatientID") == F.col("p")) & F.col("EventDate").eqNullSafe(F.col("day"))
    return numbered.join(days, same_day).select(
        "PatientID",
        (F.col("earlier") + F.col("in_day")).alias("EventNumber"),
        "EventDate",
        "EventType",
        "EventID",
        "Detail",
    )


PATIENT_TIMELINE_SQL = """
WITH e AS (
  SELECT patientid AS p, diagnosisdate AS d, 0 AS k, 'Diagnosis' AS t, historyid AS i, condition AS x FROM medical_history
  UNION ALL SELECT patientid, appointmentdate::DATE, 1, 'Appointment', appointmentid, reason FROM appointments
  UNION ALL SELECT a.patientid, t.treatmentdate, 2, 'Treatment', t.treatmentid, t.treatmentdescription
  FROM treatments t JOIN appointments a ON t.appointmentid = a.appointmentid
  UNION ALL SELECT r.patientid, r.prescriptiondate, 3, 'Prescription', r.prescriptionid, m.medicationname
  FROM prescriptions r LEFT JOIN (SELECT DISTINCT * FROM medications) m ON r.medicationid = m.medicationid
  UNION ALL SELECT patientid, billingdate, 4, 'Bill', billingid, amount::VARCHAR FROM (SELECT DISTINCT * FROM billing)
)
SELECT p AS PatientID, row_number() OVER (PARTITION BY p ORDER BY d NULLS FIRST, k, i) AS EventNumber, d AS EventDate,
       t AS EventType, i AS EventID, x AS Detail
FROM e WHERE p IS NOT NULL
"""
