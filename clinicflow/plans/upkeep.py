"""Jobs that keep the clinic's tables in order: merged registrations, an archive, a copy for research.

All jobs but `erase_patients` leave their sources as they are and write whole tables to the folders they are given,
replacing what stands there. A job that was stopped can so be run again: no row is lost or stored twice. The folders must
not be those that the sources are read from; callers move on to the new tables once the job has returned.
`erase_patients` changes the stored tables themselves, and can be run again as well.
"""

from __future__ import annotations

import hashlib
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.operators.patients import duplicate_patient_candidates
from clinicflow.plans.jobs import refresh_datasets, write_together
from clinicflow.session import work_dir
from clinicflow.sources.schemas import TABLES
from clinicflow.sources.sinks import hadoop_delete, pending_rows, replace_rows, snapshot_sink, stored_rows
from clinicflow.sources.tables import Sources, conform, read_table, sources_from

# The tables whose rows name a patient, and the column that dates them.
ACTIVITY = {
    "appointments": "appointmentdate",
    "prescriptions": "prescriptiondate",
    "billing": "billingdate",
    "medical_history": "diagnosisdate",
}


def merge_duplicate_patients(s: Sources, root: str) -> DataFrame:
    """Merge patients registered more than once into the record with the smallest id, which takes over their activity.

    Below `root` it writes `merged_ids` (removedid, keptid), `patients` and the four tables of ACTIVITY. A missing phone
    or e-mail is filled from the first of the merged records that has one. Returns the merged patients with the number
    of records merged into each and of rows that now name them; copies of a bill count once.
    """
    spark, root = s.patients.sparkSession, root.rstrip("/")
    moved = duplicate_patient_candidates(s).filter("PatientID <> GroupPatientID")
    moved = moved.groupBy(F.col("PatientID").alias("removedid")).agg(F.min("GroupPatientID").alias("keptid"))
    moved.write.mode("overwrite").parquet(f"{root}/merged_ids")
    moved = spark.read.schema(moved.schema).parquet(f"{root}/merged_ids")

    def with_kept(rows: DataFrame) -> DataFrame:
        return rows.join(moved, rows.patientid == moved.removedid, "left")

    def merged() -> DataFrame:
        records = with_kept(s.patients.distinct())
        first = {
            f"first_{c}": F.min(F.when(F.col(c).isNotNull(), F.struct("patientid", c)))[c] for c in ("phone", "email")
        }
        contacts = records.groupBy(F.coalesce("keptid", "patientid").alias("owner")).agg(
            *[value.alias(name) for name, value in first.items()]
        )
        kept = records.filter("removedid IS NULL").join(contacts, F.col("patientid") == F.col("owner"))
        filled = {c: F.coalesce(c, f"first_{c}") for c in ("phone", "email")}
        return kept.withColumns(filled).select(s.patients.columns)

    def write(table: str):
        if table == "patients":
            rows = merged()
        else:
            source = s.table(table)
            rows = with_kept(source).withColumn("patientid", F.coalesce("keptid", "patientid")).select(source.columns)
        return snapshot_sink(rows, f"{root}/{table}", table, skip_empty=False)

    write_together(spark, write, ["patients", *ACTIVITY])
    stored = {t: read_table(spark, root, t, suffix="") for t in ["patients", *ACTIVITY]}
    counted = {
        "MergedRecords": moved.select(F.col("keptid").alias("patientid")),
        "Appointments": stored["appointments"],
        "Prescriptions": stored["prescriptions"],
        "Bills": stored["billing"].select("patientid", "billingid").distinct(),
        "HistoryRecords": stored["medical_history"],
    }
    result = conform(stored["patients"], "patients")
    for name, rows in counted.items():
        counts = rows.groupBy(F.col("patientid").alias("counted")).agg(F.count(F.lit(1)).alias(name))
        result = result.join(counts, F.col("PatientID") == F.col("counted"), "left").drop("counted")
    return result.withColumns({name: F.coalesce(name, F.lit(0)) for name in counted})


MERGE_DUPLICATE_PATIENTS_SQL = r"""
WITH k AS (
  SELECT DISTINCT patientid, lower(regexp_replace(firstname, '^\s+|\s+$', '', 'g')) AS f,
         lower(regexp_replace(lastname, '^\s+|\s+$', '', 'g')) AS l, dateofbirth AS d
  FROM patients WHERE firstname IS NOT NULL AND lastname IS NOT NULL
), g AS (SELECT f, l, d, min(patientid) AS kept FROM k GROUP BY f, l, d HAVING count(*) >= 2),
m AS (SELECT patientid AS removed, min(kept) AS kept FROM k JOIN g USING (f, l, d) WHERE patientid <> kept GROUP BY 1),
r AS (SELECT p.*, m.kept FROM (SELECT DISTINCT * FROM patients) p LEFT JOIN m ON patientid = removed),
c AS (
  SELECT coalesce(kept, patientid) AS id, arg_min(phone, patientid) FILTER (phone IS NOT NULL) AS phone,
         arg_min(email, patientid) FILTER (email IS NOT NULL) AS email
  FROM r GROUP BY 1
),
a AS (SELECT coalesce(kept, patientid) AS id, count(*) AS n FROM appointments LEFT JOIN m ON patientid = removed GROUP BY 1),
x AS (SELECT coalesce(kept, patientid) AS id, count(*) AS n FROM prescriptions LEFT JOIN m ON patientid = removed GROUP BY 1),
b AS (
  SELECT id, count(*) AS n
  FROM (SELECT DISTINCT coalesce(kept, patientid) AS id, billingid FROM billing LEFT JOIN m ON patientid = removed) GROUP BY 1
),
h AS (SELECT coalesce(kept, patientid) AS id, count(*) AS n FROM medical_history LEFT JOIN m ON patientid = removed GROUP BY 1),
n AS (SELECT kept AS id, count(*) AS n FROM m GROUP BY 1)
SELECT r.patientid AS PatientID, r.firstname AS FirstName, r.lastname AS LastName, r.dateofbirth AS DateOfBirth,
       r.gender AS Gender, coalesce(r.phone, c.phone) AS Phone, coalesce(r.email, c.email) AS Email,
       coalesce(n.n, 0) AS MergedRecords, coalesce(a.n, 0) AS Appointments, coalesce(x.n, 0) AS Prescriptions,
       coalesce(b.n, 0) AS Bills, coalesce(h.n, 0) AS HistoryRecords
FROM r JOIN c ON r.patientid = c.id LEFT JOIN n ON r.patientid = n.id LEFT JOIN a ON r.patientid = a.id
LEFT JOIN x ON r.patientid = x.id LEFT JOIN b ON r.patientid = b.id LEFT JOIN h ON r.patientid = h.id
WHERE r.kept IS NULL
"""


def archive_inactive_patients(s: Sources, live_root: str, archive_root: str, batch: str, cutoff: str) -> DataFrame:
    """Split the tables into those of patients with activity on or after `cutoff`, and an archive of the others.

    What stays goes to `<live_root>/<table>`, the rest to `<archive_root>/<table>/batch=<batch>`, beside earlier batches.
    Rows that name no patient or an unknown one stay, and so do treatments without an archived appointment. Returns how
    many rows of each table stayed and went.
    """
    spark = s.patients.sparkSession
    recent = [s.table(t).filter(F.to_date(c) >= F.lit(cutoff).cast("date")).select("patientid") for t, c in ACTIVITY.items()]
    active = reduce(DataFrame.unionByName, recent).distinct()
    staging = work_dir(spark, "archived_ids")
    s.patients.join(active, "patientid", "left_anti").select("patientid").distinct().write.parquet(f"{staging}/patients")
    gone = spark.read.schema("patientid bigint").parquet(f"{staging}/patients")
    s.appointments.join(gone, "patientid", "left_semi").select("appointmentid").distinct().write.parquet(f"{staging}/visits")
    visits = spark.read.schema("appointmentid bigint").parquet(f"{staging}/visits")

    def write(table: str) -> tuple[str, int, int]:
        rows = s.table(table)
        ids, key = (visits, "appointmentid") if table == "treatments" else (gone, "patientid")
        same = rows[key].eqNullSafe(ids[key]) if table == "patients" else rows[key] == ids[key]
        stay = snapshot_sink(rows.join(ids, same, "left_anti"), f"{live_root.rstrip('/')}/{table}", table, skip_empty=False)
        folder = f"{archive_root.rstrip('/')}/{table}/batch={batch}"
        went = snapshot_sink(rows.join(ids, same, "left_semi"), folder, table, skip_empty=False)
        return table, stay.rows, went.rows

    try:
        counts = write_together(spark, write, ["patients", "treatments", *ACTIVITY])
    finally:
        hadoop_delete(spark, staging)
    return spark.createDataFrame(counts, "TableName string, LiveRows bigint, ArchivedRows bigint")


# Columns that the research copy keeps as they are. Of the others, ids become keys and dates become years;
# the rest (names, contact details, free text) is left out, as is any column added later.
PUBLISHED = {"gender", "specialty", "medicationname", "dosage", "sideeffects", "amount", "condition"}
EARLIEST_BIRTH_YEAR = 1935


def keyed_digest(value: Column, secret: str) -> Column:
    """HMAC-SHA256 of a text under `secret`, as hexadecimal text; NULL gives NULL."""
    key = secret.encode()
    key = (hashlib.sha256(key).digest() if len(key) > 64 else key).ljust(64, b"\0")
    inner, outer = (F.lit(bytes(b ^ pad for b in key)) for pad in (0x36, 0x5C))
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)


def deidentified_extract(s: Sources, root: str, secret: str) -> DataFrame:
    """Write a copy of the eight tables for research to `<root>/<table>`, and return its visits.

    Every id becomes a text key that only `secret` links to the id; keys join across the copies as the ids do. Dates
    become years, and births before 1935 count as 1935, so that the very old don't stand out. All rows stay. Spark's
    plans and event logs hold values made from the secret, so keep them from readers of the copy.
    """
    spark, root = s.patients.sparkSession, root.rstrip("/")

    def published(rows: DataFrame) -> list[Column]:
        columns = []
        for name, kind in rows.dtypes:
            if name.endswith("id"):
                digest = keyed_digest(F.concat(F.lit(f"{name}:"), F.col(name).cast("string")), secret)
                columns.append(digest.alias(f"{name[:-2]}key"))
            elif name == "dateofbirth":
                columns.append(F.when(F.col(name).isNotNull(), F.greatest(F.year(name), F.lit(EARLIEST_BIRTH_YEAR))).alias("birthyear"))
            elif kind in ("date", "timestamp_ntz"):
                columns.append(F.year(name).alias(name.replace("date", "year")))
            elif name in PUBLISHED:
                columns.append(F.col(name))
        return columns

    def write(table: str):
        rows = s.table(table)
        return snapshot_sink(rows.select(published(rows)), f"{root}/{table}", table, skip_empty=False)

    write_together(spark, write, TABLES)
    visits, patients, doctors = (spark.read.parquet(f"{root}/{t}") for t in ("appointments", "patients", "doctors"))
    patients = patients.groupBy("patientkey").agg(F.max(F.struct("birthyear", "gender")).alias("patient"))
    doctors = doctors.groupBy("doctorkey").agg(F.max("specialty").alias("Specialty"))
    return (
        visits.join(patients, "patientkey", "left")
        .join(doctors, "doctorkey", "left")
        .select(
            F.col("appointmentkey").alias("AppointmentKey"),
            F.col("patientkey").alias("PatientKey"),
            F.col("doctorkey").alias("DoctorKey"),
            F.col("appointmentyear").alias("VisitYear"),
            F.col("patient.birthyear").alias("BirthYear"),
            F.col("patient.gender").alias("Gender"),
            "Specialty",
        )
    )


# Tables that hold rows of patients, in the order of their erasure: those that are found through others come first, so
# that a stopped erasure finds the rest when it is run again.
ERASED_IN_ORDER = ("treatments", "billing", "prescriptions", "medical_history", "appointments", "patients")


def erase_patients(spark: SparkSession, database: str, requests: DataFrame) -> DataFrame:
    """Erase the patients that `requests` names (patientid) from a database's eight tables and twelve datasets.

    Their records go, with their visits, the treatments of these visits, their prescriptions and diagnoses. Bills stay
    for the accounts, without the patient and the visit. Then the stored datasets are brought in line. Running the job
    again with the same requests completes an erasure that was stopped, and else changes nothing.

    Returns each stored table's rows and how many of its former rows are gone; a changed row counts as gone. Files of
    earlier snapshots and exports aren't touched.
    """
    staging = work_dir(spark, "erase_patients")
    names = {t: f"`{database}`.`{t}`" for t in TABLES}
    requests.select(F.col("patientid").cast("bigint")).dropna().distinct().write.parquet(f"{staging}/patients")
    people = spark.read.schema("patientid bigint").parquet(f"{staging}/patients")
    visits = stored_rows(spark, names["appointments"]).join(people, "patientid", "left_semi")
    visits.select("appointmentid").dropna().distinct().write.parquet(f"{staging}/visits")
    visits = spark.read.schema("appointmentid bigint").parquet(f"{staging}/visits")

    def without_names(bills: DataFrame) -> DataFrame:
        for ids in (people, visits):
            (key,) = ids.columns
            gone = ids.select(F.col(key).alias("gone"))
            bills = bills.join(gone, bills[key] == gone["gone"], "left")
            bills = bills.withColumn(key, F.when(F.col("gone").isNull(), F.col(key))).drop("gone")
        return bills

    def erase(table: str) -> tuple[str, int, int]:
        old = stored_rows(spark, names[table])
        rows = old.count()
        if table not in ERASED_IN_ORDER:
            return table, rows, 0
        if table == "billing":
            named = old.join(people, "patientid", "left_semi").unionByName(
                old.join(people, "patientid", "left_anti").join(visits, "appointmentid", "left_semi").select(old.columns)
            )
            # A changed bill that equals another former bill takes that one's place.
            removed = named.exceptAll(without_names(named)).count()
            new = without_names(old)
        else:
            new = old.join(*((visits, "appointmentid") if table == "treatments" else (people, "patientid")), "left_anti")
            removed = rows - new.count()
        if removed or pending_rows(spark, names[table]):
            replace_rows(names[table], new)
        return table, rows if table == "billing" else rows - removed, removed

    try:
        counts = [erase(t) for t in [*ERASED_IN_ORDER, *sorted(set(TABLES) - set(ERASED_IN_ORDER))]]
    finally:
        hadoop_delete(spark, staging)
    changed = refresh_datasets(sources_from({t: spark.table(names[t]) for t in TABLES}), database)
    return spark.createDataFrame(counts, "TableName string, RowCount bigint, RowsRemoved bigint").unionByName(
        changed.select(F.col("Dataset").alias("TableName"), "RowCount", "RowsRemoved")
    )
