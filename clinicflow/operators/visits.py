"""Visit analytics: unbilled visits, latest visits, load by weekday and hour, repeat visits and
overlapping bookings.

Ordered per-patient or per-doctor work never gathers one key's rows into one task: a single patient
account (the walk-in placeholder) or a single doctor may hold a large share of all visits. Ordered
scans are therefore split by calendar day, with one small row per (key, day) stitching days together,
and "latest" is an aggregate of structs rather than a ranked window.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import duration_centiminutes, ratio_half_away
from clinicflow.operators.curated import _ratio_sql
from clinicflow.sources.tables import Sources


def appointments_without_bill_or_treatment(s: Sources) -> DataFrame:
    """Appointments no bill names and no treatment references (two anti-joins on distinct ids)."""
    billed = s.billing.select(F.col("appointmentid").alias("b_id")).filter(F.col("b_id").isNotNull()).distinct()
    treated = s.treatments.select(F.col("appointmentid").alias("t_id")).filter(F.col("t_id").isNotNull()).distinct()
    a = s.appointments
    return (
        a.join(billed, a.appointmentid == F.col("b_id"), "left_anti")
        .join(treated, a.appointmentid == F.col("t_id"), "left_anti")
        .select(
            a.appointmentid.alias("AppointmentID"),
            a.patientid.alias("PatientID"),
            a.doctorid.alias("DoctorID"),
            a.appointmentdate.alias("AppointmentDate"),
        )
    )


APPOINTMENTS_WITHOUT_BILL_OR_TREATMENT_SQL = """
SELECT appointmentid AS AppointmentID, patientid AS PatientID, doctorid AS DoctorID, appointmentdate AS AppointmentDate
FROM appointments a
WHERE NOT EXISTS (SELECT 1 FROM billing b WHERE b.appointmentid = a.appointmentid)
  AND NOT EXISTS (SELECT 1 FROM treatments t WHERE t.appointmentid = a.appointmentid)
"""


def latest_appointment_per_patient(s: Sources) -> DataFrame:
    """Each patient's most recent appointment (ties: larger appointmentid).

    max(struct(date, id, doctor)) is an ordinary aggregate with partial aggregation, so a patient
    with millions of visits is reduced inside every map task instead of being ranked in one task.
    """
    latest = (
        s.appointments.filter(F.col("patientid").isNotNull())
        .groupBy("patientid")
        .agg(F.max(F.struct("appointmentdate", "appointmentid", "doctorid")).alias("last"))
    )
    return latest.select(
        F.col("patientid").alias("PatientID"),
        F.col("last.appointmentid").alias("AppointmentID"),
        F.col("last.appointmentdate").alias("AppointmentDate"),
        F.col("last.doctorid").alias("DoctorID"),
    )


LATEST_APPOINTMENT_PER_PATIENT_SQL = """
SELECT patientid AS PatientID, appointmentid AS AppointmentID, appointmentdate AS AppointmentDate, doctorid AS DoctorID
FROM (SELECT *, row_number() OVER (PARTITION BY patientid ORDER BY appointmentdate DESC, appointmentid DESC) AS rn
      FROM appointments WHERE patientid IS NOT NULL)
WHERE rn = 1
"""


def appointments_by_weekday_and_hour(s: Sources) -> DataFrame:
    """Visits per (ISO weekday 1=Monday..7=Sunday, hour) and their mean 2-place duration, 2 places."""
    a = s.appointments
    return (
        a.select(
            ((F.dayofweek("appointmentdate") + 5) % 7 + 1).alias("DayOfWeek"),
            F.hour("appointmentdate").alias("Hour"),
            duration_centiminutes(a.appointmentdate, a.enddate).alias("cm"),
        )
        .groupBy("DayOfWeek", "Hour")
        .agg(F.count(F.lit(1)).alias("Appointments"), F.sum("cm").alias("cm_sum"), F.count("cm").alias("n"))
        .select(
            F.col("DayOfWeek").cast("int"),
            F.col("Hour").cast("int"),
            "Appointments",
            ratio_half_away("cm_sum", F.col("n") * 100, 2).alias("AvgDurationMinutes"),
        )
    )


APPOINTMENTS_BY_WEEKDAY_AND_HOUR_SQL = f"""
WITH x AS (
  SELECT isodow(appointmentdate) AS dw, hour(appointmentdate) AS h,
         sign(date_diff('second', appointmentdate, enddate))
           * ((abs(date_diff('second', appointmentdate, enddate))::HUGEINT * 200 + 60) // 120) AS cm
  FROM appointments
)
SELECT CAST(dw AS INTEGER) AS DayOfWeek, CAST(h AS INTEGER) AS Hour, count(*) AS Appointments,
       {_ratio_sql("sum(cm)", "count(cm) * 100")} AS AvgDurationMinutes
FROM x GROUP BY dw, h
"""


def previous_in_order(df: DataFrame, key: str, ts: str, tiebreak: str) -> DataFrame:
    """`df` with `prev_<tiebreak>` and `prev_<ts>`: the preceding row of the same `key` in
    (ts, tiebreak) order, NULL for a key's first row.

    The ordered scan is partitioned by (key, calendar day of ts), so no task holds more than one day
    of one key. A row that opens its day takes the last row of the key's previous active day, found
    through one row per (key, day); that lookup window holds only a key's active days.
    """
    day = F.to_date(ts)
    rows = df.withColumn("_day", day)
    in_day = Window.partitionBy(key, "_day").orderBy(ts, tiebreak)
    rows = rows.withColumn("_lag_id", F.lag(tiebreak).over(in_day)).withColumn("_lag_ts", F.lag(ts).over(in_day))
    days = rows.groupBy(F.col(key).alias("_k"), F.col("_day").alias("_d")).agg(
        F.max(F.struct(F.col(ts).alias("t"), F.col(tiebreak).alias("i"))).alias("_last")
    )
    days = days.withColumn("_prev_last", F.lag("_last").over(Window.partitionBy("_k").orderBy("_d"))).drop("_last")
    joined = rows.join(days, (rows[key] == F.col("_k")) & (rows["_day"] == F.col("_d")))
    return joined.select(
        *[rows[c] for c in df.columns],
        F.coalesce("_lag_id", F.col("_prev_last.i")).alias(f"prev_{tiebreak}"),
        F.coalesce("_lag_ts", F.col("_prev_last.t")).alias(f"prev_{ts}"),
    )


def repeat_visits_within_30_days(s: Sources, days: int = 30) -> DataFrame:
    """Appointments that follow the same patient's previous one within `days` calendar days."""
    a = s.appointments.filter(F.col("patientid").isNotNull()).select("appointmentid", "patientid", "appointmentdate")
    with_prev = previous_in_order(a, "patientid", "appointmentdate", "appointmentid")
    gap = F.datediff(F.to_date("appointmentdate"), F.to_date("prev_appointmentdate"))
    return (
        with_prev.filter(F.col("prev_appointmentid").isNotNull())
        .select(
            F.col("appointmentid").alias("AppointmentID"),
            F.col("patientid").alias("PatientID"),
            F.col("prev_appointmentid").alias("PreviousAppointmentID"),
            gap.cast("int").alias("DaysSincePrevious"),
        )
        .filter(F.col("DaysSincePrevious") <= days)
    )


REPEAT_VISITS_WITHIN_30_DAYS_SQL = """
WITH o AS (
  SELECT appointmentid, patientid, appointmentdate,
         lag(appointmentid) OVER w AS prev_id, lag(appointmentdate) OVER w AS prev_ts
  FROM appointments WHERE patientid IS NOT NULL
  WINDOW w AS (PARTITION BY patientid ORDER BY appointmentdate, appointmentid)
)
SELECT appointmentid AS AppointmentID, patientid AS PatientID, prev_id AS PreviousAppointmentID,
       CAST(date_diff('day', prev_ts::DATE, appointmentdate::DATE) AS INTEGER) AS DaysSincePrevious
FROM o WHERE prev_id IS NOT NULL AND date_diff('day', prev_ts::DATE, appointmentdate::DATE) <= 30
"""

def _epoch_seconds(ts: str):
    """Whole seconds of a zone-less timestamp since 1970-01-01 00:00 wall-clock."""
    return F.timestamp_diff("SECOND", F.expr("TIMESTAMP_NTZ'1970-01-01 00:00:00'"), F.col(ts))


def doctor_double_bookings(s: Sources, slot_seconds: int = 3600) -> DataFrame:
    """Appointments overlapping another of the same doctor: how many, and the longest shared time.

    Intervals are half-open [start, end); only visits with a doctor and end > start take part. Visits are
    never paired with each other. Each is listed under every time slot (default one hour) it touches, and
    a slot is summed up as one row per second in which visits start: how many start, how many are open
    from before, and until when they last. A visit reads the rows of the seconds it covers. Visits that
    started earlier overlap it from its start on, and of visits that start together only the longest
    matters, so work grows with the visits however many share an hour.
    """
    visits = s.appointments.filter(
        F.col("doctorid").isNotNull() & F.col("enddate").isNotNull() & (F.col("enddate") > F.col("appointmentdate"))
    ).select(
        "appointmentid",
        "doctorid",
        _epoch_seconds("appointmentdate").alias("s"),
        _epoch_seconds("enddate").alias("e"),
    )
    equal = visits.groupBy("doctorid", "s", "e").agg(F.count(F.lit(1)).alias("n"))
    slots = F.sequence(F.floor(F.col("s") / slot_seconds), F.floor((F.col("e") - 1) / slot_seconds))
    spans = equal.filter(F.col("e") > F.col("s")).withColumn("slot", F.explode(slots))

    opens = F.greatest(F.col("s"), F.col("slot") * slot_seconds)
    starts = F.col("s") == opens
    zero = F.lit(0).cast("long")
    start = F.struct(
        opens.alias("t"),
        F.col("n").alias("change"),
        F.when(starts, F.col("n")).otherwise(zero).alias("started"),
        F.when(starts, F.col("e")).alias("until"),
        F.when(~starts, F.col("e")).alias("carried_until"),
    )
    end = F.struct(
        F.col("e").alias("t"),
        (-F.col("n")).alias("change"),
        zero.alias("started"),
        F.lit(None).cast("long").alias("until"),
        F.lit(None).cast("long").alias("carried_until"),
    )
    seconds = (
        spans.select("doctorid", "slot", F.explode(F.array(start, end)).alias("x"))
        .filter(F.col("x.t") < (F.col("slot") + 1) * slot_seconds)
        .groupBy("doctorid", "slot", "x.t")
        .agg(
            F.sum("x.change").alias("change"),
            F.sum("x.started").alias("started"),
            F.max("x.until").alias("until"),
            F.get(F.sort_array(F.collect_set("x.until"), asc=False), F.lit(1)).alias("next_until"),
            F.max("x.carried_until").alias("carried_until"),
        )
    )
    slot = Window.partitionBy("doctorid", "slot").orderBy("t")
    earlier = slot.rowsBetween(Window.unboundedPreceding, -1)
    starting = seconds.select(
        F.col("doctorid").alias("d"),
        F.col("slot").alias("h"),
        "t",
        "started",
        "until",
        "next_until",
        (F.sum("change").over(slot) - F.col("started")).alias("open"),
        F.greatest("carried_until", F.max(F.greatest("until", "carried_until")).over(earlier)).alias("open_until"),
    ).filter(F.col("started") > 0)

    covered = spans.join(
        starting,
        (F.col("doctorid") == F.col("d"))
        & (F.col("slot") == F.col("h"))
        & (F.col("t") >= F.col("s"))
        & (F.col("t") < F.col("e")),
    )
    at_start = F.col("t") == F.col("s")
    beside = F.when((F.col("n") > 1) | (F.col("e") < F.col("until")), F.col("e")).otherwise(F.col("next_until"))
    last = F.when(at_start, F.greatest(beside, "open_until")).otherwise(F.col("until"))
    shared = F.when(last.isNotNull(), F.least(F.col("e"), last) - F.col("t"))
    overlaps = (
        covered.groupBy(F.col("doctorid").alias("d"), F.col("s").alias("from"), F.col("e").alias("to"))
        .agg(
            (F.sum("started") + F.sum(F.when(at_start, F.col("open")).otherwise(zero)) - 1).alias("OverlapCount"),
            F.max(shared).alias("MaxOverlapSeconds"),
        )
        .filter(F.col("OverlapCount") > 0)
    )
    same = (F.col("doctorid") == F.col("d")) & (F.col("s") == F.col("from")) & (F.col("e") == F.col("to"))
    return visits.join(overlaps, same).select(
        F.col("appointmentid").alias("AppointmentID"),
        F.col("doctorid").alias("DoctorID"),
        "OverlapCount",
        "MaxOverlapSeconds",
    )


DOCTOR_DOUBLE_BOOKINGS_SQL = """
WITH a AS (
  SELECT appointmentid, doctorid, appointmentdate AS s, enddate AS e FROM appointments
  WHERE doctorid IS NOT NULL AND enddate IS NOT NULL AND enddate > appointmentdate
)
SELECT x.appointmentid AS AppointmentID, x.doctorid AS DoctorID, count(*) AS OverlapCount,
       max(date_diff('second', greatest(x.s, y.s), least(x.e, y.e))) AS MaxOverlapSeconds
FROM a x JOIN a y ON x.doctorid = y.doctorid AND x.appointmentid <> y.appointmentid AND x.s < y.e AND y.s < x.e
GROUP BY x.appointmentid, x.doctorid
"""


def readmission_within_30_days_by_condition(s: Sources, days: int = 30) -> DataFrame:
    """Per exact condition text: Patients = distinct patients with a record of it and at least one
    visit; Readmitted = those with some visit following their previous one within `days` calendar days
    (as in repeat_visits_within_30_days); ReadmissionRate = Readmitted / Patients, 4 places, half away
    from zero.

    Every side is reduced to one row per patient (or per patient and condition) before the joins, all
    keyed by patient.
    """
    conditions = (
        s.medical_history.filter(F.col("patientid").isNotNull())
        .select(F.col("patientid").alias("c_pid"), F.col("condition").alias("Condition"))
        .distinct()
    )
    visited = s.appointments.filter(F.col("patientid").isNotNull()).select(F.col("patientid").alias("v_pid")).distinct()
    readmitted = (
        repeat_visits_within_30_days(s, days)
        .select(F.col("PatientID").alias("r_pid"))
        .distinct()
        .withColumn("readmitted", F.lit(1))
    )
    per_condition = (
        conditions.join(visited, F.col("c_pid") == F.col("v_pid"))
        .join(readmitted, F.col("c_pid") == F.col("r_pid"), "left")
        .groupBy("Condition")
        .agg(F.count(F.lit(1)).alias("Patients"), F.count("readmitted").alias("Readmitted"))
    )
    return per_condition.select(
        "Condition", "Patients", "Readmitted", ratio_half_away("Readmitted", "Patients", 4).alias("ReadmissionRate")
    )


READMISSION_WITHIN_30_DAYS_BY_CONDITION_SQL = f"""
WITH o AS (
  SELECT patientid, appointmentdate::DATE AS d,
         lag(appointmentdate::DATE) OVER (PARTITION BY patientid ORDER BY appointmentdate, appointmentid) AS prev
  FROM appointments WHERE patientid IS NOT NULL
), r AS (SELECT DISTINCT patientid FROM o WHERE prev IS NOT NULL AND date_diff('day', prev, d) <= 30),
v AS (SELECT DISTINCT patientid FROM appointments WHERE patientid IS NOT NULL),
c AS (SELECT DISTINCT patientid, condition FROM medical_history WHERE patientid IS NOT NULL)
SELECT c.condition AS Condition, count(*) AS Patients, count(r.patientid) AS Readmitted,
       {_ratio_sql("count(r.patientid)", "count(*)", 4)} AS ReadmissionRate
FROM c JOIN v ON c.patientid = v.patientid LEFT JOIN r ON c.patientid = r.patientid
GROUP BY c.condition
"""


def new_patients_by_month(s: Sources) -> DataFrame:
    """Per calendar month with visits: patients whose first visit ever falls in the month (NewPatients)
    and patients seen in the month whose first visit came earlier (ReturningPatients).

    Visits reduce to one row per (patient, month) and one first-visit month per patient, both by
    partial aggregation, so a patient with many visits adds at most one row per month.
    """
    a = s.appointments.filter(F.col("patientid").isNotNull()).select(
        "patientid", F.trunc(F.to_date("appointmentdate"), "month").alias("month")
    )
    months = a.groupBy("patientid", "month").agg(F.lit(1).alias("_one"))
    first = a.groupBy(F.col("patientid").alias("f_id")).agg(F.min("month").alias("first"))
    return (
        months.join(first, F.col("patientid") == F.col("f_id"))
        .groupBy(F.col("month").alias("Month"))
        .agg(
            F.count_if(F.col("month") == F.col("first")).alias("NewPatients"),
            F.count_if(F.col("month") > F.col("first")).alias("ReturningPatients"),
        )
    )


NEW_PATIENTS_BY_MONTH_SQL = """
WITH m AS (SELECT DISTINCT patientid, date_trunc('month', appointmentdate)::DATE AS month
           FROM appointments WHERE patientid IS NOT NULL),
f AS (SELECT patientid, min(month) AS first FROM m GROUP BY patientid)
SELECT m.month AS Month, count(*) FILTER (WHERE m.month = f.first) AS NewPatients,
       count(*) FILTER (WHERE m.month > f.first) AS ReturningPatients
FROM m JOIN f USING (patientid) GROUP BY m.month
"""


def doctor_weekly_load(s: Sources) -> DataFrame:
    """Per known doctor and week (starting Monday): visits started and booked minutes, the sum of the
    2-place durations of visits that end after they start (missing or reversed ends add nothing)."""
    a = s.appointments
    cm = duration_centiminutes(a.appointmentdate, a.enddate)
    per_week = (
        a.select(
            "doctorid",
            F.date_trunc("week", a.appointmentdate).cast("date").alias("WeekStart"),
            F.when(cm > 0, cm).alias("cm"),
        )
        .groupBy("doctorid", "WeekStart")
        .agg(F.count(F.lit(1)).alias("Visits"), F.coalesce(F.sum("cm"), F.lit(0)).alias("cm"))
    )
    d = s.doctors.select(F.col("doctorid").alias("d_id"))
    return per_week.join(d, F.col("doctorid") == F.col("d_id")).select(
        F.col("doctorid").alias("DoctorID"),
        "WeekStart",
        "Visits",
        (F.col("cm").cast("double") / 100.0).alias("BookedMinutes"),
    )


DOCTOR_WEEKLY_LOAD_SQL = """
WITH x AS (
  SELECT doctorid, date_trunc('week', appointmentdate)::DATE AS wk,
         sign(date_diff('second', appointmentdate, enddate))
           * ((abs(date_diff('second', appointmentdate, enddate))::HUGEINT * 200 + 60) // 120) AS cm
  FROM appointments
)
SELECT x.doctorid AS DoctorID, wk AS WeekStart, count(*) AS Visits,
       coalesce(sum(CASE WHEN cm > 0 THEN cm END), 0) / 100.0 AS BookedMinutes
FROM x JOIN doctors d ON x.doctorid = d.doctorid GROUP BY x.doctorid, wk
"""


def first_diagnosis_per_condition(s: Sources) -> DataFrame:
    """Each patient's first record of each exact condition text and how many records the pair has.

    min(struct(date, historyid)) picks the earliest record (smallest id on ties) as a plain aggregate.
    """
    h = s.medical_history.filter(F.col("patientid").isNotNull())
    first = h.groupBy("patientid", "condition").agg(
        F.min(F.struct("diagnosisdate", "historyid")).alias("first"), F.count(F.lit(1)).alias("Records")
    )
    return first.select(
        F.col("patientid").alias("PatientID"),
        F.col("condition").alias("Condition"),
        F.col("first.diagnosisdate").alias("FirstDiagnosisDate"),
        F.col("first.historyid").alias("FirstHistoryID"),
        "Records",
    )


FIRST_DIAGNOSIS_PER_CONDITION_SQL = """
SELECT patientid AS PatientID, condition AS Condition, min(diagnosisdate) AS FirstDiagnosisDate,
       arg_min(historyid, (diagnosisdate, historyid)) AS FirstHistoryID, count(*) AS Records
FROM medical_history WHERE patientid IS NOT NULL GROUP BY patientid, condition
"""


def patient_retention_cohorts(s: Sources) -> DataFrame:
    """Per month in which patients first came, and per month since: how many of them came again.

    Visits are reduced to one row per patient and month first; everything after works on those.
    """
    months = (
        s.appointments.filter(F.col("patientid").isNotNull())
        .select("patientid", F.trunc("appointmentdate", "month").alias("month"))
        .distinct()
        .withColumn("CohortMonth", F.min("month").over(Window.partitionBy("patientid")))
    )
    since = (F.year("month") - F.year("CohortMonth")) * 12 + F.month("month") - F.month("CohortMonth")
    active = months.groupBy("CohortMonth", since.alias("MonthsSince")).agg(F.count(F.lit(1)).alias("ActivePatients"))
    size = F.max("ActivePatients").over(Window.partitionBy("CohortMonth"))  # all of a cohort came in its first month
    return active.select(
        "CohortMonth", "MonthsSince", size.alias("CohortSize"), "ActivePatients", (F.col("ActivePatients") / size).alias("RetentionRate")
    )


PATIENT_RETENTION_COHORTS_SQL = """
WITH m AS (SELECT DISTINCT patientid, date_trunc('month', appointmentdate)::DATE AS m FROM appointments WHERE patientid IS NOT NULL),
c AS (SELECT patientid, min(m) AS c FROM m GROUP BY patientid),
n AS (SELECT c, count(*) AS n FROM c GROUP BY c)
SELECT c.c AS CohortMonth, date_diff('month', c.c, m.m)::INTEGER AS MonthsSince, any_value(n.n) AS CohortSize,
       count(*) AS ActivePatients, count(*) / any_value(n.n)::DOUBLE AS RetentionRate
FROM m JOIN c ON m.patientid = c.patientid JOIN n ON c.c = n.c GROUP BY c.c, m.m
"""
