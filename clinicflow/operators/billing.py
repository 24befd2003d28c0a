"""Billing analytics: copies, mismatches, revenue by month and specialty, age bands, top earners."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import as_date, completed_years, ratio_half_away
from clinicflow.operators.analytics import total_revenue_by_doctor
from clinicflow.operators.patients import strip_space
from clinicflow.sources.tables import Sources

BILLING_COLUMNS = ["billingid", "patientid", "appointmentid", "amount", "billingdate"]


def deduplicate_billing(s: Sources) -> DataFrame:
    """Each distinct billing row once: rows equal in every column (NULLs equal) collapse to one.

    Rows sharing a billingid but differing elsewhere all stay, so this de-duplicates on every column.
    """
    return s.billing.select(*BILLING_COLUMNS).distinct()


DEDUPLICATE_BILLING_SQL = "SELECT DISTINCT billingid, patientid, appointmentid, amount, billingdate FROM billing"


def billing_patient_mismatch(s: Sources) -> DataFrame:
    """Distinct bills whose own patient differs (NULL-aware) from the patient of their appointment."""
    b = s.bills()
    a = s.appointments.select(F.col("appointmentid").alias("a_id"), F.col("patientid").alias("AppointmentPatientID"))
    return (
        b.join(a, b.appointmentid == F.col("a_id"))
        .filter(~b.patientid.eqNullSafe(F.col("AppointmentPatientID")))
        .select(
            b.billingid.alias("BillingID"),
            b.appointmentid.alias("AppointmentID"),
            b.patientid.alias("BillingPatientID"),
            "AppointmentPatientID",
            b.amount.alias("Amount"),
        )
    )


BILLING_PATIENT_MISMATCH_SQL = """
SELECT b.billingid AS BillingID, b.appointmentid AS AppointmentID, b.patientid AS BillingPatientID,
       a.patientid AS AppointmentPatientID, b.amount AS Amount
FROM (SELECT DISTINCT * FROM billing) b JOIN appointments a ON b.appointmentid = a.appointmentid
WHERE b.patientid IS DISTINCT FROM a.patientid
"""


def _bills_by_specialty(s: Sources) -> DataFrame:
    """Distinct bills with the specialty of their appointment's doctor; others dropped."""
    b = s.bills().select("appointmentid", "amount", "billingdate")
    a = s.appointments.select(F.col("appointmentid").alias("a_id"), "doctorid")
    d = s.doctors.select(F.col("doctorid").alias("d_id"), "specialty")
    return (
        b.join(a, F.col("appointmentid") == F.col("a_id"))
        .join(d, F.col("doctorid") == F.col("d_id"))
        .select("specialty", "amount", "billingdate", "doctorid")
    )


def monthly_revenue_by_specialty(s: Sources) -> DataFrame:
    """Revenue per (specialty, month) with per-specialty subtotals and a grand total.

    The bills are aggregated once per (specialty, month); ROLLUP then runs over those few rows, so no
    bill is expanded three times and the facts are scanned once. One anchor row (zero bills, marked not
    real) joins the rollup input, so the grand total exists (BillCount 0, TotalRevenue NULL) even when
    no bill qualifies; the anchor's own subtotal rows are dropped.
    """
    level0 = (
        _bills_by_specialty(s)
        .groupBy(F.col("specialty").alias("Specialty"), F.trunc("billingdate", "month").alias("BillingMonth"))
        .agg(F.count(F.lit(1)).alias("BillCount"), F.sum("amount").alias("TotalRevenue"))
        .withColumn("real", F.lit(True))
    )
    anchor = level0.sparkSession.range(1).select(
        F.lit(None).cast("string").alias("Specialty"),
        F.lit(None).cast("date").alias("BillingMonth"),
        F.lit(0).cast("long").alias("BillCount"),
        F.lit(None).cast(level0.schema["TotalRevenue"].dataType).alias("TotalRevenue"),
        F.lit(False).alias("real"),
    )
    rolled = (
        level0.unionByName(anchor)
        .rollup("Specialty", "BillingMonth")
        .agg(
            F.sum("BillCount").alias("BillCount"),
            F.sum("TotalRevenue").alias("TotalRevenue"),
            F.max("real").alias("real"),
            F.grouping_id().alias("gid"),
        )
    )
    level = F.when(F.col("gid") == 0, 0).when(F.col("gid") == 1, 1).otherwise(2)
    return rolled.filter(F.col("real") | (F.col("gid") == 3)).select(
        "Specialty",
        "BillingMonth",
        level.cast("int").alias("GroupingLevel"),
        F.col("BillCount").cast("long").alias("BillCount"),
        F.col("TotalRevenue").cast("decimal(20,2)").alias("TotalRevenue"),
    )


MONTHLY_REVENUE_BY_SPECIALTY_SQL = """
WITH x AS (
  SELECT d.specialty, date_trunc('month', b.billingdate)::DATE AS m, b.amount
  FROM (SELECT DISTINCT * FROM billing) b JOIN appointments a ON b.appointmentid = a.appointmentid
  JOIN doctors d ON a.doctorid = d.doctorid
)
SELECT specialty AS Specialty, m AS BillingMonth, 0 AS GroupingLevel, count(*) AS BillCount, sum(amount) AS TotalRevenue
FROM x GROUP BY specialty, m
UNION ALL
SELECT specialty, NULL, 1, count(*), sum(amount) FROM x GROUP BY specialty
UNION ALL
SELECT NULL, NULL, 2, count(*), sum(amount) FROM x
"""


def revenue_running_total(s: Sources) -> DataFrame:
    """Revenue per billing month of distinct bills and the running total from the first month.

    The window runs over the monthly aggregate (one row per month), never over bills.
    """
    monthly = (
        s.bills()
        .groupBy(F.trunc("billingdate", "month").alias("Month"))
        .agg(F.sum("amount").alias("MonthRevenue"))
    )
    running = F.sum("MonthRevenue").over(Window.orderBy("Month").rowsBetween(Window.unboundedPreceding, 0))
    return monthly.select("Month", "MonthRevenue", running.cast("decimal(20,2)").alias("RunningRevenue"))


REVENUE_RUNNING_TOTAL_SQL = """
WITH m AS (
  SELECT date_trunc('month', billingdate)::DATE AS Month, sum(amount) AS MonthRevenue
  FROM (SELECT DISTINCT * FROM billing) GROUP BY 1
)
SELECT Month, MonthRevenue, sum(MonthRevenue) OVER (ORDER BY Month ROWS UNBOUNDED PRECEDING) AS RunningRevenue FROM m
"""


def top_doctors_by_revenue_per_specialty(s: Sources, k: int = 3) -> DataFrame:
    """The k highest-earning doctors within each specialty (ties: lower DoctorID first).

    Ranks are computed over one row per doctor, so the window never sees bill rows.
    """
    d = s.doctors.select(F.col("doctorid").alias("d_id"), F.col("specialty").alias("Specialty"))
    revenue = total_revenue_by_doctor(s).join(d, F.col("DoctorID") == F.col("d_id"))
    rank = F.row_number().over(
        Window.partitionBy("Specialty").orderBy(F.col("TotalRevenue").desc(), F.col("DoctorID").asc())
    )
    return (
        revenue.select("Specialty", "DoctorID", "TotalRevenue", rank.alias("Rank"))
        .filter(F.col("Rank") <= k)
    )


TOP_DOCTORS_BY_REVENUE_PER_SPECIALTY_SQL = """
WITH r AS (
  SELECT d.specialty, d.doctorid, sum(b.amount) AS rev
  FROM (SELECT DISTINCT * FROM billing) b JOIN appointments a ON b.appointmentid = a.appointmentid
  JOIN doctors d ON a.doctorid = d.doctorid GROUP BY d.specialty, d.doctorid
), k AS (SELECT *, row_number() OVER (PARTITION BY specialty ORDER BY rev DESC, doctorid) AS rk FROM r)
SELECT specialty AS Specialty, doctorid AS DoctorID, rev AS TotalRevenue, CAST(rk AS INTEGER) AS Rank FROM k WHERE rk <= 3
"""

def treatment_to_bill_lag(s: Sources) -> DataFrame:
    """Per exact treatment description: treatments whose visit has a bill, the mean days from the
    treatment to the visit's first bill (2 places, half away from zero; negative when billed before
    the treatment) and the longest such lag.

    Bills are reduced to one first-bill date per appointment (partial aggregation) before meeting the
    treatments, so the join sees one row per visit on the bill side.
    """
    first_bill = (
        s.billing.filter(F.col("appointmentid").isNotNull())
        .groupBy(F.col("appointmentid").alias("b_appt"))
        .agg(F.min("billingdate").alias("first_bill"))
    )
    lagged = s.treatments.join(first_bill, F.col("appointmentid") == F.col("b_appt")).select(
        F.col("treatmentdescription").alias("TreatmentDescription"),
        F.datediff("first_bill", "treatmentdate").cast("long").alias("lag"),
    )
    return lagged.groupBy("TreatmentDescription").agg(
        F.count(F.lit(1)).alias("Treatments"),
        ratio_half_away(F.sum("lag"), F.count(F.lit(1)), 2).alias("AvgLagDays"),
        F.max("lag").alias("MaxLagDays"),
    )


TREATMENT_TO_BILL_LAG_SQL = """
WITH f AS (SELECT appointmentid, min(billingdate) AS first_bill FROM billing WHERE appointmentid IS NOT NULL
           GROUP BY appointmentid),
l AS (SELECT t.treatmentdescription AS d, date_diff('day', t.treatmentdate, f.first_bill) AS lag
      FROM treatments t JOIN f ON t.appointmentid = f.appointmentid)
SELECT d AS TreatmentDescription, count(*) AS Treatments,
       sign(sum(lag)) * ((abs(sum(lag))::HUGEINT * 200 + count(*)) // (2 * count(*))) / 100.0 AS AvgLagDays,
       max(lag) AS MaxLagDays
FROM l GROUP BY d
"""

AGE_BANDS = ("0-17", "18-39", "40-64", "65+")


def patient_age_band_billing(s: Sources, as_of: dt.date | str | None = None) -> DataFrame:
    """Patients, billed patients and exact billed revenue by age band (completed years on `as_of`).

    Bills are summed per patient first (a hot walk-in account collapses inside each map task), then
    joined to patients once; bills naming NULL or unknown patients fall out in that join.
    """
    day = as_date(as_of)
    age = completed_years("dateofbirth", day)
    band = (
        F.when(F.col("dateofbirth") > day, "invalid")
        .when(age < 18, "0-17")
        .when(age < 40, "18-39")
        .when(age < 65, "40-64")
        .otherwise("65+")
    )
    billed = (
        s.bills()
        .groupBy(F.col("patientid").alias("b_pid"))
        .agg(F.sum("amount").alias("billed"))
    )
    p = s.patients.select("patientid", band.alias("AgeBand"))
    return (
        p.join(billed, F.col("patientid") == F.col("b_pid"), "left")
        .groupBy("AgeBand")
        .agg(
            F.count(F.lit(1)).alias("Patients"),
            F.count("b_pid").alias("BilledPatients"),
            F.sum("billed").cast("decimal(20,2)").alias("TotalBilled"),
        )
    )


PATIENT_AGE_BAND_BILLING_SQL = """
WITH p AS (
  SELECT patientid,
         CASE WHEN dateofbirth > DATE '2025-01-01' THEN 'invalid'
              WHEN date_sub('year', dateofbirth, DATE '2025-01-01') < 18 THEN '0-17'
              WHEN date_sub('year', dateofbirth, DATE '2025-01-01') < 40 THEN '18-39'
              WHEN date_sub('year', dateofbirth, DATE '2025-01-01') < 65 THEN '40-64'
              ELSE '65+' END AS band
  FROM patients
), b AS (SELECT patientid, sum(amount) AS billed FROM (SELECT DISTINCT * FROM billing) GROUP BY patientid)
SELECT band AS AgeBand, count(*) AS Patients, count(b.patientid) AS BilledPatients, sum(b.billed) AS TotalBilled
FROM p LEFT JOIN b ON p.patientid = b.patientid GROUP BY band
"""


def billing_outliers(s: Sources, spread: int = 3) -> DataFrame:
    """Distinct bills more than `spread` quartile distances outside the quartiles of their doctor's specialty.

    Specialties are compared in lower case without outer white space. The quartiles are exact: the smallest
    amounts that a quarter and three quarters of the bills don't exceed. They are read from the running
    number of bills per specialty and distinct amount, so the ordered part holds prices, not bills.
    """
    a = s.appointments.select(F.col("appointmentid").alias("a_id"), "doctorid")
    specialty = F.lower(strip_space(F.col("specialty"))).alias("Specialty")
    d = s.doctors.select(F.col("doctorid").alias("d_id"), specialty)
    bills = (
        s.bills()
        .select("billingid", "appointmentid", "amount")
        .join(a, F.col("appointmentid") == F.col("a_id"))
        .join(d, F.col("doctorid") == F.col("d_id"))
    )
    prices = bills.groupBy("Specialty", "amount").agg(F.count(F.lit(1)).alias("n"))
    whole = Window.partitionBy("Specialty")
    prices = prices.withColumns(
        {"below": F.sum("n").over(whole.orderBy("amount")), "all": F.sum("n").over(whole)}
    )
    quartiles = prices.groupBy(F.col("Specialty").alias("_specialty")).agg(
        F.min(F.when(F.col("below") * 4 >= F.col("all"), F.col("amount"))).alias("q1"),
        F.min(F.when(F.col("below") * 4 >= F.col("all") * 3, F.col("amount"))).alias("q3"),
    )
    reach = (F.col("q3") - F.col("q1")) * spread
    limits = quartiles.select(
        "_specialty",
        (F.col("q1") - reach).cast("decimal(12,2)").alias("LowerLimit"),
        (F.col("q3") + reach).cast("decimal(12,2)").alias("UpperLimit"),
    )
    outside = (F.col("amount") < F.col("LowerLimit")) | (F.col("amount") > F.col("UpperLimit"))
    return bills.join(limits, F.col("Specialty") == F.col("_specialty")).filter(outside).select(
        F.col("billingid").alias("BillingID"),
        F.col("doctorid").alias("DoctorID"),
        "Specialty",
        F.col("amount").alias("Amount"),
        "LowerLimit",
        "UpperLimit",
    )


BILLING_OUTLIERS_SQL = r"""
WITH b AS (
  SELECT b.billingid, a.doctorid, lower(regexp_replace(d.specialty, '^\s+|\s+$', '', 'g')) AS sp, b.amount
  FROM (SELECT DISTINCT * FROM billing) b JOIN appointments a ON b.appointmentid = a.appointmentid
  JOIN doctors d ON a.doctorid = d.doctorid
), q AS (
  SELECT sp, quantile_disc(amount, 0.25) AS q1, quantile_disc(amount, 0.75) AS q3 FROM b GROUP BY sp
)
SELECT b.billingid AS BillingID, b.doctorid AS DoctorID, b.sp AS Specialty, b.amount AS Amount,
       q1 - 3 * (q3 - q1) AS LowerLimit, q3 + 3 * (q3 - q1) AS UpperLimit
FROM b JOIN q ON b.sp = q.sp WHERE b.amount < q1 - 3 * (q3 - q1) OR b.amount > q3 + 3 * (q3 - q1)
"""
