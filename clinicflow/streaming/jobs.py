"""Streaming jobs over arriving bills and bookings.

Each job reads its table as a stream of Parquet files from `folder`, keeps its progress and state in
`<out>/_checkpoint`, writes its result below `<out>`, and returns the current result read back. Run it
again with the same `out` and it resumes: files already processed are skipped, state carries over.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from clinicflow.functions.columns import above
from clinicflow.sources.schemas import raw_schema
from clinicflow.streaming.runner import (
    append_to_files,
    complete_snapshot,
    latest_rows,
    table_stream,
    update_changelog,
)

BILL_COLUMNS = ["billingid", "patientid", "appointmentid", "amount", "billingdate"]

# Final results once every file has arrived, stated over the stored tables.
STREAM_BILLING_INGEST_SQL = "SELECT billingid, patientid, appointmentid, amount, billingdate FROM billing"

STREAM_BILL_DEDUP_SQL = "SELECT DISTINCT billingid, patientid, appointmentid, amount, billingdate FROM billing"

STREAM_HIGH_VALUE_BILL_ALERTS_SQL = """
SELECT DISTINCT billingid AS BillingID, patientid AS PatientID, appointmentid AS AppointmentID, amount AS Amount,
       billingdate AS BillingDate
FROM billing WHERE amount > 1000
"""

STREAM_DAILY_REVENUE_SQL = """
SELECT billingdate AS BillingDate, count(*) AS BillCount, sum(amount) AS Revenue
FROM (SELECT DISTINCT * FROM billing) GROUP BY billingdate
"""

STREAM_HOURLY_APPOINTMENTS_PER_DOCTOR_SQL = """
SELECT doctorid AS DoctorID, date_trunc('hour', appointmentdate) AS WindowStart,
       date_trunc('hour', appointmentdate) + INTERVAL 1 HOUR AS WindowEnd, count(*) AS Appointments
FROM appointments WHERE doctorid IS NOT NULL GROUP BY 1, 2, 3
"""

STREAM_WEEKLY_REVENUE_SLIDING_SQL = """
WITH b AS (SELECT DISTINCT * FROM billing),
s AS (SELECT DISTINCT billingdate - INTERVAL (k) DAY AS ws FROM b, range(0, 7) t(k))
SELECT CAST(s.ws AS DATE) AS WindowStart, CAST(s.ws + INTERVAL 7 DAY AS DATE) AS WindowEnd,
       count(*) AS BillCount, sum(b.amount) AS Revenue
FROM s JOIN b ON b.billingdate >= s.ws AND b.billingdate < s.ws + INTERVAL 7 DAY
GROUP BY s.ws
"""

STREAM_CARE_EPISODES_SQL = """
WITH o AS (
  SELECT patientid, appointmentdate AS t,
         CASE WHEN lag(appointmentdate) OVER w IS NULL
                OR appointmentdate >= lag(appointmentdate) OVER w + INTERVAL 30 DAY THEN 1 ELSE 0 END AS starts
  FROM appointments WHERE patientid IS NOT NULL
  WINDOW w AS (PARTITION BY patientid ORDER BY appointmentdate)
), e AS (SELECT *, sum(starts) OVER (PARTITION BY patientid ORDER BY t ROWS UNBOUNDED PRECEDING) AS ep FROM o)
SELECT patientid AS PatientID, min(t) AS EpisodeStart, max(t) AS LastVisit, max(t) + INTERVAL 30 DAY AS EpisodeEnd,
       count(*) AS Visits
FROM e GROUP BY patientid, ep
"""


def _ckpt(out: str) -> str:
    return f"{out.rstrip('/')}/_checkpoint"


def _result(out: str) -> str:
    return f"{out.rstrip('/')}/result"


def stream_billing_ingest(spark: SparkSession, folder: str, out: str, file_glob: str | None = None) -> DataFrame:
    """Append every arriving billing row, exactly once and unchanged, to the table at `<out>/result`.

    Re-sent rows stay repeated (nothing is de-duplicated); a stop and restart at any point gives the
    same final table, because the file sink commits each micro-batch once in its log.
    """
    append_to_files(table_stream(spark, folder, "billing", file_glob), _result(out), _ckpt(out))
    return spark.read.schema(raw_schema("billing")).parquet(_result(out))


def stream_bill_dedup(spark: SparkSession, folder: str, out: str, file_glob: str | None = None) -> DataFrame:
    """Pass each bill on once, as first received; copies re-sent at any later time are dropped.

    The state holds every billingid seen (no watermark, since a copy may come at any distance); use the
    RocksDB state store for large id sets.
    """
    bills = table_stream(spark, folder, "billing", file_glob).dropDuplicates(["billingid"])
    append_to_files(bills, _result(out), _ckpt(out))
    return spark.read.schema(raw_schema("billing")).parquet(_result(out))


def stream_high_value_bill_alerts(
    spark: SparkSession, folder: str, out: str, threshold: float = 1000, file_glob: str | None = None
) -> DataFrame:
    """One alert row per distinct bill with amount strictly above `threshold`, raised once.

    The threshold filter runs before de-duplication, so the state only holds ids of high bills.
    """
    alerts = (
        table_stream(spark, folder, "billing", file_glob)
        .filter(above(F.col("amount"), threshold))
        .dropDuplicates(["billingid"])
        .select(
            F.col("billingid").alias("BillingID"),
            F.col("patientid").alias("PatientID"),
            F.col("appointmentid").alias("AppointmentID"),
            F.col("amount").alias("Amount"),
            F.col("billingdate").alias("BillingDate"),
        )
    )
    append_to_files(alerts, _result(out), _ckpt(out))
    return spark.read.schema(alerts.schema).parquet(_result(out))


def stream_daily_revenue(spark: SparkSession, folder: str, out: str, file_glob: str | None = None) -> DataFrame:
    """Distinct bills and exact revenue per billing day, late bills included, kept current.

    One row per day, so the complete result is small and bounded by the calendar; it is rewritten per
    micro-batch and survives restarts through the checkpointed state.
    """
    daily = (
        table_stream(spark, folder, "billing", file_glob)
        .dropDuplicates(["billingid"])
        .groupBy(F.col("billingdate").alias("BillingDate"))
        .agg(F.count(F.lit(1)).alias("BillCount"), F.sum("amount").alias("Revenue"))
    )
    complete_snapshot(daily, _result(out), _ckpt(out))
    return spark.read.parquet(_result(out))


def stream_hourly_appointments_per_doctor(
    spark: SparkSession, folder: str, out: str, file_glob: str | None = None
) -> DataFrame:
    """Appointments per doctor per one-hour window of start time (wall-clock), late bookings included.

    Update mode: each micro-batch records only the (doctor, hour) counts it changed; the result is the
    newest count per key.
    """
    hourly = (
        table_stream(spark, folder, "appointments", file_glob)
        .filter(F.col("doctorid").isNotNull())
        .groupBy(F.col("doctorid").alias("DoctorID"), F.window("appointmentdate", "1 hour").alias("w"))
        .agg(F.count(F.lit(1)).alias("Appointments"))
        .select("DoctorID", F.col("w.start").alias("WindowStart"), F.col("w.end").alias("WindowEnd"), "Appointments")
    )
    update_changelog(hourly, _result(out), _ckpt(out))
    return latest_rows(spark, _result(out), ["DoctorID", "WindowStart"], hourly.schema).select(
        "DoctorID", "WindowStart", "WindowEnd", "Appointments"
    )


def stream_weekly_revenue_sliding(spark: SparkSession, folder: str, out: str, file_glob: str | None = None) -> DataFrame:
    """Distinct bills and revenue over seven-day windows starting every day, late bills included."""
    weekly = (
        table_stream(spark, folder, "billing", file_glob)
        .dropDuplicates(["billingid"])
        .groupBy(F.window(F.col("billingdate").cast("timestamp_ntz"), "7 days", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("BillCount"), F.sum("amount").alias("Revenue"))
        .select(
            F.to_date("w.start").alias("WindowStart"),
            F.to_date("w.end").alias("WindowEnd"),
            "BillCount",
            "Revenue",
        )
    )
    complete_snapshot(weekly, _result(out), _ckpt(out))
    return spark.read.parquet(_result(out))


def stream_care_episodes(
    spark: SparkSession, folder: str, out: str, gap_days: int = 30, file_glob: str | None = None
) -> DataFrame:
    """Each patient's visits grouped into episodes: starts less than `gap_days` x 24h apart share one.

    The stream keeps one row per patient and day with visits, and a micro-batch writes only the days that it changed.
    Episodes are made from those rows on reading, so late visits can join or bridge them; however busy a patient is,
    a task holds no more of them than there are days.
    """
    start = F.col("appointmentdate")
    days = (
        table_stream(spark, folder, "appointments", file_glob)
        .filter(F.col("patientid").isNotNull() & start.isNotNull())
        .groupBy(F.col("patientid").alias("PatientID"), F.to_date(start).alias("Day"))
        .agg(F.min(start).alias("FirstStart"), F.max(start).alias("LastStart"), F.count(F.lit(1)).alias("Visits"))
    )
    update_changelog(days, _result(out), _ckpt(out))
    return care_episodes(latest_rows(spark, _result(out), ["PatientID", "Day"], days.schema), gap_days)


def care_episodes(days: DataFrame, gap_days: int) -> DataFrame:
    """Episodes from (PatientID, Day, FirstStart, LastStart, Visits); a start `gap_days` after the last opens a new one."""
    gap = F.expr(f"INTERVAL {gap_days} DAYS")
    in_order = Window.partitionBy("PatientID").orderBy("Day")
    opens = F.coalesce(F.col("FirstStart") >= F.lag("LastStart").over(in_order) + gap, F.lit(True))
    numbered = days.withColumn("opens", opens.cast("int")).withColumn("episode", F.sum("opens").over(in_order))
    return (
        numbered.groupBy("PatientID", "episode")
        .agg(F.min("FirstStart").alias("EpisodeStart"), F.max("LastStart").alias("LastVisit"), F.sum("Visits").alias("Visits"))
        .select("PatientID", "EpisodeStart", "LastVisit", (F.col("LastVisit") + gap).alias("EpisodeEnd"), "Visits")
    )


def stream_late_bill_watermark(
    spark: SparkSession,
    folder: str,
    out: str,
    allowed_lateness_days: int = 7,
    file_glob: str | None = None,
    max_files_per_trigger: int | None = None,
) -> DataFrame:
    """Daily revenue that waits `allowed_lateness_days` for late bills, then finalizes the day.

    The event time is the billing date. A day is emitted once the watermark (the latest billing date
    seen minus the allowed lateness) passes its end; bills for days already finalized are dropped, and
    copies of a bill within the lateness window are counted once. State stays bounded: only open days
    and recent bill ids are kept. Days still open when the input ends are not emitted yet. The watermark
    moves between micro-batches, so `max_files_per_trigger` sets how finely a backlog is replayed.
    """
    daily = (
        table_stream(spark, folder, "billing", file_glob, max_files_per_trigger)
        .withColumn("event_time", F.col("billingdate").cast("timestamp"))
        .withWatermark("event_time", f"{allowed_lateness_days} days")
        .dropDuplicatesWithinWatermark(["billingid"])
        .groupBy(F.window("event_time", "1 day").alias("w"))
        .agg(F.count(F.lit(1)).alias("BillCount"), F.sum("amount").alias("Revenue"))
        .select(F.to_date("w.start").alias("BillingDate"), "BillCount", "Revenue")
    )
    append_to_files(daily, _result(out), _ckpt(out))
    return spark.read.parquet(_result(out))


def stage_arrivals(
    table: DataFrame, date_column: str, folder: str, name: str, period: str = "quarter"
) -> Iterator[str]:
    """Write `table` as one Parquet folder per calendar `period` ("month", "quarter" or "year") of
    `date_column`, oldest first, each in its own job, so a file stream over `<folder>/<name>-*`
    receives the periods in order.

    Yields each folder once it is written, so that a stream can take a period whole before the next one
    arrives, however many files it has. Used to replay a stored table as a stream of arrivals; only the
    list of period labels (bounded by the calendar) reaches the Spark driver.
    """
    d = F.col(date_column)
    labels = {
        "month": F.date_format(d, "yyyy-MM"),
        "quarter": F.concat(F.year(d).cast("string"), F.lit("-Q"), F.quarter(d).cast("string")),
        "year": F.year(d).cast("string"),
    }
    label = labels[period]
    periods = [r[0] for r in table.select(label.alias("p")).distinct().orderBy("p").collect()]
    for p in periods:
        path = f"{folder.rstrip('/')}/{name}-{p}"
        table.filter(label.eqNullSafe(p)).write.mode("overwrite").parquet(path)
        yield path
