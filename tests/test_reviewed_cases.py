"""Legal but unusual input: empty tables, repeated keys, blank names, fine thresholds, foreign session zones."""

from __future__ import annotations

import datetime as dt
from dataclasses import replace

from pyspark.sql import functions as F

from clinicflow.operators import analytics, models, patients, quality
from clinicflow.plans import jobs
from clinicflow.session import work_dir
from clinicflow.sources.tables import read_sources, read_table
from clinicflow.streaming import jobs as streams


def test_validation_accepts_empty_tables(spark, sf001):
    src = read_sources(spark, sf001)
    rows = quality.validate_source_tables(replace(src, doctors=src.doctors.limit(0)), work_dir(spark, "empty_doctors"))
    assert rows.count() == 45 and rows.filter("TableName = 'doctors' and Violations > 0").count() == 0


def test_hourly_stream_without_a_qualifying_row(spark, sf001):
    folder = work_dir(spark, "no_visits")
    read_table(spark, sf001, "appointments").limit(0).write.parquet(f"{folder}/in")
    assert streams.stream_hourly_appointments_per_doctor(spark, f"{folder}/in", f"{folder}/out").count() == 0


def test_merge_keeps_one_row_for_a_repeated_key(spark):
    stored = spark.createDataFrame([(1, "a"), (2, "b")], "id: int, v: string")
    batch = spark.createDataFrame([(2, "c"), (2, "d"), (3, "e"), (3, "e")], "id: int, v: string")
    assert sorted(map(tuple, jobs.merge_by_key(stored, batch, "id").collect())) == [(1, "a"), (2, "d"), (3, "e")]


def test_blank_names_do_not_link_patients(spark, sf001):
    src = read_sources(spark, sf001)
    born = dt.date(1990, 1, 1)
    rows = [(1, " ", "Lo", born, "Other", None, None), (2, "", "Lo", born, "Other", None, None)]
    table = spark.createDataFrame(rows, src.patients.schema)
    found = patients.patient_identity_clusters(replace(src, patients=table))
    assert {r.ClusterID for r in found.collect()} == {1, 2}


def test_thresholds_finer_than_a_cent(spark, sf001):
    src = read_sources(spark, sf001)
    amounts = [("100.00",), ("100.01",), ("100.02",)]
    cents = spark.createDataFrame(amounts, "a: string").select(F.col("a").cast("decimal(10,2)").alias("amount"))
    bills = cents.select(
        F.monotonically_increasing_id().alias("billingid"),
        F.lit(1).cast("long").alias("patientid"),
        F.lit(1).cast("long").alias("appointmentid"),
        "amount",
        F.lit("2024-01-01").cast("date").alias("billingdate"),
    )
    assert analytics.high_value_bills(replace(src, billing=bills), threshold=100.005).count() == 2


def test_reading_pins_the_session_zone(spark, sf001):
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    read_table(spark, sf001, "appointments")
    assert spark.conf.get("spark.sql.session.timeZone") == "UTC"


def test_every_specialty_is_forecast_for_the_same_days(spark, sf001):
    rows = models.appointment_volume_forecast(read_sources(spark, sf001)).collect()
    days = {}
    for r in rows:
        days.setdefault(r.Specialty, set()).add(r.ForecastDate)
    assert len(set(map(frozenset, days.values()))) == 1 and len(next(iter(days.values()))) == 30


def test_a_backlog_of_files_is_read_together(spark, sf001):
    folder = work_dir(spark, "backlog")
    read_table(spark, sf001, "billing").repartition(50).write.parquet(f"{folder}/in")
    streams.stream_daily_revenue(spark, f"{folder}/in", f"{folder}/out")
    batches = spark.read.text(f"{folder}/out/*/commits/*").select(F.input_file_name()).distinct().count()
    assert batches <= 3
