"""One patient or one hour that holds a large share of the rows: results stay, and work is spread."""

from __future__ import annotations

import datetime as dt
import random
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from clinicflow.operators import analytics, curated, joins, reports, visits
from clinicflow.sources.tables import read_sources
from conftest import assert_same_bag, rows_of_spark

PER_PATIENT_REPORTS = [
    reports.patient_appointment_summary,
    reports.billing_analysis_report,
    reports.treatment_summary_report,
    analytics.average_treatments_per_appointment,
]


@pytest.fixture
def half_walk_in(spark, sf001):
    """The tables with half of all visits and bills moved to patient 1, and no automatic broadcast."""
    src = read_sources(spark, sf001)

    def moved(rows, key):
        return rows.withColumn("patientid", F.when(F.col(key) % 2 == 0, F.lit(1).cast("long")).otherwise(F.col("patientid")))

    settings = {"spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.coalescePartitions.enabled": "false"}
    before = {k: spark.conf.get(k) for k in settings}
    for k, v in settings.items():
        spark.conf.set(k, v)
    yield replace(
        src, appointments=moved(src.appointments, "appointmentid"), billing=moved(src.billing, "appointmentid")
    )
    for k, v in before.items():
        spark.conf.set(k, v)


@pytest.mark.parametrize("report", PER_PATIENT_REPORTS, ids=lambda f: f.__name__)
def test_a_busy_patient_is_spread(spark, half_walk_in, report, monkeypatch):
    # The settings of the fixture hold while the plans below run, so nothing is merged or broadcast by size.
    expected = rows_of_spark(report(half_walk_in))
    monkeypatch.setattr(joins, "ROWS_PER_PART", 50)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    found = report(half_walk_in)
    assert_same_bag(rows_of_spark(found), expected)
    per_task = found.groupBy(F.spark_partition_id()).count().agg(F.max("count"), F.sum("count")).first()
    assert per_task[0] < per_task[1] / 3


def test_stored_bills_are_counted_by_patient_only_in_large_groups(spark, half_walk_in, monkeypatch):
    expected = rows_of_spark(reports.billing_analysis_report(half_walk_in))
    monkeypatch.setattr(joins, "ROWS_PER_PART", 50)
    bills = curated.billing_with_appointments(half_walk_in)
    counted = joins.in_large_groups(bills, "BillingPatientID").groupBy("BillingPatientID").count().collect()
    every = bills.groupBy("BillingPatientID").count().collect()
    assert {tuple(r) for r in every if r[1] > 50} <= {tuple(r) for r in counted}
    assert len(counted) < len(every) / 10
    stored = replace(half_walk_in, stored={"billing_with_appointments": bills})
    assert_same_bag(rows_of_spark(reports.billing_analysis_report(stored)), expected)


def test_double_bookings_equal_all_pairs(spark, sf001):
    src = read_sources(spark, sf001)
    chance = random.Random(3)
    start = dt.datetime(2024, 5, 6, 8)
    rows = []
    for i in range(250):
        begin = start + dt.timedelta(seconds=chance.choice([60, 600, 1800]) * chance.randrange(12))
        length = chance.choice([0, 1, 59, 600, 1800, 3600, 9000])
        rows.append((i, None, chance.randrange(4) or None, begin, None, begin + dt.timedelta(seconds=length)))
    table = spark.createDataFrame(rows, "appointmentid: bigint, patientid: bigint, doctorid: bigint, "
                                  "appointmentdate: timestamp_ntz, reason: string, enddate: timestamp_ntz")
    expected = []
    for i, _, doctor, s, _, e in rows:
        shared = [
            (min(e, f) - max(s, b)).total_seconds()
            for j, _, other, b, _, f in rows
            if j != i and doctor and other == doctor and b < e and s < f and s < e and b < f
        ]
        if shared:
            expected.append((float(i), float(doctor), float(len(shared)), max(shared)))
    assert_same_bag(rows_of_spark(visits.doctor_double_bookings(replace(src, appointments=table))), expected)
