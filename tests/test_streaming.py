"""Streaming jobs over files that arrive in several drops, with restarts in between."""

from __future__ import annotations

import datetime as dt
import os
import tempfile
from decimal import Decimal

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from clinicflow.plans import queries as runs
from clinicflow.streaming import jobs as streams
from conftest import assert_same_bag, rows_of_spark

BILL_TYPE = pa.schema(
    [
        ("billingid", pa.int64()),
        ("patientid", pa.int64()),
        ("appointmentid", pa.int64()),
        ("amount", pa.decimal128(10, 2)),
        ("billingdate", pa.date32()),
    ]
)
VISIT_TYPE = pa.schema(
    [
        ("appointmentid", pa.int64()),
        ("patientid", pa.int64()),
        ("doctorid", pa.int64()),
        ("appointmentdate", pa.timestamp("us")),
        ("reason", pa.string()),
        ("enddate", pa.timestamp("us")),
    ]
)


def bill(i, day, amount, patient=1):
    return (i, patient, 100 + i, Decimal(amount), dt.date(2024, 3, 1) + dt.timedelta(days=day))


def drop(folder, name, rows, schema):
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    pq.write_table(pa.Table.from_arrays([pa.array(c, type=f.type) for c, f in zip(cols, schema)], schema=schema),
                   os.path.join(folder, f"{name}.parquet"))


FIRST = [bill(1, 0, "10.00"), bill(2, 0, "1500.00"), bill(3, 1, "20.00")]
SECOND = [bill(2, 0, "1500.00"), bill(4, 2, "2500.00"), bill(5, 2, "5.00")]  # bill 2 re-sent
THIRD = [bill(3, 1, "20.00"), bill(6, 9, "7.00")]  # bill 3 re-sent much later


def test_ingest_resumes_without_loss_or_repeat(spark):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    drop(src, "a", FIRST, BILL_TYPE)
    streams.stream_billing_ingest(spark, src, out)
    drop(src, "b", SECOND, BILL_TYPE)
    drop(src, "c", THIRD, BILL_TYPE)
    result = streams.stream_billing_ingest(spark, src, out)
    expected = spark.createDataFrame(FIRST + SECOND + THIRD, result.schema)
    assert_same_bag(rows_of_spark(result), rows_of_spark(expected))
    again = streams.stream_billing_ingest(spark, src, out)
    assert again.count() == len(FIRST + SECOND + THIRD)


def test_dedup_alerts_and_daily_revenue_across_drops(spark):
    src = tempfile.mkdtemp()
    outs = {k: tempfile.mkdtemp() for k in ("dedup", "alerts", "daily", "weekly")}
    for name, rows in (("a", FIRST), ("b", SECOND), ("c", THIRD)):
        drop(src, name, rows, BILL_TYPE)
        dedup = streams.stream_bill_dedup(spark, src, outs["dedup"])
        alerts = streams.stream_high_value_bill_alerts(spark, src, outs["alerts"], threshold=1000)
        daily = streams.stream_daily_revenue(spark, src, outs["daily"])
        weekly = streams.stream_weekly_revenue_sliding(spark, src, outs["weekly"])
    assert sorted(r.billingid for r in dedup.collect()) == [1, 2, 3, 4, 5, 6]
    assert sorted(r.BillingID for r in alerts.collect()) == [2, 4]
    by_day = {r.BillingDate.day: (r.BillCount, r.Revenue) for r in daily.collect()}
    assert by_day == {1: (2, Decimal("1510.00")), 2: (1, Decimal("20.00")), 3: (2, Decimal("2505.00")), 10: (1, Decimal("7.00"))}
    windows = {r.WindowStart: (r.BillCount, r.WindowEnd) for r in weekly.collect()}
    assert windows[dt.date(2024, 3, 1)] == (5, dt.date(2024, 3, 8))
    assert windows[dt.date(2024, 2, 24)][0] == 2
    assert len(windows) == 7 + 3 + 7 - 1  # days 1-3 and day 10 each open 7 windows; overlaps merge


def test_late_bills_beyond_watermark_are_dropped(spark):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    drop(src, "a", [bill(1, 0, "1.00"), bill(2, 19, "2.00")], BILL_TYPE)
    streams.stream_late_bill_watermark(spark, src, out)
    # Day 0 is 19 days behind the newest bill (more than 7): dropped. Day 15 is 4 days behind: kept.
    drop(src, "b", [bill(3, 0, "4.00"), bill(4, 15, "8.00")], BILL_TYPE)
    streams.stream_late_bill_watermark(spark, src, out)
    drop(src, "c", [bill(5, 40, "16.00")], BILL_TYPE)
    streams.stream_late_bill_watermark(spark, src, out)
    result = streams.stream_late_bill_watermark(spark, src, out)
    days = {r.BillingDate.isoformat(): r.Revenue for r in result.collect()}
    assert days["2024-03-01"] == Decimal("1.00")
    assert days["2024-03-16"] == Decimal("8.00")
    assert days["2024-03-20"] == Decimal("2.00")
    assert "2024-04-10" not in days


def test_each_period_arrives_before_the_next_is_written(spark, tmp_path):
    rows = spark.createDataFrame([(1, dt.date(2023, 5, 1)), (2, dt.date(2023, 6, 1)), (3, dt.date(2024, 1, 1))], "id int, day date")
    there = [sorted(os.listdir(tmp_path)) for _ in streams.stage_arrivals(rows, "day", str(tmp_path), "bills", "year")]
    assert there == [["bills-2023"], ["bills-2023", "bills-2024"]]


def test_care_episodes_split_at_thirty_days(spark):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    t0 = dt.datetime(2024, 1, 1, 9, 0)
    visits = [
        (1, 7, 11, t0, "a", None),
        (2, 7, 11, t0 + dt.timedelta(days=29, hours=23), "b", None),
        (3, 7, 11, t0 + dt.timedelta(days=59, hours=23), "c", None),  # exactly 30 days later: new episode
        (4, 8, 11, t0, "d", None),
        (5, None, 11, t0, "e", None),
    ]
    drop(src, "a", visits[:2], VISIT_TYPE)
    streams.stream_care_episodes(spark, src, out)
    drop(src, "b", visits[2:], VISIT_TYPE)
    result = streams.stream_care_episodes(spark, src, out)
    episodes = sorted((r.PatientID, r.EpisodeStart, r.Visits) for r in result.collect())
    assert episodes == [(7, t0, 2), (7, t0 + dt.timedelta(days=59, hours=23), 1), (8, t0, 1)]


def test_hourly_counts_follow_late_bookings(spark):
    src, out = tempfile.mkdtemp(), tempfile.mkdtemp()
    t0 = dt.datetime(2024, 1, 1, 9, 15)
    drop(src, "a", [(1, 1, 11, t0, "a", None), (2, 1, 11, t0 + dt.timedelta(hours=1), "b", None)], VISIT_TYPE)
    streams.stream_hourly_appointments_per_doctor(spark, src, out)
    drop(src, "b", [(3, 2, 11, t0 + dt.timedelta(minutes=30), "c", None), (4, 2, None, t0, "d", None)], VISIT_TYPE)
    result = streams.stream_hourly_appointments_per_doctor(spark, src, out)
    counts = sorted((r.WindowStart.hour, r.Appointments) for r in result.collect())
    assert counts == [(9, 2), (10, 1)]


T0 = dt.datetime(2024, 1, 1, 9, 0)


@pytest.mark.parametrize(
    "query, expected",
    [
        (runs.stream_care_episodes, [(7, T0, T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=32), 2)]),
        (runs.stream_daily_revenue, [(dt.date(2024, 3, 1), 2, Decimal("1510.00")), (dt.date(2024, 3, 2), 1, Decimal("20.00"))]),
        (runs.stream_high_value_bill_alerts, [(2, 1, 102, Decimal("1500.00"), dt.date(2024, 3, 1))]),
        (
            runs.stream_hourly_appointments_per_doctor,
            [(11, T0, T0 + dt.timedelta(hours=1), 1), (11, T0 + dt.timedelta(days=2), T0 + dt.timedelta(days=2, hours=1), 1)],
        ),
        (
            runs.stream_weekly_revenue_sliding,
            [
                (day, day + dt.timedelta(days=7), count, Decimal(revenue))
                for day, count, revenue in [
                    (dt.date(2024, 2, 24), 2, "1510.00"),
                    *[(dt.date(2024, 2, 25) + dt.timedelta(days=i), 3, "1530.00") for i in range(6)],
                    (dt.date(2024, 3, 2), 1, "20.00"),
                ]
            ],
        ),
    ],
)
def test_streams_read_tables_stored_as_folders_of_part_files(spark, tmp_path, query, expected):
    visits = [(1, 7, 11, T0, "a", None), (2, 7, 11, T0 + dt.timedelta(days=2), "b", None)]
    for table, rows, schema in (("billing", FIRST, BILL_TYPE), ("appointments", visits, VISIT_TYPE)):
        folder = tmp_path / f"{table}.parquet"
        folder.mkdir()
        for i, row in enumerate(rows):
            drop(folder, f"part-{i}", [row], schema)
    assert sorted(tuple(r) for r in query(spark, str(tmp_path)).collect()) == expected
