"""Merged registrations, the archive and the research copy, on small tables and when run again."""

from __future__ import annotations

import datetime as dt
import hashlib
import hmac
import tempfile
import uuid
from dataclasses import replace

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

import fixture
from clinicflow.plans import jobs, sql_views, upkeep
from clinicflow.sources.schemas import TABLES
from clinicflow.sources.tables import read_table
from conftest import assert_same_bag, rows_of_spark


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="clinicflow-upkeep-")


def test_merge_moves_activity_and_fills_contacts(spark, scratch):
    # Made-up repeated registrations of the first patient.
    again = [
        (7, " ann", "LEE", dt.date(1980, 5, 1), "F", "555-0177", "late@example.org"),
        (5, "Ann ", "Lee", dt.date(1980, 5, 1), "F", "555-0155", None),
    ]
    visits = [*fixture.ROWS["appointments"], (106, 7, 12, None, None, None), (107, None, 12, None, None, None)]
    s = fixture.build(spark, patients=fixture.ROWS["patients"] + again, appointments=visits)
    merged = {r.PatientID: r for r in upkeep.merge_duplicate_patients(s, f"{scratch}/a").collect()}
    assert set(merged) == {1, 2, 3}
    ann = merged[1]
    assert (ann.FirstName, ann.Phone, ann.Email, ann.MergedRecords) == ("Ann", "555-0155", "ann@example.org", 2)
    assert (ann.Appointments, ann.Prescriptions, ann.Bills, ann.HistoryRecords) == (4, 2, 3, 2)
    assert merged[3].Bills == 0
    tables = ["patients", *upkeep.ACTIVITY]
    stored = {t: read_table(spark, f"{scratch}/a", t, suffix="") for t in tables}
    assert stored["appointments"].count() == len(visits)
    upkeep.merge_duplicate_patients(replace(s, **stored), f"{scratch}/b")
    for t in tables:
        assert_same_bag(rows_of_spark(read_table(spark, f"{scratch}/b", t, suffix="")), rows_of_spark(stored[t]))


def test_archive_splits_every_table_once(spark, scratch):
    s = fixture.build(spark, appointments=[(105, 3, 12, dt.datetime(2020, 1, 1), None, None)], treatments=[(1, 105, "x", None), (2, None, "y", None)])
    counts = {r.TableName: (r.LiveRows, r.ArchivedRows) for r in upkeep.archive_inactive_patients(s, f"{scratch}/l", f"{scratch}/a", "1", "2022-01-01").collect()}
    assert counts == {
        "patients": (2, 1), "appointments": (0, 1), "treatments": (1, 1), "prescriptions": (5, 0), "billing": (5, 0), "medical_history": (4, 1)
    }
    live = replace(s, **{t: read_table(spark, f"{scratch}/l", t, suffix="") for t in counts})
    again = upkeep.archive_inactive_patients(live, f"{scratch}/l2", f"{scratch}/a", "2", "2022-01-01")
    assert all(r.ArchivedRows == 0 for r in again.collect())


def test_research_copy_joins_by_keys_and_holds_no_identity(spark, scratch):
    s = fixture.build(spark)
    visits = {r.AppointmentKey: r for r in upkeep.deidentified_extract(s, scratch, "made-up secret").collect()}

    def key(text: str) -> str:
        return hmac.new(b"made-up secret", text.encode(), hashlib.sha256).hexdigest()

    first, unknown = visits[key("appointmentid:101")], visits[key("appointmentid:103")]
    assert first[1:] == (key("patientid:1"), key("doctorid:11"), 2024, 1980, "Female", "Cardiology")
    assert unknown.Specialty is None and unknown.DoctorKey == key("doctorid:19")
    kept = {c for t in TABLES for c in spark.read.parquet(f"{scratch}/{t}").columns}
    assert {c for c in kept if not c.endswith(("key", "year"))} == upkeep.PUBLISHED


def test_refresh_reports_changes_once(spark, scratch):
    database = f"refresh_{uuid.uuid4().hex}"
    jobs.extract_snapshot(fixture.build(spark), f"{scratch}/old")
    jobs.build_warehouse(spark, f"{scratch}/old", database)
    changed = fixture.build(spark)
    bills = changed.billing.filter("billingid <> 405").withColumn("amount", F.col("amount").cast("decimal(10,2)"))
    jobs.extract_snapshot(replace(changed, billing=bills), f"{scratch}/new")
    first = {r.Dataset: r[1:] for r in jobs.refresh_warehouse(spark, f"{scratch}/new", database).collect()}
    assert first["total_billed"] == (2, 1, 1)
    assert first["appointments_count"][1:] == (0, 0)
    assert {r.PatientID: float(r.TotalBilled) for r in spark.table(f"{database}.total_billed").collect()}[2] == 600
    assert all(r[2:] == (0, 0) for r in jobs.refresh_warehouse(spark, f"{scratch}/new", database).collect())


def test_merge_by_month_leaves_other_months_alone(spark):
    target = f"bills_{uuid.uuid4().hex}"
    columns = "id int, amount int, day date"
    days = [dt.date(2024, 1, 5), dt.date(2024, 2, 5), dt.date(2024, 3, 5), None]
    jobs.store_by_month(spark.createDataFrame([(i, i, d) for i, d in enumerate(days)], columns), target, "day")

    def files() -> dict[int, str]:
        return {r.id: r.file for r in spark.table(target).select("id", F.input_file_name().alias("file")).collect()}

    before = files()
    # Bill 1 moves from February to March, which leaves February empty; bill 9 is new.
    batch = spark.createDataFrame([(1, 10, days[2]), (9, 90, days[2]), (9, 90, days[2])], columns)
    for _ in range(2):
        merged = jobs.upsert_months(spark, target, batch, "id", "day").drop(jobs.MONTH_COLUMN)
        assert sorted(map(tuple, merged.collect())) == [(0, 0, days[0]), (1, 10, days[2]), (2, 2, days[2]), (3, 3, None), (9, 90, days[2])]
    after = files()
    assert (after[0], after[3]) == (before[0], before[3]) and after[2] != before[2]


def stored_clinic(spark):
    """The small tables and the warehouse made from them, in a database of their own."""
    database = f"clinic_{uuid.uuid4().hex}"
    s = fixture.build(spark)
    sql_views.store_tables(s, database)
    jobs.extract_snapshot(s, folder := tempfile.mkdtemp(prefix="clinicflow-erase-"))
    jobs.build_warehouse(spark, folder, database)
    return database


def test_erasure_keeps_bills_without_names(spark):
    database = stored_clinic(spark)
    before = {t: rows_of_spark(spark.table(f"{database}.{t}")) for t in TABLES}
    request = spark.createDataFrame([(1,), (1,), (None,), (99,)], "patientid bigint")
    result = {r.TableName: (r.RowCount, r.RowsRemoved) for r in upkeep.erase_patients(spark, database, request).collect()}
    assert len(result) == 20
    visits = {r[0] for r in before["appointments"] if r[1] == 1}
    bills = [
        (r[0], None if r[1] == 1 else r[1], None if r[2] in visits else r[2], *r[3:]) for r in before["billing"]
    ]
    assert_same_bag(rows_of_spark(spark.table(f"{database}.billing")), bills)
    assert result["billing"] == (len(bills), sum(a != b for a, b in zip(bills, before["billing"])))
    for table in ("patients", "appointments", "prescriptions", "medical_history"):
        key = spark.table(f"{database}.{table}").columns.index("patientid")
        left = [r for r in before[table] if r[key] != 1]
        assert_same_bag(rows_of_spark(spark.table(f"{database}.{table}")), left)
        assert result[table] == (len(left), len(before[table]) - len(left))
    assert spark.table(f"{database}.total_billed").filter("PatientID = 1").count() == 0
    again = upkeep.erase_patients(spark, database, request).collect()
    assert {r.TableName: r.RowCount for r in again} == {t: n for t, (n, _) in result.items()}
    assert not any(r.RowsRemoved for r in again)


def fail_at(monkeypatch, spark, number: int):
    """The `number`-th overwriting of a table ends after its old rows are gone and before the new ones are there."""
    insert, writes = DataFrameWriter.insertInto, []

    def failing(self, name, overwrite=None):
        writes.append(name)
        if len(writes) < number:
            return insert(self, name, overwrite=overwrite)
        insert(spark.createDataFrame([], spark.table(name).schema).write, name, overwrite=True)
        raise RuntimeError("stopped")

    monkeypatch.setattr(DataFrameWriter, "insertInto", failing)


def test_stopped_erasure_is_completed(spark, monkeypatch):
    request = spark.createDataFrame([(1,)], "patientid bigint")
    whole, database = stored_clinic(spark), stored_clinic(spark)
    upkeep.erase_patients(spark, whole, request)
    # Each run completes the table at which the one before was stopped, and is stopped at the next but one.
    for _ in range(3):
        with monkeypatch.context() as patch, pytest.raises(RuntimeError):
            fail_at(patch, spark, 3)
            upkeep.erase_patients(spark, database, request)
    upkeep.erase_patients(spark, database, request)
    for table in [*TABLES, "total_billed", "appointments_count"]:
        assert_same_bag(rows_of_spark(spark.table(f"{database}.{table}")), rows_of_spark(spark.table(f"{whole}.{table}")))


def test_stopped_merge_and_deduplication_lose_no_row(spark, scratch, monkeypatch):
    bills = fixture.build(spark).billing
    target = f"merged_{uuid.uuid4().hex}"
    bills.write.format("parquet").saveAsTable(target)
    batch = bills.filter("billingid >= 404").withColumn("amount", -F.col("amount"))

    with monkeypatch.context() as patch, pytest.raises(RuntimeError):
        fail_at(patch, spark, 1)
        jobs.upsert_table(spark, target, batch, "billingid")
    assert spark.table(target).count() == 0
    merged = rows_of_spark(jobs.upsert_table(spark, target, batch, "billingid"))
    assert_same_bag(merged, rows_of_spark(jobs.merge_by_key(bills, batch, "billingid")))

    # De-duplication stopped after the staged rows were complete and part of the folder was written.
    bills.write.parquet(f"{scratch}/_staging_billing")
    bills.limit(1).write.option("mapreduce.fileoutputcommitter.marksuccessfuljobs", "false").parquet(f"{scratch}/billing")
    assert_same_bag(rows_of_spark(jobs.deduplicate_billing_snapshot(spark, scratch)), rows_of_spark(bills))
