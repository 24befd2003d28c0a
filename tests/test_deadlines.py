"""Reports of what did not happen in time, over files that arrive day by day, with restarts in between."""

from __future__ import annotations

import datetime as dt
import os
import random

import pyarrow as pa
import pytest

from clinicflow.streaming import deadlines
from conftest import assert_same_bag, data_root, rows_of_duck, rows_of_spark
from test_streaming import BILL_TYPE, VISIT_TYPE, bill, drop

PRESCRIPTION_TYPE = pa.schema(
    [
        ("prescriptionid", pa.int64()),
        ("patientid", pa.int64()),
        ("doctorid", pa.int64()),
        ("medicationid", pa.int64()),
        ("prescriptiondate", pa.date32()),
        ("dosageinstructions", pa.string()),
    ]
)
START = dt.datetime(2024, 3, 1, 9, 30)


def visit(i, day, patient=1):
    return (i, patient, 11, START + dt.timedelta(day), None, None)


def prescription(i, day, patient=1):
    return (i, patient, 11, 21, START.date() + dt.timedelta(day), None)


@pytest.fixture
def folders(tmp_path):
    made = [tmp_path / name for name in ("visits", "others", "out")]
    for folder in made[:2]:
        os.mkdir(folder)
    return [str(f) for f in made]


def test_unbilled_visits(spark, folders):
    visits, bills, out = folders

    def run(name, new_visits, new_bills):
        drop(visits, name, new_visits, VISIT_TYPE)
        drop(bills, name, new_bills, BILL_TYPE)
        return sorted(r.AppointmentID for r in deadlines.stream_unbilled_visits(spark, visits, bills, out).collect())

    # Bill i settles visit 100 + i: 101 on its last day, 102 a day late, 103 never, 104 before the visit.
    assert run("a", [visit(101, 0), visit(102, 0, None), visit(103, 1), visit(104, 2)], [bill(4, 0, "1.00")]) == []
    assert run("b", [visit(105, 14)], [bill(1, 14, "1.00"), bill(1, 14, "1.00")]) == []
    assert run("c", [visit(106, 15)], [bill(2, 15, "1.00")]) == [102]
    assert run("d", [visit(107, 16)], [bill(99, 40, "1.00")]) == [102, 103]
    assert run("e", [], []) == [102, 103]


def test_overdue_followups(spark, folders):
    visits, prescriptions, out = folders

    def run(name, new_visits, new_prescriptions):
        drop(visits, name, new_visits, VISIT_TYPE)
        drop(prescriptions, name, new_prescriptions, PRESCRIPTION_TYPE)
        found = deadlines.stream_overdue_followups(spark, prescriptions, visits, out, days=10)
        return sorted((r.PatientID, (r.PrescriptionDate - START.date()).days) for r in found.collect())

    first = [prescription(1, 0, 1), prescription(2, 0, 2), prescription(3, 0, 2), prescription(4, 0, 3), prescription(5, 0, None)]
    assert run("a", [visit(1, 0, 2)], first) == []
    # Patient 1 is seen on the last day, 3 gets another prescription; nothing arrives for 2.
    assert run("b", [visit(2, 10, 1)], [prescription(6, 9, 3)]) == []
    assert run("c", [visit(3, 11, 4)], [prescription(7, 11, 4)]) == [(2, 0)]
    assert run("d", [visit(4, 30, 2)], [prescription(8, 30, 5)]) == [(2, 0), (3, 9), (4, 11)]
    assert run("e", [], []) == [(2, 0), (3, 9), (4, 11)]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_whole_tables_equal_reference_sql(spark, duck, tmp_path, folder):
    root = f"{data_root()}/{folder}"
    unbilled = deadlines.stream_unbilled_visits(
        spark, root, root, f"{tmp_path}/a", visit_glob="appointments.parquet", bill_glob="billing.parquet"
    )
    assert_same_bag(rows_of_spark(unbilled), rows_of_duck(duck(root), deadlines.STREAM_UNBILLED_VISITS_SQL))
    overdue = deadlines.stream_overdue_followups(
        spark, root, root, f"{tmp_path}/b", prescription_glob="prescriptions.parquet", visit_glob="appointments.parquet"
    )
    assert_same_bag(rows_of_spark(overdue), rows_of_duck(duck(root), deadlines.STREAM_OVERDUE_FOLLOWUPS_SQL))
