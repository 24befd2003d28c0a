"""A small hand-built clinic whose results are worked out by hand.

Every id kind has its own range (patients 1-3, doctors 11-19, medications 21-29, appointments
101-105, treatments 2xx, prescriptions 3xx, bills 4xx, history 5xx), so a join on the wrong key finds
nothing. Odd rows on purpose: an appointment with an unknown doctor (19), a treatment and a bill for a
missing appointment (999), a prescription of a missing medication (29) and one by an unknown doctor,
two medications sharing a name, a lower-case condition, a history row without a patient, a visit at
11:59:59, one at noon, one at midnight, one crossing midnight and one without an end.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import SparkSession

from clinicflow.sources.schemas import TABLES, raw_schema
from clinicflow.sources.tables import Sources

D = dt.date(2024, 3, 4)


def ts(h: int, m: int, s: int = 0, day: int = 4) -> dt.datetime:
    return dt.datetime(2024, 3, day, h, m, s)


ROWS = {
    "patients": [
        (1, "Ann", "Lee", dt.date(1980, 5, 1), "Female", None, "ann@example.org"),
        (2, "Bo", "Park", dt.date(1990, 1, 2), "Male", "555-0100", None),
        (3, "Cy", "Ng", dt.date(2000, 7, 9), "Other", None, None),
    ],
    "doctors": [
        (11, "Dr. Eva", "Stone", "Cardiology", None, None),
        (12, "Dr. Finn", "Roe", "Neurology", None, None),
        (13, "Gil", "Moss", "Dermatology", None, None),
    ],
    "appointments": [
        (101, 1, 11, ts(11, 59, 59), "Checkup", ts(12, 30, 19)),
        (102, 1, 11, ts(12, 0), "Follow-up", ts(12, 15)),
        (103, 1, 19, ts(0, 0), "Night visit", ts(0, 10)),
        (104, 2, 12, ts(23, 30), "Late visit", ts(0, 15, day=5)),
        (105, 3, 12, ts(9, 0), "Consult", None),
    ],
    "treatments": [
        (201, 101, "ECG", D),
        (202, 101, "Blood test", D),
        (203, 102, "X-ray", D),
        (204, 104, "MRI", D),
        (205, 999, "Orphan", D),
    ],
    "medications": [
        (21, "Alpha", "5 mg", None),
        (22, "Alpha", "10 mg", "nausea"),
        (23, "Beta", "500mg", None),
    ],
    "prescriptions": [
        (301, 1, 11, 21, D, "daily"),
        (302, 1, 11, 22, D, None),
        (303, 2, 11, 23, D, "twice"),
        (304, 2, 12, 29, D, "once"),
        (305, 2, 19, 23, D, None),
    ],
    "billing": [
        (401, 1, 101, Decimal("100.00"), D),
        (402, 1, 101, Decimal("100.01"), D),
        (403, 1, 999, Decimal("800.00"), D),
        (404, 2, 104, Decimal("600.00"), D),
        (405, 2, 102, Decimal("400.00"), D),
    ],
    "medical_history": [
        (501, 1, "Hypertension", dt.date(2020, 1, 1), None),
        (502, 1, "Hypertension", dt.date(2021, 1, 1), "diet"),
        (503, 2, "hypertension", dt.date(2019, 6, 1), None),
        (504, 3, "Asthma", dt.date(2018, 2, 2), "inhaler"),
        (505, None, "Asthma", dt.date(2018, 3, 3), None),
    ],
}


def build(spark: SparkSession, rows: dict | None = None, **overrides) -> Sources:
    """The fixture as `Sources`; `overrides` replace whole tables (e.g. `treatments=[]`)."""
    data = {**(rows or ROWS), **overrides}
    return Sources(**{t: spark.createDataFrame(data[t], raw_schema(t)) for t in TABLES})
