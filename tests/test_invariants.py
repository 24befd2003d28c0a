"""Invariants that hold on any data: totals reconcile, shares sum to 100, keys stay unique, and the
layout of the input (partitioning) never changes a result; plus the exact rounding helper against
Python's decimal arithmetic."""

from __future__ import annotations

from decimal import ROUND_HALF_UP, Decimal

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from clinicflow.functions.columns import ratio_half_away
from clinicflow.operators import analytics, billing, curated, reports, visits
from clinicflow.sources.tables import Sources, read_sources
from conftest import assert_same_bag, data_root, rows_of_spark


@pytest.fixture(scope="module")
def s(spark):
    return read_sources(spark, f"{data_root()}/sf0.01")


def test_patient_totals_sum_to_distinct_bill_total(s):
    per_patient = curated.total_billed(s).agg(F.sum("TotalBilled")).first()[0]
    overall = analytics.revenue_statistics(s).first().TotalBilling
    assert per_patient == overall


def test_condition_shares_sum_to_100(s):
    total = reports.condition_distribution_report(s).agg(F.sum("Percentage")).first()[0]
    assert abs(total - 100.0) < 1e-9


def test_summary_report_is_unique_per_visit(s):
    r = reports.patient_appointment_summary(s)
    assert r.count() == r.select("AppointmentID").distinct().count()


def test_treatment_totals_have_one_definition(s):
    assert_same_bag(rows_of_spark(curated.treatments_count(s)), rows_of_spark(curated.total_treatments_per_patient(s)))


def test_rollup_levels_add_up(s):
    rows = billing.monthly_revenue_by_specialty(s).collect()
    total = [r for r in rows if r.GroupingLevel == 2]
    assert len(total) == 1
    assert sum(r.TotalRevenue for r in rows if r.GroupingLevel == 1) == total[0].TotalRevenue
    assert sum(r.BillCount for r in rows if r.GroupingLevel == 0) == total[0].BillCount


def test_running_total_ends_at_grand_total(s):
    rows = sorted(billing.revenue_running_total(s).collect(), key=lambda r: r.Month)
    assert rows[-1].RunningRevenue == analytics.revenue_statistics(s).first().TotalBilling


def test_condition_trends_add_up_to_condition_counts(s):
    by_year = analytics.condition_trends(s).groupBy("Condition").agg(F.sum("PatientCount").alias("n"))
    assert_same_bag(rows_of_spark(by_year), rows_of_spark(curated.condition_count(s)))


@pytest.mark.parametrize(
    "build",
    [
        curated.total_billed,
        curated.billing_with_appointments,
        reports.billing_analysis_report,
        reports.patient_appointment_summary,
        visits.repeat_visits_within_30_days,
        visits.doctor_double_bookings,
    ],
    ids=lambda f: f.__name__,
)
def test_input_layout_changes_nothing(s, build):
    shuffled = Sources(**{t: df.repartition(7, F.rand(5)) for t, df in s.items()})
    assert_same_bag(rows_of_spark(build(shuffled)), rows_of_spark(build(s)))


@settings(max_examples=25, deadline=None)
@given(
    visits=st.lists(
        st.tuples(st.integers(min_value=1, max_value=3), st.integers(min_value=0, max_value=4 * 24 * 4)),
        min_size=1,
        max_size=30,
    )
)
def test_day_split_predecessor_equals_plain_window(spark, visits):
    import datetime as dt

    from pyspark.sql import Window

    from clinicflow.operators.visits import previous_in_order

    start = dt.datetime(2024, 1, 1, 0, 0)
    rows = [(i, p, start + dt.timedelta(minutes=15 * q)) for i, (p, q) in enumerate(visits)]
    df = spark.createDataFrame(rows, "appointmentid long, patientid long, appointmentdate timestamp_ntz")
    got = previous_in_order(df, "patientid", "appointmentdate", "appointmentid")
    w = Window.partitionBy("patientid").orderBy("appointmentdate", "appointmentid")
    want = df.select(
        "appointmentid",
        "patientid",
        "appointmentdate",
        F.lag("appointmentid").over(w).alias("prev_appointmentid"),
        F.lag("appointmentdate").over(w).alias("prev_appointmentdate"),
    )
    assert_same_bag(rows_of_spark(got), rows_of_spark(want))


@settings(max_examples=60, deadline=None)
@given(
    nums=st.lists(st.integers(min_value=-(10**12), max_value=10**12), min_size=1, max_size=8),
    den=st.integers(min_value=1, max_value=10**7),
    places=st.integers(min_value=0, max_value=3),
)
def test_exact_rounding_matches_decimal(spark, nums, den, places):
    df = spark.createDataFrame([(n, den) for n in nums], "n long, d long")
    got = [r[0] for r in df.select(ratio_half_away("n", "d", places)).collect()]
    quantum = Decimal(1).scaleb(-places)
    want = []
    for n in nums:
        q = (Decimal(abs(n)) / Decimal(den)).quantize(quantum, rounding=ROUND_HALF_UP)
        want.append(float(q if n >= 0 else -q))
    assert got == want
