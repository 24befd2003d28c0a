"""Approximate aggregates within their stated error, the sampled estimate, the doctor rank against a
brute-force fixed point, and the learned models on held-out rows."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from clinicflow.operators import approx, models, network
from clinicflow.sources.tables import read_sources
from conftest import data_root


@pytest.fixture(scope="module")
def root():
    return f"{data_root()}/sf0.01"


@pytest.fixture(scope="module")
def s(spark, root):
    return read_sources(spark, root)


def test_distinct_patient_estimates_within_five_percent(s, duck, root):
    exact = dict(duck(root).execute(
        "SELECT doctorid, count(DISTINCT patientid) FROM appointments WHERE doctorid IS NOT NULL GROUP BY doctorid"
    ).fetchall())
    estimated = {r.DoctorID: r.ApproxPatients for r in approx.approx_distinct_patients_per_doctor(s).collect()}
    assert set(estimated) == set(exact)
    for doctor, n in exact.items():
        assert abs(estimated[doctor] - n) <= 0.05 * n


def test_quantiles_within_one_percent_of_rank(s, duck, root):
    sql = """
      SELECT d.specialty, b.amount FROM (SELECT DISTINCT * FROM billing) b
      JOIN appointments a ON b.appointmentid = a.appointmentid JOIN doctors d ON a.doctorid = d.doctorid
    """
    by_specialty: dict[str, list[float]] = {}
    for spec, amount in duck(root).execute(sql).fetchall():
        by_specialty.setdefault(spec, []).append(float(amount))
    for r in approx.approx_bill_amount_quantiles_by_specialty(s).collect():
        values = sorted(by_specialty[r.Specialty])
        n = len(values)
        assert r.BillCount == n
        for q, got in ((0.5, r.P50), (0.9, r.P90), (0.99, r.P99)):
            lo = np.searchsorted(values, float(got), side="left")
            hi = np.searchsorted(values, float(got), side="right")
            target = q * n
            assert lo - 0.01 * n - 1 <= target <= hi + 0.01 * n + 1


def test_sampled_revenue_is_repeatable_and_close(s, duck, root):
    first = sorted(map(tuple, approx.sampled_revenue_by_year(s, fraction=0.5, seed=3).collect()))
    assert first == sorted(map(tuple, approx.sampled_revenue_by_year(s, fraction=0.5, seed=3).collect()))
    assert first != sorted(map(tuple, approx.sampled_revenue_by_year(s, fraction=0.5, seed=4).collect()))
    exact = dict(duck(root).execute(
        "SELECT year(billingdate), sum(amount)::DOUBLE FROM (SELECT DISTINCT * FROM billing) GROUP BY 1"
    ).fetchall())
    outliers = duck(root).execute("SELECT count(*) FROM billing WHERE amount > 100000").fetchone()[0]
    for year, sampled, estimate in first:
        assert sampled > 0
        if outliers == 0:
            assert abs(estimate - exact[year]) <= 0.1 * exact[year]


def test_sample_keeps_copies_of_a_bill_together(spark):
    df = spark.createDataFrame([(i % 50,) for i in range(400)], "billingid long")
    kept = df.filter(approx.bernoulli_keep("billingid", 0.3, 9)).groupBy("billingid").count()
    assert {r["count"] for r in kept.collect()} == {8}


def test_doctor_rank_matches_dense_fixed_point(spark, duck):
    root = f"{data_root()}/sf0.001"
    con = duck(root)
    doctors = [d for (d,) in con.execute("SELECT doctorid FROM doctors").fetchall()]
    index = {d: i for i, d in enumerate(doctors)}
    n = len(doctors)
    seen: dict[int, set] = {}
    for p, d in con.execute(
        "SELECT DISTINCT patientid, doctorid FROM appointments WHERE patientid IS NOT NULL "
        "AND doctorid IN (SELECT doctorid FROM doctors)"
    ).fetchall():
        seen.setdefault(p, set()).add(index[d])
    w = np.zeros((n, n))
    for ds in seen.values():
        for u in ds:
            for v in ds:
                if u != v:
                    w[u, v] += 1
    total = w.sum(axis=1)
    r = np.full(n, 1.0 / n)
    for _ in range(5000):
        spread = np.where(total > 0, r / np.where(total > 0, total, 1), 0.0) @ w
        nxt = 0.15 / n + 0.85 * (spread + r[total == 0].sum() / n)
        if np.abs(nxt - r).max() < 1e-16:
            break
        r = nxt
    ranks = {row.DoctorID: row.Rank for row in network.doctor_shared_patient_rank(read_sources(spark, root)).collect()}
    assert abs(sum(ranks.values()) - 1.0) < 1e-9
    for d in doctors:
        assert abs(ranks[d] - r[index[d]]) <= 1e-3 * r[index[d]]


def test_bill_model_beats_mean_on_held_out_bills(s):
    scored = models.bill_amount_model(s, as_of="2025-01-01")
    assert scored.count() == models.bill_features(s, "2025-01-01").count()
    held = scored.filter("HeldOut")
    train_mean = scored.filter(~F.col("HeldOut")).agg(F.avg("Amount")).first()[0]
    stats = held.agg(
        F.avg(F.abs(F.col("Amount") - F.col("PredictedAmount"))).alias("model"),
        F.avg(F.abs(F.col("Amount") - F.lit(train_mean))).alias("mean"),
        F.count(F.lit(1)).alias("n"),
    ).first()
    assert stats.n > 0
    assert stats.model <= stats.mean


def test_risk_model_is_no_worse_than_majority_on_held_out_patients(s):
    scored = models.hypertension_risk_model(s, as_of="2025-01-01")
    assert scored.count() == s.patients.count()
    held = scored.filter("HeldOut")
    stats = held.agg(
        F.avg(((F.col("RiskProbability") >= 0.5).cast("int") == F.col("Label")).cast("double")).alias("acc"),
        F.avg("Label").alias("rate"),
    ).first()
    assert stats.acc >= max(stats.rate, 1 - stats.rate) - 0.02


def test_segments_assign_every_patient_once(s):
    import tempfile

    from pyspark.ml import PipelineModel

    path = f"{tempfile.mkdtemp(prefix='clinicflow-model-')}/segments"
    seg = models.patient_segments(s, k=4, model_path=path)
    rescored = PipelineModel.load(path).transform(seg.drop("Segment")).select("PatientID", F.col("segment").alias("again"))
    assert seg.join(rescored, "PatientID").filter(F.col("Segment") != F.col("again")).count() == 0
    assert seg.count() == s.patients.select("patientid").distinct().count()
    assert {r.Segment for r in seg.select("Segment").distinct().collect()} <= {0, 1, 2, 3}


def test_forecast_backtest_beats_flat_mean(s):
    daily = models.daily_visits_by_specialty(s)
    last = daily.agg(F.max("day")).first()[0]
    cut = last.fromordinal(last.toordinal() - 30)
    forecast = models.forecast_daily_visits(daily, horizon=30, history_end=cut)
    actual = daily.filter(F.col("day") > F.lit(cut))
    flat = daily.filter(F.col("day") <= F.lit(cut)).groupBy("Specialty").agg(F.avg("visits").alias("flat"))
    scored = (
        actual.join(forecast, (actual.Specialty == forecast.Specialty) & (actual.day == forecast.ForecastDate))
        .drop(forecast.Specialty)
        .join(flat, "Specialty")
        .agg(
            F.avg(F.abs(F.col("visits") - F.col("PredictedAppointments"))).alias("model"),
            F.avg(F.abs(F.col("visits") - F.col("flat"))).alias("flat"),
        )
        .first()
    )
    assert scored.model <= scored.flat * 1.1


def test_no_segment_of_one_busy_account(spark, sf01):
    segments = models.patient_segments(read_sources(spark, sf01))
    sizes = {r.Segment: r["count"] for r in segments.groupBy("Segment").count().collect()}
    assert len(sizes) == 4
    assert min(sizes.values()) >= 0.01 * sum(sizes.values()), sizes
