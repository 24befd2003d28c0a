"""Approximate and sampled aggregates with stated error bounds.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna summaries for quantiles) merge
partial states per map task, so their cost per group is constant however many rows a group holds.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.sources.tables import Sources


def approx_distinct_patients_per_doctor(s: Sources, log_buckets: int = 14) -> DataFrame:
    """Estimated distinct non-NULL patients per non-NULL doctorid (unknown doctors included).

    A HyperLogLog sketch with 2^`log_buckets` buckets (14 keep estimates well inside 5%); it holds small
    counts as lists of values, which makes them all but exact. A doctor whose visits all lack a patient gets 0.
    """
    return (
        s.appointments.filter(F.col("doctorid").isNotNull())
        .groupBy(F.col("doctorid").alias("DoctorID"))
        .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patientid", log_buckets)).cast("double").alias("ApproxPatients"))
    )


def approx_bill_amount_quantiles_by_specialty(s: Sources, accuracy: int = 10000) -> DataFrame:
    """Approximate median, 90th and 99th percentile of distinct bill amounts per doctor specialty.

    Each returned value is an amount that occurs among the group's bills, within 1/accuracy of the
    group's size from the exact rank; BillCount is exact.
    """
    b = s.bills().select("appointmentid", "amount")
    a = s.appointments.select(F.col("appointmentid").alias("a_id"), "doctorid")
    d = s.doctors.select(F.col("doctorid").alias("d_id"), "specialty")
    q = F.percentile_approx("amount", [0.5, 0.9, 0.99], accuracy)
    return (
        b.join(a, F.col("appointmentid") == F.col("a_id"))
        .join(d, F.col("doctorid") == F.col("d_id"))
        .groupBy(F.col("specialty").alias("Specialty"))
        .agg(F.count(F.lit(1)).alias("BillCount"), q.alias("q"))
        .select(
            "Specialty",
            "BillCount",
            F.col("q")[0].cast("decimal(10,2)").alias("P50"),
            F.col("q")[1].cast("decimal(10,2)").alias("P90"),
            F.col("q")[2].cast("decimal(10,2)").alias("P99"),
        )
    )


def approx_top_conditions(s: Sources, min_share: float = 0.01) -> DataFrame:
    """Conditions holding at least `min_share` of all history records, with their record counts.

    Condition texts are few, so the counts are exact (partial aggregation keeps one row per text per
    map task), which is inside any stated error; the total is a window over those per-text rows, so
    the history is scanned once.
    """
    counts = s.medical_history.groupBy(F.col("condition").alias("Condition")).agg(
        F.count(F.lit(1)).alias("ApproxRecords")
    )
    total = F.sum("ApproxRecords").over(Window.partitionBy())
    return (
        counts.withColumn("_total", total)
        .filter(F.col("ApproxRecords") >= F.lit(min_share) * F.col("_total"))
        .select("Condition", "ApproxRecords")
    )


APPROX_TOP_CONDITIONS_SQL = """
SELECT condition AS Condition, count(*) AS ApproxRecords FROM medical_history GROUP BY condition
HAVING count(*) >= 0.01 * (SELECT count(*) FROM medical_history)
"""


def bernoulli_keep(key: str, fraction: float, seed: int):
    """A per-key coin with probability `fraction`: a 53-bit slice of xxhash64(key, seed) below
    fraction * 2^53.

    The decision depends only on the key and the seed, so it is the same on every rerun and for
    every copy of a row, and it can be applied before any shuffle.
    """
    bits = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(2**53))
    return bits < F.lit(int(fraction * 2**53))


def sampled_revenue_by_year(s: Sources, fraction: float = 0.01, seed: int = 42) -> DataFrame:
    """Yearly revenue estimated from a Bernoulli sample of distinct bills (sum of sampled amounts / f).

    Sampling by billingid hash runs in the scan, before de-duplication, so only about `fraction` of
    the rows reach the shuffle; copies of a bill are sampled together and then collapse to one.
    """
    sampled = s.bills(s.billing.filter(bernoulli_keep("billingid", fraction, seed)))
    return sampled.groupBy(F.year("billingdate").alias("BillingYear")).agg(
        F.count(F.lit(1)).alias("SampledBills"),
        (F.sum("amount").cast("double") / F.lit(fraction)).alias("EstimatedRevenue"),
    )
