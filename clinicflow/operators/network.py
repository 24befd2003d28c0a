"""Doctor centrality in the network of doctors who share patients (weighted PageRank).

The edge weight w(u, v) is the number of distinct patients seen by both doctors, i.e. w = BᵀB off the
diagonal, where B is the 0/1 patient-by-doctor incidence. The rank iteration only ever needs w times
a vector, and

    sum over u != v of w(u, v) y(u) = sum over p of B(p, v) z(p)  -  deg(v) y(v),  z(p) = sum over u of B(p, u) y(u)

so each step is two passes over B (doctor values to patients, patient sums back to doctors) and the
doctor-pair matrix is never built: no pairs are emitted for a patient who saw many doctors. B is
written once as a table bucketed by patient (in a run-specific database below the shared checkpoint
folder, dropped at the end), so the per-patient sum and the join back run on the buckets without
re-shuffling B; only one partial sum per doctor per task crosses the network per step.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.session import checkpoint_root, work_dir
from clinicflow.sources.tables import Sources

DAMPING = 0.85


def doctor_shared_patient_rank(
    s: Sources, damping: float = DAMPING, tolerance: float = 1e-6, max_rounds: int = 500
) -> DataFrame:
    """DoctorID and Rank for every doctor: the fixed point of
    r(v) = (1-d)/N + d * (sum over non-dangling u of r(u) w(u,v)/W(u) + sum over dangling u of r(u)/N),
    with W(u) the total weight of u; ranks sum to 1. Iterates until no rank moves by more than
    `tolerance` relative to itself (the remaining error is below tolerance * d/(1-d)).
    """
    spark = s.doctors.sparkSession
    checkpoint_root(spark)
    run = uuid.uuid4().hex[:12]
    database = f"clinicflow_rank_{run}"
    spark.sql(f"CREATE DATABASE {database} LOCATION '{work_dir(spark, 'doctor_rank', run)}'")
    try:
        return _rank(s, spark, database, damping, tolerance, max_rounds)
    finally:
        spark.sql(f"DROP DATABASE IF EXISTS {database} CASCADE")


def _rank(s: Sources, spark, database: str, damping: float, tolerance: float, max_rounds: int) -> DataFrame:
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    nodes = s.doctors.select(F.col("doctorid").alias("doc")).filter(F.col("doc").isNotNull()).distinct()
    (
        s.appointments.filter(F.col("patientid").isNotNull() & F.col("doctorid").isNotNull())
        .select(F.col("patientid").alias("pat"), F.col("doctorid").alias("doc"))
        .join(nodes, "doc", "left_semi")
        .distinct()
        .repartition(buckets, "pat")  # one file for each bucket
        .write.bucketBy(buckets, "pat")
        .format("parquet")
        .saveAsTable(f"{database}.incidence")
    )
    incidence = spark.table(f"{database}.incidence")
    per_patient = incidence.groupBy("pat").agg(F.count(F.lit(1)).alias("dp"))
    doctor_stats = (
        incidence.join(per_patient, "pat")
        .groupBy("doc")
        .agg(F.count(F.lit(1)).alias("deg"), F.sum(F.col("dp") - 1).alias("weight"))
    )
    n = nodes.count()
    if n == 0:
        return nodes.select(F.col("doc").alias("DoctorID"), F.lit(None).cast("double").alias("Rank"))
    base = (1.0 - damping) / n
    ranks = (
        nodes.join(doctor_stats, "doc", "left")
        .select(
            "doc",
            F.coalesce("deg", F.lit(0)).cast("double").alias("deg"),
            F.coalesce("weight", F.lit(0)).cast("double").alias("weight"),
            F.lit(1.0 / n).alias("r"),
        )
        .checkpoint()
    )
    for _ in range(max_rounds):
        y = ranks.select("doc", F.when(F.col("weight") > 0, F.col("r") / F.col("weight")).otherwise(0.0).alias("y"))
        z = incidence.join(y, "doc").groupBy("pat").agg(F.sum("y").alias("z"))
        spread = incidence.join(z, "pat").groupBy("doc").agg(F.sum("z").alias("sz"))
        dangling = ranks.select(F.coalesce(F.sum(F.when(F.col("weight") == 0, F.col("r"))), F.lit(0.0))).scalar()
        updated = (
            ranks.join(spread, "doc", "left")
            .select(
                "doc",
                "deg",
                "weight",
                F.col("r").alias("old"),
                (
                    F.lit(base)
                    + F.lit(damping)
                    * (
                        F.coalesce("sz", F.lit(0.0))
                        - F.when(F.col("weight") > 0, F.col("r") / F.col("weight")).otherwise(0.0) * F.col("deg")
                        + dangling / F.lit(float(n))
                    )
                ).alias("r"),
            )
            .checkpoint()
        )
        moved = updated.agg(F.max(F.abs(F.col("r") - F.col("old")) / F.col("old"))).first()[0]
        ranks = updated.drop("old")
        if moved is None or moved <= tolerance:
            break
    else:
        raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
    return ranks.select(F.col("doc").alias("DoctorID"), F.col("r").alias("Rank"))
