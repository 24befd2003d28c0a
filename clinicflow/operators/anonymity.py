"""Groups of patients so large that nobody stands out."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.session import checkpoint_root
from clinicflow.sources.tables import Sources

NUMBERS = ("BirthYear", "Visits", "Conditions")


def divide(people: DataFrame, numbers: Sequence[str], k: int) -> DataFrame:
    """The ranges of groups with at least `k` people each, none of which can be divided further.

    All groups are cut at once, again and again: each where a number splits it most evenly, as long as both sides
    keep `k` people. People with equal numbers always stay together, so the work runs on distinct combinations.
    Returns <number>From, <number>To and Patients for each group.
    """
    checkpoint_root(people.sparkSession)
    cells = people.groupBy(*numbers).agg(F.count(F.lit(1)).alias("n")).withColumn("group", F.lit(""))
    cells, done = cells.checkpoint(), []
    while not cells.isEmpty():
        each = [F.struct(F.lit(i).alias("number"), F.col(c).cast("bigint").alias("value")) for i, c in enumerate(numbers)]
        values = cells.select("group", "n", F.explode(F.array(*each)).alias("v"))
        so_far = Window.partitionBy("group", "number").orderBy("value")
        cuts = (
            values.groupBy("group", "v.number", "v.value")
            .agg(F.sum("n").alias("n"))
            .withColumn("low", F.sum("n").over(so_far))
            .withColumn("high", F.sum("n").over(Window.partitionBy("group", "number")) - F.col("low"))
            .filter((F.col("low") >= k) & (F.col("high") >= k))
            .groupBy("group")
            .agg(F.max(F.struct(F.least("low", "high"), "number", "value")).alias("cut"))
        )
        marked = cells.join(cuts, "group", "left").checkpoint()
        done.append(marked.filter("cut IS NULL").drop("cut"))
        own = F.coalesce(*[F.when(F.col("cut.number") == i, F.col(c).cast("bigint")) for i, c in enumerate(numbers)])
        side = F.when(own > F.col("cut.value"), "+").otherwise("-")
        cells = marked.filter("cut IS NOT NULL").withColumn("group", F.concat("group", side)).drop("cut")
    ranges = [f(c).alias(f"{c}{end}") for c in numbers for f, end in ((F.min, "From"), (F.max, "To"))]
    whole = reduce(DataFrame.unionByName, done) if done else cells
    return whole.groupBy("group").agg(*ranges, F.sum("n").alias("Patients")).drop("group")


def anonymous_patient_groups(s: Sources, k: int = 10) -> DataFrame:
    """All patients in groups of at least `k`, by birth year and numbers of visits and medical records."""
    visits = s.appointments.groupBy("patientid").agg(F.count(F.lit(1)).alias("Visits"))
    records = s.medical_history.groupBy("patientid").agg(F.count(F.lit(1)).alias("Conditions"))
    people = (
        s.patients.select("patientid", F.year("dateofbirth").alias("BirthYear"))
        .join(visits, "patientid", "left")
        .join(records, "patientid", "left")
        .fillna(0, ["Visits", "Conditions"])
    )
    return divide(people, NUMBERS, k)
