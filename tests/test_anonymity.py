"""Groups of patients: large enough, covering everybody once, and none that could be divided."""

from __future__ import annotations

import random

import pytest

from clinicflow.operators.anonymity import NUMBERS, anonymous_patient_groups, divide
from clinicflow.sources.tables import read_sources
from conftest import data_root


def check(groups, people, k):
    held = []
    for g in groups:
        inside = [p for p in people if all(g[f"{c}From"] <= v <= g[f"{c}To"] for c, v in zip(NUMBERS, p))]
        assert len(inside) == g["Patients"] >= min(k, len(people))
        for i, c in enumerate(NUMBERS):
            assert (min(p[i] for p in inside), max(p[i] for p in inside)) == (g[f"{c}From"], g[f"{c}To"])
            for v in {p[i] for p in inside}:
                assert not k <= sum(p[i] <= v for p in inside) <= len(inside) - k
        held += inside
    assert sorted(held) == sorted(people)


@pytest.mark.parametrize("count, k", [(600, 10), (600, 1), (7, 10), (0, 5)])
def test_made_up_people(spark, count, k):
    rng = random.Random(count)
    people = [(rng.randrange(1930, 2020), min(int(rng.expovariate(0.3)), 50), rng.randrange(3)) for _ in range(count)]
    people += [people[0]] * 40 if count > 100 else []
    table = spark.createDataFrame(people, ", ".join(f"{c}: bigint" for c in NUMBERS))
    check(divide(table, NUMBERS, k).collect(), people, k)


def test_patients_of_the_tables(spark):
    s = read_sources(spark, f"{data_root()}/sf0.001")
    groups = anonymous_patient_groups(s).collect()
    assert sum(g.Patients for g in groups) == s.patients.count() and min(g.Patients for g in groups) >= 10
