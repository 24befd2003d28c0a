"""A stored history gives back every snapshot, and only real changes make versions."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from clinicflow.plans import history

DAYS = [dt.date(2020, 1, 1), dt.date(2020, 6, 1), dt.date(2021, 1, 1), dt.date(2021, 1, 2)]
SCHEMA = "id: bigint, doctor: bigint, name: string"


def snapshots():
    rng = random.Random(1)
    return [
        {i: (rng.choice([None, 1, 2]), rng.choice([None, "a"])) for i in range(40) if rng.random() < 0.8} for _ in DAYS
    ]


def load(spark, path, rows, day):
    table = spark.createDataFrame([(i, *v) for i, v in rows.items()] + [(None, 1, "nobody")], SCHEMA)
    history.load_snapshot(table, path, day, "id")


def test_versions_and_past_states(spark, tmp_path):
    path, taken = f"{tmp_path}/history", snapshots()
    for rows, day in zip(taken, DAYS):
        load(spark, path, rows, day)
    expected = []
    for i in range(40):
        entries = [rows.get(i) for rows in taken]
        changed = [n for n, e in enumerate(entries) if n == 0 or e != entries[n - 1]]
        for n, following in zip(changed, [*changed[1:], None]):
            if entries[n] is not None:
                expected.append((i, *entries[n], DAYS[n], None if following is None else DAYS[following]))
    stored = sorted(map(tuple, history.versions(spark, path, "id").collect()), key=str)
    assert stored == sorted(expected, key=str)
    for rows, day in zip(taken, DAYS):
        found = {r.id: (r.doctor, r.name) for r in history.as_of(spark, path, day, "id").collect()}
        assert found == rows
    between = history.as_of(spark, path, dt.date(2020, 12, 31), "id")
    assert {r.id for r in between.collect()} == set(taken[1])
    assert history.as_of(spark, path, dt.date(2019, 1, 1), "id").count() == 0


def test_only_the_latest_snapshot_can_be_repeated(spark, tmp_path):
    path, taken = f"{tmp_path}/history", snapshots()
    for rows, day in zip(taken[:3], DAYS):
        load(spark, path, rows, day)
    before = history.versions(spark, path, "id").count()
    load(spark, path, taken[2], DAYS[2])
    assert history.versions(spark, path, "id").count() == before
    with pytest.raises(ValueError, match="already holds"):
        load(spark, path, taken[0], DAYS[0])
    load(spark, path, {}, DAYS[3])  # everybody has left
    assert history.as_of(spark, path, DAYS[3], "id").count() == 0
    assert history.versions(spark, path, "id").filter("ValidTo IS NULL").count() == 0
