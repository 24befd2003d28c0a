"""Mistyped records are found again, and namesakes aren't taken for one person. All people are made up."""

from __future__ import annotations

import datetime as dt
import random

from clinicflow.operators import linkage

SCHEMA = "id: string, firstname: string, lastname: string, dateofbirth: date, gender: string, phone: string, email: string"


def people(count: int):
    rng = random.Random(7)
    syllables = ["an", "bel", "cor", "di", "el", "far", "gu", "ho", "mi", "ros"]
    firsts = ["".join(rng.choices(syllables, k=2)).title() for _ in range(25)]
    lasts = ["".join(rng.choices(syllables, k=3)).title() for _ in range(60)]
    for i in range(count):
        born = dt.date(1950, 1, 1) + dt.timedelta(rng.randrange(20000))
        phone = rng.choice([None, f"555-{rng.randrange(10**6):06d}"])
        email = rng.choice([None, f"p{i}@example.org", f"p{i}@example.org"])
        yield [f"{i:05d}", rng.choice(firsts), rng.choice(lasts), born, rng.choice(["Female", "Male"]), phone, email]


def test_finds_mistyped_records_only(spark):
    known = list(people(3000))
    again, right = [], set()
    for i, row in enumerate(known[:400]):
        copy = [f"{row[0]}x", *row[1:]]
        if i % 3 == 0:
            copy[2] = f" {copy[2][:2]}{copy[2][3:]}".upper()
        elif i % 3 == 1:
            copy[3] += dt.timedelta(10)
        elif 12 >= copy[3].day != copy[3].month:
            copy[3] = dt.date(copy[3].year, copy[3].day, copy[3].month)
        copy[5] = None
        again.append(copy)
        right.add((row[0], copy[0]))
    table = spark.createDataFrame(known + again + [["none", *[None] * 6]], SCHEMA)
    found = linkage.probable_duplicates(table, "id").collect()
    pairs = {(r.RecordA, r.RecordB) for r in found}
    assert len(pairs) == len(found) and all(0.5 < r.MatchProbability <= 1 for r in found)
    assert len(pairs & right) >= 0.95 * len(right) and len(pairs & right) >= 0.95 * len(pairs)


def test_nothing_to_compare(spark):
    table = spark.createDataFrame([list(p) for p in people(1)], SCHEMA)
    assert linkage.probable_duplicates(table, "id").count() == 0
    assert linkage.probable_duplicates(table.limit(0), "id").count() == 0
