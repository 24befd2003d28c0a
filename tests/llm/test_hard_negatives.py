"""Hard negatives against a full comparison. All vectors are made up."""

from __future__ import annotations

import numpy as np
import pytest

from clinicflow.llm import hard_negatives
from clinicflow.llm.hard_negatives import Block, Windows

SCHEMA = "vec_id: bigint, label: int, embedding: array<float>, id: int, wanted: string"


def expected_negatives(rows, asks):
    """By definition, over rows (id, label, whole-number vector)."""
    found = []
    for a, own, x in rows:
        if not asks(a):
            continue
        scores = sorted(
            (-sum(int(u) * int(v) for u, v in zip(x, y)), b, other == own)
            for b, other, y in rows
            if b != a and len(y) == len(x)
        )
        for p, positive, _ in [s for s in scores if s[2]][:5]:
            fits = [(n, b) for n, b, same in scores if not same and 50 * -p <= 100 * -n <= 95 * -p][:3]
            found += [(a, positive, r, b, -p, -n) for r, (n, b) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("block, group", [(4096, 1000), (64, 7)])
def test_negatives_equal_full_comparison(spark, monkeypatch, block, group):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", block)
    monkeypatch.setattr(hard_negatives, "GROUP_ANCHORS", group)
    rng = np.random.default_rng(1)
    centres = rng.normal(size=(6, 12)) / 3
    vectors = [centres[i % 6] + rng.normal(size=12) * (i % 3) / 4 for i in range(500)]
    rows = [(i, int(rng.integers(4)), v.astype(np.float32).tolist(), 0, "") for i, v in enumerate(vectors)]
    rows += [(i + 500, r[1], r[2], 0, "") for i, r in enumerate(rows[:50])]  # ties
    rows += [(600, 1, [0.0] * 12, 0, ""), (601, 99, [1.0] * 12, 0, ""), (602, 1, [1.0, 2.0], 0, ""), (603, 2, [1.0, 1.5], 0, "")]
    rows += [(604, 1, [1.0, 1.0], 0, ""), (606, 3, [3.0e5] * 12, 0, ""), (612, 3, [-3.0e5] * 12, 0, "")]
    usable = [(i, label, np.floor(np.array(v, np.float32).astype(float) * 256).tolist()) for i, label, v, *_ in rows]
    odd = [None, [None] * 12, [float("nan")] * 12, [float("inf")] * 12]
    rows += [(700 + i, 1, v, 0, "") for i, v in enumerate(odd)]
    rows += [(800, None, [1.0] * 12, 0, ""), (None, 1, [1.0] * 12, 0, "")]
    found = hard_negatives.mine_hard_negatives(spark.createDataFrame(rows, SCHEMA), "vec_id % 6 = 0").collect()
    assert sorted(map(tuple, found)) == expected_negatives(usable, lambda i: i % 6 == 0)


def test_empty_tables_and_missing_anchors(spark):
    rows = [(i, i % 2, [1.0, float(i)], 0, "") for i in range(4)]
    table = spark.createDataFrame(rows, SCHEMA)
    assert hard_negatives.mine_hard_negatives(table.limit(0), "vec_id = 1").count() == 0
    assert hard_negatives.mine_hard_negatives(table, "vec_id > 9").count() == 0


def test_search_stops_before_it_has_scored_all():
    rng = np.random.default_rng(2)
    vectors = rng.integers(-100, 100, (4000, 4))
    block = Block(np.arange(4000), np.zeros(4000, int), vectors)
    windows = Windows([(-(2**62), 2**62)], 5)
    anchor = np.array([90, -80, 10, 0])
    scored = hard_negatives.search(block, -1, 0, anchor, True, windows)
    assert [(-s, i) for s, i in windows.best[0]] == sorted(((int(v @ anchor), i) for i, v in enumerate(vectors)), key=lambda x: (-x[0], x[1]))[:5]
    assert scored < 2000
