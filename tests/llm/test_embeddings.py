"""Near-duplicate vectors against a full comparison. All vectors are made up."""

from __future__ import annotations

import numpy as np

from clinicflow.llm import embeddings


def test_links_equal_full_comparison(spark):
    rng = np.random.default_rng(1)
    base = rng.normal(size=(150, 64))
    near = base[:60] + 0.15 * rng.normal(size=(60, 64))
    vectors = np.concatenate([base, near, base[:5], 3 * base[5:8]]).astype(np.float32)
    odd = [None, [], [0.0] * 64, [float("nan")] * 64, [1.0] * 63 + [None], [float("inf")] + [1.0] * 63, [1.0, 2.0]]
    rows = [(i, v) for i, v in enumerate([*vectors.tolist(), *odd])]
    table = spark.createDataFrame(rows, "vec_id: bigint, embedding: array<float>")
    unit = vectors.astype(float) / np.linalg.norm(vectors.astype(float), axis=1, keepdims=True)
    close = unit @ unit.T >= 0.95
    label = np.arange(len(unit))
    for _ in range(5):
        label = np.array([label[c].min() for c in close])
    found = {r.vec_id: r for r in embeddings.near_vectors(table).collect()}
    assert len(found) == len(rows)
    n_links = np.array([found[i].n_links for i in range(len(unit))])
    expected = close.sum(axis=1) - 1
    assert (n_links <= expected).all() and n_links.sum() >= 0.97 * expected.sum()
    assert np.mean([found[i].component_id == label[i] for i in range(len(unit))]) >= 0.97
    for i in range(len(unit), len(rows)):
        assert (found[i].n_links, found[i].component_id, found[i].kept) == (0, i, True)
    assert embeddings.near_vectors(table.limit(0)).count() == 0
