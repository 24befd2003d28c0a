"""Segmentations against a list of all of them, and against the tokenizer's own encoding."""

from __future__ import annotations

import os
from math import exp

import pytest

from clinicflow.llm import pieces

# Plain English, some code and odd characters.
TEXTS = [
    "The patient was seen by another doctor three weeks later, and the treatment continued without interruption.",
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software.",
    "def total(rows):\n    return sum(row.amount for row in rows if row.amount is not None)",
    "naïve  ☃ 漢字 unbelievable characteristics",
]


@pytest.fixture(scope="module")
def path():
    if "TOKENIZER_DIR" not in os.environ:
        pytest.skip("needs a piece model")
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def every_way(model, word):
    """All segmentations of a word as (score, pieces), best first."""
    ways = [[(0.0, ())]]
    for end in range(1, len(word) + 1):
        ways.append([])
        for start in range(end):
            score = model.scores.get(word[start:end], model.unknown if start + 1 == end else None)
            if score is not None:
                ways[end] += [(score + before, (*path, word[start:end])) for before, path in ways[start]]
    return sorted(ways[-1], reverse=True)


def test_best_and_second_best_equal_brute_force(path):
    model = pieces.PieceModel(path, 2)
    words = ["▁doctor", "▁weeks", "▁a", "▁x☃y", "▁granted,", "▁later", "▁qzj", "▁▁two"]
    _, counts, score, loss = model.forward(words)
    for i, word in enumerate(words):
        ways = every_way(model, word)
        assert score[i] == ways[0][0]
        assert loss[i] == (ways[0][0] - ways[1][0] if ways[1:] else float("inf"))
        assert [s for s, _ in model.segment(word)] == [s for s, _ in ways[:2]]

    # The second best way to write a text changes the one word that loses least by it.
    text = "doctor weeks granted,"
    ids, _, (total,), ((other,),) = model.encode([text])
    best = [every_way(model, f"▁{word}")[:2] for word in text.split()]
    assert total == sum(ways[0][0] for ways in best)
    assert other["loss"] == min(a - b for (a, _), (b, _) in best)
    (change,) = other["changes"]
    changed = [*ids[: change["at"]], *change["ids"], *ids[change["at"] + change["replaced"] :]]
    assert changed != list(ids) and model.decode(changed) == text


def test_no_more_pieces_than_the_tokenizer(path):
    from sentencepiece import SentencePieceProcessor

    tokenizer, model = SentencePieceProcessor(model_file=path), pieces.PieceModel(path, 1)
    assert len(model.encode(TEXTS)[0]) <= 1.02 * sum(map(len, tokenizer.encode(TEXTS)))
    words = " ".join(TEXTS[:2]).split()
    same = sum(model.encode([word])[0].tolist() == tokenizer.encode(word) for word in words)
    assert same >= 0.9 * len(words)


def test_scores_of_both_kinds_of_model():
    ranks = pieces.log_probabilities({"a": 0.0, "b": -9.0, "c": -1e9})
    assert 0 > ranks["a"] > ranks["b"] > ranks["c"]
    assert sum(map(exp, ranks.values())) == pytest.approx(1, abs=1e-5)
    assert pieces.log_probabilities({"a": -1.5, "b": -2.0}) == {"a": -1.5, "b": -2.0}
