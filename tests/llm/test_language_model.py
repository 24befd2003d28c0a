"""The context tree against its definition, and scores of word counts against plain Python. All texts are made up."""

from __future__ import annotations

import math
import random
import zlib
from collections import Counter, defaultdict

import pytest

from clinicflow.llm import language_model
from clinicflow.llm.batches import staged
from clinicflow.llm.language_model import DEPTH


def log_weighted(decisions: list[tuple[bytes, int]], depth: int = 0) -> float:
    """The logarithm of the weighted chance of decisions (context, bit), by the recursive definition."""
    ones = sum(bit for _, bit in decisions)
    zeros = len(decisions) - ones
    own = math.lgamma(zeros + 0.5) + math.lgamma(ones + 0.5) - math.lgamma(zeros + ones + 1) - math.log(math.pi)
    if depth == DEPTH:
        return own
    deeper = defaultdict(list)
    for context, bit in decisions:
        deeper[context[-depth - 1]].append((context, bit))
    below = sum(log_weighted(group, depth + 1) for group in deeper.values())
    return max(own, below) + math.log1p(math.exp(-abs(own - below))) - math.log(2)


@pytest.mark.parametrize("at_a_time", [400_000, 3])
def test_context_tree_equals_its_definition(spark, monkeypatch, at_a_time):
    monkeypatch.setattr(language_model, "TREE_CONTEXTS", at_a_time)
    rng = random.Random(1)
    counts = Counter()
    for _ in range(120):
        counts[bytes(rng.choices(b"ab", k=DEPTH) + rng.choices(b"abq", k=1))] += rng.randrange(4)
    rows = [(int.from_bytes(c), n - n // 2) for c, n in counts.items()] + [(int.from_bytes(c), n // 2) for c, n in counts.items()]
    table = spark.createDataFrame(rows, "context: bigint, n: bigint")
    found = {r.context: r.log10_p for r in language_model._context_tree(table).collect()}
    assert len(found) == len(counts)

    def bits(byte: int) -> list[tuple[int, int]]:
        return [(1 << k | byte >> (8 - k), byte >> (7 - k) & 1) for k in range(8)]

    learnt = defaultdict(list)
    for context, n in counts.items():
        for node, bit in bits(context[-1]):
            learnt[node] += [(context[:-1], bit)] * n
    for context in list(counts)[:10]:
        expected = sum(
            log_weighted([*learnt[node], (context[:-1], bit)]) - log_weighted(learnt[node]) for node, bit in bits(context[-1])
        )
        assert found[int.from_bytes(context)] == pytest.approx(expected / math.log(10), abs=1e-6)


def test_word_counts_equal_plain_python(spark):
    rng = random.Random(2)
    texts = [None, "", " \t\n", "ÀB àb AB ab", *[" ".join(rng.choices(["One", "one", "two", "é", "x"], k=rng.randrange(1, 40))) for _ in range(60)]]
    lower = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    tokens = [[*(t or "").translate(lower).split(), None] for t in texts]
    held = [zlib.crc32(str(i).encode()) % 10 == 0 for i in range(len(texts))]
    counts = Counter(w for words, out in zip(tokens, held) if not out for w in words)
    total, smooth = sum(counts.values()), sum(counts.values()) + 0.1 * (len(counts) + 1)
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id: bigint, text: string")
    for r in language_model.score_texts(table).collect():
        words = tokens[r.doc_id]
        assert (r.held_out, r.n_tokens, r.train_tokens) == (held[r.doc_id], len(words), total)
        assert r.n_known == sum(counts[w] > 0 for w in words)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 0.1) / smooth) for w in words))
        size = len((texts[r.doc_id] or "").encode()) + 1
        assert r.bits_per_byte == pytest.approx(-r.score / math.log10(2) / size) and r.score < 0


def varied_texts(spark, n: int):
    rng = random.Random(3)
    words = ["".join(rng.choices("abcdeÀé", k=rng.randrange(1, 12))) for _ in range(2000)]
    texts = [" ".join(rng.choices(words, k=rng.randrange(80))) for _ in range(n)]
    return spark.createDataFrame(list(enumerate(texts)), "doc_id: bigint, text: string").coalesce(2)


def test_a_block_has_few_rows_however_many_words(spark):
    texts = varied_texts(spark, 100).selectExpr("doc_id as key", "cast(text as binary) as text", "true as train")
    assert language_model._blocks(texts, staged).count() <= 6


def test_scores_dont_depend_on_blocks_or_parts(spark, monkeypatch):
    table = varied_texts(spark, 100)
    expected = {r.doc_id: r for r in language_model.score_texts(table).collect()}
    for name, size in {"PASS_BYTES": 1500, "BLOCK_BYTES": 5000, "PART_BYTES": 3000}.items():
        monkeypatch.setattr(language_model, name, size)
    found = language_model.score_texts(table).collect()
    assert len(found) == len(expected) == 100
    for r in found:
        assert r[:5] == expected[r.doc_id][:5]
        assert r[5:] == pytest.approx(expected[r.doc_id][5:], rel=1e-6)
