"""Token counts against the model's own encoding of whole texts. All texts are made up."""

from __future__ import annotations

import os
import random

import pytest
from sentencepiece import SentencePieceProcessor

from clinicflow.llm import token_counts


@pytest.fixture(scope="module")
def model() -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def odd_texts() -> list[str | None]:
    rng = random.Random(5)
    signs = "ab  \n\t▁eé́漢字\U0001f600\0<s>.,-"
    mixed = ["".join(rng.choice(signs) for _ in range(rng.randrange(400))) for _ in range(60)]
    words = " ".join(rng.choice(["the", "of", "Straße", "naïve", "x1", "  ", "\n"]) for _ in range(5000))
    return [None, "", " ", "\n", "a ", " a", "<s>", words, words, "x" * 3000, " " * 3000, "é" * 500, *mixed]


@pytest.mark.parametrize("part", [1, 7, 10_000])
def test_counts_equal_whole_encoding(spark, model, monkeypatch, part):
    monkeypatch.setattr(token_counts, "PART_CHARS", part)
    monkeypatch.setattr(token_counts, "BATCH_BYTES", 2_000)
    texts = [t or "" for t in odd_texts()]
    whole = [len(tokens) for tokens in SentencePieceProcessor(model_file=model).encode(texts)]
    assert token_counts.TokenCounter(model).count(texts).tolist() == whole


def test_rows_of_a_table(spark, model):
    texts = odd_texts()
    rows = [(i // 2, t, 1, 2) for i, t in enumerate(texts)]  # every id twice
    table = spark.createDataFrame(rows, "doc_id: bigint, text: string, n_tokens: int, key: int")
    own = SentencePieceProcessor(model_file=model)
    expected = []
    for i, t in enumerate(texts):
        n = len(own.encode(t or ""))
        expected.append((i // 2, len((t or "").encode()), n, n > 100))
    assert sorted(map(tuple, token_counts.count_tokens(table, model, limit=100).collect())) == sorted(expected)
    assert token_counts.count_tokens(table.limit(0), model).count() == 0
