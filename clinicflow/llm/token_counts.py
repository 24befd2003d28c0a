"""Token counts: how many SentencePiece tokens each text has, without keeping the tokens.

Texts are encoded many at a time, in batches of about equal bytes. A long text is cut into parts first, so that a
batch stays small whatever its texts are; the counts of the parts add up to the count of the whole, because a cut
lies only between two characters that stand next to each other in no piece of the model. No merge reaches across
such a place. A stretch without one stays whole.

Null and empty texts have no tokens. Repeated rows and ids are counted row by row.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.llm.batches import map_slices

# Characters after which a text is cut at the next safe place; short parts also encode faster.
PART_CHARS = 10_000
# Bytes encoded in one call.
BATCH_BYTES = 1_000_000

_SPACE = "▁"  # how pieces write a space
_MARK = "\n"


class TokenCounter:
    """Counts tokens as the model at `path` gives them, without begin and end tokens."""

    def __init__(self, path: str):
        from sentencepiece import SentencePieceProcessor, sentencepiece_model_pb2

        self.model = SentencePieceProcessor(model_file=path)
        spec = sentencepiece_model_pb2.ModelProto.FromString(self.model.serialized_model_proto())
        pieces = [p.piece for p in spec.pieces]
        self.joined = {p[i : i + 2] for p in pieces for i in range(len(p) - 1)}
        # A model that rewrites texts first may change what stands beside a cut: its texts stay whole.
        rules = spec.normalizer_spec
        self.cuts = (
            not rules.precompiled_charsmap
            and not rules.remove_extra_whitespaces
            and not any(_MARK in p for p in pieces)
        )
        self.mark_tokens = len(self.model.encode(_MARK))

    def _parts(self, text: str) -> Iterator[str]:
        """Parts of the text whose tokens together are the text's.

        The model puts a space before whatever it encodes. Later parts therefore begin with a line break, which
        joins with nothing; `count` takes its tokens off again.
        """
        start, lead = 0, ""
        while self.cuts and len(text) - start > PART_CHARS:
            end = start + PART_CHARS
            while end < len(text) and text[end - 1 : end + 1].replace(" ", _SPACE) in self.joined:
                end += 1
            if end == len(text):
                break
            yield lead + text[start:end]
            start, lead = end, _MARK
        yield lead + text[start:]

    def count(self, texts: list[str]) -> np.ndarray:
        """The number of tokens of each text."""
        counts = np.zeros(len(texts), np.int64)
        parts: list[str] = []
        owners: list[int] = []
        held = 0

        def encode() -> None:
            np.add.at(counts, owners, [len(tokens) for tokens in self.model.encode(parts, num_threads=1)])
            parts.clear()
            owners.clear()

        for i, text in enumerate(texts):
            for k, part in enumerate(self._parts(text)):
                counts[i] -= self.mark_tokens if k else 0
                parts.append(part)
                owners.append(i)
                held += len(part.encode())
                if held >= BATCH_BYTES:
                    encode()
                    held = 0
        if parts:
            encode()
        return counts


def count_tokens(documents: DataFrame, model: str, limit: int = 4096, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `documents`: key, n_bytes (UTF-8), n_tokens, over_limit (more than `limit` tokens).

    `model` is the path of a SentencePiece model that every executor can open.
    """

    def prepare():
        counter = TokenCounter(model)

        def make(batch: pa.RecordBatch) -> dict:
            texts = [t or "" for t in batch.column("text").to_pylist()]
            return {"key": batch.column("key"), "n_tokens": counter.count(texts), "n_bytes": batch.column("n_bytes")}

        return make

    size = F.coalesce(F.octet_length(text), F.lit(0)).cast("bigint")
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"), size.alias("n_bytes"))
    schema = T.StructType([rows.schema["key"], rows.schema["n_bytes"], T.StructField("n_tokens", T.LongType())])
    return map_slices(rows, "text", schema, prepare).select(
        F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit")
    )
