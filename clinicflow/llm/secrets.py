"""Secret scans: find credentials in texts, and link the parts of credentials that come in pieces.

Three patterns stand on their own: an assignment to a secret's name, an access key id, a long hexadecimal run.
Three more are weak: a user or client name, a bare random-looking token, a service address. They are reported
only where complementary parts stand in the same scope, within SCOPE characters: a name next to a secret, a
token next to an identifier, an address next to both.

Spans count code points and end before their last number. Null and empty texts have none.
"""

from __future__ import annotations

import re
from bisect import bisect_left

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.llm.batches import fresh_name, map_slices

SCOPE = 300
PLACEHOLDER = "[REDACTED]"

# Kinds in the order in which spans with equal starts are listed.
BASE_KINDS = ("assign", "access", "hex")
KINDS = (*BASE_KINDS, "name", "token", "address")

_ASSIGN = r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
_NAME = r"""(?:user(?:name)?|login|client_?id|account)["']?\x20*[:=]\x20*["']?[A-Za-z0-9_.@-]{3,}"""
_PATTERNS = {
    "assign": re.compile(f"(?ai:{_ASSIGN})"),
    "access": re.compile(r"AKIA[A-Z0-9]{12,}"),
    "hex": re.compile(r"[0-9a-f]{32,}"),
    "name": re.compile(rf"(?ai:\b{_NAME})"),
    "token": re.compile(r"(?<![A-Za-z0-9+/_=-])[A-Za-z0-9+/_-]{32,}={0,2}(?![A-Za-z0-9+/_=-])"),
    "address": re.compile(r"(?a:\b(?:https?|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp|s3a?)://[^\s\"'<>]+)"),
}
# A text that holds none of these has no spans; this looks through whole batches at once.
_ANY = r"(?i:password|passwd|secret|token|api_?key)[\"']?\x20*[:=]|AKIA[A-Z0-9]{12}|[0-9a-f]{32}"
_ANY_WEAK = rf"(?i:{_NAME})|[A-Za-z0-9+/_-]{{32}}"

Span = tuple[str, int, int]


def _random_looking(token: str) -> bool:
    return any(map(str.isdigit, token)) and any(map(str.isupper, token)) and any(map(str.islower, token))


def _matches(kind: str, text: str) -> list[Span]:
    found = _PATTERNS[kind].finditer(text)
    if kind == "assign":
        found = (m for m in found if len(m[2]) >= 8)
    elif kind == "token":
        found = (m for m in found if _random_looking(m[0]))
    return [(kind, m.start(), m.end()) for m in found]


class _Places:
    """Spans merged into runs, to ask what lies on or around another span."""

    def __init__(self, spans: list[Span]):
        self.runs: list[tuple[int, int]] = []
        for start, end in sorted((start, end) for _, start, end in spans):
            if self.runs and start < self.runs[-1][1]:
                start, end = self.runs[-1][0], max(end, self.runs.pop()[1])
            self.runs.append((start, end))

    def gap(self, start: int, end: int) -> float:
        """Characters between the span and the closest run; below zero if they overlap."""
        at = bisect_left(self.runs, (start, end))
        return min((max(a - end, start - b) for a, b in self.runs[max(at - 1, 0) : at + 1]), default=float("inf"))


def find_spans(text: str) -> list[Span]:
    """All spans (kind, start, end), by start, then kind."""
    base = [s for kind in BASE_KINDS for s in _matches(kind, text)]
    alone = _Places(base)

    def free(kind: str) -> list[Span]:
        """Weak candidates outside the spans that stand on their own."""
        return [s for s in _matches(kind, text) if alone.gap(*s[1:]) >= 0]

    names, tokens = free("name"), free("token")
    identifiers = _Places(names + [s for s in base if s[0] == "access"])
    secrets = _Places(tokens + [s for s in base if s[0] != "access"])
    linked = [s for s in names if secrets.gap(*s[1:]) <= SCOPE]
    linked += [s for s in tokens if identifiers.gap(*s[1:]) <= SCOPE]
    if identifiers.runs and secrets.runs:
        linked += [s for s in free("address") if max(secrets.gap(*s[1:]), identifiers.gap(*s[1:])) <= SCOPE]
    return sorted(base + linked, key=lambda s: (s[1], KINDS.index(s[0])))


def _spans_of(column: pa.Array) -> list[list[Span]]:
    """The spans of each text; only texts that can hold some are searched one by one."""
    texts = pc.fill_null(column, "")
    possible = pc.or_(pc.match_substring_regex(texts, _ANY), pc.match_substring_regex(texts, _ANY_WEAK))
    return [find_spans(t.as_py()) if p else [] for t, p in zip(texts, possible.to_pylist())]


def find_secrets(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `documents`: key, spans (array of kind, start, end; by start, then kind)."""

    def prepare():
        def make(batch: pa.RecordBatch) -> dict:
            spans = [[dict(zip(("kind", "start", "end"), s)) for s in row] for row in _spans_of(batch.column("text"))]
            return {"key": batch.column("key"), "spans": spans}

        return make

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    spans = T._parse_datatype_string("array<struct<kind:string,start:bigint,end:bigint>>")
    found = map_slices(rows, "text", rows.select("key").schema.add("spans", spans), prepare)
    return found.select(F.col("key").alias(key), "spans")


def redacted(text: str, spans: list[Span]) -> str:
    """The text with each run of overlapping spans replaced by the placeholder."""
    parts, at = [], 0
    for _, start, end in spans:
        if start >= at:
            parts += [text[at:start], PLACEHOLDER]
        at = max(at, end)
    return "".join(parts) + text[at:]


def redact_secrets(documents: DataFrame, text: str = "text", length: str | None = "n_chars") -> DataFrame:
    """The documents with their secrets replaced; the column `length`, if there is one, is kept in step."""
    mark, names = fresh_name(documents, "changed"), documents.columns

    def prepare():
        def make(batch: pa.RecordBatch) -> dict:
            found = _spans_of(batch.column(text))
            texts = [
                redacted(t.as_py(), spans) if spans else t.as_py() for t, spans in zip(batch.column(text), found)
            ]
            columns = {c: batch.column(c) for c in names}
            return columns | {text: pa.array(texts, pa.string()), mark: pa.array([bool(s) for s in found])}

        return make

    out = map_slices(documents, text, T.StructType([*documents.schema.fields, T.StructField(mark, T.BooleanType())]), prepare)
    if length in documents.columns:
        kind = documents.schema[length].dataType
        out = out.withColumn(length, F.when(F.col(mark), F.length(text).cast(kind)).otherwise(F.col(f"`{length}`")))
    return out.select(*[F.col(f"`{c}`") for c in documents.columns])
