"""Benchmark decontamination: find passages of test items in training texts.

The normalised test items become one generalised suffix automaton over words. Each document's words stream
through it once; after every word the automaton knows the longest run of words, ending there, that also
stands in some item. Runs of `window` words or more, and whole items that are shorter, are hits.

Words: A-Z in lower case, then runs of digits, letters and non-ASCII characters. Null texts have no words.
An item with a null id still causes hits but isn't named. Rows that repeat an item id count as one item.
"""

from __future__ import annotations

import math
import re
import string

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.llm.batches import fresh_name, map_slices, staged, text_bytes

# One automaton holds at most about so many bytes of item text (some 100 MB of memory); a larger
# benchmark is split into several, and the documents stream past one after the other.
AUTOMATON_BYTES = 1_500_000

_KEPT = set((string.digits + string.ascii_lowercase).encode())
_WORD_BYTES = bytes(
    b + 32 if 65 <= b <= 90 else b if b >= 128 or b in _KEPT else 32 for b in range(256)
)


def split_words(text: bytes) -> list[bytes]:
    """The normalised words of a text."""
    return text.translate(_WORD_BYTES).split()


class SuffixAutomaton:
    """Generalised suffix automaton of word sequences, with the items that hold each window."""

    def __init__(self, items: list[tuple[str | None, bytes]], window: int):
        self.window = window
        self.steps: list[dict[bytes, int]] = [{}]
        self.link, self.length = [-1], [0]
        texts = [(name, words) for name, text in items if (words := split_words(text))]
        for _, words in texts:
            state = 0
            for word in words:
                state = self._extend(state, word)
        # Items by the state of their windows; shorter items by the state of their whole text.
        self.holders: dict[int, set[str]] = {}
        self.short: dict[int, list[tuple[int, str | None]]] = {}
        for name, words in texts:
            state = 0
            for i, word in enumerate(words):
                state = self.steps[state][word]
                if i + 1 >= window:
                    holders = self.holders.setdefault(self.window_state(state), set())
                    if name is not None:
                        holders.add(name)
            if len(words) < window:
                self.short.setdefault(state, []).append((len(words), name))
        # The nearest state with a short item on each state's chain of suffixes, itself included.
        self.nearest = [-1] * len(self.link)
        for state in sorted(range(1, len(self.link)), key=self.length.__getitem__):
            self.nearest[state] = state if state in self.short else self.nearest[self.link[state]]

    def _extend(self, last: int, word: bytes) -> int:
        steps, link, length = self.steps, self.link, self.length
        known = steps[last].get(word)
        if known is not None and length[known] == length[last] + 1:
            return known
        new = -1
        if known is None:
            new = self._state({}, 0, length[last] + 1)
            while last >= 0 and word not in steps[last]:
                steps[last][word] = new
                last = link[last]
            if last < 0:
                return new
            known = steps[last][word]
            if length[known] == length[last] + 1:
                link[new] = known
                return new
        copy = self._state(dict(steps[known]), link[known], length[last] + 1)
        link[known] = copy
        while last >= 0 and steps[last].get(word) == known:
            steps[last][word] = copy
            last = link[last]
        if new < 0:
            return copy
        link[new] = copy
        return new

    def _state(self, steps: dict[bytes, int], link: int, length: int) -> int:
        self.steps.append(steps)
        self.link.append(link)
        self.length.append(length)
        return len(self.link) - 1

    def window_state(self, state: int) -> int:
        """The state of the last `window` words of what `state` stands for."""
        while self.length[self.link[state]] >= self.window:
            state = self.link[state]
        return state

    def scan(self, words: list[bytes]) -> tuple[list[tuple[int, int]], set[str]]:
        """Hit spans (first word, word after the last; merged, in order) and the items found."""
        steps, link, length, nearest, window = self.steps, self.link, self.length, self.nearest, self.window
        spans: list[tuple[int, int]] = []
        found: set[int] = set()
        items: set[str] = set()
        state, matched = 0, 0
        for i, word in enumerate(words):
            after = steps[state].get(word)
            if after is None:
                while after is None and state:
                    state = link[state]
                    after = steps[state].get(word)
                matched = length[state]
                if after is None:
                    continue
            state = after
            matched += 1
            size = 0
            if matched >= window:
                found.add(self.window_state(state))
                size = window
            mark = nearest[state]
            while mark > 0:
                for words_in_item, name in self.short[mark]:
                    if words_in_item <= matched:
                        size = max(size, words_in_item)
                        if name is not None:
                            items.add(name)
                mark = nearest[link[mark]]
            if size:
                start = i + 1 - size
                while spans and spans[-1][1] >= start:
                    start = min(start, spans.pop()[0])
                spans.append((start, i + 1))
        for mark in found:
            items |= self.holders[mark]
        return spans, items


def _item_blocks(benchmark: DataFrame, item_key: str, item_text: str):
    """The items in blocks that fit one automaton each; one bounded block is on the driver at a time."""
    items = benchmark.select(
        F.col(item_key).cast("string").alias("name"), F.col(item_text).cast("binary").alias("text")
    ).filter("text is not null")
    total = items.agg(F.coalesce(F.sum(F.length("text")), F.lit(0))).first()[0]
    blocks = max(1, math.ceil(total / AUTOMATON_BYTES))
    for block in range(blocks):
        part = items.filter(F.pmod(F.xxhash64("text"), F.lit(blocks)) == block) if blocks > 1 else items
        yield [(r["name"], bytes(r["text"])) for r in part.distinct().collect()], block + 1 == blocks


SPANS = "array<struct<start:int,end:int>>"


def _merged(spans: list[tuple[int, int]]) -> list[tuple[int, int]]:
    out: list[tuple[int, int]] = []
    for start, end in sorted(spans):
        if out and out[-1][1] >= start:
            out[-1] = (out[-1][0], max(end, out[-1][1]))
        else:
            out.append((start, end))
    return out


def _tracked(
    documents: DataFrame, benchmark: DataFrame, text: str, item_key: str, item_text: str, window: int, keep: bool
) -> tuple[DataFrame, str]:
    """The rows with a struct column (n_words, spans, items) under a free name; `keep`: with their text."""
    mark = fresh_name(documents, "matches")
    kind = T._parse_datatype_string(f"n_words: bigint, spans: {SPANS}, items: array<string>")
    frame = documents.withColumn(mark, F.lit(None).cast(kind))
    for items, last in _item_blocks(benchmark, item_key, item_text):
        fields = [f for f in frame.schema.fields if keep or not last or f.name != text]

        def prepare(items=items, names=[f.name for f in fields]):
            automaton = SuffixAutomaton(items, window)

            def scan(batch: pa.RecordBatch) -> dict:
                results = []
                for value, before in zip(text_bytes(batch.column(text)), batch.column(mark).to_pylist()):
                    words = split_words(value)
                    spans, found = automaton.scan(words)
                    if before:
                        spans = _merged(spans + [(s["start"], s["end"]) for s in before["spans"]])
                        found |= set(before["items"])
                    results.append(
                        {
                            "n_words": len(words),
                            "spans": [{"start": a, "end": b} for a, b in spans],
                            "items": sorted(found),
                        }
                    )
                return {n: results if n == mark else batch.column(n) for n in names}

            return scan

        frame = map_slices(frame, text, T.StructType(fields), prepare)
        if not last:
            frame = staged(frame, "decontamination")
    return frame, mark


def _n_hit(spans: Column) -> Column:
    return F.aggregate(spans, F.lit(0).cast("long"), lambda n, s: n + s["end"] - s["start"])


def find_contamination(
    documents: DataFrame,
    benchmark: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """Per document: key, n_words, n_hit, spans (of hit words), items (found, sorted), contaminated.

    A document is contaminated if it has a hit and at least `min_share` of its words are hit. Every row of
    `documents` gives one row, also if keys repeat or are null.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    frame, mark = _tracked(rows, benchmark, "text", item_key, item_text, window, keep=False)
    return frame.select(
        F.col("key").alias(key),
        F.col(f"{mark}.n_words").alias("n_words"),
        _n_hit(F.col(f"{mark}.spans")).alias("n_hit"),
        F.col(f"{mark}.spans").alias("spans"),
        F.col(f"{mark}.items").alias("items"),
    ).withColumn("contaminated", is_contaminated(F.col("n_words"), F.col("n_hit"), min_share))


def is_contaminated(n_words: Column, n_hit: Column, min_share: float) -> Column:
    """Whether the hit words reach the share limit; the share is taken in whole ten-thousandths."""
    return (n_hit > 0) & (n_hit * 10_000 >= n_words * round(min_share * 10_000))


def remove_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """The documents, all columns unchanged, without those that benchmark passages contaminate."""
    frame, mark = _tracked(documents, benchmark, text, item_key, item_text, window, keep=True)
    hit = _n_hit(F.col(f"{mark}.spans"))
    return frame.filter(~is_contaminated(F.col(f"{mark}.n_words"), hit, min_share)).select(
        *[F.col(f"`{c}`") for c in documents.columns]
    )


def cut_contaminated(
    documents: DataFrame,
    benchmark: DataFrame,
    text: str = "text",
    item_key: str = "item_id",
    item_text: str = "text",
    window: int = 13,
    min_share: float = 0.05,
) -> DataFrame:
    """All documents; those that benchmark passages contaminate lose these passages and keep the rest of their text.

    A passage goes from the start of its first word to the end of its last. Texts below the limit, null and empty
    texts and all other columns stay as they are.
    """
    frame, mark = _tracked(documents, benchmark, text, item_key, item_text, window, keep=True)
    spans = F.col(f"{mark}.spans")
    frame = frame.withColumn(mark, F.when(is_contaminated(F.col(f"{mark}.n_words"), _n_hit(spans), min_share), spans))

    names = documents.columns

    def prepare():
        def cut(batch: pa.RecordBatch) -> dict:
            values = batch.column(text).cast(pa.binary()).to_pylist()
            left = [
                _without_words(value, [(s["start"], s["end"]) for s in spans]) if spans else value
                for value, spans in zip(values, batch.column(mark).to_pylist())
            ]
            return {n: pa.array(left, pa.binary()) if n == text else batch.column(n) for n in names}

        return cut

    return map_slices(frame, text, documents.schema, prepare)


def _without_words(text: bytes, spans: list[tuple[int, int]]) -> bytes:
    """The text without the words from the first to before the second number of each span, and what is between them."""
    places = [m.span() for m in re.finditer(rb"\S+", text.translate(_WORD_BYTES))]
    kept, at = [], 0
    for start, end in spans:
        kept.append(text[at : places[start][0]])
        at = places[end - 1][1]
    return b"".join([*kept, text[at:]])
