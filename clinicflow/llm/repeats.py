"""Exact removal of long repeated passages, by prefix-free parsing.

A byte goes if a string of LENGTH bytes that covers it also starts anywhere else. Comparing all such strings would
move every byte of the corpus a hundred times over; instead a parse finds the few that can repeat.

- A rolling hash picks a trigger in every string: its smallest window of WINDOW bytes, the first one of equals. Equal
  strings have equal triggers in equal places. Strings next to each other mostly share their trigger; such a run,
  with all bytes that its strings cover, is a phrase.
- The corpus is its parse, one row per phrase. A phrase whose trigger stands nowhere else holds no repeats. That
  settles nearly all text that isn't copied.
- The distinct phrases among the rest are the dictionary. A phrase that occurs twice repeats as a whole. Only where
  different phrases share a trigger are their strings, suffixes of dictionary phrases cut at LENGTH bytes, brought
  together, first in blocks and at the ends of a repeat one by one. Strings are grouped by hash and not sorted: their
  order among unequal ones doesn't matter here.

Equal texts are cut once and share the result. Null texts count as empty; rows with repeated or null keys are
documents of their own.
"""

from __future__ import annotations

from hashlib import sha256

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.batches import map_slices, staged, text_bytes

LENGTH = 200
BLOCK = 8
# Longer than most lines that many documents share, so that those don't look like the start of a longer repeat.
WINDOW = 80
_ODD = np.random.default_rng(5).integers(1 << 63, size=WINDOW // 8 + 2, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_LOW = np.uint64(0xFFFFFFFF)


def window_hashes(text: bytes) -> np.ndarray:
    """Hashes of every WINDOW bytes of the text."""
    eight = np.frombuffer(text, np.uint8).astype(np.uint64)
    for width in (1, 2, 4):
        eight = eight[:-width] << np.uint64(8 * width) | eight[width:]
    eight = (eight ^ eight >> np.uint64(32)) * _ODD[0]
    eight = (eight ^ eight >> np.uint64(29)) * _ODD[1]
    eight ^= eight >> np.uint64(32)
    size = len(text) - WINDOW + 1
    window = sum(eight[8 * i : 8 * i + size] * _ODD[i + 2] for i in range(WINDOW // 8))
    return window ^ window >> np.uint64(32)


def string_hashes(text: bytes) -> np.ndarray:
    """Hashes of every LENGTH bytes, from windows that cover them."""
    window = window_hashes(text)
    size = len(text) - LENGTH + 1
    total = np.zeros(size, np.uint64)
    for start in (*range(0, LENGTH - WINDOW, WINDOW), LENGTH - WINDOW):
        total = (total ^ total >> np.uint64(31)) * _ODD[0] + window[start : start + size]
    return (total ^ total >> np.uint64(32)) * _ODD[1]


def parse(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The phrases: first string, number of strings, hash of the trigger."""
    if len(text) < LENGTH:
        return (np.empty(0, np.int64),) * 3
    window = window_hashes(text)
    least = window & ~_LOW | np.arange(len(window), dtype=np.uint64)
    width, span = 1, LENGTH - WINDOW + 1
    while 2 * width <= span:
        least = np.minimum(least[:-width], least[width:])
        width *= 2
    least = np.minimum(least[: len(text) - LENGTH + 1], least[span - width :])
    trigger = (least & _LOW).astype(np.int64)
    starts = np.concatenate([[0], np.flatnonzero(np.diff(trigger)) + 1])
    return starts, np.diff(starts, append=len(trigger)), window[trigger[starts]].view(np.int64)


def _parsed(texts: DataFrame) -> DataFrame:
    """(text_id, start, strings, trigger, phrase) of every phrase in every row."""

    def prepare():
        def make(batch: pa.RecordBatch) -> dict:
            parts, phrases, sizes = [], [], []
            for text in text_bytes(batch.column("text")):
                starts, strings, trigger = parse(text)
                parts.append((starts, strings, trigger))
                sizes.append(len(starts))
                phrases += [
                    xxhash.xxh3_64_intdigest(text[a : a + n + LENGTH - 1], n)
                    for a, n in zip(starts.tolist(), strings.tolist())
                ]
            starts, strings, trigger = (np.concatenate(x) for x in zip(*parts))
            return {
                "text_id": batch.column("text_id").take(pa.array(np.repeat(np.arange(len(sizes)), sizes))),
                "start": pa.array(starts),
                "strings": pa.array(strings),
                "trigger": pa.array(trigger),
                "phrase": pa.array(np.array(phrases, np.uint64).view(np.int64)),
            }

        return make

    return map_slices(texts, "text", "text_id: bigint, start: int, strings: int, trigger: bigint, phrase: bigint", prepare)


def _blocks(texts: DataFrame) -> DataFrame:
    """(common, whole, phrase, single, text_id, start, strings): the listed phrases in blocks of BLOCK strings.

    Blocks are counted from the trigger, so equal strings lie in equal places. `common` is a hash of what all
    strings of a full block share, `whole` one of all that the block's strings cover.
    """

    def prepare():
        def make(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {
                n: [] for n in ("common", "whole", "phrase", "single", "text_id", "start", "strings")
            }
            rows = zip(*(batch.column(n).to_pylist() for n in ("open", "text_id")))
            for text, (phrases, text_id) in zip(text_bytes(batch.column("text")), rows):
                window = window_hashes(text).view(np.int64)
                for p in phrases:
                    start, end = p["start"], p["start"] + p["strings"]
                    trigger = end - 1 + int(np.argmax(window[end - 1 : start + LENGTH - WINDOW + 1] == p["trigger"]))
                    while start < end:
                        last = trigger - (trigger - start) // BLOCK * BLOCK
                        n = min(last + 1, end) - start
                        common = text[last : last + LENGTH - BLOCK + 1]
                        out["common"].append(xxhash.xxh3_64_intdigest(common))
                        out["whole"].append(xxhash.xxh3_64_intdigest(text[start : start + n + LENGTH - 1], n))
                        out["start"].append(start)
                        out["strings"].append(n)
                        start += n
                        for name, value in (("phrase", p["phrase"]), ("single", p["single"]), ("text_id", text_id)):
                            out[name].append(value)
            for name in ("common", "whole"):
                out[name] = pa.array(np.array(out[name], np.uint64).view(np.int64))
            return out

        return make

    schema = "common: bigint, whole: bigint, phrase: bigint, single: int, text_id: bigint, start: int, strings: int"
    return map_slices(texts, "text", schema, prepare)


def _strings(texts: DataFrame) -> DataFrame:
    """(string, phrase, single, text_id, start): the strings of the phrases listed in the column `open`."""

    def prepare():
        def make(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {n: [np.empty(0, np.int64)] for n in ("string", "phrase", "single", "text_id", "start")}
            rows = zip(text_bytes(batch.column("text")), batch.column("open").to_pylist(), batch.column("text_id").to_pylist())
            for text, phrases, text_id in rows:
                hashes = string_hashes(text).view(np.int64)
                for p in phrases:
                    at = np.arange(p["start"], p["start"] + p["strings"])
                    out["string"].append(hashes[at])
                    out["start"].append(at)
                    for name, value in (("phrase", p["phrase"]), ("single", p["single"]), ("text_id", text_id)):
                        out[name].append(np.full(len(at), value, np.int64))
            return {n: pa.array(np.concatenate(x)) for n, x in out.items()}

        return make

    return map_slices(texts, "text", "string: bigint, phrase: bigint, single: bigint, text_id: bigint, start: int", prepare)


def merged_spans(starts: np.ndarray, ends: np.ndarray) -> list[tuple[int, int]]:
    """The union of spans as runs that don't touch."""
    if not len(starts):
        return []
    order = np.argsort(starts)
    starts, reach = starts[order], np.maximum.accumulate(ends[order])
    first = np.concatenate([[0], np.flatnonzero(starts[1:] > reach[:-1]) + 1])
    return list(zip(starts[first].tolist(), reach[np.append(first[1:], len(starts)) - 1].tolist()))


def _cut(texts: DataFrame) -> DataFrame:
    """What is left of each text without the spans in the columns `starts` and `ends`."""

    def prepare():
        def make(batch: pa.RecordBatch) -> dict:
            out: dict[str, list] = {"text_id": [], "n_removed": [], "n_spans": [], "kept": []}
            columns = [batch.column(n).to_pylist() for n in ("text_id", "starts", "ends")]
            for text, text_id, starts, ends in zip(text_bytes(batch.column("text")), *columns):
                spans = merged_spans(np.array(starts, np.int64), np.array(ends, np.int64))
                borders = [0, *(x for span in spans for x in span), len(text)]
                out["text_id"].append(text_id)
                out["n_removed"].append(sum(b - a for a, b in spans))
                out["n_spans"].append(len(spans))
                out["kept"].append(b"".join(text[a:b] for a, b in zip(borders[::2], borders[1::2])))
            return out

        return make

    return map_slices(texts, "text", "text_id: bigint, n_removed: bigint, n_spans: bigint, kept: binary", prepare)


def repeated_texts(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """(text_id, n_removed, n_spans, kept) of each distinct text that loses bytes; text_id is its xxhash64.

    `kept` holds the remaining bytes; a cut can fall inside a character.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text")).filter(F.octet_length("text") >= LENGTH)
    rows = rows.withColumn("text_id", F.xxhash64("text"))
    phrases = staged(_parsed(rows.select("text", "text_id")), "repeats_phrases")
    shared = phrases.groupBy("trigger").count().filter("count > 1").select("trigger")
    inside = staged(phrases.join(shared, "trigger"), "repeats_shared")

    counted = inside.groupBy("trigger", "phrase").agg(
        F.count(F.lit(1)).alias("n"), F.min(F.struct("text_id", "start", "strings")).alias("at")
    )
    dictionary = staged(counted, "repeats_dictionary")
    mixed = dictionary.groupBy("trigger").agg(F.count(F.lit(1)).alias("kinds"), F.min("n").alias("least"))
    listed = (
        dictionary.join(mixed.filter("kinds > 1 and least = 1").select("trigger"), "trigger")
        .select("at.*", "trigger", "phrase", (F.col("n") == 1).cast("int").alias("single"))
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("start", "strings", "trigger", "phrase", "single")).alias("open"))
    )

    # One row stands for each text that may lose bytes.
    one = rows.groupBy("text_id").agg(F.min("key").alias("one_key")).withColumnRenamed("text_id", "one_id")
    one = one.join(inside.select(F.col("text_id").alias("one_id")).distinct(), "one_id")
    same = (F.col("text_id") == F.col("one_id")) & F.col("key").eqNullSafe(F.col("one_key"))
    texts = staged(rows.join(one, same).select("text_id", "text"), "repeats_texts")

    # The same once more with blocks of strings, then string by string where different blocks have much in common.
    blocks = staged(_blocks(texts.join(listed, "text_id")), "repeats_blocks")
    kinds = blocks.groupBy("common", "whole").agg(
        ((F.min("phrase") != F.max("phrase")) | (F.min("single") == 0)).alias("twice"),
        F.min(F.struct("text_id", "start", "strings")).alias("at"),
    )
    kinds = staged(kinds, "repeats_block_kinds")
    mixed = kinds.groupBy("common").agg(F.count(F.lit(1)).alias("kinds"), F.every("twice").alias("settled"))
    listed = (
        kinds.join(mixed.filter("kinds > 1 and not settled").select("common"), "common")
        .select("at.*", F.col("whole").alias("phrase"), (~F.col("twice")).cast("int").alias("single"))
        .groupBy("text_id")
        .agg(F.collect_list(F.struct("start", "strings", "phrase", "single")).alias("open"))
    )
    repeated = blocks.filter("single = 1").join(kinds.filter("twice").select("common", "whole"), ["common", "whole"])

    strings = staged(_strings(texts.join(listed, "text_id")), "repeats_strings")
    twice = (
        strings.groupBy("string")
        .agg(F.min("phrase").alias("low"), F.max("phrase").alias("high"))
        .filter("low != high")
        .select("string")
    )
    some = strings.filter("single = 1").join(twice, "string").select("text_id", "start", F.lit(1).alias("strings"))
    some = some.unionByName(repeated.select("text_id", "start", "strings"))
    whole = inside.join(dictionary.filter("n > 1").select("trigger", "phrase"), ["trigger", "phrase"])
    spans = (
        whole.select("text_id", "start", "strings")
        .distinct()
        .unionByName(some)
        .groupBy("text_id")
        .agg(
            F.collect_list("start").alias("starts"),
            F.collect_list(F.col("start") + F.col("strings") + (LENGTH - 1)).alias("ends"),
        )
    )
    return _cut(texts.join(spans, "text_id"))


def remove_repeats(documents: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Per row of `documents`: key, n_bytes, n_removed, n_spans (maximal removed runs), kept_sha256."""
    cut = repeated_texts(documents, key, text).select(
        "text_id", "n_removed", "n_spans", F.sha2("kept", 256).alias("cut_sha256")
    )
    cut = staged(cut.dropDuplicates(["text_id"]), "repeats_cut")
    whole = F.coalesce(F.col(text), F.lit(""))
    rows = documents.select(
        F.col(key).alias("key"),
        F.octet_length(whole).cast("bigint").alias("n_bytes"),
        F.sha2(whole, 256).alias("whole_sha256"),
        F.xxhash64(text).alias("row_id"),
    )
    return rows.join(cut, F.col("row_id") == F.col("text_id"), "left").select(
        F.col("key").alias(key),
        "n_bytes",
        F.coalesce("n_removed", F.lit(0)).cast("bigint").alias("n_removed"),
        F.coalesce("n_spans", F.lit(0)).cast("bigint").alias("n_spans"),
        F.coalesce("cut_sha256", "whole_sha256").alias("kept_sha256"),
    )
