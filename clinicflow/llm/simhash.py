"""SimHash near-duplicates: 64-bit fingerprints of word shingles, linked when few bits differ.

Candidate search embeds a fingerprint as its bit counts in segments of one and two bits. The Manhattan distance of two
embeddings never exceeds the number of differing bits, so it is a lower bound that cells of a grid can test.
Of at most three differing bits, one half of the fingerprint holds at most one. In that half the embeddings are
equal or neighbours by one step in one segment. A step changes the half's total by one, so only rows with an odd
total visit their neighbours' cells. Whatever meets in a cell is verified on all 64 bits.

Copies are one fingerprint, so a group of copies costs one row. Null and empty texts have fingerprint zero and
link like any other. Rows that repeat a document id are the same document; a row without an id gets the group of
the rows that share its fingerprint, or none.
"""

from __future__ import annotations

from itertools import repeat

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.llm.batches import fresh_name, map_slices, staged, text_bytes
from clinicflow.llm.cells import components, links_in_cells

MAX_BITS = 3
HASH_SEED = 42
# In each half: where a segment's count stands in the embedding, and its largest value. A count of two takes two bits.
SEGMENTS = [(i, 1) for i in range(16)] + [(i, 2) for i in range(16, 32, 2)]


def fingerprint(text: bytes, shingle_words: int = 3) -> int:
    """Each bit is the majority over the hashes of all word shingles; a tie gives 0.

    Words are lower-cased (A-Z) and cut at ASCII white space. Fewer words than a shingle: the whole sequence.
    """
    words = text.lower().split()
    if not words:
        return 0
    shingles = zip(*(words[i:] for i in range(shingle_words))) if len(words) >= shingle_words else [words]
    hashes = np.fromiter(map(xxhash.xxh64_intdigest, map(b" ".join, shingles), repeat(HASH_SEED)), np.uint64)
    bits = np.unpackbits(hashes.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    majority = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(majority, bitorder="little").view("<u8")[0])


def with_fingerprints(documents: DataFrame, text: str, name: str, shingle_words: int, keep: list[str]) -> DataFrame:
    """The columns `keep` and the fingerprint, as a signed 64-bit number, under `name`."""

    def prepare():
        def make(batch: pa.RecordBatch) -> dict:
            values = [fingerprint(t, shingle_words) for t in text_bytes(batch.column(text))]
            return {c: batch.column(c) for c in keep} | {name: pa.array(np.array(values, np.uint64).view(np.int64))}

        return make

    schema = documents.select(*[F.col(f"`{c}`") for c in keep]).schema.add(name, "long")
    return map_slices(documents, text, schema, prepare)


def _cells(fingerprints: DataFrame) -> DataFrame:
    """(cell, node, bits): the grid cells of both halves' embeddings that a fingerprint belongs to or visits."""

    def run(batches):
        for batch in batches:
            bits = batch.column("bits").to_numpy().view(np.uint64).view(np.int64)
            cells, rows = [], []
            for side, half in enumerate((bits & 0xFFFFFFFF, bits >> 32 & 0xFFFFFFFF)):
                high = half >> 16
                code = half & 0xFFFF | high - (high >> 1 & 0x5555) << 16
                cells.append(2 * code + side)
                rows.append(np.arange(len(code)))
                odd = np.bitwise_count(half) % 2 == 1
                for shift, most in SEGMENTS:
                    count = code >> shift & (2 * most - 1)
                    for moves, step in ((odd & (count < most), 1), (odd & (count > 0), -1)):
                        cells.append(2 * (code[moves] + (step << shift)) + side)
                        rows.append(np.flatnonzero(moves))
            rows = pa.array(np.concatenate(rows))
            columns = [pa.array(np.concatenate(cells)), batch.column("node").take(rows), batch.column("bits").take(rows)]
            yield pa.RecordBatch.from_arrays(columns, names=["cell", "node", "bits"])

    return fingerprints.select("node", "bits").mapInArrow(run, "cell: bigint, node: bigint, bits: bigint")


def _linker():
    small = 32

    def link(starts: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Enough of the links in each group to connect all that are linked."""
        bits = batch.column("bits").to_numpy().view(np.uint64)
        bounds = np.append(starts[starts < len(bits)], len(bits))
        sizes = np.diff(bounds)
        group = np.repeat(np.arange(len(sizes)), sizes)
        left, right = [], []
        rows = np.flatnonzero(sizes[group] <= small)
        for step in range(1, small):  # all pairs of rows that lie `step` apart in one group
            rows = rows[rows + step < len(bits)]
            rows = rows[group[rows] == group[rows + step]]
            if not len(rows):
                break
            near = rows[np.bitwise_count(bits[rows] ^ bits[rows + step]) <= MAX_BITS]
            left.append(near)
            right.append(near + step)
        for k in np.flatnonzero(sizes > small):  # a spanning forest, found breadth first
            rest = np.arange(bounds[k], bounds[k + 1])
            queue: list[int] = []
            while len(rest):
                if not queue:
                    queue, rest = [int(rest[0])], rest[1:]
                    continue
                at = queue.pop()
                near = np.bitwise_count(bits[rest] ^ bits[at]) <= MAX_BITS
                if near.any():
                    queue.extend(rest[near].tolist())
                    left.append(np.full(near.sum(), at))
                    right.append(rest[near])
                    rest = rest[~near]
        if not left:
            return np.empty(0, np.int64), np.empty(0, np.int64)
        return np.concatenate(left), np.concatenate(right)

    return link


def fingerprint_components(fingerprints: DataFrame, key: str, bits: str) -> DataFrame:
    """(bits, component): the smallest key that each distinct fingerprint reaches over links."""
    distinct = staged(
        fingerprints.groupBy(F.col(bits).alias("bits")).agg(F.min(key).alias("node")), "simhash_fingerprints"
    )
    links = links_in_cells(_cells(distinct.filter("node is not null")), _linker)
    # A document id that stands on rows with different texts joins their fingerprints.
    ids = fingerprints.select(F.col(key).alias("a"), F.col(bits).alias("bits")).filter("a is not null")
    repeated = ids.distinct().groupBy("a").count().filter("count > 1").select("a")
    shared = ids.join(repeated, "a", "left_semi").join(distinct, "bits").select("a", F.col("node").alias("b"))
    labels = components(links.unionByName(shared.filter("a != b")))
    return distinct.join(labels, "node", "left").select("bits", F.coalesce("label", "node").alias("component"))


def near_duplicates(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """Per row of `documents`: key, fingerprint (16 hexadecimal digits), component_id.

    component_id is the smallest key that links of at most three differing bits reach, itself included.
    """
    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    prints = staged(with_fingerprints(rows, "text", "bits", shingle_words, ["key"]), "simhash")
    groups = fingerprint_components(prints, "key", "bits")
    return prints.join(groups, "bits").select(
        F.col("key").alias(key),
        F.lower(F.lpad(F.hex("bits"), 16, "0")).alias("fingerprint"),
        F.col("component").alias("component_id"),
    )


def keep_one_of_each(
    documents: DataFrame, key: str = "doc_id", text: str = "text", shingle_words: int = 3
) -> DataFrame:
    """The documents, all columns unchanged, with only one row of each group of near-duplicates.

    It is the row with the smallest id; rows without an id come last, and of rows that share an id the text's hash
    decides. Groups depend on texts alone, so different texts under one id don't take each other away.
    """
    mark = fresh_name(documents, "chosen")
    digest = F.xxhash64(F.col(f"`{text}`"))
    rows = documents.select(F.col(f"`{key}`").alias("key"), F.col(f"`{text}`").alias("text"), digest.alias("digest"))
    prints = staged(with_fingerprints(rows, "text", "bits", shingle_words, ["key", "digest"]), "simhash")
    groups = fingerprint_components(prints, "bits", "bits")
    equal = prints.join(groups, "bits").groupBy("component", "key", "digest").agg(F.count(F.lit(1)).alias("n"))
    first = F.min(F.struct(F.col("key").isNull().alias("last"), "key", "digest", "n"))
    chosen = staged(equal.groupBy("component").agg(first.alias(mark)).select(mark), "simhash_chosen")
    same = F.col(f"`{key}`").eqNullSafe(F.col(f"{mark}.key")) & (digest == F.col(f"{mark}.digest"))
    repeated = chosen.filter(F.col(f"{mark}.n") > 1)
    if repeated.isEmpty():
        return documents.join(chosen, same, "left_semi")
    single = documents.join(chosen.filter(F.col(f"{mark}.n") == 1), same, "left_semi")
    return single.unionByName(documents.join(repeated, same).dropDuplicates([mark]).drop(mark))
