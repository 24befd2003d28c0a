"""Hard negatives: for each anchor and each of its positives, the best-scoring rows of other labels in a window.

A score is the inner product of two vectors in whole numbers (components times SCALE, rounded down). Scores are found
with the threshold algorithm. A block of rows has one list per dimension, sorted by component. An anchor reads all
lists together, from the end that its own sign favours, and scores the rows it meets. No row still unread can score
more than the anchor's product with the components read last; once that threshold falls below the worst result of
every window, the block is done. Rows stream past groups of anchors in blocks, so a task holds one group and one block.

Rows with a null id, label or vector, or with a null, non-finite or huge (2**20 or more) component take no part.
Vectors of different length don't meet. An id that repeats counts once, with its smallest label and vector. Equal
scores go by the smaller id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from clinicflow.llm.batches import staged, temporary_tables

SCALE = 256
LARGEST = float(2**20)
BLOCK_ROWS = 4_096
GROUP_ANCHORS = 1_000
# Tasks that share the rows for one group of anchors.
SHARES = 16
# Places read from each list at first; every further reading goes four times as deep.
FIRST_READ = 16

_FOUND = "anchor bigint, positive bigint, positive_score bigint, id bigint, score bigint"
_ANY = 2**62


class Block:
    """Rows with their lists: `order[d]` holds the rows by rising component d."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.order = np.argsort(vectors, axis=0, kind="stable").T
        self.largest = int(np.abs(vectors).max(initial=0))
        self.real = vectors.astype(float)

    def numbers(self, anchor: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Vectors and anchor as numbers whose products are exact: floats are faster, but hold 53 bits."""
        exact = self.largest * int(np.abs(anchor).max(initial=0)) * len(anchor) < 2**53
        return (self.real, anchor.astype(float)) if exact else (self.vectors, anchor)


class Windows:
    """The best results so far of one anchor: up to `size` for each window (low, high) of scores."""

    def __init__(self, bounds: list[tuple[int, int]], size: int):
        self.bounds, self.size = bounds, size
        self.best: list[list[tuple[int, int]]] = [[] for _ in bounds]  # (-score, id)

    def least(self) -> int:
        """Rows that score less can't enter any window."""
        return min(
            (-b[-1][0] if len(b) == self.size else low for b, (low, _) in zip(self.best, self.bounds)), default=_ANY
        )

    def offer(self, ids: np.ndarray, scores: np.ndarray) -> None:
        order = np.lexsort((ids, -scores))
        ids, falling = ids[order], -scores[order]
        for i, (low, high) in enumerate(self.bounds):
            start = np.searchsorted(falling, -high)
            end = min(start + self.size, np.searchsorted(falling, -low, side="right"))
            if start < end:
                new = zip(falling[start:end].astype(int).tolist(), ids[start:end].tolist())
                self.best[i] = sorted([*self.best[i], *new])[: self.size]


def search(block: Block, id_: int, label: int, anchor: np.ndarray, same: bool, windows: Windows) -> int:
    """Offer the anchor's windows all rows of the block that can enter one; the number of rows scored."""
    vectors, numbers = block.numbers(anchor)
    n = len(block.ids)
    up, down = np.flatnonzero(anchor > 0), np.flatnonzero(anchor < 0)
    fresh = np.ones(n, bool)
    read, end = 0, FIRST_READ if len(up) + len(down) else n
    scored = 0
    while read < n:
        end = min(end, n)
        met = np.zeros(n, bool)
        if end == n:
            met[:] = True
        else:
            met[block.order[up, n - end : n - read]] = True
            met[block.order[down, read:end]] = True
        rows = np.flatnonzero(met & fresh)
        fresh[rows] = False
        scored += len(rows)
        scores = vectors[rows] @ numbers
        fits = ((block.labels[rows] == label) == same) & (block.ids[rows] != id_) & (scores >= windows.least())
        if fits.any():
            windows.offer(block.ids[rows[fits]], scores[fits])
        last = vectors[block.order[up, n - end], up] @ numbers[up] + vectors[block.order[down, end - 1], down] @ numbers[down]
        if last < windows.least():
            break
        read, end = end, 4 * end
    return scored


def _arrays(rows: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    vectors = rows.field("vector").flatten().to_numpy().astype(np.int64)
    return rows.field("id").to_numpy(), rows.field("label").to_numpy(), vectors.reshape(len(rows), -1)


def _best(anchors: DataFrame, rows: DataFrame, same: bool, size: int, low: int, high: int) -> DataFrame:
    """(anchor, positive, positive_score, id, score): per anchor and wanted window, the `size` best rows.

    `anchors` has id, label, vector and wanted, a list of (positive, score); rows must score from `low` to `high`
    percent of that. Without `same`, only rows of other labels count; with it, only those of the anchor's.
    """
    blocks = -(-rows.count() // BLOCK_ROWS) or 1
    groups = -(-anchors.count() // GROUP_ANCHORS) or 1
    key = ("length", "group", "share")

    def packed(frame: DataFrame, into: int) -> DataFrame:
        return frame.groupBy(F.size("vector").alias("length"), F.pmod(F.xxhash64("id"), into).cast("int").alias("pack")).agg(
            F.collect_list(F.struct("id", "label", "vector", "wanted")).alias("rows")
        )

    def numbered(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    wants = anchors.schema["wanted"].dataType.simpleString()
    asking = packed(anchors, groups).select(
        "length", F.col("pack").alias("group"), numbered(SHARES).alias("share"), F.lit(0).alias("pack"), "rows"
    )
    asked = packed(rows.withColumn("wanted", F.lit(None).cast(wants)), blocks).select(
        "length", numbered(groups).alias("group"), (F.col("pack") % SHARES).alias("share"), F.col("pack") + 1, "rows"
    )
    met = asking.union(asked).repartition(*key).sortWithinPartitions(*key, "pack")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, queries = None, []

        def results() -> Iterator[pa.RecordBatch]:
            found = [
                (id_, *want, b, -a)
                for id_, _, _, wanted, windows in queries
                for want, best in zip(wanted, windows.best)
                for a, b in best
            ]
            if found:
                names = [c.split()[0] for c in _FOUND.split(", ")]
                yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)], names=names)

        for batch in batches:
            places = zip(*[batch.column(c).to_pylist() for c in (*key, "pack")])
            for (*place, pack), packed_rows in zip(places, batch.column("rows")):
                ids, labels, vectors = _arrays(packed_rows.values)
                if pack == 0:
                    yield from results()
                    current, queries = place, []
                    wanted = [
                        [(w["positive"], w["score"]) for w in row] for row in packed_rows.values.field("wanted").to_pylist()
                    ]
                    for id_, label, vector, wants in zip(ids.tolist(), labels.tolist(), vectors, wanted):
                        bounds = [(-_ANY, _ANY) if s is None else (-(-low * s // 100), high * s // 100) for _, s in wants]
                        queries.append((id_, label, vector, wants, Windows(bounds, size)))
                elif place == current:
                    block = Block(ids, labels, vectors)
                    for id_, label, vector, _, windows in queries:
                        search(block, id_, label, vector, same, windows)
        yield from results()

    found = met.mapInArrow(run, _FOUND)
    order = Window.partitionBy("anchor", "positive").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= size)


def mine_hard_negatives(
    embeddings: DataFrame,
    anchors: Column | str,
    positives: int = 5,
    negatives: int = 3,
    low: int = 50,
    high: int = 95,
    key: str = "vec_id",
    label: str = "label",
    vector: str = "embedding",
) -> DataFrame:
    """(anchor_id, positive_id, rank, negative_id, positive_score, negative_score), `rank` from 1.

    Anchors are the rows that meet the condition `anchors`. Their positives are the best `positives` other rows of the
    same label. For each, the best `negatives` rows of other labels follow that score `low` to `high` percent of what
    the positive scores; such a close score makes them hard, and the upper bound keeps out unlabelled positives.
    """
    usable = F.coalesce(F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < LARGEST)), F.lit(False))
    scaled = F.when(usable, F.transform(vector, lambda x: F.floor(x.cast("double") * SCALE).cast("int")))
    with temporary_tables() as keep:
        rows = keep(
            embeddings.filter(F.col(key).isNotNull() & F.col(label).isNotNull())
            .select(
                F.col(key).cast("bigint").alias("id"),
                F.struct(F.xxhash64(label).alias("label"), scaled.alias("vector")).alias("row"),
                F.coalesce(anchors if isinstance(anchors, Column) else F.expr(anchors), F.lit(False)).alias("asks"),
            )
            .filter("row.vector IS NOT NULL")
            .groupBy("id")
            .agg(F.min("row").alias("row"), F.max("asks").alias("asks"))
            .select("id", "row.*", "asks"),
            "negative_candidates",
        )
        asking, rows = rows.filter("asks").drop("asks"), rows.drop("asks")
        anything = F.array(F.struct(F.lit(None).cast("bigint").alias("positive"), F.lit(None).cast("bigint").alias("score")))
        same = _best(asking.withColumn("wanted", anything), rows, True, positives, low, high)
        wanted = same.groupBy(F.col("anchor").alias("id")).agg(
            F.collect_list(F.struct(F.col("id").alias("positive"), "score")).alias("wanted")
        )
        asking = keep(asking.join(wanted, "id"), "negative_anchors")
        return staged(
            _best(asking, rows, False, negatives, low, high).select(
                F.col("anchor").alias("anchor_id"),
                F.col("positive").alias("positive_id"),
                "rank",
                F.col("id").alias("negative_id"),
                "positive_score",
                F.col("score").alias("negative_score"),
            ),
            "hard_negatives",
        )
