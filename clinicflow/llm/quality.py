"""Quality classifier: random Fourier features of document statistics, ridge regression, isotonic calibration.

The features approximate a Gaussian kernel over a few statistics of the whole text (case, symbols, word
lengths, repetition). Each task sums its part of the normal equations, so training reads any number of labelled
documents, and only the summed matrix (its size fixed by FEATURES) reaches the driver. Labels train in folds: the
scores that calibrate the model come from fits that didn't see the document.

Null and empty texts have all statistics zero and are scored like any other. Labels that are null, or of
documents that don't exist, are ignored; a repeated label counts once, the smaller one. Without any labels
every score is 1, so that nothing is rejected for lack of evidence.
"""

from __future__ import annotations

import string
import zlib

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.llm.batches import map_slices, staged, text_bytes

FEATURES = 192
FOLDS = 4
BANDWIDTH = 2.0
RIDGE = 1e-3
THRESHOLD = 0.3
SEED = 7
# Raw scores are counted in so many steps over -0.5 to 1.5 for calibration.
BINS = 2_000

_CLASSES = [string.ascii_lowercase, string.ascii_uppercase, string.digits, ".,;:'\"-()?", "\n", " \t\r"]
_SYMBOLS = "".join(sorted(set(string.punctuation) - set(_CLASSES[3])))


def _class_matrix() -> np.ndarray:
    """Byte values by class: the lists above, other symbols one by one, then non-ASCII bytes."""
    classes = [*_CLASSES, *_SYMBOLS]
    matrix = np.zeros((256, len(classes) + 1))
    for i, members in enumerate(classes):
        matrix[[ord(c) for c in members], i] = 1
    matrix[128:, -1] = 1
    return matrix


_MATRIX = _class_matrix()


def statistics(text: bytes) -> list[float]:
    """Numbers between about 0 and 3 that describe the text's form, not its topic or language."""
    if not text:
        return [0.0] * STATISTICS
    counts = np.bincount(np.frombuffer(text, np.uint8), minlength=256) @ _MATRIX
    total = len(text)
    lower, upper, digits, marks, lines, _ = counts[:6] / total
    symbols = counts[6:-1]
    words = text.split()
    n = len(words) or 1
    letters = max(lower + upper + counts[-1] / total, 1e-9)
    distinct = len(set(words))
    repeats = sum(map(bytes.__eq__, words, words[1:]))
    return [
        np.log1p(n) / 4,
        min(total / n / 10, 3.0),
        upper / letters,
        min(4 * digits, 3.0),
        min(4 * marks, 3.0),
        min(20 * lines, 3.0),
        min(10 * symbols.sum() / total, 3.0),
        min(10 * symbols.max() / total, 3.0),
        distinct / n,
        np.log(distinct or 1) / np.log(n + 1),
        repeats / n,
        len(zlib.compress(text[:CHUNK], 1)) / min(total, CHUNK) if total <= CHUNK else _compressed(text),
    ]


CHUNK = 1 << 15
STATISTICS = 12


def _compressed(text: bytes) -> float:
    """How far the text's parts shrink when packed, over the whole text."""
    return sum(len(zlib.compress(text[i : i + CHUNK], 1)) for i in range(0, len(text), CHUNK)) / len(text)


def _statistics_table(documents: DataFrame, key: str, text: str) -> DataFrame:
    """(key, stats) of every row, computed once."""

    def prepare():
        def make(batch: pa.RecordBatch) -> dict:
            return {"key": batch.column("key"), "stats": [statistics(t) for t in text_bytes(batch.column("text"))]}

        return make

    rows = documents.select(F.col(key).alias("key"), F.col(text).alias("text"))
    schema = rows.select("key").schema.add("stats", T.ArrayType(T.DoubleType()))
    return staged(map_slices(rows, "text", schema, prepare), "quality_statistics")


class Projection:
    """The random Fourier features of standardised statistics, with a constant one."""

    def __init__(self, mean: np.ndarray, scale: np.ndarray):
        random = np.random.default_rng(SEED)
        self.mean, self.scale = mean, scale
        self.directions = random.normal(size=(STATISTICS, FEATURES)) / (BANDWIDTH * np.sqrt(STATISTICS / 4))
        self.phases = random.uniform(0, 2 * np.pi, FEATURES)

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        x = np.clip((stats - self.mean) / self.scale, -6, 6)
        waves = np.sqrt(2 / FEATURES) * np.cos(x @ self.directions + self.phases)
        return np.hstack([waves, np.ones((len(x), 1))])


def _stats_of(batch: pa.RecordBatch) -> np.ndarray:
    return batch.column("stats").flatten().to_numpy().reshape(-1, STATISTICS)


def _normal_equations(rows: DataFrame, project: Projection) -> np.ndarray:
    """Per fold, the sums of z z' and z y over its rows, as one (folds, size, size + 1) array."""
    size = FEATURES + 1

    def sums(batches):
        total = np.zeros((FOLDS, size, size + 1))
        for batch in batches:
            z = project(_stats_of(batch))
            with_label = np.hstack([z, batch.column("label").to_numpy()[:, None]])
            folds = batch.column("fold").to_numpy()
            for fold in range(FOLDS):
                mine = folds == fold
                total[fold] += z[mine].T @ with_label[mine]
        for fold in range(FOLDS):
            for i in range(size):
                yield pa.RecordBatch.from_pydict(
                    {"fold": [fold], "row": [i], "sums": [total[fold, i].tolist()]}, schema=arrow
                )

    arrow = pa.schema([("fold", pa.int32()), ("row", pa.int32()), ("sums", pa.list_(pa.float64()))])
    cells = rows.mapInArrow(sums, "fold: int, row: int, sums: array<double>")
    summed = cells.select("fold", "row", F.posexplode("sums")).groupBy("fold", "row", "pos").agg(F.sum("col"))
    total = np.zeros((FOLDS, size, size + 1))
    table = summed.toArrow()
    total[tuple(table.column(c).to_numpy() for c in ("fold", "row", "pos"))] = table.column(3).to_numpy()
    return total


def _solved(sums: np.ndarray) -> np.ndarray:
    size = len(sums)
    rows = max(sums[-1, -2], 1.0)
    return np.linalg.solve(sums[:, :size] + RIDGE * rows * np.eye(size) / FEATURES, sums[:, size])


def isotonic(sums: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The non-decreasing values closest to the means sums / counts, weighted by counts (pooled neighbours)."""
    pools: list[list[float]] = []
    for total, count in zip(sums, counts):
        pools.append([total, count, 1])
        while len(pools) > 1 and pools[-2][0] * pools[-1][1] >= pools[-1][0] * pools[-2][1]:
            last = pools.pop()
            pools[-1] = [a + b for a, b in zip(pools[-1], last)]
    return np.concatenate([np.full(int(n), total / count) for total, count, n in pools])


class Model:
    """A fitted classifier; calling it with rows of statistics gives their probabilities of label 1."""

    def __init__(self, project: Projection, weights: np.ndarray, steps: np.ndarray, values: np.ndarray):
        self.project, self.weights, self.steps, self.values = project, weights, steps, values

    def __call__(self, stats: np.ndarray) -> np.ndarray:
        return np.clip(np.interp(self.project(stats) @ self.weights, self.steps, self.values), 0, 1)


def fit(labelled: DataFrame) -> Model | None:
    """Fit to rows (key, stats, label); None if there are none."""
    fold = F.pmod(F.xxhash64("key"), F.lit(FOLDS)).cast("int")
    rows = labelled.select("stats", F.col("label").cast("double").alias("label"), fold.alias("fold"))
    moments = rows.agg(
        F.count(F.lit(1)),
        *[f(F.get("stats", F.lit(i))) for f in (F.mean, F.stddev_pop) for i in range(STATISTICS)],
    ).first()
    if not moments[0]:
        return None
    mean, scale = np.array(moments[1:], float).reshape(2, STATISTICS)
    project = Projection(mean, np.maximum(scale, 0.02))
    sums = _normal_equations(rows, project)
    every = sums.sum(axis=0)
    held = np.stack([_solved(every - part) for part in sums])

    def binned(batches):
        totals = np.zeros((2, BINS))
        for batch in batches:
            raw = (project(_stats_of(batch)) * held[batch.column("fold").to_numpy()]).sum(axis=1)
            at = np.clip((raw + 0.5) / 2 * BINS, 0, BINS - 1).astype(int)
            totals += [np.bincount(at, w, BINS) for w in (batch.column("label").to_numpy(), np.ones(len(at)))]
        yield pa.RecordBatch.from_pydict({"bin": np.arange(BINS), "good": totals[0], "n": totals[1]})

    counted = rows.mapInArrow(binned, "bin: bigint, good: double, n: double").filter("n > 0")
    table = counted.groupBy("bin").agg(F.sum("good"), F.sum("n")).orderBy("bin").toArrow()
    steps, good, n = (c.to_numpy() for c in table.columns)
    return Model(project, _solved(every), (steps + 0.5) * 2 / BINS - 0.5, isotonic(good, n))


def _labelled(stats: DataFrame, labels: DataFrame, label_key: str, label: str, use: Column) -> DataFrame:
    marks = labels.groupBy(F.col(label_key).alias("marked")).agg(F.min(label).alias("label"))
    return stats.filter(use).join(marks.filter("label is not null"), F.col("key") == F.col("marked"))


def trainable(key: Column) -> Column:
    """Four fifths of the documents, chosen by a checksum of the id, may show their labels."""
    return F.pmod(F.crc32(key.cast("string").cast("binary")), F.lit(5)) != 0


def _score_column(batch: pa.RecordBatch, model: Model | None, stats: np.ndarray) -> np.ndarray:
    return np.ones(batch.num_rows) if model is None else model(stats)


def quality_scores(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label_key: str = "doc_id",
    label: str = "quality",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """Per row of `documents`: key, held_out, score (0 to 1), predicted (1: score reaches the threshold)."""
    stats = _statistics_table(documents, key, text)
    train = F.coalesce(trainable(F.col("key")), F.lit(False))
    model = fit(_labelled(stats, labels, label_key, label, train))

    def score(batches):
        for batch in batches:
            scores = _score_column(batch, model, _stats_of(batch))
            yield pa.RecordBatch.from_arrays([batch.column("key"), pa.array(scores)], names=["key", "score"])

    scored = stats.mapInArrow(score, stats.select("key").schema.add("score", "double"))
    return scored.select(
        F.col("key").alias(key),
        (~train).alias("held_out"),
        "score",
        (F.col("score") >= threshold).cast("int").alias("predicted"),
    )


def keep_good(
    documents: DataFrame,
    labels: DataFrame,
    key: str = "doc_id",
    text: str = "text",
    label_key: str = "doc_id",
    label: str = "quality",
    threshold: float = THRESHOLD,
) -> DataFrame:
    """The documents, all columns unchanged, whose score reaches the threshold."""
    stats = _statistics_table(documents, key, text)
    train = F.coalesce(trainable(F.col("key")), F.lit(False))
    model = fit(_labelled(stats, labels, label_key, label, train))
    names = documents.columns

    def prepare():
        def make(batch: pa.RecordBatch) -> dict:
            stats = np.array([statistics(t) for t in text_bytes(batch.column(text))])
            kept = batch.filter(pa.array(_score_column(batch, model, stats) >= threshold))
            return {c: kept.column(c) for c in names}

        return make

    return map_slices(documents, text, documents.schema, prepare)
