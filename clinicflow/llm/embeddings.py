"""Embedding near-duplicates: spherical-cap filters from random product codes.

A filter is a direction, and a vector passes it if it lies in the cap around it: if their cosine exceeds NEAR_BEST of
the vector's largest. The directions are a product code: after a random rotation the dimensions fall into four blocks, and a direction
takes one of CODEWORDS random parts in each. So a vector's filters are found from a few sums per block, without
going through all million directions. Close vectors share filters; only those that share one are compared,
exactly, in double precision. The share of close pairs found was measured at over 0.99.

Copies are compared once. Vectors that are null or zero, or that hold null or non-finite components, link with
nothing, and vectors of different length don't link. Copies that
share an id count as vectors of their own; different vectors should have different ids, as links between two of one id
aren't counted.
"""

from __future__ import annotations

from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.llm.batches import staged
from clinicflow.llm.cells import components, links_in_cells

BLOCKS = 4
CODEWORDS = 32
# At 0.92 a vector of 64 components passes about 30 filters, and pairs with a cosine of 0.95 share one in over 99 of
# 100 cases; a smaller value finds more and compares more.
NEAR_BEST = 0.92
SEED = 11


@cache
def _code(size: int) -> tuple[np.ndarray, list[np.ndarray]]:
    """The rotation, and each block's parts of directions, for vectors of `size` components."""
    random = np.random.default_rng(SEED)
    padded = -(-size // BLOCKS) * BLOCKS
    rotation = np.linalg.qr(random.normal(size=(padded, padded)))[0][:size]
    parts = random.normal(size=(BLOCKS, padded // BLOCKS, CODEWORDS))
    return rotation, list(parts / np.linalg.norm(parts, axis=1, keepdims=True))


def filters(vector: np.ndarray) -> np.ndarray:
    """The numbers of all directions whose caps hold the vector (of length one)."""
    rotation, parts = _code(len(vector))
    blocks = np.split(vector @ rotation, BLOCKS)
    scores = [b @ p for b, p in zip(blocks, parts)]
    first, second = [(a[:, None] + b).ravel() for a, b in (scores[:2], scores[2:])]
    least = NEAR_BEST * (first.max() + second.max())
    left = np.flatnonzero(first >= least - second.max())
    right = np.flatnonzero(second >= least - first.max())
    i, j = np.nonzero(first[left][:, None] + second[right] >= least)
    return left[i] * len(second) + right[j]


def _cells(vectors: DataFrame) -> DataFrame:
    """(cell, node, vector) for every filter that a vector passes."""

    def run(batches):
        for batch in batches:
            column = batch.column("vector")
            cells = []
            for value in column:
                x = value.values.to_numpy().astype(float)
                x /= np.abs(x).max()
                cells.append(filters(x / np.linalg.norm(x)) + (len(x) << 20))
            rows = pa.array(np.repeat(np.arange(len(cells)), list(map(len, cells))))
            columns = [pa.array(np.concatenate(cells)), batch.column("node").take(rows), column.take(rows)]
            yield pa.RecordBatch.from_arrays(columns, names=["cell", "node", "vector"])

    schema = T.StructType([T.StructField("cell", T.LongType()), vectors.schema["node"], vectors.schema["vector"]])
    return vectors.select("node", "vector").mapInArrow(run, schema)


def near_vectors(
    embeddings: DataFrame, key: str = "vec_id", vector: str = "embedding", min_cosine: float = 0.95
) -> DataFrame:
    """Per row of `embeddings`: key, n_links, component_id, kept.

    n_links counts the other vectors with at least `min_cosine`; component_id is the smallest key that links
    reach, itself included; kept marks the row that stands for its component.
    """
    # One form for 0.0 and -0.0, so that copies are equal.
    number = embeddings.schema[vector].dataType.elementType
    values = F.transform(F.col(vector), lambda x: x + F.lit(0.0).cast(number))
    rows = embeddings.select(F.col(key).alias("key"), values.alias("vector"))
    finite = F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
    usable = F.coalesce(finite & F.exists("vector", lambda x: x != 0), F.lit(False)) & F.col("key").isNotNull()
    distinct = staged(
        rows.filter(usable).groupBy("vector").agg(F.min("key").alias("node"), F.count(F.lit(1)).alias("copies")),
        "distinct_vectors",
    )

    def linker():
        def link(starts: np.ndarray, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
            bounds = np.append(starts[starts < batch.num_rows], batch.num_rows)
            column, found = batch.column("vector"), [(np.empty(0, np.int64),) * 2]
            nodes = batch.column("node").to_numpy()
            for start, end in zip(bounds, bounds[1:]):
                x = column.slice(start, end - start).flatten().to_numpy().reshape(end - start, -1).astype(float)
                x = x / np.abs(x).max(axis=1, keepdims=True)
                x = x / np.linalg.norm(x, axis=1, keepdims=True)
                a, b = np.nonzero(x @ x.T >= min_cosine)
                smaller = nodes[start + a] < nodes[start + b]
                found.append((start + a[smaller], start + b[smaller]))
            return tuple(np.concatenate(side) for side in zip(*found))

        return link

    links = staged(links_in_cells(_cells(distinct), linker).distinct(), "vector_links")
    both = links.select(F.explode(F.array(F.struct("a", "b"), F.struct(F.col("b").alias("a"), F.col("a").alias("b")))))
    sizes = distinct.select(F.col("node").alias("b"), "copies")
    partners = both.select("col.*").join(sizes, "b").groupBy(F.col("a").alias("node")).agg(F.sum("copies").alias("near"))
    groups = (
        distinct.join(partners, "node", "left")
        .join(components(links), "node", "left")
        .select(
            F.col("vector").alias("shared"),
            (F.coalesce("near", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
            F.coalesce("label", "node").alias("component"),
        )
    )
    return (
        rows.withColumn("vector", F.when(usable, F.col("vector")))
        .join(groups, F.col("vector") == F.col("shared"), "left")
        .select(
            F.col("key").alias(key),
            F.coalesce("n_links", F.lit(0)).cast("bigint").alias("n_links"),
            F.coalesce("component", "key").alias("component_id"),
            F.coalesce(F.col("key") == F.coalesce("component", "key"), F.lit(True)).alias("kept"),
        )
    )
