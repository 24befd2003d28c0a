"""Find links between rows that share a cell, without listing rows in one task that nothing bounds.

Candidate search puts every row into a few cells so that rows to be linked meet in one of them. A cell with
many rows is cut into blocks; each pair of blocks is a group of its own, so a group never exceeds two blocks.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clinicflow.operators.patients import connected_components

# Rows of one block of a large cell.
BLOCK_ROWS = 1_000

Linker = Callable[[np.ndarray, pa.RecordBatch], tuple[np.ndarray, np.ndarray]]


def links_in_cells(rows: DataFrame, linker: Callable[[], Linker]) -> DataFrame:
    """Links (a, b) that `linker` finds between rows with equal `cell`; a row's id is in `node`.

    `linker()` gives a function of (group starts, rows), where rows come sorted by group and the last start
    is the number of rows; it returns two arrays of row numbers. It sees each pair of a cell's rows in at
    least one group.
    """
    # `rows` often come from a Python step that makes many of one. Spark takes its output to be as small as its input and
    # would broadcast it through the driver, so the join's kind is given.
    sizes = rows.groupBy("cell").count().filter("count > 1").withColumnRenamed("cell", "shared_cell").hint("merge")
    blocks = F.ceil(F.col("count") / BLOCK_ROWS).cast("int")
    own = F.pmod(F.xxhash64("node"), blocks).cast("int")
    grouped = (
        rows.join(sizes, F.col("cell") == F.col("shared_cell"))
        .withColumn("own", own)
        .withColumn("other", F.explode(F.sequence(F.lit(0), blocks - 1)))
        .withColumn("low", F.least("own", "other"))
        .withColumn("high", F.greatest("own", "other"))
        .select("cell", "low", "high", *[c for c in rows.columns if c != "cell"])
        .repartition("cell", "low", "high")
        .sortWithinPartitions("cell", "low", "high")
    )

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        link = linker()
        held: pa.RecordBatch | None = None

        def found(batch: pa.RecordBatch, starts: np.ndarray) -> pa.RecordBatch:
            a, b = link(starts, batch)
            nodes = batch.column("node").to_numpy()
            return pa.RecordBatch.from_arrays([pa.array(nodes[a]), pa.array(nodes[b])], names=["a", "b"])

        for batch in batches:
            if held is not None:
                batch = pa.Table.from_batches([held, batch]).combine_chunks().to_batches()[0]
            keys = [batch.column(c).to_numpy() for c in ("cell", "low", "high")]
            changed = np.logical_or.reduce([k[1:] != k[:-1] for k in keys])
            starts = np.concatenate([[0], np.flatnonzero(changed) + 1])
            held = batch.slice(starts[-1])
            if starts[-1]:
                yield found(batch.slice(0, starts[-1]), starts)
        if held is not None and held.num_rows:
            yield found(held, np.array([0, held.num_rows]))

    return grouped.mapInArrow(run, "a: bigint, b: bigint")


def components(links: DataFrame) -> DataFrame:
    """(node, label): the smallest id that each linked node reaches."""
    return connected_components(links)
