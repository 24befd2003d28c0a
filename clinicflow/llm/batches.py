"""Helpers shared by the corpus operators: Arrow passes over texts, and tables kept between steps."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinicflow.session import work_dir
from clinicflow.sources.sinks import hadoop_delete

# Texts handled together inside one task: bounds a worker's memory whatever the batch holds.
CHUNK_BYTES = 8_000_000


def staged(frame: DataFrame, name: str) -> DataFrame:
    """The frame written once to the shared work folder and read back.

    Later steps reread the files instead of repeating the work, also after executors are lost.
    """
    path = f"{work_dir(frame.sparkSession, name)}"
    frame.write.option("compression", "zstd").parquet(path)
    return frame.sparkSession.read.schema(frame.schema).parquet(path)


def drop_shuffles(spark: SparkSession) -> None:
    """Spark removes the shuffle files of finished steps once their plans are collected as garbage: do so now."""
    spark.sparkContext._jvm.System.gc()


@contextmanager
def temporary_tables() -> Iterator[Callable[[DataFrame, str], DataFrame]]:
    """Like `staged`, for tables that only the block needs: their files go when it ends."""
    written = []

    def keep(frame: DataFrame, name: str) -> DataFrame:
        path = work_dir(frame.sparkSession, name)
        written.append((frame.sparkSession, path))
        frame.write.option("compression", "zstd").parquet(path)
        return frame.sparkSession.read.schema(frame.schema).parquet(path)

    try:
        yield keep
    finally:
        for spark, path in written:
            hadoop_delete(spark, path)
        if written:
            drop_shuffles(written[0][0])


def text_bytes(column: pa.Array | pa.ChunkedArray) -> list[bytes]:
    """The UTF-8 bytes of each text; null counts as empty."""
    return [x or b"" for x in column.cast(pa.binary()).to_pylist()]


def slices(batch: pa.RecordBatch, text: str, limit: int = CHUNK_BYTES) -> Iterator[pa.RecordBatch]:
    """The batch in runs of rows whose texts together hold about `limit` bytes (one row at least)."""
    start, held = 0, 0
    for i, value in enumerate(batch.column(text)):
        size = value.as_buffer().size if value.is_valid else 0
        if held and held + size > limit:
            yield batch.slice(start, i - start)
            start, held = i, 0
        held += size
    if start < batch.num_rows:
        yield batch.slice(start)


def map_slices(
    frame: DataFrame,
    text: str,
    schema: T.StructType | str,
    function: Callable[[], Callable[[pa.RecordBatch], dict]],
) -> DataFrame:
    """Rows made from each run of rows by `function()(rows)`, a dictionary of output columns.

    `function` is called once in each task, so that it can prepare what the rows need.
    """
    target = T._parse_datatype_string(schema) if isinstance(schema, str) else schema
    names = target.names

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from pyspark.sql.pandas.types import to_arrow_schema

        arrow = to_arrow_schema(target)
        make = function()
        for batch in batches:
            for part in slices(batch, text):
                out = make(part)
                yield pa.RecordBatch.from_arrays(
                    [
                        out[n].cast(arrow.field(n).type)
                        if isinstance(out[n], pa.Array)
                        else pa.array(out[n], type=arrow.field(n).type)
                        for n in names
                    ],
                    schema=arrow,
                )

    return frame.mapInArrow(run, target)


def fresh_name(frame: DataFrame, base: str) -> str:
    """A column name that the frame doesn't use, whatever its letter case."""
    used = {c.lower() for c in frame.columns}
    while base.lower() in used:
        base = f"_{base}"
    return base
