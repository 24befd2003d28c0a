"""Stream sources, sinks and the run loop shared by the streaming jobs.

Sources read arriving Parquet files with the declared schema (no inference, no surprises when a new
file differs). Progress and state live in a checkpoint folder under the shared checkpoint root, so a
restarted job resumes exactly where it stopped. Sinks are chosen per output shape:

* append: rows that never change once emitted (ingested rows, first arrivals, alerts) go to a file
  sink, whose commit log makes each micro-batch land exactly once;
* changelog: growing keyed aggregates in update mode; each micro-batch writes its changed rows to its
  own `_batch=<id>` folder with dynamic partition overwrite (a replayed batch rewrites only itself), and
  readers keep the newest row per key. Each batch costs only its changes;
* snapshot: small results bounded by the calendar (one row per day or week) in complete mode,
  rewritten whole per batch.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import StreamingQuery

from clinicflow.session import configure
from clinicflow.sources.schemas import raw_schema

BATCH_COLUMN = "_batch"


def table_stream(
    spark: SparkSession, folder: str, table: str, file_glob: str | None = None, max_files_per_trigger: int | None = None
) -> DataFrame:
    """A stream of the rows of `table` from Parquet files arriving in `folder`, in arrival order.

    `file_glob` picks entries of the folder (e.g. `billing*.parquet` when several tables share it): single files, or
    tables that are folders of part files. A micro-batch takes all files that wait, unless `max_files_per_trigger`
    bounds it.
    """
    reader = configure(spark).readStream.schema(raw_schema(table))
    if max_files_per_trigger is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    # The braces make any name a pattern: a stream takes a plain path for a folder, also where it is a single file.
    return reader.parquet(f"{folder.rstrip('/')}/{{{file_glob}}}" if file_glob else folder)


def run_available(query: StreamingQuery) -> None:
    """Block until the query has processed every file available at its start, then return."""
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def append_to_files(df: DataFrame, path: str, checkpoint: str) -> None:
    """Append the stream's rows to Parquet files at `path`, each micro-batch exactly once."""
    query = (
        df.writeStream.outputMode("append")
        .format("parquet")
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start(path)
    )
    run_available(query)


def _changelog_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        (
            batch.withColumn(BATCH_COLUMN, F.lit(batch_id).cast("long"))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy(BATCH_COLUMN)
            .parquet(path)
        )

    return write


def update_changelog(df: DataFrame, path: str, checkpoint: str) -> None:
    """Run an update-mode aggregate, recording each micro-batch's changed rows under `path`."""
    query = (
        df.writeStream.outputMode("update")
        .foreachBatch(_changelog_batch(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)


def latest_rows(spark: SparkSession, path: str, keys: list[str], schema: T.StructType) -> DataFrame:
    """The current result of a changelog: for each key, the row written by the newest micro-batch.

    A grouped max over (batch, row) structs, so it reads the changelog once with partial aggregation.
    """
    log = spark.read.schema(T.StructType([*schema.fields, T.StructField(BATCH_COLUMN, T.LongType())])).parquet(path)
    values = [c for c in log.columns if c not in keys and c != BATCH_COLUMN]
    newest = log.groupBy(*keys).agg(F.max(F.struct(BATCH_COLUMN, *values)).alias("_row"))
    return newest.select(*keys, *[F.col(f"_row.{v}").alias(v) for v in values])


def _snapshot_batch(path: str) -> Callable[[DataFrame, int], None]:
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(path)

    return write


def complete_snapshot(df: DataFrame, path: str, checkpoint: str) -> None:
    """Run a complete-mode aggregate, replacing the folder `path` with the full result each batch."""
    query = (
        df.writeStream.outputMode("complete")
        .foreachBatch(_snapshot_batch(path))
        .option("checkpointLocation", checkpoint)
        .trigger(availableNow=True)
        .start()
    )
    run_available(query)
