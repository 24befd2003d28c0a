"""Sinks: Parquet snapshots, CSV exports, catalog tables, JDBC tables, databases and views.

Every sink replaces its target in full and reports what it wrote, without running the producing plan
twice: Parquet and table counts come from the written files' footers (no data pages are read), and the
rows of a CSV report are counted in its files, or in a staged Parquet copy where it replaces an earlier report.
(Observations would count during the write, but an observed session can no longer serialize Spark ML closures,
so they are avoided.) An empty-input check on a snapshot reads at most one row.
Failures raise: a job never announces success after a failed write.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from clinicflow.session import work_dir

WRITTEN = "written"
SKIPPED_EMPTY = "skipped_empty"

MANIFEST_SCHEMA = T.StructType(
    [
        T.StructField("Dataset", T.StringType(), False),
        T.StructField("Status", T.StringType(), False),
        T.StructField("RowCount", T.LongType(), False),
    ]
)

# CSV options that keep text exactly: no trimming, NULL and empty string written differently.
CSV_NULL = "\\N"
CSV_OPTIONS = {
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": CSV_NULL,
    "emptyValue": '""',
    "quote": '"',
    "escape": '"',
    "escapeQuotes": "true",
}


@dataclass(frozen=True)
class WriteResult:
    dataset: str
    status: str
    rows: int

    def row(self) -> tuple[str, str, int]:
        return (self.dataset, self.status, self.rows)


def manifest(spark: SparkSession, results: list[WriteResult]) -> DataFrame:
    """The (Dataset, Status, RowCount) report of a job: one small row per output."""
    return spark.createDataFrame([r.row() for r in results], MANIFEST_SCHEMA)


def _written_rows(spark: SparkSession, path: str, fmt: str) -> int:
    """Rows now stored at `path` (Parquet: from footers)."""
    if fmt == "csv":
        return spark.read.options(**CSV_OPTIONS).option("multiLine", "true").csv(path).count()
    return spark.read.format(fmt).load(path).count()


def snapshot_sink(
    df: DataFrame,
    path: str,
    dataset: str,
    fmt: str = "parquet",
    skip_empty: bool = True,
    partition_by: list[str] | None = None,
) -> WriteResult:
    """Overwrite the folder `path` with `df`; with `skip_empty`, an empty input leaves it untouched."""
    if skip_empty and df.isEmpty():
        return WriteResult(dataset, SKIPPED_EMPTY, 0)
    writer = df.write.mode("overwrite").format(fmt)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.save(path)
    return WriteResult(dataset, WRITTEN, _written_rows(df.sparkSession, path, fmt))


def _write_csv(df: DataFrame, path: str, header: bool) -> None:
    df.write.mode("overwrite").options(**CSV_OPTIONS).option("header", str(header).lower()).csv(path)


def csv_sink(df: DataFrame, path: str, dataset: str, header: bool = True, skip_empty: bool = True) -> WriteResult:
    """Overwrite a CSV folder; spaces, empty strings and NULL survive a read with `read_csv`.

    The report is computed once. An earlier one stays until the new one is complete: that is first written to a staging
    folder below the shared checkpoint root and counted from the footers there. Where `path` is still free, the report
    is written beside it as CSV, counted in its files and moved there whole. An empty report is skipped on its count.
    """
    spark = df.sparkSession
    if not path_exists(spark, path):
        beside = f"{path.rstrip('/')}_staging_{uuid.uuid4().hex}"
        try:
            _write_csv(df, beside, header)
            rows = read_csv(spark, beside, df.schema, header).count()
            if skip_empty and rows == 0:
                return WriteResult(dataset, SKIPPED_EMPTY, 0)
            hadoop_move(spark, beside, path)
            return WriteResult(dataset, WRITTEN, rows)
        finally:
            hadoop_delete(spark, beside)
    staging = work_dir(spark, "csv_staging")
    df.write.parquet(staging)
    try:
        kept = spark.read.schema(df.schema).parquet(staging)
        rows = kept.count()
        if skip_empty and rows == 0:
            return WriteResult(dataset, SKIPPED_EMPTY, 0)
        _write_csv(kept, path, header)
        return WriteResult(dataset, WRITTEN, rows)
    finally:
        hadoop_delete(spark, staging)


def read_csv(spark: SparkSession, path: str, schema: T.StructType, header: bool = True) -> DataFrame:
    """Read a folder written by `csv_sink` back with an explicit schema."""
    return (
        spark.read.options(**{k: v for k, v in CSV_OPTIONS.items() if k != "emptyValue"})
        .option("emptyValue", "")
        .option("header", str(header).lower())
        .option("multiLine", "true")
        .option("mode", "FAILFAST")
        .schema(schema)
        .csv(path)
    )


def table_sink(
    df: DataFrame,
    name: str,
    dataset: str | None = None,
    partition_by: list[str] | None = None,
    bucket_by: tuple[int, str] | None = None,
) -> WriteResult:
    """Replace a managed catalog table with `df`, also when `df` is empty.

    `bucket_by` is a number of buckets and the column whose values are kept together in them.
    """
    writer = df.write.mode("overwrite").format("parquet")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    if bucket_by:
        writer = writer.bucketBy(*bucket_by)
    writer.saveAsTable(name)
    return WriteResult(dataset or name, WRITTEN, df.sparkSession.table(name).count())


# The table property that names the complete new rows of a table while they are being written over the old ones.
PENDING = "clinicflow.pending_rows"


def pending_rows(spark: SparkSession, name: str) -> str | None:
    """The folder with the new rows of a catalog table on which a `replace_rows` was stopped half-way."""
    return {r["key"]: r["value"] for r in spark.sql(f"SHOW TBLPROPERTIES {name}").collect()}.get(PENDING)


def stored_rows(spark: SparkSession, name: str) -> DataFrame:
    """The rows of a catalog table, also if a `replace_rows` on it was stopped half-way."""
    path = pending_rows(spark, name)
    return spark.read.schema(spark.table(name).schema).parquet(path) if path else spark.table(name)


def replace_rows(name: str, rows: DataFrame) -> None:
    """Replace the rows of the catalog table `name`; `rows` may be made from its `stored_rows`.

    The new rows are first written in full to the shared work folder. While they overwrite the table, a property of
    the table names that folder. So a stop at any time leaves either the old or the new rows for `stored_rows` to find.
    """
    spark = rows.sparkSession
    staging = work_dir(spark, "replace_rows")
    columns = spark.table(name).columns
    rows.select(columns).write.parquet(staging)
    spark.sql(f"ALTER TABLE {name} SET TBLPROPERTIES ('{PENDING}' = '{staging}')")
    spark.read.schema(rows.select(columns).schema).parquet(staging).write.insertInto(name, overwrite=True)
    spark.sql(f"ALTER TABLE {name} UNSET TBLPROPERTIES ('{PENDING}')")
    hadoop_delete(spark, staging)


def jdbc_sink(
    df: DataFrame,
    url: str,
    table: str,
    properties: dict[str, str],
    dataset: str | None = None,
    batch_size: int = 10000,
    num_partitions: int | None = None,
) -> WriteResult:
    """Replace a table of an external database over JDBC.

    Each task writes its partition over its own connection in batches; `num_partitions` caps the
    concurrent connections the target sees. Credentials come from the caller in `properties`. The
    row count is read back from the target table.
    """
    out = df.coalesce(num_partitions) if num_partitions else df
    props = {"batchsize": str(batch_size), **properties}
    out.write.jdbc(url=url, table=table, mode="overwrite", properties=props)
    written = df.sparkSession.read.jdbc(url, f"(SELECT COUNT(*) AS n FROM {table}) counted", properties=props)
    return WriteResult(dataset or table, WRITTEN, int(written.first()[0]))


def ensure_database(spark: SparkSession, name: str, location: str | None = None) -> str:
    """Create the database if absent (optionally at a shared location) and return its name."""
    where = f" LOCATION '{location}'" if location else ""
    spark.sql(f"CREATE DATABASE IF NOT EXISTS `{name}`{where}")
    return name


def replace_view(spark: SparkSession, name: str, query: DataFrame | str, persistent: bool = False) -> None:
    """Define or redefine a view. Temporary views take a DataFrame or SQL; a persistent view (stored in
    the catalog) takes SQL over catalog tables only, since it cannot read a temporary view."""
    if persistent:
        if not isinstance(query, str):
            raise TypeError("a persistent view is defined by SQL text")
        spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query}")
    elif isinstance(query, str):
        spark.sql(f"CREATE OR REPLACE TEMPORARY VIEW {name} AS {query}")
    else:
        query.createOrReplaceTempView(name)


def create_table_as(spark: SparkSession, name: str, query: str) -> None:
    """Materialize a query as a Parquet table only when the name is still free."""
    spark.sql(f"CREATE TABLE IF NOT EXISTS {name} USING parquet AS {query}")


def preview(df: DataFrame, order: list, n: int = 20) -> DataFrame:
    """The first `n` rows of `df` in the stated order (a per-task top-n, then one small merge)."""
    return df.orderBy(*order).limit(n)


def is_complete(spark: SparkSession, path: str) -> bool:
    """Whether the folder holds the mark that Spark leaves once a write has ended well."""
    return path_exists(spark, f"{path}/_SUCCESS")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether there is a file or folder at `path`."""
    hpath = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(hpath)


def hadoop_move(spark: SparkSession, source: str, target: str) -> None:
    """Give a folder this job created a new name on the same file system, one that is still free."""
    jvm = spark.sparkContext._jvm
    old, new = (jvm.org.apache.hadoop.fs.Path(p) for p in (source, target))
    if not old.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).rename(old, new):
        raise OSError(f"could not move {source} to {target}")


def hadoop_delete(spark: SparkSession, path: str) -> None:
    """Remove a folder this job created earlier in the same run (a staging copy)."""
    jvm = spark.sparkContext._jvm
    hpath = jvm.org.apache.hadoop.fs.Path(path)
    hpath.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(hpath, True)
