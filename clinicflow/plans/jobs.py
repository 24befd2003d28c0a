"""End-to-end data jobs: snapshot, warehouse, JDBC publication, views, exports and the daily refresh.

Each job takes its locations, database names and connection settings as arguments and returns a
manifest DataFrame (Dataset, Status, RowCount). Writes replace their targets in full, so any job can
be rerun after a failure and gives the same outputs; the first failed write raises and stops the job.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager, nullcontext
from dataclasses import replace
from functools import reduce
from math import ceil

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.operators import analytics, curated, reports
from clinicflow.session import work_dir
from clinicflow.sources.schemas import PRIMARY_KEYS, TABLES, raw_schema
from clinicflow.sources.sinks import (
    WriteResult,
    csv_sink,
    ensure_database,
    hadoop_delete,
    is_complete,
    jdbc_sink,
    manifest,
    replace_rows,
    snapshot_sink,
    stored_rows,
    table_sink,
)
from clinicflow.sources.tables import Sources, conform, jdbc_key_bounds, jdbc_scan, read_sources, read_table


def jdbc_sources(
    spark: SparkSession,
    url: str,
    properties: dict[str, str],
    source_tables: dict[str, str] | None = None,
    key_bounds: dict[str, tuple[int, int]] | None = None,
    num_partitions: int = 8,
) -> Sources:
    """The eight tables read over JDBC and given their declared schemas.

    `source_tables` maps our table names to the database's (default: the same; MedicalHistory is
    commonly `medicalhistory`). Each table is read in `num_partitions` parallel ranges of its primary
    key instead of one task on one connection; the ranges come from `key_bounds` (table -> (min id,
    max id)) or, for tables not listed there, from one MIN/MAX query the database answers.
    """
    frames = {}
    for t in TABLES:
        name = (source_tables or {}).get(t, t)
        bounds = (key_bounds or {}).get(t) or jdbc_key_bounds(spark, url, name, PRIMARY_KEYS[t], properties)
        df = jdbc_scan(
            spark,
            url,
            name,
            properties,
            partition_column=PRIMARY_KEYS[t] if bounds else None,
            lower_bound=bounds[0] if bounds else None,
            upper_bound=bounds[1] if bounds else None,
            num_partitions=num_partitions if bounds else None,
        )
        frames[t] = conform(df, t, canonical=False)
    return Sources(**frames)


# Outputs of one job that are written at the same time.
CONCURRENT_WRITES = 4


def write_together[R](spark: SparkSession, write: Callable[[str], R], names: Iterable[str]) -> list[R]:
    """`write(name)` for each name, several at a time, so that small outputs don't wait for large ones.

    Results come in the order of the names. The first failure raises once the writes under way have ended;
    writes that haven't begun are dropped.
    """
    with ThreadPoolExecutor(CONCURRENT_WRITES) as pool:
        running = [pool.submit(inheritable_thread_target(spark)(write), name) for name in names]
        try:
            return [r.result() for r in running]
        except BaseException:
            pool.shutdown(cancel_futures=True)
            raise


def extract_snapshot(sources: Sources, root: str, skip_empty: bool = True) -> DataFrame:
    """Copy the eight tables, rows unchanged, into one Parquet folder per table under `root`.

    An empty table is reported `skipped_empty` and its previous folder stays, unless `skip_empty` is
    False (then the empty table replaces it).
    """
    spark = sources.patients.sparkSession

    def write(table: str) -> WriteResult:
        rows = conform(sources.table(table), table, canonical=False)
        return snapshot_sink(rows, f"{root.rstrip('/')}/{table}", table, skip_empty=skip_empty)

    return manifest(spark, write_together(spark, write, TABLES))


def read_snapshot(spark: SparkSession, root: str) -> Sources:
    """The eight tables of a snapshot written by `extract_snapshot` (one folder per table)."""
    return read_sources(spark, root, suffix="")


# Bills that share a bucket of a stored table, on average.
BILLS_PER_BUCKET = 200_000

# Datasets stored in buckets, and by what, so that reports can group and join them by it without a shuffle.
STORED_BY = {"billing_with_appointments": "AppointmentID", "appointments_with_names": "PatientID"}


def buckets_for(billing: DataFrame) -> int:
    """How many buckets to store these bills in."""
    return max(1, ceil(billing.count() / BILLS_PER_BUCKET))


def visit_buckets(spark: SparkSession, buckets: int) -> int:
    """How many buckets to store visits in by patient: `buckets`, but no fewer than a join makes anyway."""
    return max(buckets, int(spark.conf.get("spark.sql.shuffle.partitions")))


def stored_buckets(spark: SparkSession, table: str) -> int:
    """How many buckets a catalog table is stored in; 0 if in none."""
    found = spark.sql(f"DESCRIBE TABLE EXTENDED {table}").filter("col_name = 'Num Buckets'").first()
    return int(found["data_type"]) if found else 0


def dataset_to_store(s: Sources, name: str, buckets: int) -> DataFrame:
    """A curated dataset, its rows dealt over tasks as over the buckets of its table, so that a task writes few files.

    Visits are dealt by patient before they meet their patients, which takes the place of that join's own shuffle.
    Bills come dealt by visit from `distinct_billing`.
    """
    if STORED_BY.get(name) == "PatientID" and buckets:
        s = replace(s, appointments=s.appointments.repartition(buckets, "patientid"))
    return curated.WAREHOUSE_DATASETS[name](s)


def build_warehouse(
    spark: SparkSession, snapshot_root: str, database: str, location: str | None = None, suffix: str = ""
) -> DataFrame:
    """Write the twelve curated datasets as managed tables `<database>.<dataset>`, each replaced in full
    (an empty result too). RowCount is the rows stored. The snapshot holds one folder per table, or
    `<table><suffix>` files."""
    ensure_database(spark, database, location)
    sources = read_sources(spark, snapshot_root, suffix)
    buckets = buckets_for(sources.billing)

    def write(s: Sources, name: str) -> WriteResult:
        key = STORED_BY.get(name)
        n = visit_buckets(spark, buckets) if key == "PatientID" else buckets
        rows = dataset_to_store(s, name, n)
        return table_sink(rows, f"`{database}`.`{name}`", name, bucket_by=(n, key) if key else None)

    with distinct_billing(sources, database, buckets) as s:
        return manifest(spark, write_together(spark, lambda name: write(s, name), curated.WAREHOUSE_DATASETS))


def refresh_warehouse(spark: SparkSession, snapshot_root: str, database: str, suffix: str = "") -> DataFrame:
    """Bring the twelve stored datasets in line with the snapshot, as `refresh_datasets` does."""
    return refresh_datasets(read_sources(spark, snapshot_root, suffix), database)


def row_digests(columns: list[str]) -> list[Column]:
    """A few short columns that together stand for a row, so that rows can be compared without moving them whole.

    They are the first column, by which most datasets tell their rows apart, and a 64-bit digest of all: rows can only be
    confused if both agree. A hash passes over NULLs, so which values are NULL is hashed as well. Rows of up to two
    columns are shorter than their digest and stand for themselves.
    """
    values = [F.col(f"`{c}`") for c in columns]
    if len(values) <= 2:
        return [v.alias(f"_value{i}") for i, v in enumerate(values)]
    return [values[0].alias("_first"), F.xxhash64(*values, *[v.isNull() for v in values]).alias("_digest")]


# Datasets made row by row from one table and at most a small catalog. Making them again costs less than a stored copy.
ROW_BY_ROW = {"hypertension_patients", "appointments_with_period", "prescriptions_with_medication"}


def refresh_datasets(sources: Sources, database: str) -> DataFrame:
    """Bring the twelve stored datasets in line with the sources and report how many rows each gained and lost.

    A dataset is compared with the stored one as a bag of rows; a changed row counts as lost and gained. Those that take
    a shuffle to make are computed once, into a staging folder. Only datasets that differ are written, so a repeated refresh writes nothing.
    A refresh that was stopped is completed by the next one.
    """
    spark = sources.patients.sparkSession

    def refresh(s: Sources, name: str) -> tuple[str, int, int, int]:
        target = f"`{database}`.`{name}`"
        staging = work_dir(spark, f"refresh_{name}")
        wanted = dataset_to_store(s, name, stored_buckets(spark, target))
        try:
            if name not in ROW_BY_ROW:
                wanted.write.parquet(staging)
                wanted = spark.read.schema(wanted.schema).parquet(staging)
            both = wanted.withColumn("_side", F.lit(1)).unionByName(spark.table(target).withColumn("_side", F.lit(-1)))
            surplus = both.groupBy(*row_digests(wanted.columns)).agg(F.sum("_side").alias("_surplus"))
            added, removed = surplus.agg(
                F.coalesce(F.sum(F.greatest("_surplus", F.lit(0))), F.lit(0)),
                F.coalesce(F.sum(F.greatest(-F.col("_surplus"), F.lit(0))), F.lit(0)),
            ).first()
            if added or removed:
                wanted.write.insertInto(target, overwrite=True)
            return name, spark.table(target).count(), added, removed
        finally:
            hadoop_delete(spark, staging)

    with distinct_billing(sources, database) as s:
        rows = write_together(spark, lambda name: refresh(s, name), curated.WAREHOUSE_DATASETS)
    return spark.createDataFrame(rows, "Dataset string, RowCount bigint, RowsAdded bigint, RowsRemoved bigint")


def stored_datasets(spark: SparkSession, database: str) -> dict[str, DataFrame]:
    """The twelve curated datasets as `build_warehouse` stored them, by name."""
    return {name: spark.table(f"`{database}`.`{name}`") for name in curated.WAREHOUSE_DATASETS}


def warehouse_sources(sources: Sources, database: str) -> Sources:
    """`sources` with the curated datasets read from the warehouse that `build_warehouse` stored."""
    return replace(sources, stored=stored_datasets(sources.patients.sparkSession, database))


@contextmanager
def distinct_billing(sources: Sources, database: str | None = None, buckets: int | None = None):
    """`sources` whose billing is de-duplicated once, for a job that builds many datasets from it.

    The distinct bills are stored as a table of `database` (default: the current one) whose files lie in a run folder
    below the shared checkpoint root; both are removed when the block ends. The table is bucketed by visit: copies of a
    bill name the same visit, so one shuffle both removes them and saves the datasets that group or join bills by visit
    a shuffle of their own. Bills without a visit are spread by their id while copies are removed.
    """
    spark = sources.patients.sparkSession
    run = uuid.uuid4().hex
    staging = work_dir(spark, "distinct_billing", run)
    table = f"`{database or spark.catalog.currentDatabase()}`.`distinct_billing_{run}`"
    buckets = buckets or buckets_for(sources.billing)
    place = F.coalesce("appointmentid", "billingid")
    placed = sources.billing.repartition(buckets, place).withColumn("_place", place)  # not shuffled, but made after it
    bills = placed.dropDuplicates(["_place", "billingid"]).drop("_place")
    try:
        bills.write.format("parquet").bucketBy(buckets, "appointmentid").option("path", staging).saveAsTable(table)
        yield replace(sources, billing=spark.table(table), billing_distinct=True)
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table}")
        hadoop_delete(spark, staging)


def publish_warehouse_jdbc(
    spark: SparkSession,
    snapshot_root: str,
    url: str,
    properties: dict[str, str],
    table_names: dict[str, str] | None = None,
    num_partitions: int | None = None,
) -> DataFrame:
    """Write the twelve curated datasets to an external SQL database over JDBC, replacing each table.

    Address and credentials come from the caller. Decimals keep their type and timestamps stay
    zone-less; `num_partitions` caps concurrent connections.
    """
    s = read_snapshot(spark, snapshot_root)
    results = []
    for name, build in curated.WAREHOUSE_DATASETS.items():
        target = (table_names or {}).get(name, name)
        results.append(jdbc_sink(build(s), url, target, properties, dataset=target, num_partitions=num_partitions))
    return manifest(spark, results)


# Every dataset, view and report that can be registered by name, with its builder.
CURATED_VIEWS = {
    "patients_with_full_name": curated.patients_with_full_name,
    "doctors_with_full_name": curated.doctors_with_full_name,
    "patients_with_formatted_dob": curated.patients_with_formatted_dob,
    "appointments_with_formatted_date": curated.appointments_with_formatted_date,
    **curated.WAREHOUSE_DATASETS,
}

ANALYTIC_VIEWS = {
    "average_patient_age": analytics.average_patient_age,
    "total_revenue_by_doctor": analytics.total_revenue_by_doctor,
    "average_treatments_per_appointment": analytics.average_treatments_per_appointment,
    "high_billing_patients": analytics.high_billing_patients,
    "unique_medications_per_doctor": analytics.unique_medications_per_doctor,
    "appointment_duration": analytics.appointment_duration,
    "billing_per_appointment_period": analytics.billing_per_appointment_period,
    "patients_with_multiple_conditions": analytics.patients_with_multiple_conditions,
    "average_appointment_duration_by_doctor": analytics.average_appointment_duration_by_doctor,
    "total_treatments_per_patient": curated.total_treatments_per_patient,
}

REPORT_VIEWS = {name: getattr(reports, name) for name in reports.REPORTS}

DEFAULT_EXPORTS = list(reports.REPORTS) + [
    "high_billing_patients",
    "unique_medications_per_doctor",
    "billing_per_appointment_period",
    "patients_with_multiple_conditions",
    "average_appointment_duration_by_doctor",
]

# Those of them that the stored warehouse suffices for.
WAREHOUSE_EXPORTS = DEFAULT_EXPORTS[:8]


def _builders() -> dict:
    return {**CURATED_VIEWS, **ANALYTIC_VIEWS, **REPORT_VIEWS}


def register_views(sources: Sources, as_of: str | None = None) -> DataFrame:
    """Expose the eight base tables and every dataset, analytic view and report to SQL by name.

    Base tables are registered under their table names as `table`; the 31 derived names as temporary
    `view`s defined by their DataFrame plans (so querying a name runs its plan over the current
    tables). Returns (Name, Kind, RowCount) with each name's current row count, computed in one job.
    """
    spark = sources.patients.sparkSession
    kinds = []
    for t, df in sources.items():
        df.createOrReplaceTempView(t)
        kinds.append((t, "table"))
    for name, build in _builders().items():
        df = build(sources, as_of=as_of) if name == "average_patient_age" else build(sources)
        df.createOrReplaceTempView(name)
        kinds.append((name, "view"))
    counts = [
        spark.table(name).agg(F.count(F.lit(1)).alias("RowCount")).select(
            F.lit(name).alias("Name"), F.lit(kind).alias("Kind"), "RowCount"
        )
        for name, kind in kinds
    ]
    return reduce(DataFrame.unionByName, counts)


def export_reports(
    sources: Sources, out_root: str, names: list[str] | None = None, skip_empty: bool = True
) -> DataFrame:
    """Write each named report to `<out_root>/<name>` as CSV with a header, replacing earlier output.

    An empty report is `skipped_empty` and its old folder stays, unless `skip_empty` is False. Datasets that
    `sources` holds stored (see `warehouse_sources`) are read, not computed again.
    """
    shared = nullcontext(sources) if sources.billing_distinct or sources.stored else distinct_billing(sources)
    with shared as s:
        return _export_reports(sources.patients.sparkSession, s, out_root, names or DEFAULT_EXPORTS, skip_empty)


def _export_reports(spark: SparkSession, s: Sources, out_root: str, names: list[str], skip_empty: bool) -> DataFrame:
    builders = _builders()

    def write(name: str) -> WriteResult:
        return csv_sink(builders[name](s), f"{out_root.rstrip('/')}/{name}", name, header=True, skip_empty=skip_empty)

    return manifest(spark, write_together(spark, write, names))


def export_warehouse_reports(
    spark: SparkSession, database: str, out_root: str, names: list[str] | None = None, skip_empty: bool = True
) -> DataFrame:
    """Write reports as `export_reports` does, from the datasets that `build_warehouse` stored and nothing else.

    Only reports that those datasets suffice for can be named (WAREHOUSE_EXPORTS, the default).
    """
    names = names or WAREHOUSE_EXPORTS
    if unknown := set(names) - set(WAREHOUSE_EXPORTS):
        raise ValueError(f"not made from the warehouse alone: {', '.join(sorted(unknown))}")
    stored = Sources(**dict.fromkeys(TABLES), stored=stored_datasets(spark, database))
    return _export_reports(spark, stored, out_root, names, skip_empty)


def export_catalog_reports(
    spark: SparkSession,
    out_root: str,
    names: list[str] | None = None,
    database: str | None = None,
    skip_empty: bool = True,
) -> DataFrame:
    """Export reports that already exist in the catalog (stored tables, or views from `register_views`)
    by name, `<database>.<name>` when a database is given, as CSV folders like `export_reports`."""
    results = []
    for n in names or DEFAULT_EXPORTS:
        qualified = f"`{database}`.`{n}`" if database else n
        results.append(csv_sink(spark.table(qualified), f"{out_root.rstrip('/')}/{n}", n, header=True, skip_empty=skip_empty))
    return manifest(spark, results)


def full_refresh(
    sources: Sources, snapshot_root: str, database: str, export_root: str, database_location: str | None = None
) -> DataFrame:
    """The daily refresh as one application: snapshot, warehouse, reports, stopping at the first failure.

    Empty outputs replace old ones in every step, so one refresh never mixes old and new data. The
    warehouse is computed from the fresh snapshot, and the reports from the stored warehouse; two of them
    also need tables of the snapshot. Returns the three manifests stacked with a Step column.
    """
    spark = sources.patients.sparkSession
    extract = extract_snapshot(sources, snapshot_root, skip_empty=False)
    warehouse = build_warehouse(spark, snapshot_root, database, database_location)
    known = warehouse_sources(read_snapshot(spark, snapshot_root), database)
    exported = _export_reports(spark, known, export_root, DEFAULT_EXPORTS, skip_empty=False)
    return (
        extract.select(F.lit("extract").alias("Step"), "*")
        .unionByName(warehouse.select(F.lit("warehouse").alias("Step"), "*"))
        .unionByName(exported.select(F.lit("reports").alias("Step"), "*"))
    )


def append_typed_batch(spark: SparkSession, table: str, target: str, batch: DataFrame) -> DataFrame:
    """Append `batch` to catalog table `target` after giving it `table`'s declared columns and types.

    Rows are appended, never merged. A value that cannot take its type fails the write job, and a
    failed job commits no files, so a batch lands whole or not at all. Returns the target table.
    """
    conform(batch, table, canonical=False).write.mode("append").format("parquet").saveAsTable(target)
    return spark.table(target)


def create_empty_table(spark: SparkSession, table: str, target: str) -> None:
    """Create catalog table `target` with `table`'s declared lower-case schema and no rows."""
    spark.createDataFrame([], raw_schema(table)).write.mode("overwrite").format("parquet").saveAsTable(target)


MONTH_COLUMN = "BillingMonth"


def snapshot_partitioned_by_month(billing: DataFrame, root: str) -> DataFrame:
    """Write billing under `root` with one folder per billing month (`BillingMonth=yyyy-MM`), replacing
    the whole table; returns the written table read back. A read filtered on BillingMonth lists only
    the matching folders (partition pruning).

    Rows are first range-partitioned by (billingdate, billingid): each task then holds a contiguous
    date range and writes files for one or two months instead of one small file per month it happens
    to hold, and a day holding many bills is still split across tasks by the id.
    """
    spark = billing.sparkSession
    staged = (
        conform(billing, "billing", canonical=False)
        .repartitionByRange("billingdate", "billingid")
        .withColumn(MONTH_COLUMN, F.date_format("billingdate", "yyyy-MM"))
    )
    staged.write.mode("overwrite").partitionBy(MONTH_COLUMN).parquet(root)
    schema = T.StructType(raw_schema("billing").fields + [T.StructField(MONTH_COLUMN, T.StringType())])
    return spark.read.schema(schema).parquet(root)


def deduplicate_billing_snapshot(spark: SparkSession, snapshot_root: str) -> DataFrame:
    """Replace the snapshot's billing folder with its distinct rows and return them.

    Distinct rows are staged beside it first (a job cannot overwrite the folder it reads), then written over
    `billing`. If that write was stopped, the folder lacks Spark's mark of success, and the next run goes on from the
    staged rows.
    """
    root = snapshot_root.rstrip("/")
    target, staging = f"{root}/billing", f"{root}/_staging_billing"
    resumed = is_complete(spark, staging) and not is_complete(spark, target)
    if not resumed:
        read_table(spark, root, "billing", suffix="").distinct().write.mode("overwrite").parquet(staging)
    spark.read.schema(raw_schema("billing")).parquet(staging).write.mode("overwrite").parquet(target)
    if not resumed:
        hadoop_delete(spark, staging)
    return read_table(spark, root, "billing", suffix="")


def merge_by_key(stored: DataFrame, batch: DataFrame, key: str) -> DataFrame:
    """Stored rows whose key is not in the batch, plus one batch row for each key (an upsert by key).

    If the batch repeats a key with different values, the largest row in column order counts.
    """
    columns = [c for c in stored.columns if c != key]
    batch = batch.groupBy(key).agg(F.max(F.struct(*columns)).alias("_row")).select(key, "_row.*")
    keys = batch.select(F.col(key).alias("_batch_key"))
    kept = stored.join(keys, stored[key] == F.col("_batch_key"), "left_anti")
    return kept.unionByName(batch.select(*stored.columns))


def upsert_table(spark: SparkSession, target: str, batch: DataFrame, key: str) -> DataFrame:
    """Merge `batch` into catalog table `target` by `key`: matching keys take the batch row, new keys
    are inserted, other rows stay. Merging the same batch again changes nothing, and completes a merge
    that was stopped.
    """
    replace_rows(target, merge_by_key(stored_rows(spark, target), batch, key))
    return spark.table(target)


def with_month(rows: DataFrame, date_column: str) -> DataFrame:
    """The rows with their month (yyyy-MM, or `undated`) in MONTH_COLUMN."""
    return rows.withColumn(MONTH_COLUMN, F.coalesce(F.date_format(date_column, "yyyy-MM"), F.lit("undated")))


def store_by_month(rows: DataFrame, target: str, date_column: str) -> None:
    """Store rows as catalog table `target` with one partition per month, for `upsert_months` to merge into."""
    monthly = with_month(rows, date_column).repartitionByRange(MONTH_COLUMN, date_column)
    monthly.write.mode("overwrite").format("parquet").partitionBy(MONTH_COLUMN).saveAsTable(target)


def upsert_months(spark: SparkSession, target: str, batch: DataFrame, key: str, date_column: str) -> DataFrame:
    """Merge `batch` by `key` into a table stored by `store_by_month`, as `upsert_table` does for other tables.

    Only months that hold a key of the batch, before or after, are read in full and written; the files of other months
    stay. A merge that was stopped is completed by running it again with the same batch.
    """
    stored = spark.table(target)
    batch = with_month(batch, date_column)
    keys = batch.select(key).distinct()
    held = stored.select(key, MONTH_COLUMN).join(keys, key, "left_semi").select(MONTH_COLUMN)
    touched = [r[0] for r in held.union(batch.select(MONTH_COLUMN)).distinct().collect()]
    staging = work_dir(spark, "upsert_months")
    merge_by_key(stored.filter(F.col(MONTH_COLUMN).isin(touched)), batch, key).write.parquet(staging)
    mode = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(mode)
    try:
        merged = spark.read.schema(stored.schema).parquet(staging)
        left = {r[0] for r in merged.select(MONTH_COLUMN).distinct().collect()}
        spark.conf.set(mode, "dynamic")
        merged.repartitionByRange(MONTH_COLUMN, date_column).write.mode("overwrite").insertInto(target)
        for month in set(touched) - left:
            spark.sql(f"ALTER TABLE {target} DROP IF EXISTS PARTITION ({MONTH_COLUMN} = '{month}')")
    finally:
        spark.conf.set(mode, before)
        hadoop_delete(spark, staging)
    return spark.table(target)
