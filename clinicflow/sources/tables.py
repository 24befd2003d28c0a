"""Readers for the eight source tables and schema conformance.

Every reader applies the declared schema instead of inferring one, so a scan reads only the declared
columns, filters and projections reach the Parquet footer statistics, and a type change in the source
fails at read time rather than deep inside a report.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clinicflow.functions.columns import distinct_bills
from clinicflow.session import configure
from clinicflow.sources.schemas import DECLARED_COLUMNS, OPTIONAL_COLUMNS, TABLES, raw_schema


def table_path(root: str, table: str, suffix: str = ".parquet") -> str:
    """Location of one table below a root: `<root>/<table><suffix>`."""
    return f"{root.rstrip('/')}/{table}{suffix}"


def read_table(spark: SparkSession, root: str, table: str, suffix: str = ".parquet") -> DataFrame:
    """Scan one Parquet table with its declared lower-case schema.

    Column names in the files are matched case-insensitively; a declared optional column missing from
    the files reads as NULL. The session gets the settings that the library's results rely on.
    """
    return configure(spark).read.schema(raw_schema(table)).parquet(table_path(root, table, suffix))


@dataclass(frozen=True)
class Sources:
    """The eight source tables as lazy DataFrames with declared types and lower-case names.

    `stored` holds curated datasets that were stored before, by name; they are read instead of computed.
    """

    patients: DataFrame
    doctors: DataFrame
    appointments: DataFrame
    treatments: DataFrame
    medications: DataFrame
    prescriptions: DataFrame
    billing: DataFrame
    medical_history: DataFrame
    billing_distinct: bool = False
    stored: dict[str, DataFrame] = field(default_factory=dict)

    def bills(self, billing: DataFrame | None = None) -> DataFrame:
        """Billing (or a filtered part of it) with each re-exported bill once.

        No work at all when `billing_distinct` says the billing table was already de-duplicated (for
        example once per warehouse build), so the largest table is not shuffled again per dataset.
        """
        rows = self.billing if billing is None else billing
        return rows if self.billing_distinct else distinct_bills(rows)

    def table(self, name: str) -> DataFrame:
        return getattr(self, name)

    def items(self):
        return [(name, self.table(name)) for name in TABLES]


def read_sources(spark: SparkSession, root: str, suffix: str = ".parquet") -> Sources:
    """All eight tables below `root` (files `<table>.parquet`, or folders with `suffix=""`)."""
    return Sources(**{t: read_table(spark, root, t, suffix) for t in TABLES})


def sources_from(frames: dict[str, DataFrame]) -> Sources:
    """Wrap already loaded DataFrames (any column casing) as conformed `Sources`."""
    return Sources(**{t: conform(frames[t], t, canonical=False) for t in TABLES})


def conform(df: DataFrame, table: str, canonical: bool = True) -> DataFrame:
    """Give a raw table its declared columns, order and types, keeping every row.

    Columns are matched by name ignoring case; extra columns are dropped; a missing optional column
    (appointments.EndDate) is NULL-filled and any other missing column is an error. Casts run under
    ANSI rules, so a value that cannot take its declared type raises instead of turning NULL.
    Names come out in canonical casing (`PatientID`) or, with `canonical=False`, lower case.
    """
    present = {c.lower(): c for c in df.columns}
    columns: list[Column] = []
    for name, dtype in DECLARED_COLUMNS[table]:
        out = name if canonical else name.lower()
        source = present.get(name.lower())
        if source is None:
            if name not in OPTIONAL_COLUMNS.get(table, set()):
                raise ValueError(f"{table} lacks declared column {name}")
            columns.append(F.lit(None).cast(dtype).alias(out))
        else:
            columns.append(F.col(f"`{source}`").cast(dtype).alias(out))
    return df.select(*columns)


def jdbc_scan(
    spark: SparkSession,
    url: str,
    table: str,
    properties: dict[str, str] | None = None,
    partition_column: str | None = None,
    lower_bound: int | None = None,
    upper_bound: int | None = None,
    num_partitions: int | None = None,
    fetch_size: int = 10000,
) -> DataFrame:
    """Read a whole table over JDBC, in parallel ranges of `partition_column` when bounds are given.

    Without a partition column a JDBC read is one task on one connection; with one, Spark opens
    `num_partitions` connections, each reading a key range. Timestamps are read without zone.
    Credentials travel in `properties` and come from the caller.
    """
    reader = (
        spark.read.format("jdbc")
        .option("url", url)
        .option("dbtable", table)
        .option("fetchsize", str(fetch_size))
        .option("preferTimestampNTZ", "true")
    )
    for key, value in (properties or {}).items():
        reader = reader.option(key, value)
    if partition_column is not None:
        if lower_bound is None or upper_bound is None or not num_partitions:
            raise ValueError("a partitioned JDBC read needs lower_bound, upper_bound and num_partitions")
        reader = (
            reader.option("partitionColumn", partition_column)
            .option("lowerBound", str(lower_bound))
            .option("upperBound", str(upper_bound))
            .option("numPartitions", str(num_partitions))
        )
    return reader.load()


def jdbc_key_bounds(
    spark: SparkSession, url: str, table: str, key: str, properties: dict[str, str] | None = None
) -> tuple[int, int] | None:
    """The smallest and largest `key` of a database table (one aggregate query run by the database),
    for splitting a read into key ranges; None when the table is empty."""
    reader = spark.read.format("jdbc").option("url", url).option("query", f"SELECT MIN({key}) AS lo, MAX({key}) AS hi FROM {table}")
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    row = reader.load().first()
    if row is None or row["lo"] is None:
        return None
    return int(row["lo"]), int(row["hi"])


def catalog_scan(spark: SparkSession, name_or_query: str) -> DataFrame:
    """A catalog table or view by (qualified) name, or the result of a SQL query."""
    text = name_or_query.strip()
    if " " in text or "\n" in text:
        return spark.sql(text)
    return spark.table(text)
