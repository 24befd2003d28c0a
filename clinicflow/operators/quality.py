"""Declared-constraint checks, reference checks, row-count gates and row quarantine.

Spark's file tables do not enforce primary keys, NOT NULL, CHECK or length limits, so each declared
constraint becomes a counting query returning (TableName, Rule, ColumnName, Violations). Each table is
scanned once per check with all its columns counted in a single aggregate; key checks aggregate by key
before anything else, so repeated keys never move whole rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from clinicflow.sources.schemas import (
    ALLOWED_GENDERS,
    DECIMAL_BOUNDS,
    DECLARED_COLUMNS,
    MAX_LENGTHS,
    NOT_NULL_COLUMNS,
    PRIMARY_KEYS,
    REFERENCES,
    TABLES,
)
from clinicflow.sources.tables import Sources

CHECK_COLUMNS = ["TableName", "Rule", "ColumnName", "Violations"]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def _rows(df: DataFrame, table: str, counts: dict[tuple[str, str], Column]) -> DataFrame:
    """One aggregate over `df` (a single scan) unpivoted into one (table, rule, column, violations)
    row per (rule, column) entry."""
    agg = df.agg(*[c.alias(f"v{i}") for i, c in enumerate(counts.values())])
    entries = F.array(
        *[
            F.struct(
                F.lit(rule).alias("Rule"),
                F.lit(column).alias("ColumnName"),
                F.coalesce(F.col(f"v{i}"), F.lit(0)).cast("long").alias("Violations"),
            )
            for i, (rule, column) in enumerate(counts)
        ]
    )
    return agg.select(F.explode(entries).alias("e")).select(
        F.lit(table).alias("TableName"), "e.Rule", "e.ColumnName", "e.Violations"
    )


def check_not_empty(df: DataFrame, name: str, required: bool = False) -> bool:
    """True when `df` has at least one row; reads at most one row (no full count).

    With `required`, an empty input raises instead, stopping the step that depends on it.
    """
    has_rows = not df.isEmpty()
    if required and not has_rows:
        raise ValueError(f"{name} has no rows")
    return has_rows


def snapshot_row_counts(s: Sources) -> DataFrame:
    """Rows and emptiness of each of the eight tables; eight rows, also for empty tables."""
    return _union(
        [
            s.table(t)
            .agg(F.count(F.lit(1)).alias("RowCount"))
            .select(F.lit(t).alias("TableName"), "RowCount", (F.col("RowCount") == 0).alias("IsEmpty"))
            for t in TABLES
        ]
    )


SNAPSHOT_ROW_COUNTS_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TableName, count(*) AS RowCount, count(*) = 0 AS IsEmpty FROM {t}" for t in TABLES
)


def _key_violations(df: DataFrame, key: str) -> DataFrame:
    """Rows whose key is NULL or held by two or more rows, counted per key value then summed."""
    per_key = df.groupBy(key).agg(F.count(F.lit(1)).alias("n"))
    return per_key.agg(F.sum(F.when(F.col(key).isNull() | (F.col("n") > 1), F.col("n"))).alias("v"))


def check_primary_key(s: Sources) -> DataFrame:
    """Rows breaking each table's declared primary key; eight rows, zeros included."""
    return _union(
        [
            _key_violations(s.table(t), key).select(
                F.lit(t).alias("TableName"),
                F.lit("primary_key").alias("Rule"),
                F.lit(key).alias("ColumnName"),
                F.coalesce(F.col("v"), F.lit(0)).cast("long").alias("Violations"),
            )
            for t, key in PRIMARY_KEYS.items()
        ]
    )


CHECK_PRIMARY_KEY_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TableName, 'primary_key' AS Rule, '{k}' AS ColumnName, "
    f"coalesce(sum(CASE WHEN {k} IS NULL OR n > 1 THEN n END), 0) AS Violations "
    f"FROM (SELECT {k}, count(*) AS n FROM {t} GROUP BY {k})"
    for t, k in PRIMARY_KEYS.items()
)


def check_not_null(s: Sources) -> DataFrame:
    """NULLs in each column declared NOT NULL; seventeen rows, zeros included."""
    return _union(
        [
            _rows(s.table(t), t, {("not_null", c): F.count_if(F.col(c).isNull()) for c in cols})
            for t, cols in NOT_NULL_COLUMNS.items()
        ]
    )


CHECK_NOT_NULL_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TableName, 'not_null' AS Rule, '{c}' AS ColumnName, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS Violations FROM {t}"
    for t, cols in NOT_NULL_COLUMNS.items()
    for c in cols
)


def _gender_breaks(c: Column) -> Column:
    return c.isNotNull() & ~c.isin(*ALLOWED_GENDERS)


def check_allowed_values(s: Sources) -> DataFrame:
    """Patients whose gender is present but not exactly Male, Female or Other."""
    return _rows(s.patients, "patients", {("allowed_values", "gender"): F.count_if(_gender_breaks(F.col("gender")))})


CHECK_ALLOWED_VALUES_SQL = """
SELECT 'patients' AS TableName, 'allowed_values' AS Rule, 'gender' AS ColumnName,
       count(*) FILTER (WHERE gender IS NOT NULL AND gender NOT IN ('Male', 'Female', 'Other')) AS Violations
FROM patients
"""


def _decimal_breaks(c: Column, precision: int, scale: int) -> Column:
    """A present value that is not a number with at most precision-scale integer and scale decimals."""
    text = c.cast("string")
    fitted = text.try_cast(f"decimal({precision},{scale})")
    wide = text.try_cast("decimal(38,10)")
    return c.isNotNull() & (fitted.isNull() | (fitted != wide))


def _type_bound_rows(s: Sources) -> list[DataFrame]:
    frames = []
    for t in TABLES:
        counts = {("max_length", c): F.count_if(F.char_length(F.col(c)) > n) for c, n in MAX_LENGTHS.get(t, {}).items()}
        for c, (p, sc) in DECIMAL_BOUNDS.get(t, {}).items():
            counts[(f"decimal_{p}_{sc}", c)] = F.count_if(_decimal_breaks(F.col(c), p, sc))
        if counts:
            frames.append(_rows(s.table(t), t, counts))
    return frames


def check_type_bounds(s: Sources) -> DataFrame:
    """Values exceeding their declared text length (in characters) or DECIMAL(10,2); 19 rows."""
    return _union(_type_bound_rows(s))


CHECK_TYPE_BOUNDS_SQL = "\nUNION ALL\n".join(
    [
        f"SELECT '{t}' AS TableName, 'max_length' AS Rule, '{c}' AS ColumnName, "
        f"count(*) FILTER (WHERE length({c}) > {n}) AS Violations FROM {t}"
        for t in TABLES
        for c, n in MAX_LENGTHS.get(t, {}).items()
    ]
    + [
        "SELECT 'billing' AS TableName, 'decimal_10_2' AS Rule, 'amount' AS ColumnName, "
        "count(*) FILTER (WHERE amount IS NOT NULL AND (abs(amount) >= 100000000 OR amount * 100 <> round(amount * 100))) "
        "AS Violations FROM billing"
    ]
)


def check_references(s: Sources) -> DataFrame:
    """For each of the nine links: rows, NULL references and orphans (a value no key row has).

    The referencing table is first reduced to (value, rows) pairs, with partial aggregation absorbing
    hot values, and only those pairs are joined to the distinct keys of the referenced table.
    """
    frames = []
    for table, column, ref, key in REFERENCES:
        values = s.table(table).groupBy(F.col(column).alias("value")).agg(F.count(F.lit(1)).alias("n"))
        keys = s.table(ref).select(F.col(key).alias("key")).distinct().withColumn("found", F.lit(True))
        matched = values.join(keys, F.col("value") == F.col("key"), "left")
        frames.append(
            matched.agg(
                F.coalesce(F.sum("n"), F.lit(0)).alias("Rows"),
                F.coalesce(F.sum(F.when(F.col("value").isNull(), F.col("n"))), F.lit(0)).alias("NullRefs"),
                F.coalesce(
                    F.sum(F.when(F.col("value").isNotNull() & F.col("found").isNull(), F.col("n"))), F.lit(0)
                ).alias("Orphans"),
            ).select(
                F.lit(table).alias("TableName"),
                F.lit(column).alias("ColumnName"),
                F.lit(ref).alias("RefTable"),
                F.col("Rows").cast("long").alias("Rows"),
                F.col("NullRefs").cast("long").alias("NullRefs"),
                F.col("Orphans").cast("long").alias("Orphans"),
            )
        )
    return _union(frames)


CHECK_REFERENCES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TableName, '{c}' AS ColumnName, '{r}' AS RefTable, count(*) AS Rows, "
    f"count(*) FILTER (WHERE {c} IS NULL) AS NullRefs, "
    f"count(*) FILTER (WHERE {c} IS NOT NULL AND {c} NOT IN (SELECT {k} FROM {r} WHERE {k} IS NOT NULL)) AS Orphans "
    f"FROM {t}"
    for t, c, r, k in REFERENCES
)


def check_all(s: Sources) -> DataFrame:
    """The 45 rows of the primary-key, not-null, allowed-value and type-bound checks."""
    return _union([check_primary_key(s), check_not_null(s), check_allowed_values(s), check_type_bounds(s)])


def broken_rules(df: DataFrame, table: str) -> DataFrame:
    """`df` (one source table) with `BrokenRules`: the names of the declared rules each row breaks.

    Names are `<rule>:<column>`. Repeated keys are found by counting rows per key and joining only the
    repeated key values back (a key-sized aggregate, never a whole-group gather); NULL keys need no
    lookup.
    """
    key = PRIMARY_KEYS[table]
    repeated = (
        df.groupBy(key)
        .agg(F.count(F.lit(1)).alias("n"))
        .filter(F.col(key).isNotNull() & (F.col("n") > 1))
        .select(F.col(key).alias("_rep_key"), F.lit(True).alias("_repeated"))
    )
    flagged = df.join(repeated, df[key] == F.col("_rep_key"), "left")
    checks: list[tuple[str, Column]] = [
        (f"primary_key:{key}", F.col(key).isNull() | F.col("_repeated").isNotNull())
    ]
    checks += [(f"not_null:{c}", F.col(c).isNull()) for c in NOT_NULL_COLUMNS[table]]
    if table == "patients":
        checks.append(("allowed_values:gender", _gender_breaks(F.col("gender"))))
    checks += [(f"max_length:{c}", F.coalesce(F.char_length(F.col(c)) > n, F.lit(False)))
               for c, n in MAX_LENGTHS.get(table, {}).items()]
    checks += [(f"decimal_{p}_{sc}:{c}", _decimal_breaks(F.col(c), p, sc))
               for c, (p, sc) in DECIMAL_BOUNDS.get(table, {}).items()]
    names = F.array(*[F.when(cond, F.lit(name)) for name, cond in checks])
    return flagged.select(*[df[c] for c in df.columns], F.filter(names, lambda x: x.isNotNull()).alias("BrokenRules"))


def validate_source_tables(s: Sources, out_root: str) -> DataFrame:
    """Run all declared-constraint checks and split every table into valid and quarantined rows.

    Side output per table under `out_root/<table>`: one Parquet folder partitioned by `Part` ('valid' or
    'quarantine'), written in a single pass, so every input row lands in exactly one part. Quarantined
    rows carry `BrokenRules`. Returns the check rows (the four checks' rows, same values), counted from
    the quarantine parts alone: each table is read once, for the split, and the counts read only the
    quarantined rows (partition pruning on `Part`).
    """
    spark = s.patients.sparkSession
    counted = []
    for t in TABLES:
        path = f"{out_root.rstrip('/')}/{t}"
        flagged = broken_rules(s.table(t), t)
        (
            flagged.withColumn("Part", F.when(F.size("BrokenRules") == 0, "valid").otherwise("quarantine"))
            .write.mode("overwrite")
            .partitionBy("Part")
            .parquet(path)
        )
        schema = T.StructType([*flagged.schema.fields, T.StructField("Part", T.StringType())])
        quarantined = spark.read.schema(schema).parquet(path).filter(F.col("Part") == "quarantine")
        counted.append(
            quarantined.select(F.explode("BrokenRules").alias("broken"))
            .groupBy("broken")
            .agg(F.count(F.lit(1)).alias("n"))
            .select(F.lit(t).alias("t"), "broken", "n")
        )
    found = _union(counted)
    expected = spark.createDataFrame(rule_catalog(), "TableName string, Rule string, ColumnName string")
    key = F.concat_ws(":", "Rule", "ColumnName")
    return expected.join(
        found, (expected.TableName == found.t) & (key == found.broken), "left"
    ).select("TableName", "Rule", "ColumnName", F.coalesce("n", F.lit(0)).cast("long").alias("Violations"))


def rule_catalog() -> list[tuple[str, str, str]]:
    """Every declared (table, rule, column) check, in report order."""
    rules = [(t, "primary_key", k) for t, k in PRIMARY_KEYS.items()]
    rules += [(t, "not_null", c) for t, cols in NOT_NULL_COLUMNS.items() for c in cols]
    rules.append(("patients", "allowed_values", "gender"))
    for t in TABLES:
        rules += [(t, "max_length", c) for c in MAX_LENGTHS.get(t, {})]
        rules += [(t, f"decimal_{p}_{sc}", c) for c, (p, sc) in DECIMAL_BOUNDS.get(t, {}).items()]
    return rules


VALIDATE_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    [CHECK_PRIMARY_KEY_SQL, CHECK_NOT_NULL_SQL, CHECK_ALLOWED_VALUES_SQL.strip(), CHECK_TYPE_BOUNDS_SQL]
)


def profile_source_tables(s: Sources) -> DataFrame:
    """Every column's rows, NULLs, distinct values, smallest and largest value; one row per table and column.

    Values are compared by their type and shown as text. Each table is read once, and its values are counted before
    the shuffle, so that a column of few values moves few rows.
    """

    def shown(value: Column, kind: str) -> Column:
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss") if kind.startswith("timestamp") else value.cast("string")

    def profile(table: str, rows: DataFrame) -> DataFrame:
        found = [F.count(F.lit(1)).alias("rows")]
        for c in rows.columns:
            found += [F.count(c).alias(f"{c}_n"), F.count_distinct(c).alias(f"{c}_distinct")]
            found += [F.min(c).alias(f"{c}_min"), F.max(c).alias(f"{c}_max")]
        columns = [
            F.struct(
                F.lit(table).alias("TableName"),
                F.lit(c).alias("ColumnName"),
                F.col("rows").alias("RowCount"),
                (F.col("rows") - F.col(f"{c}_n")).alias("NullCount"),
                F.col(f"{c}_distinct").alias("DistinctCount"),
                shown(F.col(f"{c}_min"), kind).alias("MinValue"),
                shown(F.col(f"{c}_max"), kind).alias("MaxValue"),
            )
            for c, kind in rows.dtypes
        ]
        return rows.agg(*found).select(F.inline(F.array(*columns)))

    return _union([profile(t, rows) for t, rows in s.items()])


def _as_text(column: str, kind: str) -> str:
    return f"strftime({column}, '%Y-%m-%d %H:%M:%S')" if kind.startswith("timestamp") else f"{column}::VARCHAR"


PROFILE_SOURCE_TABLES_SQL = "\nUNION ALL\n".join(
    f"SELECT '{t}' AS TableName, '{c.lower()}' AS ColumnName, count(*) AS RowCount, count(*) - count({c}) AS NullCount, "
    f"count(DISTINCT {c}) AS DistinctCount, {_as_text(f'min({c})', kind)} AS MinValue, {_as_text(f'max({c})', kind)} AS MaxValue "
    f"FROM {t}"
    for t, columns in DECLARED_COLUMNS.items()
    for c, kind in columns
)
