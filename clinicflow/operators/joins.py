"""Joins of many rows to one row per key, where a few keys may hold a large share of the rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Rows of one key that are joined in one place; busier keys are spread.
ROWS_PER_PART = 1_000_000

# Groups that keys are counted in before they are counted one by one.
KEY_GROUPS = 4096


def in_large_groups(rows: DataFrame, key: str) -> DataFrame:
    """The rows among which any key with more than ROWS_PER_PART rows must be, all rows of such a key included.

    Keys are first counted in KEY_GROUPS groups, so that only keys of large groups need a count of their own. `rows`
    are read twice, which suits stored rows.
    """
    group = F.pmod(F.xxhash64(key), F.lit(KEY_GROUPS).cast("long"))
    large = rows.groupBy(group.alias("_group")).count().filter(F.col("count") > ROWS_PER_PART).select("_group")
    return rows.join(F.broadcast(large), group == F.col("_group"), "left_semi")


def join_per_key(
    rows: DataFrame, per_key: DataFrame, row_key: str, key: str, counts: DataFrame, spread_by: list[str]
) -> DataFrame:
    """`rows` joined to `per_key` (one row per `key`) on `row_key` = `key`, with busy keys split into parts.

    `counts` holds each key and its number of rows, in this order. A key with more than ROWS_PER_PART rows
    gets one part for each such portion: its rows choose a part by a hash of the columns `spread_by`, the
    same whenever a task is repeated, and its single `per_key` row is repeated once per part. The list of
    busy keys is broadcast; it is at most one ROWS_PER_PART-th as long as `rows`.
    """
    counted, n = (F.col(c) for c in counts.columns)
    busy = F.broadcast(
        counts.filter(n > ROWS_PER_PART).select(counted.alias("_busy"), F.ceil(n / ROWS_PER_PART).alias("_parts"))
    )
    parts = F.coalesce("_parts", F.lit(1).cast("long"))
    spread = (
        rows.join(busy, F.col(row_key) == F.col("_busy"), "left")
        .withColumn("_part", F.pmod(F.xxhash64(*spread_by), parts))
        .drop("_busy", "_parts")
    )
    copies = (
        per_key.join(busy, F.col(key) == F.col("_busy"), "left")
        .withColumn("_copy", F.explode(F.sequence(F.lit(0).cast("long"), parts - 1)))
        .drop("_busy", "_parts")
    )
    joined = spread.join(copies, (F.col(row_key) == F.col(key)) & (F.col("_part") == F.col("_copy")))
    return joined.drop("_part", "_copy")
