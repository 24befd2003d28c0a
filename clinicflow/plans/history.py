"""Every version of a table's entries with its period of validity, kept from successive snapshots.

The history is a log: a snapshot adds one row for each key whose entry appeared, changed or vanished since the one
before. Each snapshot day has a folder of its own, written as a whole, so a load that stopped halfway, or that is
repeated, just writes its day again. Nothing older is read more than once or written again.
"""

from __future__ import annotations

import datetime as dt

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

DAY = "_day"


def _log(spark: SparkSession, path: str, key: str, before: dt.date | None = None) -> DataFrame | None:
    """(key, entry, _day): the stored changes, those before a day only if one is given; None if nothing is stored."""
    try:
        log = spark.read.parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() == "PATH_NOT_FOUND":
            return None
        raise
    log = log.select(key, "entry", F.col(DAY).cast("date").alias(DAY))
    return log if before is None else log.filter(F.col(DAY) < F.lit(before))


def _state(log: DataFrame, key: str) -> DataFrame:
    """Each key's newest entry; a vanished one's is null."""
    newest = log.groupBy(key).agg(F.max_by(F.struct("entry"), DAY).alias("newest"))
    return newest.select(key, F.col("newest.entry").alias("entry")).filter("entry IS NOT NULL")


def load_snapshot(snapshot: DataFrame, path: str, day: dt.date, key: str) -> None:
    """Add the snapshot taken on `day` to the history at `path`.

    Snapshots have one row for each key and come in order of their days; only the latest may be loaded again. Rows
    without a key are left out. Two nulls are equal.
    """
    spark = snapshot.sparkSession
    stored = _log(spark, path, key)
    latest = None if stored is None else stored.agg(F.max(DAY)).first()[0]
    if latest is not None and latest > day:
        raise ValueError(f"the history already holds {latest}; {day} can't be added before it")
    values = [c for c in snapshot.columns if c != key]
    shown = snapshot.filter(F.col(key).isNotNull()).select(key, F.struct(*values).alias("entry"))
    earlier = None if stored is None else _state(_log(spark, path, key, before=day), key)
    if earlier is None:
        changes = shown
    else:
        known = earlier.select(key, F.col("entry").alias("known"))
        changes = shown.join(known, key, "full").filter(~F.col("entry").eqNullSafe(F.col("known"))).drop("known")
    changes.write.mode("overwrite").parquet(f"{path.rstrip('/')}/{DAY}={day.isoformat()}")


def _entries(rows: DataFrame, key: str, *more: Column | str) -> DataFrame:
    kind = rows.schema["entry"].dataType
    assert isinstance(kind, T.StructType)
    return rows.select(key, *[F.col("entry")[name].alias(name) for name in kind.names], *more)


def versions(spark: SparkSession, path: str, key: str) -> DataFrame:
    """All versions: the key, its values, ValidFrom, and ValidTo (the first day without it; null if it still holds)."""
    following = F.lead(DAY).over(Window.partitionBy(key).orderBy(DAY))
    log = _log(spark, path, key).withColumn("ValidTo", following).filter("entry IS NOT NULL")
    return _entries(log, key, F.col(DAY).alias("ValidFrom"), "ValidTo")


def as_of(spark: SparkSession, path: str, day: dt.date, key: str) -> DataFrame:
    """The table as the latest snapshot up to `day` showed it."""
    return _entries(_state(_log(spark, path, key, before=day + dt.timedelta(1)), key), key)
