"""The stored current observation table and its upsert.

The table is Parquet partitioned by the observation's ``year`` and ``month``
(or, with ``granularity="day"``, also by ``day``). An upsert reduces the new landed rows to their latest version per
station-day, reads back only the partitions those rows touch, keeps the
latest row per key over old and new, and overwrites just those partitions
(dynamic partition overwrite). A later delivery therefore replaces a stored
row, an older one changes nothing, and re-running the same input leaves the
table as it was: the upsert is idempotent, which is what makes a replayed
streaming micro-batch harmless.

The merged partitions are first written to a staging folder of this run and
then copied over, so the job never overwrites files it is still reading. If it
breaks off while copying, the next upsert first finishes the copy.

Month partitions keep files large at moderate sizes; at very large sizes, day
partitions make a batch of late rows rewrite only the days it touches.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlab.operators.current import CURRENT_COLUMNS, current_observations

PARTITION_COLUMNS = ["year", "month"]
STAGING = "_staging-"
COPIED = "_COPIED"
GRANULARITIES = {"month": ["year", "month"], "day": ["year", "month", "day"]}


def partition_columns(granularity: str = "month") -> list[str]:
    if granularity not in GRANULARITIES:
        raise ValueError(f"granularity must be one of {sorted(GRANULARITIES)}")
    return GRANULARITIES[granularity]


def _file_system(spark: SparkSession, path: str):
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def path_exists(spark: SparkSession, path: str) -> bool:
    files, place = _file_system(spark, path)
    return files.exists(place)


def names_in(spark: SparkSession, path: str) -> list[str]:
    """Names of the files and folders in a folder; none if it doesn't exist."""
    files, place = _file_system(spark, path)
    return sorted(s.getPath().getName() for s in files.listStatus(place)) if files.exists(place) else []


def has_partitions(spark: SparkSession, path: str, column: str = PARTITION_COLUMNS[0]) -> bool:
    """Whether a folder holds partitions. A first write that broke off may leave it without any."""
    return any(name.startswith(f"{column}=") for name in names_in(spark, path))


def remove_own_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder this run created (staging), recursively."""
    files, place = _file_system(spark, path)
    files.delete(place, True)


def finish_interrupted_copy(spark: SparkSession, table_path: str, cols: list[str]) -> None:
    """Repeat the copy of a complete staging folder that an earlier run left behind.

    The run broke off while it replaced partitions, so some may be missing from
    the table; the staging folder has all their rows. It is then marked as
    copied and left to a retention job.
    """
    for name in names_in(spark, table_path):
        staging = os.path.join(table_path, name)
        if name.startswith(STAGING) and {"_SUCCESS", COPIED} & set(names_in(spark, staging)) == {"_SUCCESS"}:
            _write_partitions(spark.read.parquet(staging), table_path, cols, dynamic=True, regroup=False)
            files, mark = _file_system(spark, os.path.join(staging, COPIED))
            files.create(mark).close()


def with_partitions(df: DataFrame, granularity: str = "month") -> DataFrame:
    parts = {"year": F.year("date"), "month": F.month("date"), "day": F.dayofmonth("date")}
    return df.withColumns({c: parts[c] for c in partition_columns(granularity)})


def read_current_table(spark: SparkSession, table_path: str) -> DataFrame:
    """The stored current table, columns in canonical order plus year and month
    (whatever its partition granularity)."""
    return spark.read.parquet(table_path).select(*CURRENT_COLUMNS, *PARTITION_COLUMNS)


def upsert_current(
    spark: SparkSession, landed: DataFrame, table_path: str, granularity: str = "month"
) -> list[tuple[int, int]]:
    """Merge landed rows into the current table; returns the touched (year, month) pairs.

    The touched partitions are bounded by the calendar (one per month or day of
    the span), so they are gathered on the driver and prune the stored
    partitions at planning time.
    """
    cols = partition_columns(granularity)
    finish_interrupted_copy(spark, table_path, cols)
    incoming = with_partitions(current_observations(landed), granularity).persist()
    parts = [tuple(r) for r in incoming.select(*cols).distinct().collect()]
    months = sorted({(p[0], p[1]) for p in parts})
    if not parts:
        incoming.unpersist()
        return []
    if not has_partitions(spark, table_path):
        _write_partitions(incoming, table_path, cols, dynamic=False)
        incoming.unpersist()
        return months
    stored = spark.read.parquet(table_path).select(*CURRENT_COLUMNS, *cols).where(touched_filter(parts, cols))
    merged = with_partitions(
        current_observations(stored.drop(*cols).unionByName(incoming.drop(*cols))), granularity
    )
    staging = os.path.join(table_path, f"{STAGING}{uuid.uuid4().hex[:12]}")
    _write_partitions(merged, staging, cols, dynamic=False)
    # Staged files already hold one partition each, so the copy needs no regrouping.
    _write_partitions(spark.read.parquet(staging), table_path, cols, dynamic=True, regroup=False)
    remove_own_folder(spark, staging)
    incoming.unpersist()
    return months


def touched_filter(parts: list[tuple], cols: list[str] = PARTITION_COLUMNS):
    """Predicate on partition columns selecting the given partition values."""
    def key(values):
        out = 0
        for v in values:
            out = out * 100 + v
        return out

    expr = F.col(cols[0])
    for c in cols[1:]:
        expr = expr * 100 + F.col(c)
    keys = sorted({key(p[: len(cols)]) for p in parts})
    return expr.isin(keys) & F.col(cols[0]).isin(sorted({p[0] for p in parts}))


def _write_partitions(df: DataFrame, path: str, cols: list[str], dynamic: bool, regroup: bool = True) -> None:
    """Write partitioned by ``cols``. The rebalance hint lets adaptive execution
    group rows by partition into files of a sensible size: small partitions are
    not split over every task, and a huge one is split over several."""
    rows = df.select(*CURRENT_COLUMNS, *cols)
    if regroup:
        rows = rows.hint("rebalance", *cols)
    writer = rows.write.mode("overwrite").partitionBy(*cols)
    if dynamic:
        writer = writer.option("partitionOverwriteMode", "dynamic")
    writer.parquet(path)
