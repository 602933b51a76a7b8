"""Keeping the monthly summary up to date as observations land, without rebuilding it."""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from weatherlab.operators.current import DUCK_VALID_DATE, valid_observations
from weatherlab.operators.dashboard import MONTHLY_SUMMARY_SQL, monthly_summary
from weatherlab.operators.stations import with_district
from weatherlab.plans.base import stations
from weatherlab.schema import MONTHLY_SUMMARY_SCHEMA
from weatherlab.session import work_dir
from weatherlab.sources.current_table import read_current_table, touched_filter, upsert_current
from weatherlab.sources.tables import read_observations
from weatherlab.streaming.jobs import latest_snapshot, merge_by_key, newest_snapshot

KEY = ["district", "year", "month"]


def refresh_monthly_summary(spark: SparkSession, batch: DataFrame, registry: DataFrame, out_dir: str) -> DataFrame:
    """Merge landed rows into ``out_dir/current`` and replace the district-months they touch in ``out_dir/monthly_summary``.

    Returns the replaced or added rows. The summary is a series of snapshots
    (see :func:`read_monthly_summary`), so that a run that breaks off leaves
    the last one whole; repeating the run, or a batch, changes nothing.
    """
    table, summary = os.path.join(out_dir, "current"), os.path.join(out_dir, "monthly_summary")
    months = upsert_current(spark, batch, table)
    if not months:
        return spark.createDataFrame([], MONTHLY_SUMMARY_SCHEMA)
    days = valid_observations(batch.select("location_id", "date"))
    touched = with_district(days.select("location_id", F.year("date").alias("year"), F.month("date").alias("month")).distinct(), registry)
    rows = read_current_table(spark, table).where(touched_filter(months)).drop("year", "month")
    changed = monthly_summary(rows, registry).join(touched.select(*KEY).distinct(), KEY, "left_semi").select(*MONTHLY_SUMMARY_SCHEMA.names)
    path = work_dir(spark, "changed_months")
    changed.write.parquet(path)
    changed = spark.read.schema(MONTHLY_SUMMARY_SCHEMA).parquet(path)
    last = newest_snapshot(spark, summary)
    merge_by_key(spark, changed, summary, KEY, 0 if last is None else last + 1)
    return changed


def read_monthly_summary(spark: SparkSession, out_dir: str) -> DataFrame:
    """The summary as the last refresh left it; no row before the first."""
    found = latest_snapshot(spark, os.path.join(out_dir, "monthly_summary"))
    return spark.createDataFrame([], MONTHLY_SUMMARY_SCHEMA) if found is None else found


def incremental_monthly_refresh(
    spark: SparkSession, data_dir: str, cutoff: dt.datetime = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc), out_dir: str | None = None
) -> DataFrame:
    """The district-months touched by what landed from ``cutoff`` on, after what landed before it has been stored."""
    out_dir = out_dir or work_dir(spark, "refresh")
    landed = read_observations(spark, data_dir)
    earlier = F.coalesce(F.col("ingested_at") < F.timestamp_seconds(F.lit(int(cutoff.timestamp()))), F.lit(True))
    refresh_monthly_summary(spark, landed.where(earlier), stations(spark, data_dir), out_dir)
    return refresh_monthly_summary(spark, landed.where(~earlier), stations(spark, data_dir), out_dir)


# --- The same results in DuckDB SQL, for tests ---------------------------

# Summary rows of the district-months that rows landed since 2024 fall in.
INCREMENTAL_MONTHLY_REFRESH_SQL = f"""
WITH m AS ({MONTHLY_SUMMARY_SQL}),
landed AS (
  SELECT location_id, {DUCK_VALID_DATE} AS day FROM observations
  WHERE epoch(ingested_at) >= 1704067200),
touched AS (
  SELECT DISTINCT city_name AS district, year(day) AS year, month(day) AS month
  FROM landed JOIN stations USING (location_id) WHERE day IS NOT NULL)
SELECT m.* FROM m SEMI JOIN touched USING (district, year, month)
"""
