"""Shared inputs of the end-to-end queries.

Every query takes ``(spark, data_dir)``, reads the landed tables from
``data_dir`` and returns a lazy DataFrame. The current observation table is
rebuilt from the landed rows on each call (one aggregation), carrying only the
columns the query needs so that the Parquet scan prunes the rest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from weatherlab.operators.current import current_observations
from weatherlab.sources.tables import read_observations, read_stations


def current(spark: SparkSession, data_dir: str, columns: Sequence[str] | None = None) -> DataFrame:
    """Current observations read from ``data_dir``; ``columns`` limits the measures."""
    return current_observations(read_observations(spark, data_dir), columns)


def stations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_stations(spark, data_dir)
